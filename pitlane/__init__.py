"""pitlane: a Spark-native motor-racing warehouse.

Raw feed tables (or landed JSON response pages) are cleaned into a silver layer,
assembled into a star schema (dimensions, facts, season marts) and checked by
declarative data-quality rules. Every step is a function over DataFrames made of
built-in Spark expressions, so Catalyst plans, prunes and distributes the work.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
