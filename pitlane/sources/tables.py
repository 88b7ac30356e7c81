"""Reading the raw feed tables and seeds, and writing warehouse layers.

Raw tables are read lazily with column pruning and filter pushdown left to the
Parquet (or CSV) scan. Layer tables are fully replaced on each write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pitlane.sources.snapshots import read_snapshot, replace_table

# The nine datasets landed by the feed, in landing order.
FEED_TABLES = (
    "circuits",
    "constructors",
    "drivers",
    "races",
    "results",
    "sprint_results",
    "qualifying",
    "lap_times",
    "pit_stops",
)
# Sources the warehouse reads when present but that the feed does not land.
OPTIONAL_TABLES = ("seasons", "constructor_results", "constructor_standings", "driver_standings")
SEED_TABLES = ("finish_status", "team_lineage")

LOAD_COLUMNS = T.StructType(
    [
        T.StructField("_loaded_at", T.StringType()),
        T.StructField("season", T.StringType()),
        T.StructField("race_round", T.IntegerType()),
        T.StructField("source_system", T.StringType()),
    ]
)

SEED_SCHEMAS = {
    "finish_status": T.StructType(
        [T.StructField("statusid", T.LongType()), T.StructField("status", T.StringType())]
    ),
    "team_lineage": T.StructType(
        [
            T.StructField("constructor_ref", T.StringType()),
            T.StructField("team_lineage_id", T.StringType()),
            T.StructField("root_team_name", T.StringType()),
            T.StructField("lineage_sequence", T.IntegerType()),
            T.StructField("rebrand_year_start", T.IntegerType()),
            T.StructField("rebrand_year_end", T.IntegerType()),
            T.StructField("predecessor_lineage_id", T.StringType()),
            T.StructField("succession_type", T.StringType()),
            T.StructField("rebrand_notes", T.StringType()),
        ]
    ),
}


# Types of the raw columns that are not text, and what differs by table.
TYPED_COLUMNS = {
    "bigint": (
        "circuitid", "constructorid", "driverid", "raceid", "resultid", "qualifyid", "statusid",
    ),
    "int": ("alt", "year", "round", "grid", "positionorder", "laps", "lap", "stop", "race_round"),
    "double": ("lat", "lng", "points"),
    "date": ("dob", "date"),
}
TABLE_TYPES = {
    "qualifying": {"number": "int", "position": "int"},
    "lap_times": {"position": "int", "milliseconds": "int"},
    "pit_stops": {"milliseconds": "int"},
}


def typed_table(df: DataFrame, name: str) -> DataFrame:
    """Landed text columns of the feed table ``name`` with the table's types; unreadable text becomes NULL."""
    types = {c: t for t, columns in TYPED_COLUMNS.items() for c in columns} | TABLE_TYPES.get(name, {})
    return df.select(*[df[c].cast("string").try_cast(types[c]).alias(c) if c in types else df[c] for c in df.columns])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def read_raw(spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType | None = None) -> DataFrame:
    """One raw source, as Parquet or headered CSV.

    CSV keeps text such as ``\\N`` verbatim; an empty unquoted field reads as NULL and a
    quoted empty field as ``''``, the way the landing writer writes them.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        # No null marker: the parser already reads an unquoted empty field as NULL, and the
        # quoted empty field ("") the writer uses for '' then stays ''.
        reader = reader.option("header", True).option("escape", '"').option("nullValue", None)
    return reader.load(path)


def load_seed(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """A lookup with its declared column types; blank text cells become NULL."""
    from pyspark.sql import functions as F

    schema = SEED_SCHEMAS[name]
    df = read_raw(spark, path, fmt, schema if fmt == "csv" else None)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.when(F.trim(c) != F.lit(""), c)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def layer_path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def write_layer(df: DataFrame, root: str, layer: str, name: str, **how) -> str:
    """Fully replaces the table ``layer/name`` under ``root``; returns the folder of its new rows.

    If the write fails, the table keeps its old rows (see ``sources.snapshots``, which also takes ``how``).
    """
    return replace_table(df, layer_path(root, layer, name), **how)


def read_layer(spark: SparkSession, root: str, layer: str, name: str) -> DataFrame:
    """The present rows of the table ``layer/name`` under ``root``."""
    return read_snapshot(spark, layer_path(root, layer, name))
