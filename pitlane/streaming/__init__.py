"""Structured Streaming jobs: results, laps, stops and pages arriving continuously."""
