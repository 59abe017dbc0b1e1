"""Public transport punctuality analysis on Spark, comparing GTFS timetables with GTFS-Realtime predictions."""

__version__ = "0.1.0"
