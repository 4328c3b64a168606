"""Data-lake ETL and analytics on Spark DataFrames.

Sources read landed files, operators cleanse and reshape them, sinks publish
zones and catalog tables, and ``plans`` holds the trip, fixture and trending
jobs built from those pieces. ``streaming`` runs the same jobs on files as
they land.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
