"""Writers for Parquet and CSV zones, catalog tables and the warehouse."""
