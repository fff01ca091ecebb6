"""Writers for Parquet tables and for the online store."""
