"""Sinks: Parquet tables with idempotent writes, so retrying after a failure never loses or duplicates rows."""
