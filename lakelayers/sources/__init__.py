"""Batch and streaming sources for landing directories, Parquet tables and event logs."""
