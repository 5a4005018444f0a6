"""Named queries over a ledger lake's recorded feeds and event logs.

Each takes a session and the folder that holds the tables as ``NAME.parquet``, and returns a
DataFrame. Where SQL can state a query's result, the constant ``<NAME>_SQL`` beside it does so in
DuckDB's dialect, and the tests compare the two.
"""
