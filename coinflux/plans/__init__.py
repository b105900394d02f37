"""End-to-end queries: DataFrames in, DataFrames out, no I/O."""
