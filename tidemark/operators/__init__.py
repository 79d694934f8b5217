"""DataFrame operators. Each takes and returns DataFrames; batch jobs and stream batches share them."""
