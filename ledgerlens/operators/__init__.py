"""DataFrame operators of the sales analytics: each takes and returns DataFrames."""
