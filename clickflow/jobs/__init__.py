"""Click workflow jobs. Each takes directories, tables or DataFrames and a database."""
