"""DataFrame transformations that take column names and assume no particular table schema."""
