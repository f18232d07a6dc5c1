"""DataFrame transformations that depend on column names, but not on paths or table names."""
