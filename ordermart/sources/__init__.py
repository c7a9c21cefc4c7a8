"""Reading and writing tables: Parquet sources, the report store, CSV feeds and the generator."""
