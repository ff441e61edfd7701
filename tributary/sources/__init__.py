"""Reading and writing tables: paths, catalog names, declared schemas."""
