"""Jobs over a folder of input tables: each reads the tables and returns a result DataFrame."""
