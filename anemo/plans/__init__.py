"""Jobs: each reads a folder of fleet tables and returns one result DataFrame."""
