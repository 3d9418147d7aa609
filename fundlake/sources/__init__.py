"""Reading the landed tables, feeds and extract files."""
