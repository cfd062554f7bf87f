"""Table schemas and readers for files, catalog tables, databases and raw exports."""
