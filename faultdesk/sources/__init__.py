"""External I/O: source tables, files, databases and messaging."""
