"""Table schemas, readers, writers and HTML page parsing."""
