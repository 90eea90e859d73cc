"""Table schemas, loaders, file readers and writers."""
