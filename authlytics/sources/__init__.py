"""Table schemas, readers and writers, message parsing and atomic publishing."""
