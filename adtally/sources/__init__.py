"""Table schemas, readers of stored tables and landed files, ingest normalisers and sinks."""
