"""Table schemas, readers, writers, storage locations and table synthesis."""
