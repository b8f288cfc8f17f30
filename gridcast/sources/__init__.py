"""Landing-table readers, ingest transforms and table sinks."""
