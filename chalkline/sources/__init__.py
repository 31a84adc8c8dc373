"""Data I/O: declared schemas, input tables, CSV parsing, sinks and keyed tables with upsert support."""
