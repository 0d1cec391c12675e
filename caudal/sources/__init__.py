"""Data sources and sinks: declared schemas, landing files, stored tables and the catalog."""
