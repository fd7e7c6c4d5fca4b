"""Table sources and sinks: Parquet directories, versioned stores and feed readers' SQLite files."""
