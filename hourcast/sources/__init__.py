"""Table readers, landing-file and page sources, and versioned Parquet sinks."""
