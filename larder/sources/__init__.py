"""I/O for extracts, landed CSV files, folder listings and versioned Parquet tables."""
