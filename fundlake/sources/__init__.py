"""Table readers and writers for Parquet extracts, the data lake, delimited files and JDBC."""
