"""Sources and sinks: Parquet inputs, text files, and catalog, JDBC and folder tables."""
