"""Reading and writing: Parquet tables, text, key-value files, JDBC and the catalog."""
