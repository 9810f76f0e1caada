"""I/O for CSV files, Parquet inputs, stored tables and scratch space."""
