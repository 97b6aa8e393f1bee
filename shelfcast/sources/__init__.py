"""I/O for Parquet tables, CSV directories, xlsx workbooks and atomically updated tables."""
