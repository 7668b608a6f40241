"""Table readers and writers for Parquet, CSV, named views and directories of raw files."""
