"""Sources and sinks: Parquet tables, CSV files and directories, target tables."""
