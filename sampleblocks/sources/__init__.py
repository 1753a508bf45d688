"""Sources and sinks: text and Parquet files, batch folders, block stores and reports."""
