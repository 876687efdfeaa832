"""Sources and sinks: raw tables, landed JSON pages, the CSV export, Parquet tables."""
