"""Sources and sinks: Parquet tables, CSV event logs, topics and the metrics table."""
