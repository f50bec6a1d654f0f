"""Sources and sinks: Parquet tables, delimited client files and raw deliveries."""
