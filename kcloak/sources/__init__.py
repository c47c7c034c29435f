"""Sources and sinks: Parquet tables, strict CSV, hierarchy JSON documents."""
