"""Sources and sinks: Parquet tables, JSON Lines, relational tables and the block explorer."""
