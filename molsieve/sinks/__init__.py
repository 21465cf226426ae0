"""Writers: text lines, Parquet, CSV reports and partitioned shard sets."""
