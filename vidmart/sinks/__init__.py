"""Table upkeep on plain Parquet: monthly partitions, snapshots, append-only stores, CSV export."""
