"""Creating the raw tables in a catalog namespace.

The stored tables are plain Parquet tables at a chosen location. Creating them
is idempotent. The counters that loads may leave out default to 0, so that an
insert naming only the known columns stores 0 rather than null. Parquet tables
enforce no keys: missing and malformed ids, names and load times are found before
writing (``vidmart.operators.channels.constraint_violations``).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from vidmart.schemas import CHANNEL_COUNTERS, TABLES

#: Counters that an insert may leave out; they are then 0.
DEFAULT_ZERO = {"raw_videos": ["dislike_count", "favorite_count"], "raw_channels": CHANNEL_COUNTERS}


def column_list(name: str) -> str:
    """The declared columns of a stored table, as SQL."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" + " DEFAULT 0" * (f.name in DEFAULT_ZERO[name])
                     for f in TABLES[name].fields)


def ensure_raw_tables(spark: SparkSession, namespace: str, location: str) -> None:
    """Create ``namespace`` and its raw_videos and raw_channels tables if absent."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    for name in DEFAULT_ZERO:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {namespace}.{name} ({column_list(name)}) USING parquet "
                  f"LOCATION '{location.rstrip('/')}/{name}'")
