"""Scans of the project's tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidmart.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema) -> DataFrame:
    """Select the declared columns in order, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the project's Parquet tables from ``data_dir`` with its declared schema.

    The schema is declared rather than inferred; casts are no-ops when the files
    already carry the declared types, so filters and column pruning still reach
    the Parquet scan.
    """
    return conform(spark.read.parquet(table_path(data_dir, name)), TABLES[name])



def read_jdbc_table(spark: SparkSession, url: str, table: str, schema, predicates: list[str],
                    columns: list[str] | None = None, properties: dict | None = None) -> DataFrame:
    """Parallel scan of a table held in a relational database.

    One task reads the rows of each predicate, so together they must cover every
    row once, e.g. a range of load times each and ``load_ts IS NULL``. The
    result has the declared ``schema``, or only its ``columns``.
    """
    df = conform(spark.read.jdbc(url, table, predicates=predicates, properties=properties or {}), schema)
    return df.select(*columns) if columns else df
