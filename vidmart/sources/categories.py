"""The category list: loaded from a headered CSV file with declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vidmart.schemas import CATEGORY_LIST


def load_category_seed(spark: SparkSession, path: str) -> DataFrame:
    """Read the category list CSV (header line, UTF-8) with declared column types.

    Padding inside values is kept and an empty unquoted field is null; a quoted
    empty field stays ''. A malformed row fails the read instead of being dropped.
    """
    return (spark.read.schema(CATEGORY_LIST)
            .option("header", True)
            .option("encoding", "UTF-8")
            .option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", "")
            .option("emptyValue", "")
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", True)
            .csv(path))
