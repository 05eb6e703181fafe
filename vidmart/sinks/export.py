"""CSV export of a table, readable back with the declared types.

Fields with a comma, quote or line break are quoted and quotes doubled;
padding is kept; null is an empty unquoted field and '' is written as "".
Rows are globally ordered: range partitions are written as part files in
partition order, so reading the files in name order gives the sort order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TIMESTAMP_OUT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
TIMESTAMP_IN = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
_EMPTY_MARK = "\u0000"


def export_csv(df: DataFrame, path: str, order: list[str]) -> None:
    (df.orderBy(*order).write.mode("overwrite")
       .option("header", True).option("encoding", "UTF-8")
       .option("quote", '"').option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .option("nullValue", "").option("emptyValue", '""')
       .option("timestampNTZFormat", TIMESTAMP_OUT)
       .csv(path))


def read_exported_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read exported files back; a quoted empty field is '' and an unquoted one is null."""
    raw = (spark.read.schema(schema)
           .option("header", True).option("encoding", "UTF-8").option("multiLine", True)
           .option("quote", '"').option("escape", '"')
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("nullValue", "").option("emptyValue", _EMPTY_MARK)
           .option("timestampNTZFormat", TIMESTAMP_IN)
           .csv(path))
    strings = {f.name for f in schema.fields if f.dataType.typeName() == "string"}
    return raw.select(*[F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c) if c in strings
                        else F.col(c) for c in raw.columns])
