"""Writers and table layouts.

Parquet has no in-place MERGE or DELETE, so tables that change are kept as
folders that are only ever added: a snapshot table writes each new version to
its own folder and publishes it in a small manifest once the write committed;
the append-only video store adds one part folder per load. Readers list the
manifest (a handful of rows per load) and scan the published folders.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from vidmart.sources.tables import conform

MONTH_KEY = "month_key"


def month_key(ts_col: str = "published_at"):
    """YYYYMM of a timestamp as an int, e.g. 202604."""
    return (F.year(ts_col) * 100 + F.month(ts_col)).cast("int")


def write_monthly_partitions(clean: DataFrame, path: str, ts_col: str = "published_at",
                             sort_cols: tuple[str, ...] = ("published_at", "channel_id")) -> None:
    """One folder per month_key, rows in each file sorted by ``sort_cols``.

    Rows are rebalanced on month_key: adaptive execution splits a busy month
    over several tasks and packs quiet months together, without the extra
    sampling pass a range partitioning would run over the whole input. Each
    task sorts its rows with the month first, so every file holds a single
    month in sorted order.
    """
    keyed = clean.withColumn(MONTH_KEY, month_key(ts_col))
    ordered = keyed.hint("rebalance", MONTH_KEY).sortWithinPartitions(MONTH_KEY, *sort_cols)
    ordered.write.mode("overwrite").partitionBy(MONTH_KEY).parquet(path)


def read_monthly_partitions(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a monthly table back with its declared schema plus the int month_key."""
    full = StructType(schema.fields + [StructField(MONTH_KEY, IntegerType(), True)])
    return spark.read.schema(full).parquet(path)


def materialize_table(df: DataFrame, path: str, sort_by: list[str]) -> None:
    """Replace the table at ``path`` with ``df``, clustered by ``sort_by``.

    Rows are range-partitioned and sorted on the key, so files hold disjoint,
    ordered key ranges and Parquet min/max statistics can skip them.
    """
    df.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by).write.mode("overwrite").parquet(path)


def _manifest_schema() -> str:
    return "version long, path string, rows long, committed_at timestamp_ntz"


class SnapshotTable:
    """A table published as complete snapshots (newest published version wins).

    ``base`` optionally names an existing Parquet table that serves as version 0
    without being copied. Each ``publish`` writes the new rows to a fresh folder;
    only after that write has committed is the folder added to the manifest, so a
    failed or interrupted write is never visible to readers. The manifest is read
    once per table object and kept current as this object publishes.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, base: str | None = None):
        self.spark, self.root, self.schema, self.base = spark, root.rstrip("/"), schema, base
        self.manifest = f"{self.root}/_manifest"
        self._latest = None

    def _head(self):
        if self._latest is None:
            rows = read_manifest(self.spark, self.manifest, _manifest_schema())
            best = max(rows, key=lambda r: r["version"]) if rows else None
            self._latest = (best["version"], best["path"]) if best else (0, self.base)
        return self._latest

    def current_version(self) -> int:
        return self._head()[0]

    def current_path(self) -> str | None:
        return self._head()[1]

    def read(self) -> DataFrame:
        path = self.current_path()
        if path is None:
            return self.spark.createDataFrame([], self.schema)
        return conform(self.spark.read.parquet(path), self.schema)

    def version_at_start(self, run: str) -> DataFrame:
        """The version that was current when the run of this name first asked, also after a restart."""
        path = f"{self.root}/_starts/{run}"
        begun = read_manifest(self.spark, path, "path string")
        if not begun:
            self.spark.createDataFrame([(self.current_path(),)], "path string").coalesce(1).write.json(
                path, ignoreNullFields=False)
        start = begun[0]["path"] if begun else self.current_path()
        if start is None:
            return self.spark.createDataFrame([], self.schema)
        return conform(self.spark.read.parquet(start), self.schema)

    def publish(self, df: DataFrame, sort_by: list[str] | None = None,
                counts: tuple[Observation, list[Column]] | None = None) -> int:
        """Write ``df`` as the next version and publish it; returns the new version.

        ``counts`` names aggregates over ``df``, also over columns that the table
        lacks, which the observation takes while the rows are written.
        """
        version = self.current_version() + 1
        path = f"{self.root}/v{version:06d}-{uuid.uuid4().hex[:8]}"
        out = df.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by) if sort_by else df
        if counts:  # behind the range partitioning, whose sampling reads its input once more
            out = out.observe(counts[0], *counts[1])
        conform(out, self.schema).write.mode("errorifexists").parquet(path)
        entry = self.spark.createDataFrame(
            [(version, path, None, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
            _manifest_schema())
        entry.coalesce(1).write.mode("append").json(self.manifest)
        self._latest = (version, path)
        return version


def read_manifest(spark: SparkSession, path: str, schema: str) -> list:
    """All manifest rows (one per published version or part: a handful per load)."""
    try:
        return spark.read.schema(schema).json(path).collect()
    except Exception as exc:  # no manifest yet: nothing has been published
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return []
        raise


_PART_SCHEMA = "load_id string, path string, rows long"


class AppendOnlyStore:
    """The stored video table: a base table plus one part folder per committed load.

    Stored rows never change; a load only adds a part. A part is listed in the
    manifest after its write committed, under the load's id, so replaying the
    same load id never adds it twice.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, base: str | None = None):
        self.spark, self.root, self.schema, self.base = spark, root.rstrip("/"), schema, base
        self.manifest = f"{self.root}/_manifest"
        self._part_rows = None

    def _parts(self) -> list:
        if self._part_rows is None:
            self._part_rows = [(r["load_id"], r["path"], r["rows"])
                               for r in read_manifest(self.spark, self.manifest, _PART_SCHEMA)]
        return self._part_rows

    def loads(self) -> dict[str, str | None]:
        """Every load's id and folder in the order of loading, the base as ``base``; None if it added nothing."""
        found = {"base": self.base} if self.base else {}
        return found | {load_id: path if rows else None for load_id, path, rows in self._parts()}

    def paths(self) -> list[str]:
        return [path for path in self.loads().values() if path]

    def has_load(self, load_id: str) -> bool:
        return any(lid == load_id for lid, _, _ in self._parts())

    def read(self, loads: list[str] | None = None) -> DataFrame:
        """All stored rows, or those of the given loads."""
        paths = self.paths() if loads is None else [path for k, path in self.loads().items() if k in loads and path]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return conform(self.spark.read.schema(self.schema).parquet(*paths), self.schema)

    def append(self, df: DataFrame, load_id: str | None = None) -> int:
        """Write ``df`` as a new part and publish it; returns the rows added."""
        load_id = load_id or uuid.uuid4().hex
        if self.has_load(load_id):
            return 0
        path = f"{self.root}/part-{load_id}"
        conform(df, self.schema).write.mode("overwrite").parquet(path)
        rows = self.spark.read.parquet(path).count()
        entry = self.spark.createDataFrame([(load_id, path, rows)], _PART_SCHEMA)
        entry.coalesce(1).write.mode("append").json(self.manifest)
        self._parts().append((load_id, path, rows))
        return rows


_MONTH_PARTS = "version long, name string, month int, path string, replaces boolean, source string"


class MonthlyTables:
    """Tables kept in monthly parts that change together.

    A change writes new parts to folders of their own and then publishes them all
    in one manifest entry, so readers see every table before the change or every
    table after it. Months without a new part keep their folders.

    ``source`` tells what a part was made from. Entries without a folder only note
    that a source was used.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.manifest = f"{self.root}/_manifest"
        self._entries = None

    def entries(self) -> list[tuple]:
        """Version, name, month, path, replaces and source of every published part, in order."""
        if self._entries is None:
            self._entries = sorted(map(tuple, read_manifest(self.spark, self.manifest, _MONTH_PARTS)),
                                   key=lambda e: e[0])
        return self._entries

    def sources(self, name: str) -> list[str]:
        return [source for _, own, _, _, _, source in self.entries() if own == name]

    def parts(self, name: str) -> dict[int, list[str]]:
        """The folders of each month."""
        found: dict[int, list[str]] = {}
        for _, own, month, path, replaces, _ in self.entries():
            if own == name and path:
                found[month] = [path] if replaces else [*found.get(month, []), path]
        return found

    def read(self, name: str, schema: StructType, months: list[int] | None = None) -> DataFrame:
        """A table, or those of its months that are given."""
        found = self.parts(name)
        return self.read_parts([p for m in sorted(found) if months is None or m in months for p in found[m]], schema)

    def read_parts(self, paths: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def write(self, name: str, df: DataFrame, ts_col: str, sort_cols: list[str]) -> dict[int, str]:
        """Write ``df`` by month of ``ts_col``, unpublished; returns the folder of each month that has rows."""
        path = f"{self.root}/{name}-{uuid.uuid4().hex[:8]}"
        write_monthly_partitions(df, path, ts_col, tuple(sort_cols))
        months = read_monthly_partitions(self.spark, path, StructType()).distinct().collect()
        return {r[MONTH_KEY]: f"{path}/{MONTH_KEY}={r[MONTH_KEY]}" for r in months}

    def publish(self, parts: list[tuple[str, int | None, str | None, bool, str | None]]) -> None:
        """Publish parts (name, month, path, replaces, source) together."""
        version = max((e[0] for e in self.entries()), default=0) + 1
        rows = [(version, *part) for part in parts]
        self.spark.createDataFrame(rows, _MONTH_PARTS).coalesce(1).write.mode("append").json(self.manifest)
        self.entries().extend(rows)
