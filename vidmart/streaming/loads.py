"""The daily video load and the weekly channel refresh as file streams.

Pages land in the order of their fetch times, but those of one time may land in
different files. Which of them counts first must not depend on that, so the pages of
the newest time wait for the next micro-batch, or for the end of the stream's run
(``FetchOrder``). All pages of a fetch time have to land before that.

Video load: each micro-batch names the search runs it touched. Those runs' search
pages up to the newest one taken, and their detail pages (which land before their
run's search pages), are read and the runs are loaded with the daily rules. Landing
folders are divided by run date, so only the dates of these runs are listed. Taking
whole runs makes the result independent of micro-batch boundaries: page caps only
look at earlier pages, and insert-if-new never changes a stored row. Each micro-batch
appends at most one part, recorded under its epoch id, so a replayed epoch adds nothing.

Channel refresh: each micro-batch's items are normalized, validated, reduced to
the newest item per id and merged where strictly newer; each merged table is
published as a complete snapshot, so processing a page twice changes nothing.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from vidmart.session import checkpointed
from vidmart.operators import channels as ch
from vidmart.plans.channels import publish_merge
from vidmart.plans.ingest import run_daily_video_load
from vidmart.schemas import CHANNEL_PAGES, DETAIL_PAGES, SEARCH_PAGES
from vidmart.sinks.tables import AppendOnlyStore, SnapshotTable, read_manifest
from vidmart.sources.pages import read_channel_items

RUN_DATE = "run_date"


def land_pages(pages: DataFrame, landing: str) -> None:
    """Add fetched search or detail pages to a landing folder, divided by the date in their run id."""
    date = F.regexp_extract("run_id", r"\d{4}-\d{2}-\d{2}", 0)
    (pages.withColumn(RUN_DATE, F.when(date != "", date)).write.mode("append")
     .partitionBy(RUN_DATE).parquet(landing))


def landed_pages(spark: SparkSession, landing: str, schema: StructType, dates: list[str | None]) -> DataFrame:
    """The landed pages of some run dates; only these dates' folders are listed."""
    names = ",".join(d or "__HIVE_DEFAULT_PARTITION__" for d in dates)
    try:
        return spark.read.schema(schema).parquet(f"{landing}/{RUN_DATE}={{{names}}}")
    except Exception as exc:  # nothing has landed for these dates
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schema)
        raise


class FetchOrder:
    """Holds back a stream's pages of the newest fetch time until all pages of that time are there."""

    _HELD = "epoch long, path string"

    def __init__(self, spark: SparkSession, checkpoint: str, schema: StructType):
        self.spark, self.schema, self.root = spark, schema, f"{checkpoint.rstrip('/')}/held"

    def _held(self, before: int) -> tuple[int, str | None]:
        entries = read_manifest(self.spark, f"{self.root}/_entries", self._HELD)
        # the same epoch can have several entries; one without pages is the last of them
        return max(((e["epoch"], e["path"]) for e in entries if e["epoch"] < before),
                   key=lambda e: (e[0], e[1] is None), default=(-1, None))

    def _note(self, epoch: int, path: str | None) -> None:
        entry = self.spark.createDataFrame([(epoch, path)], self._HELD)
        entry.coalesce(1).write.mode("append").json(f"{self.root}/_entries", ignoreNullFields=False)

    def settled(self, batch: DataFrame, epoch: int) -> DataFrame:
        """The pages held back before and those of ``batch``, without those of the newest time."""
        _, path = self._held(epoch)
        pages = batch.select(*self.schema.names)
        if path:
            pages = pages.unionByName(self.spark.read.schema(self.schema).parquet(path))
        newest = pages.agg(F.max("fetched_at")).first()[0]
        path = f"{self.root}/{epoch:08d}-{uuid.uuid4().hex[:8]}"
        pages.where(F.col("fetched_at") == F.lit(newest)).write.parquet(path)
        self._note(epoch, path)
        return pages.where(F.col("fetched_at") < F.lit(newest))

    def finish(self, process) -> None:
        """At the end of a run: ``process`` the pages still held back, given with the last epoch."""
        epoch, path = self._held(1 << 62)
        if path:
            process(self.spark.read.schema(self.schema).parquet(path), epoch)
            self._note(epoch, None)


def _trigger_limit(max_files: int | None) -> dict:
    """Stream option capping the files per micro-batch (none: all available files)."""
    return {"maxFilesPerTrigger": str(max_files)} if max_files else {}


def _run(stream: DataFrame, order: FetchOrder, checkpoint: str, process) -> None:
    """Give ``process`` the pages of each micro-batch in fetch order, with a name for each call, until all are taken."""
    def take(batch: DataFrame, epoch: int) -> None:
        process(order.settled(batch, epoch), f"{epoch:08d}")

    query = (stream.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    order.finish(lambda pages, epoch: process(pages, f"{epoch:08d}-newest"))


def run_video_load_stream(spark: SparkSession, search_landing: str, detail_landing: str,
                          store: AppendOnlyStore, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Process every landed search page file not yet in ``checkpoint``, then stop.

    Both folders are divided by run date, as ``land_pages`` writes them.
    """
    schema = StructType([*SEARCH_PAGES.fields, StructField(RUN_DATE, StringType())])
    stream = spark.readStream.schema(schema).options(**_trigger_limit(max_files_per_trigger)).parquet(search_landing)
    # parts are keyed by stream and epoch: a replayed epoch adds nothing, while another
    # stream (another checkpoint) writing to the same store never collides with this one
    stream_key = hashlib.sha1(checkpoint.rstrip("/").encode()).hexdigest()[:12]

    def load_runs(taken: DataFrame, name: str) -> None:
        span = taken.agg(F.max("fetched_at").alias("newest"), F.collect_set(F.coalesce(RUN_DATE, F.lit("")))
                         .alias("dates")).first()  # a handful of dates
        if span["newest"] is None:
            return
        dates = [d or None for d in span["dates"]]
        runs = checkpointed(taken.select("run_id").distinct())
        # pages fetched later belong to later micro-batches
        pages = (landed_pages(spark, search_landing, SEARCH_PAGES, dates)
                 .where(F.col("fetched_at") <= F.lit(span["newest"])).join(runs, "run_id", "left_semi"))
        details = landed_pages(spark, detail_landing, DETAIL_PAGES, dates).join(runs, "run_id", "left_semi")
        run_daily_video_load(pages, details, store, load_id=f"{stream_key}-epoch-{name}")

    _run(stream, FetchOrder(spark, checkpoint, schema), checkpoint, load_runs)


def run_channel_refresh_stream(spark: SparkSession, channel_landing: str, table: SnapshotTable,
                               checkpoint: str, quarantine: str, max_files_per_trigger: int | None = None) -> None:
    """Merge every landed channel page file not yet in ``checkpoint``, then stop."""
    stream = (spark.readStream.schema(CHANNEL_PAGES)
              .options(**_trigger_limit(max_files_per_trigger)).parquet(channel_landing))

    original = table.version_at_start(hashlib.sha1(checkpoint.rstrip("/").encode()).hexdigest()[:12])

    def refresh(pages: DataFrame, name: str) -> None:
        items = ch.with_rejection_reason(ch.normalize_channels(read_channel_items(pages)))
        items = checkpointed(items)
        (items.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{quarantine}/epoch={name}"))
        valid = items.where(F.col("reason").isNull())
        if valid.isEmpty():
            return
        publish_merge(table, ch.item_winners(valid), original)

    _run(stream, FetchOrder(spark, checkpoint, CHANNEL_PAGES), checkpoint, refresh)
