"""The nightly run: load the landed pages, then bring the written models up to date.

The models are kept in monthly parts. Videos that were stored since the last run are
cleaned and added to their months. In the marts, only the rows that share a key with
one of these videos are computed again, from all clean videos of the months
concerned, so every row equals that of a full rebuild. Other months aren't read.

Which loads the models hold is published together with them. A run that stopped
halfway is therefore made up for by the next one, and a run without new videos
changes nothing.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from vidmart.operators import models as m
from vidmart.operators.quality import model_tests
from vidmart.plans.analytics import in_parallel
from vidmart.plans.ingest import run_daily_video_load, video_store
from vidmart.plans.models import DEFAULT_AS_OF, categories, window_start
from vidmart.session import new_run_dir, use_utc
from vidmart.sinks.tables import AppendOnlyStore, MonthlyTables
from vidmart.sources.tables import read_table

CHANNEL_DAY = ["channel_id", "title", "published_date"]
CATEGORY_DAY = ["category_name", "category_group", "published_date"]
CHANGED_DAYS = StructType([
    StructField("category_name", StringType()), StructField("category_group", StringType()),
    StructField("published_date", DateType()),
    *(StructField(n, LongType()) for n in ("new_videos", "video_count", "total_views", "total_likes", "total_comments")),
    StructField("avg_duration_seconds", DoubleType()), StructField("videos_with_subtitles", LongType()),
    StructField("engagement_rate_percent", DoubleType())])
VIRAL_DAYS = 2

log = logging.getLogger(__name__)


@dataclass
class UpdateReport:
    changed_days: str | None = None  # folder with the category days that gained videos; None if nothing was new
    failed_tests: dict[str, int] = field(default_factory=dict)  # failing rows of each model test that failed


def _by_day(clean: DataFrame) -> DataFrame:
    return clean.withColumn("published_date", F.to_date("published_at"))


def _refreshed(old: DataFrame, affected: DataFrame, touched: DataFrame, keys: list[str]) -> DataFrame:
    """A mart's months: rows with ``touched`` keys from ``affected``, the others as they were."""
    return old.join(touched, keys, "left_anti").unionByName(affected.select(*old.columns))


def _write_viral(tables: MonthlyTables, clean_schema: StructType, dim: DataFrame, as_of) -> tuple:
    """The viral feed as of now, from the months that its window can reach."""
    start, path = window_start(as_of, VIRAL_DAYS), f"{tables.root}/viral_videos-{uuid.uuid4().hex[:8]}"
    months = [month for month in tables.parts("clean_videos") if month >= start.year * 100 + start.month]
    clean = tables.read("clean_videos", clean_schema, months)
    m.viral_videos(m.attach_category(clean, dim), as_of, VIRAL_DAYS).write.parquet(path)
    return "viral_videos", 0, path, True, str(as_of)


def update_models(store: AppendOnlyStore, tables: MonthlyTables, category_list: DataFrame,
                  as_of=DEFAULT_AS_OF) -> UpdateReport:
    """Bring clean videos, both daily marts and the viral feed up to date with the stored videos.

    The first run builds them. The model tests run over the months that changed;
    an id can't recur in another month, as the store keeps each id once. Category
    names are those of ``category_list`` at the time a day was last computed.
    """
    spark, dim = tables.spark, m.category_dim(category_list, as_of)
    done = set(tables.sources("loads"))
    pending = [load_id for load_id, path in store.loads().items() if path and load_id not in done]
    new = m.clean_videos(m.stage_videos(store.read(pending)))
    schema, report = new.schema, UpdateReport()
    if pending:
        fresh = tables.write("clean_videos", new, "published_at", ["published_at", "channel_id"])
        months, new = list(fresh), tables.read_parts(list(fresh.values()), schema)
        clean = tables.read("clean_videos", schema, months).unionByName(new)
        report.changed_days, gained_path = (new_run_dir(spark, n) for n in ("changed_category_days", "gained"))
        gained = (_by_day(m.attach_category(new, dim)).where(F.col("category_id").isNotNull())
                  .groupBy(*CATEGORY_DAY).agg(F.count(F.lit(1)).alias("new_videos")))
        gained.write.parquet(gained_path)  # so that its size is known where it is joined
        gained = spark.read.schema(gained.schema).parquet(gained_path)

        def refresh(name: str, keys: list[str], touched: DataFrame, rows: DataFrame,
                    mart: Callable[[DataFrame], DataFrame]) -> None:
            affected = mart(_by_day(rows).join(touched, keys, "left_semi"))
            old = tables.read(name, mart(rows).schema, months)
            written[name] = tables.write(name, _refreshed(old, affected, touched, keys), "published_date", keys)
            days[name] = tables.read_parts(list(written[name].values()), old.schema)

        written: dict[str, dict[int, str]] = {}
        days: dict[str, DataFrame] = {}
        in_parallel(
            lambda: refresh("channel_daily", CHANNEL_DAY, _by_day(new).select(*CHANNEL_DAY).distinct(), clean,
                            m.channel_daily),
            lambda: refresh("category_daily", CATEGORY_DAY, gained.select(*CATEGORY_DAY), m.attach_category(clean, dim),
                            m.category_daily))
        gained.join(days["category_daily"], CATEGORY_DAY).select(*CHANGED_DAYS.names).write.parquet(report.changed_days)
        tests = model_tests(clean, days["channel_daily"], days["category_daily"]).where("not passed")
        report.failed_tests = {r["test_name"]: r["failures"] for r in tests.collect()}  # thirteen rows at most
        if report.failed_tests:
            log.warning("model tests failed: %s", report.failed_tests)
        tables.publish([
            *(("loads", None, None, False, load_id) for load_id in pending),
            *(("clean_videos", month, path, False, None) for month, path in fresh.items()),
            *((name, month, path, True, None) for name, own in written.items() for month, path in own.items())])
    if pending or tables.sources("viral_videos")[-1:] != [str(as_of)]:
        tables.publish([_write_viral(tables, schema, dim, as_of)])
    return report


def run_nightly(search_pages: DataFrame, detail_pages: DataFrame, category_list: DataFrame, store: AppendOnlyStore,
                tables: MonthlyTables, as_of=DEFAULT_AS_OF) -> UpdateReport:
    """Load new videos from the landed pages into ``store`` and update the models in ``tables``."""
    run_daily_video_load(search_pages, detail_pages, store)
    return update_models(store, tables, category_list, as_of)


def nightly_mart_update(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The category days that the nightly load changed, with their new videos and new totals."""
    use_utc(spark)
    store, tables = video_store(spark, data_dir), MonthlyTables(spark, new_run_dir(spark, "nightly"))
    category_list = categories(spark, data_dir)
    update_models(store, tables, category_list, as_of)  # the models as the night before left them
    report = run_nightly(read_table(spark, data_dir, "search_pages"), read_table(spark, data_dir, "detail_pages"),
                         category_list, store, tables, as_of)
    return tables.read_parts([report.changed_days] if report.changed_days else [], CHANGED_DAYS)
