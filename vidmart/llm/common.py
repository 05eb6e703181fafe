"""Helpers the operators share: reading tables, written intermediates, bounded slices of Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from vidmart.session import new_run_dir

#: Texts handled together inside a task, in UTF-8 bytes (a longer text is handled alone).
SLICE_BYTES = 4 << 20
#: Folders that ``stored`` has written in this process.
_written: list[str] = []


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table of the data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, which cuts its lineage.

    A lost executor then costs a re-read, not a re-computation. Results read these
    folders until they are saved themselves; ``remove_stored`` frees the space then.
    """
    path = new_run_dir(df.sparkSession, name)
    _written.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_stored(spark: SparkSession) -> int:
    """Delete all folders that ``stored`` has written in this process, and return their number.

    Call it once the results are saved: unsaved ones can't be read afterwards.
    """
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    removed = 0
    while _written:
        path = jvm.org.apache.hadoop.fs.Path(_written.pop())
        removed += path.getFileSystem(conf).delete(path, True)
    return removed


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each slice hold about ``limit`` bytes at most."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        slot = np.cumsum(sizes, dtype=np.int64) // limit
        edges = [0, *(np.flatnonzero(np.diff(slot)) + 1).tolist(), batch.num_rows]
        for begin, end in zip(edges, edges[1:]):
            yield batch.slice(begin, end - begin)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a public tokenizer's vocabulary file; ``folder`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
