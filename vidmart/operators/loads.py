"""Insert-if-new into the stored video table.

Stored rows never change. A load writes its rows once, finds which of their ids
are already stored, and drops those rows before it shuffles what is left to keep
the first copy of each new video. The stored table is probed with the load's
distinct ids: only its ``video_id`` column is scanned, and it is never shuffled
while these ids fit a broadcast. The size of that broadcast is their counted
number, checked against ``BROADCAST_ID_LIMIT``; beyond it both sides are shuffled
on the id instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidmart.session import checkpointed
from vidmart.operators.ingest import first_copy_per_video
from vidmart.sinks.tables import AppendOnlyStore

# Candidate ids (11-character strings) up to this count are broadcast: a few
# tens of MB, far below executor memory.
BROADCAST_ID_LIMIT = 2_000_000

LOAD_ORDER = ["load_ts", "run_id", "page_no", "item_pos"]


@dataclass
class LoadReport:
    candidates: int
    added: int


def unseen_rows(candidates: DataFrame, stored: DataFrame, n_ids: int) -> DataFrame:
    """Candidates whose video id is not stored yet; they have ``n_ids`` distinct ids."""
    ids = candidates.select("video_id").distinct()
    small = n_ids <= BROADCAST_ID_LIMIT
    already = (stored.select("video_id").join(F.broadcast(ids) if small else ids, "video_id", "left_semi")
               .distinct())
    # distinct ids drawn from the candidates: at most n_ids rows
    return candidates.join(F.broadcast(already) if small else already, "video_id", "left_anti")


def insert_if_new(store: AppendOnlyStore, rows: DataFrame, order: list[str] | None = None,
                  load_id: str | None = None) -> LoadReport:
    """Append the first copy of every video id in ``rows`` that the store lacks.

    A load id that the store already has adds nothing, and ``rows`` are not computed.
    """
    if load_id and store.has_load(load_id):
        return LoadReport(0, 0)
    rows = checkpointed(rows)
    n = rows.select("video_id").distinct().count()
    if n == 0:
        return LoadReport(0, 0)
    new = unseen_rows(rows, store.read(), n)
    return LoadReport(n, store.append(first_copy_per_video(new, order or LOAD_ORDER), load_id))
