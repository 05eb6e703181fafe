"""Jobs without a SQL statement of their result, checked against plain-Python
versions computed row by row over the same tables."""

import collections
import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq
import pytest

from vidmart.functions.text import SEARCH_TERMS
from vidmart.plans import channels as pc, ingest as pi


def table(sf_dir, name):
    return pq.read_table(os.path.join(sf_dir, f"{name}.parquet")).to_pylist()


def latest_pages(rows, key):
    best = {}
    for r in rows:
        if r["body"] is None:
            continue
        k = tuple(r[c] for c in key)
        if k not in best or r["fetched_at"] > best[k]["fetched_at"]:
            best[k] = r
    return best


def parse_utc(text):
    if not isinstance(text, str):
        return None
    try:
        return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(dt.timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None


def py_search_hits(sf_dir):
    out = []
    for (run, no), p in latest_pages(table(sf_dir, "search_pages"), ["run_id", "page_no"]).items():
        items = (json.loads(p["body"]) or {}).get("items") or []
        for pos, it in enumerate(items):
            vid = ((it.get("id") or {}).get("videoId"))
            if vid:
                sn = it.get("snippet") or {}
                out.append((run, no, pos, p["fetched_at"], vid, sn.get("channelId"), parse_utc(sn.get("publishedAt")),
                            sn.get("title"), it))
    return out


@pytest.fixture(scope="module")
def hits(sf01):
    return py_search_hits(sf01)


def test_search_hits(spark, sf01, hits):
    got = {(r.run_id, r.page_no, r.item_pos): r for r in pi.search_hits(spark, sf01).collect()}
    assert len(got) == len(hits)
    for run, no, pos, ts, vid, ch, pub, title, item in hits:
        r = got[(run, no, pos)]
        assert (r.load_ts, r.video_id, r.channel_id, r.published_at, r.title) == (ts, vid, ch, pub, title)
        assert json.loads(r.raw_payload) == item


def test_keyword_hits(spark, sf01, hits):
    def terms(title):
        if title is None:
            return []
        return [t for t in SEARCH_TERMS if re.search(rf"(?<!\w){t}(?!\w)", title, re.I)]
    want = {(h[0], h[1], h[2]): terms(h[7]) for h in hits}
    want = {k: v for k, v in want.items() if v}
    got = {(r.run_id, r.page_no, r.item_pos): list(r.matched_terms) for r in pi.keyword_hits(spark, sf01).collect()}
    assert got == want


def test_newest_hits(spark, sf01, hits):
    far = dt.datetime.min
    order = sorted(hits, key=lambda h: (h[6] is None, -(h[6] - far).total_seconds() if h[6] else 0,
                                        h[4].encode(), h[0], h[1], h[2]))
    got = sorted(pi.newest_hits(spark, sf01).collect(), key=lambda r: r.rank)
    assert [r.rank for r in got] == list(range(1, len(order) + 1))
    assert [(r.run_id, r.page_no, r.item_pos) for r in got] == [(h[0], h[1], h[2]) for h in order]


def py_capped(sf_dir):
    pages = latest_pages(table(sf_dir, "search_pages"), ["run_id", "page_no"])
    runs = collections.defaultdict(dict)
    for (run, no), p in pages.items():
        runs[run][no] = json.loads(p["body"]) or {}
    taken = []
    for run, by_no in runs.items():
        before, no = 0, 1
        while no in by_no and no <= 50 and before < 2000:
            body = by_no[no]
            items = body.get("items") or []
            n = sum(1 for it in items if (it.get("id") or {}).get("videoId"))
            taken.append((run, no, before, n))
            before += n
            if not items or not body.get("nextPageToken"):
                break
            no += 1
    return taken


def test_capped_pages(spark, sf01):
    got = sorted((r.run_id, r.page_no, r.hits_before, r.hits) for r in pi.capped_search_pages(spark, sf01).collect())
    assert got == sorted(py_capped(sf01))


def test_duplicate_video_ids(spark, sf01):
    rows = [r for r in table(sf01, "video_batch") if r["video_id"] is not None]
    counts = collections.Counter(r["video_id"] for r in rows)
    runs = collections.defaultdict(set)
    for r in rows:
        runs[r["video_id"]].add(r["run_id"])
    want = {v: (c, len(runs[v])) for v, c in counts.items() if c > 1}
    got = {r.video_id: (r.row_count, r.run_count) for r in pi.duplicate_video_ids(spark, sf01).collect()}
    assert got == want


def test_channel_refresh_requests(spark, sf01):
    ids = sorted({r["channel_id"] for r in table(sf01, "raw_videos")
                  if r["channel_id"] is not None and r["channel_id"].strip(" ") != ""}, key=lambda s: s.encode())
    kept = ids[:300]
    got = sorted(pc.channel_refresh_requests(spark, sf01).collect(), key=lambda r: r.rank)
    assert [r.channel_id for r in got] == kept
    for r in got:
        b = (r.rank - 1) // 50
        assert r.batch_no == b + 1 and r.requested_ids == ",".join(kept[b * 50:(b + 1) * 50])


def test_upsert_channels(spark, sf01):
    stored = {r["channel_id"]: dict(r) for r in table(sf01, "raw_channels")}
    pattern = re.compile(r"UC[A-Za-z0-9_-]+")
    best = {}

    def order(r):
        vals = [r[c] for c in ["channel_name", "description", "country", "view_count", "subscriber_count",
                               "video_count", "published_at"]]
        return (r["load_ts"],) + tuple((v is not None, v) for v in vals)
    for r in table(sf01, "channel_batch"):
        cid = r["channel_id"]
        if cid is None or not pattern.fullmatch(cid) or not r["channel_name"]:
            continue
        if cid not in best or order(r) > order(best[cid]):
            best[cid] = r
    want = {k: dict(v) for k, v in stored.items()}
    for cid, r in best.items():
        new = dict(r, description=r["description"] or "", published_at=parse_utc(r["published_at"]),
                   **{c: r[c] or 0 for c in ["view_count", "subscriber_count", "video_count"]})
        if cid not in stored:
            want[cid] = new
        elif r["load_ts"] > stored[cid]["load_ts"]:
            want[cid] = dict(new, published_at=stored[cid]["published_at"])
    got = {r.channel_id: r.asDict() for r in pc.upsert_channels(spark, sf01).collect()}
    assert got.keys() == want.keys()
    for cid in want:
        assert got[cid] == {k: want[cid][k] for k in got[cid]}, cid


def test_search_run_summary(spark, sf01, hits):
    pages = table(sf01, "search_pages")
    stored = {r["video_id"] for r in table(sf01, "raw_videos")}
    taken = collections.Counter(run for run, *_ in py_capped(sf01))
    want = {}
    for run in {p["run_id"] for p in pages}:
        run_hits = [h for h in hits if h[0] == run]
        vids = {h[4] for h in run_hits}
        want[run] = (len({p["page_no"] for p in pages if p["run_id"] == run}),
                     sum(1 for p in pages if p["run_id"] == run and p["body"] is None),
                     len(run_hits), len(vids), len(vids & stored), taken[run])
    got = {r.run_id: tuple(r)[1:] for r in pi.search_run_summary(spark, sf01).collect()}
    assert got == want


def test_fair_channel_rotation(spark, sf01):
    rows = pc.fair_channel_rotation(spark, sf01).collect()
    ids = {r["channel_id"] for r in table(sf01, "raw_videos")
           if r["channel_id"] is not None and r["channel_id"].strip(" ") != ""}
    assert sorted(r.channel_id for r in rows) == sorted(ids)          # every channel exactly once
    assert sorted(r.rank for r in rows) == list(range(1, len(ids) + 1))
    by_rank = sorted(rows, key=lambda r: r.rank)
    never = [r for r in by_rank if r.last_refreshed is None]
    assert by_rank[:len(never)] == never                              # never-refreshed channels first
    stamps = [r.last_refreshed for r in by_rank[len(never):]]
    assert stamps == sorted(stamps)                                   # then the longest unrefreshed
    waves = collections.Counter(r.wave for r in rows)
    assert all(n <= 300 for n in waves.values())
    batches = collections.defaultdict(list)
    for r in by_rank:
        batches[(r.wave, r.batch_no)].append(r.channel_id)
    for r in rows:
        assert r.requested_ids == ",".join(batches[(r.wave, r.batch_no)]) and len(batches[(r.wave, r.batch_no)]) <= 50


def test_video_load_report_matches_load(spark, sf01):
    report = {r.run_id: r for r in pi.video_load_report(spark, sf01).collect()}
    before = {r["video_id"] for r in table(sf01, "raw_videos")}
    after = pi.daily_video_load(spark, sf01)
    added = after.where(~after.video_id.isin(list(before))).count()
    assert sum(r.to_add for r in report.values()) == added
    capped = collections.Counter(run for run, *_ in py_capped(sf01))
    assert set(report) == set(capped)
    for r in report.values():
        assert r.distinct_videos <= r.taken_hits and r.already_stored + r.to_add <= r.distinct_videos
