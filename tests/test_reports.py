"""Account, revenue and ingest reports against plain-Python models of their rules."""

from __future__ import annotations

import bisect
import datetime as dt
import math
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from rivulet.operators import ordered, sessions
from rivulet.plans import reports as R
from tests import brute_events as B
from tests.conftest import assert_same_rows, normalized_rows, spark_rows

EPOCH = dt.datetime(1970, 1, 1)
MINUTE, HOUR, DAY = (s * B.SEC for s in (60, 3600, 86_400))


def at(us):
    return EPOCH + dt.timedelta(microseconds=us)


def micros(value):
    return (value.replace(tzinfo=None) - EPOCH) // dt.timedelta(microseconds=1)


def record(r):
    return r["topic"], r["partition"], r["offset"]


def order(r):
    return r["ts_us"], *record(r)


def gain(r):
    return Decimal(repr(B.revenue(r["event_dp"]["price"])))


def total(rows):
    return float(sum(map(gain, rows), Decimal(0)))


def grouped(rows, key):
    out = defaultdict(list)
    for r in rows:
        out[key(r)].append(r)
    return out


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(request):
    tables_dir = request.getfixturevalue(request.param)
    return tables_dir, B.load(tables_dir)


@pytest.fixture(scope="module")
def accepted(case):
    return B.accepted(case[1])


@pytest.fixture(scope="module")
def distinct(accepted):
    return sorted({record(r): r for r in accepted}.values(), key=order)


def check(df, columns, want):
    assert df.columns == columns.split()
    assert_same_rows(spark_rows(df), normalized_rows([dict(zip(df.columns, w)) for w in want], df.columns))


@pytest.mark.parametrize("offsets", [1_000_000, 7])
def test_missing_offsets(spark, case, monkeypatch, offsets):
    monkeypatch.setattr(ordered, "OFFSET_RANGE", offsets)
    want = []
    for (topic, partition), rows in grouped(case[1], lambda r: record(r)[:2]).items():
        present = sorted({r["offset"] for r in rows})
        want += [(topic, partition, a + 1, b - 1, b - a - 1) for a, b in zip(present, present[1:]) if b - a > 1]
    assert want
    check(R.missing_offsets(spark, case[0]), "topic partition first_offset last_offset missing", want)


@pytest.mark.parametrize("offsets", [1_000_000, 7])
def test_late_records(spark, case, monkeypatch, offsets):
    monkeypatch.setattr(ordered, "OFFSET_RANGE", offsets)
    windows = defaultdict(list)
    for rows in grouped({record(r): r for r in case[1]}.values(), lambda r: record(r)[:2]).values():
        latest = -math.inf
        for r in sorted(rows, key=lambda r: r["offset"]):
            for window in B.windows_of(r["ts_us"]):
                windows[window].append(max(0, latest - r["ts_us"]))
            latest = max(latest, r["ts_us"])
    want = [(at(a), at(b), len(v), sum(x > 0 for x in v), max(v)) for (a, b), v in windows.items()]
    check(R.late_records(spark, case[0]), "window_start window_end records late max_lateness_us", want)


def test_daily_account_revenue(spark, case, accepted):
    events = {(r["topic"], r["key"], r["value"], r["ts_us"]): r for r in accepted}
    days = grouped(events.values(), lambda r: (at(r["ts_us"]).date(), r["event"]["id"]))
    check(R.daily_account_revenue(spark, case[0]), "day id events revenue",
          [(*k, len(v), total(v)) for k, v in days.items()])


def test_hourly_tag_revenue(spark, case, accepted):
    tags = defaultdict(list)
    for r in accepted:
        for tag in set(r["event"]["tags"] or []) - {None}:
            tags[at(r["ts_us"] // HOUR * HOUR), tag].append(r)
    check(R.hourly_tag_revenue(spark, case[0]), "hour tag events revenue",
          [(*k, len(v), total(v)) for k, v in tags.items()])


def test_quarantine_by_topic_hour(spark, case):
    rows = grouped((r for r in case[1] if r["reason"]),
                   lambda r: (r["topic"], at(r["ts_us"] // HOUR * HOUR), r["reason"]))
    check(R.quarantine_by_topic_hour(spark, case[0]), "topic hour reject_reason rows records",
          [(*k, len(v), len(set(map(record, v)))) for k, v in rows.items()])


def test_purchase_attribution(spark, case, distinct):
    want, last = [], {}
    for r in distinct:
        e = r["event"]
        if e["name"] == "search" and e["id"] is not None:
            last[e["id"]] = r
        elif e["name"] == "purchase":
            s = last.get(e["id"])
            want.append((*record(r), at(r["ts_us"]), e["id"], total([r]), s and at(s["ts_us"]), s and s["topic"],
                         s and s["event"]["tags"]))
    check(R.purchase_attribution(spark, case[0]), "topic partition offset timestamp id revenue search_timestamp "
          "search_topic search_tags", want)


def test_account_velocity(spark, case, distinct):
    want = []
    for account, rows in grouped(distinct, lambda r: r["event"]["id"]).items():
        times = [r["ts_us"] for r in rows]
        for r in rows if account is not None else []:
            near = rows[bisect.bisect_right(times, r["ts_us"] - 10 * MINUTE):bisect.bisect_right(times, r["ts_us"])]
            want.append((*record(r), at(r["ts_us"]), account, len(near), total(near)))
    check(R.account_velocity(spark, case[0]), "topic partition offset timestamp id events revenue", want)


def test_velocity_keeps_running_totals(spark, case):
    """A frame that slides would add up a busy account's last minutes anew for each of its events."""
    plan = R.account_velocity(spark, case[0])._jdf.queryExecution().executedPlan().toString()
    frames = re.findall(r"specifiedwindowframe\((\w+), ([^,]+),", plan)
    assert frames and {begin for _, begin in frames} == {"unboundedpreceding$()"}


def test_revenue_totals(spark, case, accepted):
    levels = defaultdict(list)
    for r in accepted:
        hour = at(r["ts_us"] // HOUR * HOUR)
        for key in ((r["topic"], hour), (r["topic"], None), (None, hour), (None, None)):
            levels[key].append(r)
    check(R.revenue_totals(spark, case[0]), "topic hour events accounts revenue",
          [(*k, len(v), len({r["event"]["id"] for r in v} - {None}), total(v)) for k, v in levels.items()])


def test_price_percentiles(spark, case, accepted):
    prices = defaultdict(list)
    for r in accepted:
        if B.revenue(r["event"]["price"]):
            for start, _ in B.windows_of(r["ts_us"]):
                prices[start].append(r["event"]["price"])
    got = R.price_percentiles(spark, case[0]).collect()
    assert len(got) == len(prices)
    for r in got:
        own = sorted(prices[micros(r.window_start)])
        assert r.events == len(own) and r.p50 <= r.p90 <= r.p99
        for q, estimate in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert estimate in own
            assert bisect.bisect_left(own, estimate) <= (q + 0.01) * len(own)
            assert bisect.bisect_right(own, estimate) >= (q - 0.01) * len(own)


def split_sessions(rows, gap=10 * MINUTE):
    """Lists of events of each account, cut at every pause longer than ``gap``."""
    out = []
    for account, own in grouped(sorted(rows, key=order), lambda r: r["event"]["id"]).items():
        for i, r in enumerate(own if account is not None else []):
            if i == 0 or r["ts_us"] - own[i - 1]["ts_us"] > gap:
                out.append([])
            out[-1].append(r)
    return out


def test_checkout_funnel(spark, case, distinct):
    reached, hours = Counter(), set()
    for session in split_sessions(distinct):
        step, hour = 0, at(session[0]["ts_us"] // HOUR * HOUR)
        hours.add(hour)
        for r in session:
            if step < 4 and r["event"]["name"] == sessions.FUNNEL[step]:
                step += 1
                reached[hour, step] += 1
    check(R.checkout_funnel(spark, case[0]), "hour step name sessions",
          [(h, i, n, reached[h, i]) for h in hours for i, n in enumerate(sessions.FUNNEL, 1)])


def words(line):
    """Tokens of a line as Java's ``split(" ")`` gives them."""
    return [""] if line == "" else line.rstrip(" ").split(" ") if line.strip(" ") else []


@pytest.fixture(scope="module")
def lines(case):
    table = pq.read_table(f"{case[0]}/file_lines.parquet").to_pylist()
    return table, {r["word"] for r in pq.read_table(f"{case[0]}/blocked_words.parquet").to_pylist()}


def test_file_keywords(spark, case, lines):
    counts = defaultdict(Counter)
    for r in lines[0]:
        counts[r["path"]].update(w for w in words(r["line"]) if w and w not in lines[1])
    files, want = Counter(w for c in counts.values() for w in c), []
    for path, own in counts.items():
        scored = [(-round(n * math.log(len(counts) / files[w]), 6), w, n) for w, n in own.items()]
        best = sorted(s for s in scored if s[0] < 0)[:10]
        want += [(path, i, w, n, -score) for i, (score, w, n) in enumerate(best, 1)]
    check(R.file_keywords(spark, case[0]), "path rank word count score", want)
