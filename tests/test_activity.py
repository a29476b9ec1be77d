"""Sessions, segments and alerts over several micro-batches, with late rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from rivulet.session import work_dir
from rivulet.sources.tables import stream_table
from rivulet.streaming import activity as A

NOON = dt.datetime(2026, 3, 1, 12)


def minute(n, us=0):
    return NOON + dt.timedelta(minutes=n, microseconds=us)


def arrive(spark, folder, name, batches, schema):
    """Store each batch as a file of its own; returns the folder."""
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}-{i}.parquet")
    return folder


def message(offset, n, user=1, price=2.5, us=0):
    value = json.dumps({"id": user, "price": price}).encode()
    return None, value, "t", 0, offset, minute(n, us), 0


def test_segments_keep_every_event(spark):
    base = work_dir(spark, "test-segments")
    customers = [(1, "TOYS"), (2, None), (3, "TOYS"), (3, "BOOKS"), (None, "NOBODY")]
    spark.createDataFrame(customers, "c_custkey long, c_mktsegment string").write.parquet(f"{base}/customers")
    shop = [[(0, minute(0), 1, "x", 5.0, None), (1, minute(0), None, "x", 1.0, None), (1, minute(0), None, "x", 1.0, None)],
            [(2, minute(1), 3, "x", -2.0, None), (3, minute(1), 2, "x", 4.0, None), (4, minute(0), 1, "x", None, None),
             (5, minute(1), 77, "x", 0.5, None)]]
    schema = "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string"
    arrive(spark, f"{base}/in", "events", shop, schema)
    events = stream_table(spark, f"{base}/in", "events", 1, "events-*.parquet/*.parquet").selectExpr(
        "cast(ts as timestamp) as arrival", "user_id as id", "value as price")
    A.start_segment_job(events, f"{base}/customers", f"{base}/out", f"{base}/checkpoint", "1 minute",
                        "1 minute").awaitTermination()
    end = int(minute(1).replace(tzinfo=dt.timezone.utc).timestamp())
    got = sorted((tuple(r) for r in A.read_segments(spark, f"{base}/out").collect()), key=repr)
    assert got == sorted([(end, "TOYS", 2, 5.0), (end, None, 2, 2.0), (end + 60, "BOOKS", 1, 0.0),
                          (end + 60, None, 2, 4.5)], key=repr)


def test_alerts_across_batches(spark):
    base = work_dir(spark, "test-alerts")
    schema = "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string"
    rows = [[(1, minute(60), 1, "error"), (2, minute(61, 1), 1, "error"), (3, minute(5), 2, "error")],
            [(4, minute(0), 1, "signup"), (5, minute(0), 1, "signup"), (6, minute(1), 1, "signup"),
             (7, minute(6), 2, "signup"), (8, None, 2, "error"), (9, minute(7), None, "error"), (9, minute(7), 2, "Error")]]
    arrive(spark, f"{base}/in", "events", [[(*r, None, None) for r in part] for part in rows], schema)
    events = stream_table(spark, f"{base}/in", "events", 1, "events-*.parquet/*.parquet")
    A.start_alert_job(events, f"{base}/out", f"{base}/checkpoint").awaitTermination()
    assert sorted(tuple(r) for r in A.read_alerts(spark, f"{base}/out").collect()) == [
        (1, minute(0), minute(60), 1), (1, minute(1), minute(60), 1)]
