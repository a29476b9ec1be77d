"""Streaming jobs over several micro-batches equal the same operators on a table."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from rivulet.plans import words as P
from rivulet.session import persist_by_size, work_dir
from rivulet.sources.files import text_directory, text_directory_stream
from rivulet.sources.tables import MESSAGES_SCHEMA, read_table, stream_table, spread
from rivulet.streaming import jobs as J

EPOCH = dt.datetime(1970, 1, 1)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def run(query):
    query.awaitTermination()
    assert query.exception() is None


@pytest.fixture()
def text_dir():
    folder = Path(tempfile.mkdtemp(prefix="rivulet-text-"))
    files = {
        "web/a.txt": ("x y x\nA a a.\n\n   \nx  y\r\n", 1_000_000_000),
        "web/b.txt": ("é 日本\nlast line without newline", 1_000_000_007),
        "app/c.txt": ("a b c\n", 1_000_000_020),
        "old/d.txt": ("too old to count\n", 999_000_000),
        "app/a.copy.txt": ("x y x\nA a a.\n\n   \nx  y\r\n", 1_000_000_021),
    }
    for name, (text, mtime) in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text, encoding="utf-8")
        os.utime(path, (mtime, mtime))
    return str(folder)


def test_text_directory_lines(spark, text_dir):
    lines = text_directory(spark, text_dir, start_ts="2001-09-09 01:46:00", line_numbers=True)
    got = sorted((Path(r["path"]).name, r["line_no"], r["line"]) for r in lines.collect())
    assert ("a.txt", 5, "x  y\r") in got
    assert ("a.txt", 4, "   ") in got and ("a.txt", 3, "") in got
    assert ("b.txt", 2, "last line without newline") in got
    assert not any(name == "d.txt" for name, _, _ in got)
    assert sum(1 for name, _, _ in got if name == "a.txt") == 5
    unnumbered = text_directory(spark, text_dir, start_ts="2001-09-09 01:46:00")
    assert sorted((Path(r["path"]).name, r["line"]) for r in unnumbered.collect()) == \
        sorted((name, line) for name, _, line in got)


def test_directory_stream_equals_batch(spark, text_dir):
    base = work_dir(spark, "directory-test")
    start = "2001-09-09 01:46:00"
    run(J.count_words_in_directory(spark, text_dir, f"{base}/out", f"{base}/ckpt", start))
    slowly = text_directory_stream(spark, text_dir, start_ts=start, max_files_per_trigger=1)
    run(J.start_file_word_count_job(slowly, f"{base}/out2", f"{base}/ckpt2"))
    want = rows(P.batch_counts(text_directory(spark, text_dir, start_ts=start), "file_mtime", "15 seconds"))
    assert rows(J.read_word_counts(spark, f"{base}/out")) == want
    assert rows(J.read_word_counts(spark, f"{base}/out2")) == want
    preview = J.preview_word_counts(spark, f"{base}/out2", rows=2)
    assert set(rows(preview)) <= set(want)
    assert preview.groupBy("batch_time").count().agg(F.max("count")).first()[0] == 2


def _split(spark, tables_dir, name, ts, target, parts):
    (read_table(spark, tables_dir, name).repartitionByRange(parts, ts)
     .write.mode("overwrite").parquet(target))


def test_recoverable_job_and_fresh_start_guard(spark, tiny):
    base = work_dir(spark, "recoverable-test")
    _split(spark, tiny, "socket_lines", "recv_ts", f"{base}/source", 4)
    blocked = read_table(spark, tiny, "blocked_words")

    def start(checkpoint, overwrite=False):
        lines = stream_table(spark, f"{base}/source", "socket_lines", max_files_per_trigger=1,
                             glob="*.parquet").select("recv_ts", "line")
        return J.start_recoverable_word_count_job(lines, blocked, f"{base}/out", checkpoint,
                                                  overwrite=overwrite)

    run(start(f"{base}/ckpt1"))
    assert rows(J.read_kept_counts(spark, f"{base}/out")) == rows(P.socket_kept_counts(spark, tiny))
    assert rows(J.read_dropped_totals(spark, f"{base}/out")) == \
        rows(P.dropped_running_total(spark, tiny))
    with pytest.raises(FileExistsError):
        start(f"{base}/ckpt2")
    run(start(f"{base}/ckpt3", overwrite=True))
    assert rows(J.read_dropped_totals(spark, f"{base}/out")) == \
        rows(P.dropped_running_total(spark, tiny))


def test_socket_landing_keeps_every_line(spark, tiny):
    base = work_dir(spark, "socket-test")
    _split(spark, tiny, "socket_lines", "recv_ts", f"{base}/source", 3)
    stream = stream_table(spark, f"{base}/source", "socket_lines", max_files_per_trigger=1,
                          glob="*.parquet")
    run(J.start_socket_landing(stream, f"{base}/landed", f"{base}/ckpt"))
    landed = J.read_landed_lines(spark, f"{base}/landed").select("seq", "recv_ts", "line")
    assert rows(landed) == rows(read_table(spark, tiny, "socket_lines"))


class Feed:
    """A made-up source folder that gets one file for each call."""

    def __init__(self, spark, name, schema):
        self.spark, self.schema, self.base = spark, schema, work_dir(spark, name)

    def add(self, *values):
        self.spark.createDataFrame(list(values), self.schema).coalesce(1).write.mode("append").parquet(
            f"{self.base}/source")

    def stream(self):
        return (self.spark.readStream.schema(self.schema).option("maxFilesPerTrigger", "1")
                .parquet(f"{self.base}/source"))


def messages_feed(spark, *payloads):
    feed = Feed(spark, "messages-feed", MESSAGES_SCHEMA)
    for i, p in enumerate(payloads):
        feed.add((None, bytearray(p.encode()), "t", 0, i, EPOCH + dt.timedelta(seconds=5), 0))
    return feed


def test_new_checkpoint_over_old_output_needs_overwrite(spark):
    feed = Feed(spark, "restart-feed", "file_mtime timestamp, line string")
    start = lambda n, **how: J.start_file_word_count_job(
        feed.stream(), f"{feed.base}/out", f"{feed.base}/ckpt{n}", **how)
    counts = lambda: {r.word: r["count"] for r in J.read_word_counts(spark, f"{feed.base}/out").collect()}
    feed.add((EPOCH, "x y"))
    run(start(1))
    feed.add((EPOCH, "x x x z"))
    with pytest.raises(FileExistsError):
        start(2)
    assert counts() == {"x": 1, "y": 1}
    run(start(2, overwrite=True))
    assert counts() == {"x": 4, "y": 1, "z": 1}
    with pytest.raises(FileExistsError):  # its output has been started over
        start(1)


def test_starting_over_replaces_everything_even_when_stopped_early(spark):
    feed = Feed(spark, "over-feed", "recv_ts timestamp, line string")
    out = f"{feed.base}/out"

    def start(n, fail=False, **how):
        def hook(batch_id):
            if fail:
                raise RuntimeError("stopped before the commit")
        return J.start_recoverable_word_count_job(feed.stream(), spark.createDataFrame([("a",)], "word string"), out,
                                                  f"{feed.base}/ckpt{n}", on_batch_written=hook, **how)

    feed.add((EPOCH, "a a"))  # a first batch that keeps no word
    run(start(1))
    assert J.read_kept_counts(spark, out).count() == 0
    assert [r.report for r in J.read_reports(spark, out).collect()] == ["Counts at time 1000 ms []"]
    feed.add((EPOCH, "new x"), (EPOCH + dt.timedelta(seconds=1), ""))
    with pytest.raises(StreamingQueryException):
        start(2, fail=True, overwrite=True).awaitTermination()
    run(start(2))
    assert {r.word: r["count"] for r in J.read_kept_counts(spark, out).collect()} == {"new": 1, "x": 1, "": 1}
    reports = {r.report for r in J.read_reports(spark, out).collect()}
    assert "Counts at time 2000 ms [(,1)]" in reports and len(reports) == 2
    assert rows(J.read_dropped_totals(spark, out).select("dropped", "dropped_total")) == [(0, 2), (2, 2)]


def test_windows_without_accepted_or_rejected_messages(spark):
    for payload, windows, rejected in [("no json", 0, 1), ('{"id":1}', 3, 0)]:
        feed = messages_feed(spark, payload)
        out = f"{feed.base}/out"
        assert J.read_event_windows(spark, out).count() == 0  # before the first batch
        run(J.start_event_window_job(feed.stream(), out, f"{feed.base}/ckpt", keep_events=True))
        assert J.read_event_windows(spark, out).count() == windows
        assert J.read_quarantine(spark, out).count() == rejected
        assert J.read_events(spark, out).count() == 1 - rejected


def test_huge_prices_add_up_across_batches(spark):
    price = '{"id":1,"time":2,"price":9e27}'
    feed = messages_feed(spark, price, price, price.replace("9e27", "0.5"))
    out = f"{feed.base}/out"
    run(J.start_event_window_job(feed.stream(), out, f"{feed.base}/ckpt"))
    want = rows(J.read_event_windows(spark, out))
    assert [r[-2:] for r in want] == [(3, 1.8e28)] * 3
    feed.add((None, bytearray(price.encode()), "t", 0, 9, EPOCH, 0))
    run(J.start_event_window_job(feed.stream(), out, f"{feed.base}/ckpt"))
    assert J.read_event_windows(spark, out).agg(F.sum("count")).first()[0] == 12


def test_a_scan_is_dealt_out_by_its_size(spark):
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
                "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        dealt = spread(spark.range(0, 400_000, 1, 1))
        assert dealt.count() == 400_000
        parts = dealt.groupBy(F.spark_partition_id()).agg(F.max("id"))
        assert len(parts.collect()) > spark.sparkContext.defaultParallelism
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_stored_batches_are_not_combined_before_they_move(spark):
    count = F.col("id")
    stored = spark.range(4).select(F.timestamp_seconds("id").alias("batch_time"), count.alias("lines"),
                                   count.alias("tokens"), count.alias("dropped"))
    plan = J.METRICS.combine(stored)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.rindex("Aggregate") < plan.index("Exchange")


def test_kept_rows_have_partitions_by_their_size(spark):
    few = spark.range(50).groupBy((F.col("id") % 7).alias("k")).count()
    setting, before = "spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set(setting, "40")
    try:
        kept = persist_by_size(few)
        assert kept.rdd.getNumPartitions() == 1 and kept.count() == 7
        kept.unpersist()
    finally:
        spark.conf.set(setting, before)
