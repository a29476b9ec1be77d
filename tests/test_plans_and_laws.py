"""Physical-plan properties and the laws the queries promise."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from rivulet.operators import windows as W
from rivulet.plans import messages as M
from rivulet.plans import words as P


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize("query", [
    M.screen_payloads, M.decode_events, M.windowed_revenue, M.render_results,
    M.batch_event_totals, P.tokenize_lines, P.batch_word_counts, P.blocklist_filter,
    P.batch_report_log, P.corpus_word_counts,
], ids=lambda q: q.__name__)
def test_no_python_evaluation(spark, tiny, query):
    plan = plan_of(query(spark, tiny))
    assert not any(node in plan for node in PYTHON_NODES)


def test_blocklist_is_broadcast(spark, tiny):
    assert "BroadcastHashJoin" in plan_of(P.blocklist_filter(spark, tiny))


@pytest.mark.parametrize("query", [M.sliding_revenue, M.event_counts, M.windowed_revenue],
                         ids=lambda q: q.__name__)
def test_window_aggregate_is_one_hash_shuffle(spark, tiny, query):
    plan = plan_of(query(spark, tiny))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert ("Generate explode" if query is M.windowed_revenue else "Expand") in plan


def test_previews_limit_groups_map_side(spark, tiny):
    assert "WindowGroupLimit" in plan_of(P.batch_preview(spark, tiny))
    assert "WindowGroupLimit" in plan_of(M.event_preview(spark, tiny))


def test_start_time_filter_reaches_the_scan(spark, tiny):
    df = P.file_batch_counts(spark, tiny, start_ts="2026-11-02 09:00:00")
    scan = [line for line in plan_of(df).split("\n") if "FileScan" in line][0]
    assert "GreaterThanOrEqual(file_mtime" in scan
    assert "path" not in scan.split("ReadSchema")[1]


def test_token_balance_laws(spark, sf001):
    balance = P.batch_token_balance(spark, sf001)
    assert balance.where("kept + dropped != tokens").count() == 0
    kept_rows = P.socket_kept_counts(spark, sf001).groupBy("batch_time").agg(
        F.count(F.lit(1)).alias("n"), F.sum("count").alias("kept_sum"))
    joined = balance.join(kept_rows, "batch_time", "left").fillna(0, ["n", "kept_sum"])
    assert joined.where("distinct_kept != n or kept != kept_sum").count() == 0


def test_corpus_counts_equal_sum_over_batches(spark, sf001):
    per_batch = P.file_batch_counts(spark, sf001).groupBy("word").agg(F.sum("count").alias("s"))
    corpus = P.corpus_word_counts(spark, sf001)
    assert corpus.join(per_batch, "word", "full").where("count is null or s is null or count != s").count() == 0


def test_results_do_not_depend_on_partitioning(spark, tiny):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted((tuple(r) for r in M.windowed_revenue(spark, tiny).collect()), key=repr)
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted((tuple(r) for r in M.windowed_revenue(spark, tiny).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_window_counts_sum_to_three_per_accepted_event(spark, sf001):
    accepted = M.decode_events(spark, sf001).count()
    total = M.sliding_revenue(spark, sf001).agg(F.sum("count")).first()[0]
    assert total == 3 * accepted
    assert M.sliding_revenue(spark, sf001).where("revenue < 0 or revenue is null").count() == 0


def test_representatives_move_once_for_all_their_windows(spark):
    times = ["2026-01-01 00:00:00", "2026-01-01 00:09:59.999999", "2026-01-01 00:10:00", "1969-12-31 23:59:55.5", None]
    events = spark.createDataFrame([(t, i % 2, f"n{i}") for i, t in enumerate(times * 3)], "t string, id long, name string").select(
        F.to_timestamp("t").alias("ts"), "id", "name")
    for length, slide in (("30 seconds", "10 seconds"), ("25 seconds", "10 seconds"), ("30 hours", "10 hours")):
        one = W.window_aggregate(events, "ts", ["id"], length, slide, revenue=False, rep_order=["ts"], rep_payload=["name"])
        plain = W.window_aggregate(events, "ts", ["id"], length, slide, revenue=False)
        assert sorted(one.drop("rep").collect()) == sorted(plain.collect())
        plan = plan_of(one)
        assert plan.count("Exchange") == 1 and plan.index("Exchange") > plan.index("Generate")


def test_panes_of_several_batches_are_stored_once_and_make_all_windows(spark):
    times = ["2026-01-01 00:00:00", "2026-01-01 00:09:59.999999", "2026-01-01 00:10:00", "1969-12-31 23:59:55.5", None]
    events = spark.createDataFrame([(t, i % 2, f"n{i}", i / 4) for i, t in enumerate(times * 3)],
                                   "t string, id long, name string, revenue double").withColumn("ts", F.to_timestamp("t"))
    for length, slide in (("30 seconds", "10 seconds"), ("25 seconds", "10 seconds"), ("30 hours", "10 hours")):
        batches = [W.pane_aggregate(part, "ts", ["id"], length, slide, ["ts"], ["name"])
                   for part in (events.where("revenue < 2"), events.where("revenue >= 2"))]
        assert all(b.count() <= 8 for b in batches)  # two ids at four times
        got = W.merge_panes(batches[0].unionByName(batches[1]), ["id"])
        want = W.window_aggregate(events, "ts", ["id"], length, slide, rep_order=["ts"], rep_payload=["name"])
        assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())
