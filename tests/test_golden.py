"""Small hand-built cases for the edges the stored tables rarely hit."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rivulet.operators import events as E
from rivulet.operators import windows as W
from rivulet.operators import words as WD
from rivulet.plans import messages as M
from rivulet.plans import words as P
from rivulet.sources.tables import MESSAGES_SCHEMA

EPOCH = dt.datetime(1970, 1, 1)


@pytest.mark.parametrize("line,tokens", [
    ("x y x", ["x", "y", "x"]),
    ("x  y", ["x", "", "y"]),
    (" x", ["", "x"]),
    ("x  ", ["x"]),
    ("", [""]),
    ("   ", []),
    ("x\ty", ["x\ty"]),
    ("A a a.", ["A", "a", "a."]),
    ("é 日本", ["é", "日本"]),
    ("x\r", ["x\r"]),
    ("a b c", ["a b", "c"]),
])
def test_tokenizer(spark, line, tokens):
    df = spark.createDataFrame([(1, line)], "id int, line string")
    got = [r["token"] for r in WD.tokenize(df, keep=["id"]).orderBy("pos").collect()]
    assert got == tokens


def _messages(spark, payloads):
    rows = [(None, None if p is None else p.encode("utf-8"), "t", 0, i,
             EPOCH + dt.timedelta(seconds=i), 0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, MESSAGES_SCHEMA)


ACCEPTED = [
    ('{"id":1,"name":"pen","price":2.5,"tags":["x","y"],"time":100}',
     (1, "pen", 2.5, ["x", "y"], 100)),
    ('{"id":1,"time":100}', (1, None, 0.0, None, 100)),
    ('{"id":1,"price":null}', (1, None, None, None, None)),
    ("{}", (None, None, 0.0, None, None)),
    ('{"ID":1,"z":2}', (None, None, 0.0, None, None)),
    ('{"id":1,"id":2}', (2, None, 0.0, None, None)),
    ('{"id":"x","id":1}', (1, None, 0.0, None, None)),
    ('{"id":1,"z":{"a":1,"a":2}}', (1, None, 0.0, None, None)),
    ('{"price":"x","price":2,"z":[{"a":1,"a":2}]}', (None, None, 2.0, None, None)),
    ('{"tags":"x","tags":["y"],"price":1,"price":null}', (None, None, None, ["y"], None)),
    ('{"tags":[]}', (None, None, 0.0, [], None)),
    ('{"tags":[1,true,2.50,{"a": 1}]}', (None, None, 0.0, ["1", "true", "2.5", '{"a":1}'], None)),
    ('{"id":1,"price":3}', (1, None, 3.0, None, None)),
    ('{"name":7}', (None, "7", 0.0, None, None)),
    ('{"tags":null}', (None, None, 0.0, None, None)),
    ('{"tags":["x",null]}', (None, None, 0.0, ["x", None], None)),
    ('{"id":1} junk', (1, None, 0.0, None, None)),
    ('  \n{"id":-5,"time":1793606564945}', (-5, None, 0.0, None, 1793606564945)),
    ('{"name":" Café \\u00e9 "}', (None, " Café é ", 0.0, None, None)),
    ('{"id":9223372036854775807}', (9223372036854775807, None, 0.0, None, None)),
]

REJECTED = [
    (None, "null_payload"),
    ("x", "too_short"),
    ("", "too_short"),
    ('{"id":', "malformed"),
    ('[{"id":1}]', "malformed"),
    ("null", "malformed"),
    ("42", "malformed"),
    ('{"id":"1","price":2.0}', "bad_field"),
    ('{"id":1.5}', "bad_field"),
    ('{"id":1,"z":NaN}', "malformed"),
    ('{"id":1,"z":"cut', "malformed"),
    ('{"price":"NaN"}', "bad_field"),
    ('{"price":"12.50"}', "bad_field"),
    ('{"tags":"x"}', "bad_field"),
    ('{"id":9223372036854775808}', "bad_field"),
    ('{"id":1,"id":"x"}', "bad_field"),
    ("{'id':1}", "malformed"),
    ('{"name":"a\nb"}', "malformed"),
    ('{"name":"a\tb"}', "malformed"),
    ('{"time":true}', "bad_field"),
]


def test_screening_and_decoding(spark):
    payloads = [p for p, _ in ACCEPTED] + [p for p, _ in REJECTED]
    df = _messages(spark, payloads)
    reasons = {r["offset"]: r["reject_reason"]
               for r in E.public(E.screen(df)).select("offset", "reject_reason").collect()}
    for i, (_, reason) in enumerate(REJECTED, start=len(ACCEPTED)):
        assert reasons[i] == reason, payloads[i]
    decoded = {r["offset"]: (r["id"], r["name"], r["price"], r["tags"], r["time"])
               for r in E.decode_messages(df, default_price=True).collect()}
    assert set(decoded) == set(range(len(ACCEPTED)))
    for i, (_, want) in enumerate(ACCEPTED):
        assert decoded[i] == want, payloads[i]


def test_count_job_keeps_absent_price_null(spark):
    df = _messages(spark, ['{"id":1,"time":100}', '{"id":1,"price":null}'])
    prices = sorted((r["price"] is None) for r in E.decode_messages(df).collect())
    assert prices == [True, True]


# seq, arrival seconds, id, time, name, price
WINDOW_INPUT = [
    (1, 1, 1, 23, "pen", 2.5),
    (2, 9, 1, 23, "ink", 4.0),
    (3, 10, 1, 23, None, -1.0),
    (4, 12, 12, 3, "cup", 0.0),
    (5, 30, 1, 23, "pad", 1.5),
    (6, 31, None, None, None, None),
]

# window end, id, time, count, revenue, name, price
WINDOW_EXPECTED = [
    (10, 1, 23, 2, 6.5, "pen", 2.5),
    (20, 1, 23, 3, 6.5, "pen", 2.5),
    (20, 12, 3, 1, 0.0, "cup", 0.0),
    (30, 1, 23, 3, 6.5, "pen", 2.5),
    (30, 12, 3, 1, 0.0, "cup", 0.0),
    (40, 1, 23, 2, 1.5, None, -1.0),
    (40, 12, 3, 1, 0.0, "cup", 0.0),
    (40, None, None, 1, 0.0, None, None),
    (50, 1, 23, 1, 1.5, "pad", 1.5),
    (50, None, None, 1, 0.0, None, None),
    (60, 1, 23, 1, 1.5, "pad", 1.5),
    (60, None, None, 1, 0.0, None, None),
]


def test_sliding_windows_edges_and_representative(spark):
    rows = [(s, EPOCH + dt.timedelta(seconds=a), i, t, n, p, None)
            for s, a, i, t, n, p in WINDOW_INPUT]
    events = spark.createDataFrame(
        rows, "seq long, arrival timestamp, id long, time long, name string, price double, "
              "tags array<string>")
    agg = W.window_aggregate(E.with_revenue(events), "arrival", ["id", "time"],
                             rep_order=("arrival", "seq"))
    got = sorted(((int((r["window_end"] - EPOCH).total_seconds()), r["id"], r["time"],
                   r["count"], r["revenue"], r["name"], r["price"])
                  for r in W.unpack_representative(agg).collect()), key=repr)
    assert got == sorted(WINDOW_EXPECTED, key=repr)
    plain = E.with_composite_keys(events)
    keyed = W.window_aggregate(plain, "arrival", ["key_plain"], revenue=False)
    counts = {(int((r["window_end"] - EPOCH).total_seconds()), r["key_plain"]): r["count"]
              for r in keyed.collect()}
    assert [counts.get((e, "123"), 0) for e in (10, 20, 30, 40, 50, 60)] == [2, 4, 4, 3, 1, 1]
    assert [counts.get((e, "nullnull"), 0) for e in (40, 50, 60)] == [1, 1, 1]


def test_batches_blocklist_and_running_total(spark):
    lines = [(0.2, "a x a y"), (0.7, "b x"), (1.1, "x c A"), (2.5, "a b c"), (3.5, "   ")]
    df = spark.createDataFrame(
        [(EPOCH + dt.timedelta(seconds=s), line) for s, line in lines],
        "recv_ts timestamp, line string")
    labelled = W.with_batch_time(df, "recv_ts", "1 second")
    blocked = WD.blocklist(spark, ["a", "b", "c", "a"])
    kept = WD.drop_blocked(WD.count_words(WD.tokenize(labelled, keep=["batch_time"])), blocked)
    got = {(int((r["batch_time"] - EPOCH).total_seconds()), r["word"]): r["count"]
           for r in kept.collect()}
    assert got == {(1, "x"): 2, (1, "y"): 1, (2, "x"): 1, (2, "A"): 1}
    totals = P.dropped_totals(P.batch_balance(labelled, blocked)).orderBy("batch_time").collect()
    assert [(int((r["batch_time"] - EPOCH).total_seconds()), r["dropped"], r["dropped_total"])
            for r in totals] == [(1, 3, 3), (2, 1, 4), (3, 3, 7), (4, 0, 7)]
    reports = {r["n_pairs"]: r["report"] for r in
               WD.report_lines(kept, labelled.select("batch_time").distinct()).collect()}
    assert reports[0].endswith(" ms []")
    assert reports[0] in ("Counts at time 3000 ms []", "Counts at time 4000 ms []")


def test_running_total_crosses_day_buckets(spark):
    rows = [(EPOCH + dt.timedelta(hours=h), v) for h, v in [(1, 2), (23, 3), (25, 4), (49, 1)]]
    df = spark.createDataFrame(rows, "t timestamp, v long")
    got = [r["total"] for r in WD.running_total(df, "t", "v", "total").orderBy("t").collect()]
    assert got == [2, 5, 9, 10]


def test_render_line_format(spark):
    df = spark.createDataFrame(
        [(EPOCH, 1, 23, "pen", 2.5, ["x", None], 3, 12345678.0),
         (EPOCH, None, None, None, None, None, 1, 0.0)],
        "window_start timestamp, id long, time long, name string, price double, "
        "tags array<string>, count long, revenue double")
    lines = sorted(r["line"] for r in M.render_lines(df).collect())
    assert lines == sorted([
        "UserAggregate [getRevenue()=1.2345678E7, getCount()=3, getId()=1, getName()=pen, "
        "getPrice()=2.5, getTags()=[x, null], getTime()=23]",
        "UserAggregate [getRevenue()=0.0, getCount()=1, getId()=null, getName()=null, "
        "getPrice()=null, getTags()=null, getTime()=null]",
    ])


def test_preview_limits_each_group(spark):
    df = spark.range(0, 1000).select((F.col("id") % 3).alias("g"), F.col("id").alias("v"))
    from rivulet.operators.limits import preview_per_group
    got = preview_per_group(df, ["g"], 10, ["v"]).groupBy("g").count().collect()
    assert sorted(r["count"] for r in got) == [10, 10, 10]


def test_an_empty_token_counts_as_one_distinct_word(spark):
    lines = spark.createDataFrame([(EPOCH, "")], "batch_time timestamp, line string")
    row = WD.approx_distinct_words(WD.tokenize(lines, keep=["batch_time"])).first()
    assert (row.tokens, row.distinct_est) == (1, 1.0)


def test_text_export_is_utf8(spark, tmp_path):
    df = _messages(spark, ['{"id":1,"name":"Caf\u00e9","price":2.5,"tags":["x"],"time":7}'])
    results = M.window_results(E.with_revenue(E.decode_messages(df, default_price=True)))
    M.export_lines(results, str(tmp_path / "lines"))
    text = b"".join(f.read_bytes() for f in sorted((tmp_path / "lines").glob("part-*"))).decode("utf-8")
    assert text.splitlines() == ["UserAggregate [getRevenue()=2.5, getCount()=1, getId()=1, getName()=Caf\u00e9, "
                                 "getPrice()=2.5, getTags()=[x], getTime()=7]"] * 3
