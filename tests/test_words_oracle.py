"""Word-count queries against their DuckDB reference SQL on the stored tables."""

from __future__ import annotations

import pytest

from rivulet.plans import words as P
from tests.conftest import assert_same_rows, duck, duck_rows, spark_rows, sql_file

CASES = [
    ("tokenize_lines", P.tokenize_lines, "tokenize_lines"),
    ("tumbling_batches", P.tumbling_batches, "tumbling_batches"),
    ("batch_word_counts", P.batch_word_counts, "batch_word_counts"),
    ("file_batch_counts", P.file_batch_counts, "file_batch_word_counts"),
    ("blocklist_filter", P.blocklist_filter, "blocklist_filter"),
    ("batch_token_balance", P.batch_token_balance, "batch_token_balance"),
    ("dropped_running_total", P.dropped_running_total, "dropped_running_total"),
    ("corpus_word_counts", P.corpus_word_counts, "corpus_word_counts"),
    ("text_directory_lines", P.text_directory_lines, "text_directory_lines"),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, request, folder, name, query, sql):
    tables_dir = request.getfixturevalue(folder)
    df = query(spark, tables_dir)
    got = spark_rows(df)
    want = duck_rows(duck(tables_dir), sql_file(sql), df.columns)
    assert_same_rows(got, want)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_distinct_words_within_five_percent(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    exact_sql = """
      WITH t AS (
        SELECT make_timestamp((epoch_us(file_mtime) // 15000000 + 1) * 15000000) AS batch_time,
               CASE WHEN line = '' THEN ['']
                    WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                    ELSE string_split(rtrim(line, ' '), ' ') END AS toks
        FROM file_lines)
      SELECT epoch_us(batch_time) AS b, count(*) AS tokens, count(DISTINCT w) AS exact
      FROM t, unnest(toks) u(w) GROUP BY 1"""
    want = {b: (n, e) for b, n, e in duck(tables_dir).execute(exact_sql).fetchall()}
    got = P.approx_distinct_words_per_batch(spark, tables_dir).collect()
    assert len(got) == len(want)
    for row in got:
        import datetime as dt
        b = round((row["batch_time"] - dt.datetime(1970, 1, 1)).total_seconds() * 1e6)
        tokens, exact = want[b]
        assert row["tokens"] == tokens
        assert abs(row["distinct_est"] - exact) <= 0.05 * exact
