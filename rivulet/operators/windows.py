"""Arrival-time buckets and sliding windows, and the aggregates over them.

Windows are epoch aligned and half open, ``[start, end)``.  A sliding
window of length L and slide S puts every row in exactly L / S windows;
Spark expands each row into its windows inside the same codegen stage as
the partial aggregation, so one shuffle (on window and key) follows.

All aggregates here are associative: counts and revenue add, and the
representative event is the smallest ``struct(order..., payload...)``.
That is what lets a stream merge one micro-batch's partial rows into
earlier results exactly, however late a row arrives
(see :mod:`rivulet.streaming.sinks`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Window length and slide of the event jobs.
EVENT_WINDOW = ("30 seconds", "10 seconds")
#: Micro-batch intervals of the directory, socket and event jobs.
FILE_BATCH, SOCKET_BATCH, EVENT_BATCH = "15 seconds", "1 second", "2 seconds"


def batch_end(ts: Column | str, interval: str) -> Column:
    """End of the epoch-aligned ``interval`` that contains ``ts``.

    A timestamp exactly on a boundary starts a new interval, so it is
    labelled with the following boundary.
    """
    return F.window(ts, interval).end


def with_batch_time(df: DataFrame, ts: str, interval: str,
                    name: str = "batch_time") -> DataFrame:
    """Add the tumbling micro-batch label of each row."""
    return df.withColumn(name, batch_end(ts, interval))


def with_sliding_window(df: DataFrame, ts: str, length: str = EVENT_WINDOW[0],
                        slide: str = EVENT_WINDOW[1]) -> DataFrame:
    """One row per input row and window containing it: ``window_start``, ``window_end``."""
    return (df.withColumn("_window", F.window(ts, length, slide))
              .withColumns({"window_start": F.col("_window.start"),
                            "window_end": F.col("_window.end")})
              .drop("_window"))


def representative(order: Sequence[str], payload: Sequence[str]) -> Column:
    """Aggregate that keeps the payload of the row first by ``order``.

    The payload fields all come from that one row, nulls included; ties on
    ``order`` fall to the smallest payload, nulls first.
    """
    return F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload]))


#: Exact type for sums of prices: any two-decimal price adds without rounding.
EXACT_SUM_TYPE = "decimal(38,10)"


def exact_sum_parts(value: Column, name: str) -> list[Column]:
    """Aggregates of a sum that does not depend on the order rows are added in.

    Values below 1e15 that a ``decimal(38,10)`` holds exactly are summed as
    decimals, which 10^13 of them cannot overflow; any other value (too small,
    too large, too many digits) is summed as a double.  :func:`finish_exact_sum` adds the two parts.  Both parts also
    add up across partial results (micro-batches).
    """
    exact = value.try_cast(EXACT_SUM_TYPE)
    fits = exact.isNotNull() & (exact.cast("double") == value) & (F.abs(value) < 1e15)
    return [F.sum(F.when(fits, exact)).alias(f"_{name}_exact"),
            F.sum(F.when(~fits, value)).alias(f"_{name}_rest")]


def exact_sum_columns(name: str) -> list[str]:
    return [f"_{name}_exact", f"_{name}_rest"]


def finish_exact_sum(name: str) -> Column:
    """The double value of an exact sum from its two parts; 0.0 when empty."""
    exact, rest = (F.col(c) for c in exact_sum_columns(name))
    return (F.coalesce(exact.cast("double"), F.lit(0.0))
            + F.coalesce(rest, F.lit(0.0))).alias(name)


def _micros(interval: str) -> Column:
    return F.unix_micros(F.timestamp_seconds(F.lit(0)) + F.expr(f"interval {interval}"))


def _window_starts(ts: str, length: str, slide: str) -> tuple[Column, Column]:
    """Starts of the first and the last window that hold ``ts``, in microseconds."""
    time, step = F.unix_micros(F.col(ts).cast("timestamp")), _micros(slide)
    return _aligned(time - _micros(length), step) + step, _aligned(time, step)


def _aligned(value: Column, size: Column) -> Column:
    return value - F.pmod(value, size)


def _beside_their_windows(rows: DataFrame, first: Column, last: Column, step: Column, keys: Sequence[str]) -> DataFrame:
    """One row per row and window from ``first`` to ``last``, with ``_window_start`` in microseconds.

    Rows of one group are already together.  Each row moves once, with a range
    of 60 windows' starts (twice near a range's end), and not once for each window.
    """
    size = step * 60
    ranges = F.explode(F.sequence(_aligned(first, size), _aligned(last, size), size))
    begin, end = F.greatest(first, F.col("_range")), F.least(last, F.col("_range") + size - step)
    return (rows.withColumn("_range", ranges).repartition("_range", *keys)
            .withColumn("_window_start", F.explode(F.sequence(begin, end, step))))


def pane_aggregate(events: DataFrame, ts: str, keys: Sequence[str], length: str, slide: str,
                   rep_order: Sequence[str], rep_payload: Sequence[str] = ("name", "price", "tags")) -> DataFrame:
    """Partial count, revenue and representative per key and pane: the events that lie in the same windows.

    A pane is stored once and not once for each of its windows, which begin
    every ``slide`` from ``first_start`` to ``last_start``.
    :func:`merge_panes` turns panes, of any number of batches, into windows.
    """
    first, last = _window_starts(ts, length, slide)
    panes = ["first_start", "last_start", *keys]
    needed = dict.fromkeys([*keys, *rep_order, *rep_payload, "revenue"])
    return (events.where(F.col(ts).isNotNull())
            .select(first.alias("first_start"), last.alias("last_start"), *needed)
            .repartition(*panes).groupBy(*panes)
            .agg(F.count(F.lit(1)).alias("count"), *exact_sum_parts(F.col("revenue"), "revenue"),
                 representative(rep_order, rep_payload).alias("rep"))
            .withColumns({"length": _micros(length), "slide": _micros(slide)}))


def merge_panes(panes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``window_start, window_end, *keys, count, revenue, rep`` of all windows of :func:`pane_aggregate` rows."""
    sums = [F.sum(c).alias(c) for c in ("count", *exact_sum_columns("revenue"))]
    beside = _beside_their_windows(panes, F.col("first_start"), F.col("last_start"), F.col("slide"), keys)
    return (beside.groupBy("_range", "_window_start", "length", *keys).agg(*sums, F.min("rep").alias("rep"))
            .select(F.timestamp_micros("_window_start").alias("window_start"),
                    F.timestamp_micros(F.col("_window_start") + F.col("length")).alias("window_end"),
                    *keys, "count", finish_exact_sum("revenue"), "rep"))


def window_aggregate(events: DataFrame, ts: str, keys: Sequence[str],
                     length: str = EVENT_WINDOW[0], slide: str = EVENT_WINDOW[1],
                     revenue: bool = True,
                     rep_order: Sequence[str] | None = None,
                     rep_payload: Sequence[str] = ("name", "price", "tags"),
                     partial_sums: bool = False) -> DataFrame:
    """Count (and revenue, and representative) per sliding window and key.

    Output: ``window_start, window_end, *keys, count[, revenue][, rep]``.
    ``revenue`` needs a ``revenue`` column (see
    :func:`rivulet.operators.events.with_revenue`); ``rep`` is the struct of
    :func:`representative` when ``rep_order`` is given.  Null key parts
    group together.  ``partial_sums=True`` keeps revenue as the two parts of
    :func:`exact_sum_parts`, for merging with later partial results.
    """
    aggs = [F.count(F.lit(1)).alias("count")]
    if revenue:
        aggs += exact_sum_parts(F.col("revenue"), "revenue")
    if rep_order:
        aggs.append(representative(rep_order, rep_payload).alias("rep"))
        needed = dict.fromkeys([ts, *keys, *rep_order, *rep_payload, *(["revenue"] if revenue else [])])
        beside = _beside_their_windows(events.select(*needed).where(F.col(ts).isNotNull()),
                                       *_window_starts(ts, length, slide), _micros(slide), keys)
        partial = (beside
                   .groupBy("_range", "_window_start", *keys)
                   .agg(*aggs)
                   .withColumns({"window_start": F.timestamp_micros("_window_start"),
                                 "window_end": F.timestamp_micros(F.col("_window_start") + _micros(length))}))
    else:
        partial = (events
                   .groupBy(F.window(ts, length, slide).alias("_window"), *keys)
                   .agg(*aggs)
                   .withColumns({"window_start": F.col("_window.start"),
                                 "window_end": F.col("_window.end")}))
    cols = ["window_start", "window_end", *keys, "count"]
    if revenue:
        cols += exact_sum_columns("revenue") if partial_sums else [finish_exact_sum("revenue")]
    if rep_order:
        cols.append("rep")
    return partial.select(*cols)


def unpack_representative(df: DataFrame,
                          payload: Sequence[str] = ("name", "price", "tags")) -> DataFrame:
    """Replace the ``rep`` struct by its payload columns."""
    return df.withColumns({c: F.col(f"rep.{c}") for c in payload}).drop("rep")


def approx_distinct(column: Column | str, lg_k: int = 16):
    """Mergeable distinct-count estimate of the non-null values of ``column``.

    A DataSketches HLL sketch: below a few thousand values it keeps exact
    hash coupons, so small groups are counted exactly; above that its
    relative standard error is 1.04 / sqrt(2^lg_k), 0.4 % at ``lg_k`` 16.
    Sketches merge map side and across micro-batches.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)).cast("double")


def approx_distinct_per_window(events: DataFrame, ts: str, column: str,
                               length: str = EVENT_WINDOW[0],
                               slide: str = EVENT_WINDOW[1],
                               lg_k: int = 16) -> DataFrame:
    """Exact rows and an estimate of distinct non-null ``column`` per window.

    The sketches are merged map side, so a window holding most of the rows
    costs no more than any other.
    """
    return (events
            .groupBy(F.window(ts, length, slide).alias("_window"))
            .agg(F.count(F.lit(1)).alias("events"),
                 approx_distinct(column, lg_k).alias("distinct_est"))
            .select(F.col("_window.start").alias("window_start"),
                    F.col("_window.end").alias("window_end"), "events", "distinct_est"))
