"""Sessions of activity: an account's events without a pause longer than a gap.

Events are first added up per account and minute.  These cells merge across
micro-batches, whatever order events arrive in, and a late event that bridges
two sessions joins them.  Sessions are then read off the cells, of which an
account has at most 1,440 a day, however many events it sends.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators import windows as W
from rivulet.operators.ordered import interval

#: Length of a cell, and so the shortest gap.
CELL = "1 minute"
GAP = timedelta(minutes=10)
#: Steps from looking to buying, as event names.
FUNNEL = ("page_view", "add_to_cart", "checkout", "purchase")


def session_cells(events: DataFrame) -> DataFrame:
    """``id, cell, first, last, events`` and the parts of the revenue sum of every account and minute.

    Events without an ``id`` belong to no session.
    """
    return (events.where("id is not null")
            .groupBy("id", F.window("timestamp", CELL).start.alias("cell"))
            .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count("*").alias("events"),
                 *W.exact_sum_parts(F.col("revenue"), "revenue")))


def with_session(cells: DataFrame, gap: timedelta = GAP) -> DataFrame:
    """Add ``session_start`` to every cell; a pause of exactly ``gap`` does not end a session."""
    if gap < timedelta(minutes=1):
        raise ValueError("a gap shorter than a cell cannot be told")
    by_time = Window.partitionBy("id").orderBy("cell")
    pause_ends = F.lag("last").over(by_time) + F.expr(f"interval {interval(gap)}")
    begins = F.when(pause_ends.isNull() | (F.col("first") > pause_ends), F.col("first"))
    return (cells.withColumn("_begins", begins)
            .withColumn("session_start", F.last("_begins", ignorenulls=True).over(
                by_time.rowsBetween(Window.unboundedPreceding, 0))).drop("_begins"))


def sessions(cells: DataFrame, gap: timedelta = GAP) -> DataFrame:
    """One row per session: ``id, session_start, session_end, events, revenue``."""
    exact, rest = W.exact_sum_columns("revenue")
    return (with_session(cells, gap).groupBy("id", "session_start")
            .agg(F.max("last").alias("session_end"), F.sum("events").alias("events"),
                 F.sum(exact).alias(exact), F.sum(rest).alias(rest))
            .select("id", "session_start", "session_end", "events", W.finish_exact_sum("revenue")))


def funnel(events: DataFrame, steps: Sequence[str] = FUNNEL, gap: timedelta = GAP) -> DataFrame:
    """Sessions that reach each step, by the hour in which they start.

    A session reaches a step if it holds events of all steps up to it, one after
    another.  Returns ``hour, step`` (from 1), ``name`` and ``sessions``, also where
    that is 0.  ``events`` is read twice, so pass a stored table.
    """
    placed = with_session(session_cells(events), gap).select("id", "cell", "session_start").checkpoint()
    order = F.struct("timestamp", "topic", "partition", "offset")
    wanted = (events.where(F.col("name").isin(*steps))
              .select("id", "name", order.alias("at"), F.window("timestamp", CELL).start.alias("cell"))
              .join(placed, ["id", "cell"]).select("id", "session_start", "name", "at").checkpoint())
    starts = placed.select("id", "session_start").distinct()
    hour = F.window("session_start", "1 hour").start.alias("hour")
    named = F.array(*[F.struct(F.lit(i).alias("step"), F.lit(n).alias("name")) for i, n in enumerate(steps, 1)])
    counts = starts.select(hour).distinct().select("hour", F.inline(named))
    reached, by_step = None, []
    for step, name in enumerate(steps, 1):
        here = wanted.where(F.col("name") == name)
        if reached is not None:
            here = here.join(reached, ["id", "session_start"]).where("at > reached")
        reached = here.groupBy("id", "session_start").agg(F.min("at").alias("reached")).checkpoint()
        by_step.append(reached.groupBy(hour).agg(F.count("*").alias("sessions")).withColumn("step", F.lit(step)))
    found = by_step[0]
    for more in by_step[1:]:
        found = found.unionByName(more)
    return counts.join(found, ["hour", "step"], "left").select(
        "hour", "step", "name", F.coalesce("sessions", F.lit(0)).alias("sessions"))
