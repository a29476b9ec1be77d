"""What came before or comes soon after a row, within the group it belongs to.

A group (one account, one topic partition) may hold a large share of all rows,
so no operator here sorts a whole group in one task.  Groups are cut into
ranges of their order, each range is sorted on its own, and one summary row per
range carries over what the ranges before it hold.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from rivulet.operators import windows as W

#: Offsets of a topic partition that one task sorts.
OFFSET_RANGE = 1_000_000


def max_before(rows: DataFrame, by: Sequence[str], order: Sequence[str], value: Column,
               part: Column, out: str) -> DataFrame:
    """Add ``out``: the largest ``value`` among the earlier rows of the same group, or null.

    ``part`` cuts a group into ranges and must rise with ``order``.  Rows that
    are equal in ``order`` count as earlier or later in any order.  Null keys
    are one group, null values are passed over.
    """
    parted = rows.withColumns({"_part": part, "_value": value})
    before = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (parted.groupBy(*by, "_part").agg(F.max("_value").alias("_top"))
               .select(*[F.col(c).alias(f"_{c}") for c in by], F.col("_part").alias("_at"),
                       F.max("_top").over(before).alias("_carried")))
    same = F.col("_part") == F.col("_at")
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    inside = (Window.partitionBy(*by, "_part").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    found = parted.withColumn(out, F.max("_value").over(inside)).join(carried, same)
    return found.withColumn(out, F.greatest(out, "_carried")).select(*rows.columns, out)


def missing_ranges(records: DataFrame) -> DataFrame:
    """Unbroken runs of offsets that a topic partition lacks between its lowest and highest.

    Returns ``topic, partition, first_offset, last_offset, missing``.
    """
    offset = F.col("offset")
    found = max_before(records.select("topic", "partition", "offset"), ["topic", "partition"], ["offset"],
                       offset, F.floor(offset / OFFSET_RANGE), "previous")
    return found.where(offset - F.col("previous") > 1).select(
        "topic", "partition", (F.col("previous") + 1).alias("first_offset"),
        (offset - 1).alias("last_offset"), (offset - F.col("previous") - 1).alias("missing"))


def with_lateness(records: DataFrame) -> DataFrame:
    """Distinct records with ``lateness_us``: how far a lower offset's timestamp lies ahead, 0 if none does.

    Copies of a record (same topic, partition and offset) count once.
    """
    distinct = records.groupBy("topic", "partition", "offset").agg(F.min("timestamp").alias("timestamp"))
    found = max_before(distinct, ["topic", "partition"], ["offset"], F.col("timestamp"),
                       F.floor(F.col("offset") / OFFSET_RANGE), "latest")
    behind = F.unix_micros("latest") - F.unix_micros("timestamp")
    return found.withColumn("lateness_us", F.greatest(F.coalesce(behind, F.lit(0)), F.lit(0))).drop("latest")


def interval(length: timedelta) -> str:
    return f"{length // timedelta(microseconds=1)} microseconds"


def over_nearby(rows: DataFrame, by: Sequence[str], ts: str, length: timedelta, ahead: bool,
                sums: Mapping[str, Column], mins: Mapping[str, Column] | None = None) -> DataFrame:
    """Add sums and least values over the group's rows up to ``length`` away in time.

    Looking back, a row at time t takes in those in (t - length, t]; ``ahead``,
    those in [t, t + length].  Time is cut into ranges of that length, so these
    rows are one end of the own range and one end of the range beside it.  Both
    are running totals: the work does not grow with the rows near each other.
    """
    step = F.expr(f"interval {interval(length)}")
    reach = length // timedelta(microseconds=1) * (-1 if ahead else 1)
    places = F.array(F.struct(F.col("_range").alias("at"), F.unix_micros(ts).alias("time"), F.lit(True).alias("own")),
                     F.struct((F.col("_range") - step if ahead else F.col("_range") + step).alias("at"),
                              (F.unix_micros(ts) + reach).alias("time"), F.lit(False).alias("own")))
    placed = (rows.withColumn("_range", F.window(ts, interval(length)).start)
              .select("*", F.explode(places).alias("_place")))
    group = Window.partitionBy(*by, "_place.at")
    up_to = group.orderBy("_place.time").rangeBetween(Window.unboundedPreceding, 0)
    falling = group.orderBy(F.desc("_place.time"))
    own, beside = ((falling.rangeBetween(Window.unboundedPreceding, 0), up_to) if ahead else
                   (up_to, falling.rangeBetween(Window.unboundedPreceding, -1)))
    is_own, totals = F.col("_place.own"), {}
    for function, values in ((F.sum, sums), (F.min, mins or {})):
        for name, value in values.items():
            totals |= {f"_own_{name}": function(F.when(is_own, value)).over(own),
                       f"_beside_{name}": function(F.when(~is_own, value)).over(beside)}
    found = placed.withColumns(totals).where(is_own)

    def added(name: str) -> Column:
        one, two, kind = F.col(f"_own_{name}"), F.col(f"_beside_{name}"), found.schema[f"_own_{name}"].dataType
        if isinstance(kind, DecimalType):  # a sum of two full-width decimals would lose a digit behind the point
            one, two = (c.cast(DecimalType(kind.precision - 1, kind.scale)) for c in (one, two))
        return F.coalesce(one + two, one, two).alias(name)

    return found.select(*rows.columns, *map(added, sums),
                        *[F.least(f"_own_{name}", f"_beside_{name}").alias(name) for name in mins or {}])


def account_velocity(events: DataFrame, length: timedelta = timedelta(minutes=10)) -> DataFrame:
    """Each event with its account's ``events`` and ``revenue`` over the time up to it.

    ``events`` holds distinct records with ``id``, ``timestamp`` and
    ``revenue``.  Records of one instant are added up first, so an account's
    burst is sorted as few rows.
    """
    instants = events.groupBy("id", "timestamp").agg(
        F.count("*").alias("_n"), *W.exact_sum_parts(F.col("revenue"), "revenue"))
    exact, rest = W.exact_sum_columns("revenue")
    near = over_nearby(instants, ["id"], "timestamp", length, False,
                       {"events": F.col("_n"), "_exact": F.col(exact), "_rest": F.col(rest)})
    totals = near.select("id", "timestamp", "events", F.col("_exact").alias(exact), F.col("_rest").alias(rest))
    return (events.drop("revenue").join(totals, ["id", "timestamp"])
            .withColumn("revenue", W.finish_exact_sum("revenue")).drop(exact, rest))


def followed_by(instants: DataFrame, first: str, then: str, within: timedelta) -> DataFrame:
    """``first`` instants that a ``then`` instant of the same user follows within a time, both ends included.

    ``instants`` holds distinct ``user_id, ts, kind``.  Returns ``user_id, ts``
    with ``first_ts`` and ``followers`` (earliest and number of those that follow).
    """
    follower = F.when(F.col("kind") == then, F.col("ts"))
    near = over_nearby(instants, ["user_id"], "ts", within, True,
                       {"followers": follower.isNotNull().cast("int")}, {"first_ts": follower})
    return near.where((F.col("kind") == first) & (F.col("followers") > 0)).drop("kind")
