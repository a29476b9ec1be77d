"""Operators over Kafka-shaped message rows: screening, decoding and measures.

Input rows have the public Kafka source schema (``key``, ``value``,
``topic``, ``partition``, ``offset``, ``timestamp``, ``timestampType``);
``value`` may be binary or string.  Every operator is a projection or a
filter, so it works the same on a table and on a stream and never
shuffles.  :func:`screen` keeps the parsed struct and the key list as hidden
columns that the later steps reuse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions import json_events as J
from rivulet.functions.text import int_text

#: Columns that identify a Kafka record.
RECORD_ID = ("topic", "partition", "offset")

_KEYS = "_payload_keys"
_PARSED = "_payload"


def screen(messages: DataFrame) -> DataFrame:
    """Messages plus ``reject_reason`` (null when accepted) and parse columns.

    The hidden columns ``_payload`` and ``_payload_keys`` (filled only where
    they tell more) let :func:`decode` reuse this parse; drop them with
    :func:`public`.  They are produced by one-row ``inline`` generators: a
    filter on ``reject_reason`` cannot be pushed beneath a generator, so a
    payload is not parsed once for the filter and again for the fields.
    """
    text, keys, parsed = J.payload_text(F.col("value")), F.col(_KEYS), F.col(_PARSED)
    first = _once(messages, J.parsed_event(text), _PARSED)
    keyed = _once(first, F.when(J.needs_keys(parsed), J.object_keys(text)), _KEYS)
    final = _once(keyed.withColumnRenamed(_PARSED, "_first"), J.reparsed_event(text, keys, F.col("_first")), _PARSED)
    return final.drop("_first").withColumn("reject_reason", J.reject_reason(F.col("value"), text, keys, parsed))


def _once(rows: DataFrame, value: Column, name: str) -> DataFrame:
    """Add a column that no later step computes again."""
    return rows.select("*", F.inline(F.array(F.struct(value.alias(name)))))


def public(df: DataFrame) -> DataFrame:
    """Drop the hidden parse columns."""
    return df.drop(_KEYS, _PARSED)


def accepted(screened: DataFrame) -> DataFrame:
    """Rows of :func:`screen` whose payload decodes into an event."""
    return screened.where(F.col("reject_reason").isNull())


def rejected(screened: DataFrame) -> DataFrame:
    """Rows of :func:`screen` that cannot be decoded, with their reason."""
    return screened.where(F.col("reject_reason").isNotNull())


def replay(quarantine: DataFrame) -> DataFrame:
    """Quarantined rows screened again, with numbers that were sent as text read as numbers.

    ``reject_reason`` is null where those were the only fault, and :func:`decode`
    then gives the event; other rows keep their reason.  ``value`` stays as sent.
    """
    faulty = F.col("_reason") == "bad_field"
    rows = quarantine.withColumnsRenamed({"value": "_sent", "reject_reason": "_reason"})
    again = screen(_once(rows, F.when(faulty, J.numbers_from_text(J.payload_text(F.col("_sent")))), "value"))
    reason = F.when(faulty, F.col("reject_reason")).otherwise(F.col("_reason"))
    return again.withColumns({"value": F.col("_sent"), "reject_reason": reason}).drop("_sent", "_reason")


def decode(screened: DataFrame, default_price: bool = False) -> DataFrame:
    """Accepted rows with the five typed event fields as columns.

    ``default_price=True`` applies the revenue job's default: a payload
    without a ``price`` key reads 0.0 while an explicit JSON null stays
    null.  Without it an absent price is null, as in the count job.
    """
    rows = accepted(screened)
    price = F.col(f"{_PARSED}.price")
    if default_price:
        price = J.price_with_default(price, F.col(_KEYS))
    return rows.withColumns({
        "id": F.col(f"{_PARSED}.id"),
        "name": F.col(f"{_PARSED}.name"),
        "price": price,
        "tags": F.col(f"{_PARSED}.tags"),
        "time": F.col(f"{_PARSED}.time"),
    })


def decode_messages(messages: DataFrame, default_price: bool = False) -> DataFrame:
    """Screen and decode in one step; the result has no hidden columns."""
    return public(decode(screen(messages), default_price=default_price))


def screened_revenue() -> Column:
    """Revenue of a row of :func:`screen`: its contribution if accepted, else null."""
    price = J.price_with_default(F.col(f"{_PARSED}.price"), F.col(_KEYS))
    return F.when(F.col("reject_reason").isNull(), J.positive_revenue(price))


def with_revenue(events: DataFrame) -> DataFrame:
    """Attach ``count`` 1 and ``revenue``: the price when above 0, else 0.0."""
    return events.withColumns({
        "count": F.lit(1).cast("bigint"),
        "revenue": J.positive_revenue(F.col("price")),
    })


def explode_tags(events: DataFrame) -> DataFrame:
    """One row per tag element with its 1-based ``pos``; order and copies kept."""
    return (events
            .select(*[c for c in events.columns if c != "tags"],
                    F.posexplode("tags").alias("pos", "tag"))
            .withColumn("pos", (F.col("pos") + 1).cast("int")))


def with_composite_keys(events: DataFrame) -> DataFrame:
    """The two legacy text keys: id and time run together, and comma-joined.

    A null part reads ``null``.  The run-together key lets (1, 23) and
    (12, 3) collide, as legacy count-job output did.
    """
    i, t = int_text(F.col("id")), int_text(F.col("time"))
    return events.withColumns({
        "key_plain": F.concat(i, t),
        "key_comma": F.concat(i, F.lit(","), t),
    })
