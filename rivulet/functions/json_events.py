"""Column expressions that screen and decode JSON event payloads.

A payload is UTF-8 JSON text whose object may carry five keys, matched
case-sensitively; other keys are ignored and the last occurrence of a
repeated key wins:

========  =========  ================================================
key       type       accepted values
========  =========  ================================================
id        bigint     whole JSON number within signed 64 bits, or null
name      string     anything; non-strings become compact JSON text
price     double     JSON number, or null
tags      array      JSON array, or null; elements as text
time      bigint     whole JSON number within signed 64 bits, or null
========  =========  ================================================

Everything runs on the JVM.  ``from_json`` in PERMISSIVE mode converts the
fields, filling a corrupt record column when one of them does not convert or the
text does not start with one complete JSON object (text after it is ignored).
Only payloads that this leaves open are parsed again for their keys: those
marked corrupt, and those whose price is null or absent.  Non-numeric numbers
and single quotes are switched off, so ``"NaN"`` is not a price.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT_FIELD = "_corrupt_record"

#: The five event fields, in record order.
EVENT_FIELDS = ("id", "name", "price", "tags", "time")

EVENT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("time", T.LongType()),
])

_PARSE_SCHEMA = T.StructType(
    EVENT_SCHEMA.fields + [T.StructField(CORRUPT_FIELD, T.StringType())])

_STRICT = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}
JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD, **_STRICT}

_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

#: Reject reasons, in the order they are tested.
REJECT_REASONS = ("null_payload", "too_short", "malformed", "bad_field")


def payload_text(value: Column) -> Column:
    """The payload as text; binary Kafka values are read as UTF-8."""
    return value.cast("string")


def _begins_object(text: Column) -> Column:
    return F.ltrim(text, F.lit(" \t\r\n")).startswith("{")


def object_keys(text: Column) -> Column:
    """Top-level keys of the leading JSON object, repeated ones included, or null if there is none."""
    return F.when(_begins_object(text), F.map_keys(F.from_json(text, "map<string, string>", _STRICT)))


def parsed_event(text: Column) -> Column:
    """Struct of the event fields and the corrupt-record field; null when no JSON object begins the text.

    Of a repeated key the last value counts, but an earlier one that does not
    convert marks the record as corrupt: see :func:`reparsed_event`.
    """
    return F.when(_begins_object(text), F.from_json(text, _PARSE_SCHEMA, JSON_OPTIONS))


def needs_keys(parsed: Column) -> Column:
    """Whether the keys tell something about a payload that :func:`parsed_event` leaves open."""
    return parsed[CORRUPT_FIELD].isNotNull() | (parsed.isNotNull() & parsed["price"].isNull())


def reparsed_event(text: Column, keys: Column, parsed: Column) -> Column:
    """``parsed``, but where a repeated key may have spoilt it only the last values are converted."""
    last = F.to_json(F.from_json(text, "id variant, name string, price variant, tags variant, time variant", _STRICT))
    spoilt = parsed[CORRUPT_FIELD].isNotNull() & (F.size(F.array_distinct(keys)) < F.size(keys))
    return F.when(spoilt, F.from_json(last, _PARSE_SCHEMA, JSON_OPTIONS)).otherwise(parsed)


def numbers_from_text(text: Column) -> Column:
    """The five fields of a JSON object as a new payload, in which ``id``, ``price`` and ``time`` sent as text are numbers.

    Only text that is a JSON number as a whole is changed; anything else that
    is not a number stays a fault.
    """
    # Read as strings, "12.5" and 12.5 look alike, and the last value of a repeated key counts.
    sent = F.from_json(text, "id string, name string, price string, tags string, time string", _STRICT)

    def number(field: str) -> Column:
        return (F.when(sent[field].isNull(), "null").when(sent[field].rlike(_NUMBER), sent[field])
                .otherwise('""'))

    array = (F.from_json(text, f"tags array<string>, {CORRUPT_FIELD} string", JSON_OPTIONS)[CORRUPT_FIELD].isNull()
             | F.schema_of_variant(F.from_json(text, "tags variant", _STRICT)["tags"]).startswith("ARRAY"))
    tags = F.when(sent["tags"].isNull(), "null").when(array, sent["tags"]).otherwise('""')
    name = F.to_json(F.struct(sent["name"].alias("name")), {"ignoreNullFields": "false"})
    return F.concat(F.lit('{"id":'), number("id"), F.lit(',"price":'), number("price"), F.lit(',"time":'),
                    number("time"), F.lit(',"tags":'), tags, F.lit(","), F.substring(name, 2, 2**31 - 1))


def reject_reason(value: Column, text: Column, keys: Column, parsed: Column) -> Column:
    """First reject reason that applies, or null when the payload is accepted."""
    corrupt = parsed[CORRUPT_FIELD].isNotNull()
    return (F.when(value.isNull(), F.lit("null_payload"))
            .when(F.length(text) < 2, F.lit("too_short"))
            .when(parsed.isNull() | (corrupt & keys.isNull()), F.lit("malformed"))
            .when(corrupt, F.lit("bad_field")))


def has_key(keys: Column, key: str) -> Column:
    """True when the object has a top-level key spelled exactly ``key``."""
    return F.array_contains(keys, key)


def price_with_default(price: Column, keys: Column) -> Column:
    """The revenue job's default: an absent price key reads 0.0, JSON null stays null."""
    return F.when(price.isNotNull() | has_key(keys, "price"), price).otherwise(F.lit(0.0))


def positive_revenue(price: Column) -> Column:
    """Revenue contribution of one event: the price if above 0, else 0.0."""
    return F.when(price > 0, price).otherwise(F.lit(0.0))
