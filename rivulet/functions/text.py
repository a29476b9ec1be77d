"""Column expressions for lines, tokens and text rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_tokens(line: Column) -> Column:
    """Tokens of a line, cut at every U+0020 space, as an array.

    The rules are those of a plain Java ``String.split(" ")``:

    * an empty line gives one empty token;
    * a line of only spaces gives no token;
    * otherwise trailing spaces are dropped and the line is cut at every
      space, so leading and doubled spaces give empty tokens.

    Tabs, carriage returns, no-break and zero-width spaces stay inside
    tokens; nothing is case folded, trimmed or normalised.  ``rtrim``
    removes only U+0020.
    """
    trimmed = F.rtrim(line)
    return (F.when(line == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def split_lines(text: Column) -> Column:
    """Lines of a text cut at every line feed (U+000A only), as an array.

    Every line feed cuts, so a text ending in a line feed has an empty last
    line; carriage returns stay in the line.  A null text gives null.
    """
    return F.split(text, "\n", -1)


def int_text(value: Column) -> Column:
    """A whole number as base-10 text, or the text ``null``."""
    return F.coalesce(value.cast("string"), F.lit("null"))


def double_text(value: Column) -> Column:
    """A double as the shortest text that reads back the same, or ``null``.

    Spark's cast follows the JVM: at least one digit after the point
    (``6.5``, ``0.0``, ``12.0``) and ``d.dddEn`` form when the magnitude is
    at least 10^7 or below 10^-3.
    """
    return F.coalesce(value.cast("string"), F.lit("null"))


def list_text(values: Column) -> Column:
    """``[a, b, c]`` with null elements written ``null``; a null list is ``null``."""
    return F.coalesce(
        F.concat(F.lit("["), F.array_join(values, ", ", "null"), F.lit("]")),
        F.lit("null"))
