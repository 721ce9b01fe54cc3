"""Text expressions with the semantics of Java string methods.

Spark counts string positions in Unicode code points, as these helpers require.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_dropping_trailing(s: Column, sep: str) -> Column:
    """Split on a literal one-character separator like Java's ``String.split``.

    Inner empty tokens are kept, trailing empty tokens are dropped, ``""`` gives
    ``[""]`` and a string made only of separators gives ``[]``.  A null input
    stays null.
    """
    q = re.escape(sep)
    trimmed = F.regexp_replace(s, F.lit(f"(?:{q})+\\z"), F.lit(""))
    return (
        F.when(s.isNull(), F.lit(None))
        .when(s == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, q, -1))
    )


def drop_leading(s: Column, n: int) -> Column:
    """``s`` without its first ``n`` characters; empty when shorter, null stays null."""
    return F.substr(s, F.lit(n + 1))


def char_at(s: Column, index: int) -> Column:
    """The character at a zero-based position, or ``""`` when the string is shorter."""
    return F.substr(s, F.lit(index + 1), F.lit(1))


def labelled_line(label: str, key: Column, value: Column) -> Column:
    """``[label]: key, value`` with a null key or value written as ``null``."""
    return F.concat(
        F.lit(f"[{label}]: "),
        F.coalesce(key, F.lit("null")),
        F.lit(", "),
        F.coalesce(value, F.lit("null")),
    )
