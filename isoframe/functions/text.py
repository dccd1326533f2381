"""Column expressions shared by the jobs (all JVM-side built-ins)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_last_suffix(c: Column | str) -> Column:
    """Remove the last ``_`` and what follows it (``catA4_2`` -> ``catA4``)."""
    return F.regexp_replace(col_or_name(c), "_[^_]*$", "")


def product_class(c: Column | str) -> Column:
    """Drop the last space-separated word of a product when it starts upper case.

    ``quinolone resistance protein QnrB`` -> ``quinolone resistance protein``;
    a product without a space, or whose last word starts lower case, is kept.
    """
    return F.regexp_replace(col_or_name(c), " \\p{Lu}[^ ]*$", "")


def py_list_text(arr: Column | str) -> Column:
    """Render an array of strings as a Python list literal.

    Items are single-quoted, or double-quoted when they hold a single quote,
    joined by ``', '`` inside brackets; an empty array gives ``[]`` and NULL
    stays NULL.
    """
    a = col_or_name(arr)
    quoted = F.transform(
        a, lambda x: F.when(F.instr(x, "'") > 0, F.concat(F.lit('"'), x, F.lit('"')))
        .otherwise(F.concat(F.lit("'"), x, F.lit("'"))))
    return F.when(a.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]")))


def double_text(c: Column | str) -> Column:
    """Shortest decimal text of a double that reads back to it (``100.0``, ``99.5``)."""
    return col_or_name(c).cast("double").cast("string")


def genus(c: Column | str) -> Column:
    """Text before the first space (the whole text when there is none)."""
    return F.substring_index(col_or_name(c), " ", 1)


def null_if_equal(c: Column | str, token: str) -> Column:
    x = col_or_name(c)
    return F.when(x == F.lit(token), F.lit(None).cast("string")).otherwise(x)


def null_if_empty(c: Column | str) -> Column:
    x = col_or_name(c)
    return F.when(x == F.lit(""), F.lit(None).cast("string")).otherwise(x)
