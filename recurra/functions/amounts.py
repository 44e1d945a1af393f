"""Parsing of money amounts stored as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_amount_text(col: Column) -> Column:
    """Keep only the digits and dots of an amount's text: ``'$1,049.50'`` gives ``'1049.50'``."""
    return F.regexp_replace(col.cast("string"), r"[^0-9.]", "")


def parse_amount(col: Column, precision: int = 12, scale: int = 2) -> Column:
    """Parse amount text into ``decimal(precision, scale)``.

    Every character other than ``0-9`` and ``.`` is removed first, so a
    currency sign, a thousands separator and also a minus sign disappear
    (``'$-5.0'`` gives 5.00). Null stays null; text that is then not a number
    (``'abc'``, ``'1.2.3'``) fails the job instead of silently becoming null.
    """
    cleaned = parse_amount_text(col)
    parsed = cleaned.try_cast(f"decimal({precision},{scale})")
    return F.when(
        col.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("amount is not a number: "), col.cast("string"))),
    ).otherwise(parsed).cast(f"decimal({precision},{scale})")
