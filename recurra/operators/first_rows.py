"""First or last row per key.

Implemented as ``row_number() == 1`` over a window; Spark plans this with a
``WindowGroupLimit`` on both sides of the shuffle, so a key that holds a large
share of the rows is reduced to one row per map partition before it moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recurra.sources.tables import INPUT_ORDER

_RN = "_rn"


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep, for every key, the row that sorts first by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def first_in_input_order(df: DataFrame, key: str = "customer_id") -> DataFrame:
    """Each key's first row in input order (file path, then row position).

    ``df`` must carry the input-order columns; they are dropped from the result.
    Null keys are dropped.
    """
    return first_per_key(df.where(F.col(key).isNotNull()), [key],
                         [F.col(c) for c in INPUT_ORDER]).drop(*INPUT_ORDER)


def latest_per_key(df: DataFrame, key: str, date_col: str, tie_col: str) -> DataFrame:
    """Each non-null key's row with the latest ``date_col``, ties by largest ``tie_col``."""
    return first_per_key(df.where(F.col(key).isNotNull()), [key],
                         [F.col(date_col).desc_nulls_last(), F.col(tie_col).desc_nulls_last()])


def earliest_per_key(df: DataFrame, key: str, date_col: str, tie_col: str) -> DataFrame:
    """Each non-null key's row with the earliest ``date_col``, ties by smallest ``tie_col``."""
    return first_per_key(df.where(F.col(key).isNotNull()), [key],
                         [F.col(date_col).asc_nulls_last(), F.col(tie_col).asc_nulls_last()])
