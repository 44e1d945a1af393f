"""Comparison helpers for test results."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def frame(spark, name, rows):
    """Made-up rows of table ``name``, given as dicts of the columns that matter."""
    from recurra.sources import RAW_SCHEMAS

    def value(v):
        if isinstance(v, float):
            return Decimal(str(v))
        return dt.date.fromisoformat(v) if isinstance(v, str) and len(v) == 10 and v[4] == v[7] == "-" else v
    schema = RAW_SCHEMAS[name]
    return spark.createDataFrame([tuple(value(r.get(f)) for f in schema.fieldNames()) for r in rows], schema)


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, Decimal)):
        f = float(v)
        return None if math.isnan(f) else round(f, 6)
    if isinstance(v, int):
        return round(float(v), 6)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def rows_of(values):
    out = [tuple(norm(v) for v in r) for r in values]
    return sorted(out, key=_key)


def spark_rows(df):
    return rows_of([tuple(r) for r in df.collect()])


def duck_rows(sql: str, base_dir: str, tables=("customers", "subscriptions", "invoices", "usage_events",
                                                "support_tickets", "plan_prices", "payments"), row_numbers: bool = False):
    """Run reference SQL in DuckDB over the tables under ``base_dir``.

    With ``row_numbers`` the ``customers`` view also carries each row's
    position in its file as ``file_row_number``.
    """
    import duckdb

    con = duckdb.connect()
    for t in tables:
        extra = ", file_row_number = true" if (row_numbers and t == "customers") else ""
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet'{extra})")
    return rows_of(con.execute(sql).fetchall())
