"""CSV exports round-trip exactly, null tokens become null, bad text fails."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from recurra.sources import INPUT_ORDER, RAW_SCHEMAS, Tables
from recurra.sources.files import read_raw, register_tables, to_typed, write_tables
from tests.helpers import frame, spark_rows


@pytest.mark.parametrize("name", ["customers", "subscriptions", "invoices", "usage_events", "support_tickets"])
def test_csv_round_trip_is_exact(spark, data_root, tmp_path, name):
    original = Tables(spark, f"{data_root}/odd").raw(name)
    paths = write_tables({name: original}, str(tmp_path), fmt="csv")
    back = to_typed(read_raw(spark, paths[name], name, with_input_order=False), name)
    assert spark_rows(back) == spark_rows(original)


def test_bad_dates_fail(spark, tmp_path):
    path = tmp_path / "subscriptions.csv"
    path.write_text(
        "subscription_id,customer_id,plan_tier,start_date,end_date,billing_cycle,mrr_amount,status,change_type\n"
        "S1,C1,Starter,2024-13-45,,Monthly,49.00,Active,New\n")
    with pytest.raises(Exception):
        to_typed(read_raw(spark, str(path), "subscriptions"), "subscriptions").collect()


def test_register_tables_for_sql(spark, sf0001):
    t = Tables(spark, sf0001)
    register_tables({"subscriptions": t.raw("subscriptions")})
    n = spark.sql("SELECT COUNT(*) AS n FROM subscriptions WHERE status = 'Active'").collect()[0].n
    assert n == t.raw("subscriptions").where(F.col("status") == "Active").count()
    assert set(RAW_SCHEMAS) >= {"subscriptions"}


def test_columns_are_found_by_name_and_output_can_be_replaced(spark, sf0001, tmp_path):
    original = Tables(spark, sf0001).raw("customers")
    for _ in range(2):
        paths = write_tables({"customers": original.select(*reversed(original.columns))}, str(tmp_path), "csv",
                             mode="overwrite")
    back = to_typed(read_raw(spark, paths["customers"], "customers", with_input_order=False), "customers")
    assert spark_rows(back) == spark_rows(original)
    write_tables({"customers": original.drop("country")}, str(tmp_path), "csv", mode="overwrite")
    with pytest.raises(ValueError, match="country"):
        read_raw(spark, paths["customers"], "customers")


def test_fields_with_line_breaks_quotes_and_empty_text(spark, tmp_path):
    # Made-up company names that a careless reader would split, trim or lose.
    names = ["a,b", 'say "hi"', '"', "two\nlines", "two\r\nlines", "\r", "  padded\t", "é ü", "back\\", "", None, "NA"]
    customers = frame(spark, "customers", [{"customer_id": f"C{k}", "company_name": v} for k, v in enumerate(names)])
    paths = write_tables({"customers": customers}, str(tmp_path), fmt="csv")
    back = read_raw(spark, paths["customers"], "customers", null_tokens=(), with_input_order=False).collect()
    assert {r.customer_id: r.company_name for r in back} == {f"C{k}": v for k, v in enumerate(names)}


def test_compressed_exports_are_smaller_and_read_alike(spark, tmp_path):
    # Made-up names, some over two lines.
    customers = frame(spark, "customers", [{"customer_id": f"C{k}", "company_name": f"two\nlines {k % 7}"}
                                           for k in range(500)]).coalesce(1)
    plain = write_tables({"customers": customers}, str(tmp_path / "plain"), "csv")["customers"]
    packed = write_tables({"customers": customers}, str(tmp_path / "packed"), "csv", compression="gzip")["customers"]
    rows = [[tuple(r)[:-2] for r in read_raw(spark, path, "customers", ()).orderBy(*INPUT_ORDER).collect()]
            for path in (plain, packed)]
    assert rows[0] == rows[1] and len(rows[0]) == 500
    size = [sum(f.stat().st_size for f in Path(path).glob("part-*")) for path in (plain, packed)]
    assert size[1] < size[0] / 3
