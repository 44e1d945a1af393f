"""Declared schemas of the raw tables and readers that apply them.

Tables are stored one per folder (or file) named ``<table>.parquet`` under a
base folder. Readers always pass the declared schema, so a file with a
drifted type fails at scan time instead of being silently re-typed, and only
the projected columns are read from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(12, 2)
PERCENT = DecimalType(4, 1)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in fields])


RAW_SCHEMAS: dict[str, StructType] = {
    "customers": _schema(
        ("customer_id", StringType()),
        ("company_name", StringType()),
        ("industry", StringType()),
        ("company_size_band", StringType()),
        ("country", StringType()),
        ("signup_date", DateType()),
        ("acquisition_channel", StringType()),
        ("assigned_csm", StringType()),
    ),
    "subscriptions": _schema(
        ("subscription_id", StringType()),
        ("customer_id", StringType()),
        ("plan_tier", StringType()),
        ("start_date", DateType()),
        ("end_date", DateType()),
        ("billing_cycle", StringType()),
        ("mrr_amount", MONEY),
        ("status", StringType()),
        ("change_type", StringType()),
    ),
    "invoices": _schema(
        ("invoice_id", StringType()),
        ("subscription_id", StringType()),
        ("invoice_date", DateType()),
        ("amount_due", StringType()),
        ("amount_paid", MONEY),
        ("payment_status", StringType()),
        ("discount_pct", PERCENT),
    ),
    "payments": _schema(
        ("payment_id", StringType()),
        ("invoice_id", StringType()),
        ("payment_date", DateType()),
        ("amount", MONEY),
    ),
    "usage_events": _schema(
        ("event_id", StringType()),
        ("customer_id", StringType()),
        ("event_date", DateType()),
        ("feature_used", StringType()),
        ("active_users_count", IntegerType()),
        ("login_count", IntegerType()),
        ("loaded_at", TimestampType()),
    ),
    "support_tickets": _schema(
        ("ticket_id", StringType()),
        ("customer_id", StringType()),
        ("created_date", DateType()),
        ("priority", StringType()),
        ("category", StringType()),
        ("resolution_hours", DoubleType()),
        ("csat_score", IntegerType()),
    ),
    "plan_prices": _schema(
        ("plan_tier", StringType()),
        ("list_price", MONEY),
    ),
}

# Clean tables differ from raw ones only in invoices.amount_due, which is parsed.
CLEAN_SCHEMAS: dict[str, StructType] = dict(RAW_SCHEMAS)
CLEAN_SCHEMAS["invoices"] = StructType(
    [StructField("amount_due", MONEY, True) if f.name == "amount_due" else f
     for f in RAW_SCHEMAS["invoices"].fields]
)

# Columns carrying each row's position in its input: file path, then row index.
INPUT_FILE = "_input_file"
INPUT_ROW = "_input_row"
INPUT_ORDER = [INPUT_FILE, INPUT_ROW]


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, *,
               with_input_order: bool = False, schema: StructType | None = None) -> DataFrame:
    """Read a stored table with its declared schema.

    With ``with_input_order`` the frame gains ``_input_file`` and
    ``_input_row``, taken from Parquet's hidden file metadata, which order rows
    as they appear in the input (file path, then position in the file) however
    the scan is split.
    """
    df = spark.read.schema(schema or RAW_SCHEMAS[name]).parquet(table_path(base_dir, name))
    if with_input_order:
        df = df.select(
            "*",
            F.col("_metadata.file_path").alias(INPUT_FILE),
            F.col("_metadata.row_index").alias(INPUT_ROW),
        )
    return df


def drop_input_order(df: DataFrame) -> DataFrame:
    return df.drop(*INPUT_ORDER)


class Tables:
    """Lazy access to the tables under one base folder.

    ``Tables(spark, base)["customers"]`` reads on first use; frames are plain
    lazy DataFrames, so nothing is scanned until a report runs.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name,
                          with_input_order=(name == "customers"))

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    def ordered(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name, with_input_order=True)
