"""Raw CSV exports in, tables out, and SQL access by name.

Raw exports are headed CSV files, one folder (or file) per table. They are
read with every column as text, so nothing is guessed from the data: tokens
that spreadsheet and dataframe tools treat as missing become null, and
:func:`to_typed` then applies the declared schema, failing on text that is
not a valid date or number instead of silently turning it into null.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType

from recurra.sources.tables import INPUT_FILE, INPUT_ROW, RAW_SCHEMAS

# Text read as missing, the same list pandas' CSV reader treats as NA by default.
NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

_INPUT_BLOCK = "_input_block"

# What an unquoted empty field reads as, to keep it apart from the empty text "". Not a character that text uses.
_NO_VALUE = "\uE000"

CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
               "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def read_raw(spark: SparkSession, path: str, name: str, null_tokens: Iterable[str] = NULL_TOKENS,
             with_input_order: bool = True, multi_line: bool = True) -> DataFrame:
    """Read a headed CSV export of table ``name`` with every column as text.

    Columns are found by their names in the header, in any order; a missing
    one is an error, others are left out. All files of a folder must have the same header.
    Quoted fields may hold commas, quotes and line breaks. Values equal to one of ``null_tokens``
    become null, as do fields left empty without quotes. With ``with_input_order`` the rows carry
    their position in the input: file path, then a number that increases along the file
    (block start and row number within the block's task).

    A record may span lines, so each file is read by one task. If none does,
    ``multi_line=False`` lets Spark split large files.
    """
    df = (spark.read.options(**CSV_OPTIONS).option("multiLine", multi_line).option("enforceSchema", False)
          .option("nullValue", _NO_VALUE).csv(path))
    columns = RAW_SCHEMAS[name].fieldNames()
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    tokens = list(null_tokens)
    df = df.select([F.when(F.col(c).isin(tokens), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)
                    for c in columns] + [F.col("_metadata.file_path").alias(INPUT_FILE),
                                            F.col("_metadata.file_block_start").alias(_INPUT_BLOCK)])
    if with_input_order:
        # monotonically_increasing_id is (task << 33) + row within the task, and
        # one task reads one file split, so block start then row orders the file.
        row_in_split = F.col("_mono").bitwiseAND(F.lit((1 << 33) - 1))
        position = (F.col(_INPUT_BLOCK).cast("decimal(38,0)") * F.lit(1 << 33) + row_in_split)
        df = df.withColumn("_mono", F.monotonically_increasing_id()).withColumn(
            INPUT_ROW, position.cast("decimal(38,0)"))
        return df.drop(_INPUT_BLOCK, "_mono")
    return df.drop(_INPUT_BLOCK, INPUT_FILE)


def _typed(col: F.Column, dtype, name: str) -> F.Column:
    """Cast text to ``dtype``; text that does not parse fails the job."""
    if isinstance(dtype, StringType):
        return col
    if isinstance(dtype, DateType):
        parsed = F.try_to_timestamp(col, F.lit("yyyy-MM-dd")).cast("date")
    elif isinstance(dtype, IntegerType):
        # Whole numbers written as '3.0' are accepted; '3.5' is not a count.
        as_dec = col.try_cast("decimal(20,4)")
        parsed = F.when(as_dec == F.floor(as_dec), as_dec.cast("int"))
    else:
        parsed = col.try_cast(dtype)
    bad = col.isNotNull() & parsed.isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit(f"{name} is not a valid {dtype.simpleString()}: "), col))) \
        .otherwise(parsed).cast(dtype)


def to_typed(raw: DataFrame, name: str, keep_text: Iterable[str] = ("amount_due",)) -> DataFrame:
    """Apply table ``name``'s declared types to a text frame from :func:`read_raw`.

    Columns in ``keep_text`` stay text (amounts that may carry a currency sign
    are parsed by cleaning). Input-order columns pass through.
    """
    keep = set(keep_text)
    cols = []
    for f in RAW_SCHEMAS[name].fields:
        if f.name in keep or isinstance(f.dataType, StringType):
            cols.append(F.col(f.name))
        else:
            cols.append(_typed(F.col(f.name), f.dataType, f.name).alias(f.name))
    extra = [c for c in raw.columns if c in (INPUT_FILE, INPUT_ROW)]
    return raw.select(*cols, *extra)


def write_tables(tables: Mapping[str, DataFrame], out_dir: str, fmt: str = "parquet",
                 mode: str = "errorifexists", compression: str | None = None) -> dict[str, str]:
    """Write each table to ``<out_dir>/<name>.<fmt>``; CSV gets a header row.

    CSV is plain text unless ``compression`` names a codec such as ``gzip``; :func:`read_raw` reads both.

    By default the folders must not exist yet; mode ``overwrite`` lets Spark
    replace the tables of an earlier run.
    """
    paths = {}
    for name, df in tables.items():
        data = df.drop(*[c for c in df.columns if c in (INPUT_FILE, INPUT_ROW)])
        path = f"{out_dir.rstrip('/')}/{name}.{fmt}"
        writer = data.write.mode(mode)
        if compression:
            writer = writer.option("compression", compression)
        if fmt == "csv":
            writer.options(**CSV_OPTIONS).csv(path)
        else:
            writer.format(fmt).save(path)
        paths[name] = path
    return paths


def register_tables(tables: Mapping[str, DataFrame]) -> list[str]:
    """Make tables available to ``spark.sql`` under their names, for this session."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return sorted(tables)
