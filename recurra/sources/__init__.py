"""Table schemas, readers and writers."""

from recurra.sources.tables import (
    CLEAN_SCHEMAS,
    INPUT_FILE,
    INPUT_ORDER,
    INPUT_ROW,
    RAW_SCHEMAS,
    Tables,
    drop_input_order,
    read_table,
    table_path,
)

__all__ = [
    "CLEAN_SCHEMAS",
    "INPUT_FILE",
    "INPUT_ORDER",
    "INPUT_ROW",
    "RAW_SCHEMAS",
    "Tables",
    "drop_input_order",
    "read_table",
    "table_path",
]
