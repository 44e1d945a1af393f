"""DuckDB SQL that states what some reports return, one ``<report>.sql`` per report.

The SQL reads the raw tables under their own names and uses the default
parameters (``as_of`` 2025-12-31). It is written independently of the
Spark plans, so comparing the two checks both against the report's
definition.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(input_order: bool = False) -> dict[str, str]:
    """Report name to DuckDB SQL text.

    With ``input_order`` the result holds instead the SQL of reports that take
    a customer's first row in input order; it expects the ``customers`` view
    to carry each row's position as ``file_row_number``.
    """
    folder = resources.files("recurra.plans") / "sql"
    if input_order:
        folder = folder / "input_order"
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
