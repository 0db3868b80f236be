"""Column expressions shared by the operators. All of them run inside the JVM.

The text normalization and rounding functions accept a column name or any SQL expression. Each
parses a single expression, which is much faster than building it with Column API calls from Python.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value
