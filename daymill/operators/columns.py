"""Column helpers for identifier quoting, expensive expressions and row-level assertions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, raise_error, struct, when
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType


def quoted(name: str) -> str:
    """Quote an identifier with backticks so that dots and other special characters are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def get_orderable_columns(rows: DataFrame) -> list[str]:
    """Return the quoted names of the columns that Spark can always hash and sort."""
    complex_types = ArrayType | MapType | StructType | VariantType
    return [
        quoted(field.name)
        for field in rows.schema
        if not isinstance(field.dataType, complex_types)
    ]


def compute_once(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add or replace columns, evaluating each expensive expression only once.

    Catalyst inlines a projected expression into every downstream filter and lambda that references it.
    Generator output is never inlined, so the columns are passed through a single-row generator.
    """
    passthrough_columns = [quoted(name) for name in rows.columns if name not in columns]
    return rows.withColumns(columns).select(
        *passthrough_columns, inline(array(struct(*columns)))
    )


def assert_rows(rows: DataFrame, condition: Column, message: Column | str) -> DataFrame:
    """Return the rows unchanged, failing the job if it reads a row where ``condition`` is false or null."""
    return rows.filter(when(condition, True).otherwise(raise_error(message).isNull()))
