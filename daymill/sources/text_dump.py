r"""The backslash-escaped text format that relational databases use for bulk import and export.

There is no header and no quoting. A null is ``\N``, and the separator, the backslash and control
characters are escaped, so every row is exactly one line.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import StructType

from daymill.operators.columns import compute_once, quoted

# Control characters and their escape sequences.
ESCAPES = {"\n": r"\n", "\r": r"\r", "\t": r"\t", "\b": r"\b", "\f": r"\f", "\v": r"\v"}
NULL = r"\N"


def serialize_dump_lines(rows: DataFrame, separator: str = ",") -> DataFrame:
    """Serialize each row into a single escaped, delimited ``line`` column."""
    escapes = {"\\": "\\\\", separator: "\\" + separator, **ESCAPES}
    fields = [
        _replace_all(col(quoted(name)).cast("string"), escapes) for name in rows.columns
    ]
    return rows.select(
        concat_ws(separator, *[coalesce(field, lit(NULL)) for field in fields]).alias(
            "line"
        )
    )


def parse_dump_lines(
    lines_df: DataFrame, schema: StructType, separator: str = ","
) -> DataFrame:
    """Parse the output of ``serialize_dump_lines`` back into rows with the given schema."""
    unescapes = {
        "\\" + separator: separator,
        **{escaped: character for character, escaped in ESCAPES.items()},
    }
    separator_pattern = re.escape(separator)
    field_pattern = rf"(?s)((?:[^\\{separator_pattern}]++|\\.)*+){separator_pattern}"
    fields_df = compute_once(
        lines_df,
        fields=regexp_extract_all(concat("line", lit(separator)), lit(field_pattern)),
    )

    def unescape(text: Column) -> Column:
        unescaped_parts = transform(
            split(text, r"\\\\"), lambda part: _replace_all(part, unescapes)
        )
        return when(text != NULL, array_join(unescaped_parts, "\\"))

    return fields_df.select(
        *[
            unescape(col("fields")[i]).cast(field.dataType).alias(field.name)
            for i, field in enumerate(schema)
        ]
    )


def write_dump(rows: DataFrame, folder: str, separator: str = ",") -> None:
    """Dump a table as UTF-8 text files in a new folder."""
    serialize_dump_lines(rows, separator).write.text(folder, lineSep="\n")


def read_dump_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a dump into a ``line`` column, without line terminators."""
    return spark.read.text(folder, lineSep="\n").toDF("line")


def _replace_all(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text
