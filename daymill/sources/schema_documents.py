"""Schema documents: JSON lists of ``{name, type, mode}`` that define the schema of a CSV file."""

import json
from collections.abc import Mapping, Sequence
from importlib import resources

from pyspark.sql import SparkSession
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Maps schema document type names to Spark types. Geography is stored as well-known text (WKT).
FIELD_TYPES = {
    "STRING": StringType(),
    "INTEGER": LongType(),
    "FLOAT": DoubleType(),
    "NUMERIC": DecimalType(38, 9),
    "BOOLEAN": BooleanType(),
    "DATE": DateType(),
    "TIMESTAMP": TimestampType(),
    "GEOGRAPHY": StringType(),
}
FIELD_MODES = ("NULLABLE", "REQUIRED")


def parse_schema(document: str | Sequence[Mapping[str, str]]) -> StructType:
    """Parse a schema document given as JSON text or a sequence of mappings. Required fields are not nullable."""
    fields = []
    for field_spec in json.loads(document) if isinstance(document, str) else document:
        name = field_spec["name"]
        type_name = field_spec["type"].upper()
        mode = field_spec.get("mode", "NULLABLE").upper()
        if type_name not in FIELD_TYPES or mode not in FIELD_MODES:
            raise ValueError(
                f"field {name} has an unsupported type or mode: {type_name}, {mode}"
            )
        fields.append(
            StructField(name, FIELD_TYPES[type_name], nullable=mode == "NULLABLE")
        )
    return StructType(fields)


def load_bundled_schema(name: str) -> StructType:
    """Load the schema bundled with the library for ``trips``, ``stations`` or ``regions``."""
    return parse_schema(
        (resources.files(__package__) / "schemas" / f"{name}.json").read_text("utf-8")
    )


def load_schema(spark: SparkSession, path: str) -> StructType:
    """Load the schema document at ``path`` from any Hadoop-compatible file system."""
    return parse_schema(spark.read.text(path, wholetext=True).first()[0])
