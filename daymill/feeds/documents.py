"""Parse a raw ``body`` into its top-level fields, the first step of every JSON feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from daymill.functions.json_values import members, parse_json_strict
from daymill.operators.columns import compute_once


def parse_bodies(raw_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace ``body`` with ``document``, a struct of ``keys`` that is null unless the body is a single JSON object.

    JSON allows duplicate keys, with the last value taking precedence. Spark only supports this through
    a session-level config, which this function enables as a side effect.
    """
    raw_df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return compute_once(
        raw_df, document=members(parse_json_strict(col("body")), keys)
    ).drop("body")
