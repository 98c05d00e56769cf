"""Field discovery and flattening for JSON envelopes whose schema is not known in advance."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    schema_of_variant,
    to_json,
    when,
)

from daymill.feeds.envelopes import (
    parse_envelopes,
    report_invalid_files,
    explode_records,
)
from daymill.functions.json_values import get_json_type, members
from daymill.session import materialize


def extract_leaf_values(records_df: DataFrame) -> DataFrame:
    """Return ``file_id``, ``record_no``, ``keys``, ``kind`` and ``value`` for every non-object value at any depth.

    Objects are exploded breadth-first. Each level is computed once, and only nested objects are
    passed to the next level. Arrays are treated as leaves.
    """
    objects_df = records_df.select(
        "file_id",
        "record_no",
        array().cast("array<string>").alias("keys"),
        col("record").alias("value"),
    )
    leaf_dfs = []
    while not leaf_dfs or not objects_df.isEmpty():
        exploded_df = objects_df.select(
            "file_id",
            "record_no",
            "keys",
            explode(col("value").cast("map<string,variant>")),
        ).select(
            "file_id",
            "record_no",
            array_append("keys", col("key")).alias("keys"),
            "value",
        )
        exploded_df = materialize(
            exploded_df.withColumn("kind", get_json_type(col("value")))
        )
        leaf_dfs.append(exploded_df.filter(col("kind") != "object"))
        objects_df = exploded_df.filter(col("kind") == "object")
    return reduce(DataFrame.union, leaf_dfs)


def build_field_inventory(files: DataFrame) -> DataFrame:
    """Count the records and files that contain each dotted leaf ``path`` and ``json_type``."""
    leaves_df = extract_leaf_values(explode_records(parse_envelopes(files))).withColumn(
        "path", array_join("keys", ".")
    )
    # Only dotted paths need a distinct count: a record can have both a literal key "a.b" and b nested in a.
    dotted_path_record_no = when(col("path").contains("."), col("record_no"))
    per_file_counts_df = leaves_df.groupBy(
        "path", col("kind").alias("json_type"), "file_id"
    ).agg(
        (
            count_if(dotted_path_record_no.isNull())
            + count_distinct(dotted_path_record_no)
        ).alias("records")
    )
    return per_file_counts_df.groupBy("path", "json_type").agg(
        F.sum("records").alias("record_count"), count("*").alias("file_count")
    )


def flatten_any_layout(files: DataFrame, max_columns: int = 10_000) -> DataFrame:
    """Flatten envelopes to one row per record and one column per leaf path, such as ``home.fix.source``.

    A column is bigint, double, boolean or array<string> if all its values fit that type. Otherwise it
    falls back to string, with arrays serialized as JSON. Colliding names get a suffix such as ``~2``.
    Raises ``ValueError`` if there are more than ``max_columns`` paths; use ``leaf_values`` for such input.
    """
    parsed_df = materialize(parse_envelopes(files).drop("members"))
    report_invalid_files(parsed_df)
    records_df = explode_records(parsed_df)
    variant_type = schema_of_variant("value")
    column_type = (
        when(
            col("kind") == "number",
            when(variant_type == "BIGINT", "bigint").otherwise("double"),
        )
        .when(col("kind") == "boolean", "boolean")
        .when(
            (col("kind") == "array")
            & variant_type.isin("ARRAY<STRING>", "ARRAY<VOID>"),
            "array<string>",
        )
        .when(col("kind") != "null", "string")
    )
    leaf_paths = (
        extract_leaf_values(records_df)
        .groupBy("keys")
        .agg(collect_set(column_type).alias("types"))
        .take(max_columns + 1)
    )
    if len(leaf_paths) > max_columns:
        raise ValueError(
            f"the records have over {max_columns} paths; raise max_columns, or list them with leaf_values"
        )
    used_names = {"file_id", "record_no"}
    columns = [
        _build_leaf_column(path).alias(
            _reserve_unique_name(".".join(path["keys"]), used_names)
        )
        for path in sorted(leaf_paths)
    ]
    return records_df.select("file_id", "record_no", *columns)


def leaf_values(files: DataFrame) -> DataFrame:
    """Return each leaf's ``path``, ``json_type`` and JSON ``value``: the long format of ``flatten_any_layout``."""
    return extract_leaf_values(explode_records(parse_envelopes(files))).select(
        "file_id",
        "record_no",
        array_join("keys", ".").alias("path"),
        col("kind").alias("json_type"),
        to_json("value").alias("value"),
    )


def _build_leaf_column(path: Row) -> Column:
    value = reduce(
        lambda parent, key: members(parent, [key])[key], path["keys"], col("record")
    )
    types = set(path["types"])
    data_type = (
        "double"
        if types == {"bigint", "double"}
        else types.pop() if len(types) == 1 else "string"
    )
    return when(members(value, []).isNull(), value.try_cast(data_type))


def _reserve_unique_name(base_name: str, used_names: set[str]) -> str:
    """Return a unique column name and add it to ``used_names``. Matching is case-insensitive, as in Spark."""
    name, suffix = base_name, 1
    while name.lower() in used_names:
        suffix += 1
        name = f"{base_name}~{suffix}"
    used_names.add(name.lower())
    return name
