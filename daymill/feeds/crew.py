"""Process raw responses from the people-in-space API: ``{"number": ..., "people": [...]}``."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    inline_outer,
    lit,
    posexplode,
    struct,
    transform,
    unix_date,
    when,
)
from pyspark.sql.types import ArrayType, LongType, StructType

from daymill.feeds.documents import parse_bodies
from daymill.functions.days import utc_day
from daymill.functions.json_values import (
    is_object_array,
    parse_object_array,
    cast_members,
    cast_json_value,
)
from daymill.operators.columns import compute_once
from daymill.operators.ordering import number_islands


class CrewMember(NamedTuple):
    craft: str
    name: str


class GreetingTables(NamedTuple):
    """Greeting output: ``numbers`` has one row per response, ``sentences`` one per person in each response."""

    numbers: DataFrame
    sentences: DataFrame


CREW_MEMBER_SCHEMA = StructType().add("craft", "string").add("name", "string")
FALLBACK_CREW = tuple(
    CrewMember("Alpha" if seat <= 9 else "Beta", f"Crew {seat}")
    for seat in range(1, 13)
)


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Parse each response body into ``number``, ``people`` and ``fallback_reason``.

    ``number`` and ``people`` are only valid when ``fallback_reason`` is null. The reason is the first
    of ``http_error``, ``bad_json`` and ``missing_key`` that applies. A craft or name that is not a
    JSON string becomes null.
    """
    parsed_df = compute_once(
        parse_bodies(responses_df, ["number", "people"]),
        number=cast_json_value(col("document.number"), LongType()),
        people=parse_object_array(col("document.people"), CREW_MEMBER_SCHEMA.names),
    )
    fallback_reason = (
        when(col("status").isNull() | (col("status") >= 400), "http_error")
        .when(col("document").isNull(), "bad_json")
        .when(col("number").isNull() | ~is_object_array(col("people")), "missing_key")
    )
    people = transform(
        "people", lambda person: struct(*cast_members(person, CREW_MEMBER_SCHEMA))
    )
    return compute_once(parsed_df, people=people, fallback_reason=fallback_reason).drop(
        "document"
    )


def with_fallback(
    responses_df: DataFrame, fallback_crew: Sequence[CrewMember] = FALLBACK_CREW
) -> DataFrame:
    """Return each response's ``number``, ``people`` and ``fallback_reason``, using ``fallback_crew`` if invalid."""
    fallback_structs = [
        struct(lit(member.craft), lit(member.name)) for member in fallback_crew
    ]
    is_valid = col("fallback_reason").isNull()
    return parse_responses(responses_df).select(
        "response_id",
        when(is_valid, col("number")).otherwise(len(fallback_crew)).alias("number"),
        when(is_valid, col("people"))
        .otherwise(array(*fallback_structs).cast(ArrayType(CREW_MEMBER_SCHEMA)))
        .alias("people"),
        "fallback_reason",
    )


def build_crew_greetings(
    responses_df: DataFrame,
    greeting: str = "Hello! :)",
    fallback_crew: Sequence[CrewMember] = FALLBACK_CREW,
) -> GreetingTables:
    """Return each response's headcount and a greeting per person. A null name or craft gives a null greeting."""
    crews_df = with_fallback(responses_df, fallback_crew).withColumn(
        "used_fallback", col("fallback_reason").isNotNull()
    )
    people_df = crews_df.select(
        "response_id", "used_fallback", posexplode("people").alias("index", "person")
    )
    sentence = concat(
        "person.name",
        lit(" is currently in space flying on the "),
        "person.craft",
        lit(f"! {greeting}"),
    )
    person_no = (col("index") + 1).cast("long").alias("person_no")
    return GreetingTables(
        numbers=crews_df.select("response_id", "number", "used_fallback"),
        sentences=people_df.select(
            "response_id", person_no, "used_fallback", sentence.alias("sentence")
        ),
    )


def extract_crew_observations(responses_df: DataFrame) -> DataFrame:
    """Return one row per valid response and distinct pair of non-null ``name`` and ``craft``.

    A valid response with no such pair yields one row with both null, because an empty crew is
    still an observation.
    """

    def is_complete(person: Column) -> Column:
        return person["name"].isNotNull() & person["craft"].isNotNull()

    valid_df = parse_responses(responses_df).filter(col("fallback_reason").isNull())
    return valid_df.select(
        "response_id",
        "fetched_at",
        inline_outer(array_distinct(F.filter("people", is_complete))),
    )


def compute_crew_stays(responses_df: DataFrame) -> DataFrame:
    """Return one row per run of consecutive UTC days on which a person was listed aboard a craft."""
    daily_counts_df = (
        extract_crew_observations(responses_df)
        .filter(col("name").isNotNull())
        .groupBy("name", "craft", utc_day("fetched_at").alias("day"))
        .agg(count("*").alias("responses"))
    )
    epoch_day = unix_date("day")
    return (
        number_islands(
            daily_counts_df, ["name", "craft"], epoch_day, epoch_day, gap=2, name="stay"
        )
        .groupBy("name", "craft", "stay")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.sum("responses").alias("responses"),
        )
        .drop("stay")
    )
