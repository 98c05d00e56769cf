"""Mixing sources to target weights by repeating and thinning their documents. Built-in functions only."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    isnull,
    least,
    lit,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from daymill.llm.lookups import with_lookup
from daymill.operators.joins import lookup_join
from daymill.operators.ordering import number_rows
from daymill.session import materialize, make_unique_name


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """``(source, weight)``: the sources in code point order, null last, take the weights of ``cycle`` in turn."""
    sources = number_rows(
        docs.select(isnull("source").alias("is_null"), "source").distinct(),
        ["is_null", "source"],
    )
    weight = get(
        lit([float(weight) for weight in cycle]),
        (col(sources.index) % len(cycle)).cast("int"),
    )
    return sources.rows.select("source", weight.alias("weight"))


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    total: float | None = None,
    max_rate: float = 3.0,
    seeds: Sequence[int] = range(16),
) -> DataFrame:
    """Work out how often to repeat each source, from ``sizes(doc_id, source, size)`` and ``weights(source, weight)``.

    The sources share ``total`` tokens, by default as many as there are, by weight. No target exceeds
    ``max_rate`` times its source's size; the excess goes to the other sources, again by weight. Each
    source gets the one of ``seeds`` whose draws land nearest its target, which matters for sources
    with few documents. ``sizes`` is read twice and only its sums are shuffled.

    Returns ``source``, ``source_size``, ``target``, ``rate`` and ``seed``. Null is a source like any
    other, a null size is 0, and a source without weight or without tokens has the rate 0.
    """
    sizes = sizes.select(
        _null_safe_source_key(), "doc_id", coalesce("size", lit(0)).alias("size")
    )
    weights = weights.groupBy(_null_safe_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    totals = sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources = materialize(totals.join(weights, "key", "left").fillna({"weight": 0.0}))

    ceiling = col("source_size") * float(max_rate)
    target = least(
        ceiling, col("weight") * _solve_tokens_per_weight(sources, ceiling, total)
    )
    rate = least(
        lit(float(max_rate)), coalesce(try_divide(target, "source_size"), lit(0.0))
    )
    rates = sources.select(
        "key", "source_size", target.alias("target"), rate.alias("rate")
    )

    def outcome(seed: int) -> Column:
        seed = lit(seed).cast("long")
        taken = F.sum(col("size") * _copies(col("rate"), seed))
        return struct(F.abs(taken - col("target")).alias("miss"), seed.alias("seed"))

    best_seed = array_min(array(*map(outcome, seeds)))["seed"].alias("seed")
    drawn = (
        lookup_join(sizes, rates, ["key"])
        .groupBy("key", "source_size", "target", "rate")
        .agg(best_seed)
    )
    return drawn.select("key.source", "source_size", "target", "rate", "seed")


def with_repeat_count(
    docs: DataFrame, plan: DataFrame, name: str = "copies", carry: Sequence[str] = ()
) -> DataFrame:
    """Add, as ``name``, how often the mix takes each document, and the plan's columns in ``carry``.

    That is ``floor(rate)`` times, and once more with a probability equal to the rate's fraction. The
    draw is a hash of the seed and ``doc_id``, so reruns and retried tasks agree, and so do rows with
    the same id, null included. A source that the plan lacks is not taken. New columns replace their
    namesakes.
    """
    entry = make_unique_name("plan")
    planned = with_lookup(
        docs,
        _null_safe_source_key(),
        plan.select(_null_safe_source_key(), struct(*plan.columns)),
        entry,
    )
    copies = coalesce(_copies(col(entry)["rate"], col(entry)["seed"]), lit(0))
    return planned.withColumns(
        {**{column: col(entry)[column] for column in carry}, name: copies}
    ).drop(entry)


def resample_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Every row of ``docs``, unchanged, as often as ``with_copies`` says. No rows give no rows."""
    copies = make_unique_name("copies")
    repeats = explode(array_repeat(lit(True), col(copies).cast("int")))
    return (
        with_repeat_count(docs, plan, copies).withColumn(copies, repeats).drop(copies)
    )


def _null_safe_source_key() -> Column:
    """The source in a struct, in which null joins with null."""
    return struct("source").alias("key")


def _copies(rate: Column, seed: Column) -> Column:
    uniform = shiftrightunsigned(xxhash64(seed, col("doc_id")), 11) / float(1 << 53)
    return floor(rate) + (uniform < rate - floor(rate)).cast("long")


def _solve_tokens_per_weight(
    sources: DataFrame, ceiling: Column, total: float | None
) -> float:
    """Raise the level until the sources that are not at their ceiling take all that the others leave."""
    level, open_before = 0.0, None
    while True:
        is_open = col("weight") * level < ceiling
        size, capped, open_weight, open_now = sources.agg(
            F.sum("source_size"),
            F.sum(when(~is_open, ceiling).otherwise(0.0)),
            F.sum(when(is_open, col("weight"))),
            count_if(is_open),
        ).first()
        if not open_weight or open_now == open_before:
            return level
        level = max(level, ((size if total is None else total) - capped) / open_weight)
        open_before = open_now
