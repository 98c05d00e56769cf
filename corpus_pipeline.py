"""Five-stage pipeline from raw documents to packed training sequences, with Parquet tables between stages.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and fits
any models it needs on its input documents. All stages except the last preserve the input columns.
Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from daymill.llm.inputs import read_corpus, read_trusted_ids
from daymill.llm.mixing import assign_cyclic_weights, resample_documents, plan_mix
from daymill.llm.near_duplicates import drop_near_duplicates
from daymill.llm.pii.spans import fit_span_model, redact
from daymill.llm.quality import fit_quality_model, filter_by_quality
from daymill.llm.queries import SOURCE_WEIGHTS, pack_documents, count_document_words
from daymill.session import materialize_as_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out null, short and repetitive texts, and those that do not resemble the trusted documents."""
    return filter_by_quality(
        docs, *fit_quality_model(docs, read_trusted_ids(spark, sf_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on five-word shingles at a 0.8 similarity threshold, keeping the lowest id per cluster."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if present. No rows are dropped."""
    redacted = redact(docs, fit_span_model(docs))
    return (
        redacted.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match cyclic source weights of 1, 2, 3. Copies keep their id."""
    word_counts = count_document_words(docs)
    return resample_documents(
        docs, plan_mix(word_counts, assign_cyclic_weights(word_counts, SOURCE_WEIGHTS))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each input row, with its token ids and position in a packed sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing intermediate results in the shared directory."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = materialize_as_table(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
