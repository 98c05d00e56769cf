"""Predefined corpus queries. Each takes a session and an input directory and processes a full table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    octet_length,
    sha2,
    size,
    transform,
)

from daymill.llm.html.extraction import infer_templates, extract_main_text
from daymill.llm.inputs import read_corpus, read_trusted_ids
from daymill.llm.mixing import assign_cyclic_weights, plan_mix, with_repeat_count
from daymill.llm.near_duplicates import MinHashConfig, find_near_duplicate_groups
from daymill.llm.packing import pack_pieces
from daymill.llm.passages import document_key, find_shared_passages
from daymill.llm.pii.candidates import BASE_PII_KINDS
from daymill.llm.pii.spans import find_personal_data, fit_span_model
from daymill.llm.quality import fit_quality_model, score_quality, compute_text_metrics
from daymill.llm.repeats import remove_duplicate_substrings
from daymill.llm.token_counts import count_tokens
from daymill.llm.token_ids import tokenize_and_chunk
from daymill.llm.warc.pages import archive_pages, list_archived_pages
from daymill.llm.words import null_to_empty, word_count
from daymill.session import make_scratch_path, materialize_as_table

SOURCE_WEIGHTS = (1, 2, 3)
SEQUENCE_TOKENS = 4096
# Smaller gaps in a sequence are not worth splitting a document to fill.
MIN_FILLED_GAP = 32
PACKING_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using two-word shingles and a 0.8 similarity threshold."""
    return find_near_duplicate_groups(
        read_corpus(spark, input_dir), MinHashConfig(shingle_words=2)
    )


def repeated_strings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report per-document statistics for removing duplicate substrings of at least 400 bytes.

    ``n_shared_words`` counts the words in passages of over 50 words that also occur in another
    document, including passages with too few bytes to be removed.
    """
    docs = read_corpus(spark, input_dir)
    n_bytes = octet_length(null_to_empty("text")).cast("long")
    dedup_stats = remove_duplicate_substrings(docs, min_bytes=400).select(
        document_key(),
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )
    n_shared_words = F.sum(col("end") - col("start")).alias("n_shared_words")
    shared_counts = (
        find_shared_passages(docs, min_words=51).groupBy("doc_key").agg(n_shared_words)
    )
    return (
        dedup_stats.join(shared_counts, "doc_key", "left")
        .drop("doc_key")
        .fillna(0, "n_shared_words")
    )


def personal_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the spans matched by the base rules."""

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_corpus(spark, input_dir)
    base_spans = F.filter("spans", lambda span: span.base)
    return find_personal_data(docs, fit_span_model(docs)).select(
        "doc_id",
        *map(count_base_spans, BASE_PII_KINDS),
        sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def archived_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write all pages to WARC files, storing duplicate payloads as revisits, and list the records read back."""
    archive_dir = make_scratch_path(spark, "archives")
    archive_pages(read_corpus(spark, input_dir, "pages"), archive_dir)
    records = list_archived_pages(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def main_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract each page's main text, removing its host's template and other boilerplate."""
    pages = read_corpus(spark, input_dir, "pages")
    extracted = extract_main_text(pages, infer_templates(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return per-document quality metrics and filter decisions, using documents labelled good as the target."""
    docs = read_corpus(spark, input_dir)
    metrics = compute_text_metrics(docs)
    scored = score_quality(
        docs,
        *fit_quality_model(docs, read_trusted_ids(spark, input_dir), measured=metrics),
        measured=metrics,
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored.select("doc_id", *metric_cols, "base_failed", "kept", "score")


def count_document_words(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and ``size`` (word count), materialized so the texts are scanned only once."""
    return materialize_as_table(
        docs.select("doc_id", "source", word_count("text").alias("size")), "sizes"
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix whose source weights cycle through 1, 2, 3."""
    sizes = count_document_words(read_corpus(spark, input_dir))
    plan = plan_mix(sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS))
    sampled_words = (col("size") * col("copies")).alias("taken")
    mixed = with_repeat_count(sizes, plan, carry=["source_size", "target"])
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def chunk_documents(docs: DataFrame) -> DataFrame:
    """Tokenize documents and split the token ids into chunks no longer than one sequence."""
    return tokenize_and_chunk(docs, PACKING_TOKENIZER, EOS_TOKEN_ID, SEQUENCE_TOKENS)


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack document chunks into sequences and return each chunk's token ids, CRC-32 and position."""
    packed = pack_pieces(chunk_documents(docs), SEQUENCE_TOKENS, min_gap=MIN_FILLED_GAP)
    checksum = crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the position of each document chunk after packing the corpus into 4,096-token sequences."""
    return pack_documents(read_corpus(spark, input_dir)).drop("ids")


def token_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each document's bytes and byte-level BPE tokens, and flag documents over 512 tokens."""
    return count_tokens(read_corpus(spark, input_dir), COUNTING_TOKENIZER).select(
        "doc_id",
        octet_length(null_to_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )
