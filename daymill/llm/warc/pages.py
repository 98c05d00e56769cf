"""Write crawled pages to WARC files with payload deduplication, and list the archived records."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    map_from_arrays,
    md5,
    regexp_replace,
    sha2,
    when,
)

from daymill.llm.warc.source import read_warc, write_warc
from daymill.llm.words import null_to_empty
from daymill.operators.joins import lookup_join
from daymill.session import materialize_as_table

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def archive_pages(
    pages: DataFrame,
    archive_dir: str,
    crawled_at: datetime | None = None,
    min_revisit_bytes: int = 100,
) -> None:
    """Write one WARC record per row of ``pages(page_id, url, html)``, with the UTF-8 HTML as its payload.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the lowest id is written as a
    response and the others as revisits that refer to it. Only digests are aggregated, so payloads are
    not shuffled as long as the duplicate digests are small enough to broadcast.

    Null HTML becomes an empty payload, and a null URL or id omits that header. A null id is never the
    lowest, and all rows that tie for the lowest id are responses. Empty input produces an empty
    directory. Other columns are not read.
    """
    payload = null_to_empty("html").cast("binary")
    hashed_pages = pages.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("digest")
    )
    by_digest = hashed_pages.filter(length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    duplicate_digests = by_digest.agg(
        F.min("page_id").alias("original"), count("*").alias("pages")
    ).filter(col("pages") > 1)
    is_revisit = col("original").isNotNull() & ~col("original").eqNullSafe(
        col("page_id")
    )
    extra_headers = {
        "Page-ID": col("page_id").cast("string"),
        "WARC-Profile": when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
    }
    records = lookup_join(
        hashed_pages, duplicate_digests.drop("pages"), ["digest"], "left"
    ).select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("page_id").alias("record_id"),
        lit(
            f"{(crawled_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        ).alias("date"),
        col("url").alias("target_uri"),
        concat(lit("sha256:"), "digest").alias("payload_digest"),
        when(is_revisit, _record_id("original")).alias("refers_to"),
        map_from_arrays(lit(list(extra_headers)), array(*extra_headers.values())).alias(
            "headers"
        ),
        lit(200).alias("http_status"),
        lit("text/html; charset=utf-8").alias("http_content_type"),
        when(~is_revisit, col("payload")).alias("payload"),
    )
    write_warc(records, archive_dir)


def list_archived_pages(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return one row per record written by ``archive_pages``, with ``page_id``, ``url``, ``payload_bytes``,
    ``payload_digest``, ``record_type`` and ``refers_to`` (the response's ``page_id``).

    The size and SHA-256 are computed from the payload as read back. Revisits are read without their
    content blocks and take both values from their response, or null if it is not in ``archive_dir``.
    """
    page_cols = [
        col("headers")["page-id"].cast("long").alias("page_id"),
        col("target_uri").alias("url"),
    ]
    payload_stats = [
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
    ]
    responses = read_warc(spark, archive_dir, col("record_type") == "response")
    responses = materialize_as_table(
        responses.select(*page_cols, *payload_stats, "record_type", "record_id"),
        "responses",
    )

    revisits = read_warc(
        spark, archive_dir, col("record_type") == "revisit", payloads=False
    )
    originals = responses.select(
        "record_id",
        "payload_bytes",
        "payload_digest",
        col("page_id").alias("refers_to"),
    )
    revisit_refs = revisits.select(
        *page_cols, "record_type", col("refers_to").alias("record_id")
    )
    resolved_revisits = revisit_refs.join(originals.distinct(), "record_id", "left")
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).drop(
        "record_id"
    )


def _record_id(id_col: str) -> Column:
    """Build a name-based UUID from the page id and digest, so a revisit can reference its response without a lookup."""
    name_hash = md5(concat_ws(":", id_col, "digest"))
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
