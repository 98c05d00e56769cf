"""Infer each host's template from all of its pages and use it to extract each page's main text."""

from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lower, regexp_extract, struct
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh32_intdigest

from daymill.llm.html.outline import ROOT_ROLE, parse_outline
from daymill.llm.html.templates import (
    Template,
    Token,
    infer_template,
    extract_article_text,
    extract_page_tokens,
)
from daymill.llm.lookups import with_lookup
from daymill.llm.words import null_to_empty
from daymill.operators.joins import lookup_join
from daymill.session import materialize_as_table, make_unique_name

_SUM_COLUMNS = ("pages", "occurrences", "prose", "vector")
_TOKEN_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "role": pa.int64(),
        "parent": pa.int64(),
        "tag": pa.string(),
        "is_furniture": pa.bool_(),
        **dict.fromkeys(_SUM_COLUMNS, pa.int64()),
    }
)
_TEMPLATE_SCHEMA = pa.schema(
    {"host": pa.string(), **dict.fromkeys(Template._fields, pa.list_(pa.int64()))}
)


def infer_templates(
    pages_df: DataFrame, min_pages: int = 4, min_share: float = 0.2
) -> DataFrame:
    """Return ``host`` and the ``Template`` role lists for each host in ``pages_df(url, html)`` that has a template.

    Occurrence vectors are never materialized. Each page's token counts are multiplied by the page hash, so
    equal vectors give equal sums, which Spark partially aggregates before the shuffle. A host's pages are
    therefore never gathered in one task, however many there are. Only tokens that appear on at least
    ``min_pages`` pages and ``min_share`` of the host's pages are gathered, which is at most
    ``1 / min_share`` times the token count of an average page.
    """

    def infer_host_template(tokens: pa.Table) -> pa.Table:
        template = infer_template(
            map(Token, *(tokens[name].to_pylist() for name in Token._fields))
        )
        return pa.table(
            [tokens["host"][:1], *([sorted(roles)] for roles in template)],
            _TEMPLATE_SCHEMA,
        )

    valid_pages_df = pages_df.select(_extract_host().alias("host"), "html").where(
        (col("host") != "") & (col("html") != "")
    )
    tokens_df = valid_pages_df.mapInArrow(
        _tokenize_batches, from_arrow_schema(_TOKEN_SCHEMA)
    )
    token_totals_df = tokens_df.groupBy(tokens_df.drop(*_SUM_COLUMNS).columns).agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )
    candidates_df = materialize_as_table(
        token_totals_df.where(col("pages") >= min_pages), "tokens"
    )
    page_counts_df = candidates_df.where(col("role") == ROOT_ROLE).select(
        "host", col("pages").alias("host_pages")
    )
    frequent_tokens_df = lookup_join(candidates_df, page_counts_df, ["host"]).where(
        col("pages") >= min_share * col("host_pages")
    )
    return frequent_tokens_df.groupBy("host").applyInArrow(
        infer_host_template, from_arrow_schema(_TEMPLATE_SCHEMA)
    )


def extract_main_text(pages_df: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Add ``text`` to ``pages_df(url, html)``: the article's text blocks in page order, separated by blank lines.

    Null or empty HTML and pages without an article produce an empty string. If the URL is null or the
    host has no template, extraction falls back to the page's own structure. Duplicate rows and other
    columns are preserved; an existing ``text`` column is replaced.
    """

    @arrow_udf("string")
    def extract(htmls: pa.Array, templates: pa.Array) -> pa.Array:
        parsed_templates = (
            Template(*map(frozenset, (template.as_py() or {}).values()))
            for template in templates
        )
        texts = (
            extract_article_text(parse_outline(html.as_py()), template)
            for html, template in zip(htmls, parsed_templates)
        )
        return pa.array(texts, pa.string(), size=len(htmls))

    template_col = make_unique_name("template")
    joined_df = with_lookup(
        pages_df,
        _extract_host(),
        templates_df.select("host", struct(*Template._fields)),
        template_col,
    )
    return joined_df.withColumn(
        "text", extract(null_to_empty("html"), template_col)
    ).drop(template_col)


def _extract_host() -> Column:
    """Extract the lowercase host from the URL, or an empty string if it has none."""
    return lower(
        regexp_extract(
            null_to_empty("url"),
            r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)",
            1,
        )
    )


def _tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pages = (
        (host.as_py(), html.as_py())
        for batch in batches
        for host, html in zip(*batch.columns)
    )
    # Signed page hashes keep the sums well within the 64-bit range.
    parsed_pages = (
        (host, parse_outline(html), xxh32_intdigest(html.encode()) - (1 << 31))
        for host, html in pages
    )
    rows = (
        (host, *token)
        for host, outline, page_hash in parsed_pages
        for token in extract_page_tokens(outline, page_hash)
    )
    for row_batch in batched(rows, 10_000):
        yield pa.record_batch(list(zip(*row_batch)), schema=_TOKEN_SCHEMA)
