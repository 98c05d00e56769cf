"""Small synthetic test corpora."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.llm.by_hand import prose

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Ünïcödé İstanbul ΣΟΦΟΣ 漢字かな 👩‍👩‍👧 é a b c \x1c \x85 \0 end",
    "it's  they'll\n\n\n  x\r\ny \n<|endoftext|> a<|endoftext|>\n\n<|endoftext|><|startoftext|> <b> 1234567 !!! ",
    "a" * 5001,
    "same line\n" * 300,
    prose("long", 60_000),
]


def make_docs_df(spark: SparkSession, texts: list, *extra_columns: str) -> DataFrame:
    """Create documents from texts (numbered from 0) or (ID, text) pairs, with extra columns set to ``"own"``."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string")
    return docs_df.select("*", *(lit("own").alias(name) for name in extra_columns))


def collect_sorted_by_id(df: DataFrame) -> list:
    """Collect the rows and sort them by the first column, nulls last."""
    return sorted(df.collect(), key=lambda row: (row[0] is None, row[0] or 0))
