import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from daymill.llm.inputs import CORPUS_SCHEMAS
from daymill.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER


@pytest.fixture(scope="session")
def small_texts(small_tables) -> dict[int, str]:
    documents = pq.read_table(f"{small_tables}/documents.parquet")
    return dict(zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist()))


@pytest.fixture
def no_docs(spark) -> DataFrame:
    return spark.createDataFrame([], CORPUS_SCHEMAS["documents"])


@pytest.fixture(scope="session")
def byte_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], COUNTING_TOKENIZER)
    )


@pytest.fixture(scope="session")
def word_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], PACKING_TOKENIZER)
    )
