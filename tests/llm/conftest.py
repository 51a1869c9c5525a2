import os

import pytest

from stocktake.llm.exact_dedup import read_table


@pytest.fixture(scope="session")
def vocabularies() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def documents(spark, odd_dir):
    """Documents with null texts and repeated rows."""
    return read_table(spark, odd_dir, "documents").cache()


@pytest.fixture(scope="session")
def made(spark):
    """Builds a table of documents from texts; the ids count from 0."""
    def build(texts, **extra):
        rows = [(k, text, *(v[k] for v in extra.values())) for k, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string" + "".join(f", {name} string" for name in extra))

    return build
