import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from aislewise.llm import queries
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import read_rows


@pytest.fixture(scope="session")
def tokenizer():
    return queries.load_corpus_tokenizer()


@pytest.fixture(scope="session")
def library_tokenizer():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE))
    )


@pytest.fixture(scope="session")
def odd_docs(spark):
    return documents(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def corpus_rows(tables_dir) -> list[tuple]:
    return [(row["doc_id"], row["text"]) for row in read_rows(tables_dir, "documents")]
