import pytest

from scoreloom.llm.pieces import Vocabulary
from scoreloom.llm.token_counts import Tokenizer


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.load()


@pytest.fixture(scope="session")
def corpus(table):
    """Return a factory that builds a documents DataFrame from texts, with ``doc_id`` starting at 0."""
    return lambda texts: table("doc_id bigint, text string", enumerate(texts))
