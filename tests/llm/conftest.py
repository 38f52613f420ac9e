import pytest

from cardsieve.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from cardsieve.llm.tokenizing import SharedTokenizer


@pytest.fixture(scope="session")
def byte_tokenizer(spark):
    return SharedTokenizer.load(spark, BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer(spark):
    return SharedTokenizer.load(spark, WORD_TOKENIZER)
