import pytest
from tokenizers import Tokenizer

from shiplag.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from shiplag.llm.vocabulary import tokenizer_path


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return tokenizer_path(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def byte_library(byte_tokenizer) -> Tokenizer:
    return Tokenizer.from_file(byte_tokenizer)


@pytest.fixture(scope="session")
def word_library(word_tokenizer) -> Tokenizer:
    return Tokenizer.from_file(word_tokenizer)
