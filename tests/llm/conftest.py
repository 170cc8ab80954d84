import base64

import pytest
import tiktoken

from txrisk.llm.vocabulary import PRE_TOKENIZER_PATTERN, ByteVocabulary


@pytest.fixture(scope="session")
def vocabulary() -> ByteVocabulary:
    return ByteVocabulary.load()


@pytest.fixture(scope="session")
def encode_whole(vocabulary):
    """Return a reference tiktoken encoder that converts a whole text to token ids."""
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocabulary.ranks.splitlines())
    }
    return tiktoken.Encoding(
        "whole", pat_str=PRE_TOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary
