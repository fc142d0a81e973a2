import os
import random

import pytest

from martflow.llm.byte_bpe import SPLIT, Encoder, decode, encode, read_ranks

tiktoken = pytest.importorskip("tiktoken")


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def ranks(request):
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], request.param))


def library(ranks):
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_ids_and_text_match_the_library(odd_docs, no_docs, ranks):
    expected = library(ranks)
    rows = decode(encode(odd_docs, ranks).join(odd_docs.select("words", "text"), "words"), ranks).collect()
    assert rows
    for row in rows:
        assert row.token_ids == expected.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()
    assert decode(encode(no_docs, ranks), ranks).count() == 0


def test_joined_tokens_and_long_words(ranks):
    """Words made of whole tokens are where the longest match misleads most."""
    rng, encoder, expected = random.Random(8), Encoder(ranks), library(ranks)
    tokens = list(ranks)
    texts = [b"".join(rng.choice(tokens) for _ in range(rng.randint(2, 6))).decode(errors="ignore") for _ in range(3000)]
    texts += ["<|endoftext|>", "a" * 30_001, " " * 3000 + "x", "ab" * 9999, "I'll don'T  \u0085 \x1c 1234½"]
    assert [encoder.encode(text) for text in texts] == [expected.encode_ordinary(text) for text in texts]
