import os

import pytest

from martflow.llm.bpe import Encoder, Vocabulary, decode, encode

tokenizers = pytest.importorskip("tokenizers")
PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(PATH)


def test_ids_and_text_match_the_library(odd_docs, no_docs, vocabulary):
    library = tokenizers.Tokenizer.from_file(PATH)
    rows = decode(encode(odd_docs, vocabulary).join(odd_docs.select("words", "text"), "words"), vocabulary).collect()
    assert rows
    for row in rows:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert decode(encode(no_docs, vocabulary), vocabulary).count() == 0


def test_special_tokens_case_and_overlapping_pairs(vocabulary):
    library = tokenizers.Tokenizer.from_file(PATH)
    texts = ["<|endoftext|>a<|startoftext|> b<|endoftext|", "aaaa aaaaa aaaaaaaaaaaaa", "ΣΑΣ İI'LL don't", "ÅÅ Å1234½"]
    found = [list(ids) for ids in Encoder(vocabulary).encode(texts)]
    assert found == [library.encode(t, add_special_tokens=False).ids for t in texts]
