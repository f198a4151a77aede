"""Byte-pair encoding against the tokenizers library."""

import os

import numpy as np
import pytest

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")

#: Made-up texts with special tokens, contractions, control and combining characters.
ODD = [None, "", " \n", "Hello  World! it's 123 don't", "a<|endoftext|>B <|startoftext|><|ENDOFTEXT|>", "ΑΣ ΣΑΣ, İstanbul", "é \x1c\x85 x", "日本😀 ½²",
       "word" * 5000, "ab " * 50000, "'s't"]


@pytest.fixture(scope="module")
def file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_encoding_equals_the_library(spark, file):
    from salescast.llm import merges
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(file)
    random = np.random.default_rng(1)
    texts = ODD + ["".join(random.choice(list("aábcE's1 2\n\t<|>.,!ΣσǺ̊é日本😀\x1c endoftx"), random.integers(0, 60))) for _ in range(2000)]
    docs = spark.createDataFrame([(i if i % 9 else None, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids int, lang string")
    want = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    rows = merges.encode_texts(docs, file, decoded=True).collect()
    key = lambda r: (r[0] is not None, r[0] or 0, r[1])
    told = [(i if i % 9 else None, ids, library.decode(ids, skip_special_tokens=False)) for i, ids in enumerate(want)]
    assert sorted((tuple(r) for r in rows), key=key) == sorted(told, key=key)
    assert merges.encode_texts(docs.limit(0), file).count() == 0


def test_forgotten_words_are_encoded_again(file, monkeypatch):
    from salescast.llm import merges

    vocabulary = merges.Merges(file)
    texts = [" ".join(f"w{i * k % 97}x" for i in range(50)) for k in range(20)]
    before = [vocabulary.encode(t).tolist() for t in texts]
    monkeypatch.setattr(merges, "REMEMBERED", 8)
    assert [merges.Merges(file).encode(t).tolist() for t in texts] == before
