import hashlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cornerman.llm import bpe

TEXTS = [
    "Hello, it's 42 ÀÉ wörld</w>  x<|endoftext|>y",
    "",
    " \n\t ",
    None,
    "á İ ẞ 😀ﬁ ΑΣ σς ΟΔΟΣ",
    "aaaaaaaaaaaaaaaaa hhhhhhhhhhh !!!!!!!! ...... -----",
    "\x00\x1c\x85 中文字符 हिन्दी ①② \U00010d50 ⸯ",
    "thethethethe" * 400,
    "word " * 5000,
]


@pytest.fixture(scope="module")
def path():
    return bpe.tokenizer_file("word_bpe_49k.json")


def expected(path, text):
    lib = Tokenizer.from_file(path)
    ids = lib.encode(text or "", add_special_tokens=False).ids
    return ids, lib.decode(ids, skip_special_tokens=False)


def test_same_ids_and_text_as_the_library(spark, corpus, path):
    docs = corpus(*enumerate(TEXTS)).withColumnRenamed("lang", "token_ids")
    rows = bpe.with_tokens(docs, path).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        ids, text = expected(path, TEXTS[r.doc_id])
        assert np.frombuffer(r.token_ids, "<u4").tolist() == ids
        assert r.decoded_text == text


def test_digests(spark, corpus, path):
    docs = corpus(*enumerate(TEXTS), (None, "no id"))
    for r in bpe.token_digests(docs, path).collect():
        ids, text = expected(path, "no id" if r.doc_id is None else TEXTS[r.doc_id])
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_empty_table(corpus, path):
    assert bpe.token_digests(corpus(), path).collect() == []


def test_automaton_follows_merge_order():
    vocab = {t: i for i, t in enumerate(["a", "b", "c", "ab", "bc", "aa", "abc"])}
    merges = ["b c", "a b", "a a", "ab c"]
    auto = bpe.TokenAutomaton(vocab, merges)

    def merged(word):
        """Applies the merges one by one, from the left."""
        parts = list(word)
        for m in merges:
            left, right = m.split()
            k = 0
            while k + 1 < len(parts):
                if (parts[k], parts[k + 1]) == (left, right):
                    parts[k : k + 2] = [left + right]
                k += 1
        return parts

    labels = {i: t for t, i in vocab.items()}
    words = [""]
    for _ in range(7):
        words = [w + c for w in words for c in "abc"]
        for w in words:
            assert [labels[i] for i in auto.encode(w)] == merged(w), w
