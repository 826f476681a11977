import random

import numpy as np
import xxhash

from cornerman.llm import simhash


def brute_print(text, size=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\x0b", " ")
    words = [w for w in words.replace("\t", " ").replace("\n", " ").split(" ") if w]
    if not words:
        return 0
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[k : k + size]), seed=42)
        for k in range(max(1, len(words) - size + 1))
    ]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints):
    """Smallest id reachable through fingerprints at most two bits apart."""
    ids = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 2 and ids[j] > ids[i]:
                    ids[j], changed = ids[i], True
    return ids


def test_groups_match_brute_force(spark, corpus):
    rng = random.Random(4)
    vocabulary = [f"w{n}" for n in range(300)]
    texts = [None, "", " \t\n", "ÉCOLE École", "one", "One", "two words", "a b c a b c a b c"]
    for _ in range(12):
        words = rng.choices(vocabulary, k=rng.choice([5, 80, 900]))
        texts.append(" ".join(words))
        for _ in range(rng.randrange(6)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append("  ".join(words))
    texts += texts[-3:] + ["long " * 200_000]
    rows = simhash.near_duplicates(corpus(*enumerate(texts)).withColumnRenamed("lang", "fingerprint")).collect()
    prints = [brute_print(t) for t in texts[:-1]] + [brute_print("long " * 50)]
    expected = brute_components(prints)
    assert len(rows) == len(texts)
    for r in rows:
        assert r.fingerprint & (2**64 - 1) == prints[r.id]
        assert r.component == expected[r.id]


def test_tree_links_find_every_pair():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 6)
    # Several flips of few bits around each base make dense and chained groups.
    prints = np.unique([b ^ (1 << rng.integers(0, 14)) ^ (1 << rng.integers(0, 14)) for b in base for _ in range(60)])
    labels = simhash.tree_links(prints, 2)
    expected = brute_components([int(p) for p in prints])
    assert labels.tolist() == expected


def test_linked_pairs_share_a_shard():
    masks = simhash.block_masks(2)
    rng = random.Random(2)
    for _ in range(500):
        flipped = (1 << rng.randrange(64)) | (1 << rng.randrange(64))
        assert any(flipped & m == 0 for m in masks)


def test_repeated_and_missing_ids(corpus):
    docs = corpus((5, "same text here"), (5, "same text here"), (None, "same text here"), (None, "alone"))
    found = sorted((r.id or 0, r.component or 0) for r in simhash.near_duplicates(docs).collect())
    assert found == [(0, 0), (0, 5), (5, 5), (5, 5)]
    assert simhash.near_duplicates(corpus()).collect() == []
