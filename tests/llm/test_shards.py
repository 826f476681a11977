import zlib
from collections import defaultdict

import numpy as np

from cornerman.llm import shards


def plain_jump(key, n):
    """The published loop for one key."""
    b, j = -1, 0
    while j < n:
        b = j
        key = (key * 2862933555777941757 + 1) % 2**64
        j = int((b + 1) * (float(1 << 31) / float((key >> 33) + 1)))
    return b


def test_jump_hash():
    keys = np.random.default_rng(0).integers(0, 2**63, 2000).astype(np.uint64)
    for n in (1, 2, 8, 9, 1000):
        assert shards.jump_hash(keys, n).tolist() == [plain_jump(int(k), n) for k in keys]


def test_documents_are_dealt(spark, corpus, tmp_path):
    rows = [(i, "é" * (i % 7)) for i in range(3000)] + [(None, None), (None, "x"), (5, "again")] * 3
    corpus(*rows).repartition(6).write.parquet(str(tmp_path / "documents.parquet"))
    found = shards.document_shards(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    slots, by_key, moved = defaultdict(list), {}, 0
    for r in found:
        slots[r.shard].append(r.slot)
        assert by_key.setdefault(r.doc_id, (r.shard, r.grown_shard)) == (r.shard, r.grown_shard)
        assert r.grown_shard in (r.shard, 8)
        moved += r.grown_shard == 8
        if r.doc_id not in (None, 5):
            text = ("é" * (r.doc_id % 7)).encode()
            assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text))
    assert set(slots) == set(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 0.07 < moved / len(rows) < 0.16


def test_empty_table(corpus):
    assert shards.deal(corpus().select("doc_id")).collect() == []
