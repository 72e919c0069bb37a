"""Balanced shards: whole, gapless, contiguous and near equal in bytes."""

import random
import zlib

from fieldtally.llm.sharding import balanced_shards


def test_shards_are_balanced_contiguous_and_gapless(documents):
    rng = random.Random(3)
    rows = [(i * 7, "é" * rng.choice([0, 5, 50, 400])) for i in range(2000)]
    rows += [(14001, None), (14002, "x" * 4000), (None, "no id"), (21, "repeated id")]
    got = balanced_shards(documents(rows), shards=12).collect()
    assert len(got) == len(rows)
    assert {r.law for r in got} == {"bytes"} and {r.grown_shard for r in got} == {None}
    sizes, texts = {}, {}
    for i, t in rows:
        texts.setdefault(i, []).append((len((t or "").encode()) + 16, zlib.crc32((t or "").encode())))
    for r in got:
        assert (r["size"], r.text_crc32) in texts[r.doc_id]
        sizes[r.shard] = sizes.get(r.shard, 0) + r["size"]
    assert sorted(sizes) == list(range(12))
    assert max(sizes.values()) - min(sizes.values()) < 2 * 4016
    order = sorted(got, key=lambda r: (r.shard, r.slot))
    ids = [r.doc_id for r in order]
    assert ids[-1] is None and ids[:-1] == sorted(ids[:-1])
    for shard in sizes:
        assert [r.slot for r in order if r.shard == shard] == list(range(sum(r.shard == shard for r in order)))


def test_few_rows_and_empty_table(documents):
    assert [r.slot for r in balanced_shards(documents([(1, "a")])).collect()] == [0]
    assert balanced_shards(documents([])).collect() == []
