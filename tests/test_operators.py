"""Building blocks against plain-Python versions on small made-up rows,
including NULLs, ties and hot groups."""

import random

from pyspark.sql import functions as F

from fieldtally.operators.pairs import pairs_within_groups
from fieldtally.operators.prefix import prefix_over_order
from fieldtally.operators.topk import number_within_groups, top_n_per_group


def _rows(seed, n=400):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        value = None if rnd.random() < 0.05 else float(rnd.randint(-5, 30))
        out.append((i, value, rnd.choice(["a", "b", "hot", "hot", "hot"])))
    return out


def test_prefix_over_order_matches_python(spark):
    data = _rows(1)
    df = spark.createDataFrame(data, "id long, v double, g string")
    got = prefix_over_order(
        df, "v", True, tiebreak=[F.col("id").asc()], sums={"run": F.col("id")},
        peer_maxes={"top_id": F.col("id")}, rank_name="rank", ranges=7,
    ).collect()
    order = sorted(data, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    running, expected = 0, {}
    for pos, (i, v, _) in enumerate(order):
        running += i
        bigger = sum(1 for r in data if r[1] is not None and v is not None and r[1] > v)
        rank = (bigger if v is not None else sum(1 for r in data if r[1] is not None)) + 1
        peers = [r[0] for r in data if (r[1] is None and v is None) or (r[1] is not None and v is not None and r[1] >= v)]
        if v is None:
            peers = [r[0] for r in data]
        expected[i] = (running, rank, max(peers))
    assert {r.id: (r.run, r.rank, r.top_id) for r in got} == expected


def test_top_n_per_group_and_numbering(spark):
    data = _rows(2)
    df = spark.createDataFrame(data, "id long, v double, g string")
    got = top_n_per_group(df, ["g"], [F.col("v").desc_nulls_last(), F.col("id").asc()], 5, salt_buckets=4).collect()
    expected = set()
    for g in {r[2] for r in data}:
        members = sorted((r for r in data if r[2] == g), key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
        expected |= {(g, r[0], pos + 1) for pos, r in enumerate(members[:5])}
    assert {(r.g, r.id, r.position) for r in got} == expected
    numbered = number_within_groups(
        df.where("v IS NOT NULL"), ["g"], F.floor(F.col("v") / 7), [F.col("v").asc(), F.col("id").asc()], "n"
    ).collect()
    for g in {r[2] for r in data}:
        members = sorted((r for r in data if r[2] == g and r[1] is not None), key=lambda r: (r[1], r[0]))
        assert sorted((r.n, r.id) for r in numbered if r.g == g) == [(pos + 1, r[0]) for pos, r in enumerate(members)]


def test_pairs_within_groups_cover_each_pair_once(spark):
    data = [("hub", i) for i in range(40)] + [("small", 1), ("small", 2), ("solo", 3)]
    df = spark.createDataFrame(data, "grp string, item long")
    got = pairs_within_groups(df, "grp", "item", "a", "b", slice_size=7).collect()
    pairs = [(r.grp, r.a, r.b) for r in got]
    assert len(pairs) == len(set(pairs)) == 40 * 39 // 2 + 1
    assert all(a < b for _, a, b in pairs)
