import datetime as dt
import random

from tidemark.operators.asof import asof_join
from tidemark.operators.ordering import rank_in_group


def _brute(left, right, direction):
    out = {}
    for lid, key, t in left:
        cands = [(rt, v) for k, rt, v in right if k == key and t is not None and
                 (rt <= t if direction == "backward" else rt >= t)]
        if not cands:
            out[lid] = None
        else:
            best = max(cands) if direction == "backward" else min(cands)
            out[lid] = best[1]
    return out


def test_asof_matches_brute_force_across_buckets(spark):
    rng = random.Random(7)
    base = dt.datetime(2026, 1, 1)
    right = {(k, base + dt.timedelta(minutes=rng.randrange(0, 5000))) for k in "ab" for _ in range(60)}
    right = [(k, t, float(i)) for i, (k, t) in enumerate(sorted(right))]
    left = [(i, rng.choice("abc"), base + dt.timedelta(minutes=rng.randrange(-100, 5200))) for i in range(300)]
    left += [(1000, "a", None), (1001, None, base)]
    left += [(2000 + i, k, t) for i, (k, t, _) in enumerate(right[:20])]
    ldf = spark.createDataFrame(left, "lid int, k string, t timestamp")
    rdf = spark.createDataFrame(right, "k string, rt timestamp, v double")
    for direction in ("backward", "forward"):
        got = {r["lid"]: (r["m"]["v"] if r["m"] else None) for r in
               asof_join(ldf, rdf, "k", "t", "rt", ["v"], direction=direction, bucket_seconds=3600, match="m").collect()}
        assert len(got) == len(left)
        assert got == _brute(left, right, direction)


def test_rank_in_group_spans_blocks(spark):
    rows = [(p, o) for p in range(3) for o in range(0, 50, 3 if p else 1)]
    df = spark.createDataFrame(rows, "partition int, offset bigint")
    got = {(r["partition"], r["offset"]): r["n"] for r in rank_in_group(df, "partition", "offset", block=7).collect()}
    expected = {}
    for p in range(3):
        for n, (_, o) in enumerate(sorted(x for x in rows if x[0] == p), start=1):
            expected[(p, o)] = n
    assert got == expected
