"""Pairs of sets with common members against brute force, and what finding them writes."""

import itertools
import os
import random
from collections import defaultdict

import numpy as np
import pytest

from sparkmine.operators import set_blocks
from sparkmine.operators.similarity import jaccard_pairs, lsh_candidates, lsh_similar_pairs, overlap_pairs
from sparkmine.session import checkpoint_root


def stored_bytes(spark) -> int:
    root = checkpoint_root(spark).removeprefix("file:")
    return sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(root) for f in files)


def test_pairs_of_common_members_are_not_stored(spark):
    """1,200 sets with the same three members make 719,400 pairs, of which none is written on the way."""
    rows = spark.range(3600).selectExpr("concat('set ', id % 1200) AS s", "concat('member ', id div 1200) AS m")
    before = stored_bytes(spark)
    assert overlap_pairs(rows, "s", "m", 3).count() == 1200 * 1199 // 2
    assert stored_bytes(spark) - before < 5_000_000


def test_pairs_that_only_share_members_are_not_stored(spark):
    """1,500 sets of 12 of 60 members: most of the 1.1 million pairs meet at a rare member, but few are similar."""
    rnd = random.Random(4)
    sets = {f"s{i}": frozenset(rnd.sample(range(60), 12)) for i in range(1500)}
    rows = spark.createDataFrame([(s, f"m{m}") for s, members in sets.items() for m in members], "s string, m string")
    before = stored_bytes(spark)
    found = {(r.id_1, r.id_2): r.inter for r in jaccard_pairs(rows, "s", "m", 0.5).collect()}
    assert stored_bytes(spark) - before < 3_000_000
    assert found == {(a, b): len(sets[a] & sets[b]) for a, b in itertools.combinations(sorted(sets), 2) if len(sets[a] & sets[b]) >= 8}


def test_sets_that_share_many_buckets_are_stored_once(spark):
    """1,200 sets with the same 30 buckets make 719,400 pairs, of which none is written on the way."""
    banded = spark.range(36_000).selectExpr("concat('set ', id % 1200) AS set_id", "id div 1200 AS band", "7L AS bucket")
    before = stored_bytes(spark)
    assert lsh_candidates(banded).count() == 1200 * 1199 // 2
    assert stored_bytes(spark) - before < 5_000_000


def test_candidates_that_are_not_similar_are_not_stored(spark):
    """Of 1,500 sets of 8 of 24 members, most of the 1.1 million pairs share a bucket, but few are similar."""
    rnd = random.Random(5)
    sets = {f"s{i}": frozenset(rnd.sample(range(24), 8)) for i in range(1500)}
    rows = spark.createDataFrame([(s, f"m{m}") for s, members in sets.items() for m in members], "s string, m string")
    before = stored_bytes(spark)
    found = {(r.id_1, r.id_2): r.similarity for r in lsh_similar_pairs(rows, "s", "m", 0.5).collect()}
    assert stored_bytes(spark) - before < 2_000_000
    similar = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in itertools.combinations(sorted(sets), 2)}
    similar = {pair: s for pair, s in similar.items() if s >= 0.5}
    assert found.items() <= similar.items() and len(found) > 0.99 * len(similar)


def item_weight_of_itself(rated, business: str) -> float:
    """1.1, unless all raters agree."""
    return 1.1 if len({s for (_, b), s in rated.items() if b == business}) > 1 else 0.0


@pytest.mark.parametrize("blocks", [1, 3])
def test_common_members_and_sums_match_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(set_blocks, "block_count", lambda sets: blocks)
    rnd = random.Random(3)
    # Ids beyond the basic plane order differently by UTF-16 units than by bytes.
    names = [f"{c}{i}" for i in range(10) for c in ("a", "é", "～", "\U0001f600")]
    values = {(s, m): float(rnd.randint(-3, 3)) for s in names for m in range(12) if rnd.random() < 0.4}
    rows = spark.createDataFrame([(s, str(m), v) for (s, m), v in values.items()], "set_id string, member string, value double")
    of = defaultdict(dict)
    for (s, m), v in values.items():
        of[s][m] = v
    want = {}
    for a, b in itertools.product(of, of):
        both = [(of[a][m], of[b][m]) for m in of[a].keys() & of[b].keys()]
        if len(both) >= 3:
            want[a, b] = (len(both), sum(x * y for x, y in both), sum(x * x for x, _ in both), sum(y * y for _, y in both))
    once = {(a, b): v[0] for (a, b), v in want.items() if a.encode() < b.encode()}
    assert {(r[0], r[1]): r[2] for r in set_blocks.common_members(rows.drop("value"), 3).collect()} == once
    wanted = rows.where(rows.set_id.isin(names[::3]))
    sums = {"dot": lambda x, y: x * y, "squares_1": lambda x, y: x * x, "squares_2": lambda x, y: y * y}
    found = set_blocks.common_member_sums(wanted, rows, 3, sums).collect()
    assert len(found) == len({(r[0], r[1]) for r in found})
    assert {(r[0], r[1]): tuple(r[2:]) for r in found} == {k: v for k, v in want.items() if k[0] in names[::3]}


def test_sums_in_many_small_parts(monkeypatch):
    rng = np.random.default_rng(1)
    cells = np.flatnonzero(rng.random(30 * 20) < 0.5)
    sets, members, every = cells // 20, cells % 20, np.ones(len(cells), bool)

    def found():
        parts = [np.stack(x) for x in set_blocks._shared(sets, members, None, every, every, 4, [])]
        return np.concatenate(parts, axis=1)

    whole = found()
    monkeypatch.setattr(set_blocks, "AT_ONCE", 70)
    assert np.array_equal(found(), whole)


@pytest.mark.parametrize("rows_of_a_task", [10, 1_000_000])
def test_sums_of_given_pairs(spark, monkeypatch, rows_of_a_task):
    monkeypatch.setattr(set_blocks, "BLOCK_ROWS", rows_of_a_task)
    rnd = random.Random(8)
    left, right = ({(f"{side}{s}", str(m)): float(rnd.randint(1, 5)) for s in range(12) for m in range(15) if rnd.random() < 0.3} for side in "lr")
    frames = [spark.createDataFrame([(s, m, v) for (s, m), v in x.items()], "set_id string, member string, value double") for x in (left, right)]
    pairs = [(f"l{a}", f"r{b}") for a in range(14) for b in range(14) if rnd.random() < 0.4]
    want = {}
    for a, b in pairs:
        both = [(left[a, m], right[b, m]) for m in map(str, range(15)) if (a, m) in left and (b, m) in right]
        if both:
            want[a, b] = (len(both), sum(x * y for x, y in both))
    asked = spark.createDataFrame(pairs + pairs[:5], "id_1 string, id_2 string")
    found = set_blocks.given_pair_sums(asked, *frames, {"dot": lambda x, y: x * y}).collect()
    assert len(found) == len(want) and {(r[0], r[1]): (r[2], r[3]) for r in found} == want
