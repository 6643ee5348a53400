"""Set-similarity joins: the worked example, exact joins against brute force, LSH precision."""

import itertools
import random

import pytest

from sparkmine.operators import similarity as sim


def memberships(spark, sets):
    rows = [(k, str(m)) for k, members in sets.items() for m in members]
    return spark.createDataFrame(rows, "set_id string, member string")


def brute_jaccard(sets, t):
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        sa, sb = set(sets[a]), set(sets[b])
        j = len(sa & sb) / len(sa | sb)
        if j >= t:
            out[(a, b)] = j
    return out


def test_worked_example(spark):
    sets = {"A": [1, 2, 3], "B": [2, 3, 4], "C": [1, 2, 3], "D": [4, 5]}
    got = {(r.id_1, r.id_2): r.similarity for r in sim.jaccard_pairs(memberships(spark, sets), "set_id", "member", 0.5).collect()}
    assert got == {("A", "B"): 0.5, ("A", "C"): 1.0, ("B", "C"): 0.5}


@pytest.mark.parametrize("large", [False, True])
def test_exact_jaccard_and_overlap_match_brute_force(spark, monkeypatch, large):
    if large:
        monkeypatch.setattr(sim, "LARGE_SET", 3)
    rnd = random.Random(5)
    universe = list(range(30))
    sets = {f"s{i:02d}": rnd.sample(universe[: rnd.randint(8, 30)], rnd.randint(1, 8)) for i in range(40)}
    sets["dup1"] = sets["s01"][:]
    sets["hot"] = universe[:]  # one very large set
    df = memberships(spark, sets).cache()
    for t in (0.3, 0.5, 0.8):
        got = {(r.id_1, r.id_2): r.similarity for r in sim.jaccard_pairs(df, "set_id", "member", t).collect()}
        want = brute_jaccard(sets, t)
        assert got.keys() == want.keys()
        for k in want:
            assert got[k] == pytest.approx(want[k])
    want_overlap = {
        (a, b): len(set(sets[a]) & set(sets[b]))
        for a, b in itertools.combinations(sorted(sets), 2)
        if len(set(sets[a]) & set(sets[b])) >= 3
    }
    got_overlap = {(r.id_1, r.id_2): r.shared for r in sim.overlap_pairs(df, "set_id", "member", 3).collect()}
    assert got_overlap == want_overlap


def test_lsh_has_no_false_positives_and_keeps_equal_sets(spark):
    rnd = random.Random(9)
    sets = {f"s{i:02d}": rnd.sample(range(40), rnd.randint(2, 10)) for i in range(50)}
    sets["copy"] = sets["s03"][:]
    df = memberships(spark, sets)
    got = {(r.id_1, r.id_2): r.similarity for r in sim.lsh_similar_pairs(df, "set_id", "member", 0.5).collect()}
    want = brute_jaccard(sets, 0.5)
    assert set(got) <= set(want)
    assert ("copy", "s03") in got or ("s03", "copy") in got
    for k, v in got.items():
        assert v == pytest.approx(want[k])
    assert len(got) >= 0.9 * len(want)


def test_signatures_are_deterministic(spark):
    df = memberships(spark, {"a": [1, 2, 3], "b": [3, 2, 1]})
    rows = {r.set_id: r.signature for r in sim.minhash_signatures(df, "set_id", "member", n=10, seed=1).collect()}
    assert rows["a"] == rows["b"] and len(rows["a"]) == 10


def test_word_shingles(spark):
    # Made-up review texts, including odd white space and a text too short for any shingle.
    df = spark.createDataFrame([("r1", "  The  cat\\u3000sat on\\n the mat "), ("r2", "too short")], "id string, text string")
    df = df.selectExpr("id", "replace(replace(text, '\\\\u3000', '　'), '\\\\n', '\n') AS text")
    rows = {r.id: r.sh for r in df.select("id", sim.word_shingles("text").alias("sh")).collect()}
    assert rows["r2"] is None
    assert sorted(rows["r1"]) == sorted(["the cat sat", "cat sat on", "sat on the", "on the mat"])


def test_long_text_shingles_match_a_plain_split(spark):
    # Made-up long text with repeated phrases and mixed white space.
    import random

    rnd = random.Random(3)
    vocab = ["Alpha", "beta", "GAMMA", "delta", "épée", "ｆｕｌｌ", "x"]
    words = [rnd.choice(vocab) for _ in range(5000)]
    text = "".join(w + rnd.choice([" ", "  ", "\n", "\t", "　"]) for w in words)
    low = text.lower().split()
    want = sorted({" ".join(low[i:i + 3]) for i in range(len(low) - 2)})
    df = spark.createDataFrame([("r", text)], "id string, text string")
    got = df.select(sim.word_shingles("text").alias("sh")).first().sh
    assert sorted(got) == want
