import random
import re

from sparkmine.llm import near_duplicates
from sparkmine.llm.near_duplicates import near_duplicate_groups

ALPHABET = [f"w{i}" for i in range(400)]


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = {i: shingle_set(t) for i, t in rows}
    top = {i: i for i in sets}

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and sets[a] and 100 * both >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                top[y] = x
    return {(i, len(sets[i]), find(i), find(i) == i) for i in sets}


def made_up_rows(seed, n=150):
    """Made-up word sequences: new ones, copies, chains of edited copies and odd texts."""
    rng = random.Random(seed)
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "One two"), (4, "one  TWO"), (5, "É é"), (6, "é é"), (7, "one two three")]
    texts = []
    for i in range(8, n):
        if texts and rng.random() < 0.6:
            words = rng.choice(texts).split()
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                words[rng.randrange(len(words))] = rng.choice(ALPHABET)
        else:
            words = rng.choices(ALPHABET, k=rng.choice([4, 6, 30, 80, 200]))
        texts.append(" ".join(words))
        rows.append((i, texts[-1].replace("w1", rng.choice(["w1", "W1"])).replace(" ", rng.choice([" ", "\n", "  "]))))
    rng.shuffle(rows)
    return rows


def test_groups_equal_brute_force(spark):
    for seed in range(2):
        rows = made_up_rows(seed)
        frame = spark.createDataFrame(rows, "doc_id long, text string")
        assert {tuple(r) for r in near_duplicate_groups(frame).collect()} == brute_force(rows)


def test_a_large_bucket_loses_no_link(spark, monkeypatch):
    """Made-up copies of one text with edits, so that many pairs lie close to the threshold."""
    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", 4)
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    rng = random.Random(3)
    text, rows = rng.choices(ALPHABET, k=150), []
    for i in range(70):
        words = list(text)
        for at in rng.sample(range(150), rng.choice([2, 3, 4])):
            words[at] = rng.choice(ALPHABET)
        rows.append((i, " ".join(words)))
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in got.collect()} == brute_force(rows)


def test_empty_table_and_clashing_columns(spark):
    names = "doc_id long, text string, a int, b int, bucket int, component_id int, n_shingles int"
    assert near_duplicate_groups(spark.createDataFrame([], names)).collect() == []
    rows = [(1, "a b c d e f", 0, 0, 0, 0, 0), (2, "a b c d e f", 0, 0, 0, 0, 0), (2, "a b c d e f", 0, 0, 0, 0, 0)]
    got = near_duplicate_groups(spark.createDataFrame(rows, names)).collect()
    assert sorted(map(tuple, got)) == [(1, 2, 1, True), (2, 2, 1, False)]
