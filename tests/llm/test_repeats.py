import hashlib
import random
import re

from sparkmine.llm.byte_repeats import without_repeated_bytes
from sparkmine.llm.word_repeats import without_repeated_words


def brute_force(sequences, window):
    """For each (id, units) by id: which units a window with an earlier copy covers."""
    seen, out = set(), {}
    for i, units in sorted(sequences, key=lambda x: x[0]):
        gone = [False] * len(units)
        for at in range(len(units) - window + 1):
            w = tuple(units[at : at + window])
            if w in seen:
                gone[at : at + window] = [True] * window
            seen.add(w)
        out[i] = gone
    return out


def made_up_rows(seed):
    """Made-up word sequences with shared passages, long runs of one word, copies and odd texts."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "é", "日本"]
    passages = [" ".join(rng.choices(vocabulary, k=rng.choice([18, 20, 21, 40, 90]))) for _ in range(6)] + ["la " * 45, "a b " * 30]
    rows = [(100, None), (101, ""), (102, " \n "), (103, "x" * 250), (104, "x" * 99)]
    for i in range(50):
        text = ""
        for _ in range(rng.randrange(1, 6)):
            text += rng.choice([rng.choice(passages), " ".join(rng.choices(vocabulary, k=rng.randrange(1, 40)))]) + rng.choice([" ", "\n", "  "])
        rows.append((i, text))
    rows.append((60, rows[20][1]))
    rng.shuffle(rows)
    return rows


def sha(b):
    return hashlib.sha256(b).hexdigest()


def test_removed_bytes_equal_brute_force(spark):
    for seed in range(2):
        rows = made_up_rows(seed)
        data = {i: (t or "").encode() for i, t in rows}
        want = set()
        for i, gone in brute_force(list(data.items()), 100).items():
            spans = len(re.findall("1+", "".join("01"[g] for g in gone)))
            want.add((i, len(gone), sum(gone), spans, sha(bytes(b for b, g in zip(data[i], gone) if not g))))
        got = without_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string"))
        assert {tuple(r) for r in got.collect()} == want


def test_removed_words_equal_brute_force(spark):
    for seed in range(2):
        rows = made_up_rows(seed)
        words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
        want = set()
        for i, gone in brute_force(list(words.items()), 20).items():
            want.add((i, len(gone), sum(gone), sha(" ".join(w for w, g in zip(words[i], gone) if not g).encode())))
        got = without_repeated_words(spark.createDataFrame(rows, "doc_id long, text string"))
        assert {tuple(r) for r in got.collect()} == want


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, at int, found int")
    assert without_repeated_bytes(empty).collect() == [] == without_repeated_words(empty).collect()


def test_a_repeated_id_is_a_document_of_its_own(spark):
    long = " ".join(f"w{i}" for i in range(40))
    rows = [(1, long), (1, "other words " + long), (1, long), (2, long + " end"), (None, long), (3, "short")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    for cut in (without_repeated_words(frame), without_repeated_bytes(frame)):
        got = sorted(((r.doc_id or 9), r[1] - r.n_removed) for r in cut.collect())
        whole = max(n for _, n in got)
        assert [i for i, _ in got] == [1, 1, 1, 2, 3, 9]
        assert sum(n == 0 for i, n in got if i == 1) >= 1 and got[-1] == (9, 0) and whole >= 40
