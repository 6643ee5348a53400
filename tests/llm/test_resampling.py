import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np

from sparkmine.llm.resampling import crc_table, crcs, resample


def test_crcs_of_runs_of_every_length():
    data = np.frombuffer(random.Random(1).randbytes(5000), np.uint8)
    starts, sizes = np.array([0, 9, 9, 100, 7, 4000, 3]), np.array([1, 4, 0, 256, 257, 1000, 4])
    assert crcs(data, starts, sizes, crc_table()).tolist() == [crc32(data[s : s + n].tobytes()) for s, n in zip(starts, sizes)]


def expected(docs, target, longest, percent, buckets=10_000):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [crc32(r.encode()) % buckets for r in runs]

    found = [(i, *features(text)) for i, text in docs]
    s, t = Counter(b for _, _, f in found for b in f), Counter(b for text in target for b in features(text)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    rows = []
    for i, words, f in found:
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, f))
        rows.append((i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), words))
    fit = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: k for k, r in enumerate(fit[: len(fit) * percent // 100], 1)}
    return {(*r[:4], rank.get(r[0])) for r in rows}


def test_resampling_equals_a_plain_computation(spark):
    rng = random.Random(2)
    words = ["alpha", "Beta", "GAMMA", "delta-7", "ünï", "x", "日本語", "É", "long" * 90, "8", "co\x00op"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(60)))) for i in range(300)]
    docs += [(900, None), (901, ""), (902, " \n "), (903, docs[5][1]), (904, "one " * 30_000)]
    target = ["alpha beta beta gamma", None, "", "É x x x ünï"]
    frame = spark.createDataFrame([(*d, "other") for d in docs], "doc_id long, text string, score string")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for longest, percent in ((1, 10), (3, 35)):
        got = resample(frame, wanted, percent=percent, longest_run=longest).collect()
        assert {tuple(r) for r in got} == expected(docs, target, longest, percent)


def test_repeated_rows_and_empty_tables(spark):
    frame = spark.createDataFrame([(1, "a b c d " * 6), (1, "a b c d " * 6), (None, "e f g h " * 6)], "doc_id long, text string")
    got = resample(frame, frame.limit(0), percent=100).collect()
    assert sorted(r["rank"] for r in got) == [1, 2, 3]
    assert resample(frame.limit(0), frame).collect() == []
