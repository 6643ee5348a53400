import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkmine.llm import mixing
from sparkmine.llm.mixing import mix_sources
from sparkmine.llm.partial_matching import score_documents
from sparkmine.llm.quality import SHARPNESS, quality_scores, vote
from sparkmine.llm.simhash import half_edited_fingerprints, within_radius
from sparkmine.llm.top_products import BLOCK_VECTORS, BLOCKS_A_TASK, scaled_vectors, top_products, with_groups
from sparkmine.llm.toxicity import fit, hash_words, with_toxicity


def test_products_equal_brute_force(spark):
    rng = random.Random(1)
    rows = [(i, [rng.choice([-1.5, -0.3, 0.0, 0.25, 0.7]) for _ in range(6)]) for i in range(0, 900, 3)]
    odd = [(1, None), (2, [None, 1.0]), (4, [math.nan] * 6), (5, [math.inf] * 6), rows[7]]
    vectors = scaled_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    want = set()
    for q in whole:
        if q % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
            want |= {(q, k, i, -s) for k, (s, i) in enumerate(scores[:5], 1)}
    assert {tuple(r) for r in top_products(vectors, vectors.where("id % 50 = 0")).collect()} == want
    assert top_products(vectors.limit(0), vectors.limit(0)).collect() == []


def test_uneven_ids_are_dealt_evenly_to_groups(spark):
    size = BLOCK_VECTORS * BLOCKS_A_TASK
    ids = spark.range(4 * size).union(spark.createDataFrame([(1 << 50,)], "id long"))
    vectors = ids.select("id", F.array((F.col("id") % 1009).cast("double")).alias("v"))
    rows, groups = with_groups(vectors)
    sizes = {r.g: r["count"] for r in rows.groupBy("g").count().collect()}
    assert set(sizes) == set(range(groups)) and max(sizes.values()) <= 1.5 * size
    got = top_products(vectors, vectors.where("id = 1"), k=3).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(1008 + 1009 * i, 1008) for i in range(3)]


def test_edited_texts_and_neighbours(spark):
    texts = {1: "one two three", 5: None, 9: "", 12: "ünï çödé 🙂 words", 30: "last words of all"}
    got = {r.doc_id: r for r in half_edited_fingerprints(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    order = sorted(texts, reverse=True)
    for i, following in zip(order, order[1:] + order[:1]):
        a, b = texts[i] or "", texts[following] or ""
        half = len(a) // 2
        assert got[i].edited_sha256 == hashlib.sha256((a[: len(a) - half] + b[:half]).encode()).hexdigest()
        distance = bin(int(got[i].fingerprint, 16) ^ int(got[following].fingerprint, 16)).count("1")
        assert (got[i].n_chars, got[i].near_next) == (len(a), 1 - distance / 64)


def test_all_fingerprints_within_the_radius_are_found(spark):
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(40)}
    prints |= {p ^ sum(1 << b for b in rng.sample(range(64), k)) for p in list(prints) for k in (1, 3, 4)}
    signed = sorted(p - (1 << 64 if p >> 63 else 0) for p in prints)
    want = {(a, b, d) for a in signed for b in signed if a < b and (d := bin((a ^ b) & (1 << 64) - 1).count("1")) <= 3}
    got = within_radius(spark.createDataFrame([(p,) for p in [*signed, None, signed[0]]], "fingerprint long"))
    assert {tuple(r) for r in got.collect()} == want


def test_near_documents_are_counted(spark):
    rng = random.Random(3)
    text = " ".join(f"{rng.getrandbits(40):x}" for _ in range(300))
    texts = [text, text, f"{text} a", f"{text} of", f"b {text}", "", None, *(" ".join(f"{rng.getrandbits(40):x}" for _ in range(20)) for _ in range(20))]
    rows = half_edited_fingerprints(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    want = {i: sum(i != j and (p ^ q).bit_count() <= 3 for j, q in prints.items()) for i, p in prints.items()}
    assert {r.doc_id: r.n_near for r in rows} == want
    assert want[0] >= 4 and want[5] == 1 and want[10] == 0


def test_mixture_meets_its_shares_and_repetition_limit(spark):
    rows = [(i, "a b c d" if i % 3 else "a b", "big" if i < 900 else "small" if i < 990 else None) for i in range(1000)] + [(2000, None, "big"), (2001, "", "empty")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    tokens = {r.source: r.n for r in frame.groupBy("source").agg(F.sum(F.size(F.expr("filter(split(text, ' '), x -> x <> '')"))).alias("n")).collect()}
    drawn = mix_sources(frame, min_entropy=0.9, max_repeats=3.0)
    total = sum(len((t or "").split()) for _, t, _ in rows)
    for r in drawn.groupBy("source").agg(F.sum(F.size(F.split("row.text", " "))).alias("n"), F.first("weight").alias("w"), F.max("pass").alias("p")).collect():
        assert 0 <= r.n - r.w * total < 4 and r.p <= 3 and tokens[r.source]
    assert mix_sources(frame.limit(0)).collect() == []


def test_last_pass_takes_the_first_blocks_of_its_order(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_DOCUMENTS", 5)
    frame = spark.createDataFrame([(i, "a b", "x" if i < 150 else "y") for i in range(200)], "doc_id long, text string, source string")
    drawn = mix_sources(frame, min_entropy=0.99).select("source", "pass", "block", "place").distinct().collect()
    cuts = 0
    for source in "xy":
        passes = {}
        for r in drawn:
            if r.source == source:
                passes.setdefault(r["pass"], {})[r.block] = r.place
        last = passes[max(passes)]
        order = {r.block: r.place for r in spark.range(40).select(F.col("id").alias("block")).select("block", mixing.place(F.lit(max(passes))).alias("place")).collect()}
        known = set(passes[1]) if max(passes) > 1 else set(order)
        left_out = [order[b] for b in known - set(last)]
        assert all(order[b] == at for b, at in last.items())
        if max(passes) > 1:
            cuts += len(left_out)
            assert max(last.values()) < min(left_out, default=math.inf)
    assert cuts


def test_language_model_scores(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(["alpha", "beta", "gamma", "delta"], k=40))) for i in range(60)] + [(100, None), (101, "zq xv jk wy pf gh"), (103, "")]
    held_out = F.col("doc_id") % 7 == 2
    got = {r.doc_id: r for r in score_documents(spark.createDataFrame(rows, "doc_id long, text string"), held_out).collect()}
    learned = [(t or "").split() for i, t in rows if i % 7 != 2]
    counts = {w: sum(t.count(w) for t in learned) for w in {w for t in learned for w in t}}
    n, types = sum(counts.values()) + len(learned), len(counts) + 1
    for i, text in rows:
        words = (text or "").split()
        base = sum(math.log10((counts.get(w, 0) + 1) / (n + types + 1)) for w in words) + math.log10((len(learned) + 1) / (n + types + 1))
        assert got[i].base_score == pytest.approx(base) and got[i].train_tokens == n and got[i].n_tokens == len(words) + 1
        assert got[i].n_known == 1 + sum(w in counts for w in words) and got[i].score < 0
    assert got[2].score / len(rows[2][1]) > 3 * got[101].score / len(rows[61][1])


def test_rare_strings_count_as_much_as_frequent_ones(spark):
    rng = random.Random(7)
    rows = [(i, " ".join(rng.choices(["alpha", "beta", "gamma", "delta", "of", "alphabet"], k=30))) for i in range(40)] + [(100, "zq xv alpha alpha"), (107, None)]
    frame, held_out = spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 7 == 2
    few, all_ = ({r.doc_id: r.score for r in score_documents(frame, held_out, min_share=s).collect()} for s in (0.05, 2.0**-21))
    assert few == pytest.approx(all_) and len(few) == len(rows)


def made_up_labels(spark, marks, label):
    """Made-up documents, of which every fourth carries the marks of label ``label``."""
    rng = random.Random(5)
    rows = []
    for i in range(600):
        words = rng.choices(["plain", "words", "of", "many", "kinds", "and", "sorts"], k=60)
        if i % 4 == 0:
            words = marks(words)
        rows.append((i, " ".join(words), int((i % 4 == 0) == (label == 1))))
    return spark.createDataFrame(rows, "doc_id long, text string, label int")


def test_toxic_words_are_learned_and_empty_texts_scored(spark):
    rows = made_up_labels(spark, lambda w: w[:30] + ["vile"] + w[30:], 1)
    docs = rows.select("doc_id", "text").union(spark.createDataFrame([(-1, None), (-2, "")], "doc_id long, text string"))
    got = with_toxicity(docs, rows, F.col("doc_id") % 5 == 0, label="label").collect()
    assert all((r.toxicity >= 0.5) == (r.doc_id >= 0 and r.doc_id % 4 == 0) for r in got) and len(got) == 602


def test_exchanged_identity_terms_score_alike():
    rng, sets, labels = random.Random(6), [], []
    for i in range(2000):  # made-up labels that are unfair to one group
        toxic, named = i % 2, rng.random() < 0.5
        words = ["vile"] * (toxic and rng.random() < 0.8) + (["women"] if named and toxic else ["men"] if named else []) + ["day"]
        sets.append(np.unique(hash_words(words)))
        labels.append(toxic)
    gaps = []
    for steadiness in (0.0, 10.0):
        words, weights, _ = fit(sets, np.array(labels), steadiness=steadiness)
        women, men = (weights[words == hash_words([w])[0]][0] for w in ("women", "men"))
        gaps.append(abs(women - men))
    assert gaps[1] < 0.2 * gaps[0]


def test_quality_votes(spark):
    rows = made_up_labels(spark, lambda w: [x.upper() + "!!" for x in w], 0)
    got = quality_scores(rows.select("doc_id", "text"), rows, F.col("doc_id") % 5 == 0, label="label").collect()
    assert sum((r.predicted == 1) == (r.doc_id % 4 != 0) for r in got) > 590


def test_equal_texts_have_equal_quality_in_any_order(spark):
    rows = made_up_labels(spark, lambda w: [x.upper() + "!!" for x in w], 0)
    texts = dict(enumerate([r.text for r in rows.orderBy("doc_id").collect()] + ["Buy now", "a", "", "日本"] * 40))
    rng, scores, order = random.Random(8), {}, list(texts.items())
    for _ in range(2):
        rng.shuffle(order)
        docs = spark.createDataFrame(order, "doc_id long, text string")
        for r in quality_scores(docs, rows, F.lit(False), label="label").collect():
            scores.setdefault(texts[r.doc_id], set()).add(r.score)
    assert len(scores) == 604 and all(len(s) == 1 for s in scores.values())


def test_quality_votes_equal_brute_force():
    rng = np.random.default_rng(9)
    known, labels = rng.standard_normal((40, 5)), rng.integers(0, 2, 40)
    known /= np.linalg.norm(known, axis=1, keepdims=True)
    for query in known + 0.1:
        near = sorted(((float(query @ k), label) for k, label in zip(known, labels)), reverse=True)[:7]
        weights = [max(p, 1e-6) ** SHARPNESS for p, _ in near]
        want = sum(w * label for w, (_, label) in zip(weights, near)) / sum(weights)
        assert vote(query[None], known, labels, 7)[0] == pytest.approx(want, abs=1e-6)


def test_quality_with_one_label_or_none(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None), (3, "other")], "doc_id long, text string")
    one = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert [r.score for r in quality_scores(docs, one, F.lit(False)).collect()] == [1.0] * 3
    assert [r.score for r in quality_scores(docs, one.limit(0), F.lit(False)).collect()] == [0.0] * 3
    assert quality_scores(docs.limit(0), one, F.lit(False)).collect() == []


def test_scores_without_anything_to_learn_from(spark):
    frame = spark.createDataFrame([(2, "some text"), (9, None)], "doc_id long, text string")
    got = score_documents(frame, F.lit(True)).collect()
    assert [(r.n_known, r.train_tokens) for r in got] == [(0, 0)] * 2 and all(r.score < 0 for r in got)
    assert score_documents(frame.limit(0), F.lit(True)).collect() == []
    assert half_edited_fingerprints(frame.limit(0)).collect() == []
