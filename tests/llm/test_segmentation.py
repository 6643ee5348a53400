import hashlib
import os
from collections import Counter
from math import exp

import numpy as np

from sparkmine.llm.jobs import sampled_segmentations_job
from sparkmine.llm.segmentation import decode, read_pieces, sampled_segmentations


def test_pieces_decode_to_the_text_and_samples_differ(spark):
    rows = [(1, None), (2, ""), (3, "a"), (4, " two  spaces\n\tand lines \n"), (5, "日本語 ünï 🙂" * 30), (6, "x" * 500), (7, "the end " * 300), (7, "again")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = decode(sampled_segmentations(frame, samples=4)).collect()
    assert {(r.doc_id, r.text) for r in got} == {(i, t or "") for i, t in rows}
    paths = Counter((r.doc_id, r.text, tuple(r.pieces)) for r in got)
    assert set(paths.values()) == {1}
    assert sum(r.doc_id == 7 for r in got) == 8
    assert all(0 < r.inclusion <= 1 for r in got)
    assert sampled_segmentations(frame.limit(0)).collect() == []


def test_samples_follow_the_probabilities_without_replacement(spark):
    frame = spark.range(6000).selectExpr("id as doc_id", "' there is' as text")
    got = sampled_segmentations(frame, samples=2).collect()
    chance = {tuple(r.pieces): exp(r.log_probability) for r in got}
    for k in (1, 2):
        seen = Counter(tuple(r.pieces) for r in got if r.sample == k)
        for path, p in chance.items():
            want = p if k == 1 else sum(q * p / (1 - q) for other, q in chance.items() if other != path)
            assert abs(seen[path] / 6000 - want) < 5 * np.sqrt(want * (1 - want) / 6000) + 2e-3


def test_every_piece_can_be_drawn_anywhere_in_a_text(spark):
    pieces, scores = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    chance = dict(zip(pieces, np.exp(scores)))
    texts = [max(pieces, key=len).decode(), "{\r", "/" * 47 + "日本" + "/" * 3]
    rows = spark.range(400 * len(texts)).selectExpr("id as doc_id", f"array({', '.join(map(repr, texts))})[id % {len(texts)}] as text")
    got = sampled_segmentations(rows, samples=4).collect()
    for k, text in enumerate(texts):
        data = text.encode()
        total = [1.0]
        for end in range(1, len(data) + 1):
            total.append(sum(total[start] * chance.get(data[start:end], 0) for start in range(end)))
        paths = {tuple(r.pieces): r.log_probability for r in got if r.doc_id % len(texts) == k}
        for path, log in paths.items():
            assert b"".join(pieces[i] for i in path) == data
            assert abs(log - sum(scores[i] for i in path) + np.log(total[-1])) < 1e-3
        assert k == 2 or (pieces.index(data),) in paths
    assert any(pieces.index("日".encode()) in path for path in paths)


def test_the_job_decodes_every_segmentation(spark, tmp_path):
    texts = {1: "some words\r\n", 2: "日本語 " * 20, 3: None}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = sampled_segmentations_job(spark, str(tmp_path)).collect()
    assert {(r.doc_id, r.text_sha256) for r in got} == {(i, hashlib.sha256((t or "").encode()).hexdigest()) for i, t in texts.items()}
