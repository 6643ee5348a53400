"""Properties of the jobs with random or approximate results, checked on the sf0.01 tables:
the bounds each result promises, against brute force computed here from the job's own inputs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from sparkmine.plans import  streams


def test_reservoir_holds_distinct_arrivals(spark, sf01):
    sample = streams.reservoir_sample_job(spark, sf01).collect()
    assert sorted(r.slot for r in sample) == list(range(100))
    assert len({r.seq for r in sample}) == 100


def test_snapshot_at_one_hundred_holds_the_first_arrivals(spark, sf01):
    first = {r.seq: r.user_id for r in streams.arrival_batches_job(spark, sf01).where("seq <= 100").collect()}
    snap = streams.reservoir_snapshots_job(spark, sf01).where("seqnum = 100").first()
    assert [snap.slot_0, snap.slot_20, snap.slot_40, snap.slot_60, snap.slot_80] == [first[i] for i in (1, 21, 41, 61, 81)]


def test_distinct_estimates_are_close(spark, sf01):
    ratios = [r.estimate / r.ground_truth for r in streams.distinct_keys_per_batch_job(spark, sf01).collect()]
    assert 0.9 <= sum(ratios) / len(ratios) <= 1.1
    assert sum(abs(x - 1) <= 0.35 for x in ratios) >= 0.95 * len(ratios)


def test_bloom_flags_have_no_false_negatives_and_bounded_false_positives(spark, sf01):
    flags = streams.bloom_seen_flags_job(spark, sf01)
    s = flags.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("seen_before") & ~F.col("maybe_seen")).alias("missed"),
        F.count_if(~F.col("seen_before")).alias("first"),
        F.count_if(~F.col("seen_before") & F.col("maybe_seen")).alias("false_pos"),
    ).first()
    k = max(math.ceil(69997 * math.log(2) / s.n), 3)
    assert s.missed == 0
    assert s.false_pos / s.first <= (1 - math.exp(-k * s.first / 69997)) ** k + 0.01


def test_sampled_batches_shape(spark, sf01):
    got = streams.sampled_batches_job(spark, sf01).agg(F.count(F.lit(1)), F.min("seq"), F.max("seq"), F.max("batch")).first()
    assert tuple(got) == (3000, 1, 3000, 29)
