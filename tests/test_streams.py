"""Stream sketches: worked examples, and the streaming job against the batch operators across
several micro-batches and a restart."""

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from sparkmine.operators import sketches as sk
from sparkmine.streaming.arrivals import ArrivalStream, StreamSettings

T0 = dt.datetime(2022, 6, 1)


def test_bloom_worked_example(spark):
    rows = [(1, 0, "p", [0, 1]), (2, 0, "q", [2, 3]), (3, 0, "r", [1, 2]), (4, 0, "p", [0, 1])]
    df = spark.createDataFrame(rows, "seq long, batch long, user_id string, bits array<long>")
    flags = {r.seq: (r.seen_before, r.maybe_seen) for r in sk.bloom_seen_from_bits(df).collect()}
    assert flags == {1: (False, False), 2: (False, False), 3: (False, True), 4: (True, True)}
    rate = sk.bloom_rates(sk.bloom_seen_from_bits(df)).first()
    assert rate.positive_rate == pytest.approx(0.5)
    assert rate.fpr == pytest.approx(1 / 3)


def test_bloom_hash_count():
    assert sk.bloom_hash_count(3000) == 17
    assert sk.bloom_hash_count(10**9) == 3


def test_fm_register_example(spark):
    df = spark.createDataFrame([(0, 0, 0), (0, 0, 1), (0, 0, 12), (1, 0, 0)], "batch long, hash int, v long")
    regs = df.groupBy("batch", "hash").agg(F.max(sk.trailing_zeros(F.col("v"))).alias("zeros"))
    got = {r.batch: r.zeros for r in regs.collect()}
    assert 2 ** got[0] == 4
    assert got[1] is None  # a lone zero hash leaves the register at 2^0 = 1


def arrivals_rows(n, keys=40, seed=1):
    # Made-up arrivals: repeated keys, a null key, and a re-delivery with a later arrival time.
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        at = T0 + dt.timedelta(minutes=i)
        rows.append((i, at - dt.timedelta(hours=rnd.choice([0, 0, 0, 3])), at, None if i % 97 == 5 else f"k{rnd.randrange(keys)}"))
    rows.append((10, rows[10][1], T0 + dt.timedelta(minutes=n + 1), rows[10][3]))
    return rows


SCHEMA = "arrival_id long, event_at timestamp, arrived_at timestamp, user_id string"


def test_reservoir_fixed_slots(spark):
    df = sk.number_arrivals(spark.createDataFrame(arrivals_rows(100, keys=1000), SCHEMA).where("user_id IS NOT NULL OR arrival_id >= 0"), 50)
    numbered = df.where("seq <= 100").cache()
    snaps = {r.seqnum: r for r in sk.reservoir_snapshots(numbered).collect()}
    first = {r.seq: r.user_id for r in numbered.collect()}
    last = max(snaps)
    if last >= 100:
        full = snaps[100]
        assert [full.slot_0, full.slot_20, full.slot_40, full.slot_60, full.slot_80] == [first[1], first[21], first[41], first[61], first[81]]
    assert snaps[50].slot_60 is None and snaps[50].slot_80 is None
    sample = sk.reservoir_sample(numbered.where("seq <= 60")).collect()
    assert sorted((r.slot, r.seq) for r in sample) == [(i, i + 1) for i in range(60)]


def test_reservoir_is_uniform_over_seeds(spark):
    df = spark.range(1, 301).select(F.col("id").alias("seq"), F.lit(0).cast("long").alias("batch"), F.col("id").cast("string").alias("user_id"))
    hits = [0] * 300
    for seed in range(40):
        for r in sk.reservoir_sample(df, size=10, seed=seed).collect():
            hits[r.seq - 1] += 1
    early, late = sum(hits[:100]), sum(hits[200:])
    assert abs(early - late) < 0.35 * (early + late) / 2


def write_parts(spark, rows, folder, parts):
    rows = sorted(rows, key=lambda r: r[2])
    size = (len(rows) + parts - 1) // parts
    for p in range(parts):
        chunk = rows[p * size:(p + 1) * size]
        spark.createDataFrame(chunk, SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"part{p}"))


def test_stream_matches_batch_across_restart(spark):
    rows = arrivals_rows(450)
    src = tempfile.mkdtemp(prefix="arrivals-src-")
    state = tempfile.mkdtemp(prefix="arrivals-state-")
    all_parts = tempfile.mkdtemp(prefix="arrivals-all-")
    write_parts(spark, rows, all_parts, 4)
    settings = StreamSettings(batch_size=100, bloom_expected=440)
    # First run sees two files, the restarted run the other two.
    for p in (0, 1):
        os.rename(os.path.join(all_parts, f"part{p}"), os.path.join(src, f"part{p}"))
    ArrivalStream(spark, state, settings).run(src + "/*", files_per_trigger=1)
    for p in (2, 3):
        os.rename(os.path.join(all_parts, f"part{p}"), os.path.join(src, f"part{p}"))
    job = ArrivalStream(spark, state, settings)
    job.run(src + "/*", files_per_trigger=1)

    static = sk.number_arrivals(spark.createDataFrame(rows, SCHEMA), 100).cache()
    cols = ["seq", "batch", "arrival_id", "user_id"]
    assert sorted(job.arrivals().select(*cols).collect()) == sorted(static.select(*cols).collect())
    k = sk.bloom_hash_count(440)
    want_flags = sk.bloom_seen(static, hashes=k).select("seq", "seen_before", "maybe_seen")
    assert sorted(job.bloom_flags().select("seq", "seen_before", "maybe_seen").collect()) == sorted(want_flags.collect())
    want_snaps = sk.reservoir_snapshots(static).select("seqnum", *[f"slot_{s}" for s in sk.SNAPSHOT_SLOTS])
    got_snaps = job.reservoir_snapshots().select("seqnum", *[f"slot_{s}" for s in sk.SNAPSHOT_SLOTS])
    assert sorted(got_snaps.collect()) == sorted(want_snaps.collect())


def test_numbering_does_not_depend_on_the_files(spark):
    # Every file holds arrivals of the whole period, and re-deliveries lie apart from the first delivery.
    rows = arrivals_rows(300)
    random.Random(3).shuffle(rows)
    src = tempfile.mkdtemp(prefix="arrivals-mixed-")
    for p in range(3):
        spark.createDataFrame(rows[p::3], SCHEMA).coalesce(1).write.parquet(os.path.join(src, f"part{p}"))
    job = ArrivalStream(spark, tempfile.mkdtemp(prefix="arrivals-state-"), StreamSettings(batch_size=100, bloom_expected=300))
    job.run(src + "/*")
    cols = ["seq", "batch", "arrival_id", "user_id", "arrived_at"]
    want = sk.number_arrivals(spark.createDataFrame(rows, SCHEMA), 100).select(*cols)
    assert sorted(job.arrivals().select(*cols).collect()) == sorted(want.collect())


def test_small_modulus_caps_the_estimate(spark):
    # Made-up keys: 3,000 distinct keys in one batch; with hashes modulo 997 no register can
    # exceed 2^9, so the median-of-means estimate stays at or below 512.
    df = spark.range(3000).select(
        (F.col("id") + 1).alias("seq"), F.lit(0).cast("long").alias("batch"), F.format_string("key%d", "id").alias("user_id")
    )
    est = sk.fm_estimates(sk.fm_registers(df, modulus=997), "median_of_means").first().estimate
    assert 0 < est <= 512


def test_duplicates_leave_the_distinct_estimate_unchanged(spark):
    keys = spark.range(400).select(F.format_string("u%d", "id").alias("user_id"))
    once = keys.select((F.monotonically_increasing_id() + 1).alias("seq"), F.lit(0).cast("long").alias("batch"), "user_id")
    twice = keys.unionByName(keys).select(
        (F.monotonically_increasing_id() + 1).alias("seq"), F.lit(0).cast("long").alias("batch"), "user_id"
    )
    a = sk.fm_estimates(sk.fm_registers(once)).first().estimate
    b = sk.fm_estimates(sk.fm_registers(twice)).first().estimate
    assert a == pytest.approx(b)
