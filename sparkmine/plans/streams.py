"""Key-stream jobs: numbered arrivals, Bloom filter, Flajolet-Martin, reservoir, hourly counts.

Jobs whose state must survive restarts (numbering, Bloom flags and rates, reservoir snapshots,
hourly counts) run as Structured Streaming queries over the arrival table with their state in a
new folder under the session's checkpoint folder; the others are batch aggregates over the
numbered arrivals, which give the same answer as the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.operators import sketches as sk
from sparkmine.session import scratch_path
from sparkmine.sources.files import write_csv
from sparkmine.sources.tables import read_table, table_path
from sparkmine.streaming.arrivals import ArrivalStream, StreamSettings, hourly_stream
from sparkmine.streaming.daily import daily_new_keys, weekly_key_estimates
from sparkmine.streaming.sessions import key_sessions

BATCH_SIZE = 100
FM_SMALL_MODULUS = 997

_FIRST_DELIVERY_SQL = """
SELECT * FROM key_arrivals QUALIFY row_number() OVER (PARTITION BY arrival_id ORDER BY arrived_at) = 1
"""
ARRIVAL_BATCHES_SQL = f"""
WITH k AS (SELECT * FROM ({_FIRST_DELIVERY_SQL}) f WHERE user_id IS NOT NULL),
n AS (SELECT row_number() OVER (ORDER BY arrived_at, arrival_id) AS seq, arrival_id, user_id, arrived_at FROM k)
SELECT seq, (seq - 1) // 100 AS batch, arrival_id, user_id, arrived_at FROM n
"""
HOURLY_DISTINCT_KEYS_SQL = f"""
SELECT date_trunc('hour', event_at) AS window_start, count(*) AS arrivals, count(DISTINCT user_id) AS keys,
       count(*) FILTER (WHERE user_id IS NULL) AS null_keys
FROM ({_FIRST_DELIVERY_SQL}) f GROUP BY 1
"""
KEY_SESSIONS_SQL = f"""
WITH k AS (SELECT user_id, event_at FROM ({_FIRST_DELIVERY_SQL}) f WHERE user_id IS NOT NULL),
s AS (SELECT *, coalesce(event_at - lag(event_at) OVER w > INTERVAL 30 MINUTE, true) AS starts FROM k WINDOW w AS (PARTITION BY user_id ORDER BY event_at)),
n AS (SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY event_at) AS session FROM s)
SELECT user_id, min(event_at) AS session_start, max(event_at) AS session_end, count(*) AS arrivals FROM n GROUP BY user_id, session
"""
DAILY_NEW_KEYS_SQL = f"""
WITH k AS (SELECT user_id, CAST(event_at AS DATE) AS day FROM ({_FIRST_DELIVERY_SQL}) f WHERE user_id IS NOT NULL),
firsts AS (SELECT user_id, min(day) AS first_day FROM k GROUP BY 1)
SELECT day, count(DISTINCT user_id) AS keys, count(DISTINCT user_id) FILTER (WHERE day = first_day) AS new_keys,
       count(DISTINCT user_id) FILTER (WHERE day > first_day) AS returning_keys
FROM k JOIN firsts USING (user_id) GROUP BY 1
"""
DISTINCT_GROUND_TRUTH_SQL = f"""
SELECT batch, count(DISTINCT user_id) AS ground_truth FROM ({ARRIVAL_BATCHES_SQL}) a GROUP BY 1
"""


def numbered_arrivals(spark: SparkSession, folder: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    return sk.number_arrivals(read_table(spark, folder, "key_arrivals"), batch_size)


def run_arrival_stream(spark: SparkSession, folder: str, batch_size: int = BATCH_SIZE) -> ArrivalStream:
    """Run the arrival stream over the table in ``folder`` with fresh state; returns its handle."""
    raw = read_table(spark, folder, "key_arrivals")
    expected = raw.where(F.col("user_id").isNotNull()).select("arrival_id").distinct().count()
    job = ArrivalStream(spark, scratch_path(spark, "arrival-stream"), StreamSettings(batch_size=batch_size, bloom_expected=expected))
    job.run(table_path(folder, "key_arrivals"))
    return job


def arrival_batches_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_arrival_stream(spark, folder).arrivals().select("seq", "batch", "arrival_id", "user_id", "arrived_at")


def bloom_seen_flags_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_arrival_stream(spark, folder).bloom_flags().select("seq", "user_id", "seen_before", "maybe_seen")


def bloom_batch_rates_job(spark: SparkSession, folder: str) -> DataFrame:
    return sk.bloom_rates(run_arrival_stream(spark, folder).bloom_flags())


def write_bloom_rates(rates: DataFrame, path: str) -> None:
    write_csv(rates, path, ["batch", "fpr"], ["batch"], header=["Time", "FPR"])


def bloom_filter_bits_job(spark: SparkSession, folder: str) -> DataFrame:
    return sk.bloom_bits(numbered_arrivals(spark, folder))


def key_hashes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each arrival's Bloom bit positions: the filter's hash count of seeded buckets in [0, bits)."""
    arrivals = numbered_arrivals(spark, folder).cache()
    k = sk.bloom_hash_count(arrivals.count())
    return arrivals.select("seq", "user_id", sk.hash_buckets(F.col("user_id"), k, sk.BLOOM_BITS).alias("hashes"))


def fm_registers_job(spark: SparkSession, folder: str) -> DataFrame:
    return sk.fm_registers(numbered_arrivals(spark, folder))


def _distinct_report(arrivals: DataFrame, estimates: DataFrame) -> DataFrame:
    truth = arrivals.groupBy("batch").agg(F.count_distinct("user_id").alias("ground_truth"))
    return truth.join(estimates, "batch").select("batch", "ground_truth", F.col("estimate").cast("double"))


def distinct_keys_per_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    arrivals = numbered_arrivals(spark, folder).cache()
    return _distinct_report(arrivals, sk.fm_estimates(sk.fm_registers(arrivals), "geometric"))


def fm_median_of_means_estimates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-batch estimates in the original form: hashes modulo 997, so no estimate exceeds 512,
    combined as the median of 19 floored means of 20 registers."""
    arrivals = numbered_arrivals(spark, folder).cache()
    regs = sk.fm_registers(arrivals, modulus=FM_SMALL_MODULUS)
    return _distinct_report(arrivals, sk.fm_estimates(regs, "median_of_means"))


def write_distinct_report(report: DataFrame, path: str) -> None:
    write_csv(report, path, ["batch", "ground_truth", "estimate"], ["batch"], header=["Time", "Ground Truth", "Estimation"])


def hourly_distinct_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_stream(spark, table_path(folder, "key_arrivals"), scratch_path(spark, "hourly-stream"))


def daily_new_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the keys of the stream that are new and those seen on an earlier day."""
    return daily_new_keys(spark, table_path(folder, "key_arrivals"), scratch_path(spark, "daily-keys"))


def key_sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each key's sessions: runs of arrivals without a pause of more than 30 minutes."""
    return key_sessions(spark, table_path(folder, "key_arrivals"), scratch_path(spark, "key-sessions"))


def weekly_key_estimates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, an estimate of the distinct keys of the last seven days."""
    return weekly_key_estimates(spark, table_path(folder, "key_arrivals"), scratch_path(spark, "weekly-keys"))


def reservoir_sample_job(spark: SparkSession, folder: str) -> DataFrame:
    return sk.reservoir_sample(numbered_arrivals(spark, folder))


def reservoir_snapshots_job(spark: SparkSession, folder: str) -> DataFrame:
    snaps = run_arrival_stream(spark, folder).reservoir_snapshots()
    return snaps.select("seqnum", *[f"slot_{s}" for s in sk.SNAPSHOT_SLOTS])


def write_reservoir_snapshots(snaps: DataFrame, path: str) -> None:
    write_csv(
        snaps, path, ["seqnum", *[f"slot_{s}" for s in sk.SNAPSHOT_SLOTS]], ["seqnum"],
        header=["seqnum", *[f"{s}_id" for s in sk.SNAPSHOT_SLOTS]],
    )


def sampled_batches_job(spark: SparkSession, folder: str) -> DataFrame:
    """A stand-in stream: 30 batches of 100 reviewer ids drawn with replacement."""
    return sk.sample_with_replacement(read_table(spark, folder, "reviewers"), "user_id", 100, 30, seed=553)
