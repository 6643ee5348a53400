import datetime as dt
import random

from compare import assert_same
from sparkmine.plans import streams
from sparkmine.streaming.daily import daily_new_keys, weekly_key_estimates

T0 = dt.datetime(2022, 6, 1)


def made_up_arrivals():
    """Made-up arrivals in delivery order, many late, some delivered twice and some without a key."""
    rng = random.Random(1)
    rows = []
    for i in range(400):
        event = T0 + dt.timedelta(hours=i)
        row = (i, event, event + dt.timedelta(hours=rng.choice([0, 0, 1, 60, 200])), rng.choice([None, *(f"k{j}" for j in range(60))]))
        rows.append(row)
        if rng.random() < 0.1:  # a later delivery, which says something else
            rows.append((i, event - dt.timedelta(days=2), row[2] + dt.timedelta(hours=30), f"k{rng.randrange(90)}"))
    return sorted(rows, key=lambda r: r[2])


def write(spark, rows, folder, part):
    schema = "arrival_id long, event_at timestamp, arrived_at timestamp, user_id string"
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{part}")


def expected(rows):
    first = {}
    for i, event, arrived, key in sorted(rows, key=lambda r: r[2]):
        first.setdefault(i, (event.date(), key))
    pairs = {(day, key) for day, key in first.values() if key}
    start = {key: min(d for d, k in pairs if k == key) for _, key in pairs}
    days = {d for d, _ in pairs}
    return {(d, sum(x == d for x, _ in pairs), sum(s == d for s in start.values()), sum(x == d and start[k] < d for x, k in pairs)) for d in days}


def test_late_arrivals_correct_reported_days_across_a_restart(spark, tmp_path):
    rows, source = made_up_arrivals(), str(tmp_path / "in")
    write(spark, rows[:150], source, "a")
    assert {tuple(r) for r in daily_new_keys(spark, f"{source}/*", str(tmp_path / "state")).collect()} == expected(rows[:150])
    write(spark, rows[300:], source, "b")  # the last deliveries come before those in the middle
    write(spark, rows[150:300], source, "c")
    got = daily_new_keys(spark, f"{source}/*", str(tmp_path / "state"), files_per_trigger=1)
    assert {tuple(r) for r in got.collect()} == expected(rows) and got.count() > 10


def test_weekly_estimates_merge_across_batches_and_restarts(spark, tmp_path):
    rows, source = made_up_arrivals(), str(tmp_path / "in")
    write(spark, rows[:150], source, "a")
    weekly_key_estimates(spark, f"{source}/*", str(tmp_path / "state"))
    write(spark, rows[100:], source, "b")
    got = {r.day: r.estimate for r in weekly_key_estimates(spark, f"{source}/*", str(tmp_path / "state")).collect()}
    write(spark, rows[::-1], str(tmp_path / "once"), "a")
    assert got == {r.day: r.estimate for r in weekly_key_estimates(spark, f"{tmp_path}/once/*", str(tmp_path / "other")).collect()}
    for day, estimate in got.items():
        true = len({k for _, event, _, k in rows if k and 0 <= (day - event.date()).days < 7})
        assert abs(estimate - true) <= max(0.3 * true, 2)


def test_daily_keys_match_their_sql(spark, sf01):
    assert_same(streams.daily_new_keys_job(spark, sf01), sf01, streams.DAILY_NEW_KEYS_SQL)
