import datetime as dt
import random

from compare import assert_same
from sparkmine.operators.history import rating_history
from sparkmine.plans import ratings

SCHEMA = "review_id string, ingested_at timestamp, review_date timestamp, user_id string, business_id string, stars double"


def expected(rows):
    versions = {}
    for row in set(rows):
        versions.setdefault(row[0], []).append(row)
    out = {}
    for review, own in versions.items():
        _, _, at, user, business, stars = max(own, key=lambda r: r[1])
        if stars not in (1, 2, 3, 4, 5):
            continue
        known = [max(before, key=lambda r: r[1]) for other, v in versions.items() if other != review and (before := [r for r in v if r[1] < at])]
        sides = [[r[5] for r in known if r[column] == key and r[5] in (1, 2, 3, 4, 5)] for column, key in ((3, user), (4, business))]
        out[review] = (stars, *[x for s in sides for x in (len(s), sum(s) / len(s) if s else None)])
    return out


def test_history_matches_brute_force(spark):
    # Made-up reviews, some edited, sent twice, without valid stars, moved to another business or delivered before their date.
    rng, rows, start = random.Random(6), [], dt.datetime(2021, 3, 1)
    for i in range(150):
        written = start + dt.timedelta(hours=6 * rng.randrange(60))
        for _ in range(rng.choice([1, 1, 2, 3])):
            delivered = written + dt.timedelta(hours=6 * rng.randrange(-8, 40), seconds=i % 2 * (len(rows) + 1))
            if all((r[0], r[1]) != (f"r{i}", delivered) for r in rows):
                rows.append((f"r{i}", delivered, written, f"u{i % 7}", f"b{rng.randrange(3)}", rng.choice([None, 0.5, 1.0, 3.0, 4.0, 5.0])))
    rows += rows[::5]
    got = rating_history(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.review_id: tuple(r)[1:] for r in got} == expected(rows)
    assert rating_history(spark.createDataFrame([], SCHEMA)).count() == 0


def test_history_matches_its_sql(spark, sf01):
    assert_same(ratings.rating_history_features_job(spark, sf01), sf01, ratings.RATING_HISTORY_FEATURES_SQL)
