import datetime as dt
import random

from compare import assert_same
from sparkmine.plans import streams
from sparkmine.streaming.sessions import key_sessions
from test_daily_keys import write

T0 = dt.datetime(2022, 6, 1, 22)


def expected(rows):
    first = {}
    for i, event, _, key in sorted(rows, key=lambda r: r[2]):
        first.setdefault(i, (key, event))
    sessions = []
    for key, event in sorted(x for x in first.values() if x[0] is not None):
        if sessions and sessions[-1][0] == key and event - sessions[-1][2] <= dt.timedelta(minutes=30):
            sessions[-1][2:] = [event, sessions[-1][3] + 1]
        else:
            sessions.append([key, event, event, 1])
    return {tuple(s) for s in sessions}


def test_late_arrivals_extend_join_and_split_sessions_across_a_restart(spark, tmp_path):
    # Made-up arrivals around midnight, many late; some come again with another time and key.
    rng, rows = random.Random(4), []
    for i in range(300):
        event = T0 + dt.timedelta(minutes=rng.randrange(400))
        rows.append((i, event, event + dt.timedelta(hours=rng.choice([0, 0, 9, 30])), rng.choice([None, "", "a", " a", "b", "A", *"cdefghij"])))
        if rng.random() < 0.2:
            rows.append((i, event + dt.timedelta(minutes=50), rows[-1][2] + dt.timedelta(hours=5), "a"))
    rows.sort(key=lambda r: r[2])
    source, state = str(tmp_path / "in"), str(tmp_path / "state")
    write(spark, rows[:120], source, "a")
    assert {tuple(r) for r in key_sessions(spark, f"{source}/*", state).collect()} == expected(rows[:120])
    write(spark, rows[240:], source, "b")  # the last deliveries come before those in the middle
    write(spark, rows[120:240], source, "c")
    got = key_sessions(spark, f"{source}/*", state, files_per_trigger=1).collect()
    assert {tuple(r) for r in got} == expected(rows) and len(got) == len(expected(rows))


def test_key_sessions_match_their_sql(spark, sf01):
    assert_same(streams.key_sessions_job(spark, sf01), sf01, streams.KEY_SESSIONS_SQL)
