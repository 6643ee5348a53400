"""Sessions of each key of the arrival stream, kept right when arrivals come late.

Spark's state store holds the event times of each key and day. A micro-batch touches only the days that it brings
arrivals for and writes their runs anew: stretches of arrivals without a long pause. Runs that follow each other
across midnight are joined on reading. So a late arrival can extend, join or split sessions that were already
reported, and a key with very many arrivals is spread over its days.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from sparkmine.streaming.arrivals import read_arrival_stream
from sparkmine.streaming.daily import counted_arrivals, day_of, run_changes, state_by_key

RUNS = "user_id string, day int, first long, last long, arrivals long"


class DayRuns(StatefulProcessor):
    """Keeps the arrivals at each time of a key's day and gives all of the day's runs, or one of 0 arrivals if none is left."""

    def __init__(self, pause: int):
        self.pause = pause

    def init(self, handle) -> None:
        self.times = handle.getMapState("times", "at long", "arrivals long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        held = {at[0]: n[0] for at, n in self.times.iterator()}
        changed = set()
        for r in rows:
            held[r["at"]] = held.get(r["at"], 0) + r["change"]
            changed.add(r["at"])
        for at in changed:
            self.times.updateValue((at,), (held[at],)) if held[at] else self.times.removeKey((at,))
        runs: list[list[int]] = []
        for at in sorted(at for at, n in held.items() if n):
            if runs and at - runs[-1][1] <= self.pause:
                runs[-1][1:] = at, runs[-1][2] + held[at]
            else:
                runs.append([at, at, held[at]])
        for first, last, arrivals in runs or [[0, 0, 0]]:
            yield Row(user_id=key[0], day=key[1], first=first, last=last, arrivals=arrivals)

    def close(self) -> None:
        pass


def key_sessions(spark: SparkSession, source: str, state: str, files_per_trigger: int | None = None, pause_minutes: int = 30) -> DataFrame:
    """Sessions of each key: user_id, session_start, session_end, arrivals.

    An arrival at most ``pause_minutes`` of event time after the one before it belongs to the same session. Reads
    what is new in ``source`` since the last run with the same ``state`` folder, which must have had the same pause.
    Of several deliveries of an arrival the earliest counts; arrivals without a key don't.
    """
    pause = pause_minutes * 60_000_000
    with state_by_key(spark):
        arrivals = counted_arrivals(read_arrival_stream(spark, source, files_per_trigger)).withColumn("day", day_of(F.col("at")))
        runs = arrivals.groupBy("user_id", "day").transformWithState(DayRuns(pause), RUNS, "append", "none")
        table = run_changes(runs, state, "day-runs", "append")
    written = spark.read.schema(f"{RUNS}, micro long").parquet(table)
    latest = written.withColumn("newest", F.max("micro").over(Window.partitionBy("user_id", "day"))).where("micro = newest and arrivals > 0")
    in_order = Window.partitionBy("user_id").orderBy("first")
    starts = F.coalesce(F.col("first") - F.lag("last").over(in_order) > pause, F.lit(True)).cast("int")
    sessions = latest.withColumn("starts", starts).withColumn("session", F.sum("starts").over(in_order)).groupBy("user_id", "session")
    return sessions.agg(
        F.timestamp_micros(F.min("first")).alias("session_start"), F.timestamp_micros(F.max("last")).alias("session_end"), F.sum("arrivals").alias("arrivals")
    ).drop("session")
