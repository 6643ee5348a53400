"""Daily key counts of the arrival stream, kept right when arrivals come late.

What is needed to correct a day stays in Spark's state store, by key, and each micro-batch touches only the keys
it brings. Its effect on the days is appended as changes, so a day that was already reported is corrected by
adding up its changes. A micro-batch that is run again after a stop overwrites its own changes.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from sparkmine.operators import sketches as sk
from sparkmine.streaming.arrivals import read_arrival_stream

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class FirstDelivery(StatefulProcessor):
    """Keeps the earliest delivery of each arrival and gives the change (user_id, at, change) that it makes.

    If an earlier delivery turns up after a later one, the later one is taken back.
    """

    def init(self, handle) -> None:
        self.first = handle.getValueState("first", "arrived long, at long, user_id string")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        earliest = min(((r["arrived"], r["at"], r["user_id"]) for r in rows), key=lambda r: r[0])
        old = self.first.get() if self.first.exists() else None
        if old is None or earliest[0] < old[0]:
            self.first.update(earliest)
            for delivery, change in ((old, -1), (earliest, 1)):
                if delivery is not None and delivery[2] is not None:
                    yield Row(user_id=delivery[2], at=delivery[1], change=change)

    def close(self) -> None:
        pass


class KeyDays(StatefulProcessor):
    """Keeps on how many arrivals each day of a key rests and gives (day, keys, new_keys): changes of the days' counts."""

    def init(self, handle) -> None:
        self.days = handle.getMapState("days", "day int", "arrivals long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        before = {day[0]: n[0] for day, n in self.days.iterator()}
        after = dict(before)
        for r in rows:
            after[r["day"]] = after.get(r["day"], 0) + r["change"]
        for day, n in after.items():
            if n != before.get(day):
                self.days.updateValue((day,), (n,)) if n else self.days.removeKey((day,))
        old, new = ({day for day, n in held.items() if n} for held in (before, after))
        for days, other, change in ((old, new, -1), (new, old, 1)):
            first = min(days, default=None)
            for day in days:
                keys, new_keys = int(day not in other), int(day == first and day != min(other, default=None))
                if keys or new_keys:
                    yield Row(day=day, keys=change * keys, new_keys=change * new_keys)

    def close(self) -> None:
        pass


@contextmanager
def state_by_key(spark: SparkSession):
    """State by key with several values needs the RocksDB state store."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKS_DB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def run_changes(changes: DataFrame, state: str, name: str, mode: str) -> str:
    """Write each micro-batch's ``changes`` to a folder of its own under the returned table, until all input is read."""
    table = f"{state.rstrip('/')}/{name}"

    def write(batch: DataFrame, micro: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/micro={micro}")

    writer = changes.writeStream.foreachBatch(write).outputMode(mode).option("checkpointLocation", f"{table}-checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()
    return table


def day_of(micros: F.Column) -> F.Column:
    """Days from 1970 to the UTC date of a time in microseconds."""
    return F.floor(micros / F.lit(86_400_000_000)).cast("int")


def counted_arrivals(stream: DataFrame) -> DataFrame:
    """Changes to the arrivals with a key, of which only the earliest delivery counts: user_id, at (microseconds), change."""
    stream = stream.select("arrival_id", F.unix_micros("arrived_at").alias("arrived"), F.unix_micros("event_at").alias("at"), "user_id")
    return stream.groupBy("arrival_id").transformWithState(FirstDelivery(), "user_id string, at long, change int", "append", "none")


def daily_new_keys(spark: SparkSession, source: str, state: str, files_per_trigger: int | None = None) -> DataFrame:
    """Per day of event time: day, keys, new_keys (those first seen that day), returning_keys.

    Reads what is new in ``source`` since the last run with the same ``state`` folder. Of several deliveries of an
    arrival the earliest counts; arrivals without a key don't. A late arrival counts on the day of its event, and
    may move its key's first day back.
    """
    stream = read_arrival_stream(spark, source, files_per_trigger)
    with state_by_key(spark):
        moves = counted_arrivals(stream).select("user_id", day_of(F.col("at")).alias("day"), "change")
        changes = moves.groupBy("user_id").transformWithState(KeyDays(), "day int, keys long, new_keys long", "append", "none")
        table = run_changes(changes, state, "day-changes", "append")
    days = spark.read.schema("day int, keys long, new_keys long").parquet(table).groupBy("day").agg(F.sum("keys").alias("keys"), F.sum("new_keys").alias("new_keys"))
    return days.where("keys > 0").select(F.date_from_unix_date("day").alias("day"), "keys", "new_keys", (F.col("keys") - F.col("new_keys")).alias("returning_keys"))


def weekly_key_estimates(spark: SparkSession, source: str, state: str, files_per_trigger: int | None = None, days: int = 7) -> DataFrame:
    """Per day of event time: day and the estimated number of keys seen on it or the ``days`` - 1 days before.

    The state is one Flajolet-Martin register for each day and hash function, however many keys there are.
    Registers are maxima, so those of several days or micro-batches merge, and repeated rows change nothing.
    Reads what is new in ``source`` since the last run with the same ``state`` folder.
    """
    stream = read_arrival_stream(spark, source, files_per_trigger).where("user_id is not null")
    hashed = stream.select(day_of(F.unix_micros("event_at")).alias("day"), F.posexplode(sk.hash_buckets(F.col("user_id"), sk.FM_HASHES, sk.PRIME)).alias("hash", "_value"))
    registers = hashed.groupBy("day", "hash").agg(F.max(sk.trailing_zeros(F.col("_value"))).alias("zeros"))
    table = run_changes(registers, state, "day-registers", "update")
    latest = spark.read.schema("day int, hash int, zeros int").parquet(table)
    seen = latest.select("day").distinct()
    spread = latest.withColumn("day", F.explode(F.sequence("day", F.col("day") + days - 1))).join(seen, "day")
    merged = spread.groupBy(F.col("day").alias("batch"), "hash").agg(F.max("zeros").alias("zeros"))
    return sk.fm_estimates(merged).select(F.date_from_unix_date("batch").alias("day"), "estimate")
