"""Key arrivals as a stream: exactly-once numbering, and sketches whose state survives restarts.

The stream is read with the file source and processed in ``foreachBatch``. Every micro-batch
writes its outputs under ``micro=<batch id>`` folders with overwrite, and records its progress
row last; a replayed micro-batch (after a crash or restart from the checkpoint) finds its
progress row and is skipped, or, if it failed half way, rewrites the same folders. So arrivals
are neither lost nor repeated.

Numbering keeps the earliest delivery per arrival_id: arrival ids seen in earlier micro-batches
are removed with an anti-join against the stored id table, and the new rows are numbered after
the running total of earlier micro-batches. Files found together form one micro-batch, so a stored
table is numbered alike however it is cut into files. Files that come later must hold later
arrivals, as a live stream's do.

State kept in tables next to the outputs:

* Bloom filter: for every set bit, the first arrival that set it (bounded by the filter size),
  and for exact truth, the first arrival of every key.
* Reservoir: for each of the slots, the latest arrival that took it (bounded by the size).
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.operators import sketches as sk
from sparkmine.operators.indexing import dense_index
from sparkmine.sources.tables import KEY_ARRIVALS


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def read_arrival_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """A streaming frame of key arrivals from a folder or glob of Parquet files, or from one file.

    A micro-batch takes all files found, or ``files_per_trigger`` of them, oldest first.
    """
    reader = spark.readStream.schema(KEY_ARRIVALS)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if any(c in path for c in "*?[{") or is_directory(spark, path):
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    # A one-file glob lets the file source watch exactly this file.
    return reader.option("basePath", parent).parquet(f"{parent}/{name[:-1]}[{name[-1]}]")


def _read_optional(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


@dataclass
class StreamSettings:
    batch_size: int = 100
    bloom_bits: int = sk.BLOOM_BITS
    bloom_expected: int | None = None
    seed: int = 553
    reservoir_size: int = sk.RESERVOIR_SIZE


class ArrivalStream:
    """Numbering, Bloom flags and reservoir snapshots maintained micro-batch by micro-batch.

    Output tables under ``state``: ``arrivals`` (numbered), ``bloom_flags``, ``reservoir``
    (snapshot rows per completed batch). ``bloom_expected`` sizes the filter's hash count; it
    must be known before the stream starts.
    """

    PROGRESS = "total long, micro long"
    SEEN = "arrival_id long, micro long"
    BITS = "bit long, first long, micro long"
    KEYS = "user_id string, first long, micro long"
    SLOTS = "slot int, seq long, user_id string, micro long"

    def __init__(self, spark: SparkSession, state: str, settings: StreamSettings | None = None):
        self.spark = spark
        self.state = state.rstrip("/")
        self.s = settings or StreamSettings()

    def table(self, name: str) -> str:
        return f"{self.state}/{name}"

    def run(self, source: str, files_per_trigger: int | None = None, until_done: bool = True):
        """Process everything available in ``source`` (a restartable, exactly-once run)."""
        stream = read_arrival_stream(self.spark, source, files_per_trigger)
        query = (
            stream.writeStream.foreachBatch(self._process)
            .option("checkpointLocation", self.table("checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
        if until_done:
            query.awaitTermination()
        return query

    def _before(self, name: str, schema: str, micro: int) -> DataFrame:
        """State written by micro-batches before ``micro`` (a replay never sees its own writes)."""
        return _read_optional(self.spark, self.table(name), schema).where(F.col("micro") < micro).drop("micro")

    def _process(self, df: DataFrame, micro: int) -> None:
        spark = df.sparkSession
        progress = _read_optional(spark, self.table("progress"), self.PROGRESS)
        if progress.where(F.col("micro") == micro).take(1):
            return
        total = self._before("progress", self.PROGRESS, micro).agg(F.max("total")).first()[0] or 0
        seen = self._before("seen", self.SEEN, micro)
        fresh = df.join(seen, "arrival_id", "left_anti")
        first = fresh.groupBy("arrival_id").agg(F.min(F.struct("arrived_at", "user_id", "event_at")).alias("_f")).select(
            "arrival_id", "_f.arrived_at", "_f.user_id", "_f.event_at"
        ).cache()
        first.select("arrival_id").write.mode("overwrite").parquet(self.table(f"seen/micro={micro}"))
        kept = first.where(F.col("user_id").isNotNull())
        numbered = dense_index(kept, ["arrived_at", "arrival_id"], index_col="seq", start=total + 1)
        numbered = numbered.withColumn(
            "batch", F.floor((F.col("seq") - 1) / F.lit(self.s.batch_size)).cast("bigint")
        ).select("seq", "batch", "arrival_id", "user_id", "arrived_at", "event_at").cache()
        count = numbered.count()
        numbered.write.mode("overwrite").parquet(self.table(f"arrivals/micro={micro}"))
        if count:
            self._bloom(numbered, micro)
            self._reservoir(numbered, micro, total + count)
        spark.createDataFrame([(total + count,)], "total long").write.mode("overwrite").parquet(
            self.table(f"progress/micro={micro}")
        )
        first.unpersist()
        numbered.unpersist()

    def _bloom(self, numbered: DataFrame, micro: int) -> None:
        spark = numbered.sparkSession
        k = sk.bloom_hash_count(self.s.bloom_expected or 1, self.s.bloom_bits) if self.s.bloom_expected else 3
        bits = self._before("bloom_bits", self.BITS, micro)
        exploded = numbered.select(
            "seq", F.explode(F.array_distinct(sk.hash_buckets(F.col("user_id"), k, self.s.bloom_bits, self.s.seed))).alias("bit")
        )
        local_first = exploded.groupBy("bit").agg(F.min("seq").alias("first"))
        setters = local_first.unionByName(bits).groupBy("bit").agg(F.min("first").alias("first"))
        maybe = exploded.join(F.broadcast(setters), "bit").groupBy("seq").agg(
            F.bool_and(F.col("first") < F.col("seq")).alias("maybe_seen")
        )
        keys = self._before("bloom_keys", self.KEYS, micro)
        batch_keys = numbered.groupBy("user_id").agg(F.min("seq").alias("first"))
        key_first = batch_keys.unionByName(keys.join(batch_keys.select("user_id"), "user_id", "left_semi")).groupBy(
            "user_id"
        ).agg(F.min("first").alias("first"))
        flags = numbered.join(key_first, "user_id").join(maybe, "seq").select(
            "seq", "batch", "user_id", (F.col("first") < F.col("seq")).alias("seen_before"), "maybe_seen"
        )
        flags.write.mode("overwrite").parquet(self.table(f"bloom_flags/micro={micro}"))
        local_first.join(bits.select("bit"), "bit", "left_anti").write.mode("overwrite").parquet(
            self.table(f"bloom_bits/micro={micro}")
        )
        batch_keys.join(keys.select("user_id"), "user_id", "left_anti").write.mode("overwrite").parquet(
            self.table(f"bloom_keys/micro={micro}")
        )

    def _reservoir(self, numbered: DataFrame, micro: int, total: int) -> None:
        spark = numbered.sparkSession
        history = _read_optional(spark, self.table("reservoir_slots"), self.SLOTS).where(F.col("micro") < micro)
        latest = history.agg(F.max("micro")).first()[0]
        slots = history.where(F.col("micro") == F.lit(latest)).drop("micro") if latest is not None else history.drop("micro")
        events = sk.reservoir_events(numbered, self.s.reservoir_size, self.s.seed)
        current = slots.select("slot", F.struct("seq", "user_id").alias("_e")).unionByName(
            events.select("slot", F.struct("seq", "user_id").alias("_e"))
        ).groupBy("slot").agg(F.max("_e").alias("_e")).select("slot", "_e.seq", "_e.user_id")
        # Snapshots for every batch touched by this micro-batch: earlier contents, then events so far.
        ends = numbered.groupBy("batch").agg(F.max("seq").alias("seqnum"))
        tracked = events.where(F.col("slot").isin(*sk.SNAPSHOT_SLOTS))
        prior = slots.where(F.col("slot").isin(*sk.SNAPSHOT_SLOTS))
        cands = ends.join(
            tracked.select("slot", "seq", "user_id").unionByName(prior.select("slot", "seq", "user_id")),
            F.col("seq") <= F.col("seqnum"),
        ).groupBy("batch", "seqnum", "slot").agg(F.max(F.struct("seq", "user_id")).alias("_e"))
        snap = ends.select("batch", "seqnum")
        for s in sk.SNAPSHOT_SLOTS:
            snap = snap.join(
                cands.where(F.col("slot") == s).select("batch", F.col("_e.user_id").alias(f"slot_{s}")), "batch", "left"
            )
        snap.write.mode("overwrite").parquet(self.table(f"reservoir/micro={micro}"))
        # One small version of the slots per micro-batch (one row per slot).
        current.write.mode("overwrite").parquet(self.table(f"reservoir_slots/micro={micro}"))

    def arrivals(self) -> DataFrame:
        return self.spark.read.parquet(self.table("arrivals")).drop("micro")

    def bloom_flags(self) -> DataFrame:
        return self.spark.read.parquet(self.table("bloom_flags")).drop("micro")

    def reservoir_snapshots(self) -> DataFrame:
        """One row per batch; a batch split across micro-batches keeps its last snapshot."""
        snaps = self.spark.read.parquet(self.table("reservoir"))
        best = snaps.groupBy("batch").agg(F.max("seqnum").alias("seqnum"))
        return snaps.drop("micro").join(best, ["batch", "seqnum"]).dropDuplicates(["batch"])


def hourly_stream(spark: SparkSession, source: str, state: str, files_per_trigger: int | None = None) -> DataFrame:
    """Per event hour: arrivals, distinct keys and null keys, updated as late arrivals come.

    Re-deliveries are dropped by the state store's deduplication on arrival_id (checkpointed,
    so a restart does not double count); each micro-batch appends its new arrivals, partitioned
    by hour, and the hourly counts are read from that table.
    """
    stream = read_arrival_stream(spark, source, files_per_trigger).dropDuplicates(["arrival_id"])
    out = f"{state.rstrip('/')}/hourly_arrivals"

    def write(df: DataFrame, micro: int) -> None:
        df.select("arrival_id", "user_id", F.date_trunc("hour", "event_at").alias("window_start")).write.mode(
            "overwrite"
        ).parquet(f"{out}/micro={micro}")

    query = (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{state.rstrip('/')}/hourly_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    rows = spark.read.schema("arrival_id long, user_id string, window_start timestamp").parquet(out)
    return rows.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.count_distinct("user_id").alias("keys"),
        F.count_if(F.col("user_id").isNull()).alias("null_keys"),
    )


def new_state_folder(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"
