"""Removal of long passages that occur earlier in a corpus, exact to the unit.

A window is a fixed number of consecutive units (bytes or words) of one document; a unit is removed if a
window over it has an earlier copy. Comparing all windows of a corpus would move many times its size, so
neighbouring windows travel together: every window picks an anchor inside itself by its content alone, and
the windows in a row that share an anchor form one segment. Equal windows pick equal anchors, so only
segments whose anchor occurs again matter. Of those, segments that are equal as a whole are settled by their
first occurrence, and only the different ones around the same anchor are opened up: first into blocks of a few
windows, anchored at the units that all of them cover, and what is still undecided into single windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.llm import text as tx
from sparkmine.llm.storage import stored
from sparkmine.operators.indexing import dense_index

SEGMENT = ["anchor", "content", "doc_id", "at", "windows", "pivot"]
SEGMENT_TYPES = "anchor long, content long, doc_id long, at int, windows int, pivot int"


class Units:
    """How a text is cut into units. ``window`` is the length that counts as a repeat."""

    window: int

    def cut(self, texts: tx.Texts) -> tuple[np.ndarray, np.ndarray]:
        """Value of each unit, and the offsets of the texts' units."""
        raise NotImplementedError

    def anchors(self, values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and length of the anchor of the window at each unit; of no use where none fits."""
        raise NotImplementedError

    def kept(self, texts: tx.Texts, text: int, removed: np.ndarray) -> bytes:
        """What is left of one text."""
        raise NotImplementedError


def _segments(units: Units):
    def segments(batches):
        hasher = tx.RunHasher()
        for batch in batches:
            for part in tx.chunks(batch.column("text")):
                values, offsets = units.cut(part)
                if not len(values):
                    continue
                start, length = units.anchors(values, offsets)
                owner = tx.owners(offsets)
                first = np.flatnonzero(np.arange(len(values)) + units.window <= offsets[owner + 1])
                if not len(first):
                    continue
                new = np.ones(len(first), bool)
                new[1:] = (np.diff(first) > 1) | (start[first[1:]] != start[first[:-1]]) | (length[first[1:]] != length[first[:-1]])
                new[1:] |= owner[first[1:]] != owner[first[:-1]]
                begin = np.flatnonzero(new)
                windows, begin = np.diff(np.append(begin, len(first))), first[begin]
                sums = hasher.sums(values)
                text = owner[begin]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(tx.signed(hasher.runs(sums, start[begin], start[begin] + length[begin]))),
                        pa.array(tx.signed(hasher.runs(sums, begin, begin + windows + units.window - 1))),
                        batch.column("doc_id")[part.first : part.last].take(pa.array(text)),
                        pa.array((begin - offsets[text]).astype(np.int32)),
                        pa.array(windows.astype(np.int32)),
                        pa.array((start[begin] - offsets[text]).astype(np.int32)),
                    ],
                    SEGMENT,
                )

    return segments


def _blocks(units: Units, size: int):
    """Open the wanted segments of each text into blocks of up to ``size`` windows.

    A block holds the windows that start in the same ``size`` places before the pivot, the unit that their
    segment is anchored at. Its own anchor are the units that any windows in all these places share.
    """

    def blocks(batches):
        hasher, other = tx.RunHasher(), tx.RunHasher(tx.BASES[1])
        for batch in batches:
            wanted = batch.column("wanted")
            for part in tx.chunks(batch.column("text")):
                values, offsets = units.cut(part)
                lists = wanted[part.first : part.last]
                flat, owner = lists.flatten(), tx.owners(np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())]))
                at, n, pivot = (flat.field(c).to_numpy().astype(np.int64) for c in ("at", "windows", "pivot"))
                place = np.repeat(at - (np.cumsum(n) - n), n) + np.arange(n.sum())
                segment, pivot = np.repeat(np.arange(len(n)), n), np.repeat(pivot, n)
                block = (pivot - place) // size
                head = np.flatnonzero(np.concatenate([[True], (block[1:] != block[:-1]) | (segment[1:] != segment[:-1])])) if len(place) else np.zeros(0, int)
                windows, text = np.diff(np.append(head, len(place))), owner[segment[head]]
                begin, low = place[head] + offsets[text], pivot[head] - block[head] * size + offsets[text]
                sums = hasher.sums(values)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(tx.signed(other.runs(other.sums(values), low, low - size + 1 + units.window))),
                        pa.array(tx.signed(hasher.runs(sums, begin, begin + windows + units.window - 1))),
                        batch.column("doc_id")[part.first : part.last].take(pa.array(text)),
                        pa.array(place[head].astype(np.int32)),
                        pa.array(windows.astype(np.int32)),
                        pa.array(pivot[head].astype(np.int32)),
                    ],
                    SEGMENT,
                )

    return blocks


def _settle(segments: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Segments that are copies of earlier ones, and those to open: first ones whose anchor has others too."""
    place = F.struct("doc_id", "at")
    again = segments.groupBy("anchor").count().where("count > 1").select("anchor")
    segments = stored(segments.join(again, "anchor"), name)
    firsts = segments.groupBy("anchor", "content").agg(F.min(place).alias("first"))
    mixed = firsts.groupBy("anchor").agg(F.count("*").alias("contents")).where("contents > 1").select("anchor")
    segments = segments.join(firsts, ["anchor", "content"])
    copies = segments.where(place > F.col("first")).select("doc_id", "at", "windows")
    return copies, segments.where(place == F.col("first")).join(mixed, "anchor", "left_semi")


def repeated_windows(texts: DataFrame, units: Units) -> DataFrame:
    """(doc_id, at, windows): runs of windows that have an earlier copy, by the unit they start at."""
    copies, rest = _settle(texts.mapInArrow(_segments(units), SEGMENT_TYPES), "segments")
    for size in (max(2, units.window // 12), 1):
        wanted = rest.groupBy("doc_id").agg(F.collect_set(F.struct("at", "windows", "pivot")).alias("wanted"))
        opened = texts.join(wanted, "doc_id").select("doc_id", "text", "wanted").mapInArrow(_blocks(units, size), SEGMENT_TYPES)
        found, rest = _settle(opened, f"blocks-of-{size}")
        copies = copies.union(found)
    return copies


def _removal(units: Units, finish, carried: list[str], names: list[str]):
    def removal(batches):
        for batch in batches:
            found = batch.column("_found")
            for part in tx.chunks(batch.column("text")):
                values, offsets = units.cut(part)
                lists = found[part.first : part.last]
                flat, owner = lists.flatten(), tx.owners(np.concatenate([[0], np.cumsum(lists.fill_null([]).value_lengths().to_numpy())]))
                at, n = flat.field("at").to_numpy(), flat.field("windows").to_numpy()
                begin = at + offsets[owner]
                edges = np.bincount(begin, minlength=len(values) + 1) - np.bincount(begin + n + units.window - 1, minlength=len(values) + 1)
                removed = np.cumsum(edges)[:-1] > 0 if len(begin) else np.zeros(len(values), bool)
                rows = [finish(removed[a:b], units.kept(part, i, removed[a:b])) for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:]))]
                same = [batch.column(c)[part.first : part.last] for c in carried]
                yield pa.RecordBatch.from_arrays([*same, *map(pa.array, zip(*rows))], [*carried, *names])

    return removal


def without_repeats(documents: DataFrame, units: Units, finish, schema: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, the columns to ``carry`` and ``finish(removed, kept)`` for every row.

    ``removed`` marks the units of the text that go, ``kept`` are the bytes left; ``schema`` names what
    ``finish`` makes of them. Of rows that repeat a doc_id, or have none, each is a document of its own, in the
    order of their texts' hashes.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), *carry)
    if not texts.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        order = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
        numbered = dense_index(texts, order, "_number").withColumnsRenamed({"doc_id": "_id", "_number": "doc_id"})
        found = without_repeats(numbered, units, finish, schema, ("_id", *carry)).drop("doc_id")
        return found.withColumnRenamed("_id", "doc_id")
    runs = repeated_windows(texts.select("doc_id", "text"), units).groupBy("doc_id").agg(F.collect_set(F.struct("at", "windows")).alias("_found"))
    rows = texts.join(runs, "doc_id", "left")
    carried, names = ["doc_id", *carry], [c.split()[0] for c in schema.split(",")]
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema if f.name in carried)
    return rows.mapInArrow(_removal(units, finish, carried, names), f"{types}, {schema}")
