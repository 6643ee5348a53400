"""Alignment of the tokens that two tokenizers make of the same text.

Both token sequences cover the same bytes. Offsets where a token of each ends cut them into groups, the
smallest stretches that both express in whole tokens. Tokens are linked where their bytes overlap; each link
ends where either of its tokens does, so all links are found from the ends alone.

Long texts are cut into byte ranges, which are tokenized and aligned in separate tasks. A range gives a fragment:
the tokens up to its first common end, which close a group begun earlier; its whole groups; and the tokens after
the last common end. Joining two neighbouring fragments closes the group between them. It doesn't matter in which
order neighbours are joined, so a tree of Spark groupings puts a text together, however long it is.
"""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.llm.storage import stored

#: Code points of a range; texts up to this length are aligned in one piece.
RANGE = 1 << 16
#: Fragments joined at a time.
FAN_IN = 8
#: A pair of ids is one number: the first id shifted by this, plus the second.
ID_BITS = 20
#: Most id pairs whose counts are broadcast; links of rarer ones are joined by a shuffle.
MOST_BROADCAST = 1 << 20

#: How byte-level vocabularies split a text before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A single space between visible characters: the split above begins a word there, whatever comes before.
CUT = re.compile(r"(?<=\S) (?=\S)")

LINKS = "links array<struct<pair: long, n: int>>"
ALIGNED = f"doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, {LINKS}"
FRAGMENT = f"text long, number long, valid boolean, closed boolean, head_a array<int>, head_b array<int>, tail_a array<int>, tail_b array<int>, {ALIGNED}"


def byte_names() -> dict[str, int]:
    """The visible character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(hidden)}


def read_byte_vocabulary(path: str) -> dict[bytes, int]:
    """Ids of the tokens in a byte-level merge vocabulary, whose order is that of the merges."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    names, vocabulary = byte_names(), content["model"]["vocab"]
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in content["model"]["merges"]]
    ids = [vocabulary[m] for m in merged]
    if ids != sorted(ids) or content["normalizer"] or content["pre_tokenizer"]["type"] != "ByteLevel":
        raise ValueError(f"{path} is not a plain byte-level vocabulary in the order of its merges")
    return {bytes(names[c] for c in token): i for token, i in vocabulary.items()}


class Tokenizers:
    """Both tokenizers and their tokens' bytes, made anew in each task from what can be broadcast."""

    def __init__(self, vocabulary: dict[bytes, int], model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        self.a = Encoding("bytes", pat_str=WORDS, mergeable_ranks=vocabulary, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=model)
        self.bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.bytes_a[i] = token
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(n[3:-1], 16)]) if self.b.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        #: Whether no piece reaches over a space, so that texts can be cut there.
        self.cuttable = not any("▁" in n.lstrip("▁") for n in names)
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in x]) for x in (self.bytes_a, self.bytes_b))
        if max(len(self.bytes_a), len(self.bytes_b)) > 1 << ID_BITS:
            raise ValueError(f"a vocabulary has more than {1 << ID_BITS} ids")
        self.words = [f"{i}{end}" for i in range(max(len(self.bytes_a), len(self.bytes_b))) for end in ",|;"]

    def encode(self, text: str) -> tuple[list[int], list[int]] | None:
        """Ids of a text that begins with a space, or None if either tokenizer changes its bytes."""
        a, b, data = self.a.encode_ordinary(text), self.b.encode(text[1:]), text.encode()
        if b"".join(map(self.bytes_a.__getitem__, a)) == data == b"".join(map(self.bytes_b.__getitem__, b)):
            return a, b
        return None


@dataclass
class Groups:
    """Groups and links of several texts: counts, the groups as text, each followed by ";", and counted id pairs."""

    n_groups: np.ndarray
    n_links: np.ndarray
    texts: list[str]
    pairs: np.ndarray
    times: np.ndarray
    cuts: np.ndarray


def align(tokens: Tokenizers, a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray) -> Groups:
    """Align texts whose ids follow one another in ``a`` and ``b``, cut at ``cuts_a`` and ``cuts_b``."""
    n = len(cuts_a) - 1
    ends_a, ends_b = np.cumsum(tokens.sizes_a[a]), np.cumsum(tokens.sizes_b[b])
    is_a, is_b = np.zeros((2, (ends_a[-1] if len(a) else 0) + 1), bool)
    is_a[ends_a], is_b[ends_b] = True, True
    ends = np.flatnonzero(is_a | is_b)
    at = np.searchsorted(ends_a, ends)
    text = np.searchsorted(cuts_a, at, "right") - 1
    links = np.sort(text << 2 * ID_BITS | a[at].astype(np.int64) << ID_BITS | b[np.searchsorted(ends_b, ends)])
    first = np.flatnonzero(np.diff(links, prepend=-1))
    kinds = links[first]

    common = is_a & is_b
    group = np.cumsum(common)
    group_a, group_b = group[ends_a] - common[ends_a], group[ends_b] - common[ends_b]
    groups = int(common.sum())
    before_a, before_b = (np.append(0, np.cumsum(np.bincount(g, minlength=groups))) for g in (group_a, group_b))
    words = np.zeros(len(a) + len(b), np.int64)
    words[np.arange(len(a)) + before_b[group_a]] = a * 3 + common[ends_a]
    words[np.arange(len(b)) + before_a[group_b + 1]] = b * 3 + 2 * common[ends_b]
    names = list(map(tokens.words.__getitem__, words.tolist()))
    cuts = (cuts_a + cuts_b).tolist()
    return Groups(
        np.bincount(np.searchsorted(cuts_a, np.flatnonzero(common[ends_a]), "right") - 1, minlength=n),
        np.bincount(text, minlength=n),
        ["".join(names[s:e]) for s, e in zip(cuts[:-1], cuts[1:])],
        kinds & (1 << 2 * ID_BITS) - 1,
        np.diff(first, append=len(links)),
        np.searchsorted(kinds >> 2 * ID_BITS, np.arange(n + 1)),
    )


@lru_cache(maxsize=1)
def tokenizers(model) -> Tokenizers:
    """The tokenizers of a broadcast, kept between the tasks of a Python worker."""
    return Tokenizers(*model.value)


def joined(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    cuts = np.append(0, np.cumsum([len(x) for x in ids])).astype(np.int64)
    return np.fromiter(chain.from_iterable(ids), np.int64, cuts[-1]), cuts


def _whole(model, at_once: int = 1 << 20):
    """Align short texts, some at a time."""

    def whole(batches):
        tokens = tokenizers(model)
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text").to_pylist()
            starts, size = [0], 0
            for i, text in enumerate(texts):
                size += len(text)
                if size > at_once or i == len(texts) - 1:
                    starts.append(i + 1)
                    size = 0
            for s, e in zip(starts[:-1], starts[1:]):
                found = [(text and tokens.encode(f" {text}")) or ([], []) for text in texts[s:e]]
                (a, cuts_a), (b, cuts_b) = (joined([f[k] for f in found]) for k in (0, 1))
                got = align(tokens, a, b, cuts_a, cuts_b)
                links = pa.StructArray.from_arrays([pa.array(got.pairs), pa.array(got.times.astype(np.int32))], ["pair", "n"])
                counts = map(pa.array, (np.diff(cuts_a), np.diff(cuts_b), got.n_groups, got.n_links, [t[:-1] for t in got.texts]))
                columns = [ids[s:e], *counts, pa.ListArray.from_arrays(pa.array(got.cuts.astype(np.int32)), links)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])

    return whole


def _cut_ranges(size: int):
    """Cut each text, with its leading space, into ranges, each with enough around it to be tokenized alone."""

    def cut_ranges(batches):
        for batch in batches:
            for key, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("key", "doc_id", "text"))):
                text = f" {text}"
                for number, low in enumerate(range(0, len(text), size)):
                    high, start = min(low + size, len(text)), low
                    while start and not CUT.match(text, start):
                        start = max(text.rfind(" ", 0, start), 0)
                    end = CUT.search(text, high)
                    end = end.start() if end else len(text)
                    own = [len(text[start:x].encode()) for x in (low, high)]
                    yield pa.RecordBatch.from_pylist([{"key": key, "doc_id": doc_id, "number": number, "part": text[start:end], "low": own[0], "high": own[1]}])

    return cut_ranges


@dataclass
class Fragment:
    """What is known of a stretch of a text. Without a common end (not ``closed``), all its tokens are in ``head``."""

    valid: bool = True
    closed: bool = True
    head: tuple[list[int], list[int]] = ([], [])
    tail: tuple[list[int], list[int]] = ([], [])
    counts: np.ndarray = field(default_factory=lambda: np.zeros(4, np.int64))
    groups: str = ""
    links: dict[int, int] = field(default_factory=dict)

    def add(self, tokens: Tokenizers, a: list[int], b: list[int]) -> None:
        """Append whole groups."""
        if a:
            (a, cuts_a), (b, cuts_b) = joined([a]), joined([b])
            got = align(tokens, a, b, cuts_a, cuts_b)
            self.append(np.array([len(a), len(b), got.n_groups[0], got.n_links[0]]), got.texts[0], dict(zip(got.pairs.tolist(), got.times.tolist())))

    def append(self, counts: np.ndarray, groups: str, links: dict[int, int]) -> None:
        self.counts, self.groups = self.counts + counts, self.groups + groups
        for pair, n in links.items():
            self.links[pair] = self.links.get(pair, 0) + n


def fragment(tokens: Tokenizers, part: str, low: int, high: int, first: bool) -> Fragment:
    """The fragment of the tokens that end in the bytes from ``low`` to ``high`` of a part of a text."""
    found = tokens.encode(part)
    if found is None:
        return Fragment(valid=False)
    a, b = found
    ends_a, ends_b = np.cumsum(tokens.sizes_a[a]), np.cumsum(tokens.sizes_b[b])
    common = np.intersect1d(ends_a, ends_b)
    common = common[(common > low) & (common <= high)]
    cuts = [0, *common] if first else common
    cuts = [low, cuts[0], cuts[-1], high] if len(cuts) else [low, high, high, high]
    in_a, in_b = (np.searchsorted(ends, cuts, "right") for ends in (ends_a, ends_b))
    head, body, tail = ((a[i:j], b[k:m]) for i, j, k, m in zip(in_a[:-1], in_a[1:], in_b[:-1], in_b[1:]))
    out = Fragment(closed=first or len(common) > 0, head=head, tail=tail)
    out.add(tokens, *body)
    return out


def compose(tokens: Tokenizers, left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two neighbouring stretches."""
    open_left = left.tail if left.closed else left.head
    between = open_left[0] + right.head[0], open_left[1] + right.head[1]
    out = Fragment(left.valid and right.valid, left.closed or right.closed, left.head, right.tail)
    out.append(left.counts, left.groups, left.links)
    if not right.closed:
        out.head, out.tail = (left.head, between) if left.closed else (between, ([], []))
        return out
    if left.closed:
        out.add(tokens, *between)
    else:
        out.head = between
    out.append(right.counts, right.groups, right.links)
    return out


def _row(key: int, number: int, doc_id: int | None, f: Fragment) -> dict:
    links = [{"pair": p, "n": n} for p, n in f.links.items()]
    counts = dict(zip(("n_a", "n_b", "n_groups", "n_links"), f.counts.tolist()))
    open_tokens = {"head_a": f.head[0], "head_b": f.head[1], "tail_a": f.tail[0], "tail_b": f.tail[1]}
    return {"text": key, "number": number, "doc_id": doc_id, "valid": f.valid, "closed": f.closed, "groups": f.groups, "links": links} | counts | open_tokens


def _batch(rows: list[dict]) -> pa.RecordBatch:
    ids, links = pa.list_(pa.int32()), pa.list_(pa.struct([("pair", pa.int64()), ("n", pa.int32())]))
    kinds = {"valid": pa.bool_(), "closed": pa.bool_(), "groups": pa.string(), "links": links} | dict.fromkeys(("head_a", "head_b", "tail_a", "tail_b"), ids)
    names = re.findall(r"(\w+) (?=long|boolean|array|string)", FRAGMENT.replace("pair: long", ""))
    return pa.RecordBatch.from_pylist(rows, pa.schema([(n, kinds.get(n, pa.int64())) for n in names]))


def _fragments(model):
    def fragments(batches):
        tokens = tokenizers(model)
        for batch in batches:
            for r in batch.to_pylist():
                yield _batch([_row(r["key"], r["number"], r["doc_id"], fragment(tokens, r["part"], r["low"], r["high"], r["number"] == 0))])

    return fragments


def _compose(model):
    def composed(key, table):
        rows = sorted(table.to_pylist(), key=lambda r: r["number"])
        if len(rows) == 1:
            return table.set_column(table.schema.get_field_index("number"), "number", pa.array([key[1].as_py()]))
        tokens, whole = tokenizers(model), None
        for r in rows:
            counts = np.array([r[c] for c in ("n_a", "n_b", "n_groups", "n_links")])
            next_one = Fragment(r["valid"], r["closed"], (r["head_a"], r["head_b"]), (r["tail_a"], r["tail_b"]), counts, r["groups"], {x["pair"]: x["n"] for x in r["links"]})
            whole = compose(tokens, whole, next_one) if whole else next_one
        return pa.Table.from_batches([_batch([_row(key[0].as_py(), key[1].as_py(), rows[0]["doc_id"], whole)])])

    return composed


def alignments(documents: DataFrame, byte_file: str | None = None, piece_file: str | None = None, range_size: int = RANGE) -> DataFrame:
    """Tokens, groups and links of every text: doc_id, n_a, n_b, n_groups, n_links, groups, links.

    Each text gets a space in front, as the piece tokenizer adds one. ``groups`` reads "a1,a2|b1;a3|b2,b3", with the ids of
    both in order; ``links`` counts the overlapping pairs of tokens by their ids. Null and empty texts, and those
    that a tokenizer doesn't give back byte for byte, have no tokens, zeros and "". Each row is aligned, also a
    repeated one. The files default to byte_bpe_50k.json and piece_bpe_32k.model in the folder that
    TOKENIZER_DIR names. Other columns are ignored.
    """
    from sentencepiece import SentencePieceProcessor

    folder = os.environ.get("TOKENIZER_DIR", "")
    pieces = SentencePieceProcessor(model_file=piece_file or os.path.join(folder, "piece_bpe_32k.model"))
    content = read_byte_vocabulary(byte_file or os.path.join(folder, "byte_bpe_50k.json")), pieces.serialized_model_proto()
    model = documents.sparkSession.sparkContext.broadcast(content)
    docs = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    if not Tokenizers(*content).cuttable:
        return docs.mapInArrow(_whole(model), ALIGNED)
    short = docs.where(F.length("text") < range_size).mapInArrow(_whole(model), ALIGNED)

    texts = docs.where(F.length("text") >= range_size).withColumn("key", F.monotonically_increasing_id())
    ranges = texts.mapInArrow(_cut_ranges(range_size), "key long, doc_id long, number long, part string, low long, high long")
    parts = stored(ranges.repartition("key", "number").mapInArrow(_fragments(model), FRAGMENT), "fragments")
    most = (parts.agg(F.max("number")).first()[0] or 0) + 1
    while most > 1:
        parts = parts.groupBy("text", F.floor(F.col("number") / FAN_IN).alias("next")).applyInArrow(_compose(model), FRAGMENT)
        most = -(-most // FAN_IN)
    names = ["n_a", "n_b", "n_groups", "n_links"]
    long = parts.select(
        "doc_id",
        *(F.when(F.col("valid"), F.col(n)).otherwise(0).alias(n) for n in names),
        F.when(F.col("valid"), F.expr("substring(groups, 1, length(groups) - 1)")).otherwise("").alias("groups"),
        F.when(F.col("valid"), F.col("links")).otherwise(F.expr("filter(links, x -> false)")).alias("links"),
    )
    return short.union(long)


def agreement(aligned: DataFrame, most_broadcast: int = MOST_BROADCAST) -> DataFrame:
    """``aligned`` without its links, but with ``n_best`` and ``count_sum``.

    An id pair's count is the number of texts that link it. ``count_sum`` adds up the counts of a text's links;
    ``n_best`` is how many of them have the highest count of their first id. ``aligned`` needs to be stored, as
    it is read several times. The counts of the ``most_broadcast`` or fewer most frequent pairs are broadcast.
    """
    rows = aligned.withColumn("_row", F.monotonically_increasing_id())
    rows = stored(rows, "aligned")
    links = rows.select("_row", F.inline("links"))
    counts = stored(links.groupBy("pair").agg(F.count("*").alias("held")), "pairs")
    first = F.shiftright("pair", ID_BITS)
    best = counts.groupBy(first.alias("a")).agg(F.max("held").alias("top"))  # one row an id
    counts = counts.withColumn("a", first).join(F.broadcast(best), "a").select("pair", "held", (F.col("held") == F.col("top")).alias("best"))

    sizes = sorted(counts.groupBy(F.floor(F.log2("held")).alias("size")).count().collect(), key=lambda r: -r["size"])
    total, least = 0, 0
    for r in sizes:
        total += r["count"]
        if total > most_broadcast:
            least = 2 << r["size"]
            break
    sums = [F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("held")).alias("count_sum")]
    met = links.join(F.broadcast(counts.where(F.col("held") >= least)), "pair", "left")
    found = met.where("held is not null").groupBy("_row").agg(*sums)
    if least:
        rare = met.where("held is null").select("_row", "pair", "n").join(counts.where(F.col("held") < least), "pair")
        found = found.union(rare.groupBy("_row").agg(*sums)).groupBy("_row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    kept = [c for c in aligned.columns if c != "links"]
    return rows.join(found, "_row", "left").select(*kept, *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")))
