"""Sampled subword segmentations without replacement, by perturbed best-first search.

A text is cut into words wherever it has two neighbouring bytes that no piece of the model holds together, so
that no piece can reach across a cut. The segmentations of a word are the paths of its lattice of pieces, and
those of a text are one path for each word. Every path's log
probability gets Gumbel noise; the k paths of greatest noisy value are k distinct samples. They are found from
the top: a set of paths has the noisy value of its best path, drawn from its total probability, so a search
that always opens the best set left sees the samples in order and no more of the lattice than it needs.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sparkmine.llm import text as tx

SAMPLES = 2
#: Longest piece that a search can rule out, in bytes: one bit of a long for each length.
MOST_BYTES = 64
#: Texts segmented together, in bytes, but for a longer text.
PART_BYTES = 1 << 18


def read_pieces(path: str) -> tuple[list[bytes], np.ndarray]:
    """Pieces of a SentencePiece model as bytes (b"" for control pieces) and their log probabilities.

    Merge models list pieces by falling frequency but without their probabilities; these are taken to fall as
    the inverse of the rank. Single bytes rank last, so that they serve where nothing else fits.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    pieces, order = [b""] * size, np.full(size, size, np.int64)
    for i in range(size):
        if model.is_byte(i):
            pieces[i] = bytes([int(model.id_to_piece(i)[3:-1], 16)])
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            pieces[i] = model.id_to_piece(i).replace("▁", " ").encode()
            order[i] = i
    scores = -np.log(order + 1.0)
    return pieces, scores - np.log(np.exp(scores).sum())


def byte_pairs(data: np.ndarray) -> np.ndarray:
    """Each byte and the next one as one number."""
    return data[:-1].astype(np.int64) << 8 | data[1:]


class Vocabulary:
    """The pieces of a model by their hashes, and the byte pairs that tell where they can't be.

    ``inside`` marks the pairs that some piece holds. Pieces of one and two bytes are found in ``one`` and ``two``.
    For longer ones, bit n - 1 of ``early[k][pair]`` tells whether a piece of n bytes may have the pair at byte k.
    """

    def __init__(self, pieces: list[bytes], scores: np.ndarray, hasher: tx.RunHasher, values: np.ndarray) -> None:
        known = [(i, p) for i, p in enumerate(pieces) if p]
        joined, sizes = np.frombuffer(b"".join(p for _, p in known), np.uint8), np.array([len(p) for _, p in known])
        ends = np.cumsum(sizes)
        names = tx.signed(hasher.runs(hasher.sums(values[joined]), ends - sizes, ends))
        ids = np.array([i for i, _ in known])
        order = np.lexsort((-scores[ids], names))
        order = order[np.insert(np.diff(names[order]) != 0, 0, True)]
        self.table, self.ids, self.scores = pd.Index(names[order]), ids[order], scores[ids[order]]
        pairs, within = byte_pairs(joined), np.ones(len(joined), bool)
        within[ends - 1] = False
        self.inside = np.zeros(1 << 16, bool)
        self.inside[pairs[within[:-1]]] = True
        self.one, self.two = np.full(1 << 8, -1), np.full(1 << 16, -1)
        for place, piece in enumerate(pieces[i] for i in self.ids):
            if len(piece) <= 2:
                (self.one if len(piece) == 1 else self.two)[int.from_bytes(piece)] = place
        self.early = np.zeros((3, 1 << 16), np.uint64)
        self.longest = sizes.max(initial=1)
        for n in range(3, self.longest + 1):
            first = (ends - sizes)[sizes == n]
            for k, early in enumerate(self.early):
                early[pairs[first + k] if k + 2 <= n else slice(None)] |= np.uint64(1 << n - 1)


class Lattices:
    """Lattices of the distinct words of a chunk. Node ``i`` is the i-th byte of all of them in a row.

    ``piece[i, n - 1]`` is the piece of n bytes from node i, or -1; ``chance`` is its probability there, given
    all ways to finish the word.
    """

    def __init__(self, vocabulary: Vocabulary, pairs: np.ndarray, hashes, starts: np.ndarray, ends: np.ndarray) -> None:
        size = ends - starts
        self.first = np.cumsum(size) - size
        left = np.repeat(size, size) - (np.arange(size.sum()) - np.repeat(self.first, size))
        begin = np.repeat(ends, size) - left
        found = [(1, np.arange(len(left)), vocabulary.one[pairs[begin] >> 8])]
        inner = np.flatnonzero(left > 1)
        found.append((2, inner, vocabulary.two[pairs[begin[inner]]]))
        may = np.bitwise_and.reduce([early[pairs[begin + k]] for k, early in enumerate(vocabulary.early)])
        may &= np.uint64(2**64 - 1) >> (64 - np.minimum(left, 64)).astype(np.uint64)
        some = np.flatnonzero(may)
        may = may[some]
        for n in range(3, vocabulary.longest + 1):
            fits = some[may & np.uint64(1 << n - 1) != 0]
            found.append((n, fits, vocabulary.table.get_indexer(tx.signed(hashes(begin[fits], begin[fits] + n)))))
        found = [(n, fits[at >= 0], at[at >= 0]) for n, fits, at in found if (at >= 0).any()]
        self.longest = max((n for n, _, _ in found), default=1)
        # Pieces in the order of their nodes by the bytes left, as chances come from the end of a word to its start.
        # Short numbers are sorted in linear time.
        by_left = np.argsort(left.astype(np.uint16) if left.max(initial=0) < 1 << 16 else left, kind="stable")
        held = np.zeros(len(left), np.int64)
        for _, fits, _ in found:
            held[fits] += 1
        ends_at = np.cumsum(held[by_left])
        free = np.empty_like(held)
        free[by_left] = ends_at - held[by_left]
        node, size, score = (np.empty(held.sum(), kind) for kind in (np.int64, np.int64, np.float64))
        self.piece = np.full((len(left), self.longest), -1, np.int32)
        for n, fits, at in found:
            place = free[fits]
            node[place], size[place], score[place] = fits, n, vocabulary.scores[at]
            self.piece[fits, n - 1] = vocabulary.ids[at]
            free[fits] += 1
        # The end of a word has the last place of ``total``, which stays 0.
        ahead = np.where(left[node] > size, node + size, len(left))
        total, chance = np.zeros(len(left) + 1), np.empty(len(node), np.float32)
        cuts = np.searchsorted(left[by_left], np.arange(1, left.max(initial=0) + 2))
        for a, b in zip(cuts[:-1], cuts[1:]):
            nodes, many = by_left[a:b], held[by_left[a:b]]
            last = ends_at[a:b]
            span, first = slice(last[0] - many[0], last[-1]), last - many - (last[0] - many[0])
            weight = score[span] + total[ahead[span]]
            top = np.maximum.reduceat(weight, first)
            weight = np.exp((weight - np.repeat(top, many)).astype(np.float32))
            sums = np.add.reduceat(weight, first)
            total[nodes] = top + np.log(sums)
            chance[span] = weight / np.repeat(sums, many)
        self.chance = np.zeros((len(left), self.longest), np.float32)
        self.chance[node, size - 1] = chance
        self.left, self.sums = left, self.chance.sum(1, dtype=np.float64)


def uniform(key: np.ndarray, place: np.ndarray, use: int) -> np.ndarray:
    """Numbers between 0 and 1 that depend on the row's key, the place in its text and the use only."""
    bits = tx.mix(tx.mix(key + np.uint64(use)) + place.astype(np.uint64))
    return ((bits >> np.uint64(12)).astype(np.float64) + 0.5) / 2.0**52


class Search:
    """Draws the segmentations of all texts of a chunk side by side.

    A path is a table of steps by byte position: node, chosen piece length, lengths ruled out (one bit each) and
    ``noisy``, the noisy value of the best path that first leaves this one at this step.
    """

    def __init__(self, lattices: Lattices, node_at: np.ndarray, offsets: np.ndarray, keys: np.ndarray) -> None:
        self.lattices, self.node_at, self.offsets, self.keys = lattices, node_at, offsets, keys
        self.text = tx.owners(offsets)
        self.slots = np.arange(lattices.longest)

    def _pick(self, at: np.ndarray, barred: np.ndarray, use: int) -> np.ndarray:
        chance = self.lattices.chance[self.node_at[at]]
        if barred.any():
            chance = np.where(barred[:, None] >> self.slots & 1, 0, chance)
        sums = np.cumsum(chance, axis=1)
        text = self.text[at]
        goal = uniform(self.keys[text], at - self.offsets[text], use) * sums[:, -1]
        turn = (sums <= goal[:, None]).sum(1)
        # Rounding may take a goal to the whole sum, past the last piece.
        past = np.flatnonzero(turn == self.lattices.longest)
        turn[past] = self.lattices.longest - 1 - np.argmax(chance[past, ::-1] > 0, axis=1)
        return turn + 1

    def _walk(self, at: np.ndarray, use: int) -> tuple[np.ndarray, np.ndarray]:
        """Steps from each start to the end of its word."""
        steps, sizes, none = [], [], np.zeros(0, np.int64)
        while len(at):
            size = self._pick(at, none, use)
            steps.append(at)
            sizes.append(size)
            at = (at + size)[self.lattices.left[self.node_at[at]] > size]
        return np.concatenate([none, *steps]), np.concatenate([none, *sizes])

    def _path(self, at, size, barred, bound, fresh_from, use):
        """A path's table, its texts' log probabilities, and the noisy values of its open sets."""
        order = np.argsort(at)
        at, size, barred = at[order], size[order], barred[order]
        node = self.node_at[at]
        own = self.lattices.chance[node, size - 1].astype(np.float64)
        text = self.text[at]
        sums = np.concatenate([[0], np.cumsum(log_chance := np.log(own))])
        cuts = np.searchsorted(at, self.offsets)
        # Where little but the chosen piece is left, or others are ruled out, the rest is added up piece by piece.
        rest = self.lattices.sums[node] - own
        some = np.flatnonzero((rest < 1e-9) | (barred != 0))
        barred = barred | 1 << size - 1
        rest[some] = np.where(barred[some, None] >> self.slots & 1, 0, self.lattices.chance[node[some]]).sum(1, dtype=np.float64)
        with np.errstate(divide="ignore"):
            rest = np.log(rest)
        mass = sums[:-1] - sums[cuts[text]] + rest
        noise = np.log(-np.log(uniform(self.keys[text], at - self.offsets[text], use)))
        noisy = -np.logaddexp(-bound[text], noise - mass)
        noisy[at < fresh_from[text]] = -np.inf
        return {"at": at, "size": size, "barred": barred, "noisy": noisy, "cuts": cuts}, np.diff(sums[cuts])

    def _best(self, path) -> tuple[np.ndarray, np.ndarray]:
        """Each text's greatest noisy value on a path, and the step that has it."""
        n = len(self.offsets) - 1
        value, step = np.full(n, -np.inf), np.zeros(n, np.int64)
        held = np.flatnonzero(np.diff(path["cuts"]))
        if len(held):
            value[held] = np.maximum.reduceat(path["noisy"], path["cuts"][held])
            text = self.text[path["at"]]
            top = np.flatnonzero(path["noisy"] == value[text])
            step[text[top]] = top
        return value, step

    def run(self, words: np.ndarray, samples: int):
        """Paths with the texts they are for and their log probabilities; then each text's next noisy value."""
        n = len(self.offsets) - 1
        at, size = self._walk(words, 1)
        top = -np.log(-np.log(uniform(self.keys, np.zeros(n, np.int64), 2)))
        path, logs = self._path(at, size, np.zeros(len(at), np.int64), top, self.offsets[:-1], 3)
        paths, found = [path], [(path, np.arange(n), logs)]
        for k in range(1, samples + 1):
            values, steps = (np.stack(x) for x in zip(*map(self._best, paths)))
            source, bound = values.argmax(0), values.max(0)
            if k == samples:
                return found, bound
            more = np.flatnonzero(np.isfinite(bound))
            leave = np.full(n, -1)
            parts = [[], [], []]
            for i, old in enumerate(paths):
                texts = more[source[more] == i]
                here = steps[i, texts]
                leave[texts] = old["at"][here]
                old["noisy"][here] = -np.inf
                mine = np.zeros(n, bool)
                mine[texts] = True
                text = self.text[old["at"]]
                before = mine[text] & (old["at"] < leave[text])
                turn = self._pick(old["at"][here], old["barred"][here], 4 * k)
                for out, kept, new in zip(parts, (old["at"][before], old["size"][before], np.zeros(before.sum(), np.int64)), (old["at"][here], turn, old["barred"][here])):
                    out += [kept, new]
                after = (old["at"][here] + turn)[self.lattices.left[self.node_at[old["at"][here]]] > turn]
                later = words[mine[self.text[words]] & (words > leave[self.text[words]])]
                at, size = self._walk(np.concatenate([after, later]), 4 * k + 1)
                for out, new in zip(parts, (at, size, np.zeros(len(at), np.int64))):
                    out.append(new)
            path, logs = self._path(*map(np.concatenate, parts), bound, leave, 4 * k + 2)
            paths.append(path)
            found.append((path, more, logs[more]))


class Joiner:
    """Joins the bytes of pieces to texts."""

    def __init__(self, pieces: list[bytes]) -> None:
        self.data, self.sizes = np.frombuffer(b"".join(pieces), np.uint8), np.array([len(p) for p in pieces])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def __call__(self, tokens: np.ndarray, cuts: np.ndarray) -> pa.Array:
        """The text of each list of ``tokens`` between two ``cuts``."""
        sizes = self.sizes[tokens]
        ends = np.append(0, np.cumsum(sizes))
        joined = self.data[np.repeat(self.starts[tokens] - ends[:-1], sizes) + np.arange(ends[-1])]
        return pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(ends[cuts].astype(np.int64)), pa.py_buffer(joined)).cast(pa.string())


def _segment(model, samples: int, decoded: bool = False):
    def segment(batches):
        hasher, values = tx.RunHasher(), tx.byte_values()
        vocabulary, join = Vocabulary(*model.value, hasher, values), Joiner(model.value[0])
        for batch in batches:
            for part in tx.chunks(batch.column("text"), PART_BYTES):
                n, doc = len(part.offsets) - 1, batch.column("doc_id")[part.first : part.last]
                keys = tx.mix(doc.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) + np.uint64(1))
                pairs = byte_pairs(np.append(part.data, np.zeros(3, np.uint8)))
                cut = np.zeros(len(part.data) + 1, bool)
                cut[1:-1] = ~vocabulary.inside[pairs[: max(len(part.data) - 1, 0)]]
                cut[part.offsets] = True
                begin = np.flatnonzero(cut)
                words, ends = begin[:-1], begin[1:]
                sums = hasher.sums(values[part.data])
                _, first, kind = np.unique(hasher.runs(sums, words, ends), return_index=True, return_inverse=True)
                lattices = Lattices(vocabulary, pairs, lambda a, b: hasher.runs(sums, a, b), words[first], ends[first])
                node_at = np.repeat(lattices.first[kind] - words, ends - words) + np.arange(len(part.data))
                found, bound = Search(lattices, node_at, part.offsets, keys).run(words, samples)
                for k, (path, texts, logs) in enumerate(found, 1):
                    tokens = lattices.piece[node_at[path["at"]], path["size"] - 1]
                    cuts = np.append(path["cuts"][:-1][texts], len(tokens)).astype(np.int32)
                    with np.errstate(over="ignore"):
                        included = -np.expm1(-np.exp(logs - bound[texts]))
                    columns = [doc.take(pa.array(texts)), pa.array(np.full(len(texts), k, np.int32)), pa.ListArray.from_arrays(pa.array(cuts), pa.array(tokens)), pa.array(logs), pa.array(included)]
                    names = ["doc_id", "sample", "pieces", "log_probability", "inclusion"]
                    if decoded:
                        columns, names = [*columns, join(tokens, cuts)], [*names, "text"]
                    yield pa.RecordBatch.from_arrays(columns, names)

    return segment


def sampled_segmentations(documents: DataFrame, model_file: str | None = None, samples: int = SAMPLES, decoded: bool = False) -> DataFrame:
    """(doc_id, sample, pieces, log_probability, inclusion): up to ``samples`` distinct segmentations of each text.

    ``inclusion`` is the probability that such a segmentation is among the samples, given the noisy value of
    the best one left out; its inverse weighs the sample in estimates. Draws depend on doc_id and text only.
    ``model_file`` defaults to piece_bpe_32k.model in the folder that TOKENIZER_DIR names. Null texts count as
    empty; an empty text has one segmentation, without pieces. Every row is segmented, also a repeated one.
    With ``decoded``, a column text holds what the pieces join to, as ``decode`` gives it for stored segmentations.
    """
    pieces = read_pieces(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    if max(map(len, pieces[0])) > MOST_BYTES:
        raise ValueError(f"the model has pieces of more than {MOST_BYTES} bytes")
    if len({piece for piece in pieces[0] if len(piece) == 1}) < 256:
        raise ValueError("the model has no piece for some bytes")
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    schema = "doc_id long, sample int, pieces array<int>, log_probability double, inclusion double"
    schema += ", text string" if decoded else ""
    return rows.mapInArrow(_segment(documents.sparkSession.sparkContext.broadcast(pieces), samples, decoded), schema)


def decode(segmented: DataFrame, model_file: str | None = None) -> DataFrame:
    """``segmented`` with ``text`` joined from its ``pieces``."""
    pieces, _ = read_pieces(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    table = segmented.sparkSession.sparkContext.broadcast(pieces)

    def joined(batches):
        join = Joiner(table.value)
        for batch in batches:
            lists = batch.column("pieces")
            cuts = np.append(0, np.cumsum(lists.fill_null([]).value_lengths().to_numpy()))
            yield batch.append_column("text", join(lists.flatten().to_numpy(), cuts))

    return segmented.mapInArrow(joined, StructType([*segmented.schema, StructField("text", StringType())]))
