"""Exact removal of word passages that occur earlier in a corpus, found by recompression.

Runs of equal words and then, round by round, pairs of neighbouring symbols are replaced by new symbols. A
symbol's name is a hash of what it stands for, so the same words get the same name on every machine. Which
pairs merge depends on the two names alone: the left one must have an even name, the right one an odd one.
Equal passages are therefore parsed alike except near their ends. Each symbol knows the words that its
making depended on; a window is anchored at the longest symbol that depends on the window's words only.
Symbols that occur again reveal repeated passages, which are then verified.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame

from sparkmine.llm import text as tx
from sparkmine.llm.repeats import Units, without_repeats

ROUNDS = 6


def recompress(names: np.ndarray, offsets: np.ndarray, rounds: int = ROUNDS):
    """Yield (name, start, end, low, high) of the symbols of each round, words first.

    A symbol stands for the words ``start`` to ``end`` and would be the same wherever the words ``low`` to
    ``high`` are. Symbols never reach across texts.
    """
    n = len(names)
    start = np.arange(n)
    end, low, high = start + 1, start, start + 1
    text = tx.owners(offsets)
    yield names, start, end, low, high
    for turn in range(rounds + 1):
        if len(names) < 2:
            return
        beside = text[start[1:]] == text[start[:-1]]
        # What a symbol's neighbours depend on; past a text's edge, nothing can be known from inside.
        before, after = np.append(-n, np.where(beside, low[:-1], -n)), np.append(np.where(beside, high[1:], 2 * n), 2 * n)
        if turn == 0:
            joined = beside & (names[1:] == names[:-1])
            low, high = before, after
        else:
            left = names & np.uint64(1) == 0
            joined = beside & left[:-1] & ~left[1:]
            first, second = np.append(joined, False), np.insert(joined, 0, False)
            low = np.where(left | second, low, np.minimum(low, before))
            high = np.where(~left | first, high, np.maximum(high, after))
        head = np.flatnonzero(np.insert(~joined, 0, True))
        size = np.diff(np.append(head, len(names)))
        last = head + size - 1
        other = tx.mix(names[head] * np.uint64(tx.BASES[0]) + names[last] + np.uint64(turn) + size.astype(np.uint64) * np.uint64(tx.BASES[1]))
        # Names are scrambled anew each round, so that an unmerged symbol gets another chance.
        names = np.where(size > 1, other, tx.mix(names[head] + np.uint64(turn + 1)))
        start, end, low, high = start[head], end[last], low[head], high[last]
        if turn:
            yield names, start, end, low, high


class Words(Units):
    """Words as they are; a window's anchor is the longest symbol known from inside it."""

    def __init__(self, window: int = 20) -> None:
        self.window = window
        self.hasher = tx.WordHasher(lower=False)

    def cut(self, texts):
        words, hashes = self.hasher(texts)
        return hashes, words.offsets

    def anchors(self, values, offsets):
        n, window = len(values), self.window
        best = np.zeros((window + 1, n + 1), np.uint64)
        for name, start, end, low, high in recompress(values, offsets):
            width = high - low
            fits = np.flatnonzero(width <= window)
            size = np.minimum(end - start, 63)[fits].astype(np.uint64)
            key = size << np.uint64(58) | name[fits] >> np.uint64(38) << np.uint64(32) | (np.uint64(0xFFFFFFFF) - start[fits].astype(np.uint64))
            np.maximum.at(best.reshape(-1), width[fits] * (n + 1) + low[fits], key)
        inside = best[1]
        for width in range(2, window + 1):
            inside[:-1] = np.maximum(inside[:-1], inside[1:])
            inside = np.maximum(inside, best[width])
        inside = inside[:n]
        return (np.uint64(0xFFFFFFFF) - (inside & np.uint64(0xFFFFFFFF))).astype(np.int64), (inside >> np.uint64(58)).astype(np.int64)

    def kept(self, texts, text, removed):
        data = texts.data[texts.offsets[text] : texts.offsets[text + 1]].tobytes()
        return b" ".join(w for w, gone in zip(data.split(), removed) if not gone)


class WordsInPlace(Words):
    """Words that are cut out together with the white space behind them, which leaves the rest as it is."""

    def kept(self, texts, text, removed):
        data = texts.data[texts.offsets[text] : texts.offsets[text + 1]]
        if not removed.any():
            return data.tobytes()
        starts = tx.find_words(tx.Texts(0, 1, data, np.array([0, len(data)])), self.hasher.separator).starts
        gone = np.repeat(np.insert(removed, 0, False), np.diff(np.concatenate([[0], starts, [len(data)]])))
        return data[~gone].tobytes()


def _digest(removed: np.ndarray, kept: bytes) -> tuple:
    return len(removed), int(removed.sum()), hashlib.sha256(kept).hexdigest()


def without_repeated_words(documents: DataFrame, window: int = 20) -> DataFrame:
    """doc_id, n_words, n_removed, kept_sha256 of every document without its repeated passages.

    A word goes if ``window`` consecutive words over it also start earlier: in a smaller doc_id, or before in
    the same document. Passages are judged on the input; kept words are joined by single spaces. Null texts
    have no words. Rows that repeat a doc_id count as documents of their own, one earlier than the other.
    """
    return without_repeats(documents, Words(window), _digest, "n_words long, n_removed long, kept_sha256 string")


def cut_repeated_words(documents: DataFrame, window: int = 20, carry: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, ``carry`` and text of every document, with repeated passages cut out of the text."""
    return without_repeats(documents, WordsInPlace(window), lambda removed, kept: (kept.decode(),), "text string", carry)
