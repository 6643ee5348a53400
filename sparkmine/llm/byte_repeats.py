"""Exact removal of byte strings that occur earlier in a corpus.

The suffixes of all documents are dealt to buckets by the rarest-hashed 20 bytes among the first 100, one
bucket is settled at a time, and ties longer than that are resolved by hashes of whole 100-byte strings.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame

from sparkmine.llm import text as tx
from sparkmine.llm.repeats import Units, without_repeats

GRAM = 20


class Bytes(Units):
    """UTF-8 bytes; a window's anchor is the 20-byte string of smallest hash in it, the first of equals."""

    def __init__(self, window: int = 100) -> None:
        self.window = window

    def cut(self, texts):
        return tx.byte_values()[texts.data], texts.offsets

    def anchors(self, values, offsets):
        gram = min(GRAM, self.window)
        hasher, n = tx.RunHasher(tx.BASES[1]), len(values)
        start = np.arange(n)
        hashes = hasher.runs(hasher.sums(values), start, np.minimum(start + gram, n))
        least = (hashes >> np.uint64(32) << np.uint64(32)) | start.astype(np.uint64)
        wide, width = self.window - gram + 1, 1
        while width < wide:
            step = min(width, wide - width)
            least[:-step] = np.minimum(least[:-step], least[step:]) if n > step else least[:-step]
            width += step
        return (least & np.uint64(0xFFFFFFFF)).astype(np.int64), np.full(n, gram)

    def kept(self, texts, text, removed):
        return texts.data[texts.offsets[text] : texts.offsets[text + 1]][~removed].tobytes()


def _digest(removed: np.ndarray, kept: bytes) -> tuple:
    spans = int(removed[:1].sum() + (removed[1:] & ~removed[:-1]).sum())
    return len(removed), int(removed.sum()), spans, hashlib.sha256(kept).hexdigest()


def without_repeated_bytes(documents: DataFrame, window: int = 100) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256 of every document without its repeated strings.

    A byte goes if a ``window``-byte string over it also starts earlier: in a smaller doc_id, or before in
    the same document. Strings are judged on the input. Null texts count as empty. Rows that repeat a
    doc_id count as documents of their own, one earlier than the other.
    """
    return without_repeats(documents, Bytes(window), _digest, "n_bytes long, n_removed long, n_spans long, kept_sha256 string")
