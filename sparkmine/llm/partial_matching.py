"""Language-model scores by prediction by partial matching over bytes.

The model is a trie of the byte strings that follow each other in the training texts, up to six bytes of
context and the byte to predict. A byte that its longest context has seen is coded by its count there;
otherwise an escape is coded, with as much weight as the context has different followers and rare, pruned
ones, and the next shorter context is tried with the followers already ruled out left out of its counts. On top of this trained model, each text adapts to
itself: where its last twelve bytes occurred in it before, most weight goes to the byte that followed then.

Counts are taken over all training texts by Spark, and every string counts, however rare. The trie is built in
parts: what coding a byte needs is in the strings that share the three bytes before it, besides the strings of
three bytes or less, which every part gets. A part lists the costs of its strings. The costs of the most frequent
ones, at most 1 / MIN_SHARE, are sent to every worker; the others are joined to the texts that hold them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.llm import text as tx
from sparkmine.llm.storage import stored

#: Symbols are 0 before a text, its bytes plus 1, and END after it.
LENGTH, BITS, END = 7, 9, 257
MIN_SHARE = 2.0**-21
PILE = 1 << 21
DISCOUNT = 0.5
#: Longest strings that every part of the trie gets, and about how many of the longest ones a part has.
SHORT, PART = 3, 1 << 19
#: Bytes of context that a text's own past is searched for, and how far its last follower there is trusted.
OWN_CONTEXT, OWN_TRUST = 12, 0.93


def _mask(length: int) -> int:
    return (1 << BITS * length) - 1


def _grams(texts: tx.Texts, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The last LENGTH symbols up to each symbol to predict, the newest in the low bits; text offsets."""
    n = np.diff(texts.offsets)
    pad = LENGTH - 1
    at = np.concatenate([[0], np.cumsum(n + pad + 1)])
    symbols = np.zeros(at[-1], np.int64)
    owner = tx.owners(texts.offsets)
    symbols[np.arange(len(texts.data)) + (owner + 1) * pad + owner] = lower[texts.data].astype(np.int64) + 1
    symbols[at[1:] - 1] = END
    grams = symbols.copy()
    for back in range(1, LENGTH):
        grams[back:] |= symbols[:-back] << BITS * back
    keep = symbols != 0
    return grams[keep], np.concatenate([[0], np.cumsum(n + 1)])


def _merged(pile: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (np.concatenate(x) for x in zip(*pile))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first)


def _count(of_texts):
    """Count what ``of_texts`` lists for each chunk, merged as far as memory allows."""

    def count(batches):
        listed, pile, size = of_texts(), [], 0
        for batch in batches:
            for part in tx.chunks(batch.column("text")):
                keys, counts = np.unique(listed(part), return_counts=True)
                pile.append((keys, counts))
                size += len(keys)
                if size > PILE:
                    pile = [_merged(pile)]
                    size = len(pile[0][0])
                    if size > PILE // 2:
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in pile[0]], ["key", "n"])
                        pile, size = [], 0
        if pile:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in _merged(pile)], ["key", "n"])

    return count


def _list_grams():
    lower = tx.lower_table()
    return lambda part: _grams(part, lower)[0]


def _list_words():
    hasher = tx.WordHasher()
    return lambda part: tx.signed(hasher(part)[1])


def counts(texts: DataFrame, of_texts) -> DataFrame:
    """(key, n): how often each listed key occurs in all texts."""
    return texts.select("text").mapInArrow(_count(of_texts), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Position of each wanted key in sorted ``keys``, or -1."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def build_trie(grams: list[tuple[np.ndarray, np.ndarray]]) -> dict[str, list[np.ndarray]]:
    """Log10 costs from sorted strings and counts of lengths 1 to LENGTH.

    Every follower gives half a count to the escape. For each string: ``count``, the log of its discounted
    count, and ``best``, its log probability from the context that coding starts with. For each context:
    ``escape`` from it as the first one; ``total`` and ``onward``, the log weight that the next shorter
    context has left after an escape from here and the part of it that is another escape; ``skip``,
    whether coding had better start with a shorter context, judged by the training counts less one.
    """
    trie = {k: [] for k in ("grams", "count", "best", "contexts", "escape", "total", "onward", "skip")}
    shorter = None
    for length, (keys, n) in enumerate(grams, 1):
        contexts, first = np.unique(keys >> BITS, return_index=True)
        followers = np.diff(np.append(first, len(keys)))
        seen, pruned = np.add.reduceat(n, first), np.zeros(len(contexts))
        total = seen + pruned
        start = np.log10((n - DISCOUNT) / np.repeat(total, followers))
        escape = np.log10((DISCOUNT * followers + pruned) / total)
        if shorter is None:
            left = onward = np.ones(1)
            skip = np.zeros(1, bool)
        else:
            at = _find(grams[length - 2][0], contexts)
            pruned = np.where(at >= 0, np.maximum(grams[length - 2][1][at] - seen, 0), 0)
            total = seen + pruned
            start = np.log10((n - DISCOUNT) / np.repeat(total, followers))
            escape = np.log10((DISCOUNT * followers + pruned) / total)
            at = _find(shorter[0], contexts & _mask(length - 2))
            suffix = _find(grams[length - 2][0], keys & _mask(length - 1))
            onward = DISCOUNT * np.maximum(shorter[1][at] - followers, 1) + shorter[3][at]
            left = np.maximum(shorter[2][at] - np.add.reduceat(grams[length - 2][1][suffix], first) + shorter[3][at], onward)
            lower = trie["best"][-1][suffix]
            others = np.maximum(np.repeat(total, followers) - 1, DISCOUNT)
            unseen = np.repeat(DISCOUNT * np.maximum(followers - 1, 1) + pruned, followers)
            without = np.where(n > 1, np.log10(np.maximum(n - 1 - DISCOUNT, DISCOUNT) / others), np.log10(np.minimum(unseen / others, 1)) + lower)
            skip = np.add.reduceat(n * (lower - without), first) > 0
            start = np.where(np.repeat(skip, followers), lower, start)
        trie["grams"].append(keys)
        trie["count"].append(np.log10(n - DISCOUNT))
        trie["best"].append(start)
        trie["contexts"].append(contexts)
        trie["escape"].append(escape)
        trie["total"].append(np.log10(left))
        trie["onward"].append(np.log10(onward / left))
        trie["skip"].append(skip)
        shorter = (contexts, followers, seen, pruned)
    return trie


class Scorer:
    """Log10 probability of each symbol under a trie."""

    def __init__(self, trie: dict[str, list[np.ndarray]]) -> None:
        self.trie = trie
        self.grams = [pd.Index(k) for k in trie["grams"]]
        self.contexts = [pd.Index(k) for k in trie["contexts"]]
        self.rest = -np.log10(max(END - len(trie["grams"][0]), 1))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        at = self.grams[-1].get_indexer(keys)
        out = self.trie["best"][-1][at]
        missed = np.flatnonzero(at < 0)
        if len(missed):
            distinct, back = np.unique(keys[missed], return_inverse=True)
            out[missed] = self._shorter(distinct)[back]
        return out

    def _shorter(self, keys: np.ndarray) -> np.ndarray:
        """Costs of symbols that the longest context hasn't seen; ``before`` is the last context escaped from."""
        cost, open_, before = np.zeros(len(keys)), np.arange(len(keys)), np.full(len(keys), -1)
        for i in range(LENGTH - 1, -1, -1):
            now, from_ = keys[open_] & _mask(i + 1), before[open_]
            at, context = self.grams[i].get_indexer(now), self.contexts[i].get_indexer(now >> BITS)
            hit, escaped = at >= 0, from_ >= 0
            price, step = self.trie["best"][i][at], self.trie["escape"][i][context]
            if i < LENGTH - 1:
                price = np.where(escaped, self.trie["count"][i][at] - self.trie["total"][i + 1][from_], price)
                step = np.where(escaped, self.trie["onward"][i + 1][from_], step)
            used = (context >= 0) & (escaped | ~self.trie["skip"][i][context])
            cost[open_] += np.where(hit, price, np.where(used, step, 0))
            before[open_] = np.where(used, context, -1)
            open_ = open_[~hit]
        cost[open_] += self.rest
        return cost


def _list_costs(short):
    """Log10 cost of every string of a part of the trie; ``n`` is 0 for those that weren't learned."""

    def costs(batches):
        tables = [[batch.column(c).to_numpy() for c in ("key", "n")] for batch in batches]
        if not tables:
            return
        keys, n = (np.concatenate(x) for x in zip(*tables))
        grams, some = short.value
        learned = (keys[n > 0], n[n > 0]) if n.any() else some
        longer = [_merged([(learned[0] & _mask(length), learned[1])]) for length in range(SHORT + 1, LENGTH + 1)]
        scorer = Scorer(build_trie([*grams, *longer]))
        for at in range(0, len(keys), 1 << 16):
            part = slice(at, at + (1 << 16))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (keys[part], n[part], scorer(keys[part]))], ["key", "n", "cost"])

    return costs


def string_costs(learn: DataFrame, others: DataFrame) -> DataFrame | None:
    """(key, n, cost) for all longest strings of both tables' texts, or None if there is nothing to learn from."""
    spark = learn.sparkSession
    longest = stored(counts(learn, _list_grams).unionByName(counts(others, _list_grams).withColumn("n", F.lit(0).cast("long"))).groupBy("key").agg(F.sum("n").alias("n")))
    some = longest.where("n > 0").limit(1).toArrow()
    if not some.num_rows:
        return None
    # As many rows as there are different strings of SHORT bytes, which a larger corpus hardly adds to.
    table = longest.where("n > 0").groupBy(F.col("key").bitwiseAND(F.lit(_mask(SHORT))).alias("key")).agg(F.sum("n").alias("n")).toArrow()
    some, (keys, n) = ([t.column(c).to_numpy() for c in ("key", "n")] for t in (some, table))
    short = spark.sparkContext.broadcast(([_merged([(keys & _mask(length), n)]) for length in range(1, SHORT + 1)], some))
    before = F.shiftright("key", BITS).bitwiseAND(F.lit(_mask(SHORT)))
    parts = longest.repartition(-(-longest.count() // PART), before)
    return stored(parts.mapInArrow(_list_costs(short), "key long, n long, cost double"))


def most_frequent(costs: DataFrame, most: int) -> tuple[int, np.ndarray, np.ndarray]:
    """The least count that at most ``most`` strings reach, and those strings with their costs."""
    total = costs.agg(F.sum("n")).first()[0]
    enough = total // most + 1
    sizes = costs.where("n > 0").groupBy(F.least("n", F.lit(enough)).alias("n")).count().orderBy(F.desc("n")).collect()
    least, held = enough, 0
    for row in sizes:
        held += row["count"]
        if held > most:
            break
        least = row.n
    table = costs.where(F.col("n") >= least).select("key", "cost").toArrow()
    return least, *(table.column(c).to_numpy() for c in ("key", "cost"))


def repeats(grams: np.ndarray, offsets: np.ndarray, hasher: tx.RunHasher) -> np.ndarray:
    """For each symbol, 0 if its long context is new in its text, 2 if the same symbol followed it last time, else 1."""
    symbols, owner, here = grams & _mask(1), tx.owners(offsets), np.arange(len(grams))
    start = np.maximum(here - OWN_CONTEXT, offsets[owner])
    context = hasher.runs(hasher.sums(tx.mix(symbols + 1)), start, here) ^ tx.mix(owner + 1)
    order = np.argsort(context, kind="stable")
    again = np.flatnonzero(context[order[1:]] == context[order[:-1]])
    now, before = order[again + 1], order[again]
    full = here[now] - start[now] == OWN_CONTEXT
    now, before = now[full], before[full]
    out = np.zeros(len(grams), np.int8)
    out[now] = 1 + (symbols[now] == symbols[before])
    return out


def adapt(costs: np.ndarray, repeated: np.ndarray) -> np.ndarray:
    """Mix each symbol's cost with the guess that its text goes on as it did after the same long context."""
    return np.where(repeated > 0, np.log10((1 - OWN_TRUST) * 10**costs + OWN_TRUST * (repeated == 2)), costs)


def _score(strings, frequent):
    def score(batches):
        (keys, prices), (words, logs) = strings.value or (None, None), frequent.value
        lower, hasher, words, keys = tx.lower_table(), tx.WordHasher(), pd.Index(words), None if keys is None else pd.Index(keys)
        for batch in batches:
            for part in tx.chunks(batch.column("text")):
                grams, offsets = _grams(part, lower)
                at = np.zeros(len(grams), np.int64) if keys is None else keys.get_indexer(grams)
                costs = np.full(len(grams), -np.log10(END)) if keys is None else prices[at] if len(prices) else np.zeros(len(grams))
                costs = np.where(at >= 0, adapt(costs, repeats(grams, offsets, hasher.hasher)), 0.0)
                found, hashes = hasher(part)
                at = words.get_indexer(tx.signed(hashes))
                sums = [np.concatenate([[0], np.cumsum(x)])[found.offsets] for x in (np.where(at >= 0, logs[at] if len(logs) else 0.0, 0.0), at >= 0)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id")[part.first : part.last],
                        pa.array(np.diff(found.offsets) + 1),
                        *(pa.array(np.diff(x)) for x in sums),
                        pa.array(np.add.reduceat(costs, offsets[:-1])),
                    ],
                    ["doc_id", "n_tokens", "logs", "known", "score"],
                )

    return score


def _rare_strings(strings):
    def rare(batches):
        keys, lower, hasher = pd.Index(strings.value[0]), tx.lower_table(), tx.RunHasher()
        for batch in batches:
            for part in tx.chunks(batch.column("text")):
                grams, offsets = _grams(part, lower)
                keep = np.flatnonzero(keys.get_indexer(grams) < 0)
                rows = batch.column("doc_id")[part.first : part.last].take(pa.array(tx.owners(offsets)[keep]))
                yield pa.RecordBatch.from_arrays([rows, pa.array(grams[keep]), pa.array(repeats(grams, offsets, hasher)[keep])], ["doc_id", "key", "repeated"])

    return rare


def _rare_words(frequent):
    def rare(batches):
        hasher, words = tx.WordHasher(), pd.Index(frequent.value[0])
        for batch in batches:
            for part in tx.chunks(batch.column("text")):
                found, hashes = hasher(part)
                keep = words.get_indexer(tx.signed(hashes)) < 0
                rows = batch.column("doc_id")[part.first : part.last].take(pa.array(tx.owners(found.offsets)[keep]))
                yield pa.RecordBatch.from_arrays([rows, pa.array(tx.signed(hashes)[keep])], ["doc_id", "key"])

    return rare


def score_documents(documents: DataFrame, held_out: Column, min_share: float = MIN_SHARE) -> DataFrame:
    """Log10 probability of each whole text, beside that of a word-count model.

    ``held_out`` is a condition on doc_id that marks the texts not to learn from. Returns doc_id, held_out,
    n_tokens, n_known, train_tokens, base_score, score. Letters A-Z count as lower case. The base model
    gives a word seen c times (c + 1) / (N + V + 1), where N counts the training tokens and V the different
    ones; the end of a text is a token. Empty and null texts have their end only. Rows that repeat a
    doc_id are parts of one document, and their figures are added.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    learn = rows.where(~held_out)
    costs = string_costs(learn, rows.where(~F.coalesce(~held_out, F.lit(False))))
    least, *top = most_frequent(costs, int(1 / min_share)) if costs else (0, None, None)
    strings = spark.sparkContext.broadcast(tuple(top) if costs else None)
    words = stored(counts(learn, _list_words))
    texts = learn.count()
    n, types = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n, types = n + texts, types + (texts > 0)
    # Counts of frequent words, at most 1 / min_share of them, go to every worker; rare words are joined.
    top = words.where(F.col("n") >= n * min_share).toArrow()
    frequent = spark.sparkContext.broadcast((top.column("key").to_numpy(), np.log10(top.column("n").to_numpy() + 1.0)))
    scores = rows.mapInArrow(_score(strings, frequent), "doc_id long, n_tokens long, logs double, known long, score double")
    rare = rows.mapInArrow(_rare_words(frequent), "doc_id long, key long").join(words.where(F.col("n") < n * min_share), "key")
    rare = rare.select("doc_id", F.lit(0).alias("n_tokens"), F.log10(F.col("n") + 1.0).alias("logs"), F.lit(1).alias("known"), F.lit(0.0).alias("score"))
    end = {"logs": F.col("logs") + float(np.log10(texts + 1)), "known": F.col("known") + int(texts > 0)}
    parts = scores.withColumns(end).unionByName(rare)
    if costs:
        others = rows.mapInArrow(_rare_strings(strings), "doc_id long, key long, repeated byte").join(costs.where(F.col("n") < least), "key")
        mixed = F.log10((1 - OWN_TRUST) * F.pow(F.lit(10.0), "cost") + F.when(F.col("repeated") == 2, OWN_TRUST).otherwise(0.0))
        others = others.groupBy("doc_id").agg(F.sum(F.when(F.col("repeated") == 0, F.col("cost")).otherwise(mixed)).alias("score"))
        none = {"n_tokens": F.lit(0).cast("long"), "logs": F.lit(0.0), "known": F.lit(0).cast("long")}
        parts = parts.unionByName(others.withColumns(none))
    sums = parts.groupBy("doc_id").agg(*(F.sum(c).alias(c) for c in ("n_tokens", "logs", "known", "score")))
    return sums.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        F.col("known").alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * float(np.log10(n + types + 1))).alias("base_score"),
        "score",
    )
