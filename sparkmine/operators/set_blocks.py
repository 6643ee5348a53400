"""What every pair of sets has in common, counted without a row for each shared member.

A member of n sets is shared by n² / 2 pairs, so joining memberships on the member writes rows that grow with the
square of the most common ones. Here sets are dealt to blocks by hash, the memberships of every two blocks meet in a
task of their own, and the task adds up what their sets share in arrays of bounded size. Only memberships are shuffled,
once for each block, and only pairs with enough in common leave a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from sparkmine.session import cut_lineage, written

#: Sets in a block, and blocks that fewer sets are dealt to, so that several tasks share the work.
BLOCK_SETS, LEAST_SETS, FEW_BLOCKS = 8192, 512, 8
#: Pairs of sets, and memberships shared by them, that a task holds at once.
AT_ONCE = 1 << 20
#: Memberships that given pairs are looked up in, at most about so many in a task.
BLOCK_ROWS = 2_000_000
#: Blocks that given pairs are dealt to if memory asks for fewer, so that several tasks share the work.
SHARED_BLOCKS = 16


def block_count(sets: int) -> int:
    return max(1, min(FEW_BLOCKS, -(-sets // LEAST_SETS)), -(-sets // BLOCK_SETS))


def _strips(sets: np.ndarray, members: np.ndarray, values: np.ndarray | None, left: np.ndarray, right: np.ndarray, sums: list):
    """Yields a few sets of the left, all sets of the right, and what every two of them have in common.

    That is a list of flat arrays: the number of common members and ``sums`` over them, functions of both sides'
    values. ``left`` and ``right`` mark the memberships of each side.
    """
    first, second = np.flatnonzero(left), np.flatnonzero(right)
    if not len(first) or not len(second):
        return
    first, second = first[np.argsort(sets[first], kind="stable")], second[np.argsort(members[second], kind="stable")]
    names, of_name = np.unique(sets[first], return_inverse=True)
    others, of_other = np.unique(sets[second], return_inverse=True)
    start = np.searchsorted(members[second], members[first])
    length = np.searchsorted(members[second], members[first], "right") - start
    strip = max(1, AT_ONCE // len(others))
    for low in range(0, len(names), strip):
        high = min(low + strip, len(names))
        cells = (high - low) * len(others)
        rows = np.arange(*np.searchsorted(of_name, [low, high]))
        totals = [np.zeros(cells, np.int64), *(np.zeros(cells) for _ in sums)]
        for part, n, met in _met(rows, start[rows], length[rows]):
            cell = np.repeat((of_name[part] - low) * len(others), n) + of_other[met]
            totals[0] += np.bincount(cell, minlength=cells)
            if sums:
                x, y = np.repeat(values[first[part]], n), values[second[met]]
                for total, of_values in zip(totals[1:], sums):
                    total += np.bincount(cell, of_values(x, y), cells)
        yield names[low:high], others, totals


def _met(rows: np.ndarray, start: np.ndarray, length: np.ndarray):
    """Yields some of ``rows``, how many places each meets, and these places: ``length`` of them from ``start`` on."""
    ends = np.cumsum(length)
    for part in np.split(np.arange(len(rows)), np.searchsorted(ends, np.arange(AT_ONCE, ends[-1] if len(ends) else 0, AT_ONCE))):
        n = length[part]
        yield rows[part], n, np.arange(n.sum()) + np.repeat(start[part] - (np.cumsum(n) - n), n)


def _shared(sets: np.ndarray, members: np.ndarray, values: np.ndarray | None, left: np.ndarray, right: np.ndarray, min_common: int, sums: list):
    """Yields first set, second set, number of common members and ``sums`` over them, for sets with enough in common."""
    for names, others, totals in _strips(sets, members, values, left, right, sums):
        found = np.flatnonzero(totals[0] >= max(min_common, 1))
        yield names[found // len(others)], others[found % len(others)], *(x[found] for x in totals)


def _named_sets(rows: pa.Table) -> tuple[pa.Array, np.ndarray]:
    """The ids of the sets in binary order, and each row's place in it."""
    ids = rows["set_id"].combine_chunks().dictionary_encode()
    order = np.argsort(np.array([x.encode() for x in ids.dictionary.to_pylist()], object))
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return ids.dictionary.take(pa.array(order)), place[ids.indices.to_numpy()]


def _numbered(memberships: DataFrame, members: DataFrame) -> DataFrame:
    numbers = cut_lineage(members.select("member", F.monotonically_increasing_id().alias("number")))
    return memberships.join(numbers, "member").withColumn("member", F.col("number")).drop("number")


def _blocks(rows: DataFrame) -> int:
    return block_count(rows.select("set_id").distinct().count())


def _block(blocks: int):
    return F.pmod(F.xxhash64("set_id"), F.lit(blocks)).cast("int")


def _all_blocks(blocks: int):
    return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))


def _every_two_blocks(rows: DataFrame) -> GroupedData:
    """``rows`` with their block, grouped by i and j so that the sets of every two blocks meet."""
    blocks = _blocks(rows)
    rows = rows.withColumn("block", _block(blocks)).withColumn("other", _all_blocks(blocks))
    rows = rows.withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")}).drop("other")
    # The number of tasks is said outright: these rows are few for the work they make.
    return rows.repartition(blocks * (blocks + 1) // 2, "i", "j").groupBy("i", "j")


def common_members(memberships: DataFrame, min_common: int) -> DataFrame:
    """Every two sets with at least ``min_common`` members in common: id_1, id_2, common.

    ``memberships`` has distinct (set_id, member), set_id a string. id_1 < id_2 by binary order.
    """

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        names, sets = _named_sets(rows)
        i, j, block = (rows[c].to_numpy() for c in ("i", "j", "block"))
        for a, b, n in _shared(sets, rows["member"].to_numpy(), None, block == i, block == j, min_common, []):
            # Two blocks meet once; within one, each pair is seen from both of its sets.
            once = (a < b) | (i[0] != j[0])
            ends = (names.take(pa.array(end(a, b)[once])) for end in (np.minimum, np.maximum))
            yield pa.RecordBatch.from_arrays([*ends, pa.array(n[once])], ["id_1", "id_2", "common"])

    rows = cut_lineage(_numbered(memberships, memberships.groupBy("member").agg(F.count("*").alias("n")).where("n > 1")))
    return _every_two_blocks(rows).applyInArrow(meet, "id_1 string, id_2 string, common long")


def similar_candidates_in_blocks(buckets: DataFrame, memberships: DataFrame, threshold: float) -> DataFrame:
    """Every two sets that share a bucket and have Jaccard ≥ ``threshold``: id_1 < id_2, similarity.

    ``buckets`` and ``memberships`` have distinct (set_id, member), at least one row for each set. Candidates are
    checked in the task that finds them, so none is written that isn't similar.
    """

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        sets, members, block, i, j, is_bucket = (rows[c].to_numpy() for c in ("set_id", "member", "block", "i", "j", "is_bucket"))
        names, sets = np.unique(sets, return_inverse=True)
        size = np.bincount(sets[~is_bucket], minlength=len(names))
        # Both kinds of rows name the same sets, so they come in the same strips.
        kinds = (_strips(sets, members, None, (block == i) & kind, (block == j) & kind, []) for kind in (is_bucket, ~is_bucket))
        for (left, right, (near,)), (_, _, (common,)) in zip(*kinds, strict=True):
            found = np.flatnonzero((near > 0) & (common > 0))
            a, b, common = left[found // len(right)], right[found % len(right)], common[found]
            similarity = common / (size[a] + size[b] - common)
            # Within one block each pair is seen from both of its sets.
            found = (similarity >= threshold - 1e-12) & ((a < b) | (i[0] != j[0]))
            yield pa.RecordBatch.from_arrays([pa.array(x[found]) for x in (names[a], names[b], similarity)], ["id_1", "id_2", "similarity"])

    sets = written(memberships.select("set_id").distinct().withColumn("number", F.monotonically_increasing_id()), "sets")
    kinds = [
        _numbered(rows, rows.select("member").distinct()).join(sets, "set_id").select(F.col("number").alias("set_id"), "member", F.lit(is_bucket).alias("is_bucket"))
        for rows, is_bucket in ((buckets, True), (memberships, False))
    ]
    rows = written(kinds[0].unionByName(kinds[1]), "numbered")
    found = _every_two_blocks(rows).applyInArrow(meet, "id_1 long, id_2 long, similarity double")
    for end in ("1", "2"):
        found = found.join(sets.select(F.col("number").alias(f"id_{end}"), F.col("set_id").alias(f"name_{end}")), f"id_{end}")
    return found.select(F.least("name_1", "name_2").alias("id_1"), F.greatest("name_1", "name_2").alias("id_2"), "similarity")


def common_member_sums(left: DataFrame, right: DataFrame, min_common: int, sums: dict[str, Callable]) -> DataFrame:
    """Sums over the common members of every set of ``left`` and set of ``right``: id_1, id_2, common and ``sums``.

    Both have (set_id, member, value), set_id a string and value a double. Each of ``sums`` names a function of two
    arrays, the values of common members on the left and on the right. Pairs with fewer than ``min_common`` common
    members are left out.
    """
    columns = ["id_1", "id_2", "common", *sums]

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        names, sets = _named_sets(rows)
        members, values, side = rows["member"].to_numpy(), rows["value"].to_numpy(), rows["is_left"].to_numpy()
        for a, b, *found in _shared(sets, members, values, side, ~side, min_common, [*sums.values()]):
            yield pa.RecordBatch.from_arrays([names.take(pa.array(a)), names.take(pa.array(b)), *map(pa.array, found)], columns)

    members = left.select("member").distinct().join(right.select("member").distinct(), "member")
    sides = cut_lineage(_numbered(left.withColumn("is_left", F.lit(True)).unionByName(right.withColumn("is_left", F.lit(False))), members))
    lefts, rights = sides.where("is_left"), sides.where("not is_left")
    n, m = _blocks(lefts), _blocks(rights)
    dealt = lefts.withColumns({"i": _block(n), "j": _all_blocks(m)}).unionByName(rights.withColumns({"i": _all_blocks(n), "j": _block(m)}))
    schema = "id_1 string, id_2 string, common long" + "".join(f", {name} double" for name in sums)
    return dealt.repartition(n * m, "i", "j").groupBy("i", "j").applyInArrow(meet, schema)


def neighbour_sums(asked: DataFrame, memberships: DataFrame, min_common: int, sums: dict[str, Callable], weigh: Callable) -> DataFrame:
    """Weighted sums over the sets that hold a member, for each of ``asked``: number, n, numerator, denominator.

    ``asked`` has (number, set_id, member), a set of ``memberships`` each, and ``memberships`` has distinct
    (set_id, member) with two doubles, value and score. ``weigh`` gives the weight of two sets from ``sums`` over the
    values of their common members, of which they need ``min_common``. The numerator adds up weight times score over
    the sets that hold the member, the denominator the weights' sizes, and n counts them. Weights are used in the
    task that finds them and never written, as there are about as many as pairs of sets.
    """

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        number, kind, sets, members, values, scores = (rows[c].to_numpy() for c in ("number", "kind", "set_id", "member", "value", "score"))
        want, held = np.flatnonzero(kind == 0), np.flatnonzero(kind == 2)
        want, held = want[np.argsort(sets[want], kind="stable")], held[np.argsort(members[held], kind="stable")]
        of_held = np.unique(sets[held], return_inverse=True)[1]
        start = np.searchsorted(members[held], members[want])
        length = np.searchsorted(members[held], members[want], "right") - start
        for names, others, (common, *totals) in _strips(sets, members, values, kind == 1, kind == 2, [*sums.values()]):
            near = common >= max(min_common, 1)
            weights = np.zeros(len(near))
            weights[near] = weigh(*(x[near] for x in totals))
            some = np.arange(*np.searchsorted(sets[want], [names[0], names[-1] + 1]))
            for part, n, met in _met(some, start[some], length[some]):
                of_part = np.repeat(np.arange(len(part)), n)
                cell = np.repeat(np.searchsorted(names, sets[want[part]]) * len(others), n) + of_held[met]
                hit = near[cell]
                if not hit.any():
                    continue
                of_part, weight, score = of_part[hit], weights[cell[hit]], scores[held[met[hit]]]
                found = [np.bincount(of_part, x, len(part)) for x in (weight * score, np.abs(weight))]
                n = np.bincount(of_part, minlength=len(part))
                yield pa.RecordBatch.from_arrays([pa.array(x[n > 0]) for x in (number[want[part]], n, *found)], ["number", "n", "numerator", "denominator"])

    memberships = written(memberships.select("set_id", "member", "value", "score"), "memberships")
    sets = cut_lineage(memberships.select("set_id").distinct().withColumn("_set", F.monotonically_increasing_id()))
    members = cut_lineage(memberships.select("member").distinct().withColumn("_member", F.monotonically_increasing_id()))

    def numbered(rows: DataFrame) -> DataFrame:
        return rows.join(sets, "set_id").join(members, "member").withColumns({"set_id": F.col("_set"), "member": F.col("_member")}).drop("_set", "_member")

    asked = cut_lineage(numbered(asked.select("number", "set_id", "member")))
    held = written(numbered(memberships), "numbered")
    near = held.join(asked.select("set_id").distinct(), "set_id", "left_semi")
    n, m = _blocks(near), _blocks(held)
    nothing = F.lit(0.0)
    dealt = (
        asked.withColumns({"kind": F.lit(0), "value": nothing, "score": nothing, "i": _block(n), "j": _all_blocks(m)})
        .unionByName(near.withColumns({"number": F.lit(0), "kind": F.lit(1), "score": nothing, "i": _block(n), "j": _all_blocks(m)}))
        .unionByName(held.withColumns({"number": F.lit(0), "kind": F.lit(2), "i": _all_blocks(n), "j": _block(m)}))
    )
    found = dealt.repartition(n * m, "i", "j").groupBy("i", "j").applyInArrow(meet, "number long, n long, numerator double, denominator double")
    return found.groupBy("number").agg(*(F.sum(c).alias(c) for c in ("n", "numerator", "denominator")))


def given_pair_sums(pairs: DataFrame, left: DataFrame, right: DataFrame, sums: dict[str, Callable]) -> DataFrame:
    """The number of common members and ``sums`` over them for the given ``pairs`` (id_1, id_2) with any.

    ``left`` has the memberships of the first sets and ``right`` those of the second, distinct and with the columns of
    :func:`common_member_sums`, though set_id may have any type. A set of the left is sent once to each block of second sets that it is paired with, so
    no row is written for a pair's members.
    """
    columns = ["id_1", "id_2", "common", *sums]

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        asked, near, far = (rows.filter(pc.equal(rows["kind"], k)) for k in range(3))
        if not len(near) or not len(far):
            return
        # Numbers for the sets of either side, and for the members of both.
        ids = [pc.unique(side["set_id"]) for side in (near, far)]
        first, second = (pc.index_in(asked[c], names) for c, names in zip(("set_id", "other_id"), ids))
        both = pc.and_(first.is_valid(), second.is_valid())
        first, second = (x.filter(both).to_numpy() for x in (first, second))
        first, second = (x[order] for order in [np.argsort(second, kind="stable")] for x in (first, second))
        members, of_member = np.unique(np.concatenate([near["member"].to_numpy(), far["member"].to_numpy()]), return_inverse=True)
        near_set, far_set = (pc.index_in(side["set_id"], names).to_numpy().astype(np.int64) for side, names in zip((near, far), ids))
        of_near, of_far = of_member[: len(near)], of_member[len(near) :]
        by_set, far_key = np.argsort(near_set, kind="stable"), far_set * len(members) + of_far
        of_near, x = of_near[by_set], near["value"].to_numpy()[by_set]
        by_key = np.argsort(far_key)
        far_key, y = far_key[by_key], far["value"].to_numpy()[by_key]
        start = np.searchsorted(near_set[by_set], np.arange(len(ids[0]) + 1))
        size = np.diff(start)[first]
        ends = np.cumsum(size)
        for part in np.split(np.arange(len(first)), np.searchsorted(ends, np.arange(AT_ONCE, ends[-1] if len(ends) else 0, AT_ONCE))):
            n = size[part]
            at = np.arange(n.sum()) + np.repeat(start[first[part]] - (np.cumsum(n) - n), n)
            pair = np.repeat(np.arange(len(part)), n)
            key = second[part].astype(np.int64)[pair] * len(members) + of_near[at]
            place = np.minimum(np.searchsorted(far_key, key), len(far_key) - 1)
            hit = far_key[place] == key
            pair, at, place = pair[hit], at[hit], place[hit]
            common = np.bincount(pair, minlength=len(part))
            totals = [np.bincount(pair, of_values(x[at], y[place]), len(part)) for of_values in sums.values()]
            some = np.flatnonzero(common)
            names = (known.take(pa.array(side[part][some])) for known, side in zip(ids, (first, second)))
            yield pa.RecordBatch.from_arrays([*names, *(pa.array(v[some]) for v in (common, *totals))], columns)

    pairs = cut_lineage(pairs.select(F.col("id_1").alias("set_id"), F.col("id_2").alias("other_id")).distinct())
    right = right.join(pairs.select(F.col("other_id").alias("set_id")).distinct(), "set_id", "left_semi")
    left = left.join(pairs.select("set_id").distinct(), "set_id", "left_semi")
    members = left.select("member").distinct().join(right.select("member").distinct(), "member")
    sides = written(_numbered(left.withColumn("kind", F.lit(1)).unionByName(right.withColumn("kind", F.lit(2))), members), "sides")
    right = sides.where("kind = 2")
    # Sets of the left are copied to blocks, so there are no more of these than memory and cores ask for.
    blocks = max(min(_blocks(right), SHARED_BLOCKS), -(-right.count() // BLOCK_ROWS))
    asked = pairs.withColumns({"block": F.pmod(F.xxhash64("other_id"), F.lit(blocks)).cast("int"), "kind": F.lit(0)})
    near = sides.where("kind = 1").join(asked.select("set_id", "block").distinct(), "set_id")
    rows = near.unionByName(right.withColumn("block", _block(blocks))).unionByName(asked, allowMissingColumns=True)
    id_type = right.schema["set_id"].dataType.simpleString()
    schema = f"id_1 {id_type}, id_2 {id_type}, common long" + "".join(f", {name} double" for name in sums)
    return rows.repartition(blocks, "block").groupBy("block").applyInArrow(meet, schema)
