"""Frequent itemsets: the worked example, agreement of the three miners, and brute force."""

import datetime as dt
import itertools
import random

import pytest

from compare import assert_same
from sparkmine.operators.itemsets import (
    apriori,
    association_rules,
    build_baskets,
    closed_itemsets,
    filter_baskets,
    frequent_itemsets,
    frequent_sequences,
    itemset_report,
    itemset_support,
    son_candidates,
)
from sparkmine.plans import itemsets as itemset_plans

EXAMPLE = [["100", "101", "102"], ["100", "101", "98"], ["100", "101", "102", "98"], ["101", "102"], ["98", "98"]]
EXPECTED = {("100",): 3, ("101",): 4, ("102",): 3, ("98",): 3, ("100", "101"): 3, ("101", "102"): 3}


def baskets_df(spark, baskets):
    pairs = [(f"b{i}", item) for i, b in enumerate(baskets) for item in b]
    return build_baskets(spark.createDataFrame(pairs, "basket string, item string"), ["basket"], "item")


def as_dict(df):
    return {tuple(r["items"]): r["support"] for r in df.collect()}


def brute(baskets, support):
    sets = [set(b) for b in baskets]
    items = sorted(set().union(*sets))
    out = {}
    for k in range(1, len(items) + 1):
        found = False
        for combo in itertools.combinations(items, k):
            n = sum(1 for s in sets if set(combo) <= s)
            if n >= support:
                out[combo] = n
                found = True
        if not found:
            break
    return out


@pytest.mark.parametrize("method", ["fpgrowth", "apriori", "son"])
def test_worked_example(spark, method):
    assert as_dict(frequent_itemsets(baskets_df(spark, EXAMPLE), 3, method=method)) == EXPECTED


def test_size_filter_is_strict(spark):
    kept = filter_baskets(baskets_df(spark, EXAMPLE), 2)
    assert as_dict(frequent_itemsets(kept, 3, method="apriori")) == {("100",): 3, ("101",): 3, ("100", "101"): 3}


def test_baskets_sort_as_text(spark):
    row = baskets_df(spark, [["98", "100", "98"]]).first()
    assert row["items"] == ["100", "98"] and row["n"] == 2


@pytest.mark.parametrize("seed", [11, 12])
def test_methods_agree_with_brute_force(spark, seed):
    rnd = random.Random(seed)
    items = [str(i) for i in range(9)]
    baskets = [rnd.sample(items, rnd.randint(1, 6)) for _ in range(40)]
    df = baskets_df(spark, baskets).cache()
    want = brute(baskets, 6)
    for method in ("fpgrowth", "apriori", "son"):
        assert as_dict(frequent_itemsets(df, 6, method=method)) == want
    cands = {tuple(r["items"]) for r in son_candidates(df, 6, chunks=3).collect()}
    assert set(want) <= cands
    support = as_dict(itemset_support(df, son_candidates(df, 6, chunks=3)))
    assert {k: v for k, v in support.items() if v >= 6} == want


def test_report_positions(spark):
    report = itemset_report(frequent_itemsets(baskets_df(spark, EXAMPLE), 3, method="apriori")).orderBy("position").collect()
    assert [r["itemset"] for r in report] == ["100", "101", "102", "98", "100,101", "101,102"]
    assert [r["position"] for r in report] == [1, 2, 3, 4, 5, 6]


def brute_closed(baskets, support):
    """Closed sets are the intersections of groups of baskets."""
    sets = {frozenset(b) for b in baskets if b}
    while True:
        more = sets | {a & b for a in sets for b in sets if a & b}
        if more == sets:
            break
        sets = more
    count = {tuple(sorted(s)): sum(s <= set(b) for b in baskets) for s in sets}
    return {s: n for s, n in count.items() if n >= support}


@pytest.mark.parametrize("support", [1, 3])
def test_closed_sets_match_brute_force(spark, support):
    rnd = random.Random(5)
    baskets = [rnd.sample("abcdefgh", rnd.randint(1, 6)) for _ in range(25)]
    assert as_dict(closed_itemsets(baskets_df(spark, baskets), support)) == brute_closed(baskets, support)


def test_closed_sets_of_equal_baskets_and_of_none(spark):
    # Every one of the 2^40 - 1 subsets is frequent; one set says it all.
    items = [f"i{j:02d}" for j in range(40)]
    df = baskets_df(spark, [items] * 5)
    assert as_dict(closed_itemsets(df, 2)) == {tuple(items): 5}
    assert closed_itemsets(df, 6).collect() == []


def test_rules_match_brute_force(spark):
    rng = random.Random(8)
    baskets = [set(rng.sample("abcdefg", rng.randint(1, 5))) for _ in range(60)]
    df = spark.createDataFrame([(sorted(b),) for b in baskets], "items array<string>")
    got = association_rules(apriori(df, 4), len(baskets), 0.5).collect()

    def n(items):
        return sum(set(items) <= b for b in baskets)

    want = {}
    for size in range(2, 6):
        for items in itertools.combinations("abcdefg", size):
            for b in items:
                rest = tuple(x for x in items if x != b)
                if n(items) >= 4 and n(items) / n(rest) >= 0.5:
                    want[rest, b] = (n(items), n(items) / n(rest), n(items) / n(rest) * 60 / n(b))
    assert {(tuple(r.antecedent), r.consequent): (r.support, r.confidence, pytest.approx(r.lift)) for r in got} == want and len(got) > 10


def test_sequences_match_brute_force(spark):
    rng = random.Random(3)
    steps = [(f, day, item) for f in range(12) for day in range(5) for item in rng.sample("abcd", rng.randint(0, 3))]
    steps += steps[:9]  # repeated lines

    def follows(f, items):
        end = -1
        for item in items:
            end = min((d for g, d, i in steps if (g, i) == (f, item) and d > end), default=None)
            if end is None:
                return False
        return True

    want = {items: n for size in range(1, 6) for items in itertools.product("abcd", repeat=size) if (n := sum(follows(f, items) for f in range(12))) >= 4}
    got = frequent_sequences(spark.createDataFrame(steps, "follower int, day int, item string"), 4).collect()
    assert {tuple(r["items"]): r.followers for r in got} == want and len(got) == len(want) > 20
    assert frequent_sequences(spark.createDataFrame([], "follower int, day int, item string"), 4).count() == 0


def test_purchase_steps_drop_faulty_days(spark):
    # Made-up receipt lines with days that don't exist or are written otherwise.
    rows = [("c", d, "007") for d in ("1/31/2001", "2/30/2001", "2001-01-31", "13/1/2001", "", None)] + [(None, "1/1/2001", "7")]
    steps = itemset_plans.purchase_steps(spark.createDataFrame(rows, "customer_id string, txn_date string, product_id string"))
    assert [tuple(r) for r in steps.collect()] == [("c", dt.date(2001, 1, 31), "7")]


def test_purchase_sequences_match_their_sql(spark, sf001):
    assert_same(itemset_plans.frequent_purchase_sequences_job(spark, sf001), sf001, itemset_plans.FREQUENT_PURCHASE_SEQUENCES_SQL)
