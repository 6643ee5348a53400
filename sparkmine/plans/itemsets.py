"""Frequent-itemset jobs over review baskets and retail receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.operators.itemsets import (
    association_rules,
    build_baskets,
    closed_itemsets,
    default_support,
    filter_baskets,
    frequent_itemsets,
    frequent_sequences,
    itemset_report,
    son_candidates,
)
from sparkmine.plans.common import user_business
from sparkmine.sources.files import write_csv, write_lines
from sparkmine.sources.tables import read_table

# DuckDB: retail baskets keyed by (day, customer) with normalised product ids.
RETAIL_BASKETS_SQL = """
SELECT txn_date, customer_id, list_sort(list(DISTINCT p)) AS items, count(DISTINCT p) AS n
FROM (SELECT txn_date, customer_id,
             CASE WHEN ltrim(product_id, '0') = '' THEN '0' ELSE ltrim(product_id, '0') END AS p
      FROM retail_lines WHERE customer_id IS NOT NULL) l
GROUP BY txn_date, customer_id
HAVING count(DISTINCT p) > {more_than}
"""

# DuckDB: support of every co-occurring product pair.
PRODUCT_PAIR_SUPPORT_SQL = """
WITH l AS (
  SELECT DISTINCT txn_date, customer_id,
         CASE WHEN ltrim(product_id, '0') = '' THEN '0' ELSE ltrim(product_id, '0') END AS p
  FROM retail_lines WHERE customer_id IS NOT NULL)
SELECT a.p AS product_1, b.p AS product_2, count(*) AS support
FROM l a JOIN l b ON a.txn_date = b.txn_date AND a.customer_id = b.customer_id AND a.p < b.p
GROUP BY 1, 2
"""


# DuckDB: product sequences of 1% of the customers (at least 4), one step a row and one more day each.
FREQUENT_PURCHASE_SEQUENCES_SQL = """
WITH RECURSIVE raw AS (
  SELECT DISTINCT customer_id AS c, try_strptime(txn_date, '%-m/%-d/%Y') AS d,
         CASE WHEN ltrim(product_id, '0') = '' THEN '0' ELSE ltrim(product_id, '0') END AS p
  FROM retail_lines WHERE customer_id IS NOT NULL),
l AS (SELECT * FROM raw WHERE d IS NOT NULL),
s AS (SELECT greatest(4, ceil(count(DISTINCT c) * 0.01)) AS least FROM l),
followed(c, products, d) AS (
  SELECT c, [p], min(d) FROM l GROUP BY c, p
  UNION ALL
  SELECT * FROM (
    SELECT f.c, list_append(f.products, l.p) AS products, min(l.d) AS d
    FROM followed f JOIN l ON l.c = f.c AND l.d > f.d GROUP BY 1, 2)
  QUALIFY count(*) OVER (PARTITION BY products) >= (SELECT least FROM s))
SELECT products, len(products) AS length, count(*) AS customers FROM followed
GROUP BY products HAVING count(*) >= (SELECT least FROM s)
"""


def normalised_product(col: str = "product_id"):
    """A product id read as a whole number and written without leading zeros."""
    return F.regexp_replace(F.trim(F.col(col)), r"^0+(?=[0-9])", "")


def retail_pairs(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_table(spark, folder, "retail_lines").select("txn_date", "customer_id", "product_id")
    return lines.where(F.col("customer_id").isNotNull()).select(
        "txn_date", "customer_id", normalised_product().alias("product")
    )


def retail_baskets(spark: SparkSession, folder: str, more_than: int = 0) -> DataFrame:
    """Day-and-customer baskets with strictly more than ``more_than`` distinct products."""
    return filter_baskets(build_baskets(retail_pairs(spark, folder), ["txn_date", "customer_id"], "product"), more_than)


def retail_baskets_job(spark: SparkSession, folder: str) -> DataFrame:
    return retail_baskets(spark, folder, more_than=0)


def frequent_retail_itemsets(
    spark: SparkSession, folder: str, more_than: int = 4, support: int | None = None, method: str = "fpgrowth"
) -> DataFrame:
    """Product sets in at least ``support`` kept baskets (default 1% of them, rounded up)."""
    baskets = retail_baskets(spark, folder, more_than).select("items").cache()
    s = support if support is not None else default_support(baskets)
    return frequent_itemsets(baskets, s, method=method)


def frequent_retail_itemsets_job(spark: SparkSession, folder: str) -> DataFrame:
    return frequent_retail_itemsets(spark, folder)


def retail_association_rules(
    spark: SparkSession, folder: str, more_than: int = 4, support: int | None = None, confidence: float = 0.5
) -> DataFrame:
    """Rules between products from the sets in at least ``support`` kept baskets (default 1% of them, rounded up)."""
    baskets = retail_baskets(spark, folder, more_than).select("items").cache()
    s = support if support is not None else default_support(baskets)
    return association_rules(frequent_itemsets(baskets, s), baskets.count(), confidence)


def retail_association_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """What else baskets with certain products hold in at least half of cases."""
    return retail_association_rules(spark, folder)


def purchase_steps(lines: DataFrame) -> DataFrame:
    """(follower, day, item) of the receipt lines with a customer and a day written M/D/YYYY."""
    day = F.when(F.col("txn_date").rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.try_to_date("txn_date", "M/d/yyyy"))
    steps = lines.select(F.col("customer_id").alias("follower"), day.alias("day"), normalised_product().alias("item"))
    return steps.where("follower is not null and day is not null")


def frequent_purchase_sequences(spark: SparkSession, folder: str, support: int | None = None) -> DataFrame:
    """Product sequences that at least ``support`` customers bought on later and later days (default 1% of them)."""
    steps = purchase_steps(read_table(spark, folder, "retail_lines"))
    s = support if support is not None else default_support(steps.select("follower").distinct())
    return frequent_sequences(steps, s).select(
        F.col("items").alias("products"), F.size("items").alias("length"), F.col("followers").alias("customers")
    )


def frequent_purchase_sequences_job(spark: SparkSession, folder: str) -> DataFrame:
    """What customers buy on later visits."""
    return frequent_purchase_sequences(spark, folder)


def frequent_itemset_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return itemset_report(frequent_retail_itemsets(spark, folder))


def write_itemset_report(report: DataFrame, path: str) -> None:
    """The report as one headed text file in position order."""
    write_lines(
        report,
        path,
        F.concat_ws("\t", F.col("position").cast("string"), F.col("size").cast("string"), "itemset", F.col("support").cast("string")),
        ["position"],
        header="position\tsize\titemset\tsupport",
    )


def write_frequent_sets(frequent: DataFrame, path: str) -> None:
    """Frequent sets as headed CSV ordered by size, then items."""
    write_csv(
        frequent, path, [F.col("size"), F.array_join("items", ",").alias("items"), "support"], ["size", "items"]
    )


def son_candidate_itemsets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Two-pass candidates for the retail baskets (more than 4 products, 2 chunks)."""
    baskets = retail_baskets(spark, folder, 4).select("items").cache()
    return son_candidates(baskets, default_support(baskets), chunks=2)


def product_pair_support_job(spark: SparkSession, folder: str) -> DataFrame:
    """Baskets containing each co-occurring product pair (no size filter)."""
    pairs = retail_pairs(spark, folder).distinct()
    other = pairs.select("txn_date", "customer_id", F.col("product").alias("product_2"))
    return (
        pairs.withColumnRenamed("product", "product_1")
        .join(other, ["txn_date", "customer_id"])
        .where(F.col("product_1") < F.col("product_2"))
        .groupBy("product_1", "product_2")
        .agg(F.count(F.lit(1)).alias("support"))
    )


def closed_review_sets(spark: SparkSession, folder: str, basket: str, item: str, support: int | None = None) -> DataFrame:
    """Closed sets of ``item`` ids in at least ``support`` baskets (default 1% of them, rounded up).

    A power user or a hot business can make every subset of dozens of ids frequent, so the closed sets
    are listed: each frequent set has the support of the best supported closed set that contains it.
    """
    baskets = build_baskets(user_business(spark, folder), [basket], item).select("items").cache()
    return closed_itemsets(baskets, support if support is not None else default_support(baskets, floor=1))


def closed_business_sets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Closed sets of businesses reviewed together by enough users."""
    return closed_review_sets(spark, folder, "user_id", "business_id")


def closed_reviewer_sets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Closed sets of users who reviewed enough businesses in common."""
    return closed_review_sets(spark, folder, "business_id", "user_id")
