"""Connected components of long-integer links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(id, component_id) for every end of ``links`` (columns a, b); a component has its smallest id.

    Each pass hangs every vertex's larger neighbours on its smallest neighbour, then does the same
    for its smaller ones. Links stay connected and end as one star around each smallest id. A pass
    is two joins on a per-vertex minimum, so a vertex with many links is never gathered in one row.
    """
    links = links.where("a <> b").select(F.least("a", "b").alias("lo"), F.greatest("a", "b").alias("hi")).distinct()
    links = stored(links)
    before = None
    while True:
        both = links.union(links.select("hi", "lo")).toDF("v", "u")
        least = both.groupBy("v").agg(F.least(F.min("u"), F.first("v")).alias("m"))
        large = both.where("u > v").join(least, "v").select(F.col("m").alias("lo"), F.col("u").alias("hi"))
        large = large.where("lo <> hi").distinct()
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(least, "hi").select("m", F.explode(F.array("lo", "hi")).alias("x"))
        links = stored(small.where("m <> x").select(F.col("m").alias("lo"), F.col("x").alias("hi")).distinct())
        now = links.agg(F.count("*"), F.sum(F.hash("lo", "hi").cast("long"))).first()
        if now == before:
            break
        before = now
    tops = links.select("lo").distinct().select(F.col("lo").alias("id"), F.col("lo").alias("component_id"))
    return links.select(F.col("hi").alias("id"), F.col("lo").alias("component_id")).union(tops)
