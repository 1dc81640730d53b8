"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.session import cut_lineage


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Map each vertex to the smallest vertex it can reach, if that is not itself: columns vertex, component.

    Alternates two steps until nothing changes: every vertex hands the smallest of its
    neighbours first to its larger neighbours, then to its smaller ones. Edges never outgrow
    their first number, a hub's neighbours are never gathered in one place, and long chains
    shrink by a factor each round. Each round continues from a written table. Edges with a
    null end, loops and repeated edges change nothing.
    """
    def tally(stars: DataFrame) -> tuple:
        row = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        return tuple(row)

    stars = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(f"`{a}` <> `{b}`").distinct()
    stars, before = cut_lineage(stars, "components"), None
    while (now := tally(stars)) != before:
        before = now
        both = stars.union(stars.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = cut_lineage(small.union(least).distinct(), "components")
    return stars.select(F.col("u").alias("vertex"), F.col("v").alias("component"))
