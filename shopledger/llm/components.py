"""Connected components of a graph of links, in rounds of joins that halve the paths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.joins import spread_join
from shopledger.llm.texts import stored


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of ``links`` (a, b).

    Each round first ties every node's larger neighbours to its smallest one, then its smaller neighbours. The links
    end as one star for each component. Neighbours are never gathered in lists, the links of a node are dealt to several
    tasks, and each round is a written table.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "links")
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = spread_join(both.where("b > a"), low, "a", "b", parts=8).select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = spread_join(large, least, "a", "b", parts=8).select(F.explode(F.array(
            F.struct(F.col("a"), F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias(
            "l")).select("l.*").where("a <> b").distinct()
        links = stored(small, "links")
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        seen = state
