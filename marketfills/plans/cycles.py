"""Rings of addresses among which shares of one token can travel in a circle.

A ring is a strongly connected component of a token's trade graph, whose links run
from seller to buyer. Every address learns the least address that reaches it and the
least one that it reaches. Members of one ring always learn the same pair, so links
between different pairs are cut; where both are equal, the ring is found. What is
left goes through the same steps again, and every piece of it yields at least the
ring of its least address.

All steps are joins and grouped minima over distinct links. An address with millions
of partners is many small rows that adaptive execution may split, never one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.packing import packed, unpacked
from ..session import checkpoint_root

LINK = ["token_id", "seller", "buyer"]


def share_flows(trades: DataFrame) -> DataFrame:
    """Shares moved per token from one address to another; self-trades move none."""
    maker_buys = F.col("maker_side") == "BUY"
    return (
        trades.where((F.col("shares") > 0) & (F.col("maker") != F.col("taker")))
        .select(
            "token_id", "shares",
            F.when(maker_buys, F.col("taker")).otherwise(F.col("maker")).alias("seller"),
            F.when(maker_buys, F.col("maker")).otherwise(F.col("taker")).alias("buyer"),
        )
        .groupBy(*LINK)
        .agg(F.sum("shares").alias("shares"))
    )


def _passing(links: DataFrame) -> DataFrame:
    """Links whose seller also buys and whose buyer also sells: no other can be in a ring."""
    buys = links.select("token_id", F.col("buyer").alias("seller")).distinct()
    sells = links.select("token_id", F.col("seller").alias("buyer")).distinct()
    return links.join(buys, ["token_id", "seller"], "left_semi").join(sells, ["token_id", "buyer"], "left_semi").select(*LINK)


def _least_reached(links: DataFrame) -> DataFrame:
    """Per token and address: ``source``, the least address that reaches it, and
    ``target``, the least one that it reaches; every address reaches itself."""
    ends = links.select("token_id", F.explode(F.array("seller", "buyer")).alias("address")).distinct()
    state = ends.select("*", F.col("address").alias("source"), F.col("address").alias("target"), F.lit(True).alias("moved"))
    while not state.where("moved").isEmpty():
        news = state.where("moved")
        none = F.lit(None).cast(links.schema["seller"].dataType)
        forward = links.join(news.withColumnRenamed("address", "seller"), ["token_id", "seller"]).select(
            "token_id", F.col("buyer").alias("address"), "source", none.alias("target"))
        backward = links.join(news.withColumnRenamed("address", "buyer"), ["token_id", "buyer"]).select(
            "token_id", F.col("seller").alias("address"), none.alias("source"), "target")
        held = state.select("token_id", "address", "source", "target", F.struct("source", "target").alias("before"))
        heard = forward.unionByName(backward).withColumn("before", F.lit(None).cast(held.schema["before"].dataType))
        state = (
            held.unionByName(heard)
            .groupBy("token_id", "address")
            .agg(F.min("source").alias("source"), F.min("target").alias("target"), F.max("before").alias("before"))
            .withColumn("moved", F.struct("source", "target") != F.col("before"))
            .drop("before")
            .checkpoint()
        )
    return state.drop("moved")


def ring_members(links: DataFrame) -> DataFrame:
    """(token_id, address, ring) of every address in a ring of two or more, where
    ``ring`` is the ring's least address. ``links`` are distinct; ids are text or bytes."""
    checkpoint_root(links.sparkSession)
    found = links.select("token_id", F.col("seller").alias("address"), F.col("seller").alias("ring")).limit(0)
    links = _passing(links).checkpoint()
    while not links.isEmpty():
        reach = _least_reached(links)
        found = found.unionByName(reach.where("source = target").select("token_id", "address", F.col("source").alias("ring")))
        open_ends = reach.where("source != target")
        links = _passing(
            links.join(open_ends.withColumnRenamed("address", "seller"), ["token_id", "seller"])
            .join(open_ends.withColumnRenamed("address", "buyer"), ["token_id", "buyer", "source", "target"])
            .select(*LINK)
        ).checkpoint()
    return found


def wash_trade_cycles(trades: DataFrame, min_members: int = 3) -> DataFrame:
    """Every address in a ring of at least ``min_members``, with the shares it bought
    from and sold to other members."""
    checkpoint_root(trades.sparkSession)
    # Steps on the way move ids as bytes, whose order may differ from that of the texts.
    flows = share_flows(trades.withColumns({c: packed(F.col(c)) for c in ("token_id", "maker", "taker")})).checkpoint()
    members = ring_members(flows.select(*LINK))
    least = F.min(unpacked(F.col("address"))).alias("least")
    sizes = members.groupBy("token_id", "ring").agg(F.count(F.lit(1)).alias("members"), least).where(F.col("members") >= min_members)
    inside = (
        flows.join(members.withColumnRenamed("address", "seller"), ["token_id", "seller"])
        .join(members.withColumnRenamed("address", "buyer"), ["token_id", "buyer", "ring"])
    )

    def side(address: str, bought, sold) -> DataFrame:
        return inside.select("token_id", "ring", F.col(address).alias("address"), bought.alias("bought"), sold.alias("sold"))

    shares, none = F.col("shares"), F.lit(0.0)
    return (
        side("buyer", shares, none).unionByName(side("seller", none, shares))
        .groupBy("token_id", "ring", "address")
        .agg(F.sum("bought").alias("bought_shares"), F.sum("sold").alias("sold_shares"))
        .join(sizes, ["token_id", "ring"])
        .select(unpacked(F.col("token_id")).alias("token_id"), unpacked(F.col("address")).alias("address"), F.col("least").alias("ring"),
                "members", "bought_shares", "sold_shares")
    )
