"""The analytical recipes over ``trades`` and ``participant_legs``.

Each takes DataFrames and returns a lazy DataFrame. Top-k reports end with
``orderBy(...).limit(k)``, which Spark plans as a per-partition top-k
(``TakeOrderedAndProject``) instead of a global sort. Default parameters that
depend on the data (the busiest token or address) are one-row DataFrames
joined in, so each recipe stays a single distributed plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def order_key() -> Column:
    """Chain order of fills: block, then log index, then transaction hash."""
    return F.struct("block_number", "log_index", "transaction_hash")


def hour_of(ts: Column) -> Column:
    return F.date_trunc("hour", ts).cast("timestamp_ntz")


def day_of(ts: Column) -> Column:
    return F.date_trunc("day", ts).cast("timestamp_ntz")


def daily_volume(trades: DataFrame) -> DataFrame:
    """Fills, dollar volume and exact distinct tokens per UTC day, newest first."""
    return (
        trades.where(F.col("block_time").isNotNull())
        .groupBy(day_of(F.col("block_time")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("fills"),
            F.sum("usd_size").alias("volume_usd"),
            F.countDistinct("token_id").alias("active_tokens"),
        )
        .orderBy(F.col("day").desc())
    )


def top_markets(trades: DataFrame, limit: int = 25) -> DataFrame:
    """The ``limit`` (question, slug) groups with most dollar volume."""
    return (
        trades.where(F.col("question").isNotNull())
        .groupBy("question", "market_slug")
        .agg(
            F.sum("usd_size").alias("volume_usd"),
            F.count(F.lit(1)).alias("fills"),
            F.min("block_time").alias("first_trade"),
            F.max("block_time").alias("last_trade"),
        )
        .orderBy(F.col("volume_usd").desc(), F.col("question").asc(), F.col("market_slug").asc_nulls_last())
        .limit(limit)
    )


def busiest(df: DataFrame, key: str) -> DataFrame:
    """One-row DataFrame: the ``key`` value with most rows, ties smallest."""
    return (
        df.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
        .orderBy(F.col("__n").desc(), F.col(key).asc())
        .limit(1)
        .select(key)
    )


def _candles(priced: DataFrame, keys: list[str]) -> DataFrame:
    return priced.groupBy(*keys, hour_of(F.col("block_time")).alias("bucket")).agg(
        F.min_by("price", order_key()).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order_key()).alias("close"),
        F.sum("shares").alias("volume_shares"),
        F.sum("usd_size").alias("volume_usd"),
    )


def ohlc_hourly(trades: DataFrame, token_id: str | None = None) -> DataFrame:
    """Hourly candles of one token (default: the token with most trades).

    Open and close are the first and last price by (block, log index, hash);
    a NULL block time forms its own bucket; empty hours give no row.
    """
    if token_id is None:
        pick = trades.join(F.broadcast(busiest(trades, "token_id")), "token_id", "left_semi")
    else:
        pick = trades.where(F.col("token_id") == F.lit(token_id))
    candles = _candles(pick.where(F.col("price").isNotNull()), [])
    return candles.orderBy(F.col("bucket").asc_nulls_last())


def ohlc_all_tokens(trades: DataFrame) -> DataFrame:
    """Hourly candles of every token at once, one grouped aggregation."""
    return _candles(trades.where(F.col("price").isNotNull()), ["token_id"])


def outcome_vwap(trades: DataFrame, limit: int = 25) -> DataFrame:
    """Share-weighted price per (question, outcome) text for the ``limit``
    groups with most dollar volume; zero-share fills are left out."""
    priced = trades.where(F.col("price").isNotNull())
    return (
        priced.groupBy("question", "outcome")
        .agg(
            F.try_divide(F.sum(F.col("price") * F.col("shares")), F.nullif(F.sum("shares"), F.lit(0.0))).alias("vwap"),
            F.sum("usd_size").alias("volume_usd"),
        )
        .orderBy(F.col("volume_usd").desc(), F.col("question").asc_nulls_last(), F.col("outcome").asc_nulls_last())
        .limit(limit)
    )


def address_positions(legs: DataFrame, address: str | None = None) -> DataFrame:
    """Net shares and cash of one address per (question, outcome) (default:
    the address with most legs), largest absolute cash first."""
    if address is None:
        mine = legs.join(F.broadcast(busiest(legs, "address")), "address", "left_semi")
    else:
        mine = legs.where(F.col("address") == F.lower(F.lit(address)))
    return (
        mine.groupBy("question", "outcome")
        .agg(F.sum("signed_shares").alias("net_shares"), F.sum("signed_usd").alias("net_usd"))
        .orderBy(F.abs("net_usd").desc(), F.col("question").asc_nulls_last(), F.col("outcome").asc_nulls_last())
    )


def top_traders(legs: DataFrame, limit: int = 50) -> DataFrame:
    """Addresses touching most dollar volume on either side; a self-trade
    counts twice."""
    return (
        legs.groupBy("address")
        .agg(F.count(F.lit(1)).alias("fills"), F.sum("usd_size").alias("volume_usd"))
        .orderBy(F.col("volume_usd").desc(), F.col("address").asc())
        .limit(limit)
    )


def unmatched_volume(trades: DataFrame, limit: int = 20) -> DataFrame:
    """Unknown tokens with most fills, with their dollar volume."""
    return (
        trades.where(F.col("unmatched_market"))
        .groupBy("token_id")
        .agg(F.count(F.lit(1)).alias("fills"), F.sum("usd_size").alias("volume_usd"))
        .orderBy(F.col("fills").desc(), F.col("token_id").asc())
        .limit(limit)
    )


def contract_split(trades: DataFrame) -> DataFrame:
    """Activity and block span per contract label and layout version."""
    return (
        trades.groupBy("exchange_name", "exchange_version")
        .agg(
            F.count(F.lit(1)).alias("fills"),
            F.sum("usd_size").alias("volume_usd"),
            F.min("block_number").alias("first_block"),
            F.max("block_number").alias("last_block"),
        )
        .orderBy(F.col("fills").desc(), F.col("exchange_name").asc(), F.col("exchange_version").asc())
    )


def ledger_stats(trades: DataFrame, markets: DataFrame, tokens: DataFrame) -> DataFrame:
    """One row of table sizes and fill coverage. The dimension counts are
    scalar subqueries, so the fills are scanned once."""
    return trades.agg(
        markets.select(F.count(F.lit(1))).scalar().alias("markets"),
        tokens.select(F.count(F.lit(1))).scalar().alias("tokens"),
        F.count(F.lit(1)).alias("fills"),
        F.count_if(F.col("unmatched_market")).alias("unmatched_fills"),
        F.min("block_number").alias("first_block"),
        F.max("block_number").alias("last_block"),
        F.min("block_time").alias("first_time"),
        F.max("block_time").alias("last_time"),
    )
