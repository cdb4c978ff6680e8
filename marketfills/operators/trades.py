"""Trade economics, the enriched ``trades`` table and per-participant legs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.constants import BASE_UNITS

TRADE_COLUMNS = (
    "transaction_hash", "log_index", "block_number", "block_timestamp", "block_time",
    "exchange_name", "exchange_version", "order_hash", "maker", "taker", "token_id",
    "condition_id", "outcome", "outcome_index", "question", "market_slug", "neg_risk",
    "maker_side", "taker_side", "shares", "usd_size", "price", "fee", "unmatched_market",
)

#: What trades show of their token and its market.
LISTED_COLUMNS = ("condition_id", "outcome", "outcome_index", "question", "market_slug", "neg_risk")

LEG_COLUMNS = (
    "transaction_hash", "log_index", "role", "address", "signed_shares", "signed_usd",
    "usd_size", "question", "outcome", "token_id",
)


def epoch_to_time(seconds: Column) -> Column:
    """Epoch seconds as a UTC wall-clock timestamp without zone."""
    return F.timestamp_seconds(seconds).cast("timestamp_ntz")


def trade_economics(fills: DataFrame) -> DataFrame:
    """Add block_time, both sides, shares, dollar size, price and fee.

    Stored side 0 means the maker buys: shares are the taker leg and dollars
    the maker leg; otherwise the reverse. Price is dollars over shares, NULL
    when shares are zero, not clamped.
    """
    buy = F.col("maker_side") == 0
    share_leg = F.when(buy, F.col("taker_amount_filled")).otherwise(F.col("maker_amount_filled")).cast("double")
    cash_leg = F.when(buy, F.col("maker_amount_filled")).otherwise(F.col("taker_amount_filled")).cast("double")
    return fills.select(
        "*",
        epoch_to_time(F.col("block_timestamp")).alias("block_time"),
        F.when(buy, F.lit("BUY")).otherwise(F.lit("SELL")).alias("maker_side_name"),
        F.when(buy, F.lit("SELL")).otherwise(F.lit("BUY")).alias("taker_side"),
        (share_leg / BASE_UNITS).alias("shares"),
        (cash_leg / BASE_UNITS).alias("usd_size"),
        F.when(share_leg != 0, cash_leg / share_leg).alias("price"),
        (F.col("fee").cast("double") / BASE_UNITS).alias("fee_usd"),
    ).drop("maker_side", "fee").withColumnsRenamed({"maker_side_name": "maker_side", "fee_usd": "fee"})


def listed_tokens(tokens: DataFrame, markets: DataFrame) -> DataFrame:
    """Every known token with ``LISTED_COLUMNS``."""
    mkt = markets.select("condition_id", "question", "market_slug", "neg_risk")
    return tokens.select("token_id", "condition_id", "outcome", "outcome_index").join(mkt, "condition_id", "left").select("token_id", *LISTED_COLUMNS)


def with_listing(priced: DataFrame, listed: DataFrame, *extra: str) -> DataFrame:
    """Rows of ``trade_economics`` with what ``listed_tokens`` says of their token."""
    joined = priced.join(listed.withColumn("__matched", F.lit(True)), "token_id", "left")
    return joined.withColumn("unmatched_market", F.col("__matched").isNull()).select(*TRADE_COLUMNS, *extra)


def trades(fills: DataFrame, tokens: DataFrame, markets: DataFrame) -> DataFrame:
    """Every fill with its token and market; ``unmatched_market`` flags fills
    whose token is unknown (a known token without a market is matched).

    Tokens meet their markets first, so that fills are joined, and moved, only once.
    Both sides are pruned to the few columns the view needs, so the adaptive planner can
    broadcast them once their size is known; a hot token then never concentrates in one
    shuffle partition.
    """
    return with_listing(trade_economics(fills), listed_tokens(tokens, markets))


def matched_trades(trades_df: DataFrame) -> DataFrame:
    """Trades whose token is known; rows without a market stay."""
    return trades_df.where(~F.col("unmatched_market"))


def participant_legs(trades_df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """A maker leg and a taker leg per trade with signed shares and cash.

    A buyer gets +shares and -dollars, a seller the reverse; fees are ignored.
    Both legs come from one scan through ``inline`` rather than a union of two
    scans.
    """
    def leg(role: str, address: str, side: str) -> Column:
        sign = F.when(F.col(side) == "BUY", F.lit(1.0)).otherwise(F.lit(-1.0))
        return F.struct(
            F.lit(role).alias("role"),
            F.col(address).alias("address"),
            (sign * F.col("shares")).alias("signed_shares"),
            (-sign * F.col("usd_size")).alias("signed_usd"),
        )
    keep = ["transaction_hash", "log_index", "usd_size", "question", "outcome", "token_id", *extra]
    return trades_df.select(*keep, F.inline(F.array(leg("maker", "maker", "maker_side"), leg("taker", "taker", "taker_side")))).select(
        *LEG_COLUMNS, *extra
    )
