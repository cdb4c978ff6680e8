"""Reports that look up prices and market states as of a moment.

An as-of lookup over a token's whole history would put a hot token into one task.
Here histories are cut by hour or day: each piece is ordered on its own, and only
one closing value per piece is carried on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.packing import packed, unpacked
from ..operators.trades import participant_legs
from .recipes import hour_of

TRADE_ORDER = ("block_number", "log_index", "transaction_hash")


def trade_markouts(trades: DataFrame, horizon_minutes: int = 60) -> DataFrame:
    """Per address and role: what its trades gained by the price move after them.

    The later price of a trade is that of the token's last priced trade no later than
    ``horizon_minutes`` after it, possibly its own. Trades without price or time, and
    those whose horizon ends after the latest trade, take no part.
    """
    later = F.col("block_time") + F.make_dt_interval(mins=F.lit(horizon_minutes))
    timed = trades.where(F.col("block_time").isNotNull())
    priced = timed.where(F.col("price").isNotNull())
    latest = timed.agg(F.max("block_time")).scalar()
    quotes = priced.select("token_id", F.col("block_time").alias("at"), *TRADE_ORDER, F.col("price").alias("quote"))
    asked = priced.where(later <= latest).withColumn("at", later)
    # A quote comes before the questions of the same moment.
    events = asked.unionByName(quotes, allowMissingColumns=True).withColumn("hour", hour_of(F.col("at")))
    within = Window.partitionBy("token_id", "hour").orderBy("at", F.col("quote").isNull(), *TRADE_ORDER).rowsBetween(Window.unboundedPreceding, 0)
    closing = events.groupBy("token_id", "hour").agg(F.max(F.when(F.col("quote").isNotNull(), F.struct("at", *TRADE_ORDER, "quote"))).alias("close"))
    before = Window.partitionBy("token_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = closing.select("token_id", "hour", F.last("close.quote", ignorenulls=True).over(before).alias("carried"))
    answered = events.withColumn("seen", F.last("quote", ignorenulls=True).over(within)).where("quote is null").join(carried, ["token_id", "hour"])
    moved = answered.withColumn("move", F.coalesce("seen", "carried") - F.col("price"))
    return participant_legs(moved, ("move",)).groupBy("address", "role").agg(
        F.count("*").alias("fills"), F.sum("usd_size").alias("volume_usd"), F.sum(F.col("signed_shares") * F.col("move")).alias("markout_usd"))


def trades_with_market_state(trades: DataFrame, history: DataFrame) -> DataFrame:
    """Every trade with the listing that its market had at that moment, if any.

    Each version of a market is placed on the days on which that market traded while it
    was valid, so trades meet versions by market and day, and a busy market spreads over
    its days.
    """
    trades = trades.select("transaction_hash", "log_index", "condition_id", "block_time").withColumn("day", F.to_date("block_time"))
    days = trades.select("condition_id", "day").distinct()
    lasts = (F.col("day") >= F.to_date("valid_from")) & (F.col("valid_to").isNull() | (F.col("day") <= F.to_date("valid_to")))
    fields = ("question", "active", "closed", "accepting_orders", "minimum_tick_size", "end_date_iso")
    listed = days.join(history.select("condition_id", "valid_from", "valid_to", *fields), "condition_id").where(lasts)
    t, v = trades.alias("t"), listed.alias("v")
    valid = (F.col("v.valid_from") <= F.col("t.block_time")) & (F.col("v.valid_to").isNull() | (F.col("t.block_time") < F.col("v.valid_to")))
    same = [F.col(f"t.{c}") == F.col(f"v.{c}") for c in ("condition_id", "day")]
    return t.join(v, [*same, valid], "left").select(
        "t.transaction_hash", "t.log_index", "t.condition_id", "t.block_time", F.col("v.valid_from").alias("listed_at"), *[f"v.{c}" for c in fields])


def portfolio_value_daily(trades: DataFrame) -> DataFrame:
    """Cash, value of open positions at last traded prices, and their sum, for every
    address on every trading day from its first one on.

    Trades without time take no part. A token that never had a price adds nothing.
    Positions meet the daily prices of their token as one row per change, and are only
    then spread over the days on which they lasted.
    """
    ids = {c: packed(F.col(c)) for c in ("token_id", "maker", "taker")}
    timed = trades.where(F.col("block_time").isNotNull()).withColumn("day", F.to_date("block_time")).withColumns(ids)
    days = timed.agg(F.sort_array(F.collect_set("day"))).scalar()

    def lasting(rows: DataFrame, *key: str) -> DataFrame:
        """Each row with the trading days, the place of its own day among them (``at``), and
        for how many days it lasted until the key's next row (``n``)."""
        following = F.lead("day").over(Window.partitionBy(*key).orderBy("day"))
        placed = rows.withColumn("following", following).withColumn("days", days).withColumn("at", F.array_position("days", F.col("day")))
        end = F.coalesce(F.array_position("days", F.col("following")), F.size("days") + 1)
        return placed.withColumn("n", (end - F.col("at")).cast("int")).withColumn("at", F.col("at").cast("int")).drop("following", "day")

    def up_to_day(*key: str):
        return Window.partitionBy(*key).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)

    last = timed.where(F.col("price").isNotNull()).groupBy("token_id", "day").agg(F.max(F.struct(*TRADE_ORDER, "price")).alias("last"))
    quoted = lasting(last.select("token_id", "day", F.max("last").over(up_to_day("token_id"))["price"].alias("price")), "token_id")
    stretches = F.sort_array(F.collect_list(F.struct("at", F.array_repeat("price", F.col("n")).alias("price"))))
    unpriced = F.array_repeat(F.lit(0.0), F.min("at") - 1)
    prices = quoted.groupBy("token_id").agg(F.concat(unpriced, F.flatten(stretches["price"])).alias("prices"))
    changes = participant_legs(timed, ("day",)).groupBy("address", "token_id", "day").agg(F.sum("signed_shares").alias("shares"), F.sum("signed_usd").alias("cash"))
    held = changes.select("address", "token_id", "day", *[F.sum(c).over(up_to_day("address", "token_id")).alias(c) for c in ("shares", "cash")])
    changed = lasting(held, "address", "token_id").drop("days").join(prices, "token_id", "left").withColumn("days", days)
    on_days = F.arrays_zip(*[F.slice(c, F.col("at"), F.col("n")).alias(name) for c, name in (
        (F.col("days"), "day"), (F.coalesce("prices", F.array_repeat(F.lit(0.0), F.size("days"))), "price"))])
    valued = changed.select("address", "shares", "cash", F.inline(on_days).alias("day", "price"))
    sums = valued.groupBy("address", "day").agg(F.sum("cash").alias("cash_usd"), F.sum(F.col("shares") * F.col("price")).alias("value_usd"))
    return sums.withColumn("address", unpacked(F.col("address"))).withColumn("pnl_usd", F.col("cash_usd") + F.col("value_usd"))


def market_resolution_timeline(tokens: DataFrame, pages: DataFrame, trades: DataFrame) -> DataFrame:
    """Per market the first listing walk that showed a winner, and its fills before and after.

    ``tokens`` are listing tokens with ``page_id`` and ``position``. Winners changed or
    withdrawn later change nothing; a market without trades has zeros.
    """
    won = tokens.where("winner").join(pages.select("page_id", "run_started_at", "fetched_at"), "page_id")
    shown = won.groupBy("condition_id", "run_started_at", "fetched_at", "page_id", "position").agg(
        F.sort_array(F.collect_list(F.struct("outcome_index", "token_id")))["token_id"].alias("winners"))
    first = shown.groupBy("condition_id").agg(F.min(F.struct("run_started_at", "fetched_at", "page_id", "position", "winners")).alias("s"))
    markets = first.select("condition_id", F.col("s.run_started_at").alias("walk_started_at"), F.col("s.fetched_at").alias("shown_at"), "s.winners")
    fills = trades.select("condition_id", "block_time").join(markets.select("condition_id", "shown_at"), "condition_id").groupBy("condition_id").agg(
        F.count_if(F.col("block_time") < F.col("shown_at")).alias("fills_before"), F.count_if(F.col("block_time") >= F.col("shown_at")).alias("fills_after"),
        F.count_if(F.col("block_time").isNull()).alias("fills_untimed"))
    return markets.join(fills, "condition_id", "left").fillna(0, ["fills_before", "fills_after", "fills_untimed"])
