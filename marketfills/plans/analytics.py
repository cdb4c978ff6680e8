"""Portfolio, market-structure and trader analytics over trades and legs.

All reports are grouped aggregations or windows over bounded groups, so Spark
plans partial (map-side) aggregation before each shuffle and a hot token or
address never has to fit one task. Where a per-entity timeline could be
unbounded (sessions, graph components) the work is split into time chunks or
rounds of joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .recipes import day_of, hour_of, order_key

SESSION_GAP_SECONDS = 30 * 60


def _secs(ts: Column) -> Column:
    """Timestamp without zone as epoch seconds (double), session zone UTC."""
    return F.unix_micros(ts.cast("timestamp")) / 1_000_000


def realized_pnl_resolved(legs: DataFrame, tokens: DataFrame) -> DataFrame:
    """PnL per (address, condition_id) of resolved markets: cash flow plus
    winning shares at one dollar. ``legs`` carries token_id."""
    tok = tokens.select("token_id", "condition_id", F.coalesce(F.col("winner"), F.lit(False)).alias("won"))
    resolved = tok.where("won").select("condition_id").distinct()
    value = tok.join(resolved, "condition_id", "left_semi").select(
        "token_id", "condition_id", F.when(F.col("won"), F.lit(1.0)).otherwise(F.lit(0.0)).alias("value")
    )
    return (
        legs.join(value, "token_id")
        .groupBy("address", "condition_id")
        .agg(
            F.sum("signed_usd").alias("net_usd"),
            F.sum(F.col("signed_shares") * F.col("value")).alias("payout"),
        )
        .withColumn("pnl", F.col("net_usd") + F.col("payout"))
    )


def resolution_calibration(trades: DataFrame, tokens: DataFrame) -> DataFrame:
    """Win rate and Brier score per decile of the last traded price of tokens
    whose outcome is known."""
    priced = trades.where(F.col("price").between(0.0, 1.0))
    last = priced.groupBy("token_id").agg(F.max_by("price", order_key()).alias("last_price"))
    known = tokens.where(F.col("winner").isNotNull()).select("token_id", "winner")
    y = F.when(F.col("winner"), F.lit(1.0)).otherwise(F.lit(0.0))
    return (
        last.join(known, "token_id")
        .withColumn("bucket", F.least(F.floor(F.col("last_price") * 10), F.lit(9)).cast("int"))
        .groupBy("bucket")
        .agg(
            F.count(F.lit(1)).alias("tokens"),
            F.count_if(F.col("winner")).alias("winners"),
            F.avg("last_price").alias("mean_price"),
            F.avg(y).alias("win_rate"),
            F.avg(F.pow(F.col("last_price") - y, 2)).alias("brier"),
        )
    )


def self_trades(trades: DataFrame) -> DataFrame:
    """Fills whose maker is also the taker."""
    return trades.where(F.col("maker") == F.col("taker")).select(
        "transaction_hash", "log_index", F.col("maker").alias("address"), "token_id", "block_time", "usd_size", "shares"
    )


def order_fill_summary(trades: DataFrame) -> DataFrame:
    """Per order hash: fills, distinct makers, volumes and block span."""
    return trades.groupBy("order_hash").agg(
        F.count(F.lit(1)).alias("fills"),
        F.countDistinct("maker").alias("makers"),
        F.sum("shares").alias("volume_shares"),
        F.sum("usd_size").alias("volume_usd"),
        F.min("block_number").alias("first_block"),
        F.max("block_number").alias("last_block"),
    )


def market_concentration(legs: DataFrame) -> DataFrame:
    """Top-address share and Herfindahl index of leg volume per market.
    ``legs`` carries condition_id."""
    per_address = (
        legs.where(F.col("condition_id").isNotNull())
        .groupBy("condition_id", "address")
        .agg(F.sum("usd_size").alias("v"))
    )
    agg = per_address.groupBy("condition_id").agg(
        F.sum("v").alias("total"),
        F.count(F.lit(1)).alias("traders"),
        F.max("v").alias("top"),
        F.sum(F.col("v") * F.col("v")).alias("sq"),
    )
    return agg.where(F.col("total") > 0).select(
        "condition_id",
        (F.col("total") / 2).alias("volume_usd"),
        "traders",
        (F.col("top") / F.col("total")).alias("top_share"),
        (F.col("sq") / (F.col("total") * F.col("total"))).alias("hhi"),
    )


def top_markets_per_day(trades: DataFrame, per_day: int = 5) -> DataFrame:
    """The ``per_day`` markets with most dollar volume on each UTC day."""
    daily = (
        trades.where(F.col("block_time").isNotNull() & F.col("condition_id").isNotNull())
        .groupBy(day_of(F.col("block_time")).alias("day"), "condition_id")
        .agg(F.sum("usd_size").alias("volume_usd"), F.count(F.lit(1)).alias("fills"), F.max("question").alias("question"))
    )
    w = Window.partitionBy("day").orderBy(F.col("volume_usd").desc(), F.col("condition_id").asc())
    return daily.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= per_day).select(
        "day", F.col("rank").cast("int").alias("rank"), "condition_id", "question", "volume_usd", "fills"
    )


def hourly_closes(trades: DataFrame) -> DataFrame:
    """Last priced trade per (token_id, UTC hour), NULL hours excluded."""
    return (
        trades.where(F.col("price").isNotNull() & F.col("block_time").isNotNull())
        .groupBy("token_id", hour_of(F.col("block_time")).alias("bucket"))
        .agg(F.max_by("price", order_key()).alias("close"))
    )


def outcome_price_sum(trades: DataFrame, tokens: DataFrame) -> DataFrame:
    """Hourly closes of both outcomes of two-outcome markets and their sum."""
    w_cnt = Window.partitionBy("condition_id")
    w_slot = Window.partitionBy("condition_id").orderBy(F.col("outcome_index").asc_nulls_last(), F.col("token_id").asc())
    pairs = (
        tokens.where(F.col("condition_id").isNotNull())
        .select("token_id", "condition_id", "outcome_index")
        .withColumn("n", F.count(F.lit(1)).over(w_cnt))
        .where(F.col("n") == 2)
        .withColumn("slot", F.row_number().over(w_slot) - 1)
        .select("token_id", "condition_id", "slot")
    )
    closes = hourly_closes(trades).join(pairs, "token_id")
    agg = closes.groupBy("condition_id", "bucket").agg(
        F.max(F.when(F.col("slot") == 0, F.col("close"))).alias("price_0"),
        F.max(F.when(F.col("slot") == 1, F.col("close"))).alias("price_1"),
    )
    return agg.where(F.col("price_0").isNotNull() & F.col("price_1").isNotNull()).withColumn(
        "price_sum", F.col("price_0") + F.col("price_1")
    )


def price_volatility_daily(trades: DataFrame) -> DataFrame:
    """Sample standard deviation of hour-to-hour log returns of closes, per
    token and UTC day."""
    closes = hourly_closes(trades).withColumn("day", day_of(F.col("bucket")))
    w = Window.partitionBy("token_id", "day").orderBy("bucket")
    prev = F.lag("close").over(w)
    ret = F.when((prev > 0) & (F.col("close") > 0), F.log(F.col("close") / prev))
    return (
        closes.withColumn("ret", ret)
        .groupBy("token_id", "day")
        .agg(
            F.count(F.lit(1)).alias("closes"),
            F.count("ret").alias("returns"),
            F.stddev_samp("ret").alias("volatility"),
        )
        .withColumn("volatility", F.when(F.col("returns") >= 2, F.col("volatility")))
    )


def whale_fills(trades: DataFrame, threshold: float = 10_000.0) -> DataFrame:
    """Fills of at least ``threshold`` dollars with market context."""
    return trades.where(F.col("usd_size") >= F.lit(threshold)).select(
        "transaction_hash", "log_index", "block_time", "token_id", "question", "outcome", "maker", "taker",
        "maker_side", "shares", "usd_size", "price",
    )


def rolling_24h_volume(trades: DataFrame) -> DataFrame:
    """Hourly and trailing-24-hour volume per token at each hour it traded.

    Trades are first reduced to one row per (token, hour); the range window
    then runs over those hourly rows only.
    """
    hourly = (
        trades.where(F.col("block_time").isNotNull())
        .groupBy("token_id", hour_of(F.col("block_time")).alias("bucket"))
        .agg(F.sum("usd_size").alias("volume_usd_1h"), F.count(F.lit(1)).alias("fills_1h"))
    )
    w = Window.partitionBy("token_id").orderBy(_secs(F.col("bucket"))).rangeBetween(-23 * 3600, 0)
    return hourly.select(
        "token_id", "bucket", "volume_usd_1h",
        F.sum("volume_usd_1h").over(w).alias("volume_usd_24h"),
        F.sum("fills_1h").over(w).alias("fills_24h"),
    )


def positions_all_addresses(legs: DataFrame) -> DataFrame:
    """Net shares, net cash and leg count per (address, token_id)."""
    return legs.groupBy("address", "token_id").agg(
        F.sum("signed_shares").alias("net_shares"),
        F.sum("signed_usd").alias("net_usd"),
        F.count(F.lit(1)).alias("legs"),
    )


def market_daily_volume(legs: DataFrame) -> DataFrame:
    """Daily fills, volumes and exact distinct addresses per market, in one
    aggregation over legs (maker legs carry the per-trade sums). ``legs``
    carries block_time, condition_id and shares."""
    maker = F.col("role") == "maker"
    return (
        legs.where(F.col("block_time").isNotNull())
        .groupBy("condition_id", day_of(F.col("block_time")).alias("day"))
        .agg(
            F.count_if(maker).alias("fills"),
            F.sum(F.when(maker, F.col("usd_size"))).alias("volume_usd"),
            F.sum(F.when(maker, F.col("shares"))).alias("volume_shares"),
            F.countDistinct("address").alias("traders"),
        )
    )


def token_daily_summary(trades: DataFrame) -> DataFrame:
    """Per (token, UTC day): fills, volumes, VWAP and first and last price."""
    priced = F.col("price").isNotNull()
    key = F.when(priced, order_key())
    return (
        trades.where(F.col("block_time").isNotNull())
        .groupBy("token_id", day_of(F.col("block_time")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("fills"),
            F.sum("usd_size").alias("volume_usd"),
            F.sum("shares").alias("volume_shares"),
            F.try_divide(F.sum(F.when(priced, F.col("usd_size"))), F.sum(F.when(priced, F.col("shares")))).alias("vwap"),
            F.min_by("price", key).alias("first_price"),
            F.max_by("price", key).alias("last_price"),
        )
    )


def tag_volume_daily(trades: DataFrame, markets: DataFrame) -> DataFrame:
    """Fills, volume, markets and distinct traders per market tag and UTC day.

    A trade counts for each distinct tag of its market, or for the NULL tag if it has
    none. Trades are brought to one row per market, day and address before they meet
    the tags, so a market with many tags multiplies sums, not trades."""
    tags = markets.select("condition_id", F.array_distinct(F.array_compact("tags")).alias("tags"))
    dated = trades.where(F.col("block_time").isNotNull()).withColumn("day", day_of(F.col("block_time")))

    def tagged(rows: DataFrame) -> DataFrame:
        return rows.join(tags, "condition_id", "left").select("*", F.explode_outer("tags").alias("tag")).drop("tags")

    markets_daily = dated.groupBy("condition_id", "day").agg(F.count(F.lit(1)).alias("fills"), F.sum("usd_size").alias("volume_usd"))
    volumes = tagged(markets_daily).groupBy("tag", "day").agg(
        F.sum("fills").alias("fills"), F.sum("volume_usd").alias("volume_usd"), F.count("condition_id").alias("markets"))
    active = dated.select("condition_id", "day", F.explode(F.array("maker", "taker")).alias("address")).distinct()
    traders = tagged(active).select("tag", "day", "address").distinct().groupBy("tag", "day").agg(F.count("address").alias("traders"))
    same = volumes["tag"].eqNullSafe(traders["tag"]) & (volumes["day"] == traders["day"])
    return volumes.join(traders, same).select(volumes["*"], "traders")


def daily_active_traders(legs: DataFrame) -> DataFrame:
    """Exact distinct addresses per UTC day: any leg, maker legs, taker legs.

    Each address is first brought to one row per day that says which sides it took."""
    return (
        legs.where(F.col("block_time").isNotNull())
        .groupBy(day_of(F.col("block_time")).alias("day"), "address")
        .agg(F.max(F.col("role") == "maker").alias("made"), F.max(F.col("role") == "taker").alias("took"))
        .groupBy("day")
        .agg(F.count("address").alias("traders"), F.count_if("made").alias("makers"), F.count_if("took").alias("takers"))
    )


def approx_daily_traders(legs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct addresses per UTC day."""
    return (
        legs.where(F.col("block_time").isNotNull())
        .groupBy(day_of(F.col("block_time")).alias("day"))
        .agg(F.approx_count_distinct("address", rsd).cast("double").alias("traders_est"))
    )


def new_traders_daily(legs: DataFrame) -> DataFrame:
    """Addresses trading for the first time per day and the running total.

    The running total is a window over one row per day, a table whose size
    is the number of days, not the number of trades.
    """
    dated = legs.where(F.col("block_time").isNotNull()).select("address", day_of(F.col("block_time")).alias("day"))
    firsts = dated.groupBy("address").agg(F.min("day").alias("day")).groupBy("day").agg(F.count(F.lit(1)).alias("n"))
    days = dated.select("day").distinct()
    per_day = days.join(firsts, "day", "left").select("day", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("new_traders"))
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.withColumn("cumulative_traders", F.sum("new_traders").over(w).cast("long"))


def fee_revenue_daily(trades: DataFrame) -> DataFrame:
    """Fees, fills, fee-paying fills and volume per UTC day and contract."""
    return (
        trades.where(F.col("block_time").isNotNull())
        .groupBy(day_of(F.col("block_time")).alias("day"), "exchange_name")
        .agg(
            F.sum("fee").alias("fee_usd"),
            F.count(F.lit(1)).alias("fills"),
            F.count_if(F.col("fee") > 0).alias("fee_fills"),
            F.sum("usd_size").alias("volume_usd"),
        )
    )


def trader_sessions(legs: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions of each address separated by more than ``gap_seconds``.

    Sessions are first cut within (address, UTC hour) chunks, so a very active
    address spreads over many tasks; a second, much smaller pass over those
    chunk sessions stitches the ones closer than the gap.
    """
    timed = legs.where(F.col("block_time").isNotNull()).select(
        "address", "block_time", "usd_size", _secs(F.col("block_time")).alias("t"), hour_of(F.col("block_time")).alias("chunk")
    )
    w1 = Window.partitionBy("address", "chunk").orderBy("t")
    starts = F.when(F.lag("t").over(w1).isNull() | (F.col("t") - F.lag("t").over(w1) > gap_seconds), 1).otherwise(0)
    pieces = (
        timed.withColumn("sid", F.sum(starts).over(w1.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("address", "chunk", "sid")
        .agg(
            F.min("block_time").alias("session_start"),
            F.max("block_time").alias("session_end"),
            F.min("t").alias("t0"),
            F.max("t").alias("t1"),
            F.count(F.lit(1)).alias("legs"),
            F.sum("usd_size").alias("volume_usd"),
        )
    )
    w2 = Window.partitionBy("address").orderBy("t0", "t1")
    prev_end = F.max("t1").over(w2.rowsBetween(Window.unboundedPreceding, -1))
    joins = F.when(prev_end.isNull() | (F.col("t0") - prev_end > gap_seconds), 1).otherwise(0)
    return (
        pieces.withColumn("gid", F.sum(joins).over(w2.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("address", "gid")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("legs").alias("legs"),
            F.sum("volume_usd").alias("volume_usd"),
        )
        .drop("gid")
    )


def approx_price_quantiles(trades: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile price per token (Greenwald-
    Khanna sketches merged across partitions) with the exact fill count."""
    q = F.percentile_approx("price", [0.05, 0.5, 0.95], accuracy)
    return (
        trades.where(F.col("price").isNotNull())
        .groupBy("token_id")
        .agg(F.count(F.lit(1)).alias("fills"), q.alias("q"))
        .select("token_id", "fills", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"))
    )


def approx_top_traders(legs: DataFrame, support: float = 0.01) -> DataFrame:
    """Addresses touching at least ``support`` of all leg volume.

    Every partition sums its legs by address before the shuffle, so a busy address
    arrives as one row per partition. Volumes are sums of doubles, exact up to their
    rounding.
    """
    volumes = legs.groupBy("address").agg(F.sum("usd_size").alias("volume_usd_est"))
    total = legs.agg(F.sum("usd_size")).scalar()
    return volumes.where((F.col("volume_usd_est") > 0) & (F.col("volume_usd_est") >= support * total))


def sample_trades_per_market(trades: DataFrame, fraction: float = 0.01, seed: int = 42, bins: int = 1024) -> DataFrame:
    """Reproducible stratified sample: the ``max(1, round(n * fraction))`` lowest
    draws of every market's ``n`` trades, where a draw is a seeded hash of the key.

    Draws are counted per market and range of values first. Those counts tell how many
    trades to take from each range, so only trades of one range are ever ranked together.
    """
    modulus = 2**31 - 1
    u = F.pmod(F.xxhash64(F.lit(seed), "transaction_hash", "log_index"), F.lit(modulus)) / F.lit(float(modulus))
    drawn = trades.withColumn("__u", u).withColumn("__bin", F.floor(F.col("__u") * bins))
    market = Window.partitionBy("__market")
    size, reached = F.sum("__n").over(market), F.sum("__n").over(market.orderBy("__range"))
    wanted = F.greatest(F.lit(1), F.round(size * fraction))
    ranges = (
        drawn.groupBy(F.col("condition_id").alias("__market"), F.col("__bin").alias("__range"))
        .agg(F.count(F.lit(1)).alias("__n"))
        .withColumn("__take", wanted - reached + F.col("__n"))
        .where("__take > 0")
    )
    found = drawn.join(ranges, F.col("condition_id").eqNullSafe(F.col("__market")) & (F.col("__bin") == F.col("__range")))
    order = Window.partitionBy("condition_id", "__bin").orderBy("__u", "transaction_hash", "log_index")
    return found.withColumn("__rank", F.row_number().over(order)).where("__rank <= __take").select(trades.columns)


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def trader_components(trades: DataFrame, max_rounds: int = 64, checkpoint_every: int = 1) -> DataFrame:
    """Connected components of the counterparty graph (maker--taker edges).

    Alternating large-star and small-star rounds (Kiveris et al., 2014) turn
    every component into a star around its least address in O(log^2 n)
    rounds. Each round is joins and grouped minima, so a hub address with
    millions of counterparties is never gathered into one group; the edge set
    is checkpointed between rounds to keep the lineage short.
    """
    spark = trades.sparkSession
    pairs = trades.select(F.col("maker").alias("u"), F.col("taker").alias("v"))
    nodes = pairs.select(F.col("u").alias("address")).union(pairs.select(F.col("v").alias("address"))).distinct()
    edges = pairs.where(F.col("u") != F.col("v")).select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()

    def large_star(e: DataFrame) -> DataFrame:
        d = _undirected(e)
        m = d.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        return d.where(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()

    def small_star(e: DataFrame) -> DataFrame:
        d = _undirected(e)
        lower = d.where(F.col("v") < F.col("u"))
        m = lower.groupBy("u").agg(F.min("v").alias("m"))
        moved = lower.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        own = m.select("u", F.col("m").alias("v"))
        out = moved.union(own)
        return out.where(F.col("u") != F.col("v")).select(
            F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")
        ).distinct()

    def signature(e: DataFrame):
        row = e.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("h")).first()
        return row["n"], row["h"]

    from ..session import checkpoint_root

    checkpoint_root(spark)
    edges = edges.checkpoint(eager=True)
    last = signature(edges)
    for i in range(max_rounds):
        edges = small_star(large_star(edges))
        if (i + 1) % checkpoint_every == 0:
            edges = edges.checkpoint(eager=True)
        sig = signature(edges)
        if sig == last:
            break
        last = sig
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    root = _undirected(edges).groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("component"))
    labelled = nodes.join(root, nodes["address"] == root["u"], "left").select(
        "address", F.coalesce(F.col("component"), F.col("address")).alias("component")
    )
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "component").select("address", "component", "size")


def wash_trade_rings(trades: DataFrame, min_trades: int = 3, max_net_ratio: float = 0.1) -> DataFrame:
    """Pairs of distinct addresses trading one token back and forth: at least
    ``min_trades`` fills between them in both directions, with net shares
    moved at most ``max_net_ratio`` of gross shares.

    Each trade contributes exactly one (token, pair) row, so the work is one
    grouped aggregation with no pair enumeration.
    """
    a = F.least("maker", "taker")
    b = F.greatest("maker", "taker")
    # Shares received by the lower address of the pair: its buys minus sells.
    lower_buys = F.when(F.col("maker") == a, F.col("maker_side") == "BUY").otherwise(F.col("taker_side") == "BUY")
    flow = F.when(lower_buys, F.col("shares")).otherwise(-F.col("shares"))
    pairs = (
        trades.where(F.col("maker") != F.col("taker"))
        .select("token_id", a.alias("address_a"), b.alias("address_b"), flow.alias("flow"), "shares", "usd_size")
        .groupBy("token_id", "address_a", "address_b")
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.count_if(F.col("flow") > 0).alias("a_buys"),
            F.count_if(F.col("flow") < 0).alias("b_buys"),
            F.sum("shares").alias("gross_shares"),
            F.sum("flow").alias("net_shares"),
            F.sum("usd_size").alias("gross_usd"),
        )
    )
    return pairs.where(
        (F.col("trades") >= min_trades)
        & (F.col("a_buys") > 0)
        & (F.col("b_buys") > 0)
        & (F.abs("net_shares") <= max_net_ratio * F.col("gross_shares"))
    )
