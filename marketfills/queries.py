"""Runnable jobs: one function per query, each taking ``(spark, data_dir)``.

``data_dir`` is a folder of landed tables (chain_logs, block_headers,
clob_pages, gamma_responses, load_progress). Each function reads the whole
tables, runs one job and returns its result as a DataFrame. Jobs that write
tables write them below a fresh folder of ``spark.checkpoint.dir`` and return
what they wrote, read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .jobs import catalog as C
from .jobs import fills as FJ
from .jobs import refresh as RF
from .jobs import tables as TB
from .jobs.trade_days import TradeDays
from .ledger import Ledger
from .operators import logs as L
from .operators import metadata as M
from .plans import analytics as A
from .plans import periods as P
from .plans.coverage import load_coverage as coverage
from .plans.cycles import wash_trade_cycles as cycles
from .plans.lots import fifo_realized_pnl as fifo
from .plans import recipes as R
from .plans import timelines as TL
from .session import apply_conf, file_listing, fresh_folder
from .sources import landed
from .streaming import pipelines as S
from .streaming.trades import StreamedLedger, stream_trades as record_arrivals


_LEDGERS: dict[tuple, tuple[tuple, Ledger]] = {}


def _signature(spark: SparkSession, data_dir: str) -> tuple:
    """Files of the landed tables with their sizes and times, on any file system."""
    return tuple(file_listing(spark, f"{data_dir}/{name}.parquet") for name in landed.SCHEMAS)


def _ledger(spark: SparkSession, data_dir: str) -> Ledger:
    """The ledger of ``data_dir`` for this session, shared by every query of
    the session so the decoded fills and the catalog are checkpointed once."""
    apply_conf(spark)
    key = (spark.sparkContext.applicationId, os.path.abspath(data_dir) if "://" not in data_dir else data_dir)
    sig = _signature(spark, data_dir)
    hit = _LEDGERS.get(key)
    if hit is None or hit[0] != sig:
        _LEDGERS[key] = (sig, Ledger(spark, data_dir))
    return _LEDGERS[key][1]


def reset_ledgers() -> None:
    """Forget shared ledgers, so the next query rebuilds from the landed tables."""
    _LEDGERS.clear()


# -- scans, selection, decoding --------------------------------------------

def scan_logs(spark: SparkSession, data_dir: str, from_block: int | None = None, to_block: int | None = None) -> DataFrame:
    return landed.scan_logs(_ledger(spark, data_dir).chain_logs, from_block, to_block)


def scan_block_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ledger(spark, data_dir).block_times


def scan_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ledger(spark, data_dir).listing_payloads.select("page_id", "position", "payload")


def scan_lookup_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.scan_lookup_responses(_ledger(spark, data_dir).table("gamma_responses"))


def select_contracts(spark: SparkSession, data_dir: str, mode: str = "v2") -> DataFrame:
    return L.select_contracts(_ledger(spark, data_dir).chain_logs, mode)


def label_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.label_exchange(_ledger(spark, data_dir).chain_logs)


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ledger(spark, data_dir).latest_logs


def quarantine_logs(spark: SparkSession, data_dir: str, mode: str = "all", strict: bool = False) -> DataFrame:
    """Rejected logs of ``mode``, written to a quarantine table and read back."""
    lg = _ledger(spark, data_dir)
    store = FJ.FillStore(spark, fresh_folder(spark, "quarantine_logs"))
    store.quarantine_rows(L.rejected_logs(lg.classified(mode), strict=strict), "quarantine_logs")
    return store.quarantine().select("transaction_hash", "log_index", "block_number", "reject_reason")


def decode_fills(spark: SparkSession, data_dir: str, mode: str = "v2") -> DataFrame:
    return _ledger(spark, data_dir).fills(mode)


def decode_fills_v2(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.decode_layout(_ledger(spark, data_dir).chain_logs, "v2")


def decode_fills_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.decode_layout(_ledger(spark, data_dir).chain_logs, "v1")


def attach_block_time(spark: SparkSession, data_dir: str) -> DataFrame:
    lg = _ledger(spark, data_dir)
    return lg.fills("all").select("transaction_hash", "log_index", "block_number", "block_timestamp")


def trade_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    from .operators.trades import trade_economics as econ

    return econ(_ledger(spark, data_dir).fills("all")).select(
        "transaction_hash", "log_index", "block_time", "maker_side", "taker_side", "shares", "usd_size", "price", "fee"
    )


# -- loads ----------------------------------------------------------------

def _store(spark: SparkSession, lg: Ledger, name: str, seeded: bool = True) -> FJ.FillStore:
    return FJ.FillStore(spark, fresh_folder(spark, name), lg.table("load_progress") if seeded else None)


def confirmed_range(spark: SparkSession, data_dir: str, mode: str = "v2", from_block: int = 0, to_block: int | None = None,
                    max_blocks: int | None = None, buffer: int = 64) -> DataFrame:
    lg = _ledger(spark, data_dir)
    r = FJ.confirmed_range(lg.chain_logs, lg.table("load_progress"), mode, from_block, to_block, max_blocks, buffer)
    return FJ.range_frame(spark, r)


def first_fill_block(spark: SparkSession, data_dir: str, mode: str = "v2", start: int = 0) -> DataFrame:
    lg = _ledger(spark, data_dir)
    return spark.createDataFrame([(FJ.first_fill_block(lg.chain_logs, mode, start),)], "block_number long")


def ingest_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return FJ.ingest_progress(_ledger(spark, data_dir).table("load_progress"))


def chain_sync(spark: SparkSession, data_dir: str, mode: str = "v2", from_block: int = 0, to_block: int | None = None,
               max_blocks: int | None = None, buffer: int = 64, root: str | None = None) -> DataFrame:
    """One load into the fills table in ``root``, from where its last load ended, or
    into an empty one; returns the inserted fills."""
    lg = _ledger(spark, data_dir)
    store = FJ.FillStore(spark, root or fresh_folder(spark, "chain_sync"), lg.table("load_progress"))
    out = FJ.chain_sync(store, lg.chain_logs, lg.block_times, mode, from_block, to_block, max_blocks, buffer)
    return store.loaded(out["load_id"])


def ingest_report(spark: SparkSession, data_dir: str, mode: str = "v2") -> DataFrame:
    lg = _ledger(spark, data_dir)
    store = _store(spark, lg, "ingest_report")
    out = FJ.chain_sync(store, lg.chain_logs, lg.block_times, mode)
    r = FJ.LoadRange(out["stream"], out["start_block"], out["end_block"])
    return FJ.ingest_report(lg.chain_logs, r, out["inserted"], mode)


def fill_store_replay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads of all modes into one table, each stopped once and run again."""
    lg = _ledger(spark, data_dir)
    return FJ.replay_report(_store(spark, lg, "fill_store_replay_report"), lg.chain_logs, lg.block_times)


def append_new_fills(spark: SparkSession, data_dir: str, cutoff: str = "2026-09-06 00:00:00") -> DataFrame:
    """Load fills landed before ``cutoff``, then append the later batch;
    returns the rows the batch inserted."""
    lg = _ledger(spark, data_dir)
    store = _store(spark, lg, "append_new_fills", seeded=False)
    when = F.lit(cutoff).cast("timestamp_ntz")
    before = lg.chain_logs.where(F.col("landed_at") < when)
    after = lg.chain_logs.where(F.col("landed_at") >= when)
    store.append_new(L.decode_fills(before, lg.block_times, "all"), "stored")
    store.append_new(L.decode_fills(after, lg.block_times, "all"), "batch")
    return store.loaded("batch")


def reconcile_fills(spark: SparkSession, data_dir: str, cutoff: str = "2026-09-06 00:00:00", buffer: int = 64) -> DataFrame:
    """Store the confirmed fills known at ``cutoff``, then repair them by all logs
    landed since: reorganised, removed and late ones. Returns the repairs made."""
    lg = _ledger(spark, data_dir)
    store = _store(spark, lg, "reconcile_fills", seeded=False)
    before = lg.chain_logs.where(F.col("landed_at") < F.lit(cutoff).cast("timestamp_ntz"))
    head = before.agg(F.max("block_number")).first()[0]
    if head is None:
        return store.repair(store.fills(), 0)
    limit = head - buffer
    store.append_new(L.decode_fills(before, lg.block_times, "all").where(F.col("block_number") < limit), "stored")
    return store.repair(lg.fills("all"), limit)


# -- metadata -------------------------------------------------------------

def normalize_clob_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ledger(spark, data_dir).clob_markets


def explode_clob_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ledger(spark, data_dir).clob_tokens


def quarantine_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    lg = _ledger(spark, data_dir)
    store = C.CatalogStore(spark, fresh_folder(spark, "quarantine_markets"))
    store.quarantine(M.quarantine_markets(lg.listing_parsed))
    return spark.read.parquet(f"{store.root}/market_quarantine")


def normalize_gamma_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ledger(spark, data_dir).gamma_markets


def zip_gamma_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ledger(spark, data_dir).gamma_tokens


def market_sync(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the listing into the markets and tokens tables in ``root``, or into fresh
    ones; returns markets. The load's totals are in the table listing_loads beside them."""
    lg = _ledger(spark, data_dir)
    store = C.CatalogStore(spark, root or fresh_folder(spark, "market_sync"))
    C.market_sync(store, lg.listing_parsed, lg.table("clob_pages"))
    return store.markets()


def upsert_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    lg = _ledger(spark, data_dir)
    store = C.CatalogStore(spark, fresh_folder(spark, "upsert_markets"))
    return C.upsert_latest_walk(store, lg.listing_parsed, lg.table("clob_pages"))[0]


def upsert_tokens(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge the listing's tokens into the tokens table in ``root``, or into a fresh one;
    returns the table. The table merges beside it counts the new ones."""
    store = C.CatalogStore(spark, root or fresh_folder(spark, "upsert_tokens"))
    store.write_versions("tokens", _ledger(spark, data_dir).listing_tokens, "token_id")
    return store.tokens()


def metadata_report(spark: SparkSession, data_dir: str) -> DataFrame:
    lg = _ledger(spark, data_dir)
    return C.metadata_report(lg.table("clob_pages"), lg.listing_parsed, lg.clob_tokens)


def backfill_markets(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge the markets that lookups of unmatched tokens brought; returns those markets.
    The table backfills in ``root`` says how many tokens were asked for and resolved."""
    lg = _ledger(spark, data_dir)
    store = C.CatalogStore(spark, root or fresh_folder(spark, "backfill_markets"))
    C.market_sync(store, lg.listing_parsed, lg.table("clob_pages"))
    found, found_tokens = lg.backfill
    C.merge_backfill(store, lg.unmatched_token_ids(), found, found_tokens)
    return store.markets().join(found.select("condition_id"), "condition_id", "left_semi")


def backfill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    lg = _ledger(spark, data_dir)
    requested = lg.unmatched_token_ids()
    still = requested.join(lg.catalog_tokens.select("token_id"), "token_id", "left_anti")
    n_req = requested.select(F.count(F.lit(1))).scalar()
    n_still = still.select(F.count(F.lit(1))).scalar()
    return spark.range(1).select(
        n_req.alias("requested"), (n_req - n_still).alias("resolved"), n_still.alias("still_missing")
    )


# -- trades and recipes -----------------------------------------------------

def trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ledger(spark, data_dir).trades


def trades_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    from .operators.trades import matched_trades

    return matched_trades(_ledger(spark, data_dir).trades)


def participant_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ledger(spark, data_dir).legs


def ledger_status(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The row of table sizes and coverage, and beside it the cursor of every fill stream."""
    lg = _ledger(spark, data_dir)
    return R.ledger_stats(lg.trades, lg.catalog_markets, lg.catalog_tokens), FJ.ingest_progress(lg.table("load_progress"))


def ledger_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger_status(spark, data_dir)[0]


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_volume(_ledger(spark, data_dir).priced_fills)


def top_markets(spark: SparkSession, data_dir: str, limit: int = 25) -> DataFrame:
    return R.top_markets(_ledger(spark, data_dir).trades, limit)


def ohlc_hourly(spark: SparkSession, data_dir: str, token_id: str | None = None) -> DataFrame:
    return R.ohlc_hourly(_ledger(spark, data_dir).priced_fills, token_id)


def outcome_vwap(spark: SparkSession, data_dir: str, limit: int = 25) -> DataFrame:
    return R.outcome_vwap(_ledger(spark, data_dir).trades, limit)


def address_positions(spark: SparkSession, data_dir: str, address: str | None = None) -> DataFrame:
    return R.address_positions(_ledger(spark, data_dir).legs, address)


def top_traders(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    return R.top_traders(_ledger(spark, data_dir).priced_legs(), limit)


def unmatched_volume(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    return R.unmatched_volume(_ledger(spark, data_dir).trades, limit)


def contract_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.contract_split(_ledger(spark, data_dir).priced_fills)


def ohlc_all_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.ohlc_all_tokens(_ledger(spark, data_dir).priced_fills)


# -- extended analytics ---------------------------------------------------

def realized_pnl_resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    lg = _ledger(spark, data_dir)
    return A.realized_pnl_resolved(lg.priced_legs(), lg.catalog_tokens)


def resolution_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    lg = _ledger(spark, data_dir)
    return A.resolution_calibration(lg.priced_fills, lg.catalog_tokens)


def self_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.self_trades(_ledger(spark, data_dir).priced_fills)


def order_fill_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.order_fill_summary(_ledger(spark, data_dir).priced_fills)


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.market_concentration(_ledger(spark, data_dir).legs_with("condition_id"))


def top_markets_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_markets_per_day(_ledger(spark, data_dir).trades)


def outcome_price_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    lg = _ledger(spark, data_dir)
    return A.outcome_price_sum(lg.priced_fills, lg.catalog_tokens)


def price_volatility_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.price_volatility_daily(_ledger(spark, data_dir).priced_fills)


def whale_fills(spark: SparkSession, data_dir: str, threshold: float = 10_000.0) -> DataFrame:
    return A.whale_fills(_ledger(spark, data_dir).trades, threshold)


def rolling_24h_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.rolling_24h_volume(_ledger(spark, data_dir).priced_fills)


def positions_all_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.positions_all_addresses(_ledger(spark, data_dir).priced_legs())


def market_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.market_daily_volume(_ledger(spark, data_dir).legs_with("block_time", "condition_id", "shares"))


def token_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.token_daily_summary(_ledger(spark, data_dir).priced_fills)


def daily_active_traders(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.daily_active_traders(_ledger(spark, data_dir).priced_legs("block_time"))


def approx_daily_traders(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_daily_traders(_ledger(spark, data_dir).priced_legs("block_time"))


def traders_by_period(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stores the summaries of all days below ``root`` and answers every period from them."""
    path = f"{root or fresh_folder(spark, 'traders_by_period')}/daily_traders"
    P.store_daily_traders(_ledger(spark, data_dir).priced_legs("block_time"), path)
    return P.traders_by_period(spark, path)


def tag_volume_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    lg = _ledger(spark, data_dir)
    return A.tag_volume_daily(lg.trades, lg.catalog_markets)


def new_traders_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.new_traders_daily(_ledger(spark, data_dir).priced_legs("block_time"))


def fee_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.fee_revenue_daily(_ledger(spark, data_dir).priced_fills)


def trader_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.trader_sessions(_ledger(spark, data_dir).priced_legs("block_time"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_price_quantiles(_ledger(spark, data_dir).priced_fills)


def approx_top_traders(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_top_traders(_ledger(spark, data_dir).priced_legs())


def sample_trades_per_market(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return A.sample_trades_per_market(_ledger(spark, data_dir).trades, fraction, seed)


def trader_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.trader_components(_ledger(spark, data_dir).priced_fills)


def wash_trade_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.wash_trade_rings(_ledger(spark, data_dir).priced_fills)


def wash_trade_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    return cycles(_ledger(spark, data_dir).priced_fills)


def trade_markouts(spark: SparkSession, data_dir: str, horizon_minutes: int = 60) -> DataFrame:
    return TL.trade_markouts(_ledger(spark, data_dir).priced_fills, horizon_minutes)


def portfolio_value_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.portfolio_value_daily(_ledger(spark, data_dir).priced_fills)


def fifo_realized_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    return fifo(_ledger(spark, data_dir).priced_legs("block_number"))


def market_resolution_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    lg = _ledger(spark, data_dir)
    return TL.market_resolution_timeline(lg.clob_tokens, lg.table("clob_pages"), lg.trades)


# -- data health -------------------------------------------------------------


def load_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    lg = _ledger(spark, data_dir)
    return coverage(lg.landings, lg.table("load_progress"))


# -- tables ---------------------------------------------------------------

def materialize_trades(spark: SparkSession, data_dir: str, drop_unmatched: bool = False) -> DataFrame:
    lg = _ledger(spark, data_dir)
    out = TB.materialize_trades(lg.trades, f"{fresh_folder(spark, 'materialize_trades')}/trades", drop_unmatched)
    return spark.createDataFrame([(out["rows"], out["unmatched"])], "rows long, unmatched long")


def refresh_trades_days(spark: SparkSession, data_dir: str, cutoff: str = "2026-09-06 00:00:00", root: str | None = None) -> DataFrame:
    """Store the trades known at ``cutoff``, then rewrite the days that new fills, repairs
    and market changes since then altered; returns those days."""
    store = TradeDays(spark, root or fresh_folder(spark, "refresh_trades_days"))
    store.refresh(Ledger(spark, data_dir, before=cutoff).trades)
    return store.refresh(_ledger(spark, data_dir).trades)


def export_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    lg = _ledger(spark, data_dir)
    tables = {
        "markets": lg.catalog_markets,
        "tokens": lg.catalog_tokens,
        "order_fills": lg.fills("all"),
        "trades": lg.trades,
    }
    return TB.export_parquet(tables, fresh_folder(spark, "export_parquet"))


SQL_DEFAULT = (
    "SELECT exchange_name, exchange_version, count(*) AS fills, sum(usd_size) AS volume_usd "
    "FROM trades GROUP BY exchange_name, exchange_version ORDER BY fills DESC, exchange_name, exchange_version"
)


def sql_over_views(spark: SparkSession, data_dir: str, query: str = SQL_DEFAULT, limit: int | None = TB.DEFAULT_SQL_LIMIT) -> DataFrame:
    lg = _ledger(spark, data_dir)
    lg.register_views()
    return TB.sql_over_views(spark, query, limit)


def incremental_sync(spark: SparkSession, data_dir: str, mode: str = "v2", from_block: int = 0, max_blocks: int | None = None,
                     skip_markets: bool = False, root: str | None = None) -> DataFrame:
    """One refresh: listing load, fill load, lookup backfill, trades rebuild
    and the ledger statistics row over the state it leaves. Continues from the
    tables and cursors that an earlier refresh left in ``root``."""
    lg = _ledger(spark, data_dir)
    root = root or fresh_folder(spark, "incremental_sync")
    catalog = C.CatalogStore(spark, f"{root}/catalog")
    if not skip_markets:
        C.market_sync(catalog, lg.listing_parsed, lg.table("clob_pages"))
    store = FJ.FillStore(spark, f"{root}/fills", lg.table("load_progress"))
    FJ.chain_sync(store, lg.chain_logs, lg.block_times, mode, from_block, None, max_blocks)
    RF.resolve_and_rebuild(lg, catalog, store.fills(), lg.table("gamma_responses"), f"{root}/trades")
    return R.ledger_stats(TB.read_materialized(spark, f"{root}/trades", lg.trades.schema), catalog.markets(), catalog.tokens())


def daily_refresh(spark: SparkSession, data_dir: str, mode: str = "v2", buffer: int = 64, root: str | None = None) -> DataFrame:
    """One refresh per day on which anything landed, each continuing from the last; returns what they added."""
    return RF.daily_refresh(_ledger(spark, data_dir), root or fresh_folder(spark, "daily_refresh"), mode, buffer)


# -- streaming ---------------------------------------------------------------

def _landed_path(data_dir: str, name: str) -> str:
    """Stream source path of a landed table. A file source needs a folder or
    a glob, so a single landed file is named by a glob matching only it."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def stream_fills(spark: SparkSession, data_dir: str, mode: str = "v2", buffer: int = 64) -> DataFrame:
    """Stream the landed logs into a fresh fills table until all input is
    processed; returns the fills table."""
    lg = _ledger(spark, data_dir)
    root = fresh_folder(spark, "stream_fills")
    logs = S.file_stream(spark, _landed_path(data_dir, "chain_logs"), "chain_logs")
    S.stream_fills(logs, lg.block_times, root, mode, buffer)
    return S.streamed_fills(spark, root)


def stream_fills_multi_trigger(spark: SparkSession, data_dir: str, mode: str = "v2", buffer: int = 64) -> DataFrame:
    """Let the landed logs arrive again day by day; returns the fills table with the day
    on which each fill first was in it."""
    lg = _ledger(spark, data_dir)
    root = fresh_folder(spark, "stream_fills_multi_trigger")
    S.replay_by_day(lg.chain_logs, root, lambda logs: S.stream_fills(logs, lg.block_times, f"{root}/fills", mode, buffer))
    return S.streamed_fills(spark, f"{root}/fills", "promoted_on")


def stream_trades(spark: SparkSession, data_dir: str, buffer: int = 64) -> DataFrame:
    """Stream all four landed tables, fills before what completes them; returns the
    trades of confirmed blocks."""
    apply_conf(spark)
    root = fresh_folder(spark, "stream_trades")
    tables = ("chain_logs", "block_headers", "gamma_responses", "clob_pages")
    record_arrivals({name: S.file_stream(spark, _landed_path(data_dir, name), name) for name in tables}, root)
    return StreamedLedger(spark, root, buffer).confirmed_trades()


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    lg = _ledger(spark, data_dir)
    root = fresh_folder(spark, "stream_hourly_volume")
    logs = S.file_stream(spark, _landed_path(data_dir, "chain_logs"), "chain_logs")
    S.stream_fill_changes(logs, lg.block_times, root, "all")
    return S.hourly_volume_view(spark, root)


def stream_unmatched_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    lg = _ledger(spark, data_dir)
    root = fresh_folder(spark, "stream_unmatched_tokens")
    logs = S.file_stream(spark, _landed_path(data_dir, "chain_logs"), "chain_logs")
    S.stream_fill_changes(logs, lg.block_times, root, "all")
    return S.unmatched_tokens_view(spark, root, lg.listing_tokens)


def stream_market_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_folder(spark, "stream_market_updates")
    pages = S.file_stream(spark, _landed_path(data_dir, "clob_pages"), "clob_pages")
    S.stream_market_updates(pages, root)
    return S.streamed_markets(spark, root)
