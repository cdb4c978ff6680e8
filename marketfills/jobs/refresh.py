"""Refreshes of the whole ledger that continue from the tables the last one left."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..ledger import Ledger
from ..operators import logs as L
from ..operators import metadata as M
from ..operators.trades import trades
from ..session import checkpoint_root
from ..sources.landed import ARRIVED
from . import catalog as C
from . import fills as FJ
from . import tables as TB
from .growing_trades import GrowingTrades

REFRESHES = "day date, start_block long, next_block long, inserted long, new_markets long, new_tokens long, fills long, unmatched_fills long"


def resolve(lg: Ledger, catalog: C.CatalogStore, unmatched: DataFrame, responses: DataFrame) -> dict:
    """Merge what ``responses`` say about traded tokens that the catalog lacks."""
    unmatched = unmatched.checkpoint()
    return C.merge_backfill(catalog, unmatched, *M.backfill_markets(lg.gamma_markets, lg.gamma_tokens, responses, unmatched))


def resolve_and_rebuild(lg: Ledger, catalog: C.CatalogStore, fills: DataFrame, responses: DataFrame, path: str) -> dict:
    """Look up traded tokens that the catalog lacks, merge what ``responses`` say about
    them, and rebuild the stored trades table at ``path``."""
    checkpoint_root(lg.spark)
    found = resolve(lg, catalog, lg.unmatched_token_ids(fills, catalog.tokens()), responses)
    return found | TB.materialize_trades(trades(fills, catalog.tokens(), catalog.markets()), path)


def arrivals(lg: Ledger) -> list[date]:
    """Days on which logs, listing pages or lookup answers arrived, in order."""
    days = [lg.table(name).select(F.to_date(when).alias("day")).distinct() for name, when in ARRIVED.items()]
    return [r.day for r in days[0].union(days[1]).union(days[2]).distinct().orderBy("day").collect()]


def refresh_day(lg: Ledger, root: str, day: date, mode: str = "v2", buffer: int = 64) -> tuple:
    """One refresh with what had arrived by the end of ``day``, on the tables in ``root``.

    Returns a row of ``REFRESHES``. A refresh that runs again adds nothing.
    """
    checkpoint_root(lg.spark)
    end = F.lit(datetime.combine(day + timedelta(days=1), time())).cast("timestamp_ntz")
    catalog, store = C.CatalogStore(lg.spark, f"{root}/catalog"), FJ.FillStore(lg.spark, f"{root}/fills")
    pages = lg.table("clob_pages").where((F.col("fetched_at") < end) & (F.col("page_id") > catalog.last_page()))
    newest, listed = pages.agg(F.max("page_id")).first()[0], {"markets_inserted": 0, "tokens_inserted": 0}
    if newest is not None:
        listed = C.market_sync(catalog, lg.listing_parsed.join(pages.select("page_id"), "page_id", "left_semi"), pages)
        catalog.record_page(newest)
    try:
        r = FJ.confirmed_range(lg.chain_logs.where(F.col("landed_at") < end), store.progress(), mode, buffer=buffer)
    except LookupError:
        r = None
    inserted = 0
    if r and not r.empty:
        known = lg.landings.where((F.col("landed_at") < end) & (F.col("until").isNull() | (F.col("until") >= end)))
        in_range = known.where(L.in_mode(mode) & F.col("block_number").between(r.start_block, r.end_block - 1))
        inserted = FJ.load_range(store, r, in_range, lg.block_times, mostly_new=True)
    trades, responses = GrowingTrades(lg.spark, f"{root}/trades"), lg.table("gamma_responses").where(F.col("requested_at") < end)
    state = resolve(lg, catalog, trades.unmatched_token_ids(store, catalog), responses) | trades.refresh(store, catalog)
    return (day, r and r.start_block, r and max(r.start_block, r.end_block), inserted, listed["markets_inserted"] + state["markets_inserted"],
            listed["tokens_inserted"] + state["tokens_inserted"], state["rows"], state["unmatched"])


def daily_refresh(lg: Ledger, root: str, mode: str = "v2", buffer: int = 64) -> DataFrame:
    """One refresh per day of arrivals, in day order; returns what each added and left."""
    return lg.spark.createDataFrame([refresh_day(lg, root, day, mode, buffer) for day in arrivals(lg)], REFRESHES)
