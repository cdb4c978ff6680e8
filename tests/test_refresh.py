"""Loads that continue from their own tables, and changes of the listing's format."""

import json
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketfills import queries as Q
from marketfills.jobs import refresh as RF
from marketfills.jobs.catalog import CatalogStore
from marketfills.jobs.fills import FillStore
from marketfills.jobs.growing_trades import GrowingTrades
from marketfills.jobs.trade_days import TradeDays
from marketfills.ledger import Ledger
from marketfills.operators import logs as L
from marketfills.operators.trades import trades


def test_refreshes_continue_where_the_last_one_ended(spark, sf001, scratch):
    first = Q.chain_sync(spark, sf001, max_blocks=20_000, root=f"{scratch}/parts").count()
    rest = Q.chain_sync(spark, sf001, root=f"{scratch}/parts").count()
    assert first and first + rest == Q.chain_sync(spark, sf001).count()
    once = Q.incremental_sync(spark, sf001, root=f"{scratch}/all").collect()
    assert Q.incremental_sync(spark, sf001, root=f"{scratch}/all").collect() == once


def test_refreshes_equal_a_walk_over_the_days(spark, sf001, scratch):
    """Some days are left out; the next refresh then catches up."""
    lg = Ledger(spark, sf001)
    days = RF.arrivals(lg)[1::4]
    logs = lg.chain_logs.select("block_number", "landed_at", "address", "topics").toPandas()
    selected = L.select_contracts(lg.chain_logs, "v2").select("block_number", "landed_at").toPandas()
    fills = lg.landings.where(L.in_mode("v2") & F.col("reject_reason").isNull()).select("transaction_hash", "log_index", "block_number", "token_id", "landed_at", "until").toPandas()
    fetched = lg.table("clob_pages").select("page_id", "fetched_at")
    listed = {name: df.join(fetched, "page_id").select(key, "fetched_at").toPandas() for name, df, key in (("markets", lg.clob_markets, "condition_id"), ("tokens", lg.clob_tokens, "token_id"))}
    answers = lg.table("gamma_responses").select("response_id", "requested_at", "requested_ids").toPandas()
    found = {name: df.select("response_id", key).toPandas() for name, df, key in (("markets", lg.gamma_markets, "condition_id"), ("tokens", lg.gamma_tokens, "token_id"))}
    cursor, stored, known, want = None, {}, {"markets": set(), "tokens": set()}, []
    for day in days:
        end, before = pd.Timestamp(day) + pd.Timedelta(days=1), {k: len(v) for k, v in known.items()}
        for name, rows in listed.items():
            known[name] |= set(rows[rows.fetched_at < end].iloc[:, 0])
        seen = selected[selected.landed_at < end]
        start = cursor if cursor is not None else int(seen.block_number.min()) if len(seen) else None
        upto = None if start is None else max(start, int(logs[logs.landed_at < end].block_number.max()) - 64)
        now = fills[(fills.landed_at < end) & (fills.until.isna() | (fills.until >= end))]
        new = {} if start is None else {(r.transaction_hash, r.log_index): r.token_id for r in now[now.block_number.between(start, upto - 1)].itertuples()}
        new = {k: token for k, token in new.items() if k not in stored}
        stored |= new
        cursor = upto if upto != start else cursor
        missing = set(stored.values()) - known["tokens"]
        counted = {r.response_id for r in answers[answers.requested_at < end].itertuples() if missing & set(r.requested_ids)}
        for name, rows in found.items():
            known[name] |= set(rows[rows.response_id.isin(counted)].iloc[:, 1])
        want.append((day, start, upto, len(new), *(len(known[k]) - before[k] for k in ("markets", "tokens")), len(stored), sum(t not in known["tokens"] for t in stored.values())))
    assert [RF.refresh_day(lg, scratch, day) for day in days] == want and sum(row[3] > 0 for row in want) > 1
    again = RF.refresh_day(lg, scratch, want[-1][0])
    assert again == (want[-1][0], want[-1][2], want[-1][2], 0, 0, 0, *want[-1][6:])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_only_changed_days_of_trades_are_rewritten(spark, data_root, scratch, folder):
    path, cutoff = f"{data_root}/{folder}", "2026-09-06 00:00:00"
    then, now = Ledger(spark, path, before=cutoff).trades, Ledger(spark, path).trades
    states = [{(r.transaction_hash, r.log_index): r for r in trades.collect()} for trades in (then, now)]
    day = lambda r: r.block_time and r.block_time.date()
    want = {}
    count = lambda r, what: want.setdefault(day(r), Counter()).update([what])
    for key in states[0].keys() | states[1].keys():
        old, new = (s.get(key) for s in states)
        if old and new and day(old) == day(new):
            count(new, "same" if old == new else "updated")
        else:
            for row, what in ((old, "deleted"), (new, "inserted")):
                if row:
                    count(row, what)
    rows = Counter(map(day, states[1].values()))
    changed = {d: (c["inserted"], c["updated"], c["deleted"], rows[d]) for d, c in want.items() if c.keys() - {"same"}}

    store = TradeDays(spark, scratch)
    store.refresh(then)
    before = set(store.folders())
    got = {r.day: tuple(r)[1:] for r in store.refresh(now).collect()}
    assert got == changed and changed
    assert {(r.transaction_hash, r.log_index): r for r in store.trades().collect()} == states[1]
    replaced = {f.split("day=")[1] for f in before - set(store.folders())}
    assert replaced <= {str(d) if d else "__HIVE_DEFAULT_PARTITION__" for d in changed}
    assert store.refresh(now).count() == 0


def test_loads_record_their_totals(spark, sf001, scratch):
    found = Q.backfill_markets(spark, sf001, root=scratch)
    store = CatalogStore(spark, scratch)
    (load,), (lookup,) = store.recorded("listing_loads").collect(), store.recorded("backfills").collect()
    assert tuple(load)[:4] == tuple(Q.metadata_report(spark, sf001).first())
    assert load.markets_inserted == Q.market_sync(spark, sf001).count()
    assert tuple(lookup) == tuple(Q.backfill_report(spark, sf001).first()) and lookup.resolved and found.count()
    merged = {r.table: r.n for r in store.recorded("merges").groupBy("table").agg(F.sum("inserted").alias("n")).collect()}
    assert merged == {"markets": store.markets().count(), "tokens": store.tokens().count()}


def test_growing_trades_equal_all_fills_with_the_catalog(spark, sf001, scratch):
    """After every refresh; files of earlier refreshes stay, and unchanged trades are not written again."""
    lg = Ledger(spark, sf001)
    days = RF.arrivals(lg)
    written = 0
    for day in (days[0], days[4], days[-6], days[-1]):
        done = RF.refresh_day(lg, scratch, day)
        catalog, store, table = CatalogStore(spark, f"{scratch}/catalog"), FillStore(spark, f"{scratch}/fills"), GrowingTrades(spark, f"{scratch}/trades")
        got = table.trades()
        want = trades(store.fills(), catalog.tokens(), catalog.markets())
        assert sorted(map(repr, got.collect() if got else [])) == sorted(map(repr, want.collect()))
        assert done[-2:] == (want.count(), want.where("unmatched_market").count())
        written += done[3]
    rows = spark.read.parquet(f"{scratch}/trades/rows")
    assert written and rows.where("was_unmatched IS NULL").count() == written
    catalog.write_versions("tokens", catalog.tokens().limit(1).withColumn("token_id", F.lit("never traded")), "token_id")
    assert table.refresh(store, catalog)["rows"] == table.trades().count() == written
    store.repair(store.fills().where("log_index % 2 = 0"), 0)
    assert table.refresh(store, catalog)["rows"] == store.fills().count() == table.trades().count() < written
