"""As-of reports against plain loops over the same trades."""

from bisect import bisect_right
from collections import defaultdict

import pandas as pd
import pytest

from marketfills.ledger import Ledger
from marketfills.plans import timelines as TL

KEY = ["block_number", "log_index", "transaction_hash"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def ledger(spark, data_root, request):
    return Ledger(spark, f"{data_root}/{request.param}")


@pytest.fixture(scope="module")
def timed(ledger):
    rows = ledger.priced_fills.select(*KEY, "token_id", "maker", "taker", "maker_side", "shares", "usd_size", "price", "block_time").toPandas()
    return rows[rows.block_time.notna()]


def legs(t):
    sign = 1 if t.maker_side == "BUY" else -1
    return (("maker", t.maker, sign), ("taker", t.taker, -sign))


def test_markouts_equal_a_search_per_trade(ledger, timed):
    priced = timed[timed.price.notna()].sort_values(["block_time", *KEY])
    times, quotes = defaultdict(list), defaultdict(list)
    for t in priced.itertuples():
        times[t.token_id].append(t.block_time)
        quotes[t.token_id].append(t.price)
    want = defaultdict(lambda: [0, 0.0, 0.0])
    for t in priced.itertuples():
        end = t.block_time + pd.Timedelta(minutes=60)
        if end <= timed.block_time.max():
            move = quotes[t.token_id][bisect_right(times[t.token_id], end) - 1] - t.price
            for role, address, sign in legs(t):
                total = want[address, role]
                total[0] += 1
                total[1] += t.usd_size
                total[2] += sign * t.shares * move
    got = {(r.address, r.role): [r.fills, r.volume_usd, r.markout_usd] for r in TL.trade_markouts(ledger.priced_fills).collect()}
    assert got.keys() == want.keys() and got
    scale = timed.usd_size.sum()
    for key, total in want.items():
        assert got[key] == pytest.approx(total, rel=1e-9, abs=1e-9 * scale)


def test_portfolios_equal_a_walk_over_the_days(ledger, timed):
    timed = timed.assign(day=timed.block_time.dt.date).sort_values(["day"])
    cash, shares, last, want = defaultdict(float), defaultdict(lambda: defaultdict(float)), {}, {}
    for day, rows in timed.groupby("day"):
        for t in rows.itertuples():
            for _, address, sign in legs(t):
                cash[address] -= sign * t.usd_size
                shares[address][t.token_id] += sign * t.shares
            if pd.notna(t.price):
                last[t.token_id] = max(last.get(t.token_id, ()), (t.block_number, t.log_index, t.transaction_hash, t.price))
        for address, held in shares.items():
            want[address, day] = (cash[address], sum(n * last[token][3] for token, n in held.items() if token in last))
    got = {(r.address, r.day): (r.cash_usd, r.value_usd) for r in TL.portfolio_value_daily(ledger.priced_fills).collect()}
    assert got.keys() == want.keys() and got
    scale = timed.usd_size.sum()
    for key, amounts in want.items():
        assert got[key] == pytest.approx(amounts, rel=1e-9, abs=1e-9 * scale)


def test_resolution_keeps_the_first_winner_and_all_fills(ledger):
    tokens, pages = ledger.clob_tokens.toPandas(), ledger.table("clob_pages").select("page_id", "run_started_at", "fetched_at").toPandas()
    won = tokens[tokens.winner.eq(True)].merge(pages, on="page_id").sort_values(["run_started_at", "fetched_at", "page_id", "position", "outcome_index"])
    trades = ledger.trades.select("condition_id", "block_time").toPandas()
    got = {r.condition_id: r for r in TL.market_resolution_timeline(ledger.clob_tokens, ledger.table("clob_pages"), ledger.trades).collect()}
    assert got.keys() == set(won.condition_id)
    held = dict(tuple(trades.groupby("condition_id").block_time))
    for market, rows in won.groupby("condition_id", sort=False):
        first, row = rows.iloc[0], got[market]
        same = rows[(rows.page_id == first.page_id) & (rows.position == first.position)]
        assert (row.walk_started_at, row.shown_at, row.winners) == (first.run_started_at, first.fetched_at, list(same.token_id))
        times = held.get(market, pd.Series([], dtype="datetime64[ns]"))
        assert (row.fills_before, row.fills_after, row.fills_untimed) == ((times < first.fetched_at).sum(), (times >= first.fetched_at).sum(), times.isna().sum())
