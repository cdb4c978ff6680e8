"""Trades, legs and the recipes, checked against pandas over the same trades
and against hand-computed economics."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketfills.ledger import Ledger
from marketfills.operators import trades as T
from marketfills.plans import analytics as A
from marketfills.plans import recipes as R
from marketfills.operators.logs import decode_fills
from marketfills.sources.landed import scan_block_times

from .encode import Fill, headers_frame, logs_frame


@pytest.fixture(scope="module")
def ledger(spark, sf01):
    return Ledger(spark, sf01)


@pytest.fixture(scope="module")
def tp(ledger):
    return ledger.trades.toPandas()


@pytest.mark.parametrize("side, maker_amount, taker_amount, expected", [
    (0, 9_000_000, 36_000_000, ("BUY", "SELL", 36.0, 9.0, 0.25)),
    (1, 36_000_000, 9_000_000, ("SELL", "BUY", 36.0, 9.0, 0.25)),
    (0, 3_000_000, 0, ("BUY", "SELL", 0.0, 3.0, None)),
])
def test_economics(spark, side, maker_amount, taker_amount, expected):
    fill = Fill(1, side=side, maker_amount=maker_amount, taker_amount=taker_amount, fee=2_000_000)
    decoded = decode_fills(logs_frame(spark, [fill.log()]), scan_block_times(headers_frame(spark, [(fill.block, "1700000000")])))
    (row,) = T.trade_economics(decoded).select("maker_side", "taker_side", "shares", "usd_size", "price", "fee").collect()
    assert tuple(row) == (*expected, 2.0)


def test_one_row_per_fill_and_flags(ledger, tp):
    assert len(tp) == ledger.fills("all").count()
    assert not tp.duplicated(["transaction_hash", "log_index"]).any()
    known = set(ledger.catalog_tokens.toPandas().token_id)
    assert (tp.unmatched_market == ~tp.token_id.isin(known)).all()
    assert tp[~tp.unmatched_market].condition_id.notna().all()


def test_legs_balance(ledger):
    legs = ledger.legs.toPandas()
    assert len(legs) == 2 * ledger.trades.count()
    assert abs(legs.signed_shares.sum()) < 1e-6 and abs(legs.signed_usd.sum()) < 1e-6


def close(a, b):
    return (pd.isna(a) and pd.isna(b)) or (a == b) or (isinstance(a, float) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


def frames_equal(got: pd.DataFrame, exp: pd.DataFrame, key):
    got = got.sort_values(key).reset_index(drop=True)
    exp = exp.sort_values(key).reset_index(drop=True)
    assert len(got) == len(exp)
    for c in exp.columns:
        for a, b in zip(got[c], exp[c]):
            assert close(a, b), (c, a, b)


def test_daily_volume(ledger, tp):
    t = tp[tp.block_time.notna()].assign(day=lambda d: d.block_time.dt.floor("D"))
    exp = t.groupby("day").agg(fills=("log_index", "size"), volume_usd=("usd_size", "sum"), active_tokens=("token_id", "nunique")).reset_index()
    got = R.daily_volume(ledger.trades).toPandas()
    assert list(got.day) == sorted(got.day, reverse=True)
    frames_equal(got, exp, ["day"])


def test_top_markets_with_small_limit(ledger, tp):
    t = tp[tp.question.notna()].copy()
    t["slug"] = t.market_slug.fillna("￿")
    exp = t.groupby(["question", "slug"], dropna=False).agg(volume_usd=("usd_size", "sum"), fills=("log_index", "size")).reset_index()
    exp = exp.sort_values(["volume_usd", "question", "slug"], ascending=[False, True, True]).head(5)
    got = R.top_markets(ledger.trades, 5).toPandas()
    assert list(got.question) == list(exp.question)
    assert [close(a, b) for a, b in zip(got.volume_usd, exp.volume_usd)] == [True] * len(exp)


def test_ohlc_hourly(ledger, tp):
    token = tp.groupby("token_id").size().reset_index(name="n").sort_values(["n", "token_id"], ascending=[False, True]).token_id.iloc[0]
    t = tp[(tp.token_id == token) & tp.price.notna()].sort_values(["block_number", "log_index", "transaction_hash"])
    t = t.assign(bucket=t.block_time.dt.floor("h"))
    exp = t.groupby("bucket", dropna=False).agg(open=("price", "first"), high=("price", "max"), low=("price", "min"),
                                                 close=("price", "last"), volume_shares=("shares", "sum"), volume_usd=("usd_size", "sum")).reset_index()
    got = R.ohlc_hourly(ledger.trades).toPandas()
    frames_equal(got.fillna({"bucket": pd.Timestamp(0)}), exp.fillna({"bucket": pd.Timestamp(0)}), ["bucket"])
    assert ((got.low <= got.open) & (got.open <= got.high) & (got.low <= got.close) & (got.close <= got.high)).all()


def test_top_traders_and_positions(ledger, tp):
    legs = pd.concat([
        tp.assign(address=tp.maker, side=tp.maker_side), tp.assign(address=tp.taker, side=tp.taker_side)
    ])
    exp = legs.groupby("address").agg(fills=("log_index", "size"), volume_usd=("usd_size", "sum")).reset_index()
    exp = exp.sort_values(["volume_usd", "address"], ascending=[False, True]).head(50)
    got = R.top_traders(ledger.legs).toPandas()
    assert list(got.address) == list(exp.address) and list(got.fills) == list(exp.fills)
    busiest = legs.groupby("address").size().reset_index(name="n").sort_values(["n", "address"], ascending=[False, True]).address.iloc[0]
    mine = legs[legs.address == busiest]
    sign = mine.side.map({"BUY": 1.0, "SELL": -1.0})
    exp_pos = mine.assign(ns=sign * mine.shares, nu=-sign * mine.usd_size).groupby(["question", "outcome"], dropna=False).agg(
        net_shares=("ns", "sum"), net_usd=("nu", "sum")).reset_index()
    got_pos = R.address_positions(ledger.legs).toPandas()
    assert len(got_pos) == len(exp_pos)
    assert math.isclose(got_pos.net_usd.abs().sum(), exp_pos.net_usd.abs().sum(), rel_tol=1e-9)


def test_vwap_and_split(ledger, tp):
    got = R.outcome_vwap(ledger.trades).toPandas()
    t = tp[tp.price.notna()]
    grp = t.assign(pxs=t.price * t.shares).groupby(["question", "outcome"], dropna=False).agg(p=("pxs", "sum"), s=("shares", "sum"), volume_usd=("usd_size", "sum"))
    top = grp.sort_values("volume_usd", ascending=False).head(1)
    assert math.isclose(got.volume_usd.iloc[0], top.volume_usd.iloc[0], rel_tol=1e-9)
    assert math.isclose(got.vwap.iloc[0], (top.p / top.s).iloc[0], rel_tol=1e-9)
    split = R.contract_split(ledger.trades).toPandas()
    assert split.fills.sum() == len(tp)


def test_trader_sessions_match_sequential_scan(ledger):
    legs = ledger.legs_with("block_time").toPandas()
    legs = legs[legs.block_time.notna()].sort_values(["address", "block_time"])
    exp = []
    for addr, g in legs.groupby("address"):
        start = prev = None
        n = 0
        for t in g.block_time:
            if prev is None or (t - prev).total_seconds() > 1800:
                if start is not None:
                    exp.append((addr, start, prev, n))
                start, n = t, 0
            prev, n = t, n + 1
        exp.append((addr, start, prev, n))
    got = A.trader_sessions(ledger.legs_with("block_time")).toPandas()
    got = sorted(zip(got.address, got.session_start, got.session_end, got.legs))
    assert got == sorted(exp)


def test_components_match_union_find(ledger, tp):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in zip(tp.maker, tp.taker):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    exp = {x: (min(g), len(g)) for g in groups.values() for x in g}
    got = {r["address"]: (r["component"], r["size"]) for r in A.trader_components(ledger.trades).collect()}
    assert got == exp


def test_approximate_reports_within_bounds(ledger, tp):
    legs = pd.concat([tp.assign(address=tp.maker), tp.assign(address=tp.taker)])
    vol = legs.groupby("address").usd_size.sum()
    V = vol.sum()
    got = {r["address"]: r["volume_usd_est"] for r in A.approx_top_traders(ledger.legs).collect()}
    assert set(vol[vol >= 0.01 * V].index) <= set(got)
    assert all(vol[a] >= 0.005 * V and abs(est - vol[a]) <= 0.005 * V for a, est in got.items())
    exact = {r["day"]: r["traders"] for r in A.daily_active_traders(ledger.legs_with("block_time")).collect()}
    approx = {r["day"]: r["traders_est"] for r in A.approx_daily_traders(ledger.legs_with("block_time")).collect()}
    assert exact.keys() == approx.keys() and all(abs(approx[d] - n) <= 0.05 * n for d, n in exact.items())


def test_sample_is_reproducible_and_covers_strata(ledger, tp):
    a = A.sample_trades_per_market(ledger.trades, 0.01, 7).toPandas()
    b = A.sample_trades_per_market(ledger.trades, 0.01, 7).toPandas()
    assert sorted(zip(a.transaction_hash, a.log_index)) == sorted(zip(b.transaction_hash, b.log_index))
    assert set(a.condition_id.fillna("<null>")) == set(tp.condition_id.fillna("<null>"))
    assert not a.duplicated(["transaction_hash", "log_index"]).any()


def test_market_sample_takes_the_lowest_draws(spark):
    sizes = {"small": 3, "middle": 140, "large": 3_000, None: 55}
    rows = [(market, f"0x{k:04x}", k % 7) for market, n in sizes.items() for k in range(n)]
    trades = spark.createDataFrame(rows, "condition_id string, transaction_hash string, log_index int")
    ranked_whole = A.sample_trades_per_market(trades, 0.1, bins=1).toPandas()
    got = A.sample_trades_per_market(trades, 0.1).toPandas()
    key = ["condition_id", "transaction_hash"]
    assert got.sort_values(key).values.tolist() == ranked_whole.sort_values(key).values.tolist()
    assert got.fillna("none").groupby("condition_id").size().to_dict() == {"small": 1, "middle": 14, "large": 300, "none": 6}
