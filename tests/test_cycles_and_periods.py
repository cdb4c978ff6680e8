"""Trading rings against plain reachability, and merged daily summaries against exact counts."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from marketfills import queries as Q
from marketfills.ledger import Ledger
from marketfills.plans import periods as P
from marketfills.plans.cycles import wash_trade_cycles

TRADE = "token_id string, maker string, taker string, maker_side string, shares double"


def plain_rings(trades):
    """Rings by following links from every address."""
    out = {}
    for token in {t[0] for t in trades}:
        flows = {}
        for _, maker, taker, side, shares in (t for t in trades if t[0] == token):
            seller, buyer = (taker, maker) if side == "BUY" else (maker, taker)
            if shares > 0 and seller != buyer:
                flows[seller, buyer] = flows.get((seller, buyer), 0) + shares
        after = {a: {b for s, b in flows if s == a} for pair in flows for a in pair}
        reach = {}
        for a in after:
            seen, todo = {a}, [a]
            while todo:
                new = after[todo.pop()] - seen
                seen |= new
                todo += new
            reach[a] = seen
        for a in after:
            ring = {b for b in reach[a] if a in reach[b]}
            if len(ring) >= 3:
                bought = sum(x for (s, b), x in flows.items() if b == a and s in ring)
                sold = sum(x for (s, b), x in flows.items() if s == a and b in ring)
                out[token, a] = (min(ring), len(ring), round(bought, 6), round(sold, 6))
    return out


def rings(df):
    return {(r.token_id, r.address): (r.ring, r.members, round(r.bought_shares, 6), round(r.sold_shares, 6)) for r in df.collect()}


def test_rings_of_made_up_trades_equal_reachability(spark):
    rng = random.Random(5)
    trades = [("chain", f"a{k:02}", f"a{k + 1:02}", "SELL", 1.0) for k in range(9)]
    trades += [("two", "a", "b", "BUY", 2.0), ("two", "a", "b", "SELL", 2.0), ("self", "a", "a", "BUY", 1.0)]
    trades += [("zero", "a", "b", "SELL", 1.0), ("zero", "b", "c", "SELL", 1.0), ("zero", "c", "a", "SELL", 0.0)]
    # Two rings with a one-way link between them, the least address in the later one.
    for ring in ("mno", "ayz"):
        trades += [("linked", a, b, "SELL", 1.5) for a, b in zip(ring, ring[1:] + ring[0])]
    trades += [("linked", "m", "y", "SELL", 4.0)]
    for token, n in (("sparse", 40), ("dense", 70)):
        trades += [(token, f"x{rng.randrange(35)}", f"x{rng.randrange(35)}", rng.choice(["BUY", "SELL"]), rng.randrange(4) / 2) for _ in range(n)]
    expected = plain_rings(trades)
    assert {t for t, _ in expected} >= {"linked", "dense"}
    assert rings(wash_trade_cycles(spark.createDataFrame(trades, TRADE))) == expected
    assert rings(wash_trade_cycles(spark.createDataFrame([], TRADE))) == {}


@pytest.fixture(scope="module")
def legs(spark, sf001):
    return Ledger(spark, sf001).priced_legs("block_time").select("address", "block_time", "role").toPandas()


def test_rings_of_the_ledger_equal_reachability(spark, sf001):
    trades = Ledger(spark, sf001).priced_fills.select(*[c.split()[0] for c in TRADE.split(", ")]).collect()
    assert rings(Q.wash_trade_cycles(spark, sf001)) == plain_rings([tuple(t) for t in trades])


def test_periods_are_close_to_exact_counts(spark, sf001, legs):
    days = legs.dropna(subset="block_time").assign(day=lambda d: d.block_time.dt.normalize())
    got = Q.traders_by_period(spark, sf001).toPandas().set_index("day")
    assert set(got.index) == set(days.day)
    for day, row in got.iterrows():
        for name, length in P.PERIODS.items():
            exact = days[(days.day <= day) & (days.day > day - dt.timedelta(days=length))].address.nunique()
            assert abs(row[name] - exact) <= 0.05 * exact


def test_storing_a_day_again_replaces_only_that_day(spark, scratch):
    def at(day, *addresses):
        return [(a, dt.datetime(2026, 3, day, 5)) for a in addresses]

    def frame(rows):
        return spark.createDataFrame(rows, "address string, block_time timestamp_ntz")

    path = f"{scratch}/summaries"
    P.store_daily_traders(frame(at(1, "a", "b") + at(3, "b", "c") + at(12, "d") + [("e", None)]), path)
    P.store_daily_traders(frame(at(3, "b", "c", "f")), path)
    got = P.traders_by_period(spark, path).orderBy("day").select(F.dayofmonth("day"), *[F.round(c) for c in P.PERIODS]).collect()
    assert [tuple(r) for r in got] == [(1, 2, 2, 2), (3, 3, 4, 4), (12, 1, 1, 5)]
