"""Known markets written as listing and lookup JSON in the ways that services write
them, and read back. All markets are made up."""

import datetime as dt
import json
import random

import pytest

from marketfills.operators import metadata as M
from marketfills.sources.landed import CLOB_PAGES, GAMMA_RESPONSES, listing_envelopes, scan_listing_pages, scan_lookup_responses

WHEN = dt.datetime(2026, 9, 1)
FLAGS = ("active", "closed", "archived", "accepting_orders", "neg_risk", "enable_order_book")
NUMBERS = ("minimum_tick_size", "minimum_order_size", "maker_base_fee", "taker_base_fee")
# Each value with the spellings that mean it.
SPELLED = {True: [True, "true", "1", 1, " YES ", "\tyes\n"], False: [False, "f", "no", 0, "y"], None: [None, ""]}


def pages(spark, bodies, status=200):
    return spark.createDataFrame([(k, WHEN, k, "", WHEN, status, body) for k, body in enumerate(bodies)], CLOB_PAGES)


def listed(spark, markets):
    return M.parse_listing_payloads(scan_listing_pages(pages(spark, [json.dumps({"data": markets})])))


def known_markets(count, seed):
    """(expected market, expected tokens, payload) triples."""
    r = random.Random(seed)
    for k in range(count):
        market = {"condition_id": f"m{k}", "question": r.choice(["Snow in June? ", "Gewinnt Köln?", None])}
        payload = dict(market, surplus=[k])
        for flag in FLAGS:
            market[flag] = r.choice([True, False, None])
            payload[flag] = r.choice(SPELLED[market[flag]])
        for number in NUMBERS:
            market[number] = r.choice([0.25, 3.0, None])
            payload[number] = r.choice(["", None]) if market[number] is None else r.choice([market[number], f" {market[number]} "])
        market["tags"] = r.choice([[], ["Weather"], ["a", "b"]])
        payload["tags"] = r.choice([None, "", []]) if not market["tags"] else market["tags"][0] if len(market["tags"]) == 1 else market["tags"]
        tokens, payload["tokens"] = [], []
        for place in range(r.randint(0, 4)):
            if r.random() < 0.3:
                payload["tokens"].append(r.choice([None, {"token_id": ""}, {"token_id": 0}, {}]))
                continue
            number, winner = r.getrandbits(250) + 1, r.choice([True, False, None])
            payload["tokens"].append({"token_id": r.choice([number, str(number)]), "outcome": f"o{place}", "winner": r.choice(SPELLED[winner])})
            tokens.append((f"m{k}", str(number), f"o{place}", place, winner))
        yield market, tokens, payload


def test_listing_markets_and_tokens_come_back(spark):
    markets, tokens, payloads = zip(*known_markets(150, seed=6))
    parsed = listed(spark, payloads)
    got = {row["condition_id"]: row.asDict() for row in M.normalize_clob_markets(parsed).collect()}
    for market in markets:
        assert {name: got[market["condition_id"]][name] for name in market} == market
    found = {(t["condition_id"], t["token_id"], t["outcome"], t["outcome_index"], t["winner"]) for t in M.explode_clob_tokens(parsed).collect()}
    assert found == {t for ts in tokens for t in ts}
    assert M.quarantine_markets(parsed).count() == 0


@pytest.mark.parametrize("payload, expected", [
    ({"tokens": []}, "missing_condition_id"),
    ({"condition_id": 12}, "bad_condition_id"),
    ({"condition_id": "a", "maker_base_fee": "much"}, "bad_field"),
    ({"condition_id": "a", "icon": 1}, "bad_field"),
    ({"condition_id": "a", "tokens": [{"token_id": "3", "price": "high"}]}, "bad_token"),
    ({"condition_id": "a", "tokens": [{"token_id": "3", "price": ""}]}, "bad_token"),
    ({"condition_id": "a", "tokens": [{"token_id": "", "price": "high"}]}, None),
])
def test_quarantine(spark, payload, expected):
    assert [r["reason"] for r in M.quarantine_markets(listed(spark, [payload])).collect()] == ([expected] if expected else [])


def test_pages_without_markets(spark):
    bodies = ['{"data": []}', "{}", '{"data": null}', "<html>", None, "", "[{}]"]
    assert scan_listing_pages(pages(spark, bodies)).count() == 0
    assert [r["ok"] for r in listing_envelopes(pages(spark, bodies)).orderBy("page_id").collect()] == [True] * 3 + [False] * 4
    assert scan_listing_pages(pages(spark, ['{"data": [{"condition_id": "a"}]}'], status=502)).count() == 0


def test_last_valid_payload_wins(spark):
    versions = [{"condition_id": "a", "question": q, "minimum_tick_size": tick} for q, tick in (("first", 1), ("second", 1), ("third", "none"))]
    (row,) = M.market_sync_markets(M.normalize_clob_markets(listed(spark, versions))).collect()
    assert row["question"] == "second"


def answers(spark, *bodies):
    rows = [(k, WHEN, ["5"], 200, body) for k, body in enumerate(bodies)]
    return M.parse_lookup_payloads(scan_lookup_responses(spark.createDataFrame(rows, GAMMA_RESPONSES)))


def test_lookup_envelopes(spark):
    market = [{"conditionId": "b"}]
    bodies = [json.dumps(market), "\n\t " + json.dumps(market), json.dumps({"markets": market}), json.dumps({"data": market}), '{"error": "busy"}', "busy"]
    assert sorted(r["response_id"] for r in M.normalize_gamma_markets(answers(spark, *bodies)).collect()) == [0, 1, 2, 3]


def test_lookup_fields_and_fallbacks(spark):
    full = {"conditionId": None, "condition_id": "b", "slug": "", "market_slug": "rain", "negRisk": " YES ", "orderMinSize": "15", "clobTokenIds": '["81", "82"]', "outcomes": ["Wet"]}
    parsed = answers(spark, json.dumps([full, {"conditionId": "c", "clobTokenIds": "oops"}, {"question": "whose?"}, {"conditionId": "d", "orderMinSize": "few"}]))
    got = {r["condition_id"]: r for r in M.normalize_gamma_markets(parsed).collect()}
    assert set(got) == {"b", "c"}
    assert (got["b"]["market_slug"], got["b"]["neg_risk"], got["b"]["minimum_order_size"]) == ("rain", True, 15.0)
    assert sorted((t["token_id"], t["outcome"]) for t in M.zip_gamma_tokens(parsed).collect()) == [("81", "Wet"), ("82", None)]


def test_backfill_takes_every_market_of_responses_that_were_asked_for_unmatched_tokens(spark):
    market = lambda condition, *tokens: {"conditionId": condition, "clobTokenIds": list(tokens), "outcomes": ["Wet", "Dry"]}
    bodies = [json.dumps(m) for m in ([market("a", "5"), market("b", "6")], [market("c", "5")], [market("b", "7"), market("d")])]
    responses = spark.createDataFrame([(k, WHEN, ids, 200, body) for k, (ids, body) in enumerate(zip((["5"], ["05", None], ["9", "5"]), bodies))], GAMMA_RESPONSES)
    parsed = M.parse_lookup_payloads(scan_lookup_responses(responses))
    run = lambda *ids: M.backfill_markets(M.normalize_gamma_markets(parsed), M.zip_gamma_tokens(parsed), responses, spark.createDataFrame([(i,) for i in ids], "token_id string"))
    markets, tokens = run("5")
    assert {r["condition_id"] for r in markets.collect()} == {"a", "b", "d"}
    assert {(r["token_id"], r["condition_id"]) for r in tokens.collect()} == {("5", "a"), ("7", "b")}
    assert run("6")[0].count() == 0
