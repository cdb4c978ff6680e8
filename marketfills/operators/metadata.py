"""Market metadata: listing and lookup payloads to ``markets`` and ``tokens``.

Payloads arrive as JSON text, one per row (``sources.landed``). Each is read
twice: string-typed through ``from_json`` for exact text and digits, and as a
variant for JSON types, which the lenient flag and number rules depend on.
Token lists are handled with higher-order functions inside the payload's row,
so validation needs no explode-and-regroup shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.jsonvalues import (
    DECIMAL_TEXT,
    field_kind,
    flag_value,
    is_text_kind,
    number_ok,
    number_value,
    trim_ws,
    variant_kind,
)

MARKET_TEXT = ("question_id", "question", "description", "market_slug", "end_date_iso", "game_start_time", "icon")
MARKET_FLAGS = ("active", "closed", "archived", "accepting_orders", "neg_risk", "enable_order_book")
MARKET_NUMBERS = ("minimum_tick_size", "minimum_order_size", "maker_base_fee", "taker_base_fee")

MARKET_COLUMNS = (
    "condition_id", "question_id", "question", "description", "market_slug", "end_date_iso",
    "game_start_time", "active", "closed", "archived", "accepting_orders", "neg_risk",
    "enable_order_book", "minimum_tick_size", "minimum_order_size", "maker_base_fee",
    "taker_base_fee", "icon", "tags", "source",
)
TOKEN_COLUMNS = ("token_id", "condition_id", "outcome", "outcome_index", "price", "winner")

# Table schemas of the markets and tokens tables, as Spark DDL.
MARKETS_DDL = (
    "condition_id string, question_id string, question string, description string, market_slug string, "
    "end_date_iso string, game_start_time string, active boolean, closed boolean, archived boolean, "
    "accepting_orders boolean, neg_risk boolean, enable_order_book boolean, minimum_tick_size double, "
    "minimum_order_size double, maker_base_fee double, taker_base_fee double, icon string, "
    "tags array<string>, source string, updated_at timestamp_ntz"
)
TOKENS_DDL = (
    "token_id string, condition_id string, outcome string, outcome_index int, price double, "
    "winner boolean, updated_at timestamp_ntz"
)

# Listing market fields read as text; tokens stay JSON texts.
_CLOB_SCHEMA = (
    "struct<condition_id:string,"
    + ",".join(f"{c}:string" for c in MARKET_TEXT + MARKET_FLAGS + MARKET_NUMBERS)
    + ",tags:string,tokens:array<string>>"
)
_TOKEN_SCHEMA = "struct<token_id:string,outcome:string,price:string,winner:string>"

# Lookup (camel-case) fields read as text.
GAMMA_FIELDS = (
    "conditionId", "condition_id", "questionID", "question_id", "question", "description", "slug",
    "market_slug", "endDate", "end_date_iso", "gameStartTime", "active", "closed", "archived",
    "acceptingOrders", "negRisk", "enableOrderBook", "orderPriceMinTickSize", "orderMinSize", "icon",
    "clobTokenIds", "clob_token_ids", "outcomes",
)
_GAMMA_SCHEMA = "struct<" + ",".join(f"`{c}`:string" for c in GAMMA_FIELDS) + ">"


def _tokens_parsed(tokens: Column) -> Column:
    """Each token JSON text as a struct of text values and JSON kinds, with
    ``kept`` (not a placeholder) and ``price_ok`` (NULL, a number or decimal
    text)."""
    def one(t: Column) -> Column:
        j = F.from_json(t, _TOKEN_SCHEMA)
        v = F.try_parse_json(t)
        id_kind = field_kind(v, "token_id")
        price_kind = field_kind(v, "price")
        id_text = j["token_id"]
        kept = (
            t.isNotNull()
            & ~id_kind.isin("missing", "null")
            & ~((id_kind == "string") & (id_text == ""))
            & ~((id_kind == "number") & (id_text.try_cast("double") == 0))
            & ~((id_kind == "boolean") & (id_text == "false"))
        )
        price_ok = price_kind.isin("missing", "null", "number") | (
            (price_kind == "string") & trim_ws(j["price"]).rlike(DECIMAL_TEXT)
        )
        return F.struct(
            id_text.alias("token_id"),
            j["outcome"].alias("outcome"),
            F.when(price_kind == "number", j["price"].try_cast("double"))
            .when(price_kind == "string", trim_ws(j["price"]).try_cast("double"))
            .alias("price"),
            flag_value(field_kind(v, "winner"), j["winner"]).alias("winner"),
            F.coalesce(kept, F.lit(False)).alias("kept"),
            F.coalesce(price_ok, F.lit(False)).alias("price_ok"),
        )
    return F.transform(tokens, one)


def parse_listing_payloads(payloads: DataFrame) -> DataFrame:
    """Typed listing payloads with ``reason`` (NULL when valid).

    Reasons, first applicable: missing_condition_id, bad_condition_id,
    bad_field (a text field holding a non-text value, or a number field that
    is neither NULL, '', a number nor decimal text), bad_token (a kept token
    whose price is '' or not numeric).
    """
    j = F.from_json("payload", _CLOB_SCHEMA)
    df = payloads.select(*payloads.columns, j.alias("__j"), F.try_parse_json("payload").alias("__v"))
    v = F.col("__v")
    kinds = {c: field_kind(v, c) for c in ("condition_id", "tags") + MARKET_TEXT + MARKET_FLAGS + MARKET_NUMBERS}
    df = df.select(
        *payloads.columns, "__j",
        *[kinds[c].alias(f"__k_{c}") for c in kinds],
        _tokens_parsed(F.col("__j.tokens")).alias("__tokens"),
    )

    def k(c: str) -> Column:
        return F.col(f"__k_{c}")

    def txt(c: str) -> Column:
        return F.col(f"__j.{c}")

    text_bad = [~is_text_kind(k(c)) for c in MARKET_TEXT]
    num_bad = [~number_ok(k(c), txt(c)) for c in MARKET_NUMBERS]
    field_bad = text_bad[0]
    for b in text_bad[1:] + num_bad:
        field_bad = field_bad | b
    token_bad = F.exists(F.col("__tokens"), lambda t: t["kept"] & ~t["price_ok"])
    reason = (
        F.when(k("condition_id").isin("missing", "null"), F.lit("missing_condition_id"))
        .when(k("condition_id") != "string", F.lit("bad_condition_id"))
        .when(field_bad, F.lit("bad_field"))
        .when(F.coalesce(token_bad, F.lit(False)), F.lit("bad_token"))
    )
    tags = (
        F.when(k("tags") == "array", F.from_json(txt("tags"), "array<string>"))
        .when((k("tags") == "string") & (txt("tags") != ""), F.array(txt("tags")))
    )
    keep = [c for c in payloads.columns if c != "payload"]
    return df.select(
        *keep,
        reason.alias("reason"),
        F.when(k("condition_id") == "string", txt("condition_id")).alias("condition_id"),
        *[F.when(k(c) == "string", txt(c)).alias(c) for c in MARKET_TEXT],
        *[flag_value(k(c), txt(c)).alias(c) for c in MARKET_FLAGS],
        *[number_value(k(c), txt(c)).alias(c) for c in MARKET_NUMBERS],
        F.coalesce(tags, F.array().cast("array<string>")).alias("tags"),
        F.lit("clob").alias("source"),
        F.col("__tokens").alias("tokens"),
    )


def normalize_clob_markets(parsed: DataFrame) -> DataFrame:
    """Valid listing payloads as market rows, keyed by page_id and position."""
    return parsed.where(F.col("reason").isNull()).select("page_id", "position", *MARKET_COLUMNS)


def quarantine_markets(parsed: DataFrame, strict: bool = False) -> DataFrame:
    """Invalid listing payloads with the first reason found; with ``strict``
    the job fails on the first one evaluated."""
    reason = F.col("reason")
    if strict:
        reason = F.raise_error(F.concat(F.lit("invalid listing payload: "), reason))
    return parsed.where(F.col("reason").isNotNull()).select(
        "page_id", "position", "condition_id", reason.alias("reason")
    )


def explode_clob_tokens(parsed: DataFrame) -> DataFrame:
    """One row per kept token of each valid payload; ``outcome_index`` is the
    position in the original list, counting dropped placeholders."""
    return (
        parsed.where(F.col("reason").isNull())
        .select("page_id", "position", "condition_id", F.posexplode("tokens").alias("outcome_index", "t"))
        .where(F.col("t.kept"))
        .select(
            "page_id", "position",
            F.col("t.token_id").alias("token_id"),
            "condition_id",
            F.col("t.outcome").alias("outcome"),
            F.col("outcome_index").cast("int").alias("outcome_index"),
            F.col("t.price").alias("price"),
            F.col("t.winner").alias("winner"),
        )
    )


def latest_by_key(df: DataFrame, key: str | list[str], order: list[str]) -> DataFrame:
    """Keep the row of each key that comes last in ``order`` (whole row wins,
    NULLs included)."""
    keys = [key] if isinstance(key, str) else key
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def write_time() -> Column:
    """Time a dimension row is written, as a UTC wall-clock timestamp."""
    return F.current_timestamp().cast("timestamp_ntz")


def market_sync_markets(clob_markets: DataFrame) -> DataFrame:
    """The markets table after applying every listing payload in
    (page_id, position) order: the last valid payload per key wins whole."""
    return latest_by_key(clob_markets, "condition_id", ["page_id", "position"]).select(
        *MARKET_COLUMNS, write_time().alias("updated_at")
    )


def upsert_tokens(clob_tokens: DataFrame) -> DataFrame:
    """The tokens table after all listing pages: the last row per token id in
    (page_id, position, outcome_index) order wins whole."""
    return latest_by_key(clob_tokens, "token_id", ["page_id", "position", "outcome_index"]).select(
        *TOKEN_COLUMNS, write_time().alias("updated_at")
    )


def _pick(kind_a: Column, a: Column, kind_b: Column, b: Column) -> tuple[Column, Column]:
    """First of a fallback pair unless missing, null or ''."""
    use_a = ~kind_a.isin("missing", "null") & ~((kind_a == "string") & (a == ""))
    return F.when(use_a, kind_a).otherwise(kind_b), F.when(use_a, a).otherwise(b)


def parse_lookup_payloads(payloads: DataFrame) -> DataFrame:
    """Lookup payloads mapped onto the market schema, with ``valid`` and the
    id and outcome lists used to pair tokens."""
    j = F.from_json("payload", _GAMMA_SCHEMA)
    df = payloads.select(*payloads.columns, j.alias("__j"), F.try_parse_json("payload").alias("__v"))
    v = F.col("__v")
    df = df.select(
        *payloads.columns, "__j", "__v",
        *[field_kind(v, c).alias(f"__k_{c}") for c in GAMMA_FIELDS],
    )

    def k(c: str) -> Column:
        return F.col(f"__k_{c}")

    def t(c: str) -> Column:
        return F.col(f"__j.`{c}`")

    pairs = {
        "condition_id": ("conditionId", "condition_id"),
        "question_id": ("questionID", "question_id"),
        "market_slug": ("slug", "market_slug"),
        "end_date_iso": ("endDate", "end_date_iso"),
        "ids": ("clobTokenIds", "clob_token_ids"),
    }
    picked = {name: _pick(k(a), t(a), k(b), t(b)) for name, (a, b) in pairs.items()}
    renamed = {
        "game_start_time": "gameStartTime", "accepting_orders": "acceptingOrders", "neg_risk": "negRisk",
        "enable_order_book": "enableOrderBook", "minimum_tick_size": "orderPriceMinTickSize",
        "minimum_order_size": "orderMinSize",
    }
    src = {c: c for c in ("question", "description", "active", "closed", "archived", "icon")}
    src.update(renamed)

    def text_of(kind: Column, text: Column) -> Column:
        return F.when(kind == "string", text)

    cond_kind, cond_text = picked["condition_id"]
    valid = (cond_kind == "string") & number_ok(k("orderPriceMinTickSize"), t("orderPriceMinTickSize")) & number_ok(
        k("orderMinSize"), t("orderMinSize")
    )
    ids_kind, ids_text = picked["ids"]
    id_list = F.when(ids_kind.isin("array", "string"), F.from_json(ids_text, "array<string>"))
    id_variants = F.when(ids_kind == "array", F.coalesce(
        F.try_variant_get(v, "$.clobTokenIds", "array<variant>"),
        F.try_variant_get(v, "$.clob_token_ids", "array<variant>"),
    )).when(ids_kind == "string", F.try_variant_get(F.try_parse_json(ids_text), "$", "array<variant>"))
    out_kind = k("outcomes")
    outcome_list = F.when(out_kind.isin("array", "string"), F.from_json(t("outcomes"), "array<string>"))
    cols = {
        "condition_id": text_of(cond_kind, cond_text),
        "question_id": text_of(*picked["question_id"]),
        "question": text_of(k("question"), t("question")),
        "description": text_of(k("description"), t("description")),
        "market_slug": text_of(*picked["market_slug"]),
        "end_date_iso": text_of(*picked["end_date_iso"]),
        "game_start_time": text_of(k("gameStartTime"), t("gameStartTime")),
    }
    for c in MARKET_FLAGS:
        cols[c] = flag_value(k(src[c]), t(src[c]))
    cols["minimum_tick_size"] = number_value(k("orderPriceMinTickSize"), t("orderPriceMinTickSize"))
    cols["minimum_order_size"] = number_value(k("orderMinSize"), t("orderMinSize"))
    cols["maker_base_fee"] = F.lit(None).cast("double")
    cols["taker_base_fee"] = F.lit(None).cast("double")
    cols["icon"] = text_of(k("icon"), t("icon"))
    cols["tags"] = F.array().cast("array<string>")
    cols["source"] = F.lit("gamma")
    keep = [c for c in payloads.columns if c != "payload"]
    return df.select(
        *keep,
        F.coalesce(valid, F.lit(False)).alias("valid"),
        *[cols[c].alias(c) for c in MARKET_COLUMNS],
        F.coalesce(id_list, F.array().cast("array<string>")).alias("token_ids"),
        F.transform(F.coalesce(id_variants, F.array().cast("array<variant>")), variant_kind).alias("token_id_kinds"),
        F.coalesce(outcome_list, F.array().cast("array<string>")).alias("outcomes"),
    )


def normalize_gamma_markets(parsed: DataFrame) -> DataFrame:
    """Valid lookup payloads as market rows, keyed by response_id and position."""
    return parsed.where("valid").select("response_id", "position", *MARKET_COLUMNS)


def zip_gamma_tokens(parsed: DataFrame) -> DataFrame:
    """Token rows of valid lookup payloads: ids paired with outcomes by
    position; ids that are NULL, '' or the number 0 are skipped, outcomes past
    the end give NULL, extra outcomes are ignored."""
    z = parsed.where("valid").select(
        "response_id", "position", "condition_id", "outcomes", "token_id_kinds",
        F.posexplode("token_ids").alias("outcome_index", "token_id"),
    )
    id_kind = F.get(F.col("token_id_kinds"), F.col("outcome_index"))
    keep = (
        F.col("token_id").isNotNull()
        & (F.col("token_id") != "")
        & ~((id_kind == "number") & (F.col("token_id").try_cast("double") == 0))
        & ~((id_kind == "boolean") & (F.col("token_id") == "false"))
    )
    return z.where(F.coalesce(keep, F.lit(False))).select(
        "response_id", "position", "token_id", "condition_id",
        F.get(F.col("outcomes"), F.col("outcome_index")).alias("outcome"),
        F.col("outcome_index").cast("int").alias("outcome_index"),
        F.lit(None).cast("double").alias("price"),
        F.lit(None).cast("boolean").alias("winner"),
    )


def lookup_candidates(gamma_markets: DataFrame) -> DataFrame:
    """One lookup market per condition_id: the last by (response_id, position)."""
    return latest_by_key(gamma_markets, "condition_id", ["response_id", "position"])


def backfill_markets(gamma_markets: DataFrame, gamma_tokens: DataFrame, responses: DataFrame, unmatched_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Markets found by looking up traded tokens missing from the listing, and
    all their tokens.

    A response counts if an unmatched id was requested in it; every valid market
    it brought is taken, whatever tokens that market holds, the last by
    (response_id, position) winning per condition_id and per token id. All steps
    are semi joins, so the unmatched list never leaves the executors.
    """
    asked = responses.select("response_id", F.explode("requested_ids").alias("token_id"))
    counted = asked.join(unmatched_ids.select("token_id"), "token_id", "left_semi").select("response_id").distinct()
    found = lookup_candidates(gamma_markets.join(counted, "response_id", "left_semi"))
    found_tokens = gamma_tokens.join(found.select("response_id", "position"), ["response_id", "position"], "left_semi")
    tokens = latest_by_key(found_tokens, "token_id", ["response_id", "position", "outcome_index"])
    return (
        found.select(*MARKET_COLUMNS, write_time().alias("updated_at")),
        tokens.select(*TOKEN_COLUMNS, write_time().alias("updated_at")),
    )


def overlay(base: DataFrame, top: DataFrame, key: str) -> DataFrame:
    """Rows of ``top`` replace rows of ``base`` with the same key, whole."""
    return base.join(top.select(key), key, "left_anti").unionByName(top)
