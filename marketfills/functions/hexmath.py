"""Exact arithmetic on 256-bit ABI words held as hex text, in Spark expressions.

Token ids are unsigned 256-bit integers and must become exact decimal text to
join with market metadata. Spark's ``conv`` stops at 64 bits and decimals at 38
digits, so a word is cut into 24-bit limbs and re-based to base 10^9 with long
arithmetic. Everything stays inside whole-stage code generation; no Python
runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_HEX = 64
_CHUNK_HEX = 15  # conv() parses 60-bit chunks; bit operations split them further
_LIMB_BITS = 30
_OUT_BASE = 10**8  # limb * digit < 2^30 * 10^8, nine terms stay below 2^63
_N_LIMBS = 9  # 9 * 30 = 270 bits >= 256
_N_OUT = 10  # 2^256 < 10^80


def _limb_weights() -> list[list[int]]:
    """weights[i][j]: base-10^8 digit j of 2^(30*i)."""
    out = []
    for i in range(_N_LIMBS):
        v = 1 << (_LIMB_BITS * i)
        digits = []
        for _ in range(_N_OUT):
            digits.append(v % _OUT_BASE)
            v //= _OUT_BASE
        out.append(digits)
    return out


_WEIGHTS = _limb_weights()


def strip_hex(col: Column) -> Column:
    """Lower-case hex text without a leading ``0x``; NULL becomes ''."""
    return F.regexp_replace(F.lower(F.coalesce(col, F.lit(""))), "^0x", "")


def word(body: Column, index: int) -> Column:
    """32-byte word ``index`` (from 0) of a stripped ABI body."""
    return F.substring(body, WORD_HEX * index + 1, WORD_HEX)


def is_zero_word(w: Column) -> Column:
    return w.rlike("^0+$")


def word_to_decimal38(w: Column) -> Column:
    """An unsigned word as DECIMAL(38,0), NULL when it needs more than 38 digits.

    Values below 2^60 (every realistic amount) take a long-arithmetic fast
    path. Otherwise the top 128 bits must be zero and the low 128 bits are
    combined from two 64-bit halves with overflow-checked decimal arithmetic.
    """
    small = F.substring(w, 1, WORD_HEX - _CHUNK_HEX).rlike(f"^0{{{WORD_HEX - _CHUNK_HEX}}}$")
    fast = F.conv(F.substring(w, WORD_HEX - _CHUNK_HEX + 1, _CHUNK_HEX), 16, 10).cast("long").cast("decimal(38,0)")
    high_zero = F.substring(w, 1, 32).rlike("^0{32}$")
    hi = F.conv(F.substring(w, 33, 16), 16, 10).cast("decimal(20,0)")
    lo = F.conv(F.substring(w, 49, 16), 16, 10).cast("decimal(20,0)")
    two64 = F.lit("18446744073709551616").cast("decimal(20,0)")
    wide = F.try_add(F.try_multiply(hi, two64), lo).cast("decimal(38,0)")
    return F.when(small, fast).when(high_zero, wide)


def with_uint256_text(df: DataFrame, src: str, dst: str) -> DataFrame:
    """Add ``dst``: the 64-digit hex word in ``src`` as decimal text without
    leading zeros ("0" for zero). NULL in gives NULL out.

    The word is parsed as five 60-bit chunks, split into 30-bit limbs with
    shifts and masks, re-based to base 10^8 with long multiply-adds, and the
    carries propagated one projection per digit so the plan stays linear.
    """
    tmp = f"__{dst}"
    padded = F.lpad(F.col(src), WORD_HEX, "0")
    chunks = {}
    for k in range(-(-WORD_HEX // _CHUNK_HEX)):
        end = WORD_HEX - _CHUNK_HEX * k
        start = max(end - _CHUNK_HEX, 0)
        chunks[f"{tmp}_x{k}"] = F.conv(F.substring(padded, start + 1, end - start), 16, 10).cast("long")
    out = df.withColumns(chunks)
    mask = (1 << _LIMB_BITS) - 1
    limbs = []
    for i in range(_N_LIMBS):
        c = F.col(f"{tmp}_x{i // 2}")
        limbs.append(F.shiftright(c, _LIMB_BITS) if i % 2 else F.col(f"{tmp}_x{i // 2}").bitwiseAND(F.lit(mask)))
    sums = {}
    for j in range(_N_OUT):
        terms = [limbs[i] * F.lit(_WEIGHTS[i][j]) for i in range(_N_LIMBS) if _WEIGHTS[i][j]]
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        sums[f"{tmp}_s{j}"] = total
    out = out.withColumns(sums)
    for j in range(_N_OUT):
        acc = f"(`{tmp}_s{j}` + `{tmp}_c{j - 1}`)" if j else f"`{tmp}_s{j}`"
        out = out.withColumns({
            f"{tmp}_d{j}": F.expr(f"{acc} % {_OUT_BASE}"),
            f"{tmp}_c{j}": F.expr(f"{acc} div {_OUT_BASE}"),
        })
    digits = [F.lpad(F.col(f"{tmp}_d{j}").cast("string"), 8, "0") for j in reversed(range(_N_OUT))]
    text = F.regexp_replace(F.concat(*digits), "^0+(?=.)", "")
    drop = [c for c in out.columns if c.startswith(tmp)]
    return out.withColumn(dst, F.when(F.col(src).isNotNull(), text)).drop(*drop)
