"""Addresses and token ids as bytes, for steps that move many of them.

Hex and decimal text takes two bytes where one would do, and does not compress. Packed,
it stays equal or different as before, and every text comes back as it was.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _tagged(tag: str, body: Column) -> Column:
    return F.concat(F.expr(f"X'{tag}'"), body)


def packed(text: Column) -> Column:
    """``text`` as bytes: half as many for ``0x`` hex in lower case and for digits."""
    body = F.unhex(F.substring(text, 3, 1 << 20))
    digits = F.unhex(text)
    return (
        F.when(text.startswith("0x") & (F.concat(F.lit("0x"), F.lower(F.hex(body))) == text), _tagged("01", body))
        .when(F.hex(digits) == text, _tagged("02", digits))
        .when(F.hex(digits) == F.concat(F.lit("0"), text), _tagged("03", digits))
        .otherwise(_tagged("00", text.cast("binary")))
    )


def unpacked(value: Column | str) -> Column:
    """The text that ``packed`` was given."""
    tag, body = F.hex(F.substring(value, 1, 1)), F.substring(value, 2, 1 << 20)
    return (
        F.when(tag == "01", F.concat(F.lit("0x"), F.lower(F.hex(body))))
        .when(tag == "02", F.hex(body))
        .when(tag == "03", F.substring(F.hex(body), 2, 1 << 20))
        .otherwise(body.cast("string"))
    )
