"""Known fills written down as the event logs that a chain would emit.

Tests start from typed values, encode them here and expect the decoder to give the
same values back. All values are made up.
"""

from __future__ import annotations

import datetime as dt
import random
from dataclasses import dataclass, replace

from marketfills.functions.constants import EXCHANGES, FILL_TOPIC_V1, FILL_TOPIC_V2
from marketfills.sources.landed import BLOCK_HEADERS, CHAIN_LOGS

START = dt.datetime(2026, 9, 1)
CONTRACT = {version: address for address, _, version in reversed(EXCHANGES)}
SIGNATURE = {"v1": FILL_TOPIC_V1, "v2": FILL_TOPIC_V2}


@dataclass(frozen=True)
class Fill:
    number: int
    version: str = "v2"
    side: int = 0
    token: int = 31
    maker_amount: int = 7_000_000
    taker_amount: int = 20_000_000
    fee: int = 250
    block: int = 1_000
    maker: int = 0xA1
    taker: int = 0xB2

    @property
    def key(self) -> tuple[str, int]:
        return f"0x{self.number:064x}", self.number % 100

    def expected(self) -> dict:
        """The decoded row, without block time."""
        return {
            "transaction_hash": self.key[0], "log_index": self.key[1], "block_number": self.block, "exchange": CONTRACT[self.version],
            "exchange_version": self.version, "order_hash": f"0x{self.number + 5:064x}", "maker": f"0x{self.maker:040x}", "taker": f"0x{self.taker:040x}",
            "maker_side": self.side, "token_id": str(self.token), "maker_amount_filled": self.maker_amount, "taker_amount_filled": self.taker_amount, "fee": self.fee,
        }

    def words(self) -> list[int]:
        """The body's 256-bit words: the second layout names side and token, the first has the token on the side that is not paid in money."""
        head = [self.side, self.token] if self.version == "v2" else [0, self.token] if self.side == 0 else [self.token, 0]
        return [*head, self.maker_amount, self.taker_amount, self.fee] + [0, 0] * (self.version == "v2")

    def log(self, minutes: int = 0, **changed) -> dict:
        """One landing, ``minutes`` after the start; ``changed`` replaces columns."""
        body = b"".join(w.to_bytes(32, "big") for w in self.words())
        indexed = [self.number + 5, self.maker, self.taker]
        row = dict(zip(CHAIN_LOGS.fieldNames(), (*self.key, self.block, CONTRACT[self.version], [SIGNATURE[self.version], *(f"0x{v:064x}" for v in indexed)],
                                                 "0x" + body.hex(), False, START + dt.timedelta(minutes=minutes))))
        return row | changed


def random_fills(count: int, seed: int) -> list[Fill]:
    r = random.Random(seed)
    wide = lambda bits: r.getrandbits(r.randint(1, bits))
    return [Fill(n, r.choice(["v1", "v2"]), r.randint(0, 1), wide(256) + 1, wide(120), wide(120), wide(60), r.randint(1, 10**6), wide(160), wide(160)) for n in range(count)]


def series(count: int, start: int = 0) -> list[Fill]:
    """Fills of one contract, one per block."""
    return [replace(Fill(n), block=1_000 + n) for n in range(start, start + count)]


def logs_frame(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(row[c] for c in CHAIN_LOGS.fieldNames()) for row in rows], CHAIN_LOGS)


def headers_frame(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, BLOCK_HEADERS)
