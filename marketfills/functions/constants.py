"""Exchange contracts, event signatures and units of the order-fill event."""

from __future__ import annotations

# Known exchange contracts: lower-case address, label, layout generation.
EXCHANGES = (
    ("0xe111180000d2663c0091e4f400237545b87b996b", "ctf_exchange_v2", "v2"),
    ("0xe2222d279d744050d28e00520010520000310f59", "neg_risk_ctf_exchange_v2", "v2"),
    ("0xe2222d002000ba0053cef3375333610f64600036", "neg_risk_ctf_exchange_v2_b", "v2"),
    ("0x4bfb41d5b3570defd03c39a9a4d8de6bd8b8982e", "ctf_exchange_v1", "v1"),
    ("0xc5d563a36ae78145c45a50134d48a1215220f80a", "neg_risk_ctf_exchange_v1", "v1"),
)

# topic0 of the OrderFilled event in the second and the first layout.
FILL_TOPIC_V2 = "0xd543adfd945773f1a62f74f0ee55a5e3b9b1a28262980ba90b1a89f2ea84d8ee"
FILL_TOPIC_V1 = "0xd0a08e8c493f9c94f29311604c9de1b4e8c8d4c06bd0c789af57f2d65bfec0f6"

# Minimum body length in hex digits: seven 32-byte words (v2), five (v1).
MIN_BODY_HEX = {"v2": 7 * 64, "v1": 5 * 64}

# Amounts and fees are integers in units of 10^-6 of a dollar or a share.
BASE_UNITS = 1_000_000

# Cursor the listing returns on its last page.
LAST_LISTING_CURSOR = "LTE="

# Default number of newest blocks held back from a load as not yet confirmed.
REORG_BUFFER = 64

UNKNOWN_EXCHANGE = "unknown"


def resolve_mode(mode: str | None) -> str:
    """Normalise a contract mode: ``v2`` (default), ``v1`` or ``all``.

    ``both`` is an alias of ``all`` and shares its cursor; anything else is an
    error rather than a silent fallback.
    """
    m = (mode or "v2").strip().lower()
    if m == "both":
        m = "all"
    if m not in ("v2", "v1", "all"):
        raise ValueError(f"unknown contract mode {mode!r}; use v2, v1, all or both")
    return m


def mode_addresses(mode: str) -> list[str]:
    m = resolve_mode(mode)
    return [a for a, _, gen in EXCHANGES if m == "all" or gen == m]


def mode_topics(mode: str) -> list[str]:
    m = resolve_mode(mode)
    return {"v2": [FILL_TOPIC_V2], "v1": [FILL_TOPIC_V1], "all": [FILL_TOPIC_V2, FILL_TOPIC_V1]}[m]


def stream_name(mode: str) -> str:
    """Name of the cursor a fill load of this mode advances."""
    return f"order_filled:{resolve_mode(mode)}"
