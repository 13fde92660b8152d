"""Settings shared by the jobs. Every value can be overridden by the caller."""

from __future__ import annotations

from dataclasses import dataclass, field

# Wall-clock zone of the *_ars_at columns.
LOCAL_ZONE = "America/Argentina/Buenos_Aires"

# Source labels written to source_reference.
SOURCE_CRYPTO = "Criptoya - Cripto"
SOURCE_MEP = "Criptoya - MEP"
SOURCE_OTHER = "Criptoya - USD"
SOURCE_OFFICIAL = "BCRA"

# Descriptions written to indicator_description by the staging jobs.
CRYPTO_DESCRIPTION = "Cripto Exchange Rate (USDT / ARS)"
MEP_DESCRIPTION = (
    "The MEP dollar arises from the buying and selling of bonds and stocks "
    "that are traded in the local and foreign markets."
)

# Raw name of an "other" quote -> (display name, description).
OTHER_LABELS = {
    "ahorro": (
        "Saving",
        "Exchange rate at which Argentine citizens can buy a limited amount of "
        "US dollars for personal savings.",
    ),
    "tarjeta": (
        "Tourist",
        "Exchange rate used for credit card purchases in foreign currency.",
    ),
    "blue": (
        "Black",
        'Parallel market for buying and selling US dollars in Argentina, also known as '
        'the "informal dollar" or "black market dollar".',
    ),
}

# Central-bank indicator id -> official rate name kept by the official staging job.
OFFICIAL_INDICATORS = {4: "Official Retailer Dollar", 5: "Official Wholesale Dollar"}
OFFICIAL_RETAILER = OFFICIAL_INDICATORS[4]
OFFICIAL_WHOLESALE = OFFICIAL_INDICATORS[5]

# Bond-implied quote paths in a dollar payload: (bond, settlement key, raw name), in output order.
MEP_PATHS = (
    ("al30", "ci", "mep al30 ci"),
    ("gd30", "ci", "mep gd30 ci"),
    ("al30", "24hs", "mep al30 24 hs"),
    ("gd30", "24hs", "mep gd30 24 hs"),
)

# Informal-rate keys of a dollar payload, in output order.
OTHER_KEYS = ("ahorro", "tarjeta", "blue")

# The three API names a snapshot may carry.
KNOWN_APIS = ("usdt", "usd", "bcra")

# Crypto venues whose quotes set the run-level best bid and ask.
TOP_EXCHANGES = (
    "Buenbit",
    "Ripio",
    "Satoshitango",
    "Decrypto",
    "Letsbit",
    "Binance",
    "Fiwind",
    "Lemon Cash",
    "Belo",
    "Tiendacrypto",
    "Cocos Crypto",
)

# Display names in the venue lookup that mean "no name".
NULL_DISPLAY_NAMES = ("null", "none")


@dataclass(frozen=True)
class MetricsConfig:
    """Thresholds and lists used by the metrics mart."""

    official_gap_threshold: float = 0.45
    mep_gap_threshold: float = 0.03
    arbitrage_threshold: float = 0.01
    top_exchanges: tuple[str, ...] = field(default=TOP_EXCHANGES)
    best_quote_key: str = "processed_ars_at"


# Freshness target of the staged sources, in minutes.
RECENCY_MINUTES = 30
