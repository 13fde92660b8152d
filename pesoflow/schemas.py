"""Declared schemas of every table and payload; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, TS, B, DT = (
    T.StringType(),
    T.DoubleType(),
    T.LongType(),
    T.TimestampNTZType(),
    T.BooleanType(),
    T.DateType(),
)


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


VENUE_ALIASES = struct(("exchange_name_original", S), ("exchange_name_new", S))

CRYPTO_RAW = struct(
    ("exchange_name", S),
    ("ask_price", D),
    ("total_ask_price", D),
    ("bid_price", D),
    ("total_bid_price", D),
    ("updated_at", TS),
    ("extracted_at", TS),
)
MEP_RAW = struct(("mep_name", S), ("total_bid_price", D), ("updated_at", TS), ("extracted_at", TS))
OTHER_RAW = struct(
    ("exchange_name", S),
    ("total_ask_price", D),
    ("total_bid_price", D),
    ("updated_at", TS),
    ("extracted_at", TS),
)
INDICATORS_RAW = struct(
    ("indicator_id", L),
    ("cd_serie", S),
    ("indicator_description", S),
    ("total_bid_price", D),
    ("updated_at", TS),
    ("extracted_at", TS),
)
SNAPSHOTS = struct(
    ("snapshot_id", L), ("api_name", S), ("payload", S), ("extracted_at", TS), ("landed_at", TS)
)

COLUMN_FRAMES = struct(("frame_id", L), ("target_table", S), ("frame", S))

STAGED = struct(
    ("exchange_name", S),
    ("indicator_description", S),
    ("source_reference", S),
    ("ask_price", D),
    ("total_ask_price", D),
    ("bid_price", D),
    ("total_bid_price", D),
    ("avg_total_bid_price", D),
    ("avg_total_ask_price", D),
    ("updated_ars_at", TS),
    ("extracted_ars_at", TS),
)

HISTORY = struct(
    ("exchange_rate_token", S),
    ("exchange_name", S),
    ("indicator_description", S),
    ("source_reference", S),
    ("bid_price", D),
    ("total_bid_price", D),
    ("ask_price", D),
    ("total_ask_price", D),
    ("avg_total_bid_price", D),
    ("avg_total_ask_price", D),
    ("official_retailer_dollar", D),
    ("official_wholesale_dollar", D),
    ("avg_mep_dollar", D),
    ("updated_ars_at", TS),
    ("extracted_ars_at", TS),
    ("processed_ars_at", TS),
)
HISTORY_COLUMNS = HISTORY.fieldNames()

MART_COLUMNS = [
    "exchange_rate_token",
    "exchange_name",
    "indicator_description",
    "source_reference",
    "bid_price",
    "ask_price",
    "total_bid_price",
    "total_ask_price",
    "avg_total_bid_price",
    "avg_total_ask_price",
    "max_total_bid_price",
    "min_total_ask_price",
    "official_retailer_dollar",
    "official_wholesale_dollar",
    "avg_mep_dollar",
    "gap_over_official_retailer_exchange_rate",
    "gap_over_official_wholesale_exchange_rate",
    "gap_over_mep_exchange_rate",
    "spread",
    "arbitrage_ratio",
    "is_p2p_exchange",
    "is_top_cripto_exchanges",
    "is_high_mep_gap",
    "is_arbitrage_opportunity",
    "is_high_official_gap",
    "updated_ars_at",
    "extracted_ars_at",
    "processed_ars_at",
]

# Payload schemas: only the fields the flatteners need are declared.
CRYPTO_QUOTE = struct(
    ("ask", D), ("totalAsk", D), ("bid", D), ("totalBid", D), ("time", D)
)
CRYPTO_PAYLOAD = T.MapType(S, CRYPTO_QUOTE, True)

DOLLAR_QUOTE = struct(("price", D), ("ask", D), ("bid", D), ("timestamp", D))
BOND = T.StructType(
    [T.StructField("ci", DOLLAR_QUOTE, True), T.StructField("24hs", DOLLAR_QUOTE, True)]
)
MEP_PAYLOAD = struct(("mep", struct(("al30", BOND), ("gd30", BOND))))
OTHER_PAYLOAD = struct(("ahorro", DOLLAR_QUOTE), ("tarjeta", DOLLAR_QUOTE), ("blue", DOLLAR_QUOTE))

PRICE = struct(("price", D))
OFFICIAL_PAYLOAD = struct(("oficial", PRICE), ("mayorista", PRICE))

INDICATOR_ELEMENT = struct(
    ("idVariable", D), ("cdSerie", S), ("descripcion", S), ("valor", D), ("fecha", S)
)
INDICATOR_PAYLOAD = struct(("results", T.ArrayType(INDICATOR_ELEMENT, True)))

TABLE_SCHEMAS = {
    "venue_aliases": VENUE_ALIASES,
    "crypto_quotes_raw": CRYPTO_RAW,
    "mep_quotes_raw": MEP_RAW,
    "other_quotes_raw": OTHER_RAW,
    "indicators_raw": INDICATORS_RAW,
    "snapshots": SNAPSHOTS,
    "column_frames": COLUMN_FRAMES,
    "quote_history": HISTORY,
}
