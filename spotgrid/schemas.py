"""Column names and table schemas. Timestamps are timezone-naive UTC; prices are in EUR/MWh."""

ZONE = "bidding_zone"
PRICE = "price_eur_mwh"

# Partition column of stored tables: the row's start date. The optional OVERHANG_DAYS key in its
# metadata gives the maximum number of days between that date and a row's end.
UTC_DATE = "utc_date"
OVERHANG_DAYS = "overhang_days"

PRICE_KEY = [ZONE, "period_start"]
# PRICE_KEY reordered for sorts and joins. Spark sorts on a prefix of the first column, and
# timestamps produce fewer ties than zones.
TIME_FIRST_KEY = ["period_start", ZONE]
PRICE_COLUMNS = [*PRICE_KEY, "period_end", PRICE]
PAIR_KEY = ["zone_a", "zone_b"]
# Identifies a period block of a document. Sorting ascending gives publication order.
BLOCK_KEY = ["doc_seq", "series_idx", "period_idx"]

PRICES_SCHEMA = "bidding_zone STRING, period_start TIMESTAMP_NTZ, period_end TIMESTAMP_NTZ, price_eur_mwh DOUBLE"

PRICE_FEED_SCHEMA = (
    f"row_seq BIGINT, run_id BIGINT, fetched_at TIMESTAMP_NTZ, {PRICES_SCHEMA}"
)

ZONES_SCHEMA = "bidding_zone STRING, eic_code STRING, market STRING, time_zone STRING"

ZONE_PAIRS_SCHEMA = "zone_a STRING, zone_b STRING"

XML_DOCS_SCHEMA = (
    "doc_seq BIGINT, run_id BIGINT, bidding_zone STRING, request_start TIMESTAMP_NTZ, "
    "request_end TIMESTAMP_NTZ, fetched_at TIMESTAMP_NTZ, http_status INT, xml_text STRING"
)

RAW_BLOCK_SCHEMA = (
    "start_text STRING, end_text STRING, resolution STRING, "
    "points ARRAY<STRUCT<position_text: STRING, price_text: STRING>>"
)

PERIOD_BLOCKS_SCHEMA = f"doc_seq BIGINT, series_idx INT, period_idx INT, bidding_zone STRING, {RAW_BLOCK_SCHEMA}"

TABLE_SCHEMAS = {
    "zones": ZONES_SCHEMA,
    "zone_pairs": ZONE_PAIRS_SCHEMA,
    "xml_docs": XML_DOCS_SCHEMA,
    "period_blocks": PERIOD_BLOCKS_SCHEMA,
    "price_feed": PRICE_FEED_SCHEMA,
    "staging_prices": PRICES_SCHEMA,
    "price_history": PRICES_SCHEMA,
}
