"""Queries on duplicate and revised records in ``price_feed``."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotgrid.operators import revisions
from spotgrid.queries.common import LATEST_RECORDS_SQL
from spotgrid.sinks.reports import write_table_with_count
from spotgrid.sources.tables import read_table, read_zones
from spotgrid.workspace import make_unique_path

log = logging.getLogger(__name__)

_CHANGES_SQL = """
changes AS (
    SELECT *, lag(price_eur_mwh) OVER listed AS previous_price, row_number() OVER listed > 1 AS is_relisting,
           price_eur_mwh IS DISTINCT FROM previous_price AS differs
    FROM (SELECT DISTINCT * FROM price_feed)
    WINDOW listed AS (PARTITION BY bidding_zone, period_start ORDER BY row_seq)
)"""


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per zone and interval, and log the number of rows removed."""
    feed = read_table(spark, data_dir, "price_feed")
    latest = revisions.last_listings(feed)
    deduped, n_removed = write_table_with_count(
        latest, make_unique_path(spark, "latest-prices"), F.sum("n_replaced")
    )
    if n_removed:
        log.warning("Resolving revisions removed %d rows", n_removed)
    return deduped.drop("n_replaced")


DEDUP_KEEP_LAST_SQL = f"""
WITH {LATEST_RECORDS_SQL} SELECT bidding_zone, period_start, period_end, price_eur_mwh FROM latest
"""


def zone_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed rows per configured zone and flag zones with no rows."""
    return revisions.zone_row_counts(
        read_table(spark, data_dir, "price_feed"), read_zones(spark, data_dir)
    )


ZONE_ROW_COUNTS_SQL = """
SELECT bidding_zone, count(DISTINCT row_seq) AS parsed_rows, count(row_seq) = 0 AS skipped
FROM zones LEFT JOIN price_feed USING (bidding_zone) GROUP BY bidding_zone
"""


def revision_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows kept and removed by deduplication in each run."""
    return revisions.revision_counts(read_table(spark, data_dir, "price_feed"))


REVISION_COUNTS_SQL = """
SELECT run_id, count(DISTINCT row_seq) AS rows_before,
       count(DISTINCT (bidding_zone, period_start)) AS rows_saved, rows_before - rows_saved AS rows_removed
FROM price_feed GROUP BY run_id
"""


def prices_as_of(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 11, 1)
) -> DataFrame:
    """Compare the latest prices fetched before ``cutoff`` with the final prices."""
    return revisions.prices_as_of(read_table(spark, data_dir, "price_feed"), cutoff)


PRICES_AS_OF_SQL = f"""
WITH {LATEST_RECORDS_SQL},
known AS (
    SELECT * FROM price_feed WHERE fetched_at < TIMESTAMP '2025-11-01'
    QUALIFY row_number() OVER (PARTITION BY bidding_zone, period_start ORDER BY row_seq DESC) = 1
)
SELECT bidding_zone, period_start, known.price_eur_mwh AS known_price, latest.price_eur_mwh AS final_price,
       known_price IS DISTINCT FROM final_price AS revised
FROM known JOIN latest USING (bidding_zone, period_start)
"""


def price_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full version history of each price."""
    return revisions.price_revision_history(read_table(spark, data_dir, "price_feed"))


PRICE_REVISION_HISTORY_SQL = f"""
WITH {_CHANGES_SQL},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY bidding_zone, period_start ORDER BY row_seq) AS place,
           count(*) OVER (PARTITION BY bidding_zone, period_start) AS n_places
    FROM changes
)
SELECT bidding_zone, period_start, (row_number() OVER listed)::INT AS version_no, price_eur_mwh,
       row_seq AS from_seq, lead(row_seq) OVER listed AS until_seq, fetched_at AS first_fetched_at,
       coalesce(lead(place) OVER listed, n_places + 1) - place AS n_listings
FROM numbered WHERE differs OR NOT is_relisting
WINDOW listed AS (PARTITION BY bidding_zone, period_start ORDER BY row_seq)
"""


def revision_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long after delivery revisions arrive, to check whether the lookback window is long enough."""
    return revisions.revision_lateness(read_table(spark, data_dir, "price_feed"))


REVISION_LATENESS_SQL = f"""
WITH {_CHANGES_SQL}
SELECT (fetched_at::DATE - period_start::DATE)::INT AS age_days, count(*) AS relistings,
       count(*) FILTER (differs) AS revisions,
       avg(abs(price_eur_mwh - previous_price)) FILTER (differs) AS mean_abs_change,
       max(abs(price_eur_mwh - previous_price)) FILTER (differs) AS max_abs_change
FROM changes WHERE is_relisting GROUP BY ALL
"""


def feed_history_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored history with the latest fetched prices, by zone and day."""
    feed, history = (
        read_table(spark, data_dir, name) for name in ("price_feed", "price_history")
    )
    return revisions.feed_history_reconciliation(feed, history)


FEED_HISTORY_RECONCILIATION_SQL = f"""
WITH {LATEST_RECORDS_SQL},
keys AS (
    SELECT bidding_zone, period_start::DATE AS date, f.price_eur_mwh AS fed, h.price_eur_mwh AS stored,
           f.period_start IS NOT NULL AS in_feed, h.period_start IS NOT NULL AS in_history
    FROM latest f FULL JOIN price_history h USING (bidding_zone, period_start)
)
SELECT bidding_zone, date,
       count(*) FILTER (in_feed AND in_history AND fed IS NOT DISTINCT FROM stored) AS matching,
       count(*) FILTER (in_feed AND in_history AND fed IS DISTINCT FROM stored) AS differing,
       count(*) FILTER (NOT in_history) AS feed_only, count(*) FILTER (NOT in_feed) AS history_only,
       max(abs(fed - stored)) AS max_abs_diff
FROM keys GROUP BY bidding_zone, date HAVING bool_or(in_feed)
"""
