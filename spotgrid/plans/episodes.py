"""Merge consecutive intervals into episodes without processing an entire series in one task."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, lit, max_by, when

from spotgrid.functions.times import date_of


def find_episodes(
    intervals: DataFrame, keys: list[str], value: Column, is_active: Column
) -> DataFrame:
    """Return one row per maximal run of contiguous active intervals for each key (gaps and islands).

    ``intervals`` must have ``period_start``, unique within a key, and ``period_end``. The result has
    ``episode_start``, ``episode_end``, ``n_intervals`` and the ``low``, ``high`` and ``mean`` of
    ``value``.

    Runs are first merged within each day. Only a day's first and last run can cross midnight, so at
    most two rows per day enter the key's cross-day window partition in the second merge.
    """
    spans = intervals.select(
        *keys,
        date_of().alias("day"),
        coalesce(is_active, lit(False)).alias("active"),
        col("period_start").alias("episode_start"),
        col("period_end").alias("episode_end"),
        lit(1).alias("n_intervals"),
        value.alias("low"),
        value.alias("high"),
        value.alias("total"),
    )
    window = Window.partitionBy("day", *keys).orderBy("episode_start")
    is_day_boundary = (
        lag("active").over(window).isNull() | lead("active").over(window).isNull()
    )
    daily_runs = _merge_runs(
        spans.withColumn("at_edge", is_day_boundary), keys, window, may_join=lit(True)
    )

    regrouped_runs = daily_runs.withColumn("day", when(~col("at_edge"), col("day")))
    is_new_day = date_of("episode_start") > lag(date_of("episode_start")).over(window)
    episodes = _merge_runs(regrouped_runs, keys, window, may_join=is_new_day).filter(
        "active"
    )
    mean = (col("total") / col("n_intervals")).alias("mean")
    return episodes.select(
        *keys, "episode_start", "episode_end", "n_intervals", "low", "high", mean
    )


def _merge_runs(
    spans: DataFrame, keys: list[str], window: WindowSpec, may_join: Column
) -> DataFrame:
    """Merge contiguous active spans. Inactive spans are kept only at day boundaries, to separate runs."""
    is_contiguous = col("episode_start") <= lag("episode_end").over(window)
    continues_run = (
        may_join & col("active") & lag("active").over(window) & is_contiguous
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        spans.withColumn("begins", when(continues_run, 0).otherwise(1))
        .filter(col("active") | col("at_edge"))
        .withColumn("run", F.sum("begins").over(cumulative_window))
        .groupBy("day", *keys, "run")
        .agg(
            F.max("active").alias("active"),
            F.max("at_edge").alias("at_edge"),
            F.min("episode_start").alias("episode_start"),
            max_by("episode_end", "episode_start").alias("episode_end"),
            F.sum("n_intervals").alias("n_intervals"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.sum("total").alias("total"),
        )
    )
