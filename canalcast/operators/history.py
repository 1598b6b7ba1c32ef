"""Stored daily history: ranges, merges, trailing sums, overlays and checks.

History tables have one row per site and day, so every per-site window below
holds at most one row per calendar day of that site, however many fetches or
sites there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canalcast.columns import (
    PUBLISHED_COLUMNS,
    SAMPLE_COLUMNS,
    SITE_DAY,
    STORED_COLUMNS,
    typed_null,
)
from canalcast.functions import compass_label, exact_decimal, round_decimal_half_even, round_half_even
from canalcast.operators.selection import first_per_key, smallest_row

FIRST_LOAD_DAYS = 90
ROLLING_WINDOWS = {"neerslag_24u_mm": 1, "neerslag_48u_mm": 2, "neerslag_72u_mm": 3}


def as_date(value) -> dt.date:
    """A date from a date or ISO text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def fetched_by(as_of) -> F.Column:
    """Fetched on or before the UTC date ``as_of`` (a plain comparison, pushed to the scan)."""
    end = dt.datetime.combine(as_date(as_of) + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
    return F.col("fetched_at") < F.lit(end)


def high_water_mark(history: DataFrame) -> DataFrame:
    """Latest stored date per site with history (partial max before the shuffle)."""
    return history.groupBy("site_id").agg(F.max("datum").alias("last_datum"))


def missing_range(sites: DataFrame, history: DataFrame, as_of, look_back: int = FIRST_LOAD_DAYS) -> DataFrame:
    """The date range each site still needs, as of a date.

    From the day after the last stored day to ``as_of`` (no cap on catch-up);
    ``look_back`` days ending at ``as_of`` for a site without history. Sites
    that are up to date get no row; holes inside history are not ranges.
    """
    end = F.lit(as_date(as_of))
    marks = high_water_mark(history)
    start = F.coalesce(F.date_add("last_datum", 1), F.date_sub(end, look_back - 1))
    return (
        sites.select("site_id")
        .distinct()
        .join(marks, "site_id", "left")
        .select("site_id", start.alias("start_datum"), end.alias("eind_datum"))
        .where(F.col("start_datum") <= F.col("eind_datum"))
    )


def within_range(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """Rows whose site has a range and whose ``datum`` lies in it, both ends included.

    Ranges are written out as days and joined on site and day, so a site with many rows
    spreads over as many tasks as it has days.
    """
    days = ranges.select("site_id", F.explode(F.sequence("start_datum", "eind_datum")).alias("datum"))
    return rows.join(days.distinct(), SITE_DAY, "left_semi")


def one_row_per_day(history: DataFrame) -> DataFrame:
    """Distinct site-days of history; where stored copies differ, the smallest wins."""
    return first_per_key(history, SITE_DAY, smallest_row(STORED_COLUMNS))


def with_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Align by name: the listed columns in order, missing ones as typed nulls."""
    have = set(df.columns)
    return df.select(*[F.col(c) if c in have else typed_null(c) for c in columns])


def stack_history(history: DataFrame, new_days: DataFrame) -> DataFrame:
    """All stored rows followed by all new rows, aligned by name, with ``origin``."""
    stored = with_columns(history, STORED_COLUMNS).withColumn("origin", F.lit("stored"))
    new = with_columns(new_days, STORED_COLUMNS).withColumn("origin", F.lit("new"))
    return stored.unionByName(new)


def merge_history(history: DataFrame, new_days: DataFrame) -> DataFrame:
    """Insert-only merge: a stored day keeps its whole stored row; other days come new.

    Rows are never merged column by column, so a stored null is kept even when
    the new day has a value. Either side may be empty.
    """
    stacked = stack_history(history, new_days)
    order = [F.when(F.col("origin") == "stored", 0).otherwise(1), *smallest_row(STORED_COLUMNS)]
    return first_per_key(stacked, SITE_DAY, order).drop("origin")


def rolling_rain(days: DataFrame) -> DataFrame:
    """Trailing 24/48/72-hour rain: sums over the current and 0/1/2 previous rows.

    Rows, not calendar days, so the sums reach across missing days. Partial
    frames count, nulls are skipped and an all-null frame is null. Each sum is
    taken exactly (in decimal) and rounded half-even to one place. Expects one
    row per site and day.
    """
    rain = F.col("neerslag_mm")
    exact = exact_decimal(rain)
    out = days
    for name, n in ROLLING_WINDOWS.items():
        w = Window.partitionBy("site_id").orderBy("datum").rowsBetween(1 - n, 0)
        ok = F.count(exact).over(w) == F.count(rain).over(w)
        exact_sum = F.try_sum(exact).over(w)
        value = F.when(ok & exact_sum.isNotNull(), round_decimal_half_even(exact_sum, 1)).otherwise(
            round_half_even(F.sum(rain).over(w), 1)
        )
        out = out.withColumn(name, value)
    return out


def chronological_order(days: DataFrame) -> DataFrame:
    """Position of each distinct site-day in its site's ascending date order."""
    distinct_days = days.select(*SITE_DAY).distinct()
    w = Window.partitionBy("site_id").orderBy("datum")
    return distinct_days.withColumn("rn", F.row_number().over(w).cast("int"))


def overlay_samples(days: DataFrame, samples: DataFrame) -> DataFrame:
    """Replace the sample columns of daily rows with the current sample values.

    For a site that has any sample, every sample column comes from its sample
    of exactly that date, or is null when there is none (a removed sample
    clears stored values). A site without samples keeps its stored values.
    Samples on dates without a daily row add no rows.
    """
    s = samples.select(*SITE_DAY, *[F.col(c).alias(f"_s_{c}") for c in SAMPLE_COLUMNS])
    sampled_sites = samples.select("site_id").distinct().withColumn("_has_samples", F.lit(True))
    joined = days.join(s, SITE_DAY, "left").join(sampled_sites, "site_id", "left")
    has = F.coalesce(F.col("_has_samples"), F.lit(False))
    cols = []
    for c in days.columns:
        if c in SAMPLE_COLUMNS:
            cols.append(F.when(has, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c))
        elif not c.startswith("_"):
            cols.append(F.col(c))
    return joined.select(*cols)


def publish_days(history: DataFrame, samples: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Published daily rows: trailing sums over each site's days, sample overlay, wind label.

    ``keep`` names further columns of ``history`` to pass on.
    """
    summed = rolling_rain(with_columns(history, [*STORED_COLUMNS, *keep]))
    overlaid = overlay_samples(summed, samples)
    labelled = overlaid.withColumn("windrichting_naam", compass_label(F.col("windrichting_graden")))
    return labelled.select(*PUBLISHED_COLUMNS, *keep)


def duplicate_keys(history: DataFrame) -> DataFrame:
    """Site-days stored more than once: copies and distinct variants (nulls equal)."""
    whole = F.struct(*[F.col(c) for c in STORED_COLUMNS])
    return (
        history.groupBy(*SITE_DAY)
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(whole).alias("variants"))
        .where(F.col("copies") >= 2)
    )


def history_gaps(history: DataFrame) -> DataFrame:
    """Calendar days missing strictly inside each site's stored date span.

    Each stored day is compared with the next stored day of its site; the
    days between them are generated from that pair, so no site's calendar is
    ever built in one place.
    """
    days = history.select(*SITE_DAY).distinct()
    w = Window.partitionBy("site_id").orderBy("datum")
    pairs = days.withColumn("next_datum", F.lead("datum").over(w)).where(
        F.datediff("next_datum", "datum") > 1
    )
    return pairs.select(
        "site_id",
        F.explode(F.sequence(F.date_add("datum", 1), F.date_sub("next_datum", 1))).alias("datum"),
    )
