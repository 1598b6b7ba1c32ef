"""The daily refresh as one lazy plan, and what is published from it.

The job that saves what a refresh leaves behind is in ``canalcast.plans.daily``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canalcast.columns import (
    FORECAST_COLUMNS,
    PUBLISHED_COLUMNS,
    ROLLING_COLUMNS,
    SAMPLE_FILE_COLUMNS,
    SITE_DAY,
    STORED_COLUMNS,
    column_type,
)
from canalcast.functions import iso_date_text
from canalcast.operators import history as H
from canalcast.plans import inputs
from canalcast.plans.history import new_days, new_site_days_as_of
from canalcast.plans.gauges import resolved_series
from canalcast.plans.payloads import _forecast, current_forecast
from canalcast.plans.samples import stored_samples
from canalcast.session import run_folder
from canalcast.store import read_if_present

# Regression settings of the E. coli / rainfall fit.
MIN_FIT_SAMPLES = 3
RAIN_QUANTILES = [0.5, 0.9]
QUANTILE_ACCURACY = 10_000


def published_days(spark: SparkSession, tables_dir: str, as_of=inputs.DEFAULT_AS_OF) -> DataFrame:
    """The refreshed, published daily rows of every site as of a date (lazy)."""
    stored, days = new_site_days_as_of(spark, tables_dir, as_of)
    merged = H.merge_history(stored, days)
    return H.publish_days(merged, stored_samples(spark, tables_dir))


def refresh_counts_of(
    sites: DataFrame, stored: DataFrame, samples: DataFrame, new_rows: DataFrame, published: DataFrame
) -> DataFrame:
    """Per site of ``sites``: stored rows (duplicates included), samples, new and published days."""

    def per_site(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("site_id").agg(F.count(F.lit(1)).alias(name))

    out = sites.select("site_id").distinct()
    for df, name in [(stored, "stored_rows"), (samples, "samples"), (new_rows, "new_days"), (published, "published_days")]:
        out = out.join(per_site(df, name), "site_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "site_id", *[F.coalesce(c, zero).alias(c) for c in ["stored_rows", "samples", "new_days", "published_days"]]
    )


def refresh_counts(spark: SparkSession, tables_dir: str, as_of=inputs.DEFAULT_AS_OF) -> DataFrame:
    """Per-site counts of one refresh: stored rows, samples, new days and published days."""
    stored, days = new_site_days_as_of(spark, tables_dir, as_of)
    samples = stored_samples(spark, tables_dir)
    published = H.publish_days(H.merge_history(stored, days), samples)
    return refresh_counts_of(inputs.sites(spark, tables_dir), stored, samples, days, published)


def first_load(spark: SparkSession, tables_dir: str, as_of=inputs.DEFAULT_AS_OF, history_dir: str | None = None) -> DataFrame:
    """Initial 90-day load of sites without stored history, from landed payloads only.

    The loaded days are appended to the history table in ``history_dir`` (stored layout),
    which also says which sites have history: its rows stay, and a second run finds no
    sites left to load. While there is no table yet, the ``history`` table of
    ``tables_dir`` says it. Returns the published rows of the loaded sites, as written.
    """
    folder = run_folder(spark, "first_load")
    history_dir = history_dir or f"{folder}/history"
    found = read_if_present(spark, history_dir)
    stored = inputs.history(spark, tables_dir) if found is None else found
    sites = inputs.sites(spark, tables_dir).join(stored.select("site_id"), "site_id", "left_anti")
    ranges = H.missing_range(sites, stored.limit(0), as_of)
    days = new_days(
        inputs.weather_days(spark, tables_dir, as_of, peaks=True),
        inputs.gauge_readings(spark, tables_dir, as_of),
        resolved_series(spark, tables_dir, as_of),
        ranges,
    )
    published = H.publish_days(H.with_columns(days, STORED_COLUMNS), stored_samples(spark, tables_dir))
    published.write.parquet(f"{folder}/published")
    published = spark.read.parquet(f"{folder}/published")
    published.select(*STORED_COLUMNS).write.mode("append").parquet(history_dir)
    return published


def samples_with_rainfall(spark: SparkSession, tables_dir: str, as_of=inputs.DEFAULT_AS_OF) -> DataFrame:
    """Each sample next to its day's rain and trailing totals (days with a published row)."""
    days = published_days(spark, tables_dir, as_of).select(*SITE_DAY, "neerslag_mm", *ROLLING_COLUMNS)
    samples = stored_samples(spark, tables_dir).select(*SITE_DAY, "ss_watertemp_c", "ss_ecoli", "ss_enterococcen")
    return samples.join(days, SITE_DAY, "inner")


def samples_outside_history(spark: SparkSession, tables_dir: str, as_of=inputs.DEFAULT_AS_OF) -> DataFrame:
    """Samples with no published daily row to overlay onto (still in the sample list)."""
    days = published_days(spark, tables_dir, as_of).select(*SITE_DAY)
    return stored_samples(spark, tables_dir).join(days, SITE_DAY, "left_anti")


def daily_rain_quantiles_approx(spark: SparkSession, tables_dir: str, as_of=inputs.DEFAULT_AS_OF) -> DataFrame:
    """Approximate median and 90th percentile of published daily rain per site."""
    rain = published_days(spark, tables_dir, as_of).where(F.col("neerslag_mm").isNotNull())
    q = F.percentile_approx("neerslag_mm", RAIN_QUANTILES, QUANTILE_ACCURACY)
    out = rain.groupBy("site_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("site_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def ecoli_rain_fit(spark: SparkSession, tables_dir: str, as_of=inputs.DEFAULT_AS_OF) -> DataFrame:
    """Per site, least squares of log10(E. coli + 1) on the 72-hour trailing rain.

    Sites need at least three usable samples and some spread in rainfall.
    """
    rows = samples_with_rainfall(spark, tables_dir, as_of).where(
        F.col("ss_ecoli").isNotNull() & (F.col("ss_ecoli") >= 0) & F.col("neerslag_72u_mm").isNotNull()
    )
    x, y = F.col("neerslag_72u_mm"), F.log10(F.col("ss_ecoli") + 1)
    fit = rows.select("site_id", x.alias("x"), y.alias("y")).groupBy("site_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_r2("y", "x").alias("r2"),
        F.var_pop("x").alias("_var_x"),
    )
    return fit.where((F.col("n") >= MIN_FIT_SAMPLES) & (F.col("_var_x") > 0)).select(
        "site_id", "n", "slope", "intercept", "r2"
    )


def _records(columns: list[str], order: str) -> F.Column:
    """Date-ordered list of row records with the date as ISO text."""
    fields = [F.col(order)] + [
        (iso_date_text(c) if c == "datum" else F.col(c)).alias(c) for c in columns
    ]
    return F.transform(F.array_sort(F.collect_list(F.struct(*fields))), lambda r: r.dropFields(order))


def site_documents(sites: DataFrame, published: DataFrame, samples: DataFrame, forecast: DataFrame, as_of) -> DataFrame:
    """One JSON document per site: date, location, daily history, samples and forecast.

    Lists are ordered by date (forecast by position); an absent list is [].
    Nulls are written explicitly and text is not escaped beyond JSON's needs.
    A site's document holds one entry per stored day of that site.
    """
    data_cols = ["datum"] + [c for c in PUBLISHED_COLUMNS if c not in SITE_DAY]
    data = published.withColumn("_o", F.col("datum")).groupBy("site_id").agg(
        _records(data_cols, "_o").alias("data")
    )
    meas = samples.withColumn("_o", F.col("datum")).groupBy("site_id").agg(
        _records(SAMPLE_FILE_COLUMNS, "_o").alias("metingen")
    )
    fcast = forecast.withColumn("_o", F.col("pos")).groupBy("site_id").agg(
        _records(["datum"] + FORECAST_COLUMNS, "_o").alias("voorspelling")
    )
    doc = (
        sites.select("site_id", "naam", "lat", "lon")
        .join(data, "site_id", "left")
        .join(meas, "site_id", "left")
        .join(fcast, "site_id", "left")
    )

    def empty(name: str) -> F.Column:
        return F.coalesce(F.col(name), F.array().cast(doc.schema[name].dataType))

    body = F.struct(
        F.lit(str(H.as_date(as_of))).alias("gegenereerd_op"),
        F.struct("naam", "lat", "lon").alias("locatie"),
        empty("data").alias("data"),
        empty("metingen").alias("metingen"),
        empty("voorspelling").alias("voorspelling"),
    )
    return doc.select("site_id", F.to_json(body, {"ignoreNullFields": "false"}).alias("document"))


def write_documents(documents: DataFrame, folder: str) -> None:
    """Write one JSON text file per site under ``folder/site_id=<id>/``, replacing
    that site's previous document and leaving other sites' documents alone."""
    (
        documents.repartition("site_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("site_id")
        .text(folder)
    )


def document_schema() -> T.StructType:
    day_fields = [T.StructField("datum", T.StringType())] + [
        T.StructField(c, column_type(c)) for c in PUBLISHED_COLUMNS if c not in SITE_DAY
    ]
    return T.StructType([T.StructField("data", T.ArrayType(T.StructType(day_fields)))])


def read_documents_history(spark: SparkSession, folder: str) -> DataFrame:
    """Daily history rows read back from a folder of site documents."""
    docs = spark.read.schema(document_schema()).option("multiLine", True).json(folder)
    rows = docs.select(F.col("site_id").cast("long").alias("site_id"), F.inline("data"))
    return rows.select(
        "site_id",
        F.col("datum").try_cast("date").alias("datum"),
        *[F.col(c) for c in PUBLISHED_COLUMNS if c not in SITE_DAY],
    )


def site_document(spark: SparkSession, tables_dir: str, as_of=inputs.DEFAULT_AS_OF, folder: str | None = None) -> DataFrame:
    """Publish one JSON document per site (written as one file per site) and return them."""
    docs = _documents(spark, tables_dir, as_of)
    folder = folder or f"{run_folder(spark, 'site_document')}/documents"
    write_documents(docs, folder)
    return spark.read.text(folder).select(F.col("site_id").cast("long").alias("site_id"), F.col("value").alias("document"))


def _documents(spark: SparkSession, tables_dir: str, as_of) -> DataFrame:
    forecast = current_forecast(_forecast(spark, tables_dir), as_of)
    return site_documents(
        inputs.sites(spark, tables_dir),
        published_days(spark, tables_dir, as_of),
        stored_samples(spark, tables_dir),
        forecast,
        as_of,
    )


def history_json_scan(spark: SparkSession, tables_dir: str, as_of=inputs.DEFAULT_AS_OF) -> DataFrame:
    """Publish site documents to a folder and read them back into daily history rows."""
    folder = f"{run_folder(spark, 'history_json_scan')}/documents"
    write_documents(_documents(spark, tables_dir, as_of), folder)
    return read_documents_history(spark, folder)

