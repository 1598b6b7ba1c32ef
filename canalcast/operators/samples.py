"""Water samples: form submissions, upserts, recent views and JSON records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canalcast.columns import SAMPLE_COLUMNS, SAMPLE_FILE_COLUMNS, SITE_DAY
from canalcast.functions import (
    blank_to_null,
    iso_date_text,
    parse_iso_date,
    parse_number,
    trim_space,
    whole_number_int,
)
from canalcast.operators.selection import first_per_key

TEMPERATURE_COLUMNS = ["ss_watertemp_c", "ref1_watertemp_c", "ref2_watertemp_c", "ref3_watertemp_c"]
COUNT_COLUMNS = [c for c in SAMPLE_COLUMNS if c.endswith("_ecoli") or c.endswith("_enterococcen")]
RECENT_SAMPLES = 10
EM_DASH = "—"


def normalize_submissions(submissions: DataFrame) -> DataFrame:
    """Project raw form entries onto the 16 typed sample columns.

    Every field loses outer white space (any kind) and empty means null. The
    date must be a valid YYYY-MM-DD; numbers must be plain (sign, '.'
    decimals, exponent); the cyanobacteria flag must be whole; notes keep their
    trimmed text. One row per submission row, duplicates kept.
    """
    cols = [F.col("site_id"), F.col("seq")]
    for c in SAMPLE_FILE_COLUMNS:
        text = blank_to_null(trim_space(F.col(c)))
        if c == "datum":
            cols.append(parse_iso_date(text).alias(c))
        elif c == "notities":
            cols.append(text.alias(c))
        elif c == "cyano_observatie":
            cols.append(whole_number_int(parse_number(text)).alias(c))
        else:
            cols.append(parse_number(text).alias(c))
    return submissions.select(*cols)


def _more_decimals_than(value: Column, places: int) -> Column:
    """True when the number's shortest decimal form has more than ``places`` decimals."""
    exact = value.try_cast("decimal(38,18)")
    scaled = exact * F.lit(10**places)
    return F.coalesce(scaled != F.floor(scaled), F.lit(False))


def submission_warnings(submissions: DataFrame) -> Column:
    """Names of the fields, in column order, whose value breaks its form hint.

    Hints: every measure is a number; water temperatures have at most 1
    decimal; bacteria counts are whole; microcystins have at most 2 decimals;
    the cyanobacteria flag is 0 or 1. Notes never warn.
    """
    checks = []
    for c in SAMPLE_COLUMNS:
        if c == "notities":
            continue
        text = blank_to_null(trim_space(F.col(c)))
        number = parse_number(text)
        bad = number.isNull()
        if c in TEMPERATURE_COLUMNS:
            bad = bad | _more_decimals_than(number, 1)
        elif c in COUNT_COLUMNS:
            bad = bad | _more_decimals_than(number, 0)
        elif c == "cyano_microcystins":
            bad = bad | _more_decimals_than(number, 2)
        elif c == "cyano_observatie":
            bad = bad | ~number.isin(0.0, 1.0)
        checks.append(F.when(text.isNotNull() & bad, F.lit(c)))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def validate_submissions(submissions: DataFrame) -> DataFrame:
    """Accept or reject each distinct submission and list its field warnings.

    A submission is accepted when its trimmed date is a valid YYYY-MM-DD.
    Warnings never reject. A row delivered twice counts once.
    """
    distinct = submissions.dropDuplicates(["seq"])
    accepted = parse_iso_date(trim_space(F.col("datum"))).isNotNull()
    return distinct.select(
        "site_id",
        "seq",
        accepted.alias("accepted"),
        submission_warnings(distinct).alias("warnings"),
    )


def accepted_submissions(submissions: DataFrame) -> DataFrame:
    """Normalized, accepted submissions, one row per seq."""
    return normalize_submissions(submissions.dropDuplicates(["seq"])).where(F.col("datum").isNotNull())


def latest_submissions(accepted: DataFrame) -> DataFrame:
    """Per site and date the accepted submission with the highest seq (whole row)."""
    return first_per_key(accepted, SITE_DAY, [F.col("seq").desc()])


def upsert_samples(stored: DataFrame, accepted: DataFrame) -> DataFrame:
    """The sample table after applying submissions: the latest one per date replaces the whole row.

    Its blanks erase earlier values; keys without submissions keep the stored row.
    """
    latest = latest_submissions(accepted).select(*SITE_DAY, *SAMPLE_COLUMNS)
    kept = stored.join(latest.select(*SITE_DAY), SITE_DAY, "left_anti")
    return kept.select(*SITE_DAY, *SAMPLE_COLUMNS).unionByName(latest)


def samples_not_replaced(stored: DataFrame, accepted: DataFrame) -> DataFrame:
    """Stored samples whose site and exact date no accepted submission carries."""
    return stored.join(accepted.select(*SITE_DAY).distinct(), SITE_DAY, "left_anti")


def superseded_submissions(accepted: DataFrame) -> DataFrame:
    """Accepted submissions replaced by a later one for the same site and date."""
    winners = accepted.groupBy(*SITE_DAY).agg(F.max("seq").alias("replaced_by"))
    return (
        accepted.select(*SITE_DAY, "seq")
        .join(winners, SITE_DAY, "inner")
        .where(F.col("seq") < F.col("replaced_by"))
    )


def submission_outcomes(submissions: DataFrame) -> DataFrame:
    """Outcome per distinct seq: 'rejected', 'superseded' or 'applied', with warnings."""
    checked = validate_submissions(submissions)
    accepted = accepted_submissions(submissions)
    replaced = superseded_submissions(accepted).select("seq", F.lit(True).alias("_superseded"))
    return checked.join(replaced, "seq", "left").select(
        "site_id",
        "seq",
        F.when(~F.col("accepted"), "rejected")
        .when(F.col("_superseded").isNotNull(), "superseded")
        .otherwise("applied")
        .alias("outcome"),
        "warnings",
    )


def latest_samples(samples: DataFrame, n: int = RECENT_SAMPLES) -> DataFrame:
    """The ``n`` newest samples per site, rank 1 the newest (a top-n report)."""
    w = Window.partitionBy("site_id").orderBy(F.col("datum").desc())
    return samples.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


def display_number(value) -> Column:
    """A measure as display text: whole numbers without decimals, others in
    shortest decimal form, missing as an em dash."""
    v = F.col(value) if isinstance(value, str) else value
    whole = (v == F.floor(v)) & (F.abs(v) < F.lit(1e18))
    exact = v.try_cast("decimal(38,18)").cast("string")
    trimmed = F.regexp_replace(exact, r"0+$", "")
    text = F.when(whole, v.cast("long").cast("string")).otherwise(
        F.coalesce(F.regexp_replace(trimmed, r"\.$", ""), v.cast("string"))
    )
    return F.coalesce(text, F.lit(EM_DASH))


def sample_summary(samples: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Display form of samples: date text, three focus measures as text, notes.

    Columns in ``keep`` (such as a rank) are carried after site_id.
    """
    return samples.select(
        "site_id",
        *keep,
        iso_date_text("datum").alias("datum"),
        display_number("ss_watertemp_c").alias("ss_watertemp_c"),
        display_number("ss_ecoli").alias("ss_ecoli"),
        display_number("ss_enterococcen").alias("ss_enterococcen"),
        F.coalesce(F.col("notities"), F.lit("")).alias("notities"),
    )


def sample_json(samples: DataFrame) -> Column:
    """One JSON object per sample with explicit nulls and unescaped text."""
    record = F.struct(*[F.col(c) for c in SAMPLE_FILE_COLUMNS])
    return F.to_json(record, {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"})
