"""Plans over water samples: sample files, form submissions and displays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canalcast.columns import SAMPLE_COLUMNS, SITE_DAY
from canalcast.operators import samples as S
from canalcast.operators.quality_class import quality_class
from canalcast.plans.inputs import DEFAULT_AS_OF
from canalcast.session import run_folder
from canalcast.sources import sample_problems
from canalcast.sources.samples_csv import parse_sample_files, read_sample_folder, write_sample_files
from canalcast.sources.tables import read_table


def stored_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed samples of every site's sample file, one row per site and date."""
    return parse_sample_files(read_table(spark, tables_dir, "sample_files"))


def _submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "submissions")


def samples_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every site's sample CSV read by header name into typed rows."""
    return stored_samples(spark, tables_dir)


def sample_file_problems(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and values of the sample files that reading them silently drops."""
    return sample_problems.sample_file_problems(read_table(spark, tables_dir, "sample_files"))


def normalize_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw form submissions trimmed and typed onto the 16 sample columns."""
    return S.normalize_submissions(_submissions(spark, tables_dir))


def validate_submissions(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Accepted or rejected per submission, with the fields that break form hints.

    Rejected submissions are kept apart (``rejected``) with their reason and
    their raw fields, so they can be corrected and submitted again.
    """
    folder = folder or run_folder(spark, "validate_submissions")
    raw = _submissions(spark, tables_dir)
    checked = S.validate_submissions(raw)
    checked.write.parquet(f"{folder}/checked")
    checked = spark.read.parquet(f"{folder}/checked")
    rejected = checked.where(~F.col("accepted")).select("seq", F.lit("missing or invalid date").alias("reason"))
    rejected.join(raw.dropDuplicates(["seq"]), "seq", "inner").write.parquet(f"{folder}/rejected")
    return checked


def accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.accepted_submissions(_submissions(spark, tables_dir))


def upsert_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sample table after all accepted submissions (latest per date replaces the row)."""
    return S.upsert_samples(stored_samples(spark, tables_dir), accepted(spark, tables_dir))


def superseded_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted submissions replaced by a later one for the same site and date."""
    return S.superseded_submissions(accepted(spark, tables_dir))


def samples_not_replaced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored samples that no accepted submission replaces."""
    return S.samples_not_replaced(stored_samples(spark, tables_dir), accepted(spark, tables_dir))


def latest_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most recent samples of each site, newest first."""
    return S.latest_samples(stored_samples(spark, tables_dir)).select(*SITE_DAY, *SAMPLE_COLUMNS, "rank")


def sample_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display form of every sample: date, three focus measures as text, notes."""
    return S.sample_summary(stored_samples(spark, tables_dir))


def recent_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The entry page's view: ten newest samples per site, formatted for display."""
    return S.sample_summary(S.latest_samples(stored_samples(spark, tables_dir)), keep=("rank",))


def json_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sample as one published JSON record with explicit nulls."""
    samples = stored_samples(spark, tables_dir)
    return samples.select(*SITE_DAY, S.sample_json(samples).alias("json"))


def samples_csv_sink(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write each site's upserted samples as one CSV file and read the folder back."""
    folder = folder or run_folder(spark, "sample_files")
    write_sample_files(spark, upsert_samples(spark, tables_dir), folder)
    return read_sample_folder(spark, folder)


def submit_samples(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Apply pending submissions to the sample files.

    Rejected submissions (no valid date) are kept apart with their reason and
    warnings; each touched site's sample file is rewritten from the upserted
    table. Returns the outcome per distinct submission.
    """
    folder = folder or run_folder(spark, "submit_samples")
    submissions = _submissions(spark, tables_dir)
    outcomes = S.submission_outcomes(submissions)
    outcomes.where(F.col("outcome") == "rejected").withColumn("reason", F.lit("missing or invalid date")).write.mode(
        "overwrite"
    ).parquet(f"{folder}/rejected")
    acc = S.accepted_submissions(submissions)
    touched = acc.select("site_id").distinct()
    table = S.upsert_samples(stored_samples(spark, tables_dir), acc).join(touched, "site_id", "left_semi")
    write_sample_files(spark, table, f"{folder}/sample_files")
    return outcomes


# Reference SQL (DuckDB, over the input tables registered as views) for the
# submission plans; used by the tests to check the Spark plans.
_TRIM = r"regexp_replace({c}, '^[\s\x{{FEFF}}\x{{a0}}\x{{85}}\x{{2000}}-\x{{200a}}\x{{2028}}\x{{2029}}\x{{202f}}\x{{205f}}\x{{3000}}\x{{1680}}]+|[\s\x{{FEFF}}\x{{a0}}\x{{85}}\x{{2000}}-\x{{200a}}\x{{2028}}\x{{2029}}\x{{202f}}\x{{205f}}\x{{3000}}\x{{1680}}]+$', '', 'g')"
_NUM = r"CASE WHEN regexp_full_match(t_{c}, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t_{c} AS DOUBLE) END"
_SUBMISSION_FIELDS = [
    "datum", "ss_watertemp_c", "ss_ecoli", "ss_enterococcen", "cyano_observatie", "cyano_microcystins",
    "ref1_watertemp_c", "ref1_ecoli", "ref1_enterococcen", "ref2_watertemp_c", "ref2_ecoli",
    "ref2_enterococcen", "ref3_watertemp_c", "ref3_ecoli", "ref3_enterococcen", "notities",
]


def _typed(c: str) -> str:
    if c == "datum":
        return (f"CASE WHEN regexp_full_match(t_datum, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                f"THEN TRY_CAST(t_datum AS DATE) END AS datum")
    if c == "notities":
        return "t_notities AS notities"
    num = _NUM.format(c=c)
    if c == "cyano_observatie":
        return f"CASE WHEN ({num}) = floor({num}) THEN TRY_CAST({num} AS INTEGER) END AS cyano_observatie"
    return f"{num} AS {c}"


NORMALIZE_SUBMISSIONS_SQL = (
    "SELECT site_id, seq, " + ", ".join(_typed(c) for c in _SUBMISSION_FIELDS)
    + " FROM (SELECT site_id, seq, "
    + ", ".join(f"nullif({_TRIM.format(c=c)}, '') AS t_{c}" for c in _SUBMISSION_FIELDS)
    + " FROM submissions)"
)


def bathing_water_class(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Bathing-water quality class per site over the last four seasons of samples."""
    return quality_class(stored_samples(spark, tables_dir), as_of)
SUPERSEDED_SUBMISSIONS_SQL = f"""
WITH accepted AS (
  SELECT DISTINCT site_id, seq, datum FROM ({NORMALIZE_SUBMISSIONS_SQL}) WHERE datum IS NOT NULL
),
winners AS (SELECT site_id, datum, max(seq) AS replaced_by FROM accepted GROUP BY site_id, datum)
SELECT a.site_id, a.datum, a.seq, w.replaced_by
FROM accepted a JOIN winners w USING (site_id, datum)
WHERE a.seq < w.replaced_by
"""


def _warning_sql(c: str) -> str:
    num = _NUM.format(c=c)
    exact = f"TRY_CAST(CAST({num} AS VARCHAR) AS DECIMAL(38, 18))"

    def more_decimals(places: int) -> str:
        scaled = f"({exact} * {10 ** places})"
        return f"coalesce({scaled} <> floor({scaled}), false)"

    bad = f"({num}) IS NULL"
    if c in ("ss_watertemp_c", "ref1_watertemp_c", "ref2_watertemp_c", "ref3_watertemp_c"):
        bad += f" OR {more_decimals(1)}"
    elif c.endswith("_ecoli") or c.endswith("_enterococcen"):
        bad += f" OR {more_decimals(0)}"
    elif c == "cyano_microcystins":
        bad += f" OR {more_decimals(2)}"
    elif c == "cyano_observatie":
        bad += f" OR ({num}) NOT IN (0, 1)"
    return f"CASE WHEN t_{c} IS NOT NULL AND ({bad}) THEN '{c}' END"


VALIDATE_SUBMISSIONS_SQL = (
    "SELECT site_id, seq, regexp_full_match(coalesce(t_datum, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "AND TRY_CAST(t_datum AS DATE) IS NOT NULL AS accepted, "
    "list_filter([" + ", ".join(_warning_sql(c) for c in _SUBMISSION_FIELDS[1:-1]) + "], lambda x: x IS NOT NULL) AS warnings "
    "FROM (SELECT DISTINCT ON (seq) site_id, seq, "
    + ", ".join(f"nullif({_TRIM.format(c=c)}, '') AS t_{c}" for c in _SUBMISSION_FIELDS)
    + " FROM submissions)"
)
SUBMIT_SAMPLES_SQL = f"""
SELECT v.site_id, v.seq,
  CASE WHEN NOT v.accepted THEN 'rejected' WHEN s.seq IS NOT NULL THEN 'superseded' ELSE 'applied' END AS outcome,
  v.warnings
FROM ({VALIDATE_SUBMISSIONS_SQL}) v
LEFT JOIN ({SUPERSEDED_SUBMISSIONS_SQL}) s ON s.seq = v.seq
"""
