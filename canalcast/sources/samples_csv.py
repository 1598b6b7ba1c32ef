"""Sample CSV files: read them by header name, write them in the fixed layout.

Each site keeps one hand-edited CSV file. Files arrive as rows of a table
(one row per file, the whole text in ``content``), so parsing is a row-level
expression: records are cut with a regular expression that honours quoted
fields (commas, doubled quotes and line breaks inside quotes), fields are cut
the same way, and every known column is looked up by its header name. All of
it runs in the JVM; there is no per-row Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canalcast.columns import SAMPLE_COLUMNS, SAMPLE_FILE_COLUMNS, SAMPLE_NUMERIC, SITE_DAY
from canalcast.functions import parse_iso_date, parse_number, trim_space, whole_number_int
from canalcast.operators.selection import first_per_key

# A quoted text may hold commas, line breaks and doubled quotes. A quote inside an
# unquoted field is an ordinary character. Possessive quantifiers keep the matcher
# from backtracking through long notes.
_QUOTED = r'"(?:[^"]++|"")*+"'
_ANY_FIELD = rf'(?:{_QUOTED}[^,\r\n]*+|[^,\r\n]*+)'
RECORD = rf'{_ANY_FIELD}(?:,{_ANY_FIELD})*+'
# One field of a record that has a comma put in front.
_FIELD = rf',({_QUOTED}(?=,|\z)|[^,]*+)'


def csv_fields(record):
    """Fields of one CSV record, quotes removed and doubled quotes undone."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
            F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"'),
        ).otherwise(f),
    )


def csv_records(files: DataFrame) -> DataFrame:
    """Header and data records of each file, cut inside the file's own row.

    Columns: site_id, line (1 for the first data record), header and fields
    (arrays of text). Blank lines are skipped; the first non-blank record is
    the header.
    """
    records = F.filter(
        F.regexp_extract_all(F.col("content"), F.lit(f"({RECORD})"), 1),
        lambda r: F.length(trim_space(r)) > 0,
    )
    with_header = files.select(
        "site_id",
        csv_fields(F.get(records, 0)).alias("header"),
        F.slice(records, 2, F.greatest(F.size(records) - 1, F.lit(0))).alias("data"),
    )
    exploded = with_header.select("site_id", "header", F.posexplode_outer("data")).where(F.col("pos").isNotNull())
    return exploded.select(
        "site_id", (F.col("pos") + 1).alias("line"), "header", csv_fields(F.col("col")).alias("fields")
    )


def _cell(name: str):
    """Raw text of column ``name`` in a record, looked up by header position."""
    idx = F.array_position(F.col("header"), F.lit(name))
    return F.when(idx > 0, F.get(F.col("fields"), (idx - 1).cast("int")))


def _typed_samples() -> list:
    out = []
    for c in SAMPLE_COLUMNS:
        raw = _cell(c)
        if c == "notities":
            out.append(F.when(raw != "", raw).alias(c))
        elif c == "cyano_observatie":
            out.append(whole_number_int(parse_number(trim_space(raw))).alias(c))
        else:
            out.append(parse_number(trim_space(raw)).alias(c))
    return out


def parse_sample_files(files: DataFrame) -> DataFrame:
    """One typed sample row per site and date from the sample CSV files.

    ``files`` has site_id and content (the whole file text). Line 1 is the
    header and columns match by exact name: unknown ones are ignored, absent
    ones are null. Blank lines are skipped. Dates and numbers are trimmed and
    empty means null; a line whose date is not a valid YYYY-MM-DD is dropped.
    Numbers must be plain ('12,5', 'n/a', '<10' and 'NaN' are null) and the
    cyanobacteria flag must be whole. Notes are kept exactly as written. When a
    date is written twice the later line wins.
    """
    recs = csv_records(files)
    typed = recs.select(
        "site_id",
        "line",
        parse_iso_date(trim_space(_cell("datum"))).alias("datum"),
        *_typed_samples(),
    ).where(F.col("datum").isNotNull())
    latest = first_per_key(typed, SITE_DAY, [F.col("line").desc()])
    return latest.select(*SITE_DAY, *SAMPLE_COLUMNS)


def write_sample_files(spark: SparkSession, samples: DataFrame, folder: str) -> None:
    """Write one CSV file per site under ``folder/site_id=<id>/``.

    The header is datum and the 15 sample columns in fixed order, then one
    line per sample in date order. Null is an empty field; a field holding a
    comma, quote or line break is quoted with doubled quotes. Writing is
    per-site dynamic overwrite, so a site's previous file is replaced and
    other sites' files are untouched. Notes keep their outer spaces.
    """
    ordered = samples.select("site_id", *SAMPLE_FILE_COLUMNS).repartition("site_id").sortWithinPartitions(
        "site_id", "datum"
    )
    (
        ordered.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("site_id")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("dateFormat", "yyyy-MM-dd")
        .option("lineSep", "\n")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(folder)
    )


def read_sample_contents(spark: SparkSession, root: str, folders: list[str]) -> DataFrame:
    """(site_id, run, content) of the sample files in ``folders`` (``<root>/run=<n>``)."""
    files = spark.read.option("basePath", root).text(folders, wholetext=True)
    return files.select(F.col("site_id").cast("long").alias("site_id"), "run", F.col("value").alias("content"))


def read_sample_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder written by ``write_sample_files`` back into typed samples."""
    files = spark.read.text(folder, wholetext=True).select(
        F.col("site_id").cast("long").alias("site_id"), F.col("value").alias("content")
    )
    return parse_sample_files(files)


__all__ = [
    "SAMPLE_NUMERIC",
    "csv_records",
    "parse_sample_files",
    "read_sample_folder",
    "write_sample_files",
]
