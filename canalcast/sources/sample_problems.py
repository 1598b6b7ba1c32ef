"""What reading the hand-kept sample files drops, line by line and value by value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canalcast.columns import SAMPLE_FILE_COLUMNS, SAMPLE_NUMERIC
from canalcast.functions import parse_iso_date, parse_number, trim_space, whole_number_int
from canalcast.sources.samples_csv import RECORD, csv_fields

_LINE_END = r"\r\n|\r|\n"


def numbered_records(files: DataFrame) -> DataFrame:
    """Records of each file with the text line they start on: site_id, line, header, header_line, fields.

    Lines count from 1, with blank lines and the line breaks inside quotes. The header comes as
    a record too (``line`` = ``header_line``); blank records don't. A site has one file.
    """
    pieces = F.regexp_extract_all("content", F.lit(f"({RECORD}(?:{_LINE_END}|\\z))"), 1)
    rows = files.select("site_id", F.posexplode(pieces).alias("pos", "piece"))
    in_file = Window.partitionBy("site_id").orderBy("pos")
    breaks = F.regexp_count("piece", F.lit(_LINE_END))
    before = F.coalesce(F.sum(breaks).over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rows = rows.withColumn("line", (before + 1).cast("int")).where(F.length(trim_space("piece")) > 0)
    record = F.regexp_replace("piece", f"(?:{_LINE_END})\\z", "")
    rows = rows.select("site_id", "pos", "line", csv_fields(record).alias("fields"))
    return rows.select(
        "site_id", "line", "fields", F.first("fields").over(in_file).alias("header"), F.first("line").over(in_file).alias("header_line")
    )


def sample_file_problems(files: DataFrame) -> DataFrame:
    """Every line and value of the sample files that ``parse_sample_files`` silently drops.

    Columns: site_id, line, field (position from 1), kolom (header name), raw (the value,
    untrimmed) and problem: 'unknown_column' or 'no_date_column' in a header; 'bad_date' for an
    empty or invalid date, 'replaced' for one that a later line repeats; 'unreadable' for a
    numeric value that becomes null; 'extra_field' for the first field beyond the header. A
    column named twice is read, and judged, at its first place only. Null or empty files and
    blank lines have no problems.
    """
    records = numbered_records(files)
    headers = records.where("line = header_line")
    unknown = headers.select("site_id", "line", F.posexplode("fields").alias("at", "kolom")).where(~F.col("kolom").isin(SAMPLE_FILE_COLUMNS))
    unknown = unknown.select("site_id", "line", (F.col("at") + 1).alias("field"), "kolom", F.col("kolom").alias("raw"), F.lit("unknown_column").alias("problem"))
    dateless = headers.where(~F.array_contains("fields", F.lit("datum"))).select(
        "site_id", F.lit(1).alias("line"), F.lit(0).alias("field"), F.lit("datum").alias("kolom"),
        F.lit(None).cast("string").alias("raw"), F.lit("no_date_column").alias("problem"),
    )

    date_at = F.array_position("header", F.lit("datum")).cast("int")
    date = F.when(date_at > 0, parse_iso_date(trim_space(F.get("fields", date_at - 1))))
    data = records.where("line > header_line").withColumn("datum", date)
    last_line = F.max("line").over(Window.partitionBy("site_id", "datum"))
    data = data.withColumn("repeated", F.col("datum").isNotNull() & (last_line > F.col("line")))
    cells = data.select(
        "site_id", "line", "header", "datum", "repeated",
        F.posexplode(F.arrays_zip(F.col("header").alias("kolom"), F.col("fields").alias("raw"))).alias("at", "cell"),
    ).select("*", "cell.*")
    number = parse_number(trim_space("raw"))
    unread = F.when(F.col("kolom") == "cyano_observatie", whole_number_int(number).isNull()).otherwise(number.isNull())
    is_read = F.array_position("header", F.col("kolom")) == F.col("at") + 1
    problem = (
        F.when(F.col("at") == F.size("header"), "extra_field")
        .when(is_read & (F.col("kolom") == "datum"), F.when(F.col("datum").isNull(), "bad_date").when(F.col("repeated"), "replaced"))
        .when(is_read & F.col("kolom").isin(*SAMPLE_NUMERIC, "cyano_observatie") & (trim_space("raw") != "") & unread, "unreadable")
    )
    found = cells.select("site_id", "line", (F.col("at") + 1).alias("field"), "kolom", "raw", problem.alias("problem"))
    return unknown.unionByName(dateless).unionByName(found.where("problem is not null"))
