"""Sample CSV files: parse against Python's csv module, and write/read round trips."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re

import pytest

from canalcast.columns import SAMPLE_COLUMNS
from canalcast.session import run_folder
from canalcast.sources.samples_csv import parse_sample_files, read_sample_folder, write_sample_files
from tests.conftest import data_dir

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def number(text):
    if text is None:
        return None
    t = text.strip()
    return float(t) if NUMBER.fullmatch(t) else None


def iso_date(text):
    t = (text or "").strip()
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
        return None
    try:
        return dt.date.fromisoformat(t)
    except ValueError:
        return None


def brute_force(site_id, content):
    """Parse one file with Python's csv module by the same rules."""
    records = [r for r in csv.reader(io.StringIO(content, newline="")) if any(f.strip() for f in r)]
    if not records:
        return {}
    header, out = records[0], {}
    for fields in records[1:]:
        cells = {}
        for name, value in zip(header, fields):
            cells.setdefault(name, value)
        day = iso_date(cells.get("datum"))
        if day is None:
            continue
        row = {}
        for c in SAMPLE_COLUMNS:
            raw = cells.get(c)
            if c == "notities":
                row[c] = raw if raw else None
            elif c == "cyano_observatie":
                n = number(raw)
                row[c] = int(n) if n is not None and n == int(n) else None
            else:
                row[c] = number(raw)
        out[(site_id, day)] = row
    return out


@pytest.mark.parametrize("tables", ["sf0.01", "odd", "sf0.1"])
def test_parse_matches_python_csv(spark, tables):
    files = spark.read.parquet(f"{data_dir(tables)}/sample_files.parquet").select("site_id", "content")
    expected = {}
    for r in files.collect():
        expected.update(brute_force(r.site_id, r.content))
    got = {(r.site_id, r.datum): {c: r[c] for c in SAMPLE_COLUMNS} for r in parse_sample_files(files).collect()}
    assert got.keys() == expected.keys()
    for key in expected:
        assert got[key] == expected[key], key


def test_header_order_blank_lines_and_crlf(spark):
    # Made-up sample file for the test: reordered columns, an unknown column,
    # CRLF line ends, a blank line, a quoted note with a line break, a bad date.
    content = (
        'ss_ecoli,datum,extra,notities\r\n'
        '"1,5",2025-07-01,x,"a ""quoted"" note, with comma\r\nand µ"\r\n'
        '\r\n'
        '130.0,2025-07-02,y,\r\n'
        '5,2025-02-30,z,bad date\r\n'
        '7,2025-07-02,y,later line wins'
    )
    files = spark.createDataFrame([(1, content)], "site_id bigint, content string")
    got = {r.datum: r for r in parse_sample_files(files).collect()}
    assert sorted(got) == [dt.date(2025, 7, 1), dt.date(2025, 7, 2)]
    assert got[dt.date(2025, 7, 1)].ss_ecoli is None
    assert got[dt.date(2025, 7, 1)].notities == 'a "quoted" note, with comma\r\nand µ'
    assert got[dt.date(2025, 7, 2)].ss_ecoli == 7.0 and got[dt.date(2025, 7, 2)].notities == "later line wins"


def test_empty_and_header_only_files(spark):
    files = spark.createDataFrame([(1, ""), (2, "datum,ss_ecoli\n"), (3, "\n\n")], "site_id bigint, content string")
    assert parse_sample_files(files).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_write_then_read_round_trip(spark, tables):
    files = spark.read.parquet(f"{data_dir(tables)}/sample_files.parquet").select("site_id", "content")
    samples = parse_sample_files(files)
    folder = run_folder(spark, "test_sample_round_trip")
    write_sample_files(spark, samples, folder)
    back = read_sample_folder(spark, folder)
    key = ["site_id", "datum"]
    assert sorted(map(tuple, back.orderBy(*key).collect())) == sorted(map(tuple, samples.orderBy(*key).collect()))


def test_empty_first_fields_and_stray_quotes_keep_their_rows(spark):
    # Made-up sample file for the test.
    content = 'ss_ecoli,datum,notities\n,2025-07-01,12\n5,2025-07-02,pipe 12" wide\n6,2025-07-03,"a ""b"",\nc"\n'
    files = spark.createDataFrame([(1, content)], "site_id long, content string")
    got = {str(r.datum): (r.ss_ecoli, r.notities) for r in parse_sample_files(files).collect()}
    assert got == {"2025-07-01": (None, "12"), "2025-07-02": (5.0, 'pipe 12" wide'), "2025-07-03": (6.0, 'a "b",\nc')}
