"""What reading sample files drops, on made-up files with deliberate mistakes."""

from __future__ import annotations

from canalcast.sources.sample_problems import numbered_records, sample_file_problems
from canalcast.sources.samples_csv import parse_sample_files
from canalcast.sources.tables import read_table
from tests.conftest import data_dir

FILE = (
    "\r\n"
    "datum,ss_ecoli,Notities,cyano_observatie,notities\r\n"
    '2025-06-01,10,x,1,"two\r\nlines, ""quoted"""\n'
    "  \t\n"
    '2025-06-02, <10 ,"a, b",0.5,fine,left,over\n'
    "07/08/2025,12,,,\n"
    ",,,\n"
    "2025-06-01,  ,,0\n"
    "2025-06-01,1e3,,1,last"
)


def test_each_problem(spark):
    files = spark.createDataFrame(
        [(1, FILE), (2, "Datum,ss_ecoli\n2025-06-01,n/a"), (3, ""), (4, " \n\n"), (5, None), (6, "datum\n2025-06-01\n")], "site_id long, content string"
    )
    found = sorted((tuple(r) for r in sample_file_problems(files).collect()), key=lambda r: r[:3])
    assert found == [
        (1, 2, 3, "Notities", "Notities", "unknown_column"),
        (1, 3, 1, "datum", "2025-06-01", "replaced"),
        (1, 6, 2, "ss_ecoli", " <10 ", "unreadable"),
        (1, 6, 4, "cyano_observatie", "0.5", "unreadable"),
        (1, 6, 6, None, "left", "extra_field"),
        (1, 7, 1, "datum", "07/08/2025", "bad_date"),
        (1, 8, 1, "datum", "", "bad_date"),
        (1, 9, 1, "datum", "2025-06-01", "replaced"),
        (2, 1, 0, "datum", None, "no_date_column"),
        (2, 1, 1, "Datum", "Datum", "unknown_column"),
        (2, 2, 2, "ss_ecoli", "n/a", "unreadable"),
    ]


def test_every_line_is_a_sample_or_has_a_date_problem(spark):
    files = read_table(spark, data_dir("sf0.1"), "sample_files")
    problems = sample_file_problems(files).cache()
    assert problems.groupBy("site_id", "line", "field").count().where("count > 1").count() == 0
    dateless = problems.where("problem = 'no_date_column'").select("site_id")
    dropped = problems.where("problem in ('bad_date', 'replaced')").join(dateless, "site_id", "left_anti").count()
    kept = parse_sample_files(files).count()
    records = numbered_records(files).where("line > header_line").join(dateless, "site_id", "left_anti").count()
    assert dropped > 0 and kept + dropped == records
