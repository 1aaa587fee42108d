"""Rules of single jobs on a few rows made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from formweave.functions.columns import floor_days
from formweave.operators import exports, forms
from formweave import sinks


def test_whole_days_do_not_depend_on_the_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        day = lambda text: F.lit(text).cast("timestamp_ntz")
        row = spark.range(1).select(floor_days(day("2023-03-13"), day("2023-03-12")).alias("a"),
                                    floor_days(day("2023-03-12 12:00:00"), day("2023-03-13")).alias("b"),
                                    floor_days(F.lit("2023-11-06").cast("date"), F.lit("2023-11-05").cast("date")).alias("c")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(row) == (1, -1, 1)


def test_only_the_first_row_of_a_metric_file_counts(spark):
    day = dt.datetime(2024, 1, 1)
    cells = spark.createDataFrame(
        [("A", "f1", day, 0, "x", ""), ("A", "f1", day, 1, "y", "late"), ("A", "f1", day, 0, "z", "1"),
         ("B", "f2", day, 3, "x", "5"), ("B", "f2", day, 4, "x", "6")],
        "subject_id string, path string, mtime timestamp, row_pos int, variable string, value string")
    got = {r.subject_id: (r.x, r.y) for r in exports.harvest_metric_files(cells, ["x", "y"]).collect()}
    assert got == {"B": ("5", None)}


def test_entry_status_visits_cover_other_studies_and_both_consents(spark):
    rows = spark.createDataFrame([("A", "f", code, 2) for code in (1, 17, 22, 100, 101, 55)],
                                 "subjectkey string, instrument_name string, visit int, completion_status int")
    known = spark.createDataFrame([("f",)], "form_name string")
    got = {r.visit_code: r.visit for r in forms.entry_status_forms(rows, known).collect()}
    assert got == {1: "screening", 17: "other_study", 22: "other_study", 100: "screening", 101: "screening", 55: "unknown"}


def test_each_named_csv_is_one_file_with_one_header(spark, tmp_path):
    rows = spark.range(4000).select((F.col("id") % 7).cast("string").alias("name"), F.col("id").alias("line"))
    sinks.write_named_csvs(rows.repartition(16), str(tmp_path / "csv"), "name", ["line"])
    files = list((tmp_path / "csv").glob("*.csv"))
    assert len(files) == 7
    for file in files:
        lines = file.read_text().splitlines()
        assert lines[0] == "line" and list(map(int, lines[1:])) == sorted(n for n in range(4000) if str(n % 7) == file.stem)
