"""Document flattening, named CSV files and the wide visit table.

All inputs are built here; subject ids and values are made up for the tests.
"""

import json
import os
import tempfile

from pyspark.sql import functions as F

from formweave import sinks
from formweave.operators.exports import wide_visit_table

DOCS = [
    # A form with metadata at one event and none at another; a scalar at the
    # top level and one inside a form are skipped.
    {"_id": "XX001", "_source_mdate": "2023-02-01T10:00:00", "note": "not a form",
     "form_a": {"baseline_arm_1": {"a_date": "2023-01-02", "a_text": "Grüße, \"quoted\"",
                                   "metadata": {"variables_with_data": 2, "variables_without_data": 1,
                                                "total_variables": 3, "percent_data_available": 66.67}},
                "month_1_arm_1": {"a_date": "2023-02-02"},
                "comment": "scalar"}},
    {"_id": "XX002", "_source_mdate": "2023-03-01T00:00:00",
     "uncategorized": {"screening_arm_2": {"Odd_Var ": "x", "metadata": {"variables_with_data": 1}}}},
]


def test_write_named_csvs_orders_rows_under_one_header(spark):
    df = spark.createDataFrame(
        [("f1", 2, "b", None), ("f1", 1, "a", "x,y"), ("f2", 1, "c", 'say "hi"'), ("f1", 3, "", "z")],
        "file_name string, pos int, subject_id string, note string")
    out = tempfile.mkdtemp(prefix="formweave-csv-")
    sinks.write_named_csvs(df, out, "file_name", ["pos"], ["subject_id", "note"])
    sinks.write_named_csvs(df.where("file_name = 'f1'"), out, "file_name", ["pos"], ["subject_id", "note"])

    def read(name):
        with open(os.path.join(out, f"{name}.csv"), encoding="utf-8") as f:
            return f.read().splitlines()

    assert read("f1") == ["subject_id,note", "a,\"x,y\"", "b,", ",z"]
    # The second write replaced earlier output.
    assert not os.path.exists(os.path.join(out, "f2.csv"))


def test_wide_visit_table_matches_brute_force(spark):
    rows = [("S1", "baseline_arm_1", "v1", "a"), ("S1", "baseline_arm_2", "v1", "b"),
            ("S1", "baseline_arm_1", "v2", None), ("S1", "baseline_arm_2", "v2", "c"),
            ("S2", "baseline_arm_1", "v3", "d"), ("S2", "baseline_arm_1", "odd name ", "é")]
    cells = spark.createDataFrame(rows, "subject_id string, event_name string, variable string, value string")
    variables = ["odd name ", "v1", "v2", "v3"]
    got = {r["subject_id"]: r.asDict() for r in wide_visit_table(cells, variables).collect()}
    # Brute force: per subject and variable the first non-null value by event name.
    want = {}
    for s, e, v, x in sorted(rows, key=lambda r: r[1]):
        row = want.setdefault(s, {"subject_id": s, **{name: None for name in variables}})
        if x is not None and row[v] is None:
            row[v] = x
    assert got == want
    assert wide_visit_table(cells, variables).columns == ["subject_id", *variables]
    assert wide_visit_table(cells.where(F.lit(False)), variables).count() == 0


def test_names_that_differ_in_case_keep_their_values(spark):
    cells = spark.createDataFrame([("S1", "e", "Var", "a"), ("S1", "e", "var", "b"), ("S2", "e", "var", "c")],
                                  "subject_id string, event_name string, variable string, value string")
    wide = wide_visit_table(cells, ["Var", "var"])
    assert wide.columns == ["subject_id", "Var", "var__2"]
    assert {tuple(r) for r in wide.collect()} == {("S1", "a", "b"), ("S2", None, "c")}


def test_each_published_table_reads_its_own_part(spark, sf_small):
    from formweave.plans import exports
    wide = exports.combined_visit_export(spark, sf_small, network="Prescient", visit="month_2")
    plan = wide._jdf.queryExecution().toString()
    assert wide.count() > 0
    if spark.conf.get("spark.checkpoint.dir", None):
        assert "PartitionFilters: [isnotnull(network" in plan and "(visit" in plan
