"""Subject refresh and the streaming import agree with a full batch import.

Inputs are small raw-cell tables built here (subject ids, dates and values
are made up for the tests), written to fresh temporary folders.
"""

import datetime as dt
import os
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from formweave import sinks
from formweave.plans import refresh
from formweave.plans.imports import forms_from_raw
from formweave.streaming import forms as stream_forms

RAW_SCHEMA = ("subject_id string, source_file string, source_mdate timestamp_ntz, record_pos int, "
              "redcap_event_name string, variable string, raw_value string")
DICT_SCHEMA = ("field_order bigint, field_name string, form_name string, field_type string, "
               "field_label string, select_choices_or_calculations string, "
               "text_validation_type_or_show_slider_number string")

DAY1, DAY2, DAY3 = dt.datetime(2023, 1, 1), dt.datetime(2023, 2, 1), dt.datetime(2023, 3, 1)

# Two forms, one field listed under both (the first entry wins), plus a
# variable unknown to the dictionary.
DICTIONARY = [
    (1, "a_date", "form_a", "text", "Date", None, "date_ymd"),
    (2, "a_score", "form_a", "text", "Score", None, "integer"),
    (3, "b_note", "form_b", "notes", "Note", None, None),
    (4, "a_score", "form_b", "text", "Score again", None, "integer"),
]

RAW = [
    # XX001: exported twice; the second export changes a value and blanks the note.
    ("XX001", "XX001.json", DAY1, 0, "baseline_arm_1", "a_date", "2023-01-01"),
    ("XX001", "XX001.json", DAY1, 0, "baseline_arm_1", "b_note", " text\n"),
    ("XX001", "XX001@2.json", DAY2, 0, "baseline_arm_1", "a_date", "2023-01-02"),
    ("XX001", "XX001@2.json", DAY2, 0, "baseline_arm_1", "b_note", "  "),
    # XX002: one export, an exact repeat and an unknown variable.
    ("XX002", "XX002.json", DAY1, 0, "screening_arm_2", "a_score", "007"),
    ("XX002", "XX002.json", DAY1, 0, "screening_arm_2", "a_score", "007"),
    ("XX002", "XX002.json", DAY1, 1, "screening_arm_2", "Odd_Var ", "x"),
    # XX003: first seen in the latest export; two values at one time tie to the greatest.
    ("XX003", "XX003.json", DAY3, 0, "month_1_arm_1", "a_score", "1"),
    ("XX003", "XX003.json", DAY3, 1, "month_1_arm_1", "a_score", "2"),
]


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="formweave-test-")


@pytest.fixture()
def data_root(spark, folder):
    root = f"{folder}/tables"
    spark.createDataFrame(RAW, RAW_SCHEMA).write.parquet(f"{root}/redcap_cells.parquet")
    spark.createDataFrame(DICTIONARY, DICT_SCHEMA).write.parquet(f"{root}/dictionary.parquet")
    return root


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


FORM_COLS = ["subject_id", "form_name", "event_name", "variables_with_data", "source_mdate"]


def test_changed_subjects_and_replacement(spark):
    current = spark.createDataFrame([("A", DAY1), ("B", DAY2), ("D", DAY1)], "subject_id string, source_mdate timestamp_ntz")
    stored = spark.createDataFrame([("A", "f1", DAY1), ("B", "f1", DAY1), ("B", "f2", DAY1), ("C", "f1", DAY1)],
                                   "subject_id string, form_name string, source_mdate timestamp_ntz")
    status = sinks.changed_subjects(current, stored)
    assert _rows(status, ["subject_id", "reloaded"]) == [("A", False), ("B", True), ("D", True)]
    assert all(r["reloaded"] for r in sinks.changed_subjects(current, stored, force=True).collect())
    rebuilt = spark.createDataFrame([("B", "f1", DAY2), ("D", "f3", DAY1)], stored.schema)
    out = sinks.replace_subjects(stored, rebuilt, status.where("reloaded"))
    # B's form f2 disappears; A and the subject without current exports keep their rows.
    assert _rows(out, ["subject_id", "form_name", "source_mdate"]) == [
        ("A", "f1", DAY1), ("B", "f1", DAY2), ("C", "f1", DAY1), ("D", "f3", DAY1)]


def _write_files(rows, folder, names):
    """Drop each part into the folder as one Parquet file, as exports arrive."""
    os.makedirs(folder, exist_ok=True)
    schema = pa.schema([("subject_id", pa.string()), ("source_file", pa.string()),
                        ("source_mdate", pa.timestamp("us")), ("record_pos", pa.int32()),
                        ("redcap_event_name", pa.string()), ("variable", pa.string()),
                        ("raw_value", pa.string())])
    for name, part in zip(names, rows):
        table = pa.Table.from_pylist([dict(zip(schema.names, r)) for r in part], schema=schema)
        pq.write_table(table, f"{folder}/{name}.parquet")


def test_stream_matches_batch_in_any_order_and_after_restart(spark, data_root, folder):
    dictionary = spark.read.parquet(f"{data_root}/dictionary.parquet")
    batch = forms_from_raw(spark.read.parquet(f"{data_root}/redcap_cells.parquet"), dictionary)
    want = _rows(batch, ["subject_id", "form_name", "event_name", "variables_with_data"])
    rows = list(RAW)
    random.Random(7).shuffle(rows)
    # Newest rows arrive first, older exports later; the last file repeats rows.
    rows.sort(key=lambda r: r[2], reverse=True)
    parts = [rows[:3], rows[3:6], rows[6:] + rows[:2]]
    src = f"{folder}/incoming"
    _write_files(parts[:2], src, ["p0", "p1"])
    table, ckpt = f"{folder}/cells", f"{folder}/ckpt"
    first = stream_forms.start_form_import(spark, src, table, ckpt, max_files_per_trigger=1)
    first.awaitTermination()
    _write_files(parts[2:], src, ["p2"])
    second = stream_forms.start_form_import(spark, src, table, ckpt, max_files_per_trigger=1)
    second.awaitTermination()
    got = stream_forms.current_forms(spark, table, dictionary)
    assert _rows(got, ["subject_id", "form_name", "event_name", "variables_with_data"]) == want
    # A rerun with no new files adds no batch.
    n_batches = spark.read.parquet(table).select("batch_id").distinct().count()
    stream_forms.start_form_import(spark, src, table, ckpt).awaitTermination()
    assert spark.read.parquet(table).select("batch_id").distinct().count() == n_batches
    # Values: the newest export wins, ties to the greatest value.
    cells = {(r["subject_id"], r["variable"]): r["value"]
             for r in stream_forms.current_cells_table(spark, table).collect()}
    assert cells[("XX001", "a_date")] == "2023-01-02"
    assert cells[("XX001", "b_note")] == "text"
    assert cells[("XX003", "a_score")] == "2"


def test_changed_inputs_lead_to_new_stages(spark, data_root):
    from formweave.plans.common import cells
    before = cells(spark, data_root).count()
    assert cells(spark, data_root).count() == before
    more = spark.createDataFrame([("XX004", "XX004.json", DAY3, 0, "month_1_arm_1", "a_score", "1")], RAW_SCHEMA)
    more.write.mode("append").parquet(f"{data_root}/redcap_cells.parquet")
    assert cells(spark, data_root).count() == before + 1
