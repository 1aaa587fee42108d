"""Raw export readers: JSON form exports and per-form CSV files.

The files are written here; subject ids and answers are made up for the tests.
"""

import datetime as dt
import json
import os
import tempfile

from formweave.sources.files import read_event_json, read_form_csvs

MTIME = dt.datetime(2024, 5, 6, 7, 8, 9)


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    stamp = (MTIME - dt.datetime(1970, 1, 1)).total_seconds()
    os.utime(path, (stamp, stamp))


def test_read_event_json_cells_and_rejects(spark):
    folder = tempfile.mkdtemp(prefix="formweave-json-")
    records = [
        {"redcap_event_name": "screening_arm_1", "chric_consent_date": "2023-01-02",
         "note": "line one\nline two", "empty": "", "gone": None},
        {"redcap_event_name": "baseline_arm_1", "chrdemo_name": "Zoë \"Z\"", "padded": "  7 "},
    ]
    _write(folder, "XX0000001.Net.json", json.dumps(records, ensure_ascii=False, indent=2))
    _write(folder, "XX0000001.Net.json@2024-05-06", json.dumps(records[:1]))
    _write(folder, "XX0000002.Net.json", "[{\"redcap_event_name\": ")
    _write(folder, "XX0000003.Net.json", "{\"redcap_event_name\": \"x\"}")
    cells, rejects = read_event_json(spark, folder)
    got = sorted(tuple(r) for r in cells.select("subject_id", "source_file", "record_pos", "redcap_event_name",
                                                "variable", "raw_value").collect())
    assert got == sorted([
        ("XX0000001", "XX0000001.Net.json", 0, "screening_arm_1", "chric_consent_date", "2023-01-02"),
        ("XX0000001", "XX0000001.Net.json", 0, "screening_arm_1", "note", "line one\nline two"),
        ("XX0000001", "XX0000001.Net.json", 0, "screening_arm_1", "empty", ""),
        ("XX0000001", "XX0000001.Net.json", 1, "baseline_arm_1", "chrdemo_name", "Zoë \"Z\""),
        ("XX0000001", "XX0000001.Net.json", 1, "baseline_arm_1", "padded", "  7 "),
        ("XX0000001", "XX0000001.Net.json@2024-05-06", 0, "screening_arm_1", "chric_consent_date", "2023-01-02"),
        ("XX0000001", "XX0000001.Net.json@2024-05-06", 0, "screening_arm_1", "note", "line one\nline two"),
        ("XX0000001", "XX0000001.Net.json@2024-05-06", 0, "screening_arm_1", "empty", ""),
    ])
    assert {r["source_mdate"] for r in cells.collect()} == {MTIME}
    assert sorted(tuple(r) for r in rejects.collect()) == [
        ("XX0000002.Net.json", "unparsable JSON"), ("XX0000003.Net.json", "not a JSON array")]


def test_read_form_csvs_keeps_each_header(spark):
    folder = tempfile.mkdtemp(prefix="formweave-csv-")
    _write(folder, "WA0000001_informed_consent_run_sheet.csv",
           "subjectkey,visit,group,chric_consent_date\r\n"
           "WA0000001,1,UHR,03/04/2023\r\n"
           "WA0000001,1,HealthyControl,\r\n")
    _write(folder, "WA0000001_psychs.csv.flat",
           'subjectkey,visit,comment\n'
           'WA0000001,2,"two\nlines, ""quoted"""\n')
    got = sorted(tuple(r) for r in read_form_csvs(spark, folder).select(
        "subjectkey", "form_file", "row_pos", "column_name", "raw_value").collect())
    consent = "WA0000001_informed_consent_run_sheet.csv"
    flat = "WA0000001_psychs.csv.flat"
    assert got == sorted([
        ("WA0000001", consent, 0, "subjectkey", "WA0000001"), ("WA0000001", consent, 0, "visit", "1"),
        ("WA0000001", consent, 0, "group", "UHR"), ("WA0000001", consent, 0, "chric_consent_date", "03/04/2023"),
        ("WA0000001", consent, 1, "subjectkey", "WA0000001"), ("WA0000001", consent, 1, "visit", "1"),
        ("WA0000001", consent, 1, "group", "HealthyControl"), ("WA0000001", consent, 1, "chric_consent_date", ""),
        ("WA0000001", flat, 0, "subjectkey", "WA0000001"), ("WA0000001", flat, 0, "visit", "2"),
        ("WA0000001", flat, 0, "comment", 'two\nlines, "quoted"'),
    ])


def _xlsx(path, rows):
    """A minimal workbook: shared strings for text, inline numbers, gaps for blanks."""
    import zipfile
    from xml.sax.saxutils import escape
    strings = []
    sheet_rows = []
    for r, row in enumerate(rows, start=1):
        cells = []
        for c, value in enumerate(row):
            ref = f"{chr(ord('A') + c)}{r}"
            if value is None:
                continue
            if isinstance(value, (int, float)):
                cells.append(f'<c r="{ref}"><v>{value}</v></c>')
            else:
                strings.append(value)
                cells.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
        sheet_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel_ns}><sheets><sheet name="QC" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="worksheet"/></Relationships>')
        z.writestr("xl/sharedStrings.xml",
                   f'<sst {ns}>' + "".join(f"<si><t>{escape(s)}</t></si>" for s in strings) + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData>{"".join(sheet_rows)}</sheetData></worksheet>')


def test_read_tracker_workbooks(spark):
    from formweave.sources.workbooks import read_tracker_workbooks
    folder = tempfile.mkdtemp(prefix="formweave-xlsx-")
    _xlsx(os.path.join(folder, "site_a.xlsx"), [
        ["Subject", "bprs_baseline", "psychs_screening", "notes_month_1"],
        ["XX0000001", None, "Not in CSV", "checked <ok> & done"],
        ["XX0000002", "NA", 3, None],
        [None, "orphan row"],
    ])
    got = sorted(tuple(r) for r in read_tracker_workbooks(spark, folder).collect())
    assert got == sorted([
        ("site_a.xlsx", "XX0000001", "bprs_baseline", None),
        ("site_a.xlsx", "XX0000001", "psychs_screening", "Not in CSV"),
        ("site_a.xlsx", "XX0000001", "notes_month_1", "checked <ok> & done"),
        ("site_a.xlsx", "XX0000002", "bprs_baseline", "NA"),
        ("site_a.xlsx", "XX0000002", "psychs_screening", "3"),
        ("site_a.xlsx", "XX0000002", "notes_month_1", None),
    ])
