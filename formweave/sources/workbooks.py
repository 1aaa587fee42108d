"""QC tracker workbooks (.xlsx) as a table of cells.

A workbook is a zip archive of XML parts.  The first worksheet is read on
the executors with ``zipfile`` and ``xml.etree``: its first row names the
columns, the column named ``subject`` (any case) identifies the row, and
every other non-header cell becomes one (workbook, subject, column_name,
cell_value) row, the layout of the ``qc_tracker`` table that
``import_form_qc`` classifies.  A blank cell gives a null value; text is
kept as stored.  Files are read whole by Spark's binary file source, one
workbook per row, so many workbooks spread over tasks.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
TRACKER_SCHEMA = "workbook string, subject string, column_name string, cell_value string"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n - 1


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    book = ElementTree.fromstring(z.read("xl/workbook.xml"))
    sheet = book.find("m:sheets/m:sheet", NS)
    rel_id = sheet.get(f"{{{REL_NS}}}id")
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels:
        if rel.get("Id") == rel_id:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    return "xl/worksheets/sheet1.xml"


def _cell_text(cell, shared: list[str]) -> str | None:
    kind = cell.get("t")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in cell.iter(f"{{{NS['m']}}}t"))
    value = cell.find("m:v", NS)
    if value is None or value.text is None:
        return None
    if kind == "s":
        return shared[int(value.text)]
    return value.text


def sheet_rows(content: bytes) -> list[list[str | None]]:
    """Rows of a workbook's first sheet as lists of cell text (None when blank)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            for si in ElementTree.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{NS['m']}}}t")))
        sheet = ElementTree.fromstring(z.read(_first_sheet_path(z)))
    rows = []
    for row in sheet.iter(f"{{{NS['m']}}}row"):
        values: dict[int, str | None] = {}
        for cell in row.findall("m:c", NS):
            values[_column_index(cell.get("r"))] = _cell_text(cell, shared)
        width = max(values) + 1 if values else 0
        rows.append([values.get(i) for i in range(width)])
    return rows


def _tracker_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = {"workbook": [], "subject": [], "column_name": [], "cell_value": []}
        for name, content in zip(batch["workbook"], batch["content"]):
            rows = sheet_rows(bytes(content))
            if not rows:
                continue
            header = rows[0]
            key = next((i for i, h in enumerate(header) if h and h.strip().lower() == "subject"), None)
            if key is None:
                continue
            for row in rows[1:]:
                subject = row[key] if key < len(row) else None
                if not subject:
                    continue
                for i, column in enumerate(header):
                    if i == key or not column:
                        continue
                    value = row[i] if i < len(row) else None
                    out["workbook"].append(name)
                    out["subject"].append(subject)
                    out["column_name"].append(column)
                    out["cell_value"].append(value if value != "" else None)
        yield pd.DataFrame({k: pd.Series(v, dtype=object) for k, v in out.items()})


def read_tracker_workbooks(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """Cells of the first sheet of every workbook under ``path`` (the qc_tracker layout)."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
             .select(F.col("_metadata.file_name").alias("workbook"), "content"))
    return files.mapInPandas(_tracker_cells, TRACKER_SCHEMA)
