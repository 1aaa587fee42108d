"""Job plans: each function takes (spark, root) and returns a lazy DataFrame.

Some jobs have an independent statement of their result written as DuckDB
SQL over the same stored tables, kept beside the job as ``<job>.sql``;
``reference_sql`` returns it with shared parts (``-- include: <part>``)
spliced in.  The test suite compares each job with its statement.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str | None:
    """The DuckDB statement of a job's result, or None when it has none."""
    path = _HERE / f"{name}.sql"
    if not path.exists():
        return None
    lines = []
    for line in path.read_text().splitlines():
        if line.strip().startswith("-- include:"):
            part = line.split(":", 1)[1].strip()
            body = (_HERE / f"{part}.sql").read_text().splitlines()
            lines.extend(b for b in body if not b.startswith("--"))
        else:
            lines.append(line)
    return "\n".join(lines)


def reference_sql_names() -> list[str]:
    """Jobs that have a reference statement (shared parts excluded)."""
    shared = {"current_cells", "rpms_rows", "schedule_cohorts", "form_status", "timelines", "funnel",
              "cognitive_summary_rows"}
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in shared)
