"""The scheduled stages write their tables and files."""

from formweave import runs
from formweave.plans import study


def test_publish_run_writes_tables_and_files(spark, sf_small, tmp_path):
    runs.publish_all(spark, sf_small, str(tmp_path), networks=["Pronet"], events=["baseline"])
    combined = spark.read.option("header", True).csv(f"{tmp_path}/combined/network=Pronet/visit=baseline")
    assert combined.count() > 0 and "visit_status_string" in combined.columns
    known = {r.subject_id for r in study.roster(spark, sf_small).collect()}
    for folder in ("forms", "subjects"):
        names = [p.name for p in (tmp_path / folder).glob("*.csv")]
        assert names and {n.split("-")[1] for n in names} <= known
