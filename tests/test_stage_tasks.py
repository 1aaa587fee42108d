"""The number of tasks that large tables are built with."""

from __future__ import annotations

import pytest

from formweave.plans import stages

SETTINGS = ["spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes",
            "spark.sql.files.maxPartitionBytes"]


def test_a_stage_gets_more_tasks_as_the_answers_grow(spark, sf_small, monkeypatch):
    before = [spark.conf.get(s) for s in SETTINGS]
    seen = []

    def build():
        seen.append(int(spark.conf.get(SETTINGS[0])))
        return spark.range(1)

    stages.stage(spark, sf_small, "few_tasks", build)
    monkeypatch.setattr(stages, "TASK_STORED_BYTES", 1000)
    stages.stage(spark, sf_small, "many_tasks", build)
    assert seen[0] == int(before[0]) and seen[1] > 2 * seen[0]
    assert [spark.conf.get(s) for s in SETTINGS] == before


def test_a_task_of_a_stage_reads_little_at_once(spark, sf_small):
    with stages.tasks_by_size(spark, sf_small):
        assert all(int(spark.conf.get(s)) <= stages.TASK_STORED_BYTES for s in SETTINGS[1:])
