"""Nearest dated visit, against a brute force.  Dates are made up for the tests."""

import datetime as dt
import random

from formweave.operators.visits import nearest_visit

VISITS = ["screening", "baseline", "month_1", "month_2", "month_6", "month_12", "month_24"]


def test_nearest_visit_matches_brute_force(spark):
    rng = random.Random(17)
    base = dt.date(2023, 1, 1)
    anchors, targets = [], []
    for s in range(25):
        sid = f"XX{s}"
        for o, v in enumerate(VISITS, start=1):
            if rng.random() < 0.5:
                anchors.append((sid, v, o, base + dt.timedelta(days=rng.randint(0, 400))))
        for k in range(rng.randint(0, 3)):
            targets.append((sid, f"e{k}", base + dt.timedelta(days=rng.randint(-30, 430))))
    # A tie: equally far from two visits goes to the earlier one in the schedule.
    anchors += [("TIE", "month_2", 4, dt.date(2023, 3, 1)), ("TIE", "baseline", 2, dt.date(2023, 3, 11))]
    targets += [("TIE", "e0", dt.date(2023, 3, 6)), ("NONE", "e0", dt.date(2023, 3, 6))]
    got = {(r["subject_id"], r["event_name"]): r["nearest_visit"] for r in nearest_visit(
        spark.createDataFrame(targets, "subject_id string, event_name string, target_date date"),
        spark.createDataFrame(anchors, "subject_id string, visit string, visit_ord int, visit_date date")).collect()}
    want = {}
    for sid, ev, t in targets:
        mine = [(abs((t - d).days), o, v) for s, v, o, d in anchors if s == sid]
        want[(sid, ev)] = min(mine)[2] if mine else None
    assert got == want
    assert got[("TIE", "e0")] == "baseline" and got[("NONE", "e0")] is None
