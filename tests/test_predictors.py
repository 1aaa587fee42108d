"""Hazard ratios and medication use on participants made up for the tests."""

import datetime as dt
import math
import random
import statistics

from formweave.operators import hazards
from formweave.plans import study


def plain_fit(rows):
    """The maximum by bisection on the slope, summed over every converted subject and everyone at risk."""
    mean, deviation = statistics.mean(s for *_, s in rows), statistics.stdev(s for *_, s in rows)
    z = [(t, c, (s - mean) / deviation) for t, c, s in rows]

    def slope(b):
        total = curve = 0
        for time, converted, own in z:
            if converted:
                risk = [(math.exp(b * v), v) for t, _, v in z if t >= time]
                s0, s1, s2 = (sum(w * v**p for w, v in risk) for p in (0, 1, 2))
                total, curve = total + own - s1 / s0, curve + s2 / s0 - (s1 / s0) ** 2
        return total, curve

    low, high = -20, 20
    for _ in range(70):
        middle = (low + high) / 2
        low, high = (middle, high) if slope(middle)[0] > 0 else (low, middle)
    return math.exp(low), 1 / math.sqrt(slope(low)[1])


def test_hazard_ratios_equal_a_plain_fit(spark):
    pick = random.Random(9)
    times = [(f"S{i}", pick.randint(0, 15), pick.random() < .5) for i in range(80)]
    known = {
        "strong": {s: round(20 - t + pick.gauss(0, 4)) for s, t, _ in times},
        "none": {s: pick.randint(0, 3) for s, *_ in times[:50]},
        "far_out": {s: 1e6 if i == 7 else pick.random() for i, (s, *_) in enumerate(times)},
        "equal": {s: 3 for s, *_ in times}, "alone": {times[0][0]: 1},
        "separated": {s: -t for s, t, c in times if c}, "unconverted": {s: t for s, t, c in times if not c},
        "unknown_subjects": {"nobody": 2}}
    scored = [(s, "form", name, float(v)) for name, of in known.items() for s, v in of.items()]
    days = hazards.scored_days(spark.createDataFrame(times, "subject_id string, time int, converted boolean"),
                               spark.createDataFrame(scored + scored[:5], "subject_id string, form_name string, variable string, score double"))
    got = {r.variable: r for r in hazards.hazard_ratios(spark, days.cache()).collect()}
    assert set(got) == set(known) - {"unknown_subjects"}
    for name in ("strong", "none", "far_out"):
        rows = [(t, c, known[name][s]) for s, t, c in times if s in known[name]]
        ratio, error = plain_fit(rows)
        assert math.isclose(got[name].hazard_ratio, ratio, rel_tol=1e-6), name
        assert math.isclose(got[name].standard_error, error, rel_tol=1e-6), name
        assert (got[name].n_subjects, got[name].n_converted) == (len(rows), sum(c for _, c, _ in rows))
    for name in ("equal", "alone", "separated", "unconverted"):
        assert got[name].hazard_ratio is None and got[name].standard_error is None, name
    assert hazards.hazard_ratios(spark, days.limit(0)).count() == 0


def test_both_jobs_on_the_stored_tables(spark, sf_medium, odd_dir):
    for root in (sf_medium, odd_dir):
        fitted = study.conversion_predictors(spark, root).collect()
        assert len({(r.form_name, r.variable) for r in fitted}) == len(fitted)
        assert all(r.hazard_ratio is None or r.n_converted > 0 and r.standard_error > 0 for r in fitted)
        used = study.medication_by_visit(spark, root).collect()
        assert all(0 < r.n_users + r.n_possible_users <= r.n_subjects for r in used)
        if root == sf_medium:
            assert fitted and used
