"""Which scores go with early events: one proportional-hazards model per score."""

from __future__ import annotations

from dataclasses import dataclass
from math import exp, inf, sqrt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCORE = ["form_name", "variable"]
PRECISION = 1e-9
MOST_STEPS = 100


def scored_days(times: DataFrame, scored: DataFrame) -> DataFrame:
    """Subjects counted per score, day, standardised value ``z`` and ``converted``.

    ``times`` has (subject_id, time, converted), ``scored`` (subject_id,
    form_name, variable, score).  A score that is the same for everyone, or
    known of one subject only, has ``z`` 0.
    """
    own = scored.groupBy("subject_id", *SCORE).agg(F.max("score").alias("score"))
    counts = own.join(times, "subject_id").groupBy(*SCORE, "time", "converted", "score").agg(F.count("*").alias("n"))
    mean = F.sum(F.col("n") * F.col("score")) / F.sum("n")
    centre = counts.groupBy(*SCORE).agg(mean.alias("mean"))
    centred = counts.join(centre, SCORE).withColumn("off", F.col("score") - F.col("mean"))
    spread = centred.groupBy(*SCORE).agg(
        F.when(F.min("score") < F.max("score"),
               F.sqrt(F.sum(F.col("n") * F.col("off") * F.col("off")) / (F.sum("n") - 1))).alias("deviation"))
    return centred.join(spread, SCORE).select(
        *SCORE, F.col("time").alias("day"), "converted", F.coalesce(F.col("off") / F.col("deviation"), F.lit(0.0)).alias("z"), "n")


def _at_risk():
    """The rows of a score from its last day to the current one: everyone still at risk then."""
    return Window.partitionBy(*SCORE).orderBy(F.col("day").desc())


def _outlines(days: DataFrame) -> DataFrame:
    """Per score: subjects, conversions, and whether its likelihood has a finite maximum.

    It has one unless everyone who converts holds the highest value of those
    at risk on that day, or everyone holds the lowest.
    """
    event = F.when(F.col("converted"), F.col("z"))
    daily = days.groupBy(*SCORE, "day").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("converted"), F.col("n")).otherwise(0)).alias("events"),
        F.min("z").alias("low"), F.max("z").alias("high"), F.min(event).alias("event_low"), F.max(event).alias("event_high"))
    ranged = daily.withColumn("low", F.min("low").over(_at_risk())).withColumn("high", F.max("high").over(_at_risk()))
    falls, rises = F.max(F.col("event_low") < F.col("high")), F.max(F.col("event_high") > F.col("low"))
    return ranged.groupBy(*SCORE).agg(F.sum("n").alias("n_subjects"), F.sum("events").alias("n_converted"),
                                      F.coalesce(falls & rises, F.lit(False)).alias("bounded"))


def _slopes(days: DataFrame, weights: DataFrame) -> DataFrame:
    """First derivative and negated second derivative of each score's log likelihood at its weight ``b``.

    Subjects are summed per day before the running sums, so those go over days.
    """
    z, n = F.col("z"), F.col("n")
    risk = n * F.exp(F.col("b") * z)
    event = F.when(F.col("converted"), n).otherwise(0)
    daily = days.join(F.broadcast(weights), SCORE).groupBy(*SCORE, "day").agg(
        F.sum(event).alias("events"), F.sum(event * z).alias("event_z"),
        F.sum(risk).alias("s0"), F.sum(risk * z).alias("s1"), F.sum(risk * z * z).alias("s2"))
    sums = daily.select(*SCORE, "events", "event_z", *[F.sum(s).over(_at_risk()).alias(s) for s in ("s0", "s1", "s2")])
    mean = F.col("s1") / F.col("s0")
    return sums.where("events > 0").groupBy(*SCORE).agg(
        F.sum(F.col("event_z") - F.col("events") * mean).alias("slope"),
        F.sum(F.col("events") * (F.col("s2") / F.col("s0") - mean * mean)).alias("curve"))


@dataclass
class _Search:
    """Newton steps towards the maximum of one concave function, kept between the bounds found so far."""

    b: float = 0.0
    low: float = -inf
    high: float = inf
    curve: float = 0.0
    done: bool = False

    def step(self, slope: float, curve: float) -> None:
        self.curve = curve
        if slope >= 0:
            self.low = self.b
        if slope <= 0:
            self.high = self.b
        move = slope / curve if curve > 0 else (1.0 if slope > 0 else -1.0)
        self.done = abs(move) < PRECISION
        if self.done:
            return
        following = self.b + max(-1.0, min(1.0, move))
        self.b = following if self.low < following < self.high else (self.low + self.high) / 2


def hazard_ratios(spark: SparkSession, days: DataFrame) -> DataFrame:
    """Per score: subjects, conversions, hazard ratio per standard deviation and the standard error of its logarithm.

    ``days`` comes from ``scored_days`` and is read once per step, so pass a
    stored table.  Those who convert on the same day are all at risk on it.
    Ratio and error are null where the likelihood has no finite maximum.
    Only one weight per score, a list as long as the study's protocol, is
    held outside the tasks.
    """
    outlines = _outlines(days).collect()
    searches = {(r.form_name, r.variable): _Search() for r in outlines if r.bounded}
    for _ in range(MOST_STEPS):
        open_ = [(*key, search.b) for key, search in searches.items() if not search.done]
        if not open_:
            break
        weights = spark.createDataFrame(open_, "form_name string, variable string, b double")
        for r in _slopes(days, weights).collect():
            searches[r.form_name, r.variable].step(r.slope, r.curve)
    rows = []
    for r in outlines:
        found = searches.get((r.form_name, r.variable))
        fitted = (exp(found.b), 1 / sqrt(found.curve)) if found and found.done else (None, None)
        rows.append((r.form_name, r.variable, r.n_subjects, r.n_converted, *fitted))
    return spark.createDataFrame(rows, "form_name string, variable string, n_subjects long, n_converted long, "
                                       "hazard_ratio double, standard_error double")
