"""Column expressions shared by the operators.

Everything here builds native Spark expressions, so it runs inside
whole-stage code generation; nothing is evaluated in Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formweave.functions.study import STATUS_VARIABLES, VISITS

WHITESPACE = " \t\r\n"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Trim spaces, tabs, CR and LF from both ends."""
    return F.btrim(col_(c), F.lit(WHITESPACE))


def tells_status(variable: Column | str) -> Column:
    """Whether a variable tells how far a subject has come: a date, a form's flag or one of ``STATUS_VARIABLES``."""
    v = col_(variable)
    return (v.contains("date") | v.endswith("_complete") | v.endswith("_missing") | v.startswith("chrmiss_")
            | v.isin(*STATUS_VARIABLES))


def visit_of(event: Column | str) -> Column:
    """Visit stem of an event name: the text before '_arm_'."""
    return F.substring_index(col_(event), "_arm_", 1)


def arm_of(event: Column | str) -> Column:
    """Arm number of an event name ending '_arm_<n>', else null."""
    e = col_(event)
    return (F.when(e.endswith("_arm_1"), F.lit(1))
            .when(e.endswith("_arm_2"), F.lit(2)))


def visit_ord(visit: Column | str, visits: list[str] = VISITS) -> Column:
    """1-based position of a visit in the schedule, null when off schedule."""
    pos = F.array_position(F.array(*[F.lit(v) for v in visits]), col_(visit))
    return F.when(pos > 0, pos.cast("int"))


def visit_at(ordinal: Column | str, visits: list[str] = VISITS) -> Column:
    """Visit name at a 1-based schedule position; null for a null or unknown position."""
    o = col_(ordinal).cast("int")
    return F.when(o.between(1, len(visits)), F.element_at(F.array(*[F.lit(v) for v in visits]), o))


def parse_ymd(c: Column | str) -> Column:
    """Strict yyyy-MM-dd date; anything else (impossible dates too) is null."""
    v = col_(c)
    return F.when(v.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(v, "yyyy-MM-dd"))


def parse_ymd_prefix(c: Column | str) -> Column:
    """Date of a value that starts with yyyy-MM-dd (anything after is ignored)."""
    v = col_(c)
    return F.when(v.rlike(r"^\d{4}-\d{2}-\d{2}"),
                  F.try_to_date(F.substring(v, 1, 10), "yyyy-MM-dd"))


def parse_dmy(c: Column | str) -> Column:
    """Strict dd/MM/yyyy date; anything else is null."""
    v = col_(c)
    return F.when(v.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date(v, "dd/MM/yyyy"))


def minute_of_day(c: Column | str) -> Column:
    """Minutes since midnight of an 'H:m' text; null for anything that is no time of day."""
    v = col_(c)
    part = lambda i: F.substring_index(v, ":", i).try_cast("int")
    return F.when(v.rlike(r"^\d{1,2}:\d{1,2}$") & (part(1) < 24) & (part(-1) < 60), part(1) * 60 + part(-1))


def at_minute(day: Column, minute: Column) -> Column:
    """Zone-less timestamp of a date and the minutes since its midnight."""
    return day.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), minute)


def parse_ymd_hm(c: Column | str) -> Column:
    """Strict 'yyyy-MM-dd HH:mm' timestamp (zone-less)."""
    v = col_(c)
    return F.when(v.rlike(r"^\d{4}-\d{2}-\d{2} "),
                  at_minute(F.try_to_date(F.substring(v, 1, 10), "yyyy-MM-dd"), minute_of_day(F.substr(v, F.lit(12)))))


def parse_ymd_or_hm(c: Column | str) -> Column:
    """A date, or a date with ' H:m', as a zone-less timestamp."""
    v = col_(c)
    return F.coalesce(F.to_timestamp_ntz(parse_ymd(v)), parse_ymd_hm(v))


def parse_number(c: Column | str) -> Column:
    """Plain decimal number ('-12', '3.5', '.5'); anything else is null."""
    v = col_(c)
    return F.when(v.rlike(r"^-?(\d+\.?\d*|\.\d+)$"), v.try_cast("double"))


def floor_days(later: Column, earlier: Column) -> Column:
    """Whole days between two timestamps or dates, floored (-12 h is -1), whatever the session's time zone."""
    later, earlier = later.cast("timestamp_ntz"), earlier.cast("timestamp_ntz")
    clock = lambda t: F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)
    return F.datediff(later, earlier) - (clock(later) < clock(earlier)).cast("int")


def seconds_between(earlier: Column, later: Column) -> Column:
    """Seconds between two zone-less timestamps."""
    clock = lambda t: F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)
    return F.datediff(later, earlier).cast("long") * 86400 + clock(later) - clock(earlier)


def signed_day(event: Column, consent: Column) -> Column:
    """Study day counted from consent day 1: days(event - consent) + 1."""
    return floor_days(event, consent) + F.lit(1)


def absolute_day(event: Column, consent: Column) -> Column:
    """Dashboard day: |days(consent - event)| + 1."""
    return F.abs(floor_days(consent, event)) + F.lit(1)


def mirrored_day(event: Column, consent: Column) -> Column:
    """Absolute day, negated when the event precedes consent."""
    a = absolute_day(event, consent)
    return F.when(F.to_timestamp(event) < F.to_timestamp(consent), -a).otherwise(a)


def weekday_sat1(d: Column) -> Column:
    """Weekday code with Saturday = 1 ... Friday = 7."""
    return (F.dayofweek(d) % 7 + 1).cast("int")


def day_label(day: Column) -> Column:
    """'day' plus the day number padded to four digits (never truncated)."""
    return F.concat(F.lit("day"), F.format_string("%04d", day))


def site_of(subject: Column | str) -> Column:
    """Site code: the first two characters of a subject id."""
    return F.substring(col_(subject), 1, 2)


def by_subject(df: DataFrame) -> DataFrame:
    """Deal the rows by ``subject_id`` to as many tasks as the session has, however small they are.

    Adaptive execution would give a few megabytes of subjects to one task, and that task
    all rows that the subjects are then expanded to.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "subject_id")


# Largest estimated size of a side that ``dimension`` broadcasts.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of a frame (no job runs), if available."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def dimension(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Mark a protocol table as a broadcast side, when it is proven small.

    Used for tables whose size is fixed by the study protocol rather than by
    the number of participants: the data dictionary, the site list, the
    visit schedule, drug catalogs and factor tables.  The hint is given only
    when the optimizer's size estimate (file sizes of the scans, carried
    through the plan as an upper bound) is within ``limit``; otherwise the
    join is left to adaptive execution, which shuffles or broadcasts by the
    measured size.  Everything that grows with participants is joined
    without hints.
    """
    size = estimated_bytes(df)
    if size is not None and size <= limit:
        return F.broadcast(df)
    return df
