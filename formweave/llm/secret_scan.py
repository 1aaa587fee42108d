"""Find credentials in texts, with DataFrame expressions only.

Known forms are found by pattern: assignments to password-like names, access
keys and long hexadecimal strings.  Unknown forms are found by how random
they look.  Every other string of at least 20 key characters with a digit is
tested against the smallest alphabet that holds it (hexadecimal, base 32,
base 36, base 62 or all key characters):

- chi-squared of its character counts against equal shares;
- the number of runs above and below the middle of the alphabet;
- the correlation of neighbouring characters.

A string is a candidate if these tests find nothing unusual.  Its evidence is
how much likelier it is as a random key than as plain text, by a model of
names, words and numbers that rates each character after the one before.
Plain text reaches a ratio of r with a chance of at most about 1/r, which
serves as p-value.  The false-discovery rate over all documents is then controlled
separately for each class of lengths.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formweave.llm.storage import Tables

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Kinds in the order in which they are listed: pattern, and the group and length that make a match count.
KNOWN = {"assign": (ASSIGNMENT, 2, 8), "access": ("AKIA[A-Z0-9]+", 0, 16), "hex": ("[0-9a-f]{32,}", 0, 32)}
RANDOM = "random"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_=-]{20,}+"
PLACEHOLDER = "[secret removed]"

DIGITS, UPPER, LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Alphabets by pattern; the first that fits counts.
ALPHABETS = {
    "[0-9a-f]+": DIGITS + "abcdef",
    "[0-9A-F]+": DIGITS + "ABCDEF",
    "[A-Z2-7]+": "234567" + UPPER,
    "[0-9a-z]+": DIGITS + LOWER,
    "[0-9A-Z]+": DIGITS + UPPER,
    "[0-9A-Za-z]+": DIGITS + UPPER + LOWER,
    ".+": "+-/" + DIGITS + "=" + UPPER + "_" + LOWER,
}
# How rare each letter a-z is after a-z (rows 1 to 26) and at the start of a word, in thirds of a decade.  Counted in
# program messages in English and six other languages, with a tenth of all letters taken as equally likely.
LETTER_PAIRS = """
    54447646465342557343556656 36772777357367377356376747 37573772374577277463477777 37751766277666367556477767 56445556576442656234656566 37763467277577277455477767 36762755376564467455376777
    27771776377566377564476777 45344547766442356433657675 26742667374674357757356775 26662765375565367544475767 26742666277367367754467757 24772777377646337766477777 37433536475665367743557766
    65455557676432547244455777 27563765476477347354477766 57776777577777677776076777 36542657376655366444466756 37472764375566447732476757 37672773377677367355476756 44553557476433647333766676
    27771777377777377667677777 27762773277674377457577767 46463676276767527762677656 26664767476534337533476767 26772765277677477775375774 44434455465444446434455766
""".split()
# Chance of a sign, digit, upper-case and lower-case letter in plain text after each of these.
NEXT_KIND = ((0.10, 0.20, 0.20, 0.50), (0.15, 0.75, 0.05, 0.05), (0.05, 0.05, 0.50, 0.40), (0.07, 0.03, 0.05, 0.85))
SIGNS = 5
FALSE_DISCOVERIES = 0.01
UNUSUAL = 3.0
STEPS_PER_DECADE = 4
LENGTH_CLASSES = (24, 32, 48, 64, 128)


def _rarities() -> str:
    """How rare each character is in plain text after each other, in hundredths of a decade, as a comma-separated list.

    Characters count from 1 in the order of digits, upper and lower case; 0 is any sign, or the start.
    """
    symbols = [(0, 0), *((1, 0) for _ in DIGITS), *((2, i) for i in range(26)), *((3, i) for i in range(26))]

    def rarity(before: tuple[int, int], after: tuple[int, int]) -> float:
        row = LETTER_PAIRS[before[1] if before[0] > 1 else 26]
        within = (math.log10(SIGNS), 1, *[int(row[after[1]]) / 3] * 2)[after[0]]
        return within - math.log10(NEXT_KIND[before[0]][after[0]])

    return ",".join(str(round(100 * rarity(x, y))) for x in symbols for y in symbols)


_RARITIES = _rarities()
RUN = 256
_SPANS = "array<struct<start: int, rank: int, end: int, kind: string>>"


def _sums_before(values: Column) -> Column:
    """For each number of an array, the sum of those before it.

    Sums are taken in runs of RUN numbers and then over the runs, so that no
    long list is copied for every number.
    """
    nothing = F.struct(F.lit(0).alias("sum"), F.from_json(F.lit("[]"), "array<int>").alias("all"))
    within = lambda run: F.aggregate(run, nothing, lambda done, x: F.struct(
        (done["sum"] + x).alias("sum"), F.concat(done["all"], F.array(done["sum"])).alias("all")), lambda done: done["all"])
    runs = F.transform(F.sequence(F.lit(1), F.size(values), F.lit(RUN)), lambda begin: F.slice(values, begin, RUN))
    totals = F.transform(runs, lambda run: F.aggregate(run, F.lit(0), lambda total, x: total + x))
    return F.flatten(F.zip_with(runs, within(totals), lambda run, before: F.transform(within(run), lambda x: x + before)))


def _places(text: Column, pattern: str) -> Column:
    """The matches of a pattern with their places: array of (match, start), start counted from 0.

    The text is split at the matches; lengths add up to places.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern), F.length)
    pairs = F.zip_with(matches, F.slice(gaps, 1, F.size(matches)), lambda match, gap: F.struct(match.alias("match"), gap.alias("gap")))
    before = _sums_before(F.transform(pairs, lambda p: F.length(p["match"]) + p["gap"]))
    return F.when(F.size(matches) > 0, F.zip_with(pairs, before, lambda p, at: F.struct(
        p["match"].alias("match"), (at + p["gap"]).alias("start"))))


def _known_kind(text: Column, rank: int, kind: str) -> Column:
    pattern, group, least = KNOWN[kind]
    found = _places(text, pattern)
    valid = F.filter(found, lambda m: F.length(F.regexp_extract(m["match"], pattern, group)) >= least)
    return F.coalesce(F.transform(valid, lambda m: F.struct(
        m["start"].alias("start"), F.lit(rank).alias("rank"), (m["start"] + F.length(m["match"])).alias("end"),
        F.lit(kind).alias("kind"))), F.from_json(F.lit("[]"), _SPANS))


def known_spans(text: Column) -> Column:
    """Spans of the known kinds in a text, kind by kind."""
    return F.concat(*(_known_kind(text, rank, kind) for rank, kind in enumerate(KNOWN)))


def _random_step(value: Column) -> Column:
    """How much likelier a random key is than plain text, in quarter decades; 0 if it doesn't look random."""
    *narrow, (_, alphabet) = ALPHABETS.items()
    alphabet = F.lit(alphabet)
    for pattern, characters in reversed(narrow):
        alphabet = F.when(F.regexp_like(value, F.lit(f"^{pattern}$")), F.lit(characters)).otherwise(alphabet)
    one = F.array(F.struct(value.alias("value"), alphabet.alias("alphabet")))
    return F.get(F.transform(one, lambda v: _alphabet_step(v["value"], v["alphabet"])), F.lit(0))


def _plain_decades(chars: Column) -> Column:
    """How rare the characters are as plain text, in decades."""
    codes = F.transform(chars, lambda c: F.call_function("instr", F.lit(DIGITS + UPPER + LOWER), c))
    rarities, symbols = F.split(F.lit(_RARITIES), ",").cast("array<int>"), 1 + len(DIGITS + UPPER + LOWER)
    each = F.zip_with(F.slice(F.concat(F.array(F.lit(0)), codes), F.lit(1), F.size(codes)), codes,
                      lambda x, y: F.get(rarities, x * symbols + y))
    return F.aggregate(each, F.lit(0), lambda total, x: total + x) / 100


def _alphabet_step(value: Column, alphabet: Column) -> Column:
    size, letters, chars = F.length(value).cast("double"), F.length(alphabet), F.split(value, "")
    squares = F.aggregate(F.array_distinct(chars), F.lit(0.0),
                          lambda total, c: total + F.pow(size - F.length(F.replace(value, c, F.lit(""))), F.lit(2)))
    skewed = (squares * letters / size - size - (letters - 1)) / F.sqrt(2 * (letters - 1))
    codes = F.transform(chars, lambda c: F.call_function("instr", alphabet, c) - (letters + 1) / 2)
    pairs = F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes) - 1),
                       lambda x, y: F.struct(x.alias("x"), y.alias("y")))
    spread = F.aggregate(codes, F.lit(0.0), lambda total, x: total + x * x)
    serial = F.aggregate(pairs, F.lit(0.0), lambda total, p: total + p["x"] * p["y"]) / F.greatest(
        spread, F.lit(1e-9)) * F.sqrt(size)
    changes = F.size(F.filter(pairs, lambda p: (p["x"] > 0) != (p["y"] > 0)))
    runs = (changes - (size - 1) / 2) / (F.sqrt(size - 1) / 2)
    # The choice among the alphabets is paid for by their number.
    decades = _plain_decades(chars) - size * F.log10(letters) - math.log10(len(ALPHABETS))
    usual = (skewed < UNUSUAL) & (F.abs(serial) < UNUSUAL) & (F.abs(runs) < UNUSUAL)
    return F.when(usual, F.greatest(F.lit(0), F.least(F.floor(decades * STEPS_PER_DECADE), F.lit(80))).cast("int")).otherwise(0)


def _length_class(size: Column) -> Column:
    return sum(((size >= edge).cast("int") for edge in LENGTH_CLASSES), F.lit(0))


def tested_strings(text: Column) -> Column:
    """Strings that could be unknown secrets: start, end, length class and evidence in quarter decades."""
    found = _places(text, CANDIDATE)
    return F.coalesce(F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), (m["start"] + F.length(m["match"])).alias("end"),
        _length_class(F.length(m["match"])).alias("class"), _random_step(m["match"]).alias("step"))),
        F.from_json(F.lit("[]"), "array<struct<start: int, end: int, class: int, step: int>>"))


def discovery_limits(tested: DataFrame, column: str = "tested") -> list[int]:
    """The evidence needed in each length class to keep the false-discovery rate, from all tested strings.

    Only counts per length class and step (at most 486) come to the driver.
    """
    counts = (tested.select(F.inline(column)).groupBy("class", "step").agg(F.count("*").alias("n")).collect())
    limits = []
    for own in range(len(LENGTH_CLASSES) + 1):
        steps = {r.step: r.n for r in counts if r["class"] == own}
        total = sum(steps.values())
        reached = [s for s in steps if s > 0 and total * 10 ** (-s / STEPS_PER_DECADE)
                   <= FALSE_DISCOVERIES * sum(n for t, n in steps.items() if t >= s)]
        limits.append(min(reached, default=1000))
    return limits


def all_spans(known: Column, tested: Column, limits: list[int]) -> Column:
    """Known spans and those tested strings that reach their limit and touch no known span, by start and kind."""
    needed = F.array(*map(F.lit, limits))
    fresh = F.filter(tested, lambda t: (t["step"] >= F.get(needed, t["class"])) & ~F.exists(
        known, lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"])))
    added = F.transform(fresh, lambda t: F.struct(
        t["start"].alias("start"), F.lit(len(KNOWN)).alias("rank"), t["end"].alias("end"), F.lit(RANDOM).alias("kind")))
    return F.array_sort(F.concat(known, added))


def find_secrets(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: the id, ``known`` spans and all ``spans`` (start, rank, end, kind) by start and kind.

    Places are code points, end exclusive.  Null and empty texts have no
    spans; repeated rows each give theirs; other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    scanned = Tables(spark, "secrets").keep(docs.select(F.col(id_column).alias(id_column), text.alias("text")).select(
        id_column, F.array_sort(known_spans(F.col("text"))).alias("known"), tested_strings(F.col("text")).alias("tested")))
    return scanned.select(id_column, "known", all_spans(F.col("known"), F.col("tested"), discovery_limits(scanned)).alias("spans"))


def remove_secrets(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The same rows and columns with every secret replaced by a placeholder; null texts stay null."""
    text = F.col(text_column)
    limits = discovery_limits(docs.select(tested_strings(text).alias("tested")))
    spans = all_spans(known_spans(text), tested_strings(text), limits)
    start = F.struct(F.lit(1).alias("next"), F.lit("").alias("text"))

    def cut(done: Column, span: Column) -> Column:
        before = F.substring(text, done["next"], span["start"] + 1 - done["next"])
        return F.when(span["start"] + 1 >= done["next"], F.struct(
            (span["end"] + 1).alias("next"), F.concat(done["text"], before, F.lit(PLACEHOLDER)).alias("text"))).otherwise(
            F.struct(F.greatest(done["next"], span["end"] + 1).alias("next"), done["text"].alias("text")))

    clean = F.aggregate(spans, start, cut, lambda done: F.concat(done["text"], F.substring(text, done["next"], F.length(text))))
    return docs.withColumn(text_column, F.when(F.size(spans) > 0, clean).otherwise(text))
