"""Secrets in texts: fixed patterns plus a character model of random strings, with DataFrame functions only."""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What each kind of fixed pattern takes, and what a taken match must satisfy to count.
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}"
MIN_VALUE, MIN_ACCESS = 6, 20

# Strings that the character model judges.
TOKEN = r"[A-Za-z0-9+/_=-]{16,}"
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
# Labelled strings of each kind that the model is fitted on at most.
MAX_SAMPLES = 20_000

_SPAN = "array<struct<start:int,end:int,kind:string,value:string>>"


def match_spans(text: Column, pattern: str, kind: str, keep) -> Column:
    """All matches of ``pattern``, leftmost first, that pass ``keep``: code-point ranges, end exclusive.

    The text between the matches gives their places, which no built-in returns.
    """
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))

    def place(so_far: Column, pair: Column) -> Column:
        begin = so_far["at"] + F.length(pair["between"])
        end = begin + F.length(pair["value"])
        span = F.struct(begin.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), pair["value"].alias("value"))
        spans = F.when(keep(pair["value"]), F.concat(so_far["spans"], F.array(span))).otherwise(so_far["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    pairs = F.zip_with(F.slice(between, 1, F.size(found)), found,
                       lambda b, v: F.struct(b.alias("between"), v.alias("value")))
    spans = F.aggregate(pairs, start, place)["spans"]
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(_SPAN))


def pattern_spans(text: Column) -> Column:
    """The spans of the fixed patterns: assigned values, access keys and long hexadecimal runs, in that order."""
    return F.concat(
        match_spans(text, ASSIGN, "assign", lambda v: F.length(F.regexp_extract(v, ASSIGN, 1)) >= MIN_VALUE),
        match_spans(text, ACCESS, "access", lambda v: F.length(v) >= MIN_ACCESS),
        match_spans(text, HEX, "hex", lambda v: F.lit(True)))


def labelled_strings(docs: DataFrame, text: str = "text", max_samples: int = MAX_SAMPLES) -> DataFrame:
    """``value`` and ``secret`` to fit the model on: values that the fixed patterns caught, and other long strings.

    Up to ``max_samples`` distinct strings of each label, those with the smallest hashes.
    """
    t = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    value = r"([A-Za-z0-9+/_.=-]+)$"
    caught = F.transform(pattern_spans(t), lambda s: F.regexp_extract(s["value"], value, 1))
    strings = F.regexp_extract_all(t, F.lit(TOKEN), F.lit(0))
    both = docs.select(caught.alias("caught"), strings.alias("strings")).select(F.explode(F.concat(
        F.transform("caught", lambda v: F.struct(v.alias("value"), F.lit(True).alias("secret"))),
        F.transform(F.array_except("strings", "caught"),
                    lambda v: F.struct(v.alias("value"), F.lit(False).alias("secret"))))).alias("s")).select("s.*")
    both = both.where(F.length("value") >= 8).distinct()

    def some(secret: bool) -> DataFrame:
        return both.where(F.col("secret") == secret).orderBy(F.xxhash64("value"), "value").limit(max_samples)

    return some(True).unionByName(some(False))


def fit_character_model(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios (random string against ordinary identifier) of each pair of following characters.

    ``samples`` has ``value`` and ``secret``.  Characters outside the alphabet
    share one class.  Counts start from one, so unseen pairs, and a table
    without samples, speak for neither side.
    """
    n = len(ALPHABET) + 1
    pairs = (samples.where(F.length("value") > 1)
             .select("secret", "value", F.explode(F.sequence(F.lit(1), F.length("value") - 1)).alias("i"))
             .select("secret", character_class(F.substr("value", F.col("i"), F.lit(1))).alias("a"),
                     character_class(F.substr("value", F.col("i") + 1, F.lit(1))).alias("b")))
    counts = {True: [[1.0] * n for _ in range(n)], False: [[1.0] * n for _ in range(n)]}
    # At most two rows for each pair of classes, whatever the number of samples.
    for r in pairs.groupBy("secret", "a", "b").count().collect():
        counts[r.secret][r.a][r.b] += r["count"]
    return [math.log(counts[True][a][b] / sum(counts[True][a])) - math.log(counts[False][a][b] / sum(counts[False][a]))
            for a in range(n) for b in range(n)]


def character_class(character: Column) -> Column:
    """Place in the alphabet from 1; 0 for any other character."""
    return F.instr(F.lit(ALPHABET), character)


def randomness(value: Column, model: list[float]) -> Column:
    """Mean log-likelihood ratio per pair of characters: above 0, ``value`` looks more random than ordinary."""
    n = len(ALPHABET) + 1
    table = F.from_json(F.lit(json.dumps(model)), "array<double>")
    classes = F.transform(F.split(value, ""), character_class)
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(-1).alias("last"))
    walked = F.aggregate(classes, start, lambda s, c: F.struct(
        (s["sum"] + F.when(s["last"] < 0, F.lit(0.0)).otherwise(F.get(table, s["last"] * n + c))).alias("sum"),
        c.alias("last")))
    return walked["sum"] / F.greatest(F.length(value) - 1, F.lit(1))


def held_out(value: Column) -> Column:
    """Whether a labelled string is in the quarter that sets the threshold instead of fitting the model."""
    return F.pmod(F.xxhash64(value), F.lit(4)) == 0


def fit_threshold(samples: DataFrame, model: list[float], default: float = 0.5) -> float:
    """The score above 0 that best parts the secret strings of ``samples`` from the others.

    Both labels weigh the same.  Of equally good scores it is the middle one;
    ``default`` if a label has no string of the length that is judged.
    """
    steps = 20
    scored = samples.where(F.col("value").rlike(f"^{TOKEN}$")).select(
        "secret", F.floor(randomness(F.col("value"), model) * steps).cast("int").alias("step"))
    # Scores are logarithms of ratios of counts, so there are a few hundred steps at most.
    counts = {(r.secret, r.step): r["count"] for r in scored.groupBy("secret", "step").count().collect()}
    total = {label: sum(n for (k, _), n in counts.items() if k == label) for label in (True, False)}
    if not all(total.values()):
        return default

    def gain(least: int) -> float:
        return sum(n / total[k] * (1 if k else -1) for (k, step), n in counts.items() if step >= least)

    gains = {least: round(gain(least), 9) for least in range(1, max(2, max(step for _, step in counts) + 1))}
    best = [least for least, g in gains.items() if g == max(gains.values())]
    return best[len(best) // 2] / steps


def find_secrets(docs: DataFrame, model: list[float], text: str = "text", least: float = 0.5) -> DataFrame:
    """``docs`` with ``secrets``: spans of ``start``, ``end`` (code points, end exclusive), ``kind`` and ``value``.

    The fixed patterns give the kinds ``assign``, ``access`` and ``hex``.  The
    model adds the kind ``random``: long strings whose mean log-likelihood
    ratio is ``least`` or more and that touch no other span.
    Spans are in order of their start.  NULL and empty texts have none.
    """
    t = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    guessed = match_spans(t, TOKEN, "random", lambda v: randomness(v, model) >= least)
    found = docs.withColumn("_fixed", pattern_spans(t)).withColumn("_guessed", guessed)
    apart = F.filter("_guessed", lambda g: ~F.exists("_fixed", lambda f: (f["start"] < g["end"]) & (g["start"] < f["end"])))
    return found.withColumn("secrets", sort_spans(F.concat("_fixed", apart))).drop("_fixed", "_guessed")


def sort_spans(spans: Column) -> Column:
    """By start; spans that start together keep the order assign, access, hex, random."""
    kinds = F.array(*[F.lit(k) for k in ("assign", "access", "hex", "random")])

    def compare(a: Column, b: Column) -> Column:
        by_kind = F.array_position(kinds, a["kind"]) - F.array_position(kinds, b["kind"])
        return F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(by_kind).cast("int")

    return F.array_sort(spans, compare)


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"),
                                                                 s["end"].cast("string"))), ",")
