"""Toxicity scores from a weighted lexicon, matched in one pass over folded text and normalised by length."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freshet.llm.arrow_text import add_text_columns

# Labelled documents that a model is fitted on at most.
MAX_LABELLED = 10_000
# Word beginnings of these lengths can enter the lexicon.
STEM_CHARS = range(4, 13)

# Look-alike letters of other scripts, then digits used for letters.
LOOKALIKES = dict(zip("авекмнорстухіјѕԁαεικνορτυχ", "abekmhopctyxijsdaeiknoptux", strict=True))
DIGITS = dict(zip("013457", "oieast", strict=True))
# Strings that a task counts before it passes them on.
COUNTED_AT_ONCE = 500_000


class _Folding(dict):
    """What each character reads as: accents and invisible marks as nothing, all else between words as a blank."""

    def __missing__(self, code: int) -> str:
        kind = unicodedata.category(chr(code))
        self[code] = chr(code) if chr(code).isalnum() else "" if kind[0] == "M" or kind == "Cf" else " "
        return self[code]


_FOLD = _Folding(str.maketrans(LOOKALIKES | DIGITS))


def fold(text: str) -> list[str]:
    """The lower-case words of a text, with look-alikes and digits read as the letters they stand for."""
    return text.lower().translate(_FOLD).split()


@dataclass
class ToxicityModel:
    """``weights`` by word beginning; ``exceptions`` are phrases in which such words are harmless.

    ``slope`` and ``offset`` turn the two length-normalised sums into a score.
    """

    weights: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    slope: tuple[float, float] = (1.0, 1.0)
    offset: float = -3.0

    def matcher(self):
        """A function from a text to its weight sum and its number of words."""
        automaton = ahocorasick.Automaton()
        for stem, weight in self.weights.items():
            automaton.add_word(" " + stem, (len(stem) + 1, weight))
        for phrase in self.exceptions:
            phrase = f" {' '.join(fold(phrase))} "
            automaton.add_word(phrase, (len(phrase), None))
        if not len(automaton):
            return lambda text: (0.0, max(1, len(fold(text))))
        automaton.make_automaton()

        def match(text: str) -> tuple[float, int]:
            words, found, harmless = fold(text), {}, []
            for end, (length, weight) in automaton.iter(f" {' '.join(words)} "):
                if weight is None:
                    harmless.append((end - length + 1, end))
                else:
                    found[end - length + 1] = weight  # longer beginnings of a word come later
            for a, b in harmless:
                for at in [at for at in found if a <= at < b]:
                    del found[at]
            return sum(found.values()), max(1, len(words))

        return match


def signals(weight_sum, words):
    """The weight sum per word, with short texts damped, and its absolute size."""
    return np.stack([20 * weight_sum / (words + 20.0), np.log1p(np.maximum(weight_sum, 0))], axis=1)


def fit_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", row_id: str = "doc_id", label: str = "toxic",
                 exceptions: tuple[str, ...] = (), max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learn the lexicon and its scale from ``labels`` (0 or 1 for a document id).

    At most ``max_labelled`` documents are used, those with the smallest id
    hashes.  A word beginning enters the lexicon if it is clearly more frequent
    in toxic documents; its weight is the log-odds.  A pair of words around such
    a word is an exception if clean documents hold it at least as often as toxic
    ones; the caller may name more ``exceptions``.  Missing labels, ids and texts
    are passed over.  Without toxic examples every text scores low.
    """
    # Few ids, no texts, pass through the driver.
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col(row_id).isNotNull())
              .groupBy(F.col(row_id).alias("id")).agg(F.max(label).cast("int").alias("y"))
              .orderBy(F.xxhash64("id"), "id").limit(max_labelled))
    rows = (docs.select(F.col(f"`{row_id}`").alias("id"), F.col(f"`{text}`").alias("text")).where("text IS NOT NULL")
            .join(F.broadcast(chosen), "id").select("y", "text").persist())
    try:
        totals = {r.y: r["count"] for r in rows.groupBy("y").count().collect()}
        toxic, clean = totals.get(1, 0), totals.get(0, 0)
        if not toxic or not clean:
            return ToxicityModel({}, list(exceptions))
        known = telling_stems(count_marks(rows, stems_of), toxic, clean)
        model = ToxicityModel(known, list(exceptions))
        pairs = count_marks(rows, lambda words: pairs_around(words, known)).where(
            (F.col("clean") >= 3) & (F.col("toxic") * clean <= F.col("clean") * toxic))
        model.exceptions += sorted(r.mark for r in pairs.collect())
        sums = score_texts(rows, model, keep_text=False, raw=True).select("y", "weight_sum", "words").collect()
    finally:
        rows.unpersist()
    x = signals(np.array([r.weight_sum for r in sums]), np.array([r.words for r in sums]))
    model.slope, model.offset = fit_scale(x, np.array([r.y for r in sums], float))
    return model


def stems_of(words: list[str]) -> set[str]:
    """All word beginnings that can enter the lexicon."""
    return {w[:k] for w in set(words) for k in STEM_CHARS if len(w) >= k}


def pairs_around(words: list[str], stems: dict[str, float]) -> set[str]:
    """The pairs of neighbouring words of which one begins with a stem."""
    hits = {w for w in set(words) if any(w[:k] in stems for k in STEM_CHARS)}
    return {f"{a} {b}" for a, b in pairwise(words) if a in hits or b in hits} if hits else set()


def count_marks(rows: DataFrame, marks_of: Callable[[list[str]], set[str]]) -> DataFrame:
    """For each ``mark`` that ``marks_of`` finds in the words of ``rows``: how many ``toxic`` and ``clean`` texts hold it."""
    def table(counts: dict) -> pa.RecordBatch:
        clean, toxic = zip(*counts.values(), strict=True) if counts else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(toxic, pa.int64()), pa.array(clean, pa.int64())],
                                          names=["mark", "toxic", "clean"])

    def run(batches):
        counts: dict = {}
        for batch in batches:
            for y, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                for mark in marks_of(fold(text)):
                    counts.setdefault(mark, [0, 0])[y] += 1
                if len(counts) >= COUNTED_AT_ONCE:
                    yield table(counts)
                    counts = {}
        yield table(counts)

    return (rows.select("y", "text").mapInArrow(run, "mark string, toxic long, clean long")
            .groupBy("mark").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def telling_stems(counts: DataFrame, toxic: int, clean: int) -> dict[str, float]:
    """Log-odds of the word beginnings that tell toxic documents; of nested ones the longest that loses no document."""
    n, m = F.col("toxic"), F.col("clean")
    odds = F.log((n + 0.5) / (toxic + 1)) - F.log((m + 0.5) / (clean + 1))
    # The log-likelihood ratio guards against chance in small samples.
    rate = (n + m) / (toxic + clean)
    surprise = 2 * (n * F.log(n / (toxic * rate)) + F.when(m > 0, m * F.log(m / (clean * rate))).otherwise(0))
    found = {r.mark: r for r in counts.where(n >= 3).withColumn("odds", odds).where((F.col("odds") >= 1) & (surprise >= 15)).collect()}
    covered = {stem[:k] for stem, r in found.items() for k in range(STEM_CHARS[0], len(stem))
               if stem[:k] in found and r.toxic >= 0.95 * found[stem[:k]].toxic}
    return {stem: r.odds for stem, r in found.items() if stem not in covered}


def fit_scale(x: np.ndarray, y: np.ndarray) -> tuple[tuple[float, float], float]:
    """Logistic regression on the two signals by Newton's method."""
    x = np.c_[x, np.ones(len(x))]
    w = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), x.T @ (p - y) + 0.1 * w)
    return (float(w[0]), float(w[1])), float(w[2])


def score_texts(docs: DataFrame, model: ToxicityModel, text: str = "text", keep_text: bool = True,
                raw: bool = False) -> DataFrame:
    """``docs`` with ``toxicity`` from 0 to 1; empty and NULL texts get the score of a text without any match.

    ``raw`` gives ``weight_sum`` and ``words`` instead.
    """
    names = ["weight_sum", "words"] if raw else ["toxicity"]

    def start():
        match = model.matcher()

        def work(texts: pa.Array) -> list:
            sums, words = np.array([match(t) for t in texts.to_pylist()], float).reshape(-1, 2).T
            if raw:
                return [sums, words]
            return [1 / (1 + np.exp(-np.clip(signals(sums, words) @ np.array(model.slope) + model.offset, -30, 30)))]

        return work

    return add_text_columns(docs, text, T.StructType([T.StructField(n, T.DoubleType()) for n in names]), start, keep_text)


def held_out(row_id: Column) -> Column:
    """A fixed quarter of all ids, kept from learning."""
    return F.coalesce(F.crc32(row_id.cast("string")) % 4 == 2, F.lit(False))
