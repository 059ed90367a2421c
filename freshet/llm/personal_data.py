"""Personal data in texts: fixed patterns, and a skip-chain conditional random field for what they miss.

The patterns find addresses and numbers that are written in full.  A person's
number often returns in the same document in another form: without its country
code, in other groups, twice in a row.  So the field labels every token that
holds a digit or an ``@``.  Tokens side by side share a potential, and so do
tokens of one document that are equal or end in the same digits, however far
apart.  What the patterns found is known; message passing carries it along the
links to the rest of the document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freshet.llm.arrow_text import add_text_columns, byte_slices

KINDS = ["email", "ip", "card", "phone"]
# Kinds of the field's own findings.
INFERRED = [f"inferred_{k}" for k in KINDS]
LABELS = len(KINDS) + 1

# Characters of an address before its @, and what must follow.
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# A stretch of characters that numbers are made of.  No match of the patterns below crosses its ends.
STRETCH = re.compile(r"[+0-9][+0-9\x20().-]*+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]")
SPACE = re.compile(r"\s")
REST = re.compile(r"\S*")

# Documents that the field is fitted on: about as many, chosen by a hash of their text.
SAMPLE_DOCS = 20_000
# Tokens of the sample at most.
SAMPLE_TOKENS = 100_000
# Buckets for the word before a token.
WORDS = 256
FEATURES = [1, 21, 128, 3, 2, WORDS + 1]
_OFFSETS = np.cumsum([0, *FEATURES[:-1]])
_MARKS = 2
# What the fit starts from, and keeps where the sample says nothing: forms of one key carry one label.
SAME_LABEL = 4.0
# How much a pattern's finding adds to the score of its label: strong, but a row of dates can look like a card.
PATTERN_WEIGHT = 5.0


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in (2 * int(c) for c in digits[-2::-2]))
    return total % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of all complete addresses and numbers, in order; kinds as places in ``KINDS``.

    Matches of one kind do not overlap, the leftmost comes first, and one that
    fails its test is dropped as a whole.
    """
    spans, free, at = [], 0, text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at + 1)
        if domain:
            start = at
            while start > free and text[start - 1] in LOCAL:
                start -= 1
            if start < at:
                free = domain.end()
                spans.append((start, 0, free))
        at = text.find("@", at + 1)
    for stretch in STRETCH.finditer(text):
        found, shift = stretch[0], stretch.start()
        if len(found) < 7:
            continue
        if found.count(".") >= 3:
            spans += [(shift + m.start(), 1, shift + m.end()) for m in IP.finditer(found)
                      if all(len(p := n.lstrip("0")) < 4 and int(p or 0) <= 255 for n in m[0].split("."))]
        if len(found) >= 12:
            for m in CARD.finditer(found):
                if m.end() - m.start() >= 12 and 12 <= len(digits := NOT_DIGIT.sub("", m[0])) <= 19 and passes_luhn(digits):
                    spans.append((shift + m.start(), 2, shift + m.end()))
        if "+" in found:
            spans += [(shift + m.start(), 3, shift + m.end()) for m in PHONE.finditer(found)
                      if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(spans)


def number_tokens(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every run of non-space characters that holds a digit or an ``@``."""
    done, places = 0, re.finditer("[0-9@]", text)
    for place in places:
        start = place.start()
        if start < done:
            continue
        end = REST.match(text, start).end()
        while start > done and not text[start - 1].isspace():
            start -= 1
        yield start, end
        done = end


def describe(text: str, start: int, end: int) -> tuple[list[int], str]:
    """The features of a token, and the key that it shares with its other forms in the document."""
    token = text[start:end]
    digits = NOT_DIGIT.sub("", token)
    marks = sum(1 << k for k, c in enumerate("@+.-(") if c in token)
    rest = token.strip("\"'<>[]{}(),;:!?.").translate({ord(c): None for c in "@+.-()"})
    marks += 32 * any(c.isalpha() for c in rest) + 64 * (not (rest.isalnum() or not rest))
    parts = token.strip("(),;:!?.").split(".")
    is_ip = len(parts) == 4 and all(p.isdecimal() and len(p) < 4 for p in parts)
    luhn = 1 + passes_luhn(digits) if 12 <= len(digits) <= 19 else 0
    before = text[max(0, start - 24):start].split()
    word = 1 + crc32(before[-1].lower().encode()) % WORDS if before and before[-1].isalpha() else 0
    if "@" in token:
        key = "@" + token.partition("@")[0].lower().strip("\"'<>[]{}(),;:")
    elif len(digits) >= 7 and not marks & 32:
        key = digits[-7:]
    else:
        key = token.lower().strip("\"'<>[]{},;:!?.")
    return [0, min(len(digits), 20), marks, luhn, int(is_ip), word], key


@dataclass
class Field:
    """The tokens of some texts and their links.

    ``label`` is 1 + kind where a pattern covers the token, else 0.  Links join
    ``a[i]`` and ``b[i]``: tokens side by side (``kind`` 0), or the next of the
    same key in the text (``kind`` 1).
    """

    owner: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray
    label: np.ndarray
    a: np.ndarray
    b: np.ndarray
    kind: np.ndarray

    @staticmethod
    def read(texts: list[str], spans: list[list[tuple[int, int, int]]]) -> Field:
        tokens, features, links = [], [], []
        for i, text in enumerate(texts):
            seen, last, k = {}, -1, 0
            for start, end in number_tokens(text):
                n = len(tokens)
                while k < len(spans[i]) and spans[i][k][2] <= start:
                    k += 1
                label = next((1 + s[1] for s in spans[i][k:k + 4] if s[0] < end and s[2] > start), 0)
                values, key = describe(text, start, end)
                tokens.append((i, start, end, label))
                features.append(values)
                if last >= 0 and start - last < 4 and text[last:start].isspace():
                    links.append((n - 1, n, 0))
                if len(key) > 2:
                    if key in seen:
                        links.append((seen[key], n, 1))
                    seen[key] = n
                last = end
        table = np.array(tokens, np.int64).reshape(-1, 4).T
        a, b, kind = np.array(links, np.int64).reshape(-1, 3).T
        return Field(*table[:3], np.array(features, np.int64).reshape(-1, len(FEATURES)), table[3], a, b, kind)

    def doubtful(self) -> np.ndarray:
        """Whether a token is another form of one that a pattern covers, but not covered itself."""
        out, same = np.zeros(len(self.owner), bool), self.kind == 1
        carries = self.label > 0
        # Forms of one key are linked in order, so both directions reach all of them.
        for source, target in ((self.a[same], self.b[same]), (self.b[same][::-1], self.a[same][::-1])):
            for s, t in zip(source, target, strict=True):
                out[t] |= carries[s] | out[s]
        return out & ~carries

    def neighbours(self, use: np.ndarray) -> np.ndarray:
        """How many neighbours (of those to ``use``) of each token carry each label, by kind of link."""
        out = np.zeros((len(self.owner), 2, LABELS), np.int64)
        for x, y in ((self.a, self.b), (self.b, self.a)):
            known = use[y]
            np.add.at(out, (x[known], self.kind[known], self.label[y[known]]), 1)
        return out


@dataclass
class PersonalDataModel:
    """Weights of features by label, and of pairs of labels by kind of link."""

    node: np.ndarray
    link: np.ndarray

    def label_odds(self, field: Field, rounds: int = 30) -> np.ndarray:
        """The probability of each label for each token, by loopy message passing over all links of its text."""
        node = self.node[field.features + _OFFSETS].sum(axis=1)
        known = field.label > 0
        node[known, field.label[known]] += PATTERN_WEIGHT
        source, target = np.concatenate([field.a, field.b]), np.concatenate([field.b, field.a])
        weight = np.exp(self.link)[np.concatenate([field.kind, field.kind])]
        back = np.roll(np.arange(len(source)), len(field.a))
        messages = np.zeros((len(source), LABELS))
        for _ in range(rounds if len(source) else 0):
            belief = node.copy()
            np.add.at(belief, target, messages)
            sent = belief[source] - messages[back]
            sent = np.exp(sent - sent.max(axis=1, keepdims=True))
            new = np.log(np.einsum("ei,eij->ej", sent, weight))
            new = 0.5 * messages + 0.5 * (new - new.max(axis=1, keepdims=True))
            moved, messages = np.abs(new - messages).max(), new
            if moved < 1e-3:
                break
        np.add.at(node, target, messages)
        odds = np.exp(node - node.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def fit_personal_data(docs: DataFrame, text: str = "text", max_docs: int = SAMPLE_DOCS,
                      max_tokens: int = SAMPLE_TOKENS) -> PersonalDataModel | None:
    """Fit the field on what the patterns find in about ``max_docs`` texts; None if they find nothing there.

    The weights maximise the pseudo-likelihood: every token's label is predicted
    from its features and its neighbours' labels.  Tokens that a pattern covers
    are shown a second time without their marks (``+``, ``@`` and so on), so that
    the other evidence has to carry some of the weight.  Other forms of such a
    token are left out, as nothing tells their label.
    """
    def run(batches):
        for batch in batches:
            for part in byte_slices(batch, 0):
                texts = part.column(0).to_pylist()
                field = Field.read(texts, [pattern_spans(t) for t in texts])
                clear = ~field.doubtful()
                near = field.neighbours(clear).reshape(-1, 2 * LABELS)
                rows = np.column_stack([field.features, near, field.label])[clear]
                yield pa.RecordBatch.from_arrays([pa.array(list(rows), pa.list_(pa.int64()))], names=["row"])

    share = F.pmod(F.xxhash64(F.col(f"`{text}`")), F.lit(max(docs.count(), 1)))
    rows = (docs.where(share < max_docs).select(F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"))
            .mapInArrow(run, "row array<long>").groupBy("row").count()
            .orderBy(F.xxhash64("row")).limit(max_tokens).toArrow())
    if not rows.num_rows:
        return None
    values = np.array(rows.column("row").to_pylist(), np.int64)
    features, near, label = np.split(values, [len(FEATURES), len(FEATURES) + 2 * LABELS], axis=1)
    weight, label = rows.column("count").to_numpy().astype(float), label[:, 0]
    if not label.any():
        return None
    hidden = features[label > 0]
    hidden[:, _MARKS] = 0
    return maximise(np.concatenate([features, hidden]) + _OFFSETS, np.concatenate([near, near[label > 0]]).astype(float),
                    np.concatenate([label, label[label > 0]]), np.concatenate([weight, weight[label > 0]]))


def maximise(features: np.ndarray, near: np.ndarray, label: np.ndarray, count: np.ndarray, steps: int = 150) -> PersonalDataModel:
    """Regularised maximum pseudo-likelihood by gradient steps of adapted size."""
    size = int(sum(FEATURES))
    prior = np.zeros((size + 2 * LABELS, LABELS))
    prior[size + LABELS:] = SAME_LABEL * np.eye(LABELS)
    weights = prior.copy()
    # Every kind weighs the same, and all kinds together as much as the other tokens.
    per_label = np.bincount(label, count, LABELS)
    count = count / per_label[label] * np.where(label > 0, 1 / max((per_label[1:] > 0).sum(), 1), 1.0)
    count, first, second = count / count.sum(), np.zeros_like(weights), np.zeros_like(weights)
    known = np.eye(LABELS)[label]
    for step in range(1, steps + 1):
        score = weights[features].sum(axis=1) + near @ weights[size:]
        odds = np.exp(score - score.max(axis=1, keepdims=True))
        error = (known - odds / odds.sum(axis=1, keepdims=True)) * count[:, None]
        slope = 1e-4 * (prior - weights)
        for k in range(LABELS):
            slope[:size, k] += np.bincount(features.ravel(), np.repeat(error[:, k], features.shape[1]), size)
        pairs = (near.T @ error).reshape(2, LABELS, LABELS)
        slope[size:] += (pairs + pairs.transpose(0, 2, 1)).reshape(-1, LABELS) / 2
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        weights += 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    link = weights[size:].reshape(2, LABELS, LABELS)
    return PersonalDataModel(weights[:size], (link + link.transpose(0, 2, 1)) / 2)


def inferred_spans(texts: list[str], spans: list[list], model: PersonalDataModel, least: float) -> list[list]:
    """Spans that the field adds to each text's ``spans``: neighbouring tokens of a kind make up one number."""
    field = Field.read(texts, spans)
    odds = model.label_odds(field)
    best = odds.argmax(axis=1)
    take = (field.label == 0) & (best > 0) & (odds.max(axis=1) >= least)
    joined = np.zeros(len(best) + 1, bool)
    joined[field.b[field.kind == 0]] = True
    out, digits = [[] for _ in texts], 0
    for n in np.flatnonzero(take):
        text, kind = texts[field.owner[n]], int(best[n]) - 1
        start, end = int(field.start[n]), int(field.end[n])
        while end > start and text[end - 1] in "\"'>]},;:!?.":
            end -= 1
        while start < end and text[start] in "\"'<[{,;:!?.":
            start += 1
        held, mine = out[field.owner[n]], len(NOT_DIGIT.sub("", text[start:end]))
        limit = {2: 19, 3: 15}.get(kind, 0)
        if joined[n] and n and take[n - 1] and best[n - 1] == best[n] and digits + mine <= limit:
            held[-1] = (held[-1][0], held[-1][1], end)
            digits += mine
        else:
            held.append((start, len(KINDS) + kind, end))
            digits = mine
    return out


def find_personal_data(docs: DataFrame, model: PersonalDataModel | None, text: str = "text", least: float = 0.9,
                       keep_text: bool = True) -> DataFrame:
    """``docs`` with ``personal``: the spans of personal data in each text, by start, then kind.

    A span has ``kind``, ``start`` and ``end`` (in characters, end exclusive).
    Kinds are those of ``KINDS``, found by patterns, and those of ``INFERRED``,
    which the field adds with a probability of ``least`` or more (nothing without
    a ``model``).  NULL and empty texts have no spans; repeated rows are searched
    each.  A column of ``docs`` named ``personal`` is replaced.
    """
    names = [*KINDS, *INFERRED]
    span = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                         T.StructField("end", T.IntegerType())])

    def start():
        def work(texts: pa.Array) -> list:
            texts = texts.to_pylist()
            spans = [pattern_spans(t) for t in texts]
            more = inferred_spans(texts, spans, model, least) if model else [[] for _ in texts]
            return [[[{"kind": names[k], "start": a, "end": b} for a, k, b in sorted(x + y)]
                     for x, y in zip(spans, more, strict=True)]]

        return work

    return add_text_columns(docs, text, T.StructType([T.StructField("personal", T.ArrayType(span))]), start, keep_text)
