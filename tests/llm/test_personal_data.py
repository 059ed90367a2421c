import hashlib
import random
import re

from freshet.llm import jobs, personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def counts(kind, text):
    digits = [int(c) for c in text if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        doubled = [sum(divmod(2 * d, 10)) if k % 2 else d for k, d in enumerate(digits[::-1])]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def spans_by_hand(text):
    found = [(m.start(), k, kind, m.end()) for k, (kind, p) in enumerate(PATTERNS.items())
             for m in re.finditer(p, text or "") if counts(kind, m[0])]
    return [(kind, a, b) for a, _, kind, b in sorted(found)]


def test_complete_data_of_every_document(spark, tables, documents):
    got = {r.doc_id: r for r in jobs.find_document_personal_data(spark, tables).collect()}
    assert len(got) == len(documents)
    for i, text, _ in documents:
        want = spans_by_hand(text)
        assert [got[i][f"n_{k}"] for k in PATTERNS] == [sum(s[0] == k for s in want) for k in PATTERNS]
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in want)
        assert got[i].base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert ",".join(s for s in got[i].spans.split(",") if not s.startswith("inferred")) == joined


def test_patterns_on_random_texts():
    draw = random.Random(5)
    for _ in range(4000):
        text = "".join(draw.choices(["1", "25", "300", "7", ".", ".", "@", "a", "-", " ", "+", "(", ")", "é", "_", "4111111111111111"], k=30))
        assert [(personal_data.KINDS[k], a, b) for a, k, b in personal_data.pattern_spans(text)] == spans_by_hand(text)


def made_up_documents(n, seed):
    """Texts with addresses and numbers made up for the test, some of them repeated in another form.

    Words stand between all numbers, as the patterns would take further digits along.
    """
    draw = random.Random(seed)
    for i in range(n):
        words = draw.choices(["the", "house", "of", "order", "on 2024-05-11 we", "room 12 is", "99.5 euro", "call"], k=40)
        area, number = draw.randrange(200, 999), f"{draw.randrange(200, 999)}-{draw.randrange(1000, 9999)}"
        full, short = f"+1 ({area}) {number}", f"({area}) {number}"
        name = f"{draw.choice(['ann', 'bo', 'cy'])}.{i}"
        place = draw.randrange(2, 20)
        words.insert(place, f"{full} now" if i % 2 else f"{name}@mail{i % 7}.example.com")
        if i % 4 == 1:
            words.insert(place + 15, f"{short} then")
        yield " ".join(words), short if i % 4 == 1 else None


def test_other_forms_of_a_number_are_found(spark):
    train, held_out = [list(made_up_documents(n, s)) for n, s in ((800, 1), (400, 2))]
    model = personal_data.fit_personal_data(spark.createDataFrame([(t,) for t, _ in train], "text string"))
    docs = spark.createDataFrame([(i, t, 0) for i, (t, _) in enumerate(held_out)], "doc_id int, text string, personal int")
    right = wrong = missed = 0
    for r in personal_data.find_personal_data(docs, model).collect():
        added = [r.text[s.start:s.end] for s in r.personal if s.kind.startswith("inferred")]
        want = held_out[r.doc_id][1]
        right, missed = right + added.count(want), missed + (want is not None and want not in added)
        wrong += sum(a != want for a in added)
    assert right >= 90 and missed <= 10 and wrong <= 5


def test_odd_texts(spark):
    texts = [None, "", "@", "a" * 300_000, "1" * 300_000, "1." * 100_000, "+1" + " " * 300_000, "@a" * 100_000, "a@b.c"]
    docs = spark.createDataFrame([(t,) for t in texts], "body string")
    assert personal_data.fit_personal_data(docs.limit(0), "body") is None
    assert personal_data.fit_personal_data(docs.limit(2), "body") is None
    model = personal_data.fit_personal_data(docs, "body")
    got = {r.body: r.personal for r in personal_data.find_personal_data(docs, model, "body").collect()}
    assert len(got) == len(texts) and [tuple(s) for s in got["a@b.c"]] == [("email", 0, 5)] and not got[None]
    assert personal_data.find_personal_data(docs.limit(0), model, "body").count() == 0
