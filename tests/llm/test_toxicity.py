import duckdb

from freshet.llm import jobs, toxicity


def test_held_out_documents(spark, data_root):
    tables = f"{data_root}/sf0.1"
    truth = dict(duckdb.sql(f"SELECT doc_id, toxic FROM '{tables}/labels.parquet'").fetchall())
    got = jobs.score_document_toxicity(spark, tables).collect()
    assert len(got) == 10_000 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)
    judged = [(r.predicted, truth[r.doc_id]) for r in got if r.held_out and r.doc_id in truth]
    hits = sum(p and t for p, t in judged)
    print(hits, sum(p for p, _ in judged), sum(t for _, t in judged))
    assert hits >= 0.9 * sum(t for _, t in judged) and hits >= 0.95 * sum(p for p, _ in judged)


def test_folding_exceptions_and_odd_texts(spark):
    model = toxicity.ToxicityModel({"idiot": 5.0, "scum": 5.0}, exceptions=["scum of the pond"])
    # Insults made up for the test.
    texts = ["you 1D10T", "you іdіоt!", "Scum of the pond", "you scum", "all is well", "", None, "well " * 50_000]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "i int, text string, source string")
    scored = toxicity.score_texts(docs, model)
    assert scored.columns == ["i", "source", "text", "toxicity"]
    score = {r.i: r.toxicity for r in scored.collect()}
    assert min(score[0], score[1], score[3]) > 0.9 > 0.1 > max(score[i] for i in (2, 4, 5, 6, 7))
    assert toxicity.score_texts(docs.limit(0), model).count() == 0


def test_fitting_without_examples(spark):
    docs = spark.createDataFrame([(1, "a word"), (None, None)], "doc_id int, text string")
    labels = spark.createDataFrame([(1, None), (None, 1), (2, 1)], "doc_id int, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    assert all(r.toxicity < 0.3 for r in toxicity.score_texts(docs, model).collect())


def score_by_hand(model, text):
    """The weight sum and word count of a text, looking at every word and phrase in turn."""
    words = toxicity.fold(text)
    free = {i + k for p in model.exceptions for n in [len(toxicity.fold(p))] for i in range(len(words))
            if words[i:i + n] == toxicity.fold(p) for k in range(n)}
    weights = [max(((len(s), w) for s, w in model.weights.items() if word.startswith(s)), default=(0, 0.0))[1]
               for i, word in enumerate(words) if i not in free]
    return sum(weights), max(1, len(words))


def test_matches_a_search_word_by_word(spark):
    # Insults made up for the test, between separators and marks of many kinds.
    model = toxicity.ToxicityModel({"idiot": 5.0, "idiotic": 3.0, "scum": 4.0}, exceptions=["pond scum", "Scum, line"])
    texts = ["\u201cidiot\u201d", "no\u2014idiot", "an\u00a0idiot", "id\u200biot", "i\u0301diot", "pond  scum idiot", "pond scummy", "scum line scum",
             "idiotic idiots", "anidiot", "", "..."]
    docs = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    got = {r.i: (r.weight_sum, r.words) for r in toxicity.score_texts(docs, model, raw=True).collect()}
    assert got == {i: score_by_hand(model, t) for i, t in enumerate(texts)}
    assert [got[i][0] for i in range(9)] == [5, 5, 5, 5, 5, 5, 4, 4, 8]


def test_learns_rare_words_and_exceptions(spark):
    # Texts made up for the test: "wretch" is in 1% of the toxic ones, "scum" is harmless next to "pond".
    toxic = ["you scum"] * 990 + ["you wretch"] * 10
    clean = ["the pond scum grows"] * 40 + ["a quiet day"] * 3000
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(toxic + clean)], "doc_id int, text string")
    labels = spark.createDataFrame([(i, int(i < 1000)) for i in range(4040)], "doc_id int, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    assert "wretch" in model.weights and "pond scum" in model.exceptions and "you scum" not in model.exceptions
    trial = spark.createDataFrame([(0, "you scum"), (1, "pond scum"), (2, "you wretch")], "i int, text string")
    score = {r.i: r.toxicity for r in toxicity.score_texts(trial, model).collect()}
    assert min(score[0], score[2]) > 0.3 > score[1]
