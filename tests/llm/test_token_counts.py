import os

import pytest
from tokenizers import Tokenizer

from freshet.llm import jobs, token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_every_document_counted_as_by_the_library(spark, tables, documents):
    library = Tokenizer.from_file(PATH)
    want = {(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False))) for i, t, _ in documents}
    got = jobs.count_document_tokens(spark, tables).collect()
    assert {(r.doc_id, r.n_bytes, r.n_tokens) for r in got} == want and len(got) == len(documents)
    assert all(r.over_limit == (r.n_tokens > 512) for r in got)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_odd_texts(spark, name):
    # Texts made up for the test: empty, missing, special strings, long runs without a safe place to cut.
    texts = [None, "", " ", "a  b\n\n c", "x<|endoftext|>y", "a" * 70_000, " " * 200_000, " " * 2_000_000, "a" + "\n" * 1_200_000 + "b", "it's  12 o'clock \r\n" * 9_000]
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    df = spark.createDataFrame([(t, 1) for t in texts], "text string, n_tokens int")
    got = [r.n_tokens for r in token_counts.count_tokens(df, path).select("text", "n_tokens").collect()]
    if name.endswith(".model"):
        import sentencepiece
        encode = sentencepiece.SentencePieceProcessor(model_file=path).encode
    else:
        library = Tokenizer.from_file(path)
        encode = lambda t: library.encode(t, add_special_tokens=False).ids
    assert sorted(got) == sorted(len(encode(t or "")) for t in texts)
    assert token_counts.count_tokens(df.limit(0), path).count() == 0


def test_pieces_keep_the_tokens():
    count = token_counts.load_counter(PATH)
    text = "Words and  more words, don't 5 stop.\n\n Again" * 300
    parts = token_counts.pieces(text, 50)
    assert len(parts) > 50 and "".join(parts) == text and sum(count(parts)) == sum(count([text]))
