"""Token counts of whole texts, encoded in batches inside Arrow functions that return lengths only."""

from __future__ import annotations

import functools
import json
import os
import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from freshet.llm.arrow_text import add_text_columns

# Characters encoded at once; longer texts are split where no token can span the cut.
PIECE_CHARS = 1 << 16

# Blanks in a row from which on the fast encoder could exceed its stack.
LONG_BLANK = re.compile(r"\s{100000}")

# How byte-level vocabularies cut a text into pieces before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", limit: int = 512,
                 keep_text: bool = True) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``tokenizer`` is the path of a ``.json`` file of the tokenizers library or a
    sentencepiece ``.model``; every executor must be able to open it.  No begin,
    end or other special tokens are added, nothing is cut off or padded.  A NULL
    text counts as empty: 0 bytes and 0 tokens.  Repeated rows are counted each.
    """
    fields = T.StructType([T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType()),
                           T.StructField("over_limit", T.BooleanType())])

    def start():
        lengths = load_counter(tokenizer)

        def work(texts: pa.Array) -> list:
            tokens = [sum(lengths(pieces(t))) for t in texts.to_pylist()]
            return [pc.binary_length(texts), tokens, [n > limit for n in tokens]]

        return work

    return add_text_columns(docs, text, fields, start, keep_text)


def pieces(text: str, size: int = PIECE_CHARS) -> list[str]:
    """``text`` in pieces of about ``size`` characters, cut only between an ASCII letter and a blank
    that a letter follows.  There a word ends and the next one takes the blank along, so the pieces'
    tokens are those of the whole text.  A stretch without such a place stays whole."""
    out, begin = [], 0
    while len(text) - begin > size:
        cut = text.find(" ", begin + size)
        while cut != -1 and not (text[cut - 1:cut].isascii() and text[cut - 1:cut].isalpha()
                                 and text[cut + 1:cut + 2].isascii() and text[cut + 1:cut + 2].isalpha()):
            cut = text.find(" ", cut + 1)
        if cut == -1:
            break
        out.append(text[begin:cut])
        begin = cut
    return [*out, text[begin:]]


@functools.cache
def load_counter(path: str):
    """A function from a list of texts to the list of their token counts."""
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        # A blank in front is part of this vocabulary's words, so texts must stay whole.
        return lambda parts: [len(model.encode("".join(parts)))]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    with open(path, encoding="utf-8") as file:
        fast = byte_level_encoding(json.load(file))
    if fast is None:
        return lambda parts: [len(tokenizer.encode("".join(parts), add_special_tokens=False))]

    def count(part: str) -> int:
        if len(part) >= 100_000 and LONG_BLANK.search(part):
            return len(tokenizer.encode(part, add_special_tokens=False))
        return fast.encode_to_numpy(part, allowed_special="all").size

    return lambda parts: [count(p) for p in parts]


def byte_level_encoding(spec: dict):
    """The vocabulary of a plain byte-level file as a tiktoken encoding, which gives the same tokens
    several times as fast; None for files with other steps."""
    import tiktoken

    model, before = spec["model"], spec.get("pre_tokenizer") or {}
    plain = (before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
             and not spec.get("normalizer") and model["type"] == "BPE" and not model.get("ignore_merges"))
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    if not plain or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
        return None
    # Such files write each byte as a printable character: itself, or the next free one from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in token): k for token, k in model["vocab"].items() if token not in special}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
