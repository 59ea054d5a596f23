"""Token counts against the tokenizer library, on texts that strain the splitter and the merges."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from commentlens.llm import token_counts

tokenizers = pytest.importorskip("tokenizers")

PIECES = ["'", "'s", "'re", "'r", "'v", "'ll", "'l", " ", "  ", "\n", "\t", "a", "b", "re", "1", "22", "!", "..", "é", "中",
          " ", "　", "<|endoftext|>", "<|endoftext", "|>", "the", " the", "ing", "😀", "aaaa", "\x1c", "़"]


@pytest.fixture(scope="module")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def library_counts(path, texts):
    library = tokenizers.Tokenizer.from_file(path)
    return [len(e.ids) for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_counts_equal_the_library(spark, tokenizer_file):
    rng = random.Random(1)
    texts = ["".join(rng.choice(PIECES) for _ in range(rng.randrange(0, 40))) for _ in range(5000)]
    texts += ["a" * n for n in range(200)] + [" " * n for n in range(200)] + ["-=" * n for n in range(100)]
    texts += [None, "", "<|endof", "text|>", "same", "same", "word " * 200_000, "ab" * 100_000, "it'", "re"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_tokens", F.lit("clash"))
    got = {r["doc_id"]: r for r in token_counts.count_tokens(df, tokenizer_file).collect()}
    for i, (text, n) in enumerate(zip(texts, library_counts(tokenizer_file, texts))):
        assert got[i]["n_tokens"] == n, (text or "")[:80]
        assert got[i]["n_bytes"] == len((text or "").encode()) and got[i]["over_limit"] == (n > 1024)


def test_forgetting_states_changes_no_count(tokenizer_file, monkeypatch):
    monkeypatch.setattr(token_counts, "MAX_STATES", 50)
    monkeypatch.setattr(token_counts, "MAX_PIECES", 20)
    with open(tokenizer_file, encoding="utf-8") as file:
        counter = token_counts.TokenCounter(file.read())
    texts = [f"number {i} of many unlike words: {'x' * (i % 7)}yz{i * 7919}" for i in range(300)]
    for start in range(0, 300, 50):
        some = texts[start:start + 50]
        offsets = np.cumsum([0, *(len(t) for t in some)])
        got = counter.counts(np.frombuffer("".join(some).encode(), np.uint8), offsets)
        assert got.tolist() == library_counts(tokenizer_file, some)


def test_repeated_pieces_are_looked_up_once(tokenizer_file):
    class Watched(dict):
        looked_up = 0

        def __getitem__(self, piece):
            self.looked_up += 1
            return super().__getitem__(piece)

    with open(tokenizer_file, encoding="utf-8") as file:
        counter = token_counts.TokenCounter(file.read())
    counter.known = Watched(counter.known)
    texts = ["the same words again " * 1000, "", "the same"]
    got = counter.counts(np.frombuffer("".join(texts).encode(), np.uint8), np.cumsum([0, *(len(t) for t in texts)]))
    assert got.tolist() == library_counts(tokenizer_file, texts)
    assert counter.known.looked_up < 20


def test_pieces_do_not_depend_on_the_chunk_width():
    symbols = np.random.default_rng(4).integers(0, token_counts.N_CLASSES, 5000).astype(np.uint8)
    symbols[0] += token_counts.N_CLASSES
    one = token_counts.piece_starts(symbols, 5000)
    assert (token_counts.piece_starts(symbols, 1) == one).all() and (token_counts.piece_starts(symbols, 7) == one).all()


def test_empty_table_and_other_tokenizers(spark, tokenizer_file):
    assert token_counts.count_tokens(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file).count() == 0
    with open(tokenizer_file.replace("byte_bpe_50k", "word_bpe_49k"), encoding="utf-8") as file:
        with pytest.raises(ValueError):
            token_counts.TokenCounter(file.read())
