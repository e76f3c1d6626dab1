import os
import random
import re

import numpy as np
import pytest
from fleetlens.llm import tokens
from pyspark.sql import functions as F


def greedy(inner: set[bytes], final: set[bytes], word: bytes) -> int:
    """Pieces of the longest-match-first split; single bytes always fit."""
    at = n = 0
    while at < len(word):
        fits = [e for e in range(at + 1, len(word) + 1) if word[at:e] in inner or e == at + 1 or (e == len(word) and word[at:e] in final)]
        at, n = max(fits), n + 1
    return n


def counted(matcher: tokens.LongestMatch, words: list[bytes]) -> list[int]:
    lengths = np.array([len(w) for w in words])
    return matcher.count(np.frombuffer(b"".join(words), np.uint8), np.cumsum(lengths) - lengths, lengths).tolist()


def test_automaton_matches_greedy_search_on_random_vocabularies():
    draw = random.Random(11)
    for _ in range(60):

        def word(most: int) -> bytes:
            return bytes(draw.choice(b"abc") for _ in range(draw.randrange(1, most)))

        inner, final = {word(7) for _ in range(draw.randrange(12))}, {word(7) for _ in range(draw.randrange(12))}
        words = [word(30) for _ in range(40)] + [b"xay", b"a" * 300]
        assert counted(tokens.LongestMatch(inner, final), words) == [greedy(inner, final, w) for w in words]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_counts_of_texts(spark, vocabulary):
    texts = ["The cats, aren't 42 years old!", None, "", " \n ", "Ünïcode wörds \U0001f600", "a" * 40_000, "word " * 50_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = docs.select("doc_id", tokens.token_counts(spark, vocabulary, F.col("text")).alias("n")).select("doc_id", "n.*").collect()
    inner, final = map(set, tokens.read_word_pieces(vocabulary))
    for doc_id, n_words, n_tokens in rows:
        words = re.findall(rb"[A-Za-z\x80-\xff]+|[0-9]+|[^A-Za-z0-9\x80-\xff\x20\x09-\x0d]+", (texts[doc_id] or "").lower().encode())
        assert n_words == len(words)
        if len(texts[doc_id] or "") < 1000:
            assert n_tokens == sum(greedy(inner, final, w) for w in words)
        else:
            assert n_tokens >= n_words
