import os
import random

import numpy as np
import pytest
import sentencepiece
from fleetlens.llm import pieces
from pyspark.sql import functions as F

# Made-up texts, some of them odd on purpose.
TEXTS = [
    "Hello  world, this is a test.\nNew line\t tab \n\n  two spaces ",
    " starts and ends with a space ",
    "Ünïcödé wörds, \U0001f600 signs, ▁ its own mark ▁▁, 漢字 and \x00 bytes",
    "x",
    " ",
    "▁",
    "",
    None,
]


@pytest.fixture(scope="module")
def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(model_file) -> pieces.Pieces:
    with open(model_file, "rb") as f:
        return pieces.Pieces(f.read())


def total(model: pieces.Pieces, ids: list[int]) -> float:
    piece = {i: p for p, i in model.ids.items()}
    return sum(model.scores[piece[i]] for i in ids)


def encode(model: pieces.Pieces, text: str) -> list[int]:
    return next(model.encode([text])).tolist() if text else []


def test_words_encoded_side_by_side_equal_single_ones(model):
    words = ["▁the", "▁", "\n", "▁▁▁tab\tbed", "漢字", "\ud800x", "internationalization", "▁thntblere", "é" * 64, "q" * 65]
    model.cache.clear()
    model.learn(words)
    assert set(model.cache) == set(words[:-1])
    for word in words:
        ids = model.path(word, model.forward(word, 0, len(word))[1], 0, len(word))
        assert np.frombuffer(model.encode_words([word]), np.int32).tolist() == ids


def test_best_score_equals_the_library_s_best_path(model, model_file):
    """The same pieces and scores, read by the library as a unigram model."""
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    with open(model_file, "rb") as f:
        proto.ParseFromString(f.read())
    proto.trainer_spec.model_type = sentencepiece_model_pb2.TrainerSpec.UNIGRAM
    library = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    for text in ("The quick brown fox jumps over the lazy dog", "internationalization of thntblere ananred words", "getElementById(value)"):
        assert total(model, encode(model, text)) == total(model, library.encode(text))


def test_decoding_gives_the_text_back(spark, model_file):
    encoder = pieces.SentencePieces(spark, model_file)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string")
    coded = encoder.encode(docs)
    rows = coded.select("doc_id", F.size("pieces"), encoder.decode(F.col("pieces"))).collect()
    assert {r[0]: r[2] for r in rows} == {i: t or "" for i, t in enumerate(TEXTS)}
    assert {r[0] for r in rows if r[1] == 0} == {6, 7}


def test_chunked_texts_reach_the_same_score(spark, model, model_file):
    draw = random.Random(4)
    words = ["the", "characteristics", "représentations", "", "42", "a\nb", "ExecutionContext", "漢字"]
    texts = [" ".join(draw.choice(words) for _ in range(n)) for n in (5, 40, 300)] + ["nospaceatall" * 40, " " * 90, None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    encoder = pieces.SentencePieces(spark, model_file, chunk_chars=17)
    rows = encoder.encode(docs).select("doc_id", "pieces", encoder.decode(F.col("pieces"))).collect()
    assert {r[0]: r[2] for r in rows} == {i: t or "" for i, t in enumerate(texts)}
    plain = [r for r in rows if not set(r[1]) & set(model.bytes.values())]
    assert len(plain) > 3
    for doc_id, ids, _ in plain:
        assert total(model, ids) == total(model, encode(model, texts[doc_id] or ""))


def test_combining_transfers_is_associative_and_finds_the_best_crossings():
    draw = np.random.default_rng(1)
    for n in range(1, 9):
        chain = [draw.integers(-20, 0, (3, 3)).astype(float) for _ in range(n)]
        if n > 2:
            left = pieces.combine(pieces.combine(*chain[:2]), chain[2])
            assert (left == pieces.combine(chain[0], pieces.combine(*chain[1:3]))).all()
        states = [0, *pieces.crossings(chain), 0]
        assert len(states) == n + 1
        whole = chain[0]
        for m in chain[1:]:
            whole = pieces.combine(whole, m)
        assert sum(m[a, b] for m, a, b in zip(chain, states, states[1:])) == whole[0, 0]


def test_empty_table(spark, model_file):
    docs = spark.createDataFrame([], "doc_id long, text string, pieces int")
    assert pieces.SentencePieces(spark, model_file).encode(docs).collect() == []
