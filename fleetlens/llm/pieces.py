"""SentencePiece encoding by best total score, and decoding.

Short texts are encoded in one go.  Giant ones are cut into chunks that any task
can work on: for each chunk a matrix tells the best score between every way in
which a piece may reach into it and every way in which its last piece may reach
out.  Under (max, +) these matrices combine associatively, which settles how far
pieces cross each border; then every chunk finds its own pieces.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.corpus import SpanHashes, blocks, mix, ship_package, stored

SPACE = "▁"
NEVER = -np.inf
_OWN_MARK = "\ud800"
_CACHED_WORDS = 100_000
_TEXTS = 512  # that are encoded and sent on at a time
_LEARNT_CHARS = 1 << 17  # characters of new words that are encoded at a time
_LONG_WORD = 64


def _spans(text: str) -> SpanHashes:
    """Hashes of any stretches of a text, by characters."""
    return SpanHashes(mix(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)))


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, np.int32).tobytes()


def piece_texts(source: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """What each id stands for in UTF-8, nothing for those that aren't text."""
    out = []
    for i in range(source.vocab_size()):
        piece = source.id_to_piece(i)
        if source.is_byte(i):
            out.append(bytes([int(piece[3:5], 16)]))
        else:
            out.append(b"" if source.is_control(i) or source.is_unknown(i) or source.is_unused(i) else piece.replace(SPACE, " ").encode())
    return out


def decoded(ids: Iterable[int], texts: list[bytes]) -> str:
    return b"".join(map(texts.__getitem__, ids)).decode(errors="replace")[1:]


class Pieces:
    """The pieces of a model file; see ``encode`` and ``decode``.

    A space is written as U+2581 and one more stands before the text, as in the
    model's own training.  Characters without a piece, U+2581 itself included,
    become byte pieces, so decoding gives back every text exactly.
    """

    def __init__(self, model: bytes):
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(source.vocab_size())
        plain = [i for i in ids if not (source.is_byte(i) or source.is_control(i) or source.is_unknown(i) or source.is_unused(i))]
        self.ids = {source.id_to_piece(i): i for i in plain}
        self.scores = {piece: source.get_score(i) for piece, i in self.ids.items()}
        self.bytes = {int(source.id_to_piece(i)[3:5], 16): i for i in ids if source.is_byte(i)}
        # All beginnings of pieces, so that a search ends where no piece goes on.
        self.begun = {piece[:n]: NEVER for piece in self.ids for n in range(1, len(piece))} | self.scores
        self.text = piece_texts(source)
        self.longest = max(map(len, self.ids), default=1)
        # A character without a piece is worse than any with one.
        self.unknown = min((s for s in self.scores.values() if s > -1e6), default=0.0) - 10
        # No piece reaches from a word into the next space or line end, so words can be encoded one by one.
        if any(SPACE in p.lstrip(SPACE) or (len(p) > 1 and "\n" in p) for p in self.ids):
            raise ValueError("the model has pieces that reach over word borders")
        self.words = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
        self.cache: dict[str, bytes] = {}
        ends = np.cumsum([len(p) for p in self.begun])
        hashes = _spans("".join(self.begun))(np.concatenate(([0], ends[:-1])), ends)
        order = np.argsort(hashes)
        self.hashes, self.hashed_scores = hashes[order], np.array(list(self.begun.values()))[order]
        self.hashed_ids = np.array([self.ids.get(p, -1) for p in self.begun], np.int32)[order]
        # Where the hashes with the same first 20 bits begin, so that a look-up takes a step or two.
        first = self.hashes >> np.uint64(44)
        self.begin = np.searchsorted(first, np.arange((1 << 20) + 1)).astype(np.int32)
        self.crowd = int(np.diff(self.begin).max(initial=1))

    @staticmethod
    def marked(text: str) -> str:
        """The text as pieces spell it; U+2581 of the text's own becomes a character that no text can hold."""
        return text.replace(SPACE, _OWN_MARK).replace(" ", SPACE)

    def forward(self, text: str, start: int, stop: int) -> tuple[list[float], list[int]]:
        """Best scores from ``start`` to every place, by pieces that start before ``stop``, and where the last one starts."""
        begun, known, size = self.begun, self.scores, len(text)
        best, back = [NEVER] * (size + 1), [-1] * (size + 1)
        best[start] = 0.0
        for at in range(start, stop):
            here = best[at]
            if here == NEVER:
                continue
            if text[at] not in known and here + self.unknown > best[at + 1]:
                best[at + 1], back[at + 1] = here + self.unknown, at
            for end in range(at + 1, size + 1):
                score = begun.get(text[at:end])
                if score is None:
                    break
                if here + score > best[end]:
                    best[end], back[end] = here + score, at
        return best, back

    def path(self, text: str, back: list[int], start: int, end: int) -> list[int]:
        """Ids of the pieces that lead from ``start`` to ``end``."""
        out: list[int] = []
        while end > start:
            piece = text[back[end] : end]
            if piece in self.ids:
                out.append(self.ids[piece])
            else:
                out += [self.bytes[b] for b in reversed(piece.replace(_OWN_MARK, SPACE).encode())]
            end = back[end]
        return out[::-1]

    def _found(self, hashes: np.ndarray) -> np.ndarray:
        """Where among the pieces' hashes these ones stand, if they do."""
        found, last = self.begin[hashes >> np.uint64(44)], len(self.hashes) - 1
        for _ in range(self.crowd - 1):
            found += self.hashes[np.minimum(found, last)] < hashes
        return np.minimum(found, last)

    def _piece_scores(self, spans: SpanHashes, size: int) -> list[np.ndarray]:
        """For each length the scores of the pieces that start at every place; ``NEVER`` where there is none."""
        out, places = [], np.arange(size)
        for length in range(1, self.longest + 1):
            places = places[: np.searchsorted(places, size - length, side="right")]
            hashes = spans(places, places + length)
            first = (hashes >> np.uint64(44)).astype(np.int64)
            likely = np.flatnonzero(self.begin[first] < self.begin[first + 1])
            hashes, places = hashes[likely], places[likely]
            found = self._found(hashes)
            same = self.hashes[found] == hashes
            # Only where a piece has begun can a longer one stand.
            places = places[same]
            scores = np.full(size, NEVER)
            scores[places] = self.hashed_scores[found[same]]
            out.append(scores)
        out[0][out[0] == NEVER] = self.unknown
        return out

    def learn(self, words: Iterable[str]) -> None:
        """Encode the new ones among some words side by side, a character of each at a time."""
        words = set(words)
        if len(self.cache) >= _CACHED_WORDS:
            # Frequent words are among those at hand and stay.
            self.cache = {w: self.cache[w] for w in words.intersection(self.cache)}
        new = sorted((w for w in words.difference(self.cache) if len(w) <= _LONG_WORD), key=len, reverse=True)
        ends = np.cumsum([len(w) + 1 for w in new]) // _LEARNT_CHARS
        for part in np.split(np.arange(len(new)), np.flatnonzero(np.diff(ends)) + 1):
            if len(part):
                self._learn(new[part[0] : part[-1] + 1])

    def _learn(self, new: list[str]) -> None:
        """``learn`` for distinct words, longest first."""
        text = "\n".join(new) + "\n"
        sizes = np.array([len(w) for w in new])
        starts = np.cumsum(sizes + 1) - sizes - 1
        spans = _spans(text)
        scores = self._piece_scores(spans, len(text))
        best, back = np.full(len(text), NEVER), np.zeros(len(text), np.int64)
        best[starts] = 0.0
        for at in range(1, int(sizes[0]) + 1):
            ends = starts[: np.searchsorted(-sizes, -at, side="right")] + at
            top, origin = np.full(len(ends), NEVER), ends - 1
            for n in range(min(at, self.longest), 0, -1):
                start = ends - n
                score = best[start] + scores[n - 1][start]
                better = score > top
                np.copyto(top, score, where=better)
                np.copyto(origin, start, where=better)
            best[ends], back[ends] = top, origin
        # The id of each piece goes to the place where it starts, so the ids come out in order.
        ids, ends, unknown = np.full(len(text), -2, np.int32), starts + sizes, []
        word = np.arange(len(new))
        while len(word):
            origin = back[ends]
            hashes = spans(origin, ends)
            found = self._found(hashes)
            ids[origin] = np.where(self.hashes[found] == hashes, self.hashed_ids[found], -1)
            unknown.append(word[ids[origin] == -1])
            going = origin > starts[word]
            word, ends = word[going], origin[going]
        used = ids != -2
        bounds = 4 * np.concatenate(([0], np.cumsum(used)))
        packed = ids[used].tobytes()
        for word, a, b in zip(new, bounds[starts].tolist(), bounds[starts + sizes].tolist()):
            self.cache[word] = packed[a:b]
        for i in np.unique(np.concatenate(unknown)).tolist():
            self.cache[new[i]] = self._alone(new[i])

    def _alone(self, word: str) -> bytes:
        return _packed(self.path(word, self.forward(word, 0, len(word))[1], 0, len(word)))

    def encode_words(self, words: list[str]) -> bytes:
        """The ids of some words, as 32-bit numbers in a row; those learnt before are looked up."""
        known = self.cache
        try:
            return b"".join(map(known.__getitem__, words))
        except KeyError:  # overlong words aren't kept
            return b"".join([known.get(w) or self._alone(w) for w in words])

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        for first, last in blocks(texts, 1 << 20):
            split = [self.words.findall(self.marked(" " + t)) if t else [] for t in texts[first:last]]
            self.learn(chain.from_iterable(split))
            for words in split:
                yield np.frombuffer(self.encode_words(words), np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        return decoded(ids, self.text)

    # Chunks: ``text`` holds ``size`` characters of its own and up to ``longest - 1`` of the next chunk.

    def borders(self, text: str, size: int) -> tuple[int, int] | None:
        """The first and last word starts inside a chunk, which no piece crosses."""
        starts = [m.start() for m in self.words.finditer(text, 0, size) if m.start()]
        return (starts[0], starts[-1]) if starts else None

    def transfer(self, text: str, size: int) -> np.ndarray:
        """Best scores by characters that the chunk before has taken and characters taken from the next.

        Whole words between the chunk's first and last border add the same to all of them and are left out.
        """
        text = self.marked(text)
        width = self.longest
        out = np.full((width, width), NEVER)
        reach = min(width, len(text) - size + 1)
        border = self.borders(text, size)
        if border is None:
            for i in range(min(width, size + 1)):
                out[i, :reach] = self.forward(text, i, size)[0][size : size + reach]
            return out
        first, last = border
        head = np.array([self.forward(text[:first], i, first)[0][first] for i in range(min(width, first + 1))])
        tail = np.array(self.forward(text, last, size)[0][size : size + reach])
        out[: len(head), :reach] = head[:, None] + tail
        return out

    def trace(self, text: str, size: int, taken: int, lent: int) -> np.ndarray:
        """The chunk's ids, once it is known how far pieces cross its borders."""
        text = self.marked(text)
        border = self.borders(text, size)

        def between(start: int, end: int, stop: int) -> bytes:
            return _packed(self.path(text, self.forward(text, start, stop)[1], start, end))

        if border is None:
            return np.frombuffer(between(taken, size + lent, size), np.int32)
        first, last = border
        words = self.words.findall(text, first, last)
        self.learn(words)
        parts = between(taken, first, first), self.encode_words(words), between(last, size + lent, size)
        return np.frombuffer(b"".join(parts), np.int32)


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The (max, +) product: best scores over two neighbouring stretches."""
    return (a[:, :, None] + b[None, :, :]).max(axis=1)


def crossings(transfers: list[np.ndarray], taken: int = 0, lent: int = 0) -> list[int]:
    """How far the best pieces reach over each inner border of neighbouring chunks."""
    products = [transfers]
    while len(products[-1]) > 1:
        level = products[-1]
        products.append([combine(*level[i : i + 2]) if i + 1 < len(level) else level[i] for i in range(0, len(level), 2)])
    states = [taken, lent]
    for level in reversed(products[:-1]):
        halves = []
        for i, (start, end) in enumerate(zip(states, states[1:])):
            halves.append(start)
            if 2 * i + 1 < len(level):
                halves.append(int(np.argmax(level[2 * i][start] + level[2 * i + 1][:, end])))
        states = [*halves, lent]
    return states[1:-1]


@lru_cache(maxsize=2)
def _pieces(model: bytes) -> Pieces:
    return Pieces(model)


@lru_cache(maxsize=2)
def _texts(model: bytes) -> list[bytes]:
    return piece_texts(sentencepiece.SentencePieceProcessor(model_proto=model))


class SentencePieces:
    """Encoding and decoding columns and tables with one model file, read here and broadcast."""

    def __init__(self, spark: SparkSession, model_file: str, chunk_chars: int = 32_768):
        ship_package(spark)
        with open(model_file, "rb") as f:
            self.model = spark.sparkContext.broadcast(f.read())
        self.chunk_chars = chunk_chars
        self.longest = _pieces(self.model.value).longest

    def decode(self, pieces: Column) -> Column:
        """The text of an ``array<int>`` of piece ids; empty for null."""
        model = self.model

        def texts(ids: pd.Series) -> pd.Series:
            # Decoding runs in workers of its own, which need none of the tables for encoding.
            pieces = _texts(model.value)
            return ids.map(lambda x: "" if x is None else decoded(x.tolist(), pieces))

        return F.pandas_udf(texts, "string")(pieces)

    def encode(self, docs: DataFrame) -> DataFrame:
        """``(doc_id, pieces array<int>)``, a row for each row of ``docs``; null and empty texts have no pieces."""
        model = self.model

        def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pieces = _pieces(model.value)
            for batch in batches:
                for start in range(0, batch.num_rows, _TEXTS):
                    part = batch.slice(start, _TEXTS)
                    ids = list(pieces.encode(part["text"].to_pylist()))
                    ends = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
                    lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids), pa.int32()))
                    yield pa.RecordBatch.from_arrays([part["doc_id"], lists], ["doc_id", "pieces"])

        docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        giant = F.char_length("text") > self.chunk_chars
        schema = T.StructType([docs.schema["doc_id"], T.StructField("pieces", T.ArrayType(T.IntegerType()))])
        return docs.where(~giant).mapInArrow(encoded, schema).unionByName(self._encode_giants(docs.where(giant)))

    def _encode_giants(self, docs: DataFrame) -> DataFrame:
        model, size, longest = self.model, self.chunk_chars, self.longest

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, text in zip(batch["row"], batch["text"]):
                    text = " " + text.as_py()
                    starts = range(0, len(text), size)
                    parts = [text[s : s + size + longest - 1] for s in starts]
                    sizes = [min(size, len(text) - s) for s in starts]
                    columns = [pa.repeat(row, len(parts)), pa.array(range(len(parts)), pa.int32()), pa.array(parts), pa.array(sizes, pa.int32())]
                    yield pa.RecordBatch.from_arrays(columns, ["row", "seq", "part", "size"])

        def transfers(parts: pd.Series, sizes: pd.Series) -> pd.Series:
            pieces = _pieces(model.value)
            return pd.Series([pieces.transfer(p, n).ravel() for p, n in zip(parts, sizes)])

        def borders(chunks: pd.DataFrame) -> pd.DataFrame:
            chunks = chunks.sort_values("seq")
            states = [0, *crossings([m.reshape(longest, longest) for m in chunks["transfer"]]), 0]
            return pd.DataFrame({"row": chunks["row"], "seq": chunks["seq"], "taken": states[:-1], "lent": states[1:]})

        def traced(parts: pd.Series, sizes: pd.Series, taken: pd.Series, lent: pd.Series) -> pd.Series:
            pieces = _pieces(model.value)
            return pd.Series([pieces.trace(*chunk) for chunk in zip(parts, sizes, taken, lent)])

        rows = docs.select(F.struct(F.monotonically_increasing_id().alias("id"), "doc_id").alias("row"), "text")
        schema = T.StructType([rows.schema["row"], *(T.StructField(*f) for f in (("seq", T.IntegerType()), ("part", T.StringType()), ("size", T.IntegerType())))])
        chunks = stored(rows.mapInArrow(cut, schema), "text-chunks")
        chunks = chunks.select(F.col("row.id").alias("row"), "row.doc_id", "seq", "part", "size")
        matrices = chunks.select("row", "seq", F.pandas_udf(transfers, "array<double>")("part", "size").alias("transfer"))
        states = matrices.groupBy("row").applyInPandas(borders, "row long, seq int, taken int, lent int")
        ids = F.pandas_udf(traced, "array<int>")("part", "size", "taken", "lent")
        parts = chunks.join(states, ["row", "seq"]).select("row", "doc_id", F.struct("seq", ids.alias("ids")).alias("part"))
        whole = F.flatten(F.transform(F.array_sort(F.collect_list("part")), lambda p: p["ids"]))
        return parts.groupBy("row", "doc_id").agg(whole.alias("pieces")).select("doc_id", "pieces")
