"""Token counts of texts under a greedy longest-match vocabulary.

The vocabulary becomes an automaton: a trie whose failure links say where
matching goes on once no piece grows further, with the number of pieces closed on
the way.  Folding the links into one transition table makes a count cost one
table look-up a byte, with no piece ever built and no character read twice.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.corpus import blocks, ship_package

WORD_END = "</w>"
_SHIFT = 7  # low bits of a transition: pieces closed on the way


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def read_word_pieces(path: str) -> tuple[list[bytes], list[bytes]]:
    """Pieces inside words and pieces that end words, from a ``tokenizers`` JSON file."""
    with open(path, encoding="utf-8") as f:
        vocabulary = json.load(f)["model"]["vocab"]
    alphabet = byte_alphabet()
    inner, final = [], []
    for piece in sorted(vocabulary):
        ends = piece.endswith(WORD_END)
        body = piece.removesuffix(WORD_END)
        if body and all(c in alphabet for c in body):
            (final if ends else inner).append(bytes(alphabet[c] for c in body))
    return inner, final


class LongestMatch:
    """Counts greedy longest-match pieces of words given as bytes.

    A piece from ``final`` fits only at a word's end.  A byte that no piece
    holds counts as one piece of its own.
    """

    def __init__(self, inner: Iterable[bytes], final: Iterable[bytes]):
        inner, final = {*inner, *(bytes([b]) for b in range(256))}, set(final)
        children: list[dict[int, int]] = [{}]
        depth, piece, ends = [0], [False], [False]
        for word in sorted(inner | final):
            node = 0
            for byte in word:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    depth.append(depth[node] + 1)
                    piece.append(False)
                    ends.append(False)
                node = children[node][byte]
            piece[node], ends[node] = word in inner, word in final
        # Bytes that only occur as one-byte pieces without successors share a column.
        alone = {b for b, node in children[0].items() if not children[node] and not ends[node]}
        alone -= {b for node in children[1:] for b in node}
        columns = [b for b in range(256) if b not in alone]
        self.column = np.full(256, len(columns), np.int64)
        self.column[columns] = np.arange(len(columns))
        self.width = len(columns) + bool(alone)
        if alone:
            keep = children[0][min(alone)]
            children[0] = {b: keep if b in alone else n for b, n in children[0].items()}
        self.table = np.zeros((len(children), self.width), np.int32)
        self.rest = np.zeros(len(children), np.int32)  # pieces still open at a word's end
        fail, closed = [0] * len(children), [0] * len(children)
        column = self.column.tolist()
        level = [0]
        while level:
            below = []
            for node in level:
                row = self.table[node]
                if node:
                    row[:] = self.table[fail[node]] + closed[node]
                    self.rest[node] = 1 if ends[node] else closed[node] + self.rest[fail[node]]
                for byte, child in children[node].items():
                    if piece[child]:
                        fail[child], closed[child] = 0, 1
                    else:
                        step = int(row[column[byte]])
                        fail[child], closed[child] = step >> _SHIFT, step & ((1 << _SHIFT) - 1)
                    below.append(child)
                for byte, child in children[node].items():
                    row[column[byte]] = child << _SHIFT
            level = list(dict.fromkeys(below))
        self.flat = self.table.reshape(-1)

    def count(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Pieces of each word ``data[start : start + length]``, all words in step."""
        shorter = lengths.max(initial=0) - lengths
        order = np.argsort(shorter.astype(np.uint16) if shorter.max(initial=0) < 1 << 16 else shorter, kind="stable")
        starts, longest = starts[order], lengths[order]
        # active[j]: words longer than j bytes; they come first.
        active = len(longest) - np.cumsum(np.bincount(longest)) if len(longest) else []
        node = np.zeros(len(starts), np.int64)
        pieces = np.zeros(len(starts), np.int64)
        for j, n in enumerate(active):
            if not n:
                break
            step = self.flat[node[:n] * self.width + self.column[data[starts[:n] + j]]]
            node[:n] = step >> _SHIFT
            pieces[:n] += step & ((1 << _SHIFT) - 1)
        out = np.empty_like(pieces)
        out[order] = pieces + self.rest[node]
        return out


def _classes() -> np.ndarray:
    """0 white space, 1 letters and bytes past ASCII, 2 digits, 3 other signs."""
    kinds = np.full(256, 3, np.int8)
    kinds[[0x20, *range(0x09, 0x0E)]] = 0
    kinds[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1
    kinds[0x30:0x3A] = 2
    return kinds


KINDS = _classes()


def split_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the words: runs of letters, of digits or of other signs."""
    kinds = KINDS[data]
    edges = np.flatnonzero(np.diff(kinds)) + 1
    starts = np.concatenate(([0], edges)) if len(data) else edges
    lengths = np.diff(np.concatenate((starts, [len(data)])))
    words = kinds[starts] > 0
    return starts[words], lengths[words]


@lru_cache(maxsize=1)
def _matcher(inner: tuple[bytes, ...], final: tuple[bytes, ...]) -> LongestMatch:
    return LongestMatch(inner, final)


def count_texts(matcher: LongestMatch, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Words and pieces of each text."""
    words, pieces = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    for first, last in blocks(texts):
        data = np.frombuffer(b"\n".join(texts[first:last]) + b"\n", np.uint8)
        ends = np.cumsum([len(t) + 1 for t in texts[first:last]])
        starts, lengths = split_words(data)
        owner = np.searchsorted(ends, starts, side="right")
        n = last - first
        words[first:last] = np.bincount(owner, minlength=n)
        pieces[first:last] = np.bincount(owner, matcher.count(data, starts, lengths), minlength=n).astype(np.int64)
    return words, pieces


def token_counts(spark: SparkSession, vocabulary_file: str, text: Column) -> Column:
    """A column ``struct<n_words long, n_tokens long>`` for a text column.

    Texts are lower-cased first.  Null and empty texts have no words and no
    tokens.  The file is read where this is called and its pieces are broadcast;
    each Python worker builds the automaton once.
    """
    ship_package(spark)
    pieces = spark.sparkContext.broadcast(tuple(tuple(part) for part in read_word_pieces(vocabulary_file)))

    @F.pandas_udf("n_words long, n_tokens long")
    def counts(texts: pd.Series) -> pd.DataFrame:
        n_words, n_tokens = count_texts(_matcher(*pieces.value), [(t or "").lower().encode() for t in texts])
        return pd.DataFrame({"n_words": n_words, "n_tokens": n_tokens})

    return counts(text)
