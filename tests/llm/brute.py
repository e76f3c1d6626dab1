"""Plain single-machine versions of the corpus operators, to hold results against."""

from __future__ import annotations

import hashlib
import itertools
import math
import re
from collections import defaultdict

import xxhash

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SPACE = " \t\n\x0b\x0c\r"


def digest(text: bytes) -> str:
    return hashlib.sha256(text).hexdigest()


def lines(docs: dict[int, str | None], min_chars: int = 20, min_docs: int = 3) -> dict[int, tuple]:
    """doc_id: (lines, dropped lines, digest of the kept text)."""
    split = {d: (t or "").split("\n") for d, t in docs.items()}
    holders = defaultdict(set)
    for d, rows in split.items():
        for row in rows:
            holders[row.strip(SPACE).translate(LOWER)].add(d)
    out = {}
    for d, rows in split.items():
        kept = []
        for row in rows:
            key = row.strip(SPACE).translate(LOWER)
            if len(key) < min_chars or len(holders[key]) < min_docs or d == max(holders[key]):
                kept.append(row)
        out[d] = len(rows), len(rows) - len(kept), digest("\n".join(kept).encode())
    return out


def repeats(docs: dict[int, str | None], width: int = 50) -> dict[int, tuple]:
    """doc_id: (bytes, removed bytes, removed runs, digest of the rest)."""
    first = {}
    for d in sorted(docs):
        data = (docs[d] or "").encode()
        for i in range(len(data) - width + 1):
            first.setdefault(data[i : i + width], d)
    out = {}
    for d, text in docs.items():
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if first[data[i : i + width]] < d:
                gone[i : i + width] = b"\1" * width
        runs = len(re.findall(b"\1+", bytes(gone)))
        out[d] = len(data), sum(gone), runs, digest(bytes(b for b, g in zip(data, gone) if not g))
    return out


def shingles(text: str | None, n: int = 5) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if not words:
        return set()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))}


def components(docs: dict[int, str | None], percent: int = 75) -> dict[int, tuple[int, int]]:
    """doc_id: (shingles, smallest doc_id that links reach)."""
    sets = {d: shingles(t) for d, t in docs.items()}
    found = {d: d for d in docs}

    def root(d: int) -> int:
        while found[d] != d:
            d = found[d]
        return d

    holders = defaultdict(list)
    for d in sorted(docs):
        common = defaultdict(int)
        for s in sets[d]:
            for other in holders[s]:
                common[other] += 1
            holders[s].append(d)
        for other, both in common.items():
            if 100 * both >= percent * (len(sets[d]) + len(sets[other]) - both):
                a, b = sorted((root(d), root(other)))
                found[b] = a
    return {d: (len(sets[d]), root(d)) for d in docs}


def nearest(vectors: list[tuple[int, list | None]], k: int = 10, every: int = 100) -> set[tuple]:
    """(query, rank, row, score) by scaled integer products."""
    usable = [(i, [math.floor(1024 * x) for x in v]) for i, v in vectors if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for q, a in {i: v for i, v in usable if i % every == 0}.items():
        scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in usable if i != q)
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


def fingerprint(text: str | None) -> int:
    """The bits that over half of all three-word shingles' hashes have."""
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def near_prints(prints: dict[int, int], most: int = 3) -> dict[int, int]:
    """id: smallest id that fingerprints with up to ``most`` differing bits lead to."""
    found = {i: i for i in prints}

    def root(i: int) -> int:
        while found[i] != i:
            i = found[i]
        return i

    for i, j in itertools.combinations(prints, 2):
        if (prints[i] ^ prints[j]).bit_count() <= most:
            a, b = sorted((root(i), root(j)))
            found[b] = a
    return {i: root(i) for i in prints}


def codes(rows: list[tuple], n_parts: int = 8, n_entries: int = 16, rounds: int = 6) -> tuple[dict[int, tuple], str]:
    """vec_id: (code, error, error of the label); and the digest of the codebooks."""
    usable = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    usable = sorted((i, [math.floor(4096 * x) for x in v], label) for i, v, label in usable)
    width = len(usable[0][1]) // n_parts
    parts = [[v[p * width : (p + 1) * width] for _, v, _ in usable] for p in range(n_parts)]
    books = [part[:n_entries] for part in parts]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            own = [[] for _ in book]
            for x in parts[p]:
                own[nearest(x, book)[1]].append(x)
            books[p] = [[sum(c) // len(xs) for c in zip(*xs)] if xs else entry for xs, entry in zip(own, book)]
    found, by_label = {}, defaultdict(int)
    for n, (i, _, label) in enumerate(usable):
        hits = [nearest(part[n], book) for part, book in zip(parts, books)]
        found[i] = "".join(f"{j:02x}" for _, j in hits), sum(d for d, _ in hits), label
        by_label[label] += found[i][1]
    joined = ",".join(str(x) for book in books for entry in book for x in entry)
    return {i: (code, error, by_label[label]) for i, (code, error, label) in found.items()}, digest(joined.encode())


def proofs(leaves: list[tuple]) -> dict[int, tuple]:
    """doc_id: (leaf, root of its group, root of all, siblings one after the other), from (group, doc_id, leaf)."""

    def climb(nodes: list[str]) -> tuple[str, list[str]]:
        paths, at = [""] * len(nodes), list(range(len(nodes)))
        while len(nodes) > 1:
            for i, own in enumerate(at):
                run = own // 3 * 3
                paths[i] += "".join(n for j, n in enumerate(nodes[run : run + 3], run) if j != own)
            nodes = [digest("".join(nodes[i : i + 3]).encode()) for i in range(0, len(nodes), 3)]
            at = [i // 3 for i in at]
        return nodes[0], paths

    groups = defaultdict(list)
    for group, doc_id, leaf in leaves:
        groups[group].append((doc_id, leaf))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    subroots = {g: climb([leaf for _, leaf in sorted(groups[g])]) for g in order}
    root, above = climb([subroots[g][0] for g in order])
    out = {}
    for group, upper in zip(order, above):
        subroot, paths = subroots[group]
        for (doc_id, leaf), path in zip(sorted(groups[group]), paths):
            out[doc_id] = leaf, subroot, root, path + upper
    return out
