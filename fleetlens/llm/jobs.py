"""The corpus operators applied to the tables of a data folder.

Each job has the signature ``job(spark, data_dir) -> DataFrame``, reads whole
tables (``documents``, ``pages``, ``embeddings``, ``labels``, ``benchmark``) and
returns a row per document, page or match.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import (
    codes,
    contamination,
    jaccard,
    kdtree,
    lines,
    merkle,
    pieces,
    simhash,
    suffixes,
    tokens,
    toxicity,
    urls,
    warc,
)
from fleetlens.llm.corpus import stored
from fleetlens.plans.workspace import run_folder

URL_RULES = (
    urls.Rule("org", "/", "allow"),
    urls.Rule("example.org", "/es/", "block"),
    urls.Rule("example.org", "/en/1", "block"),
    urls.Rule("com", "/fr/", "allow"),
    urls.Rule("com", "/de/", "block"),
)


# The last one is what documents are judged by; earlier ones inform it.
TOXICITY_CATEGORIES = ("junk", "toxic")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the bytes that earlier documents already hold, and a digest of the rest."""
    found = suffixes.repeated_passages(table(spark, data_dir, "documents"))
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.select(
        "doc_id",
        "n_bytes",
        size.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def link_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its shingles and the smallest document that near copies connect it with."""
    return jaccard.near_copies(table(spark, data_dir, "documents").select("doc_id", "text"))


def dedupe_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many of them other documents repeat, and a digest of the rest."""
    kept = lines.without_repeated_lines(table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def toxicity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hand labels as categories: junk (low quality) and toxic."""
    return table(spark, data_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the probabilities of each category, and whether it counts as toxic."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    chain = toxicity.fit_chain(docs, toxicity_labels(spark, data_dir), TOXICITY_CATEGORIES)
    return toxicity.toxic_documents(docs, chain).drop("text")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives, read them back and list their records."""
    path = run_folder(spark, "archives")
    warc.write_archives(table(spark, data_dir, "pages"), path)
    page = r"<urn:page:(-?\d+)>"
    return warc.read_archives(spark, path, with_payload=False).select(
        F.regexp_extract("record_id", page, 1).try_cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.regexp_extract("refers_to", page, 1).try_cast("long").alias("refers_to"),
        "target_uri",
    )


def encode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its piece ids, and how many characters they decode to."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = pieces.SentencePieces(spark, tokenizer_file("piece_bpe_32k.model"))
    # Stored, so that a task never keeps one worker for encoding and one for decoding.
    encoded = stored(model.encode(docs), "piece-ids").select("doc_id", F.size("pieces").alias("n_pieces"), "pieces")
    return encoded.withColumn("decoded_chars", F.char_length(model.decode(F.col("pieces"))))


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its address."""
    return urls.judge_urls(table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = kdtree.scaled_vectors(table(spark, data_dir, "embeddings"))
    return kdtree.top_k(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10).select(
        "query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"
    )


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and word pieces of every document."""
    docs = table(spark, data_dir, "documents")
    counts = tokens.token_counts(spark, tokenizer_file("word_bpe_49k.json"), F.col("text"))
    return docs.select("doc_id", counts.alias("counts")).select("doc_id", "counts.*")


def find_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds passages of benchmark items, with the items."""
    return contamination.leaked_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def link_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its SimHash fingerprint and the smallest document that near duplicates connect it with."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.withColumn("fingerprint", simhash.as_hex(F.col("fingerprint")))


def compress_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector its code, the code's error, the error of its label, and a digest of the codebooks."""
    coded, books = codes.compress(table(spark, data_dir, "embeddings"))
    return codes.with_label_errors(coded).select(
        "vec_id", "code", "error", "label_error", F.lit(codes.books_digest(books)).alias("codebooks_sha256")
    )


def verify_copies(docs: DataFrame, copy: str) -> DataFrame:
    """Holds the column ``copy``, texts as they were received, against a manifest of ``docs``.

    The manifest's leaves are all columns of ``documents``, grouped by source.  Per
    document: its leaf, the source's root, the manifest's root, a digest of the proof,
    the root that the copy leads to and whether that is the manifest's.
    """
    about = [merkle.field(F.col(c)) for c in ("doc_id", "source", "lang", "n_chars")]
    received = merkle.digest(*about, merkle.field(F.col(copy)))
    leaves = docs.select("doc_id", "source", merkle.digest(*about, merkle.field(F.col("text"))).alias("digest"), received.alias("received"))
    proofs = merkle.prove(stored(leaves, "document-digests"), "source", ["doc_id"])
    folded = proofs.withColumn("folded_root", merkle.folded(F.col("received"), F.col("path")))
    return folded.select(
        "doc_id",
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        F.sha2(merkle.siblings(F.col("path")), 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
