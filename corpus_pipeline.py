"""From raw documents to encoded training text, stage by stage.

Every stage takes the documents that the one before it kept and returns documents
with the same columns; the last one returns their pieces.  ``run`` writes each
stage's result to the shared folder and reads it back, so a lost executor never
costs more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import contamination, jaccard, jobs, lines, pieces, toxicity
from fleetlens.llm.corpus import stored


def _packed(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns in the struct ``row``, safe from columns that an operator adds."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier chain, fitted on the folder's labels, doesn't hold for toxic."""
    chain = toxicity.fit_chain(docs, jobs.toxicity_labels(spark, sf_dir), jobs.TOXICITY_CATEGORIES)
    return toxicity.toxic_documents(_packed(docs), chain).where(~F.col("is_toxic")).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that others repeat; ``n_chars`` follows the text."""
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return lines.without_repeated_lines(_packed(docs)).select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near copies the document with the smallest id; documents without an id stay."""
    return jaccard.without_near_copies(docs)


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the folder's benchmark."""
    return contamination.without_leaks(docs, jobs.table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``(doc_id, pieces)`` of every document."""
    return pieces.SentencePieces(spark, jobs.tokenizer_file("piece_bpe_32k.model")).encode(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near copies", keep_one_of_each_group),
    ("decontamination", drop_leaked),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
