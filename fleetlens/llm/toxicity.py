"""Toxicity of documents by a chain of linear models.

Categories are predicted one after another, and each later model also sees the
probabilities that the earlier ones gave.  So that it learns from probabilities
like those it will meet, they come from models that did not see the row: every
category is first predicted fold by fold.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.corpus import stored

# Runs of ASCII signs, white space and control characters part the words.
_BETWEEN_WORDS = r"[\x00-/:-@\[-`{-\x7F]+"


def distinct_words(text: Column) -> Column:
    """The distinct lower-cased words of a text and their first five letters (as ``abcde*``); none for null."""
    words = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), _BETWEEN_WORDS))
    stems = F.transform(F.filter(words, lambda w: F.char_length(w) > 5), lambda w: F.concat(F.left(w, F.lit(5)), F.lit("*")))
    return F.array_remove(F.concat(words, F.array_distinct(stems)), "")


def telling_words(rows: DataFrame, categories: Sequence[str], n_words: int, min_docs: int = 5) -> list[str]:
    """The ``n_words`` words whose presence tells most about any category, by the chi-square statistic."""
    known = [F.count(c).alias(f"n_{c}") for c in categories] + [F.sum(c).alias(f"sum_{c}") for c in categories]
    total = rows.agg(*known).first()
    words = rows.select(F.explode("_words").alias("word"), *categories).groupBy("word").agg(F.count("*").alias("n"), *known)

    def chi_square(c: str) -> Column:
        n, positive = total[f"n_{c}"] or 0, total[f"sum_{c}"] or 0
        if not 0 < positive < n:
            return F.lit(0.0)
        share = positive / n
        expected = F.col(f"n_{c}") * share
        rest = F.greatest(F.lit(1.0), n - F.col(f"n_{c}"))
        return F.pow(F.col(f"sum_{c}") - expected, 2) * n / (rest * F.greatest(F.col(f"n_{c}"), F.lit(1)) * share * (1 - share))

    score = F.greatest(*map(chi_square, categories), F.lit(0.0))
    best = words.where(F.col("n") >= min_docs).orderBy(score.desc(), "word").limit(n_words)
    return [r["word"] for r in best.select("word").collect()]


@dataclass(frozen=True)
class ToxicityChain:
    """A fitted chain; ``models`` has one model per category, or its constant probability."""

    vocabulary: list[str]
    categories: tuple[str, ...]
    models: tuple[LogisticRegressionModel | float, ...]

    def score(self, docs: DataFrame) -> DataFrame:
        """``docs`` with a column ``p_<category>`` for each category."""
        # Own columns travel in a struct, so none can clash with those made here.
        rows = docs.select(F.struct("*").alias("own"), distinct_words(F.col("text")).alias("_words"))
        rows = _word_vectors(rows, self.vocabulary)
        for i, model in enumerate(self.models):
            rows = _predict(model, rows, self.categories[:i], self.categories[i])
        added = [f"p_{c}" for c in self.categories]
        return rows.select(*(F.col("own")[c].alias(c) for c in docs.columns if c not in added), *added)


def _word_vectors(rows: DataFrame, vocabulary: list[str]) -> DataFrame:
    model = CountVectorizerModel.from_vocabulary(vocabulary or ["-"], inputCol="_words", outputCol="_vector")
    return model.setBinary(True).transform(rows).drop("_words")


def _with_earlier(rows: DataFrame, earlier: Sequence[str]) -> DataFrame:
    inputs = ["_vector", *(f"p_{c}" for c in earlier)]
    return VectorAssembler(inputCols=inputs, outputCol="_features").transform(rows)


def _fit(rows: DataFrame, earlier: Sequence[str], category: str) -> LogisticRegressionModel | float:
    """The model of one category, or the share of positive rows where they don't hold both classes."""
    known = rows.where(F.col(category).isNotNull())
    n, positive = known.agg(F.count("*"), F.coalesce(F.sum(category), F.lit(0))).first()
    if not 0 < positive < n:
        return positive / n if n else 0.0
    # Categories are rare; the penalty keeps words seen in a few documents from deciding.
    learner = LogisticRegression(featuresCol="_features", labelCol=category, regParam=0.002, standardization=False, maxIter=40)
    return learner.fit(_with_earlier(known, earlier).select("_features", category))


def _predict(model: LogisticRegressionModel | float, rows: DataFrame, earlier: Sequence[str], category: str) -> DataFrame:
    if isinstance(model, float):
        return rows.withColumn(f"p_{category}", F.lit(model))
    model.setProbabilityCol("_probability").setPredictionCol("").setRawPredictionCol("")
    scored = model.transform(_with_earlier(rows, earlier))
    return scored.withColumn(f"p_{category}", F.get(vector_to_array("_probability"), F.lit(1))).drop("_probability", "_features")


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    n_words: int = 2000,
    folds: int = 3,
    max_labelled: int = 20_000,
) -> ToxicityChain:
    """Fit a chain over ``categories``, 0/1 columns of ``labels`` (``doc_id`` and the categories).

    At most about ``max_labelled`` labelled documents are used, drawn by a hash of
    their id.  Null labels leave a row out of that category's model.  A category
    without both classes gets its constant share as probability (0 without any
    label).  An id labelled twice counts once, with the larger labels.
    """
    categories = tuple(categories)
    flags = [F.max(F.col(c).cast("double")).alias(c) for c in categories]
    labels = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(*flags)
    share = min(1.0, max_labelled / max(1, labels.count()))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    met = docs.select("doc_id", "text").join(drawn, "doc_id")
    fold = F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(folds)).alias("_fold")
    rows = stored(met.select(distinct_words(F.col("text")).alias("_words"), fold, *categories), "toxicity-words")
    vocabulary = telling_words(rows, categories, n_words)
    rows = stored(_word_vectors(rows, vocabulary).coalesce(8), "toxicity-vectors")
    models = []
    for i, category in enumerate(categories):
        earlier = categories[:i]
        models.append(_fit(rows, earlier, category))
        if i + 1 < len(categories):
            parts = None
            for k in range(folds):
                model = _fit(rows.where(F.col("_fold") != k), earlier, category)
                part = _predict(model, rows.where(F.col("_fold") == k), earlier, category)
                parts = part if parts is None else parts.unionByName(part)
            rows = stored(parts.coalesce(8), "toxicity-vectors")
    return ToxicityChain(vocabulary, categories, tuple(models))


def toxic_documents(docs: DataFrame, chain: ToxicityChain, category: str = "toxic", threshold: float = 0.2) -> DataFrame:
    """``docs`` with the chain's probabilities and ``is_toxic``: the category's probability reaches the threshold.

    The penalised models stay cautious about rare categories, so a probability of
    0.2 is already twice the usual share of toxic documents.
    """
    return chain.score(docs).withColumn("is_toxic", F.col(f"p_{category}") >= threshold)
