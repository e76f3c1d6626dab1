"""Allow or block web addresses by rules, and by a model where no rule fits.

Everything runs as DataFrame expressions and Spark's own tree learner.  The model
sees the address only: lengths, depth, digit share, character entropy, parameter
counts and how often addresses under the same host suffix are blocked.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.joins import broadcast_if_bounded
from fleetlens.llm.corpus import ascii_lower, stored

FEATURES = (
    "url_length", "host_length", "path_length", "path_depth", "host_labels", "digit_share",
    "entropy", "n_parameters", "n_signs", "top_block_rate", "suffix_block_rate",
)


@dataclass(frozen=True)
class Rule:
    """``host`` and its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """``struct<rule, verdict>`` of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.text), len(r.host), r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _lexical(urls: DataFrame) -> DataFrame:
    """Adds the features of one address alone; null addresses count as empty."""
    url = F.coalesce("url", F.lit(""))
    length = F.greatest(F.char_length(url), F.lit(1)).cast("double")
    signs = F.array_distinct(F.split(url, ""))
    counts = F.transform(signs, lambda c: F.when(c == "", 0).otherwise(F.char_length(url) - F.char_length(F.replace(url, c, F.lit("")))))
    spread = F.aggregate(counts, F.lit(0.0), lambda total, n: total + F.when(n > 0, n * F.log2(n.cast("double"))).otherwise(0.0))
    labels = F.split("host", r"\.")
    return urls.select(
        "*",
        F.char_length(url).cast("double").alias("url_length"),
        F.char_length("host").cast("double").alias("host_length"),
        F.char_length("path").cast("double").alias("path_length"),
        (F.size(F.split("path", "/")) - 1).cast("double").alias("path_depth"),
        F.size(labels).cast("double").alias("host_labels"),
        (F.char_length(F.regexp_replace(url, "[^0-9]", "")) / length).alias("digit_share"),
        (F.log2(length) - spread / length).alias("entropy"),
        F.char_length(F.regexp_replace(url, "[^=]", "")).cast("double").alias("n_parameters"),
        F.char_length(F.regexp_replace(url, "[A-Za-z0-9]", "")).cast("double").alias("n_signs"),
        F.element_at(labels, -1).alias("_top"),
        F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), F.lit(2)), ".").alias("_suffix"),
    )


def _block_rates(labelled: DataFrame, key: str, rate: str) -> DataFrame:
    """Smoothed share of blocked addresses under each host suffix."""
    return labelled.groupBy(key).agg(((F.sum("label") + 1) / (F.count("label") + 2)).alias(rate))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], max_training_rows: int = 20_000, trees: int = 10) -> DataFrame:
    """``(page_id, host, path, rule, verdict, block_probability)`` for every row of ``pages``.

    The longest fitting rule decides.  Addresses without a rule get the verdict of
    gradient-boosted trees fitted on those that have one: at most about
    ``max_training_rows``, drawn by a hash of the address, while the rates per
    host suffix count all of them.  Null addresses are judged like empty ones.
    When the rules fit no address, or all with one verdict, there is nothing to
    learn: the rest get that verdict, or ``allow``.
    """
    parts = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ruled = parts.withColumn("_rule", matching_rule(rules, F.col("host"), F.col("path")))
    known = _lexical(ruled.where(F.col("_rule").isNotNull())).withColumn("label", (F.col("_rule.verdict") == "block").cast("double"))
    tops, suffixes = _block_rates(known, "_top", "top_block_rate"), _block_rates(known, "_suffix", "suffix_block_rate")
    tops, suffixes = stored(tops, "url-tops"), stored(suffixes, "url-suffixes")
    seen = known.groupBy("label").count().collect()
    result = ["page_id", "host", "path", F.col("_rule.rule").alias("rule")]
    if len(seen) < 2:
        rest = "block" if seen and seen[0]["label"] else "allow"
        verdict = F.coalesce(F.col("_rule.verdict"), F.lit(rest))
        return ruled.select(*result, verdict.alias("verdict"), F.lit(None).cast("double").alias("block_probability"))

    def features(rows: DataFrame) -> DataFrame:
        for table, key in ((tops, "_top"), (suffixes, "_suffix")):
            rows = rows.join(broadcast_if_bounded(table), key, "left")
        rows = rows.fillna(0.5, ["top_block_rate", "suffix_block_rate"])
        return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)

    share = min(1.0, max_training_rows / sum(r["count"] for r in seen))
    drawn = known.where(F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < share * 1_000_000)
    training = stored(features(drawn).select("features", "label"), "url-training")
    model = GBTClassifier(maxIter=trees, maxDepth=4, stepSize=0.3, seed=7).fit(training)
    scored = model.transform(features(_lexical(ruled)))
    block = F.get(vector_to_array("probability"), F.lit(1))
    judged = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return scored.select(*result, F.coalesce(F.col("_rule.verdict"), judged).alias("verdict"), block.alias("block_probability"))
