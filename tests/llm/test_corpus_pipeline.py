"""The stages one after the other, over a small folder."""

from pyspark.sql import functions as F

import corpus_pipeline
from fleetlens.llm import jobs


def test_stages_keep_their_documents_columns(spark, sf0001):
    docs = jobs.table(spark, sf0001, "documents")
    first = docs.withColumns({"is_toxic": F.lit("own"), "n_lines": F.lit(-1), "_leaks": F.lit(2)})
    for _, stage in corpus_pipeline.STAGES[:2]:
        kept = stage(spark, first, sf0001)
        assert kept.columns == first.columns
        assert kept.where("is_toxic <> 'own' OR n_lines <> -1 OR _leaks <> 2 OR n_chars <> char_length(text)").isEmpty()
    assert kept.count() == docs.count()


def test_pieces_of_most_documents_come_out(spark, sf0001):
    ids = {r[0] for r in jobs.table(spark, sf0001, "documents").select("doc_id").collect()}
    found = [r[0] for r in corpus_pipeline.run(spark, sf0001).select("doc_id").collect()]
    assert len(found) == len(set(found)) and set(found) <= ids and len(found) > len(ids) / 2
