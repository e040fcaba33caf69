"""The stages from raw documents to packed sequences, on the smallest data folder."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_pipeline_packs_distinct_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    packed = corpus_pipeline.run(spark, folder)
    # of the documents whose lines all stand elsewhere one stays, with its end token alone
    sizes = {r.doc_id: r.n for r in packed.groupBy("doc_id").agg(F.sum("length").alias("n")).collect()}
    kept = [k for k, n in sizes.items() if n > 1]
    assert 0 < len(kept) < len(texts) and len(sizes) - len(kept) <= 1
    assert len({texts[k] for k in kept}) == len(kept)
    full = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert full.where("n <> end OR n > 2048").isEmpty()
