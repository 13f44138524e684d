"""The corpus pipeline, stage by stage."""

import corpus_pipeline
from pitwall.session import cut_lineage


def test_stages_keep_columns_and_decide(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, odd))
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] and sizes[4] > 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs, odd).count() == sizes[4]
