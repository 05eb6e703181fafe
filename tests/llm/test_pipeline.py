import corpus_pipeline
from vidmart.llm.common import stored


def test_stages_keep_the_documents_columns_and_pack_what_is_left(spark, sf001):
    docs = kept = spark.read.parquet(f"{sf001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stored(stage(spark, kept, sf001), "stage")
        assert kept.columns == docs.columns
        assert 0 < kept.count() <= before.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, sf001)
    assert packed.select("doc_id").distinct().count() == kept.count()
