"""The stages of the corpus pipeline, one after the other."""

import corpus_pipeline


def test_stages(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        sizes.append(docs.count())
        assert docs.columns == columns or name == "encoding"
    assert sizes[0] > sizes[1] > sizes[2] >= sizes[3] > 0 and sizes[4] == sizes[5]
    assert docs.where("NOT restored").isEmpty()
