"""The corpus pipeline over the smallest tables."""

import corpus_pipeline


def test_each_stage_keeps_the_columns_and_takes_effect(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, rows = docs.columns, docs.count()
    counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir).checkpoint()
        assert docs.columns == columns
        assert docs.where("n_chars <> length(text)").isEmpty()
        counts.append(docs.count())
    assert rows > counts[0] == counts[1] > counts[2] == counts[3] > rows / 2
    pieces = corpus_pipeline.run(spark, small_dir)
    assert pieces.select("doc_id").distinct().count() == counts[3]


def test_stages_take_odd_rows_and_empty_tables(spark, small_dir):
    table = spark.createDataFrame([(1, None, None), (1, None, None), (None, "a b c", "x"), (3, "", "y"), (4, "x " * 50000, None)], "doc_id long, text string, row string")
    for docs in (table, table.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, docs, small_dir).count() <= 60 * docs.count()
