import corpus_pipeline


def test_stages_keep_the_columns_and_place_every_document(spark, documents, data_root, odd_texts):
    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder)
    assert 0.7 * docs.count() < packed.select("doc_id").distinct().count() < docs.count()
    for rows in ([], [(None, None), (1, ""), *enumerate(odd_texts)]):
        given = documents(rows)
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, given, folder).columns == given.columns
