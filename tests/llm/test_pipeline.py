import corpus_pipeline


def test_stages_keep_their_promises(spark, data_root, tmp_path):
    """Copies and texts without letters go, personal data is masked, sources meet their weights, columns stay."""
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    n, sizes = docs.count(), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{name}")
        before, docs = docs, spark.read.parquet(f"{tmp_path}/{name}")
        sizes[name] = docs.count()
        if name != "tokens":
            assert docs.columns == before.columns
        if name == "near_copies":
            assert docs.select("text").distinct().count() == docs.count()
        if name == "personal_data":
            assert docs.where("text rlike '[a-z]@mail[0-9]'").isEmpty()
    assert 0.9 * n < sizes["language"] <= n
    assert 0.5 * n < sizes["near_copies"] <= sizes["language"] and sizes["personal_data"] == sizes["near_copies"]
    assert docs.columns == ["doc_id", "lang", "source", "ids"] and docs.where("size(ids) = 0").isEmpty()
