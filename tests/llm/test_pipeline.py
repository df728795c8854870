"""The pipeline's stages on the smallest tables and on odd rows."""
import corpus_pipeline as pipeline


def test_run(spark, data_root):
    packed = pipeline.run(spark, f"{data_root}/sf0.001")
    assert packed.count() > 0 and "sequence_id" in packed.columns


def test_filtering_stages_keep_one_of_each_group(spark):
    # Texts made up for the test.
    long = " ".join(f"the word number{i} and some more" for i in range(40))
    docs = spark.createDataFrame(
        [(1, long, "en", "a", 1), (2, long + " end", "en", "a", 1), (2, long + " end", "en", "a", 1),
         (5, "something else and the rest of it", "en", "b", 1), (6, None, None, None, None), (7, "", "en", "b", 0)],
        "doc_id long, text string, lang string, source string, n_chars long")
    kept = pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 2, 5}
    assert sorted(r.doc_id for r in pipeline.drop_near_duplicates(spark, docs, "").collect()) == [1, 5, 6, 7]


def test_empty_documents_pass_all_stages(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, step in pipeline.STAGES:
        docs = step(spark, docs, "")
        assert docs.count() == 0
