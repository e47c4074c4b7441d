from pyspark.sql import functions as F

import corpus_pipeline
from tillroll.llm.tables import written


def test_stages_take_effect(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = written(stage(spark, docs, data_root), name)
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] >= sizes[3] > sizes[0] / 2
    assert docs.where("text is null").count() == 0


def test_documents_stay_when_no_language_is_known(spark, data_root):
    rows = [(1, "Some words.", None, "a", 11), (2, "12 -- 5!", None, "a", 8), (3, None, None, "b", None), (4, "щ", None, "b", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    left = corpus_pipeline.known_language(spark, docs, data_root).collect()
    assert sorted((r.doc_id, r.lang) for r in left) == [(1, None), (4, None)]

    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").withColumn("lang", F.lit(None).cast("string"))
    for name, stage in corpus_pipeline.STAGES:
        docs = written(stage(spark, docs, data_root), name)
        assert docs.count() > 100


def test_run_packs_what_is_left(spark, data_root):
    rows = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert rows.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0
    assert rows.count() > 100


def test_stages_on_an_empty_table(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        docs = written(stage(spark, docs, data_root), name)
        assert docs.count() == 0


def test_repeated_passages_stay_once(spark, data_root):
    def words(seed: int, n: int) -> str:  # made-up words
        return " ".join(f"{(seed * 7919 + k * k * 31) % 100_003:x}" for k in range(n))

    shared = words(1, 60)
    texts = {3: f"{words(2, 80)} {shared} {words(3, 50)}", 5: f"{shared} {words(4, 90)}", 8: f"{words(5, 70)} {shared}", 9: words(6, 300), 11: shared}
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars int")
    left = {r.doc_id: r.text for r in corpus_pipeline.without_repeated_strings(spark, docs, data_root).collect()}
    assert left[3] == texts[3] and left[9] == texts[9]
    assert left[5].strip() == words(4, 90) and left[8].strip() == words(5, 70)
    assert 11 not in left


def test_stages_leave_other_columns_out(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    columns = docs.columns
    clashing = ["lang_pred", "score", "share", "group_id", "kept", "carried", "copies", "copy", "size"]
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = written(stage(spark, docs.withColumns({c: F.lit(0) for c in clashing}), data_root), name)
        assert docs.columns == columns and docs.count() > 100
