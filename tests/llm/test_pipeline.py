"""The pipeline on a small real table: clean documents stay, one of each class of copies too."""

import corpus_pipeline
from cuadra.llm.near_duplicates import near_duplicate_classes


def test_stages_keep_columns_and_clean_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").cache()
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns, name
        assert 0 < docs.count() <= before
        before = docs.count()
    classes = near_duplicate_classes(docs)
    assert classes.select("class_id").distinct().count() == classes.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == before


def test_stages_take_odd_rows_and_columns(spark, data_dir):
    """Each stage on NULLs, empty and long texts, repeated rows, an empty table, and columns named like its own."""
    folder = f"{data_dir}/sf0.001"
    plain = " ".join(f"word{i}" for i in range(60)) + "."
    rows = [(None, None), (1, None), (2, ""), (3, plain), (3, plain), (3, plain[::-1]), (None, plain), (4, "数据处理" * 30_000)]
    extra = ["removed", "_removed", "first_id", "class_id", "text_key", "id", "row", "size", "part", "score"]
    docs = spark.createDataFrame([(i, t, "en", "made up", len(t or ""), *[0] * len(extra)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} int" for c in extra))
    for name, stage in corpus_pipeline.STAGES:
        last = name == corpus_pipeline.STAGES[-1][0]
        for table in (docs, docs.limit(0)):
            found = stage(spark, table, folder)
            assert last or found.columns == docs.columns, name
            assert found.count() <= table.count() or last, name
    kept = corpus_pipeline.keep_one_of_each_class(spark, docs, folder).collect()
    assert sorted(str((r.doc_id, "-" if r.text is None else r.text[:5])) for r in kept) == sorted(map(str, [(None, "-"), (1, "-"), (2, ""), (3, plain[:5]), (3, plain[::-1][:5]), (4, "数据处理数")]))
