"""Learned scores on documents kept out of fitting: accuracy, independence of their labels, odd rows."""

import zlib

import pytest
from pyspark.sql import functions as F

from cuadra.llm import queries

#: Each job, the fold that it holds out, and the labels that it learns.
JOBS = {
    "languages": (queries.language_codes, 5, 0, "lang"),
    "toxicity": (queries.weak_toxicity, 5, 0, "toxic"),
    "quality": (queries.pairwise_quality, 3, 1, "quality"),
}


def ranked_right(scores, labels) -> float:
    """The share of pairs of a positive and a negative text in which the positive one scores higher; ties count half."""
    ranks, positive = scores.rank(), labels > 0
    n, m = positive.sum(), (~positive).sum()
    return (ranks[positive].sum() - n * (n + 1) / 2) / (n * m)


@pytest.mark.parametrize("name", JOBS)
def test_held_out_documents(spark, data_dir, scratch, name):
    job, folds, fold, label = JOBS[name]
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    odd = [(-1, None), (-2, ""), (-3, "12 345 !?"), (-4, "a"), (-4, "a"), (None, "words and more words"), (-5, "long " * 200_000)]
    docs = docs.select("doc_id", "text", "lang").unionByName(spark.createDataFrame([(*r, None) for r in odd], "doc_id long, text string, lang string"))
    out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold
    # The second folder has wrong labels, made up for the test, on all documents that are held out.
    for folder, wrong in (("given", F.lit(False)), ("changed", out)):
        docs.withColumn("lang", F.when(wrong, "xx").otherwise(F.col("lang"))).write.parquet(f"{scratch}/{folder}/documents.parquet")
        changed = {c: F.when(wrong, 1 - F.col(c)).otherwise(F.col(c)) for c in ("toxic", "quality")}
        labels.withColumns(changed).write.parquet(f"{scratch}/{folder}/labels.parquet")

    found, again = (job(spark, f"{scratch}/{folder}").toPandas().sort_values(["doc_id", "score"], ignore_index=True) for folder in ("given", "changed"))
    assert found.equals(again)
    assert len(found) == docs.count() and found["score"].between(0, 1).all()
    known = found.dropna(subset=["doc_id"])
    assert (known["held_out"] == [zlib.crc32(str(int(i)).encode()) % folds == fold for i in known["doc_id"]]).all()

    if name == "languages":
        truth = docs.where("lang IS NOT NULL").select("doc_id", "lang").toPandas()
        rows = known[known["held_out"]].merge(truth, on="doc_id")
        assert (rows["lang_pred"] == rows["lang"]).mean() > 0.97
        assert set(found.loc[found["doc_id"].isin([-1, -2, -3]), "lang_pred"]) == {"und"}
    else:
        rows = known[known["held_out"]].merge(labels.select("doc_id", label).dropna().toPandas(), on="doc_id")
        assert ranked_right(rows["score"], rows[label]) > 0.9
        assert (found["predicted"] == (found["score"] >= 0.5)).all()
