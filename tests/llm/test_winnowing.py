"""Fingerprints against a plain search for the smallest hash of every window."""

import re

from pyspark.sql import functions as F

from cuadra.llm import winnowing as w

TEXTS = [None, "", " \n", "one", "one two three four", "a b c a b c a b c a b c a b c a b c", " ".join(f"w{i * i % 31}" for i in range(200)), "x" * 500, "été déjà\nvu " * 9, "été déjà\nvu " * 9, "\U0001f600語" * 40]


def test_rightmost_smallest_hash_of_every_window(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    kept = docs.select("doc_id", w.winnow(F.col("text")).alias("kept")).select("doc_id", w.positions(F.col("kept")).alias("at"), F.transform("kept", lambda x: F.shiftright(x, w.POSITION_BITS)).alias("hash"))
    found = {r.doc_id: list(zip(r.hash, r["at"], strict=True)) for r in kept.collect()}
    for i, text in enumerate(TEXTS):
        solid = re.sub(r"\s+", "", text or "")
        runs = [solid[j : j + w.GRAM] for j in range(max(len(solid) - w.GRAM + 1, 1))]
        rows = spark.createDataFrame(list(enumerate(runs)), "at int, run string")
        hashes = [r.h % 2**32 for r in rows.select("at", F.hash("run").alias("h")).orderBy("at").collect()]
        windows = [range(j, min(j + w.WINDOW, len(hashes))) for j in range(max(len(hashes) - w.WINDOW + 1, 1))]
        expected = list(dict.fromkeys(min((hashes[j], -j) for j in window) for window in windows))
        assert found[i] == [(h, 1 - j) for h, j in expected]


def test_texts_that_share_a_long_enough_run_share_a_hash(spark):
    shared = " ".join(f"shared{i}" for i in range(w.GRAM + w.WINDOW - 1))
    pairs = [(f"{'before ' * i}{shared} after", f"other words {shared}{' end' * i}") for i in range(12)]
    like = w.likeness(w.hashes(w.winnow(F.col("a"))), w.hashes(w.winnow(F.col("b"))))
    rows = spark.createDataFrame(pairs, "a string, b string").select(like.alias("like")).collect()
    assert all(r.like > 0 for r in rows)


def test_shared_passage_at_any_offset_without_spaces(spark):
    shared = "".join(chr(0x4E00 + i * i % 9000) for i in range(w.GRAM + w.WINDOW - 1))
    pairs = [(f"{'前' * i}{shared}", f"{shared}後") for i in range(13)]
    like = w.likeness(w.hashes(w.winnow(F.col("a"))), w.hashes(w.winnow(F.col("b"))))
    assert all(r.like > 0 for r in spark.createDataFrame(pairs, "a string, b string").select(like.alias("like")).collect())


def test_empty_table(spark):
    docs = spark.createDataFrame([], "text string")
    assert docs.select(w.as_text(w.hashes(w.winnow(F.col("text"))))).count() == 0
