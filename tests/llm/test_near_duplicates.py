"""Signatures against exact similarities, and classes against a comparison of all pairs."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cuadra.llm.bag_minhash import shingles, signatures
from cuadra.llm.near_duplicates import bag_table, bags_of, first_of_each_class, near_duplicate_classes, remaining_pairs, shared_shingles
from cuadra.llm.spans import blocks


def overlap(a: str, b: str) -> float:
    """The weighted Jaccard similarity of the five-word shingles of two texts."""
    bags = []
    for text in (a, b):
        words = text.split()
        bags.append(Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))))
    return (bags[0] & bags[1]).total() / max((bags[0] | bags[1]).total(), 1)


def edited(words: list[str], edits: int, chance: random.Random) -> list[str]:
    words = list(words)
    for i in chance.sample(range(len(words)), edits):
        words[i] = f"new{chance.random()}"
    return words


def made_texts(crowd: int) -> list[str | None]:
    """Texts made up for the test: a crowd of copies of copies, pairs, repeated words and odd rows."""
    chance = random.Random(3)
    plain = lambda n: [f"w{chance.randrange(5000)}" for _ in range(n)]
    texts = [plain(150) for _ in range(30)]
    for _ in range(crowd):
        texts.append(edited(chance.choice(texts[29:]), chance.randrange(5), chance))
    texts += [edited(texts[i], 1 + i, chance) for i in range(10)]
    texts += [["again"] * 100, ["again"] * 110, ["again"] * 300, ["a", "b"], ["a", "b"]]
    return [None, None, "", " \n", *map(" ".join, texts)]


def test_signatures_estimate_weighted_similarity():
    texts = ["x " * n + "a b c d e f g h " * m for n in (5, 20, 60) for m in (1, 3, 9)]
    (block,) = blocks(pa.array(texts))
    found = signatures(len(texts), *shingles(block))
    wrong = [np.mean(found[i] == found[j]) - overlap(texts[i], texts[j]) for i in range(len(texts)) for j in range(i)]
    assert abs(np.mean(wrong)) < 0.03 and max(map(abs, wrong)) < 0.17


def test_classes_match_a_comparison_of_all_pairs(spark):
    texts = made_texts(60)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, bag int")
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    expected = list(range(len(texts)))
    for i, a in enumerate(texts):
        for j in range(i):
            if a is not None and texts[j] is not None and (a.split() == texts[j].split() or overlap(a, texts[j]) >= 0.8):
                old, new = max(expected[i], expected[j]), min(expected[i], expected[j])
                expected = [new if x == old else x for x in expected]
    assert found == dict(enumerate(expected))


def test_barely_similar_texts_of_a_bucket_are_compared(spark):
    chance = random.Random(5)
    texts = []
    while len(texts) < 600:  # made-up pairs, each 0.8 alike or little more
        a = [f"w{chance.randrange(5000)}" for _ in range(150)]
        b = edited(a, 3, chance)
        if 0.8 <= overlap(" ".join(a), " ".join(b)) < 0.83:
            texts += [" ".join(a), " ".join(b)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    rows = bag_table(docs, "id", "text").join(docs, "id").cache()
    key = F.floor(F.col("id") / 2)
    members = rows.select("bag", "sketch", key.alias("bucket"), F.array(key).alias("bands"), "id", F.col("bag").alias("component"))
    members = members.withColumn("main", F.lit(b"another")).join(shared_shingles(bags_of(rows)), "bag")
    assert remaining_pairs(members).count() == len(texts) // 2


def test_repeated_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (1, "other words"), (None, "a b c d e f"), (None, None)], "doc_id long, text string")
    assert sorted(str(r.class_id) for r in near_duplicate_classes(docs).collect()) == ["1", "1", "1", "1", "None"]
    assert near_duplicate_classes(docs.limit(0)).count() == 0


def test_one_row_of_each_class_stays(spark):
    same, near = " ".join(f"w{i}" for i in range(100)), " ".join(f"w{i}" for i in range(1, 101))
    rows = [(1, same), (1, same), (1, "other words"), (1, None), (1, None), (2, near), (None, same), (None, None), (3, ""), (4, " ")]
    docs = spark.createDataFrame([(i, t, 0, 0, 0, 0) for i, t in rows], "doc_id long, text string, text_key int, id_key int, row int, class_id int")
    found = first_of_each_class(docs)
    assert found.columns == docs.columns
    expected = [(1, same), (1, "other words"), (1, None), (None, None), (3, "")]
    assert sorted(map(str, ((r.doc_id, r.text) for r in found.collect()))) == sorted(map(str, expected))
