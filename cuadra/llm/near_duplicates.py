"""Near duplicates: texts whose bags of five-word shingles overlap by 0.8 or more, in classes.

1. Every text gets a BagMinHash signature. Texts with equal bags are one node from here on.
2. Nodes with an equal band of their signatures share a bucket. Each is compared with the most
   central node of its buckets, so that a crowd of copies costs one comparison for each copy.
3. Where a bucket still holds several components, the nodes outside its largest component are
   compared with all others of the bucket. Left out are pairs that can't be similar, since too
   many of their shingles stand in no other text, and those whose signatures are too far apart:
   of pairs that are just 0.8 alike, fewer than one in 1,000.
4. A comparison counts both texts' shingles and is exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadra.llm.bag_minhash import PLACES, band_keys, shingles, signatures
from cuadra.llm.components import connected_components
from cuadra.llm.scratch import stored
from cuadra.llm.spans import blocks, mix

SIMILAR = 0.8
#: A comparison of texts needs signatures that promise this similarity. The estimate varies by 0.04
#: around the similarity.
PROMISING = 0.67
#: Bits of each place of a signature that are kept to estimate a similarity.
SKETCH_BITS = 8
#: Most candidates whose keys (8 to 30 bytes each) are broadcast to find their texts.
BROADCAST_ROWS = 1_000_000


def bag_table(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, text_key, bag, sketch, bands) for each row; bag is NULL for a NULL text and equal for equal bags.

    The sketch has enough of the signature to estimate a similarity."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for block in blocks(batch.column(2)):
                text, hashed, counts = shingles(block)
                found = signatures(len(block), text, hashed, counts)
                digest = np.zeros((len(block), 2), np.uint64)
                for half in (0, 1):
                    np.add.at(digest[:, half], text, mix(hashed + np.uint64(half)) * counts.astype(np.uint64))
                part = batch.slice(done, len(block))
                known = part.column(2).is_valid().to_numpy(zero_copy_only=False)
                worded = np.isfinite(found[:, 0])
                yield pa.RecordBatch.from_arrays([
                    part.column(0), part.column(1),
                    pa.array([row.tobytes() if ok else None for row, ok in zip(digest, known, strict=True)], pa.binary()),
                    pa.array([row if ok else None for row, ok in zip(sketches(found), worded, strict=True)], pa.list_(pa.int64())),
                    pa.array([row if ok else None for row, ok in zip(band_keys(found).view(np.int64), worded, strict=True)], pa.list_(pa.int64())),
                ], ["id", "text_key", "bag", "sketch", "bands"])
                done += len(block)

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), text_col).mapInArrow(run, f"id {id_type}, text_key long, bag binary, sketch array<long>, bands array<long>")


def bags_of(texts: DataFrame) -> DataFrame:
    """(bag, shingles, counts, total) for rows of bag and text: the hashes of all shingles, ascending, how often each occurs, and all together."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for block in blocks(batch.column(1)):
                text, hashed, counts = shingles(block)
                order = np.lexsort((hashed, text))
                cuts = np.searchsorted(text[order], np.arange(1, len(block)))
                columns = [pa.array([part.tobytes() for part in np.split(x[order], cuts)], pa.binary()) for x in (hashed, counts)]
                total = pa.array(np.bincount(text, counts, len(block)).astype(np.int64))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(block)), *columns, total], ["bag", "shingles", "counts", "total"])
                done += len(block)

    return texts.select("bag", "text").mapInArrow(run, "bag binary, shingles binary, counts binary, total long")


def shared_shingles(bags: DataFrame) -> DataFrame:
    """(bag, total, shared): how many shingles each text has, and how many of them some other text of the table has too."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                hashed, counts = ([np.frombuffer(x, np.int64) for x in part.column(i).to_pylist()] for i in (1, 2))
                rows = pa.array(np.repeat(np.arange(len(hashed)), [len(x) for x in hashed]))
                yield pa.RecordBatch.from_arrays([part.column(0).take(rows), pa.array(np.concatenate(hashed)), pa.array(np.concatenate(counts))], ["bag", "shingle", "n"])

    held = bags.select("bag", "shingles", "counts").mapInArrow(run, "bag binary, shingle long, n long")
    single = held.groupBy("shingle").agg(F.min("bag").alias("bag"), F.max("bag").alias("last"), F.sum("n").alias("n")).where("bag = last")
    own = single.groupBy("bag").agg(F.sum("n").alias("own"))
    return bags.select("bag", "total").join(own, "bag", "left").select("bag", "total", (F.col("total") - F.coalesce("own", F.lit(0))).alias("shared"))


def overlap(a: tuple[bytes, bytes], b: tuple[bytes, bytes]) -> float:
    """The weighted Jaccard similarity of two bags, each the shingles and counts of bags_of."""
    (left, n), (right, m) = ((np.frombuffer(hashed, np.uint64), np.frombuffer(counts, np.int64)) for hashed, counts in (a, b))
    if not len(left) or not len(right):
        return 0.0
    place = np.minimum(np.searchsorted(right, left), len(right) - 1)
    shared = int(np.minimum(n, m[place])[right[place] == left].sum())
    return shared / (int(n.sum()) + int(m.sum()) - shared)


def compare(pairs: DataFrame, bags: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts are similar."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = (batch.column(i).to_pylist() for i in range(2, 6))
            alike = [overlap((a, n), (b, m)) >= SIMILAR for a, n, b, m in zip(*sides, strict=True)]
            yield batch.select([0, 1]).filter(pa.array(alike, pa.bool_()))

    for side in ("a", "b"):
        pairs = pairs.join(bags.select(F.col("bag").alias(side), F.col("shingles").alias(f"shingles_{side}"), F.col("counts").alias(f"counts_{side}")), side)
    return pairs.select("a", "b", "shingles_a", "counts_a", "shingles_b", "counts_b").mapInArrow(run, "a binary, b binary")


def sketches(found: np.ndarray) -> np.ndarray:
    """A few bits of each place of the signatures, packed into 64-bit integers."""
    bits = (found.view(np.uint32)[:, :, None] >> np.arange(SKETCH_BITS, dtype=np.uint32)) & 1
    packed = np.packbits(bits.reshape(len(found), -1).astype(np.uint8), axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.int64)


def _promise(a: str, b: str, similarity: float) -> Column:
    """Whether two sketches agree in as many bits as those of texts of this similarity do on average."""
    words = range(-(-PLACES * SKETCH_BITS // 64))
    apart = " + ".join(f"bit_count({a}[{i}] ^ {b}[{i}])" for i in words)
    return F.expr(apart) <= (1 - similarity) * PLACES * SKETCH_BITS / 2


def _pair(one: Column, other: Column) -> list[Column]:
    return [F.least(one, other).alias("a"), F.greatest(one, other).alias("b")]


def remaining_pairs(members: DataFrame) -> DataFrame:
    """The pairs (a, b) of different components that may be similar, from the members of buckets that hold several.

    members has bucket, bag, sketch, bands, component, the bucket's main component, and total and
    shared of shared_shingles. Two texts have at most the smaller of their shared counts in common.
    """
    stray, other = members.where("component <> main").alias("s"), members.alias("o")
    apart = F.expr("s.bucket = o.bucket AND s.component <> o.component AND (o.component = o.main OR s.bag < o.bag)")
    once = F.expr("array_intersect(s.bands, o.bands)[0] = s.bucket")  # in the first bucket that both share
    common = F.least("s.shared", "o.shared")
    possible = common / (F.col("s.total") + F.col("o.total") - common) >= SIMILAR
    return stray.join(other, apart & possible & _promise("s.sketch", "o.sketch", PROMISING) & once).select(*_pair(F.col("s.bag"), F.col("o.bag"))).distinct()


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text_key, class_id, class_key) for each row of docs.

    The keys are 64-bit hashes of texts. class_id and class_key are those of the first text of the
    class, by id and then by key. Together they name the class, so that unrelated texts under one id
    stay apart. Equal texts are in one class, those without a word too. NULL texts of one id are a
    class of their own. A NULL id comes last.
    Classes are transitive: every text is similar to some other of its class, not to all.
    """
    rows = stored(bag_table(docs, id_col, text_col), "signatures")
    nodes = rows.where("bands IS NOT NULL").groupBy("bag").agg(F.min(F.struct("id", "text_key")).alias("sample"), F.first("sketch").alias("sketch"), F.first("bands").alias("bands"))
    member = nodes.select("bag", F.explode("bands").alias("bucket"))
    sizes = member.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = stored(member.join(sizes, "bucket").join(nodes.select("bag", "sketch", "sample", "bands"), "bag"), "buckets")

    wanted = members.select("bag", "sample.*").distinct()
    wanted = F.broadcast(wanted) if wanted.count() <= BROADCAST_ROWS else wanted
    sources = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key"))
    same = sources["id"].eqNullSafe(wanted["id"]) & (sources["text_key"] == wanted["text_key"])
    bags = stored(bags_of(sources.join(wanted, same)).dropDuplicates(["bag"]), "bags")

    central = members.groupBy("bag").agg(F.sum("size").alias("weight"))
    leaders = members.join(central, "bag").groupBy("bucket").agg(F.max(F.struct("weight", "bag", "sketch")).alias("leader"))
    stars = members.join(leaders, "bucket").where(F.expr("bag <> leader.bag") & _promise("sketch", "leader.sketch", PROMISING))
    links = stored(compare(stars.select(*_pair(F.col("bag"), F.col("leader.bag"))).distinct(), bags), "similar")

    placed = members.join(connected_components(links), members["bag"] == F.col("node"), "left").select("bucket", "bag", "sketch", "bands", F.coalesce("component", "bag").alias("component"))
    parts = placed.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("main"), F.count(F.lit(1)).alias("parts")).where("parts > 1")
    open_buckets = stored(placed.join(parts, "bucket").select("bucket", "bag", "sketch", "bands", "component", F.col("main.component").alias("main")), "open")
    texts = stored(shared_shingles(bags.join(open_buckets.select("bag").distinct(), "bag", "left_semi")), "shared")
    rest = remaining_pairs(open_buckets.join(texts, "bag"))
    links = links.unionAll(stored(compare(rest, bags), "similar"))

    classes = connected_components(links)
    found = rows.join(classes, rows["bag"] == classes["node"], "left").select("id", "text_key", F.coalesce("component", "bag").alias("class"))
    least = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_key"))
    first = stored(found.where("class IS NOT NULL").groupBy("class").agg(least.alias("first")), "classes")  # a large class can then be split
    own = F.col("first").isNull()
    return found.join(first, "class", "left").select(
        F.col("id").alias(id_col), "text_key",
        F.when(own, F.col("id")).otherwise(F.col("first.id")).alias("class_id"),
        F.when(own, F.col("text_key")).otherwise(F.col("first.text_key")).alias("class_key"),
    )


def first_of_each_class(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """docs without the rows that repeat or nearly repeat another: the first text of each class stays, once.

    Of rows that are equal in id and text any one stays. All columns are kept, whatever their names.
    """
    classes = near_duplicate_classes(docs, id_col, text_col)
    first = classes.where(F.col(id_col).eqNullSafe(F.col("class_id")) & (F.col("text_key") == F.col("class_key")))
    first = first.select(F.xxhash64(id_col).alias("id_key"), "text_key").distinct()
    rows = docs.select(F.xxhash64(id_col).alias("id_key"), F.xxhash64(text_col).alias("text_key"), F.struct("*").alias("row"))
    return rows.join(first, ["id_key", "text_key"], "left_semi").dropDuplicates(["id_key", "text_key"]).select("row.*")
