"""Fixity audit of archive replicas with Merkle trees.

Each record of an archive has a digest. The records whose offsets lie in one range of bytes form
a leaf, a fixed number of neighbouring nodes form the node above, and the root stands for the
whole archive. Replicas with equal roots hold the same records at the same offsets. Where roots
differ, only the branches that differ are followed down to the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.llm.scratch import stored

#: Bytes of an archive under one leaf, and children of a node.
LEAF_BYTES, CHILDREN = 1 << 16, 16


def record_digests(records: DataFrame) -> DataFrame:
    """(archive, number, digest) of records(archive, start, record); number is the record's offset."""
    digest = F.sha2(F.coalesce(F.col("record").cast("binary"), F.lit(b"")), 256)
    return records.select(F.coalesce("archive", F.lit("")).alias("archive"), F.coalesce("start", F.lit(-1)).cast("long").alias("number"), digest.alias("digest"))


def _level_above(nodes: DataFrame, children: int) -> DataFrame:
    ordered = F.sort_array(F.collect_list(F.struct("number", "digest")))
    joined = F.array_join(F.transform(ordered, lambda x: F.concat_ws(":", x["number"].cast("string"), x["digest"])), " ")
    return nodes.groupBy("archive", F.floor(F.col("number") / children).alias("number")).agg(F.sha2(joined.cast("binary"), 256).alias("digest"))


def merkle_tree(records: DataFrame, levels: int) -> list[DataFrame]:
    """The stored levels of every archive's tree, from its records up to its top nodes."""
    tree = [stored(record_digests(records), "tree")]
    for level in range(levels):
        tree.append(stored(_level_above(tree[-1], CHILDREN if level else LEAF_BYTES), "tree"))
    return tree


def levels_for(*replicas: DataFrame) -> int:
    """How many levels above the records the longest archive needs to end in one node."""
    longest = max((r.agg(F.max("start")).first()[0] or 0) for r in replicas)
    leaves, levels = longest // LEAF_BYTES, 1
    while leaves:
        leaves, levels = leaves // CHILDREN, levels + 1
    return levels


def audit_replicas(first: DataFrame, second: DataFrame) -> DataFrame:
    """(archive, start, fault, first_digest, second_digest) for every record in which two replicas differ.

    Both hold records(archive, start, record), start being the offset in the archive; other columns
    are not read. fault is `changed`, or `only in first` or `only in second`. NULL records count
    as empty, and NULL archives and offsets as one archive without a name and as offset -1.
    Of several records at one offset each counts: if any differs, all of them are listed.
    """
    levels = levels_for(first, second)
    ours, theirs = merkle_tree(first, levels), merkle_tree(second, levels)
    suspects = None
    for level in range(levels, -1, -1):
        sides = []
        for tree, name in ((ours, "first_digest"), (theirs, "second_digest")):
            nodes = tree[level]
            if suspects is not None:
                above = F.floor(F.col("number") / (CHILDREN if level else LEAF_BYTES))
                nodes = nodes.withColumn("above", above).join(suspects, ["archive", "above"], "left_semi").drop("above")
            if not level:  # several records may claim one offset
                nodes = nodes.groupBy("archive", "number").agg(F.array_join(F.sort_array(F.collect_list("digest")), " ").alias("digest"))
            sides.append(nodes.withColumnRenamed("digest", name))
        found = sides[0].join(sides[1], ["archive", "number"], "full").where("NOT first_digest <=> second_digest")
        suspects = found.select("archive", F.col("number").alias("above"))
        if level:
            suspects = stored(suspects, "suspects")
    fault = F.when(F.col("second_digest").isNull(), "only in first").when(F.col("first_digest").isNull(), "only in second").otherwise("changed")
    return found.select("archive", F.col("number").alias("start"), fault.alias("fault"), "first_digest", "second_digest")
