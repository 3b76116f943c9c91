"""The audit finds exactly the records that a comparison of all records finds."""

from cuadra.llm import fixity

SCHEMA = "archive string, start long, record string, level int"


def test_damaged_records_are_located(spark):
    good = [(f"a{k}", i * 3000, f"record {k} {i}", 0) for k in range(4) for i in range(k * 900)]
    bad = [row for row in good if row[:2] != ("a1", 30_000)]
    bad = [(a, s, "broken" if (a, s) in {("a2", 0), ("a3", 2_697 * 1000)} else r, x) for a, s, r, x in bad] + [("a1", 9_000_000, "late", 0), ("new", 0, "x", 0)]
    found = fixity.audit_replicas(spark.createDataFrame(good, SCHEMA), spark.createDataFrame(bad, SCHEMA)).collect()
    assert sorted((r.archive, r.start, r.fault) for r in found) == [
        ("a1", 30_000, "only in first"), ("a1", 9_000_000, "only in second"), ("a2", 0, "changed"), ("a3", 2_697_000, "changed"), ("new", 0, "only in second")]


def test_odd_rows_and_empty_replicas(spark):
    odd = spark.createDataFrame([(None, None, None, 1), ("a", 0, "", 1), ("a", 0, "twice", 1), ("a", 5, "x", 1), ("a", 5, "x", 1)], SCHEMA)
    empty = odd.limit(0)
    assert fixity.audit_replicas(odd, odd).count() == 0
    assert fixity.audit_replicas(empty, empty).count() == 0
    assert {(r.archive, r.start, r.fault) for r in fixity.audit_replicas(odd, empty).collect()} == {("", -1, "only in first"), ("a", 0, "only in first"), ("a", 5, "only in first")}
