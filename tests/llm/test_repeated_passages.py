"""Passages shared by documents go everywhere but where they come first; the rest of a text stays."""

import random

from cuadra.llm.repeated_passages import remove_repeated_passages


def sentence(tag: str, n: int = 8) -> str:
    return " ".join(f"{tag}{i}" for i in range(n)) + "."


def test_shared_passage_is_kept_once(spark):
    passage = " ".join(sentence(f"é p{k}") for k in range(6))
    texts = {
        1: f"{sentence('one')} {passage} {sentence('uno')}",
        2: f"{sentence('two')}\n{passage.replace('p', 'P')}\n{sentence('due')}",
        3: f"{sentence('three')} {sentence('é p0')} {sentence('tre')}",
        4: f"{sentence('four')} {passage} {sentence('vier')} {passage}",
        5: None, 6: "", 7: "Yes.", 8: "Yes.",
    }
    rows = [(i, t, "x", 0) for i, t in texts.items()] + [(1, texts[1], "x", 0), (None, "Yes.", "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string, removed int")
    out = remove_repeated_passages(docs)
    assert out.columns == ["doc_id", "text", "digest", "removed"] and out.count() == len(rows)
    found = {r.doc_id: r for r in out.collect()}
    for i in (1, 3, 5, 6, 7, 8):
        assert found[i].text == texts[i] and not found[i].removed
    assert found[2].text == f"{sentence('two')}{chr(10)}{sentence('due')}"
    assert found[4].text == f"{sentence('four')} {sentence('vier')}"
    for i in (2, 4):
        cut = [texts[i][r.start : r.start + r.size].strip().lower() for r in found[i].removed]
        assert cut == [passage] * len(cut) and cut


def test_passage_inside_longer_lines(spark):
    """Made-up texts: a passage without a mark at its ends, after short phrases, and without any space."""
    chance = random.Random(2)
    plain = lambda n: " ".join(f"w{chance.randrange(10**6)}" for _ in range(n))
    signs = lambda n: "".join(chr(chance.randrange(0x4E00, 0x9000)) for _ in range(n))
    marked = f"Oh, no, {plain(80)}"
    for passage, rest, gap in ((plain(80), plain, " "), (marked, plain, " "), (signs(400), signs, "")):
        texts = [gap.join([rest(25 + i), passage, rest(30)]) for i in range(4)]
        found = remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
        for r in found:
            at = texts[r.doc_id].index(passage)
            assert all(at - 1 <= x.start and x.start + x.size <= at + len(passage) + 1 for x in r.removed)
            assert sum(x.size for x in r.removed) >= 0.6 * len(passage) * (r.doc_id > 0)
            assert r.doc_id or not r.removed


def test_texts_that_share_an_id(spark):
    """Of a passage in different texts of one id, or of none, one stays; rows of one id and text are one document."""
    passage = " ".join(sentence(f"p{k}") for k in range(6))
    for i in (7, None):
        texts = [f"{sentence(tag)} {passage} {sentence(tag + 'x')}" for tag in "abcc"]
        docs = spark.createDataFrame([(i, t, 0, 0, 0) for t in texts], "doc_id long, text string, _removed int, id int, text_key int")
        found = remove_repeated_passages(docs).collect()
        whole = {r.text for r in found if passage in r.text}
        assert len(found) == 4 and len(whole) == 1
        assert all(bool(r.removed) == (passage not in r.text) for r in found)
    docs = spark.createDataFrame([(None, texts[0]), (5, texts[1])], "doc_id long, text string")
    assert [r.doc_id for r in remove_repeated_passages(docs).collect() if not r.removed] == [5]


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
