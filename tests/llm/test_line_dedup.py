from hourtally.llm.line_dedup import drop_repeated_lines
from hourtally.llm.queries import repeated_lines
from tests.llm.plain import kept_lines

SHARED = "this line of forty characters or more stays once"


def test_matches_plain_rules(spark, sf0001, odd):
    for folder in (sf0001, odd):
        docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
        got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in repeated_lines(spark, folder).collect()}
        assert got == kept_lines(docs)


def test_odd_rows(spark):
    short, wide = "x" * 39, "é" * 39  # 39 characters, the latter in 78 bytes
    rows = [(i, f"own {i}\n  {SHARED.upper()}\t\r\n{short}\n{wide}\n{SHARED}", f"extra {i}") for i in range(1, 6)]
    rows += [(6, None, None), (7, "", None), (8, "\n\n", None), (None, SHARED, None), (None, SHARED, None), (5, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines string")
    out = {(r.doc.doc_id, r.doc.text): r for r in drop_repeated_lines(docs).collect()}
    assert len(out) == len(rows) - 1  # the two rows without an id are alike
    for i in range(1, 5):
        r = out[i, rows[i - 1][1]]
        assert (r.text, r.n_lines, r.n_dropped, r.doc.n_lines) == (f"own {i}\n{short}\n{wide}", 5, 2, f"extra {i}")
    assert out[5, rows[4][1]].n_dropped == 0
    assert (out[6, None].text, out[6, None].n_lines) == (None, 1)
    assert (out[7, ""].text, out[7, ""].n_lines) == ("", 1)
    assert out[8, "\n\n"].n_lines == 3
    assert out[None, SHARED].text == SHARED


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
