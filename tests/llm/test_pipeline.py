import corpus_pipeline as pipeline


def _docs(spark, texts, **extra):
    rows = [(i, text, "en", "s", len(text or ""), *extra.values()) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long" + "".join(f", {c} string" for c in extra))


def test_line_stage_drops_documents_that_only_repeat(spark):
    line = "this notice stands at the end of every one of these pages"
    docs = _docs(spark, [f"{line}\n\n"] * 6 + [f"own words {i}\n{line}" for i in range(3)] + [None, "", "\n"])
    kept = {r.doc_id: (r.text, r.n_chars) for r in pipeline.drop_lines(spark, docs, "").collect()}
    assert kept == {6: ("own words 0", 11), 7: ("own words 1", 11), 8: (f"own words 2\n{line}", 12 + len(line)), 9: (None, 0), 10: ("", 0), 11: ("\n", 1)}


def test_near_duplicate_stage_keeps_one_of_each_group(spark):
    words = " ".join(f"w{i}" for i in range(60))
    docs = _docs(spark, [words, words.upper(), words + " more", "something else", None])
    assert sorted(r.doc_id for r in pipeline.drop_near_duplicates(spark, docs, "").collect()) == [0, 3, 4]


def test_mixing_stage_with_clashing_columns(spark):
    docs = _docs(spark, ["a b c"] * 20, epoch="mine", domain="mine")
    out = pipeline.mix(spark, docs, "")
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "domain", "epoch"]
    assert {r.doc_id for r in out.collect()} == set(range(20))


def test_whole_run_keeps_clean_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    out = pipeline.run(spark, odd)
    assert set(docs.columns) < set(out.columns)
    assert out.join(docs, "doc_id", "left_anti").isEmpty()
    assert out.select("doc_id").distinct().count() > docs.count() / 2
