from datetime import datetime, timedelta

from pyspark.sql import functions as F

from hourtally.llm.mixing import count_tokens, mix_sources
from hourtally.llm.revisits import canonical_url, resolve_revisits


def test_shortages_go_to_siblings_first(spark):
    """Domain a holds en (s1 scarce, s2 rich) and de; domain b is rich. Every text has ten words."""
    sizes = {("a", "en", "s1"): 10, ("a", "en", "s2"): 400, ("a", "de", "s3"): 400, ("b", "en", "s4"): 800, ("b", None, "s5"): 5}
    rows = [(f"{d}{la}{s}{i}", " ".join(["word"] * 10), la, s, d, i) for (d, la, s), n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, lang string, source string, domain string, epoch int")
    out = mix_sources(docs, F.col("domain"), {"lang": {"en": 3.0}}, total_tokens=4000, max_epochs=2)
    got = {(r.domain, r.lang, r.source): r.n for r in out.groupBy("domain", "doc.lang", "doc.source").agg(F.sum("n_tokens").alias("n")).collect()}
    # a: 2000, of which en 1500 (s1 twice = 200, s2 the rest) and de 500; b: en takes what the scarce null language can't.
    want = {("a", "en", "s1"): 200, ("a", "en", "s2"): 1300, ("a", "de", "s3"): 500, ("b", "en", "s4"): 1900, ("b", None, "s5"): 100}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) <= 10 for k in want)
    assert out.groupBy("doc.doc_id", "epoch").count().where("count > 1").isEmpty()
    assert mix_sources(docs.limit(0), F.col("domain")).count() == 0


def test_shares_of_unused_branches_go_to_others(spark):
    """Language xx has weight 0, so domain a can use little of its half and domain b gets the rest."""
    sizes = {("a", "en"): 2, ("a", "xx"): 400, ("b", "en"): 400}
    rows = [(f"{d}{la}{i}", "word " * 10, la, "s", d) for (d, la), n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, lang string, source string, domain string")
    out = mix_sources(docs, F.col("domain"), {"lang": {"xx": 0.0}}, total_tokens=2000, max_epochs=1)
    got = {r.domain: r.n for r in out.groupBy("domain").agg(F.sum("n_tokens").alias("n")).collect()}
    assert got == {"a": 20, "b": 1980}


def test_tokens_of_unspaced_scripts(spark):
    texts = [("two words",), ("今天天气很好",), ("新 news はい é",), (None,), (" ",)]
    assert [r[0] for r in spark.createDataFrame(texts, "t string").select(count_tokens(F.col("t"))).collect()] == [2, 6, 5, 0, 0]


def test_canonical_urls(spark):
    urls = ["HTTP://User@WWW.Example.com:80/a/B?b=2&a=1#top", "https://example.com/a/B?a=1&b=2", "http://example.com", "not a url", None,
            "http://example.com:8080/"]
    got = [r[0] for r in spark.createDataFrame([(u,) for u in urls], "u string").select(canonical_url(F.col("u"))).collect()]
    assert got == ["example.com/a/B?a=1&b=2"] * 2 + ["example.com/", "not a url", None, "example.com:8080/"]


def test_revisits_match_a_walk_in_time(spark):
    start = datetime(2026, 1, 1)
    rows = []
    for i in range(600):  # one address has most captures; every fifth is a full response; some share an instant
        url = "http://hot.example/" if i % 4 else f"http://cold{i % 12}.example/"
        rows.append((i, url, start + timedelta(seconds=i // 2), "response" if i % 5 == 0 else "revisit",
                     {"ETag": f"v{i // 100}", "Date": str(i), "Server": f"s{i}"}))
    rows += [(900, None, None, "revisit", None), (901, "http://hot.example/", start - timedelta(1), "revisit", {})]
    out = {r.capture_id: r for r in resolve_revisits(spark.createDataFrame(
        rows, "capture_id int, url string, captured_at timestamp, kind string, headers map<string,string>")).collect()}
    assert out.keys() == {r[0] for r in rows if r[3] == "revisit"}
    for i, url, at, kind, headers in rows[:600]:
        if kind == "revisit":
            past = [r for r in rows[:600] if r[3] == "response" and r[1] == url and r[2] < at]
            last = max(past, key=lambda r: (r[2], r[0]), default=None)
            want = "no_response" if not last else "resolved" if last[4]["ETag"] == headers["ETag"] else "changed"
            assert out[i].outcome == want
            if want == "resolved":
                assert out[i].response_id == last[0]
                assert out[i].headers == {"etag": headers["ETag"], "date": str(i), "server": f"s{last[0]}"}
    assert out[900].outcome == out[901].outcome == "no_response"
