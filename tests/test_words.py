from collections import Counter

from brute_force import split_tokens
from hourtally.operators import words as W
from hourtally.plans import words as PW


def test_split_rule(spark):
    # Made-up lines with irregular spacing.
    df = spark.createDataFrame([(" a  b  ",), ("",), ("   ",), ("a\tb",), (None,)], "value string")
    got = [r[0] for r in df.select(W.tokens("value")).collect()]
    assert got == [["", "a", "", "b"], [""], [], ["a\tb"], None]


def test_word_count_matches_brute_force(spark, sf001):
    values = [r[0] for r in PW.text_messages(spark, sf001).select("value").collect()]
    expected = Counter(t for v in values for t in split_tokens(v))
    got = {r["word"]: r["n"] for r in PW.word_count(spark, sf001).collect()}
    assert got == dict(expected)
    top = PW.preview_batch(spark, sf001).collect()
    want = sorted(expected.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
    assert [(r["word"], r["n"]) for r in top] == want and [r["rank"] for r in top] == list(range(1, 11))


def test_heavy_hitters_bounds(spark, sf001):
    values = [r[0] for r in PW.text_messages(spark, sf001).select("value").collect()]
    c = Counter(t for v in values for t in split_tokens(v))
    total = sum(c.values())
    got = {r["word"]: r["n_est"] for r in PW.approx_top_words(spark, sf001).collect()}
    assert {w for w, n in c.items() if n > 0.005 * total} <= set(got)
    assert all(c[w] >= 0.0025 * total and abs(n - c[w]) <= 0.0005 * total for w, n in got.items())
