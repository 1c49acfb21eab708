import random

from hourtally.llm.components import connected_components
from hourtally.llm.near_dup import near_duplicates
from hourtally.llm.queries import near_duplicate_groups
from tests.llm.plain import near_groups


def _groups(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_matches_all_pairs(spark, sf001, odd):
    for folder in (sf001, odd):
        docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
        out = near_duplicate_groups(spark, folder)
        assert _groups(out) == near_groups(docs, 3, 85)
        assert out.where("kept <> (doc_id = component_id)").isEmpty()


def test_chains_and_edited_copies(spark):
    """Each text of a chain is close only to its neighbours; copies of one text differ from each other."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    chain = [[word() for _ in range(200)]]
    for _ in range(12):
        nxt = list(chain[-1])
        nxt[rng.randrange(200)] = word()
        nxt[rng.randrange(200)] = word()
        chain.append(nxt)
    base = [word() for _ in range(150)]
    copies = [base]
    for _ in range(60):
        copy = list(base)
        for _ in range(2):
            copy[rng.randrange(150)] = word()
        copies.append(copy)
    texts = [" ".join(t) for t in chain + copies] + [" ".join(word() for _ in range(50)) for _ in range(20)]
    rng.shuffle(texts)
    docs = dict(enumerate(texts))
    df = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    assert _groups(near_duplicates(df, words=5, percent=80)) == near_groups(docs, 5, 80)


def test_odd_rows(spark):
    rows = [(5, "Same Text here", 1), (3, "same text HERE", 2), (9, "same text here", 3), (1, None, 4), (2, "", 5), (4, " \n\t", 6),
            (None, "same text here", 7), (7, "two words", 8), (8, "two  words", 9), (6, "é" * 50_000, 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == {5: (1, 3, False), 3: (1, 3, True), 9: (1, 3, False), 1: (0, 1, True), 2: (0, 2, True), 4: (0, 4, True),
                   None: (1, None, True), 7: (1, 7, True), 8: (1, 7, False), 6: (1, 6, True)}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(7, 7), (None, 3), (250, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(101, 141)}, **{i: 7 for i in range(200, 260)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
