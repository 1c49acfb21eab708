import random

import numpy as np

from hourtally.llm import links
from hourtally.llm.jaccard_join import join_similar, signatures
from hourtally.llm.near_dup import near_duplicates
from hourtally.llm.queries import similar_documents
from tests.llm.plain import near_groups


def _groups(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_similar_sets_always_share_a_signature():
    rng = np.random.default_rng(2)
    for percent in (80, 90, 100):
        for size in (1, 5, 9, 10, 17, 60, 400, 3000):
            for _ in range(20):
                base = np.unique(rng.integers(0, 2**64 - 1, size, dtype=np.uint64))
                gone = rng.integers(0, size * (100 - percent) // 100 + 1)
                room = int(size * (100 / percent - 1) - gone * 100 / percent)
                other = np.unique(np.concatenate([rng.permutation(base)[gone:], rng.integers(0, 2**64 - 1, max(0, room), dtype=np.uint64)]))
                joint = len(np.intersect1d(base, other))
                assert 100 * joint >= percent * (len(base) + len(other) - joint)
                if joint < max(len(base), len(other)):
                    assert len(np.intersect1d(signatures(base, percent), signatures(other, percent)))


def test_join_matches_all_pairs(spark, sf001, odd):
    for folder in (sf001, odd):
        docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
        assert _groups(similar_documents(spark, folder)) == near_groups(docs, 3, 90)


def _clusters(size, rng):
    """Edited copies of two texts that are themselves too different to be linked, but share most of their words."""
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    first = [word() for _ in range(150)]
    second = [word() if i % 15 == 0 else w for i, w in enumerate(first)]
    out = []
    for base in (first, second):
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.randrange(6)):
                copy[rng.randrange(150)] = word()
            out.append(" ".join(copy))
    return dict(enumerate(out))


def test_comparisons_grow_in_proportion(spark, monkeypatch):
    compared = []
    compare = links.compare_with_hubs

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return compare(pairs, *rest)

    monkeypatch.setattr(links, "compare_with_hubs", counted)
    for find, sizes in ((near_duplicates, (150, 300)), (join_similar, (150,))):
        totals = []
        for size in sizes:
            docs = _clusters(size, random.Random(6))
            compared.clear()
            got = _groups(find(spark.createDataFrame(list(docs.items()), "doc_id long, text string")))
            assert got == near_groups(docs, 5, 80)
            assert compared[-1] < size  # pairs that no hub could settle
            totals.append(sum(compared))
        assert totals[-1] < 2.5 * totals[0]


def test_hubs_that_link_few_are_not_searched(spark, monkeypatch):
    """Copies edited too much to be linked with their original are as far from each other."""
    searched = []
    search = links._other_pairs

    def counted(compared, *rest):
        searched.append((compared.count(), compared.where("linked").count()))
        return search(compared, *rest)

    monkeypatch.setattr(links, "_other_pairs", counted)
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    original = [word() for _ in range(150)]
    docs = {0: " ".join(original)}
    for i in range(1, 60):
        copy = list(original)
        for at in rng.sample(range(150), i % 5):
            copy[at] = word()
        docs[i] = " ".join(copy)
    assert _groups(join_similar(spark.createDataFrame(list(docs.items()), "doc_id long, text string"))) == near_groups(docs, 5, 80)
    assert searched and all(linked >= links.WORTHWHILE * n for n, linked in searched)


def test_odd_rows(spark):
    rows = [(5, "Same Text here", 1), (3, "same text HERE", 2), (1, None, 4), (2, "", 5), (4, " \n\t", 6), (None, "same text here", 7),
            (7, "two words", 8), (8, "two  words", 9), (6, "é" * 50_000, 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    assert _groups(join_similar(docs)) == {5: (1, 3), 3: (1, 3), 1: (0, 1), 2: (0, 2), 4: (0, 4), None: (1, None), 7: (1, 7), 8: (1, 7), 6: (1, 6)}
    assert join_similar(docs.limit(0)).count() == 0
