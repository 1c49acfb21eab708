import random

from hourtally.llm.decontaminate import SEGMENT, ItemIndex, Pattern, allowed_edits, find_items, normalize


def _distance(item, text):
    """Least edits of ``item`` to any part of ``text``, by the usual table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(text, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return min(row)


def _edited(rng, text, edits):
    for _ in range(edits):
        at = rng.randrange(len(text))
        text = rng.choice((text[:at] + text[at + 1:], text[:at] + rng.choice("abcdefgh") + text[at:],
                           text[:at] + rng.choice("abcdefgh") + text[at + 1:]))
    return text


def _prose(rng, words):
    return " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(1, 9))) for _ in range(words))


def test_distance_matches_the_table():
    rng = random.Random(1)
    for _ in range(60):
        item = "".join(rng.choices("abc ", k=rng.randint(1, 90)))
        text = "".join(rng.choices("abc ", k=rng.randint(0, 60))) + _edited(rng, item + "a", 4)
        assert Pattern(item).distance(text) == _distance(item, text)


def test_recall_and_precision_with_edits(spark):
    rng = random.Random(2)
    items = [(i, _prose(rng, rng.randint(15, 70))) for i in range(40)]
    docs, want = [], set()
    for doc in range(400):
        item, text = items[doc % 40]
        edits = rng.randint(0, allowed_edits(len(text), 0.08))
        docs.append((doc, f"{_prose(rng, rng.randint(0, 200))}\n{_edited(rng, text, edits)} {_prose(rng, 50)}"))
        want.add((doc, item))
    docs += [(i, _prose(rng, 300)) for i in range(400, 600)]
    found = {(r.doc_id, r.item_id): r.edits for r in
             find_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert len(want & found.keys()) >= 0.95 * len(want)
    texts = dict(docs)
    for (doc, item), edits in found.items():
        assert edits <= allowed_edits(len(items[item][1]), 0.08)
        assert edits >= _distance(normalize(items[item][1]), normalize(texts[doc]))
    assert not {d for d, _ in found} & set(range(400, 600))


def test_odd_rows(spark):
    item = "Where does the river\n\nmeet the sea on a cold morning?"
    docs = [(1, f"intro {item.upper()} outro", 1), (1, f"intro {item.upper()} outro", 1), (2, None, 2), (3, "", 3), (None, item, 4),
            (5, "word " * 300_000 + item + " word" * 300_000, 5), (6, "日本語のテキスト " * 50, 6), (7, "tiny", 7)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(9, item), (9, item), (8, "tiny"), (7, None), (6, ""), (5, "日本語のテキスト 日本語のテキスト")],
                                  "item_id int, text string")
    got = sorted(((r.doc_id or 0, r.item_id, r.edits) for r in find_items(docs, items, block=2).collect()))
    assert got == [(0, 9, 0), (1, 9, 0), (1, 9, 0), (5, 9, 0), (6, 5, 0), (7, 8, 0)]
    assert find_items(docs.limit(0), items).count() == 0
    assert find_items(docs, items.limit(0)).count() == 0


def test_items_after_punctuation_and_without_spaces(spark):
    rng = random.Random(5)
    thai, han = ("".join(map(chr, range(low, low + 40))) for low in (0x0E01, 0x4E00))  # invented strings of letters, not sentences
    write = lambda letters, n: "".join(rng.choices(letters, k=n))
    items = [(1, write(han, 60)), (2, write(thai, 90)), (3, "which of the rivers reaches the sea first?")]
    docs = [(1, write(han, 700) + items[0][1] + write(han, 700)), (2, write(thai, 333) + items[1][1] + write(thai, 50)),
            (3, 'quiz/part-two:"' + items[2][1] + '"'), (4, write(han, 900)), (5, "see " + write(han, 9) + items[2][1])]
    found = find_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [(1, 1, 0), (2, 2, 0), (3, 3, 0), (5, 3, 0)]


def test_long_unbroken_strings_hide_nothing(spark):
    item = "which of the rivers reaches the sea first?"
    blob = "x" * 9_000
    text = ("word " * (SEGMENT // 5 + 1))[:SEGMENT - 8_000] + " " + blob  # the string crosses the first boundary
    text += (" word" * SEGMENT)[:2 * SEGMENT - len(text) - 4_000] + " " + item + " word" * SEGMENT
    across = ("word " * SEGMENT)[:SEGMENT - 20] + " " + item + " word" * 900
    docs = spark.createDataFrame([(1, text), (2, across), (3, "x" * (2 * SEGMENT + 5_000) + " " + item)], "doc_id long, text string")
    found = find_items(docs, spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [(1, 7, 0), (2, 7, 0), (3, 7, 0)]


def test_recall_of_copies_with_all_edits_allowed():
    rng = random.Random(3)
    index = ItemIndex([(i, _prose(rng, 14 + i % 60)) for i in range(200)], 0.08)
    want = [rng.randrange(200) for _ in range(1000)]
    # Not normalized again: dropping a doubled space would be one edit more than allowed.
    texts = [" ".join((_prose(rng, 40), _edited(rng, index.texts[i], index.edits[i]), _prose(rng, 40))) for i in want]
    found = index.search(texts)
    assert sum((k, i) in found for k, i in enumerate(want)) >= 0.99 * len(want)


def test_short_items_are_found_as_whole_words(spark):
    docs = [(1, "The answer\n is 42."), (2, "route 421"), (3, "café au lait"), (4, "is  42 it?"), (5, "人口統計42"), (6, "x" * 9 + " caf"), (7, None)]
    items = [(1, "42"), (2, "IS 42"), (3, "caf"), (4, "統計"), (5, "42"), (6, " ")]
    docs, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    want = [(1, 1, 0), (1, 2, 0), (1, 5, 0), (4, 1, 0), (4, 2, 0), (4, 5, 0), (5, 1, 0), (5, 4, 0), (5, 5, 0), (6, 3, 0)]
    assert sorted(map(tuple, find_items(docs, items).collect())) == want
    assert find_items(docs, items, shortest=9).isEmpty()
