"""Finds benchmark items inside documents, with small edits allowed.

Windows of an item's size at every word of a text, or at every character in
scripts written without spaces, are embedded by random walks (CGK): equal strings walk alike, and strings a few edits apart fall back into step,
so edit distance turns into few differing places. Hashing a handful of places,
many times over, finds likely items, and an exact edit distance confirms them.

Before that, a window is dropped if it holds too few of the short character runs
that items consist of. An edit breaks only as many runs as a run is long, so this
loses no match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from unicodedata import category, name

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourtally.llm.words import mix

RUN = 9  # characters of a run
SEGMENT = 1 << 20  # characters of a text that are worked on at once
# Enough to find 99% of the copies that have all the edits allowed; four walks find 97%.
WALKS, HASHES, PLACES = 6, 15, 5
BATCH = 20_000  # windows that are embedded at once
# First words of the names of characters in scripts that put no spaces between words.
UNSPACED = ("CJK", "IDEOGRAPHIC", "HIRAGANA", "KATAKANA", "KATAKANA-HIRAGANA", "HALFWIDTH", "FULLWIDTH", "BOPOMOFO", "YI", "TANGUT", "NUSHU",
            "THAI", "LAO", "KHMER", "MYANMAR", "TIBETAN", "TAI", "NEW", "JAVANESE", "BALINESE")


def normalize(text: str | None) -> str:
    """Lower case with single spaces."""
    return " ".join((text or "").lower().split())


def _codes(text: str) -> np.ndarray:
    """One byte per character; different characters may share one, equal ones never differ."""
    try:
        return np.frombuffer(text.encode("latin-1"), dtype=np.uint8)
    except UnicodeEncodeError:
        return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint8)


@lru_cache(maxsize=1)
def _spaced_letters() -> np.ndarray:
    """Whether a code point is part of a word in a script with spaces; the last entry stands for all higher ones."""
    letters = np.zeros(0x20000, dtype=bool)
    for point in range(len(letters) - 1):
        char = chr(point)
        letters[point] = category(char)[0] in "LMN" and name(char, "").split(" ")[0] not in UNSPACED
    return letters


def _word_starts(text: str, places: np.ndarray) -> np.ndarray:
    """The ``places`` where a match may start: anywhere but at a space or inside a word of a script with spaces."""
    if text.isascii():
        points = np.frombuffer(text.encode("latin-1"), dtype=np.uint8)
    else:
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    letters, here = _spaced_letters(), points[places]
    inside = letters.take(here, mode="clip") & letters.take(points[places - 1], mode="clip") & (places > 0)
    return places[(here != 32) & ~inside]


def allowed_edits(length: int, rate: float) -> int:
    """Edits allowed in an item; short items allow fewer, so that one run stays whole."""
    return max(0, min(int(rate * length), (length - RUN) // RUN))


def _runs(codes: np.ndarray, bits: int) -> np.ndarray:
    """A hash of ``bits`` bits for each run of RUN bytes."""
    if len(codes) < RUN:
        return np.zeros(0, dtype=np.int64)
    eight = np.ndarray(len(codes) - 7, dtype="<u8", buffer=np.ascontiguousarray(codes).data, strides=(1,))
    h = eight[:-1] * np.uint64(0x9E3779B97F4A7C15)
    h ^= eight[1:] * np.uint64(0xC2B2AE3D27D4EB4F)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return (h >> np.uint64(64 - bits)).view(np.int64)


class Pattern:
    """Least edit distance of an item to any part of a text, by bit-parallel columns."""

    def __init__(self, item: str):
        self.size, self.masks = len(item), {}
        for i, c in enumerate(item):
            self.masks[c] = self.masks.get(c, 0) | 1 << i

    def distance(self, text: str) -> int:
        full, top = (1 << self.size) - 1, 1 << (self.size - 1)
        plus, minus, now = full, 0, self.size
        best = now
        for c in text:
            equal = self.masks.get(c, 0)
            diagonal = (((equal & plus) + plus) ^ plus) | equal | minus
            up, down = minus | ~(diagonal | plus) & full, plus & diagonal
            now += bool(up & top) - bool(down & top)
            best = min(best, now)
            up, down = up << 1 & full, down << 1 & full
            plus, minus = down | ~(diagonal | up) & full, up & diagonal
        return best


@dataclass
class SizeClass:
    """Items of similar length, which share window size, run count and hash tables."""

    items: list[int]
    size: int  # characters that are embedded
    reach: int  # characters that a match may span
    runs: int  # runs that a match holds at least
    tables: list[tuple[np.ndarray, np.ndarray]]  # per hash: ascending values, item numbers


class ItemIndex:
    """Benchmark items prepared for the search; sent to every task."""

    def __init__(self, items: list[tuple[object, str]], edit_rate: float):
        items = sorted(((key, normalize(text)) for key, text in items), key=lambda x: (len(x[1]), str(x[0])))
        short, items = [x for x in items if 0 < len(x[1]) < RUN], [x for x in items if len(x[1]) >= RUN]
        self.keys, self.texts = [k for k, _ in items + short], [t for _, t in items]
        numbers: dict[str, list[int]] = {}
        for number, (_, text) in enumerate(short, len(items)):
            numbers.setdefault(text, []).append(number)
        self.short = ahocorasick.Automaton()
        for text, same in numbers.items():
            self.short.add_word(text, (len(text), same))
        self.short.make_automaton()
        self.edits = [allowed_edits(len(t), edit_rate) for t in self.texts]
        codes = [_codes(t) for t in self.texts]
        self.bits = min(24, max(16, 5 + sum(map(len, codes)).bit_length()))
        self.known = np.zeros(1 << self.bits, dtype=bool)
        self.runs = [np.unique(_runs(c, self.bits)) for c in codes]
        for runs in self.runs:
            self.known[runs] = True
        rng = np.random.default_rng(17)
        longest = max(map(len, codes), default=0)
        self.steps = rng.integers(0, 2, (WALKS, 2 * longest + 1, 256), dtype=np.uint8)
        self.classes: list[SizeClass] = []
        at = 0
        while at < len(items):
            size = len(codes[at])
            end = next((i for i in range(at, len(items)) if len(codes[i]) > 1.2 * size), len(items))
            group = list(range(at, end))
            one = SizeClass(group, size, max(len(codes[i]) + self.edits[i] for i in group),
                            min(len(codes[i]) - RUN + 1 - RUN * self.edits[i] for i in group), [])
            windows = np.stack([codes[i][:size] for i in group])
            for values in self.hashes(windows):
                order = np.argsort(values, kind="stable")
                one.tables.append((values[order], np.array(group)[order]))
            self.classes.append(one)
            at = end
        self.reach = max((c.reach for c in self.classes), default=0)
        self.patterns: dict[int, Pattern] = {}

    def hashes(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """WALKS * HASHES hash values for each row of ``windows``."""
        n, size = windows.shape
        # Places are drawn from the first steps of a walk, which cross most of the
        # window. A step moves on by one character at most, so rows padded to the
        # number of steps are never left.
        steps = int(1.7 * size)
        flat = np.pad(windows, ((0, 0), (0, steps - size))).reshape(-1)
        for walk in range(WALKS):
            places = np.random.default_rng([size, walk]).integers(0, steps, (HASHES, PLACES))
            wanted = {int(p): None for p in places.flat}
            at = np.arange(n) * steps
            for step in range(max(wanted) + 1):
                seen = flat.take(at)
                if step in wanted:
                    wanted[step] = seen
                at += self.steps[walk, step].take(seen)
            for row in places:
                h = np.zeros(n, dtype=np.uint64)
                for p in row:
                    h = h * np.uint64(257) + wanted[int(p)]
                yield mix(h)

    def windows(self, text: str) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(class number, starts, windows) that hold enough known runs."""
        codes = _codes(text)
        if len(codes) < RUN or not self.classes:
            return
        seen = np.zeros(len(codes) + 1, dtype=np.int32)
        runs = _runs(codes, self.bits)
        np.cumsum(self.known.take(runs), out=seen[1:len(runs) + 1], dtype=np.int32)
        seen[len(runs) + 1:] = seen[len(runs)]
        least = min(c.runs for c in self.classes)
        if seen[-1] < least:
            return
        # Most places hold too few runs even for the longest reach and the easiest items.
        span = min(max(1, self.reach - RUN + 1), len(codes))
        held = np.empty(len(codes), dtype=np.int32)
        np.subtract(seen[span:], seen[:-span], out=held[:len(seen) - span])
        np.subtract(seen[-1], seen[len(seen) - span:-1], out=held[len(seen) - span:])
        starts = np.flatnonzero(held >= least)
        if len(starts):
            starts = _word_starts(text, starts)
        padded = None
        for number, c in enumerate(self.classes):
            held = seen[np.minimum(starts + max(1, c.reach - RUN + 1), len(codes))] - seen[starts]
            some = starts[held >= c.runs]
            for at in range(0, len(some), BATCH):
                if padded is None:
                    padded = np.concatenate((codes, np.zeros(self.reach, dtype=np.uint8)))
                part = some[at:at + BATCH]
                yield number, part, np.lib.stride_tricks.sliding_window_view(padded, c.size)[part]

    def short_items(self, text: str) -> set[int]:
        """Items under RUN characters that the text holds as whole words, or anywhere between letters of unspaced scripts."""
        found: set[int] = set()
        if not len(self.short):
            return found
        letters = _spaced_letters()
        joined = lambda at: 0 < at < len(text) and all(letters[min(ord(c), len(letters) - 1)] for c in text[at - 1:at + 1])
        for last, (size, numbers) in self.short.iter(text):
            if numbers[0] not in found and not joined(last + 1) and not joined(last + 1 - size):
                found.update(numbers)
        return found

    def search(self, texts: list[str]) -> dict[tuple[int, int], int]:
        """{(text number, item number): edits} for every item found."""
        waiting: dict[int, list] = {}
        sizes: dict[int, int] = {}
        likely = set()
        for i, text in enumerate(texts):
            for number, starts, windows in self.windows(text):
                waiting.setdefault(number, []).append((np.full(len(starts), i), starts, windows))
                sizes[number] = sizes.get(number, 0) + len(starts)
                if sizes[number] > BATCH:
                    likely |= self._look_up(number, waiting.pop(number))
                    sizes[number] = 0
        for number, rows in waiting.items():
            likely |= self._look_up(number, rows)
        found = {(i, item): 0 for i, item in {(i, item) for i, _, item in likely} if self.texts[item] in texts[i]}
        for i, item, first, last in self._stretches(likely):
            if found.get((i, item)) == 0:
                continue
            slack = self.edits[item]
            own = self.texts[item]
            near = texts[i][max(0, first - slack):last + len(own) + 2 * slack]
            if self._shared_runs(near, item) < len(self.runs[item]) - RUN * slack:
                continue
            if item not in self.patterns:
                self.patterns[item] = Pattern(own)
            edits = self.patterns[item].distance(near)
            if edits <= slack:
                found[i, item] = min(edits, found.get((i, item), edits))
        return found

    def _stretches(self, likely: set[tuple[int, int, int]]) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, first start, last start) of likely starts so close that their matches overlap, up to an item's length."""
        open_one = None
        for i, item, start in sorted((i, item, start) for i, start, item in likely):
            if open_one and open_one[:2] == (i, item) and start - open_one[2] <= len(self.texts[item]):
                open_one = (*open_one[:3], start)
                continue
            if open_one:
                yield open_one
            open_one = (i, item, start, start)
        if open_one:
            yield open_one

    def _shared_runs(self, text: str, item: int) -> int:
        """How many different runs of the item the text holds; an edit takes away RUN at most."""
        runs, own = _runs(_codes(text), self.bits), self.runs[item]
        at = np.minimum(np.searchsorted(own, runs), len(own) - 1)
        return np.count_nonzero(np.bincount(at[own[at] == runs], minlength=1))

    def _look_up(self, number: int, rows: list) -> set[tuple[int, int, int]]:
        texts, starts, windows = (np.concatenate(part) for part in zip(*rows))
        out = set()
        for values, (known, items) in zip(self.hashes(windows), self.classes[number].tables):
            low, high = np.searchsorted(known, values, "left"), np.searchsorted(known, values, "right")
            for row in np.flatnonzero(high > low):
                out.update((int(texts[row]), int(starts[row]), int(item)) for item in items[low[row]:high[row]])
        return out


def find_items(docs: DataFrame, items: DataFrame, edit_rate: float = 0.08, block: int = 5000, shortest: int = 1) -> DataFrame:
    """Documents that contain a benchmark item with at most ``edit_rate`` edits per character.

    ``items`` has (item_id, text). Returns (doc_id, item_id, edits), the least
    number of edits, for each item in each row of ``docs``. Case and the amount of
    white space don't count. A match starts at a word or a punctuation mark, and at any
    character in scripts written without spaces. Short items
    allow fewer edits (see :func:`allowed_edits`), and those under nine characters are found only as whole words without
    any; ``shortest`` leaves out items with fewer characters. Null and empty texts are ignored. Repeated rows give repeated results.

    All documents are searched for ``block`` items at a time, so a task's memory
    follows the block and one segment of text, not the size of either table.
    """
    items = items.select("item_id", "text").where("text IS NOT NULL").distinct()
    parts = max(1, -(-items.count() // block))
    kinds = docs.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()
    out = None
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex([tuple(r) for r in rows if len(normalize(r.text)) >= shortest], edit_rate))
        found = docs.select("doc_id", "text").mapInArrow(_searcher(index, items.schema["item_id"].dataType),
                                                        f"doc_id {kinds[0]}, item_id {kinds[1]}, edits int")
        out = found if out is None else out.union(found)
    return out


def _searcher(index, key_type):
    from pyspark.sql.pandas.types import to_arrow_type

    keys = to_arrow_type(key_type)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: ItemIndex = index.value
        for batch in batches:
            rows, pieces = [], []
            best: dict[tuple[int, int], int] = {}
            for i, text in enumerate(batch.column(1)):
                text = normalize(text.as_py())
                best.update(((i, item), 0) for item in own.short_items(text))
                for at in range(0, len(text), SEGMENT):
                    # A piece has the matches that start in its segment; the margins hold the rest of their text.
                    rows.append(i)
                    pieces.append(text[max(0, at - own.reach):at + SEGMENT + 2 * own.reach])
            for (piece, item), edits in own.search(pieces).items():
                best[rows[piece], item] = min(edits, best.get((rows[piece], item), edits))
            hits = sorted(best.items())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array([i for (i, _), _ in hits], pa.int64())),
                 pa.array([own.keys[item] for (_, item), _ in hits], keys), pa.array([e for _, e in hits], pa.int32())],
                names=["doc_id", "item_id", "edits"])

    return run
