"""Plain Python versions of the corpus operators' rules, for comparison on small tables."""

import hashlib
import re
from collections import defaultdict
from itertools import combinations

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def kept_lines(docs, min_chars=40, min_docs=5):
    """{doc_id: (lines, dropped, sha256 of the kept text)} for {doc_id: text}."""
    holders = defaultdict(set)
    keys = {}
    for doc, text in docs.items():
        keys[doc] = [line.strip(SPACE).translate(LOWER) for line in (text or "").split("\n")]
        for key in keys[doc]:
            holders[key].add(doc)
    out = {}
    for doc, text in docs.items():
        lines = (text or "").split("\n")
        kept = [line for line, key in zip(lines, keys[doc])
                if len(key) < min_chars or len(holders[key]) < min_docs or doc == max(holders[key])]
        out[doc] = (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    return out


def shingles(text, n):
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def near_groups(docs, n, percent):
    """{doc_id: (shingles, smallest linked doc_id)} from all pairs that share a shingle."""
    sets = {doc: shingles(text, n) for doc, text in docs.items()}
    holders = defaultdict(list)
    for doc, own in sets.items():
        for s in own:
            holders[s].append(doc)
    pairs = {p for docs_ in holders.values() for p in combinations(sorted(docs_), 2)}
    root = {doc: doc for doc in docs}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in pairs:
        joint = len(sets[a] & sets[b])
        if 100 * joint >= percent * (len(sets[a]) + len(sets[b]) - joint):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {doc: (len(sets[doc]), find(doc)) for doc in docs}


def base_spans(text):
    """Pattern spans (start, kind order, end) of secrets, straight from the patterns."""
    text = text or ""
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
    out = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 8]
    out += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    out += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(out)


def rule_counts(text):
    """(words, characters in words, symbols, repeated lines, words in repeated windows)."""
    text = text or ""
    words = WORD.findall(text)
    windows = defaultdict(list)
    for i in range(len(words) - 2):
        windows[tuple(words[i:i + 3])].append(i)
    often = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(often)
