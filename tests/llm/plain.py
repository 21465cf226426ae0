"""Plain single-machine versions of the operators, for comparison on small tables."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np

WORD = re.compile("[^\x20\x09-\x0d]+")


def smallest_reachable(ids, links):
    """The smallest id that each id reaches over links."""
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in ids}


def measures(text):
    """Words, characters in words, symbols, repeated lines, and words in five-word windows found at least twice."""
    words = WORD.findall(text or "")
    seen, repeated_lines = set(), 0
    for line in (text or "").split("\n"):
        if WORD.search(line):
            repeated_lines += line in seen
            seen.add(line)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated_lines, len(covered))


def shingle_set(text, size):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1)))


def near_duplicate_groups(texts, size, percent=80):
    """For ``{id: text}``: the size of each set and the smallest id of its group, comparing all pairs."""
    sets = {i: shingle_set(t, size) for i, t in texts.items()}
    holders = defaultdict(list)
    for i, s in sets.items():
        for x in s:
            holders[x].append(i)
    shared = Counter((a, b) for own in holders.values() for k, a in enumerate(own) for b in own[:k])
    links = [p for p, n in shared.items() if 100 * n >= percent * (len(sets[p[0]]) + len(sets[p[1]]) - n)]
    group = smallest_reachable(texts, links)
    return {i: (len(sets[i]), group[i]) for i in texts}


def luhn(digits):
    total = 0
    for k, d in enumerate(reversed(digits)):
        n = int(d) * (1 + k % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def personal_data(text):
    """``kind, start, end`` of the fixed patterns, ordered by start and kind."""
    def digits(value):
        return re.sub("[^0-9]", "", value)

    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 14 <= len(digits(v)) <= 19 and luhn(digits(v))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(digits(v)) <= 15)]
    found = [(m.start(), k, m.end()) for k, (_, pattern, fits) in enumerate(kinds) for m in re.finditer(pattern, text or "")
             if fits(m[0])]
    return [(kinds[k][0], a, b) for a, k, b in sorted(found)]


def archive_records(pages):
    """For ``{id: html}``: payload size and digest, record type, and the response that a revisit refers to."""
    first, out = {}, {}
    for i in sorted(pages):
        payload = (pages[i] or "").encode()
        digest = hashlib.sha256(payload).hexdigest()
        original = first.setdefault(digest, i) if len(payload) >= 100 else i
        out[i] = (len(payload), digest, "response" if original == i else "revisit", None if original == i else original)
    return out


def vector_groups(vectors, cosine=0.93):
    """For ``{id: (label, vector)}``: the number of links of each vector and the smallest id of its group."""
    unit = {}
    for i, (label, v) in vectors.items():
        if label is not None and v is not None and len(v) and all(x is not None and np.isfinite(x) for x in v) and any(v):
            v = np.array(v, dtype=np.float64)
            v = v / np.abs(v).max()
            unit[i] = (label, v / np.sqrt((v * v).sum()))
    links = [(a, b) for a in unit for b in unit if a < b and unit[a][0] == unit[b][0]
             and len(unit[a][1]) == len(unit[b][1]) and unit[a][1] @ unit[b][1] >= cosine]
    degree = Counter(x for pair in links for x in pair)
    group = smallest_reachable(vectors, links)
    return {i: (degree[i], group[i]) for i in vectors}
