"""Plain Python versions of the operators, as slow and as simple as can be."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import xxhash

BLANKS = " \t\n\x0b\f\r"
UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def repeated_lines(docs: dict, min_chars: int = 20, min_docs: int = 3) -> dict:
    """``{doc_id: (n_lines, n_dropped, kept text)}``"""
    holders = defaultdict(set)
    keys = {doc: [line.strip(BLANKS).translate(UPPER) for line in (text or "").split("\n")] for doc, text in docs.items()}
    for doc, found in keys.items():
        for key in found:
            holders[key].add(doc)
    result = {}
    for doc, text in docs.items():
        lines = (text or "").split("\n")
        kept = [
            line
            for line, key in zip(lines, keys[doc])
            if len(key) < min_chars or len(holders[key]) < min_docs or max(holders[key]) == doc
        ]
        result[doc] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return result


def measures(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, words in repeated windows."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + j for i, window in enumerate(windows) if times[window] > 1 for j in range(3)}
    symbols = sum(text.count(symbol) for symbol in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def quality_verdicts(docs: dict, min_words: int, min_line_docs: int, line_share: float) -> dict:
    """``{doc_id: kept}`` for ``{doc_id: (text, host)}``; a line counts once for each different text of a host."""
    texts, holders = defaultdict(set), defaultdict(set)

    def key(line: str) -> str:
        return line.strip(BLANKS).translate(UPPER)

    for text, host in docs.values():
        texts[host].add(text)
        for line in text.split("\n"):
            holders[host, key(line)].add(text)
    verdicts = {}
    for doc, (text, host) in docs.items():
        words, _, _, _, repeated = measures(text)
        limit = max(min_line_docs, line_share * len(texts[host]))
        lines = [line for line in text.split("\n") if key(line) and len(holders[host, key(line)]) > limit]
        removed, total = (sum(len(word) for word in part.split()) for part in ("\n".join(lines), text))
        verdicts[doc] = words >= min_words and 100 * repeated <= 50 * words and 100 * removed <= 80 * total
    return verdicts


def contamination(docs: dict, items: list[tuple], window: int = 10) -> dict:
    """``{doc_id: (n_words, n_hit, item ids)}``"""

    def words(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER))

    windows = defaultdict(set)
    for item, text in items:
        found = words(text)
        for start in range(max(len(found) - window, 0) + 1 if found else 0):
            windows[tuple(found[start : start + window])].add(item)
    sizes = {len(key) for key in windows}
    result = {}
    for doc, text in docs.items():
        found, hit, hit_items = words(text), set(), set()
        for size in sizes:
            for start in range(len(found) - size + 1):
                if (key := tuple(found[start : start + size])) in windows:
                    hit |= set(range(start, start + size))
                    hit_items |= windows[key]
        result[doc] = (len(found), len(hit), sorted(item for item in hit_items if item is not None))
    return result


def fingerprint(text: str | None, width: int = 3) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def near_duplicates(docs: dict) -> dict:
    """``{doc_id: (fingerprint, smallest id of the group)}``"""
    prints = {doc: fingerprint(text) for doc, text in docs.items()}
    group = {doc: doc for doc in docs}

    def root(doc):
        while group[doc] != doc:
            doc = group[doc]
        return doc

    ids = sorted(docs)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {doc: (prints[doc], root(doc)) for doc in docs}


def pattern_spans(text: str | None) -> list[tuple[int, int, str]]:
    """Personal data by the plain patterns, searched from every position."""
    text = text or ""

    def digits(value: str) -> str:
        return re.sub("[^0-9]", "", value)

    def luhn(number: str) -> bool:
        total = 0
        for place, digit in enumerate(reversed(number)):
            value = int(digit) * (1 + place % 2)
            total += value - 9 if value > 9 else value
        return total % 10 == 0

    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    found = [
        (match.start(), match.end(), kind)
        for kind, (pattern, holds) in patterns.items()
        for match in re.finditer(pattern, text)
        if holds(match[0])
    ]
    return sorted(found, key=lambda span: (span[0], list(patterns).index(span[2])))


def split_url(url: str | None) -> tuple[str, str]:
    """Host and path."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    host = re.split("[/?#]", rest, maxsplit=1)[0]
    return host.translate(UPPER), re.split("[?#]", rest[len(host) :], maxsplit=1)[0]


def longest_rule(host: str, path: str, rules: list[tuple[str, str]]) -> tuple[str, str] | None:
    fitting = [
        rule
        for rule in rules
        if (host == (name := rule[0].split("/")[0]) or host.endswith("." + name)) and path.startswith(rule[0][len(name) :])
    ]
    return max(fitting, key=lambda rule: len(rule[0]), default=None)
