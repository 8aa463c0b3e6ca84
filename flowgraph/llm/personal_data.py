"""Finding personal data in texts: fixed patterns, and a conditional random field for what they miss.

The patterns find well-formed e-mail addresses, IP addresses, card and phone
numbers.  People also write phone numbers without a country code or put blanks
into addresses.  A linear-chain conditional random field over the shapes of
words learns such forms from a small labelled table and adds its spans.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowgraph.llm.crf import OUTSIDE, LinearChainCrf, Tokens, fit_crf

KINDS = ["email", "ip", "card", "phone"]
SPANS = "array<struct<start:long,end:long,kind:string,by_pattern:boolean>>"

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Words without a digit and without ``@`` all have the same shape.
MARKED = re.compile(r"[0-9@]")

LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A match always takes all digits in a row, so it can only start where a row starts.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def passes_luhn(digits: str) -> bool:
    """The check digit rule of card numbers."""
    doubled = [sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches around each ``@``; looking back from there stays linear in long texts."""
    taken = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > taken and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            taken = domain.end()
        at = text.find("@", max(at + 1, taken))


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """Leftmost, non-overlapping matches of each kind: start, end (exclusive) and kind."""
    if not MARKED.search(text):
        return []

    def digits(start: int, end: int) -> str:
        return re.sub("[^0-9]", "", text[start:end])

    found = [(*span, "email") for span in _emails(text)]
    for match in IP.finditer(text):
        parts = [part.lstrip("0") for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            found.append((*match.span(), "ip"))
    for match in CARD.finditer(text):
        if 12 <= len(number := digits(*match.span())) <= 19 and passes_luhn(number):
            found.append((*match.span(), "card"))
    for match in PHONE.finditer(text):
        if 9 <= len(digits(*match.span())) <= 15:
            found.append((*match.span(), "phone"))
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def word_shape(word: str) -> list[str]:
    """Features of a word: its shape, its number of digits and its marks."""
    if not MARKED.search(word):
        return ["plain"]
    shape = re.sub("[^0-9@+().:/-]+", "a", word)
    digits = sum(map(len, re.findall("[0-9]+", word)))
    shape = re.sub("[0-9]+", lambda run: str(min(len(run[0]), 9)), shape)[:20]
    return [f"shape {shape}", f"digits {min(digits, 16)}", *(f"has {mark}" for mark in "@+()-./:" if mark in word)]


def word_features(words: list[str]) -> Tokens:
    """Shapes of each word and of its neighbours."""
    shapes = [["edge"], *map(word_shape, words), ["edge"]]
    return [
        [*shapes[i], *(f"before {name}" for name in shapes[i - 1]), *(f"after {name}" for name in shapes[i + 1])]
        for i in range(1, len(shapes) - 1)
    ]


def train_tagger(labelled: DataFrame, max_rows: int = 2_000) -> LinearChainCrf:
    """Fit the field on ``labelled``: ``text`` and ``spans`` (``start``, ``end``, ``kind``).

    At most ``max_rows`` rows are used, chosen by a hash of their text.  Words
    are labelled by the first span that they overlap.
    """
    rows = labelled.where("text IS NOT NULL").select("text", "spans").orderBy(F.xxhash64("text")).limit(max_rows)
    sequences, labels = [], []
    for text, spans in rows.collect():
        words = list(WORD.finditer(text))
        tags, before = [], None
        for word in words:
            span = next((s for s in spans or [] if s["start"] < word.end() and word.start() < s["end"]), None)
            tags.append(OUTSIDE if span is None else f"{'inside' if span == before else 'begin'} {span['kind']}")
            before = span
        sequences.append(word_features([word[0] for word in words]))
        labels.append(tags)
    return fit_crf(sequences, labels)


def tagged_spans(texts: list[str], tagger: LinearChainCrf) -> list[list[tuple[int, int, str]]]:
    """Spans that ``tagger`` finds in each text.

    Plain words among plain words are outside every span, whatever stands
    farther away, if the weights say so.  A text then falls into short
    sequences around its marked words, which gives the same labels as decoding
    it whole.
    """
    plain = ["plain", "edge"]
    skip = all(
        tagger.surely_outside(["plain", f"before {before}", f"after {after}"]) for before in plain for after in plain
    )
    found: list[list[tuple[int, int, str]]] = [[] for _ in texts]
    sequences, places = [], []
    for number, text in enumerate(texts):
        if skip and not MARKED.search(text):
            continue
        words = list(WORD.finditer(text))
        marked = [not skip or bool(MARKED.search(word[0])) for word in words]
        near = [any(marked[max(i - 1, 0) : i + 2]) for i in range(len(words))]
        start = 0
        while start < len(words):
            if not near[start]:
                start += 1
                continue
            end = start
            while end < len(words) and near[end]:
                end += 1
            context = word_features([word[0] for word in words[max(start - 1, 0) : end + 1]])
            sequences.append(context[start - max(start - 1, 0) :][: end - start])
            places.append((number, words[start:end]))
            start = end
    for (number, words), labels in zip(places, tagger.decode(sequences)):
        for word, label in zip(words, labels):
            position, _, kind = label.partition(" ")
            spans = found[number]
            if position == "inside" and spans and spans[-1][2] == kind and text_follows(spans[-1], word, texts[number]):
                spans[-1] = (spans[-1][0], word.end(), kind)
            elif label != OUTSIDE:
                spans.append((word.start(), word.end(), kind))
    return found


def text_follows(span: tuple[int, int, str], word: re.Match, text: str) -> bool:
    """Whether only white space lies between a span and the next word."""
    return not WORD.search(text, span[1], word.start())


def personal_spans(text: Column, tagger: LinearChainCrf) -> Column:
    """All spans of personal data in ``text``, by start, then kind; none in a null text.

    Positions count code points, with the end exclusive.  Spans of the tagger
    that overlap one of a pattern are left out.
    """

    @F.pandas_udf(SPANS)
    def find(texts: pd.Series) -> pd.Series:
        values = [text or "" for text in texts]
        result = []
        for text, tagged in zip(values, tagged_spans(values, tagger)):
            fixed = pattern_spans(text)
            starts, ends = [span[0] for span in fixed], [0, *accumulate((span[1] for span in fixed), max)]
            added = [span for span in tagged if ends[bisect_left(starts, span[1])] <= span[0]]
            spans = [(*span, True) for span in fixed] + [(*span, False) for span in added]
            spans.sort(key=lambda span: (span[0], KINDS.index(span[2])))
            result.append([dict(zip(("start", "end", "kind", "by_pattern"), span)) for span in spans])
        return pd.Series(result)

    return find(text)


def find_personal_data(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id`` and ``spans``.

    ``labelled`` is the small table for :func:`train_tagger`, with kinds of
    :data:`KINDS`.
    """
    tagger = train_tagger(labelled)
    return docs.select("doc_id", personal_spans(F.col("text"), tagger).alias("spans"))
