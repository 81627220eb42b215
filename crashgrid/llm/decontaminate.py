"""Benchmark leaks: passages of test items inside training documents.

The items' words form a generalised suffix automaton.  A document's words run
through it, which gives at every word the longest run ending there that also
stands in some item.
"""

from __future__ import annotations

import re
from functools import reduce
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from crashgrid.llm.rows import add_results, column, fresh_name
from crashgrid.session import materialize

# An automaton takes about 100 times the memory of its items.
ITEM_BYTES = 2_000_000
# Words are runs of digits, letters and all characters beyond ASCII; A-Z are lower-cased.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")


def words_of(text: str | None) -> list[bytes]:
    """Normalised words of a text."""
    return (text or "").encode().translate(FOLD).split()


class Items:
    """Suffix automaton over the words of all items, which also knows the items of every window.

    A window is ``window`` consecutive words of an item, or a whole shorter item.
    """

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.window = window
        self.words: dict[bytes, int] = {}
        self.next, self.link, self.length = [{}], [-1], [0]
        ends: list[tuple[int, int, str | None]] = []
        last = 0
        for n, (item, words) in enumerate(items):
            for place, word in enumerate(words, 1):
                last = self._extend(last, self.words.setdefault(word, len(self.words)))
                if place >= window or place == len(words):
                    ends.append((last, min(place, window), item))
            last = self._extend(last, -1 - n)  # no document has this word, so no match runs on into the next item
        self.shortest = min((size for _, size, _ in ends), default=window)
        # Items by the state that stands for their window and its size, and the next such state towards the root.
        self.found: dict[int, dict[int, set[str | None]]] = {}
        for state, size, item in ends:
            while self.length[self.link[state]] >= size:
                state = self.link[state]
            self.found.setdefault(state, {}).setdefault(size, set()).add(item)
        self.above = [-1] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            up = self.link[state]
            self.above[state] = up if up in self.found else self.above[up]

    def _extend(self, last: int, word: int) -> int:
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            old = self.next[last][word]
            if self.length[old] > self.length[last] + 1:
                copy = self._state(self.length[last] + 1, dict(self.next[old]), self.link[old])
                self.link[old] = copy
                while last >= 0 and self.next[last].get(word) == old:
                    self.next[last][word] = copy
                    last = self.link[last]
                old = copy
            self.link[new] = old
        return new

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str | None]]:
        """Spans of words (start, end) inside windows, merged and in order, and the items that these are from."""
        spans: list[tuple[int, int]] = []
        items: set[str | None] = set()
        listed: set[tuple[int, int]] = set()
        known = np.fromiter(map(self.words.get, words, repeat(-1)), np.int64, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate([[False], known >= 0, [False]]).astype(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        long_enough = ends - starts >= self.shortest
        for start, end in zip(starts[long_enough].tolist(), ends[long_enough].tolist()):
            state = matched = 0
            for at, word in enumerate(known[start:end].tolist(), start + 1):
                while word not in self.next[state]:
                    state = self.link[state]
                    matched = self.length[state]
                state, matched = self.next[state][word], matched + 1
                ending, longest = state if state in self.found else self.above[state], 0
                while ending >= 0:
                    for size, owners in self.found[ending].items():
                        if size <= matched:
                            longest = max(longest, size)
                            if (ending, size) not in listed:
                                listed.add((ending, size))
                                items |= owners
                    ending = self.above[ending]
                if longest:
                    spans.append((at - longest, at))
        return merged(spans), items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, those that touch or overlap made one."""
    result: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if result and start <= result[-1][1]:
            result[-1] = result[-1][0], max(end, result[-1][1])
        else:
            result.append((start, end))
    return result


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the given spans of words; what stands around a span is kept."""
    places = [m.span() for m in WORD.finditer(text)]
    parts, done = [], 0
    for start, end in spans:
        parts.append(text[done:places[start][0]])
        done = places[end - 1][1]
    return "".join([*parts, text[done:]])


def find_leaks(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
               window: int = 10, max_coverage: float = 0.5, name: str = "leaks", carry: list[str] | None = None) -> DataFrame:
    """Add to every document what it shares with test items, as struct column ``name``.

    ``n_words``; ``spans``: the words inside any occurrence of a window, as
    ``start`` and ``end``; ``items``: ids, as strings, of the items with
    occurring windows; ``cleaned``: the text without those spans, null if there
    are none; ``kept``: whether they cover no more than ``max_coverage`` of the
    words.  Null texts have no words, and items without words no windows.  An
    item without an id is searched for but not listed.

    Items are searched for in blocks of about ``ITEM_BYTES``, one pass over the
    documents for each, so workers hold one block's automaton whatever the
    number of items.  Items with equal texts are spread over the blocks too.
    With several blocks the documents are stored once, and each pass adds no
    more than the spans that it found.
    """
    known = items.select(column(item_id).cast("string").alias("id"), column(item_text).alias("text")).where("text is not null").distinct()
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // ITEM_BYTES + 1
    kept = docs.columns if carry is None else carry

    def automaton(block: int):
        rows = known.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        return docs.sparkSession.sparkContext.broadcast(Items([(r.id, words_of(r.text)) for r in rows], window))

    span = ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())]))
    hits = StructType([StructField("spans", span), StructField("items", ArrayType(StringType()))])
    result = StructType([StructField("n_words", LongType()), *hits, StructField("cleaned", StringType()), StructField("kept", BooleanType())])
    if blocks == 1:
        return add_results(docs, [text], name, result, _describing(automaton(0), max_coverage), kept)
    row, found = fresh_name(docs, "row_number"), fresh_name(docs, "found")
    stored = materialize(docs.select(*map(column, dict.fromkeys([*kept, text]))).withColumn(row, F.monotonically_increasing_id()))
    parts = [materialize(add_results(stored, [text], "hits", hits, _searching(automaton(b)), [row]).where(F.size("hits.spans") > 0)) for b in range(blocks)]
    together = reduce(DataFrame.unionByName, parts).groupBy(F.col(row).alias("of_row")).agg(F.struct(
        F.flatten(F.collect_list("hits.spans")).alias("spans"), F.flatten(F.collect_list("hits.items")).alias("items")).alias(found))
    return add_results(stored.join(together, F.col(row) == F.col("of_row"), "left"), [text, found], name, result, _describing(None, max_coverage), kept)


def _searching(shared):
    """Spans and items of one block."""
    def start():
        found = shared.value.search

        def search(texts):
            rows = [found(words_of(text)) for text in texts]
            return [[[{"start": a, "end": b} for a, b in spans] for spans, _ in rows], [[i for i in items if i is not None] for _, items in rows]]

        return search

    return start


def _describing(shared, max_coverage: float):
    """All that is said of a document, from a search or from what earlier passes found."""
    def start():
        def describe(texts, earlier=repeat(None)):
            rows = []
            for text, known in zip(texts, earlier):
                words = words_of(text)
                spans, items = shared.value.search(words) if shared else ([], set())
                if known:
                    spans, items = merged([(s["start"], s["end"]) for s in known["spans"]]), set(known["items"])
                hit = sum(end - start for start, end in spans)
                rows.append((len(words), [{"start": a, "end": b} for a, b in spans], sorted(i for i in items if i is not None),
                             without_spans(text, spans) if spans else None, hit <= max_coverage * len(words)))
            return [*zip(*rows)]

        return describe

    return start
