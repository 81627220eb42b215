"""Character n-grams over an alphabet of 64 symbols.

Folding characters bounds every n-gram table by ``64 ** n`` entries, whatever
the size of the corpus, so models built from such tables may be broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashgrid.llm.rows import column, slices

BITS = 6
SPACE, DIGIT, MARK = 0, 27, 28


@lru_cache
def alphabet(letters_only: bool) -> np.ndarray:
    """Symbol of every code point: a-z have their own, other letters share 35, case is ignored.

    Digits and other signs have one symbol each, or count as spaces if ``letters_only``.
    """
    table = np.full(0x110000, SPACE if letters_only else MARK, np.uint8)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            low = ord(char.lower()[0])
            table[code] = low - 96 if 97 <= low <= 122 else 29 + low % 35
        elif char.isspace():
            table[code] = SPACE
        elif char.isdigit() and not letters_only:
            table[code] = DIGIT
    return table


def symbols(texts: list[str | None], pad: int, letters_only: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of symbols with ``pad`` spaces before each text and at the end, and each text's start."""
    gap = " " * pad
    lengths = np.array([len(t or "") + pad for t in texts], np.int64)
    codes = np.frombuffer((gap + gap.join(t or "" for t in texts) + gap).encode("utf-32-le"), np.uint32)
    return alphabet(letters_only)[codes], np.concatenate([[0], np.cumsum(lengths)[:-1]])


def grams(folded: np.ndarray, n: int) -> np.ndarray:
    """Code of the n-gram that starts at each position, the first symbol in the highest bits."""
    size = len(folded) - n + 1
    codes = np.zeros(max(size, 0), np.uint32)
    for i in range(n):
        codes = codes << BITS | folded[i:i + size]
    return codes


def count_grams(docs: DataFrame, n: int, text: str = "text", group: str | None = None,
                letters_only: bool = False) -> DataFrame:
    """How often each n-gram stands in the texts: ``(group, gram, count)``.

    Every task adds up its own texts first and passes on one row per group and
    n-gram, so the shuffle carries tables and never texts.  Rows with a null
    group count under null.
    """
    grouped = column(group).cast("string") if group else F.lit(None).cast("string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str | None, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for part in slices(batch, 0):
                by_group: dict[str | None, list[str]] = {}
                for value, key in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    if value:
                        by_group.setdefault(key, []).append(value)
                for key, values in by_group.items():
                    found = np.unique(grams(symbols(values, n - 1, letters_only)[0], n), return_counts=True)
                    sums[key] = add_counts(sums[key], found) if key in sums else found
        for key, (codes, counts) in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([key] * len(codes), pa.string()), pa.array(codes.astype(np.int64)),
                 pa.array(counts.astype(np.int64))], ["group", "gram", "count"])

    partial = docs.select(column(text).alias("text"), grouped.alias("group")).mapInArrow(run, "group string, gram long, count long")
    return partial.groupBy("group", "gram").agg(F.sum("count").alias("count"))


def add_counts(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sum of two sorted tables of codes and counts."""
    codes, at = np.unique(np.concatenate([a[0], b[0]]), return_inverse=True)
    return codes, np.bincount(at, np.concatenate([a[1], b[1]]), len(codes)).astype(np.int64)
