"""Quality rules for documents: counts of words, repeats and signs, and bands of n-gram perplexity."""

from __future__ import annotations

from collections import Counter
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from crashgrid.llm.grams import count_grams
from crashgrid.llm.perplexity import KneserNey
from crashgrid.llm.rows import add_results, column, fresh_name, store
from crashgrid.llm.word_pairs import text_log_p

ORDER = 4
SIGNS = b"#*$%&|<>"
WINDOW = 3
# Smallest distance between the quartiles of a language, about that of uniform prose.
LEAST_SPREAD = 0.025
# Quartiles are taken of values with so many decimals, which bounds how many there are.
DECIMALS = 4
# Weight in the quartiles of a text without near copies.
WHOLE = 1_000_000
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Log perplexity by the word before each word, near copies left out or not, and by the letters of words alone.
MEASURES = {"log_perplexity": "log_p", "log_perplexity_among_copies": "among_copies", "spelling_log_perplexity": "spelling"}
# The measures that have bands, with the one that the upper end is held against.
BANDS = {"log_perplexity": "log_perplexity_among_copies", "spelling_log_perplexity": "spelling_log_perplexity"}


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """The ``COUNTS`` of one text.

    Words are runs of anything but ASCII white space.  Repeated words are those
    in a window of three words that the text holds at least twice; duplicate
    lines hold a word and equal an earlier line.
    """
    data = (text or "").encode()
    words = data.split()
    n = len(words)
    # A UTF-8 continuation byte starts no character.
    chars = sum(map(len, words)) if data.isascii() else len(b"".join(words).decode())
    signs = len(data) - len(data.translate(None, SIGNS))
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    repeated = 0
    if len(times) < len(windows):
        twice = np.fromiter((times[w] > 1 for w in windows), bool, len(windows))
        inside = np.zeros(n, bool)
        for i in range(WINDOW):
            inside[i:n - WINDOW + 1 + i] |= twice
        repeated = int(inside.sum())
    return n, chars, signs, len(lines) - len(set(lines)), repeated


def distinct_texts(keyed: DataFrame, digest: str, text: str) -> DataFrame:
    """``(digest, text)`` of each text once, nulls left out.  Only texts that have copies are shuffled."""
    rows = keyed.where(column(text).isNotNull()).select(column(digest).alias("digest"), column(text).alias("text"))
    repeated = store(rows.groupBy("digest").count().where("count > 1").select("digest"))
    copies = store(rows.join(repeated, "digest", "left_semi").groupBy("digest").agg(F.first("text").alias("text")))
    return rows.join(repeated, "digest", "left_anti").unionByName(copies)


def fit_spelling(texts: DataFrame, order: int = ORDER) -> KneserNey:
    """Model of the characters of words.  Spark counts the n-grams; their table has at most ``64 ** order`` rows."""
    apart = texts.select(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " " * (order - 1)).alias("text"))
    counts = count_grams(apart, order).select("gram", "count").toArrow()
    return KneserNey(counts["gram"].to_numpy(), counts["count"].to_numpy(), order)


def count_texts(docs: DataFrame, text: str, name: str, carry: list[str]) -> DataFrame:
    """The columns ``carry`` of each document, and its ``COUNTS`` as struct column ``name``."""
    result = StructType([StructField(c, LongType()) for c in COUNTS])
    return add_results(docs, [text], name, result, lambda: lambda texts: [*zip(*map(text_counts, texts))], carry)


def judge_quality(docs: DataFrame, text: str = "text", lang: str = "lang", name: str = "quality", min_words: int = 50,
                  max_repeat_share: float = 0.5, width: float = 4.0, order: int = ORDER,
                  carry: list[str] | None = None) -> DataFrame:
    """Add counts, perplexity and a verdict to every document, as struct column ``name``.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_share`` of them in repeated windows.  ``kept``: false for
    those, else whether ``log_perplexity`` and ``spelling_log_perplexity`` both lie
    within the bands of the document's language: the quartiles over the distinct
    texts that pass the base rules, moved outwards by ``width`` times their distance,
    which counts as ``LEAST_SPREAD`` at least.  A text with near copies weighs as much
    less as it has of them, and is too odd only if it is so even among them.  Text far below a band repeats itself; far above it, words
    follow each other at random or are noise.

    Null texts have no words and fail.  Documents without a language share their
    bands.  Equal texts of one language get equal verdicts.  Columns other than
    ``text`` and ``lang`` pass through.  The model holds every pair of words of
    all texts given, copies once.
    """
    kept = docs.columns if carry is None else carry
    group, digest, copies = (fresh_name(docs, c) for c in ("band_lang", "band_text", "band_copies"))
    keyed = docs.withColumns({group: column(lang).cast("string"), digest: F.xxhash64(column(text))})
    texts = distinct_texts(keyed, digest, text)
    scores = store(text_log_p(texts, fit_spelling(texts, order)))
    counted = store(count_texts(keyed, text, name, [*kept, group, digest]))
    found = counted[name]
    # Per character, the space after each word included.
    measured = found
    for measure, log_p in MEASURES.items():
        measured = measured.withField(measure, -scores[log_p] / (found.word_chars + found.n_words))
    scored = counted.join(scores, counted[digest] == scores.text_id, "left").select(
        *(counted[c] for c in [*kept, group, digest]), scores.copies.alias(copies), measured.alias(name))
    found = column(name)
    failed = (found.n_words < min_words) | (found.n_repeat_words > max_repeat_share * found.n_words)
    values = scored.where(~failed).groupBy(column(group).alias("of_lang"), column(digest).alias("of_text")).agg(
        F.ceil(WHOLE / F.min(column(copies))).alias("weight"), *(F.round(F.min(found[m]), DECIMALS).alias(m) for m in BANDS))

    def band(measure: str) -> Column:
        low, high = (F.percentile(measure, q, F.col("weight")) for q in (0.25, 0.75))
        reach = width * F.greatest(high - low, F.lit(LEAST_SPREAD))
        return F.struct((low - reach).alias("low"), (high + reach).alias("high")).alias(measure)

    # Stored, so that Spark sees the table's size and broadcasts it only while it is small.
    bands = store(values.groupBy("of_lang").agg(*map(band, BANDS)))
    inside = reduce(and_, ((found[m] >= bands[m].low) & (found[top] <= bands[m].high) for m, top in BANDS.items()))
    return scored.join(bands, scored[group].eqNullSafe(bands["of_lang"]), "left").select(
        *(scored[c] for c in kept),
        found.withField("base_failed", failed).withField("kept", ~failed & F.coalesce(inside, F.lit(False))).alias(name))
