"""Token counts under a unigram vocabulary.

A text has as many tokens as the most probable split of its words into
vocabulary entries.  The distinct words of a slice of the corpus are walked
through as a trie, in sorted order: the best scores of a prefix are computed
once and serve every word that starts with it, and each word's count is kept.
"""

from __future__ import annotations

from math import inf, log

import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from crashgrid.llm.rows import add_results
from crashgrid.llm.vocabulary import SPLIT_PATTERN

REMEMBERED_WORDS = 300_000


def rank_scores(ranks: dict[bytes, int]) -> dict[bytes, float]:
    """Log probabilities for a vocabulary that is ordered by frequency, by Zipf's law."""
    total = log(sum(1 / (rank + 1) for rank in ranks.values()))
    return {token: -log(rank + 1) - total for token, rank in ranks.items()}


def count_tokens(words: list[bytes], scores: dict[bytes, float]) -> dict[bytes, int]:
    """Number of tokens in the best split of each word, the fewest among equally good ones.

    ``scores`` must hold every single byte.
    """
    longest = max(map(len, scores))
    score_of = scores.get
    counts: dict[bytes, int] = {}
    best, tokens, before = [0.0], [0], b""
    for word in sorted(words):
        shared = 0
        for a, b in zip(word, before):
            if a != b:
                break
            shared += 1
        # What the previous word left below the last common node is of no more use.
        del best[shared + 1:], tokens[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            top, fewest = -inf, 0
            for start in range(max(0, end - longest), end):
                score = score_of(word[start:end])
                if score is not None:
                    score += best[start]
                    if score > top or score == top and tokens[start] < fewest - 1:
                        top, fewest = score, tokens[start] + 1
            best.append(top)
            tokens.append(fewest)
        counts[word] = tokens[-1]
        before = word
    return counts


def add_token_counts(docs: DataFrame, scores: dict[bytes, float], text: str = "text", name: str = "tokens",
                     pattern: str = SPLIT_PATTERN, carry: list[str] | None = None) -> DataFrame:
    """Add ``name.n_words`` and ``name.n_tokens`` of each whole text; null and empty texts have none.

    Words are the matches of ``pattern``, spaces included.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scores)

    def start():
        known: dict[str, int] = {}
        words_of = regex.compile(pattern).findall

        def count(texts):
            words = [words_of(t) if t else [] for t in texts]
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            new = {w.encode(): w for w in set().union(*words).difference(known)}
            known.update((new[w], n) for w, n in count_tokens(list(new), shared.value).items())
            return [map(len, words), [sum(map(known.__getitem__, w)) for w in words]]

        return count

    return add_results(docs, [text], name, StructType([StructField("n_words", LongType()), StructField("n_tokens", LongType())]),
                       start, carry)
