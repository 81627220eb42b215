"""Languages of documents, mixed ones included.

Every word is taken to be written in one language.  Trigram likelihoods of the
words give, by expectation-maximisation, the share of each language in a
document; a language is added to the document's set only if the likelihood
gained outweighs a penalty.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, StringType, StructField, StructType

from crashgrid.llm.grams import BITS, SPACE, count_grams, grams, symbols
from crashgrid.llm.rows import add_results, column

ORDER = 3
UNDETERMINED = "und"
ROUNDS = 6


@dataclass
class LanguageModel:
    """Log probabilities of trigrams, one row of ``64 ** 3`` values per language."""

    languages: list[str]
    log_p: np.ndarray


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", smoothing: float = 0.1) -> LanguageModel:
    """Learn from all texts whose language is given; Spark adds up the trigrams per language."""
    rows = count_grams(labelled.where(column(lang).isNotNull()), ORDER, text, lang, letters_only=True).toArrow()
    languages, at = np.unique(np.array(rows["group"].to_pylist(), dtype=object).astype(str), return_inverse=True)
    counts = np.full((len(languages), 1 << BITS * ORDER), smoothing, np.float64)
    counts[at, rows["gram"].to_numpy()] += rows["count"].to_numpy()
    counts[:, 0] = smoothing  # three spaces say nothing
    return LanguageModel(languages.tolist(), np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32))


def word_likelihoods(model: LanguageModel, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Likelihood of each word in each language, the best scaled to 1; the number of words per text; each word's likeness.

    Likeness is the log of how much likelier the word's trigrams are in its best language than if all trigrams were equally common.
    """
    folded, starts = symbols(texts, ORDER - 1, letters_only=True)
    letter = folded != SPACE
    first = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1
    last = np.flatnonzero(letter[:-1] & ~letter[1:])
    words = np.diff(np.append(np.searchsorted(first, starts), len(first)))
    codes = grams(folded, ORDER)
    # The trigrams of a word run from the one ending in its first letter to the one ending in the space after it.
    log = np.empty((len(first), len(model.languages)), np.float64)
    for i, table in enumerate(model.log_p):
        sums = np.concatenate([[0.0], np.cumsum(table[codes], dtype=np.float64)])
        log[:, i] = sums[last] - sums[first - ORDER + 1]
    best = log.max(1, initial=-np.inf)
    return np.exp(log - best[:, None]), words, best + (last - first + ORDER - 1) * np.log(1 << BITS * ORDER)


def mixtures(likely: np.ndarray, words: np.ndarray, penalty: float) -> np.ndarray:
    """Share of each language in each text, zero for languages outside the text's set.  All texts have words."""

    def total(values, words):
        return np.add.reduceat(values, np.concatenate([[0], np.cumsum(words)[:-1]]), axis=0)

    def fit(shares, likely, words, rounds):
        for _ in range(rounds):
            part = likely * np.repeat(shares, words, axis=0)
            part /= np.maximum(part.sum(1, keepdims=True), 1e-300)
            shares = total(part, words) / words[:, None]
        return shares

    n = likely.shape[1]
    every = fit(np.full((len(words), n), 1 / n), likely, words, ROUNDS)
    place = np.argsort(np.argsort(-every, axis=1, kind="stable"), axis=1)
    best, gain = np.zeros_like(every), np.full(len(words), -np.inf)
    left = np.arange(len(words))
    for k in range(1, n + 1):
        # The log likelihood is 0 at most, so a text is settled once the penalty alone outweighs what it has.
        charge = penalty * (k - 1) * np.log(words[left] + 1)
        going = -charge > gain[left]
        likely, left, charge = likely[np.repeat(going, words[left])], left[going], charge[going]
        if not len(left):
            break
        size = words[left]
        shares = np.where(place[left] < k, every[left], 0)
        shares = fit(shares / shares.sum(1, keepdims=True), likely, size, 0 if k == 1 else ROUNDS // 2)
        value = total(np.log(np.maximum((likely * np.repeat(shares, size, axis=0)).sum(1), 1e-30)), size) - charge
        better = value > gain[left]
        best[left[better]], gain[left[better]] = shares[better], value[better]
    return best


def detect_languages(docs: DataFrame, model: LanguageModel, text: str = "text", name: str = "language",
                     penalty: float = 5.0, carry: list[str] | None = None) -> DataFrame:
    """Add the languages of each document as struct column ``name``.

    ``main`` is the language with the largest share and ``share`` that share;
    ``languages`` and ``shares`` list the whole set, largest first, ties by
    name.  ``known`` is false if the text's words are like none of the model's
    languages: less likely in them than if all trigrams were equally common.  A
    null text, or one without letters, is ``und`` with share 0 and not known.
    ``penalty`` is charged for each further language, times the log of the
    number of words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        known = shared.value

        def detect(texts):
            found = [(UNDETERMINED, 0.0, [], [], False)] * len(texts)
            if known.languages:
                likely, words, likeness = word_likelihoods(known, texts)
                filled = np.flatnonzero(words)
                if len(filled):
                    alike = np.add.reduceat(likeness, np.concatenate([[0], np.cumsum(words[filled])[:-1]])) > 0
                    for i, shares, like in zip(filled.tolist(), mixtures(likely, words[filled], penalty), alike.tolist()):
                        order = [j for j in np.argsort(-shares, kind="stable").tolist() if shares[j] > 0]
                        names, parts = [known.languages[j] for j in order], shares[order].clip(0, 1).tolist()
                        found[i] = names[0], parts[0], names, parts, like
            return [*zip(*found)]

        return detect

    result = StructType([StructField("main", StringType()), StructField("share", DoubleType()),
                         StructField("languages", ArrayType(StringType())), StructField("shares", ArrayType(DoubleType())),
                         StructField("known", BooleanType())])
    return add_results(docs, [text], name, result, start, carry)
