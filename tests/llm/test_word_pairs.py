"""The word-pair model of the quality rules against a plain version, on texts made up for the test."""

import random
from collections import Counter, defaultdict
from math import exp, log

import numpy as np
import pytest

from crashgrid.llm import quality, word_pairs
from crashgrid.llm.perplexity import discounts_of

ODD = ["", " \n\t ", "a", "A a A", "é ÉÉ 🦊", "x" * 30_000, "\x00\x1f\x85 mixed\r\nlines", "the same words " * 2000]


def sentences(n: int, seed: int) -> list[str]:
    """Texts in which every word has only a few that may follow it, some of them frequent."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(400)]
    following = {w: [*rng.sample(words, 3), "the"] for w in words} | {"the": words}
    made = []
    for _ in range(n):
        text = [rng.choice(words)]
        while len(text) < 120:
            text.append(rng.choice(following[text[-1]]))
        made.append(" ".join(text))
    return made


def plain_log_p(texts: list[str], spelling, copies: dict[int, int]) -> list[tuple[float, float] | None]:
    """The same model with one dictionary entry for each pair."""
    split = [[b"", *word_pairs.split_words(t)] for t in texts]
    times = Counter(p for words in split for p in zip(words, words[1:]))
    kinds = Counter(times.values())
    taken = discounts_of(*(kinds[n] for n in (1, 2, 3, 4)))
    taken[1] = 1
    total, free = Counter(), defaultdict(float)
    for (first, _), n in times.items():
        total[first] += n
        free[first] += taken[min(n, 3)]
    vocabulary = [*{w for words in split for w in words}]
    letters = dict(zip(vocabulary, word_pairs.spell(vocabulary, spelling)))

    def log_p(words, copies):
        pairs = [*zip(words, words[1:])]
        found = 0
        for a, b in pairs:
            others, rest = times[a, b] - copies if times[a, b] >= 2 * copies else 0, total[a] - copies
            own = (others - taken[min(others, 3)]) / rest if others else 0
            found += log(own + (min(1, free[a] / rest) if rest > 0 else 1) * exp(letters[b])) if own else (
                log(min(1, free[a] / rest) if rest > 0 else 1) + letters[b])
        return found, sum(letters[b] for _, b in pairs)

    return [log_p(words, copies[i]) if words[1:] else None for i, words in enumerate(split)]


@pytest.mark.parametrize("range_bytes, partitions", [(10**9, 1), (20_000, 5)])
def test_probabilities_equal_those_of_a_plain_model(spark, range_bytes, partitions):
    texts = ODD + sentences(60, 1)
    texts += [f"{texts[-1]} {word}" for word in ("one", "two", "three")]
    rows = spark.createDataFrame(list(enumerate(texts)), "digest long, text string").repartition(partitions)
    spelling = quality.fit_spelling(rows)
    scored = word_pairs.text_log_p(rows, spelling, range_bytes).collect()
    found = {r.text_id: (r.log_p, r.spelling, r.among_copies) for r in scored}
    alone, among = (plain_log_p(texts, spelling, copies) for copies in ({r.text_id: r.copies for r in scored}, dict.fromkeys(range(len(texts)), 1)))
    expected = [a and (*a, b[0]) for a, b in zip(alone, among)]
    assert found.keys() == {i for i, t in enumerate(texts) if t.split()}
    assert all(found[i] == pytest.approx(expected[i], rel=1e-5) for i in found)


def test_near_copies_are_counted(spark):
    texts = sentences(30, 6)
    sizes = [1] * 27 + [2, 5, 40]
    made = [(size, f"{text} {i}") for size, text in zip(sizes, texts) for i in range(size)] + [(1, t) for t in ODD]
    rows = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(made)], "digest long, text string").repartition(3)
    scored = word_pairs.text_log_p(rows, quality.fit_spelling(rows)).collect()
    assert all(r.copies == made[r.text_id][0] for r in scored)


def test_frequent_words_are_all_found(spark):
    texts = sentences(40, 2)
    rows = spark.createDataFrame(list(enumerate(texts)), "digest long, text string").repartition(4)
    spelling = rows.sparkSession.sparkContext.broadcast(quality.fit_spelling(rows))
    packed = rows.mapInArrow(word_pairs._pack(spelling, word_pairs.arrow(word_pairs.SLICE)), word_pairs.SLICE)
    times = Counter(w for t in texts for w in t.encode().split())
    hashes = {w: word_pairs.xxh64_intdigest(w) >> 16 for w in times}
    for ranges in (1, 10, 50):
        found = set(word_pairs.frequent_words(packed, ranges).tolist())
        assert len(found) <= 2 * ranges
        assert {hashes[w] for w, n in times.items() if n * ranges >= times.total() + len(texts)} <= found


def test_no_texts(spark):
    rows = spark.createDataFrame([], "digest long, text string")
    assert word_pairs.text_log_p(rows, quality.fit_spelling(rows)).count() == 0


def test_shuffled_words_are_rejected(spark):
    texts = sentences(300, 3)
    words = texts[0].split()
    random.Random(1).shuffle(words)
    rows = spark.createDataFrame([(i, t, "en") for i, t in enumerate([*texts, " ".join(words)])], "doc_id long, text string, lang string")
    kept = {r.doc_id: r.kept for r in quality.judge_quality(rows).select("doc_id", "quality.kept").collect()}
    assert not kept.pop(len(texts))
    assert kept[0] and sum(kept.values()) >= 0.98 * len(kept)


def test_near_copies_neither_vouch_for_each_other_nor_lose_their_place(spark):
    """A third of the texts are near copies of one; they and all others stay, and a text of shuffled words still goes."""
    rng = random.Random(4)
    texts = sentences(300, 5)
    words = texts[0].split()
    for _ in range(150):
        copy = [*words]
        copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(" ".join(copy))
    shuffled = texts[1].split()
    rng.shuffle(shuffled)
    rows = spark.createDataFrame([(i, t, "en") for i, t in enumerate([*texts, " ".join(shuffled)])], "doc_id long, text string, lang string")
    kept = {r.doc_id: r.kept for r in quality.judge_quality(rows).select("doc_id", "quality.kept").collect()}
    assert not kept.pop(len(texts))
    assert all(kept[i] for i in (0, *range(300, 450)))
    assert sum(kept.values()) >= 0.98 * len(kept)
