"""The Jaccard join against a plain comparison of all pairs, on texts made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from crashgrid.llm import jaccard
from tests.llm.test_corpus_operators import ODD_TEXTS, make_texts


def shingles(text: str | None, size: int = 4) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))}


def plain_groups(rows: list[tuple], percent: int) -> list[tuple]:
    sets = [shingles(t) for _, t in rows]
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    lowest = {}
    for (key, _), x in zip(rows, label):
        if key is not None:
            lowest[x] = min(key, lowest.get(x, key))
    return [(key, len(s), lowest.get(x)) for (key, _), s, x in zip(rows, sets, label)]


def edited(text: str, edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = "edit" + str(rng.randrange(50))
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    """Prose, chains and clouds of near copies at all distances, a passage that stands in many texts, and odd texts."""
    rng = random.Random(5)
    passage = " ".join(f"common{i}" for i in range(40))
    base = [t for t in make_texts(80, 3, 300) if len(t.split()) > 60]
    texts = [*ODD_TEXTS, *base, *(f"{t} {passage}" for t in base[:25]), *(edited(base[0], e % 12, rng) for e in range(60))]
    chain = base[1]
    for _ in range(12):
        texts.append(chain := edited(chain, 2, rng))
    texts += [f"{passage} {i}" for i in range(20)] + [base[2]] * 15
    return [(i if i % 17 else None, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("small", [False, True])
@pytest.mark.parametrize("percent", [85, 60])
def test_equals_comparison_of_all_pairs(spark, monkeypatch, rows, percent, small):
    if small:  # many slices, ranges and tiles
        for name, value in {"SLICE_TOKENS": 3000, "RANGE_BYTES": 5000, "TILE_DOCS": 8, "VOCABULARY": 50}.items():
            monkeypatch.setattr(jaccard, name, value)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit(1) for c in ("id", "size", "tokens", "key", "group")})
    found = jaccard.similar_documents(docs.repartition(3), percent=percent, carry=["doc_id", "group"]).collect()
    order = lambda r: tuple((x is not None, x or 0) for x in r)
    assert sorted(((r.doc_id, r.jaccard["size"], r.jaccard.group) for r in found), key=order) == sorted(plain_groups(rows, percent), key=order)


def test_empty_table(spark):
    assert jaccard.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
