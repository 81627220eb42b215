"""Each corpus operator against a plain version of what it computes, on small texts made up for the test."""

import hashlib
import random
from collections import Counter
from itertools import combinations, product
from math import log

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from crashgrid.llm import byte_bpe, decontaminate, grams, languages, licences, perplexity, quality, sharding, simhash, token_counts
from crashgrid.llm.vocabulary import RANK_FILE, SPLIT_PATTERN, read_ranks, tokenizer_file

SCHEMA = "doc_id long, text string, lang string"
ODD_TEXTS = [None, "", " \n\t ", "a", " ", "🦊 é  x", "### $$$", "9 9 9", "one two", "the same words " * 3000, "x" * 300_000,
             "Same text.", "Same text.", "same TEXT.", "\x00\x1f\x85 mixed \r\n lines\r\n lines\r\n", "Straße ÄÖÜ İstanbul"]


def make_texts(n: int, seed: int, size: int = 80) -> list[str]:
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 5))) for _ in range(60)]
    return [" ".join(rng.choices(words, k=rng.randint(0, size))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    return ODD_TEXTS + make_texts(60, 1)


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i if i != 3 else None, t, ["en", "de", None][i % 3]) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(tokenizer_file(RANK_FILE))


def test_encoding_equals_tiktoken_and_round_trips(docs, texts, ranks):
    encoded = byte_bpe.encode_texts(docs, ranks).select("text", "encoded.ids")
    rows = byte_bpe.decode_ids(encoded, ranks).collect()
    expected = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert len(rows) == len(texts)
    for row in rows:
        text = row.text or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == expected.encode_ordinary(text)
        assert bytes(row.decoded.bytes) == text.encode()


def test_merge_that_makes_a_lower_rank_goes_first():
    # "xy" merges late, yet "xyz" has a lower rank than "xy": after the first "xy" the new pair is due at once.
    ranks = {bytes([b]): b for b in range(256)} | {b"xyz": 256, b"xy": 257, b"zx": 258}
    expected = tiktoken.Encoding("own", pat_str=r"[xyz]+", mergeable_ranks=ranks, special_tokens={})
    replay = byte_bpe.MergeReplay(ranks)
    words = ["".join(w) for n in range(1, 8) for w in product("xyz", repeat=n)]
    for word, ids in zip(words, replay.encode([w.encode() for w in words])):
        assert np.frombuffer(ids, "<u4").tolist() == expected.encode_ordinary(word)


def test_token_counts_are_those_of_the_best_split():
    rng = random.Random(4)
    scores = {w.encode(): -rng.random() * 9 for n in (1, 2, 3) for w in map("".join, product("abc", repeat=n)) if n == 1 or rng.random() < 0.5}
    words = ["".join(rng.choices("abc", k=rng.randint(1, 9))).encode() for _ in range(200)]

    def brute(word):
        best = (0.0, 0)
        splits = [[*map(word.__getitem__, map(slice, (0, *cut), (*cut, len(word))))]
                  for n in range(len(word)) for cut in combinations(range(1, len(word)), n)]
        return min((round(-sum(scores[p] for p in s), 9), len(s)) for s in splits if all(p in scores for p in s))[1] if word else best[1]

    assert token_counts.count_tokens(words, scores) == {w: brute(w) for w in words}


def test_token_counts_cover_whole_texts(docs, texts, ranks):
    rows = token_counts.add_token_counts(docs, token_counts.rank_scores(ranks)).select("text", "tokens.*").collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.n_tokens > 0) == bool(row.text) and row.n_words <= row.n_tokens <= len((row.text or "").encode())


def plain_counts(text):
    import re
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    times = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i in range(len(words) - 2) if times[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines, again = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in lines
            lines.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(inside)


def test_quality_counts(texts):
    more = texts + ["a b c a b c d", "x\nx\n \n \ny\nx", "a b a b a", "<|>&%$*#"]
    assert [quality.text_counts(t) for t in more] == [plain_counts(t) for t in more]


def test_quality_keeps_prose_and_rejects_noise(spark):
    prose = [" ".join(make_texts(3, 7 + i)) + " abc" * (i % 2) for i in range(0, 1)] + make_texts(200, 3, 400)
    rng = random.Random(5)
    noise = ["".join(rng.choices("qxzjkw#%0123456789 ", k=3000)) for _ in range(4)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(prose + noise)], SCHEMA)
    rows = quality.judge_quality(docs, carry=["doc_id"]).select("doc_id", "quality.*").collect()
    kept = {r.doc_id: r.kept for r in rows}
    passed = [r.doc_id for r in rows if r.doc_id < len(prose) and not r.base_failed]
    assert len(passed) > 100 and sum(kept[i] for i in passed) >= 0.98 * len(passed)
    assert not any(kept[i] for i in range(len(prose), len(prose) + 4))
    assert all(not r.kept for r in rows if r.base_failed)


def test_copies_change_no_verdict_of_their_language(spark):
    prose = [t for t in make_texts(200, 3, 400) if len(t.split()) > 100]
    rows = [(i, t, "de") for i, t in enumerate(prose)] + [(i, prose[0], "de") for i in range(1000, 1000 + 4 * len(prose))]
    kept = {r.doc_id: r.kept for r in quality.judge_quality(spark.createDataFrame(rows, SCHEMA)).select("doc_id", "quality.kept").collect()}
    assert kept[0] and all(kept[i] for i in kept if i >= 1000)
    assert sum(kept[i] for i in range(len(prose))) >= 0.98 * len(prose)


def test_kneser_ney_probabilities_sum_to_one():
    text = " ".join(make_texts(20, 9))
    codes, counts = np.unique(grams.grams(grams.symbols([text], 2)[0], 3), return_counts=True)
    model = perplexity.KneserNey(codes, counts, 3)
    for context in [*np.unique(codes >> 6)[:20].tolist(), 63 << 6 | 63]:
        following = np.arange(64, dtype=np.uint32) + np.uint32(context << 6)
        assert abs(np.exp(model.log_p(following).astype(float)).sum() - 1) < 1e-3


def plain_fingerprint(text, n):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + n]), 42) for i in range(max(1, len(words) - n + 1))]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) * (value >> 63)


def test_fingerprints(spark, texts):
    assert [simhash.fingerprint(t, 3) for t in texts] == [plain_fingerprint(t, 3) for t in texts]
    text = "Some THREE words or more"
    shingles = spark.createDataFrame([("some three words",)], "s string").select(F.xxhash64("s")).first()[0]
    assert simhash.fingerprint(text[:16], 3) == shingles


@pytest.mark.parametrize("tile", [2_000, 7])
def test_near_links_join_what_brute_force_joins(spark, monkeypatch, tile):
    monkeypatch.setattr(simhash, "TILE", tile)
    rng = random.Random(6)
    bases = [rng.getrandbits(64) for _ in range(40)] + [0, (1 << 64) - 1]
    values = {b ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(0, 3))}) for b in bases for _ in range(12)}
    signed = sorted(v - (1 << 64) * (v >> 63) for v in values)
    frame = spark.createDataFrame([(v,) for v in signed], "bits long")
    links = simhash.near_links(frame, 2).collect()
    assert all((a ^ b).bit_count() <= 64 for a, b in links)

    def groups(pairs):
        group = {v: {v} for v in signed}
        for a, b in pairs:
            if group[a] is not group[b]:
                group[a] |= group[b]
                for v in group[b]:
                    group[v] = group[a]
        return {frozenset(g) for g in group.values()}

    near = [(a, b) for a, b in combinations(signed, 2) if ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 2]
    assert len(near) > 100 and groups(links) == groups(near)


def test_copies_share_a_group_and_one_stays(docs, texts):
    rows = {r.doc_id: r.simhash for r in simhash.near_duplicates(docs, carry=["doc_id"]).collect()}
    same = [i for i, t in enumerate(texts) if (t or "").lower() == "same text."]
    assert {rows[i].group for i in same} == {same[0]}
    assert {rows[i].group for i, t in enumerate(texts) if not (t or "").split() and t != " "} == {0}
    left = simhash.first_of_each_group(docs)
    assert left.columns == docs.columns and left.count() == len({(r.group, r.bits if r.group is None else 0) for r in rows.values()})


def plain_leaks(text, items, window):
    words, hit, found = decontaminate.words_of(text), set(), set()
    for item, item_text in items:
        own = decontaminate.words_of(item_text)
        for i in range(max(1, len(own) - window + 1) if own else 0):
            piece = own[i:i + window]
            for j in range(len(words) - len(piece) + 1):
                if words[j:j + len(piece)] == piece:
                    hit.update(range(j, j + len(piece)))
                    found.add(item)
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block", [8_000_000, 150])
def test_leaks_equal_brute_force(spark, docs, texts, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "ITEM_BYTES", block)
    rng = random.Random(8)
    source = [t for t in texts if t and len(t.split()) > 12 and len(t) < 1000]
    items = [("0", "hgfe zz"), ("1", ""), ("2", None), ("3", "Same, TEXT")]
    for i in range(4, 16):
        words = rng.choice(source).split()
        start = rng.randrange(len(words) - 6)
        items.append((str(i), " ".join(words[start:start + rng.randint(2, 9)])))
    found = decontaminate.find_leaks(docs, spark.createDataFrame(items, "item_id string, text string"), window=4).collect()
    assert len(found) == len(texts)
    total = 0
    for row in found:
        hit = sum(s.end - s.start for s in row.leaks.spans)
        assert (row.leaks.n_words, hit, row.leaks["items"]) == plain_leaks(row.text, items, 4)
        assert (row.leaks.cleaned is None) == (hit == 0)
        if hit:
            assert len(decontaminate.words_of(row.leaks.cleaned)) == row.leaks.n_words - hit
        total += hit
    assert total > 50


def test_copies_of_an_item_are_spread_over_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "ITEM_BYTES", 1000)
    sizes, make = [], decontaminate.Items.__init__

    def counted(self, items, window):
        sizes.append(len(items))
        make(self, items, window)

    monkeypatch.setattr(decontaminate.Items, "__init__", counted)
    passage = "some words of an item that many rows hold"
    items = spark.createDataFrame([(i, passage) for i in range(100)] + [(None, passage)] * 100, "item_id long, text string")
    found = decontaminate.find_leaks(spark.createDataFrame([(1, f"so {passage} here", None)], SCHEMA), items, window=4).first().leaks
    assert sum(sizes) == 101 and max(sizes) < 60
    assert found["items"] == sorted(map(str, range(100))) and [tuple(s) for s in found.spans] == [(1, 10)]


def test_languages_on_held_out_and_mixed_texts(spark):
    rng = random.Random(2)
    syllables = {"aa": "ba ko mi tu sel".split(), "bb": "sch ür ein keit pf".split()}
    write = lambda lang, n: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(n))
    train = spark.createDataFrame([(i, write(l, 60), l) for i, l in enumerate(["aa", "bb"] * 40)], SCHEMA)
    model = languages.fit_languages(train)
    tests = [("aa", write("aa", 20)), ("bb", write("bb", 20)), ("mixed", write("aa", 120) + " " + write("bb", 80)), ("und", None),
             ("und", "12 34 !!"), ("und", "")]
    rows = languages.detect_languages(spark.createDataFrame([(i, t, l) for i, (l, t) in enumerate(tests)], SCHEMA), model).collect()
    for row in rows:
        found = row.language
        if row.lang == "mixed":
            assert found.languages == ["aa", "bb"] and abs(found.share - 0.6) < 0.03
        else:
            assert found.main == row.lang and found.share == (0 if row.lang == "und" else 1)


def test_all_languages_of_a_mixed_text_are_found(spark):
    rng = random.Random(3)
    letters = {"aa": "abcd", "bb": "efgh", "cc": "ijkl", "dd": "mnop", "ee": "qrst"}
    write = lambda lang, n: " ".join("".join(rng.choices(letters[lang], k=6)) for _ in range(n))
    model = languages.fit_languages(spark.createDataFrame([(i, write(l, 60), l) for i, l in enumerate([*letters] * 20)], SCHEMA))
    mixed = " ".join(write(l, 100 + 20 * i) for i, l in enumerate(letters))
    found = languages.detect_languages(spark.createDataFrame([(0, mixed, None)], SCHEMA), model).first().language
    assert found.languages == ["ee", "dd", "cc", "bb", "aa"]
    assert all(abs(s - n / 700) < 0.01 for s, n in zip(found.shares, (180, 160, 140, 120, 100), strict=True))


def test_sharding_is_a_balanced_and_stable_shuffle(spark):
    for total in (0, 1, 2, 7, 24, 1000, 4097):
        rows = spark.range(total).select(F.col("id").alias("k"))
        placed = sharding.assign_shards(rows.repartition(5), 7, ["k"]).select("k", "placed.*").collect()
        assert sorted(r.number for r in placed) == list(range(total)) and all(r.number == r.k for r in placed)
        slots = {}
        for r in placed:
            slots.setdefault(r.shard, []).append(r.slot)
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        counts = [len(slots.get(i, [])) for i in range(7)]
        assert max(counts) - min(counts) <= 1
        again = sharding.assign_shards(rows.coalesce(1), 7, ["k"]).select("k", "placed.*").collect()
        assert {tuple(r) for r in placed} == {tuple(r) for r in again}


def test_sharding_spreads_equal_and_null_keys(spark):
    rows = spark.range(900).select(F.when(F.col("id") % 3 == 0, 5).when(F.col("id") % 3 == 1, F.col("id")).alias("k"))
    placed = sharding.assign_shards(rows, 24, ["k"]).select("placed.*").collect()
    assert sorted(r.number for r in placed) == list(range(900))
    assert set(Counter(r.shard for r in placed).values()) == {37, 38}


def test_licences(spark):
    known = licences.known_licences(spark)
    mit = {r.licence: r.text for r in known.collect()}["MIT"]
    changed = mit.upper().replace("<YEAR> <COPYRIGHT HOLDERS>", "1999 Some Body").replace(".\n", " .\r\n\r\n").replace("-", "")
    changed = changed.replace("MIT LICENSE", "\"MIT\" Licence")
    docs = [(0, mit, None), (1, changed, None), (2, mit + " And more.", None), (3, "Prose.\nReleased under the MIT licence\nAll rights reserved", None),
            (4, None, None), (5, "", None), (6, "Copyright (c) 2020 Me", None), (7, "he released under the MIT License. Or so", None)]
    rows = licences.scan_licences(spark.createDataFrame(docs, SCHEMA), known).orderBy("doc_id").collect()
    assert [r.licences.whole for r in rows] == ["MIT", "MIT", None, None, None, None, None, None]
    assert [r.licences.notices for r in rows] == [[], [], [], ["MIT", "proprietary"], [], [], [], []]


@pytest.mark.parametrize("licence", ["Apache-2.0", "GPL-3.0", "MPL-2.0", "CC0-1.0"])
def test_long_licences(spark, licence):
    known = licences.known_licences(spark)
    text = {r.licence: r.text for r in known.collect()}[licence]
    docs = [(0, " ".join(text.upper().split(" ")).replace("\n", "\r\n"), None), (1, text[:len(text) // 2], None)]
    rows = licences.scan_licences(spark.createDataFrame(docs, SCHEMA), known).orderBy("doc_id").collect()
    assert [r.licences.whole for r in rows] == [licence, None]


def test_usual_forms_of_short_licences(spark):
    known = licences.known_licences(spark)
    text = {r.licence: r.text for r in known.collect()}
    mit, bsd = text["MIT"], text["BSD-3-Clause"]
    assert mit.startswith("MIT License\n") and "Neither the name of the copyright holder nor" in bsd
    docs = [(0, mit.replace("MIT License", "The MIT License (MIT)", 1), None), (1, mit.removeprefix("MIT License\n"), None),
            (2, bsd.replace("Neither the name of the copyright holder nor", "Neither the name of Birch & Alder, Inc. nor"), None),
            (3, "MIT License", None), (4, "Neither the name of a nor b", None)]
    rows = licences.scan_licences(spark.createDataFrame(docs, SCHEMA), known).orderBy("doc_id").collect()
    assert [r.licences.whole for r in rows] == ["MIT", "MIT", "BSD-3-Clause", None, None]


def test_vocabularies_that_end_alike_are_told_apart(spark):
    letters = {bytes([b]): b for b in range(256)}
    ends = {b"yy": 258, b"yz": 259, b"zz": 260}
    docs = spark.createDataFrame([(1, "abcd", None)], SCHEMA).coalesce(1)
    for first, ids in ((b"ab", [256, 257]), (b"bc", [97, 256, 100])):
        ranks = letters | {first: 256, b"cd": 257} | ends
        packed = byte_bpe.encode_texts(docs, ranks).first().encoded.ids
        assert np.frombuffer(packed, "<u4").tolist() == ids


def test_many_items_with_one_prompt_build_fast():
    from time import process_time
    prompt = decontaminate.words_of("answer the question below and give your reasons in full sentences please now")
    began = process_time()
    items = decontaminate.Items([(str(i), [*prompt, b"q%d" % i]) for i in range(50_000)], 10)
    assert process_time() - began < 60
    assert len(items.search(prompt)[1]) == 50_000
