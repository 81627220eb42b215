"""Modified Kneser-Ney model of all word pairs of a corpus, and the probability of every text under it.

The model grows with the corpus: no pair is left out.  A word's probability
after another comes from how often the two stand together in distinct texts,
and beyond that from its spelling.

A text is no evidence for itself, and neither are its near copies: else odd texts
would vouch for their own words, and clean ones with many near copies would seem
to be nothing but repetition.  How many there are shows in a few windows of five words,
those with the least hashes, which near copies share.  Pairs count for a text only
if they are at least twice as frequent as it has copies, and less those copies.
That hides what other texts say about rarer pairs, so a second probability, which
leaves out the text alone, bounds the true one from the other side.

Pairs are counted by ranges of hashes, in sorted arrays.  Tasks pack the texts
of a slice into one row, send each distinct pair of a slice once to the range of
its first word, and get the corpus's counts back.  First words so frequent that
they would fill a range are spread over all ranges by the second word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from crashgrid.llm.grams import grams, symbols
from crashgrid.llm.perplexity import KneserNey, discounts_of
from crashgrid.llm.rows import store

SLICE_WORDS = 2_000_000  # words of the texts that are packed together
RANGE_BYTES = 32_000_000  # texts whose pairs are counted together
SPELLED = 100_000  # words spelled at once
WINDOW = 5  # words that stand together only in copies of a text
SKETCH = 8  # windows of each text that are looked for in others
STEPS = 64  # in which a word's spelling is rounded, for each unit of log probability
HASH_BITS = 48
LOW = np.uint64(32)
START = b""  # stands before the first word of a text

SLICE = "slice long, texts array<long>, sizes array<long>, words binary, hashes binary, spelling binary, windows array<long>"
SENT = "place long, slice long, at binary, first binary, second binary, times binary"
COUNTED = ("slice long, at binary, times binary, firsts binary, frequent_at array<long>, frequent array<long>, "
           "sums array<struct<word: long, n: long, once: long, twice: long, more: long>>, seen array<long>")
ANSWER = ("slice long, texts array<long>, sizes array<long>, words binary, spelling binary, at binary, times binary, firsts binary, "
          "frequent_at array<long>, frequent array<long>, copied array<long>, copies array<long>")


def squeeze(values: np.ndarray) -> bytes:
    """Whole numbers below ``2 ** 48``, bytes of equal weight together, as they then compress well."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:HASH_BITS // 8]
    return zstandard.compress(planes.tobytes(), 3)


def expand(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(HASH_BITS // 8, -1)
    wide = np.zeros((planes.shape[1], 8), np.uint8)
    wide[:, :HASH_BITS // 8] = planes.T
    return wide.view("<u8").ravel()


def squeeze_sorted(values: np.ndarray) -> bytes:
    return squeeze(np.diff(values.astype(np.uint64), prepend=np.uint64(0)))


def expand_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(expand(data), dtype=np.uint64)


def split_words(text: str) -> list[bytes]:
    """Runs of anything but ASCII white space, A-Z in lower case."""
    return text.encode().lower().split()


def spell(words: list[bytes], model: KneserNey) -> np.ndarray:
    """Log probability of each word's letters and of its end, rounded to ``1 / STEPS``."""
    order, found = len(model.levels), [np.empty(0)]
    for i in range(0, len(words), SPELLED):
        folded, starts = symbols([w.decode() for w in words[i:i + SPELLED]], order - 1)
        found.append(np.add.reduceat(model.log_p(grams(folded, order)).astype(np.float64), starts))
    return np.round(np.concatenate(found) * STEPS) / STEPS


def pairs_of(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Each word of the texts with the one before it, which is in the high bits.  Every text begins with ``START``."""
    inside = np.ones(len(words), bool)
    inside[np.cumsum(sizes) - sizes] = False
    return (words[:-1] << LOW | words[1:])[inside[1:]]


def sketch(words: np.ndarray) -> np.ndarray:
    """The ``SKETCH`` least hashes of a text's windows, filled up with -1.  A shorter text is one window."""
    width = min(WINDOW, len(words))
    mixed = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        mixed = (mixed ^ words[i:i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> LOW
    least = np.unique(mixed >> np.uint64(1))[:SKETCH].astype(np.int64)
    return np.pad(least, (0, SKETCH - len(least)), constant_values=-1)


def place_of(hashes: np.ndarray, ranges: int) -> np.ndarray:
    return (hashes >> np.uint64(HASH_BITS - 32)) * np.uint64(ranges) >> LOW


def batch_of(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def arrow(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _pack(spelling, schema: pa.Schema):
    """Pack texts: one row for each slice, its distinct words numbered in the order of their hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, number = spelling.value, TaskContext.get().partitionId() << 32

        def slice_row() -> pa.RecordBatch:
            words = list(known)
            hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words)) >> np.uint64(64 - HASH_BITS)
            order = np.argsort(hashes, kind="stable")
            rank = np.empty(len(words), np.uint64)
            rank[order] = np.arange(len(words), dtype=np.uint64)
            letters = -STEPS * spell(words, model)[order]
            return batch_of([(number, keys, list(map(len, parts)), squeeze(rank[np.concatenate(parts)]),
                              squeeze_sorted(hashes[order]), squeeze(letters),
                              np.concatenate([sketch(hashes[p]) for p in parts]).tolist())], schema)

        known, keys, parts, held = defaultdict(count().__next__), [], [], 0
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = split_words(text.as_py())
                if words:
                    keys.append(key)
                    parts.append(np.fromiter(map(known.__getitem__, [START, *words]), np.int64, len(words) + 1))
                    held += len(words)
                if held > SLICE_WORDS:
                    yield slice_row()
                    number, known, keys, parts, held = number + 1, defaultdict(count().__next__), [], [], 0
        if parts:
            yield slice_row()

    return run


def frequent_words(packed: DataFrame, ranges: int) -> np.ndarray:
    """Sorted hashes of all words that make up ``1 / ranges`` of the corpus; at most ``2 * ranges`` words are returned."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, hashes in zip(*(c.to_pylist() for c in batch.columns)):
                times = np.bincount(expand(words).astype(np.int64))
                often = times * (2 * ranges) >= times.sum()
                yield pa.RecordBatch.from_arrays([pa.array(expand_sorted(hashes)[often].astype(np.int64)), pa.array(times[often])], ["word", "n"])

    total = packed.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    found = packed.select("words", "hashes").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return np.sort(found.where(F.col("n") * 2 * ranges >= total).select("word").toArrow()["word"].to_numpy()).astype(np.uint64)


def count_copies(packed: DataFrame) -> DataFrame:
    """For each slice, the places of its texts with near copies (``copied``) and how many each has, itself included.

    It is the median of how many texts share each window of the text's sketch.
    """
    windows = packed.select("slice", F.posexplode("windows").alias("at", "window")).where("window >= 0")
    shared = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1")
    times = F.sort_array(F.collect_list(F.coalesce("n", F.lit(1))))
    texts = windows.join(shared, "window", "left").groupBy("slice", F.floor(F.col("at") / SKETCH).alias("text")).agg(times.alias("times"))
    found = texts.select("slice", "text", F.get("times", F.floor(F.size("times") / 2).cast("int")).alias("n")).where("n > 1")
    both = found.groupBy("slice").agg(F.collect_list(F.struct("text", "n")).alias("both"))
    return both.select("slice", F.col("both.text").alias("copied"), F.col("both.n").alias("copies"))


def _send(frequent, ranges: int, schema: pa.Schema):
    """Send each distinct pair of a slice to its range, with its place among the slice's pairs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                hashes = expand_sorted(row["hashes"])
                pairs, times = np.unique(pairs_of(expand(row["words"]), np.array(row["sizes"])), return_counts=True)
                first, second = hashes[pairs >> LOW], hashes[pairs & np.uint64(0xFFFFFFFF)]
                place = place_of(np.where(np.isin(first, frequent.value), second, first), ranges)
                order = np.argsort(place, kind="stable")
                ends = np.searchsorted(place[order], np.arange(ranges + 1))
                for r in np.flatnonzero(np.diff(ends)).tolist():
                    at = order[ends[r]:ends[r + 1]]
                    yield batch_of([(r, row["slice"], squeeze_sorted(at), squeeze_sorted(first[at]),
                                     squeeze(second[at] >> np.uint64(HASH_BITS - 32)), squeeze(times[at]))], schema)

    return run


def _count(frequent, schema: pa.Schema):
    """Counts of the pairs of one range for each slice that has them, with those of their first words.

    ``firsts`` has, for the first words in order, their pairs' occurrences and how
    many of their pairs occur once, twice and more often.  A frequent word has only
    part of its pairs here, so its share is given in ``sums``.
    """
    def run(table: pa.Table) -> pa.Table:
        parts = table.to_pylist()
        firsts = [expand_sorted(p["first"]) for p in parts]
        ends = np.cumsum([0, *map(len, firsts)])
        words, first = np.unique(np.concatenate(firsts), return_inverse=True)
        pairs, same = np.unique(first.astype(np.uint64) << LOW | np.concatenate([expand(p["second"]) for p in parts]), return_inverse=True)
        times = np.bincount(same, np.concatenate([expand(p["times"]) for p in parts])).astype(np.int64)
        owner = (pairs >> LOW).astype(np.int64)
        sums = np.stack([np.bincount(owner, times, len(words)),
                         *(np.bincount(owner[np.minimum(times, 3) == n], minlength=len(words)) for n in (1, 2, 3))]).astype(np.int64)
        spread = np.isin(words, frequent.value)
        partial = [dict(zip(("word", "n", "once", "twice", "more"), v)) for v in np.stack([words[spread].astype(np.int64), *sums[:, spread]], 1).tolist()]
        seen = [int((times == n).sum()) for n in (1, 2, 3, 4)]
        rows = []
        for part, start, end in zip(parts, ends, ends[1:]):
            own = np.unique(first[start:end])
            often = np.flatnonzero(spread[own])
            rows.append((part["slice"], part["at"], squeeze(times[same[start:end]]), squeeze(sums[:, own].ravel()), often.tolist(),
                         words[own[often]].astype(np.int64).tolist(), None if rows else partial, None if rows else seen))
        return pa.Table.from_batches([batch_of(rows, schema)])

    return run


def _score(totals, taken: np.ndarray, schema: pa.Schema):
    """Log probability of each text of a slice, from the counts that the ranges sent back."""
    def run(table: pa.Table) -> pa.Table:
        parts = table.to_pylist()
        own = next(p for p in parts if p["words"] is not None)
        sizes = np.array(own["sizes"])
        pairs, same = np.unique(pairs_of(expand(own["words"]), sizes), return_inverse=True)
        first, second = (pairs >> LOW).astype(np.int64), (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)
        spelling = expand(own["spelling"]) / -STEPS
        times, sums = np.zeros(len(pairs), np.int64), np.ones((4, len(spelling)))
        for part in parts:
            if part["at"] is not None:
                at = expand_sorted(part["at"]).astype(np.int64)
                times[at] = expand(part["times"])
                found = expand(part["firsts"]).reshape(4, -1).astype(np.float64)
                for i, word in zip(part["frequent_at"], part["frequent"]):
                    found[:, i] = totals.value[word]
                sums[:, np.unique(first[at])] = found
        starts = np.cumsum(sizes - 1) - (sizes - 1)
        copies = np.ones(len(sizes), np.int64)
        for part in parts:
            if part["copied"]:
                copies[part["copied"]] = part["copies"]
        free = sum(d * k for d, k in zip(taken[1:], sums[1:]))
        found = times[same], sums[0][first][same], free[first][same], spelling[second][same]
        alone, among = (pair_log_p(*found, left_out, taken) for left_out in (np.repeat(copies, sizes - 1), 1))
        texts = (np.add.reduceat(v, starts) for v in (alone, among, found[-1]))
        return pa.Table.from_arrays([pa.array(own["texts"], pa.int64()), *map(pa.array, texts), pa.array(copies)], schema=schema)

    return run


def pair_log_p(times: np.ndarray, n: np.ndarray, free: np.ndarray, spelling: np.ndarray,
               copies: np.ndarray | int, taken: np.ndarray) -> np.ndarray:
    """Log probability of each pair's second word after its first, the text's own copies left out.

    It is what the discounts leave to the pair, and the word's spelling weighted by
    what they took (``free``) from all pairs of the first word, which occurs ``n`` times.
    """
    others = np.where(times >= 2 * copies, times - copies, 0)
    rest = np.maximum(n - copies, 1)
    with np.errstate(divide="ignore"):
        own = np.log((others - taken[np.minimum(others, 3)]) / rest)
        return np.logaddexp(own, np.log(np.where(n > copies, np.minimum(free / rest, 1), 1)) + spelling)


def text_log_p(texts: DataFrame, spelling: KneserNey, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``(text_id, log_p, among_copies, spelling, copies)`` of every text: its log probability under the model of all
    texts but its near copies, that under the model of all others, that of its words' spelling alone, and how many
    near copies it has, itself included.

    ``texts`` has a number and a text that is not null in each row, and each text
    once.  Texts without words are left out.  ``spelling`` models the characters
    of words, with one white space less than its order between them.  Pairs are
    told apart by 80 bits of their words' hashes.
    """
    context, total = texts.sparkSession.sparkContext, texts.agg(F.sum(F.octet_length(F.col(texts.columns[1])))).first()[0] or 0
    ranges = total // range_bytes + 1
    packed = store(texts.mapInArrow(_pack(context.broadcast(spelling), arrow(SLICE)), SLICE))
    frequent = context.broadcast(frequent_words(packed, ranges))
    sent = packed.select("slice", "sizes", "words", "hashes").mapInArrow(_send(frequent, ranges, arrow(SENT)), SENT)
    counted = store(sent.groupBy("place").applyInArrow(_count(frequent, arrow(COUNTED)), COUNTED))
    # One row for each frequent word, of which there are at most two for each range.
    sums = counted.select(F.inline("sums")).groupBy("word").agg(*(F.sum(c).alias(c) for c in ("n", "once", "twice", "more"))).collect()
    seen = counted.agg(*(F.sum(F.col("seen")[i]) for i in range(4))).first()
    taken = discounts_of(*(n or 0 for n in seen))
    taken[1] = 1.0  # One other text that has a pair may be a near copy with few counts.
    copies = store(count_copies(packed))
    answers = packed.unionByName(counted, allowMissingColumns=True).unionByName(copies, allowMissingColumns=True).select(
        *(c.split()[0] for c in ANSWER.split(", ")))
    result = "text_id long, log_p double, among_copies double, spelling double, copies long"
    return answers.groupBy("slice").applyInArrow(
        _score(context.broadcast({s.word: tuple(s)[1:] for s in sums}), taken, arrow(result)), result)
