"""Byte-level BPE: whole texts to token ids and back.

The distinct words of a slice of the corpus are encoded together.  An inverted
index lists, for every token pair that can merge, the positions where it
stands; ranks are replayed from the lowest, each at all its positions, and only
the two neighbours of a merged pair are looked at again.  Words once encoded
are remembered within the worker, up to a fixed number.
"""

from __future__ import annotations

from hashlib import sha256
from heapq import heapify, heappop, heappush

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from crashgrid.llm.rows import add_results
from crashgrid.llm.vocabulary import SPLIT_PATTERN

REMEMBERED_WORDS = 300_000
PAIR = 1 << 20


class MergeReplay:
    """Encodes words by the ranks of a vocabulary in which every single byte has an id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.merges = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    self.merges[left * PAIR + right] = rank
        self.byte_pairs = np.array([[ranks.get(bytes([a, b]), -1) for b in range(256)] for a in range(256)], np.int64)

    def encode(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word as little-endian 32-bit integers; a word that is itself a token is that token."""
        whole = [self.ranks.get(w) for w in words]
        rest = self._replay([w for w, rank in zip(words, whole) if rank is None])
        return [next(rest) if rank is None else rank.to_bytes(4, "little") for rank in whole]

    def _replay(self, words: list[bytes]):
        if not words:
            return iter(())
        data = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum([len(w) for w in words])
        after = np.arange(1, len(data) + 1)
        after[ends - 1] = -1
        before = np.arange(-1, len(data) - 1)
        before[ends[:-1]] = -1
        before[0] = -1
        first = np.append(self.byte_pairs[data[:-1], data[1:]], -1)
        first[ends - 1] = -1
        at = np.flatnonzero(first >= 0)
        at = at[np.argsort(first[at], kind="stable")]
        pending, starts = np.unique(first[at], return_index=True)
        index = {rank: part.tolist() for rank, part in zip(pending.tolist(), np.split(at, starts[1:]))} if len(at) else {}
        ids = self._merge(index, first.tolist(), self.byte_ids[data].tolist(), before.tolist(), after.tolist())
        ids = np.array(ids, np.int64)
        left = ids >= 0
        packed = ids[left].astype("<u4").tobytes()
        stops = (np.cumsum(left)[ends - 1] * 4).tolist()
        return (packed[a:b] for a, b in zip([0, *stops], stops))

    def _merge(self, index: dict[int, list[int]], pairs: list[int], ids: list[int], before: list[int],
               after: list[int]) -> list[int]:
        """Replay all merges in place; a position that was merged into its left neighbour gets id -1.

        ``pairs`` holds, per position, the rank at which it merges with its
        right neighbour (-1: never), so that outdated index entries are seen.
        """
        merged = self.merges.get
        heap = list(index)
        heapify(heap)
        while heap:
            rank = heappop(heap)
            places = index.pop(rank)
            places.sort()
            lowest = rank
            for done, i in enumerate(places, 1):
                if pairs[i] != rank:
                    continue
                j = after[i]
                ids[i], ids[j] = rank, -1
                pairs[j] = -1
                after[i] = k = after[j]
                if k >= 0:
                    before[k] = i
                    pairs[i] = new = merged(rank * PAIR + ids[k], -1)
                    if new >= 0:
                        if new in index:
                            index[new].append(i)
                        else:
                            index[new] = [i]
                            heappush(heap, new)
                            lowest = min(lowest, new)
                else:
                    pairs[i] = -1
                h = before[i]
                if h >= 0:
                    pairs[h] = new = merged(ids[h] * PAIR + rank, -1)
                    if new >= 0:
                        if new in index:
                            index[new].append(h)
                        else:
                            index[new] = [h]
                            heappush(heap, new)
                            lowest = min(lowest, new)
                if lowest < rank:
                    # The merge made a pair of a lower rank, which goes first; the other places wait.
                    if done < len(places):
                        index[rank] = places[done:]
                        heappush(heap, rank)
                    break
        return ids


_loaded: dict[bytes, tuple[MergeReplay, dict[str, bytes]]] = {}


def vocabulary_digest(ranks: dict[bytes, int]) -> bytes:
    """Digest that tells vocabularies apart by all their tokens and ids."""
    digest = sha256()
    for token, rank in sorted(ranks.items()):
        digest.update(b"%d %d " % (len(token), rank) + token)
    return digest.digest()


def _replay_of(digest: bytes, ranks) -> tuple[MergeReplay, dict[str, bytes]]:
    """The replay and remembered words of this broadcast vocabulary; workers live longer than tasks."""
    if digest not in _loaded:
        _loaded.clear()
        _loaded[digest] = MergeReplay(ranks.value), {}
    return _loaded[digest]


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", name: str = "encoded",
                 pattern: str = SPLIT_PATTERN, carry: list[str] | None = None) -> DataFrame:
    """Add the token ids of each whole text as ``name.ids``.

    ``ids`` packs the ids as little-endian unsigned 32-bit integers.  No string
    of a text is read as a special token.  A null or empty text has no ids.
    """
    shared, digest = docs.sparkSession.sparkContext.broadcast(ranks), vocabulary_digest(ranks)

    def start():
        replay, known = _replay_of(digest, shared)
        pieces_of = regex.compile(pattern).findall

        def encode(texts):
            pieces = [pieces_of(t) if t else [] for t in texts]
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            new = list(set().union(*pieces).difference(known))
            known.update(zip(new, replay.encode([w.encode() for w in new])))
            return [[b"".join(map(known.__getitem__, p)) for p in pieces]]

        return encode

    return add_results(docs, [text], name, StructType([StructField("ids", BinaryType())]), start, carry)


def decode_ids(tokens: DataFrame, ranks: dict[bytes, int], ids: str = "ids", name: str = "decoded",
               carry: list[str] | None = None) -> DataFrame:
    """Add the bytes that packed ids stand for as ``name.bytes``; null ids give no bytes.

    Bytes and not a string, since a cut-off list of ids may end within a character.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(ranks)

    def start():
        token_of = {rank: token for token, rank in shared.value.items()}.__getitem__
        return lambda packed: [[b"".join(map(token_of, np.frombuffer(p or b"", "<u4").tolist())) for p in packed]]

    return add_results(tokens, [ids], name, StructType([StructField("bytes", BinaryType())]), start, carry)
