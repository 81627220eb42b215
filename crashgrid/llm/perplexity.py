"""Modified Kneser-Ney n-gram model over character n-grams, in sorted arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from crashgrid.llm.grams import BITS

ALPHABET = 1 << BITS


@dataclass
class Level:
    """One order of the model: probabilities of seen n-grams and back-off weights of seen contexts, sorted by code."""

    grams: np.ndarray
    log_p: np.ndarray
    contexts: np.ndarray
    log_backoff: np.ndarray


def discounts(counts: np.ndarray) -> np.ndarray:
    """Discount for a count of 0, 1, 2 and 3 or more in a table of counts."""
    return discounts_of(*(int((counts == c).sum()) for c in (1, 2, 3, 4)))


def discounts_of(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """Discount for a count of 0, 1, 2 and 3 or more, from how many n-grams occur one to four times.

    Small or saturated tables may lack such n-grams; a discount that cannot be
    estimated, or that would take away a whole count, is 0.5.
    """
    found = [0.0, 0.5, 0.5, 0.5]
    if n1 and n2:
        y = n1 / (n1 + 2 * n2)
        for c, (low, high) in enumerate(((n1, n2), (n2, n3), (n3, n4)), 1):
            value = c - (c + 1) * y * high / low if low else 0.5
            found[c] = value if 0 < value < c else 0.5
    return np.array(found)


class KneserNey:
    """Interpolated model built from the counts of all n-grams of the highest order."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, n: int):
        order = np.argsort(grams)
        tables = [(grams[order].astype(np.uint32), counts[order])]
        for k in range(n - 1, 0, -1):
            # Lower orders count the distinct symbols seen before an n-gram, not its occurrences.
            tables.append(np.unique(tables[-1][0] & np.uint32((1 << BITS * k) - 1), return_counts=True))
        self.levels: list[Level] = []
        for codes, seen in reversed(tables):
            taken = discounts(seen)[np.minimum(seen, 3)]
            contexts, first = np.unique(codes >> np.uint32(BITS), return_index=True)
            at = np.searchsorted(contexts, codes >> np.uint32(BITS))
            total = np.add.reduceat(seen, first) if len(codes) else seen
            free = np.add.reduceat(taken, first) / total if len(codes) else taken
            lower = np.exp(self._log_p(codes, len(self.levels))) if len(codes) else taken
            p = (seen - taken) / total[at] + free[at] * lower
            self.levels.append(Level(codes, np.log(p).astype(np.float32), contexts, np.log(free).astype(np.float32)))

    def _log_p(self, codes: np.ndarray, k: int) -> np.ndarray:
        """Log probability of the last symbol of each code given the ``k - 1`` before it."""
        if k == 0:
            return np.full(len(codes), -np.log(ALPHABET), np.float32)
        level = self.levels[k - 1]
        codes = codes & np.uint32((1 << BITS * k) - 1)
        at = np.minimum(np.searchsorted(level.grams, codes), len(level.grams) - 1)
        result = level.log_p[at]
        unseen = np.flatnonzero(level.grams[at] != codes)
        if len(unseen):
            left = codes[unseen]
            context = left >> np.uint32(BITS)
            at = np.minimum(np.searchsorted(level.contexts, context), len(level.contexts) - 1)
            weight = np.where(level.contexts[at] == context, level.log_backoff[at], np.float32(0))
            result[unseen] = weight + self._log_p(left, k - 1)
        return result

    def log_p(self, codes: np.ndarray) -> np.ndarray:
        """Log probability of the last symbol of each n-gram of the highest order given the others."""
        if not len(self.levels[-1].grams):
            return self._log_p(codes, 0)
        return self._log_p(codes, len(self.levels))
