"""Histogram-based bin packing of piece lengths into sequences.

The histogram has at most ``capacity`` entries, and sequences with the same layout are planned as
one pattern, so time and memory scale with the capacity rather than the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple


class PackingPattern(NamedTuple):
    """A layout of piece ``lengths`` shared by ``copies`` sequences."""

    lengths: tuple[int, ...]
    copies: int


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that exactly cover ``histogram`` (piece counts by length).

    Lengths are processed in descending order. If one, two or three other lengths exactly fill the
    remaining capacity, that combination is used as often as the counts allow. Residual pieces are
    packed with best-fit decreasing.

    Single complements are always optimal, so they are matched first. Pairs and triples may consume
    short pieces that the residuals need, so the last ones are rolled back if that saves sequences.
    """
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"pieces must hold between 1 and {capacity} tokens")
    available = Counter(histogram)
    index = _SumIndex(available, capacity)
    single_fits = _fill_exactly(available, capacity, index.singles)
    multi_fits = _fill_exactly(available, capacity, index.pairs_and_triples)

    def complete_plan(exact_fits: list[PackingPattern]) -> list[PackingPattern]:
        residuals = Counter(histogram)
        for pattern in exact_fits:
            _consume(residuals, pattern)
        return exact_fits + _best_fit_decreasing(residuals, capacity)

    rollback_sizes = sorted({len(multi_fits) >> shift for shift in range(8)} | {0})
    plans = [
        complete_plan(single_fits + multi_fits[: len(multi_fits) - n])
        for n in rollback_sizes
    ]
    return min(plans, key=lambda plan: sum(pattern.copies for pattern in plan))


def _fill_exactly(
    available: Counter[int],
    capacity: int,
    complements: Callable[[int], Iterator[tuple[int, ...]]],
) -> list[PackingPattern]:
    patterns = []
    for first_length in sorted(available, reverse=True):
        for complement in complements(capacity - first_length):
            if not available[first_length]:
                break
            lengths = (first_length, *complement)
            copies = min(
                available[length] // lengths.count(length) for length in lengths
            )
            if copies:
                patterns.append(PackingPattern(lengths, copies))
                _consume(available, patterns[-1])
    return patterns


def _consume(available: Counter[int], pattern: PackingPattern) -> None:
    for length in pattern.lengths:
        available[length] -= pattern.copies


class _SumIndex:
    """Index for looking up combinations of up to three lengths by their sum.

    Triples are built from their shortest length and an entry in the pair table, which keeps the
    index size quadratic in the capacity. Entries are dropped once either length is exhausted.
    """

    def __init__(self, available: Counter[int], capacity: int):
        self._available = available
        self._pairs: dict[int, list[int]] = defaultdict(list)
        lengths = sorted(available)
        for idx, shorter in reversed(list(enumerate(lengths))):
            for longer in lengths[idx : bisect_left(lengths, capacity - shorter)]:
                self._pairs[shorter + longer].append(shorter)

    def singles(self, total: int) -> Iterator[tuple[int, ...]]:
        if total == 0:
            yield ()
        if self._available[total]:
            yield (total,)

    def pairs_and_triples(self, total: int) -> Iterator[tuple[int, ...]]:
        """Yield pairs, then triples, that sum to ``total``.

        Balanced combinations come first, which saves short pieces for the final gaps.
        """
        yield from self._pairs_of(total)
        for shortest in range(total // 3, 0, -1):
            if self._available[shortest]:
                pairs = self._pairs_of(total - shortest)
                yield from ((*pair, shortest) for pair in pairs if pair[1] >= shortest)

    def _pairs_of(self, total: int) -> list[tuple[int, int]]:
        get_count = self._available.get
        self._pairs[total] = [
            n for n in self._pairs[total] if get_count(n) and get_count(total - n)
        ]
        return [(total - shorter, shorter) for shorter in self._pairs[total]]


def _best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Run best-fit decreasing, processing sequences with the same layout in bulk."""
    bins: list[tuple[int, PackingPattern]] = []
    for length in sorted(histogram, reverse=True):
        remaining = histogram[length]
        while remaining:
            idx = bisect_left(bins, (length,))
            fits = idx < len(bins)
            gap, (lengths, copies) = (
                bins.pop(idx) if fits else (capacity, PackingPattern((), remaining))
            )
            n_per_seq = min(gap // length, remaining)
            n_filled = min(copies, remaining // n_per_seq)
            insort(
                bins,
                (
                    gap - n_per_seq * length,
                    PackingPattern(lengths + (length,) * n_per_seq, n_filled),
                ),
            )
            if fits and n_filled < copies:
                insort(bins, (gap, PackingPattern(lengths, copies - n_filled)))
            remaining -= n_per_seq * n_filled
    return [pattern for _, pattern in bins]
