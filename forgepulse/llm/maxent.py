"""A hashed maximum-entropy model for next-symbol prediction, with a class-factored softmax.

The first symbol IDs form a square grid with one class per row. One softmax predicts the class and
a second predicts the cell within it, so a prediction costs two rows instead of the whole grid. The
last cells can be *branches*: groups of arbitrarily many additional symbols, resolved by a
hierarchical softmax. Each feature is hashed to a row in its own weight table. With all weights at
zero, the model equals its prior.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from math import isqrt
from typing import NamedTuple, Self

import numpy as np

from forgepulse.llm import arrays

# Feature templates for each softmax, given as the lags of the symbols they combine: n-grams such
# as (1,) and (1, 2), and skip-grams such as (2,). PREVIOUS_CELL lets a rare previous symbol share
# weights with the rest of its branch.
OWN_CLASS, PREVIOUS_CELL, OWN_SUBCLASS = 0, -1, -2
CLASS_FEATURES = ((1,), (1, 2), (2,), (3,), (PREVIOUS_CELL,))
MEMBER_FEATURES = ((OWN_CLASS, 1), (OWN_CLASS, 2), (OWN_CLASS, PREVIOUS_CELL))
BRANCH_FEATURES = ((OWN_SUBCLASS, 1), (OWN_SUBCLASS, 2))
FEATURES = CLASS_FEATURES + MEMBER_FEATURES + BRANCH_FEATURES

BOUNDARY = 0

# Contexts and priors are built per slice of the input. Sums are accumulated per chunk
# (STRETCH_SYMBOLS) and scores are computed per batch; both are sized for the CPU caches.
SLICE_SYMBOLS = 1 << 16
STRETCH_SYMBOLS = 1 << 16
BATCH_SYMBOLS = 1 << 10
BUNDLE_SIZE = 32

# Pseudo-counts that regularize the weights of rare features.
SHRINKAGE = 12.0


class _Softmax(NamedTuple):
    """Inputs to one softmax: the context, target and `priors` row for each position in `places`."""

    features: Sequence[tuple[int, ...]]
    places: np.ndarray
    context: dict[int, np.ndarray]
    targets: np.ndarray
    nodes: np.ndarray
    priors: np.ndarray

    def stretches(self) -> Iterator[Self]:
        for start in range(0, len(self.places), STRETCH_SYMBOLS):
            chunk = slice(start, start + STRETCH_SYMBOLS)
            yield self._replace(
                places=self.places[chunk],
                context={lag: values[chunk] for lag, values in self.context.items()},
                targets=self.targets[chunk],
                nodes=self.nodes[chunk],
            )


class Branches(NamedTuple):
    """Priors within the branch cells. With n branches, `cell + n * k` is a cell's k-th symbol.

    Branches are concatenated, with their offsets in `starts`. Priors are run-length encoded to
    avoid an entry per symbol: `bounds` holds the boundaries of runs of equally likely symbols, and
    `before` holds the cumulative probability mass at each boundary.
    """

    starts: np.ndarray
    bounds: np.ndarray
    before: np.ndarray

    @classmethod
    def from_runs(
        cls, cells: np.ndarray, lengths: np.ndarray, masses: np.ndarray
    ) -> Self:
        """Build from run `lengths` and per-symbol `masses`, ordered by cell and symbol."""
        bounds = arrays.lengths_to_offsets(lengths)
        starts = bounds[np.append(arrays.run_start_mask(cells), True)]
        return cls(
            starts, bounds.astype(float), np.append(0.0, np.cumsum(lengths * masses))
        )

    def cells(self, symbols: np.ndarray, side: int) -> np.ndarray:
        """Return the grid cell of each symbol."""
        num_branches = len(self.starts) - 1
        first_branch = side**2 - num_branches
        return np.minimum(
            symbols, first_branch + (symbols - first_branch) % num_branches
        )

    def softmaxes(
        self,
        side: int,
        places: np.ndarray,
        symbols: np.ndarray,
        known: dict[int, np.ndarray],
    ) -> Iterator[_Softmax]:
        """Yield a softmax for the band within a branch, then one per digit of the band offset."""
        num_branches = len(self.starts) - 1
        in_branch = np.flatnonzero(symbols >= side**2 - num_branches)
        ranks, branches = np.divmod(
            symbols[in_branch] - (side**2 - num_branches), num_branches
        )
        depths = self._band_depths(side)
        edges = arrays.lengths_to_offsets(side**depths)
        bands = np.searchsorted(edges, ranks, "right") - 1
        positions = self.starts[branches] + ranks
        band_offsets = ranks - edges[bands]

        def build_softmax(
            level: int,
            idx: np.ndarray,
            starts: np.ndarray,
            splits: np.ndarray,
            targets: np.ndarray,
        ) -> _Softmax:
            unique_starts, nodes = np.unique(starts, return_inverse=True)
            ends = self.starts[np.searchsorted(self.starts, unique_starts, "right")]
            limits = np.minimum(unique_starts[:, None] + splits, ends[:, None])
            priors = np.diff(np.interp(limits, self.bounds, self.before)).astype(
                np.float32
            )
            context = {lag: known[lag][idx] for _, lag in BRANCH_FEATURES}
            context[OWN_SUBCLASS] = starts + level * self.starts[-1]
            return _Softmax(
                BRANCH_FEATURES, places[idx], context, targets, nodes, priors
            )

        yield build_softmax(0, in_branch, self.starts[branches], edges, bands)
        num_digits = depths[bands]
        for digit in range(num_digits.max(initial=0)):
            active = np.flatnonzero(num_digits > digit)
            width = side**digit
            rem = band_offsets[active] % (width * side)
            splits = np.arange(side + 1) * width
            yield build_softmax(
                digit + 1,
                in_branch[active],
                positions[active] - rem,
                splits,
                rem // width,
            )

    def _band_depths(self, side: int) -> np.ndarray:
        """Return digits per band: zero for the first half, and as many as needed for the last."""
        depths = np.log2(side / np.arange(side, 0, -1)).astype(np.int64)
        while (side**depths).sum() < np.diff(self.starts).max():
            depths[-1] += 1
        return depths


@dataclass(frozen=True)
class MaxEntModel:
    """A `prior` indexed by (class, member), and the stacked, exponentiated weight tables."""

    prior: np.ndarray
    factors: np.ndarray
    hash_bits: int
    branches: Branches | None = None

    @classmethod
    def from_prior(
        cls, probabilities: np.ndarray, hash_bits: int, branches: Branches | None = None
    ) -> Self:
        """Create an untrained model from cell probabilities, whose count must be a square."""
        side = isqrt(len(probabilities))
        num_rows = len(FEATURES) << hash_bits
        prior = probabilities.reshape(side, side).astype(np.float32)
        return cls(prior, np.ones((num_rows, side), np.float32), hash_bits, branches)

    def log10_probabilities(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the log10 probability of each non-empty sequence delimited by `offsets`."""
        log_probs = np.zeros(len(symbols))
        row_starts = np.arange(BATCH_SYMBOLS) * len(self.prior)
        for softmax in self._softmaxes(symbols, offsets):
            for chunk in softmax.stretches():
                target_probs = [
                    scores.take(row_starts[: len(scores)] + chunk.targets[batch])
                    / totals
                    for batch, scores, totals in self._odds(
                        chunk, self._feature_rows(chunk)
                    )
                ]
                log_probs[chunk.places] += np.log10(np.concatenate(target_probs))
        return np.add.reduceat(log_probs, offsets[:-1])

    def count_features(
        self, symbols: np.ndarray, offsets: np.ndarray, counts: np.ndarray
    ) -> None:
        """Accumulate observed feature counts in `counts[0]` and expected counts in `counts[1]`.

        Their difference is the gradient of the log-likelihood.
        """
        observed = counts[0].reshape(-1)
        expected = counts[1]
        probs = np.empty((STRETCH_SYMBOLS, len(self.prior)), np.float32)
        for softmax in self._softmaxes(symbols, offsets):
            for chunk in softmax.stretches():
                feature_rows = self._feature_rows(chunk)
                for batch, scores, totals in self._odds(chunk, feature_rows):
                    np.divide(scores, totals[:, None], out=probs[batch])
                for rows in feature_rows:
                    np.add.at(
                        observed, rows * len(self.prior) + chunk.targets, np.float32(1)
                    )
                    _scatter_add_rows(expected, rows, probs)

    def updated(
        self, rows: np.ndarray, observed: np.ndarray, expected: np.ndarray, rate: float
    ) -> Self:
        """Return a copy of the model after one gradient step."""
        factors = self.factors.copy()
        factors[rows] *= compute_update_factors(observed, expected, rate)
        return replace(self, factors=factors)

    def _softmaxes(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> Iterator[_Softmax]:
        """Yield the class, member and branch softmaxes for each slice of the input."""
        side = len(self.prior)
        class_priors = self.prior.sum(axis=1)[None]
        for start in range(0, len(symbols), SLICE_SYMBOLS):
            span = slice(start, min(start + SLICE_SYMBOLS, len(symbols)))
            positions = np.arange(span.start, span.stop)
            targets = symbols[span].astype(np.int64)
            classes, members = np.divmod(self._cells(targets), side)
            context = {OWN_CLASS: classes, **_get_history(symbols, offsets, span)}
            context[PREVIOUS_CELL] = self._cells(context[1].astype(np.int64))
            root = np.zeros_like(classes)
            yield _Softmax(
                CLASS_FEATURES, positions, context, classes, root, class_priors
            )
            yield _Softmax(
                MEMBER_FEATURES, positions, context, members, classes, self.prior
            )
            if self.branches:
                yield from self.branches.softmaxes(side, positions, targets, context)

    def _cells(self, symbols: np.ndarray) -> np.ndarray:
        return (
            self.branches.cells(symbols, len(self.prior)) if self.branches else symbols
        )

    def _odds(
        self, softmax: _Softmax, feature_rows: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each batch's slice, unnormalized probabilities per context, and their row sums."""
        for start in range(0, len(softmax.nodes), BATCH_SYMBOLS):
            batch = slice(start, min(start + BATCH_SYMBOLS, len(softmax.nodes)))
            scores = softmax.priors.take(softmax.nodes[batch], axis=0)
            for rows in feature_rows[:, batch]:
                scores *= self.factors.take(rows, axis=0)
            yield batch, scores, np.einsum("ij->i", scores)

    def _feature_rows(self, softmax: _Softmax) -> np.ndarray:
        """Return the weight row index for each (feature, context) pair."""
        rows = []
        for feature in softmax.features:
            *prefix, last = (softmax.context[lag] for lag in feature)
            # Add the last symbol after hashing so the rows of frequent symbols stay adjacent.
            hashed = last.astype(np.intp)
            for values in prefix:
                hashed += (values.astype(np.uint64) * arrays.ODD_MULTIPLIER >> 32).view(
                    np.int64
                )
            hashed &= (1 << self.hash_bits) - 1
            rows.append(hashed + (FEATURES.index(feature) << self.hash_bits))
        return np.array(rows)


def compute_update_factors(
    observed: np.ndarray, expected: np.ndarray, rate: float
) -> np.ndarray:
    """Return a gradient step as multiplicative factors, normalized by each feature's frequency."""
    return np.exp(
        rate * (observed - expected) / ((observed + expected) / 2 + SHRINKAGE)
    )


def _get_history(
    symbols: np.ndarray, offsets: np.ndarray, places: slice
) -> dict[int, np.ndarray]:
    """Return the symbols preceding `places`, keyed by lag, without crossing sequence boundaries."""
    lags = {lag for feature in FEATURES for lag in feature if lag > 0}
    offset_range = np.searchsorted(offsets, [places.start - max(lags), places.stop])
    starts = offsets[slice(*offset_range)] - places.start
    history = {}
    for lag in lags:
        lagged = symbols.take(
            np.arange(places.start - lag, places.stop - lag), mode="clip"
        )
        pad_indices = np.add.outer(starts, np.arange(lag))
        lagged[pad_indices[(pad_indices >= 0) & (pad_indices < len(lagged))]] = BOUNDARY
        history[lag] = lagged
    return history


def _scatter_add_rows(totals: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add `values[i]` to row `rows[i]` of `totals`.

    Scatter is much slower than gather, so values for the same row are pre-aggregated in segments of
    at most `BUNDLE_SIZE`: the first value of every segment, then the second where there is one, and
    so on. Each row's first segment is written in one bulk update, and the few remaining segments
    are aggregated recursively.
    """
    # Downcast because NumPy uses radix sort for narrow integer types.
    sort_keys = (rows - rows.min()).astype(np.min_scalar_type(np.ptp(rows)))
    order = np.argsort(sort_keys, kind="stable")
    is_first = arrays.run_start_mask(sort_keys.take(order))
    is_start = is_first.copy()
    is_start[::BUNDLE_SIZE] = True
    starts = np.flatnonzero(is_start)
    sizes = np.diff(starts, append=len(rows)).astype(np.uint8)
    starts = starts[np.argsort(sizes, kind="stable")]
    sums = values.take(order[starts], axis=0)
    for position, num_done in enumerate(
        np.cumsum(np.bincount(sizes))[1:-1].tolist(), start=1
    ):
        sums[num_done:] += values.take(order[position:].take(starts[num_done:]), axis=0)

    targets = rows[order[starts]]
    is_first = is_first[starts]
    updated = totals.take(targets[is_first], axis=0)
    updated += sums.compress(is_first, axis=0)
    row_dtype = f"V{totals[0].nbytes}"
    totals.view(row_dtype).put(targets[is_first], updated.view(row_dtype))
    if not is_first.all():
        _scatter_add_rows(totals, targets[~is_first], sums[~is_first])
