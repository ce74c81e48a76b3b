"""Locality-sensitive hashing of unit vectors to points of the E8 lattice.

E8 is the best known lattice quantizer in eight dimensions, so nearby vectors share a cell more
often than in a grid of the same cell volume (Jégou, Amsaleg, Schmid and Gros, "Query-Adaptative
Locality Sensitive Hashing", 2008). Each table computes two hashes: a coarse *region* assigns a
vector to a task, and a fine *cell* selects its candidates within that task. Neighbouring cells are
probed locally, so multi-probing needs no extra shuffle.
"""

import math
from dataclasses import dataclass
from itertools import product

import numpy as np

from threadmill.llm.batches import factorize_row_indices

# The 240 shortest vectors of E8: the offsets from a lattice point to its nearest neighbours.
ROOTS = np.array(
    [v for v in product((-1, 0, 1), repeat=8) if sum(map(abs, v)) == 2]
    + [v for v in product((-0.5, 0.5), repeat=8) if sum(v) % 2 == 0]
)

# Projected distance between two vectors at the similarity threshold, in lattice units.
_REGION_STEP = 0.25
_CELL_STEP = 0.4
_REGIONS_PER_LATTICE = 12
_CELL_LATTICES = 2
_TRIAL_PAIRS = 4000


def _nearest_even_point(points: np.ndarray) -> np.ndarray:
    """Return the nearest integer points whose coordinates have an even sum (the D8 lattice)."""
    rounded = np.rint(points)
    error = points - rounded
    is_max_error = np.arange(8) == np.abs(error).argmax(axis=-1)[..., None]
    is_odd = rounded.sum(axis=-1, keepdims=True) % 2
    return rounded + is_odd * is_max_error * np.where(error < 0, -1, 1)


def nearest_point(points: np.ndarray) -> np.ndarray:
    """Quantize along the last axis to E8, the union of D8 and D8 shifted by one half."""
    integer = _nearest_even_point(points)
    half_integer = _nearest_even_point(points - 0.5) + 0.5
    error_diff = ((points - integer) ** 2 - (points - half_integer) ** 2).sum(
        axis=-1, keepdims=True
    )
    return np.where(error_diff <= 0, integer, half_integer)


def probes_home_cell(cells: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return whether row `a` of `cells` contains row `b`'s home (first) cell, for each pair."""
    home_cells = cells[b, 0]
    found = np.zeros(len(a), bool)
    for probed_cells in np.ascontiguousarray(cells.T):
        found |= probed_cells[a] == home_cells
    return found


@dataclass(frozen=True)
class LatticeHash:
    """An LSH family for finding vectors with a cosine similarity of at least `threshold`."""

    threshold: float
    region_lattices: int = 1
    n_probes: int = 32
    seed: int = 0

    @classmethod
    def with_regions(cls, threshold: float, n_regions: float) -> "LatticeHash":
        """Create a family that hashes unrelated vectors to roughly `n_regions` regions or more."""
        return cls(
            threshold, math.ceil(math.log(max(n_regions, 2), _REGIONS_PER_LATTICE))
        )

    def _project(
        self, vectors: np.ndarray, stream: int, n_lattices: int, step: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return random projections into `n_lattices` spaces and the hash multipliers for each.

        All factors are fixed-point values with few enough bits for the sums to be exact, so a
        vector maps to the same cell on every machine regardless of summation order.
        """
        rng = np.random.default_rng([self.seed, stream])
        distance = math.sqrt(max(2 - 2 * self.threshold, 1e-6))
        matrix = rng.normal(
            0, step / distance / math.sqrt(8), (vectors.shape[1], 8 * n_lattices)
        )
        offset = rng.integers(2**33, size=8 * n_lattices)
        points = (np.rint(vectors * 2**20) @ np.rint(matrix * 2**12) + offset) / 2**32
        return points.reshape(-1, n_lattices, 8), rng.integers(
            2**63, size=(n_lattices, 8)
        )

    def regions(self, vectors: np.ndarray, table: int) -> np.ndarray:
        points, multipliers = self._project(
            vectors, 2 * table, self.region_lattices, _REGION_STEP
        )
        return ((2 * nearest_point(points)).astype(np.int64) * multipliers).sum(
            axis=(1, 2)
        )

    def cells(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Return each vector's home cell, followed by its `n_probes` nearest neighbouring cells."""
        points, multipliers = self._project(
            vectors, 2 * table + 1, _CELL_LATTICES, _CELL_STEP
        )
        nearest = nearest_point(points)
        home_cells = ((2 * nearest).astype(np.int64) * multipliers).sum(axis=(1, 2))[
            :, None
        ]
        hash_deltas = (multipliers @ (2 * ROOTS).astype(np.int64).T).ravel()
        probe_scores = ((nearest - points).reshape(-1, 8) @ ROOTS.T).reshape(
            len(vectors), len(hash_deltas)
        )
        probe_idx = probe_scores.argpartition(self.n_probes, axis=1)[:, : self.n_probes]
        return np.hstack([home_cells, home_cells + hash_deltas[probe_idx]])

    def meet(
        self, vectors: np.ndarray, a: np.ndarray, b: np.ndarray, table: int
    ) -> np.ndarray:
        """Return whether each pair of rows `(a, b)` is a candidate pair in `table`."""
        used_rows, (a, b) = factorize_row_indices(np.array([a, b]), len(vectors))
        regions = self.regions(vectors[used_rows], table)
        cells = self.cells(vectors[used_rows], table)
        is_candidate = regions[a] == regions[b]
        to_probe = np.flatnonzero(is_candidate & (cells[a, 0] != cells[b, 0]))
        a, b = a[to_probe], b[to_probe]
        is_candidate[to_probe] = probes_home_cell(cells, a, b) | probes_home_cell(
            cells, b, a
        )
        return is_candidate

    def n_tables(self, recall: float) -> int:
        """Estimate the number of tables needed to reach `recall` for pairs at the threshold.

        The collision probability depends only on the angle, so it is measured on random pairs.
        """
        rng = np.random.default_rng(self.seed)
        axes, _ = np.linalg.qr(rng.normal(size=(_TRIAL_PAIRS, 64, 2)))
        rotated = axes @ [self.threshold, math.sqrt(1 - self.threshold**2)]
        pair_idx = np.arange(_TRIAL_PAIRS)
        n_collisions = self.meet(
            np.vstack([axes[..., 0], rotated]), pair_idx, pair_idx + _TRIAL_PAIRS, 0
        ).sum()
        return math.ceil(
            math.log(1 - recall, 1 - (n_collisions + 1) / (_TRIAL_PAIRS + 2))
        )
