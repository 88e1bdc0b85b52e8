"""Eigendecompositions that grow row by row: the state of a covariance as its mean, eigenvalues and
eigenvectors, updated by one outer product at a time."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

HALVINGS = 120         # at most; roots that almost meet a pole need the most


def _roots(d: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of the secular equation ``1 + sum(z_j^2 / (d_j - x)) = 0`` for ascending ``d``, one above
    each ``d_i``. Returns them and the differences ``d_j - x_i``, measured from the nearer pole and
    therefore exact to many digits even where a root almost meets it."""
    k, z2 = len(d), z * z
    gap = np.append(d[1:], d[-1] + z2.sum()) - d
    middle = 1 + (z2[:, None] / (d[:, None] - (d + gap / 2))).sum(0)
    pole = np.arange(k) + ((middle < 0) & (np.arange(k) < k - 1))
    away = d[:, None] - d[pole]
    left = pole == np.arange(k)
    low = np.where(left, 0.0, -gap / 2)
    high = np.where(left, np.where(np.arange(k) < k - 1, gap / 2, gap), 0.0)
    with np.errstate(divide="ignore", invalid="ignore"):
        for _ in range(HALVINGS):
            x = (low + high) / 2
            below = 1 + (z2[:, None] / (away - x)).sum(0) < 0
            low, high = np.where(below, x, low), np.where(below, high, x)
            if (high - low <= 2 * np.finfo(float).eps * np.abs(x)).all():
                break
    x = np.where(left, high, low)          # the end that is no pole
    return d[pole] + x, away - x


def rank_one_update(values: np.ndarray, vectors: np.ndarray, row: np.ndarray
                    ) -> tuple[np.ndarray, np.ndarray]:
    """Eigenpairs of ``A + row row'`` from those of ``A``, eigenvalues ascending.

    Eigenvectors that the row does not touch keep their pair. Where eigenvalues are equal, a rotation
    turns all but one of their vectors away from the row, so these keep theirs too."""
    z = vectors.T @ row
    size = np.linalg.norm(z)
    scale = max(values[-1], size * size)
    if size == 0 or not scale > 0:
        return values, vectors
    small = 8 * np.finfo(float).eps * scale
    vectors, live = vectors.copy(), []
    for j in np.flatnonzero(np.abs(z) * size > small):
        if live and values[j] - values[live[-1]] <= small:
            i = live.pop()
            r = np.hypot(z[i], z[j])
            c, s = z[j] / r, z[i] / r
            vi, vj = vectors[:, i].copy(), vectors[:, j].copy()
            vectors[:, i], vectors[:, j] = c * vi - s * vj, s * vi + c * vj
            z[i], z[j] = 0.0, r
        live.append(j)
    if live:
        d = values[live]
        roots, differences = _roots(d, z[live])
        # weights for which the computed roots are exact keep the vectors orthogonal
        ratio = -differences
        others = d[None, :] - d[:, None]
        np.fill_diagonal(others, 1.0)
        weights = np.sqrt(np.abs(np.prod(ratio / others, axis=1))) * np.sign(z[live])
        turned = weights[:, None] / differences
        turned /= np.linalg.norm(turned, axis=0)
        vectors[:, live] = vectors[:, live] @ turned
        values = values.copy()
        values[live] = roots
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """``n`` integer rows: their exact ``sums`` and the eigenpairs of the sum of their centred outer
    products."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, dims: int) -> "Spectrum":
        return cls(0, np.zeros(dims, np.int64), np.zeros(dims), np.eye(dims))

    def _add(self, rows: np.ndarray) -> None:
        for row in rows:
            self.values, self.vectors = rank_one_update(self.values, self.vectors, row)

    def _shift(self, n: int, sums: np.ndarray) -> None:
        """Takes in ``n`` rows that are already centred on their own mean: what is left is one outer
        product of the distance between both means."""
        if self.n:
            between = (sums / n - self.sums / self.n) * np.sqrt(self.n * n / (self.n + n))
            self._add(between[None])
        self.n, self.sums = self.n + n, self.sums + sums

    def add_rows(self, x: np.ndarray) -> None:
        """Takes in a batch of rows. An orthogonal transformation first turns them into as many rows as
        there are dimensions, with the same sum of outer products."""
        if len(x):
            sums = x.sum(0)
            self._add(np.linalg.qr(x - sums / len(x), mode="r"))
            self._shift(len(x), sums)

    def merge(self, other: "Spectrum") -> None:
        """Takes in the rows of ``other`` by its eigenpairs, each an outer product."""
        if other.n:
            self._add((other.vectors * np.sqrt(np.maximum(other.values, 0))).T)
            self._shift(other.n, other.sums)
