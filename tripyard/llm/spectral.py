"""Leading eigenvectors of a symmetric matrix by spectral divide and conquer.

The polar factor of ``matrix - shift`` tells eigenvalues above the shift from
those below: it yields the projector onto the upper invariant subspace.  Both
subspaces are split again in the same way until each is a single direction.
The polar factor comes from the QR-based dynamically weighted Halley
iteration (QDWH), which needs no more than about six steps.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
TRIES = 10


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric ``matrix``, by QDWH iteration."""
    n = len(matrix)
    x = matrix / np.linalg.norm(matrix)
    low = max(EPS, 1 / (np.linalg.norm(np.linalg.pinv(x)) or 1)) * 0.9
    while True:
        root = np.sqrt(1 + np.cbrt(4 * (1 - low**2) / low**4))
        a = root + np.sqrt(8 - 4 * (root**2 - 1) + 8 * (2 - low**2) / (low**2 * root)) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(n)]))
        new = b / c * x + (a - b / c) / np.sqrt(c) * q[:n] @ q[n:].T
        new = (new + new.T) / 2
        low = min(1.0, low * (a + b * low**2) / (1 + c * low**2))
        moved, x = np.linalg.norm(new - x), new
        if moved < np.cbrt(EPS) and low > 1 - 1e-9:
            return x


def _split(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of the invariant subspaces above and below a shift, None if all eigenvalues are equal."""
    n, scale = len(matrix), np.linalg.norm(matrix)
    middle = np.trace(matrix) / n
    if np.linalg.norm(matrix - middle * np.eye(n)) <= n * EPS * scale:
        return None
    diagonal = np.sort(np.diag(matrix))
    random = np.random.Generator(np.random.PCG64(n))
    # Eigenvalues lie on both sides of any shift between two different diagonal entries, and of their mean.
    # A shift that hits an eigenvalue leaves the two subspaces mixed, so others near the mean may follow.
    shifts = [(diagonal[(n - 1) // 2] + diagonal[n // 2]) / 2, middle, *(middle + scale / n * random.normal(size=TRIES))]
    least, best = np.inf, None
    for shift in shifts:
        moved = matrix - shift * np.eye(n)
        projector = (polar_factor(moved) + np.eye(n)) / 2 if moved.any() else np.eye(n)
        rank = round(float(np.trace(projector)))
        if not 0 < rank < n:
            continue
        basis = random.normal(size=(n, rank))
        for _ in range(2):
            basis = np.linalg.qr(projector @ basis[:, :rank], mode="complete")[0]
        upper, lower = basis[:, :rank], basis[:, rank:]
        mixed = np.linalg.norm(lower.T @ matrix @ upper)
        if mixed < least:
            least, best = mixed, (upper, lower)
        if mixed <= 10 * n * EPS * scale:
            break
    return best


def leading_eigenvectors(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of a symmetric ``matrix``, falling, and their unit eigenvectors as columns.

    Each vector's largest entry is positive.  Equal eigenvalues get an
    arbitrary orthonormal basis of their subspace.
    """

    def leading(part: np.ndarray, basis: np.ndarray, wanted: int) -> list[np.ndarray]:
        split = _split(part) if len(part) > 1 and wanted else None
        if split is None:
            return list(basis.T[:wanted])
        found: list[np.ndarray] = []
        for half in split:
            inner = half.T @ part @ half
            found += leading((inner + inner.T) / 2, basis @ half, wanted - len(found))
        return found

    vectors = leading(matrix, np.eye(len(matrix)), min(most, len(matrix)))
    vectors = np.array(vectors).reshape(-1, len(matrix)).T
    values = np.einsum("ij,ik,kj->j", vectors, matrix, vectors)
    order = np.argsort(-values, kind="stable")
    vectors, values = vectors[:, order], values[order]
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(vectors.shape[1])])
    return values, vectors * signs
