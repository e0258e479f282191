"""Eigenvectors of a symmetric matrix by spectral divide and conquer.

The polar factor of a shifted matrix has eigenvalue 1 for all eigenvalues above the
shift and -1 for those below, so it gives the projector onto the space that the
larger ones span. In a basis of that space and of its complement the matrix falls
into two blocks, which are divided further until each is a single component. The
polar factor comes from QDWH, dynamically weighted Halley steps through QR
factors, which need at most about six steps for any conditioning.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(np.float64).eps
MOST_STEPS = 20


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of the polar decomposition of a symmetric matrix."""
    n = len(a)
    norm = np.linalg.norm(a, 2)
    if not norm:
        return np.eye(n)
    x, least = a / norm, _EPS
    for _ in range(MOST_STEPS):
        square = least * least
        d = np.cbrt(4 * (1 - square) / (square * square))
        root = np.sqrt(1 + d)
        wa = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        q, _ = np.linalg.qr(np.vstack((np.sqrt(wc) * x, np.eye(n))))
        new = wb / wc * x + (wa - wb / wc) / np.sqrt(wc) * q[:n] @ q[n:].T
        new = (new + new.T) / 2
        moved = np.linalg.norm(new - x)
        x, least = new, min(1.0, least * (wa + wb * square) / (1 + wc * square))
        if moved < np.cbrt(_EPS) and 1 - least < 10 * _EPS:
            break
    return x


def _split(a: np.ndarray) -> tuple[np.ndarray, int] | None:
    """An orthogonal basis whose first vectors span the space of the larger
    eigenvalues, and how many these are; None if all eigenvalues are equal."""
    n, diagonal = len(a), np.diag(a)
    middle = diagonal.mean()
    spread = np.linalg.norm(a - middle * np.eye(n))
    # The mean lies strictly between the smallest and the largest eigenvalue. Steps
    # aside help where an eigenvalue coincides with the shift.
    for shift in (np.median(diagonal), middle, *(middle + spread / n * f for f in (1e-3, -1e-3, 1e-2, -1e-2, 0.1, -0.1))):
        projector = (polar_factor(a - shift * np.eye(n)) + np.eye(n)) / 2
        larger = round(float(np.trace(projector)))
        if 0 < larger < n and np.linalg.norm(projector @ projector - projector) < 1e-10 * n:
            start = np.random.default_rng(n).standard_normal((n, larger))
            basis, _ = np.linalg.qr(projector @ start)
            basis, _ = np.linalg.qr(projector @ basis)
            whole, _ = np.linalg.qr(basis, mode="complete")
            return whole, larger
    return None


def eigen(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order, and unit eigenvectors as columns."""
    size = np.linalg.norm(matrix)

    def divide(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = len(a)
        apart = np.linalg.norm(a - np.diag(np.diag(a)))
        halves = _split(a) if apart > _EPS * size / 4 else None
        if halves is None:
            return np.diag(a).copy(), np.eye(n)
        basis, larger = halves
        turned = basis.T @ a @ basis
        parts = [turned[:larger, :larger], turned[larger:, larger:]]
        values, vectors = zip(*(divide((p + p.T) / 2) for p in parts), strict=True)
        return np.concatenate(values), np.hstack((basis[:, :larger] @ vectors[0], basis[:, larger:] @ vectors[1]))

    if not len(matrix):
        return np.zeros(0), np.zeros((0, 0))
    _, vectors = divide((matrix + matrix.T) / 2)
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]
