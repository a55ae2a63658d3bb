"""Exact characteristic polynomials of integer matrices, and their roots and null spaces.

All functions take covariance-like matrices: symmetric, no eigenvalue below zero. Integers are
Python's, in numpy object arrays, so nothing overflows or rounds unless a docstring says so.
"""

from __future__ import annotations

import numpy as np

GUARD_BITS = 128  # roots are found to 2**-GUARD_BITS of the matrix's trace


def primes_below(top: int, product_bits: int) -> list[int]:
    """The largest primes below ``top`` (at most 2**31) whose product has more than ``product_bits`` bits."""
    root = int(top ** 0.5) + 1
    small = np.ones(root + 1, bool)
    small[:2] = False
    for k in range(2, int(root ** 0.5) + 1):
        small[k * k::k] &= not small[k]
    small = np.flatnonzero(small)
    found: list[int] = []
    bits = 0.0
    while bits <= product_bits:
        low = top - (1 << 16)
        whole = np.ones(1 << 16, bool)
        for p in small:
            whole[-low % p::p] = False
        for p in (low + np.flatnonzero(whole)[::-1]).tolist():
            found.append(p)
            bits += np.log2(p)
            if bits > product_bits:
                return found
        top = low
    return found


def coefficient_bits(matrix: np.ndarray) -> int:
    """Bits that hold every coefficient of the characteristic polynomial, and its sign.

    Eigenvalues of mean m have elementary symmetric sums of at most those of d equal values m.
    """
    d = len(matrix)
    return d * (1 + sum(matrix.diagonal().tolist()) // d).bit_length() + 2


def polynomial_modulo(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Characteristic polynomials modulo each prime (below 2**31), highest power first.

    A similarity transform brings the matrix to Hessenberg form, whose polynomial follows from those
    of its leading blocks. All primes take each step together.
    """
    d, many = len(matrix), np.arange(len(primes))
    p = primes[:, None, None]
    h = np.stack([(matrix % q).astype(np.int64) for q in primes.tolist()])
    for k in range(d - 2):
        pivot = k + 1 + (h[:, k + 1:, k] != 0).argmax(axis=1)
        h[many, pivot], h[:, k + 1] = h[:, k + 1].copy(), h[many, pivot]
        h[many, :, pivot], h[:, :, k + 1] = h[:, :, k + 1].copy(), h[many, :, pivot]
        inverse = [pow(a, -1, q) if a else 0 for a, q in zip(h[:, k + 1, k].tolist(), primes.tolist())]
        factor = h[:, k + 2:, k] * np.array(inverse)[:, None] % p[:, 0]
        h[:, k + 2:] = (h[:, k + 2:] - factor[:, :, None] * h[:, k + 1, None] % p) % p
        h[:, :, k + 1] = (h[:, :, k + 1] + (h[:, :, k + 2:] * factor[:, None] % p).sum(axis=2)) % p[:, 0]
    blocks = np.zeros((len(primes), d + 1, d + 1), np.int64)  # of leading blocks, lowest power first
    blocks[:, 0, 0] = 1
    for k in range(d):
        weight = np.ones((len(primes), k + 1), np.int64)
        for i in range(k - 1, -1, -1):
            weight[:, i] = weight[:, i + 1] * h[:, i + 1, i] % p[:, 0, 0]
        weight = weight * h[:, :k + 1, k] % p[:, 0]
        blocks[:, k + 1, 1:] = blocks[:, k, :-1]
        blocks[:, k + 1] = (blocks[:, k + 1] - (weight[:, :, None] * blocks[:, :k + 1] % p).sum(axis=1)) % p[:, 0]
    return blocks[:, d, ::-1]


def combine_residues(residues: np.ndarray, primes: list[int]) -> list[int]:
    """The integers, of either sign, that leave the given residues (Chinese remainders)."""
    whole = 1
    for q in primes:
        whole *= q
    total = 0
    for row, q in zip(residues, primes):
        rest = whole // q
        total = total + row.astype(object) * (rest * pow(rest, -1, q))
    return [v - whole if 2 * v > whole else v for v in (total % whole).tolist()]


def roots_above(polynomial: list[int], at: int) -> int:
    """How many roots exceed ``at``, counted as often as they occur.

    Where all roots are real, as here, the sign changes of the shifted polynomial give their number exactly.
    """
    c = list(polynomial)
    for end in range(len(c), 1, -1):
        for k in range(1, end):
            c[k] += at * c[k - 1]
    signs = [v > 0 for v in c if v]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def nth_root(polynomial: list[int], n: int, bits: int) -> int:
    """The n-th largest root (from 1) times 2**``bits``, rounded up.

    Counts isolate the root; then the sign of the polynomial halves its interval.
    """
    c = [v << (bits * k) for k, v in enumerate(polynomial)]

    def value(at: int) -> int:
        total = 0
        for v in c:
            total = total * at + v
        return total

    low, high = 0, max(1, -c[1])  # no root exceeds their sum
    above_low, above_high = roots_above(c, low), 0
    while high - low > 1:
        middle = (low + high) // 2
        if above_low - above_high == 1:
            here = value(middle)
            beyond = above_low if here and (here > 0) == (above_low % 2 == 0) else above_high
        else:
            beyond = roots_above(c, middle)
        if beyond >= n:
            low, above_low = middle, beyond
        else:
            high, above_high = middle, beyond
    return high


def null_vector(matrix: np.ndarray, seed: int) -> np.ndarray:
    """A unit vector that the (nearly) singular integer matrix takes to zero, to double precision.

    Two steps of inverse iteration from a random start, in fixed-point arithmetic. The matrix should be
    shifted up by as many bits as the result is to be exact to, as one is the least value held.
    """
    a, d, bits = matrix.copy(), len(matrix), GUARD_BITS
    order = np.arange(d)
    factors = np.zeros((d, d), object)
    for k in range(d):
        best = k + int(np.argmax(np.abs(a[k:, k])))
        for rows in (a, factors, order):
            rows[[k, best]] = rows[[best, k]]
        if a[k, k] == 0:
            a[k, k] = 1  # the least value that can be held
        factors[k + 1:, k] = (a[k + 1:, k] << bits) // a[k, k]
        a[k + 1:, k:] -= (factors[k + 1:, k, None] * a[None, k, k:]) >> bits
    x = np.random.default_rng(seed).integers(-(1 << 30), 1 << 30, d).astype(object) << bits
    for _ in range(2):
        x = x[order]
        for k in range(d):
            x[k + 1:] -= (factors[k + 1:, k] * x[k]) >> bits
        for k in range(d - 1, -1, -1):
            x[k] = (x[k] << bits) // a[k, k]
            x[:k] -= (a[:k, k] * x[k]) >> bits
        x = (x << (2 * bits)) // max(np.abs(x).max(), 1)
    unit = np.array([v / (1 << (2 * bits)) for v in x.tolist()])
    return unit / np.linalg.norm(unit)
