"""Hashes of words and of runs of words or bytes, for many texts at once, with numpy.

Every function works on whole arrays; no Python code runs per word.  Hash values depend on the text
alone, so tasks on different machines agree on them.
"""

from __future__ import annotations

import numpy as np

WHITE_SPACE = b" \t\n\r\x0b\x0c"
_RANDOM = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 63, (2, 256), dtype=np.uint64)
_UPPER = np.arange(ord("A"), ord("Z") + 1)
_MULTIPLIERS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
_powers = np.ones((2, 1), np.uint64)


def mix(a: np.ndarray, b: np.ndarray, salt: int = 0) -> np.ndarray:
    """One well-spread 64-bit value per pair of values; the order of the pair counts."""
    x = a * _MULTIPLIERS[salt]
    x += b
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    return x


def _powers_to(n: int) -> np.ndarray:
    global _powers
    if _powers.shape[1] < n:
        steps = np.empty((2, max(n, 256)), np.uint64)
        steps[:, 0] = 1
        steps[0, 1:], steps[1, 1:] = 0x100000001B3, 0x5851F42D4C957F2D
        _powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers


def word_hashes(texts: list[bytes], lower: bool = False, salt: int = 0,
                separators: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, in order, and the first word's index of each text.

    The second array has one entry more than there are texts, so text i owns the words
    ``first[i]:first[i + 1]``.  Words are the runs of bytes that ``separators`` (256 booleans) does
    not mark; by default those between ASCII white space.  ``lower`` treats A-Z as a-z.
    """
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts])
    if separators is None:
        separators = np.isin(np.arange(256), list(WHITE_SPACE))
    values = _RANDOM[salt].copy()
    if lower:
        values[_UPPER] = values[_UPPER + 32]
    values[separators] = 0
    inside = ~separators[data]
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    gaps = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, gaps)
    parts = values[data[starts[0]:]] * _powers_to(int(gaps.max()))[salt][place]
    hashes = np.add.reduceat(parts, starts - starts[0])
    return mix(hashes, hashes >> np.uint64(31), salt), np.searchsorted(starts, np.concatenate([[0], ends]))


class Runs:
    """Hashes of runs of units (words or bytes), of any start and length, from two running sums."""

    BLOCK = 4096

    def __init__(self, units: np.ndarray):
        blocks = -(-len(units) // self.BLOCK)
        padded = np.zeros(blocks * self.BLOCK, np.uint64)
        padded[:len(units)] = units
        self.sums, self.steps = [], []
        for base in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F):
            inverse = pow(base, -1, 1 << 64)
            fine, coarse = self._powers(base, self.BLOCK), self._powers(pow(base, self.BLOCK, 1 << 64), blocks)
            terms = padded.reshape(blocks, self.BLOCK) * fine
            terms *= coarse[:, None]
            self.sums.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms.ravel(), dtype=np.uint64)]))
            self.steps.append((self._powers(inverse, self.BLOCK),
                               self._powers(pow(inverse, self.BLOCK, 1 << 64), blocks + 1)))

    @staticmethod
    def _powers(base: int, n: int) -> np.ndarray:
        factors = np.full(n, base, np.uint64)
        factors[:1] = 1
        return np.cumprod(factors, dtype=np.uint64)

    def hash(self, start: np.ndarray, length: np.ndarray | int, salt: int = 0) -> np.ndarray:
        """One hash per run; two salts give independent hashes."""
        sums, (fine, coarse) = self.sums[salt], self.steps[salt]
        value = (sums[start + length] - sums[start]) * fine[start % self.BLOCK] * coarse[start // self.BLOCK]
        return mix(value, value >> np.uint64(31), salt)


def byte_units(data: np.ndarray) -> np.ndarray:
    """A random 64-bit value for each byte."""
    return _RANDOM[0][data]


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the 8 bytes from each position on; the last 7 places have none."""
    if len(data) < 8:
        return np.empty(0, np.uint64)
    grams = np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data), strides=(1,))
    return mix(grams, grams >> np.uint64(23))


def run_hashes(units: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` units from each position on; the last ``length - 1`` places have none.

    A run is hashed from two runs of half its length or more, which may overlap.
    """
    if len(units) < length:
        return np.empty(0, np.uint64)
    hashes, covered = units, 1
    while covered * 2 <= length:
        hashes = mix(hashes[:-covered], hashes[covered:])
        covered *= 2
    if covered < length:
        hashes = mix(hashes[:len(units) - length + 1], hashes[length - covered:])
    return hashes


def least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` values, the position of its least one, the leftmost of equals.

    Values are compared by their upper 40 bits, so that the positions fit beside them.  A window is
    the end of one block of ``width`` values and the beginning of the next, so two running minima
    over the blocks give every window's minimum.
    """
    n = len(values) - width + 1
    if n <= 0:
        return np.empty(0, np.int64)
    place = np.uint64((1 << 24) - 1)
    blocks = -(-len(values) // width)
    marked = np.full(blocks * width, ~np.uint64(0))
    marked[:len(values)] = (values & ~place) | (np.arange(len(values), dtype=np.uint64) & place)
    marked = marked.reshape(blocks, width)
    heads = np.minimum.accumulate(marked, axis=1).ravel()
    tails = np.minimum.accumulate(marked[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(tails[:n], heads[width - 1:width - 1 + n])
    begin = np.arange(n)
    return begin + (((least & place).astype(np.int64) - begin) & ((1 << 24) - 1))


def long_word_hashes(texts: list[bytes], lower: bool = False, part: int = 1 << 18) -> tuple[np.ndarray, np.ndarray]:
    """``word_hashes`` with bounded memory: a single long text is hashed in parts of ``part`` words."""
    if len(texts) > 1 or not texts or len(texts[0]) <= 8 * part:
        return word_hashes(texts, lower)
    words = texts[0].split()
    hashes = [word_hashes([b" ".join(words[at:at + part])], lower)[0] for at in range(0, len(words), part)]
    return np.concatenate([np.empty(0, np.uint64), *hashes]), np.array([0, len(words)])
