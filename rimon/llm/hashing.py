"""Hashes of many substrings of one text at once."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_TABLES: dict[str, np.ndarray] = {"power": np.ones(1, np.uint64), "inverse": np.ones(1, np.uint64)}


def byte_codes(seed: int) -> np.ndarray:
    """A fixed random 64-bit number for each byte."""
    return np.random.default_rng(seed).integers(0, 1 << 64, 256, np.uint64)


_CODES = byte_codes(7)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_TABLES["power"]) < n:
        size = 1 << (n - 1).bit_length()
        for name, base in (("power", _BASE), ("inverse", _BASE_INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _TABLES[name] = np.cumprod(table, dtype=np.uint64)
    return _TABLES["power"][:n], _TABLES["inverse"][:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Substrings:
    """64-bit hashes of any substrings of a text, equal for equal bytes wherever they are."""

    def __init__(self, data: np.ndarray) -> None:
        power, self.inverse = _powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * power[:len(data)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def windows(self, size: int) -> np.ndarray:
        """Hashes of all substrings of ``size`` bytes in order."""
        return mixed((self.sums[size:] - self.sums[:len(self.sums) - size]) * self.inverse[:len(self.sums) - size])
