"""Vectorised hashing of sliding windows, shared by the text operators."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15  # odd, so multiplication modulo 2**64 loses nothing
_MASK = (1 << 64) - 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread integers over all 64 bits (a bijection on 64-bit values)."""
    out = values.astype(np.uint64)
    out ^= out >> np.uint64(33)
    out *= np.uint64(0xFF51AFD7ED558CCD)
    out ^= out >> np.uint64(33)
    out *= np.uint64(0xC4CEB9FE1A85EC53)
    out ^= out >> np.uint64(33)
    return out


BYTE_CODES = mix(np.arange(1, 257))


def window_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """Polynomial hash of every run of ``size`` codes, by doubling the run length."""
    if len(codes) < size:
        return np.empty(0, np.uint64)
    out, have, power, span = None, 0, codes, 1
    while True:
        if size & span:
            if out is None:
                out = power
            else:
                n = min(len(out), len(power) - have)
                out = out[:n] * np.uint64(pow(_BASE, span, 1 << 64)) + power[have : have + n]
            have += span
        if have == size:
            return out[: len(codes) - size + 1]
        power = power[:-span] * np.uint64(pow(_BASE, span, 1 << 64)) + power[span:]
        span *= 2


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


_RISING, _FALLING = _powers(_BASE, 1 << 16), _powers(pow(_BASE, -1, 1 << 64), 1 << 16)


def running_totals(codes: np.ndarray) -> np.ndarray:
    """Totals from which ``run_hashes`` takes the hash of any run of at most 2**16 codes."""
    totals = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _RISING[: len(codes)], out=totals[1:])
    return totals


def run_hashes(totals: np.ndarray, size: int, at: np.ndarray | None = None) -> np.ndarray:
    """Polynomial hashes of the runs of ``size`` codes that begin at some positions, or at all.

    Differences of totals are exact modulo 2**64, where the odd base has an inverse.
    """
    if at is None:
        return (totals[size:] - totals[:-size]) * _FALLING[: len(totals) - size]
    return (totals[at + size] - totals[at]) * _FALLING[at]


def least_positions(hashes: np.ndarray, window: int) -> np.ndarray:
    """For every ``window`` consecutive hashes, the position of the least, rightmost on ties.

    Positions are packed below the upper 40 bits of the hashes, so there may be at most 2**24.
    """
    low = np.uint64((1 << 24) - 1)
    n, span = len(hashes), 1
    least = (hashes & ~low) | (low - np.arange(n, dtype=np.uint64))
    while span * 2 <= window:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if window > span:
        least = np.minimum(least[: n - window + 1], least[window - span :])
    return (low - (least & low)).astype(np.int64)


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions of the least hash of every ``window`` consecutive ones, rightmost on ties.

    A sequence shorter than the window counts as one window. Positions are ascending and
    depend only on the content of their window, so equal stretches pick equal positions.
    """
    n, most = len(hashes), (1 << 24) - 1
    if not n:
        return np.empty(0, np.int64)
    if n > most:  # overlapping blocks see every window
        step = most - window
        parts = [winnow(hashes[i : i + step + window - 1], window) + i for i in range(0, n - window + 1, step)]
        return np.unique(np.concatenate(parts))
    picked = least_positions(hashes, min(window, n))
    return picked[np.flatnonzero(np.diff(picked, prepend=-1))]


_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_POWERS = np.cumprod(np.full(1 << 16, _BASE, np.uint64))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of the texts in order, and where each text's words begin.

    Words are runs of anything but ASCII white space, with A-Z in lower case. The second
    array has one entry more than there are texts.
    """
    data = np.frombuffer("\n".join([*texts, ""]).encode("utf-8", "surrogatepass"), np.uint8)
    ends = np.cumsum([len(t.encode("utf-8", "surrogatepass")) + 1 for t in texts], dtype=np.int64)
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    blank = _BLANK[data]
    first = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
    begins = np.concatenate([[0], np.searchsorted(first, ends)])
    if not len(first):
        return np.empty(0, np.uint64), begins
    last = np.flatnonzero(~blank & np.concatenate([blank[1:], [True]]))
    spans = np.diff(np.concatenate([[0], first, [len(data)]]))
    place = np.arange(len(data)) - np.repeat(np.concatenate([[0], first]), spans)
    weighted = np.where(blank, np.uint64(0), BYTE_CODES[_LOWER[data]] * _POWERS[place & 0xFFFF])
    return mix(np.add.reduceat(weighted, first) + (last - first).astype(np.uint64)), begins
