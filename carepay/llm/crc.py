"""CRC-32 of any part of a text, from the running checksums of one scan.

A CRC is linear over bits: that of two joined texts is that of the second, plus that of
the first one shifted by the second one's length. So the checksum of bytes ``a`` to ``b``
is the one running at ``b`` less the shifted one running at ``a``, where plus and minus
are both an exclusive or.
"""

from __future__ import annotations

import numpy as np

_POLYNOMIAL = 0xEDB88320


def _byte_table() -> np.ndarray:
    c = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        c = (c >> 1) ^ np.where(c & 1, np.uint32(_POLYNOMIAL), np.uint32(0))
    return c


_BYTE = _byte_table()


def _through(table: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Applies a linear map of 32 bits, given for each value of each of the four bytes."""
    return table[0][c & 255] ^ table[1][(c >> 8) & 255] ^ table[2][(c >> 16) & 255] ^ table[3][c >> 24]


def _shift_tables(levels: int) -> list[np.ndarray]:
    """Maps that shift a checksum by 1, 2, 4, 8 ... bytes; each is the one before it applied twice."""
    bytes_at = np.stack([np.arange(256, dtype=np.uint32) << np.uint32(8 * i) for i in range(4)])
    tables = [_BYTE[bytes_at & 255] ^ (bytes_at >> 8)]
    while len(tables) < levels:
        tables.append(_through(tables[-1], tables[-1]))
    return tables


_SHIFTS = _shift_tables(40)


def shifted(c: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Every checksum as it counts when as many bytes as in ``lengths`` follow."""
    c, left, level = c.copy(), lengths.copy(), 0
    while left.any():
        odd = np.flatnonzero(left & 1)
        c[odd] = _through(_SHIFTS[level], c[odd])
        left >>= 1
        level += 1
    return c


def after_byte(c: np.ndarray, byte: int) -> np.ndarray:
    """Running checksums moved on by one byte."""
    register = ~c
    return ~(_BYTE[(register ^ np.uint32(byte)) & 255] ^ (register >> 8))


def part(start: np.ndarray, end: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Checksums of the parts between two running ones that lie ``lengths`` bytes apart."""
    return end ^ shifted(start, lengths)
