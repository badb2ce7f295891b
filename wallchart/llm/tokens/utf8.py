"""Vectorised UTF-8 helpers for NumPy byte arrays."""

import numpy as np


def is_continuation(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


def character_starts(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the start offset of the character containing each byte position."""
    positions = positions.copy()
    pending = np.flatnonzero(is_continuation(data[positions]))
    while len(pending):
        positions[pending] -= 1
        pending = pending[is_continuation(data[positions[pending]])]
    return positions


def lookup_by_code_point(table: np.ndarray, data: np.ndarray) -> np.ndarray:
    """For each byte, return the ``table`` entry for its character's code point. ``data`` must be valid UTF-8."""
    entries = table.take(data)
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    entries[non_ascii] = table[code_points][
        np.cumsum(~is_continuation(data[non_ascii])) - 1
    ]
    return entries
