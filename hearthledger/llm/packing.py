"""Compact binary serialisation of unsigned integer arrays, for rows that are stored or shuffled whole."""

from __future__ import annotations

import numpy as np
import zstandard


def pack(values: np.ndarray) -> bytes:
    """Split ``values`` into byte planes and compress them, so the high bytes of small values take almost no space."""
    downcast = values.astype(
        np.min_scalar_type(int(values.max(initial=0))).newbyteorder("<")
    )
    byte_planes = downcast.view(np.uint8).reshape(-1, downcast.itemsize).T
    return bytes([downcast.itemsize]) + zstandard.compress(
        np.ascontiguousarray(byte_planes).tobytes(), 1
    )


def unpack(packed: bytes) -> np.ndarray:
    """Decode the output of ``pack`` into an int64 array, preserving each value's bit pattern."""
    itemsize = packed[0]
    byte_planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        itemsize, -1
    )
    return np.stack(byte_planes, axis=1).view(f"<u{itemsize}").ravel().astype(np.int64)
