"""Exact decimal128 <-> Python integer conversion for Arrow batches.

A decimal128 value is stored as a 128-bit two's-complement integer (its digits
without the decimal point). Reading and writing those integers directly keeps
arithmetic exact and avoids building ``Decimal`` objects per value.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_M64 = (1 << 64) - 1
_LIMIT = 10**38


def unscaled(arr: pa.Array, scale: int) -> list:
    """Unscaled integers of a decimal array at ``scale`` (NULL as None)."""
    arr = arr.cast(pa.decimal128(38, scale))
    n = len(arr)
    if n == 0:
        return []
    words = np.frombuffer(arr.buffers()[1], dtype=np.uint64)[2 * arr.offset : 2 * (arr.offset + n)]
    lo = words[0::2].tolist()
    hi = words[1::2].view(np.int64).tolist()
    values = [(h << 64) | l for l, h in zip(lo, hi)]
    if arr.null_count:
        valid = arr.is_valid().to_pylist()
        values = [v if ok else None for v, ok in zip(values, valid)]
    return values


def from_unscaled(values: list, scale: int) -> pa.Array:
    """A decimal128(38, scale) array from unscaled integers (None as NULL)."""
    n = len(values)
    lo = np.zeros(n, dtype=np.uint64)
    hi = np.zeros(n, dtype=np.int64)
    valid = np.ones(n, dtype=bool)
    for i, v in enumerate(values):
        if v is None:
            valid[i] = False
            continue
        if not -_LIMIT < v < _LIMIT:
            raise OverflowError("decimal value exceeds 38 digits")
        lo[i] = v & _M64
        hi[i] = v >> 64
    data = np.empty(2 * n, dtype=np.uint64)
    data[0::2] = lo
    data[1::2] = hi.view(np.uint64)
    bitmap = pa.array(valid).buffers()[1]
    return pa.Array.from_buffers(
        pa.decimal128(38, scale), n, [bitmap, pa.py_buffer(data.tobytes())], null_count=int(n - valid.sum())
    )


def div_half_up(n: int, d: int) -> int:
    """``n / d`` rounded half away from zero, on integers."""
    negative = (n < 0) != (d < 0)
    q, r = divmod(abs(n), abs(d))
    if 2 * r >= abs(d):
        q += 1
    return -q if negative else q
