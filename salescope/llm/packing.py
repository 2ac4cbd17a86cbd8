"""Integer arrays as small binary values, for columns that tasks exchange."""

import numpy as np
import zstandard

# Contexts are costly to make and small columns many: one of each per process.
_compressor = zstandard.ZstdCompressor(level=1)
_decompressor = zstandard.ZstdDecompressor()


def pack(values: np.ndarray) -> bytes:
    """Compress integers: the lowest bytes of all values, then the next ones, and so on."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return _compressor.compress(planes.tobytes())


def unpack(data: bytes, dtype) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    planes = np.frombuffer(_decompressor.decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, -1).T).view(dtype).ravel()


def pack_sorted(values: np.ndarray) -> bytes:
    """Compress ascending unsigned integers by their steps."""
    return pack(np.diff(values, prepend=values.dtype.type(0)))


def unpack_sorted(data: bytes, dtype) -> np.ndarray:
    return np.cumsum(unpack(data, dtype), dtype=dtype)
