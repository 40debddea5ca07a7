"""Serialization of integer columns into one compressed binary value, to reduce shuffle size and row count."""

import numpy as np
import pyarrow as pa


def packed(*columns: np.ndarray) -> bytes:
    """Serialize and compress equal-length integer columns, grouping bytes by significance for better compression."""
    planes = np.array(columns, "<i8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return (
        len(columns).to_bytes(1)
        + len(planes).to_bytes(7)
        + pa.compress(planes, "zstd", asbytes=True)
    )


def unpack_columns(contents: bytes) -> np.ndarray:
    """Deserialize the columns encoded by ``packed``."""
    planes = np.frombuffer(
        pa.decompress(contents[8:], int.from_bytes(contents[1:8]), "zstd"), np.uint8
    ).reshape(8, -1)
    return np.stack(list(planes), axis=1).view("<i8").reshape(contents[0], -1)
