"""Variable-byte integer encoding with separate control and data streams.

Implements Stream VByte (Lemire, Kurz and Rupp, 2018) with lengths of 0, 1, 2 or 4 bytes. Each control
byte packs the two-bit length codes of four values, least significant bits first. Zeros need no data
bytes, so padding a sequence to a multiple of four values adds no overhead.
"""

import numpy as np

GROUP = 4

_LENGTHS = np.array([0, 1, 2, 4])[(np.arange(256)[:, None] >> 2 * np.arange(GROUP)) & 3]
# For each control byte, a mask of the stored bytes among the 16 of its four little-endian values.
_STORED_BYTE_MASK = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)

DATA_BYTES = _LENGTHS.sum(axis=1)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode uint32 values as (control, data) bytes. The length must be a multiple of `GROUP`."""
    values = np.ascontiguousarray(values, "<u4")
    codes = (values > 0).view(np.uint8) + (values > 0xFF) + (values > 0xFFFF)
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    return control, values.view(np.uint8).take(_stored_positions(control))


def decode(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Decode uint32 values, using one table lookup per control byte to position its data bytes."""
    decoded_bytes = np.zeros(len(control) * _STORED_BYTE_MASK.shape[1], np.uint8)
    decoded_bytes[_stored_positions(control)] = data
    return decoded_bytes.view("<u4")


def _stored_positions(control: np.ndarray) -> np.ndarray:
    return np.flatnonzero(_STORED_BYTE_MASK.take(control, axis=0))
