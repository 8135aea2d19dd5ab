"""Text columns as byte arrays inside Arrow tasks.

Operators that scan every character work on the column's own UTF-8 buffer, a
few megabytes at a time, so a task's memory does not depend on how many rows
Arrow hands over at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``limit`` bytes.

    Yields (first row, offsets, bytes): text ``k`` of the run is
    ``bytes[offsets[k]:offsets[k + 1]]``. Nulls are empty texts; a text
    longer than ``limit`` is a run of its own.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, "right")) - 1)
        yield row, ends[row:stop + 1] - ends[row], data[ends[row]:ends[stop]]
        row = stop


def packed(column: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The texts compressed one by one, and their sizes in bytes, for steps that shuffle whole texts."""
    codec = pa.Codec("zstd", 3)
    parts, sizes = [], []
    for _, offsets, data in text_blocks(column):
        raw, ends = data.tobytes(), offsets.tolist()
        parts += [codec.compress(raw[a:b], asbytes=True) for a, b in zip(ends, ends[1:])]
        sizes.append(np.diff(offsets))
    return pa.array(parts, pa.binary()), pa.array(np.concatenate(sizes) if sizes else [], pa.int64())


def unpacked_blocks(parts: pa.Array, sizes: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Like ``text_blocks``, of texts that ``packed`` compressed."""
    codec, ends = pa.Codec("zstd"), np.append(0, np.cumsum(sizes.to_numpy()))
    row = 0
    while row < len(parts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, "right")) - 1)
        texts = (codec.decompress(parts[k].as_buffer(), int(ends[k + 1] - ends[k]), asbytes=True) for k in range(row, stop))
        yield row, ends[row:stop + 1] - ends[row], np.frombuffer(b"".join(texts), np.uint8)
        row = stop


def window_sums(values: np.ndarray, factor: int, width: int) -> np.ndarray:
    """Rolling polynomial sums: ``sum(values[i + j] * factor ** (width - 1 - j))`` per start ``i``.

    Built by doubling, so the number of passes grows with the logarithm of
    ``width``. Arithmetic wraps in the dtype of ``values``. The result has
    ``len(values) - width + 1`` entries, none for shorter input.
    """
    size, mask = len(values), (1 << 8 * values.itemsize) - 1
    if size < width:
        return values[:0]
    done, have, power, span = None, 0, values, 1
    while True:
        if width & span:
            if done is None:
                done, have = power, span
            else:
                weight = values.dtype.type(pow(factor, have, mask + 1))
                n = size - have - span + 1
                done, have = power[:n] * weight + done[span:span + n], have + span
        if span * 2 > width:
            return done
        weight = values.dtype.type(pow(factor, span, mask + 1))
        n = size - 2 * span + 1
        power, span = power[:n] * weight + power[span:span + n], span * 2


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on all input bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


_LETTERS = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_VALUES = np.random.default_rng(11).integers(0, 1 << 63, (32, 256), np.uint64).ravel()


def word_hashes(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every word in a block of texts, ASCII case aside, and the text it stands in.

    Words are runs of ASCII letters and digits and of non-ASCII characters.
    """
    at = np.flatnonzero(_LETTERS[data])
    first = np.diff(at, prepend=-2) > 1
    first[np.searchsorted(at, offsets[:-1][offsets[:-1] <= (at[-1] if len(at) else -1)])] = True
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    place = np.arange(len(at)) - np.repeat(starts, np.diff(np.append(starts, len(at))))
    hashes = np.add.reduceat(_VALUES[(place & 31) << 8 | _LOWER[data[at]]], starts)
    return mixed(hashes), np.searchsorted(offsets, at[starts], "right") - 1
