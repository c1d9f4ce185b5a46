"""Vectorized helpers that process a batch of texts as one UTF-8 buffer, without creating a Python object per word."""

import unicodedata
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard


class Words(NamedTuple):
    """The dictionary-encoded words of a batch, in order. Text `n` has the words from `bounds[n]` to `bounds[n + 1]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Return a boolean lookup table, indexed by byte value, that is true for the bytes in `members`."""
    return np.isin(np.arange(256), list(members))


def unpack_strings(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_strings(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array from contiguous bytes and offsets, without copying the bytes."""
    offsets_buffer = pa.array(offsets).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def compress_int_lists(lists: Iterable[np.ndarray]) -> pa.Array:
    """Compress each list of mostly small integers with zstd, after splitting it into byte planes, lowest first."""
    compress = zstandard.ZstdCompressor(1).compress
    planes = (
        values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()
        for values in lists
    )
    return pa.array(map(compress, planes), pa.binary())


def decompress_int_lists(lists: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    """Lazily decompress the output of `compress_int_lists`, one list at a time."""
    planes = map(zstandard.ZstdDecompressor().decompress, lists.to_pylist())
    return (
        np.frombuffer(plane, np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()
        for plane in planes
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive ranges to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the range that contains each element."""
    return np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))


def range_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each range."""
    return np.diff(lengths_to_offsets(values)[bounds])


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the boundaries of the runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def code_point_offsets(data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert UTF-8 byte offsets to code point offsets."""
    return byte_offsets - np.searchsorted(
        np.flatnonzero(data & 0xC0 == 0x80), byte_offsets
    )


def build_struct_lists(bounds: np.ndarray, **fields: np.ndarray) -> pa.Array:
    """Build a list array from the field arrays, with one list of structs per range in `bounds`."""
    return pa.ListArray.from_arrays(
        pa.array(bounds).cast(pa.int32()), build_struct_array(**fields)
    )


def build_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build a struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def alphanumeric_byte_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are part of a Unicode letter, mark or number."""
    mask = ((data | 0x20) - ord("a") < 26) | (data - ord("0") < 10)
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    distinct, inverse = np.unique(code_points, return_inverse=True)
    is_alphanumeric = np.array(
        [unicodedata.category(chr(code_point))[0] in "LMN" for code_point in distinct],
        bool,
    )
    mask[non_ascii] = is_alphanumeric[inverse][np.cumsum(data[non_ascii] >= 0xC0) - 1]
    return mask


def split_words(data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray) -> Words:
    """Tokenize the texts, treating each run of bytes selected by `word_mask` within a text as a word."""
    continues = np.zeros(len(data) + 1, bool)
    continues[1:-1] = word_mask[1:] & word_mask[:-1]
    continues[offsets] = False
    starts = np.flatnonzero(word_mask & ~continues[:-1])
    ends = np.flatnonzero(word_mask & ~continues[1:]) + 1
    encoded = pack_strings(
        data[word_mask], lengths_to_offsets(ends - starts), pa.string()
    ).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        starts,
        ends,
        np.searchsorted(starts, offsets),
    )
