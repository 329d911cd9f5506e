"""Arrow and NumPy helpers for processing batches of texts within a task."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

# Working memory is a small multiple of the amount of text processed at once.
SLICE_BYTES = 1 << 20

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each entry of ``codes`` belongs to."""
        return lengths_to_segment_ids(self.lengths)


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield slices of about ``max_bytes`` without splitting a text. Nulls become empty strings."""
    texts = texts.fill_null("")
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    boundaries = np.flatnonzero(np.diff(starts // max_bytes)) + 1
    for start, end in zip([0, *boundaries], [*boundaries, len(texts)]):
        yield texts[start:end]
    # Workers are reused, and NumPy cannot use memory retained by Arrow's allocator.
    pa.default_memory_pool().release_unused()


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows by the :func:`slices` of their ``text`` column. No output batch is empty."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        texts = batch["text"].fill_null("")
        combined = pa.concat_batches(
            [*pending, batch.drop_columns("text").append_column("text", texts)]
        )
        offsets = lengths_to_offsets(
            [len(chunk) for chunk in slices(combined["text"], max_bytes)]
        )
        *full_batches, last_batch = (
            combined[start:end] for start, end in itertools.pairwise(offsets)
        )
        yield from full_batches
        pending = [last_batch]
    yield from pending


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on ASCII whitespace. ``texts`` must not contain nulls."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    offsets = lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
    # Leading or trailing whitespace produces an empty token.
    non_empty = pc.binary_length(words).to_numpy() > 0
    offsets -= np.searchsorted(np.flatnonzero(~non_empty), offsets)
    encoded = words.filter(non_empty).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary.cast(pa.binary()), encoded.indices.to_numpy(), offsets
    )


def decode_utf8(values: pa.Array) -> list[str]:
    """Decode UTF-8 values, with the replacement character for invalid bytes."""
    return [value.decode(errors="replace") for value in as_bytes(values)]


def as_bytes(values: pa.Array) -> np.ndarray:
    return values.cast(pa.binary()).to_numpy(zero_copy_only=False)


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, deterministic across processes."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(values)), np.uint64, len(values)
    )


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash ordered pairs element-wise. ``first`` must already contain hashes."""
    mixed = (first * _ODD_MULTIPLIER + second) * _ODD_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(32))


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Compress non-negative integers. Most are small, so they are split into byte planes first."""
    width = max(1, (int(numbers.max(initial=0)).bit_length() + 7) // 8)
    planes = (
        np.ascontiguousarray(numbers, "<i8").view(np.uint8).reshape(-1, 8).T[:width]
    )
    # Calling tobytes() on a strided array is several times slower than copying it first.
    return bytes([width]) + zstandard.compress(planes.copy().tobytes(), 1)


def unpack_numbers(packed: pa.BinaryScalar) -> np.ndarray:
    content = memoryview(packed.as_py())
    planes = np.frombuffer(zstandard.decompress(content[1:]), np.uint8).reshape(
        content[0], -1
    )
    numbers = planes[-1].astype(np.int64)
    for plane in planes[-2::-1]:
        numbers <<= 8
        numbers |= plane
    return numbers


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(
    data: bytes | pa.Buffer, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Build a zero-copy binary array from the slices of ``data`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def byte_offsets(values: pa.Array) -> np.ndarray:
    """Return each string's byte offset in the concatenated values, followed by the total length."""
    return lengths_to_offsets(pc.binary_length(values).to_numpy())


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Return consecutive row slices that each cost less than ``budget``, excluding the last row."""
    boundaries = np.flatnonzero(
        np.diff(lengths_to_offsets(costs)[:-1] // budget, prepend=-1)
    )
    return itertools.starmap(slice, itertools.pairwise([*boundaries, len(costs)]))
