"""Vectorized word tokenization and 64-bit hashing of Arrow text batches, without a Python object per word."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wattloom.llm.arrays import lengths_to_offsets, slice_by_weight

WHITESPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
# Bytes of text per chunk, sized to keep a task's arrays in the CPU cache.
CHUNK_BYTES = 1 << 19
# Longer byte ranges are rare and are hashed individually.
MAX_VECTORIZED_HASH_BYTES = 96
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, MIX_A, MIX_B = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Chunk(NamedTuple):
    """A slice of a record batch, with the ids and UTF-8 texts of its documents. Documents are never split."""

    rows: pa.RecordBatch
    doc_ids: np.ndarray
    texts: list[bytes]


class Words(NamedTuple):
    """Tokenized texts, stored as byte ranges of ``data``. ``offsets[i]`` is the index of text ``i``'s first word."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_ranges(self.data, self.starts, self.ends - self.starts)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[Chunk]:
    for batch in batches:
        texts = batch["text"].cast(pa.large_binary())
        for row_slice in slice_by_weight(
            pc.binary_length(texts).to_numpy() + 1, chunk_bytes
        ):
            yield Chunk(
                batch[row_slice],
                batch["doc_id"][row_slice].to_numpy(),
                texts[row_slice].to_pylist(),
            )


def concatenate(texts: list[bytes]) -> tuple[bytes, np.ndarray]:
    """Return the texts as one newline-delimited buffer, padded for eight-byte reads, and their start offsets."""
    return (
        b"\n".join([b"", *texts, b"\n" * 8]),
        lengths_to_offsets([len(text) + 1 for text in texts]) + 1,
    )


def split_words(
    texts: list[bytes], lower: bool = False, separators: bytes = WHITESPACE
) -> Words:
    """Tokenize each text into words. ``lower`` lowercases ASCII only; ``separators`` must include the newline."""
    data, text_starts = concatenate(texts)
    data = data.lower() if lower else data
    in_word = np.frombuffer(
        data.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2] + 1
    return Words(
        data, starts, boundaries[1::2] + 1, np.searchsorted(starts, text_starts)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * MIX_A
    values = (values ^ (values >> 27)) * MIX_B
    return values ^ (values >> 31)


def uint64_view(data: bytes) -> np.ndarray:
    """Return a strided view of the little-endian uint64 starting at each byte offset."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def hash_ranges(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash byte ranges of a padded buffer in eight-byte blocks, vectorized across ranges."""
    blocks = uint64_view(data)
    hashes = mix64(
        lengths.astype(np.uint64) * GOLDEN
        ^ blocks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, MAX_VECTORIZED_HASH_BYTES, 8):
        remaining = lengths[pending] - offset
        block = (
            blocks[starts[pending] + offset] & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ block)
        pending = pending[remaining > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] : starts[index] + lengths[index]]
        )
    return hashes


def hash_windows(
    word_hashes: np.ndarray, starts: np.ndarray, width: int, base: np.uint64 = GOLDEN
) -> np.ndarray:
    """Hash the n-gram of ``width`` words at each start index. Each odd ``base`` gives a different hash function."""
    hashes = np.full(len(starts), width, np.uint64)
    for offset in range(width):
        hashes *= base
        hashes += word_hashes[offset:].take(starts)
    return mix64(hashes)
