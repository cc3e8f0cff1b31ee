"""Vectorised tokenising and hashing of text straight from Arrow's byte buffers.

A word's hash is a polynomial over its bytes, read off one running sum per
chunk, so no Python string is made per word.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LOWER = np.arange(256)
_LOWER[65:91] += 32
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
LOWER_CODES = BYTE_CODES[_LOWER]

# Words as runs of bytes other than ASCII white space.
SPACES = np.zeros(256, bool)
SPACES[[32, *range(9, 14)]] = True
# Words as runs of letters: every byte of a non-ASCII character counts as one.
NON_LETTERS = np.ones(256, bool)
NON_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse modulo 2**64."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, CHUNK_BYTES + 1)
        made = []
        for base in (_BASE, _INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            made.append(np.multiply.accumulate(steps))
        _powers, _inverses = made
    return _powers[:n], _inverses[:n]


def prefix_sums(data: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Running polynomial sums; ``range_hash`` reads any substring's hash off them."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * powers(len(data))[0], out=sums[1:])
    return sums


def range_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    values = (sums[ends] - sums[starts]) * powers(len(sums))[1][starts]
    return mix(values + (ends - starts).astype(np.uint64))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column as one byte array and each text's offsets; null reads as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = text_bytes(batch.column(column))[1][1:]
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def word_bounds(data: np.ndarray, offsets: np.ndarray,
                separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's text number, first byte and end; words never cross texts."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (edge[:-1] | ~inside[:-2]))
    ends = np.flatnonzero(inside[1:-1] & (edge[1:] | ~inside[2:])) + 1
    return np.searchsorted(offsets, starts, "right") - 1, starts, ends


def word_hashes(texts: pa.Array, separators: np.ndarray = SPACES,
                codes: np.ndarray = LOWER_CODES) -> tuple[np.ndarray, np.ndarray]:
    """Each word's text number and 64-bit hash, in reading order."""
    data, offsets = text_bytes(texts)
    owner, starts, ends = word_bounds(data, offsets, separators)
    return owner, range_hash(prefix_sums(data, codes), starts, ends)


def letter_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``word_hashes`` of runs of letters, in lower case; marks around words don't count."""
    return word_hashes(pc.utf8_lower(texts), NON_LETTERS, BYTE_CODES)


# Blocks of scripts written without spaces: Thai to Tibetan, Myanmar, Khmer, kana and Han.
_UNSPACED = ((0x0E00, 0x1000), (0x1000, 0x10A0), (0x1780, 0x1800), (0x3005, 0x3008),
             (0x3040, 0x3100), (0x31F0, 0x3200), (0x3400, 0x4DC0), (0x4E00, 0xA000),
             (0xF900, 0xFB00), (0xFF66, 0xFFA0))


@cache
def _kinds() -> np.ndarray:
    """For each character: 0 between words, 1 part of a word, 2 a word; the last entry
    stands for all characters from U+20000 on, which are Han."""
    kinds = np.array([unicodedata.category(chr(c))[0] in "LMN" for c in range(0x20001)], np.uint8)
    for start, end in _UNSPACED:
        kinds[start:end] *= 2
    kinds[-1] = 2
    return kinds


def text_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each word's text number and 64-bit hash, for texts in any script.

    Words are runs of letters and digits, in lower case.  In scripts without spaces each
    character is a word.
    """
    data, offsets = text_bytes(pc.utf8_lower(texts))
    kinds = _kinds()
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = (kinds[:128] > 0)[data & 127] & (data < 128)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        size = 2 + (data[lead] >= 0xE0) + (data[lead] >= 0xF0)
        code = data[lead].astype(np.int64) & (0x7F >> size)
        for k in range(1, 4):
            longer = size > k
            code[longer] = code[longer] << 6 | data[lead[longer] + k] & 0x3F
        kind = kinds[np.minimum(code, len(kinds) - 1)]
        for k in range(4):
            inside[lead[size > k] + k + 1] = kind[size > k] > 0
        edge[lead[kind == 2]] = edge[(lead + size)[kind == 2]] = True
    starts = np.flatnonzero(inside[1:-1] & (edge[:-1] | ~inside[:-2]))
    ends = np.flatnonzero(inside[1:-1] & (edge[1:] | ~inside[2:])) + 1
    return (np.searchsorted(offsets, starts, "right") - 1,
            range_hash(prefix_sums(data, BYTE_CODES), starts, ends))


def shingles(owner: np.ndarray, words: np.ndarray, n_texts: int,
             width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words; a shorter text is one run by itself."""
    counts = np.bincount(owner, minlength=n_texts)
    first = np.cumsum(counts) - counts
    scale = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    full = max(0, len(words) - width + 1)
    sums = np.zeros(full, np.uint64)
    for k in range(width):
        sums += words[k:k + full] * scale[k]
    whole = owner[:full] == owner[width - 1:width - 1 + full]
    owners, values = [owner[:full][whole]], [sums[whole]]
    for n in range(1, width):
        short = np.flatnonzero(counts == n)
        value = np.full(len(short), n, np.uint64)
        for k in range(n):
            value += words[first[short] + k] * scale[k]
        owners.append(short)
        values.append(value)
    owner, value = np.concatenate(owners), mix(np.concatenate(values))
    order = np.argsort(owner, kind="stable") if any(len(o) for o in owners[1:]) else slice(None)
    return owner[order], value[order]


def distinct_per_text(owner: np.ndarray, values: np.ndarray,
                      n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct values in ascending order; ``owner`` must be sorted."""
    values = values.copy()
    ends = np.cumsum(np.bincount(owner, minlength=n_texts))
    start = 0
    for end in ends.tolist():
        values[start:end].sort()
        start = end
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], values[new]
