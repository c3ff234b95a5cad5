"""Word splitting and hashing on whole Arrow text batches.

Texts are handled as UTF-8 bytes: the separators of every word rule used here
are ASCII, so splitting bytes gives the same words as splitting code points,
and a byte table lower-cases exactly A-Z. Words are hashed without creating a
Python object for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = bytes([0x20, *range(0x09, 0x0E)])
NON_ALNUM = bytes(c for c in range(0x80) if not chr(c).isalnum())

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def translation(separators: bytes, lower: bool) -> bytes:
    """A byte table that turns separators into spaces and, with ``lower``,
    A-Z into a-z."""
    table = bytearray(range(256))
    for c in separators:
        table[c] = 0x20
    if lower:
        for c in range(0x41, 0x5B):
            table[c] = c + 32
    return bytes(table)


#: Words are runs of anything but white space, unchanged.
PLAIN_WORDS = translation(SPACES, lower=False)
#: As PLAIN_WORDS, with A-Z lower-cased.
LOWER_WORDS = translation(SPACES, lower=True)
#: Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased.
ALNUM_WORDS = translation(NON_ALNUM, lower=True)

#: 1 for ASCII letters, 2 for ASCII digits and punctuation, 0 for the rest.
_KINDS = bytes(0 if not 0x20 < c < 0x7F else 1 if chr(c).isalpha() else 2 for c in range(256))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    values = values ^ (values >> np.uint64(33))
    values *= np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


_powers: dict[int, np.ndarray] = {}


def powers(base: int, size: int) -> np.ndarray:
    """base ** 0, 1, 2, ... modulo 2 ** 64, ``size`` of them. The longest list of
    each base is kept."""
    if base not in _powers or len(_powers[base]) < size:
        steps = np.full(1 << max(10, (int(size) - 1).bit_length()), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps, out=steps)
    return _powers[base][:size]


def text_buffer(column: pa.Array) -> tuple[bytes, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts and
    ends in them. A null text is empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    column = column if wide else column.cast(pa.string())
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return b"", np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)
    at = at[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return data[int(at[0]):int(at[-1])].to_pybytes(), at - at[0]


def word_spans(column: pa.Array, table: bytes) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """The translated bytes of a batch, the start and end of each word in them,
    and the number of the first word of each text (with the total at the end)."""
    raw, at = text_buffer(column)
    data = raw.translate(table)
    word = np.frombuffer(data, np.uint8) != 0x20
    start, end = word.copy(), word.copy()
    if len(word):
        start[1:] &= ~word[:-1]
        end[:-1] &= ~word[1:]
        inner = at[(at > 0) & (at < len(word))]
        start[inner] = word[inner]
        end[inner - 1] = word[inner - 1]
    starts = np.flatnonzero(start)
    return data, starts, np.flatnonzero(end) + 1, np.searchsorted(starts, at)


def letters_end(data: bytes) -> np.ndarray:
    """Where an ASCII digit or punctuation mark follows an ASCII letter. Every
    split rule that takes letters by themselves cuts there, so words share their
    codes whatever mark follows them."""
    kinds = np.frombuffer(data.translate(_KINDS), np.uint8)
    return np.flatnonzero((kinds[:-1] == 1) & (kinds[1:] == 2)) + 1


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch ``data[start:end]``."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.multiply(np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1),
                powers(_BASE, len(data)), out=sums[1:])
    np.cumsum(sums, out=sums)
    values = (sums[ends] - sums[starts]) * powers(_INVERSE, len(data))[starts]
    return mix(values + (ends - starts).astype(np.uint64))


def hashed_words(column: pa.Array, table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of a batch, and the number of the first word of
    each text (with the total at the end)."""
    data, starts, ends, first = word_spans(column, table)
    return hash_spans(data, starts, ends), first


def slices(batches: Iterator[pa.RecordBatch], max_bytes: int = 1 << 19,
           max_rows: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about ``max_bytes`` and no more than
    ``max_rows`` rows (one longer text stays whole)."""
    for batch in batches:
        parts = max(1, -(-batch.nbytes // max_bytes), -(-batch.num_rows // max_rows))
        step = max(1, -(-batch.num_rows // parts))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)
    pa.default_memory_pool().release_unused()  # the worker stays for other tasks


class WordCodes:
    """Remembers a list of integers for every distinct word that a worker meets.

    ``encode`` turns a list of words into one list of integers each. Words are
    looked up by hash, a whole batch at a time, so a corpus whose words repeat
    pays for each distinct word only. Once ``limit`` words are held, the memory
    starts afresh.
    """

    def __init__(self, encode, limit: int = 600_000):
        self.encode, self.limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.starts = self.lengths = np.zeros(0, np.int64)
        self.flat = np.zeros(0, np.int32)

    def _learn(self, keys: np.ndarray, words: list[bytes]) -> None:
        codes = self.encode(words)
        lengths = np.fromiter(map(len, codes), np.int64, len(codes))
        starts = len(self.flat) + np.cumsum(lengths) - lengths
        new = np.fromiter((c for code in codes for c in code), np.int32, int(lengths.sum()))
        self.flat = np.concatenate([self.flat, new])
        place = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, place, keys)
        self.starts = np.insert(self.starts, place, starts)
        self.lengths = np.insert(self.lengths, place, lengths)

    def lookup(self, data: bytes, starts: np.ndarray, ends: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray]:
        """The codes of all words ``data[start:end]`` in a row, and the number
        of codes of each word."""
        distinct, at, number = np.unique(hash_spans(data, starts, ends), return_index=True,
                                         return_inverse=True)
        if len(self.keys) + len(distinct) > self.limit:
            self._clear()
        new = np.ones(len(distinct), bool)
        if len(self.keys):
            near = np.minimum(np.searchsorted(self.keys, distinct), len(self.keys) - 1)
            new = self.keys[near] != distinct
        if new.any():
            spans = zip(starts[at[new]].tolist(), ends[at[new]].tolist())
            self._learn(distinct[new], [data[s:e] for s, e in spans])
        place = np.searchsorted(self.keys, distinct)
        lengths = self.lengths[place][number]
        return spread(self.flat, self.starts[place][number], lengths), lengths


def spread(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``flat[start:start + length]``, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.repeat(starts - ends + lengths, lengths) + np.arange(total)]
