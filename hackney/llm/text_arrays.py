"""Words of a whole Arrow batch as numpy arrays: positions, owning document and 64-bit hash.

Texts stay in the UTF-8 buffer Arrow delivered them in.  A word is a run of bytes
other than space and the controls 9 to 13.  Its hash is a polynomial over its
bytes, taken from one running sum for the whole batch, so no Python code runs per
word or per character.  Two different words share a hash with a probability of
about 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
CHUNK_BYTES = 1_000_000

AS_IS = np.arange(256, dtype=np.uint8)
LOWER = AS_IS.copy()
LOWER[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[32, *range(9, 14)]] = True
_ALPHANUMERIC = np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])
#: Tables of separators that leave words without punctuation, and the punctuation alone.
NOT_LETTERS = ~_ALPHANUMERIC
NOT_SIGNS = _ALPHANUMERIC | SPACE | (np.arange(256) < 32)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``, kept between calls up to the usual chunk size."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if n <= CHUNK_BYTES + 1:
            _powers[base] = known
    return known[:n]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for every span; equal contents give equal hashes wherever they lie."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(values)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(values) + 1)[starts])


@dataclass
class Words:
    """Words of consecutive documents, in text order."""

    first_row: int  # row of the batch that document 0 stands for
    n_docs: int
    data: np.ndarray  # UTF-8 bytes of all texts
    bounds: np.ndarray  # byte offsets of the texts in data, one more than documents
    starts: np.ndarray
    ends: np.ndarray
    doc: np.ndarray  # index of the document each word belongs to
    hashes: np.ndarray

    def word_bounds(self) -> np.ndarray:
        """Position of each document's first word, and the number of words at the end."""
        return np.searchsorted(self.doc, np.arange(self.n_docs + 1))


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of at most ``chunk_bytes`` (a longer text stands alone).

    Yields the first row, the bytes of the run and its text bounds.  NULL counts as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(bounds, bounds[row] + chunk_bytes, side="right")) - 1)
        last = min(last, len(texts))
        yield row, data[bounds[row] : bounds[last]], bounds[row : last + 1] - bounds[row]
        row = last


def hashed_words(texts: pa.Array, fold: np.ndarray = LOWER, separators: np.ndarray = SPACE) -> Iterator[Words]:
    """The words of a text column, chunk by chunk.

    ``fold`` maps bytes before hashing (case); ``separators`` tells which bytes part words.
    """
    for row, data, bounds in text_chunks(texts):
        yield words_of(row, data, bounds, fold, separators)


def words_of(row: int, data: np.ndarray, bounds: np.ndarray, fold: np.ndarray = LOWER, separators: np.ndarray = SPACE) -> Words:
    """The words of one chunk that ``text_chunks`` gave."""
    inside = ~separators[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    doc = np.searchsorted(bounds, starts, side="right") - 1
    return Words(row, len(bounds) - 1, data, bounds, starts, ends, doc, span_hashes(fold[data], starts, ends))


def runs(words: Words, n: int, step: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``n`` words, ``step`` apart, within one document, and the document of each."""
    reach = (n - 1) * step
    if len(words.hashes) <= reach:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    count = len(words.hashes) - reach
    total = np.full(count, n * 1000 + step, dtype=np.uint64)
    for i in range(n):
        total = total * np.uint64(BASE) + words.hashes[i * step : i * step + count]
    whole = words.doc[:count] == words.doc[reach:]
    return mixed(total[whole]), words.doc[:count][whole]
