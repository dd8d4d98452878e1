"""Byte-level BPE token ids of whole texts, at several times the library's usual speed.

The tokenizer first cuts a text into pieces (a word with the space before it, a
number, a run of signs, white space) and then encodes each piece by itself.  Here
numpy cuts a whole batch at once, every distinct piece is encoded once by the
``tokenizers`` library's own model, and the ids are gathered by lookup.  A text
that holds one of the tokenizer's special tokens, or a character whose class
changed between Unicode versions, goes through the library as a whole.

The result equals ``Tokenizer.encode(text, add_special_tokens=False).ids``.
"""

from __future__ import annotations

import json
import os
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from hackney.llm.text_arrays import span_hashes, text_chunks

OTHER, LETTER, NUMBER, SPACE, UNSURE = range(5)
#: Code points that the tokenizer's pattern counts as white space.
SPACES = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Slots of the table of known pieces, and token ids kept before it is emptied.
SLOTS = np.uint64(1 << 22)
POOL_IDS = 8_000_000


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Path of a tokenizer in ``folder``, by default the one the variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_definition(path: str) -> str:
    """The tokenizer's JSON text, read where the job starts and sent to the tasks with their code."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _classes() -> np.ndarray:
    """Class of every code point; UNSURE where an older Unicode version disagrees."""
    def kind(category: str) -> int:
        return {"L": LETTER, "N": NUMBER}.get(category[0], OTHER)

    now, old = unicodedata.category, unicodedata.ucd_3_2_0.category
    table = np.fromiter(
        (kind(now(c)) if kind(now(c)) == kind(old(c)) and old(c) != "Cn" else UNSURE for c in map(chr, range(sys.maxunicode + 1))),
        dtype=np.uint8,
        count=sys.maxunicode + 1,
    )
    table[SPACES] = SPACE
    return table


def _byte_letters() -> np.ndarray:
    """The printable character that stands for each byte in the vocabulary of byte-level BPE."""
    letters = np.arange(256, dtype="<u4")
    hidden = [*range(33), *range(127, 161), 173]
    letters[hidden] = 256 + np.arange(len(hidden))
    return letters


class TokenIds:
    """Encodes batches of texts; remembers the ids of the pieces it has met, within bounds."""

    def __init__(self, definition: str, pool_ids: int = POOL_IDS):
        self.tokenizer = Tokenizer.from_str(definition)
        self.specials = [t["content"] for t in json.loads(definition)["added_tokens"]]
        self.model = self.tokenizer.model
        self.classes = _classes()
        self.letters = _byte_letters()
        self.pool_ids = pool_ids
        self._forget()

    def _forget(self) -> None:
        """Empty the table of known pieces: a slot per hash, with the piece's place and number of ids in the pool."""
        self.slot_hash = np.zeros(SLOTS, dtype=np.uint64)
        self.slot_at = np.zeros(SLOTS, dtype=np.int32)
        self.slot_n = np.zeros(SLOTS, dtype=np.int32)
        self.pool = np.zeros(0, dtype=np.uint32)

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode new pieces, written in byte letters; returns where the ids of each start in the pool, and their number."""
        encode = self.model.tokenize
        ids = [[t.id for t in encode(p)] for p in pieces]
        counts = np.fromiter(map(len, ids), dtype=np.int32, count=len(ids))
        at = (len(self.pool) + np.cumsum(counts) - counts).astype(np.int32)
        self.pool = np.concatenate([self.pool, np.fromiter((i for x in ids for i in x), dtype=np.uint32, count=int(counts.sum()))])
        slots = hashes % SLOTS
        self.slot_hash[slots], self.slot_at[slots], self.slot_n[slots] = hashes, at, counts  # a later piece takes a shared slot
        return at, counts

    def _pieces(self, chars: np.ndarray, kinds: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Sorted start positions of the pieces that the tokenizer's pattern cuts."""
        n = len(chars)
        cut = np.ones(n + 1, dtype=bool)
        cut[1:n] = kinds[1:] != kinds[:-1]
        cut[bounds] = True
        space = kinds == SPACE
        text_end = np.zeros(n + 1, dtype=bool)
        text_end[bounds] = True
        # the last white space before a word stands alone, or joins the word if it is a plain space
        before = np.flatnonzero(space[:-1] & ~space[1:] & ~text_end[1:n])
        cut[before] = True
        joined = before[chars[before] == 32]
        cut[joined + 1] = False
        # 's 't 'm 'd 're 've 'll where an apostrophe starts a piece
        quotes = np.flatnonzero((chars[:-1] == 39) & cut[:n][:-1] & cut[1:n] & ~text_end[1:n])
        if len(quotes):
            padded = np.concatenate([chars, [0, 0]])
            one, two = padded[quotes + 1], padded[quotes + 2]
            two = np.where(text_end[np.minimum(quotes + 2, n)], 0, two)
            short = np.isin(one, [ord(c) for c in "stmd"])
            pair = ((one == 114) & (two == 101)) | ((one == 118) & (two == 101)) | ((one == 108) & (two == 108))
            for reach, at in ((2, quotes[short]), (3, quotes[pair & ~short])):
                cut[at + 1] = False
                cut[np.minimum(at + reach, n)] = True
        return np.flatnonzero(cut[:n])

    def batch(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of all texts in order: runs of texts as (all their ids, number of ids per text)."""
        for _, data, bounds in text_chunks(texts):
            yield self._chunk(data.tobytes(), bounds)

    def _chunk(self, raw: bytes, byte_bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n_texts = len(byte_bounds) - 1
        if not raw:
            return np.zeros(0, dtype=np.uint32), np.zeros(n_texts, dtype=np.int64)
        data = np.frombuffer(raw, dtype=np.uint8)
        text = raw.decode()
        chars = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
        heads = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))  # where each character's bytes start
        bounds = np.searchsorted(heads, byte_bounds)
        kinds = self.classes[chars]
        unsure = kinds == UNSURE
        slow = set(np.searchsorted(bounds, np.flatnonzero(unsure), side="right") - 1) if unsure.any() else set()
        for special in self.specials:
            at = text.find(special)
            while at >= 0:
                slow.add(int(np.searchsorted(bounds, at, side="right") - 1))
                at = text.find(special, at + 1)
        starts = self._pieces(chars, kinds, bounds)
        ends = np.append(starts[1:], len(chars))
        hashes = span_hashes(chars, starts, ends)
        if len(self.pool) > self.pool_ids:
            self._forget()
        slots = hashes % SLOTS
        first, n = self.slot_at[slots], self.slot_n[slots]
        unknown = np.flatnonzero(self.slot_hash[slots] != hashes)
        if len(unknown):
            distinct, example, which = np.unique(hashes[unknown], return_index=True, return_inverse=True)
            where = unknown[example]
            spelled = self.letters[data].tobytes().decode("utf-32-le")
            spans = zip(heads[starts[where]].tolist(), heads[ends[where]].tolist())
            at, counts = self._learn(distinct, [spelled[a:b] for a, b in spans])
            first[unknown], n[unknown] = at[which], counts[which]
        stops = np.cumsum(n, dtype=np.int32)
        ids = self.pool[np.repeat(first - (stops - n), n) + np.arange(stops[-1], dtype=np.int32)]
        counts = np.diff(np.append(0, stops).astype(np.int64)[np.searchsorted(starts, bounds)])
        if slow:
            parts = np.split(ids, np.cumsum(counts)[:-1])
            for i in slow:
                whole = raw[byte_bounds[i] : byte_bounds[i + 1]].decode()
                parts[i] = np.array(self.tokenizer.encode(whole, add_special_tokens=False).ids, dtype=np.uint32)
                counts[i] = len(parts[i])
            ids = np.concatenate(parts)
        return ids, counts


_encoders: dict[int, TokenIds] = {}


def encoder(definition: str) -> TokenIds:
    """The worker process's encoder for a tokenizer, kept with its learned pieces from task to task."""
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TokenIds(definition)
    return _encoders[key]


def encoded(batches: Iterator[pa.RecordBatch], definition: str, end_id: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Runs of documents as (doc_id column, number of ids each, all their ids), ``end_id`` closing each document.

    Batches hold the columns ``doc_id`` and ``text``; a NULL text is an empty one.
    """
    encode = encoder(definition)
    for batch in batches:
        row = 0
        for ids, counts in encode.batch(batch.column("text")):
            n = len(counts)
            yield batch.column("doc_id").slice(row, n), counts + 1, np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
            row += n
