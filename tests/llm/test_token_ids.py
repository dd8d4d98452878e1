"""Token ids, packed sequences and token files against the tokenizer itself."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hackney.llm.packing import pack, sequences
from hackney.llm.token_files import decode_ranks, encode_ranks, read_token_file, write_token_file
from hackney.llm.token_ids import TokenIds, read_definition, tokenizer_file

ODD = [
    "", None, " ", "a", "a  b", " x's it'll 'tis we're don't ' s ''s 's", "a\n\nb \n c  ", "12 34a5 ½", "a<|endoftext|>b",
    "日本語 \U0001f44d\U0001f3fd ͸", "\x1c\x85a b", "word " * 3000,
]


@pytest.fixture(scope="module")
def definition():
    return read_definition(tokenizer_file())


@pytest.fixture(scope="module")
def plain_ids(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_ids_equal_the_tokenizers_own(definition, plain_ids):
    draw = random.Random(1)
    parts = ["a", "b", "'", "s", "re", "ll", " ", "  ", "\n", "\t", "1", "!", "é", "日", "<|endoftext|>", "͸"]
    texts = ODD + ["".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(3000)]
    got = []
    for ids, counts in TokenIds(definition, pool_ids=500).batch(pa.array(texts, type=pa.string())):
        got += [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
    assert got == [plain_ids(text) for text in texts]


def _documents(spark):
    rows = [(i * 7 % 101, text, "extra") for i, text in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


def test_packed_pieces_hold_every_id_once(spark, definition, plain_ids):
    docs = _documents(spark)
    pieces = pack(docs, definition, length=64)
    found = {}
    for p in sorted(pieces.collect(), key=lambda p: p.start):
        ids = np.frombuffer(p.ids, dtype="<u4").tolist()
        assert len(ids) == p.length and p.start == len(found.get(p.doc_id, []))
        found.setdefault(p.doc_id, []).extend(ids)
    assert found == {r.doc_id: plain_ids(r.text) + [0] for r in docs.collect()}
    sizes = [len(r.ids) // 4 for r in sequences(pieces).orderBy("sequence_id").collect()]
    assert set(sizes[:-1]) == {64} and sum(sizes) == sum(map(len, found.values()))
    assert pack(docs.limit(0), definition).count() == 0


def test_ranks_of_every_byte_length_survive():
    ranks = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], dtype=np.uint32)
    for n in range(len(ranks) + 1):
        assert decode_ranks(*encode_ranks(ranks[:n]), n).tolist() == ranks[:n].tolist()


def test_token_files_give_back_all_ids_in_order(spark, scratch, definition, plain_ids):
    docs = _documents(spark)
    write_token_file(docs, f"{scratch}/tokens", definition)
    rows = read_token_file(spark, f"{scratch}/tokens").orderBy("start").collect()
    expected, start = [], 0
    for r in docs.orderBy("doc_id").collect():
        ids = plain_ids(r.text) + [2]
        expected.append((r.doc_id, start, len(ids), ids))
        start += len(ids)
    assert [(r.doc_id, r.start, r.n_tokens, np.frombuffer(r.ids, dtype="<u4").tolist()) for r in rows] == expected
    write_token_file(docs.limit(0), f"{scratch}/none", definition)
    assert read_token_file(spark, f"{scratch}/none").count() == 0
