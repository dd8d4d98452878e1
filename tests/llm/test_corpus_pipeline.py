"""Every stage of the corpus pipeline on small made-up documents, odd rows among them."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

WORDS = [f"w{i}" for i in range(400)]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _text(seed, n=60):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", f"s{(i or 0) % 3}", len(t or "")) for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A table folder with 300 documents, junk, copies and odd rows; the labels trust the first 200."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, _text(i)) for i in range(300)] + [(300 + i, _text(i).replace(" ", " &&& ")) for i in range(30)]
    rows += [(400, _text(5)), (401, _text(6) + " end"), (7, _text(7)), (8, _text(999)), (None, _text(1000)), (402, None), (403, "")]
    _docs(spark, rows).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def _read(spark, tables):
    return spark.read.parquet(f"{tables}/documents.parquet")


def _ids(df):
    return sorted(r.doc_id for r in df.select("doc_id").collect())


def test_junk_leaves_and_good_text_stays(spark, tables):
    kept = pipeline.keep_good_text(spark, _read(spark, tables), tables)
    assert kept.columns == _read(spark, tables).columns
    ids = _ids(kept)
    assert len(set(range(300)) - set(ids)) <= 3 and not set(ids) & {*range(300, 330), 402, 403}
    assert ids.count(7) == 2 and ids.count(8) == 2  # rows with one id share their fate


def test_one_of_each_group_of_copies_stays(spark, tables):
    docs = _read(spark, tables).where("doc_id is not null")
    kept = pipeline.keep_one_of_each(spark, docs, tables)
    assert kept.schema == docs.schema
    assert _ids(kept) == [*range(330), 402, 403]
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert texts[8] == min(_text(8), _text(999)) and texts[402] is None


def test_private_data_is_masked(spark, tables):
    docs = _docs(spark, [(1, "write to ann@mail.example now"), (2, "nothing here"), (3, None), (3, None)])
    rows = {r.doc_id: r for r in pipeline.mask_private_data(spark, docs, tables).collect()}
    assert rows[1].text == "write to <email> now" and rows[1].n_chars == 20 and rows[2].text == "nothing here" and rows[3].text is None


def test_mixing_keeps_whole_documents(spark, tables):
    docs = _read(spark, tables)
    before = {tuple(r) for r in docs.collect()}
    after = [tuple(r) for r in pipeline.even_out_sources(spark, docs, tables).collect()]
    assert 0 < len(after) <= docs.count() and set(after) <= before and all(r[1] for r in after)


def test_whole_run_packs_what_the_stages_keep(spark, tables):
    packed = pipeline.run(spark, tables)
    ids = {r.doc_id for r in packed.collect()}
    assert len(ids) > 200 and ids <= set(range(300))


@pytest.mark.parametrize("stage", [stage for _, stage in pipeline.STAGES])
def test_stages_take_an_empty_table(spark, tables, stage):
    assert stage(spark, _docs(spark, []), tables).count() == 0
