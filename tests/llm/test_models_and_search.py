"""Toxicity, resampling, mixing and top-k search on small tables built here."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from hackney.llm.bit_sliced_search import top_k_products, whole_vectors
from hackney.llm.importance_resampling import gumbel_top_k, resample
from hackney.llm.source_mix import learn_topics, mix_report, mix_sources, rake
from hackney.llm.text_arrays import NOT_LETTERS, hashed_words
from hackney.llm.toxicity import FEATURES, fit_toxicity, score_toxicity, train_ftrl

WORDS = [f"w{i}" for i in range(300)]


def _texts(n, seed, extra=()):
    draw = random.Random(seed)
    return [" ".join([*draw.choices(WORDS, k=40), *extra]) for _ in range(n)]


def test_toxic_words_are_learned_and_found_in_unseen_text(spark):
    texts = _texts(300, 1) + _texts(100, 2, ["nastyword"]) + [None, ""]
    docs = spark.createDataFrame([(i, t, 5.0) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(i >= 300)) for i in range(0, 400, 2)] + [(7, None), (9999, 1)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in score_toxicity(docs, *fit_toxicity(docs, labels)).collect()}
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.3) == (i >= 300) for i in range(400))
    unlearned = score_toxicity(docs, *fit_toxicity(docs, labels.limit(0)))
    assert unlearned.where("score <> 0.5").count() == 0


def test_training_follows_the_update_rule_one_coordinate_at_a_time():
    draw, alpha, beta, l1, l2 = random.Random(5), 0.5, 1.0, 0.3, 1.0
    examples = [(sorted(draw.sample(range(30), 6)) + [FEATURES], draw.random() < 0.3) for _ in range(400)]
    z, n = {}, {}

    def weight(i):
        pull = 0 if i == FEATURES else l1
        if abs(z.get(i, 0)) <= pull:
            return 0
        return -(z[i] - math.copysign(pull, z[i])) / ((beta + math.sqrt(n[i])) / alpha + l2)

    for features, label in examples:
        before = {i: weight(i) for i in features}
        gradient = 1 / (1 + math.exp(-sum(before.values()))) - label
        for i in features:
            rate_change = (math.sqrt(n.get(i, 0) + gradient**2) - math.sqrt(n.get(i, 0))) / alpha
            z[i] = z.get(i, 0) + gradient - rate_change * before[i]
            n[i] = n.get(i, 0) + gradient**2
    weights = train_ftrl(((np.array(f), label) for f, label in examples), alpha, beta, l1, l2)
    assert set(np.flatnonzero(weights)) == {i for i in z if weight(i)} and 5 < np.count_nonzero(weights) < 32
    assert all(abs(weights[i] - weight(i)) < 1e-9 for i in z)


def test_toxicity_training_is_the_same_in_small_batches(spark):
    texts = _texts(60, 1) + _texts(40, 2, ["nastyword"]) + [None, "", "long " * 50_000]
    docs = spark.createDataFrame([*enumerate(texts), (3, "another text under a known number")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(60 <= i < 100)) for i in range(len(texts))], "doc_id long, toxic int")
    whole = fit_toxicity(docs, labels)
    batch_rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch_rows)
    spark.conf.set(batch_rows, "7")
    try:
        dealt = fit_toxicity(docs.repartition(5), labels)
    finally:
        spark.conf.set(batch_rows, before)
    assert len(whole[0]) > 1 and all(np.array_equal(a, b) for a, b in zip(whole, dealt))


def test_resampling_keeps_text_like_the_target(spark):
    junk = [t.replace(" ", " &&& ") for t in _texts(60, 4)]
    texts = _texts(400, 3) + junk + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    target = spark.range(0, 200).withColumnRenamed("id", "doc_id")
    kept = {r.doc_id for r in resample(docs, target).where("kept").collect()}
    assert len(kept & set(range(400))) >= 398 and not kept & set(range(400, 462))
    assert resample(docs, target.limit(0)).where("kept").count() == 460


def test_a_given_number_is_drawn_in_proportion_to_importance(spark):
    docs = spark.createDataFrame([(i, "good words here" if i % 2 else "other words there") for i in range(4000)], "doc_id long, text string")
    drawn = resample(docs, docs.where("doc_id % 2 = 1").select("doc_id"), n_kept=400).collect()
    kept = [r.doc_id % 2 for r in drawn if r.kept]
    weight = {r.doc_id % 2: math.exp(r.log_weight) for r in drawn}
    assert len(kept) == 400 and abs(sum(kept) / 400 - weight[1] / (weight[0] + weight[1])) < 0.08


def test_long_target_text_does_not_let_short_junk_pass(spark):
    draw = random.Random(9)
    long = [" ".join(f"odd{i}" if n % 10 == 0 else draw.choice(WORDS) for n in range(2000)) for i in range(12)]
    texts = _texts(400, 3) + long + [t.replace(" ", " &&& ") for t in _texts(60, 4)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r.doc_id for r in resample(docs, spark.range(0, 412).withColumnRenamed("id", "doc_id")).where("kept").collect()}
    assert len(kept & set(range(412))) >= 410 and not kept & set(range(412, 472))


def test_top_k_takes_exactly_k(spark):
    weighted = spark.range(1000).select(F.col("id").alias("doc_id"), F.when(F.col("id") > 9, F.col("id") % 3 + 0.0).alias("log_weight"))
    for k in (0, 1, 500, 990, 2000):
        rows = gumbel_top_k(weighted, k).collect()
        kept = [r.key for r in rows if r.kept]
        assert len(rows) == 1000 and len(kept) == min(k, 990)
        assert not kept or min(kept) >= max((r.key for r in rows if not r.kept and r.key is not None), default=-1e9)


def test_raking_meets_both_margins(spark):
    rows = [("a", "x", 10, 50.0, 30.0), ("a", "y", 30, 50.0, 70.0), ("b", "x", 40, 50.0, 30.0), ("b", "y", 20, 50.0, 70.0)]
    cells = spark.createDataFrame(rows, "source string, lang string, tokens long, target_source double, target_lang double")
    raked = rake(cells, ["source", "lang"], rounds=30)
    for margin in ("source", "lang"):
        for r in raked.groupBy(margin).agg(F.sum("weight").alias("w"), F.first(f"target_{margin}").alias("t")).collect():
            assert abs(r.w - r.t) < 1e-6


def test_topics_are_the_centres_of_all_documents(spark):
    draw = random.Random(8)
    texts = [" ".join(draw.choices(WORDS[100 * (i % 3) :][:120], k=30)) for i in range(400)]
    centres = learn_topics(spark.createDataFrame([*enumerate(texts), (400, None), (401, "")], "doc_id long, text string"), 3, 12)
    profiles = np.zeros((len(texts), centres.shape[1]))
    for words in hashed_words(pa.array(texts), separators=NOT_LETTERS):
        np.add.at(profiles, (words.first_row + words.doc, (words.hashes % np.uint64(centres.shape[1])).astype(int)), 1)
    profiles = np.sqrt(profiles) / np.linalg.norm(np.sqrt(profiles), axis=1, keepdims=True)
    nearest = np.argmax(profiles @ centres.T, axis=1)
    for topic, centre in enumerate(centres):
        mean = profiles[nearest == topic].sum(axis=0)
        assert np.allclose(centre, mean / np.linalg.norm(mean), atol=1e-4)


def test_mixing_holds_back_the_common_source(spark):
    rows = [(i, t, "big" if i % 10 else None, "en", "x") for i, t in enumerate(_texts(600, 6))] + [(600, None, "big", "en", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, topic string")
    mixed = mix_sources(docs).collect()
    rate = {s: np.mean([r.probability for r in mixed if r.source == s and r.text]) for s in ("big", None)}
    assert len(mixed) == 601 and rate[None] > rate["big"] > 0 and not any(r.kept for r in mixed if not r.text)
    assert mix_sources(docs.limit(0)).count() == 0


def test_sampled_tokens_meet_given_targets(spark):
    # made-up texts: four sources in two languages, one of them with most of the text
    draw = random.Random(9)
    rows = [(i, t, draw.choices("abcd", (70, 10, 10, 10))[0], draw.choices(("en", "de"), (4, 1))[0]) for i, t in enumerate(_texts(6000, 6))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").repartition(4)
    targets = {"source": {"a": 2, "b": 1, "c": 1}, "lang": {"de": 0.5, "en": 0.5}}
    mixed = mix_sources(docs, ("source", "lang"), targets=targets, all_kept_from=1.0)
    report = {(r.margin, r["value"]): r for r in mix_report(mixed, ("source", "lang"), targets).collect()}
    assert report["source", "a"].share > 0.6 and report["source", "d"].target_share is None
    wanted = {("source", "a"): 0.5, ("source", "b"): 0.25, ("source", "c"): 0.25, ("source", "d"): 0, ("lang", "de"): 0.5, ("lang", "en"): 0.5}
    for key, share in wanted.items():
        assert abs(report[key].sampled_share - share) < 0.04, key
        assert not share or abs(report[key].target_share - share) < 1e-9


def test_search_equals_all_products(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(400, 9)).round(2).tolist()
    vectors[5:60] = [vectors[5]] * 55  # ties
    rows = list(enumerate(vectors)) + [(400, None), (401, [float("nan")] * 9), (402, [None] * 9)]
    whole = whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 64)
    queries = whole.where("vec_id % 40 = 0 or vec_id = 5")
    values = np.floor(64 * np.array(vectors)).astype(int)
    expected = set()
    for q in [5, *range(0, 400, 40)]:
        scores = values @ values[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:10]
        expected |= {(q, place, int(i), int(scores[i])) for place, i in enumerate(best, 1)}
    for sizes in ({}, {"block_rows": 70, "block_queries": 3}):
        assert {tuple(r) for r in top_k_products(whole, queries, **sizes).collect()} == expected
    assert top_k_products(whole.limit(0), queries.limit(0)).count() == 0
