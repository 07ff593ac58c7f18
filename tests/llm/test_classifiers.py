"""Quality and toxicity on invented texts; the insults are made-up words."""

import pickle

import numpy as np
from pyspark.sql import functions as F

from pricelens.llm import quality, toxicity
from tests.llm.rows import ODD_TEXTS, prose, table


def test_pairwise_model_separates_held_out_texts(spark):
    def text(i):
        good = prose(i, 40 + i % 50)
        return good if i % 4 else [good.upper() + "!!", "buy now " * 40, good.replace(" ", " | ")][i % 3]

    docs = table(spark, [text(i) for i in range(400)] + ODD_TEXTS)
    labels = docs.where("doc_id < 400").select("doc_id", (F.col("doc_id") % 4 > 0).cast("int").alias("quality"))
    measured = quality.measure_texts(docs)
    model = quality.learn_quality(measured, labels.where("doc_id % 5 > 0"))
    rows = measured.select("doc_id", model.score().alias("score")).collect()
    held = [r for r in rows if r.doc_id < 400 and r.doc_id % 5 == 0]
    assert len(rows) == 400 + len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in rows)
    assert np.mean([(r.score >= 0.3) == (r.doc_id % 4 > 0) for r in held]) >= 0.95
    one_kind = quality.learn_quality(measured, labels.where("quality = 1"))
    assert measured.select(one_kind.score().alias("s")).agg(F.min("s") >= 0.3).first()[0]
    assert quality.learn_quality(measured, labels.where("quality = 7")).weights.sum() == 0


def test_every_labelled_text_takes_part_in_the_fit(spark, monkeypatch):
    docs = table(spark, [prose(i, 30) + "!" * (i % 50 == 0) for i in range(300)])
    labels = docs.select("doc_id", (F.col("doc_id") % 50 > 0).cast("int").alias("quality"))
    monkeypatch.setattr(quality, "GROUP_TEXTS", 50)
    groups, fit = [], quality.fit_pairs
    monkeypatch.setattr(quality, "fit_pairs", lambda pairs: groups.extend(pairs.collect()) or fit(pairs))
    quality.learn_quality(quality.measure_texts(docs), labels)
    size = 4 * quality.MEASURES
    assert len(groups) > 1 and sum(len(g.good) for g in groups) == 294 * size
    assert all(len(g.poor) == 6 * size for g in groups)


def test_index_is_sent_without_what_follows_from_it():
    rng = np.random.default_rng(2)
    examples = [(i, i % 2, rng.choice(900, 50, replace=False), rng.random(50) + 0.1) for i in range(700)]
    index = toxicity.TermIndex(examples, 900)
    sent = pickle.dumps(index)
    assert len(sent) < 12 * 700 * 50
    query = np.arange(0, 900, 30), np.ones(30)
    for a, b in zip(index.nearest(*query), pickle.loads(sent).nearest(*query)):
        np.testing.assert_array_equal(a, b)


def test_toxic_texts_are_found_with_evidence(spark):
    insults = ["gromf", "zwackel", "blurgh"]
    texts = [prose(i, 60) + (f" {insults[i // 15 % 3]}{'en' * (i % 2)} " + prose(i + 999, 20) if i % 5 == 0 else "")
             for i in range(600)]
    docs = table(spark, texts + ODD_TEXTS)
    labels = docs.where("doc_id < 600").select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    labels = labels.unionByName(labels.limit(5)).where("doc_id % 3 > 0")
    rows = {r.doc_id: r for r in toxicity.score_toxicity(docs, labels).collect()}
    assert len(rows) == len(texts) + len(ODD_TEXTS)
    held = [rows[i] for i in range(0, 600, 3)]
    assert all((r.score >= 0.7) == (r.doc_id % 5 == 0) for r in held)
    assert all(r.evidence and e.label == (r.doc_id % 5 == 0) and int(e.id) != r.doc_id for r in held for e in r.evidence)
    assert all(rows[600 + i].score < 0.1 for i in range(len(ODD_TEXTS)))
    none = toxicity.score_toxicity(docs, labels.where("toxic = 3")).collect()
    assert len(none) == len(rows) and all(r.score < 0.1 for r in none)


def test_texts_without_marking_terms_have_neighbours(spark):
    texts = [prose(i, 50, ("aa", "bb")[i % 2]) + (" gromf zwackel" if i % 10 == 0 else "") for i in range(300)]
    docs = table(spark, [*texts, "qqqq xxxx", texts[1]])
    labels = docs.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 10 == 0).cast("int").alias("toxic"))
    rows = {r.doc_id: r for r in toxicity.score_toxicity(docs, labels).collect()}
    assert all(len(rows[i].evidence) == 3 for i in range(300)) and not rows[300].evidence
    # An exact copy of an example is nearest to it; others lie near their own language.
    assert rows[301].evidence[0].id == "1" and abs(rows[301].evidence[0].cosine - 1) < 1e-9
    assert all(int(e.id) % 2 == i % 2 for i in range(201, 300) if i % 10 for e in rows[i].evidence)
    assert all(rows[i].score < 0.3 for i in range(300) if i % 10)
    empty = toxicity.score_toxicity(docs.where("doc_id < 0"), labels)
    assert empty.count() == 0


def test_nearest_examples_are_exact():
    rng = np.random.default_rng(1)
    examples = []
    for i in range(700):
        terms = rng.choice(40, rng.integers(1, 6), replace=False)
        examples.append((i, i % 2, terms, rng.random(len(terms)) + 0.1))
    index = toxicity.TermIndex(examples, 40)
    dense = np.zeros((700, 40))
    for i, _, terms, weights in examples:
        dense[i, terms] = weights / np.linalg.norm(weights)
    for _ in range(50):
        terms = rng.choice(40, 4, replace=False)
        weights = rng.random(4)
        query = np.zeros(40)
        query[terms] = weights / np.linalg.norm(weights)
        found, cosines = index.nearest(terms, weights, 10)
        np.testing.assert_allclose(cosines, np.sort(dense @ query)[::-1][:10])
        np.testing.assert_allclose(dense[[index.ids[i] for i in found]] @ query, cosines)


def test_texts_searched_together_find_what_each_finds_alone(monkeypatch):
    monkeypatch.setattr(toxicity, "FREQUENT_TERMS", 20)
    rng = np.random.default_rng(3)
    chance = 1 / np.arange(1, 501)
    def text():
        terms = rng.choice(500, 12, replace=False, p=chance / chance.sum())
        return terms, rng.random(12) + 0.1

    examples = [(i, i % 2, *text()) for i in range(900)]
    index = toxicity.TermIndex(examples + [(900 + i, *e[1:]) for i, e in enumerate(examples[:90])], 500)
    dense = np.zeros((990, 500))
    for row, (_, _, terms, weights) in zip(dense, examples + examples[:90]):
        row[terms] = weights / np.linalg.norm(weights)
    texts = [text() for _ in range(150)]
    for (terms, weights), (found, cosines) in zip(texts, index.nearest_each(texts, 10), strict=True):
        alone = index.nearest(terms, weights, 10)
        np.testing.assert_array_equal(found, alone[0])
        every = dense[:, terms] @ (weights / np.linalg.norm(weights))
        np.testing.assert_allclose(cosines, np.sort(every)[::-1][:10], atol=1e-11)
