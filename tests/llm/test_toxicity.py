"""Test the classifier with gradient checks and held-out labels. Toxic terms are made-up words."""

import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from armsize.llm import queries
from armsize.llm.text_cnn import HashedTexts, TextCnn, TrainingConfig, train
from armsize.llm.toxicity import (
    calibrate_thresholds,
    drop_toxic,
    fit_classifier,
    classify_documents,
)
from tests.compare import assert_rows, configured, physical_plan
from tests.llm.brute_force import spark_hash
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

LABELS_SCHEMA = "doc_id long, toxic int"
FAST_TRAINING_CONFIG = TrainingConfig(buckets=1 << 16, steps=300)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = [(64, 4), (5, 12), (5,), (5,), (1,)]
    network = TextCnn(
        *(rng.normal(0, 0.3, shape).astype(np.float32) for shape in shapes)
    )
    texts = pa.array(["one two three four", "five, SIX", ""])
    labels = np.array([1, 0, 1])

    def compute_loss():
        return -np.log(np.abs(1 - labels - network.score(texts))).mean()

    row_indices, gradients = network.gradients(HashedTexts.of(texts, 64), labels)
    embedding_grad = np.zeros_like(network.table)
    np.add.at(embedding_grad, row_indices, gradients.table)
    for weights, grad in zip(network, gradients._replace(table=embedding_grad)):
        delta = rng.normal(0, 1e-3, weights.shape).astype(np.float32)
        weights += delta
        loss_plus = compute_loss()
        weights -= 2 * delta
        assert (loss_plus - compute_loss()) / 2 == pytest.approx(
            (grad * delta).sum(), rel=0.02, abs=1e-6
        )
        weights += delta


def test_scores_match_reference_convolution_with_max_pooling():
    rng = np.random.default_rng(1)
    shapes = [(64, 4), (5, 12), (5,), (5,), (1,)]
    network = TextCnn(
        *(rng.normal(0, 0.3, shape).astype(np.float32) for shape in shapes)
    )

    def embed_word(word):
        hashes = [xxhash.xxh3_64_intdigest(word.encode(), 0)]
        hashes.append(xxhash.xxh3_64_intdigest(word[:4].encode(), 1))
        return sum(
            network.table[hash32 % 64]
            for hash64 in hashes
            for hash32 in divmod(hash64, 1 << 32)
        )

    def reference_score(text):
        embeddings = [embed_word(word) for word in re.findall(r"\w+", text.lower())]
        padded = [*embeddings, *np.zeros((3, 4))]
        windows = [
            np.concatenate(padded[i : i + 3]) for i in range(max(len(embeddings), 1))
        ]
        pooled = [
            max(weights @ window for window in windows) for weights in network.filters
        ]
        logit = (
            np.maximum(pooled + network.filter_bias, 0) @ network.output
            + network.output_bias
        )
        return 1 / (1 + np.exp(-logit[0]))

    texts = [
        "",
        "One",
        "two, WORDS",
        "a turnip's not three-fold",
        generate_text(9000, 0),
    ]
    assert network.score(pa.array(texts)) == pytest.approx(
        list(map(reference_score, texts)), abs=1e-5
    )


def test_thresholds_are_calibrated_on_out_of_fold_scores(spark):
    rows = [(i, generate_text(9, i) + " grobnak" * (i % 2), "en") for i in range(60)]
    docs = documents(spark, rows)
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], LABELS_SCHEMA)
    classifier = fit_classifier(docs, labels, training=FAST_TRAINING_CONFIG, folds=2)

    sample = sorted((spark_hash(text), text, i % 2) for i, text, _ in rows)
    test_fold, train_fold = (
        list(zip(*(row for row in sample if row[0] % 2 == fold))) for fold in (0, 1)
    )
    oof_scores = train(
        pa.table({"text": train_fold[1], "label": train_fold[2]}), FAST_TRAINING_CONFIG
    ).score(pa.array(test_fold[1]))
    assert_rows(
        classifier.out_of_fold.where("draw % 2 = 0"),
        zip(test_fold[0], oof_scores),
        1e-6,
    )

    # Halving the out-of-fold scores should halve the calibrated threshold.
    halved_scores = classifier.out_of_fold.selectExpr(
        "draw", "unseen_score / 2 AS unseen_score"
    )
    predictions = classify_documents(
        docs, labels, classifier._replace(out_of_fold=halved_scores)
    ).collect()
    assert all(
        0.3 < row.threshold < 0.5 and row.rejected == row.doc_id % 2
        for row in predictions
    )


def test_out_of_fold_scores_are_independent_of_arrow_batch_size(spark):
    docs = documents(
        spark,
        [(i, generate_text(9, i) + " grobnak" * (i % 2), "en") for i in range(60)],
    )
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], LABELS_SCHEMA)
    single_batch_scores = fit_classifier(
        docs, labels, training=FAST_TRAINING_CONFIG
    ).out_of_fold
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        multi_batch_scores = fit_classifier(
            docs, labels, training=FAST_TRAINING_CONFIG
        ).out_of_fold
    assert single_batch_scores.count() == 60
    assert_rows(multi_batch_scores, single_batch_scores)


def test_calibration_uses_all_labels_when_too_large_to_broadcast(spark):
    docs = documents(
        spark,
        [(i, generate_text(9, i) + " grobnak" * (i % 2), "en") for i in range(200)],
    )
    # Use just enough labels to calibrate a language, with scores that put its threshold at 1.
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], LABELS_SCHEMA)
    classifier = fit_classifier(docs, labels, training=FAST_TRAINING_CONFIG, folds=2)
    oof_scores = docs.selectExpr(
        "xxhash64(text) draw", "if(doc_id % 2 = 1, 1D, 0.995D) unseen_score"
    )
    constant_network = classifier.network._replace(
        output=classifier.network.output * 0, output_bias=np.float32([2])
    )
    classifier = classifier._replace(network=constant_network, out_of_fold=oof_scores)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert drop_toxic(docs, labels, classifier).count() == 200
        assert drop_toxic(docs, labels.where("doc_id > 0"), classifier).isEmpty()


def test_convolution_filters_learn_toxic_phrase_of_benign_words():
    def make_example(i):
        phrase = "soggy turnip" if i % 2 else "turnip kalo soggy"
        return (
            f"{generate_text(4, i % 20 // 2)} {phrase} {generate_text(4, i % 14 // 2)}"
        )

    examples = pa.table(
        {"text": list(map(make_example, range(100))), "label": np.arange(100) % 2}
    )
    scores = train(examples, TrainingConfig(buckets=1 << 12)).score(
        pa.array(map(make_example, range(100, 140)))
    )
    assert ((scores > 0.5) == np.arange(40) % 2).all()


def test_drops_texts_with_one_toxic_term_and_keeps_clean_edge_cases(spark):
    rows = [
        (i, generate_text(30, i) + " Grobnak!" * (i % 5 == 0), "en") for i in range(300)
    ]
    labels = [(i, int(i % 5 == 0)) for i in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (9999, 1),
    ]
    long_text = generate_text(60_000, 1)
    toxic_rows = [
        (500, f"{long_text} “grobnak”", "xx"),
        (None, "you/GROBNAK"),
        *[(501, "a grobnak")] * 2,
    ]
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS, 600),
        (501, long_text),
        (None, "kalo mi"),
        *[(700, "mi ren")] * 2,
    ]
    docs = documents(spark, rows + toxic_rows + clean_rows)
    labels = spark.createDataFrame(labels, LABELS_SCHEMA)
    classifier = fit_classifier(
        docs, labels, clean_rows=200, toxic_rows=50, training=FAST_TRAINING_CONFIG
    )
    filtered_docs = drop_toxic(docs, labels, classifier)
    assert filtered_docs.columns == docs.columns and not re.search(
        r"\bExchange", physical_plan(filtered_docs)
    )
    assert_rows(
        filtered_docs.select("doc_id", "text"),
        [row[:2] for row in rows if row[0] % 5] + clean_rows,
    )


def test_thresholds_minimize_errors_per_language(spark):
    scores = {"en": (0.1, 0.9), "de": (0.1, 0.455), None: (0.855, 0.99)}
    rows = [
        (lang, pair[label], label) for lang, pair in scores.items() for label in (0, 1)
    ] * 20
    rows += [("de", 0.05, 1), ("rare", 0.1, 0), ("rare", 0.2, 1)]
    thresholds = calibrate_thresholds(
        spark.createDataFrame(rows, "lang string, score double, label int")
    )
    assert_rows(thresholds, [("en", 0.7), ("de", 0.45), (None, 0.86)])


def test_empty_labels_reject_nothing_and_empty_input_returns_no_rows(spark):
    empty_labels = spark.createDataFrame([], LABELS_SCHEMA)
    (row,) = classify_documents(documents(spark, [(1, None)]), empty_labels).collect()
    assert 0 <= row.score < 0.01 and not row.rejected
    assert (
        drop_toxic(
            documents(spark, []), spark.createDataFrame([(1, 1)], LABELS_SCHEMA)
        ).collect()
        == []
    )


def test_query_is_accurate_on_held_out_labels(spark, large):
    scores = queries.toxicity_scores(spark, large)
    rows = scores.join(
        queries.table(spark, large, "labels"), "doc_id", "left"
    ).toPandas()
    assert len(rows) == queries.table(spark, large, "documents").count()
    assert (
        rows.score.between(0, 1).all() and (rows.predicted == (rows.score >= 0.7)).all()
    )
    held_out = rows[rows.held_out & rows.toxic.notna()]
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.85
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.02
    errors = (held_out[["rejected", "predicted"]].T != held_out.toxic).sum(axis=1)
    assert errors.rejected <= errors.predicted
    assert (
        queries.load_training_labels(spark, large)
        .join(scores.where("held_out"), "doc_id")
        .isEmpty()
    )
