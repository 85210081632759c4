"""Score documents for toxicity with a CNN classifier and filter them by per-language thresholds.

The classifier is trained on a bounded sample and broadcast. It uses only the text, and scores every
text in full in one pass without a shuffle. Thresholds are calibrated on all labelled rows. Training
texts use out-of-fold scores for this, because a model is overconfident on its own training data.

``docs`` has columns ``doc_id``, ``text`` and ``lang``; ``labels`` has ``doc_id`` and ``toxic`` (0
or 1). Null labels and labels with no matching document are ignored, and conflicting labels resolve
to toxic. A null text is scored as empty. A null language is calibrated like any other. Every row
gets its own result, including duplicates and rows with a null id. Other columns are ignored or
passed through regardless of name. With no toxic examples nothing is rejected, and empty input
produces an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    expr,
    floor,
    lit,
    octet_length,
    xxhash64,
)

from armsize.functions.frames import exprs, explode_values, union_all
from armsize.llm.documents import (
    bounded_sample,
    map_texts,
    broadcast_with_worker_cache,
    whole_text,
)
from armsize.llm.text_cnn import TextCnn, TrainingConfig, train
from armsize.llm.words import split_batch_by_bytes
from armsize.operators.joins import MaterializedLookup
from armsize.storage import snapshot

DEFAULT_THRESHOLD = 0.7
# Thresholds are multiples of 1 / _THRESHOLD_LEVELS.
_THRESHOLD_LEVELS = 100
# Minimum error reduction, in standard deviations, for a language to override the default threshold.
_MIN_GAIN_Z_SCORE = 2


class ToxicityClassifier(NamedTuple):
    """A trained ``network`` and an out-of-fold ``unseen_score`` per training text hash (``draw``)."""

    network: TextCnn
    out_of_fold: DataFrame


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    clean_rows: int = 6000,
    toxic_rows: int = 2000,
    sample_bytes: int = 48 << 20,
    training: TrainingConfig = TrainingConfig(),
    folds: int = 4,
) -> ToxicityClassifier:
    """Train on up to ``clean_rows`` and ``toxic_rows`` full texts, within ``sample_bytes`` in total.

    Sampling is hash-based, so it does not depend on partitioning. Texts are deduplicated. The
    sample is split into ``folds`` folds; for each, one task trains on the rest and scores it.
    """
    matched_labels = snapshot(
        _known(labels).join(docs.select("doc_id"), "doc_id", "left_semi"), "labels"
    )
    sampled_labels = union_all(
        bounded_sample(
            matched_labels.where(col("label") == label), max_rows, ["doc_id"]
        )
        for label, max_rows in enumerate((clean_rows, toxic_rows))
    )
    texts_df = (
        docs.select("doc_id", whole_text().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy(xxhash64("text").alias("draw"))
        .agg(*exprs("first(text) AS text", "max(label) AS label"))
        .where(octet_length("text") <= sample_bytes)
    )
    texts_df = snapshot(texts_df, "training-texts")
    sizes = texts_df.select("draw", octet_length("text").alias("size"))
    sizes = sizes.orderBy("draw").limit(clean_rows + toxic_rows).collect()
    n_within_budget = sum(
        total <= sample_bytes for total in accumulate(row.size for row in sizes)
    )
    sample_df = texts_df.where(
        col("draw") <= lit(sizes[n_within_budget - 1].draw if sizes else None)
    )
    network = train(sample_df.toArrow().sort_by("draw"), training)
    # Arrow would otherwise retain the sample's memory for the lifetime of the application.
    pa.default_memory_pool().release_unused()
    return ToxicityClassifier(
        network, snapshot(_score_out_of_fold(sample_df, folds, training), "out-of-fold")
    )


def score_documents(docs: DataFrame, classifier: ToxicityClassifier) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, text hash ``draw`` and ``score`` from 0 to 1 (toxic)."""
    get_network = _broadcast_network(docs, classifier)
    keep_cols = ["doc_id", "lang", _text_hash()]
    return map_texts(
        docs,
        keep_cols,
        lambda texts: [_score_texts(get_network(), texts)],
        "score double",
    )


def calibrate_thresholds(scored_df: DataFrame, min_examples: int = 20) -> DataFrame:
    """Find the error-minimizing ``threshold`` per ``lang`` from rows with ``score`` and ``label``.

    A threshold must significantly outperform ``DEFAULT_THRESHOLD``, as in McNemar's test; ties go
    to the one closest to the default. Languages with fewer than ``min_examples`` of either class
    are omitted. Only a histogram is shuffled.
    """
    histogram_df = scored_df.groupBy(
        "lang", floor(col("score") * _THRESHOLD_LEVELS).alias("level")
    ).agg(*exprs("count_if(label = 0) AS clean", "count_if(label = 1) AS toxic"))
    languages_df = histogram_df.groupBy("lang").agg(
        expr("collect_list(struct(level, clean, toxic)) AS bins"),
        expr("least(sum(clean), sum(toxic)) AS examples"),
    )
    default_level = round(DEFAULT_THRESHOLD * _THRESHOLD_LEVELS)
    flipped_bins = (
        f"filter(bins, bin -> (bin.level >= cut) <> (bin.level >= {default_level}))"
    )
    n_flipped = f"aggregate({flipped_bins}, 0L, (n, bin) -> n + bin.clean + bin.toxic)"
    gain = f"sign(cut - {default_level}) * aggregate({flipped_bins}, 0L, (n, bin) -> n + bin.clean - bin.toxic)"
    significant_levels = f"filter(sequence(1, {_THRESHOLD_LEVELS}), cut -> {gain} >= {_MIN_GAIN_Z_SCORE} * sqrt({n_flipped}))"
    candidates = f"transform({significant_levels}, cut -> struct(-bigint({gain}), abs(cut - {default_level}), cut AS cut))"
    return languages_df.where(col("examples") >= min_examples).selectExpr(
        "lang", f"array_min({candidates}).cut / {_THRESHOLD_LEVELS} AS threshold"
    )


def classify_documents(
    docs: DataFrame, labels: DataFrame, classifier: ToxicityClassifier | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, ``score``, language ``threshold`` and ``rejected``.

    ``labels`` is used to calibrate the thresholds, and to train a classifier if none is provided.
    """
    classifier = classifier or fit_classifier(docs, labels)
    scored_df = snapshot(score_documents(docs, classifier), "scores")
    joined_df = _with_thresholds(
        scored_df, _build_threshold_lookup(scored_df, _known(labels), classifier)
    )
    return joined_df.selectExpr(
        "row.doc_id",
        "row.lang",
        "row.score",
        "threshold",
        "row.score >= threshold AS rejected",
    )


def drop_toxic(
    docs: DataFrame, labels: DataFrame, classifier: ToxicityClassifier | None = None
) -> DataFrame:
    """Return the rows of ``docs`` that ``classify_documents`` does not reject.

    Thresholds are calibrated first, so rows are filtered during scoring and no text is shuffled.
    """
    classifier = classifier or fit_classifier(docs, labels)
    label_lookup = MaterializedLookup.of(_known(labels), "labels")
    texts_df = docs.select("doc_id", "lang", "text")
    # Scoring a few extra unlabelled texts is cheaper than shuffling the labelled ones.
    labelled_df = label_lookup.narrow(texts_df, "doc_id")
    thresholds = _build_threshold_lookup(
        score_documents(labelled_df, classifier), label_lookup.table, classifier
    )
    get_network = _broadcast_network(docs, classifier)

    def score(texts: pa.Array) -> pa.Array:
        scores = _score_texts(get_network(), texts)
        pa.default_memory_pool().release_unused()
        return scores

    is_clean = arrow_udf(score, "double")(whole_text("row.text")) < col("threshold")
    return _with_thresholds(docs, thresholds).where(is_clean).select("row.*")


def _text_hash() -> Column:
    return xxhash64(whole_text()).alias("draw")


def _broadcast_network(
    docs: DataFrame, classifier: ToxicityClassifier
) -> Callable[[], TextCnn]:
    return broadcast_with_worker_cache(
        docs.sparkSession, tuple(classifier.network), lambda weights: TextCnn(*weights)
    )


def _score_texts(network: TextCnn, texts: pa.Array) -> pa.Array:
    chunks = split_batch_by_bytes(pa.record_batch({"text": texts}), "text")
    return pa.array(
        np.concatenate([[], *(network.score(chunk["text"]) for chunk in chunks)])
    )


def _score_out_of_fold(
    sample_df: DataFrame, folds: int, training: TrainingConfig
) -> DataFrame:
    """Compute out-of-fold scores, with one task per fold.

    Spark sorts the rows so that Python can slice the training and holdout sets without copying.
    """

    def score_fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if fold_batches := list(batches):
            examples = pa.Table.from_batches(fold_batches)
            n_train = len(examples) - pc.sum(examples["left_out"]).as_py()
            network = train(examples.slice(0, n_train), training)
            for holdout_batch in examples.slice(n_train).to_batches():
                scores = _score_texts(network, holdout_batch["text"])
                yield pa.record_batch(
                    {"draw": holdout_batch["draw"], "unseen_score": scores}
                )
        pa.default_memory_pool().release_unused()

    return (
        explode_values(sample_df, "fold", range(folds))
        .withColumn("left_out", expr(f"pmod(draw, {folds:d}) = fold"))
        .repartitionById(folds, "fold")
        .sortWithinPartitions("left_out", "draw")
        .mapInArrow(score_fold, "draw long, unseen_score double")
    )


def _build_threshold_lookup(
    scored_df: DataFrame, labels: DataFrame, classifier: ToxicityClassifier
) -> MaterializedLookup:
    """Map each calibrated ``language`` to its ``threshold``. A struct key makes joins null-safe."""
    out_of_fold_df = broadcast(classifier.out_of_fold)
    labelled_df = scored_df.join(labels, "doc_id").join(out_of_fold_df, "draw", "left")
    calibration_df = labelled_df.withColumn("score", coalesce("unseen_score", "score"))
    thresholds_df = calibrate_thresholds(calibration_df).selectExpr(
        "struct(lang) AS language", "threshold"
    )
    return MaterializedLookup.of(thresholds_df, "thresholds")


def _with_thresholds(docs: DataFrame, thresholds: MaterializedLookup) -> DataFrame:
    """Wrap each row in a ``row`` struct and add its language's ``threshold``, or the default."""
    wrapped_df = docs.selectExpr("struct(*) AS row", "struct(lang) AS language")
    joined_df = thresholds.join_scan(wrapped_df, ["language"], "left")
    return joined_df.fillna({"threshold": DEFAULT_THRESHOLD})


def _known(labels: DataFrame) -> DataFrame:
    valid_labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    return valid_labels.groupBy("doc_id").agg(expr("max(int(boolean(toxic))) AS label"))
