"""Identify the languages in each document and estimate their proportions.

Each word is modelled as coming from one language, with a likelihood based on its letter n-grams.
Expectation-maximisation estimates the mixture proportions, and a language is reported only if it
improves the likelihood by more than a penalty (Lui, Lau and Baldwin, TACL 2014).

Training counts the n-grams of all labelled texts. Each task pre-aggregates its counts, so only
counts are shuffled and the corpus can be heavily skewed towards one language. The n-grams are
hashed into a table that is size-checked and broadcast. Inference scores full texts in a single
pass without a shuffle.

Texts that are null, empty or contain no letters get ``und`` with score 0, as do all texts if the
model has no languages. Training ignores rows with a null ``lang``. Duplicate rows are counted and
scored individually. Ties go to the first language in code point order. Only the columns in ``keep``
are passed through; result columns replace any of the same name. Empty input produces empty output.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, make_valid_utf8

from armsize.llm.arrays import lengths_to_offsets
from armsize.llm.documents import map_texts, broadcast_with_worker_cache, whole_text
from armsize.llm.letter_ngrams import Alphabet, Vocabulary
from armsize.llm.mixtures import MixtureSamples
from armsize.llm.words import SLICE_BYTES, split_batch_by_bytes
from armsize.storage import snapshot

UNDETERMINED = "und"

_RESULT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"
# Probability mass spread uniformly over a language's buckets to cover unseen n-grams.
_SMOOTHING_WEIGHT = 0.01
# Floor on a word's likelihood relative to its best language, since it may be a name or loanword.
_MIN_ODDS = 1e-4
# Tasks hold one value per letter and language, so slices shrink as the language count grows.
_LANGUAGES_PER_SLICE = 16


class LanguageModel(NamedTuple):
    """Language identification model over hashed n-grams of up to ``longest`` letters.

    ``log_chances[language, bucket]`` holds the n-gram log probabilities.
    """

    languages: list[str]
    log_chances: np.ndarray
    longest: int
    alphabet: Alphabet

    def judge(self, texts: pa.Array, penalty: float) -> list[pa.Array]:
        """Return each text's primary language, score, and detected languages by descending share."""
        words = self.alphabet.split(texts)
        # The last row represents the undetermined language.
        selected_shares, full_shares = np.zeros(
            (2, len(self.languages) + 1, len(texts))
        )
        if self.languages and len(words.codes):
            nonempty_idx = np.flatnonzero(np.diff(words.offsets))
            samples = self._samples(words)
            full_fit = samples.fit(np.ones((len(self.languages), len(nonempty_idx))))
            selected_fit = samples.select(
                full_fit, penalty * np.log1p(samples.totals(samples.counts))
            )
            selected_shares[:-1, nonempty_idx], full_shares[:-1, nonempty_idx] = (
                selected_fit.shares,
                full_fit.shares,
            )
        labels = pa.array([*self.languages, UNDETERMINED])
        primary_idx = np.where(
            selected_shares.any(axis=0),
            selected_shares.argmax(axis=0),
            len(self.languages),
        )
        scores = full_shares[primary_idx, np.arange(len(texts))]
        return [
            labels.take(primary_idx),
            pa.array(scores),
            _build_language_lists(labels, selected_shares),
        ]

    def word_odds(self, words: Vocabulary) -> np.ndarray:
        """Return each word's likelihood per language, relative to its most likely language."""
        ngrams = words.ngrams(self.longest, self.log_chances.shape[1])
        letter_log_probs = sum(
            self.log_chances.take(buckets, axis=1) for buckets in ngrams
        )
        # Average over n-gram lengths, since each length covers the same letters.
        word_log_probs = (
            np.add.reduceat(letter_log_probs, words.bounds[:-1], axis=1, dtype=float)
            / self.longest
        )
        return np.maximum(
            np.exp(word_log_probs - word_log_probs.max(axis=0)), _MIN_ODDS
        )

    def _samples(self, words: Vocabulary) -> MixtureSamples:
        """Build a bag-of-words sample for each text that contains at least one word."""
        text_idx = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
        pairs, counts = np.unique(text_idx << 32 | words.codes, return_counts=True)
        offsets = np.flatnonzero(np.diff(pairs >> 32, prepend=-1, append=-1))
        return MixtureSamples(
            self.word_odds(words).take(pairs & 0xFFFFFFFF, axis=1), counts, offsets
        )


def fit_language_model(
    docs: DataFrame,
    max_ngram: int = 4,
    buckets: int = 1 << 18,
    model_bytes: int = 256 << 20,
) -> LanguageModel:
    """Fit an n-gram profile for each ``lang`` from all of its texts.

    Each language needs four bytes per bucket. If the total exceeds ``model_bytes``, a
    ``ValueError`` suggesting fewer buckets is raised before profiles are collected to the driver.
    """
    alphabet = Alphabet.of_unicode()
    profiles = (
        _count_ngrams(docs, alphabet, max_ngram, buckets)
        .groupBy("lang", "bucket")
        .agg(F.sum("count").cast("float").alias("count"))
        .groupBy("lang")
        .agg(expr("sort_array(collect_list(struct(bucket, count))) AS seen"))
    )
    profiles = snapshot(profiles, "language-profiles")
    if (num_languages := profiles.count()) * buckets * 4 > model_bytes:
        raise ValueError(
            f"{num_languages} languages do not fit {model_bytes} bytes; choose fewer buckets"
        )
    profile_table = profiles.toArrow().sort_by("lang")
    probs = np.full(
        (len(profile_table), buckets), _SMOOTHING_WEIGHT / buckets, np.float32
    )
    for row, profile in zip(probs, profile_table["seen"], strict=True):
        bucket_ids, counts = (column.to_numpy() for column in profile.values.flatten())
        row[bucket_ids] += (1 - _SMOOTHING_WEIGHT) * counts / counts.sum(dtype=float)
    return LanguageModel(
        profile_table["lang"].to_pylist(), np.log(probs), max_ngram, alphabet
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    penalty: float = 3.0,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Predict each text's primary language (``lang_pred``) and ``languages`` with word ``share``.

    Each additional language must improve the log likelihood by ``penalty`` times the log of the
    word count. ``score`` is the primary language's share in the mixture over all languages, so it
    is low for multilingual or ambiguous texts.
    """
    get_model = broadcast_with_worker_cache(
        docs.sparkSession, (*model[:-1], tuple(model.alphabet)), _deserialize_model
    )
    slice_bytes = SLICE_BYTES // (1 + len(model.languages) // _LANGUAGES_PER_SLICE)
    return map_texts(
        docs,
        keep,
        lambda texts: get_model().judge(texts, penalty),
        _RESULT_SCHEMA,
        slice_bytes,
    )


def _deserialize_model(plain: tuple) -> LanguageModel:
    return LanguageModel(*plain[:-1], Alphabet(*plain[-1]))


def _count_ngrams(
    docs: DataFrame, alphabet: Alphabet, max_ngram: int, buckets: int
) -> DataFrame:
    """Return a per-partition n-gram ``count`` for each observed ``lang`` and ``bucket``."""
    get_alphabet = broadcast_with_worker_cache(
        docs.sparkSession, tuple(alphabet), lambda tables: Alphabet(*tables)
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_lang = defaultdict(lambda: np.zeros(buckets, np.int64))
        for part in (
            part for batch in batches for part in split_batch_by_bytes(batch, "text")
        ):
            for lang in part["lang"].unique():
                words = get_alphabet().split(
                    part["text"].filter(pc.equal(part["lang"], lang))
                )
                frequencies = np.repeat(np.bincount(words.codes), np.diff(words.bounds))
                for bucket_ids in words.ngrams(max_ngram, buckets):
                    np.add.at(counts_by_lang[lang.as_py()], bucket_ids, frequencies)
        for lang, counts in counts_by_lang.items():
            observed = np.flatnonzero(counts).astype(np.int32)
            columns = {
                "lang": pa.repeat(lang, len(observed)),
                "bucket": observed,
                "count": counts[observed],
            }
            yield pa.record_batch(columns)

    labelled = docs.where("lang IS NOT NULL")
    rows = labelled.select(
        make_valid_utf8("lang").alias("lang"), whole_text().alias("text")
    )
    return rows.mapInArrow(count_partition, "lang string, bucket int, count long")


def _build_language_lists(labels: pa.Array, shares: np.ndarray) -> pa.Array:
    """List the languages with a nonzero share in each text, sorted by descending share."""
    lang_idx, text_idx = np.nonzero(shares)
    order = np.lexsort((-shares[lang_idx, text_idx], text_idx))
    columns = [
        labels.take(lang_idx[order]),
        pa.array(shares[lang_idx, text_idx][order]),
    ]
    offsets = lengths_to_offsets(np.count_nonzero(shares, axis=0)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(columns, ["lang", "share"])
    )
