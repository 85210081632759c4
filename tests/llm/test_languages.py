"""Test language mixtures against brute force and held-out labels. The three languages are synthetic."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from armsize.llm import queries
from armsize.llm.languages import fit_language_model, identify_languages
from armsize.llm.mixtures import MixtureSamples
from tests.compare import assert_rows, physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, documents

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ren", "tu"],
    "bb": ["sch", "ber", "ung", "ei", "lo"],
    "cc": ["да", "ни", "вой", "ст"],
}


def generate_language_text(lang, num_words, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


TRAINING_ROWS = [
    (i, generate_language_text(lang, 40, i), lang)
    for i, lang in enumerate(["aa", "aa", "bb", "cc"] * 5)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (None, None, "aa"),
        (1, "12 ?!", "digits"),
        (2, generate_language_text("bb", 900), None),
    ]
    return fit_language_model(
        documents(spark, TRAINING_ROWS + invalid_rows), buckets=1 << 22
    )


def predict_languages(model, *texts):
    return list(
        zip(*(column.to_pylist() for column in model.judge(pa.array(texts), 3.0)))
    )


def test_tokenizer_keeps_combining_marks_and_splits_ideographs(model):
    words = model.alphabet.split(pa.array(["́It's  Été2x, ́", "", "日本ab語 it"]))
    vocabulary = "".join(map(chr, words.letters)).split("\0")
    tokens = [
        [vocabulary[code] for code in codes]
        for codes in np.split(words.codes, words.offsets[1:-1])
    ]
    assert tokens == [["it", "s", "été", "x"], [], ["日", "本", "ab", "語", "it"]]


def test_word_likelihoods_match_reference_ngram_counts(model):
    def extract_ngrams(word):
        return [
            f"   {word} "[4 + i - n : 4 + i]
            for i in range(len(word) + 1)
            for n in range(1, 5)
        ]

    counts = {lang: Counter() for lang in SYLLABLES}
    for _, text, lang in TRAINING_ROWS:
        counts[lang].update(
            ngram for word in text.split() for ngram in extract_ngrams(word)
        )
    assert model.languages == list(SYLLABLES)
    for word in ("lo", "lolo", "e", "kaber"):
        probs = [
            [
                0.99 * lang_counts[ngram] / lang_counts.total() + 0.01 / 2**22
                for ngram in extract_ngrams(word)
            ]
            for lang_counts in counts.values()
        ]
        log_probs = np.log(probs).sum(axis=1) / 4
        odds = model.word_odds(model.alphabet.split(pa.array([word])))[:, 0]
        assert odds == pytest.approx(
            np.maximum(np.exp(log_probs - log_probs.max()), 1e-4), rel=1e-3
        )


def test_selected_languages_and_shares_maximize_penalized_likelihood():
    rng = np.random.default_rng(0)
    probs = rng.dirichlet(np.full(30, 0.2), size=4) + 1e-4
    mixes = [(1, 0, 0, 0), (0, 0.7, 0.3, 0), (0.4, 0.3, 0, 0.3), (0.002, 0, 0, 0.998)]
    counts = [rng.multinomial(400, mix @ probs / (mix @ probs).sum()) for mix in mixes]
    samples = MixtureSamples(
        np.tile(probs, 4), np.concatenate(counts), np.arange(5) * 30
    )
    selected = samples.select(samples.fit(np.ones((4, 4))), np.full(4, 15.0))

    def search_best_shares(word_counts, subset):
        shares = np.zeros((20_000, 4))
        shares[:, subset] = rng.dirichlet(np.ones(len(subset)), len(shares))
        scores = np.log(shares @ probs) @ word_counts - 15 * len(subset)
        return scores.max(), shares[scores.argmax()].tolist()

    subsets = [
        list(subset) for size in (1, 2, 3, 4) for subset in combinations(range(4), size)
    ]
    for shares, word_counts in zip(selected.shares.T, counts):
        _, expected = max(search_best_shares(word_counts, subset) for subset in subsets)
        assert shares == pytest.approx(expected, abs=0.02)
    assert np.count_nonzero(selected.shares, axis=0).tolist() == [1, 2, 3, 1]


def test_estimates_language_shares_and_ignores_single_loanword(model):
    mixed_text = f"{generate_language_text('cc', 20)} {generate_language_text('bb', 50, 1)} {generate_language_text('aa', 30, 2)}"
    (top_lang, score, languages), loanword_result = predict_languages(
        model,
        mixed_text,
        f"{generate_language_text('aa', 99)} {generate_language_text('cc', 1)}",
    )
    assert top_lang == "bb" and score == pytest.approx(0.5, abs=0.02)
    assert [entry["lang"] for entry in languages] == ["bb", "aa", "cc"]
    assert [entry["share"] for entry in languages] == pytest.approx(
        [0.5, 0.3, 0.2], abs=0.02
    )
    assert (
        loanword_result[2] == [{"lang": "aa", "share": 1.0}]
        and 0.98 < loanword_result[1] < 1
    )
    assert predict_languages(model, mixed_text) == [(top_lang, score, languages)]


def test_scores_every_edge_case_row_and_does_not_truncate_long_texts(spark, model):
    long_text = f"{generate_language_text('aa', 100_000)} {generate_language_text('cc', 150_000)}"
    rows = [*enumerate([*EDGE_CASE_TEXTS, "12 ½ ́ 😀"]), *[(None, long_text, "aa")] * 2]
    result = identify_languages(documents(spark, rows), model, keep=["doc_id", "score"])
    predictions = result.collect()
    assert len(predictions) == len(rows) and "Exchange" not in physical_plan(result)
    for row in predictions:
        if row.doc_id is None:
            assert row.lang_pred == "cc" and math.isclose(row.score, 0.6, abs_tol=0.001)
        elif any(map(str.isalpha, rows[row.doc_id][1] or "")):
            assert (
                row.lang_pred == row.languages[0].lang in SYLLABLES
                and 0 < row.score <= 1
            )
        else:
            assert row[1:] == ("und", 0, [])


def test_breaks_ties_alphabetically_and_rejects_too_many_languages(spark):
    same_text_df = documents(spark, [(1, "kalo mi", "zz"), (2, "kalo mi", "yy")])
    result = identify_languages(same_text_df, fit_language_model(same_text_df)).drop(
        "languages"
    )
    assert_rows(result, [(1, "yy", 0.5), (2, "yy", 0.5)])
    with pytest.raises(ValueError, match="2 languages"):
        fit_language_model(same_text_df, model_bytes=1 << 20)


def test_empty_input_returns_no_rows_and_empty_model_predicts_undetermined(
    spark, model
):
    empty_df = documents(spark, [])
    assert identify_languages(empty_df, model).collect() == []
    result = identify_languages(
        documents(spark, [(1, "kalo")]), fit_language_model(empty_df)
    )
    assert_rows(result, [(1, "und", 0.0, [])])


def test_query_is_accurate_on_held_out_documents(spark, usual):
    docs = queries.table(spark, usual, "documents")
    rows = queries.document_languages(spark, usual).join(docs, "doc_id").toPandas()
    assert len(rows) == docs.count() and rows.score.between(0, 1).all()
    assert 0.25 < rows.held_out.mean() < 0.42
    assert (rows.lang_pred == rows.lang)[rows.held_out].mean() > 0.98
