"""Test each corpus pipeline stage on the output of the previous stage."""

import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from armsize.llm.queries import table
from tests.compare import assert_rows
from tests.llm.brute_force import jaccard_links, links_and_classes
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.stops import losing_shuffle_output


@pytest.fixture(scope="module")
def seen(spark, usual):
    """Return each stage's input rows by stage name, with the final output under ``result``."""
    stage_rows = {}
    expected_dtypes = table(spark, usual, "documents").dtypes

    def with_input_capture(name, stage):
        def run(spark, docs, folder):
            assert docs.dtypes == expected_dtypes
            stage_rows[name] = docs.collect()
            return stage(spark, docs, folder)

        return name, run

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [with_input_capture(*entry) for entry in corpus_pipeline.STAGES],
        )
        stage_rows["result"] = corpus_pipeline.run(spark, usual).collect()
    return stage_rows


def test_toxicity_stage_drops_toxic_and_keeps_clean_documents(spark, usual, seen):
    assert set(seen["line_dedup"]) < set(seen["toxicity"])
    retained_ids = {row.doc_id for row in seen["line_dedup"]}
    labels = table(spark, usual, "labels").toPandas()
    retention_rates = labels.doc_id.isin(retained_ids).groupby(labels.toxic).mean()
    assert retention_rates[0] > 0.97 and retention_rates[1] < 0.15


def test_line_dedup_removes_lines_shared_by_three_or_more_documents(seen):
    line_counts = Counter(
        line for row in seen["near_duplicates"] for line in set(row.text.split("\n"))
    )
    assert max(line_counts.values()) < 3
    assert len(seen["near_duplicates"]) > 0.95 * len(seen["line_dedup"])


def test_keeps_only_first_document_per_near_duplicate_cluster(seen):
    ids, texts, *_ = zip(*seen["near_duplicates"])
    canonical_ids = {
        first_id for *_, first_id in links_and_classes(ids, jaccard_links(texts))
    }
    assert len(canonical_ids) < len(ids)
    assert sorted(row.doc_id for row in seen["source_mix"]) == sorted(canonical_ids)


def test_source_mix_is_proportional_to_weights(seen):
    before, after = Counter(), Counter()
    for word_counts, rows in ((before, seen["source_mix"]), (after, seen["bpe"])):
        for row in rows:
            word_counts[row.source] += len(row.text.split())
    assert after.total() == pytest.approx(before.total(), abs=len(after))
    uncapped_sources = [
        (i, source)
        for i, source in enumerate(sorted(after))
        if after[source] < 3 * before[source]
    ]
    words_per_weight = [after[source] / (1 + i % 3) for i, source in uncapped_sources]
    assert max(words_per_weight) - min(words_per_weight) <= 1


def test_tokenization_is_lossless_for_all_mixed_documents(seen):
    digests = Counter(
        hashlib.sha256(row.text.encode()).hexdigest() for row in seen["bpe"]
    )
    assert Counter(row.decoded_sha256 for row in seen["result"]) == digests
    assert all(row.n_tokens == len(row.ids) > 0 for row in seen["result"])


def run_pipeline(spark, folder, rows):
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    labels = spark.createDataFrame(
        [(None, 1), (1, None), (2, 0)], "doc_id long, toxic int"
    )
    labels.write.parquet(f"{folder}/labels.parquet")
    return corpus_pipeline.run(spark, str(folder)).collect()


def test_edge_case_rows_are_output_once_despite_executor_loss(spark, tmp_path):
    """With a single source, the mix samples every non-blank text exactly once."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        *[(50, generate_text(100_000, 1))] * 2,
        (50, "same id"),
    ]
    with losing_shuffle_output(spark, times=6, every_seconds=2):
        result = run_pipeline(spark, tmp_path, rows)
    non_blank_ids = [doc_id for doc_id, text in set(rows) if text and text.strip()]
    assert Counter(row.doc_id for row in result) == Counter(non_blank_ids)


LONG = generate_text(20_000, 1)
BLANKS = [(1, None), (2, ""), (3, " \n")]
# Per stage: input rows as (doc_id, text, lang, source) and expected rows as (doc_id, text).
EDGE_CASES = {
    "line_dedup": (
        [
            *BLANKS,
            (None, "Share it"),
            *[(4, "Twice\nShare it")] * 3,
            (4, f"Share it\n{LONG}"),
        ],
        [*BLANKS, (None, "Share it"), *[(4, "Twice")] * 3, (4, LONG)],
    ),
    "near_duplicates": (
        [
            *BLANKS,
            (4, None),
            (None, LONG),
            *[(5, f"{LONG} more")] * 2,
            (5, "own"),
            (6, "own"),
        ],
        [*BLANKS, (4, None), (5, f"{LONG} more"), (5, "own")],
    ),
    # The null source would get two thirds of the words, but upsampling is capped at 3x.
    "source_mix": (
        [*BLANKS, (None, "a b"), *[(4, "word", None, "large")] * 20],
        [(None, "a b")] * 3 + [(4, "word")] * 16,
    ),
}


@pytest.mark.parametrize("name", EDGE_CASES)
def test_stage_handles_edge_case_rows(spark, name):
    rows, expected = EDGE_CASES[name]
    docs = documents(spark, rows)
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    assert result.columns == docs.columns
    assert_rows(
        result.where("`a.b` = 'own' AND row = 'own'").select("doc_id", "text"), expected
    )


def test_drops_toxic_rows_with_null_id_null_language_or_duplicates(spark, tmp_path):
    # The toxic term is a made-up word.
    training_rows = [
        (i, generate_text(20, i) + " grobnak" * (i % 4 == 0), "en")
        for i in range(100, 300)
    ]
    labels = [(i, int(i % 4 == 0)) for i in range(100, 300)] + [(None, 1), (1, None)]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    clean_rows = [*BLANKS, *[(None, "kalo mi")] * 2, (4, LONG)]
    docs = documents(
        spark,
        [
            *training_rows,
            *clean_rows,
            *[(None, "a grobnak")] * 2,
            (4, f"{LONG} grobnak"),
        ],
    )
    filtered_docs = corpus_pipeline.filter_toxic(spark, docs, str(tmp_path))
    assert filtered_docs.columns == docs.columns
    assert_rows(
        filtered_docs.where("lang IS NULL").select("doc_id", "text"), clean_rows
    )


def test_tokenization_round_trips_edge_case_rows(spark):
    rows = [*BLANKS, *[(None, "aaaaa")] * 2, (4, LONG)]
    result = corpus_pipeline.tokenize(spark, documents(spark, rows), "")
    digests = [hashlib.sha256((text or "").encode()).hexdigest() for _, text in rows]
    expected = [
        (doc_id, bool(text), digest) for (doc_id, text), digest in zip(rows, digests)
    ]
    assert_rows(result.selectExpr("doc_id", "n_tokens > 0", "decoded_sha256"), expected)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, []) == []
