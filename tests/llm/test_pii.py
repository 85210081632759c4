"""Test PII patterns against reference regexes, and the CRF against enumeration and held-out data.

All names, addresses, numbers and passwords in this module are synthetic.
"""

import hashlib
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from armsize.llm import queries
from armsize.llm.crf import Crf, TokenGraph
from armsize.llm.pii import (
    PiiTagger,
    detect_pii,
    fit_on_corpus,
    fit_on_examples,
    redact_pii,
)
from armsize.llm.pii_examples import generate_synthetic_examples
from armsize.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from armsize.llm.pii_tokens import GraphBuilder
from tests.compare import assert_rows
from tests.llm import written_names
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def reference_spans(text):
    def is_valid(kind, matched_text):
        digits = [int(c) for c in reversed(matched_text) if c.isdigit()]
        luhn = sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])
        if kind == "ip":
            return max(map(int, matched_text.split("."))) <= 255
        if kind == "card":
            return 13 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    matches = [
        (kind, m)
        for kind, pattern in patterns.items()
        for m in re.finditer(pattern, text)
    ]
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def generate_sentences(count, seed):
    return " ".join(
        f"{generate_text(8, 1000 * seed + i).capitalize()}." for i in range(count)
    )


@pytest.fixture(scope="module")
def field():
    return fit_on_examples(
        generate_synthetic_examples(
            [generate_sentences(6, seed) for seed in range(100)], 1200
        )
    )


def find_pii(text, crf):
    return [
        (kind, text[start:end]) for kind, start, end in PiiTagger(crf).spans([text])[0]
    ]


PII_FRAGMENTS = [
    "a",
    "_",
    "@",
    "b.c",
    ".",
    "-",
    " ",
    "+",
    "+1 (",
    "1.2",
    "0255",
    "256",
    "4111 1111",
    "11111111",
]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(PII_FRAGMENTS), max_size=14).map("".join))
def test_pattern_spans_match_reference(text):
    assert find_pattern_spans(text) == reference_spans(text)


def test_long_alphanumeric_runs_avoid_catastrophic_backtracking():
    text = f"{'a' * 300_000} @ {'0' * 300_000}.1.2 {'0' * 9000}.1.2.3"
    assert [kind for kind, *_ in find_pattern_spans(text)] == ["ip"]


@pytest.mark.parametrize(
    ("skips", "tolerance"), [([(0, 3)], 1e-9), ([(0, 3), (1, 4)], 0.02)]
)
def test_belief_propagation_matches_enumeration_on_tree_and_loopy_graphs(
    skips, tolerance
):
    rng = np.random.default_rng(0)
    crf = Crf(rng.normal(size=(3, 5)), rng.normal(0, 0.7, size=(2, 3, 3)))
    edges = [[(0, 1), (1, 2), (3, 4)], skips]
    node_weights = np.zeros((3, 5))
    pair_weights = np.zeros((2, 3, 3))
    for labels in product(range(3), repeat=5):
        pair_indices = [
            (kind, labels[a], labels[b]) for kind in (0, 1) for a, b in edges[kind]
        ]
        weight = np.exp(
            crf.unary[labels, range(5)].sum()
            + sum(crf.pairwise[index] for index in pair_indices)
        )
        node_weights[labels, range(5)] += weight
        np.add.at(pair_weights, tuple(zip(*pair_indices)), weight)
    graph = TokenGraph(
        np.arange(5)[None], [tuple(np.array(endpoints).T) for endpoints in edges]
    )
    for marginals, exact in zip(
        crf.marginals(graph, 1e-12), (node_weights, pair_weights)
    ):
        assert marginals == pytest.approx(
            exact / node_weights[:, 0].sum(), abs=tolerance
        )


def test_skip_edges_propagate_name_label_to_distant_and_similar_mentions(field):
    text = f"We saw Núñez in Lisbon. {generate_sentences(500, 7)} "
    text += "Dr. Ines Núñez spoke. So NUNEZ won in Lisbon."
    assert find_pii(text, field) == [
        ("name", "Núñez"),
        ("name", "Ines Núñez"),
        ("name", "NUNEZ"),
    ]
    assert find_pii(text.replace("Dr. Ines Núñez spoke.", ""), field) == []
    linear_chain_crf = field._replace(
        pairwise=field.pairwise * np.array([1, 1, 0])[:, None, None]
    )
    assert ("name", "Núñez") not in find_pii(text, linear_chain_crf)


def test_two_letter_name_label_propagates_to_other_mentions(field):
    text = f"Dr. Li spoke. {generate_sentences(20, 3)} We thanked Li for it."
    assert find_pii(text, field) == [("name", "Li")] * 2


def test_learns_names_without_cue_words_from_annotations():
    examples = []
    for seed in range(100):
        first, last, place = generate_text(3, seed).title().split()
        text, spans = "", []
        for i, (name, verb) in enumerate(
            [(f"{first} {last}", "called"), (last, "said")]
        ):
            text += f"{generate_sentences(2, 2 * seed + i)} "
            spans.append(Span("name", len(text), len(text) + len(name)))
            text += f"{name} {verb} in {place}. "
        examples.append((text, spans))
    text = "It rained. John Smith called in Lisbon. Nobody came. Smith said so."
    assert find_pii(text, fit_on_examples(examples)) == [
        ("name", "John Smith"),
        ("name", "Smith"),
    ]
    graph, nodes = GraphBuilder().build([text], [[]])
    skip_edge_offsets = [
        nodes.start[endpoints].tolist() for endpoints in graph.edges[-1]
    ]
    assert skip_edge_offsets == [[text.index("Smith")], [text.rindex("Smith")]]


def test_name_label_propagates_to_spelling_variants(field):
    text = f"We saw Kellers, or Keler, in Kelheim. {generate_sentences(20, 5)} Dr. Keller left."
    assert find_pii(text, field) == [
        ("name", name) for name in ("Kellers", "Keler", "Keller")
    ]
    assert find_pii(text.replace("Keller left", "Novak left"), field) == [
        ("name", "Novak")
    ]


def test_precision_and_recall_on_handwritten_examples(field):
    datasets = (
        written_names.CAPITALISED,
        written_names.LOWER_CASE,
        written_names.WITHOUT_NAMES,
    )
    true_pos, false_pos, false_neg = np.array(
        [written_names.scores(dataset, PiiTagger(field)) for dataset in datasets]
    ).T
    assert true_pos.sum() > 0.9 * (true_pos + false_pos).sum()
    assert (true_pos >= [0.8, 0.6, 0] * (true_pos + false_neg)).all()
    assert written_names.scores(written_names.CAPITALISED[:1], PiiTagger(field)) == (
        3,
        0,
        0,
    )
    assert not any(
        kind == "name" for text in datasets[2][:3] for kind, _ in find_pii(text, field)
    )


def test_belief_propagation_converges_on_long_chain():
    strongly_coupled_crf = Crf(np.array([[0.0, 0.0], [0.0, 4.0]]), 8 * np.eye(2)[None])
    chain = TokenGraph(
        (np.arange(20) == 0).astype(int)[None], [(np.arange(19), np.arange(1, 20))]
    )
    exact = (1 + np.tanh(2) * np.tanh(4) ** np.arange(20)) / 2
    assert strongly_coupled_crf.marginals(chain)[0][1] == pytest.approx(exact)


def test_training_on_long_texts_only_matches_training_on_full_corpus(spark, usual):
    docs = queries.table(spark, usual, "documents")
    long_docs = docs.where("n_chars > 1000")
    texts = [f"{row.text} Ask Dr. Okafor." for row in long_docs.collect()]
    full_corpus_spans, long_only_spans = (
        PiiTagger(fit_on_corpus(train_df)).spans(texts)
        for train_df in (docs, long_docs)
    )
    assert sum(map(list.__ne__, full_corpus_spans, long_only_spans)) < 0.01 * len(texts)
    assert sum(
        any(span.kind == "name" for span in spans) for spans in long_only_spans
    ) == len(texts)


def test_capitalization_and_repetition_alone_produce_no_spans(field):
    assert (
        find_pii(
            "WOW!! AMAZING!! OFFER!!\nSale Sale Sale Sale. The Big Sale." * 50, field
        )
        == []
    )


def test_labels_do_not_leak_between_texts(field):
    cued_spans, uncued_spans = PiiTagger(field).spans(
        ["Ask Mr. Okafor, or Dr", "Okafor is out. So is Okafor."]
    )
    assert (cued_spans, uncued_spans) == ([("name", 8, 14)], [])


def test_unseen_examples_are_tagged_accurately(field):
    examples = generate_synthetic_examples(
        [generate_sentences(6, seed) for seed in range(200, 260)], 400, seed=1
    )
    predictions = PiiTagger(field).spans([text for text, _ in examples])
    actual, expected = set(), set()
    for i, ((_, true_spans), predicted_spans) in enumerate(zip(examples, predictions)):
        email_offsets = {
            offset
            for kind, a, b in predicted_spans
            if kind == "email"
            for offset in range(a, b)
        }
        for char_labels, spans in ((actual, predicted_spans), (expected, true_spans)):
            char_labels |= {
                (i, kind, offset)
                for kind, a, b in spans
                for offset in set(range(a, b)) - email_offsets
            }
    assert len(actual & expected) > 0.9 * max(len(actual), len(expected))


def test_edge_case_rows_have_no_spans_and_redaction_covers_overlaps(spark, field):
    text = "😀 ana.roth@example.org, +4111 1111 1111 9, 10.0.0.255 for Roth; password=x7k2m9 user"
    expected_text = "😀 [EMAIL], [PHONE], [IP] for [NAME]; password=[SECRET] user"
    edge_rows = list(enumerate(EDGE_CASE_TEXTS))
    docs = documents(spark, [*edge_rows, (None, text), (None, text)])
    redacted_df = redact_pii(docs, field, keep=["doc_id", "text"])
    assert_rows(
        redacted_df,
        [(i, edge_text or "") for i, edge_text in edge_rows]
        + [(None, expected_text)] * 2,
    )
    kinds_df = detect_pii(docs, field).select("doc_id", "spans.kind")
    all_kinds = ["email", "ip", "card", "phone", "name", "secret"]
    assert_rows(kinds_df, [(i, []) for i, _ in edge_rows] + [(None, all_kinds)] * 2)


def test_empty_input_returns_no_rows(spark):
    assert detect_pii(documents(spark, [])).collect() == []


def test_query_keeps_all_pattern_spans_and_adds_few_extra_spans(spark, usual):
    texts = dict(
        queries.table(spark, usual, "documents").select("doc_id", "text").collect()
    )
    rows = queries.personal_data_spans(spark, usual).collect()
    num_with_extra_spans = 0
    for row in rows:
        spans = reference_spans(texts[row.doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS
        ]
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)
        # In this corpus, every name comes from the local part of an email address in the same text.
        local_parts = (
            re.findall(r"(\w+)[.\d]*@", texts[row.doc_id].lower())
            if row.n_email
            else []
        )
        for start, end in re.findall(r"name:(\d+):(\d+)", row.spans):
            assert texts[row.doc_id][int(start) : int(end)].lower() in local_parts
        num_with_extra_spans += row.spans != serialized_spans
    assert len(rows) == len(texts) and 0 < num_with_extra_spans < 0.05 * len(rows)
