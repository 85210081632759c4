"""Find personal data with patterns and a skip-chain conditional random field.

Patterns find email and IP addresses, card numbers and phone numbers. The field adds names, account
handles and secrets. Its skip edges carry a label from a mention with a cue ("Dr. Keller") to bare
or misspelt ones anywhere in the same text ("KELLER", "Keler"). It never changes or overlaps a
pattern's span.

The field is fitted on a bounded sample and broadcast, and texts are searched whole in one pass
without a shuffle. Every input row gives one output row, repeated ones too. A null text is empty and
has no spans. Only the columns in ``keep`` are carried along, nulls included; a result column
replaces one of the same name. An empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, length, lit, pmod, substring

from armsize.llm import crf
from armsize.llm.documents import (
    bounded_sample,
    map_texts,
    broadcast_with_worker_cache,
    whole_text,
)
from armsize.llm.pii_examples import generate_synthetic_examples
from armsize.llm.pii_patterns import Span, find_pattern_spans
from armsize.llm.pii_tokens import FEATURE_COSTS, LABELS, GraphBuilder

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class PiiModel(NamedTuple):
    """The weights of a ``Crf``, and the hashes of the words that are ordinary in its corpus."""

    unary: np.ndarray
    pairwise: np.ndarray
    common_words: np.ndarray


def fit_on_examples(
    examples: Sequence[tuple[str, Sequence[Span]]],
    plain_texts: Sequence[str] | None = None,
) -> PiiModel:
    """Train on texts with their ``name``, ``handle`` and ``secret`` spans.

    Ordinary words are learnt from ``plain_texts``, or else from the examples outside their spans.
    """
    if plain_texts is None:
        plain_texts = [_redact_spans(text, spans) for text, spans in examples]
    texts = [text for text, _ in examples]
    common_words = GraphBuilder().common_words(plain_texts)
    graph, nodes = GraphBuilder(common_words).build(
        texts, [find_pattern_spans(text) for text in texts]
    )
    places = nodes.text << 32 | nodes.start
    gold = np.zeros(len(places), np.int64)
    for number, (_, spans) in enumerate(examples):
        for kind, start, end in spans:
            first, stop = np.searchsorted(
                places, [number << 32 | start, number << 32 | end]
            )
            gold[first:stop] = LABELS.index(kind)
    return PiiModel(*crf.train(graph, gold, len(LABELS), FEATURE_COSTS), common_words)


def fit_on_corpus(
    docs: DataFrame,
    sample_rows: int = 5000,
    passage_chars: int = 2000,
    examples: int = 2500,
) -> PiiModel:
    """Train on made-up mentions, planted in one passage from each of at most ``sample_rows`` texts.

    A text of any length can be drawn, and a hash picks where in it the passage lies.
    """
    text = col("text")
    room = greatest(length(text) - passage_chars, lit(0))
    passage = substring(text, 1 + pmod(F.hash(text), room + 1), passage_chars).alias(
        "passage"
    )
    rows = docs.select("doc_id", whole_text().alias("text")).select("doc_id", passage)
    sample = bounded_sample(rows, sample_rows, rows.columns)
    passages = list(
        dict.fromkeys(row.passage for row in sample.collect() if row.passage)
    )
    return fit_on_examples(generate_synthetic_examples(passages, examples), passages)


def detect_pii(
    docs: DataFrame, field: PiiModel | None = None, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Each text's ``spans`` (``kind``, ``start``, ``end``), in order of kind and then of start.

    The kinds are email, ip, card, phone, name, handle and secret. Positions count code points, and
    the end is exclusive. Without a ``field``, one is fitted on ``docs``.
    """
    tagger = broadcast_with_worker_cache(
        docs.sparkSession, tuple(field or fit_on_corpus(docs)), PiiTagger
    )

    def spans(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(tagger().spans(texts.to_pylist()), _SPANS_TYPE)]

    return map_texts(
        docs, keep, spans, "spans array<struct<kind: string, start: long, end: long>>"
    )


def redact_pii(
    docs: DataFrame, field: PiiModel | None = None, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Each ``text`` with a tag such as ``[EMAIL]`` for every span. Overlapping spans share one."""
    tagger = broadcast_with_worker_cache(
        docs.sparkSession, tuple(field or fit_on_corpus(docs)), PiiTagger
    )

    def redact(texts: pa.Array) -> list[pa.Array]:
        plain = texts.to_pylist()
        return [pa.array(map(_redact_spans, plain, tagger().spans(plain)), pa.string())]

    return map_texts(docs, keep, redact, "text string")


class PiiTagger:
    """Finds the spans of a batch of texts inside a task."""

    def __init__(self, field: Sequence[np.ndarray]) -> None:
        *weights, common_words = field
        self._field = crf.Crf(*weights)
        self._builder = GraphBuilder(common_words)

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        found = [find_pattern_spans(text) for text in texts]
        graph, nodes = self._builder.build(texts, found)
        labels = np.where(
            nodes.in_pattern, 0, self._field.marginals(graph)[0].argmax(axis=0)
        )
        runs_on = nodes.continues & (labels == np.roll(labels, 1))
        for label, kind in enumerate(LABELS[1:], 1):
            opens = (labels == label) & ~runs_on
            closes = (labels == label) & ~np.roll(runs_on, -1)
            runs = np.column_stack(
                [nodes.text[opens], nodes.start[opens], nodes.end[closes]]
            )
            for text, start, end in runs.tolist():
                found[text].append(Span(kind, start, end))
        return found


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])
