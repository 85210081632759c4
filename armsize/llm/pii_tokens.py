"""Build the skip-chain graph (Sutton and McCallum, 2004) for a batch of texts with NumPy.

A token is a run of letters, digits and underscores. It becomes a node if it is capitalised, looks
like a key, or any mention of the same word in the text has a cue or hint. The model labels only the
nodes. All other lower-case words and numbers are fixed at "no entity".

Chain edges connect adjacent nodes. Skip edges connect a word's hub, the mention with the strongest
evidence, to its other nodes in the text, regardless of case, accents and distance. They also
connect the hubs of words at edit distance 1, so n mentions produce n - 1 edges. Messages to a hub
are averaged; otherwise repetition alone could change whether a word is labelled as a name.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from enum import IntEnum
from typing import NamedTuple

import numpy as np

from armsize.llm.arrays import lengths_to_offsets, splitmix64_mix
from armsize.llm.crf import TokenGraph
from armsize.llm.pii_patterns import Span
from armsize.llm.pii_words import TRIGGER_CUES, CUES, ORDINARY_WORDS

LABELS = ("none", "name", "handle", "secret")
_CUE_IDS = {name: cue_id for cue_id, name in enumerate(["none", *CUES])}

# Character class bit flags. The first three are token characters.
_LOWER, _UPPER, _DIGIT, _SPACE, _BREAK, _STOP, _ASSIGN, _AT, _JOIN, _OTHER = (
    1 << i for i in range(10)
)
_TOKEN_CHAR_MASK = _LOWER | _UPPER | _DIGIT
_PUNCTUATION_CLASSES = {
    "_": _DIGIT,
    "\n": _BREAK,
    ".": _STOP,
    ":": _ASSIGN,
    "=": _ASSIGN,
    "@": _AT,
    "-": _JOIN,
}
# Code points beyond the table are clamped to its last entry, which is not a token character.
_CHAR_TABLE_SIZE = 0x20000
_HASH_BASE = 0x9E3779B97F4A7C15
_LENGTH_BIN_EDGES = (2, 3, 5, 12, 16, 20, 26)
_MIN_KEY_LENGTH = 16
# Shorter words have too many neighbours at edit distance 1, and longer ones are not names.
_MISSPELT_LENGTHS = range(5, 41)

_Gap = IntEnum("_Gap", "SPACE JOIN STOP SENTENCE ASSIGN MENTION LINE OTHER", start=0)
_Shape = IntEnum(
    "_Shape", "LOWER TITLE UPPER NUMBER LOWER_DIGITS UPPER_DIGITS MIXED", start=0
)
_Place = IntEnum("_Place", "FREE MAILBOX PATTERN", start=0)
# Each feature template crosses a token's shape with a context id below this limit.
_NUM_CONTEXTS = 1024
# The last three templates hash individual words and tend to overfit, so they are regularised more.
_TEMPLATE_COSTS = [1] * 11 + [20] * 3
FEATURE_COSTS = np.repeat(_TEMPLATE_COSTS, _NUM_CONTEXTS * len(_Shape))


class TokenNodes(NamedTuple):
    """Each node's text index, offsets, and whether it can extend the previous node's span."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    continues: np.ndarray
    in_pattern: np.ndarray


class _Tokens(NamedTuple):
    start: np.ndarray
    end: np.ndarray
    shape: np.ndarray
    gap_before: np.ndarray
    gap_after: np.ndarray
    folded: np.ndarray


class GraphBuilder:
    """Builds token graphs, reusing character lookup tables that are slow to compute.

    ``common_words`` holds the hashes of corpus-specific common words, from :meth:`common_words`.
    """

    def __init__(self, common_words: np.ndarray = np.empty(0, np.uint64)) -> None:
        characters = [chr(code) for code in range(_CHAR_TABLE_SIZE)]
        self._classes = np.array([_classify_char(c) for c in characters], np.uint16)
        folded_codes = [
            ord(unicodedata.normalize("NFD", c.lower())[0]) for c in characters[:0x530]
        ]
        self._fold = dict(enumerate(folded_codes))
        folded_codes += range(len(folded_codes), _CHAR_TABLE_SIZE)
        self._folded = np.where(
            self._classes & _TOKEN_CHAR_MASK, folded_codes, 0
        ).astype(np.uint64)
        self._gaps = np.array(
            [_classify_gap(bits) for bits in range(2 * _OTHER)], np.int32
        )
        self._shapes = np.array(
            [[_classify_shape(a, b) for b in range(8)] for a in range(8)], np.int32
        )
        hashes = self._tokens(f"\n{' '.join(CUES.values())}\n").folded
        cue_ids = [
            _CUE_IDS[name] for name, words in CUES.items() for _ in words.split()
        ]
        self._cue_hashes = np.sort(hashes)
        self._cue_kinds = np.array(cue_ids)[np.argsort(hashes)]
        stop_words = self._tokens(f"\n{ORDINARY_WORDS}\n").folded
        cue_words = hashes[np.array(cue_ids) != _CUE_IDS["given"]]
        self._common = np.unique(np.concatenate([common_words, stop_words, cue_words]))

    def common_words(self, texts: Sequence[str]) -> np.ndarray:
        """Return the hashes of words that appear in lower case in at least two distinct texts."""
        hashes_by_text = [np.empty(0, np.uint64)]
        for text in dict.fromkeys(texts):
            tokens = self._tokens(f"\n{text}\n")
            hashes_by_text.append(
                np.unique(tokens.folded[tokens.shape == _Shape.LOWER])
            )
        hashes, doc_freq = np.unique(np.concatenate(hashes_by_text), return_counts=True)
        return hashes[doc_freq > 1]

    def build(
        self, texts: Sequence[str], pattern_spans: Sequence[Sequence[Span]]
    ) -> tuple[TokenGraph, TokenNodes]:
        """Build one graph from ``texts`` and their ``pattern_spans``. Edges never cross texts."""
        text_offsets = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        tokens = self._tokens("\n".join(["", *texts, ""]))
        text_idx = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(tokens.start, text_offsets))
        )
        shape = tokens.shape
        gap = tokens.gap_before
        length = tokens.end - tokens.start
        pattern_pos = _classify_pattern_positions(
            tokens.start, texts, text_offsets, pattern_spans
        )

        def lag(values: np.ndarray) -> np.ndarray:
            return np.where(np.diff(text_idx, prepend=-1) == 0, np.roll(values, 1), 0)

        def lead(values: np.ndarray) -> np.ndarray:
            return np.where(np.diff(text_idx, append=-1) == 0, np.roll(values, -1), 0)

        token_cue = self._cues(tokens.folded)
        prev_cue = lag(token_cue)
        prev2_cue = lag(
            np.where(
                (gap == _Gap.SENTENCE) & (prev_cue != _CUE_IDS["title"]), 0, prev_cue
            )
        )
        after_title_case = lag(shape) == _Shape.TITLE
        after_copula = prev_cue == _CUE_IDS["copula"]
        continues_title_case = after_title_case & (shape == _Shape.TITLE)
        prev2_context = (prev2_cue * 2 + after_copula) * 2 + after_title_case
        has_cue = (
            _is_trigger_cue(prev_cue)
            | (_is_trigger_cue(prev2_cue) & (after_copula | continues_title_case))
            | (gap == _Gap.MENTION)
            | ((pattern_pos == _Place.MAILBOX) & (token_cue != _CUE_IDS["mailbox"]))
        )
        is_common = _isin_sorted(tokens.folded, self._common)
        is_given_name = token_cue == _CUE_IDS["given"]
        joins_prev = gap <= _Gap.JOIN
        joins_next = tokens.gap_after <= _Gap.JOIN
        next_cue = lead(token_cue) * joins_next
        after_name_hint = joins_prev & (
            (prev_cue == _CUE_IDS["given"]) | (prev_cue == _CUE_IDS["meeting"])
        )
        has_hint = is_given_name | (
            ~is_common & (after_name_hint | (next_cue == _CUE_IDS["speech"]))
        )
        group_keys = (
            tokens.folded
            + splitmix64_mix(np.arange(len(texts), dtype=np.uint64))[text_idx]
        )
        group_has_evidence = _isin_sorted(
            group_keys, np.sort(group_keys[has_cue | has_hint])
        )
        is_capitalised = (shape == _Shape.TITLE) | (shape == _Shape.UPPER)
        is_key_like = (shape >= _Shape.LOWER_DIGITS) & (length >= _MIN_KEY_LENGTH)
        node_idx = np.flatnonzero(group_has_evidence | is_capitalised | is_key_like)

        is_adjacent = np.diff(node_idx, prepend=-2) == 1
        continues = is_adjacent & joins_prev[node_idx]
        after_punctuation = is_adjacent & ~continues & (gap[node_idx] != _Gap.LINE)
        edges = [
            (dst - 1, dst)
            for dst in map(np.flatnonzero, (continues, after_punctuation))
        ]
        evidence = np.where(has_cue, 2, has_hint)[node_idx]
        hubs, repeat_edges = _build_repeat_edges(
            group_keys[node_idx],
            evidence,
            (group_has_evidence | is_capitalised)[node_idx],
        )
        in_length_range = (length >= _MISSPELT_LENGTHS.start) & (
            length < _MISSPELT_LENGTHS.stop
        )
        start = tokens.start[node_idx] - text_offsets[text_idx[node_idx]]
        nodes = TokenNodes(
            text_idx[node_idx],
            start,
            start + length[node_idx],
            continues,
            pattern_pos[node_idx] != _Place.FREE,
        )
        fuzzy_edges = self._near_spellings(
            texts, nodes, hubs[(in_length_range & ~is_common)[node_idx][hubs]], evidence
        )
        edges.append(tuple(np.hstack([repeat_edges, fuzzy_edges])))

        is_uncued_lower = (
            group_has_evidence
            & ~has_cue
            & ~has_hint
            & (shape == _Shape.LOWER)
            & (pattern_pos == _Place.FREE)
        )
        word_class = (is_common + 2 * is_given_name)[node_idx]
        # Encode each token's cue, common-word flag and shape as a feature for its neighbours.
        neighbour_feature = (token_cue * 2 + is_common) * 3 + np.minimum(
            shape, _Shape.UPPER
        )
        # Without a cue, fall back on lexical features of the token and its neighbours.
        use_lexical = ~(has_cue | is_key_like)[node_idx]
        window_hashes = (lag(tokens.folded), tokens.folded, lead(tokens.folded))
        buckets = [
            (splitmix64_mix(hashes[node_idx]) % (_NUM_CONTEXTS - 1)).astype(np.int64)
            for hashes in window_hashes
        ]
        contexts = [
            word_class * len(_Gap) + gap[node_idx],
            np.digitize(length[node_idx], _LENGTH_BIN_EDGES),
            (prev_cue[node_idx] * len(_Gap) + gap[node_idx]) * 2 + is_common[node_idx],
            prev2_context[node_idx] * len(_Gap) + gap[node_idx],
            tokens.gap_after[node_idx],
            (token_cue[node_idx] * len(_Place) + pattern_pos[node_idx]) * 2
            + is_common[node_idx],
            _isin_sorted(group_keys[node_idx], np.sort(group_keys[is_uncued_lower])) * 2
            + has_cue[node_idx],
            (evidence * 2 + group_has_evidence[node_idx]) * 2 + is_common[node_idx],
            (lead(neighbour_feature)[node_idx] * 2 + joins_next[node_idx]) * 4
            + word_class,
            (lag(neighbour_feature)[node_idx] * 2 + joins_prev[node_idx]) * 4
            + word_class,
            (lead(next_cue * is_capitalised) * joins_next)[node_idx] * 2
            + is_common[node_idx],
            *[use_lexical * (1 + bucket) for bucket in buckets],
        ]
        context_ids = (
            np.array(contexts) + np.arange(len(contexts))[:, None] * _NUM_CONTEXTS
        )
        return (
            TokenGraph(
                context_ids * len(_Shape) + shape[node_idx], edges, averaged=(2,)
            ),
            nodes,
        )

    def _near_spellings(
        self,
        texts: Sequence[str],
        nodes: TokenNodes,
        hubs: np.ndarray,
        evidence: np.ndarray,
    ) -> np.ndarray:
        """Return edges to ``hubs`` from hubs with evidence in the same text at edit distance 1.

        Two such words share a key when a wildcard replaces, or is inserted next to, one letter.
        """
        hubs = hubs[np.isin(nodes.text[hubs], nodes.text[hubs[evidence[hubs] > 0]])]
        hubs = hubs[np.lexsort((hubs, -evidence[hubs]))]
        hub_by_key, edges = {}, []
        for hub, text_idx, start, end in zip(
            hubs.tolist(), *(column[hubs].tolist() for column in nodes[:3])
        ):
            word = texts[text_idx][start:end].translate(self._fold)
            splits = [(i, j) for i in range(len(word) + 1) for j in (i, i + 1)]
            wildcard_keys = [(text_idx, word[:i], word[j:]) for i, j in splits]
            edges += [
                (hub_by_key[key], hub) for key in wildcard_keys if key in hub_by_key
            ][:1]
            if evidence[hub]:
                hub_by_key |= {
                    key: hub for key in wildcard_keys if key not in hub_by_key
                }
        return np.array(edges, np.int64).reshape(-1, 2).T

    def _tokens(self, padded_text: str) -> _Tokens:
        """Tokenise a text and hash each token after case and accent folding.

        The text must start and end with a non-token character.
        """
        codes = np.minimum(
            np.frombuffer(padded_text.encode("utf-32-le"), "<u4"), _CHAR_TABLE_SIZE - 1
        )
        classes = self._classes.take(codes)
        boundaries = np.flatnonzero(np.diff(classes & _TOKEN_CHAR_MASK > 0)) + 1
        start, end = boundaries[::2], boundaries[1::2]
        first_class = classes[start]
        classes[start] = 0
        # Combine the class flags of each token's remaining characters and its trailing gap.
        rest_classes = np.bitwise_or.reduceat(classes, start)
        gap_after = self._gaps[rest_classes & ~np.uint16(_TOKEN_CHAR_MASK)]
        gap_before = np.append(_Gap.LINE, gap_after)[: len(start)]
        gap_before[(classes[start - 1] == _AT) & (codes[start - 2] <= ord(" "))] = (
            _Gap.MENTION
        )
        sums = np.add.reduceat(
            self._folded.take(codes) * _powers(_HASH_BASE, len(codes)), start
        )
        hashes = sums * _powers(pow(_HASH_BASE, -1, 1 << 64), len(codes))[start]
        return _Tokens(
            start,
            end,
            self._shapes[first_class, rest_classes & _TOKEN_CHAR_MASK],
            gap_before,
            gap_after,
            hashes,
        )

    def _cues(self, hashes: np.ndarray) -> np.ndarray:
        idx = np.searchsorted(self._cue_hashes[:-1], hashes)
        return np.where(self._cue_hashes[idx] == hashes, self._cue_kinds[idx], 0)


def _is_trigger_cue(cue_ids: np.ndarray) -> np.ndarray:
    return (cue_ids > _CUE_IDS["none"]) & (cue_ids <= len(TRIGGER_CUES))


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return sorted_values[np.searchsorted(sorted_values[:-1], values)] == values


def _build_repeat_edges(
    group_keys: np.ndarray, evidence: np.ndarray, is_eligible: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's hub and the edges from it to the group's other nodes."""
    nodes = np.flatnonzero(is_eligible)
    nodes = nodes[np.lexsort((-evidence[nodes], group_keys[nodes]))]
    is_hub = np.ones(len(nodes), bool)
    is_hub[1:] = np.diff(group_keys[nodes]) != 0
    return (
        nodes[is_hub],
        np.array([nodes[is_hub][np.cumsum(is_hub) - 1], nodes])[:, ~is_hub],
    )


def _classify_pattern_positions(
    starts: np.ndarray,
    texts: Sequence[str],
    text_offsets: np.ndarray,
    pattern_spans: Sequence[Sequence[Span]],
) -> np.ndarray:
    """Classify tokens as in an email's local part, elsewhere in a pattern span, or unmatched."""
    positions = np.full(len(starts), _Place.FREE)
    for text, offset, spans in zip(
        texts, text_offsets[:-1], pattern_spans, strict=True
    ):
        for kind, start, end in spans:
            at_sign = text.index("@", start) if kind == "email" else start
            lo, domain_idx, hi = np.searchsorted(
                starts, offset + np.array([start, at_sign, end])
            )
            positions[lo:domain_idx], positions[domain_idx:hi] = (
                _Place.MAILBOX,
                _Place.PATTERN,
            )
    return positions


def _powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, np.uint64).cumprod()


def _classify_char(character: str) -> int:
    if character.isdecimal():
        return _DIGIT
    if unicodedata.category(character)[0] in "LM":
        return _UPPER if character.isupper() else _LOWER
    return _PUNCTUATION_CLASSES.get(
        character, _SPACE if character.isspace() else _OTHER
    )


def _classify_gap(classes: int) -> int:
    if classes & _BREAK:
        return _Gap.LINE
    if classes & _ASSIGN:
        return _Gap.ASSIGN
    gaps = {
        _SPACE: _Gap.SPACE,
        _JOIN: _Gap.JOIN,
        _STOP: _Gap.STOP,
        _STOP | _SPACE: _Gap.SENTENCE,
    }
    return gaps.get(classes, _Gap.OTHER)


def _classify_shape(first_class: int, rest_classes: int) -> int:
    if first_class == _UPPER and rest_classes in (0, _LOWER, _LOWER | _UPPER):
        return _Shape.TITLE
    shapes = {
        _LOWER: _Shape.LOWER,
        _LOWER | _UPPER: _Shape.LOWER,
        _UPPER: _Shape.UPPER,
        _DIGIT: _Shape.NUMBER,
        _LOWER | _DIGIT: _Shape.LOWER_DIGITS,
        _UPPER | _DIGIT: _Shape.UPPER_DIGITS,
    }
    return shapes.get(first_class | rest_classes, _Shape.MIXED)
