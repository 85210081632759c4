"""Test spelling variants against an all-pairs comparison. All words and typos are synthetic."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest

from armsize.llm.spelling import find_spelling_variants, extract_word_occurrences
from armsize.llm.trie_frontier import find_one_edit_pairs
from tests.compare import assert_rows, physical_plan, recording_writes
from tests.llm.brute_force import is_one_edit, variant_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def vocabulary(spark, words):
    return with_conflicting_columns(
        spark.createDataFrame([(w,) for w in words], "word string")
    )


def test_one_edit_pairs_match_brute_force(spark):
    rng = random.Random(0)
    words = {"".join(rng.choices("aaé😀", k=rng.randint(1, 9))) for _ in range(1500)}
    expected = [pair for pair in permutations(words, 2) if is_one_edit(*pair)]
    assert len(expected) > 4 * len(words)
    assert_rows(find_one_edit_pairs(vocabulary(spark, [*words, None, ""])), expected)


def test_long_words_need_few_passes_regardless_of_edit_position(spark):
    word = generate_text(4000, 0).replace(" ", "")
    mid = len(word) // 2
    typos = [
        word[1:],
        word[:-1],
        f"{word[:mid]}X{word[mid + 1 :]}",
        f"{word[:-9]}X{word[-9:]}",
    ]
    with recording_writes() as writes:
        pairs = find_one_edit_pairs(vocabulary(spark, [word, *typos, f"XX{word[2:]}"]))
    assert_rows(pairs, [pair for typo in typos for pair in permutations([word, typo])])
    assert len(writes) <= 3
    plans = "".join(map(physical_plan, writes.values()))
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plans)


def test_variants_apply_frequency_ratio_break_ties_and_resolve_to_root(spark):
    chain_counts = {
        "station": 2,
        "stations": 10,
        "stationsx": 50,
        "stationsxy": 250,
        "stationsxyz": 1250,
    }
    other_counts = {
        "banana": 2,
        "bananas": 10,
        "banane": 10,
        "cherry": 3,
        "sherry": 14,
        "cherri": 1,
    }
    words = Counter(chain_counts | other_counts | {"short": 9, "shorts": 9}).elements()
    variants = find_spelling_variants(vocabulary(spark, words), min_count=2)
    expected = [
        ("station", "stations", "stationsxyz", 2, 1, 10),
        ("stations", "stationsx", "stationsxyz", 10, 2, 50),
        ("stationsx", "stationsxy", "stationsxyz", 50, 2, 250),
        ("stationsxy", "stationsxyz", "stationsxyz", 250, 2, 1250),
        ("stationsxyz", None, "stationsxyz", 1250, 1, None),
        ("banana", "bananas", "bananas", 2, 2, 10),
        *[
            (word, None, word, other_counts[word], 1, None)
            for word in list(other_counts)[1:5]
        ],
        ("shorts", None, "shorts", 9, 0, None),
    ]
    assert_rows(variants, expected)
    with pytest.raises(ValueError, match="ratio"):
        find_spelling_variants(variants, ratio=1)


def test_counts_words_in_edge_case_and_duplicate_rows(spark):
    typos = [(None, "ÉCOLES écoles Écolés, e×coles2ÉCOLE")] * 5
    rows = [*enumerate(EDGE_CASE_TEXTS * 5), *typos, (1, generate_text(20_000, 1))]
    tokens = [
        token for _, text in rows for token in re.findall("[A-Za-zÀ-ÿ]{6,}", text or "")
    ]
    counts = Counter(
        re.sub("[A-Z]", lambda match: match[0].lower(), token) for token in tokens
    )
    counts = {word: count for word, count in counts.items() if count >= 5}
    expected = variant_rows(
        counts, lambda word: [w for w in counts if is_one_edit(word, w)]
    )
    assert {"Écoles", "écoles", "x" * 3000} <= counts.keys()
    assert_rows(
        find_spelling_variants(extract_word_occurrences(documents(spark, rows))),
        expected,
    )


def test_empty_input_returns_no_variants(spark):
    assert (
        find_spelling_variants(extract_word_occurrences(documents(spark, []))).collect()
        == []
    )
