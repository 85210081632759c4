"""Test recurring template detection on hand-labeled lines. The log lines and names are synthetic."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from armsize.llm import line_index, queries
from armsize.llm.line_templates import (
    drop_recurring_lines,
    find_recurring_templates,
    remove_boilerplate,
)
from tests.compare import assert_rows, physical_plan, recording_writes
from tests.llm.brute_force import spark_hash
from tests.llm.corpus import documents, generate_text

PASSAGE = generate_text(5000, 0)
# (doc_id, lines) pairs. A leading "-" marks a line that should be dropped.
LABELED_DOCS = [
    (
        1,
        [
            "Page 1 of 9",
            "Posted by ann in the art desk",
            "Posted by mail at noon on Mon",
            PASSAGE,
        ],
    ),
    (
        2,
        [
            "-Page 22 of 90",
            "",
            "-Posted by bob in the sport desk",
            "Twice only",
            "1 2 3",
            "End",
        ],
    ),
    (
        3,
        [
            "-Page 3 of 9",
            "-Posted by mail at noon on Fri",
            "Twice only",
            "4 5 6",
            f"-{PASSAGE}",
        ],
    ),
    (
        4,
        [
            "-Posted by cyd in the art desk",
            " ",
            "-Posted by mail at dawn on Sun",
            "7 8 9",
        ],
    ),
    (5, ["-  Page 5  of 9\r", "-Page 6 of 9", f"-{PASSAGE[:-1]}x"]),
    (
        6,
        [
            "Posted by a friend, it came late",
            "Page one of nine",
            "Same",
            "Same",
            "Same",
            "",
        ],
    ),
    *[(7, ["A repeated row", "-Page 7 of 9"])] * 3,
    (7, ["Another text under the same id"]),
    (None, ["No id"]),
    (8, [""]),
]
ROWS = [
    (i, "\n".join(line.removeprefix("-") for line in lines))
    for i, lines in LABELED_DOCS
]
ROWS.append((9, None))


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, ROWS)


def test_keeps_recurring_lines_only_in_first_document(docs):
    expected = [(9, None, None, 0)]
    for doc_id, lines in LABELED_DOCS:
        kept_lines = [line for line in lines if not line.startswith("-")]
        expected.append(
            (
                doc_id,
                "\n".join(kept_lines),
                len("\n".join(kept_lines)),
                len(lines) - len(kept_lines),
            )
        )
    result = drop_recurring_lines(docs)
    assert result.columns == [*docs.columns, "n_dropped"]
    assert_rows(
        result.where("lines = 'own'").select("doc_id", "text", "n_chars", "n_dropped"),
        expected,
    )


def test_variable_fields_become_wildcards(docs):
    longest, *short_templates = sorted(
        find_recurring_templates(docs).collect(), key=lambda row: -len(row.template)
    )
    assert longest.template.startswith(PASSAGE[:20_000]) and longest.template.endswith(
        "<*>"
    )
    expected = [
        ("Page <*> of <*>", 5, 8),
        ("Posted by <*> in the <*> desk", 3, 3),
        ("Posted by mail at <*> on <*>", 3, 3),
    ]
    assert_rows(short_templates, expected)


def test_keep_first_false_drops_first_occurrences_and_emptied_documents(docs):
    result = remove_boilerplate(docs, keep_first=False)
    assert result.columns == docs.columns
    assert {row.doc_id for row in result.collect()} == {2, 3, 4, 6, 7, 8, 9, None}


def word(number):
    return "w" + "".join(chr(ord("a") + int(digit)) for digit in str(number))


def test_finds_ten_templates_in_leaf_with_repeated_unrelated_lines(spark):
    templates = [
        f"Posted by <*> {' '.join(word(10 * t + i) for i in range(4))}"
        for t in range(10)
    ]
    unrelated = [
        f"Posted by {' '.join(word(100 * u + i) for i in range(5))}" for u in (1, 2, 3)
    ]
    lines = [
        template.replace("<*>", word(1000 + i))
        for i, template in enumerate(templates * 4)
    ]
    docs = documents(spark, list(enumerate(lines + unrelated * 2)))
    expected = [(i, int(10 <= i < 40)) for i in range(46)]
    assert_rows(drop_recurring_lines(docs).select("doc_id", "n_dropped"), expected)
    assert_rows(
        find_recurring_templates(docs), [(template, 4, 4) for template in templates]
    )


@pytest.mark.parametrize("few", [12, 512], ids=["by index", "directly"])
def test_indexed_and_direct_search_match_greedy_clustering(spark, monkeypatch, few):
    monkeypatch.setattr(line_index, "_FEW", few)
    rng = random.Random(0)
    lines = [("Sent", "to", *map(word, rng.choices(range(9), k=4))) for _ in range(150)]
    lines += lines[:20]
    tokens_df = spark.createDataFrame(
        [(line,) for line in lines], "tokens array<string>"
    )
    hashes = {
        tuple(t): h
        for t, h in tokens_df.selectExpr("tokens", "xxhash64(tokens)").collect()
    }
    unassigned, expected_ids = dict(enumerate(lines)), []
    while unassigned:
        leader = max(
            unassigned.values(), key=lambda line: (lines.count(line), hashes[line])
        )
        ids = [
            i
            for i, line in unassigned.items()
            if sum(map(str.__eq__, line[2:], leader[2:])) >= 2
        ]
        expected_ids += ids[:1] if len(ids) >= 3 else ids
        unassigned = {i: line for i, line in unassigned.items() if i not in ids}
    docs = documents(spark, list(enumerate(map(" ".join, lines))))
    assert_rows(remove_boilerplate(docs).select("doc_id"), [(i,) for i in expected_ids])


@pytest.mark.parametrize(
    ("variable", "recurs"),
    [(range(2, 65, 7), True), (range(2, 66, 2), True), (range(2, 35), False)],
)
def test_long_lines_share_template_when_half_of_tokens_match(spark, variable, recurs):
    template = ["<*>" if i in variable else word(i) for i in range(66)]
    docs = documents(
        spark, [(i, " ".join(template).replace("<*>", word(100 + i))) for i in range(3)]
    )
    assert_rows(
        find_recurring_templates(docs), [(" ".join(template), 3, 3)] if recurs else []
    )


def reference_line_dedup(rows):
    """Yield each ``(doc_id, text)`` with recurring lines removed, processing lines sequentially."""

    def normalize_line(line):
        tokens = re.findall(r"\S+", line, re.ASCII)
        masked = [
            "<*>" if re.search("[0-9@]|://", token) else token for token in tokens
        ]
        return tuple(masked if any(map(str.isalpha, "".join(masked))) else tokens)

    def is_similar(a, b):
        return 2 * sum(map(str.__eq__, a[2:], b[2:])) >= len(a[2:])

    lines = {
        doc_id: [(line, normalize_line(line)) for line in text.split("\n")]
        for doc_id, text in rows
    }
    counts = Counter(tokens for doc_lines in lines.values() for _, tokens in doc_lines)
    leaders, templates, doc_ids_by_template = defaultdict(list), {}, defaultdict(set)
    for key in sorted(
        counts, key=lambda key: (counts[key], spark_hash(*key)), reverse=True
    ):
        leaf = leaders[len(key), key[:2]]
        templates[key] = next(
            (leader for leader in leaf if is_similar(key, leader)), key
        )
        leaf += [key] if templates[key] == key else []
    sizes = Counter(templates.values())
    templates = {
        key: key if len(key) == 4 and sizes[t] < 3 else t
        for key, t in templates.items()
    }
    for doc_id, doc_lines in lines.items():
        for _, key in doc_lines:
            doc_ids_by_template[templates[key]].add(doc_id)
    for doc_id, doc_lines in lines.items():
        line_doc_ids = [
            (line, key and doc_ids_by_template[templates[key]])
            for line, key in doc_lines
        ]
        yield doc_id, "\n".join(
            line for line, ids in line_doc_ids if len(ids) < 3 or doc_id == min(ids)
        )


def test_large_templates_with_frequent_keys_match_reference(spark, monkeypatch):
    monkeypatch.setattr(line_index, "_DELEGATES", 1)
    rng, lines = random.Random(0), []
    for _ in range(900):
        fields = [word(rng.randrange(1000, 1040)) for _ in range(10)]
        template_id = rng.choice([1, 1, 1, 2, 2, 3, rng.randrange(4, 99)])
        fields[:3], fields[5], fields[9] = (
            ["as", "of", "now"],
            word(template_id),
            word(100 + template_id),
        )
        lines.append(" ".join(["Sent", "to", *fields]))
    rows = list(enumerate(lines + rng.choices(lines, k=60)))
    result = drop_recurring_lines(documents(spark, rows))
    assert_rows(result.select("doc_id", "text"), reference_line_dedup(rows))


def test_short_line_token_needs_three_variants_to_become_wildcard(spark):
    lines = [f"Written by {word(i)} today" for i in range(50)]
    lines += ["Thank you very much"] * 3 + ["Thank you so much"]
    expected = [("Written by <*> today", 50, 50), ("Thank you very much", 3, 3)]
    assert_rows(
        find_recurring_templates(documents(spark, list(enumerate(lines)))), expected
    )


@pytest.mark.parametrize("unrelated", [1000, 100_000])
def test_finds_all_templates_in_one_pass_despite_unrelated_lines_in_leaf(
    spark, unrelated
):
    rng, template_lines = np.random.default_rng(0), []
    for constant_tokens in rng.integers(101, size=(10, 10)):
        is_variable = rng.permutation(10) < 5
        template_lines += [
            np.where(is_variable, value, constant_tokens)
            for value in rng.permutation(101)[:4]
        ]
    # Degree-4 polynomials evaluated at ten points look random, but no two match at five points.
    coefficients = (
        rng.choice(101**5, unrelated, replace=False)[:, None]
        // 101 ** np.arange(5)
        % 101
    )
    lines = coefficients @ np.arange(10) ** np.arange(5)[:, None] % 101
    lines = [
        *template_lines,
        *lines[((lines[:, None] == template_lines).sum(axis=2) < 5).all(axis=1)],
    ]
    words = np.array([word(i) for i in range(101)])
    docs = documents(
        spark,
        [
            (i, " ".join(["In the", *words[word_ids]]))
            for i, word_ids in enumerate(lines)
        ],
    )
    with recording_writes() as written_paths:
        dropped_df = drop_recurring_lines(docs.select("doc_id", "text")).where(
            "n_dropped > 0"
        )
    assert_rows(dropped_df.select("doc_id"), [(i,) for i in range(40) if i % 4])
    assert sum("first-matches" in path for path in written_paths) == 1


def test_text_with_many_lines_is_split_only_once(spark):
    body = "\n".join(generate_text(60_000, 1).split())
    rows = [(1, "Share this"), (2, "Share this"), (3, f"Share this\n{body}")]
    result = remove_boilerplate(documents(spark, rows)).select("doc_id", "text")
    assert physical_plan(result).count("split(") == 1
    assert_rows(result, [(1, "Share this"), (3, body)])


def test_empty_input_returns_no_rows(spark):
    assert drop_recurring_lines(documents(spark, [])).collect() == []


def test_query_removes_recurring_lines_and_preserves_unique_lines(spark, usual):
    def count_docs_per_line(rows):
        return Counter(
            line for row in rows for line in set(row.text.split("\n")) if line.strip()
        )

    result = queries.line_dedup(spark, usual)
    before = count_docs_per_line(queries.table(spark, usual, "documents").collect())
    after = count_docs_per_line(result.collect())
    assert max(before.values()) > 20 and max(after.values()) == 2
    unique_lines = [line for line, count in before.items() if count == 1]
    assert sum(line in after for line in unique_lines) > 0.99 * len(unique_lines)
    docs = queries.table(spark, usual, "documents").select("doc_id", "text")
    assert_rows(result.select(*docs.columns), reference_line_dedup(docs.collect()))
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", physical_plan(result)
    )
