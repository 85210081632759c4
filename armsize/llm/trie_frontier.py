"""Find all word pairs at edit distance 1 by traversing tries with iterative joins.

A *state* records that the first ``position`` characters of a ``word`` reach a trie ``node`` using a
given number of ``edits``. Each iteration joins the states to their nodes' outgoing edges to descend
one level. A state that reaches a complete word with one edit is a match.

Three optimizations keep the frontier to a small multiple of the vocabulary without missing pairs:

- There is one trie per word length. A word searches its own trie for substitutions and the next
  shorter one for deletions. Insertions are found as deletions from the other word.
- A single edit leaves one half of a word intact. Each trie is therefore also built from the
  reversed words, and states start at the midpoint, skipping the dense upper levels (Mihov and
  Schulz, Computational Linguistics, 2004).
- Edges are path-compressed, so the iteration count depends on branching nodes, not word length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from armsize.functions.frames import exprs, union_all
from armsize.operators.joins import adaptive_skew_join
from armsize.storage import snapshot

# A trie is identified by its direction and word length (``size``), and a node by its prefix.
_NODE_KEY_COLUMNS = ["backwards", "size", "node"]


def find_one_edit_pairs(words_df: DataFrame) -> DataFrame:
    """Return all (``word``, ``near``) pairs at edit distance 1, in both directions.

    Input words must be distinct. An edit is the insertion, deletion or substitution of one code
    point. Null and empty words are excluded, and other columns are ignored.
    """
    states_df = _initial_states(words_df)
    terminal_dfs = []
    while not terminal_dfs or not states_df.isEmpty():
        frontier_df = snapshot(
            _advance_states(states_df, _next_level_edges(states_df)), "frontier"
        )
        terminal_dfs.append(frontier_df.where("length(node) = size"))
        states_df = frontier_df.where("length(node) < size")
    forward_exprs = [
        f"if(backwards, reverse({name}), {name}) AS {name}" for name in ("word", "node")
    ]
    pairs_df = union_all(terminal_dfs).where("edits = 1").selectExpr(*forward_exprs)
    return pairs_df.selectExpr(
        "stack(2, word, node, node, word) AS (word, near)"
    ).distinct()


def _initial_states(words_df: DataFrame) -> DataFrame:
    return (
        words_df.selectExpr(
            "stack(2, false, word, true, reverse(word)) AS (backwards, word)"
        )
        .selectExpr("*", "explode(array(length(word), length(word) - 1)) AS size")
        .where("size > 0")
        .withColumn("position", expr("int(size div 2)"))
        .selectExpr(
            "word",
            "position",
            *_NODE_KEY_COLUMNS[:2],
            "left(word, position) AS node",
            "0 AS edits",
        )
    )


def _next_level_edges(states_df: DataFrame) -> DataFrame:
    """Build the next level of edges from the zero-edit states of words in their own trie.

    An edge's ``label`` is the longest common prefix of the remaining suffixes below it, which
    equals that of their lexicographic minimum and maximum.
    """
    common_prefix = f"left(least, {_common_prefix_length_sql('least', 'greatest')})"
    return (
        states_df.where("edits = 0 AND length(word) = size")
        .withColumn("rest", expr("substr(word, position + 1)"))
        .groupBy(*_NODE_KEY_COLUMNS, expr("left(rest, 1)"))
        .agg(*exprs("min(rest) AS least", "max(rest) AS greatest"))
        .selectExpr(
            *_NODE_KEY_COLUMNS, f"if(least = greatest, least, {common_prefix}) AS label"
        )
    )


def _advance_states(states_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Advance each state along every matching edge, applying its one edit at the first mismatch."""
    suffix = "substr(word, position + 1)"
    length_diff = "(length(word) - size)"
    is_exact_match = f"startswith({suffix}, label)"
    prefix_length = _common_prefix_length_sql("label", suffix)
    matches_after_edit = f"startswith(substr({suffix}, {prefix_length} + 2), substr(label, {prefix_length} + 2 - {length_diff}))"
    # Substitutions are symmetric, so only search from the word that sorts first.
    is_edit_match = f"edits = 0 AND ({length_diff} = 1 OR label > {suffix}) AND {matches_after_edit}"
    deletes_last_char = f"{length_diff} = 1 AND length(node) + length(label) = size"
    return (
        adaptive_skew_join(states_df, edges_df, _NODE_KEY_COLUMNS)
        .where(f"if({is_exact_match}, concat(node, label) <> word, {is_edit_match})")
        .selectExpr(
            "word",
            f"position + length(label) + if({is_exact_match}, 0, {length_diff}) AS position",
            *_NODE_KEY_COLUMNS[:2],
            "concat(node, label) AS node",
            f"if({is_exact_match} AND NOT ({deletes_last_char}), edits, 1) AS edits",
        )
    )


def _common_prefix_length_sql(a: str, b: str) -> str:
    """Build a SQL expression for the common prefix length of two strings, which must differ."""
    char_matches = f"zip_with(split({a}, ''), split({b}, ''), (x, y) -> x <=> y)"
    return f"if(left({a}, 1) = left({b}, 1), int(array_position({char_matches}, false)) - 1, 0)"
