"""Group the spelling variants of a corpus under their usual forms, with built-in functions only.

Words are counted over all texts in one partial aggregate, so a word may be of any frequency. All
further work is on the vocabulary, in which :mod:`armsize.llm.trie_frontier` finds the neighbours.

Null and empty texts have no words, and long texts and words count whole. Repeated rows count each
time. Ties between forms go to the first in code point order. Other columns are ignored, whatever
their names, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    translate,
    when,
)

from armsize.functions.frames import exprs
from armsize.llm.trie_frontier import find_one_edit_pairs
from armsize.operators.joins import adaptive_skew_join
from armsize.storage import snapshot

# What words are made of: the letters of ASCII, and the upper quarter of Latin-1.
LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
# Shorter words have so many true neighbours that one edit says nothing.
MIN_LENGTH = 6


def extract_word_occurrences(
    docs: DataFrame, min_length: int = MIN_LENGTH, keep: Sequence[str] = ()
) -> DataFrame:
    """The columns ``keep`` and a ``word`` for every run of at least ``min_length`` letters.

    Only A to Z are put in lower case, so that a word never changes its length.
    """
    runs = regexp_extract_all("text", lit(f"{LETTER_PATTERN}{{{min_length:d},}}"), 0)
    is_ascii = octet_length("word") == length("word")
    slowly = translate("word", ascii_uppercase, ascii_lowercase)
    words = docs.select(*keep, explode(runs).alias("word"))
    return words.withColumn("word", when(is_ascii, lower("word")).otherwise(slowly))


def find_spelling_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = 5,
    ratio: float = 5,
) -> DataFrame:
    """One row for each ``word`` of ``min_length`` code points that occurs ``min_count`` times.

    ``n`` counts its occurrences, and ``n_near`` the other such words that are one edit away. The
    most frequent of those is its ``form``, if that one's ``form_n`` is at least ``ratio`` times
    ``n``; otherwise both are null. ``root`` is where following forms ends, and names the group.
    """
    if ratio <= 1:
        raise ValueError(
            "the ratio must be above 1, or two words could be each other's form"
        )
    counts = occurrences.where(length("word") >= min_length).groupBy("word").count()
    words = snapshot(
        counts.where(col("count") >= min_count).toDF("word", "n"), "vocabulary"
    )
    neighbours = (
        find_one_edit_pairs(words)
        .join(words.toDF("near", "near_n"), "near")
        .groupBy("word")
        .agg(*exprs("count(*) AS n_near", "min(struct(-near_n, near, near_n)) AS best"))
    )
    usual = when(col("best.near_n") >= col("n") * ratio, col("best"))
    forms = (
        words.join(neighbours, "word", "left")
        .withColumn("usual", usual)
        .selectExpr(
            "word",
            "usual.near AS form",
            "n",
            "coalesce(n_near, 0) AS n_near",
            "usual.near_n AS form_n",
        )
    )
    forms = snapshot(forms, "forms")
    return forms.join(_resolve_roots(forms), "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """The ``root`` of each word that has a form. A pass doubles the steps that have been taken.

    Counts rise by the ratio at every step, so a chain is logarithmic in the corpus.
    """
    roots = forms.where("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        jumped = adaptive_skew_join(
            roots, roots.toDF("root", "further"), ["root"], "left"
        )
        jumped = snapshot(jumped, "roots")
        roots = jumped.selectExpr("word", "coalesce(further, root) AS root")
        if jumped.where("further IS NOT NULL").isEmpty():
            return roots
