"""Cluster the lines in each leaf into templates without an all-pairs comparison.

A *form* is a distinct line, with its ``leaf``, its hash (``form``), its ``count``, its hashed
``fields``, and the minimum number of equal fields required for a match (``needed``). Forms are
ranked by count, then by hash. The result is identical to greedy clustering in rank order, where
each form is assigned to the first matching representative or becomes the representative of a new
template. All forms are processed in parallel:

1. Find each form's best match among higher-ranked forms. A form with none is a representative.
2. Assign each form whose match is a representative. Retry the rest without the assigned forms.

The iteration count depends on the length of chains of similar lines, never on unrelated lines.

Large leaves are searched with an inverted index. Fields are grouped into blocks of three, and a
*key* combines the leaf with the positions and tokens of any subset of a block. Keys with the same
block and subset size form a *unit*. Lines with k equal fields share keys in k units, so a line can
skip its k - 1 most frequent units without missing a match (prefix filtering). This avoids the hot
keys of large templates that the line does not belong to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, pmod

from armsize.functions.frames import union_all
from armsize.operators.joins import adaptive_skew_join
from armsize.storage import snapshot

# Leaves or keys with at most this many lines are compared directly. Affects cost, not results.
_FEW = 32
# Number of lines per hot key to try first, so that members of a large template find each other.
_DELEGATES = 8
# Four bits per field, XORed together by position modulo 16. Bits differ only if fields differ.
_SKETCH = """aggregate(transform(fields, (field, i) -> shiftleft(field & 15L, 4 * (i % 16))),
                       0L, (sketch, bits) -> sketch ^ bits)"""
_AGREES = "size(filter(fields, (field, i) -> field = their_fields[i])) >= needed"


def match_forms_to_templates(forms: DataFrame) -> DataFrame:
    """Return each non-representative ``form``, its ``needed``, and its representative as ``template``."""
    # The last two struct fields are payload only and never affect the ordering.
    rank_expr = (
        f"struct(count, form, {_SKETCH} AS sketch, int(size(fields) - needed) AS spare)"
    )
    ranked = forms.withColumn("rank", expr(rank_expr))
    first_pass = snapshot(_match_first_leaf_template(ranked), "first-templates")
    assignments = [first_pass.where("template <> form")]
    forms = first_pass.where("template IS NULL").selectExpr(
        *ranked.columns, "true AS open"
    )
    while True:
        matches = snapshot(_find_first_matches(forms), "first-matches")
        non_representatives = matches.selectExpr("form AS template", "true AS waits")
        matches = adaptive_skew_join(matches, non_representatives, ["template"], "left")
        matches = snapshot(matches.fillna({"waits": False}), "settled-forms")
        assignments.append(matches.where("NOT waits"))
        if matches.where("waits").isEmpty():
            return union_all(
                df.select("form", "needed", "template") for df in assignments
            )
        remaining = forms.join(matches.select("form", "waits"), "form", "left")
        remaining = remaining.where("waits IS NOT false").selectExpr(
            *ranked.columns, "waits IS true AS open"
        )
        forms = snapshot(remaining, "open-forms")


def _match_first_leaf_template(forms: DataFrame) -> DataFrame:
    """Set ``template`` for forms matching their leaf's top-ranked form. This resolves most leaves."""
    top_form = expr("max(struct(count, form, fields)) AS first")
    leaders = forms.groupBy("leaf").agg(top_form)
    leaders = leaders.selectExpr(
        "leaf", "first.form AS leader", "first.fields AS their_fields"
    )
    template_expr = f"if({_AGREES}, leader, NULL) AS template"
    return adaptive_skew_join(forms, leaders, ["leaf"]).selectExpr(
        *forms.columns, template_expr
    )


def _find_first_matches(forms: DataFrame) -> DataFrame:
    """Return each ``open`` form that has a higher-ranked match, with the highest as ``template``."""
    leaves = (
        forms.where("open").groupBy("leaf").agg(expr(f"count(*) > {_FEW} AS crowded"))
    )
    leaves = snapshot(leaves, "open-leaves")
    forms = adaptive_skew_join(forms, leaves, ["leaf"])
    small_leaf_forms = forms.where("NOT crowded")
    candidates = small_leaf_forms.selectExpr(
        "leaf", "rank AS other", "fields AS their_fields"
    )
    matches = [
        _select_best_matches(
            adaptive_skew_join(candidates, small_leaf_forms.where("open"), ["leaf"])
        )
    ]
    if not leaves.where("crowded").isEmpty():
        matches += _search_index(snapshot(forms.where("crowded"), "crowded-forms"))
    return (
        union_all(matches)
        .groupBy("form", "needed")
        .agg(expr("max(other).form AS template"))
    )


def _select_best_matches(pairs: DataFrame) -> DataFrame:
    matches = pairs.where(f"other > rank AND {_AGREES}")
    return matches.groupBy("form", "needed").agg(F.max("other").alias("other"))


def _search_index(forms: DataFrame) -> list[DataFrame]:
    """Find matches for ``open`` forms in the inverted index, always including each form's best."""
    postings = snapshot(_build_shared_postings(forms), "line-keys")
    probes = snapshot(_select_rarest_keys(postings.where("open")), "line-probes")
    members = postings.selectExpr("key", "holders AS size", "rank AS other")
    hot_members = members.where(f"size > {_FEW}")
    hot_probes = probes.where(f"holders > {_FEW}")
    sample_bucket = pmod("other.form", lit(_DELEGATES)).alias("lane")
    hot_samples = hot_members.groupBy("key", sample_bucket).agg(
        F.max("other").alias("other")
    )
    candidates = union_all([members.where(f"size <= {_FEW}"), hot_samples]).select(
        "key", "other"
    )
    matches = snapshot(
        _verify_candidates(adaptive_skew_join(probes, candidates, ["key"]), forms),
        "line-matches",
    )

    # A hot key's other members matter only if they outrank the best match so far. Lines of one
    # template share a few such bounds, so search each hot key once per bound instead of per line.
    bounded_probes = hot_probes.join(
        matches.select("form", "other"), "form", "left"
    ).selectExpr(*probes.columns, "coalesce(other, rank) AS bound")
    hot_candidates = adaptive_skew_join(
        hot_members, bounded_probes.select("key", "bound").distinct(), ["key"]
    )
    remaining_pairs = adaptive_skew_join(
        bounded_probes, hot_candidates.where("other > bound"), ["key", "bound"]
    )
    return [matches, _verify_candidates(remaining_pairs, forms)]


def _build_shared_postings(forms: DataFrame) -> DataFrame:
    """Build postings, with ``unit`` and form count (``holders``), for keys in at least two forms."""
    blocks_expr = (
        "transform(sequence(1, size(fields), 3), start -> slice(fields, start, 3))"
    )
    subsets_expr = "explode(sequence(1, shiftleft(1, size(tokens)) - 1)) AS part"
    subset_tokens = ", ".join(
        f"if(bit_get(part, {i}) = 1, tokens[{i}], 0)" for i in range(3)
    )
    form_columns = ("form", "rank", "needed", "open")
    postings = (
        forms.selectExpr(
            "leaf", *form_columns, f"posexplode({blocks_expr}) AS (block, tokens)"
        )
        .selectExpr("*", subsets_expr)
        .selectExpr(
            *form_columns,
            f"xxhash64(leaf, block, part, {subset_tokens}) key",
            "3 * block + bit_count(part) unit",
        )
    )
    shared_keys = (
        postings.groupBy("key").agg(count("*").alias("holders")).where("holders > 1")
    )
    return adaptive_skew_join(postings, shared_keys.hint("merge"), ["key"])


def _select_rarest_keys(postings: DataFrame) -> DataFrame:
    """Return each form's keys, excluding those in its ``needed - 1`` most frequent units."""
    cost = expr("sum(holders) OVER (PARTITION BY form, unit)")
    cost_rank = expr("dense_rank() OVER (PARTITION BY form ORDER BY cost DESC, unit)")
    ranked = (
        postings.repartition("form")
        .withColumn("cost", cost)
        .withColumn("place", cost_rank)
    )
    return ranked.where("place >= needed").select("form", "rank", "key", "holders")


def _verify_candidates(pairs: DataFrame, forms: DataFrame) -> DataFrame:
    """Return each form's best match in ``pairs``, pruning most by sketch before joining fields."""
    sketch_diff = " | ".join(
        f"shiftright(rank.sketch ^ other.sketch, {bit})" for bit in range(4)
    )
    prefilter = f"other > rank AND bit_count(({sketch_diff}) & {0x1111_1111_1111_1111}) <= rank.spare"
    candidates = (
        pairs.where(prefilter).select("form", "other").distinct().join(forms, "form")
    )
    other_forms = forms.selectExpr("rank AS other", "fields AS their_fields")
    return _select_best_matches(adaptive_skew_join(candidates, other_forms, ["other"]))
