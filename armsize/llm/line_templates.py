"""Drop lines whose template recurs across documents, with built-in functions only.

Lines are parsed as in Drain (He, Zhu, Zheng and Lyu, ICWS 2017), in a form that does not depend on
their order:

1. Tokens that are plainly values (with a digit, an ``@`` or ``://``) become the wildcard ``<*>``.
2. A tree of fixed depth leads by token count and then by the leading tokens to a leaf. Every
   later token is a field, however long the line is.
3. Each leaf's most frequent line founds a template. Lines that agree with it in enough fields join
   it, and the fields in which they differ become wildcards. The other lines found the next one,
   and so on until every line has a template. A leaf may hold any number of them, and of unrelated
   lines; see :mod:`armsize.llm.line_index`.
4. In a short line, one field can be enough to agree, and that also happens by chance. Such a
   template must show as many different lines as it takes documents to recur, or they stay apart.

Only hashes of lines are shuffled, and every step is reduced before its shuffle or is a join that
adaptive execution can split, so a line may be in any number of documents. Texts are joined twice:
to fetch one copy of each line that must be compared, and at the end.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    when,
)

from armsize.functions.frames import exprs
from armsize.llm.documents import document_key, wrap_with_document_key, replace_row_text
from armsize.llm.line_index import match_forms_to_templates
from armsize.operators.joins import MaterializedLookup, adaptive_skew_join
from armsize.storage import snapshot

WILDCARD = "<*>"
_VALUE_TOKEN_PATTERN = r"(?<!\S)\S*?(?:[0-9@]|://)\S*"
# A line without any of these has no value and no white space but spaces, and needs no other regex.
_SPECIAL_CHAR_PATTERN = r"[\t-\r0-:@]"


@dataclass(frozen=True)
class TemplateTreeConfig:
    """How lines are parsed into templates, and when a template recurs."""

    leading_tokens: int = 2
    similarity: float = 0.5
    min_documents: int = 3

    def __post_init__(self) -> None:
        if self.leading_tokens < 1 or self.min_documents < 2:
            raise ValueError(
                "a tree needs a leading token, and a template two documents"
            )
        if not 0 < self.similarity <= 1:
            raise ValueError("similarity must be above 0 and at most 1")


def drop_recurring_lines(
    docs: DataFrame,
    tree: TemplateTreeConfig = TemplateTreeConfig(),
    *,
    keep_first: bool = True,
) -> DataFrame:
    """Every row of ``docs``, its ``text`` without recurring lines, and their number ``n_dropped``.

    A template recurs if it is in ``tree.min_documents`` documents. With ``keep_first`` its lines
    stay in the one with the smallest ``doc_id``, so that a much-copied text is not lost altogether.

    Lines end at line feeds and may be of any length. Blank lines always stay, null and empty texts
    are unchanged, and a line of values alone, such as a row of figures, is compared as it is. Rows
    with the same ``doc_id`` and text count as one document and get the same result; a null id sorts
    first. ``n_chars`` follows the text, an existing ``n_dropped`` is replaced, and other columns
    are carried along. An empty table stays empty.
    """
    rows = _remove_recurring_lines(docs, tree, keep_first)
    counted = col("row").withField("n_dropped", size("lines"))
    return rows.select(counted.alias("row")).select("row.*")


def remove_boilerplate(
    docs: DataFrame,
    tree: TemplateTreeConfig = TemplateTreeConfig(),
    *,
    keep_first: bool = True,
) -> DataFrame:
    """As ``drop_recurring_lines``, but with no new column, and without the rows that it empties."""
    # A plain filter would be pushed below the split, which would then be repeated for every line.
    unless_emptied = (
        r"inline(filter(array(row), r -> size(lines) = 0 OR r.text RLIKE '\\S'))"
    )
    return _remove_recurring_lines(docs, tree, keep_first).selectExpr(unless_emptied)


def find_recurring_templates(
    docs: DataFrame, tree: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Each recurring ``template`` as text with wildcards, with ``n_documents`` and ``n_lines``."""
    matched, forms = _match_templates(docs, tree)
    recurring = _select_recurring_templates(matched, tree).join(
        _find_variable_fields(forms), "template", "left"
    )
    lines = _join_example_lines(docs.select("doc_id", "text").distinct(), recurring)
    depth = tree.leading_tokens
    varies = f"i >= {depth} AND array_contains(f.variable, i - {depth})"
    tokens = f"(token, i) -> if({varies}, '{WILDCARD}', token)"
    return _with_tokens(lines).selectExpr(
        f"array_join(transform(tokens, {tokens}), ' ') AS template",
        "f.n_documents",
        "f.n_lines",
    )


def _remove_recurring_lines(
    docs: DataFrame, tree: TemplateTreeConfig, keep_first: bool
) -> DataFrame:
    """Each ``row`` with its new text, and the numbers of the ``lines`` that it lost."""
    matched = snapshot(_match_templates(docs, tree)[0], "matched-lines")
    recurring = _select_recurring_templates(matched, tree).select(
        "leaf", "template", "example"
    )
    dropped = adaptive_skew_join(matched, recurring, ["leaf", "template"])
    if keep_first:
        dropped = dropped.where("document <> example.document")
    numbers = dropped.groupBy("document").agg(collect_set("line_no").alias("lines"))
    rows = (
        wrap_with_document_key(docs)
        .join(snapshot(numbers, "dropped-lines"), "document", "left")
        .withColumn("parts", when(col("lines").isNotNull(), split("row.text", "\n")))
    )
    left = "transform(array_except(sequence(0, size(parts) - 1), lines), i -> parts[i])"
    text = expr(f"if(parts IS NULL, row.text, array_join({left}, '\\n'))")
    return replace_row_text(rows, text).withColumn("lines", coalesce("lines", array()))


def _with_tokens(lines: DataFrame) -> DataFrame:
    """Add each line's masked ``tokens``."""
    line, masked = col("line"), col("masked")
    worded = when(masked.rlike(r"\p{L}"), masked).otherwise(line)
    plain = array_remove(split(line, " "), "")
    general = regexp_extract_all(worded, lit(r"\S+"), 0)
    masking = when(
        line.rlike(_SPECIAL_CHAR_PATTERN),
        regexp_replace(line, _VALUE_TOKEN_PATTERN, WILDCARD),
    )
    tokens = when(masked.isNull(), plain).otherwise(general)
    return lines.withColumn("masked", masking).withColumn("tokens", tokens)


def _parse_lines(docs: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Per line that is not blank: hashes of its ``leaf`` and of its whole ``form``."""
    depth = tree.leading_tokens
    lines = (
        docs.select(document_key(), "text")
        .select("document", posexplode(split("text", "\n")).alias("line_no", "line"))
        .where(col("line").rlike(r"\S"))
    )
    parsed = _with_tokens(lines).selectExpr(
        "document",
        "line_no",
        f"xxhash64(size(tokens), slice(tokens, 1, {depth})) AS leaf",
        "xxhash64(tokens) AS form",
    )
    return snapshot(parsed, "lines")


def _match_templates(
    docs: DataFrame, tree: TemplateTreeConfig
) -> tuple[DataFrame, DataFrame]:
    """The lines, and the forms that were compared, each with its founder's form as ``template``.

    Lines are left out if their leaf has too few of them to make a template recur.
    """
    lines = _parse_lines(docs, tree)
    leaves = lines.groupBy("leaf").agg(
        *exprs("count(*) AS n", "min(form) <> max(form) AS mixed")
    )
    leaves = snapshot(leaves.where(col("n") >= tree.min_documents).drop("n"), "leaves")
    lines = adaptive_skew_join(lines, leaves, ["leaf"])
    forms = _aggregate_line_forms(docs, lines.where("mixed"), tree)
    joined = _unassign_weak_templates(match_forms_to_templates(forms), tree)

    def with_template(rows: DataFrame) -> DataFrame:
        rows = adaptive_skew_join(rows, joined, ["form"], "left")
        return rows.withColumn("template", coalesce("template", "form")).drop("form")

    return with_template(lines.drop("mixed")), with_template(forms)


def _aggregate_line_forms(
    docs: DataFrame, lines: DataFrame, tree: TemplateTreeConfig
) -> DataFrame:
    """Each different one of ``lines``, with its ``count`` and a hash for each of its ``fields``."""
    counted = lines.groupBy("leaf", "form").agg(
        *exprs("count(*) AS count", "min(struct(document, line_no)) AS example")
    )
    later = f"slice(tokens, {tree.leading_tokens + 1}, size(tokens))"
    forms = _with_tokens(_join_example_lines(docs, counted)).selectExpr(
        "f.leaf",
        "f.form",
        "f.count",
        f"transform({later}, token -> hash(token)) AS fields",
    )
    needed = expr(f"int(ceil({tree.similarity} * size(fields)))")
    return snapshot(forms.distinct().withColumn("needed", needed), "forms")


def _join_example_lines(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Each of ``rows`` as ``f`` beside its ``example``'s ``line``, once per repeated document."""
    examples = rows.groupBy(col("example.document").alias("document")).agg(
        collect_list(struct("example.line_no", *rows.drop("example").columns)).alias(
            "found"
        )
    )
    return (
        docs.select(document_key(), "text")
        .join(snapshot(examples, "examples"), "document")
        .withColumn("lines", split("text", "\n"))
        .selectExpr(
            "inline(transform(found, f -> struct(lines[f.line_no] AS line, f)))"
        )
    )


def _unassign_weak_templates(joined: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Undo the templates that rest on one agreeing field and have too few different lines."""
    members = joined.where("needed = 1").groupBy("template").count()
    chance = members.where(col("count") + 1 < tree.min_documents).select("template")
    kept = MaterializedLookup.of(chance, "by-chance").join_to(
        joined, ["template"], ["form"], "left_anti"
    )
    return kept.drop("needed")


def _find_variable_fields(matched: DataFrame) -> DataFrame:
    """Per template whose lines differ, the positions of the ``variable`` fields."""
    return (
        matched.select("template", posexplode("fields").alias("position", "value"))
        .groupBy("template", "position")
        .agg(expr("min(value) <> max(value) AS varies"))
        .where("varies")
        .groupBy("template")
        .agg(collect_list("position").alias("variable"))
    )


def _select_recurring_templates(
    matched: DataFrame, tree: TemplateTreeConfig
) -> DataFrame:
    """The recurring templates, each with its first line as an ``example``."""
    per_document = matched.groupBy("leaf", "template", "document").agg(
        *exprs("count(*) AS n_lines", "min(line_no) AS line_no")
    )
    return (
        per_document.groupBy("leaf", "template")
        .agg(
            *exprs(
                "count(*) AS n_documents",
                "sum(n_lines) AS n_lines",
                "min(struct(document, line_no)) AS example",
            )
        )
        .where(col("n_documents") >= tree.min_documents)
    )
