"""Turn trees of replies into formatted training conversations, with built-in functions only.

``messages`` have a ``conv_id``, a ``message_id``, the ``parent_id`` of the message that they
answer, a ``role``, a ``text`` and a ``score``. ``turns_as_messages`` makes them from numbered
turns.

A null ``conv_id`` is a conversation like any other, a null role or text is empty, and a null score
is left out of its branch's mean. A message whose parent is null or missing is a root. One without a
``message_id`` is ignored, and of several with the same id the least by parent, role, text and score
counts. Messages that reach no root, because their parents form a cycle, are on no path. Texts are
never cut short, other columns are ignored, and an empty table gives no conversations.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    concat,
    decode,
    desc,
    encode,
    expr,
    length,
    lit,
    replace,
    split,
    struct,
    substring_index,
    transform,
)

from armsize.functions.frames import exprs, union_all
from armsize.operators.joins import adaptive_skew_join
from armsize.storage import snapshot


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``turn_start``, its role, ``role_end``, its text and ``turn_end``.

    Inside roles and texts, the bracket that opens one of these or of the ``reserved`` strings is
    written by its code point (``&#60;``), and so is every ``&``. That can be undone exactly.
    """

    turn_start: str = "<s>"
    role_end: str = "<|sep|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if len({self.turn_start, self.role_end, self.turn_end}) < 3:
            raise ValueError("the three markers must differ")
        for control in self.controls:
            if not re.fullmatch(r"[<\[][^<>\[\]&\\]+[>\]]", control):
                raise ValueError(
                    f"{control!r} must be a name in one pair of <> or [] brackets"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        return _replace_all(text, self._escapes())

    def unescape(self, text: Column) -> Column:
        return _replace_all(
            text, [(new, old) for old, new in reversed(self._escapes())]
        )

    def parse(self, formatted: Column) -> Column:
        """The turns of a formatted conversation, as an array of ``role`` and ``text``."""

        def turn(marked: Column) -> Column:
            role = substring_index(marked, self.role_end, 1)
            role = substring_index(role, self.turn_start, -1)
            text = substring_index(marked, self.role_end, -1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, rf"\Q{self.turn_end}\E"), ""), turn
        )

    def masked_text(self, formatted: Column, spans: Column) -> Column:
        """All text under a loss mask, unescaped."""

        def cut(wide: Column) -> Column:
            parts = transform(
                spans,
                lambda span: wide.substr(
                    4 * span.start + 1, 4 * (span.end - span.start)
                ),
            )
            return transform(parts, lambda part: self.unescape(decode(part, "UTF-32")))

        # With four bytes to a code point, a span is found without scanning the text before it.
        return array_join(transform(array(encode(formatted, "UTF-32")), cut)[0], "")

    def _escapes(self) -> list[tuple[str, str]]:
        return [
            (plain, f"&#{ord(plain[0])};{plain[1:]}") for plain in ("&", *self.controls)
        ]


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Chain each conversation's rows (``conv_id``, ``turn``, ``role``, ``text``) into one branch.

    Every row is kept, repeated ones too. A null turn comes last, and ties go by role and text.
    """
    order = "PARTITION BY conv_id ORDER BY turn NULLS LAST, role NULLS LAST, coalesce(text, '')"
    return turns.selectExpr(
        "conv_id", "role", "text", f"row_number() OVER ({order}) AS message_id"
    ).selectExpr("*", "nullif(message_id - 1, 0) AS parent_id", "double(NULL) AS score")


def format_reply_trees(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    branches: int | None = 1,
) -> DataFrame:
    """Format the best ``branches`` root-to-leaf paths of each conversation, or all for ``None``.

    Paths rank by their mean score (null last), then by length, then by the smaller leaf id. Returns
    ``conv_id``, ``branch`` (the rank, from 1), ``leaf_id``, ``score``, the formatted ``text``, and
    ``loss_spans``: the ``start`` and exclusive ``end``, in code points, of each text to train on.
    """
    content = "struct(parent_id, coalesce(role, '') AS role, coalesce(text, '') AS text, score)"
    # As a struct, a null conv_id joins like any other.
    nodes = snapshot(
        messages.where("message_id IS NOT NULL")
        .selectExpr(
            "struct(conv_id) AS tree", "message_id AS node", f"{content} AS content"
        )
        .groupBy("tree", "node")
        .agg(F.min("content").alias("content"))
        .select("tree", "node", "content.*"),
        "messages",
    )
    steps = _build_ancestor_paths(nodes)
    chosen = _rank_branches(
        steps.join(nodes.select("tree", "node", "score"), ["tree", "node"])
    )
    if branches is not None:
        chosen = chosen.where(col("branch") <= branches)
    turns = adaptive_skew_join(steps, chosen, ["tree", "origin"]).join(
        nodes.select("tree", "node", "role", "text"), ["tree", "node"]
    )
    return _format_branches(turns, template)


def _build_ancestor_paths(nodes: DataFrame) -> DataFrame:
    """For each leaf as the ``origin``, every ``node`` on its way to the root, with its ``height``.

    ``jumps`` leads from each node to its ancestor 1, 2, 4, ... levels up. Each pass joins it to
    itself and to the paths so far, which doubles both, so a depth of d takes log d passes.
    """
    keys = ["tree", "node"]
    replies = nodes.selectExpr("tree", "node AS origin", "parent_id AS node")
    jumps = snapshot(replies.join(nodes, keys, "left_semi"), "replies")
    leaves = nodes.join(jumps.select(*keys).distinct(), keys, "left_anti")
    paths = [
        snapshot(leaves.selectExpr(*keys, "node AS origin", "0L AS height"), "leaves")
    ]
    largest = nodes.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    reach = 1
    while reach <= largest and not jumps.isEmpty():
        onward = jumps.selectExpr("tree", "origin AS node", "node AS ancestor")
        longer = (
            union_all([*paths, jumps])
            .join(onward, keys)
            .selectExpr(
                "tree", "ancestor AS node", "origin", f"height + {reach} AS height"
            )
        )
        longer = snapshot(longer, "paths")
        paths.append(longer.where("height IS NOT NULL"))
        jumps = longer.where("height IS NULL").drop("height")
        reach = 2 * reach
    # A leaf that can still jump, further than its tree has messages, hangs from a cycle.
    return snapshot(
        union_all(paths).join(jumps, ["tree", "origin"], "left_anti"), "paths"
    )


def _rank_branches(steps: DataFrame) -> DataFrame:
    best_first = "PARTITION BY tree ORDER BY score DESC NULLS LAST, length DESC, origin"
    # Rounding keeps the order of summation from deciding between equal means.
    return (
        steps.groupBy("tree", "origin")
        .agg(
            *exprs(
                "round(avg(nanvl(double(score), NULL)), 9) AS score",
                "count(*) AS length",
            )
        )
        .selectExpr(
            "tree", "origin", "score", f"row_number() OVER ({best_first}) AS branch"
        )
    )


def _format_branches(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    start, role_end, end = map(
        lit, (template.turn_start, template.role_end, template.turn_end)
    )
    marked = concat(start, template.escape(col("role")), role_end, "body", end)
    from_root = Window.partitionBy("tree", "origin").orderBy(desc("height"))
    placed = (
        turns.withColumn("body", template.escape(col("text")))
        .withColumns({"marked": marked, "length": length("body")})
        .withColumn("trained", col("role").isin(*template.trained_roles))
        .withColumn(
            "end", F.sum(length("marked")).over(from_root) - len(template.turn_end)
        )
    )
    in_order = "sort_array(collect_list(struct(end, length, trained, marked))) AS turns"
    spans = "transform(filter(turns, t -> t.trained), t -> struct(t.end - t.length start, t.end))"
    return (
        placed.groupBy("tree", "origin", "branch", "score")
        .agg(expr(in_order))
        .selectExpr(
            "tree.conv_id",
            "branch",
            "origin AS leaf_id",
            "score",
            "array_join(turns.marked, '') AS text",
            f"{spans} AS loss_spans",
        )
    )


def summarize_formatted_chats(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations again, into counts and digests to compare with their source.

    ``turns_sha256`` covers each turn's role and text, each followed by a line feed, and
    ``loss_sha256`` the unescaped text under the loss mask.
    """
    text = col("text")
    parsed = formatted.select(
        "conv_id",
        template.parse(text).alias("turns"),
        template.masked_text(text, col("loss_spans")).alias("trained"),
        length(text).cast("long").alias("formatted_chars"),
    )
    listing = (
        r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '')"
    )
    return parsed.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        f"sha2({listing}, 256) AS turns_sha256",
        "bigint(length(trained)) AS loss_chars",
        "sha2(trained, 256) AS loss_sha256",
        "formatted_chars",
    )


def _replace_all(text: Column, changes: list[tuple[str, str]]) -> Column:
    return reduce(
        lambda so_far, change: replace(so_far, *map(lit, change)), changes, text
    )
