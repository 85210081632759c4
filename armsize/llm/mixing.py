"""Mix sources to target weights in fixed-length token blocks, using only Spark built-in functions.

1. Each source's documents are concatenated in pseudorandom order and split into blocks.
2. Each slot of an output shard samples a source, giving the shard multinomial source counts.
3. A source's k-th slot is mapped to a block through that source's index permutation.
   Each epoch (one pass over a source) uses its own permutation.
4. Slots are joined to blocks by index.

All four steps use only sizes and offsets. Text is moved once, when a result requires it.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    when,
    xxhash64,
)

from armsize.functions.frames import exprs
from armsize.llm.documents import document_key, wrap_with_document_key, replace_row_text
from armsize.operators.joins import MaterializedLookup
from armsize.storage import snapshot

# Tokens are delimited by ASCII whitespace.
TOKEN = r"[^\x20\x09-\x0D]+"
_TOKEN_AND_SPACE = TOKEN + r"[\x20\x09-\x0D]*"
_SHUFFLE_ROUNDS = 32
_TICKETS_PER_CELL = 256
_SLOTS_PER_TASK = 1 << 15

type Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class DatasetMix:
    """A sampled dataset mix. Pass its methods the same ``docs`` it was sampled from.

    ``pieces`` has one row per document span in a slot: ``shard``, ``slot``, ``epoch``, ``block``,
    ``document``, the span's offset in the document (``first_token``) and its length (``tokens``).
    """

    sources: MaterializedLookup
    layout: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return token usage for each input row.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source``.
        ``taken`` is the number of the row's tokens in the mix, including repeats.
        """
        join_keys = ["source_key", "offset", "size"]
        token_counts = self.pieces.groupBy(*join_keys).agg(
            F.sum("tokens").alias("taken")
        )
        doc_usage = self.layout.join(token_counts, join_keys, "left").fillna(
            {"taken": 0}
        )
        return self.sources.join_to(
            doc_usage, ["source_key"], spread_by=["document"]
        ).select("document.doc_id", "size", "source_size", "target", "taken", "source")

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Return training sequences: ``shard``, ``slot``, ``source``, ``doc_ids``, ``tokens``."""
        spans_by_doc = self.pieces.groupBy("document", "source_key").agg(
            expr(
                "collect_list(struct(shard, slot, offset, first_token, tokens)) AS pieces"
            )
        )
        slice_sql = """transform(pieces, p -> struct(
            p.shard, p.slot, p.offset, slice(words, p.first_token + 1, p.tokens) AS tokens))"""
        token_spans = (
            _select_documents(docs.select("doc_id", "source", "text"), spans_by_doc)
            .withColumn("words", regexp_extract_all("row.text", lit(TOKEN), 0))
            .selectExpr("row.doc_id", "row.source", f"inline({slice_sql})")
        )
        sorted_spans = expr(
            "sort_array(collect_list(struct(offset, doc_id, tokens))) AS parts"
        )
        return (
            token_spans.groupBy("shard", "slot", "source")
            .agg(sorted_spans)
            .selectExpr(
                "* EXCEPT (parts)",
                "parts.doc_id doc_ids",
                "flatten(parts.tokens) tokens",
            )
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the mix as rows of ``docs``, one per contiguous span sampled in an epoch.

        Fully sampled texts are unchanged. A source's last epoch may sample only some of a text's
        blocks. Each contiguous run of them becomes a row, with its original whitespace preserved.
        """
        group_keys = ["document", "source_key", "offset", "size", "epoch"]
        # Gaps and islands: the number of skipped tokens is constant within a contiguous span.
        running_tokens = F.sum("tokens").over(
            Window.partitionBy(*group_keys).orderBy("first_token")
        )
        spans = (
            self.pieces.withColumn(
                "passed_over", expr("first_token + tokens") - running_tokens
            )
            .groupBy(*group_keys, "passed_over")
            .agg(
                *exprs("min(first_token) AS first_token", "int(sum(tokens)) AS tokens")
            )
        )
        words = regexp_extract_all("row.text", lit(_TOKEN_AND_SPACE), 0)
        span_text = array_join(
            F.slice(words, col("first_token") + 1, col("tokens")), ""
        )
        text = when(expr("tokens = size"), col("row.text")).otherwise(span_text)
        return replace_row_text(_select_documents(docs, spans), text).select("row.*")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    block_tokens: int = 2048,
    shard_blocks: int = 8192,
    seed: int = 0,
) -> DatasetMix:
    """Sample a mix with ``share`` times the tokens of ``docs`` (``doc_id``, ``source``, ``text``).

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a list that
    is cycled over the sources in code point order. Each target is capped at ``max_epochs`` times
    the source's size, and the excess is redistributed to the other sources by weight. Each source
    meets its target to the nearest token, so the last block of an epoch can be partial. The mix
    depends only on the input rows and ``seed``.

    A null source is treated as a separate source and sorts last. Null or empty texts have size 0
    and are never sampled; long texts span multiple blocks. Duplicate rows and rows with a null or
    duplicate ``doc_id`` each count as a document. Other columns are passed through, regardless of
    their names. Empty input produces an empty mix.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0 or share < 0:
        raise ValueError("give at least one weight, and no negative weight or share")
    if min(max_epochs, block_tokens, shard_blocks) < 1:
        raise ValueError("max_epochs, block_tokens and shard_blocks must be at least 1")
    token_count = regexp_count(coalesce("text", lit("")), lit(TOKEN)).cast("long")
    doc_sizes = snapshot(
        docs.select(document_key(), _source_key("source"), token_count.alias("size")),
        "sizes",
    )
    targets = _compute_source_targets(doc_sizes, weights, share, max_epochs)
    sources = MaterializedLookup.of(
        _with_sampling_ranges(targets, block_tokens), "sources"
    )
    layout = snapshot(_assign_token_offsets(doc_sizes, sources, seed), "layout")
    total_slots = sources.table.agg(F.sum("draws")).first()[0] or 0
    # Set the task count explicitly: Spark would size it by the few count rows that slots come from.
    num_tasks = max(math.ceil(total_slots / max(_SLOTS_PER_TASK, shard_blocks)), 1)
    slot_counts = _allocate_shard_slots(
        sources.table, total_slots, shard_blocks, seed, num_tasks
    )
    slots = _map_slots_to_blocks(slot_counts, sources, block_tokens, seed, num_tasks)
    return DatasetMix(sources, layout, _join_blocks(slots, layout, block_tokens))


def permute(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``0 .. size - 1`` seeded by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, CRYPTO 2012). It works for any size
    and needs no lookup table, so each row can be computed independently.
    """

    def swap_or_not(position: Column, round_num: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_num), size) - position, size)
        swap_hash = xxhash64(key, round_num, greatest(position, partner))
        return when(swap_hash < 0, partner).otherwise(position)

    rounds = sequence(lit(1), lit(_SHUFFLE_ROUNDS))
    return aggregate(rounds, index.cast("long"), swap_or_not)


def _source_key(source: str) -> Column:
    """Build a non-null join key that sorts in source order, with nulls last."""
    return expr(f"coalesce(concat('0', {source}), '1') AS source_key")


def _select_documents(docs: DataFrame, selection: DataFrame) -> DataFrame:
    join_keys = ["document", "source_key"]
    keyed_docs = wrap_with_document_key(docs).select("*", _source_key("row.source"))
    return keyed_docs.dropDuplicates(join_keys).join(selection, join_keys)


def _compute_source_targets(
    doc_sizes: DataFrame, weights: Weights, share: float, max_epochs: int
) -> DataFrame:
    """Return one row per source with its ``target`` token count, computed by water-filling.

    Sort the sources by the order in which they reach their cap. For each one, assume all earlier
    sources are capped and compute the level: remaining tokens per unit of remaining weight. The
    level increases while the assumption holds and then decreases, so its maximum is the true level.
    """
    if isinstance(weights, Mapping):
        cases = [
            when(col("source").eqNullSafe(s), float(w)) for s, w in weights.items()
        ]
        weight = coalesce(*cases, lit(0.0))
    else:
        position = row_number().over(Window.orderBy("source_key")) - 1
        weight = lit([float(w) for w in weights])[position % len(weights)]
    window_sql = "ORDER BY try_divide(most, weight) NULLS LAST, source_key ROWS UNBOUNDED PRECEDING"
    remaining_tokens_sql = f"double({share}) * sum(source_size) OVER () - sum(most) OVER ({window_sql}) + most"
    remaining_weight_sql = (
        f"sum(weight) OVER () - sum(weight) OVER ({window_sql}) + weight"
    )
    level_sql = f"if(weight > 0, try_divide({remaining_tokens_sql}, {remaining_weight_sql}), NULL)"
    return (
        doc_sizes.groupBy("source_key")
        .agg(*exprs("count(*) AS documents", "sum(size) AS source_size"))
        .withColumn("source", expr("if(source_key = '1', NULL, substr(source_key, 2))"))
        .withColumns({"weight": weight, "most": col("source_size") * max_epochs})
        .withColumn("level", expr(level_sql))
        .withColumn(
            "target", expr("least(most, weight * coalesce(max(level) OVER (), 0))")
        )
        .drop("most", "level")
    )


def _with_sampling_ranges(targets: DataFrame, block_tokens: int) -> DataFrame:
    """Add each source's block count (``blocks``) and the ticket range used to sample its slots."""
    draws_sql = (
        f"(quota div source_size) * blocks + ceil(quota % source_size / {block_tokens})"
    )
    return (
        targets.withColumn("quota", expr("bigint(round(target))"))
        .withColumn("blocks", expr(f"ceil(source_size / {block_tokens})"))
        .withColumn("draws", expr(f"if(source_size = 0, 0, {draws_sql})"))
        .withColumn(
            "first_ticket", expr("sum(draws) OVER (ORDER BY source_key) - draws")
        )
    )


def _assign_token_offsets(
    doc_sizes: DataFrame, sources: MaterializedLookup, seed: int
) -> DataFrame:
    """Compute each document's token ``offset`` within its source.

    A source with n documents is hashed into sqrt(n) buckets. Running sums are computed within each
    bucket and over the bucket totals, so no window partition exceeds about sqrt(n) rows.
    """
    bucketed = (
        sources.join_to(doc_sizes, ["source_key"], spread_by=["document"])
        .withColumn("draw", xxhash64(lit(seed), "document"))
        .selectExpr(
            *doc_sizes.columns, "draw", "pmod(draw, ceil(sqrt(documents))) AS bucket"
        )
    )
    offset_sql = "sum(tokens) OVER (PARTITION BY source_key ORDER BY bucket) - tokens AS bucket_offset"
    bucket_offsets = (
        bucketed.groupBy("source_key", "bucket")
        .agg(F.sum("size").alias("tokens"))
        .selectExpr("source_key", "bucket", offset_sql)
    )
    window_sql = "PARTITION BY source_key, bucket ORDER BY draw, document ROWS UNBOUNDED PRECEDING"
    return bucketed.join(bucket_offsets, ["source_key", "bucket"]).selectExpr(
        *doc_sizes.columns,
        f"bucket_offset + sum(size) OVER ({window_sql}) - size AS offset",
    )


def _allocate_shard_slots(
    sources: DataFrame, total_slots: int, shard_blocks: int, seed: int, num_tasks: int
) -> DataFrame:
    """Return the number of ``slots`` allocated to each source in each ``shard``.

    Each slot samples a ``ticket`` (its permuted index), and each source owns a ticket range
    proportional to its target. Sampling is without replacement, so the counts are multinomial
    conditional on the mix totals, and a source never misses its target or exceeds its epoch limit.
    """
    tickets = (
        sources.sparkSession.range(0, total_slots, 1, num_tasks)
        .withColumn("ticket", permute(col("id"), lit(total_slots), lit(seed)))
        .selectExpr(
            "ticket",
            f"id div {shard_blocks} shard",
            f"ticket div {_TICKETS_PER_CELL} cell",
        )
    )
    cell_bounds_sql = f"first_ticket div {_TICKETS_PER_CELL}, (first_ticket + draws) div {_TICKETS_PER_CELL}"
    source_ranges = sources.where("draws > 0").selectExpr(
        "source_key",
        "first_ticket",
        "draws",
        f"explode(sequence({cell_bounds_sql})) AS cell",
    )
    # Force a shuffle hash join: the exploded ranges grow with the corpus, but Spark would estimate
    # their size from the sources table and broadcast them.
    return (
        tickets.join(source_ranges.hint("shuffle_hash"), "cell")
        .where("ticket >= first_ticket AND ticket < first_ticket + draws")
        .groupBy("source_key", "shard")
        .agg(count("*").alias("slots"))
    )


def _map_slots_to_blocks(
    slot_counts: DataFrame,
    sources: MaterializedLookup,
    block_tokens: int,
    seed: int,
    num_tasks: int,
) -> DataFrame:
    """Assign each slot a ``block`` and the range of source tokens to read from that block.

    A source's partial block comes last in every epoch, so the token count before any slot is known.
    """
    prior_slots = expr(
        "sum(slots) OVER (PARTITION BY source_key ORDER BY shard) - slots"
    )
    slot_ranges = slot_counts.withColumn("earlier", prior_slots)
    epoch_pos = expr("draw % blocks")
    full_blocks = expr(f"source_size div {block_tokens}")
    block_index = when(
        epoch_pos < full_blocks, permute(epoch_pos, full_blocks, col("key"))
    ).otherwise(epoch_pos)
    remaining_quota = expr("quota - epoch * source_size") - epoch_pos * block_tokens
    random_order = (xxhash64("key", "draw"), "source_key", "draw")
    shard_window = Window.partitionBy("task", "shard").orderBy(*random_order)
    return (
        sources.join_to(slot_ranges, ["source_key"], spread_by=["shard"])
        .withColumn("task", expr(f"int(shard % {num_tasks})"))
        .repartitionById(num_tasks, "task")
        .withColumn("draw", expr("explode(sequence(earlier, earlier + slots - 1))"))
        .withColumn("epoch", expr("draw div blocks"))
        .withColumn("key", xxhash64(lit(seed), "source_key", "epoch"))
        .withColumns(
            {"block": block_index, "slot": row_number().over(shard_window) - 1}
        )
        .withColumn("start", col("block") * block_tokens)
        .withColumn("stop", col("start") + least(lit(block_tokens), remaining_quota))
        .select("shard", "slot", "source_key", "epoch", "block", "start", "stop")
    )


def _join_blocks(slots: DataFrame, layout: DataFrame, block_tokens: int) -> DataFrame:
    block_range_sql = (
        f"sequence(offset div {block_tokens}, (offset + size - 1) div {block_tokens})"
    )
    doc_blocks = layout.where("size > 0").withColumn(
        "block", explode(expr(block_range_sql))
    )
    return (
        doc_blocks.join(slots.hint("merge"), ["source_key", "block"])
        .withColumn("first_token", expr("int(greatest(start - offset, 0))"))
        .withColumn("tokens", expr("int(least(stop - offset, size) - first_token)"))
        .where("tokens > 0")
        .drop("start", "stop")
    )
