"""Mix a corpus's sources to target weights, using only built-in Spark functions.

Each source's words are packed into fixed-length blocks. The number of slots each source fills is sampled per output
shard, and a source's blocks are read in a new pseudorandom order each epoch. Planning uses only index arithmetic
on document sizes; text is shuffled only when the mixed output is requested.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stockcast.functions.series import evaluate_once
from stockcast.llm.columns import (
    WORD_WITH_WHITESPACE,
    nested_literal,
    document_key,
    integer_divide,
    split_words,
)
from stockcast.llm.frames import (
    pack_rows,
    get_shuffle_partitions,
    stored_result,
    unpack_rows,
)
from stockcast.sources.scratch import materialize

SHUFFLE_ROUNDS = 32
DRAWS_PER_ROW = 16_384


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up source weights by name. Unlisted sources and the null source get ``default``."""
    return F.coalesce(
        F.try_element_at(nested_literal(dict(weights), "map<string,double>"), "source"),
        F.lit(float(default)),
    )


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign ``weights`` round-robin to the sources in code point order, nulls last."""
    source_index = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    return nested_literal(list(weights), "array<double>")[source_index % len(weights)]


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``0 .. size - 1`` seeded by ``key``.

    This is the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012). It is a bijection for every size, and
    needs neither a sort nor a lookup table.
    """

    def swap_or_not(position: Column, round_no: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_no), size) - position, size)
        return F.when(
            F.xxhash64(key, round_no, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for mixing ``docs``.

    ``layout`` maps each input row to a word ``offset`` within its source. ``slots`` maps each ``shard``
    and ``slot`` to the ``source_no``, ``epoch`` and ``block`` that fill it, and the block's ``n_words``.
    """

    docs: DataFrame
    layout: DataFrame
    slots: DataFrame
    block_length: int

    def pieces(self) -> DataFrame:
        """Join documents to slots on block index, returning one row per document and slot with its word ``span``."""
        offset = F.col("offset")
        end = F.col("offset") + F.col("size")
        overlapping_blocks = F.sequence(
            integer_divide(offset, self.block_length),
            integer_divide(end - 1, self.block_length),
        )
        block_start = F.col("block") * self.block_length
        span_start = F.greatest(offset, block_start)
        span_end = F.least(end, block_start + F.col("n_words"))
        return (
            self.layout.filter("size > 0")
            .withColumn("block", F.explode(overlapping_blocks))
            .join(self.slots, ["source_no", "block"])
            .filter(span_start < span_end)
            .withColumn(
                "span",
                F.struct(
                    (span_start - offset).alias("start"),
                    (span_end - offset).alias("end"),
                ),
            )
            .select(
                "shard",
                "slot",
                "source_no",
                "source",
                "epoch",
                "key",
                "offset",
                "size",
                "span",
            )
        )

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source`` for each input row.

        ``taken`` is the number of words sampled, including repeats.
        """
        join_keys = ["source_no", "offset", "size", "key"]
        sampled_counts = (
            self.pieces().groupBy(join_keys).agg(_count_span_words().alias("taken"))
        )
        return self.layout.join(sampled_counts, join_keys, "left").select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the mix in the input schema, with one row for each epoch in which a document is sampled.

        Fully sampled documents keep their text. Those that overlap unsampled blocks keep only the sampled words.
        """
        spans = F.when(
            _count_span_words() < F.col("size"), F.sort_array(F.collect_list("span"))
        )
        sampled_docs = (
            self.pieces()
            .groupBy("key", "offset", "size", "epoch")
            .agg(spans.alias("spans"))
        )
        sampled_tokens = evaluate_once(
            split_words("row.text", WORD_WITH_WHITESPACE),
            lambda tokens: F.transform(
                "spans", lambda span: _slice_tokens(tokens, span)
            ),
        )
        text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(
            F.concat_ws("", F.flatten(sampled_tokens))
        )
        return unpack_rows(
            pack_rows(self.docs, "source").join(sampled_docs, "key"), text
        )

    def blocks(self) -> DataFrame:
        """Return the mix as training blocks: ``shard``, ``slot``, ``source``, ``doc_ids`` and ``tokens``."""
        assignments = self.pieces().groupBy("key", "source", "offset")
        assignments = assignments.agg(
            F.collect_list(F.struct("shard", "slot", "span")).alias("uses")
        )
        assignments_with_tokens = evaluate_once(
            split_words("row.text"),
            lambda tokens: F.transform(
                "uses",
                lambda assignment: assignment.withField(
                    "tokens", _slice_tokens(tokens, assignment["span"])
                ),
            ),
        )
        packed_docs = pack_rows(self.docs.select("doc_id", "text", "source"), "source")
        sorted_spans = F.sort_array(
            F.collect_list(F.struct("offset", "key.doc_id", "tokens"))
        )
        return (
            packed_docs.join(assignments, "key")
            .select("key", "source", "offset", F.inline(assignments_with_tokens))
            .groupBy("shard", "slot", "source")
            .agg(
                sorted_spans["doc_id"].alias("doc_ids"),
                F.flatten(sorted_spans["tokens"]).alias("tokens"),
            )
        )


def plan_mix(
    docs: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_epochs: int = 2,
    block_length: int = 2048,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``docs`` (``doc_id``, ``text``, ``source``) with ``budget`` times their total word count.

    The budget is split across sources by ``weight``, an expression over the ``source`` column. No source is read more
    than ``max_epochs`` times; any shortfall is redistributed by weight. Each source meets its target to the nearest
    word, and the plan depends on the rows and the seed but not on row order or partitioning.

    Null is treated as a separate source. Null or empty text has size 0 and is never sampled, nor is a source
    without a positive weight. Duplicate rows are counted separately, and an empty DataFrame gives an empty mix.
    """
    if budget < 0 or min(max_epochs, block_length, shard_blocks) < 1:
        raise ValueError(
            "budget must not be negative, and epochs, block length and shard size must be positive"
        )
    doc_sizes = materialize(
        docs.select(
            document_key("source"),
            "source",
            F.size(split_words("text")).cast("long").alias("size"),
        )
    )
    sources = materialize(
        _compute_source_targets(doc_sizes, weight, budget, max_epochs)
    )
    slot_counts = _allocate_shard_slots(sources, block_length, shard_blocks, seed)
    return MixPlan(
        docs,
        _assign_document_offsets(doc_sizes, sources, seed),
        _fill_slots(slot_counts, block_length, seed),
        block_length,
    )


def _count_span_words() -> Column:
    return F.sum(F.col("span.end") - F.col("span.start"))


def _slice_tokens(tokens: Column, span: Column) -> Column:
    """Return the span's tokens. Avoids ``slice``, which inside a lambda copies the whole document for every span."""
    return F.transform(F.sequence(span["start"], span["end"] - 1), lambda i: tokens[i])


def _exclusive_running_sum(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value


def _compute_source_targets(
    doc_sizes: DataFrame, weight: Column, budget: float, max_epochs: int
) -> DataFrame:
    """Compute target word counts by water-filling. The unpartitioned windows see only one row per source.

    Sources saturate in order of capacity per unit of weight. Assuming all earlier sources are saturated, each source
    gives a candidate level (words per unit of weight). Iterative redistribution converges to the largest candidate.
    """
    capacity = F.col("source_size") * float(max_epochs)
    source_weight = F.col("weight")
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(
        F.try_divide(capacity, source_weight).asc_nulls_last(), "source_no"
    )
    remaining_budget = budget * F.sum("source_size").over(
        global_window
    ) - _exclusive_running_sum(capacity, saturation_window)
    remaining_weight = F.sum(source_weight).over(
        global_window
    ) - _exclusive_running_sum(source_weight, saturation_window)
    level = F.coalesce(F.max("level").over(global_window), F.lit(0.0))
    return (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
        .withColumn("source_no", F.row_number().over(Window.orderBy("source")))
        .withColumn(
            "level",
            F.when(source_weight > 0, F.try_divide(remaining_budget, remaining_weight)),
        )
        .select(
            "source",
            "source_no",
            "source_size",
            F.least(capacity, level * source_weight).alias("target"),
        )
    )


@stored_result
def _assign_document_offsets(
    doc_sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Assign contiguous word offsets to each source's documents in hash order.

    Documents are bucketed by the hash's leading bits and summed per bucket, so a skewed source spans all partitions.
    """
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct("source").alias("origin")
    sort_hash = F.xxhash64(F.lit(seed), "key")
    bucket = F.shiftright(
        sort_hash, 64 - get_shuffle_partitions(doc_sizes).bit_length()
    )
    docs = doc_sizes.select(
        "key", "size", source_key, sort_hash.alias("order"), bucket.alias("strip")
    )
    bucket_offsets = (
        docs.groupBy("origin", "strip")
        .agg(F.sum("size").alias("strip_size"))
        .withColumn(
            "strip_offset",
            _exclusive_running_sum(
                F.col("strip_size"), Window.partitionBy("origin").orderBy("strip")
            ),
        )
        .join(sources.select(source_key, "*"), "origin")
    )
    offset_in_bucket = _exclusive_running_sum(
        F.col("size"), Window.partitionBy("origin", "strip").orderBy("order", "key")
    )
    offset = (F.col("strip_offset") + offset_in_bucket).alias("offset")
    return docs.join(bucket_offsets, ["origin", "strip"]).select(
        "key", "size", *sources.columns, offset
    )


def _allocate_shard_slots(
    sources: DataFrame, block_length: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Compute the number of slots (``n_slots``) each source fills in each ``shard``.

    The counts are multinomial, conditioned on every source's total: slots sample without replacement from a pool with
    one entry (``ticket``) per required block. Unconditioned sampling would miss the targets and exceed the epoch limit.
    """
    source_size = F.col("source_size")
    quota = F.col("quota")
    n_draws = F.col("n_tickets")
    blocks_per_epoch = integer_divide(source_size + block_length - 1, block_length)
    source_quotas = (
        sources.withColumn("quota", F.round("target").cast("long"))
        .filter(quota > 0)
        .withColumn(
            "n_tickets",
            integer_divide(quota, source_size) * blocks_per_epoch
            + F.ceil(quota % source_size / block_length),
        )
        .withColumn(
            "first_ticket", _exclusive_running_sum(n_draws, Window.orderBy("source_no"))
        )
        .withColumn("all_tickets", F.sum(n_draws).over(Window.partitionBy()))
    )
    draws = (
        source_quotas.withColumn(
            "start", F.explode(F.sequence(F.lit(0), n_draws - 1, F.lit(DRAWS_PER_ROW)))
        )
        .repartition(get_shuffle_partitions(sources), "source_no", "start")
        .withColumn(
            "ticket",
            F.explode(
                F.sequence(
                    "start", F.least(F.col("start") + DRAWS_PER_ROW, n_draws) - 1
                )
            ),
        )
    )
    global_slot = permute_index(
        F.col("first_ticket") + F.col("ticket"), F.col("all_tickets"), F.lit(seed)
    )
    return (
        draws.withColumn("shard", integer_divide(global_slot, shard_blocks))
        .groupBy("source_no", "source_size", "quota", "shard")
        .agg(F.count("*").alias("n_slots"))
    )


@stored_result
def _fill_slots(slot_counts: DataFrame, block_length: int, seed: int) -> DataFrame:
    """Number each source's draws across shards, and map them to blocks through per-epoch permutations.

    A source's partial block comes last in each epoch, and its final draw is truncated to the quota. A separate
    permutation interleaves the sources within a shard.
    """
    source_size = F.col("source_size")
    n_slots = F.col("n_slots")
    index_in_epoch = F.col("turn")
    n_blocks = integer_divide(source_size + block_length - 1, block_length)
    n_full_blocks = integer_divide(source_size, block_length)
    draw_index = F.col("first_draw") + F.col("nth")
    permuted_block = permute_index(
        index_in_epoch, n_full_blocks, F.xxhash64(F.lit(seed), "source_no", "epoch")
    )
    slot = permute_index(
        F.col("first_slot") + F.col("nth"),
        F.col("shard_size"),
        F.xxhash64(F.lit(seed), "shard"),
    )
    remaining_words = (
        F.least(source_size, F.col("quota") - F.col("epoch") * source_size)
        - index_in_epoch * block_length
    )
    return (
        slot_counts.withColumn(
            "first_draw",
            _exclusive_running_sum(
                n_slots, Window.partitionBy("source_no").orderBy("shard")
            ),
        )
        .repartition(get_shuffle_partitions(slot_counts), "shard")
        .withColumn(
            "first_slot",
            _exclusive_running_sum(
                n_slots, Window.partitionBy("shard").orderBy("source_no")
            ),
        )
        .withColumn("shard_size", F.sum(n_slots).over(Window.partitionBy("shard")))
        .withColumn("nth", F.explode(F.sequence(F.lit(0), n_slots - 1)))
        .withColumns(
            {
                "epoch": integer_divide(draw_index, n_blocks),
                "turn": draw_index % n_blocks,
            }
        )
        .select(
            "shard",
            slot.alias("slot"),
            "source_no",
            "epoch",
            F.when(index_in_epoch < n_full_blocks, permuted_block)
            .otherwise(index_in_epoch)
            .alias("block"),
            F.least(remaining_words, F.lit(block_length)).alias("n_words"),
        )
    )
