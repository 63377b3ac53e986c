"""Mix sources to target weights with a low-discrepancy schedule, using built-in Spark functions.

Each source is shuffled once per epoch into a stream of words, which is truncated at the source's
target and split into fixed-size blocks. The mix is a sequence of slots, one per block. Slot ``i``
is assigned to the source whose cumulative weight interval contains the golden-ratio point
``i / phi mod 1``, and a source's k-th slot gets its k-th block. This keeps every contiguous range
of the mix, not just the total, within a few blocks of the target weights.

The points are rounded to a lattice with one point per slot, so each source gets its exact block
count. Sources, slots and documents are all ranked over range partitions, so none of these tables,
and no single source, has to fit in one task.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillcast.errors import ConfigurationError
from tillcast.frames import column, require_columns
from tillcast.llm.columns import NON_SPACE, SPACE, unused_name, with_text
from tillcast.llm.runtime import stored
from tillcast.operators.ranking import number_rows, with_running_totals
from tillcast.session import materialize

_GOLDEN_SECTION = (math.sqrt(5) - 1) / 2
_STEP_CANDIDATES = 64
# Points are matched to sources with an equi-join on cells of this many lattice points.
_CELL_POINTS = 64
_ZONE_POINTS = _CELL_POINTS << 12


@dataclass(frozen=True)
class MixSettings:
    """Settings that control how many words are sampled from each source.

    ``weights`` maps sources to weights, and unlisted sources get weight 0. If it is a sequence, the
    weights are assigned cyclically to the sources in code point order, nulls last. The total word
    budget, ``budget`` times the corpus size, is allocated by weight. Each source is capped at
    ``max_epochs`` passes, and any shortfall is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1.0,)
    budget: float = 1.0
    max_epochs: int = 1
    block_words: int = 1024
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or not all(
            0 <= value < math.inf for value in (*weights, self.budget)
        ):
            raise ConfigurationError(
                "A mix needs weights and a budget, finite and not negative"
            )
        if self.max_epochs < 1 or self.block_words < 1:
            raise ConfigurationError(
                "A mix needs at least one epoch, and one word per block"
            )


@dataclass(frozen=True)
class MixPlan:
    """The training schedule and per-document summary of a mix.

    ``schedule`` defines the training order. Each row places ``words`` words of ``doc_id``, starting
    at ``first_word``, at ``slot_offset`` in ``slot``, and records their ``epoch`` and ``source``.
    ``documents`` has one row per input row: ``doc_id``, ``size``, ``source_size``, ``target``,
    ``taken``, ``source``, and ``content``, a hash that distinguishes rows with the same id.
    """

    schedule: DataFrame
    documents: DataFrame


def plan_mix(documents: DataFrame, settings: MixSettings) -> MixPlan:
    """Build a deterministic plan that samples each source's rounded target word count.

    A null source is treated as a separate source. Null or wordless texts have size 0 and are never
    sampled. Rows with null or duplicate ids are included, and long texts can span multiple blocks.
    Other columns are ignored, and empty input gives an empty mix.
    """
    require_columns(documents, ["doc_id", "text", "source"], "the documents")
    doc_sizes = documents.select(
        col("doc_id").cast("long"),
        # Wrap the source in a struct to make it a null-safe join key.
        struct(col("source").cast("string").alias("name")).alias("source"),
        zeroifnull(regexp_count("text", lit(f"{NON_SPACE}+")))
        .cast("long")
        .alias("size"),
        _content_hash().alias("content"),
        monotonically_increasing_id().alias("row"),
    )
    doc_sizes = stored(doc_sizes, "mix-sizes")
    targets = _compute_targets(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")), settings
    )
    slots = _slots(targets, settings)
    schedule = _split_into_blocks(doc_sizes, targets, settings).join(
        slots, ["source", "block"]
    )

    sampled_counts = schedule.groupBy("row").agg(F.sum("words").alias("taken"))
    summary = (
        doc_sizes.join(targets, "source")
        .join(sampled_counts, "row", "left")
        .fillna(0, ["taken"])
    )
    source = col("source.name").alias("source")
    return MixPlan(
        schedule.select(
            "slot", "slot_offset", "doc_id", "first_word", "words", "epoch", source
        ),
        summary.select(
            "doc_id", "size", "source_size", "target", "taken", source, "content"
        ),
    )


def mix_documents(documents: DataFrame, settings: MixSettings) -> DataFrame:
    """Return the mix as rows of ``documents``, with one row each time a document is sampled.

    Unsampled documents are omitted. The document at which a source reaches its target is truncated
    after its last sampled word. Sampled word counts are averaged across identical rows.
    """
    plan_col = unused_name(documents, "plan")
    remaining_col = unused_name(documents, "part")
    allocations = (
        plan_mix(documents, settings)
        .documents.groupBy("doc_id", "content", "size")
        .agg(F.round(avg("taken")).cast("long").alias("taken"))
        .filter("taken > 0")
        .select(struct("doc_id", "content", "size", "taken").alias(plan_col))
    )
    size = col(plan_col)["size"]
    sampled_count = col(plan_col)["taken"]
    join_condition = col("doc_id").eqNullSafe(col(plan_col)["doc_id"]) & (
        _content_hash() == col(plan_col)["content"]
    )
    remaining_words = explode(sequence(sampled_count, lit(1), -size))
    sampled_docs = documents.join(allocations, join_condition).withColumn(
        remaining_col, remaining_words
    )
    words = split("text", f"(?<={NON_SPACE})(?={SPACE})")
    truncated_text = array_join(F.slice(words, 1, col(remaining_col).cast("int")), "")
    text = when(col(remaining_col) < size, truncated_text).otherwise(col("text"))
    return with_text(sampled_docs, text).select(*map(column, documents.columns))


def golden_step(n_slots: int) -> int:
    """Return a step near ``n_slots / phi`` whose multiples cover all points mod ``n_slots`` evenly.

    The step must be coprime to ``n_slots``. Smaller terms in the continued fraction of their ratio
    give lower discrepancy; for the golden ratio itself, every term is 1.
    """

    def discrepancy_score(step: int) -> float:
        quotient_sum, dividend = 0, n_slots
        while step:
            quotient_sum, dividend, step = (
                quotient_sum + dividend // step,
                step,
                dividend % step,
            )
        return quotient_sum if dividend == 1 else math.inf

    ideal = round(n_slots * _GOLDEN_SECTION)
    candidates = range(max(1, ideal - _STEP_CANDIDATES), ideal + _STEP_CANDIDATES)
    return min(
        candidates, key=lambda step: (discrepancy_score(step), abs(step - ideal))
    )


def _content_hash() -> Column:
    source = col("source").cast("string")
    text = col("text").cast("string")
    return xxhash64(source.isNull(), source, text)


def _div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _assign_weights(sources: DataFrame, settings: MixSettings) -> DataFrame:
    name = col("source.name")
    if isinstance(settings.weights, Mapping):
        source_weights = settings.weights.items()
        cases = [
            when(name.eqNullSafe(source), float(weight))
            for source, weight in source_weights
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    weight_cycle = lit([float(weight) for weight in settings.weights])
    weight = weight_cycle[((col("position") - 1) % len(settings.weights)).cast("int")]
    numbered = number_rows(sources, name.asc_nulls_last()).rows
    return numbered.withColumn("weight", weight).drop("position")


def _compute_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Return ``source_size``, ``target`` and ``quota`` (the rounded target) for each source.

    Uses water-filling: sources reach their epoch cap in order of size / weight. For each source,
    assume all earlier ones are capped and divide the remaining budget by the remaining weight. The
    maximum of these ratios is the actual allocation per unit of weight.
    """
    weighted = _assign_weights(sources, settings)
    size = col("source_size")
    weight = col("weight")
    corpus_size = weighted.agg(F.sum(size)).first()[0] or 0
    reverse_saturation_order = struct((-size / weight).alias("room"), "source")
    totals = with_running_totals(
        weighted.filter(weight > 0).withColumns(
            {"all": lit(0), "order": reverse_saturation_order}
        ),
        "all",
        "order",
        ["source_size", "weight"],
    )
    capped_words = (
        col("source_size_total") - col("source_size_so_far")
    ) * settings.max_epochs
    words_per_weight = totals.agg(
        F.max((settings.budget * corpus_size - capped_words) / col("weight_so_far"))
    ).first()[0]
    target = least(
        (size * settings.max_epochs).cast("double"), weight * (words_per_weight or 0.0)
    )
    quota = F.round(target).cast("long")
    return materialize(
        weighted.withColumns({"target": target, "quota": quota}).drop("weight")
    )


def _slots(targets: DataFrame, settings: MixSettings) -> DataFrame:
    """Return each ``slot`` with its ``source`` and zero-based ``block`` index in that source."""
    n_blocks = _div(
        col("quota") + settings.block_words - 1, settings.block_words
    ).alias("blocks")
    block_counts = targets.filter("quota > 0").select(
        "source", n_blocks, lit(0).alias("all")
    )
    n_slots = block_counts.agg(F.sum("blocks")).first()[0] or 0
    low = col("blocks_so_far") - col("blocks")
    high = col("blocks_so_far") - 1
    intervals = with_running_totals(block_counts, "all", "source", ["blocks"]).select(
        "source",
        low.alias("low"),
        high.alias("high"),
        explode(sequence(_div(low, _ZONE_POINTS), _div(high, _ZONE_POINTS))).alias(
            "zone"
        ),
    )
    # Explode cells per zone so that a large source is spread across many tasks.
    zone_start = col("zone") * _ZONE_POINTS
    zone_cells = sequence(
        _div(greatest("low", zone_start), _CELL_POINTS),
        _div(least("high", zone_start + _ZONE_POINTS - 1), _CELL_POINTS),
    )
    cells = intervals.repartition("source", "zone").withColumn(
        "cell", explode(zone_cells)
    )

    point = (
        col("slot").cast("decimal(18)") * golden_step(n_slots) % max(n_slots, 1)
    ).cast("long")
    points = targets.sparkSession.range(n_slots).toDF("slot").withColumn("point", point)
    assigned = (
        points.withColumn("cell", _div(col("point"), _CELL_POINTS))
        .join(cells, "cell")
        .filter("point BETWEEN low AND high")
        .select("slot", "source", lit(1).alias("slots"))
    )
    ranked = with_running_totals(assigned, "source", "slot", ["slots"])
    return ranked.select("slot", "source", (col("slots_so_far") - 1).alias("block"))


def _split_into_blocks(
    doc_sizes: DataFrame, targets: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return the document segments in each ``block`` of each source's shuffled word stream."""
    epochs = explode(sequence(lit(0), lit(settings.max_epochs - 1)))
    random_key = xxhash64(lit(settings.seed), "epoch", "doc_id", "content").alias(
        "draw"
    )
    doc_epochs = (
        doc_sizes.filter("size > 0")
        .join(targets.select("source", "source_size", "quota"), "source")
        .withColumn("epoch", epochs)
        .filter(col("epoch") * col("source_size") < col("quota"))
        .withColumn("order", struct("epoch", random_key, "doc_id", "row"))
        .drop("content", "source_size")
    )
    doc_start = col("size_so_far") - col("size")
    doc_end = least("size_so_far", "quota")
    blocks = sequence(
        _div(doc_start, settings.block_words), _div(doc_end - 1, settings.block_words)
    )
    block_start = col("block") * settings.block_words
    segment_start = greatest(doc_start, block_start)
    return (
        with_running_totals(doc_epochs, "source", "order", ["size"])
        .filter(doc_start < doc_end)
        .withColumn("block", explode(blocks))
        .select(
            "source",
            "block",
            "row",
            "doc_id",
            "epoch",
            (segment_start - block_start).alias("slot_offset"),
            (segment_start - doc_start).alias("first_word"),
            (least(doc_end, block_start + settings.block_words) - segment_start).alias(
                "words"
            ),
        )
    )
