"""Near-duplicate detection with MinHash and an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree is the corpus sorted by a *label*: a slice of the signature that starts at a different
offset per tree. Similar documents share long prefixes, so they sort close together in some tree.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each representative is compared with its longest-common-prefix neighbours. This connects a group
   of near duplicates of any size with only a few comparisons per member.
3. A *region*, the bucket of labels sharing a prefix, may still contain several components. Its
   prefix depth adapts to its size. All of its cross-component pairs are screened by signature, in
   tiles of bounded size, and the candidates are verified on their full shingle sets. Each tile
   returns only spanning edges, so no step materializes all pairs in a group.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from tillcast.errors import ConfigurationError
from tillcast.frames import column, union_all
from tillcast.llm.arrays import batch_chunks, byte_view
from tillcast.llm.columns import ids_and_texts, unused_name
from tillcast.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    spanning_edges,
    with_component,
)
from tillcast.llm.runtime import (
    Batches,
    broadcast_if_small,
    prepare_skew_join_lookup,
    map_batches,
    stored,
)
from tillcast.llm.shingles import (
    pairwise_intersection_sizes,
    shingle_sets,
    minhash_signature,
)
from tillcast.session import materialize

# Screening rejects pairs whose signature agreement is this many standard deviations too low.
_SCREEN_DEVIATIONS = 5
_SCREEN_BATCH_SIZE = 8
# When sizing text tiles, a document counts as one extra row per this many shingles.
_SHINGLES_PER_ROW = 1000


@dataclass(frozen=True)
class LshForestSettings:
    """Similarity threshold and LSH forest parameters for near-duplicate detection.

    A pair with similarity s shares a region of depth d in at least one tree with probability
    1 - (1 - s^d)^trees. At ``min_depth`` that is 0.99995 for s = 0.8 and 0.9999996 for s = 0.85.
    A region is split, by extending its prefix ``min_depth`` digits at a time, only while it has
    more than ``crowd`` documents outside its largest component. At ``max_depth`` it is searched
    regardless of size.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    trees: int = 25
    min_depth: int = 5
    max_depth: int = 15
    neighbours: int = 2
    crowd: int = 4096
    block_rows: int = 512

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ConfigurationError(
                "The similarity threshold must lie above 0 and at most at 1"
            )
        if not (
            0 < self.trees <= 256
            and 0 < self.min_depth <= self.max_depth <= self.digits
        ):
            raise ConfigurationError(
                "A forest has 1 to 256 trees, no deeper than its signatures"
            )

    @property
    def digits(self) -> int:
        """The signature length, chosen so that the trees' shortest prefixes do not overlap."""
        return self.trees * self.min_depth

    @property
    def least_agreement(self) -> int:
        """The minimum number of matching signature digits to qualify for an exact comparison."""
        stddev = math.sqrt(self.digits * self.threshold * (1 - self.threshold))
        return math.floor(self.digits * self.threshold - _SCREEN_DEVIATIONS * stddev)

    def links(
        self, intersection_sizes: np.ndarray, size_sums: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair of shingle sets meets the Jaccard similarity threshold."""
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        return (
            intersection_sizes * threshold.denominator
            >= (size_sums - intersection_sizes) * threshold.numerator
        )


def find_near_duplicate_groups(
    documents: DataFrame, forest: LshForestSettings = LshForestSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Two documents share an edge if the Jaccard similarity of their full shingle sets meets the
    threshold. ``component_id`` is the smallest id in the connected component, and that document is
    kept.

    Null or wordless texts never match. Neither do rows with a null id, which get a null component
    and are kept. Rows with the same id share a component. Texts are never truncated, other columns
    are ignored, and empty input gives an empty result.
    """
    texts = ids_and_texts(documents)
    schema = "doc_id long, n_shingles long, fingerprint binary, signature binary"
    sketches = stored(
        map_batches(texts, partial(_compute_signatures, forest), schema),
        "minhash-sketches",
    )
    representatives = stored(
        sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("fingerprint", "signature", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id")),
        "minhash-representatives",
    )
    entries = _build_trees(representatives, forest)
    components = connected_components(
        _neighbour_links(entries, representatives, texts, forest)
    )
    components = _search_regions(entries, components, representatives, texts, forest)

    assignments = with_component(representatives, components, "doc_id", "component_id")
    component = when(col("doc_id").isNotNull(), coalesce("component_id", "doc_id"))
    return (
        sketches.join(
            assignments.select("fingerprint", "component_id"), "fingerprint", "left"
        )
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))
    )


def drop_near_duplicates(
    documents: DataFrame, forest: LshForestSettings = LshForestSettings()
) -> DataFrame:
    """Return the documents kept by ``find_near_duplicate_groups``, with all their columns.

    Rows that share a kept id are deduplicated to the one whose text sorts first. All rows with a
    null id are retained.
    """
    duplicate_ids = (
        find_near_duplicate_groups(documents, forest)
        .filter("NOT kept")
        .select("doc_id")
    )
    row_number_col = unused_name(documents, "copy")
    dedup_window = Window.partitionBy("doc_id").orderBy(asc_nulls_last("text"))
    return (
        documents.filter("doc_id IS NOT NULL")
        .join(duplicate_ids, "doc_id", "left_anti")
        .withColumn(row_number_col, row_number().over(dedup_window))
        .filter(col(row_number_col) == 1)
        .select(*map(column, documents.columns))
        .union(documents.filter("doc_id IS NULL"))
    )


def _compute_signatures(forest: LshForestSettings, batches: Batches) -> Batches:
    for chunk in batch_chunks(batches):
        doc_shingles = shingle_sets(chunk["text"], forest.shingle_words)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": [len(shingles) for shingles in doc_shingles],
                "fingerprint": [
                    xxhash.xxh3_128_digest(shingles) for shingles in doc_shingles
                ],
                "signature": [
                    minhash_signature(shingles, forest.digits)
                    for shingles in doc_shingles
                ],
            }
        )


def _digit_matrix(values: pa.Array) -> np.ndarray:
    return byte_view(values)[0].reshape(len(values), -1)


def _build_trees(representatives: DataFrame, forest: LshForestSettings) -> DataFrame:
    """Build all trees in a single sort and prune entries in singleton regions."""
    cyclic_signatures = representatives.select(
        "doc_id", concat("signature", "signature").alias("digits")
    )
    starts = range(1, forest.digits + 1, forest.min_depth)
    labels = [
        concat(lit(bytes([tree])), substring("digits", start, forest.max_depth))
        for tree, start in enumerate(starts)
    ]
    # The hash tiebreaker spreads equal labels across tasks and varies their neighbours per tree.
    trees = cyclic_signatures.select(
        "doc_id", explode(array(*labels)).alias("label")
    ).orderBy("label", xxhash64("label", "doc_id"))
    schema = "doc_id long, label binary, neighbour long, depth long"
    return stored(
        map_batches(trees, partial(_scan_tree, forest), schema), "minhash-forest"
    )


def _scan_tree(forest: LshForestSettings, batches: Batches) -> Batches:
    for batch in filter(len, batches):
        labels = _digit_matrix(batch["label"])
        ids = batch["doc_id"].to_numpy()
        # The first byte is the tree index, so labels from different trees have a depth of -1.
        prefix_lengths = (
            np.logical_and.accumulate(labels[1:] == labels[:-1], axis=1).sum(axis=1) - 1
        )
        prev_depth = np.append(-1, prefix_lengths)
        next_depth = np.append(prefix_lengths, -1)
        depth = np.maximum(prev_depth, next_depth)
        neighbour = np.where(
            prev_depth >= next_depth, np.roll(ids, 1), np.roll(ids, -1)
        )
        is_candidate = depth >= forest.min_depth
        # Always keep the first and last rows, as their regions may continue in another batch.
        is_candidate[[0, -1]] = True
        with_neighbour = batch.append_column("neighbour", pa.array(neighbour))
        yield with_neighbour.append_column("depth", pa.array(depth)).filter(
            is_candidate
        )


def _neighbour_links(
    entries: DataFrame,
    representatives: DataFrame,
    texts: DataFrame,
    forest: LshForestSettings,
) -> DataFrame:
    """Return verified edges between documents and their longest-common-prefix neighbours."""
    deepest_first = sort_array(
        collect_list(struct("depth", "label", "neighbour")), asc=False
    )
    nearest = F.slice(array_distinct(deepest_first["neighbour"]), 1, forest.neighbours)
    pairs = (
        entries.filter(col("depth") >= forest.min_depth)
        .groupBy("doc_id")
        .agg(nearest.alias("nearest"))
        .select("doc_id", explode("nearest").alias("other"))
        .select(least("doc_id", "other"), greatest("doc_id", "other"))
        .toDF("left", "right")
        .distinct()
    )
    signature_pairs = _join_pair_values(
        pairs, representatives.select("doc_id", "signature")
    )
    candidate_pairs = materialize(
        map_batches(signature_pairs, partial(_screen_pairs, forest), EDGE_SCHEMA)
    )
    candidate_ids = candidate_pairs.select(
        explode(array("left", "right")).alias("doc_id")
    )
    candidate_texts = texts.join(
        broadcast_if_small(candidate_ids), "doc_id", "left_semi"
    )
    verify = partial(_verify_pairs, forest)
    return map_batches(
        _join_pair_values(candidate_pairs, candidate_texts), verify, EDGE_SCHEMA
    )


def _join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Join ``values`` to both sides of each pair, renaming the right-side value to ``other``."""
    with_left = pairs.join(values.toDF("left", values.columns[1]), "left")
    return with_left.join(values.toDF("right", "other"), "right")


def _screen_pairs(forest: LshForestSettings, batches: Batches) -> Batches:
    for batch in filter(len, batches):
        matches = _digit_matrix(batch["signature"]) == _digit_matrix(batch["other"])
        yield batch.select(["left", "right"]).filter(
            matches.sum(axis=1) >= forest.least_agreement
        )


def _verify_pairs(forest: LshForestSettings, batches: Batches) -> Batches:
    for chunk in batch_chunks(batches):
        sides = [
            shingle_sets(chunk[side], forest.shingle_words)
            for side in ("text", "other")
        ]
        intersection_sizes = np.array(
            [len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(*sides)]
        )
        size_sums = np.array([len(a) + len(b) for a, b in zip(*sides)])
        yield chunk.select(["left", "right"]).filter(
            forest.links(intersection_sizes, size_sums)
        )


def _search_regions(
    entries: DataFrame,
    components: DataFrame,
    representatives: DataFrame,
    texts: DataFrame,
    forest: LshForestSettings,
) -> DataFrame:
    """Merge ``components`` using edges within regions that the neighbour pass missed."""
    members = with_component(
        entries.select("doc_id", "label"), components, "doc_id", "component"
    )
    tiles = _assign_tiles(
        _find_unresolved_regions(members, forest).withColumn("rows", lit(1)), forest
    )
    signatures = representatives.select("doc_id", "signature")
    candidate_edges = _link_in_tiles(tiles, signatures, partial(_screen_tile, forest))
    # A cluster is a set of components connected by pairs that passed signature screening.
    clusters = connected_components(candidate_edges)
    if clusters.isEmpty():
        return components

    cluster_roots = clusters.select("component", "component").distinct()
    candidates = (
        with_component(representatives, components, "doc_id", "component")
        .join(clusters.union(cluster_roots).toDF("component", "group"), "component")
        .withColumn("rows", 1 + floor(col("n_shingles") / _SHINGLES_PER_ROW))
        .select("group", "doc_id", "component", "rows")
    )
    candidates = materialize(candidates)
    candidate_texts = texts.join(
        broadcast_if_small(candidates.select("doc_id")), "doc_id", "left_semi"
    )
    edges = _link_in_tiles(
        _assign_tiles(candidates, forest),
        candidate_texts,
        partial(_verify_tile, forest),
    )
    return connected_components(edges.union(components))


def _find_unresolved_regions(
    members: DataFrame, forest: LshForestSettings
) -> DataFrame:
    """Return ``group``, ``doc_id`` and ``component`` for regions with multiple components."""
    regions = []
    for depth in [
        *range(forest.min_depth, forest.max_depth, forest.min_depth),
        forest.max_depth,
    ]:
        members = members.withColumn(
            "group", xxhash64(substring("label", 1, 1 + depth))
        )
        sizes = (
            members.groupBy("group", "component")
            .count()
            .groupBy("group")
            .agg((F.sum("count") - F.max("count")).alias("others"))
        )
        members = materialize(
            members.join(prepare_skew_join_lookup(sizes.filter("others > 0")), "group")
        )
        should_split = (col("others") > forest.crowd) & lit(depth < forest.max_depth)
        regions.append(
            members.filter(~should_split).select("group", "doc_id", "component")
        )
        members = members.filter(should_split).drop("others")
        if members.isEmpty():
            break
    return union_all(regions)


def _assign_tiles(members: DataFrame, forest: LshForestSettings) -> DataFrame:
    """Assign each group's members to tiles so that every cross-component pair shares a tile.

    A tile is a pair of blocks. The largest component gets dedicated blocks that are never paired
    with each other, so the cost is linear for a huge group of duplicates with a few outliers.
    """

    def count_blocks(row_count: Column) -> Column:
        return ceil(row_count / forest.block_rows)

    layouts = (
        members.groupBy("group", "component")
        .agg(F.sum("rows").alias("rows"))
        .groupBy("group")
        .agg(
            F.max(struct("rows", "component"))["component"].alias("largest"),
            count_blocks(F.max("rows")).alias("own"),
            count_blocks(F.sum("rows") - F.max("rows")).alias("mixed"),
        )
    )
    n_dedicated = col("own")
    n_mixed = col("mixed")
    doc_hash = xxhash64("doc_id")
    in_largest = col("component") == col("largest")
    block = when(in_largest, n_mixed + pmod(doc_hash, n_dedicated)).otherwise(
        pmod(doc_hash, n_mixed)
    )
    paired_blocks = sequence(
        lit(0), when(in_largest, n_mixed).otherwise(n_mixed + n_dedicated) - 1
    )
    tile = xxhash64("group", least("block", "partner"), greatest("block", "partner"))
    return (
        members.join(prepare_skew_join_lookup(layouts), "group")
        .select("*", block.alias("block"), explode(paired_blocks).alias("partner"))
        .filter("block != partner")
        .select(tile.alias("tile"), "doc_id", "component")
    )


def _link_in_tiles(
    tiles: DataFrame, values: DataFrame, compare: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return spanning edges between components, using ``compare`` for each tile's match matrix."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        components = tile["component"].to_numpy()
        is_linked = compare(tile["value"].combine_chunks()) & (
            components[:, None] < components
        )
        left, right = np.nonzero(is_linked)
        return pa.table(spanning_edges(components[left], components[right]))

    tile_values = tiles.join(values.toDF("doc_id", "value"), "doc_id")
    # Tiles vary in size, so use range partitioning to balance row counts across tasks.
    return (
        tile_values.repartitionByRange("tile")
        .groupBy("tile")
        .applyInArrow(find_tile_edges, EDGE_SCHEMA)
    )


def _screen_tile(forest: LshForestSettings, signatures: pa.Array) -> np.ndarray:
    digits = _digit_matrix(signatures).T.copy()
    count_dtype = np.min_scalar_type(forest.digits)
    match_counts = [
        (chunk[:, :, None] == digits[:, None])
        .view(np.uint8)
        .sum(axis=0, dtype=count_dtype)
        for chunk in np.array_split(
            digits, math.ceil(len(signatures) / _SCREEN_BATCH_SIZE), axis=1
        )
    ]
    return np.concatenate(match_counts) >= forest.least_agreement


def _verify_tile(forest: LshForestSettings, texts: pa.Array) -> np.ndarray:
    doc_shingles = shingle_sets(texts, forest.shingle_words)
    sizes = np.array([len(shingles) for shingles in doc_shingles])
    return forest.links(
        pairwise_intersection_sizes(doc_shingles), sizes[:, None] + sizes
    )
