"""Near-duplicate embedding detection by cosine similarity, using an inverted multi-index.

Identical vectors are deduplicated first. Each distinct vector is indexed in its nearest cell (its
home cell) and probes neighboring cells until the target recall is reached. Within each cell, query
vectors ("visitor" in column names) are compared exactly with indexed vectors ("resident") of the
same label, in tiles of bounded size. A tile returns a match count and one edge per vector, so a
large cluster of near-duplicates is spread across tasks and its pairs are never written out.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    exists,
    forall,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sha2,
    size,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tillcast.errors import ConfigurationError
from tillcast.frames import require_columns
from tillcast.llm.arrays import lengths_to_offsets, run_start_mask
from tillcast.llm.components import (
    connected_components,
    find_local_roots,
    with_component,
)
from tillcast.llm.multi_index import (
    MultiIndex,
    fit_multi_index,
    scaled_vectors,
    unit_vectors,
)
from tillcast.llm.runtime import prepare_skew_join_lookup, ship_package, stored

_CELL_KEYS = ["scope", "cell"]
_TILE_KEYS = [*_CELL_KEYS, "resident_block", "visitor_block"]
_SAMPLE_PER_CODEWORD = 8
_TRAVERSAL_BATCH_SIZE = 1024


@dataclass(frozen=True)
class SearchSettings:
    """Similarity threshold and index parameters for the near-duplicate search.

    ``recall`` is the target recall for pairs exactly at ``threshold``; more similar pairs have
    higher recall. The index is fitted on ``sample_size`` distinct vectors, and its grid is sized for
    ``cell_rows`` vectors of the largest label per cell. All vectors are then indexed and searched.
    """

    threshold: float = 0.93
    recall: float = 0.999
    sample_size: int = 16_384
    cell_rows: int = 128
    block_rows: int = 512

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall <= 1):
            raise ConfigurationError(
                "Threshold and recall must lie above 0 and at most at 1"
            )


def find_near_duplicate_vectors(
    embeddings: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two vectors with the same ``label`` and dimension match if their cosine similarity, in double
    precision, is at least the threshold. ``n_links`` counts a vector's direct matches.
    ``component_id`` is the smallest id in its connected component; the vector with that id is kept.

    A vector has no matches if it is null, empty or zero, contains a null or non-finite value, or
    has a null label or id; a null id also gives a null component. Duplicate rows count as separate
    vectors in the same component. Other columns are ignored, and empty input gives an empty result.
    """
    require_columns(embeddings, ["vec_id", "embedding", "label"], "the embeddings")
    is_float32 = (
        embeddings.schema["embedding"].dataType.simpleString() == "array<float>"
    )
    vectors = embeddings.select(
        col("vec_id").cast("long"),
        col("label").cast("string"),
        col("embedding").cast("array<float>" if is_float32 else "array<double>"),
    )
    distinct_vectors = stored(
        vectors.filter(_is_valid_vector())
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
        .withColumn("row", monotonically_increasing_id()),
        "distinct-vectors",
    )
    matches = _compare_tiles(
        _assign_tiles(_assign_probe_cells(distinct_vectors, settings), settings),
        distinct_vectors,
        settings,
    )
    components = connected_components(
        matches.select("node", "root").toDF("left", "right")
    )
    match_counts = matches.groupBy("row").agg(F.sum("links").alias("links"))
    results = with_component(
        distinct_vectors.join(match_counts, "row", "left"), components, "node", "root"
    )

    has_id = col("vec_id").isNotNull()
    n_links = zeroifnull(when(has_id, col("copies") - 1 + zeroifnull("links")))
    component_id = when(has_id, coalesce("root", "vec_id"))
    return (
        vectors.join(results, ["label", "embedding"], "left")
        .select("vec_id", n_links.alias("n_links"), component_id.alias("component_id"))
        .withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))
    )


def _is_valid_vector() -> Column:
    is_finite = forall(
        "embedding", lambda value: (F.abs(value) < math.inf).eqNullSafe(True)
    )
    has_id_and_label = col("vec_id").isNotNull() & col("label").isNotNull()
    return has_id_and_label & is_finite & exists("embedding", lambda value: value != 0)


def _fit_index(distinct_vectors: DataFrame, settings: SearchSettings) -> MultiIndex:
    max_label_count = (
        distinct_vectors.groupBy("label").count().agg(F.max("count")).first()[0]
    )
    if max_label_count is None:
        return MultiIndex(np.zeros((1, 1)), np.zeros((1, 1)))
    sample_df = (
        distinct_vectors.select("embedding")
        .orderBy(xxhash64("embedding"))
        .limit(settings.sample_size)
    )
    embeddings = sample_df.toArrow()["embedding"].combine_chunks()
    sample = unit_vectors(embeddings, int(embeddings.value_lengths().to_numpy().max()))
    target_codewords = math.ceil(math.sqrt(max_label_count / settings.cell_rows))
    num_codewords = max(2, min(target_codewords, len(sample) // _SAMPLE_PER_CODEWORD))
    return fit_multi_index(sample, num_codewords, settings.threshold, settings.recall)


def _assign_probe_cells(
    distinct_vectors: DataFrame, settings: SearchSettings
) -> DataFrame:
    """Return one row per vector and probed cell; ``is_home`` marks the cell it is indexed in."""
    spark = distinct_vectors.sparkSession
    ship_package(spark)
    # Small enough to broadcast: two codebooks, each with at most 1/8 as many rows as the sample.
    broadcast_index = spark.sparkContext.broadcast(
        _fit_index(distinct_vectors, settings)
    )

    def find_probe_cells(embeddings: pa.Array) -> pa.Array:
        starts = range(0, max(len(embeddings), 1), _TRAVERSAL_BATCH_SIZE)
        batches = (embeddings.slice(start, _TRAVERSAL_BATCH_SIZE) for start in starts)
        return pa.concat_arrays(
            [_cells_to_probe(broadcast_index.value, batch) for batch in batches]
        )

    vector_cells = distinct_vectors.select(
        "row",
        # Only vectors with the same label and dimension are compared.
        unhex(sha2(concat_ws(":", size("embedding"), "label"), 256)).alias("scope"),
        arrow_udf(find_probe_cells, "array<long>")("embedding").alias("cells"),
    )
    return (
        stored(vector_cells, "vector-cells")
        .select("row", "scope", posexplode("cells").alias("step", "cell"))
        .withColumn("is_home", col("step") == 0)
    )


def _cells_to_probe(index: MultiIndex, embeddings: pa.Array) -> pa.Array:
    rows, cells = index.traverse(unit_vectors(embeddings, index.dimensions))
    # Compare each pair only once, in the higher-numbered of its two home cells.
    should_probe = cells >= cells[run_start_mask(rows)][rows]
    offsets = lengths_to_offsets(
        np.bincount(rows[should_probe], minlength=len(embeddings))
    )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), cells[should_probe])


def _assign_tiles(probes: DataFrame, settings: SearchSettings) -> DataFrame:
    """Split each cell's indexed and query vectors into blocks, with one tile per block pair."""
    block_counts = probes.groupBy(*_CELL_KEYS).agg(
        ceil(count_if("is_home") / settings.block_rows).alias("resident"),
        ceil(count("*") / settings.block_rows).alias("visitor"),
    )

    def build_assignments(role: str, other_role: str) -> Column:
        def build_assignment(other_block: Column) -> Column:
            block_ids = {
                role: pmod(xxhash64("row"), col(role)),
                other_role: other_block,
            }
            return struct(
                block_ids["resident"].alias("resident_block"),
                block_ids["visitor"].alias("visitor_block"),
                lit(role == "resident").alias("is_resident"),
            )

        return transform(sequence(lit(0), col(other_role) - 1), build_assignment)

    query_tiles = build_assignments("visitor", "resident")
    indexed_tiles = build_assignments("resident", "visitor")
    assignments = when(col("is_home"), concat(query_tiles, indexed_tiles)).otherwise(
        query_tiles
    )
    nonempty_cell_probes = probes.join(
        prepare_skew_join_lookup(block_counts.filter("resident > 0")), _CELL_KEYS
    )
    return nonempty_cell_probes.select(
        "row", *_CELL_KEYS, "is_home", inline(assignments)
    )


def _compare_tiles(
    tiles: DataFrame, distinct_vectors: DataFrame, settings: SearchSettings
) -> DataFrame:
    """Return the match count (``links``) and local component ``root`` per tile and matched vector."""

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, settings.threshold)

    tile_vectors = tiles.join(distinct_vectors.drop("label"), "row")
    # Tile sizes vary, so use range partitioning to balance row counts across tasks.
    by_tile = tile_vectors.repartitionByRange(*_TILE_KEYS).groupBy(*_TILE_KEYS)
    schema = "row long, node long, root long, links long"
    return stored(by_tile.applyInArrow(compare, schema), "vector-links")


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    row_ids, nodes, copies, is_home, is_indexed = (
        tile[name].to_numpy()
        for name in ("row", "node", "copies", "is_home", "is_resident")
    )
    vectors = scaled_vectors(tile["embedding"].combine_chunks())
    norms = np.linalg.norm(vectors, axis=1)
    queries = np.flatnonzero(~is_indexed)
    indexed = np.flatnonzero(is_indexed)
    similarities = (
        vectors[queries] @ vectors[indexed].T / np.outer(norms[queries], norms[indexed])
    )
    # Vectors also probe their home cell, so count pairs within that cell in one direction only.
    is_candidate = ~is_home[queries, None] | (row_ids[queries, None] < row_ids[indexed])
    left, right = np.nonzero(is_candidate & (similarities >= threshold))
    left, right = queries[left], indexed[right]

    match_counts = np.bincount(left, copies[right], len(tile))
    match_counts += np.bincount(right, copies[left], len(tile))
    roots = nodes[find_local_roots(len(tile), left, right)]
    result = pa.table(
        {
            "row": row_ids,
            "node": nodes,
            "root": roots,
            "links": match_counts.astype(np.int64),
        }
    )
    return result.filter(match_counts > 0)
