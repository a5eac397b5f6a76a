"""Cluster near-duplicate documents using MinHash LSH, sequential Bayesian pruning and exact verification.

1. Exact duplicates are collapsed into one *node*, whose signature is split into LSH bands.
2. Band buckets with the same minimum node, their *anchor*, form a *neighbourhood*, so a pair that
   collides in many buckets is compared roughly once.
3. Neighbourhoods are compared in *tiles* of bounded size. The first pass uses only signatures to find
   nodes in a candidate pair. Text is joined for those nodes only, and the second pass verifies pairs on
   full shingle sets. Candidate pairs are never shuffled: a tile emits at most one edge per node.
4. A neighbourhood too large for one tile is first compared within blocks. Its remaining pairs are then
   covered by tiles containing a node outside its largest component, so a large cluster of mutual near
   duplicates takes linear work, and a candidate pair is skipped only if it is already connected.
5. Documents that share only boilerplate inflate a neighbourhood without producing edges. Where that
   would require too many tiles, shingles are counted first to prune nodes with too many unique ones.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from spotgrid.llm.batches import (
    list_array,
    release_memory,
    make_text_udf,
    rebatch_by_key,
)
from spotgrid.llm.corpus import DOCUMENT_KEY, document_key_columns, sanitised_text
from spotgrid.llm.minhash import HASH_BYTES, MinHashScheme
from spotgrid.llm.texts import concat_ranges
from spotgrid.plans.components import label_non_root_nodes
from spotgrid.plans.lookup import Lookup
from spotgrid.plans.work_tables import WorkTables, work_tables
from spotgrid.settings import get_shuffle_partitions
from spotgrid.workspace import make_unique_path, store

BLOCK_NODES = 256
# This many shingles count as one extra node when sizing blocks, which bounds the text per block.
_SHINGLES_PER_NODE = 4096
# With at least this many blocks in a neighbourhood, counting shingles is cheaper than comparing block pairs.
_MANY_BLOCKS_THRESHOLD = 32
_SKETCH_SLICE_BYTES = 512 * 1024
_ROWS_PER_BATCH = 512
# Bit flags: two nodes in a tile are compared if the bitwise OR of their sides is _BOTH_SIDES.
_ONE_SIDE, _OTHER_SIDE, _BOTH_SIDES = 1, 2, 3
_TILE_COLUMNS = [
    "tile",
    "side",
    "label",
    "bands",
    "n_shingles",
    "signature",
    *DOCUMENT_KEY,
]


def cluster_near_duplicates(
    docs: DataFrame,
    scheme: MinHashScheme = MinHashScheme(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the minimum id in the row's connected component, and the row with that id is
    ``kept``. Texts that are null or contain no words have no shingles and no edges. Duplicate rows get
    the same result. A null id is the minimum only if its component has no other id. ``block_nodes``
    controls the work per task and does not affect the result.
    """
    with work_tables(_compute_sketches(docs, scheme)) as tables:
        clusters = _assign_clusters(docs, scheme, block_nodes, tables).drop(
            *DOCUMENT_KEY
        )
        return store(clusters, make_unique_path(docs.sparkSession, "near-duplicates"))


def remove_near_duplicates(
    docs: DataFrame,
    scheme: MinHashScheme = MinHashScheme(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return the unmodified rows that ``cluster_near_duplicates`` keeps, deduplicated by id and text."""
    result_path = make_unique_path(docs.sparkSession, "near-duplicates")
    with work_tables(_compute_sketches(docs, scheme)) as tables:
        decisions = (
            _assign_clusters(docs, scheme, block_nodes, tables)
            .groupBy(*DOCUMENT_KEY, "kept")
            .count()
        )
        decisions = decisions.filter(~col("kept") | (col("count") > 1)).drop("count")
        duplicates = Lookup.stored(tables.compact(decisions), result_path)

    rows = docs.select(struct("*").alias("row"), *document_key_columns())
    unique_docs = duplicates.join(rows, DOCUMENT_KEY, "left_anti").select("row.*")
    kept_duplicates = Lookup(duplicates.table.filter("kept"))
    if kept_duplicates.is_empty:
        return unique_docs
    return unique_docs.union(
        kept_duplicates.join(rows, DOCUMENT_KEY, "left_semi")
        .dropDuplicates(DOCUMENT_KEY)
        .select("row.*")
    )


def _compute_sketches(docs: DataFrame, scheme: MinHashScheme) -> DataFrame:
    sketch_udf = make_text_udf(
        scheme.sketch,
        "struct<n_shingles: long, signature: binary>",
        _SKETCH_SLICE_BYTES,
    )
    sketches = docs.select(
        "doc_id", *document_key_columns(), sketch_udf(sanitised_text()).alias("sketch")
    )
    return sketches.select("doc_id", *DOCUMENT_KEY, "sketch.*")


def _assign_clusters(
    docs: DataFrame, scheme: MinHashScheme, block_nodes: int, tables: WorkTables
) -> DataFrame:
    sketches = tables.first
    distinct = sketches.filter(col("n_shingles") > 0).groupBy(
        "digest", "n_shingles", "signature"
    )
    distinct = distinct.agg(
        *(F.min(name).alias(name) for name in ("id_key", "doc_id")),
        count("*").alias("copies"),
    )
    nodes = tables.store(distinct.withColumn("node", monotonically_increasing_id()))

    components = _find_components(
        docs,
        scheme,
        tables,
        _build_lsh_neighbourhoods(nodes, scheme, tables),
        block_nodes,
    )

    labelled = _with_component_labels(
        nodes.select("node", "digest", "doc_id", "copies"), components
    )
    clusters = labelled.groupBy("label").agg(
        F.min("doc_id").alias("component_id"), F.sum("copies").alias("size")
    )
    clusters = tables.lookup(clusters.filter(col("size") > 1).drop("size"))
    cluster_by_digest = tables.lookup(
        clusters.join(labelled, ["label"]).select("digest", "component_id")
    )
    component_id = coalesce("component_id", "doc_id")
    return cluster_by_digest.join(
        sketches.drop("signature"), ["digest"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        col("doc_id").eqNullSafe(component_id).alias("kept"),
        *DOCUMENT_KEY,
    )


def _build_lsh_neighbourhoods(
    nodes: DataFrame, scheme: MinHashScheme, tables: WorkTables
) -> DataFrame:
    """Return one row per node and ``anchor`` of its shared buckets, with those buckets' ``bands`` as a bitmask."""
    band_bytes = scheme.hashes_per_band * HASH_BYTES
    bands = nodes.select(
        "node",
        "signature",
        explode(sequence(lit(0), lit(scheme.n_bands - 1))).alias("band"),
    )
    bucket = xxhash64(
        "band", substring("signature", col("band") * band_bytes + 1, band_bytes)
    )
    bands = bands.select("node", "band", bucket.alias("bucket"))
    buckets = bands.groupBy("bucket").agg(
        F.min("node").alias("anchor"), count("*").alias("size")
    )
    shared_buckets = tables.lookup(buckets.filter(col("size") > 1).drop("size"))

    band_mask = bit_or(expr("shiftleft(1L, band % 63)")).alias("bands")
    members = (
        shared_buckets.join(bands, ["bucket"])
        .repartition("node")
        .groupBy("node", "anchor")
        .agg(band_mask)
    )
    return tables.store(
        members.join(
            nodes.select("node", "n_shingles", "signature", *DOCUMENT_KEY), "node"
        )
    )


def _find_components(
    docs: DataFrame,
    scheme: MinHashScheme,
    tables: WorkTables,
    members: DataFrame,
    block_nodes: int,
) -> Lookup:
    """Return the ``component`` of every non-root ``node``, i.e. every node connected to a smaller one."""
    find_edges = partial(_verified_links, docs, scheme, tables)
    block_counts = members.groupBy("anchor").agg(
        _count_blocks(lit(True), block_nodes).alias("n_blocks")
    )
    oversized = tables.lookup(block_counts.filter(col("n_blocks") > 1))
    components = Lookup(
        label_non_root_nodes(
            tables.compact(find_edges(_build_intra_block_tiles(members, oversized)))
        )
    )
    if oversized.is_empty:
        return components

    candidates = _with_component_labels(
        oversized.join(members, ["anchor"], "left_semi"), components
    )
    if oversized.table.filter(col("n_blocks") >= _MANY_BLOCKS_THRESHOLD).count():
        candidates = _find_isolated_nodes(docs, scheme, tables, candidates).join(
            candidates, ["node"], "left_anti"
        )
    cross_edges = find_edges(
        _build_cross_component_tiles(candidates, block_nodes, tables)
    )
    cross_edges, n_cross_edges = tables.store_measured(cross_edges, count("*"))
    if not n_cross_edges:
        return components
    return Lookup(
        label_non_root_nodes(
            cross_edges.union(components.table.select("component", "node"))
        )
    )


def _find_isolated_nodes(
    docs: DataFrame, scheme: MinHashScheme, tables: WorkTables, nodes: DataFrame
) -> Lookup:
    """Return the ``nodes`` that share too few shingles with the others to reach the similarity threshold."""

    def compute_shingles(batch: pa.Array) -> pa.Array:
        shingles, offsets = scheme.shingle_sets(batch)
        return list_array(offsets, shingles.view(np.int64))

    shingle = explode_outer(
        make_text_udf(compute_shingles, "array<long>")("text")
    ).alias("shingle")
    shingles = _join_texts(
        docs, tables, nodes.select(*DOCUMENT_KEY, "node", "n_shingles")
    ).select("*", shingle)
    frequencies = shingles.groupBy("shingle").agg(
        count("*"), F.min("node"), F.min("n_shingles")
    )
    unique_counts = (
        frequencies.toDF("shingle", "n", "node", "size")
        .filter(col("n") == 1)
        .groupBy("node", "size")
        .count()
    )
    can_match = scheme.reaches_threshold(col("size") - col("count"), col("size"))
    return tables.lookup(unique_counts.filter(~can_match).select("node"))


def _join_texts(docs: DataFrame, tables: WorkTables, nodes: DataFrame) -> DataFrame:
    """Join ``nodes`` to their sanitised text, returning one row per node."""
    texts = tables.lookup(nodes.distinct()).join(
        docs.select(*document_key_columns(), "text"), DOCUMENT_KEY
    )
    return texts.withColumn("text", sanitised_text()).dropDuplicates(DOCUMENT_KEY)


def _with_component_labels(nodes: DataFrame, components: Lookup) -> DataFrame:
    return components.join(nodes, ["node"], "left").withColumn(
        "label", coalesce("component", "node")
    )


def _count_blocks(condition: Column, block_nodes: int) -> Column:
    weight = when(condition, col("n_shingles") + _SHINGLES_PER_NODE).otherwise(0)
    return ceil(F.sum(weight) / (block_nodes * _SHINGLES_PER_NODE))


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("anchor", "node"), n_blocks)


def _build_intra_block_tiles(members: DataFrame, oversized: Lookup) -> DataFrame:
    """Build one tile per block of each neighbourhood, replicating the anchor to every block to connect them."""
    n_blocks = coalesce("n_blocks", lit(1))
    anchor_blocks = when(col("node") == col("anchor"), sequence(lit(0), n_blocks - 1))
    assignments = oversized.join(members, ["anchor"], "left")
    assignments = assignments.withColumn(
        "block", explode(anchor_blocks.otherwise(array(_assign_block(n_blocks))))
    )
    tile_id = xxhash64("anchor", "block")
    return assignments.withColumns(
        {"tile": tile_id, "side": lit(_BOTH_SIDES), "label": col("node")}
    )


def _build_cross_component_tiles(
    members: DataFrame, block_nodes: int, tables: WorkTables
) -> DataFrame:
    """Build tiles pairing each block of nodes outside a neighbourhood's largest component with every block."""
    component_sizes = members.groupBy("anchor", "label").count()
    largest = tables.lookup(
        component_sizes.groupBy("anchor").agg(
            F.max(struct("count", "label"))["label"].alias("main")
        )
    )
    members = largest.join(members, ["anchor"])
    is_outside = col("label") != col("main")
    block_counts = members.groupBy("anchor").agg(
        _count_blocks(is_outside, block_nodes).alias("n_stray"),
        _count_blocks(~is_outside, block_nodes).alias("n_main"),
    )
    n_outside = col("n_stray")
    n_main = col("n_main")
    assignments = (
        tables.lookup(block_counts.filter(n_outside > 0))
        .join(members, ["anchor"])
        .select(
            "*",
            when(is_outside, _assign_block(n_outside))
            .otherwise(n_outside + _assign_block(n_main))
            .alias("own"),
            explode(
                sequence(
                    lit(0),
                    when(is_outside, n_outside + n_main).otherwise(n_outside) - 1,
                )
            ).alias("other"),
        )
    )
    block, paired_block = col("own"), col("other")
    side = (
        when(block < paired_block, _ONE_SIDE)
        .when(block > paired_block, _OTHER_SIDE)
        .otherwise(_BOTH_SIDES)
    )
    return assignments.withColumns(
        {
            "tile": xxhash64(
                "anchor", least(block, paired_block), greatest(block, paired_block)
            ),
            "side": side,
        }
    )


def _verified_links(
    docs: DataFrame, scheme: MinHashScheme, tables: WorkTables, tiles: DataFrame
) -> DataFrame:
    """Return edges between labels (``low`` < ``high``) that span the near-duplicate clusters in ``tiles``."""
    tiles = tiles.select(*_TILE_COLUMNS)
    candidates = tables.store(
        _map_tiles(tiles, partial(_filter_candidates, scheme), tiles.schema)
    )
    texts = _join_texts(docs, tables, candidates.select(*DOCUMENT_KEY))
    return _map_tiles(
        candidates.join(texts, DOCUMENT_KEY),
        partial(_verify_candidate_pairs, scheme),
        "low long, high long",
    )


def _map_tiles(
    tiles: DataFrame, func: Callable[[pa.Table], pa.Table], schema: StructType | str
) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tile_batch in rebatch_by_key(batches, "tile", _ROWS_PER_BATCH):
            yield from func(tile_batch).to_batches()
        release_memory()

    partitioned = tiles.repartition(get_shuffle_partitions(tiles.sparkSession), "tile")
    return partitioned.sortWithinPartitions("tile").mapInArrow(
        process_partition, schema
    )


def _find_candidate_pairs(
    scheme: MinHashScheme, tiles: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices of unconnected node pairs that share a band and pass the size filter and pruning."""
    tile, side, label, bands, size = (
        tiles[name].to_numpy() for name in _TILE_COLUMNS[:5]
    )
    row_indices = np.arange(len(tile))
    n_following = np.searchsorted(tile, tile, side="right") - row_indices - 1
    left = np.repeat(row_indices, n_following)
    right = concat_ranges(row_indices + 1, n_following)
    is_comparable = ((bands[left] & bands[right]) != 0) & (
        (side[left] | side[right]) == _BOTH_SIDES
    )
    left = left[is_comparable]
    right = right[is_comparable]
    is_similar_size = scheme.reaches_threshold(
        np.minimum(size[left], size[right]), np.maximum(size[left], size[right])
    )
    is_candidate = is_similar_size & (label[left] != label[right])
    return scheme.survivors(
        tiles["signature"].combine_chunks(), left[is_candidate], right[is_candidate]
    )


def _filter_candidates(scheme: MinHashScheme, tiles: pa.Table) -> pa.Table:
    return tiles.filter(
        np.bincount(
            np.concatenate(_find_candidate_pairs(scheme, tiles)), minlength=len(tiles)
        )
        > 0
    )


def _verify_candidate_pairs(scheme: MinHashScheme, tiles: pa.Table) -> pa.Table:
    shingles, offsets = scheme.shingle_sets(tiles["text"].combine_chunks())
    shingle_sets = np.split(shingles, offsets[1:-1])
    labels = tiles["label"].to_pylist()
    parent = {label: label for label in labels}

    def find_root(label: int) -> int:
        while parent[label] != label:
            parent[label] = parent[parent[label]]
            label = parent[label]
        return label

    for left, right in zip(
        *(indices.tolist() for indices in _find_candidate_pairs(scheme, tiles))
    ):
        left_root = find_root(labels[left])
        right_root = find_root(labels[right])
        if left_root != right_root:
            n_shared = len(
                np.intersect1d(
                    shingle_sets[left], shingle_sets[right], assume_unique=True
                )
            )
            if scheme.reaches_threshold(
                n_shared, len(shingle_sets[left]) + len(shingle_sets[right]) - n_shared
            ):
                parent[max(left_root, right_root)] = min(left_root, right_root)
    non_roots = [label for label in parent if parent[label] != label]
    return pa.table(
        {
            "low": pa.array(map(find_root, non_roots), pa.int64()),
            "high": pa.array(non_roots, pa.int64()),
        }
    )
