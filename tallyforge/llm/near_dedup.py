"""Near-duplicate detection using a multi-index Hamming join on 8-bit MinHash signatures.

Each signature is split into chunks. By the pigeonhole principle, two signatures whose Hamming
distance in symbols is less than twice the number of chunks have a chunk with at most one mismatch.
Every chunk is indexed once per possible mismatch position, so all such pairs share an LSH key.

Candidate pairs are never materialized. Texts with identical shingle sets are deduplicated into one
node. Nodes that share a key join the neighbourhood of the smallest node id among them (the hub),
and each neighbourhood is compared on full shingle sets in tiles of bounded size. A neighbourhood
that spans several tiles takes two passes: random tiles merge most near duplicates, then every node
outside the largest component is compared with all the others, so no connection is missed.
"""

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyforge.llm.components import connected_components
from tallyforge.llm.shingles import (
    SYMBOLS_PER_CHUNK,
    MinHashSimilarity,
    merge_similar_labels,
    build_shingle_sets,
)
from tallyforge.llm.tasks import chunks, materialize, sanitize_text

# A node's weight is its shingle count plus this overhead, bounding tiles in both rows and bytes.
_ROW_WEIGHT = 1024
_SIGNATURE_SCHEMA = """doc_id bigint, text_hash bigint, n_shingles bigint, digest binary,
    signature array<bigint>"""


def find_near_duplicates(
    docs: DataFrame,
    similarity: MinHashSimilarity = MinHashSimilarity(),
    id_col: str = "doc_id",
    text_col: str = "text",
    tile_rows: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``kept`` per row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if it
    equals the row's own id. A null, empty or blank text has no shingles and matches nothing. Texts
    are never truncated, and the similarity threshold is inclusive. Every row is evaluated on its
    own text, even if its id is duplicated. A row with a null id is kept only if all ids in its
    component are null. Empty input returns no rows. Other columns are ignored. ``docs`` is read
    twice and must be deterministic.
    """
    keyed_texts = _select_keyed_texts(docs, id_col, text_col)
    signatures = materialize(_compute_signatures(keyed_texts, similarity), "signatures")
    nodes = materialize(_deduplicate_shingle_sets(signatures), "nodes")
    hubs = materialize(_find_bucket_hubs(nodes), "hubs")
    candidates = materialize(
        _join_texts(nodes.join(hubs, "node"), keyed_texts), "candidates"
    )
    components = _cluster_candidates(candidates, similarity, tile_rows * _ROW_WEIGHT)

    node_components = nodes.join(components, "node", "left").select(
        "digest", "doc_id", coalesce("component", "node").alias("component")
    )
    min_ids = node_components.groupBy("component").agg(F.min("doc_id").alias("least"))
    min_id_by_digest = node_components.join(
        materialize(min_ids, "least-ids"), "component"
    ).select("digest", "least")
    component_id = coalesce("least", "doc_id")
    return signatures.join(min_id_by_digest, "digest", "left").select(
        "doc_id",
        "text_hash",
        "n_shingles",
        component_id.alias("component_id"),
        col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: MinHashSimilarity = MinHashSimilarity(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with all their columns.

    Among rows with the same id and text, keep the one that sorts first when cast to a string.
    """
    dedup_results = find_near_duplicates(docs, similarity, id_col, text_col)
    retained_keys = dedup_results.filter("kept").select(
        struct("doc_id", "text_hash").alias("key")
    )
    join_key = struct(*_row_key_columns(id_col, text_col)).alias("key")
    retained_rows = docs.select(join_key, struct("*").alias("row")).join(
        retained_keys, "key", "semi"
    )
    first_row = min_by("row", col("row").cast("string")).alias("row")
    return retained_rows.groupBy("key").agg(first_row).select("row.*")


def _row_key_columns(id_col: str, text_col: str) -> list[Column]:
    text_hash = xxhash64(sanitize_text(text_col))
    return [col(id_col).cast("bigint").alias("doc_id"), text_hash.alias("text_hash")]


def _select_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(
        *_row_key_columns(id_col, text_col), sanitize_text(text_col).alias("text")
    )


def _compute_signatures(
    keyed_texts: DataFrame, similarity: MinHashSimilarity
) -> DataFrame:
    def compute_batch_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            shingle_sets = build_shingle_sets(chunk["text"], similarity.shingle_words)
            signatures = similarity.signatures(shingle_sets).view("<i8")
            offsets = np.arange(len(shingle_sets) + 1) * similarity.chunks
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "text_hash": chunk["text_hash"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        hashlib.sha256(shingles).digest()[:16]
                        for shingles in shingle_sets
                    ],
                    "signature": pa.ListArray.from_arrays(offsets, signatures.ravel()),
                }
            )

    return keyed_texts.mapInArrow(compute_batch_signatures, _SIGNATURE_SCHEMA)


def _deduplicate_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Keep the first row per shingle set and assign a node id, stable only once materialized."""
    row = struct(isnull("doc_id"), "doc_id", "text_hash", "n_shingles", "signature")
    first_rows = (
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min(row).alias("row"))
    )
    return first_rows.select(
        monotonically_increasing_id().alias("node"),
        "digest",
        *(f"row.{name}" for name in ("doc_id", "text_hash", "n_shingles", "signature")),
    )


def build_lsh_keys(nodes: DataFrame) -> DataFrame:
    """Return one LSH ``key`` per ``node``, ``signature`` chunk and masked symbol position."""
    signature_chunks = nodes.select(
        "node", posexplode("signature").alias("number", "chunk")
    )
    keys = (
        xxhash64("number", lit(position), col("chunk").bitwiseAND(lit(mask)))
        for position, mask in enumerate(_build_symbol_masks())
    )
    return signature_chunks.select("node", explode(array(*keys)).alias("key"))


def _build_symbol_masks() -> list[int]:
    byte_masks = (1 - np.eye(SYMBOLS_PER_CHUNK, dtype=np.uint8)) * 0xFF
    return byte_masks.view("<i8").ravel().tolist()


def _find_bucket_hubs(nodes: DataFrame) -> DataFrame:
    """Return each node's ``hubs``: the smallest node id in each LSH bucket it shares."""
    num_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = build_lsh_keys(
        nodes.select("node", "signature").repartition(num_partitions, "node")
    )
    bucket_bounds = keys.groupBy("key").agg(
        F.min("node").alias("hub"), F.max("node").alias("last")
    )
    # Materialize first: Spark splits skewed join keys only if both sides come from a shuffle.
    shared_keys = materialize(
        bucket_bounds.filter("hub < last").drop("last"), "shared-keys"
    )
    node_hubs = keys.join(shared_keys.hint("shuffle_hash"), "key")
    return node_hubs.groupBy("node").agg(collect_set("hub").alias("hubs"))


def _join_texts(nodes: DataFrame, keyed_texts: DataFrame) -> DataFrame:
    join_condition = [
        nodes[name].eqNullSafe(keyed_texts[name]) for name in ("doc_id", "text_hash")
    ]
    weight = (col("n_shingles") + _ROW_WEIGHT).alias("weight")
    joined = keyed_texts.join(nodes.hint("shuffle_hash"), join_condition)
    return joined.select("node", "hubs", weight, "signature", "text").dropDuplicates(
        ["node"]
    )


def _cluster_candidates(
    candidates: DataFrame, similarity: MinHashSimilarity, tile_weight: int
) -> DataFrame:
    members = candidates.select("node", "weight", explode("hubs").alias("hub"))
    num_tiles = ceil(F.sum("weight") / tile_weight).alias("tiles")
    tile_counts = materialize(members.groupBy("hub").agg(num_tiles), "neighbourhoods")
    edges = _find_similarity_edges(
        _assign_random_cells(members.join(tile_counts, "hub")), candidates, similarity
    )
    components = connected_components(edges)

    multi_tile_hubs = tile_counts.filter("tiles > 1")
    if multi_tile_hubs.isEmpty():
        return components
    labelled = members.join(multi_tile_hubs, "hub", "semi").join(
        components, "node", "left"
    )
    labelled = materialize(
        labelled.withColumn("label", coalesce("component", "node")), "labelled"
    )
    edges = _find_similarity_edges(
        _assign_remaining_cells(labelled, tile_weight), candidates, similarity
    )
    return (
        components if edges.isEmpty() else connected_components(edges.union(components))
    )


def _assign_tile(num_tiles: Column, salt: int = 0) -> Column:
    return pmod(xxhash64("hub", "node", lit(salt)), num_tiles)


def _assign_random_cells(members: DataFrame) -> DataFrame:
    """Assign nodes to cells for the first pass.

    A single-tile neighbourhood is one cell. In larger ones, each node is hashed to up to two cells,
    so that components can merge across cells.
    """
    hashed_tiles = array_distinct(
        array(*(_assign_tile(2 * col("tiles"), salt) for salt in (0, 1)))
    )
    tiles = when(col("tiles") > 1, hashed_tiles).otherwise(array(lit(0)))
    assignments = members.select("hub", "node", explode(tiles).alias("a"))
    return assignments.withColumns(
        {"b": col("a"), "label": col("node"), "probe": lit(True)}
    )


def _assign_remaining_cells(labelled: DataFrame, tile_weight: int) -> DataFrame:
    """Create a cell per tile pair ``a <= b``, unless both tiles are in the largest component."""
    component_weights = labelled.groupBy("hub", "label").agg(
        F.sum("weight").alias("weight")
    )
    tile_layouts = component_weights.groupBy("hub").agg(
        max_by("label", "weight").alias("core"),
        ceil(F.max("weight") / tile_weight).alias("core_tiles"),
        ceil((F.sum("weight") - F.max("weight")) / tile_weight).alias("rest_tiles"),
    )
    members = labelled.join(
        materialize(tile_layouts.filter("rest_tiles > 0"), "shapes"), "hub"
    )
    rest_tiles, core_tiles, own_tile, paired_tile = map(
        col, ("rest_tiles", "core_tiles", "own", "met")
    )
    in_core = col("label") == col("core")
    paired_tiles = sequence(
        lit(0), when(in_core, rest_tiles).otherwise(rest_tiles + core_tiles) - 1
    )
    tiled = members.withColumn(
        "own",
        when(in_core, rest_tiles + _assign_tile(core_tiles)).otherwise(
            _assign_tile(rest_tiles)
        ),
    )
    return tiled.withColumn("met", explode(paired_tiles)).select(
        "hub",
        "node",
        "label",
        least(own_tile, paired_tile).alias("a"),
        greatest(own_tile, paired_tile).alias("b"),
        (own_tile <= paired_tile).alias("probe"),
    )


def _find_similarity_edges(
    cells: DataFrame, candidates: DataFrame, similarity: MinHashSimilarity
) -> DataFrame:
    """Return edges between the labels merged in each cell. A cell emits fewer edges than rows."""
    pruning_distance = similarity.hopeless_distance

    def find_cell_edges(cell: pa.Table) -> pa.Table:
        (cell,) = cell.sort_by([("probe", "descending")]).combine_chunks().to_batches()
        labels = cell["label"].to_numpy()
        signatures = (
            cell["signature"].flatten().to_numpy().view(np.uint8).reshape(len(cell), -1)
        )
        shingle_sets = build_shingle_sets(cell["text"], similarity.shingle_words)
        num_probes = cell["probe"].true_count
        merged_labels = merge_similar_labels(
            labels,
            num_probes,
            signatures,
            shingle_sets,
            similarity.percent,
            pruning_distance,
        )
        changed = merged_labels != labels
        return pa.table({"node": labels[changed], "other": merged_labels[changed]})

    cell_rows = cells.join(candidates.select("node", "signature", "text"), "node")
    edges = cell_rows.groupBy("hub", "a", "b").applyInArrow(
        find_cell_edges, "node bigint, other bigint"
    )
    return materialize(edges, "links")
