"""Near-duplicate detection using MinHash LSH banding, sequential Bayesian pruning and exact verification.

Identical texts are collapsed into one **node**. Nodes that share a bucket in any band are candidates. Candidate pairs
are never materialised: buckets with the same minimum node, the **pivot**, form one group, and each text is sent once
to each of its groups. A task compares the candidates in a group and returns only the edges that merge two components.

A group that is too large for one task is split into blocks, with the pivot replicated to each. If all members are
similar, this connects them in linear time. If they only share boilerplate or a template, each has enough unique
shingles to be **prunable** (``is_aloof``): two such nodes cannot match, which shingle counts prove in linear time too.
The remaining pairs are compared in **tiles** of two blocks. No candidate is dropped without proof, so a large group
that is below the threshold but not prunable still takes quadratic work, in tasks of bounded size.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm import arrays
from rollbook.llm.columns import (
    CHUNK_BYTES,
    chunks,
    pack_rows,
    apply_text_udf,
    text_digest,
    unpack_rows,
)
from rollbook.llm.minhash import Shingles, SimilarityConfig, CandidateVerifier, sketch
from rollbook.operators.components import connected_components
from rollbook.operators.joins import lookup_join
from rollbook.sources.scratch import stage, stage_with_count

BLOCK_BYTES = 2 << 20
# Per-member overhead added to the text size. It bounds the number of short texts in a block.
_MEMBER_BYTES = 1024
_SKETCH_CHUNK_BYTES = 1 << 20
_SKETCH_SCHEMA = "n_shingles bigint, buckets array<bigint>"
_TILE_MEMBER_COLUMNS = ("root", "bands", "block", "other_block")
# Member kinds in an oversized group: inside (main) or outside (stray) its largest component, prunable (aloof) or not.
_MAIN, _STRAY, _ALOOF_STRAY, _ALOOF_MAIN = range(4)
# For each kind, the inclusive range of kinds it must be compared with.
_BLOCK_KIND_PAIRS = (
    (_STRAY, _ALOOF_STRAY),
    (_MAIN, _ALOOF_MAIN),
    (_MAIN, _STRAY),
    (_STRAY, _STRAY),
)


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    Words are split on ASCII whitespace, with A to Z lowercased. A text without words matches nothing. Rows are
    compared by text only, regardless of id, and ``component_id`` is null only if every id in the component is null.
    """
    clusters = _assign_clusters(docs, similarity, id_column, text_column, block_bytes)
    return clusters.select(
        F.col("key.id").alias("doc_id"),
        "n_shingles",
        F.col("keeper.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep the minimum-id row of each :func:`cluster_near_duplicates` cluster, unchanged and once even if repeated."""
    clusters = _assign_clusters(docs, similarity, id_column, text_column, block_bytes)
    canonical_keys = clusters.where(F.col("key") == F.col("keeper")).select("key")
    packed = pack_rows(docs, key=_build_doc_key(id_column, text_column)).dropDuplicates(
        ["key"]
    )
    return unpack_rows(packed.join(canonical_keys.distinct(), "key", "left_semi"))


def _build_doc_key(id_column: str, text_column: str) -> Column:
    return F.struct(
        F.col(id_column).alias("id"), text_digest(text_column).alias("digest")
    )


def _min_doc_key() -> Column:
    return F.min_by("key", F.struct(F.col("key.id").isNull(), "key"))


def _assign_clusters(
    docs: DataFrame,
    similarity: SimilarityConfig,
    id_column: str,
    text_column: str,
    block_bytes: int,
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and ``keeper``, the key of its cluster's canonical row."""
    texts = docs.select(
        _build_doc_key(id_column, text_column).alias("key"),
        F.make_valid_utf8(text_column).alias("text"),
    )
    sketch_col = apply_text_udf(
        partial(sketch, similarity), "text", _SKETCH_SCHEMA, _SKETCH_CHUNK_BYTES
    )
    weight = (F.octet_length("text") + _MEMBER_BYTES).alias("weight")
    sketches = stage(
        texts.select("key", weight, sketch_col.alias("sketch")).select(
            "key", "weight", "sketch.*"
        ),
        "sketches",
    )

    by_digest = sketches.where(F.col("n_shingles") > 0).groupBy("key.digest")
    nodes = by_digest.agg(
        _min_doc_key().alias("key"),
        *(F.first(name).alias(name) for name in ("weight", "buckets")),
    )
    nodes = stage(
        nodes.drop("digest").withColumn("node", F.monotonically_increasing_id()),
        "nodes",
    )

    node_roots = _with_roots(
        nodes.select("node", "key"),
        _find_components(
            _build_candidate_groups(nodes, texts), similarity, block_bytes
        ),
    )
    canonical_keys = lookup_join(
        node_roots,
        node_roots.groupBy("root").agg(_min_doc_key().alias("keeper")),
        ["root"],
    )
    clustered = lookup_join(
        sketches.select("*", "key.digest"),
        canonical_keys.select("key.digest", "keeper"),
        ["digest"],
    )
    return clustered.select(
        "key", "n_shingles", F.coalesce("keeper", "key").alias("keeper")
    )


def _build_candidate_groups(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row per node and group: ``pivot``, a bitmask of its ``bands`` in that group, ``weight``, ``text``."""
    band_entries = nodes.select("node", F.posexplode("buckets").alias("band", "bucket"))
    buckets = band_entries.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("size")
    )
    collisions = lookup_join(
        band_entries,
        stage(buckets.where(F.col("size") > 1).drop("size"), "buckets"),
        ["bucket"],
        "inner",
    )
    band_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("band"))
    memberships = (
        collisions.repartition("node")
        .groupBy("node", "pivot")
        .agg(F.bit_or(band_bit).alias("bands"))
    )
    node_memberships = memberships.groupBy("node").agg(
        F.collect_list(F.struct("pivot", "bands")).alias("seats")
    )

    candidate_nodes = stage(
        node_memberships.join(nodes.select("node", "key", "weight"), "node"), "seats"
    )
    candidate_texts = stage(
        texts.dropDuplicates(["key"]).join(candidate_nodes, "key").drop("key"),
        "suspects",
    )
    return candidate_texts.select("node", "weight", "text", F.inline("seats"))


def _find_components(
    members: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Return the component ``root`` of each ``node`` that has at least one edge."""
    groups = members.groupBy("pivot").agg(
        F.ceil(F.sum("weight") / block_bytes).alias("blocks")
    )
    oversized_groups, oversized_count = stage_with_count(
        groups.where(F.col("blocks") > 1), "crowded"
    )

    last_block = F.coalesce("blocks", F.lit(1)) - 1
    blocks = F.when(F.col("node") == F.col("pivot"), F.sequence(F.lit(0), last_block))
    blocks = blocks.otherwise(F.array(_hash_to_block(last_block + 1)))
    block_members = lookup_join(members, oversized_groups, ["pivot"]).withColumn(
        "block", F.explode(blocks)
    )
    intra_block_columns = {"root": F.col("node"), "other_block": F.col("block")}
    edges = _links(block_members.withColumns(intra_block_columns), similarity)
    components = connected_components(edges)
    if not oversized_count:
        return components

    member_roots = _with_roots(
        lookup_join(members, oversized_groups, ["pivot"], "left_semi"), components
    )
    disconnected_groups = (
        member_roots.groupBy("pivot")
        .agg((F.min("root") != F.max("root")).alias("is_divided"))
        .where("is_divided")
    )
    unresolved, unresolved_count = stage_with_count(
        lookup_join(member_roots, disconnected_groups, ["pivot"], "left_semi"),
        "unsettled",
    )
    if not unresolved_count:
        return components

    flagged = lookup_join(
        unresolved, _find_prunable_nodes(unresolved, similarity), ["node"]
    ).fillna(False, ["is_aloof", "is_hopeless"])
    candidates = flagged.where(~F.col("is_hopeless"))
    return connected_components(
        edges.union(_links(_assign_block_pairs(candidates, block_bytes), similarity))
    )


def _find_prunable_nodes(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Find nodes that cannot match another component's prunable nodes, or any of its nodes if ``is_hopeless``.

    Suppose a node has ``unique`` shingles that occur in no other component, plus ``shared`` ones. Its similarity to a
    node with ``other_unique`` unique shingles is at most ``shared / (shared + unique + other_unique)``. ``is_hopeless``
    means this bound is below the threshold for ``other_unique = 0``, and ``is_aloof`` for ``other_unique = unique``.
    For two prunable nodes, the bound of the one with fewer unique shingles therefore rules out a match.
    """
    nodes = members.select("root", "node", "text").dropDuplicates(["node"])
    by_component = nodes.repartitionByRange("root", "node").sortWithinPartitions(
        "root", "node"
    )
    schema = "shingle bigint, owners array<struct<node: bigint, size: bigint>>"
    shingle_index = by_component.mapInArrow(
        partial(_build_shingle_index, similarity), schema
    )
    shingle_stats = shingle_index.groupBy("shingle").agg(
        F.count("*").alias("chunks"), F.first("owners").alias("owners")
    )
    unique_counts = (
        shingle_stats.where("chunks = 1")
        .select(F.inline("owners"))
        .groupBy("node", "size")
        .count()
    )
    numerator, denominator = similarity.ratio()
    size, unique = F.col("size"), F.col("count")
    is_prunable, is_unmatchable = (
        (size - unique) * denominator < (size + other_unique) * numerator
        for other_unique in (unique, 0)
    )
    flagged = unique_counts.select(
        "node", is_prunable.alias("is_aloof"), is_unmatchable.alias("is_hopeless")
    )
    return stage(flagged.where("is_aloof"), "aloof")


def _build_shingle_index(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield an inverted index per chunk. A shingle's nodes are listed only if they all belong to one component."""
    for chunk in chunks(batches, "text"):
        hashes, counts = Shingles(chunk["text"], similarity.shingle_words).hashes(
            similarity.seed
        )
        codes, unique_hashes = pd.factorize(hashes)
        shingles, rows = arrays.distinct_pairs(codes, arrays.owners(counts))
        roots = chunk["root"].to_numpy()[rows]
        run_starts = np.flatnonzero(arrays.run_start_mask(shingles))
        is_exclusive = (
            np.minimum.reduceat(roots, run_starts)
            == np.maximum.reduceat(roots, run_starts)
        )[shingles]
        postings = arrays.to_struct_array(
            node=chunk["node"], size=np.bincount(rows)
        ).take(rows[is_exclusive])
        posting_lists = arrays.to_list_array(
            postings, shingles[is_exclusive], len(unique_hashes)
        )
        yield pa.record_batch(
            {"shingle": unique_hashes.view(np.int64), "owners": posting_lists}
        )


def _assign_block_pairs(members: DataFrame, block_bytes: int) -> DataFrame:
    """Tile oversized groups to cover every pair, unless both members are prunable or in the largest component."""
    is_prunable = F.col("is_aloof")
    is_main = F.col("root") == F.col("main_root")
    block_offsets = F.col("edges")
    kind = (
        F.when(is_main & is_prunable, _ALOOF_MAIN)
        .when(is_main, _MAIN)
        .when(is_prunable, _ALOOF_STRAY)
        .otherwise(_STRAY)
    )
    first_paired_kind, last_paired_kind = (
        F.lit(list(kinds))[kind] for kinds in zip(*_BLOCK_KIND_PAIRS)
    )
    start = block_offsets[first_paired_kind]
    end = block_offsets[last_paired_kind + 1]

    candidates = lookup_join(
        members, _plan_block_layouts(members, block_bytes), ["pivot"]
    ).where(start < end)
    block_members = candidates.withColumn(
        "block",
        block_offsets[kind]
        + _hash_to_block(block_offsets[kind + 1] - block_offsets[kind]),
    )
    return block_members.withColumn(
        "other_block", F.explode(F.sequence(start, end - 1))
    )


def _plan_block_layouts(members: DataFrame, block_bytes: int) -> DataFrame:
    """Return each group's ``main_root`` and ``edges``, the offsets that delimit each kind's block numbers."""
    prunable_weight = F.sum(F.when(F.col("is_aloof"), F.col("weight")).otherwise(0))
    components = members.groupBy("pivot", "root").agg(
        F.sum("weight").alias("weight"), prunable_weight.alias("aloof")
    )
    main = F.max(F.struct("weight", "root", "aloof"))
    other_prunable_weight = F.sum("aloof") - main["aloof"]
    other_unprunable_weight = F.sum("weight") - main["weight"] - other_prunable_weight
    weights_by_kind = (
        main["weight"] - main["aloof"],
        other_unprunable_weight,
        other_prunable_weight,
        main["aloof"],
    )
    block_offsets = accumulate(
        (F.ceil(weight / block_bytes) for weight in weights_by_kind), initial=F.lit(0)
    )
    layouts = components.groupBy("pivot").agg(
        main["root"].alias("main_root"), F.array(*block_offsets).alias("edges")
    )
    return stage(layouts, "layouts")


def _hash_to_block(block_count: Column) -> Column:
    return F.pmod(F.xxhash64("pivot", "node"), block_count)


def _with_roots(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return lookup_join(nodes, components, ["node"]).withColumn(
        "root", F.coalesce("root", "node")
    )


def _links(seated: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return a spanning forest of the matches in each tile, as edges between its members' ``root`` values."""
    min_block = F.least("block", "other_block")
    max_block = F.greatest("block", "other_block")
    member = F.struct(*_TILE_MEMBER_COLUMNS, "text")
    tiles = (
        seated.groupBy("pivot", min_block, max_block)
        .agg(F.collect_list(member).alias("members"))
        .select("members")
    )
    return stage(
        tiles.mapInArrow(partial(_link_tiles, similarity), "left bigint, right bigint"),
        "links",
    )


def _link_tiles(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        member_offsets = arrays.sizes_to_offsets(
            batch["members"].value_lengths().to_numpy()
        )
        byte_offsets = arrays.to_byte_buffer(batch["members"].flatten().field("text"))[
            1
        ][member_offsets]
        for chunk in arrays.bounded_slices(
            byte_offsets + _MEMBER_BYTES * member_offsets, CHUNK_BYTES
        ):
            edges = np.array(
                list(_find_spanning_edges(similarity, batch["members"][chunk])),
                np.int64,
            ).reshape(-1, 2)
            yield pa.record_batch({"left": edges[:, 0], "right": edges[:, 1]})


def _find_spanning_edges(
    similarity: SimilarityConfig, tiles: pa.Array
) -> Iterator[tuple[int, int]]:
    members = tiles.flatten()
    offsets = arrays.sizes_to_offsets(tiles.value_lengths().to_numpy())
    root, bands, block, other_block = (
        members.field(name).to_numpy() for name in _TILE_MEMBER_COLUMNS
    )
    verifier = CandidateVerifier(similarity, members.field("text"))
    component = root.copy()
    for start, end in zip(offsets, offsets[1:]):
        tile_components = component[start:end]
        for member in range(start, end - 1):
            remaining = slice(member + 1, end)
            is_eligible = (component[remaining] != component[member]) & (
                block[remaining] == other_block[member]
            )
            candidates = remaining.start + np.flatnonzero(
                is_eligible & (bands[remaining] & bands[member] != 0)
            )
            if len(matches := verifier.linked(member, candidates)):
                matched_components = np.unique(component[matches])
                yield from ((component[member], other) for other in matched_components)
                tile_components[np.isin(tile_components, matched_components)] = (
                    component[member]
                )
