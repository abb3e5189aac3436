"""Near-duplicate detection using an exact Jaccard similarity self-join on word shingle sets.

Documents are bucketed by PartEnum signature, and every similar pair shares at least one bucket.
When only the groups are needed, pairs that are already connected can be skipped:

1. Deduplicate documents with identical shingle sets.
2. Compare each document with the few most frequent representatives (smallest ids) of its buckets.
   This connects even very large groups of near duplicates.
3. Some buckets still span several groups, usually because of a common passage. Prune members that
   share too few signatures or shingles with other groups.
4. Compare the remaining candidates exactly against the other groups, in tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    desc,
    explode,
    expr,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from feira.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    offsets_to_segment_ids,
    portions,
    concat_ranges,
)
from feira.llm.components import connected_components, with_component_root
from feira.llm.corpus import (
    join_annotations,
    persist_to_storage,
    iter_text_chunks,
    with_computed_columns,
)
from feira.llm.parcels import RECORDS_PER_SHARD, find_records_with_shared_keys
from feira.llm.partenum import ShingleSets, compute_signatures
from feira.llm.texts import Texts
from feira.operators.frames import get_latest_per_key
from feira.sources.parquet import materialize, materialize_with_cleanup

_SIGNATURE_CHUNK_BYTES = 4 << 20

# Extra signature bits beyond those needed to index every shingle in the corpus. A collision only
# adds a false candidate, which the exact comparison rejects.
_SPARE_BITS = 12

# Each comparison with a representative shuffles a full set. The tile stage finds any further edges.
_MAX_REPRESENTATIVES = 3


class _Candidates(NamedTuple):
    """Per-row set sizes, exact duplicates with their ``first`` id, and candidate buckets and sets."""

    sizes: DataFrame
    copies: DataFrame
    buckets: DataFrame
    sets: DataFrame


def group_near_duplicates(
    docs: DataFrame, *, words: int = 5, percent: int = 80, tile_shingles: int = 1 << 18
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` per row of ``docs`` (doc_id, text).

    Texts are split on ASCII whitespace, with A-Z lowercased. Each becomes a set of shingles of
    length ``words``, or a single shingle if it is shorter. Two documents match if their Jaccard
    similarity is at least ``percent`` / 100, and ``component_id`` is the smallest id in the
    connected component. ``tile_shingles`` limits task memory and does not affect the result.

    A text that is null or has no words has an empty set and never matches. Rows with a null id
    never match and get a null component. Rows that share an id are one document, which can match
    on any of its texts. Other columns are ignored, and empty input produces empty output.
    """
    return materialize_with_cleanup(
        docs.sparkSession,
        partial(_build_duplicate_groups, docs, words, percent, tile_shingles),
    )


def _build_duplicate_groups(
    docs: DataFrame, words: int, percent: int, tile_shingles: int
) -> DataFrame:
    sizes, exact_duplicates, buckets, shingle_sets = _find_candidates(
        docs, words, percent
    )
    roots = connected_components(
        _link_to_representatives(buckets, shingle_sets, percent)
    )
    edges = exact_duplicates.union(roots)
    if unresolved := _find_unresolved_sets(
        with_component_root(buckets, roots, "doc_id", "component"),
        shingle_sets,
        percent,
    ):

        def find_tile_edges(tile: pa.Table) -> pa.Table:
            return _find_spanning_edges(tile, percent)

        tiles = _group_into_tiles(unresolved, tile_shingles)
        edges = edges.union(tiles.applyInArrow(find_tile_edges, "a bigint, b bigint"))
    return with_component_root(
        sizes, connected_components(edges), "doc_id", "component_id"
    )


def find_similar_pairs(
    docs: DataFrame, *, words: int = 5, percent: int = 80, tile_shingles: int = 1 << 18
) -> DataFrame:
    """Return near-duplicate pairs as ``doc_id``, a smaller ``other_id`` and ``jaccard``.

    Matching follows ``group_near_duplicates``. Documents with identical sets are paired only with
    the smallest id among them, which represents them in all other pairs. Every match between
    distinct sets is listed, so output can be quadratic in group size; prefer
    ``group_near_duplicates`` if only the groups are needed.
    """
    return materialize_with_cleanup(
        docs.sparkSession,
        partial(_build_similar_pairs, docs, words, percent, tile_shingles),
    )


def _build_similar_pairs(
    docs: DataFrame, words: int, percent: int, tile_shingles: int
) -> DataFrame:
    _, exact_duplicates, buckets, shingle_sets = _find_candidates(docs, words, percent)
    pairs = exact_duplicates.selectExpr("doc_id", "first AS other_id", "1D AS jaccard")
    if unresolved := _find_unresolved_sets(
        buckets.withColumn("component", col("doc_id")), shingle_sets, percent
    ):

        def find_tile_pairs(tile: pa.Table) -> pa.Table:
            return _find_all_edges(tile, percent)

        output_schema = "doc_id bigint, other_id bigint, jaccard double"
        pairs = pairs.union(
            _group_into_tiles(unresolved, tile_shingles).applyInArrow(
                find_tile_pairs, output_schema
            )
        )
    return pairs.groupBy("doc_id", "other_id").agg(F.max("jaccard").alias("jaccard"))


def drop_near_duplicates(
    docs: DataFrame, *, words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    If several rows share that id, one with the maximum text is kept. Rows with a null id or no
    words belong to no group and are kept.
    """
    groups = group_near_duplicates(docs, words=words, percent=percent).dropna()
    id_counts = groups.groupBy("doc_id", expr("doc_id = component_id AS first")).count()
    duplicate_ids = persist_to_storage(
        id_counts.filter("count > 1 OR NOT first").drop("count")
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    flagged = join_annotations(rows, duplicate_ids, "doc_id", "left")
    deduplicated = flagged.filter("first IS NULL")
    if not duplicate_ids.filter("first").isEmpty():
        deduplicated = deduplicated.union(
            get_latest_per_key(flagged.filter("first"), ["doc_id"], "row.text")
        )
    return deduplicated.select("row.*")


def _find_candidates(docs: DataFrame, words: int, percent: int) -> _Candidates:
    if words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "a shingle needs a word, and the similarity must be 1 to 100 percent"
        )
    docs = docs.select(col("doc_id").cast("bigint"), "text")
    summarised_docs = with_computed_columns(
        docs,
        partial(_summarise_shingle_sets, words),
        "n_shingles bigint, digest binary",
    )
    summaries = materialize(
        summarised_docs.drop("text"), shingles="coalesce(sum(n_shingles), 0)"
    )
    valid_docs = summaries.read().filter("doc_id IS NOT NULL AND n_shingles > 0")
    canonical_ids = persist_to_storage(
        valid_docs.groupBy("digest").agg(F.min("doc_id").alias("first"))
    )
    exact_duplicates = valid_docs.join(canonical_ids, "digest").select(
        "doc_id", "first"
    )
    exact_duplicates = persist_to_storage(exact_duplicates.filter("doc_id <> first"))

    # An id with several texts can be a duplicate for one and the canonical id for another.
    redundant_ids = (
        exact_duplicates.select("doc_id")
        .subtract(canonical_ids.select("first"))
        .selectExpr("*", "1 AS copy")
    )
    canonical_docs = join_annotations(
        docs.dropna(), redundant_ids, "doc_id", "left"
    ).filter("copy IS NULL")
    bits = min(summaries.figures["shingles"].bit_length() + _SPARE_BITS, 64)
    shared_signatures = find_records_with_shared_keys(
        canonical_docs,
        partial(_generate_signature_records, words, percent, bits),
        ["signature", "doc_id", "needed"],
        summaries.figures["shingles"],
    )
    buckets = _filter_by_signature_count(persist_to_storage(shared_signatures))
    candidates = join_annotations(docs, buckets.select("doc_id").distinct(), "doc_id")
    shingled = with_computed_columns(
        candidates, partial(_compute_shingles, words), "shingles array<bigint>"
    )
    shingle_sets = persist_to_storage(
        shingled.select("doc_id", "shingles").filter("size(shingles) > 0").distinct()
    )
    return _Candidates(
        summaries.read().select("doc_id", "n_shingles"),
        exact_duplicates,
        buckets,
        shingle_sets,
    )


def _summarise_shingle_sets(words: int, texts: Texts) -> tuple:
    shingle_sets = ShingleSets.of(texts, words)
    hashes_by_text = np.split(shingle_sets.hashes, shingle_sets.bounds[1:-1])
    return np.diff(shingle_sets.bounds), [
        xxhash.xxh3_128_digest(hashes) for hashes in hashes_by_text
    ]


def _compute_shingles(words: int, texts: Texts) -> list:
    shingle_sets = ShingleSets.of(texts, words)
    return [to_list_array(shingle_sets.bounds, shingle_sets.hashes.view(np.int64))]


def _generate_signature_records(
    words: int, percent: int, bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    for rows, texts in iter_text_chunks(batches, _SIGNATURE_CHUNK_BYTES):
        signatures, row_indices, min_matches = compute_signatures(
            ShingleSets.of(texts, words), percent
        )
        yield signatures >> (64 - bits), rows["doc_id"].to_numpy()[
            row_indices
        ], min_matches


def _filter_by_signature_count(buckets: DataFrame) -> DataFrame:
    """Keep the bucket rows of documents that have enough shared signatures for a match."""
    eligible_docs = (
        buckets.groupBy("doc_id", "needed").count().filter("count >= needed")
    )
    return persist_to_storage(
        buckets.join(eligible_docs, ["doc_id", "needed"], "left_semi")
    )


def _link_to_representatives(
    buckets: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Return matches between each document and its most frequent bucket representatives."""
    representatives = persist_to_storage(
        buckets.groupBy("signature").agg(F.min("doc_id").alias("leader"))
    )
    pairs = (
        buckets.join(representatives, "signature")
        .filter("doc_id <> leader")
        .select("doc_id", "leader")
    )
    rank_window = Window.partitionBy("doc_id").orderBy(desc("count"), "leader")
    representative_sets = shingle_sets.selectExpr(
        "doc_id AS leader", "shingles AS theirs"
    )
    intersection_size = size(array_intersect("shingles", "theirs")).cast("bigint")
    return (
        pairs.groupBy("doc_id", "leader")
        .count()
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= _MAX_REPRESENTATIVES)
        .join(representative_sets, "leader")
        .join(shingle_sets, "doc_id")
        .filter(
            100 * intersection_size
            >= percent * (size("shingles") - intersection_size + size("theirs"))
        )
        .select("doc_id", "leader")
    )


def _find_unresolved_sets(
    buckets: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame | None:
    """Return the shingle sets that may still match another ``component``, or None if none can.

    Components connected through shared buckets get the same ``family`` id.
    """
    buckets = _filter_by_signature_count(
        _filter_multi_component_buckets(persist_to_storage(buckets)).drop("first")
    )
    candidates = materialize(
        shingle_sets.join(buckets.select("doc_id", "component").distinct(), "doc_id"),
        shingles="sum(size(shingles))",
    )
    if not candidates.rows:
        return None
    columns = ["shingle", "component", "doc_id", "size"]
    n_shingles = candidates.figures["shingles"]
    shared_shingles = find_records_with_shared_keys(
        candidates.read(), _explode_shingles, columns, n_shingles
    )
    high_overlap_docs = (
        shared_shingles.groupBy("doc_id", "size")
        .count()
        .filter(f"100 * count >= {percent} * size")
    )
    buckets = _filter_multi_component_buckets(
        persist_to_storage(buckets.join(high_overlap_docs, "doc_id", "left_semi"))
    )
    if buckets.isEmpty():
        return None
    family_roots = connected_components(buckets.select("component", "first"))
    unresolved = candidates.read().join(
        buckets.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    return persist_to_storage(
        with_component_root(unresolved, family_roots, "component", "family")
    )


def _filter_multi_component_buckets(buckets: DataFrame) -> DataFrame:
    """Keep buckets that span several components, adding the smallest component id as ``first``."""
    min_component = F.min("component").alias("first")
    max_component = F.max("component").alias("last")
    multi_component = (
        buckets.groupBy("signature")
        .agg(min_component, max_component)
        .filter("first < last")
        .drop("last")
    )
    return persist_to_storage(
        buckets.join(persist_to_storage(multi_component), "signature")
    )


def _explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        sizes = batch["shingles"].value_lengths().to_numpy()
        for start, end in portions(lengths_to_offsets(sizes), RECORDS_PER_SHARD):
            chunk, chunk_sizes = batch.slice(start, end - start), sizes[start:end]
            set_columns = (
                chunk["component"].to_numpy(),
                chunk["doc_id"].to_numpy(),
                chunk_sizes,
            )
            yield chunk["shingles"].flatten().to_numpy(), *(
                np.repeat(column, chunk_sizes) for column in set_columns
            )


def _group_into_tiles(unresolved: DataFrame, tile_shingles: int) -> GroupedData:
    """Hash-partition each ``family`` into blocks and group by tile, a (``low``, ``high``) block pair.

    Blocks of the family's largest component are numbered last and never paired with each other.
    """
    component_sizes = unresolved.groupBy("family", "component").agg(
        expr("sum(size(shingles)) AS weight")
    )
    layouts = component_sizes.groupBy("family").agg(
        max_by("component", "weight").alias("largest"),
        ceil((F.sum("weight") - F.max("weight")) / tile_shingles).alias("outer"),
        ceil(F.max("weight") / tile_shingles).alias("inner"),
    )
    in_largest = expr("component = largest")
    doc_hash = xxhash64("doc_id")
    n_other_blocks = col("outer")
    n_largest_blocks = col("inner")
    block = when(
        in_largest, n_other_blocks + pmod(doc_hash, n_largest_blocks)
    ).otherwise(pmod(doc_hash, n_other_blocks))
    paired_blocks = sequence(
        lit(0),
        when(in_largest, n_other_blocks).otherwise(n_other_blocks + n_largest_blocks)
        - 1,
    )
    return (
        unresolved.join(persist_to_storage(layouts), "family")
        .select(
            "family",
            "component",
            "shingles",
            block.alias("block"),
            explode(paired_blocks),
        )
        .selectExpr("*", "least(block, col) AS low", "greatest(block, col) AS high")
        .groupBy("family", "low", "high")
    )


def _compare_tile_blocks(
    tile: pa.Table, percent: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each matched low-block row with its high-block matches and their Jaccard similarities."""
    column = tile["shingles"].combine_chunks()
    shingles = column.flatten().to_numpy()
    sizes = column.value_lengths().to_numpy().astype(int)
    offsets = lengths_to_offsets(sizes)
    block = tile["block"].to_numpy()
    index_positions = np.flatnonzero(np.repeat(block == tile["high"].to_numpy(), sizes))
    index_positions = index_positions[np.argsort(shingles[index_positions])]
    index_keys = shingles[index_positions]
    index_rows = offsets_to_segment_ids(offsets)[index_positions]
    for row in np.flatnonzero(block == tile["low"].to_numpy()):
        row_shingles = shingles[offsets[row] : offsets[row + 1]]
        starts = np.searchsorted(index_keys, row_shingles)
        ends = np.searchsorted(index_keys, row_shingles, "right")
        intersection_sizes = np.bincount(
            index_rows[concat_ranges(starts, ends - starts)], minlength=len(sizes)
        )
        union_sizes = sizes + sizes[row] - intersection_sizes
        if len(
            matches := np.flatnonzero(100 * intersection_sizes >= percent * union_sizes)
        ):
            yield row, matches, intersection_sizes[matches] / union_sizes[matches]


def _find_spanning_edges(tile: pa.Table, percent: int) -> pa.Table:
    """Return one edge per component in the tile, enough to connect all matching components."""
    components = tile["component"].to_numpy()
    roots = components.copy()
    for row, matches, _ in _compare_tile_blocks(tile, percent):
        roots[np.isin(roots, roots[matches])] = roots[row]
    return pa.table(
        list(np.unique(np.stack([components, roots]), axis=1).copy()), ["a", "b"]
    )


def _find_all_edges(tile: pa.Table, percent: int) -> pa.Table:
    ids = tile["component"].to_numpy()
    edge_chunks = [(ids[:0], ids[:0], np.zeros(0))]
    for row, matches, jaccard in _compare_tile_blocks(tile, percent):
        doc_id, match_ids = ids[row], ids[matches]
        edge_chunks.append(
            (np.maximum(doc_id, match_ids), np.minimum(doc_id, match_ids), jaccard)
        )
    larger_ids, smaller_ids, jaccard = map(np.concatenate, zip(*edge_chunks))
    edges = pa.table(
        {"doc_id": larger_ids, "other_id": smaller_ids, "jaccard": jaccard}
    )
    return edges.filter(larger_ids != smaller_ids)
