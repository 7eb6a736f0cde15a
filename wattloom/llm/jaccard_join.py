"""Exact Jaccard self-join on word n-grams, as a blocked product of the incidence matrix with itself.

With a row per document and a column per n-gram (shingle), the product holds every pair's intersection
size. Two sets can only link if their intersection covers at least a fraction ``threshold`` of each.
The join uses that bound to prune in stages:

1. Identical sets are deduplicated into one row.
2. Prefix filtering drops rows that share too few of their first columns with any other row.
3. Linked rows share one of their rarest columns, so each row is assigned only to those columns' blocks.
   The blocking key, ``leader``, is a column's minimum document id, so a row is in few blocks.
4. Blocks are split into tiles of bounded size, and tiles are multiplied pairwise. Each product is reduced
   immediately to link counts and a spanning forest, so pairs are never materialised as Spark rows.
5. Rows of a skewed block aren't multiplied with each other if they are already known to link or, when
   only the components are needed, to be connected.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.llm.arrays import (
    changes,
    from_lists,
    lengths_to_offsets,
    lengths_to_group_ids,
    slice_by_weight,
    concat_ranges,
    to_lists,
)
from wattloom.llm.components import connected_components
from wattloom.llm.corpus import (
    join_document_attributes,
    checkpoint_to_scratch,
    select_texts,
)
from wattloom.llm.records import (
    Batches,
    RoutedRecords,
    build_records,
    find_duplicate_spans,
)
from wattloom.llm.words import iter_chunks, hash_windows, split_words
from wattloom.operators.skew import salted_join
from wattloom.session import get_shuffle_partitions

PROBE = np.dtype([("key", "u4"), ("doc_id", "i8"), ("place", "i4")])
# A row's probed prefix extends past the minimum length by one column per PROBE_EXTRA columns in the row.
PROBE_EXTRA = 6
# Approximate upper bounds on the entries and rows per tile.
TILE_ENTRIES = 1 << 18
TILE_ROWS = 512
# A block with more tiles than this is skewed. Its pivots fill 1 / PIVOT_PART of a tile.
CROWDED_TILES = 2
PIVOT_PART = 8
# A column that contributes to more than 1 / DENSE_COLUMN of a product's cells is cheaper to multiply densely.
DENSE_COLUMN = 64


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_rows: int = TILE_ROWS,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the connected component) and
    ``n_links`` (the number of directly linked documents, including duplicates). Only A-Z is lower-cased,
    and shingles are identified by 64-bit hashes. A text with fewer than ``shingle_words`` words is one
    shingle. Null, empty and blank texts have no shingles and never link. The threshold is inclusive.
    See :mod:`wattloom.llm` for how irregular input rows are handled.

    Near duplicates within half the maximum distance of their common text take linear time. Each more
    distant one is compared with its whole group to count its links. Disabling ``count_links`` omits
    ``n_links`` and skips most of those comparisons too, while producing the same components.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word at least, and the threshold must be above 0 and at most 1"
        )
    share = Fraction(threshold).limit_denominator(1_000_000)
    texts = select_texts(docs)
    fingerprints = checkpoint_to_scratch(
        _compute_fingerprints(texts, shingle_words), "set-members"
    )
    sets = fingerprints.where("n_shingles > 0").groupBy("fingerprint", "n_shingles")
    sets = checkpoint_to_scratch(
        sets.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")),
        "distinct-sets",
    )

    candidates = join_document_attributes(
        texts, _filter_candidate_sets(texts, sets, shingle_words, share), "inner"
    )
    matrix = checkpoint_to_scratch(
        _build_incidence_matrix(candidates, shingle_words), "incidence"
    )
    blocks = checkpoint_to_scratch(_with_blocking_keys(matrix, share), "blocks")
    places = blocks.withColumn("leader", F.explode("leaders"))
    if count_links:
        links = _count_links(matrix, places, share, tile_rows)
        degrees = links.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
        sets = sets.join(degrees, "doc_id", "left").withColumn(
            "n_links", F.expr("copies - 1 + coalesce(n_links, 0)")
        )
    else:
        links = _find_spanning_links(matrix, places, share, tile_rows)

    count_columns = ["n_links"] if count_links else []
    components = sets.join(_find_component_roots(links), "doc_id", "left")
    components = components.where(
        "n_links > 0" if count_links else "copies > 1 OR root IS NOT NULL"
    )
    components = components.selectExpr(
        "fingerprint", "coalesce(root, doc_id) AS root", *count_columns
    )
    return salted_join(
        fingerprints, components, ["fingerprint"], "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, doc_id) AS component_id",
        *[f"coalesce({n}, 0) AS {n}" for n in count_columns],
    )


def _shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = split_words(texts, lower=True)
    hashes, counts = words.hashes(), words.counts()
    n_windows = np.maximum(counts - width + 1, 0)
    windows = hash_windows(hashes, concat_ranges(words.offsets[:-1], n_windows), width)
    sets = [
        np.sort(shingles)
        for shingles in np.split(windows, lengths_to_offsets(n_windows)[1:-1])
    ]
    for index in np.flatnonzero((counts > 0) & (counts < width)):
        sets[index] = hash_windows(
            hashes, words.offsets[index : index + 1], counts[index]
        )
    return [shingles[changes(shingles)] for shingles in sets]


def _compute_fingerprints(texts: DataFrame, width: int) -> DataFrame:
    def fingerprint_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            sets = _shingle_sets(chunk.texts, width)
            digests = [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets]
            yield pa.record_batch(
                {
                    "doc_id": chunk.doc_ids,
                    "n_shingles": list(map(len, sets)),
                    "fingerprint": digests,
                }
            )

    return texts.mapInArrow(
        fingerprint_batches, "doc_id long, n_shingles long, fingerprint binary"
    )


def _filter_candidate_sets(
    texts: DataFrame, sets: DataFrame, width: int, share: Fraction
) -> DataFrame:
    """Apply prefix filtering to keep only the sets that may have a link.

    A linked set of size n has at most n - ceil(share * n) columns that the other set lacks. If both
    prefixes extend k columns past that bound, they contain the pair's first k common columns.
    """

    def emit_probes(batches: Batches) -> Iterator[RoutedRecords]:
        for chunk in iter_chunks(batches):
            sets = _shingle_sets(chunk.texts, width)
            sizes = np.array([len(shingles) for shingles in sets])
            max_missing = (
                sizes * (share.denominator - share.numerator) // share.denominator
            )
            prefix_lengths = np.minimum(sizes, max_missing + sizes // PROBE_EXTRA + 1)
            hashes = np.concatenate(
                [shingles[:length] for shingles, length in zip(sets, prefix_lengths)]
            )
            doc_ids = np.repeat(chunk.doc_ids, prefix_lengths)
            yield hashes, build_records(
                PROBE,
                key=hashes >> 24,
                doc_id=doc_ids,
                place=concat_ranges(0, prefix_lengths),
            )

    n_entries = sets.agg(F.sum(F.col("n_shingles") * F.col("copies"))).first()[0] or 0
    n_probes = n_entries * (1 - share + 1 / PROBE_EXTRA)
    shared_spans = find_duplicate_spans(
        texts, emit_probes, PROBE, n_probes, reach=(0, 1), spare_earliest=False
    )
    n_shared = F.aggregate(
        "spans", F.lit(0), lambda total, span: total + span["end"] - span["start"]
    )
    smallest_partner = f"n_shingles * {share.numerator} DIV {share.denominator}"
    shared_counts = sets.join(
        shared_spans.select("doc_id", n_shared.alias("n_shared")), "doc_id"
    )
    return shared_counts.where(
        f"n_shared > {smallest_partner} DIV {PROBE_EXTRA}"
    ).select("doc_id", "copies")


def _build_incidence_matrix(texts: DataFrame, width: int) -> DataFrame:
    def build_rows(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            sets = _shingle_sets(chunk.texts, width)
            sizes = [len(shingles) for shingles in sets]
            columns = {
                "size": sizes,
                "shingles": to_lists(np.concatenate(sets).view(np.int64), sizes),
            }
            yield pa.record_batch(
                {"doc_id": chunk.doc_ids, "copies": chunk.rows["copies"]} | columns
            )

    return texts.mapInArrow(
        build_rows, "doc_id long, copies long, size long, shingles array<long>"
    )


def _with_blocking_keys(matrix: DataFrame, share: Fraction) -> DataFrame:
    """Collect each row's blocking keys (``leaders``) from its rarest columns, until too few remain for a link."""
    entries = matrix.select("doc_id", F.explode("shingles").alias("shingle"))
    shingle_stats = entries.groupBy("shingle").agg(
        F.count("*").alias("frequency"), F.min("doc_id").alias("leader")
    )
    # After the checkpoint, the stats enter the join through a plain shuffle, whose skewed keys Spark can split.
    shingle_stats = checkpoint_to_scratch(
        shingle_stats.where("frequency > 1"), "shared-columns"
    )
    key_counts = (
        entries.join(shingle_stats.hint("shuffle_hash"), "shingle")
        .groupBy("doc_id", "frequency", "leader")
        .count()
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        F.desc("frequency"), F.desc("leader")
    )
    cumulative_counts = key_counts.withColumn(
        "overlap", F.sum("count").over(frequency_window)
    )
    with_sizes = cumulative_counts.join(matrix.select("doc_id", "size"), "doc_id")
    rarest_keys = with_sizes.where(
        F.col("overlap") * share.denominator >= F.col("size") * share.numerator
    )
    return rarest_keys.groupBy("doc_id", "size").agg(
        F.collect_set("leader").alias("leaders")
    )


def _find_component_roots(links: DataFrame) -> DataFrame:
    """Map each non-root row to its ``root``, the minimum id in its connected component."""
    edges = links.where("root < doc_id").selectExpr("doc_id AS high", "root AS low")
    return connected_components(edges).selectExpr("high AS doc_id", "low AS root")


def _n_tiles(condition: Column, tile_rows: int) -> Column:
    """Return an aggregate expression for the number of tiles needed by a block's rows matching ``condition``."""
    n_rows = F.count_if(condition)
    n_entries = F.sum(F.when(condition, F.col("size")))
    return F.least(
        F.ceil(F.greatest(n_entries / TILE_ENTRIES, n_rows / tile_rows)), n_rows
    )


def _find_skewed_blocks(places: DataFrame, tile_rows: int) -> DataFrame:
    """Return the skewed blocks, with each block's tile count as ``crowd``."""
    tile_counts = places.groupBy("leader").agg(
        _n_tiles(F.lit(True), tile_rows).alias("crowd")
    )
    return checkpoint_to_scratch(
        tile_counts.where(F.col("crowd") > CROWDED_TILES), "crowded-blocks"
    )


def _flag_largest_group(places: DataFrame, group: str) -> DataFrame:
    """Add ``in_largest``: whether a row's ``group`` is the largest in its block. Null groups are never flagged."""
    group_counts = places.dropna(subset=group).groupBy("leader", group).count()
    largest = group_counts.groupBy("leader").agg(
        F.max_by(group, F.struct("count", group)).alias("largest")
    )
    with_largest = salted_join(places, largest, ["leader"], "doc_id", "left")
    return checkpoint_to_scratch(
        with_largest.withColumn("in_largest", F.expr(f"({group} = largest) IS TRUE")),
        "grouped-places",
    )


def _count_links(
    matrix: DataFrame, places: DataFrame, share: Fraction, tile_rows: int
) -> DataFrame:
    """Count every link once per endpoint. Counts within a clique are derived from its size."""
    skewed_blocks = _find_skewed_blocks(places, tile_rows)
    if skewed_blocks.isEmpty():
        earlier_blocks = F.expr("filter(leaders, other -> other < leader)")
        return _multiply_blocks(
            matrix, places, share, tile_rows, F.lit(False), earlier_blocks
        )

    skewed_rows = salted_join(
        places.select("doc_id", "leader"), skewed_blocks, ["leader"], "doc_id", "inner"
    )
    cliques = checkpoint_to_scratch(
        _find_cliques(
            checkpoint_to_scratch(
                join_document_attributes(matrix, skewed_rows, "inner"), "crowded-rows"
            ),
            share,
        ),
        "cliques",
    )
    clique_totals = cliques.groupBy("clique").agg(
        F.min("doc_id").alias("root"), F.sum("copies").alias("total")
    )
    clique_members = salted_join(cliques, clique_totals, ["clique"], "doc_id", "inner")

    places = _flag_largest_group(
        checkpoint_to_scratch(
            join_document_attributes(places, cliques.drop("copies")), "places"
        ),
        "clique",
    )
    # Treat a clique as its members' earliest block so their links aren't counted twice.
    earlier_blocks = F.expr(
        "filter(leaders, other -> other < leader OR other = clique)"
    )
    non_clique_links = _multiply_blocks(
        matrix, places, share, tile_rows, F.col("in_largest"), earlier_blocks
    )
    return non_clique_links.unionByName(
        clique_members.selectExpr("doc_id", "root", "total - copies AS n_links")
    )


def _find_cliques(skewed_rows: DataFrame, share: Fraction) -> DataFrame:
    """Return the rows close to a skewed block's centroid, with that block's key as their ``clique``.

    Jaccard distance is a metric, so rows within half the maximum distance of one set all link to each
    other. A centroid holds the shingles found in a majority of the rows in a one-tile sample. The choice
    of centroid affects only performance, never the result.
    """
    sample = skewed_rows.where(
        F.pmod(F.xxhash64("doc_id", "leader"), F.col("crowd")) == 0
    )
    sample = sample.withColumn(
        "n_voters", F.count("*").over(Window.partitionBy("leader"))
    )
    shingle_counts = (
        sample.withColumn("shingle", F.explode("shingles"))
        .groupBy("leader", "n_voters", "shingle")
        .count()
    )
    centroids = (
        shingle_counts.where("2 * count > n_voters")
        .groupBy("leader")
        .agg(F.collect_list("shingle").alias("centre"))
    )

    # Minimum overlap, as a fraction of the summed set sizes, for a similarity of (1 + share) / 2.
    min_overlap_ratio = (1 + share) / (3 + share)
    overlap = F.size(F.array_intersect("shingles", "centre")).cast("long")
    is_close = (
        overlap * min_overlap_ratio.denominator
        >= (F.col("size") + F.size("centre")) * min_overlap_ratio.numerator
    )
    close_rows = salted_join(
        skewed_rows, centroids, ["leader"], "doc_id", "inner"
    ).where(is_close)
    return close_rows.groupBy("doc_id", "copies").agg(
        F.max_by("leader", F.struct("crowd", "leader")).alias("clique")
    )


def _find_spanning_links(
    matrix: DataFrame, places: DataFrame, share: Fraction, tile_rows: int
) -> DataFrame:
    """Return enough links to produce the same connected components as the full graph.

    A skewed block is first multiplied with a small sample of its rows, the pivots. The largest resulting
    component needs no further internal comparisons. All other rows are then compared with the whole
    block, so the choice of pivots affects only performance, never the result.
    """

    def find_links(rows: DataFrame, passive: Column) -> DataFrame:
        no_earlier_blocks = F.array().cast("array<long>")
        return _multiply_blocks(
            matrix, rows, share, tile_rows, passive, no_earlier_blocks
        ).select("doc_id", "root")

    skewed_blocks = _find_skewed_blocks(places, tile_rows)
    if skewed_blocks.isEmpty():
        return find_links(places, F.lit(False))

    places = checkpoint_to_scratch(
        salted_join(
            places.drop("leaders"), skewed_blocks, ["leader"], "doc_id", "left"
        ),
        "places",
    )
    sample_bucket = F.pmod(F.xxhash64("doc_id", "leader"), F.col("crowd") * PIVOT_PART)
    roots = _find_component_roots(
        find_links(places, F.coalesce(sample_bucket > 0, F.lit(False)))
    )

    skewed_rows = places.where("crowd IS NOT NULL").join(roots, "doc_id", "left")
    skewed_rows = checkpoint_to_scratch(
        skewed_rows.withColumn("root", F.coalesce("root", "doc_id")), "crowded-places"
    )
    return roots.unionByName(
        find_links(_flag_largest_group(skewed_rows, "root"), F.col("in_largest"))
    )


def _multiply_blocks(
    matrix: DataFrame,
    places: DataFrame,
    share: Fraction,
    tile_rows: int,
    passive: Column,
    earlier_blocks: Column,
) -> DataFrame:
    """Return each linked row's ``n_links`` and minimum reachable id (``root``) within each pair of tiles.

    A block's ``passive`` rows go into separate tiles, which are multiplied only with its active rows' tiles.
    """

    def multiply_tiles(tiles: pa.Table) -> pa.Table:
        left, right = (
            tiles.filter(tiles["tile"].to_numpy() == tiles[side].to_numpy())
            for side in ("low", "high")
        )
        overlaps = _intersection_sizes(left["shingles"], right["shingles"])
        unions = left["size"].to_numpy()[:, None] + right["size"].to_numpy() - overlaps
        linked = overlaps * share.denominator >= unions * share.numerator
        # A pair that shares several blocks is counted only in the first one.
        linked &= (
            _intersection_sizes(left["earlier_blocks"], right["earlier_blocks"]) == 0
        )
        return _summarise_links(
            linked, left, right, same_tile=tiles["low"][0] == tiles["high"][0]
        )

    places = places.select(
        "doc_id",
        "size",
        "leader",
        passive.alias("passive"),
        earlier_blocks.alias("earlier_blocks"),
    )
    tiling = places.groupBy("leader").agg(
        F.count("*").alias("n_rows"),
        F.sum("size").alias("n_entries"),
        _n_tiles(~F.col("passive"), tile_rows).alias("n_active"),
        _n_tiles(F.col("passive"), tile_rows).alias("n_passive"),
    )
    tiling = checkpoint_to_scratch(
        tiling.where("n_rows > 1 AND n_active > 0"), "tiling"
    )
    n_entries = (
        tiling.agg(F.sum(F.col("n_entries") * F.col("n_active"))).first()[0] or 0
    )
    n_partitions = max(
        get_shuffle_partitions(matrix.sparkSession), n_entries // (8 * TILE_ENTRIES)
    )

    tiled = salted_join(places, tiling, ["leader"], "doc_id", "inner").selectExpr(
        "doc_id",
        "leader",
        "earlier_blocks",
        "if(passive, n_active, 0) + pmod(xxhash64(doc_id), if(passive, n_passive, n_active)) AS tile",
        "n_active + if(passive, 0, n_passive) AS n_partners",
    )
    tile_pairs = join_document_attributes(matrix, tiled, "inner").withColumn(
        "other", F.explode(F.expr("sequence(0L, n_partners - 1)"))
    )
    tile_pairs = tile_pairs.withColumns(
        {"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}
    )
    partitioned = tile_pairs.drop("other", "n_partners").repartition(
        n_partitions, "leader", "low", "high"
    )
    links = partitioned.groupBy("leader", "low", "high").applyInArrow(
        multiply_tiles, "doc_id long, root long, n_links long"
    )
    return checkpoint_to_scratch(links, "links")


def _intersection_sizes(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Return the pairwise intersection sizes of the lists in ``left`` and ``right``."""
    (left_values, left_sizes), (right_values, right_sizes) = from_lists(
        left
    ), from_lists(right)
    shape = len(left_sizes), len(right_sizes)
    if not len(left_values) or not len(right_values):
        return np.zeros(shape, np.int64)
    codes, columns = pd.factorize(
        np.concatenate([left_values.to_numpy(), right_values.to_numpy()])
    )
    left_rows = lengths_to_group_ids(left_sizes)
    left_columns = codes[: len(left_values)]
    right_rows = lengths_to_group_ids(right_sizes)
    right_columns = codes[len(left_values) :]
    right_counts = np.bincount(right_columns, minlength=len(columns))
    is_dense = (
        np.bincount(left_columns, minlength=len(columns)) * right_counts * DENSE_COLUMN
        > shape[0] * shape[1]
    )
    dense_indices = np.cumsum(is_dense) * is_dense

    def to_dense(
        n_rows: int, rows: np.ndarray, column_indices: np.ndarray
    ) -> np.ndarray:
        dense_matrix = np.zeros((n_rows, dense_indices.max() + 1))
        dense_matrix[rows, dense_indices[column_indices]] = 1
        return dense_matrix[:, 1:]

    overlaps = (
        to_dense(shape[0], left_rows, left_columns)
        @ to_dense(shape[1], right_rows, right_columns).T
    )
    sparse_entries = np.flatnonzero((~is_dense & (right_counts > 0))[left_columns])
    if len(sparse_entries):
        rows_by_column = right_rows[np.argsort(right_columns)]
        column_starts = lengths_to_offsets(right_counts)
        for batch in slice_by_weight(
            right_counts[left_columns[sparse_entries]], TILE_ENTRIES
        ):
            rows, shared_columns = (
                left_rows[sparse_entries[batch]],
                left_columns[sparse_entries[batch]],
            )
            matching_rows = rows_by_column[
                concat_ranges(
                    column_starts[shared_columns], right_counts[shared_columns]
                )
            ]
            cells = (
                np.repeat(rows * shape[1], right_counts[shared_columns]) + matching_rows
            )
            overlaps += np.bincount(cells, minlength=overlaps.size).reshape(shape)
    return overlaps.astype(np.int64)


def _summarise_links(
    linked: np.ndarray, left: pa.Table, right: pa.Table, same_tile: bool
) -> pa.Table:
    left_ids = left["doc_id"].to_numpy()
    right_ids = right["doc_id"].to_numpy()
    self_pairs = left_ids[:, None] == right_ids
    adjacency = linked | self_pairs
    linked = linked & ~self_pairs

    def propagate_min(
        edges: np.ndarray, labels: np.ndarray, neighbour_labels: np.ndarray
    ) -> np.ndarray:
        label_matrix = np.broadcast_to(neighbour_labels, edges.shape)
        return np.minimum(
            labels,
            label_matrix.min(axis=1, where=edges, initial=np.iinfo(np.int64).max),
        )

    left_roots = left_ids
    right_roots = propagate_min(adjacency.T, right_ids, left_ids)
    while not np.array_equal(
        updated_roots := propagate_min(adjacency, left_roots, right_roots), left_roots
    ):
        left_roots = updated_roots
        right_roots = propagate_min(adjacency.T, right_roots, updated_roots)

    sides = [(left_ids, left_roots, linked @ right["copies"].to_numpy())]
    if not same_tile:
        sides.append((right_ids, right_roots, left["copies"].to_numpy() @ linked))
    doc_ids, roots, n_links = map(np.concatenate, zip(*sides))
    return pa.table(
        {
            "doc_id": doc_ids[n_links > 0],
            "root": roots[n_links > 0],
            "n_links": n_links[n_links > 0],
        }
    )
