"""Near-duplicate embedding detection with E8 lattice LSH, and exact top-k search with the threshold algorithm."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    exists,
    explode,
    floor,
    forall,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType, StructType

from tickertone.cluster import materialize, get_shuffle_partitions
from tickertone.llm.components import connected_components, find_component_roots
from tickertone.llm.skew import find_hot_keys, salted_join

MAX_FALSE_CANDIDATES = 4
MAX_BLOCKS = 8
TILE_ROWS = 1024
INDEX_ROWS = 32_768
QUERY_ROWS = 32_768

_TARGET_MISS_RATE = 0.003
_NUM_TRIAL_TABLES = 10_000

# These limit the number of scores a search holds in memory at once.
_QUERY_BATCH_SIZE = 1024
_MAX_STRIDE = 2048

# The 240 shortest vectors of E8: the offsets from a lattice point to the points whose cells share a face with its own.
E8_ROOTS = np.array(
    [root for root in product((-1, 0, 1), repeat=8) if root.count(0) == 6]
    + [root for root in product((-0.5, 0.5), repeat=8) if root.count(0.5) % 2 == 0]
)


def _is_finite(vector: Column) -> Column:
    """Check that a vector and all its components are non-null and finite. Spark treats NaN as greater than infinity."""
    return coalesce(forall(vector, lambda x: F.abs(x) < math.inf), lit(False))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to ``width``."""
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors)
    )
    return matrix


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to a magnitude near 1. This is exact and prevents overflow when squaring."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point to each 8-dimensional row (Conway and Sloane, 1982).

    E8 consists of the integer points with an even sum, plus the same points shifted by one half. For each coset, round
    every coordinate, and if the sum is odd, round the coordinate with the largest error the other way.
    """
    candidates = []
    for shift in (0.0, 0.5):
        rounded = np.rint(points - shift)
        error = points - shift - rounded
        odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
        max_error_dims = np.abs(error[odd_rows]).argmax(axis=1)
        rounded[odd_rows, max_error_dims] += np.where(
            error[odd_rows, max_error_dims] < 0, -1, 1
        )
        candidates.append(rounded + shift)
    int_sq_dist, half_sq_dist = (
        ((points - candidate) ** 2).sum(axis=1, keepdims=True)
        for candidate in candidates
    )
    return np.where(int_sq_dist <= half_sq_dist, *candidates)


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe locality-sensitive hashing (LSH) on the E8 lattice.

    In each of ``tables`` hash tables, ``blocks`` random 8-dimensional projections are decoded to E8 and together
    identify a vector's home cell. The vector also probes the adjacent cells across the ``probes`` nearest faces.
    ``noise`` is the standard deviation, per projected coordinate and in lattice units, of the difference between two
    vectors exactly at the threshold; smaller values give wider cells. A lower threshold also widens the cells, which
    then requires more blocks to limit false positives and more tables to maintain recall.
    """

    tables: int = 8
    blocks: int = 3
    probes: int = 3
    noise: float = 0.085
    seed: int = 0

    def sized_for(self, n_vectors: int, threshold: float) -> "LatticeHash":
        """Return a configuration with enough blocks for about ``MAX_FALSE_CANDIDATES`` false positives per vector at most.

        Each added block reduces false positives sharply and recall slightly. Tables are added to restore recall.
        """
        tuned = self
        block_collision_rate = replace(self, blocks=1, probes=0)._chance_to_meet(
            0, threshold
        )
        n_probes = n_vectors * (2 * self.probes + 1)
        while (
            tuned.blocks < MAX_BLOCKS
            and n_probes * tuned.tables * block_collision_rate**tuned.blocks
            > MAX_FALSE_CANDIDATES
        ):
            tuned = replace(tuned, blocks=tuned.blocks + 1)
            miss_rate = np.clip(
                1 - tuned._chance_to_meet(threshold, threshold), 0.01, 0.99
            )
            tuned = replace(
                tuned,
                tables=max(
                    self.tables, math.ceil(math.log(_TARGET_MISS_RATE, miss_rate))
                ),
            )
        return tuned

    def _chance_to_meet(self, cosine: float, threshold: float) -> float:
        """Estimate the per-table collision probability of two vectors. Only the angle matters, so a 2D pair is used."""
        pair = np.array([[1, 0], [cosine, math.sqrt(max(1 - cosine**2, 0))]])
        left_cells, right_cells = replace(self, tables=_NUM_TRIAL_TABLES).cells(
            pair, threshold
        )
        return (
            ((left_cells == right_cells[:, :1]) | (right_cells == left_cells[:, :1]))
            .any(axis=1)
            .mean()
        )

    def cells(self, matrix: np.ndarray, threshold: float) -> np.ndarray:
        """Return the probed cell ids, indexed by row, table and probe. Probe 0 is the home cell."""
        rng = np.random.default_rng(self.seed)
        projected_dims = self.tables * self.blocks * 8
        scale = self.noise / math.sqrt(max(2 - 2 * threshold, 1e-12))
        projection = rng.normal(scale=scale, size=(matrix.shape[1], projected_dims))
        unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        points = (
            unit_vectors @ projection + rng.uniform(0, 2, projected_dims)
        ).reshape(-1, 8)
        centres = nearest_e8(points)
        # A cell id is linear in the cell's centre, so an adjacent cell's id is the home id plus the hash of the offset.
        factors = rng.integers(-(2**63), 2**63, (self.tables, self.blocks, 8))
        home_ids = (
            (2 * centres).astype(np.int64).reshape(len(matrix), *factors.shape)
            * factors
        ).sum(axis=(2, 3))
        offsets = (factors @ (2 * E8_ROOTS.T).astype(np.int64)).reshape(
            1, self.tables, -1
        )
        face_distances = ((centres - points) @ E8_ROOTS.T).reshape(
            len(matrix), self.tables, -1
        )
        nearest = np.argpartition(face_distances, self.probes, axis=2)[
            :, :, : self.probes
        ]
        return home_ids[:, :, None] + np.pad(
            np.take_along_axis(offsets, nearest, axis=2), [(0, 0), (0, 0), (1, 0)]
        )


def _find_tile_pairs(
    matrix: np.ndarray,
    cells: np.ndarray,
    order: np.ndarray,
    probe_rows: np.ndarray,
    home_rows: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (probe, home) row pairs that first collide in this tile and have a cosine of at least ``threshold``.

    The last table in ``cells`` must be this tile's. If two vectors probe each other's home cell, the pair is emitted
    only where the probing vector comes first in ``order``.
    """
    norms = np.linalg.norm(matrix, axis=1)
    cosines = (
        matrix[probe_rows]
        @ matrix[home_rows].T
        / np.outer(norms[probe_rows], norms[home_rows])
    )
    rows, columns = np.nonzero(cosines >= threshold)
    probe_idx = probe_rows[rows]
    home_idx = home_rows[columns]
    for table in range(cells.shape[1] - 1):
        if not len(probe_idx):
            break
        cell_ids = cells[:, table]
        seen = (
            (cell_ids[probe_idx] == cell_ids[home_idx, :1])
            | (cell_ids[home_idx] == cell_ids[probe_idx, :1])
        ).any(axis=1)
        probe_idx = probe_idx[~seen]
        home_idx = home_idx[~seen]
    is_mutual = (cells[home_idx, -1] == cells[probe_idx, -1, :1]).any(axis=1)
    should_emit = ~is_mutual | (order[probe_idx] < order[home_idx])
    return probe_idx[should_emit], home_idx[should_emit]


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    lsh: LatticeHash = LatticeHash(),
    tile_rows: int = TILE_ROWS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Return each input row's id, ``n_links``, ``component_id`` (the smallest id in its component) and ``kept`` flag.

    Two vectors with the same label and dimension are linked if one probes the other's home cell in any table and their
    double-precision cosine similarity is at least ``threshold``. The default LSH has over 99% recall at the threshold,
    and higher recall for closer pairs. It is tuned for the largest label, so the number of candidates per vector does
    not grow with the input. Identical vectors are hashed once and weighted by their count. Large cells are split into
    tiles of about ``tile_rows`` per side, and each tile returns counts and a spanning forest instead of all its pairs.

    A row has no links if its id or label is null, or its vector is null, empty, zero or contains a null or non-finite
    component. A row with a null id has no component and is not kept. Repeated rows are duplicates of each other.
    Other columns are ignored, and empty input produces empty output.
    """
    label_sizes = (
        embeddings.select(col(label_column).alias("label"))
        .dropna()
        .groupBy("label")
        .count()
    )
    lsh = lsh.sized_for(label_sizes.agg(F.max("count")).first()[0] or 0, threshold)
    vector = col("vector")
    cells_per_table = lsh.probes + 1
    is_valid = col("id").isNotNull() & col("label").isNotNull() & _is_finite(vector)
    key = struct(
        xxhash64("label", "vector").alias("order"),
        xxhash64("vector", "label").alias("check"),
    )
    keyed_rows = embeddings.select(
        col(id_column).cast("long").alias("id"),
        col(vector_column).cast("array<double>").alias("vector"),
        col(label_column).alias("label"),
    ).withColumn("key", when(is_valid & exists(vector, lambda x: x != 0), key))
    distinct_vectors = (
        keyed_rows.filter(col("key").isNotNull())
        .groupBy("key", xxhash64("label", F.size("vector")).alias("space"), "vector")
        .agg(F.min("id").alias("id"), count("*").alias("copies"))
    )

    def add_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = pc.list_value_length(batch["vector"]).to_numpy()
            for width in np.unique(widths):
                for chunk in pa.table(batch.filter(widths == width)).to_batches(
                    max_chunksize=256
                ):
                    cells = lsh.cells(
                        _rescale_rows(_matrix(chunk["vector"], width)), threshold
                    )
                    cell_lists = pa.FixedSizeListArray.from_arrays(
                        cells.ravel(), lsh.tables * cells_per_table
                    )
                    yield chunk.append_column(
                        "cells", cell_lists.cast(pa.list_(pa.int64()))
                    )

    hashed_schema = StructType([*distinct_vectors.schema]).add(
        "cells", ArrayType(LongType())
    )
    hashed = materialize(distinct_vectors.mapInArrow(add_cells, hashed_schema))

    # Shuffle vectors only to cells that can produce a pair: those with a home vector and at least one other vector.
    probes = hashed.select("key", "space", posexplode("cells")).select(
        "key",
        xxhash64("space", floor(col("pos") / cells_per_table), "col").alias("cell"),
        floor(col("pos") / cells_per_table).alias("table"),
        (col("pos") % cells_per_table == 0).alias("is_home"),
    )
    candidate_cells = materialize(
        probes.groupBy("cell")
        .agg(count("*").alias("visitors"), count_if("is_home").alias("residents"))
        .filter((col("visitors") > 1) & (col("residents") > 0))
        .select(
            "cell",
            "visitors",
            ceil(col("visitors") / tile_rows).alias("rows"),
            ceil(col("residents") / tile_rows).alias("columns"),
        )
    )
    # Replicate each vector across one row of the cell's tile grid and, in its home cell, across one column as well.
    row = pmod("key.order", "rows")
    column = pmod("key.check", "columns")
    row_tiles = sequence(row * col("columns"), (row + 1) * col("columns") - 1)
    column_tiles = sequence(column, col("rows") * col("columns") - 1, col("columns"))
    tile_assignments = (
        salted_join(
            probes,
            candidate_cells,
            find_hot_keys(candidate_cells.select("cell", "visitors")),
            dealt_by="key",
        )
        .withColumn(
            "tile",
            explode(
                when(col("is_home"), array_union(row_tiles, column_tiles)).otherwise(
                    row_tiles
                )
            ),
        )
        .withColumn("visits", floor(col("tile") / col("columns")) == row)
        .withColumn(
            "resides", col("is_home") & (col("tile") % col("columns") == column)
        )
    )
    tiles = (
        tile_assignments.join(hashed, "key")
        .repartition(get_shuffle_partitions(embeddings.sparkSession), "cell", "tile")
        .groupBy("cell", "tile", "table")
        .agg(
            collect_list(
                struct("key", "id", "copies", "vector", "cells", "visits", "resides")
            ).alias("members")
        )
        .select("table", "members")
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = pa.RecordBatch.from_struct_array(batch["members"].flatten())
            ids = members["id"].to_numpy()
            copies = members["copies"].to_numpy()
            order = members["key"].field("order")
            cells = (
                members["cells"]
                .flatten()
                .to_numpy()
                .reshape(len(ids), lsh.tables, cells_per_table)
            )
            side_masks = [
                members[name].to_numpy(zero_copy_only=False)
                for name in ("visits", "resides")
            ]
            n_links, roots = np.zeros_like(ids), ids.copy()
            for table, (start, end) in zip(
                batch["table"].to_pylist(),
                pairwise(batch["members"].offsets.to_pylist()),
            ):
                tile, size = slice(start, end), end - start
                matrix = _rescale_rows(
                    members["vector"][tile].flatten().to_numpy().reshape(size, -1)
                )
                sides = [np.flatnonzero(mask[tile]) for mask in side_masks]
                left, right = _find_tile_pairs(
                    matrix,
                    cells[tile, : table + 1],
                    order[tile].to_numpy(),
                    *sides,
                    threshold,
                )
                if len(left):
                    np.add.at(
                        n_links[tile],
                        np.append(left, right),
                        copies[tile][np.append(right, left)],
                    )
                    roots[tile] = ids[tile][find_component_roots(left, right, size)]
            yield pa.record_batch(
                {"key": members["key"], "id": ids, "root": roots, "found": n_links}
            ).filter(n_links > 0)

    verified_schema = (
        "key struct<order long, check long>, id long, root long, found long"
    )
    verified = materialize(tiles.mapInArrow(verify_candidates, verified_schema))
    components = connected_components(
        verified.filter(col("id") != col("root")).select("id", "root")
    )
    results_by_key = materialize(
        hashed.join(
            verified.groupBy("key").agg(F.sum("found").alias("found")), "key", "left"
        )
        .join(components, "id", "left")
        .select(
            "key",
            (col("copies") - 1 + coalesce("found", lit(0))).alias("n_links"),
            coalesce("component_id", "id").alias("component_id"),
        )
    )
    return (
        salted_join(
            keyed_rows.dropna(subset="key"),
            results_by_key,
            find_hot_keys(hashed.select("key", "copies")),
            dealt_by="id",
        )
        .select("id", "n_links", "component_id")
        .union(keyed_rows.filter(col("key").isNull()).select("id", lit(0), "id"))
        .withColumn("kept", coalesce(col("id") == col("component_id"), lit(False)))
        .withColumnRenamed("id", id_column)
    )


class SortedLists:
    """An index over a block of integer vectors ordered by id, with one sorted list per dimension."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray):
        self._ids, self._matrix = ids, matrix
        sorted_indices = np.argsort(np.ascontiguousarray(matrix.T), axis=1)
        self._values = np.take_along_axis(matrix.T, sorted_indices, axis=1)
        self._places = np.empty(sorted_indices.shape, np.int32)
        np.put_along_axis(self._places, sorted_indices, np.arange(len(ids)), axis=1)
        self.rows_scored = 0

    def top(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find each query's top ``k`` rows with the threshold algorithm (Fagin, Lotem and Naor, 2003).

        Rows with the query's own id are excluded. All queries share one scan of the sorted lists, from the top for
        positive components and from the bottom for negative ones, and each row is fully scored when first seen. A
        query's inner product with the values at the current depth is an upper bound for all unseen rows, so the query
        stops once its kth best score exceeds that bound. Equality is not enough, since an unseen row might win the
        tie. Returns arrays of query indices, row ids and inner products, best first per query.
        """
        last = len(self._ids) - 1
        sentinel = len(self._ids)
        from_bottom = self._places[(queries < 0).any(axis=0)].min(axis=0, initial=last)
        from_top = last - self._places[(queries > 0).any(axis=0)].max(axis=0, initial=0)
        first_seen_depth = np.minimum(from_bottom, from_top)
        unseen = np.argsort(first_seen_depth, kind="stable")
        stride = k
        score_type = self._matrix.dtype if self._matrix.dtype.kind == "f" else object
        best_rows = np.full((len(queries), k), sentinel)
        best_scores = np.full((len(queries), k), -np.inf, score_type)
        active = np.arange(len(queries))
        while len(active) and len(unseen):
            batch_rows = unseen[:stride]
            unseen = unseen[stride:]
            stride = min(2 * stride, _MAX_STRIDE)
            active_queries = queries[active]
            products = active_queries @ self._matrix[batch_rows].T
            self.rows_scored += products.size

            active_idx, batch_idx = np.divmod(
                np.flatnonzero(products >= best_scores[active, -1:]), len(batch_rows)
            )
            query_idx = active[active_idx]
            rows = batch_rows[batch_idx]
            scores = products[active_idx, batch_idx]
            beats_kth = (scores > best_scores[query_idx, -1]) | (
                rows < best_rows[query_idx, -1]
            )
            is_candidate = beats_kth & (self._ids[rows] != query_ids[query_idx])
            query_idx = np.append(active.repeat(k), query_idx[is_candidate])
            rows = np.append(best_rows[active], rows[is_candidate])
            scores = np.append(best_scores[active], scores[is_candidate])
            order = np.lexsort((rows, -scores, query_idx))
            top_k_idx = order[
                query_idx[order].searchsorted(active)[:, None] + np.arange(k)
            ]
            best_rows[active], best_scores[active] = rows[top_k_idx], scores[top_k_idx]

            if len(unseen):
                depth = first_seen_depth[unseen[0]]
                frontier = np.where(
                    active_queries > 0,
                    self._values[:, last - depth],
                    self._values[:, depth],
                )
                active = active[
                    best_scores[active, -1] <= (active_queries * frontier).sum(axis=1)
                ]
        is_filled = best_rows != sentinel
        return (
            np.nonzero(is_filled)[0],
            self._ids[best_rows[is_filled]],
            best_scores[is_filled],
        )


def _quantise(matrices: list[np.ndarray], scale: int) -> list[np.ndarray]:
    """Quantise two matrices to ``floor(scale * x)``, using the fastest dtype that keeps their inner products exact."""
    with np.errstate(over="ignore"):
        quantised = [np.nan_to_num(np.floor(scale * matrix)) for matrix in matrices]
    score_bound = (
        math.prod(int(np.abs(matrix).max()) + 1 for matrix in quantised)
        * quantised[0].shape[1]
    )
    if score_bound < 2**53:
        return [
            matrix.astype(np.float32 if score_bound < 2**24 else np.float64)
            for matrix in quantised
        ]
    return [np.frompyfunc(int, 1, 1)(matrix) for matrix in quantised]


def top_k_inner_products(
    queries: DataFrame,
    embeddings: DataFrame,
    k: int = 5,
    scale: int = 256,
    index_rows: int = INDEX_ROWS,
    query_rows: int = QUERY_ROWS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's exact top ``k``, excluding its own id.

    Vectors are quantised to ``floor(scale * x)`` and scored by inner product, with ties broken by the smaller id. Each
    index block of up to about ``index_rows`` rows is searched with each block of ``query_rows`` queries, and the
    results are merged. Each side is shuffled once per block of the other, so equal block sizes shuffle the least data.

    Rows are dropped if their id or vector is null, or a component is null or non-finite. Shorter vectors are
    zero-padded. Queries are deduplicated, while a duplicate candidate can occupy several ranks. Scores are clamped to
    the range of a long. Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    columns = col(id_column).cast("long").alias("id"), col(vector_column).cast(
        "array<double>"
    ).alias("vector")
    is_valid = col("id").isNotNull() & _is_finite(col("vector"))
    distinct_queries = queries.select(*columns).filter(is_valid).distinct()
    # At most k duplicates of a row can appear in the top k.
    candidates = (
        embeddings.select(*columns)
        .filter(is_valid)
        .groupBy("id", "vector")
        .agg(least(count("*"), lit(k)).alias("repeats"))
    )
    cores = embeddings.sparkSession.sparkContext.defaultParallelism
    index_blocks = max(1, math.ceil(embeddings.count() / index_rows))
    query_blocks = max(
        math.ceil(cores / index_blocks), math.ceil(queries.count() / query_rows)
    )

    def search_tile(query_block: pa.Table, index_block: pa.Table) -> pa.Table:
        schema = pa.schema(
            dict.fromkeys(["query_id", "query_hash", "vec_id", "score"], pa.int64())
        )
        if not (len(query_block) and len(index_block)):
            return schema.empty_table()
        index_block = index_block.take(
            np.repeat(np.arange(len(index_block)), index_block["repeats"])
        ).sort_by("id")
        width = max(
            1,
            *(
                pc.max(pc.list_value_length(side["vector"])).as_py()
                for side in (query_block, index_block)
            ),
        )
        query_matrix, index_matrix = _quantise(
            [_matrix(side["vector"], width) for side in (query_block, index_block)],
            scale,
        )
        index = SortedLists(index_block["id"].to_numpy(), index_matrix)
        results = []
        query_ids = query_block["id"].to_numpy()
        hashes = query_block["hash"].to_numpy()
        for start in range(0, len(query_block), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            query_idx, ids, scores = index.top(query_ids[batch], query_matrix[batch], k)
            scores = [max(-(2**63), min(int(score), 2**63 - 1)) for score in scores]
            result_columns = [
                query_ids[batch][query_idx],
                hashes[batch][query_idx],
                ids,
                scores,
            ]
            results.append(pa.record_batch(result_columns, schema=schema))
        return pa.Table.from_batches(results)

    # Tile i * query_blocks + j pairs index block i with query block j.
    n_tiles = index_blocks * query_blocks
    row_hash = xxhash64("id", "vector")
    first_tile = pmod(row_hash, index_blocks) * query_blocks
    candidate_tile_ids = sequence(first_tile, first_tile + (query_blocks - 1))
    query_tile_ids = sequence(
        pmod(row_hash, query_blocks), lit(n_tiles - 1), lit(query_blocks)
    )
    n_partitions = max(
        min(n_tiles, 64 * cores), get_shuffle_partitions(embeddings.sparkSession)
    )
    tiled_queries = distinct_queries.select(
        "*", row_hash.alias("hash"), explode(query_tile_ids).alias("tile")
    )
    tiled_candidates = candidates.withColumn("tile", explode(candidate_tile_ids))
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        desc("score"), "vec_id"
    )
    return (
        tiled_queries.repartition(n_partitions, "tile")
        .groupBy("tile")
        .cogroup(tiled_candidates.repartition(n_partitions, "tile").groupBy("tile"))
        .applyInArrow(
            search_tile, "query_id long, query_hash long, vec_id long, score long"
        )
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def deduplicate_embeddings(
    spark: SparkSession, data_dir: str, threshold: float = 0.98
) -> DataFrame:
    """Return each embedding's near-duplicate count within its label, its component id, and whether to keep it."""
    return find_near_duplicate_vectors(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"), threshold
    )


def search_embeddings(
    spark: SparkSession, data_dir: str, every: int = 50, k: int = 5
) -> DataFrame:
    """Return the top ``k`` other embeddings by inner product for each embedding whose id is a multiple of ``every``."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return top_k_inner_products(
        embeddings.filter(col("vec_id") % every == 0), embeddings, k
    )
