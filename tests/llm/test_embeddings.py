"""Test lattice-hash deduplication and top-k search against brute-force references."""

import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.test_jaccard import reference_components
from tickertone.llm import embeddings
from tickertone.llm.embeddings import E8_ROOTS, LatticeHash, SortedLists

SCHEMA = "vec_id long, embedding array<double>, label int, id string, key string, tile string"
INVALID_VECTORS = [
    None,
    [None, 1.0],
    [math.nan, 1.0],
    [math.inf, 1.0],
    [1.0, -math.inf],
]


def create_embeddings_df(spark, rows):
    return spark.createDataFrame([(*row, "x", "y", "z") for row in rows], SCHEMA)


def rotate_to_cosine(rng, vectors, cosine):
    """Return random unit vectors with exactly the given cosine similarity to ``vectors``."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    return cosine * unit_vectors + np.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def has_bucket_collision(left, right):
    return ((left == right[..., :1]) | (right == left[..., :1])).any(axis=(-2, -1))


def test_nearest_e8_returns_closest_lattice_point():
    points = np.random.default_rng(0).normal(scale=3, size=(2_000, 8))
    centres = embeddings.nearest_e8(points)
    assert E8_ROOTS.shape == (240, 8) and ((E8_ROOTS**2).sum(axis=1) == 2).all()
    assert (centres.sum(axis=1) % 2 == 0).all() and (
        centres % 1 == centres[:, :1] % 1
    ).all()
    assert ((points - centres) @ E8_ROOTS.T <= 1 + 1e-9).all()


@pytest.mark.parametrize(
    "width, threshold, hashing",
    [
        (64, 0.98, LatticeHash()),
        (768, 0.98, LatticeHash()),
        (64, 0.95, LatticeHash(tables=20, blocks=5)),
    ],
)
def test_pairs_at_threshold_collide_and_unrelated_pairs_do_not(
    width, threshold, hashing
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1_500, width))
    cells, neighbour_cells = (
        hashing.cells(batch, threshold)
        for batch in (vectors, rotate_to_cosine(rng, vectors, threshold))
    )
    assert (
        has_bucket_collision(cells, neighbour_cells).mean()
        > 0.99
        > has_bucket_collision(cells[..., :1], neighbour_cells[..., :1]).mean()
    )
    assert has_bucket_collision(cells[:300, None], cells[None, 300:600]).mean() < 0.002


def test_sized_for_bounds_false_candidates_and_preserves_recall():
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3_000, 64))
    assert LatticeHash().sized_for(50_000, 0.98) == LatticeHash()
    for n_vectors in (10**6, 10**7):
        hashing = LatticeHash().sized_for(n_vectors, 0.98)
        cells = np.vstack(
            [hashing.cells(batch, 0.98) for batch in np.split(vectors, 6)]
        )
        assert (
            has_bucket_collision(
                cells[:1_000],
                hashing.cells(rotate_to_cosine(rng, vectors[:1_000], 0.98), 0.98),
            ).mean()
            > 0.99
        )
        primary_cell_counts = Counter(cells[..., 0].ravel().tolist())
        n_collisions = (
            sum(primary_cell_counts[cell] for cell in cells.ravel().tolist())
            - cells[..., 0].size
        )
        assert (
            n_vectors * n_collisions / len(vectors) ** 2
            < 2 * embeddings.MAX_FALSE_CANDIDATES
        )


def test_edges_and_components_match_brute_force_across_tiles(spark):
    rng = np.random.default_rng(2)
    base_vectors = rng.normal(size=(150, 64))
    cluster = rotate_to_cosine(rng, np.tile(base_vectors[0], (120, 1)), 0.99)
    vectors = np.vstack(
        [
            base_vectors,
            rotate_to_cosine(rng, base_vectors[:50], 0.9801),
            rotate_to_cosine(rng, base_vectors[50:], 0.9799),
            cluster,
        ]
    )
    vectors = np.vstack([vectors, vectors[::9], 1e200 * vectors[1:3]])
    ids = rng.permutation(len(vectors))
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    unit_vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    is_similar = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels == labels[:, None])
        & (ids != ids[:, None])
    )
    cells = LatticeHash().cells(unit_vectors, 0.98)
    adjacency = is_similar & has_bucket_collision(cells[:, None], cells[None])
    assert adjacency.sum() > 0.99 * is_similar.sum()

    df = create_embeddings_df(
        spark, zip(ids.tolist(), vectors.tolist(), labels.tolist())
    )
    component_by_id = reference_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    assert sorted(
        embeddings.find_near_duplicate_vectors(df, tile_rows=16).collect()
    ) == sorted(
        (vec_id, degree, component_by_id[vec_id], component_by_id[vec_id] == vec_id)
        for vec_id, degree in zip(ids, adjacency.sum(axis=1))
    )


def test_invalid_and_incompatible_vectors_have_no_matches(spark):
    unmatched = [
        (vec_id, vector, 1)
        for vec_id, vector in enumerate([*INVALID_VECTORS, [], [0.0, -0.0]] * 2)
    ]
    unmatched += [
        (50, [1.0, 2.0], None),
        (51, [1.0, 2.0], None),
        (52, [1.0, 2.0], 2),
        (53, [1.0, 2.0, 0.0], 1),
    ]
    matched = [(60, [1.0, 2.0], 1), (60, [1.0, 2.0], 1), (61, [2.0, 4.0], 1)]
    actual = embeddings.find_near_duplicate_vectors(
        create_embeddings_df(spark, [*unmatched, *matched, (None, [1.0, 2.0], 1)])
    ).collect()
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in unmatched] + [
        (60, 2, 60, True)
    ] * 2
    assert Counter(map(tuple, actual)) == Counter(
        [*expected, (61, 2, 60, False), (None, 0, None, False)]
    )


def brute_force_top_k(queries, candidates, k=5):
    def score(x, y):
        return sum(math.floor(256 * a) * math.floor(256 * b) for a, b in zip(x, y))

    return sorted(
        (query_id, rank, vec_id, -neg_score)
        for query_id, query in queries
        for ranking in [
            sorted(
                (-score(query, vector), vec_id)
                for vec_id, vector in candidates
                if vec_id != query_id
            )
        ]
        for rank, (neg_score, vec_id) in enumerate(ranking[:k], 1)
    )


def test_search_matches_brute_force_on_sample_embeddings(spark, market_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in pq.read_table(f"{market_dir}/embeddings.parquet").to_pylist()
    ]
    result_df = embeddings.search_embeddings(spark, market_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert sorted(result_df.collect()) == brute_force_top_k(
        [row for row in rows if row[0] % 50 == 0], rows
    )


def test_search_matches_brute_force_across_blocks_with_ties_and_edge_cases(spark):
    vectors = (np.random.default_rng(3).integers(-2, 3, (300, 3)) / 256).tolist()
    valid_rows = [
        *enumerate(vectors),
        (300, []),
        (301, [0.0] * 3),
        (302, [0.004]),
        (303, [-9e5, 1.5, -7.25]),
    ]
    valid_rows += [(304, [-8e5, -3.5, 0.0]), *[(7, vectors[7])] * 9]
    df = create_embeddings_df(
        spark,
        [
            (*row, None)
            for row in [
                *valid_rows,
                *enumerate(INVALID_VECTORS, 400),
                (None, [9.0] * 3),
            ]
        ],
    )
    actual = embeddings.top_k_inner_products(
        df, df, index_rows=110, query_rows=120
    ).collect()
    assert sorted(actual) == brute_force_top_k(dict(valid_rows).items(), valid_rows)


def test_search_returns_all_candidates_when_fewer_than_k(spark, corpus_folder):
    corpus_dir = corpus_folder(embeddings=[(0, [1.0]), (1, [-0.5]), (2, [3e38])])
    assert sorted(embeddings.search_embeddings(spark, corpus_dir).collect()) == [
        (0, 1, 2, 2**63 - 1),
        (0, 2, 1, -32_768),
    ]


def test_score_bound_terminates_search_early():
    matrix = np.floor(np.random.default_rng(4).normal(scale=100, size=(20_000, 4)))
    index = SortedLists(np.arange(len(matrix)), matrix)
    query = np.array([3.0, -2.0, 1.0, 0.0])
    _, ids, _ = index.top(np.array([-1]), query[None], 5)
    assert ids.tolist() == np.argsort(-(matrix @ query), kind="stable")[:5].tolist()
    assert index.rows_scored < len(matrix) / 4


@settings(deadline=None, max_examples=300)
@given(
    st.integers(0, 2**32),
    st.integers(1, 200),
    st.integers(1, 4),
    st.integers(1, 6),
    st.sampled_from([1, 3, 50]),
)
def test_batched_queries_each_return_their_own_top_k(seed, n_rows, width, k, max_value):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(-max_value, max_value + 1, (n_rows, width)).astype(np.float32)
    query_ids = np.unique(rng.integers(0, n_rows, rng.integers(1, 6)))
    query_indices, ids, scores = SortedLists(np.arange(n_rows), matrix).top(
        query_ids, matrix[query_ids], k
    )
    rows = list(enumerate((matrix / 256).tolist()))
    expected = brute_force_top_k([rows[query_id] for query_id in query_ids], rows, k)
    assert list(zip(query_ids[query_indices], ids, scores)) == [
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    ]


@pytest.mark.parametrize(
    "job", [embeddings.deduplicate_embeddings, embeddings.search_embeddings]
)
def test_empty_input_returns_no_rows(spark, corpus_folder, job):
    assert job(spark, corpus_folder()).collect() == []
