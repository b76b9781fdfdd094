"""An exact Jaccard self-join on word shingles by prefix filtering (PPJoin+; Xiao, Wang, Lin and Yu, 2008).

1. Deduplicate identical texts, keeping the smallest id.
2. Count shingle frequencies across all texts and sort each set by ascending frequency. Shingles that occur once cannot
   be shared and only contribute to the set size. A text whose prefix holds only such shingles is pruned here.
3. Join texts on their prefix shingles, applying the length and positional filters. Each text is first compared only
   with the leader of each prefix shingle, which connects a group of near-duplicates in linear time.
4. Process the remaining candidates as pairs of size-bounded bundles of texts: each text in one bundle probes an
   inverted index of the other's prefixes, using the same filters. When only the groups are needed, texts that are
   already connected are not compared, so a group is never expanded into all its pairs.

The suffix filter is applied before a candidate's overlap is counted, and no pair is verified twice. Shingles are
compared by 56-bit hashes. Lookups by shingle, leader, component or text salt their hot keys.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    row_number,
    sha2,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from tickertone.cluster import materialize, repartition_by_keys, get_shuffle_partitions
from tickertone.llm.components import connected_components
from tickertone.llm.skew import find_hot_keys, salted_join, with_salt

BLOCK_BYTES = 6 << 20
SHINGLES_PER_BATCH = 16_384

_SUFFIX_FILTER_DEPTH = 2


def compute_shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's shingles of ``words`` words.

    A shorter text produces a single shingle. Texts must not be blank.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts)))
    encoded = tokens.values.cast(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    token_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        encoded.indices
    ]
    multipliers = np.array(
        [xxhash.xxh3_64_intdigest(b"", position) | 1 for position in range(words)],
        np.uint64,
    )
    shingle_hashes = np.zeros(max(0, len(token_hashes) - words + 1), np.uint64)
    for position, multiplier in enumerate(multipliers):
        shingle_hashes += (
            token_hashes[position : position + len(shingle_hashes)] * multiplier
        )
    shingle_sets = []
    for start, end in pairwise(tokens.offsets.to_pylist()):
        if end - start < words:
            shingle_sets.append(
                (token_hashes[start:end] * multipliers[: end - start]).sum(
                    keepdims=True
                )
            )
        else:
            sorted_hashes = np.sort(shingle_hashes[start : end - words + 1])
            shingle_sets.append(
                sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
            )
    return shingle_sets


def _build_ordered_sets(
    texts: DataFrame, blocks: int, words: int, threshold: Fraction
) -> DataFrame:
    """Return each distinct text's ``digest``, smallest ``id``, ``size`` and shared shingles, rarest first.

    Texts are shuffled once, into blocks. Each block sends partial counts to the shingles' hash buckets and receives
    the corpus totals in the same order, so even the most frequent shingle is shuffled only once per block. Counts are
    keyed by bucket and 32 bits of the hash; a collision only inflates a shingle's frequency, equally in every text.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(
                {
                    "digest": batch["digest"],
                    "id": batch["id"],
                    "row": np.arange(len(batch)),
                }
            )
            unique_keys = keys.group_by("digest", use_threads=False).aggregate(
                [("id", "min"), ("row", "min")]
            )
            for chunk in unique_keys.to_batches(max_chunksize=1000):
                yield pa.record_batch(
                    [
                        chunk["digest"],
                        chunk["id_min"],
                        batch["text"].take(chunk["row_min"]),
                    ],
                    columns,
                )

    def compute_count_keys(shingle_sets: list[np.ndarray]) -> np.ndarray:
        shingles = np.concatenate(shingle_sets)
        return (shingles >> 32) * blocks >> 32 << 32 | shingles & 0xFFFFFFFF

    def count_block_shingles(block: pa.Table) -> pa.Table:
        keys, counts = np.unique(
            compute_count_keys(
                compute_shingle_sets(block["text"].combine_chunks(), words)
            ),
            return_counts=True,
        )
        buckets, starts = np.unique(keys >> 32, return_index=True)
        return pa.table(
            {
                "block": np.full(len(buckets), block["block"][0].as_py()),
                "bucket": buckets.astype(np.int64),
                "keys": [
                    chunk.tobytes()
                    for chunk in np.split(keys.astype(np.uint32), starts[1:])
                ],
                "counts": [
                    chunk.tobytes()
                    for chunk in np.split(counts.astype(np.uint32), starts[1:])
                ],
            }
        )

    def aggregate_bucket_counts(bucket: pa.Table) -> pa.Table:
        keys, counts = (
            np.frombuffer(b"".join(bucket[name].to_pylist()), np.uint32)
            for name in ("keys", "counts")
        )
        key_indices = np.unique(keys, return_inverse=True)[1]
        # Quantise frequencies on a log scale, with three bins per doubling; bin 0 means the shingle occurs once.
        freq_bins = np.round(3 * np.log2(np.bincount(key_indices, counts))).astype(
            np.uint8
        )[key_indices]
        ends = np.cumsum(pc.binary_length(bucket["keys"]).to_numpy() // 4)
        serialized_bins = [chunk.tobytes() for chunk in np.split(freq_bins, ends[:-1])]
        return pa.table(
            {
                "block": bucket["block"],
                "bucket": bucket["bucket"],
                "steps": serialized_bins,
            }
        )

    def sort_shingles_by_frequency(block: pa.Table, frequencies: pa.Table) -> pa.Table:
        shingle_sets = compute_shingle_sets(block["text"].combine_chunks(), words)
        freq_bins = np.frombuffer(
            b"".join(frequencies.sort_by("bucket")["steps"].to_pylist()), np.uint8
        )
        freq_bins = freq_bins[
            np.unique(compute_count_keys(shingle_sets), return_inverse=True)[1]
        ]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        shared = []
        for shingles, text_bins in zip(
            shingle_sets, np.split(freq_bins, np.cumsum(sizes)[:-1])
        ):
            if (
                np.count_nonzero(text_bins) * threshold.denominator
                < len(text_bins) * threshold.numerator
            ):
                shared.append(None)
            else:
                shared.append(
                    np.sort(
                        (text_bins.astype(np.uint64) << 56 | shingles >> 8)[
                            text_bins > 0
                        ]
                    ).view(np.int64)
                )
        shared = pa.array(shared, pa.list_(pa.int64()))
        return pa.table(
            {
                "digest": block["digest"],
                "id": block["id"],
                "size": sizes,
                "shared": shared,
            }
        )

    columns = ["digest", "id", "text"]
    distinct_texts = (
        texts.select(columns)
        .mapInArrow(deduplicate_batches, "digest binary, id long, text string")
        .filter(col("digest").isNotNull())
        .withColumn("block", pmod(xxhash64("digest"), blocks))
        .repartition(blocks, "block")
        .groupBy("block", "digest", "text")
        .agg(F.min("id").alias("id"))
    )
    frequencies = (
        distinct_texts.groupBy("block")
        .applyInArrow(
            count_block_shingles, "block long, bucket long, keys binary, counts binary"
        )
        .repartition(blocks, "bucket")
        .groupBy("bucket")
        .applyInArrow(aggregate_bucket_counts, "block long, bucket long, steps binary")
    )
    return (
        distinct_texts.groupBy("block")
        .cogroup(frequencies.repartition(blocks, "block").groupBy("block"))
        .applyInArrow(
            sort_shingles_by_frequency,
            "digest binary, id long, size long, shared array<long>",
        )
    )


def _explode_prefixes(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per prefix shingle, with ``reach``: the maximum size of a match whose first common shingle it is.

    A matching pair needs an overlap of t / (1 + t) of its combined size, and only the shingles from this position on
    can contribute to it. This is the positional filter, which reduces to the length filter at the first position.
    """
    numerator, denominator = threshold.as_integer_ratio()
    min_overlap = ceil(col("size") * numerator / denominator)
    remaining = col("n_shared") - col("position")
    return shingle_sets.select(
        "id",
        "size",
        size("shared").cast("long").alias("n_shared"),
        posexplode(F.slice("shared", 1, size("shared") - min_overlap + 1)).alias(
            "position", "shingle"
        ),
    ).select(
        "shingle",
        "id",
        "size",
        (floor(remaining * (numerator + denominator) / numerator) - col("size")).alias(
            "reach"
        ),
    )


def _hamming_lower_bound(left: np.ndarray, right: np.ndarray, depth: int) -> int:
    """Return a lower bound on the Hamming distance of two sorted sets by splitting at pivots (the suffix filter)."""
    if not (depth and len(left) and len(right)):
        return abs(len(left) - len(right))
    mid = len(right) // 2
    split = left.searchsorted(right[mid])
    found = int(split < len(left) and left[split] == right[mid])
    head_bound = _hamming_lower_bound(left[:split], right[:mid], depth - 1)
    return (
        head_bound
        + 1
        - found
        + _hamming_lower_bound(left[split + found :], right[mid + 1 :], depth - 1)
    )


class _Text:
    """A bundle member prepared for verification. ``tried`` holds the ids of leaders it was already compared with."""

    def __init__(self, member: pa.StructScalar, threshold: Fraction):
        self.id = member["id"].as_py()
        self.size = member["size"].as_py()
        self.tried = member["tried"].as_py() or ()
        self.shared = member["shared"].values.to_numpy()
        self._above, self._below = threshold.as_integer_ratio()
        self.prefix = set(
            self.shared[
                : len(self.shared) - math.ceil(threshold * self.size) + 1
            ].tolist()
        )

    def is_similar(self, other: "_Text") -> bool:
        min_overlap = -(
            -self._above * (self.size + other.size) // (self._above + self._below)
        )
        if min(self.size, other.size) < min_overlap or not (
            common := self.prefix & other.prefix
        ):
            return False
        first_common = min(common)
        suffix, other_suffix = (
            text.shared[text.shared.searchsorted(first_common) :]
            for text in (self, other)
        )
        if (
            _hamming_lower_bound(suffix, other_suffix, _SUFFIX_FILTER_DEPTH)
            > len(suffix) + len(other_suffix) - 2 * min_overlap
        ):
            return False
        return (
            np.count_nonzero(
                suffix.take(suffix.searchsorted(other_suffix), mode="clip")
                == other_suffix
            )
            >= min_overlap
        )


def _generate_candidate_pairs(
    left: list[_Text], right: list[_Text], threshold: Fraction
) -> Iterator[tuple[_Text, _Text]]:
    """Yield candidate pairs between two bundles, or within ``left`` if ``right`` is empty.

    Pairs must share a prefix shingle and pass the positional filter, unless both bundles hold a single text.
    """
    if len(left) == len(right) == 1:
        yield *left, *right
        return
    numerator, denominator = threshold.as_integer_ratio()

    def build_postings(text_idx: int, text: _Text) -> np.ndarray:
        remaining = len(text.shared) - np.arange(len(text.prefix))
        size_limits = remaining * (numerator + denominator) // numerator - text.size
        return np.array(
            np.broadcast_arrays(
                text.shared[: len(remaining)], size_limits, text.size, text_idx
            )
        )

    indexed_texts = right or left
    index = np.hstack([build_postings(*entry) for entry in enumerate(indexed_texts)])
    shingles, size_limits, sizes, text_indices = index[:, np.argsort(index[0])]
    for text_idx, text in enumerate(left):
        prefix, probe_limits, *_ = build_postings(text_idx, text)
        ends = shingles.searchsorted(prefix, "right")
        counts = ends - shingles.searchsorted(prefix)
        hits = np.arange(counts.sum()) + np.repeat(ends - counts.cumsum(), counts)
        matches = np.unique(
            text_indices[
                hits[
                    (text.size <= size_limits[hits])
                    & (sizes[hits] <= probe_limits.repeat(counts))
                ]
            ]
        )
        yield from (
            (text, indexed_texts[other_idx])
            for other_idx in matches.tolist()
            if right or other_idx > text_idx
        )


def _verify_candidates(
    candidates: DataFrame, threshold: Fraction, every_pair: bool
) -> DataFrame:
    """Return the similar pairs (``id``, ``other_id``) between the ``left`` and ``right`` bundles.

    If ``right`` is null, pairs are taken from within ``left``. Unless ``every_pair`` is set, a pair is skipped if its
    texts are already connected. Members of a bundle with a ``left_component`` or ``right_component`` start connected.
    """

    def find_edges(row: pa.StructScalar) -> Iterator[tuple[int, int]]:
        left, right = (
            [_Text(member, threshold) for member in row[side].values or ()]
            for side in ("left", "right")
        )
        group_by_id, groups = {}, defaultdict(list)
        for texts, component in (
            (left, row["left_component"].as_py()),
            (right, row["right_component"].as_py()),
        ):
            for text in texts:
                group_by_id[text.id] = groups[
                    text.id if component is None else component
                ]
                group_by_id[text.id].append(text.id)
        for text, other in _generate_candidate_pairs(left, right, threshold):
            if (
                group_by_id[text.id] is group_by_id[other.id]
                or other.id in text.tried
                or text.id in other.tried
            ):
                continue
            if text.is_similar(other):
                yield text.id, other.id
                if not every_pair:
                    smaller, larger = sorted(
                        [group_by_id[text.id], group_by_id[other.id]], key=len
                    )
                    larger += smaller
                    group_by_id |= dict.fromkeys(smaller, larger)

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = np.array(
                [edge for row in batch.to_struct_array() for edge in find_edges(row)],
                np.int64,
            )
            yield pa.record_batch(
                list(edges.reshape(-1, 2).T.copy()), ["id", "other_id"]
            )

    bundles = candidates.select("left", "left_component", "right", "right_component")
    return bundles.mapInArrow(verify_partition, "id long, other_id long")


def _join_leader_sets(leader_pairs: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Attach the shingle sets of ``id`` and ``leader_id`` as the single-text bundles ``left`` and ``right``."""
    singleton_bundle = array(
        struct("id", "size", "shared", lit(None).cast("array<long>").alias("tried"))
    )
    left_df, right_df = with_salt(
        leader_pairs.select("id", "leader_id").join(
            shingle_sets.select("id", singleton_bundle.alias("left")), "id"
        ),
        shingle_sets.select(
            col("id").alias("leader_id"), singleton_bundle.alias("right")
        ),
        find_hot_keys(leader_pairs.groupBy("leader_id").count(), leader_pairs.count()),
        dealt_by="id",
    )
    return repartition_by_keys(left_df, "leader_id", "salt").join(
        right_df, ["leader_id", "salt"]
    )


def _find_similarity_edges(
    shingle_sets: DataFrame, threshold: Fraction, every_pair: bool, bundle_shingles: int
) -> DataFrame:
    """Return similar pairs of distinct texts: all if ``every_pair`` is set, else enough to form the same components."""
    shingle_sets = shingle_sets.filter(
        col("shared").isNotNull() & col("id").isNotNull()
    )
    prefixes = _explode_prefixes(shingle_sets, threshold)

    # A shingle's leader is the text with the largest fraction of its set remaining from that shingle on, which is
    # usually the original that the near-duplicates derive from.
    leader_score = struct(
        (col("reach") / col("size")).alias("slack"), "id", "size", "reach"
    )
    leaders = materialize(
        prefixes.groupBy("shingle").agg(
            F.max(leader_score).alias("leader"), count("*").alias("texts")
        )
    )
    leader_pairs = materialize(
        salted_join(
            prefixes,
            leaders,
            find_hot_keys(leaders.select("shingle", "texts")),
            dealt_by="id",
        )
        .filter(
            (col("size") <= col("leader.reach")) & (col("leader.size") <= col("reach"))
        )
        .filter(col("id") != col("leader.id"))
        .groupBy(least("id", "leader.id"), greatest("id", "leader.id"))
        .agg(F.max("id").alias("id"), F.min("leader.id").alias("leader_id"))
    )
    leader_edges = materialize(
        _join_leader_sets(leader_pairs, shingle_sets)
        .withColumnsRenamed({"id": "left_component", "leader_id": "right_component"})
        .transform(_verify_candidates, threshold, every_pair)
    )

    # ``home`` is a text's grouping key: its component, else a leader it did not match, else its own id. Each group is
    # split into bundles, so texts with candidates in common are co-located.
    components = connected_components(leader_edges)
    component_members = components.union(
        components.select("component_id", "component_id").distinct()
    )
    compared_leaders = leader_pairs.groupBy("id").agg(
        collect_list("leader_id").alias("tried")
    )
    group_assignments = materialize(
        shingle_sets.groupBy("id")
        .agg(F.sum("size").alias("size"))
        .join(component_members, "id", "left")
        .join(compared_leaders, "id", "left")
        .withColumn("home", coalesce("component_id", array_min("tried"), "id"))
        .withColumn("component_id", when(lit(not every_pair), col("component_id")))
    )
    large_groups = materialize(
        group_assignments.groupBy("home")
        .agg(
            ceil(F.sum("size") / bundle_shingles).alias("parts"),
            count("*").alias("texts"),
        )
        .filter(col("parts") > 1)
    )
    part_id = pmod(xxhash64("id"), coalesce("parts", lit(1)))
    bundle_assignments = materialize(
        salted_join(
            group_assignments,
            large_groups,
            find_hot_keys(large_groups.select("home", "texts")),
            "id",
            "left",
        ).select(
            "id",
            "tried",
            struct("home", "component_id", part_id.alias("part")).alias("bundle"),
        )
    )

    # The self-join on prefix shingles runs per ``party``: all bundles of a component share one, and every other bundle
    # has its own.
    is_connected = col("bundle.component_id").isNotNull()
    loosest_bounds = [F.min("size").alias("size"), F.max("reach").alias("reach")]
    postings = materialize(
        prefixes.join(bundle_assignments, "id")
        .groupBy("shingle", "bundle")
        .agg(
            *loosest_bounds, (~is_connected & (count("*") > 1)).alias("has_inner_pairs")
        )
        .withColumn(
            "party",
            col("bundle").withField("part", when(~is_connected, col("bundle.part"))),
        )
    )
    merged_postings = materialize(
        postings.groupBy("shingle", "party").agg(*loosest_bounds)
    )
    # The smaller text of a pair always has reach >= size, which limits that side of the join to a shorter prefix.
    prefix_matches = (
        merged_postings.filter(col("reach") >= col("size"))
        .join(
            merged_postings.toDF("shingle", "other_party", "other_size", "other_reach"),
            "shingle",
        )
        .filter(
            (col("size") <= col("other_reach")) & (col("other_size") <= col("reach"))
        )
        .filter(col("party") != col("other_party"))
    )
    bundle_lookup = postings.select("shingle", "party", "bundle")
    bundle_pairs = materialize(
        prefix_matches.join(bundle_lookup, ["shingle", "party"])
        .join(
            bundle_lookup.toDF("shingle", "other_party", "other"),
            ["shingle", "other_party"],
        )
        .select(
            least("bundle", "other").alias("bundle"),
            greatest("bundle", "other").alias("other"),
        )
        .unionByName(
            postings.filter(col("has_inner_pairs")).select(
                "bundle", col("bundle").alias("other")
            )
        )
        .distinct()
    )
    candidate_bundle_keys = bundle_pairs.select(
        explode(array("bundle", "other")).alias("bundle")
    ).distinct()
    bundles = materialize(
        shingle_sets.join(
            bundle_assignments.join(candidate_bundle_keys, "bundle"), "id"
        )
        .groupBy("bundle")
        .agg(collect_list(struct("id", "size", "shared", "tried")).alias("left"))
    )
    bundle_edges = (
        bundle_pairs.join(bundles, "bundle")
        .join(bundles.toDF("other", "right"), "other")
        .withColumn("right", when(col("bundle") != col("other"), col("right")))
        .withColumns(
            {
                "left_component": col("bundle.component_id"),
                "right_component": col("other.component_id"),
            }
        )
        .transform(_verify_candidates, threshold, every_pair)
    )
    return leader_edges.union(bundle_edges)


def _similarity_self_join(
    documents: DataFrame,
    words: int,
    threshold: float,
    every_pair: bool,
    block_bytes: int,
    bundle_shingles: int,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each document's ``digest``, each digest's ``n_shingles`` and ``text_id``, and the similarity edges."""
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs a word or more, and the threshold must be above 0 and at most 1."
        )
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    text = col("text").cast("string")
    digest = when(text.rlike(r"[^\x20\x09-\x0D]"), unhex(sha2(text, 256)))
    texts = documents.select(
        col("doc_id").cast("long").alias("id"),
        text.alias("text"),
        digest.alias("digest"),
    )
    doc_digests = materialize(
        texts.select(
            col("id").alias("doc_id"), "digest", octet_length("text").alias("bytes")
        )
    )
    num_blocks = math.ceil(
        (doc_digests.agg(F.sum("bytes")).first()[0] or 0) / block_bytes
    )
    num_blocks = max(num_blocks, documents.sparkSession.sparkContext.defaultParallelism)
    shingle_sets = materialize(
        _build_ordered_sets(texts, num_blocks, words, exact_threshold)
    )
    distinct_texts = shingle_sets.select(
        "digest", col("size").alias("n_shingles"), col("id").alias("text_id")
    )
    return (
        doc_digests,
        distinct_texts,
        _find_similarity_edges(
            shingle_sets, exact_threshold, every_pair, bundle_shingles
        ),
    )


def _join_to_documents(
    doc_digests: DataFrame, distinct_texts: DataFrame, group_column: str
) -> DataFrame:
    """Join each text's ``n_shingles`` and ``group_column`` to its documents. A blank document forms its own group."""
    has_words = col("digest").isNotNull()
    non_blank = doc_digests.filter(has_words)
    return (
        salted_join(
            non_blank,
            distinct_texts,
            find_hot_keys(non_blank.groupBy("digest").count(), non_blank.count()),
            dealt_by="doc_id",
        )
        .select("doc_id", "n_shingles", group_column)
        .union(doc_digests.filter(~has_words).select("doc_id", lit(0), "doc_id"))
    )


def find_similar_pairs(
    documents: DataFrame,
    words: int = 5,
    threshold: float = 0.75,
    block_bytes: int = BLOCK_BYTES,
    bundle_shingles: int = SHINGLES_PER_BATCH,
) -> tuple[DataFrame, DataFrame]:
    """Return each document's ``n_shingles`` and ``text_id``, and all similar pairs with ``text_id < other_text_id``.

    A ``text_id`` is the smallest ``doc_id`` with that text, so exact duplicates are not expanded into pairs. See
    ``find_near_duplicate_groups`` for shingling rules and edge cases.
    """
    doc_digests, distinct_texts, edges = _similarity_self_join(
        documents, words, threshold, True, block_bytes, bundle_shingles
    )
    pair_columns = least("id", "other_id").alias("text_id"), greatest(
        "id", "other_id"
    ).alias("other_text_id")
    return _join_to_documents(doc_digests, distinct_texts, "text_id"), edges.select(
        *pair_columns
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    words: int = 5,
    threshold: float = 0.75,
    block_bytes: int = BLOCK_BYTES,
    bundle_shingles: int = SHINGLES_PER_BATCH,
) -> DataFrame:
    """Return ``n_shingles`` and ``component_id`` (the smallest id in its group) for each (``doc_id``, ``text``) row.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text with fewer than ``words`` words produces one
    shingle, and long texts are not truncated. A null or blank text has no shingles and matches nothing. The
    ``threshold`` is inclusive. A text is identified by its smallest id, so texts with the same smallest id share a
    component, and a text with only null ids has none. Repeated rows are treated as exact duplicates, other columns are
    ignored, and empty input produces empty output.
    """
    doc_digests, distinct_texts, edges = _similarity_self_join(
        documents, words, threshold, False, block_bytes, bundle_shingles
    )
    components = connected_components(edges).withColumnRenamed("id", "text_id")
    text_components = distinct_texts.join(components, "text_id", "left").select(
        "digest",
        "n_shingles",
        coalesce("component_id", "text_id").alias("component_id"),
    )
    return _join_to_documents(doc_digests, text_components, "component_id")


def drop_near_duplicates(
    documents: DataFrame, words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id are dropped.
    """
    groups = find_near_duplicate_groups(documents, words, threshold)
    canonical_ids = groups.filter(col("doc_id") == col("component_id")).select("doc_id")
    is_first = (
        row_number().over(
            Window.partitionBy("doc_id").orderBy(asc_nulls_last("row.text"))
        )
        == 1
    )
    return (
        documents.select(col("doc_id").cast("long"), struct("*").alias("row"))
        .join(materialize(canonical_ids), "doc_id", "left_semi")
        .select("row", is_first.alias("is_first"))
        .filter(col("is_first"))
        .select("row.*")
    )


def group_near_duplicates(
    spark: SparkSession, data_dir: str, words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Read the documents table and return each document's shingle count and near-duplicate group."""
    return find_near_duplicate_groups(
        spark.read.parquet(f"{data_dir}/documents.parquet"), words, threshold
    )
