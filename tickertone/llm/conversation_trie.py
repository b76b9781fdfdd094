"""Build a prefix trie of conversations and compute prefix-sharing savings using the Euler tour technique.

Each node is a distinct prefix of turns, identified by a 128-bit fingerprint of their positions, roles and texts. Every
node has an enter arc and an exit arc, and each arc points to its predecessor in the tour. List ranking gives every arc
its position and the running totals of leaves and savings, so subtree aggregates are the differences between a node's
two arcs (Tarjan and Vishkin, 1985). The number of steps does not depend on the trie's depth.

Texts are hashed as they are read. To limit skew, long conversations are split into segments, node member counts are
pre-aggregated before the shuffle, and siblings are linked in buckets.
"""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_first,
    asc_nulls_last,
    bit_xor,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    nullif,
    octet_length,
    pmod,
    sequence,
    sha2,
    shiftleft,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tickertone.cluster import materialize
from tickertone.llm.list_ranking import ELEMENTS_PER_BLOCK, rank_lists

TURNS_PER_SEGMENT = 4_096
IDS_PER_CHUNK = 65_536
MAX_BROADCAST_SEGMENTS = 1_000_000

_SIBLING_BUCKETS = 16_384
_ID_RANGE_SIZE = 64
_HASH_HALVES = ("high", "low")
_WEIGHT_COLUMNS = ("position", "leaves", "saved")


def number_turns(
    conversations: DataFrame,
    tokens: Column | None = None,
    stretch_turns: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Return each turn's ``conv_id``, 1-based ``depth``, ``content`` fingerprint (role and text) and ``tokens``.

    Every conversation also gets a root row at depth 0 with no content. ``tokens`` defaults to the text's size in UTF-8
    bytes. Turns are ordered by the integer ``turn``, nulls first, with ties broken by role and then text. A null role
    or text is treated as empty, texts are never truncated, and duplicate rows count as separate turns. Rows with a
    null ``conv_id`` are dropped, other columns are ignored, and empty input produces empty output.
    """
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    turns = conversations.filter(col("conv_id").isNotNull()).select(
        col("conv_id").cast("long"),
        coalesce(floor(col("turn") / stretch_turns), lit(-(2**63))).alias("stretch"),
        "turn",
        struct(role.alias("role"), text.alias("text")).alias("said"),
        coalesce(
            (octet_length(text) if tokens is None else tokens).cast("long"), lit(0)
        ).alias("tokens"),
    )
    # Most conversations fit in one segment and have no ties. Only the rest need an offset, or their text as a sort key.
    offset = F.sum("turns").over(
        Window.partitionBy("conv_id").orderBy("stretch")
    ) - col("turns")
    irregular_segments = materialize(
        turns.groupBy("conv_id", "stretch")
        .agg(
            count("*").alias("turns"),
            (size(collect_set("turn")) < count("*")).alias("has_ties"),
        )
        .select("conv_id", "stretch", "has_ties", offset.alias("before"))
        .filter(col("has_ties") | (col("before") > 0))
    )
    if irregular_segments.count() <= MAX_BROADCAST_SEGMENTS:
        irregular_segments = broadcast(irregular_segments)
    content_hash = struct(
        *[xxhash64(lit(half), "said").alias(half) for half in _HASH_HALVES]
    )
    row_number = F.row_number().over(
        Window.partitionBy("conv_id", "stretch").orderBy("turn", "said")
    )
    depth = col("depth")
    is_turn = col("depth") > 0
    return (
        turns.join(irregular_segments, ["conv_id", "stretch"], "left")
        .withColumns(
            {"content": content_hash, "said": when(col("has_ties"), col("said"))}
        )
        .withColumn("depth", coalesce("before", lit(0)) + row_number)
        .withColumn(
            "depth", explode(sequence(when(depth == 1, 0).otherwise(depth), depth))
        )
        .select(
            "conv_id",
            "depth",
            when(is_turn, col("content")).alias("content"),
            when(is_turn, col("tokens")).otherwise(0).alias("tokens"),
        )
    )


def build_trie_paths(
    turns: DataFrame, stretch_turns: int = TURNS_PER_SEGMENT
) -> DataFrame:
    """Map each row from ``number_turns`` to its trie ``node`` and ``parent``, flagging final turns with ``is_last``.

    Conversations that end at the same node are duplicates. A node's fingerprint is the cumulative XOR of the hashes of
    each turn's depth and content. It can therefore be computed independently for each segment of a long conversation
    and then combined with the XOR of the preceding segments.
    """
    depth = col("depth")
    hashes = [
        xxhash64("depth", col("content")[half]).alias(half) for half in _HASH_HALVES
    ]
    segment, prev_turn_segment = (
        floor(greatest(depth - lag, lit(0)) / stretch_turns) for lag in (0, 1)
    )
    # Overlap segments by one turn so each can detect whether the conversation continues past its end.
    overlapped = turns.select(
        "conv_id",
        "depth",
        "tokens",
        *hashes,
        explode(sequence(prev_turn_segment, segment)).alias("stretch"),
    )
    segment_window = Window.partitionBy("conv_id", "stretch").orderBy("depth")
    running_xor = struct(
        *[bit_xor(half).over(segment_window).alias(half) for half in _HASH_HALVES]
    )
    prefixes = overlapped.withColumns(
        {"within": running_xor, "is_last": lead("depth").over(segment_window).isNull()}
    )
    prefixes = prefixes.filter(col("stretch") == segment)

    conv_window = Window.partitionBy("conv_id").orderBy("depth")
    preceding_hashes = prefixes.filter((depth + 1) % stretch_turns == 0).select(
        "conv_id",
        (col("stretch") + 1).alias("stretch"),
        struct(
            *[
                bit_xor(col("within")[half]).over(conv_window).alias(half)
                for half in _HASH_HALVES
            ]
        ).alias("before"),
    )
    node = {
        half: col("within")[half].bitwiseXOR(coalesce(col("before")[half], lit(0)))
        for half in _HASH_HALVES
    }
    parent = struct(
        *[node[half].bitwiseXOR(col(half)).alias(half) for half in _HASH_HALVES]
    )
    return prefixes.join(preceding_hashes, ["conv_id", "stretch"], "left").select(
        "conv_id",
        "depth",
        "tokens",
        "is_last",
        struct(*[node[half].alias(half) for half in _HASH_HALVES]).alias("node"),
        when(depth > 0, parent).alias("parent"),
    )


def _aggregate_nodes(paths: DataFrame, ids_per_piece: int) -> DataFrame:
    """Return one row per node with its conversation aggregates, an ``ends`` digest and a unique ``number``.

    ``ends`` is the SHA-256 of the ids of conversations that end at the node, or empty if there are none. The id list is
    serialized in parallel in bounded chunks. Hashing is order-dependent, so the chunks are then streamed through the
    hasher in order, and the full list is never held in memory.
    """

    def hash_ending_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = hashlib.sha256()
        for batch in batches:
            chunks = batch.filter(pc.not_equal(batch["ends"], ""))
            digests = []
            for ids, is_final in zip(
                chunks["ends"].to_pylist(), chunks["is_final"].to_pylist()
            ):
                hasher.update((ids if is_final else f"{ids},").encode())
                if is_final:
                    digests.append(hasher.hexdigest())
                    hasher = hashlib.sha256()
            nodes = batch.filter(batch["is_final"]).drop_columns("is_final")
            ends = pc.replace_with_mask(
                nodes["ends"],
                pc.not_equal(nodes["ends"], ""),
                pa.array(digests, pa.string()),
            )
            yield nodes.drop_columns("ends").append_column("ends", ends)

    ending_id = when(col("is_last"), col("conv_id"))
    node_window = Window.partitionBy("node").orderBy(asc_nulls_first("piece"))
    totals = {
        "conv_id": F.min("conv_id").over(node_window),
        "n_convs": F.sum("n_convs").over(node_window),
    }
    chunks = (
        paths.groupBy(
            "node",
            "parent",
            "depth",
            call_function("div", ending_id, lit(ids_per_piece)).alias("piece"),
        )
        .agg(
            F.min("conv_id").alias("conv_id"),
            count("*").alias("n_convs"),
            F.max("tokens").alias("tokens"),
            array_join(
                sort_array(collect_list(ending_id)).cast("array<string>"), ","
            ).alias("ends"),
        )
        .withColumns(totals | {"is_final": lead("depth").over(node_window).isNull()})
        .drop("piece")
    )
    nodes = chunks.mapInArrow(hash_ending_ids, chunks.drop("is_final").schema)
    # Materialize the nondeterministic ids before use so task retries cannot change them.
    return materialize(nodes.withColumn("number", monotonically_increasing_id()))


def _sibling_bucket() -> Column:
    """Return a node's sibling bucket. Conversations with nearby ids are often related, so they are bucketed together."""
    return pmod(F.hash(floor(col("conv_id") / _ID_RANGE_SIZE)), _SIBLING_BUCKETS).alias(
        "brood"
    )


def _build_euler_tour(nodes: DataFrame) -> DataFrame:
    """Return each node's enter and exit arcs, linked to the ``previous`` arc. The exit arc carries the node's metrics.

    An enter arc follows the previous sibling's exit arc, or the parent's enter arc for a first child. An exit arc
    follows the last child's exit arc, or the node's own enter arc for a leaf. Siblings are ordered by bucket
    (``brood``) and then by ``conv_id``, and only one row per bucket is shuffled to the parent's partition.
    """

    def enter_arc_id(node_number: Column | str) -> Column:
        return shiftleft(node_number, 1)

    def exit_arc_id(node_number: Column | str) -> Column:
        return enter_arc_id(node_number) + 1

    children = nodes.select("parent", _sibling_bucket(), "conv_id", "depth", "number")
    buckets = children.groupBy(col("parent").alias("node"), "brood").agg(
        count("*").alias("n_children"), max_by("number", "conv_id").alias("youngest")
    )
    # The parent's row sorts after its child buckets, so its ``elder`` column holds its last child.
    node_window = Window.partitionBy("node").orderBy(asc_nulls_last("brood"))
    full_window = node_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    parent_cols = {
        name: F.max(name).over(full_window) for name in ("number", "conv_id")
    }
    child_cols = {
        "elder": F.lag("youngest").over(node_window),
        "n_children": F.sum("n_children").over(full_window),
    }
    linked = materialize(
        nodes.drop("parent")
        .unionByName(buckets, allowMissingColumns=True)
        .withColumns(parent_cols | child_cols)
    )

    exit_arcs = linked.filter(col("brood").isNull()).select(
        exit_arc_id("number").alias("id"),
        coalesce(exit_arc_id("elder"), enter_arc_id("number")).alias("previous"),
        *["conv_id", "depth", "n_convs", "n_children", "ends"],
        col("elder").isNull().alias("leaves"),
        ((col("n_convs") - 1) * col("tokens")).alias("saved"),
    )
    bucket_links = linked.filter(col("brood").isNotNull()).select(
        "node", "brood", "elder", "number", "conv_id"
    )
    bucket_links = bucket_links.toDF(
        "parent", "brood", "elder", "parent_number", "parent_conv_id"
    )
    prev_sibling = coalesce(
        F.lag("number").over(Window.partitionBy("parent", "brood").orderBy("conv_id")),
        "elder",
    )
    enter_arcs = children.join(bucket_links, ["parent", "brood"], "left").select(
        enter_arc_id("number").alias("id"),
        coalesce(exit_arc_id(prev_sibling), enter_arc_id("parent_number")).alias(
            "previous"
        ),
        *["conv_id", "depth", "parent_conv_id"],
    )
    return enter_arcs.unionByName(exit_arcs, allowMissingColumns=True).withColumn(
        "position", lit(1)
    )


def build_prefix_trie(
    paths: DataFrame,
    arcs_per_block: int = ELEMENTS_PER_BLOCK,
    ids_per_piece: int = IDS_PER_CHUNK,
) -> DataFrame:
    """Aggregate the output of ``build_trie_paths`` into one row per node, including the root unless the input is empty.

    ``conv_id`` is the smallest id among the ``n_convs`` conversations that share the prefix, and ``parent_conv_id`` is
    the parent's ``conv_id`` (null at the root). Over the subtree, including the node itself, ``n_leaves`` counts the
    leaves and ``saved_tokens`` sums the tokens of each node's last turn multiplied by ``n_convs - 1``. ``ends_sha256``
    is the digest of the ascending, comma-separated ids of conversations that end at the node. A subtree consists of
    the nodes whose ``enter_position`` lies between its root's ``enter_position`` and ``exit_position``, so sorting by
    ``enter_position`` gives a depth-first traversal.
    """
    arcs = _build_euler_tour(_aggregate_nodes(paths, ids_per_piece))
    # Co-locate adjacent arcs: nodes with the same ``conv_id`` form a path, and a sibling bucket's paths are consecutive.
    partitioned_arcs = arcs.repartition(
        _sibling_bucket(), floor(col("depth") / TURNS_PER_SEGMENT)
    )
    ranked = rank_lists(
        partitioned_arcs.sortWithinPartitions(_sibling_bucket(), "conv_id", "depth"),
        _WEIGHT_COLUMNS,
        arcs_per_block,
    )
    sign = 2 * (col("id") % 2) - 1
    return ranked.groupBy("conv_id", "depth").agg(
        F.max("parent_conv_id").alias("parent_conv_id"),
        F.max("n_convs").alias("n_convs"),
        coalesce(F.max("n_children"), lit(0)).alias("n_children"),
        F.sum(sign * col("leaves")).alias("n_leaves"),
        F.sum(sign * col("saved")).alias("saved_tokens"),
        coalesce(nullif(F.max("ends"), lit("")), sha2(lit(""), 256)).alias(
            "ends_sha256"
        ),
        (F.min("position") - 1).alias("enter_position"),
        (F.max("position") - 1).alias("exit_position"),
    )


def build_conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the prefix trie of the conversations table, with conversation counts and bytes saved per subtree."""
    return build_prefix_trie(
        build_trie_paths(
            materialize(
                number_turns(spark.read.parquet(f"{data_dir}/conversations.parquet"))
            )
        )
    )
