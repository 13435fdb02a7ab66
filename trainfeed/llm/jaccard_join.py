"""Self-join a corpus on the Jaccard similarity of word shingles, using an LSH forest.

1. Compute MinHash labels for all texts in one scan. Texts with identical words are deduplicated
   into one *node*, so a million exact duplicates cost no more than one.
2. Build the tries with a range sort of the labels, which balances partitions even when a branch is
   skewed. Drop leaves that match no neighbour at the depth required by the recall target.
3. Group the remaining nodes by subtree. Large subtrees are split into blocks, and a task processes
   a *tile* of two blocks, which bounds the number of texts it holds in memory.
4. In a large group of near-duplicates, first compare each text with a central pivot. Jaccard
   distance satisfies the triangle inequality, so texts within half the maximum distance of the
   pivot are all linked to each other. Links within such a *clique* are counted without tiles.
5. Verify each tile's pairs exactly, emitting one row per node rather than one per pair.

Texts are lowercased and tokenized on whitespace. Only step 2 is probabilistic; there are no false
positives. Exact link counts require comparing the texts outside a clique with the rest of their
group, in tiles distributed across the cluster. Computing only class ids avoids most of that work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trainfeed.llm import frames
from trainfeed.llm.components import find_component_roots
from trainfeed.llm.forest import (
    DIGIT_DTYPE,
    LSHForest,
    is_first_matching_tree,
    longest_shared_prefixes,
)
from trainfeed.llm.words import Words
from trainfeed.runtime import map_batches, map_sorted_groups
from trainfeed.sources import folders

BLOCK_WORDS = 1 << 17

_PAYLOAD_COLUMNS = ("node", "root", "copies", "labels", "text")

CheckpointFn = Callable[[DataFrame], DataFrame]
ReportFn = Callable[[pa.Table, np.ndarray, np.ndarray], dict[str, np.ndarray]]


@dataclass(frozen=True)
class JaccardJoinResult:
    """The checkpointed state of a join, used to compute duplicate classes or pairs.

    ``members`` maps each ``doc_id`` to its ``node`` (the smallest id with the same words) and the
    node's number of ``copies``. ``candidates`` holds the nodes that share a subtree with another
    node; ``load`` is the fraction of a block that each one occupies.
    """

    members: DataFrame
    candidates: DataFrame
    forest: LSHForest
    depths: Sequence[int]
    threshold: float

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``class_id`` and ``n_links`` for each document.

        ``n_links`` counts the other documents at or above the threshold, including exact
        duplicates. A class is a connected component of the link graph, identified by its smallest id.
        """
        with folders.temporary_checkpointer(
            self.members.sparkSession, "jaccard-links"
        ) as checkpoint:
            link_stats = self._all_links(checkpoint)
            totals = link_stats.groupBy("node").agg(F.sum("links").alias("links"))
            nodes = folders.checkpoint_table(
                totals.join(_find_roots(link_stats, checkpoint), "node", "left"),
                "classes",
            )
        return frames.join_lookup(self.members, nodes, ["node"], "left").select(
            "doc_id",
            F.coalesce("root", "node").alias("class_id"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )

    def class_ids(self) -> DataFrame:
        """Return ``classes`` without ``n_links``, skipping pairs already known to be connected.

        Each block is first verified on its own, which merges most of a large subtree into one
        class. Only the remaining nodes are then compared with their entire subtree.
        """
        with folders.temporary_checkpointer(
            self.members.sparkSession, "jaccard-links"
        ) as checkpoint:
            block = _assign_block("n_blocks")
            roots = _find_roots(
                checkpoint(
                    self._links(
                        _replicate_to_tiles(self._leaves(), block, block, block)
                    )
                ),
                checkpoint,
            )
            multi_block_leaves = self._leaves(roots).filter("n_blocks > 1")
            if not multi_block_leaves.isEmpty():
                link_stats = checkpoint(
                    self._links(_build_unresolved_tiles(multi_block_leaves, checkpoint))
                )
                roots = _find_roots(link_stats.drop("links").union(roots), checkpoint)
            roots = folders.checkpoint_table(roots, "classes")
        members_with_roots = frames.join_lookup(self.members, roots, ["node"], "left")
        return members_with_roots.select(
            "doc_id", F.coalesce("root", "node").alias("class_id")
        )

    def pairs(self) -> DataFrame:
        """Return each linked node pair once, as ``left_id < right_id``, with its ``similarity``."""

        def report_pairs(
            tile: pa.Table, adjacency: np.ndarray, similarity: np.ndarray
        ) -> dict:
            nodes, (left, right) = tile["node"].to_numpy(), np.nonzero(
                np.triu(adjacency)
            )
            scores = similarity[left, right]
            return {
                "left_id": nodes[left],
                "right_id": nodes[right],
                "similarity": scores,
            }

        schema = "left_id long, right_id long, similarity double"
        return self._verify(_build_all_tiles(self._leaves()), report_pairs, schema)

    def _leaves(self, roots: DataFrame | None = None) -> DataFrame:
        """Return one row per node and subtree. Nodes that share a ``root`` will not be compared."""
        nodes = self.candidates.withColumn("root", F.col("node"))
        if roots is not None:
            nodes = self.candidates.join(
                frames.broadcast_if_small(roots), "node", "left"
            )
            nodes = nodes.withColumn("root", F.coalesce("root", "node"))
        return nodes.select(*_PAYLOAD_COLUMNS, F.inline("subtrees"))

    def _all_links(self, checkpoint: CheckpointFn) -> DataFrame:
        """Return checkpointed rows in the ``_links`` schema that together count every link once."""
        if self._leaves().filter("n_blocks > 1").isEmpty():
            return checkpoint(self._links(_build_all_tiles(self._leaves())))
        cliques = checkpoint(self._cliques(checkpoint))
        leaves = self._leaves(cliques.select("node", F.col("low").alias("root")))
        single_block_leaves = leaves.filter("n_blocks = 1")
        multi_block_leaves = leaves.filter("n_blocks > 1")
        tiles = _build_all_tiles(single_block_leaves).unionByName(
            _build_unresolved_tiles(multi_block_leaves, checkpoint)
        )
        return checkpoint(self._links(tiles)).union(cliques)

    def _cliques(self, checkpoint: CheckpointFn) -> DataFrame:
        """Return each clique ``node``, its clique's smallest node (``low``) and in-clique ``links``."""
        forest = self.forest
        clique_threshold = (1 + self.threshold) / 2

        def filter_near_pivot(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            block = pa.Table.from_batches(batches)
            pivot_index = block["node"].index(block["pivot"][0]).as_py()
            is_near = (
                forest.similarities_to(pivot_index, block["text"].to_pylist())
                > clique_threshold
            )
            is_near[pivot_index] = block["block"][0].as_py() == 0
            return iter(
                block.select(["pivot", "node", "copies"]).filter(is_near).to_batches()
            )

        blocks = _assign_pivot_blocks(self.candidates, checkpoint)
        schema = "pivot long, node long, copies long"
        clique_nodes = checkpoint(
            map_sorted_groups(
                blocks, ["pivot", "block"], "node", filter_near_pivot, schema
            )
        )
        sizes = clique_nodes.groupBy("pivot").agg(
            F.min("node").alias("low"), F.sum("copies").alias("size")
        )
        nodes_with_sizes = frames.join_lookup(
            clique_nodes, checkpoint(sizes), ["pivot"]
        )
        return nodes_with_sizes.select(
            "node", "low", (F.col("size") - F.col("copies")).alias("links")
        )

    def _links(self, tiles: DataFrame) -> DataFrame:
        """Return each tile's linked nodes, their ``links`` and smallest reachable node (``low``)."""

        def report_nodes(
            tile: pa.Table, adjacency: np.ndarray, _: np.ndarray
        ) -> dict[str, np.ndarray]:
            nodes = tile["node"].to_numpy()
            link_counts = adjacency @ tile["copies"].to_numpy()
            columns = {
                "node": nodes,
                "low": nodes[_find_local_roots(adjacency)],
                "links": link_counts,
            }
            return {name: values[link_counts > 0] for name, values in columns.items()}

        return self._verify(tiles, report_nodes, "node long, low long, links long")

    def _verify(self, tiles: DataFrame, report_fn: ReportFn, schema: str) -> DataFrame:
        forest = self.forest
        depths = self.depths
        threshold = self.threshold

        def verify_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tile = pa.Table.from_batches(batches)
            labels = _decode_label_digits(tile["labels"]).reshape(
                len(tile), forest.trees, forest.height
            )
            pair_mask = is_first_matching_tree(tile["tree"][0].as_py(), labels, depths)
            roots = tile["root"].to_numpy()
            pair_mask &= roots[:, None] != roots
            if tile["low_block"][0] != tile["high_block"][0]:
                block_ids = tile["block"].to_numpy()
                pair_mask &= block_ids[:, None] != block_ids
            candidate_indices = np.flatnonzero(pair_mask.any(0))
            if len(candidate_indices):
                tile = tile.select(["node", "copies", "text"]).take(candidate_indices)
                similarity = forest.similarities(tile["text"].to_pylist())
                adjacency = pair_mask[np.ix_(candidate_indices, candidate_indices)] & (
                    similarity >= threshold
                )
                if adjacency.any():
                    yield pa.record_batch(report_fn(tile, adjacency, similarity))

        keys = ["prefix", "low_block", "high_block"]
        return map_sorted_groups(tiles, keys, "node", verify_tile, schema)


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    recall: float = 0.9999,
    forest: LSHForest = LSHForest(),
    block_texts: int = 256,
) -> JaccardJoinResult:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A pair exactly at the threshold is found with probability ``recall``, and more similar pairs
    with higher probability. A block holds about ``block_texts`` texts, or fewer if they exceed
    ``BLOCK_WORDS`` words.

    A text shorter than one shingle matches only exact duplicates. A null, empty or blank text has
    no links and forms a singleton class. Rows with the same id are deduplicated, keeping the text
    with the smallest hash; rows with a null id are excluded. Other columns are ignored, and empty
    input produces no rows.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
    spark = docs.sparkSession
    depths = forest.depths(threshold, recall)
    texts = frames.select_texts(docs).dropna(subset="doc_id")
    with folders.temporary_checkpointer(spark, "jaccard") as checkpoint:
        signatures = checkpoint(_compute_signatures(texts, forest))
        nodes = checkpoint(
            signatures.filter("n_words > 0")
            .groupBy("digest", "n_words", "labels")
            .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
        )
        doc_digests = signatures.select("digest", "doc_id")
        node_lookup = nodes.select("digest", "node", "copies")
        members = frames.join_salted(
            doc_digests, node_lookup, ["digest"], "left"
        ).select(
            "doc_id",
            F.coalesce("node", "doc_id").alias("node"),
            F.coalesce("copies", F.lit(1)).alias("copies"),
        )
        leaves = checkpoint(
            _find_candidate_leaves(_build_sorted_tries(nodes, forest), depths)
        )
        subtrees = checkpoint(_find_candidate_subtrees(leaves, block_texts))
        node_subtrees = checkpoint(
            frames.join_salted(leaves.drop("n_words"), subtrees, ["tree", "prefix"])
            .groupBy("node")
            .agg(
                F.collect_list(F.struct("tree", "prefix", "n_blocks")).alias("subtrees")
            )
        )
        load = _count_blocks(F.lit(1), block_texts).alias("load")
        candidates = (
            texts.withColumnRenamed("doc_id", "node")
            .join(
                frames.broadcast_if_small(node_subtrees.select("node")),
                "node",
                "left_semi",
            )
            .groupBy("node")
            .agg(F.min_by("text", F.xxhash64("text")).alias("text"))
            .join(node_subtrees, "node")
            .join(nodes.select("node", "copies", "labels", load), "node")
        )
        checkpointed = folders.checkpoint_table(
            members, "members"
        ), folders.checkpoint_table(candidates, "candidates")
    return JaccardJoinResult(*checkpointed, forest, depths, threshold)


def deduplicate_by_cluster(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Keep one full row per class, from the document whose id is the ``class_id``.

    Rows with a null id belong to no class and are all kept.
    """
    canonical_ids = classes.filter("doc_id = class_id").select(
        F.col("doc_id").alias("rank")
    )
    is_first = F.row_number().over(Window.partitionBy("rank").orderBy("version")) == 1
    deduplicated = (
        frames.wrap_with_row_key(docs.filter("doc_id IS NOT NULL"))
        .join(canonical_ids, "rank", "left_semi")
        .withColumn("first", is_first)
        .filter("first")
    )
    return deduplicated.select("row.*").union(docs.filter("doc_id IS NULL"))


def _compute_signatures(texts: DataFrame, forest: LSHForest) -> DataFrame:
    """Compute each document's word ``digest``, word count and MinHash ``labels`` for all trees."""

    def compute_batch_signatures(batch: list[str]) -> pa.StructArray:
        words = Words(batch)
        digests = [
            xxhash.xxh3_128_digest(words.hashes[start:end])
            for start, end in pairwise(words.bounds)
        ]
        labels = [digits.tobytes() for digits in forest.labels(words)]
        fields = {"digest": digests, "n_words": words.counts, "labels": labels}
        return pa.record_batch(fields).to_struct_array()

    return_type = "struct<digest: binary, n_words: long, labels: binary>"
    signature = frames.apply_text_udf(
        texts.sparkSession, compute_batch_signatures, return_type
    )
    return (
        texts.select(
            "doc_id", F.xxhash64("text").alias("version"), signature.alias("signature")
        )
        .groupBy("doc_id")
        .agg(F.min_by("signature", "version").alias("signature"))
        .select("doc_id", "signature.*")
    )


def _build_sorted_tries(nodes: DataFrame, forest: LSHForest) -> DataFrame:
    """Return all leaves sorted by ``path``: one digit for the tree index, followed by the label."""
    tree = F.col("tree")
    label_bytes = forest.label_bytes
    tree_digit = F.unhex(F.lpad(F.hex(tree), 2 * DIGIT_DTYPE.itemsize, "0"))
    path = F.concat(
        tree_digit, F.substr("labels", tree * label_bytes + 1, F.lit(label_bytes))
    )
    leaves = nodes.withColumn("tree", F.explode(F.lit(list(range(forest.trees)))))
    return leaves.select(path.alias("path"), "node", "n_words").orderBy("path", "node")


def _find_candidate_leaves(tries: DataFrame, depths: Sequence[int]) -> DataFrame:
    """Return the leaves that may share their ``prefix`` with another leaf."""

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = _decode_label_digits(batch["path"])
            trees = paths[:, 0].astype(np.int32)
            is_candidate = longest_shared_prefixes(paths) > np.take(depths, trees)
            yield batch.append_column("tree", pa.array(trees)).filter(is_candidate)

    leaves = map_batches(
        tries, filter_candidates, "path binary, node long, n_words long, tree int"
    )
    prefix_bytes = (F.lit(list(depths))[F.col("tree")] + 1) * DIGIT_DTYPE.itemsize
    return leaves.withColumn("prefix", F.substr("path", F.lit(1), prefix_bytes)).drop(
        "path"
    )


def _find_candidate_subtrees(leaves: DataFrame, block_texts: int) -> DataFrame:
    """Return the subtrees with multiple nodes, keeping only the first for each distinct node set."""
    n_blocks = _count_blocks(F.col("n_nodes"), block_texts)
    return (
        leaves.groupBy("tree", "prefix")
        .agg(
            F.count("*").alias("n_nodes"),
            F.sum("n_words").alias("n_words"),
            F.bit_xor(F.xxhash64("node")).alias("membership"),
            F.min("node").alias("least"),
        )
        .filter("n_nodes > 1")
        .groupBy("n_nodes", "n_words", "membership", "least")
        .agg(F.min(F.struct("tree", "prefix")).alias("first"))
        .select("first.*", F.least(F.ceil(n_blocks), "n_nodes").alias("n_blocks"))
    )


def _count_blocks(n_nodes: Column, block_texts: int) -> Column:
    """Return the fractional number of blocks for ``n_nodes`` nodes totalling ``n_words`` words."""
    return F.greatest(n_nodes / block_texts, F.col("n_words") / BLOCK_WORDS)


def _assign_pivot_blocks(candidates: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    """Assign a ``pivot`` and a ``block`` to each node in a multi-block subtree.

    A text central to a group of near-duplicates falls in the group's largest subtree in every
    tree, so each node picks the node with the largest subtrees among those it shares a subtree
    with. Each node has one pivot. A pivot is assigned to itself and replicated to all its blocks.
    """
    total_blocks = F.aggregate(
        "subtrees.n_blocks", F.lit(0).cast("long"), lambda acc, n: acc + n
    )
    pivot_score = F.struct(total_blocks.alias("crowding"), "copies", "node").alias(
        "merit"
    )
    leaves = candidates.select(
        "node", "load", pivot_score, F.inline("subtrees")
    ).filter("n_blocks > 1")
    best_scores = checkpoint(leaves.groupBy("prefix").agg(F.max("merit").alias("best")))
    node_pivots = checkpoint(
        frames.join_lookup(leaves, best_scores, ["prefix"])
        .groupBy("node", "load")
        .agg(F.max("best")["node"].alias("pivot"))
    )
    n_blocks = F.least(F.ceil(F.sum("load")), F.count("*")).alias("n_blocks")
    pivots = checkpoint(
        node_pivots.groupBy("pivot").agg(n_blocks).withColumn("node", F.col("pivot"))
    )
    non_pivots = frames.join_lookup(
        node_pivots, pivots.select("node"), ["node"], "left_anti"
    )
    non_pivot_blocks = frames.join_lookup(
        non_pivots, pivots.drop("node"), ["pivot"]
    ).select(
        "node", "pivot", F.array(F.pmod(F.xxhash64("node"), "n_blocks")).alias("blocks")
    )
    pivot_blocks = pivots.select(
        "node", "pivot", F.sequence(F.lit(0), F.col("n_blocks") - 1)
    )
    assignments = candidates.select("node", "copies", "text").join(
        non_pivot_blocks.union(pivot_blocks), "node"
    )
    return assignments.withColumn("block", F.explode("blocks")).drop("blocks")


def _assign_block(n_blocks: Column | str) -> Column:
    """Assign a block by hashing node and tree, so each tree partitions the same nodes differently."""
    return F.pmod(F.xxhash64("node", "tree"), n_blocks)


def _replicate_to_tiles(
    leaves: DataFrame, block: Column, first: Column, last: Column
) -> DataFrame:
    """Replicate each leaf to the tiles pairing its ``block`` with blocks ``first`` through ``last``."""
    other_block = F.explode(F.sequence(first, last)).alias("other")
    return leaves.select(
        *_PAYLOAD_COLUMNS, "tree", "prefix", block.alias("block"), other_block
    ).withColumns(
        {
            "low_block": F.least("block", "other"),
            "high_block": F.greatest("block", "other"),
        }
    )


def _build_all_tiles(leaves: DataFrame) -> DataFrame:
    return _replicate_to_tiles(
        leaves, _assign_block("n_blocks"), F.lit(0), F.col("n_blocks") - 1
    )


def _build_unresolved_tiles(leaves: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    """Build tiles for all pairs in which a node lacks the subtree's most common ``root``."""
    largest_components = checkpoint(
        leaves.groupBy("prefix", "root")
        .count()
        .groupBy("prefix")
        .agg(
            F.max_by("root", "count").alias("largest"),
            (1 - F.max("count") / F.sum("count")).alias("share_outside"),
        )
        .filter("share_outside > 0")
    )
    # Nodes outside the largest component get separate blocks, numbered after that component's.
    outside_fraction = F.col("share_outside")
    in_largest = F.col("root") == F.col("largest")
    n_inner_blocks, n_outer_blocks = (
        F.ceil(fraction * F.col("n_blocks"))
        for fraction in (1 - outside_fraction, outside_fraction)
    )
    block = F.when(in_largest, _assign_block(n_inner_blocks)).otherwise(
        n_inner_blocks + _assign_block(n_outer_blocks)
    )
    joined = frames.join_lookup(leaves, largest_components, ["prefix"])
    return _replicate_to_tiles(
        joined,
        block,
        F.when(in_largest, n_inner_blocks).otherwise(0),
        n_inner_blocks + n_outer_blocks - 1,
    )


def _find_roots(link_stats: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    edges = link_stats.filter("node > low").select(F.col("node").alias("high"), "low")
    return find_component_roots(edges, checkpoint)


def _decode_label_digits(labels: pa.Array | pa.ChunkedArray) -> np.ndarray:
    buffer = b"".join(labels.to_numpy(zero_copy_only=False))
    return np.frombuffer(buffer, DIGIT_DTYPE).reshape(len(labels), -1)


def _find_local_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each row's connected component of a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency), dtype=np.int32)
    while True:
        next_roots = np.where(adjacency, roots, roots[:, None]).min(1).clip(max=roots)
        if (next_roots == roots).all():
            return roots
        roots = next_roots[next_roots]
