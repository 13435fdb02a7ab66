import math
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    add_conflicting_columns,
    edited,
    create_docs_df,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)
from tests.support.compare import read_table_records
from trainfeed.llm import frames, queries
from trainfeed.llm.components import find_component_roots
from trainfeed.llm.forest import LSHForest
from trainfeed.llm.jaccard_join import jaccard_join, deduplicate_by_cluster
from trainfeed.llm.words import Words
from trainfeed.runtime import create_local_dataframe
from trainfeed.sources import folders


def reference_similar_pairs(rows, threshold=0.8):
    def build_shingles(words):
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}

    shingle_sets = sorted(
        (doc_id, build_shingles(text.lower().split()))
        for doc_id, text in rows
        if text.split()
    )
    pairs = {
        (a, b): len(x & y) / len(x | y)
        for (a, x), (b, y) in combinations(shingle_sets, 2)
        if x & y
    }
    return {
        pair: similarity
        for pair, similarity in pairs.items()
        if similarity >= threshold
    }


def reference_component_roots(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        components.update(
            dict.fromkeys(merged := components[a] | components[b], merged)
        )
    return {node: min(component) for node, component in components.items()}


def reference_clusters(rows):
    edges = reference_similar_pairs(rows)
    degrees = Counter(doc_id for pair in edges for doc_id in pair)
    roots = reference_component_roots(dict(rows), edges)
    return sort_rows((doc_id, roots[doc_id], degrees[doc_id]) for doc_id, _ in rows)


def test_corpus_clusters_match_brute_force_reference(spark, small_dir):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_table_records(small_dir, "documents")
    ]
    assert collect_sorted_tuples(
        queries.join_near_duplicates(spark, small_dir)
    ) == reference_clusters(rows)


def test_splits_large_cluster_into_blocks_without_losing_pairs(spark):
    rng = Random(0)
    base_text = generate_text("crowd", 150)
    chain_text = generate_text("chain", 100)
    texts = [
        edited(base_text, *rng.sample(range(150), rng.randint(1, 4))) for _ in range(60)
    ]
    texts += [base_text] * 20 + [
        base_text.upper().replace(" ", "\n "),
        "a b",
        "A  b",
        "a c",
    ]
    texts += [edited(chain_text, *range(5, 10 * n, 10)) for n in range(10)]
    texts += [
        generate_text("edge", 14),
        generate_text("edge", 12),
        generate_text("other", 14),
        generate_text("other", 11),
    ]
    rows = list(zip(rng.sample(range(10**6), len(texts)), texts))
    result = jaccard_join(create_docs_df(spark, rows), block_texts=8)
    assert collect_sorted_tuples(result.classes()) == reference_clusters(rows)
    assert result.candidates.filter("array_max(subtrees.n_blocks) > 1").count() > 0
    nodes = {row.node for row in result.members.collect()}
    expected = reference_similar_pairs([row for row in rows if row[0] in nodes])
    assert collect_sorted_tuples(result.pairs()) == sort_rows(
        (*pair, similarity) for pair, similarity in expected.items()
    )


def test_counts_dense_cluster_without_all_pairs_comparison(spark):
    comparison_count = spark.sparkContext.accumulator(0)

    class CountingForest(LSHForest):
        def similarities(self, texts):
            comparison_count.add(len(texts) * (len(texts) - 1) // 2)
            return super().similarities(texts)

    base_text = generate_text("crowd", 200)
    rows = [(doc_id, f"{base_text} serial{doc_id % 400}") for doc_id in range(10, 460)]
    rows += [
        (doc_id, edited(base_text, *range(10, 10 * (doc_id + 3), 10)))
        for doc_id in range(5)
    ]
    dense_result = jaccard_join(
        create_docs_df(spark, rows[:-5]), forest=CountingForest(), block_texts=16
    )
    assert collect_sorted_tuples(dense_result.classes()) == sort_rows(
        (doc_id, 10, 449) for doc_id, _ in rows[:-5]
    )
    assert comparison_count.value < 400
    result_with_outliers = jaccard_join(create_docs_df(spark, rows), block_texts=16)
    assert collect_sorted_tuples(result_with_outliers.classes()) == reference_clusters(
        rows
    )


def test_pivot_similarities_match_similarity_matrix_row():
    texts = [
        generate_text(0, 40),
        generate_text(0, 30),
        edited(generate_text(0, 40), 7),
        "a b",
        generate_text(1, 9) * 3,
    ]
    for pivot, row in enumerate(LSHForest().similarities(texts)):
        assert LSHForest().similarities_to(pivot, texts).tolist() == row.tolist()


def test_class_ids_merges_clusters_across_blocks(spark):
    rng = Random(1)
    base_text = generate_text("crowd", 150)
    rows = [
        (doc_id, edited(base_text, *rng.sample(range(150), 1 + doc_id % 5)))
        for doc_id in range(40)
    ]
    result = jaccard_join(
        create_docs_df(spark, rows), forest=LSHForest(trees=6), block_texts=2
    )
    assert collect_sorted_tuples(result.class_ids()) == sort_rows(
        row[:2] for row in reference_clusters(rows)
    )


def test_handles_many_duplicates_and_empty_texts_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    base_text = generate_text("copied", 100)
    rows = [
        (0, edited(base_text, 50)),
        *((doc_id, base_text if doc_id % 2 else "") for doc_id in range(1, 8_001)),
    ]
    expected = [
        (doc_id, 0, 4_000) if text else (doc_id, doc_id, 0) for doc_id, text in rows
    ]
    assert collect_sorted_tuples(
        jaccard_join(create_docs_df(spark, rows)).classes()
    ) == sort_rows(expected)


def test_clusters_and_deduplicates_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (8, edited(VERY_LONG_TEXT, 50_000)),
        (9, generate_text("twice", 60)),
    ]
    docs = add_conflicting_columns(create_docs_df(spark, rows))
    clusters_df = jaccard_join(docs).classes()
    singletons = [
        (doc_id, doc_id, 0) for doc_id in (1, 2, 3, 4, 7, -(2**63), 2**63 - 1)
    ]
    assert collect_sorted_tuples(clusters_df) == sort_rows(
        [*singletons, (5, 5, 1), (8, 5, 1), (6, 6, 1), (9, 6, 1)]
    )
    deduplicated_df = deduplicate_by_cluster(docs, clusters_df)
    assert deduplicated_df.columns == docs.columns
    expected = [*(row[0] for row in singletons), 5, 6, None, None]
    assert sort_rows(row.doc_id for row in deduplicated_df.collect()) == sort_rows(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(create_docs_df(spark, [])).classes().count() == 0


def test_selects_longest_prefixes_that_meet_target_recall():
    forest = LSHForest()
    strict_depth, default_depth, loose_depth = (
        sum(forest.depths(threshold, 0.99)) for threshold in (0.95, 0.8, 0.5)
    )
    assert strict_depth > default_depth > loose_depth
    depths = forest.depths(0.6, 0.9)
    assert 0.9 <= 1 - math.prod(1 - 0.6**depth for depth in depths) < 0.91
    left, right = (
        forest.labels(Words([generate_text(n, size) for n in range(2000)]))
        for size in (54, 34)
    )
    common_prefix_lengths = np.logical_and.accumulate(left == right, axis=2).sum(2)
    assert (common_prefix_lengths >= depths).any(1).mean() == pytest.approx(
        0.9, abs=0.025
    )
    with pytest.raises(ValueError, match="cannot reach"):
        LSHForest(trees=1).depths(0.5, 0.9)


def test_connected_components_converge_quickly_on_chains_and_random_graphs(spark):
    rng, checkpoint_calls = Random(1), []
    edges = [(n + 1, n) for n in range(60)]
    edges += [sorted(rng.sample(range(100, 300), 2), reverse=True) for _ in range(150)]

    def checkpoint(df):
        checkpoint_calls.append(df)
        return folders.checkpoint_table(df, "graph")

    roots_df = find_component_roots(
        create_local_dataframe(spark, edges, "high long, low long"), checkpoint
    )
    expected = reference_component_roots(range(300), edges)
    assert collect_sorted_tuples(roots_df) == sort_rows(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
    assert len(checkpoint_calls) < 2 * 10
