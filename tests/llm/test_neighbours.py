import math
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from parcel_ledger.llm import neighbours
from parcel_ledger.llm.neighbours import build_graph, nearest_neighbours, search_graph
from parcel_ledger.sources.folders import ensure_checkpoint_dir
from tests.llm.corpus import read_table_rows

SCHEMA = "vec_id long, embedding array<float>"


def exact_neighbours(
    embeddings: dict[int, list[float]], queries: dict[int, list[float]]
) -> dict[tuple[int, int], tuple]:
    """Map (query_id, vec_id) to (rank, cosine similarity) for each query's five exact nearest neighbours."""
    ids = np.array(list(embeddings))
    vectors = np.array(list(embeddings.values()), np.float32).astype(float)
    ground_truth = {}
    for query_id, query in queries.items():
        query = np.array(query, np.float32).astype(float)
        similarities = (
            (vectors * query).sum(axis=1)
            / np.linalg.norm(vectors, axis=1)
            / np.linalg.norm(query)
        )
        top_indices = [
            i for i in np.lexsort((ids, -similarities))[:6] if ids[i] != query_id
        ][:5]
        ground_truth |= {
            (query_id, ids[i]): (rank, similarities[i])
            for rank, i in enumerate(top_indices, 1)
        }
    return ground_truth


def recall(results: list, ground_truth: dict) -> float:
    hits = [row for row in results if (row.query_id, row.vec_id) in ground_truth]
    assert len(results) == len(ground_truth)
    assert all(
        row.score == pytest.approx(ground_truth[row.query_id, row.vec_id][1], abs=1e-12)
        for row in hits
    )
    return len(hits) / len(ground_truth)


def test_beam_widens_to_min_recall_with_duplicates_dense_cluster_and_unindexed_queries(
    spark, report
):
    rng = np.random.default_rng(17)
    cluster = rng.normal(size=80) + 0.05 * rng.normal(size=(1000, 80))
    vectors = rng.permutation(
        np.vstack([rng.normal(size=(5000, 80)), cluster, np.ones((3000, 80))])
    )
    embeddings = dict(enumerate(vectors.tolist()))
    queries = {vec_id: embeddings[vec_id] for vec_id in range(0, 9000, 50)} | dict(
        enumerate(rng.normal(size=(60, 80)).tolist(), 10_000)
    )

    graph = build_graph(spark.createDataFrame(list(embeddings.items()), SCHEMA))
    queries_df = spark.createDataFrame(list(queries.items()), SCHEMA).toDF(
        "query_id", "embedding"
    )
    assert graph.size == 6001
    results = search_graph(graph, queries_df, beam_width=20, min_recall=0.96).collect()
    true_recall = recall(results, exact_neighbours(embeddings, queries))
    search_metrics = report("Graph searched")
    assert search_metrics["beam_width"] > 20 and true_recall >= 0.96
    assert search_metrics["recall"] == pytest.approx(true_recall, abs=0.03)


def test_build_and_search_run_in_batches_and_clean_up_intermediate_checkpoints(
    spark, report, monkeypatch
):
    monkeypatch.setattr(neighbours, "MIN_ROOM_BYTES", 10 << 20, raising=False)
    embeddings = dict(
        enumerate(np.random.default_rng(23).normal(size=(3000, 64)).tolist())
    )
    queries = {vec_id: embeddings[vec_id] for vec_id in range(0, 3000, 10)}
    queries_df = spark.createDataFrame(list(queries.items()), SCHEMA).toDF(
        "query_id", "embedding"
    )
    ensure_checkpoint_dir(spark)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_checkpoints = set(checkpoint_dir.glob("rdd-*"))

    result_df = search_graph(
        build_graph(spark.createDataFrame(list(embeddings.items()), SCHEMA)), queries_df
    )
    retained_bytes = sum(
        part.stat().st_size
        for rdd_dir in set(checkpoint_dir.glob("rdd-*")) - existing_checkpoints
        for part in rdd_dir.iterdir()
    )
    assert retained_bytes < 3 * np.array(list(embeddings.values()), np.float32).nbytes
    assert (
        report("Links shortened")["waves"] > 1 and report("Graph searched")["wave"] > 1
    )
    assert recall(result_df.collect(), exact_neighbours(embeddings, queries)) >= 0.99


def test_breaks_ties_by_smaller_id_and_excludes_invalid_vectors(spark):
    valid_vectors = {vec_id: [1.0, 0.0] for vec_id in range(10, 18)} | {
        1: [0.0, 2.0],
        2: [0.0, 1.0],
        3: [4.0, 0.0],
        4: [-1.0, 0.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        (10, valid_vectors[10]),
        *enumerate(invalid_vectors, 100),
        (None, [1.0, 0.0]),
    ]
    embeddings_df = spark.createDataFrame(rows, SCHEMA).withColumns(
        {"rank": F.lit(0), "vector": F.lit(0)}
    )
    results = search_graph(
        build_graph(embeddings_df),
        embeddings_df.withColumn("query_id", F.col("vec_id")),
    ).collect()
    assert len(results) == 5 * len(valid_vectors)
    assert {
        (row.query_id, row.vec_id): (row.rank, row.score) for row in results
    } == exact_neighbours(valid_vectors, valid_vectors)


def test_distinguishes_near_duplicates_and_logs_accurate_recall(spark, report):
    rng = np.random.default_rng(20)
    cluster = rng.normal(size=64) + 0.0003 * rng.normal(size=(3000, 64))
    embeddings = dict(
        enumerate(
            rng.permutation(np.vstack([rng.normal(size=(1000, 64)), cluster])).tolist()
        )
    )
    queries = {vec_id: embeddings[vec_id] for vec_id in range(0, 4000, 50)}
    queries_df = spark.createDataFrame(list(queries.items()), SCHEMA).toDF(
        "query_id", "embedding"
    )
    results = search_graph(
        build_graph(spark.createDataFrame(list(embeddings.items()), SCHEMA)), queries_df
    ).collect()
    true_recall = recall(results, exact_neighbours(embeddings, queries))
    assert true_recall >= 0.95 and report("Graph searched")["recall"] == pytest.approx(
        true_recall, abs=0.01
    )


def test_neighbourhood_distances_are_accurate_for_mixed_quantized_and_unquantized_vectors():
    vectors = np.random.default_rng(22).normal(size=(40, 64))
    vectors[3] = vectors[1] + 1e-6
    packed = neighbours._pack_unit_vectors(pa.array(list(vectors)))
    encoded_vectors = [
        neighbours._quantize_int8(vector) if node % 2 else vector
        for node, vector in enumerate(packed)
    ]
    common_fields = {"seats": [1], "length": 64, "reach": neighbours.UNSCORED_DISTANCE}
    members = pa.Table.from_pylist(
        [
            {"node": node, "unit": vector, **common_fields}
            for node, vector in enumerate(encoded_vectors)
        ]
    )
    candidates = neighbours._compare_neighbourhoods(members, degree=4).to_pylist()

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert len(candidates) == 40 and len(encoded_vectors[1]) == 64
    for row in candidates:
        assert row["distances"] == pytest.approx(
            1 - unit_vectors[row["links"]] @ unit_vectors[row["node"]], abs=0.006
        )
    assert (
        candidates[1]["links"][0] == 3
        and candidates[1]["distances"][0] > neighbours.QUANTIZATION_MARGIN
    )


def test_vectors_only_match_neighbours_of_same_dimension(spark, tmp_path):
    rng = np.random.default_rng(21)
    ground_truth = {}
    all_embeddings = {}
    for dim, ids in {
        8: range(120),
        4: range(120, 201),
        2000: range(248, 251),
        3: [300],
    }.items():
        embeddings = dict(zip(ids, rng.normal(size=(len(ids), dim)).tolist()))
        ground_truth |= exact_neighbours(
            embeddings,
            {vec_id: embeddings[vec_id] for vec_id in ids if vec_id % 50 == 0},
        )
        all_embeddings |= embeddings
    spark.createDataFrame(list(all_embeddings.items()), SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert (
        recall(nearest_neighbours(spark, str(tmp_path)).collect(), ground_truth) == 1
        and len(ground_truth) == 5 * 5 + 2
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_table_smaller_than_k_returns_all_other_rows(spark, count):
    embeddings_df = spark.createDataFrame(
        [(vec_id, [1.0, float(vec_id)]) for vec_id in range(count)], SCHEMA
    )
    results = search_graph(
        build_graph(embeddings_df), embeddings_df.toDF("query_id", "embedding")
    ).collect()
    assert sorted((row.query_id, row.vec_id) for row in results) == [
        (query_id, vec_id)
        for query_id in range(count)
        for vec_id in range(count)
        if query_id != vec_id
    ]


def test_job_returns_expected_schema_with_high_recall(spark, sample_dir):
    embeddings = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(sample_dir, "embeddings")
    }
    result_df = nearest_neighbours(spark, sample_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    queries = {
        vec_id: vector for vec_id, vector in embeddings.items() if vec_id % 50 == 0
    }
    assert recall(result_df.collect(), exact_neighbours(embeddings, queries)) >= 0.95
