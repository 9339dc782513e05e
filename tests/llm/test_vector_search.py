"""Top-k search against plain comparisons of all vectors."""

import duckdb
import numpy as np

from reviewlake.llm import vector_search


def test_equals_all_comparisons(spark, data_root):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW embeddings AS SELECT * FROM '{data_root}/sf0.01/embeddings.parquet'")
    found = vector_search.run_top_matches(spark, f"{data_root}/sf0.01").collect()
    assert sorted(map(tuple, found)) == sorted(con.execute(vector_search.TOP_MATCHES_SQL).fetchall())


def test_odd_vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=3).tolist()) for i in range(50)] + [(60, [1e7, 1.0, 0.0]), (61, [1e7, 1.0, 0.0]), (62, [1e7])]
    odd = [(63, None), (64, [None, 1.0]), (65, [float("nan")]), (66, [float("inf")]), (None, [1.0]), (67, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    vectors = {i: [int(np.floor(64 * x)) for x in v] for i, v in [*rows, (67, [])]}
    expected = []
    for q in (i for i in vectors if i % 20 == 0):
        scores = [(-sum(a * b for a, b in zip(vectors[q], v, strict=False)), i) for i, v in vectors.items() if i != q]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:5], 1)]
    assert sorted(map(tuple, vector_search.top_matches(table, k=5).collect())) == sorted(expected)
    assert vector_search.top_matches(table.limit(0)).count() == 0
