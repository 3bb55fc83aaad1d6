import numpy as np

from roadrisk.llm import vector_dedup

SCHEMA = "vec_id long, embedding array<float>, label int, bucket string, n_links int"


def test_links_match_all_pairs(spark):
    draw = np.random.default_rng(2)
    centres = draw.standard_normal((6, 32))
    rows = []
    for i in range(900):  # the first cluster holds over a third of all vectors
        centre = centres[0] if i % 3 == 0 else centres[i % 6]
        rows.append((i, (centre + 0.2 * draw.standard_normal(32)).tolist(), i % 2))
    rows += [(1000, None, 1), (1001, [0.0] * 32, 1), (1002, [float("nan")] * 32, 1), (1003, [1.0, None], 1), (1004, rows[0][1], None), (1005, [3.0, 4.0], 0), (1006, [6.0, 8.0], 0)]
    df = spark.createDataFrame([(*r, "b", 0) for r in rows], SCHEMA)
    found = {r["vec_id"]: r for r in vector_dedup.linked_vectors(df).collect()}
    vectors = np.array([r[1] for r in rows[:900]], dtype=np.float32).astype(np.float64)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.arange(900) % 2
    linked = (vectors @ vectors.T >= 0.93) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(linked, False)
    counts = np.array([found[i]["n_links"] for i in range(900)])
    assert (counts <= linked.sum(axis=1)).all() and counts.sum() > 0.98 * linked.sum() > 0
    for i in range(900):
        assert all(found[i]["component_id"] <= j for j in [i])
        assert found[i]["kept"] == (found[i]["component_id"] == i)
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(1000, 1005))
    assert found[1006]["component_id"] == 1005 and found[1005]["n_links"] == 1


def test_empty_table(spark):
    assert vector_dedup.linked_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_equal_vectors_count_each_other(spark):
    rows = [(i, [1.0, 0.0], 0) for i in range(5, 45)] + [(3, [1.0, 0.1], 0), (4, [0.0, 1.0], 0), (50, [1.0, 0.0], 1), (51, [1.0, 0.0], None)]
    found = {r["vec_id"]: tuple(r)[1:] for r in vector_dedup.linked_vectors(spark.createDataFrame([(*r, "b", 0) for r in rows], SCHEMA)).collect()}
    assert {found[i] for i in range(5, 45)} == {(40, 3, False)}
    assert (found[3], found[4], found[50], found[51]) == ((40, 3, True), (0, 4, True), (0, 50, True), (0, 51, True))


def test_unrelated_vectors_seldom_meet_at_any_size():
    for rows in (1_000, 10_000, 100_000, 10_000_000):
        tables, projections = vector_dedup.table_sizes(rows)
        assert rows * vector_dedup.same_step(0.0) ** projections <= 1
        assert 1 - (1 - vector_dedup.same_step(0.93) ** projections) ** tables >= vector_dedup.RECALL
