import random

from roadrisk.operators.components import connected_components


def _by_search(edges):
    near = {}
    for a, b in edges:
        if a is not None and b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        if start not in found:
            todo = [start]
            while todo:
                node = todo.pop()
                if node not in found:
                    found[node] = start
                    todo += near[node]
    return found


def test_components_of_chains_hubs_and_odd_edges(spark):
    pick = random.Random(3)
    edges = [(i, i + 1) for i in range(100, 140)]  # a long chain
    edges += [(500, i) for i in range(501, 560)]  # a hub
    edges += [(pick.randrange(1000, 1100), pick.randrange(1000, 1100)) for _ in range(60)]
    edges += [(7, 7), (None, 3), (4, None), (2, 1), (1, 2), (1, 2)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    rows = [tuple(row) for row in found.collect()]
    assert len(rows) == len(set(rows))
    assert dict(rows) == _by_search(edges)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_size_estimates_do_not_multiply_from_round_to_round(spark):
    found = connected_components(spark.createDataFrame([(i, i + 1) for i in range(60)], "a long, b long"))
    assert found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1 << 40
    assert {tuple(row) for row in found.collect()} == {(i, 0) for i in range(61)}
