"""Connected components against a brute-force union-find."""

import os
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.operators.components import connected_components
from quarry.plans import registry_queries as rq


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def label(spark, nodes, edges):
    n = spark.createDataFrame([(x,) for x in nodes], "id string")
    e = spark.createDataFrame(edges or [], "src string, dst string")
    return {r.id: r.component for r in connected_components(n, e).collect()}


def test_chain_and_star_shapes(spark):
    # A long chain whose smallest node sits in the middle, a star, and a loner.
    chain = [f"c{i:03d}" for i in range(40)]
    edges = list(zip(chain[20:], chain[21:])) + list(zip(chain[:20], chain[1:21]))
    star = [("s9", f"s{i}") for i in range(9)]
    nodes = chain + [f"s{i}" for i in range(10)] + ["lonely"]
    assert label(spark, nodes, edges + star) == union_find(nodes, edges + star)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.integers(min_value=1, max_value=60), st.integers(min_value=0, max_value=90),
       st.integers(min_value=0, max_value=10_000))
def test_random_graphs(spark, n_nodes, n_edges, seed):
    rng = random.Random(seed)
    nodes = [f"n{i:03d}" for i in range(n_nodes)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(n_edges)]
    assert label(spark, nodes, edges) == union_find(nodes, edges)


def test_company_groups_match_brute_force(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    company = spark.read.parquet(f"{folder}/company_raw.parquet").collect()
    partner = spark.read.parquet(f"{folder}/partner_raw.parquet").collect()
    nodes = sorted({r._c0 for r in company if r._c0 is not None})
    node_set = set(nodes)
    by_person = {}
    for r in partner:
        if r._c2 is not None and r._c3 is not None and r._c0 in node_set:
            by_person.setdefault((r._c2, r._c3), set()).add(r._c0)
    edges = [(min(keys), k) for keys in by_person.values() for k in keys]
    expected = union_find(nodes, edges)
    sizes = {}
    for root in expected.values():
        sizes[root] = sizes.get(root, 0) + 1
    got = {r.cnpj: (r.group_id, r.group_size)
           for r in rq.company_groups_shared_partners(spark, folder).collect()}
    assert got == {n: (expected[n], sizes[expected[n]]) for n in nodes}
