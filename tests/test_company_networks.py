"""Ownership circles, company cores and closest companies against brute force."""

import os
import random

import pytest
from quarry.operators.circles import circles
from quarry.operators.cores import core_clusters, core_numbers
from quarry.plans import registry_queries as rq
from quarry.plans import reports
from quarry.session import written
from tests.test_components import union_find


def mutual(links):
    """Nodes and the others that they reach and that reach them, by plain search."""
    above = {}
    for a, b in links:
        if a != b and a is not None and b is not None:
            above.setdefault(a, set()).add(b)
    reached = {}
    for start in above:
        seen, waiting = set(), [start]
        while waiting:
            new = above.get(waiting.pop(), set()) - seen
            seen |= new
            waiting += new
        reached[start] = seen
    return {frozenset({a} | {b for b in seen if a in reached.get(b, ())}) for a, seen in reached.items() if a in seen}


def test_circles_match_a_search_from_every_node(spark):
    rng = random.Random(0)
    ring = [(k, k + 1) for k in range(100, 130)] + [(130, 100), (130, 140), (140, 141), (141, 140), (90, 100)]
    links = ring + [(rng.randrange(40), rng.randrange(40)) for _ in range(55)] + [(None, 1), (2, None), (3, 3), (100, 101)]
    groups = {}
    for row in circles(spark.createDataFrame(links, "node long, above long")).collect():
        groups.setdefault(row.circle, set()).add(row.node)
    assert set(map(frozenset, groups.values())) == mutual(links)
    assert all(name in group for name, group in groups.items())


def test_links_without_circles(spark):
    assert circles(spark.createDataFrame([(k, k + 1) for k in range(30)], "node long, above long")).count() == 0
    assert circles(spark.createDataFrame([], "node long, above long")).count() == 0


def peeled(edges):
    near = {}
    for a, b in edges:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    cores, left, k = {}, {n: set(o) for n, o in near.items()}, 0
    while left:
        thin = [n for n, o in left.items() if len(o) <= k]
        if not thin:
            k += 1
        for n in thin:
            cores[n] = k
            for other in left.pop(n):
                if other in left:
                    left[other].discard(n)
    clusters = {}
    for level in set(cores.values()):
        inside = [(a, b) for a, b in edges if min(cores[a], cores[b]) >= level]
        lowest = union_find({n for n in near if cores[n] >= level}, inside)
        clusters |= {n: lowest[n] for n in near if cores[n] == level}
    return {n: (cores[n], clusters[n]) for n in near}


def cored(spark, edges):
    df = spark.createDataFrame(edges, "src string, dst string")
    cores = core_numbers(df).checkpoint()
    return {r.id: (r.core, r.cluster) for r in cores.join(core_clusters(df, cores), "id").collect()}


def test_cores_match_peeling(spark):
    rng = random.Random(5)
    edges = [(f"n{rng.randrange(60)}", f"n{rng.randrange(60) ** 2 // 60}") for _ in range(220)]
    edges += [("hub", f"leaf{k}") for k in range(50)] + [(f"q{i}", f"q{j}") for i in range(6) for j in range(i)]
    assert cored(spark, edges) == peeled(edges)


def likest(sets):
    found = {}
    for a, own in sets.items():
        others = [(-len(own & o) / len(own | o), b, len(own & o), len(own | o)) for b, o in sets.items() if b != a and own & o]
        if others:
            found[a] = min(others)[1:]
    return found


def test_company_reports_match_brute_force(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    keys = {r._c0 for r in spark.read.parquet(f"{folder}/company_raw.parquet").collect()} - {None}
    sets = {}
    for r in spark.read.parquet(f"{folder}/partner_raw.parquet").collect():
        if r._c0 in keys and r._c2 is not None and r._c3 is not None:
            sets.setdefault(r._c0, set()).add((r._c2, r._c3))
    listed = {}
    for key, own in sets.items():
        for member in own:
            listed.setdefault(member, set()).add(key)
    closest = {}
    for key, own in sets.items():
        met = {b: sets[b] for member in own for b in listed[member]}
        closest |= {a: best for a, best in likest({key: own, **met}).items() if a == key}
    assert {r.cnpj: tuple(r)[1:] for r in rq.closest_companies(spark, folder).collect()} == closest
    cores = peeled([((0, key, ""), (1, *member)) for key, own in sets.items() for member in own])
    expected = {key: (cores[0, key, ""][0], cores[0, key, ""][1][1]) if (0, key, "") in cores else (0, key) for key in keys}
    assert {r.cnpj: (r.core, r.cluster_id) for r in rq.company_cores(spark, folder).collect()} == expected


def test_steps_of_a_loop_are_not_broadcast(spark, capsys):
    table = written(spark.range(100), "test")
    table.join(spark.range(10), "id").explain()
    table.groupBy("id").count().join(written(spark.range(10), "test"), "id", "left_semi").explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_partners_of_one_company_stay_out_of_the_rounds(spark, monkeypatch):
    numbers, edges = reports.core_numbers, []

    def counted(links):
        edges.append(links.count())
        return numbers(links)

    monkeypatch.setattr(reports, "core_numbers", counted)
    companies = spark.createDataFrame([("a",), ("b",), ("c",), ("d",), ("e",)], "_c0 string")
    # Made-up partners: two sit in both a and b, all others in a single company.
    listed = [(c, f"P{k}", "1") for c in "ba" for k in (1, 2)] + [("a", f"Q{k}", "2") for k in range(50)] + [("d", "R", "3"), ("x", "R", "3"), ("e", "S", "4")]
    found = reports.company_cores(companies, spark.createDataFrame(listed, "_c0 string, _c2 string, _c3 string"))
    assert {tuple(r) for r in found.collect()} == {("a", 2, "a"), ("b", 2, "a"), ("c", 0, "c"), ("d", 1, "d"), ("e", 1, "e")}
    assert max(edges) <= 5
