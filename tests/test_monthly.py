"""Monthly drops: refresh, changes, history, owners and late entries, on archives made up for these tests."""

import datetime
import random

import pytest

from quarry.operators.ancestry import tops_above
from tests.test_landing import zip_bytes

COMPANIES = {
    "2026-07": "00000001;ALFA;2062;49;1000,00;03;\n00000002;BETA;2062;49;0,00;01;\n00000001;ALFA;2062;49;1000,00;03;\n",
    "2026-08": "00000001;ALFA;2062;49;1000,00;03;\n",
    "2026-10": "00000001;ALFA;2062;49;2000,00;03;\n00000002;BETA;2062;49;-0,00;01;\n",
}
PARTNERS = {
    "2026-07": "00000001;1;TOP;00000009000100;22;20260731;\n00000001;3;;***999999**;37;20260801;105\n",
    "2026-08": "00000001;1;TOP;00000009000100;22;20260801;\n00000001;2;ANA;***000001**;49;20260901;\n"
               "00000001;2;ANA;***000001**;49;20261001;\n00000005;2;EVA;***000002**;49;00000000;\n",
    "2026-10": "00000001;2;ANA;***000001**;49;20260901;\n;2;EVA;***000002**;49;20270101;\n",
}


@pytest.fixture()
def archives(spark):
    rows = []
    for day, month in enumerate(["2026-08", "2026-10", "2026-07"], 1):  # fetched in no order
        for name, member, text in [("Companies0.zip", "S0.EMPRECSV", COMPANIES[month]),
                                   ("Partners0.zip", "S0.SOCIOCSV", PARTNERS[month])]:
            rows.append((f"https://x.example/{month}/{name}", datetime.datetime(2026, 11, day),
                         bytearray(zip_bytes({member: text}))))
    rows.append((rows[0][0], datetime.datetime(2026, 10, 1), bytearray(zip_bytes({"S0.EMPRECSV": "an;older;fetch"}))))
    return spark.createDataFrame(rows, "url string, fetched_at timestamp, content binary")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


GOLD = {"2026-07": [("00000001", 1, True, False)] * 2 + [("00000002", 0, False, False)],
        "2026-08": [("00000001", 3, False, True)],
        "2026-10": [("00000001", 1, False, False), ("00000002", 0, False, False)]}


def reached(links):
    """Fewest links from every node to every top, by plain breadth-first search."""
    above = {}
    for a, b in links:
        if a != b:
            above.setdefault(a, set()).add(b)
    found = []
    for node in above:
        seen, level, steps = {node}, [node], 0
        while level:
            found += [(node, n, steps) for n in level if n not in above]
            steps += 1
            level = sorted({b for n in level for b in above.get(n, ())} - seen)
            seen.update(level)
    return sorted(found, key=repr)


@pytest.mark.parametrize("seed", range(2))
def test_tops_match_a_search_from_every_node(spark, seed):
    rng = random.Random(seed)
    chain = [(k, k + 1) for k in range(100, 160)]
    circle = [(200, 201), (201, 202), (202, 200), (203, 200), (204, 201), (204, 159)]
    tangle = [(rng.randrange(40), rng.randrange(40)) for _ in range(45)] + [(rng.randrange(40), 130)]
    links = chain + circle + tangle + tangle[:5]
    df = spark.createDataFrame(links, "node long, above long")
    assert rows(tops_above(df)) == reached(links)
    assert rows(tops_above(df.where("node < 0"))) == []
