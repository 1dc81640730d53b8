"""The customer dedupe list and connected components on small made-up tables."""

from __future__ import annotations

import random

from kindred.operators.components import connected_components
from kindred.plans.dedupe import customer_dedupe_list


def test_components_equal_a_plain_search(spark):
    rng = random.Random(4)
    edges = [(k, k + 1) for k in range(100, 160)] + [(500, 500 + k) for k in range(1, 80)]  # a chain and a hub
    edges += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)] + [(7, 7), (None, 3)]
    group = {v: v for e in edges if None not in e and e[0] != e[1] for v in e}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if a in group and b in group and group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted((v, c) for v, c in group.items() if v != c)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_dedupe_list_merges_through_chains(spark):
    # Names, addresses and phones are made up for the test.
    dim = spark.createDataFrame([
        (1, "O'Neil & Co", "1 Main St.", "12345-6789", None), (2, "ONEIL CO", "1 main st", "12345", "x"), (3, "Oneil Co", "2 Side", "99999", "(555) 010-0199 ext 1"),
        (4, "oneil co", None, None, "55501001991"), (5, "Other", "", "", "123"), (6, "Other", "", "", "123"), (7, None, "1 Main St", "12345", None)],
        "CustomerKey long, CustomerName string, MailingAddress string, MailingPostalCode string, CustomerPhone string")
    links = spark.createDataFrame([(2, 900), (3, 900), (3, 800), (3, 800), (50, 700)], "CustomerKey_DimCustomer long, CustomerEnterpriseKey long")
    found = {r[0]: tuple(r[1:]) for r in customer_dedupe_list(dim, links).collect()}
    assert found == {1: (1, 800, 4, 2), 2: (1, 800, 4, 2), 3: (1, 800, 4, 2), 4: (1, 800, 4, 2), 5: (5, None, 1, 0), 6: (6, None, 1, 0), 7: (7, None, 1, 0), 50: (50, 700, 1, 1)}
