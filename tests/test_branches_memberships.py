import os

import pytest


# Orders made up for the test, with a missing area and labels outside ASCII.
ORDERS = [
    ("Köln", "jährlich", "Basis", 90), ("Köln", "monatlich", "Basis", 9), ("Köln", "monatlich", "Plus", 14),
    ("大连", "jährlich", "Plus", 140), ("大连", "monatlich", "Plus", 14), ("Faro", "monatlich", "Basis", 9),
    ("Faro", "monatlich", "Basis", 9), (None, "jährlich", "Basis", 90),
]


def totals(*grouping_sets):
    """Price total and number of orders per group, added up row by row."""
    found = {}
    for kept in grouping_sets:
        gid = sum(0 if i in kept else 4 >> i for i in range(3))
        for row in ORDERS:
            key = (*(row[i] if i in kept else None for i in range(3)), gid)
            total, orders = found.get(key, (0, 0))
            found[key] = total + row[3], orders + 1
    return found


def test_totals_of_every_grouping(spark):
    from branchflow.operators import multidim

    df = spark.createDataFrame(ORDERS, "area string, member_type string, product string, price int")
    dims = ["area", "member_type", "product"]

    def got(out):
        return {(r.area, r.member_type, r.product, r.gid): (r.total, r.orders) for r in out.collect()}

    assert got(multidim.totals_by_dimension(df, dims, "price")) == totals({0}, {1}, {2})
    assert got(multidim.totals_by_sets(df, [["area", "member_type"], ["area", "product"]], dims, "price")) == totals({0, 1}, {0, 2})
    assert got(multidim.totals_rollup(df, dims, "price")) == totals({0, 1, 2}, {0, 1}, {0}, set())
    every = [{i for i in range(3) if n >> i & 1} for n in range(8)]
    assert got(multidim.totals_cube(df, dims, "price")) == totals(*every)
