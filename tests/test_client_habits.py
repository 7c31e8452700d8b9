"""Active clients against exact counts, frequent sets against full enumeration."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import duckdb
import pytest

from medgraph.operators import activity, baskets
from medgraph.plans import catalog
from tests import brute

def assert_close(got, want):
    assert set(got) == set(want)
    for day, exact in want.items():
        assert all(abs(g - e) <= math.ceil(0.05 * e) for g, e in zip(got[day], exact, strict=True)), day


def test_active_clients_of_the_shop(spark, data_root):
    root = f"{data_root}/sf0.01"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW retail_transactions AS SELECT * FROM read_parquet('{root}/retail_transactions.parquet')")
    want = {r[0]: r[1:] for r in con.execute(activity.ACTIVE_CLIENTS_SQL).fetchall()}
    assert_close({r[0]: tuple(r)[1:] for r in catalog.active_clients(spark, root).collect()}, want)


def test_active_clients_with_gaps_and_late_batches(spark):
    rng, start = random.Random(2), dt.date(2020, 1, 1)
    rows = [(start + dt.timedelta(rng.choice([0, 1, 2, 9, 10, 40])), rng.randrange(50)) for _ in range(300)]
    batches = [activity.daily_clients(spark.createDataFrame(part, "date date, client_id long"))
               for part in (rows[:200], rows[150:], rows[:20])]
    days = batches[0].unionByName(batches[1]).unionByName(batches[2])
    seen = defaultdict(set)
    for day, client in rows:
        seen[day].add(client)
    want = {day: tuple(len(set().union(*(c for d, c in seen.items() if 0 <= (day - d).days < n))) for n in (1, 2, 10))
            for day in seen}
    assert_close({r[0]: tuple(r)[1:] for r in activity.active_clients(days, (1, 2, 10)).collect()}, want)
    assert activity.active_clients(days.limit(0)).count() == 0


def frequent_sets(lines, types, least_share=(1, 1000)):
    """Every set of items of one level with its baskets and lift, by enumerating all subsets."""
    category, found = defaultdict(set), {}
    for product, kind in types:
        if kind is not None:
            category[product].add(kind)
    held = defaultdict(set)
    for client, day, product, quantity in lines:
        if quantity is not None and quantity > 0:
            held[client, day].add(product)
    levels = {"product": [{str(p) for p in b} for b in held.values()],
              "category": [set().union(*(category[p] for p in b)) for b in held.values()]}
    for level, contents in levels.items():
        total, one = len(contents), Counter(i for b in contents for i in b)
        often = {i for i, n in one.items() if n * least_share[1] >= total * least_share[0]}
        counts = Counter(s for b in contents for k in range(2, len(b & often) + 1) for s in combinations(sorted(b & often), k))
        for items, n in counts.items():
            if n * least_share[1] >= total * least_share[0]:
                found[level, items] = (n, n / total / math.prod(one[i] / total for i in items))
    return found


def as_sets(df):
    return {(r.level, tuple(r["items"])): (r.baskets, r.lift) for r in df.collect()}


def assert_same_sets(got, want):
    assert {k: n for k, (n, _) in got.items()} == {k: n for k, (n, _) in want.items()}
    assert {k: lift for k, (_, lift) in got.items()} == pytest.approx({k: lift for k, (_, lift) in want.items()})


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_bought_together_in_the_shop(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    lines = [(r["client_id"], r["date"], r["prop_id"], r["prod_qty"]) for r in brute.read(root, "retail_transactions")]
    types = [(r["product_id"], r["product_type"]) for r in brute.read(root, "product_nomenclature")]
    assert_same_sets(as_sets(catalog.bought_together(spark, root)), frequent_sets(lines, types))


def test_bought_together_on_made_up_baskets(spark):
    rng, day = random.Random(4), dt.date(2020, 1, 1)
    lines = [(rng.randrange(40), day, rng.choice([1, 2, 3, 4, 5, 60, 70]), rng.choice([1, 2, 0, -1, None])) for _ in range(400)]
    types = [(1, "A"), (1, "B"), (2, "A"), (3, None), (4, "a "), (5, "C"), (5, "C")]
    tx = spark.createDataFrame(lines, "client_id long, date date, prop_id long, prod_qty int")
    nom = spark.createDataFrame(types, "product_id long, product_type string")
    got = baskets.bought_together(baskets.baskets(tx, nom), "0.3")
    assert_same_sets(as_sets(got), frequent_sets(lines, types, (3, 10)))
    assert baskets.bought_together(baskets.baskets(tx, nom).limit(0)).count() == 0
