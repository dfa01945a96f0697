"""Learned match probabilities against all pairs of made-up customer records."""

import datetime as dt
import random
from itertools import combinations

import pytest

from ledgerlens.plans.customers import fuzzy_duplicate_customers
from ledgerlens.plans.matching import FIELDS, customer_master_records, customer_match_probabilities, person_of_record

SCHEMA = "customer_id long, " + ", ".join(f"{f} {'date' if f == 'date_of_birth' else 'string'}" for f in FIELDS)


def people(seed, n):
    """Persons with one to three records each, some values missing or mistyped."""
    r, rows = random.Random(seed), []
    for p in range(n):
        own = [f"name {r.randrange(n)}", dt.date(1980, 1, 1) + dt.timedelta(days=r.randrange(900)), f"p{p}@example.org",
               f"+49{p}", r.choice(["Ulm", "Bonn", "Kiel"])]
        for _ in range(r.choice([1, 1, 1, 2, 3])):
            values = [None if r.random() < 0.15 else v for v in own]
            if r.random() < 0.2:
                values[2] = f"other{len(rows)}@example.org"
            rows.append((len(rows) * 3 + 1, *values))
    return rows


def plain_em(rows):
    """The model fitted on every pair in turn."""
    pairs = {(a[0], b[0]): [None if x is None or y is None else x == y for x, y in zip(a[1:], b[1:], strict=True)]
             for a, b in combinations(rows, 2)}
    said = [[p[f] for p in pairs.values() if p[f] is not None] for f in range(5)]
    u = [sum(s) / len(s) if s else 0 for s in said]
    q, m = 1 / len(rows), [0.9] * 5
    while True:
        chance = {}
        for key, p in pairs.items():
            one, two = q, 1 - q
            for f in range(5):
                if p[f] is not None:
                    one *= m[f] if p[f] else 1 - m[f]
                    two *= u[f] if p[f] else 1 - u[f]
            chance[key] = one / (one + two)
        heard = [sum(chance[k] for k, p in pairs.items() if p[f] is not None) for f in range(5)]
        new = [sum(chance[k] for k, p in pairs.items() if p[f]) / heard[f] for f in range(5)]
        last, q = q, sum(chance.values()) / len(pairs)
        done = abs(q - last) <= 1e-9 * last and max(abs(x - y) for x, y in zip(m, new, strict=True)) <= 1e-9
        m = new
        if done:
            return {k: c for k, c in chance.items()}, q, m, u


def test_probabilities_equal_those_over_all_pairs(spark):
    rows = people(3, 70)
    found, model = customer_match_probabilities(spark.createDataFrame(rows, SCHEMA))
    chance, q, m, u = plain_em(rows)
    assert model.same == pytest.approx(q, rel=1e-6)
    assert model.m == pytest.approx(m, abs=1e-6) and model.u == pytest.approx(u)
    got = {(r.customer_id_a, r.customer_id_b): r.p_match for r in found.collect()}
    want = {k: c for k, c in chance.items() if c >= 0.9}
    assert len(want) > 20 and set(got) == set(want)
    assert all(got[k] == pytest.approx(want[k], abs=1e-6) for k in want)


def test_few_or_empty_records_give_no_pairs(spark):
    rows = people(3, 1)[:1]
    for some in ([], rows, [(1, *[None] * 5), (2, *[None] * 5)]):
        assert customer_match_probabilities(spark.createDataFrame(some, SCHEMA))[0].count() == 0


def test_master_records_take_the_newest_known_values(spark):
    at = lambda day: dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc)
    customers = spark.createDataFrame(
        [(1, "Ann", None, "a@example.org", None, at(1)), (2, "Anne", None, None, "+1", at(3)), (3, "Ann B", None, "b@example.org", None, at(3)),
         (4, "Zoe", None, None, None, at(2))],
        "customer_id long, full_name_clean string, date_of_birth date, email_clean string, phone_digits string, created_at timestamp")
    pairs = spark.createDataFrame([(2, 3, 0.95), (1, 2, 0.99)], "customer_id_a long, customer_id_b long, p_match double")
    accounts = spark.createDataFrame([(10, 1, 5.5), (11, 3, None), (12, 3, 1.25), (13, 99, 7.0)], "account_id long, customer_id long, balance_usd double")
    persons = person_of_record(customers, pairs)
    found = customer_master_records(customers, persons, accounts).orderBy("person_id").collect()
    assert [tuple(r) for r in found] == [(1, [1, 2, 3], "Ann B", None, "b@example.org", "+1", 3, 6.75), (4, [4], "Zoe", None, None, None, 0, 0.0)]


def test_similar_names_equal_brute_force_without_broadcasts(spark, capsys):
    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    r = random.Random(2)
    rows = [(i, dt.date(1980, 1, r.randint(1, 2)), "".join(r.choice("ab") for _ in range(r.randint(1, 6)))) for i in range(80)]
    rows += [(80, None, "ab"), (81, dt.date(1980, 1, 1), None), (5, rows[5][1], rows[5][2] + "b")]
    found = fuzzy_duplicate_customers(spark.createDataFrame(rows, "customer_id long, date_of_birth date, name_key string"))
    want = [(*sorted((a[0], b[0])), a[1], d) for a, b in combinations(rows, 2)
            if a[0] != b[0] and a[1] and a[1] == b[1] and a[2] and b[2] and 1 <= (d := edits(a[2], b[2])) <= 2]
    assert sorted(map(tuple, found.collect())) == sorted(want)
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_records_are_not_broadcast(spark, capsys):
    pairs, _ = customer_match_probabilities(spark.createDataFrame(people(1, 60), SCHEMA))
    pairs.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
