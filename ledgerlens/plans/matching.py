"""Customer records that are probably one person, with field weights learned from the records."""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.money import exact_sum
from ledgerlens.operators.graph import connected_components

FIELDS = ("name_key", "date_of_birth", "email_clean", "phone_digits", "city")
EVERY = (1 << len(FIELDS)) - 1


class MatchModel(NamedTuple):
    """``same``: share of pairs that are one person; ``m`` and ``u``: how often such pairs and all others agree on each field."""

    same: float
    m: tuple[float, ...]
    u: tuple[float, ...]

    def probability(self, agree: int, silent: int) -> float:
        """Chance that a pair is one person, from the sets of fields (as bits) that agree and that say nothing."""
        one, two = self.same, 1 - self.same
        for f in range(len(FIELDS)):
            if not silent >> f & 1:
                one *= self.m[f] if agree >> f & 1 else 1 - self.m[f]
                two *= self.u[f] if agree >> f & 1 else 1 - self.u[f]
        return one / (one + two) if one else 0.0


def match_records(customers: DataFrame) -> DataFrame:
    """The compared fields, with the set of missing ones as bits."""
    missing = sum((F.when(F.col(f).isNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i, f in enumerate(FIELDS)), F.lit(0))
    return customers.select("customer_id", *FIELDS, missing.alias("missing"))


def agreement_counts(records: DataFrame) -> dict[tuple[int, int], int]:
    """Number of record pairs for each set of agreeing fields and each set of fields that say nothing.

    Pairs are counted, never formed: records are grouped by the values of each
    set of fields, and a group of k records holds k * (k - 1) / 2 pairs that
    agree on at least that set. Subtracting the larger sets leaves the pairs that agree on no more.
    At most 1,024 counts reach the driver.
    """
    # grouping_id has a bit for each field that is not grouped by; the last column has the lowest bit.
    sizes = records.sparkSession.sql(
        f"SELECT {', '.join(FIELDS)}, missing, grouping_id() AS free, count(*) AS n "
        f"FROM {{records}} GROUP BY missing, CUBE ({', '.join(reversed(FIELDS))})", records=records)
    grouped = sizes.withColumn("agree", F.lit(EVERY) - F.col("free").cast("int")).filter("agree & missing = 0")
    groups = grouped.groupBy("agree", *FIELDS).agg(F.collect_list(F.struct("missing", "n")).alias("parts"))
    each = groups.select("agree", "parts", F.explode("parts").alias("a")).select("agree", "a", F.explode("parts").alias("b")).filter(
        "a.missing <= b.missing")
    pairs = F.when(F.expr("a.missing = b.missing"), F.expr("a.n * (a.n - 1) div 2")).otherwise(F.expr("a.n * b.n"))
    rows = each.groupBy("agree", F.expr("a.missing | b.missing").alias("silent")).agg(F.sum(pairs).alias("n")).collect()
    at_least = {(r.agree, r.silent): r.n for r in rows}
    exact = {}
    for agree, silent in at_least:
        n = sum((-1) ** (more ^ agree).bit_count() * k for (more, s), k in at_least.items() if s == silent and more & agree == agree)
        if n:
            exact[agree, silent] = n
    return exact


def learn_match_model(counts: dict[tuple[int, int], int], n_records: int, tolerance: float = 1e-9) -> MatchModel:
    """Expectation-maximisation over all pairs, given how many pairs show each pattern."""
    fields = range(len(FIELDS))
    speak, agreed = Counter(), Counter()
    for (agree, silent), n in counts.items():
        speak.update({f: n for f in fields if not silent >> f & 1})
        agreed.update({f: n for f in fields if agree >> f & 1})
    u = tuple(agreed[f] / speak[f] if speak[f] else 0.0 for f in fields)
    model, total = MatchModel(1 / max(n_records, 1), (0.9,) * len(FIELDS), u), sum(counts.values())
    while total:
        weight = {(a, s): n * model.probability(a, s) for (a, s), n in counts.items()}
        heard = [sum(w for (_, s), w in weight.items() if not s >> f & 1) for f in fields]
        m = tuple(sum(w for (a, _), w in weight.items() if a >> f & 1) / heard[f] if heard[f] else model.m[f] for f in fields)
        new = MatchModel(sum(weight.values()) / total, m, u)
        still = abs(new.same - model.same) <= tolerance * model.same and all(
            abs(x - y) <= tolerance for x, y in zip(new.m, model.m, strict=True))
        model = new
        if still:
            break
    return model


def customer_match_probabilities(customers: DataFrame, least: float = 0.9) -> tuple[DataFrame, MatchModel]:
    """Pairs of records that are one person with a chance of at least ``least``, and the learned model.

    A pair agrees on a field when both values are equal; a missing value says
    nothing. The model leaves few sets of agreeing fields that reach ``least``. For
    each, records are joined on just these fields, so a pair is found once and
    records that agree only on common values never meet.
    """
    records = match_records(customers).checkpoint()
    counts = agreement_counts(records)
    model = learn_match_model(counts, records.count())
    likely: dict[int, dict[int, float]] = {}
    for agree, silent in counts:
        if agree and (p := model.probability(agree, silent)) >= least:
            likely.setdefault(agree, {})[silent] = p
    found = customers.sparkSession.createDataFrame([], "customer_id_a long, customer_id_b long, p_match double")
    for agree, chances in sorted(likely.items()):
        found = found.unionByName(_agreeing_pairs(records, agree, chances))
    # Only repeated customer ids can give a pair twice.
    return found.groupBy("customer_id_a", "customer_id_b").agg(F.max("p_match").alias("p_match")), model


def _agreeing_pairs(records: DataFrame, agree: int, chances: dict[int, float]) -> DataFrame:
    """Pairs that agree on exactly the fields ``agree`` and whose silent fields are among ``chances``."""
    a, b = records.alias("a"), records.alias("b")
    met: Column = F.col("a.customer_id") < F.col("b.customer_id")
    for i, f in enumerate(FIELDS):
        same = F.col(f"a.{f}") == F.col(f"b.{f}")
        met &= same if agree >> i & 1 else ~F.coalesce(same, F.lit(False))
    chance = F.create_map(*[F.lit(x) for pair in chances.items() for x in pair])
    # Sorted and merged, as the records of all customers are too many to broadcast.
    return a.join(b.hint("merge"), met).select(
        F.col("a.customer_id").alias("customer_id_a"), F.col("b.customer_id").alias("customer_id_b"),
        F.try_element_at(chance, F.expr("a.missing | b.missing")).alias("p_match")).filter("p_match is not null")


def person_of_record(customers: DataFrame, pairs: DataFrame) -> DataFrame:
    """Every ``customer_id`` with its ``person_id``, the smallest id among the records linked to it through ``pairs``."""
    linked = connected_components(pairs.select(F.col("customer_id_a").alias("src"), F.col("customer_id_b").alias("dst")))
    return customers.select("customer_id").distinct().join(linked.withColumnRenamed("node", "customer_id"), "customer_id", "left").select(
        "customer_id", F.coalesce("component_id", "customer_id").alias("person_id"))


def customer_master_records(customers: DataFrame, persons: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per person: the newest known value of each field, and the accounts of all records.

    ``persons`` comes from ``person_of_record``. Each field is taken by itself from the record created last that has it.
    """
    def newest(field: str) -> Column:
        return F.max_by(field, F.when(F.col(field).isNotNull(), F.struct("created_at", "customer_id"))).alias(field)

    masters = customers.join(persons, "customer_id").groupBy("person_id").agg(
        F.sort_array(F.collect_set("customer_id")).alias("customer_ids"),
        *(newest(f) for f in ("full_name_clean", "date_of_birth", "email_clean", "phone_digits")))
    held = accounts.join(persons, "customer_id").groupBy("person_id").agg(
        F.count(F.lit(1)).alias("n_accounts"), exact_sum("balance_usd").alias("total_balance_usd"))
    return masters.join(held, "person_id", "left").na.fill(0, ["n_accounts", "total_balance_usd"])
