"""Networks of customers and accounts: shared identifiers, transfer graphs, rings."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.money import usd_exact
from ledgerlens.functions.time import US_PER_HOUR, epoch_us, utc_date
from ledgerlens.operators.graph import connected_components, pagerank
from ledgerlens.operators.intervals import band_join
from ledgerlens.operators.ranking import global_positions
from ledgerlens.operators.rates import with_daily_rate



def _posted():
    return F.col("status") == "posted"


def _components_with_size(edges: DataFrame, node_name: str) -> DataFrame:
    cc = connected_components(edges)
    sizes = cc.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return cc.join(sizes, "component_id").select(F.col("node").alias(node_name), "component_id", "component_size")


def shared_identifier_rings(customers: DataFrame, logins: DataFrame, txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Customers linked through a shared device, email or phone, as connected groups.

    Each identifier links its customers to the smallest of them (a star), so
    an identifier shared by many customers adds one edge per customer, never
    one per pair.
    """
    owners = accounts.select("account_id", "customer_id")
    dev = logins.filter(F.col("device_id").isNotNull()).select("customer_id", F.concat(F.lit("d:"), "device_id").alias("ident"))
    tdev = txns.filter(F.col("device_id").isNotNull()).join(owners, "account_id", "inner").select(
        "customer_id", F.concat(F.lit("d:"), "device_id").alias("ident"))
    em = customers.filter(F.col("email_clean").isNotNull()).select("customer_id", F.concat(F.lit("e:"), "email_clean").alias("ident"))
    ph = customers.filter(F.col("phone_digits").isNotNull()).select("customer_id", F.concat(F.lit("p:"), "phone_digits").alias("ident"))
    links = dev.unionByName(tdev).unionByName(em).unionByName(ph).distinct()
    hub = links.groupBy("ident").agg(F.min("customer_id").alias("_hub"))
    edges = links.join(hub, "ident").filter(F.col("customer_id") != F.col("_hub")).select(
        F.col("customer_id").alias("src"), F.col("_hub").alias("dst"))
    out = _components_with_size(edges, "customer_id")
    return out.filter(F.col("component_size") >= 2).select("customer_id", "component_id", "component_size")


def transfer_graph_components(txns: DataFrame) -> DataFrame:
    """Accounts connected by posted internal transfers, with group sizes."""
    t = txns.filter(_posted() & F.col("txn_type").isin("transfer_out", "transfer_in")
                    & F.col("counterparty_account_id").isNotNull())
    edges = t.select(F.col("account_id").alias("src"), F.col("counterparty_account_id").alias("dst")).distinct()
    nodes_only = edges.filter(F.col("src") == F.col("dst"))
    cc = _components_with_size(edges.filter(F.col("src") != F.col("dst")), "account_id")
    # An account that only transferred to itself is its own group of one.
    lone = nodes_only.select(F.col("src").alias("account_id")).distinct().join(cc, "account_id", "left_anti").select(
        "account_id", F.col("account_id").alias("component_id"), F.lit(1).cast("long").alias("component_size"))
    return cc.unionByName(lone)


def money_flow_rank(txns: DataFrame, daily_rates: DataFrame) -> DataFrame:
    """Weighted PageRank of accounts over US-dollar transfer flows."""
    t = txns.filter(_posted() & (F.col("txn_type") == "transfer_out") & F.col("counterparty_account_id").isNotNull()
                    & (F.col("account_id") != F.col("counterparty_account_id")))
    t = t.select(F.col("account_id").alias("src"), F.col("counterparty_account_id").alias("dst"), "amount", "currency",
                 utc_date("ts").alias("_day"))
    priced = with_daily_rate(t, daily_rates, "currency", "_day", "_rate")
    edges = priced.groupBy("src", "dst").agg(F.sum(usd_exact("amount", "_rate")).cast("double").alias("weight")).filter(
        F.col("weight").isNotNull() & (F.col("weight") > 0))
    ranks = pagerank(edges).select(F.col("node").alias("account_id"), "rank")
    return global_positions(ranks, [F.col("rank").desc(), F.col("account_id").asc()], "pos").select(
        "account_id", "rank", "pos")


def circular_transfers(txns: DataFrame, window_us: int = 72 * US_PER_HOUR,
                       low: Decimal = Decimal("0.8"), high: Decimal = Decimal("1.0")) -> DataFrame:
    """Rings of 3 or 4 transfers passing a similar sum back to the first account.

    Each hop is a bucketed band join from one transfer to the next one out of
    the receiving account within the time limit, with the amount check
    applied right after the join so partial chains stay small.
    """
    t = txns.filter(_posted() & (F.col("txn_type") == "transfer_out") & F.col("counterparty_account_id").isNotNull()).select(
        "txn_id", "account_id", "counterparty_account_id", "ts", "amount", epoch_us("ts").alias("us"))

    def hop(i):
        return t.select(*[F.col(c).alias(f"{c}{i}") for c in t.columns])

    def extend(chain, i):
        nxt = hop(i)
        j = band_join(chain, nxt, [f"counterparty_account_id{i - 1}"], [f"account_id{i}"],
                      f"us{i - 1}", f"us{i}", 0, window_us, lower_inclusive=False)
        return j.filter((F.col(f"us{i}") - F.col("us1") <= window_us)
                        & (F.col(f"amount{i}") >= F.col(f"amount{i - 1}") * F.lit(low))
                        & (F.col(f"amount{i}") <= F.col(f"amount{i - 1}") * F.lit(high)))

    c2 = extend(hop(1), 2).filter(F.col("account_id2") != F.col("account_id1"))
    c3 = extend(c2, 3).filter((F.col("account_id3") != F.col("account_id1")) & (F.col("account_id3") != F.col("account_id2")))
    ring3 = c3.filter(F.col("counterparty_account_id3") == F.col("account_id1"))
    c4 = extend(c3.filter(F.col("counterparty_account_id3") != F.col("account_id1")), 4).filter(
        (F.col("account_id4") != F.col("account_id1")) & (F.col("account_id4") != F.col("account_id2"))
        & (F.col("account_id4") != F.col("account_id3")) & (F.col("counterparty_account_id4") == F.col("account_id1")))

    def ring(df, k):
        return df.select(
            F.array(*[F.col(f"txn_id{i}") for i in range(1, k + 1)]).alias("txn_ids"),
            F.array(*[F.col(f"account_id{i}") for i in range(1, k + 1)]).alias("account_ids"),
            F.lit(k).alias("n_hops"), F.col("ts1").alias("start_ts"), F.col(f"ts{k}").alias("end_ts"),
            F.col("amount1").alias("first_amount"))

    return ring(ring3, 3).unionByName(ring(c4, 4))
