"""Customer master data: duplicate records, merchant names and change history."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.text import casefold, clean_name
from ledgerlens.functions.time import US_PER_HOUR, epoch_us, hours_between
from ledgerlens.operators.intervals import band_join

# Columns an update replaces; the others carry over from the customer record.
SCD2_CHANGED = ("email", "phone", "city", "country_code", "segment", "risk_rating", "kyc_status")
SCD2_CARRIED = ("full_name", "date_of_birth", "home_branch_id")
SCD2_COLUMNS = ("customer_id", "version", "valid_from", "valid_to", "is_current", "change_id", "full_name",
                "email", "phone", "city", "country_code", "segment", "risk_rating", "kyc_status",
                "date_of_birth", "home_branch_id")


def _pairs_on(df: DataFrame, key: str, rule: str) -> DataFrame:
    """Pairs of records with an equal non-null ``key``; each pair once, smaller id first."""
    d = df.filter(F.col(key).isNotNull()).select("customer_id", key)
    a = d.select(F.col("customer_id").alias("customer_id_a"), F.col(key).alias("_k"))
    b = d.select(F.col("customer_id").alias("customer_id_b"), F.col(key).alias("_k"))
    return a.join(b, "_k").filter(F.col("customer_id_a") < F.col("customer_id_b")).select(
        "customer_id_a", "customer_id_b", F.lit(rule).alias("_rule")).distinct()


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """Pairs of customer records matching on name and birth date, on email, or both.

    The output is the set of matching pairs itself, so it is produced by
    equi-joins on the normalised keys only.
    """
    keyed = customers.withColumn(
        "_name_dob", F.when(F.col("date_of_birth").isNotNull() & F.col("name_key").isNotNull(),
                            F.concat_ws("|", F.col("name_key"), F.col("date_of_birth").cast("string"))))
    p = _pairs_on(keyed, "_name_dob", "name_dob").unionByName(_pairs_on(keyed, "email_clean", "email"))
    g = p.groupBy("customer_id_a", "customer_id_b").agg(F.collect_set("_rule").alias("_rules"))
    rule = F.when(F.size("_rules") == 2, "both").otherwise(F.element_at("_rules", 1))
    return g.select("customer_id_a", "customer_id_b", rule.alias("match_rule"))


def fuzzy_duplicate_customers(customers: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs born the same day whose name keys differ by 1 or 2 character edits.

    Candidates are blocked with deletion neighbourhoods: two strings within
    edit distance 2 always share a string reachable by deleting at most two
    characters from each. Names are joined on (birth date, variant) rather
    than paired with every name of that day, and each candidate pair is then
    checked with the exact Levenshtein distance. A name that many customers
    of one day share is compared once for all of them.
    """
    people = customers.filter(F.col("date_of_birth").isNotNull() & F.col("name_key").isNotNull()).select(
        "customer_id", "date_of_birth", "name_key").distinct()
    variants = people.select("date_of_birth", "name_key").distinct().select("date_of_birth", "name_key", F.explode(F.array_distinct(F.expr(
        "flatten(array("
        "  array(name_key),"
        "  transform(sequence(1, length(name_key)), i -> concat(substring(name_key, 1, i - 1), substring(name_key, i + 1))),"
        "  flatten(transform(sequence(1, length(name_key)), i ->"
        "    transform(filter(sequence(1, length(name_key)), j -> j > i), j ->"
        "      concat(substring(name_key, 1, i - 1), substring(name_key, i + 1, j - i - 1), substring(name_key, j + 1)))))"
        "))"))).alias("_v")).select("date_of_birth", "name_key", F.xxhash64("date_of_birth", "_v").alias("_v"))
    a = variants.select("date_of_birth", F.col("name_key").alias("_ka"), "_v")
    b = variants.select("date_of_birth", F.col("name_key").alias("_kb"), "_v")
    # A name has about a hundred variants. Spark doesn't expect that and would broadcast them all without the hint.
    cand = a.join(b.hint("merge"), ["_v", "date_of_birth"]).filter(F.col("_ka") < F.col("_kb")).select("date_of_birth", "_ka", "_kb").distinct()
    d = F.levenshtein("_ka", "_kb", max_distance)
    near = cand.withColumn("distance", d.cast("int")).filter((F.col("distance") >= 1) & (F.col("distance") <= max_distance))
    one = people.select(F.col("customer_id").alias("_a"), "date_of_birth", F.col("name_key").alias("_ka"))
    other = people.select(F.col("customer_id").alias("_b"), "date_of_birth", F.col("name_key").alias("_kb"))
    return near.join(one.hint("merge"), ["date_of_birth", "_ka"]).join(other.hint("merge"), ["date_of_birth", "_kb"]).filter(F.col("_a") != F.col("_b")).select(
        F.least("_a", "_b").alias("customer_id_a"), F.greatest("_a", "_b").alias("customer_id_b"), "date_of_birth", "distance")


def merchant_name_cleanup(merchants: DataFrame) -> DataFrame:
    """One display form per merchant name and the smallest other merchant sharing it."""
    m = merchants.select("merchant_id", F.initcap(clean_name("merchant_name")).alias("clean_name"))
    m = m.withColumn("_k", casefold("clean_name"))
    first = m.groupBy("_k").agg(F.min("merchant_id").alias("_m1"))
    m = m.join(first, "_k")
    second = m.filter(F.col("merchant_id") != F.col("_m1")).groupBy("_k").agg(F.min("merchant_id").alias("_m2"))
    m = m.join(second, "_k", "left")
    same = F.when(F.col("merchant_id") == F.col("_m1"), F.col("_m2")).otherwise(F.col("_m1"))
    return m.select("merchant_id", "clean_name", same.alias("same_as"))


def scd2_versions(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Full version history of customers from their change feed.

    Version 1 is the customer record; every update starts a version and ends
    the previous one; a delete ends the current version and ignores what
    follows. Changes of unknown customers or dated before the customer's
    creation are ignored; repeated deliveries count once.
    """
    base = customers.select("customer_id", *SCD2_CARRIED, *SCD2_CHANGED, "created_at")
    ch = changes.distinct().join(base.select("customer_id", "created_at"), "customer_id", "inner").filter(
        F.col("changed_at") >= F.col("created_at"))
    first = base.select("customer_id", F.col("created_at").alias("_at"), F.lit(0).alias("_kind"),
                        F.lit(None).cast("long").alias("change_id"), F.lit("create").alias("op"), *SCD2_CHANGED)
    later = ch.select("customer_id", F.col("changed_at").alias("_at"), F.lit(1).alias("_kind"), "change_id", "op",
                      *SCD2_CHANGED)
    ev = first.unionByName(later)
    # Per customer in order; a customer's change history is short.
    order = Window.partitionBy("customer_id").orderBy("_at", "_kind", "change_id")
    upto = order.rowsBetween(Window.unboundedPreceding, -1)
    ev = ev.withColumn("_deleted_before", F.coalesce(F.max(F.col("op") == "delete").over(upto), F.lit(False)))
    ev = ev.filter(~F.col("_deleted_before"))
    ev = ev.withColumn("valid_to", F.lead("_at").over(order))
    versions = ev.filter(F.col("op") != "delete")
    versions = versions.withColumn("version", F.row_number().over(order).cast("int"))
    carried = base.select("customer_id", *SCD2_CARRIED)
    v = versions.join(carried, "customer_id")
    return v.select("customer_id", "version", F.col("_at").alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current"), "change_id", "full_name",
                    *SCD2_CHANGED, "date_of_birth", "home_branch_id")


def contact_change_then_spend(versions: DataFrame, txns: DataFrame, accounts: DataFrame,
                              min_amount: Decimal = Decimal("500"), window_us: int = 48 * US_PER_HOUR) -> DataFrame:
    """Large payments out within ``window`` after a customer's email or phone changed."""
    email = F.lower(F.trim("email"))
    phone = F.regexp_replace("phone", "[^0-9]", "")
    w = Window.partitionBy("customer_id").orderBy("version")
    v = versions.select("customer_id", "version", "change_id", "valid_from",
                        email.alias("_e"), phone.alias("_p"))
    v = v.withColumn("_pe", F.lag("_e").over(w)).withColumn("_pp", F.lag("_p").over(w))
    changed = (F.col("version") > 1) & (~F.col("_e").eqNullSafe(F.col("_pe")) | ~F.col("_p").eqNullSafe(F.col("_pp")))
    ch = v.filter(changed).select("change_id", F.col("customer_id").alias("c_customer_id"), "valid_from",
                                  epoch_us("valid_from").alias("c_us"))
    pays = txns.filter((F.col("status") == "posted") & F.col("txn_type").isin("transfer_out", "card_purchase")
                       & (F.col("amount") >= F.lit(min_amount)))
    pays = pays.join(accounts.select("account_id", "customer_id"), "account_id", "inner").select(
        "txn_id", "account_id", "customer_id", "ts", "amount", epoch_us("ts").alias("us"))
    pairs = band_join(ch, pays, ["c_customer_id"], ["customer_id"], "c_us", "us", 0, window_us, lower_inclusive=False)
    return pairs.select("change_id", "customer_id", "txn_id", "account_id", "ts", "amount",
                        hours_between("ts", "valid_from").alias("hours_after"))


def merge_customer_changes(spark, dim_dir: str, customers: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of the change feed into the versioned customer dimension.

    The dimension's state is the set of accepted changes plus the versions
    derived from it, written together as one committed run. A batch adds its
    changes to the accepted set (a change counts once by ``change_id``) and
    the versions are rebuilt from the set, so rerunning a batch leaves the
    table unchanged and several batches give the same table as one.
    """
    from ledgerlens.sources.sinks import latest_run, publish, read_published
    prior = latest_run(spark, dim_dir)
    accepted = batch.distinct()
    if prior is not None:
        accepted = read_published(spark, dim_dir, "changes").unionByName(accepted).distinct()
    accepted = accepted.dropDuplicates(["change_id"])
    versions = scd2_versions(customers, accepted)
    publish(spark, {"changes": (accepted, ()), "dimension": (versions, ())}, dim_dir)
    return read_published(spark, dim_dir, "dimension").select(*SCD2_COLUMNS)
