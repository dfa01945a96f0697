"""Customer, account, merchant and branch activity reports."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.money import exact_sum, is_credit, is_debit, ratio, signed_amount, usd_exact
from ledgerlens.functions.text import squeeze_spaces
from ledgerlens.functions.time import epoch_us, instant, utc_date, utc_month_start, week_start
from ledgerlens.operators.ranking import global_positions
from ledgerlens.operators.rates import asof_rates, with_daily_rate
from ledgerlens.operators.sequences import running_sum
from ledgerlens.operators.sizing import broadcast_if_small, one_row
from ledgerlens.sources.canonical import CREDIT_TYPES_SQL, DEBIT_TYPES_SQL, with_canonical



def _posted():
    return F.col("status") == "posted"


# First day after the reporting year; recency and idleness are measured to it.
NEXT_YEAR = dt.date(2025, 1, 1)


def _zero(c: str, t: str = "long"):
    return F.coalesce(F.col(c), F.lit(0)).cast(t).alias(c)


def txns_in_usd(txns: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Every clean transaction at the latest published rate on or before its UTC day.

    The as-of lookup runs on the distinct (currency, day) pairs only, a set
    bounded by currencies times calendar days, which is then joined back.
    """
    t = txns.select("txn_id", "account_id", "ts", "currency", "amount", utc_date("ts").alias("day"))
    keys = t.select("currency", "day").distinct()
    rates = broadcast_if_small(asof_rates(keys, fx_rates))
    j = t.join(rates, ["currency", "day"], "left")
    return j.select("txn_id", "account_id", "ts", "currency", "amount", "rate_date", "usd_per_unit",
                    (F.col("amount") * F.col("usd_per_unit")).cast("double").alias("amount_usd"))


def account_monthly_statement(txns: DataFrame) -> DataFrame:
    """Per account, currency and UTC month: posted count, credits, debits and net."""
    posted = txns.filter(_posted())
    g = posted.groupBy("account_id", "currency", utc_month_start("ts").alias("month_start")).agg(
        F.count(F.lit(1)).alias("n_txns"),
        F.sum(F.when(is_credit(), F.col("amount"))).alias("_c"),
        F.sum(F.when(is_debit(), F.col("amount"))).alias("_d"),
    )
    c = F.coalesce(F.col("_c"), F.lit(Decimal("0"))).cast("decimal(28,2)")
    d = F.coalesce(F.col("_d"), F.lit(Decimal("0"))).cast("decimal(28,2)")
    return g.select("account_id", "currency", "month_start", "n_txns", c.alias("credits"), d.alias("debits"),
                    (c - d).cast("decimal(29,2)").alias("net"))


def running_net_flow(txns: DataFrame) -> DataFrame:
    """Each posted transaction with its account-currency running net flow.

    A running total over a busy account is computed per (account, currency,
    UTC day) and shifted by the totals of earlier days, so no task holds an
    account's whole history.
    """
    posted = txns.filter(_posted()).select(
        "txn_id", "account_id", "currency", "ts", signed_amount().alias("signed_amount"), epoch_us("ts").alias("us"))
    r = running_sum(posted, ["account_id", "currency"], "us", "txn_id", "signed_amount", "running_net")
    return r.select("txn_id", "account_id", "currency", "ts", "signed_amount",
                    F.col("running_net").cast("decimal(28,2)"))


def rfm_segments(txns: DataFrame, accounts: DataFrame, daily_rates: DataFrame,
                 as_of: dt.date = NEXT_YEAR) -> DataFrame:
    """Recency, frequency and monetary scores (1-5 by position) and a simple segment."""
    posted = txns.filter(_posted()).select("account_id", "ts", "amount", "currency", "txn_type")
    priced = with_daily_rate(posted, daily_rates, "currency", utc_date("ts"), "_rate")
    per_acct = priced.groupBy("account_id").agg(
        F.max("ts").alias("_last"), F.count(F.lit(1)).alias("_n"),
        F.sum(F.when(is_debit(), usd_exact("amount", "_rate"))).alias("_m"))
    j = per_acct.join(accounts.select("account_id", "customer_id"), "account_id", "inner")
    c = j.groupBy("customer_id").agg(
        F.max("_last").alias("_last"), F.sum("_n").alias("frequency"),
        F.coalesce(F.sum("_m"), F.lit(0)).cast("double").alias("monetary_usd"))
    # Three ranks each sample and shuffle their input; the customer-level
    # table is written once so the ledger is aggregated once, not per rank.
    c = c.select("customer_id", F.datediff(F.lit(as_of), utc_date("_last")).cast("int").alias("recency_days"),
                 "frequency", "monetary_usd").checkpoint()
    n = one_row(c.agg(F.count(F.lit(1)).alias("_cnt")))
    cid = F.col("customer_id").asc()
    c = global_positions(c, [F.col("recency_days").desc(), cid], "_ir")
    c = global_positions(c, [F.col("frequency").asc(), cid], "_if")
    c = global_positions(c, [F.col("monetary_usd").asc(), cid], "_im")
    c = c.join(n, how="inner")

    def score(pos):
        return (F.lit(1) + F.floor(F.lit(5) * (F.col(pos) - 1) / F.col("_cnt"))).cast("int")

    c = c.select("customer_id", "recency_days", "frequency", "monetary_usd",
                 score("_ir").alias("r_score"), score("_if").alias("f_score"), score("_im").alias("m_score"))
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    seg = (F.when((r >= 4) & (f >= 4) & (m >= 4), "champion")
           .when((r <= 2) & (f >= 4), "at_risk")
           .when((r == 1) & (f <= 2), "lost")
           .otherwise("regular"))
    return c.withColumn("segment", seg)


def _customer_txns(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    return txns.join(accounts.select("account_id", "customer_id"), "account_id", "inner")


def savings_rate_by_segment(txns: DataFrame, accounts: DataFrame, customers: DataFrame, daily_rates: DataFrame) -> DataFrame:
    """Per customer segment and UTC month, the share of incoming US dollars that does not leave again.

    Transfers between accounts of one customer neither arrive nor leave.
    """
    owners = accounts.select("account_id", "customer_id")
    posted = txns.filter(_posted()).select("account_id", "txn_type", "amount", "currency", "counterparty_account_id", utc_date("ts").alias("day"))
    priced = with_daily_rate(posted, daily_rates, "currency", "day", "rate").withColumn("usd", usd_exact("amount", "rate"))
    # Only transfers look their other side up.
    own = owners.select(F.col("account_id").alias("other_account"), F.col("customer_id").alias("other_customer"))
    other = F.when(F.col("txn_type").isin("transfer_in", "transfer_out"), F.col("counterparty_account_id"))
    moved = (priced.filter("usd is not null").join(owners, "account_id").withColumn("other_account", other)
             .join(own, "other_account", "left").filter(~F.col("customer_id").eqNullSafe(F.col("other_customer"))))
    by = moved.join(customers.select("customer_id", "segment"), "customer_id").groupBy("segment", F.trunc("day", "month").alias("month_start"))
    sums = by.agg(*[F.coalesce(F.sum(F.when(way("txn_type"), F.col("usd"))), F.lit(0)).alias(name)
                    for name, way in (("incoming", is_credit), ("outgoing", is_debit))])
    return sums.select("segment", "month_start", F.col("incoming").cast("double").alias("incoming_usd"),
                       F.col("outgoing").cast("double").alias("outgoing_usd"),
                       ratio(F.col("incoming") - F.col("outgoing"), "incoming").alias("savings_rate"))


SAVINGS_RATE_BY_SEGMENT_SQL = with_canonical(f"""
, m AS (SELECT c.segment, CAST(date_trunc('month', p.txn_day) AS DATE) AS month_start,
               coalesce(sum(p.usd) FILTER (WHERE p.txn_type IN {CREDIT_TYPES_SQL}), 0) AS i,
               coalesce(sum(p.usd) FILTER (WHERE p.txn_type IN {DEBIT_TYPES_SQL}), 0) AS o
        FROM posted_usd p JOIN accounts a USING (account_id) JOIN customers c USING (customer_id)
        LEFT JOIN accounts b ON b.account_id = p.counterparty_account_id AND p.txn_type IN ('transfer_in', 'transfer_out')
        WHERE p.usd IS NOT NULL AND b.customer_id IS DISTINCT FROM a.customer_id GROUP BY ALL)
SELECT segment, month_start, CAST(i AS DOUBLE) AS incoming_usd, CAST(o AS DOUBLE) AS outgoing_usd,
       CASE WHEN i <> 0 THEN CAST(i - o AS DOUBLE) / CAST(i AS DOUBLE) END AS savings_rate FROM m
""")


def signup_cohort_activity(customers: DataFrame, txns: DataFrame, accounts: DataFrame, year: int = 2024) -> DataFrame:
    """Share of each monthly sign-up cohort of ``year`` active in each later month."""
    start, end = dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
    joined = customers.filter((F.col("created_at") >= instant(year, 1, 1)) & (F.col("created_at") < instant(year + 1, 1, 1)))
    cohort = joined.select("customer_id", utc_month_start("created_at").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("n_customers"))
    grid = sizes.select("cohort_month", "n_customers", F.explode(F.sequence(
        F.col("cohort_month"), F.lit(dt.date(year, 12, 1)), F.expr("INTERVAL 1 MONTH"))).alias("activity_month"))
    posted = txns.filter(_posted() & (F.col("ts") >= instant(start.year, 1, 1)) & (F.col("ts") < instant(end.year, 1, 1)))
    per_acct = posted.select("account_id", utc_month_start("ts").alias("activity_month")).distinct()
    active = _customer_txns(per_acct, accounts).select("customer_id", "activity_month").distinct()
    a = active.join(cohort, "customer_id", "inner").filter(F.col("activity_month") >= F.col("cohort_month"))
    counts = a.groupBy("cohort_month", "activity_month").agg(F.count(F.lit(1)).alias("n_active"))
    out = grid.join(counts, ["cohort_month", "activity_month"], "left")
    return out.select("cohort_month", "activity_month", "n_customers", _zero("n_active"),
                      ratio(F.coalesce(F.col("n_active"), F.lit(0)), "n_customers").alias("active_share"))


def _with_category(df: DataFrame, merchants: DataFrame) -> DataFrame:
    cats = broadcast_if_small(merchants.select(F.col("merchant_id").alias("_mid"), "category").dropDuplicates(["_mid"]))
    return df.join(cats, df["merchant_id"] == cats["_mid"], "left").drop("_mid")


def merchant_category_spend(txns: DataFrame, merchants: DataFrame, daily_rates: DataFrame) -> DataFrame:
    """Posted card spending per merchant category and UTC month in US dollars."""
    cards = txns.filter(_posted() & (F.col("txn_type") == "card_purchase")).select(
        "account_id", "merchant_id", "amount", "currency", "ts")
    priced = with_daily_rate(_with_category(cards, merchants), daily_rates, "currency", utc_date("ts"), "_rate")
    return priced.groupBy("category", utc_month_start("ts").alias("month_start")).agg(
        F.count(F.lit(1)).alias("n_txns"), F.countDistinct("account_id").alias("n_accounts"),
        F.sum(usd_exact("amount", "_rate")).cast("double").alias("spend_usd"))


def top_merchants_by_spend(txns: DataFrame, merchants: DataFrame, daily_rates: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` merchants taking the most card and bill payments in each UTC month."""
    pays = txns.filter(_posted() & F.col("txn_type").isin("card_purchase", "bill_payment")
                       & F.col("merchant_id").isNotNull()).select("merchant_id", "amount", "currency", "ts")
    priced = with_daily_rate(pays, daily_rates, "currency", utc_date("ts"), "_rate")
    per = priced.groupBy(utc_month_start("ts").alias("month_start"), "merchant_id").agg(
        F.count(F.lit(1)).alias("n_txns"), F.sum(usd_exact("amount", "_rate")).alias("_spend"))
    names = broadcast_if_small(merchants.select("merchant_id", squeeze_spaces("merchant_name").alias("merchant_name"))
                               .dropDuplicates(["merchant_id"]))
    per = per.join(names, "merchant_id", "inner")
    w = Window.partitionBy("month_start").orderBy(F.col("_spend").desc_nulls_last(), F.col("merchant_id").asc())
    ranked = per.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)
    return ranked.select("month_start", "rank", "merchant_id", "merchant_name", "n_txns",
                         F.col("_spend").cast("double").alias("spend_usd"))


def fx_exposure(accounts: DataFrame, loans: DataFrame) -> DataFrame:
    """Balances and loan principal per currency, native and in US dollars."""
    a = accounts.groupBy("currency").agg(
        F.count(F.lit(1)).alias("n_accounts"), F.sum("balance").alias("_bal"),
        F.sum(F.col("balance_usd").cast("decimal(38,12)")).alias("_bal_usd"))
    lo = loans.groupBy("currency").agg(
        F.count(F.lit(1)).alias("n_loans"), F.sum("principal").alias("_pr"),
        F.sum(F.col("principal_usd").cast("decimal(38,12)")).alias("_pr_usd"))
    j = a.join(lo, "currency", "full_outer")
    zero = F.lit(Decimal("0"))
    j = j.select("currency", _zero("n_accounts"),
                 F.coalesce("_bal", zero).cast("decimal(28,2)").alias("total_balance"),
                 F.coalesce("_bal_usd", zero).alias("_bu"),
                 _zero("n_loans"),
                 F.coalesce("_pr", zero).cast("decimal(28,2)").alias("total_principal"),
                 F.coalesce("_pr_usd", zero).alias("_pu"))
    total = one_row(j.agg(F.sum("_bu").alias("_all")))
    j = j.join(total, how="inner")
    return j.select("currency", "n_accounts", "total_balance", F.col("_bu").cast("double").alias("total_balance_usd"),
                    "n_loans", "total_principal", F.col("_pu").cast("double").alias("total_principal_usd"),
                    ratio("_bu", "_all").alias("balance_share"))


def _with_region(df: DataFrame, branches: DataFrame) -> DataFrame:
    regions = broadcast_if_small(branches.select(F.col("branch_id").alias("_bid"), "region").dropDuplicates(["_bid"]))
    return df.join(regions, df["branch_id"] == regions["_bid"], "left").drop("_bid")


def branch_cube(accounts: DataFrame, branches: DataFrame) -> DataFrame:
    """Accounts and US-dollar balances over all groupings of region, type and currency."""
    j = _with_region(accounts.select("branch_id", "account_type", "currency", "balance_usd"), branches)
    return j.cube("region", "account_type", "currency").agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        F.count(F.lit(1)).alias("n_accounts"),
        exact_sum("balance_usd").alias("balance_usd"))


def branch_performance(branches: DataFrame, customers: DataFrame, accounts: DataFrame, loans: DataFrame) -> DataFrame:
    """Per branch: customers, accounts, deposits, lending and loan-to-deposit ratio."""
    c = customers.groupBy(F.col("home_branch_id").alias("branch_id")).agg(F.count(F.lit(1)).alias("n_customers"))
    a = accounts.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("n_accounts"),
        F.sum(F.when(F.col("balance_usd") > 0, F.col("balance_usd").cast("decimal(38,12)"))).alias("_dep"))
    lo = loans.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("n_loans"), F.sum(F.col("principal_usd").cast("decimal(38,12)")).alias("_pr"))
    b = branches.select("branch_id", "branch_name", "region")
    j = b.join(c, "branch_id", "left").join(a, "branch_id", "left").join(lo, "branch_id", "left")
    zero = F.lit(Decimal("0"))
    dep = F.coalesce("_dep", zero)
    pr = F.coalesce("_pr", zero)
    return j.select("branch_id", "branch_name", "region", _zero("n_customers"), _zero("n_accounts"),
                    dep.cast("double").alias("deposits_usd"), _zero("n_loans"), pr.cast("double").alias("principal_usd"),
                    ratio(pr, dep).alias("loan_to_deposit"))


def _last_posted_per_account(txns: DataFrame) -> DataFrame:
    return txns.filter(_posted()).groupBy("account_id").agg(F.max("ts").alias("last_posted_ts"))


def kyc_gaps(customers: DataFrame, accounts: DataFrame, txns: DataFrame) -> DataFrame:
    """Customers without a verified identity check holding open or frozen accounts."""
    gaps = customers.filter(~F.col("kyc_status").eqNullSafe("verified")).select("customer_id", "kyc_status")
    live = accounts.filter(F.col("status").isin("open", "frozen")).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_live_accounts"), exact_sum("balance_usd").alias("balance_usd"))
    last = _last_posted_per_account(txns).join(accounts.select("account_id", "customer_id"), "account_id", "inner")
    last = last.groupBy("customer_id").agg(F.max("last_posted_ts").alias("last_txn_ts"))
    return gaps.join(live, "customer_id", "inner").join(last, "customer_id", "left").select(
        "customer_id", "kyc_status", "n_live_accounts", "balance_usd", "last_txn_ts")


def dormant_accounts(accounts: DataFrame, txns: DataFrame, since=None, as_of: dt.date = NEXT_YEAR) -> DataFrame:
    """Open accounts with no posted transaction since ``since`` (default 2024-10-03 UTC)."""
    since = since if since is not None else instant(2024, 10, 3)
    last = _last_posted_per_account(txns)
    j = accounts.filter(F.col("status") == "open").join(last, "account_id", "left")
    j = j.filter(F.col("last_posted_ts").isNull() | (F.col("last_posted_ts") < since))
    return j.select("account_id", "customer_id", "account_type", "last_posted_ts",
                    F.datediff(F.lit(as_of), utc_date("last_posted_ts")).cast("int").alias("days_idle"), "balance_usd")


def customer_360(customers: DataFrame, accounts: DataFrame, balances: DataFrame, loans: DataFrame, txns: DataFrame,
                 disputes: DataFrame, logins: DataFrame, overdrawn: DataFrame) -> DataFrame:
    """One profile row per customer over balances, loans, activity, disputes and sign-ins.

    Every source is first aggregated to one row per account or customer, so
    the final joins are one-to-one on ``customer_id``.
    """
    owners = accounts.select("account_id", "customer_id")
    lo = loans.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_loans"), exact_sum("principal_usd").alias("principal_usd"))
    t = txns.filter(_posted()).groupBy("account_id").agg(F.count(F.lit(1)).alias("_n"), F.max("ts").alias("_last"))
    t = t.join(owners, "account_id", "inner").groupBy("customer_id").agg(
        F.sum("_n").alias("n_posted_txns"), F.max("_last").alias("last_txn_ts"))
    d = disputes.select("dispute_id", "account_id").join(owners, "account_id", "inner").groupBy("customer_id").agg(
        F.countDistinct("dispute_id").alias("n_disputes"))
    lg = logins.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_logins"), F.count_if(~F.col("success")).alias("n_failed_logins"))
    od = overdrawn.select("customer_id").distinct().withColumn("_od", F.lit(True))
    j = (customers.select("customer_id", "segment", "country_code", "kyc_status")
         .join(balances.select("customer_id", "n_accounts", "total_balance_usd"), "customer_id", "left")
         .join(lo, "customer_id", "left").join(t, "customer_id", "left")
         .join(d, "customer_id", "left").join(lg, "customer_id", "left").join(od, "customer_id", "left"))
    return j.select("customer_id", "segment", "country_code", "kyc_status", _zero("n_accounts"),
                    _zero("total_balance_usd", "double"), _zero("n_loans"), _zero("principal_usd", "double"),
                    _zero("n_posted_txns"), "last_txn_ts", _zero("n_disputes"), _zero("n_logins"),
                    _zero("n_failed_logins"), F.coalesce(F.col("_od"), F.lit(False)).alias("is_overdrawn"))


def dispute_rate_by_merchant(txns: DataFrame, disputes: DataFrame) -> DataFrame:
    """Per merchant: card purchases, disputed ones, confirmed frauds and the dispute rate."""
    cards = txns.filter((F.col("txn_type") == "card_purchase") & F.col("status").isin("posted", "reversed")
                        & F.col("merchant_id").isNotNull()).select("txn_id", "merchant_id")
    per_txn = disputes.select("txn_id", "outcome").distinct().groupBy("txn_id").agg(
        F.lit(True).alias("_disputed"), F.max(F.col("outcome") == "fraud_confirmed").alias("_fraud"))
    j = cards.join(per_txn, "txn_id", "left")
    g = j.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("n_txns"),
        F.count("_disputed").alias("n_disputed"),
        F.count_if(F.coalesce(F.col("_fraud"), F.lit(False))).cast("long").alias("n_fraud_confirmed"))
    return g.withColumn("dispute_rate", ratio("n_disputed", "n_txns"))


def merchant_dispute_trend(txns: DataFrame, merchants: DataFrame, disputes: DataFrame) -> DataFrame:
    """Dispute rate of card purchases per merchant category and UTC month, and where it is heading.

    ``rate_change`` compares with the calendar month before, and ``trend`` is
    the slope of the least-squares line through the category's monthly rates.
    """
    cards = txns.filter((F.col("txn_type") == "card_purchase") & F.col("status").isin("posted", "reversed")).select(
        "txn_id", "merchant_id", "ts")
    disputed = disputes.select("txn_id").distinct().withColumn("_disputed", F.lit(True))
    monthly = _with_category(cards.join(disputed, "txn_id", "left"), merchants).groupBy(
        "category", utc_month_start("ts").alias("month_start")).agg(
        F.count(F.lit(1)).alias("n_txns"), F.count("_disputed").alias("n_disputed"))
    monthly = monthly.withColumn("dispute_rate", ratio("n_disputed", "n_txns")).withColumn(
        "_month", F.year("month_start") * 12 + F.month("month_start"))
    category = Window.partitionBy("category")
    # Exactly one month back, so a missing month gives null.
    month_before = category.orderBy("_month").rangeBetween(-1, -1)
    return monthly.select(
        "category", "month_start", "n_txns", "n_disputed", "dispute_rate",
        (F.col("dispute_rate") - F.max("dispute_rate").over(month_before)).alias("rate_change"),
        F.when(F.count(F.lit(1)).over(category) > 1, F.regr_slope("dispute_rate", "_month").over(category)).alias("trend"))


def dispute_latency(disputes: DataFrame, txns: DataFrame) -> DataFrame:
    """Per dispute reason: how long until disputes open and until they are settled."""
    d = disputes.distinct()
    j = d.join(txns.select("txn_id", F.col("ts").alias("_txn_ts")), "txn_id", "inner")
    day = 86_400_000_000.0
    to_open = (epoch_us("opened_at") - epoch_us("_txn_ts")) / day
    to_resolve = (epoch_us("resolved_at") - epoch_us("opened_at")) / day
    g = j.groupBy("reason").agg(
        F.count(F.lit(1)).alias("n_disputes"),
        F.avg(to_open).alias("avg_days_to_open"),
        F.count("resolved_at").alias("n_resolved"),
        F.avg(to_resolve).alias("avg_days_to_resolve"),
        F.count_if(F.col("outcome").isNull()).cast("long").alias("n_open"),
        F.count_if(F.col("outcome") == "fraud_confirmed").alias("_fraud"),
    )
    return g.select("reason", "n_disputes", "avg_days_to_open", "n_resolved", "avg_days_to_resolve", "n_open",
                    ratio("_fraud", "n_resolved").alias("fraud_share"))


def fan_in_mules(txns: DataFrame, daily_rates: DataFrame, min_senders: int = 5,
                 min_credits: Decimal = Decimal("5000"), pass_on: Decimal = Decimal("0.8")) -> DataFrame:
    """Account-weeks collecting from many senders and passing most of it on."""
    posted = txns.filter(_posted()).select(
        "account_id", "txn_type", "amount", "currency", "counterparty_account_id", "counterparty_name",
        utc_date("ts").alias("_day"))
    priced = with_daily_rate(posted, daily_rates, "currency", "_day", "_rate")
    v = usd_exact("amount", "_rate")
    credit = F.col("txn_type").isin("deposit", "transfer_in")
    sender = (F.when(F.col("counterparty_account_id").isNotNull(),
                     F.concat(F.lit("a:"), F.col("counterparty_account_id").cast("string")))
              .when(F.col("counterparty_name").isNotNull(),
                    F.concat(F.lit("n:"), F.upper(squeeze_spaces("counterparty_name")))))
    g = priced.groupBy("account_id", week_start("_day").alias("week_start")).agg(
        F.countDistinct(F.when(credit, sender)).alias("n_senders"),
        F.sum(F.when(credit, v)).alias("_cr"),
        F.sum(F.when(is_debit(), v)).alias("_db"))
    cr = F.coalesce(F.col("_cr"), F.lit(Decimal("0")))
    db = F.coalesce(F.col("_db"), F.lit(Decimal("0")))
    return g.filter((F.col("n_senders") >= min_senders) & (cr >= F.lit(min_credits)) & (db >= F.lit(pass_on) * cr)).select(
        "account_id", "week_start", "n_senders", cr.cast("double").alias("credits_usd"), db.cast("double").alias("debits_usd"))


# Reference SQL (DuckDB) stating what the reports return; see tests/.
TXNS_IN_USD_SQL = with_canonical("""
, k AS (SELECT DISTINCT currency, txn_day FROM clean_txns),
r AS (SELECT k.currency, k.txn_day, f.rate_date, f.usd_per_unit FROM k
      ASOF LEFT JOIN (SELECT * FROM fx_rates) f ON f.currency = k.currency AND k.txn_day >= f.rate_date)
SELECT t.txn_id, t.account_id, t.ts, t.currency, t.amount,
       CASE WHEN t.currency = 'USD' THEN t.txn_day ELSE r.rate_date END AS rate_date,
       CASE WHEN t.currency = 'USD' THEN CAST(1 AS DECIMAL(18,8)) ELSE r.usd_per_unit END AS usd_per_unit,
       CAST(t.amount * CASE WHEN t.currency = 'USD' THEN CAST(1 AS DECIMAL(18,8)) ELSE r.usd_per_unit END AS DOUBLE) AS amount_usd
FROM clean_txns t LEFT JOIN r ON r.currency = t.currency AND r.txn_day = t.txn_day
""")

ACCOUNT_MONTHLY_STATEMENT_SQL = with_canonical(f"""
, g AS (SELECT account_id, currency, CAST(date_trunc('month', txn_day) AS DATE) AS month_start, count(*) AS n_txns,
               CAST(coalesce(sum(amount) FILTER (WHERE txn_type IN {CREDIT_TYPES_SQL}), 0) AS DECIMAL(28,2)) AS credits,
               CAST(coalesce(sum(amount) FILTER (WHERE txn_type IN {DEBIT_TYPES_SQL}), 0) AS DECIMAL(28,2)) AS debits
        FROM posted GROUP BY ALL)
SELECT *, CAST(credits - debits AS DECIMAL(29,2)) AS net FROM g
""")

RUNNING_NET_FLOW_SQL = with_canonical(f"""
, s AS (SELECT txn_id, account_id, currency, ts,
               CASE WHEN txn_type IN {CREDIT_TYPES_SQL} THEN amount ELSE -amount END AS signed_amount FROM posted)
SELECT *, CAST(sum(signed_amount) OVER (PARTITION BY account_id, currency ORDER BY ts, txn_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS running_net
FROM s
""")

BRANCH_CUBE_SQL = with_canonical("""
, j AS (SELECT b.region, a.account_type, a.currency, a.balance_usd FROM accounts_loaded a LEFT JOIN branches b USING (branch_id))
SELECT region, account_type, currency, CAST(grouping(region, account_type, currency) AS INTEGER) AS grouping_id,
       count(*) AS n_accounts, sum(balance_usd) AS balance_usd
FROM j GROUP BY CUBE (region, account_type, currency)
""")

DISPUTE_LATENCY_SQL = with_canonical("""
, d AS (SELECT DISTINCT * FROM disputes),
j AS (SELECT d.*, t.ts FROM d JOIN clean_txns t USING (txn_id))
SELECT reason, count(*) AS n_disputes,
       avg((epoch_us(opened_at) - epoch_us(ts)) / 86400000000.0) AS avg_days_to_open,
       count(resolved_at) AS n_resolved,
       avg((epoch_us(resolved_at) - epoch_us(opened_at)) / 86400000000.0) AS avg_days_to_resolve,
       count(*) FILTER (WHERE outcome IS NULL) AS n_open,
       CAST(count(*) FILTER (WHERE outcome = 'fraud_confirmed') AS DOUBLE) / nullif(count(resolved_at), 0) AS fraud_share
FROM j GROUP BY reason
""")

MERCHANT_DISPUTE_TREND_SQL = with_canonical("""
, m AS (SELECT merchant_id, any_value(category) AS category FROM merchants GROUP BY merchant_id),
g AS (SELECT m.category, CAST(date_trunc('month', make_timestamp(epoch_us(t.ts))) AS DATE) AS month_start, count(*) AS n_txns,
             count(*) FILTER (WHERE t.txn_id IN (SELECT txn_id FROM disputes WHERE txn_id IS NOT NULL)) AS n_disputed
      FROM clean_txns t LEFT JOIN m USING (merchant_id)
      WHERE t.txn_type = 'card_purchase' AND t.status IN ('posted', 'reversed') GROUP BY 1, 2),
r AS (SELECT *, n_disputed / n_txns AS rate, year(month_start) * 12 + month(month_start) AS x FROM g),
s AS (SELECT category, CASE WHEN count(*) > 1 THEN (count(*) * sum(x * rate) - sum(x) * sum(rate))
                                                   / (count(*) * sum(x * x) - sum(x) * sum(x)) END AS trend
      FROM (SELECT category, rate, x - 24288 AS x FROM r) GROUP BY category)
SELECT r.category, r.month_start, r.n_txns, r.n_disputed, r.rate AS dispute_rate, r.rate - b.rate AS rate_change, s.trend
FROM r JOIN s ON s.category IS NOT DISTINCT FROM r.category
LEFT JOIN r b ON b.category IS NOT DISTINCT FROM r.category AND b.x = r.x - 1
""")
