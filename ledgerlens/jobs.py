"""Ready-to-run reports: each function takes a Spark session and a data folder.

A data folder holds the bank's raw tables as ``<name>.parquet``. Each job
builds the canonical tables it needs from the raw feeds and returns the
report as a lazy DataFrame; jobs whose purpose is to write tables (loaders,
incremental merges, exports, models) write under the shared output folder
(see ``ledgerlens.sources.sinks.shared_dir``) and return what they wrote.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.time import utc_date
from ledgerlens.plans import (activity, anomalies, approx, balances, card_testing, cases, compromise, customers, fraud, incremental,
                              isolation, kpis, levels, loans, logins, matching, network, stolen_money, summaries, transfers,
                              warehouse)
from ledgerlens.plans.quality import integrity_report as integrity_checks
from ledgerlens.sources import canonical
from ledgerlens.sources.bank import Bank
from ledgerlens.sources.raw import read_raw
from ledgerlens.sources.schemas import RAW_SCHEMAS
from ledgerlens.sources.sinks import commit, dataset_dir, latest_run, new_run, publish, read_published, write_table


def _balances(b: Bank) -> DataFrame:
    return kpis.customer_balances(b.customers_norm, b.accounts)


# ---------------------------------------------------------------- customer KPIs

def customer_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return _balances(Bank(spark, data_dir))


def top_customers_by_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship report: the ten customers with the largest balances."""
    return kpis.top_customers_by_balance(_balances(Bank(spark, data_dir)))


def top_customers_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.top_customers_per_group(_balances(Bank(spark, data_dir)), "country_code", 3)


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Bank(spark, data_dir)
    return kpis.kpi_summary(b.raw("customers"), b.accounts, b.loans, b.txns, b.fx_daily)


def balance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.balance_histogram(Bank(spark, data_dir).accounts)


def balance_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.balance_concentration(_balances(Bank(spark, data_dir)))


def customer_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Bank(spark, data_dir)
    return kpis.customer_age_bands(b.raw("customers"), _balances(b), b.loans)


def monthly_kpi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Bank(spark, data_dir)
    return kpis.monthly_kpi_trend(b.raw("customers"), b.accounts, b.loans, b.txns, b.fx_daily)


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Bank(spark, data_dir)
    return activity.customer_360(b.raw("customers"), b.accounts, _balances(b), b.loans, b.txns, b.raw("disputes"),
                                 b.raw("logins"), anomalies.overdrawn_accounts(b.accounts))


def fx_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Bank(spark, data_dir)
    return activity.fx_exposure(b.accounts, b.loans)


def branch_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Bank(spark, data_dir)
    return activity.branch_cube(b.accounts, b.raw("branches"))


def branch_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Bank(spark, data_dir)
    return activity.branch_performance(b.raw("branches"), b.raw("customers"), b.accounts, b.loans)


def kyc_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Bank(spark, data_dir)
    return activity.kyc_gaps(b.raw("customers"), b.accounts, b.txns)


def dormant_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Bank(spark, data_dir)
    return activity.dormant_accounts(b.accounts, b.txns)


def account_balance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Bank(spark, data_dir)
    return balances.account_balance_reconciliation(b.raw("accounts"), b.raw("opening_balances"), b.txns, b.fx_daily)


def average_daily_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Bank(spark, data_dir)
    return balances.average_daily_balances(b.raw("accounts"), b.raw("opening_balances"), b.txns, b.fx_daily)


# ---------------------------------------------------------------- loan book

def loan_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return loans.loan_distribution(Bank(spark, data_dir).loans)


def loan_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return loans.loan_size_distribution(Bank(spark, data_dir).loans)


def loan_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Bank(spark, data_dir)
    return loans.loan_rollup(b.loans, b.raw("branches"))


def loan_originations(spark: SparkSession, data_dir: str) -> DataFrame:
    return loans.loan_originations(Bank(spark, data_dir).loans)


def loan_delinquency_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Bank(spark, data_dir)
    return loans.loan_delinquency_buckets(b.loans, b.payments)


def portfolio_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Bank(spark, data_dir)
    return loans.portfolio_at_risk(b.loans, b.payments)


def loan_vintage_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    return loans.loan_vintage_defaults(Bank(spark, data_dir).loans)


def loan_amortization_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return loans.loan_amortization_schedule(Bank(spark, data_dir).loans)


def loan_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Bank(spark, data_dir)
    return loans.loan_roll_rates(b.loans, b.payments)


def loan_default_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Bank(spark, data_dir)
    return loans.loan_default_curves(b.loans, b.raw("loan_status_changes"))


def loan_payment_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Bank(spark, data_dir)
    return loans.loan_payment_forecast(b.loans, b.fx_daily)


def payment_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Bank(spark, data_dir)
    return loans.payment_punctuality(b.payments, b.loans)


# ---------------------------------------------------------------- transactions

def txns_in_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Bank(spark, data_dir)
    return activity.txns_in_usd(b.txns, b.raw("fx_rates"))


def account_monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.account_monthly_statement(Bank(spark, data_dir).txns)


def running_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.running_net_flow(Bank(spark, data_dir).txns)


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Bank(spark, data_dir)
    return activity.rfm_segments(b.txns, b.raw("accounts"), b.fx_daily)


def signup_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Bank(spark, data_dir)
    return activity.signup_cohort_activity(b.raw("customers"), b.txns, b.raw("accounts"))


def merchant_category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Bank(spark, data_dir)
    return activity.merchant_category_spend(b.txns, b.raw("merchants"), b.fx_daily)


def top_merchants_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Bank(spark, data_dir)
    return activity.top_merchants_by_spend(b.txns, b.raw("merchants"), b.fx_daily)


def dispute_rate_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Bank(spark, data_dir)
    return activity.dispute_rate_by_merchant(b.txns, b.raw("disputes"))


def merchant_dispute_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Bank(spark, data_dir)
    return activity.merchant_dispute_trend(b.txns, b.raw("merchants"), b.raw("disputes"))


def dispute_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Bank(spark, data_dir)
    return activity.dispute_latency(b.raw("disputes"), b.txns)


def fan_in_mules(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Bank(spark, data_dir)
    return activity.fan_in_mules(b.txns, b.fx_daily)


# ---------------------------------------------------------------- fraud patterns

def high_value_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return fraud.high_value_transactions(Bank(spark, data_dir).txns)


def velocity_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fraud.velocity_bursts(Bank(spark, data_dir).txns)


def repeat_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return fraud.repeat_payments(Bank(spark, data_dir).txns)


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    return fraud.duplicate_charges(Bank(spark, data_dir).txns)


def structured_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    return fraud.structured_deposits(Bank(spark, data_dir).txns)


def pass_through(spark: SparkSession, data_dir: str) -> DataFrame:
    return fraud.pass_through(Bank(spark, data_dir).txns)


def declines_then_success(spark: SparkSession, data_dir: str) -> DataFrame:
    return fraud.declines_then_success(Bank(spark, data_dir).txns)


def round_amount_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return fraud.round_amount_transfers(Bank(spark, data_dir).txns)


def fraud_pattern_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Bank(spark, data_dir)
    return fraud.fraud_pattern_summary(b.stored_txns(*fraud.RULE_COLUMNS), b.fx_daily)


def fraud_rule_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Bank(spark, data_dir)
    return fraud.fraud_rule_effectiveness(b.stored_txns(*fraud.RULE_COLUMNS), b.raw("disputes"))


def card_testing_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Bank(spark, data_dir)
    return card_testing.card_testing_sequences(b.txns, b.fx_daily)


def common_point_of_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Bank(spark, data_dir)
    return compromise.common_point_of_purchase(b.txns, b.raw("disputes"))


def stolen_money_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Bank(spark, data_dir)
    return stolen_money.stolen_money_trace(b.txns, b.raw("accounts"), b.raw("disputes"), b.fx_daily)


def savings_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Bank(spark, data_dir)
    return activity.savings_rate_by_segment(b.txns, b.raw("accounts"), b.raw("customers"), b.fx_daily)


def investigation_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gather all fraud flags into cases; store the cases and the transactions of each, return the cases."""
    b = Bank(spark, data_dir)
    flags = fraud.fraud_flags(b.stored_txns(*fraud.RULE_COLUMNS))
    members = cases.case_transactions(flags, b.raw("accounts")).checkpoint()
    found = cases.investigation_cases(members, b.raw("disputes"), b.fx_daily)
    table_dir = f"{dataset_dir(spark, data_dir)}/investigation_cases"
    publish(spark, {"members": (members.select("customer_id", "case_no", "txn_id", "patterns"), ()), "cases": (found, ())}, table_dir)
    return read_published(spark, table_dir, "cases")


def large_cash_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Bank(spark, data_dir)
    return fraud.large_cash_reports(b.txns, b.raw("accounts"), b.fx_daily)


# ---------------------------------------------------------------- anomalies and feed quality

def unusual_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Bank(spark, data_dir)
    return isolation.unusual_accounts(isolation.account_measures(b.txns, b.fx_daily))


def spending_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Bank(spark, data_dir)
    return levels.spending_level_shifts(b.txns, b.fx_daily)


def amount_zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.amount_zscore_outliers(Bank(spark, data_dir).txns)


def amount_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.amount_iqr_outliers(Bank(spark, data_dir).txns)


def daily_spend_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Bank(spark, data_dir)
    return anomalies.daily_spend_spikes(b.txns, b.fx_daily)


def dormant_reactivations(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.dormant_reactivations(Bank(spark, data_dir).txns)


def overdrawn_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.overdrawn_accounts(Bank(spark, data_dir).accounts)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.late_arrival_report(Bank(spark, data_dir).raw("txns"))


def pending_to_posted_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.pending_to_posted_latency(Bank(spark, data_dir).raw("txns"))


def reversal_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Bank(spark, data_dir)
    return anomalies.reversal_rate(b.txns, b.raw("merchants"))


def hourly_activity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Bank(spark, data_dir)
    return anomalies.hourly_activity_heatmap(b.txns, b.fx_daily)


def counterparty_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Bank(spark, data_dir)
    return anomalies.counterparty_concentration(b.txns, b.fx_daily)


def benford_first_digit(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.benford_first_digit(Bank(spark, data_dir).txns)


# ---------------------------------------------------------------- sign-ins

def login_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return logins.login_sessions(Bank(spark, data_dir).raw("logins"))


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    return logins.impossible_travel(Bank(spark, data_dir).raw("logins"))


def new_device_high_value(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Bank(spark, data_dir)
    return logins.new_device_high_value(b.txns, b.raw("accounts"), b.raw("logins"))


def failed_logins_then_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Bank(spark, data_dir)
    return logins.failed_logins_then_transfer(b.raw("logins"), b.txns, b.raw("accounts"))


def credential_stuffing_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    return logins.credential_stuffing_ips(Bank(spark, data_dir).raw("logins"))


# ---------------------------------------------------------------- customer records

def duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.duplicate_customers(Bank(spark, data_dir).customers_loaded.clean)


def fuzzy_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.fuzzy_duplicate_customers(Bank(spark, data_dir).customers_loaded.clean)


def customer_match_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn how much each field says about two records being one person; store the learned weights, return the likely pairs."""
    pairs, model = matching.customer_match_probabilities(Bank(spark, data_dir).customers_loaded.clean)
    weights = spark.createDataFrame([(f, model.same, m, u) for f, m, u in zip(matching.FIELDS, model.m, model.u, strict=True)],
                                    "field string, q double, m double, u double")
    publish(spark, {"weights": (weights, ())}, f"{dataset_dir(spark, data_dir)}/customer_match_model")
    return pairs


def customer_master_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge records of one person; store the master records and the person of every record, return the former."""
    b = Bank(spark, data_dir)
    customers = b.customers_loaded.clean
    persons = matching.person_of_record(customers, customer_match_probabilities(spark, data_dir)).checkpoint()
    table_dir = f"{dataset_dir(spark, data_dir)}/customer_master"
    publish(spark, {"persons": (persons, ()), "masters": (matching.customer_master_records(customers, persons, b.accounts), ())}, table_dir)
    return read_published(spark, table_dir, "masters")


def merchant_name_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.merchant_name_cleanup(Bank(spark, data_dir).raw("merchants"))


def contact_change_then_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Bank(spark, data_dir)
    versions = customers.scd2_versions(b.raw("customers"), b.raw("customer_updates"))
    return customers.contact_change_then_spend(versions, b.txns, b.raw("accounts"))


# ---------------------------------------------------------------- networks

def shared_identifier_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Bank(spark, data_dir)
    return network.shared_identifier_rings(b.customers_loaded.clean, b.raw("logins"), b.txns, b.raw("accounts"))


def transfer_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.transfer_graph_components(Bank(spark, data_dir).txns)


def money_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Bank(spark, data_dir)
    return network.money_flow_rank(b.txns, b.fx_daily)


def internal_transfer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return transfers.internal_transfer_reconciliation(Bank(spark, data_dir).txns)


def circular_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.circular_transfers(Bank(spark, data_dir).txns)


# ---------------------------------------------------------------- approximate summaries

def approx_distinct_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_counterparties(Bank(spark, data_dir).txns)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_amount_quantiles(Bank(spark, data_dir).txns)


def heavy_hitter_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.heavy_hitter_merchants(Bank(spark, data_dir).txns)


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    return approx.audit_sample(Bank(spark, data_dir).txns, seed=seed)


# ---------------------------------------------------------------- canonical tables (written)

def _publish_loaded(spark: SparkSession, data_dir: str, name: str, loaded: canonical.Loaded,
                    clean_partition: tuple = (), extra: dict | None = None) -> DataFrame:
    """Write a loader's clean table and quarantine as one committed run; return the clean table."""
    table_dir = f"{dataset_dir(spark, data_dir)}/{name}"
    clean = loaded.clean
    for col_name, expr in (extra or {}).items():
        clean = clean.withColumn(col_name, expr)
    publish(spark, {"clean": (clean, clean_partition), "quarantine": (loaded.quarantine, ())}, table_dir)
    return read_published(spark, table_dir, "clean").select(*loaded.clean.columns)


def load_fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily US-dollar rate table for the reporting year."""
    b = Bank(spark, data_dir)
    table_dir = f"{dataset_dir(spark, data_dir)}/fx_daily"
    publish(spark, {"rates": (b.fx_daily, ())}, table_dir)
    return read_published(spark, table_dir, "rates")


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish_loaded(spark, data_dir, "customers", Bank(spark, data_dir).customers_loaded)


def load_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish_loaded(spark, data_dir, "accounts", Bank(spark, data_dir).accounts_loaded)


def load_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish_loaded(spark, data_dir, "loans", Bank(spark, data_dir).loans_loaded)


def load_loan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish_loaded(spark, data_dir, "loan_payments", Bank(spark, data_dir).payments_loaded)


def load_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean transactions partitioned by UTC date of ts, and the quarantine.

    The validated current versions are kept (memory, then disk) while both
    tables are written, so the feed is read and deduplicated once.
    """
    b = Bank(spark, data_dir)
    checked = canonical.validate_txns(canonical.current_versions(b.raw("txns")), b.raw("accounts"))
    checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        loaded = canonical.Loaded(checked.filter(F.col("reason").isNull()).drop("reason"),
                                  checked.filter(F.col("reason").isNotNull()))
        return _publish_loaded(spark, data_dir, "txns", loaded, ("txn_date",), {"txn_date": utc_date("ts")})
    finally:
        checked.unpersist()


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations in the raw tables and write the report as a table."""
    b = Bank(spark, data_dir)
    names = ("customers", "accounts", "loans", "loan_payments", "txns", "disputes", "customer_updates", "logins",
             "fx_rates")
    report = integrity_checks({n: b.raw(n) for n in names})
    table_dir = f"{dataset_dir(spark, data_dir)}/integrity_report"
    publish(spark, {"report": (report, ())}, table_dir)
    return read_published(spark, table_dir, "report")


# ---------------------------------------------------------------- incremental tables

def customer_scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the customer change feed into the versioned customer dimension."""
    b = Bank(spark, data_dir)
    return customers.merge_customer_changes(spark, f"{dataset_dir(spark, data_dir)}/customer_dim",
                                            b.raw("customers"), b.raw("customer_updates"))


def txns_incremental_upsert(spark: SparkSession, data_dir: str, days_per_batch: int = 31) -> DataFrame:
    """Merge the ledger feed into the current-state table, batch by ingestion days."""
    b = Bank(spark, data_dir)
    return incremental.upsert_txns(spark, f"{dataset_dir(spark, data_dir)}/txns_current_upsert",
                                   b.raw("txns"), days_per_batch)


def daily_kpi_incremental(spark: SparkSession, data_dir: str, days_per_batch: int = 31) -> DataFrame:
    """Maintain the daily transaction KPI table, rewriting only touched dates per batch."""
    b = Bank(spark, data_dir)
    return incremental.daily_kpi_incremental(spark, f"{dataset_dir(spark, data_dir)}/daily_kpi_state",
                                             b.raw("txns"), b.raw("accounts"), b.fx_daily, days_per_batch)


def period_kpis_from_daily_summaries(spark: SparkSession, data_dir: str, days_per_batch: int = 31) -> DataFrame:
    """Bring the stored daily summaries up to date and answer all periods from them."""
    b = Bank(spark, data_dir)
    root = f"{dataset_dir(spark, data_dir)}/daily_summary_state"
    return summaries.period_kpis(incremental.maintain_daily(
        spark, f"{root}/txns_current", f"{root}/days", b.raw("txns"), b.raw("accounts"),
        lambda clean: summaries.daily_summaries(clean, b.fx_daily), days_per_batch))


# Reports exported for the presentation, in slide order.
def reporting_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dimensions and the transaction facts as one run, and commit it once every key is found; return the facts.

    Readers see the newest committed run, so a rerun replaces all tables at once.
    """
    b = Bank(spark, data_dir)
    run = new_run(f"{dataset_dir(spark, data_dir)}/warehouse")

    def saved(name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        write_table(df, f"{run}/{name}", partition_by=partition_by)
        return spark.read.parquet(f"{run}/{name}")

    dims = {"customers": saved("customers", customers.scd2_versions(b.raw("customers"), b.raw("customer_updates")))}
    dims |= {name: saved(name, warehouse.one_per_key(b.raw(name), key))
             for name, key in (("accounts", "account_id"), ("branches", "branch_id"), ("merchants", "merchant_id"))}
    facts = warehouse.transaction_facts(b.txns, dims["customers"], dims["accounts"], dims["branches"], dims["merchants"], b.fx_daily)
    facts = saved("transactions", facts.withColumn("month", F.date_format("txn_date", "yyyy-MM")), ("month",)).drop("month")
    dims["days"] = saved("days", warehouse.calendar_days(facts))
    if missing := warehouse.missing_keys(facts, dims):
        raise ValueError(f"facts point to rows that their dimensions lack: {missing}")
    commit(spark, run)
    return facts


EXPORTED_REPORTS = ("top_customers_by_balance", "kpi_summary", "loan_distribution", "loan_originations",
                    "fraud_pattern_summary", "monthly_kpi_trend")


def presentation_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the headline reports as Parquet and CSV into one folder, replacing the last export.

    The export is one committed run folder; readers take the newest committed
    run, so the previous export is replaced as a whole, never partially.
    """
    jobs = {
        "top_customers_by_balance": top_customers_by_balance, "kpi_summary": kpi_summary,
        "loan_distribution": loan_distribution, "loan_originations": loan_originations,
        "fraud_pattern_summary": fraud_pattern_summary, "monthly_kpi_trend": monthly_kpi_trend,
    }
    run = new_run(f"{dataset_dir(spark, data_dir)}/presentation")
    rows = []
    for name in EXPORTED_REPORTS:
        write_table(jobs[name](spark, data_dir), f"{run}/parquet/{name}")
        saved = spark.read.parquet(f"{run}/parquet/{name}")
        write_table(saved.coalesce(1), f"{run}/csv/{name}", fmt="csv")
        rows.append((name, saved.count(), len(saved.columns)))
    commit(spark, run)
    return spark.createDataFrame(rows, "report_name string, n_rows long, n_columns int")


# ---------------------------------------------------------------- models

def _save_model(spark: SparkSession, data_dir: str, name: str, scored) -> None:
    """Save a fitted pipeline and its holdout metrics in a new committed run folder."""
    run = new_run(f"{dataset_dir(spark, data_dir)}/models/{name}")
    scored.model.write().save(f"{run}/model")
    metrics = spark.createDataFrame([(k, None if v is None else float(v)) for k, v in scored.metrics.items()],
                                    "metric string, value double")
    write_table(metrics.coalesce(1), f"{run}/metrics", fmt="json")
    commit(spark, run)


def loan_default_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the loan default model, save it with holdout AUC, return every loan's score."""
    from ledgerlens.plans import models
    b = Bank(spark, data_dir)
    scored = models.loan_default_model(b.loans, b.raw("customers"))
    _save_model(spark, data_dir, "loan_default", scored)
    return scored.scores


def fraud_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the fraud model, save it with holdout AUC and average precision, return the scores."""
    from ledgerlens.plans import models
    b = Bank(spark, data_dir)
    examples = models.fraud_examples(b.txns, b.raw("disputes"))
    feats = models.fraud_features(examples, b.txns, b.raw("accounts"), b.raw("customers"), b.raw("logins"),
                                  b.raw("merchants"), b.fx_daily)
    feats = feats.persist(StorageLevel.MEMORY_AND_DISK)
    scored = models.fraud_model_scores(feats)
    _save_model(spark, data_dir, "fraud", scored)
    return scored.scores


def customer_kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerlens.plans import models
    b = Bank(spark, data_dir)
    return models.customer_kmeans_segments(_balances(b), b.txns, b.raw("accounts"), b.loans, b.raw("logins"),
                                           b.fx_daily)
