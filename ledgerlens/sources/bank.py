"""A bank's tables in one folder, raw and canonical, as lazy DataFrames."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources import canonical as c
from ledgerlens.sources.raw import read_raw
from ledgerlens.sources.sinks import dataset_dir, new_run, write_table


class Bank:
    """Raw tables of one data folder and the canonical tables built from them.

    Every property is a lazy DataFrame; nothing runs until a report is
    written or collected. The canonical tables are built from the raw feeds
    in the same plan, so Catalyst prunes each report down to the columns
    and rows it needs.
    """

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.data_dir = data_dir
        self.fmt = fmt
        self._raw: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = read_raw(self.spark, self.data_dir, name, self.fmt)
        return self._raw[name]

    @cached_property
    def fx_daily(self) -> DataFrame:
        return c.load_fx_rates(self.raw("fx_rates"))

    @cached_property
    def customers_loaded(self) -> c.Loaded:
        return c.load_customers(self.raw("customers"), self.raw("branches"))

    @cached_property
    def customers_norm(self) -> DataFrame:
        """Every customer row with normalised name, email and phone."""
        return c.normalise_customers(self.raw("customers"))

    @cached_property
    def accounts_loaded(self) -> c.Loaded:
        return c.load_accounts(self.raw("accounts"), self.raw("customers"), self.fx_daily)

    @property
    def accounts(self) -> DataFrame:
        return self.accounts_loaded.clean

    @cached_property
    def loans_loaded(self) -> c.Loaded:
        return c.load_loans(self.raw("loans"), self.raw("customers"), self.fx_daily)

    @property
    def loans(self) -> DataFrame:
        return self.loans_loaded.clean

    @cached_property
    def payments_loaded(self) -> c.Loaded:
        return c.load_loan_payments(self.raw("loan_payments"), self.raw("loans"))

    @property
    def payments(self) -> DataFrame:
        return self.payments_loaded.clean

    @cached_property
    def txns_loaded(self) -> c.Loaded:
        return c.load_txns(self.raw("txns"), self.raw("accounts"))

    @property
    def txns(self) -> DataFrame:
        """Clean transactions: one valid current version per txn_id."""
        return self.txns_loaded.clean

    def stored_txns(self, *columns: str) -> DataFrame:
        """Clean transactions written once to shared storage, for reports that read them many times."""
        run = new_run(f"{dataset_dir(self.spark, self.data_dir)}/clean_txns")
        write_table(self.txns.select(*columns), run)
        return self.spark.read.parquet(run)

    @property
    def posted(self) -> DataFrame:
        from pyspark.sql import functions as F
        return self.txns.filter(F.col("status") == "posted")
