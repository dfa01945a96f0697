"""ledgerlens: banking analytics on Spark.

The library turns the raw tables of a retail bank (customers, accounts,
loans, loan installments, the transaction ledger feed, disputes, sign-ins,
merchants, branches and exchange rates) into canonical tables, headline
KPIs, loan-book distributions, fraud-pattern flags and anomaly reports.

Every report is a lazy Spark DataFrame built from the DataFrame API, so
Catalyst prunes columns, pushes filters into the Parquet scans and picks the
join strategies; nothing is collected to the Spark driver.
"""

__version__ = "0.1.0"
