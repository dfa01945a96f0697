"""An account that carries most of the ledger is dealt over many tasks."""
from ledgerlens.sources import canonical
from ledgerlens.sources.schemas import TXNS


def test_transactions_are_sorted_only_to_find_current_versions(spark, capsys):
    txns = spark.createDataFrame([], TXNS)
    accounts = spark.createDataFrame([(1,)], "account_id long")
    canonical.validate_txns(txns, accounts).explain()
    assert "Sort" not in capsys.readouterr().out.replace("SortAggregate", "")
    canonical.current_versions(txns).explain()
    plan = capsys.readouterr().out
    assert plan.count("Sort [") == 1 and "WindowGroupLimit" not in plan
