"""Both sides of transfers between the bank's own accounts, paired with each other."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.time import US_PER_DAY, epoch_us, floor_div

ALIKE = ["payer", "payee", "amount", "currency"]
ALIKE_TYPES = "payer long, payee long, amount decimal(18,2), currency string"
ANY_NUMBER = 1 << 62


def _groups(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """Rows of a sorted partition, grouped by their first ``width`` columns."""
    rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
    return groupby(rows, lambda row: row[:width])


def _batch(rows: list[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield from _batch(held, schema)
            held = []
    yield from _batch(held, schema)


_KEYS = [("payer", pa.int64()), ("payee", pa.int64()), ("amount", pa.decimal128(18, 2)), ("currency", pa.string()), ("span", pa.int64())]


def internal_transfer_reconciliation(txns: DataFrame, within_us: int = US_PER_DAY) -> DataFrame:
    """Posted internal transfers, each with the transaction on the other account that belongs to it, if any.

    In order of time, each payment takes the earliest receipt not yet taken that has the same payer, payee,
    amount and currency and comes at most ``within_us`` later. So each receipt goes to the payment that
    has waited longest, and those that wait are always the newest ones: their number says which they are.

    Two accounts may exchange one amount all year long. Time is therefore cut into spans of
    ``within_us``, which are worked on independently: first each span works out how the number of waiting payments
    at its end follows from that at its start, which is always ``min(high, max(low, start + shift))``. One row per span then
    gives every starting number, and with it each span pairs its own receipts.
    """
    def effects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def spans():
            for key, rows in _groups(batches, 5):
                low, high, shift, own, recent = 0, ANY_NUMBER, 0, 0, deque()
                for *_, us, side, _, earlier in rows:
                    if side == 0:
                        recent.append(us)
                        if not earlier:
                            low, high, shift, own = low + 1, high + 1, shift + 1, own + 1
                    else:
                        while recent and recent[0] < us - within_us:
                            recent.popleft()
                        low, high = (max(min(x, len(recent)) - 1, 0) for x in (low, high))
                        shift -= 1
                # Payments from before the span have expired when it ends.
                yield (*key, min(low, own), min(high, own), shift)
        yield from _in_batches(spans(), pa.schema([*_KEYS, *((c, pa.int64()) for c in ("low", "high", "shift"))]))

    def starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def spans():
            for key, rows in _groups(batches, 4):
                waiting, last = 0, None
                for *_, span, low, high, shift in rows:
                    waiting = waiting if last == span - 1 else 0
                    if waiting:
                        yield (*key, span, waiting)
                    waiting, last = min(high, max(low, waiting + shift)), span
        yield from _in_batches(spans(), pa.schema([*_KEYS, ("txn_id", pa.int64())]))

    def partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs():
            for _, rows in _groups(batches, 5):
                before, waiting = deque(maxlen=0), None
                for *_, us, side, txn_id, earlier in rows:
                    if side < 0:
                        before = deque(maxlen=txn_id)
                    elif earlier:
                        before.append((us, txn_id))
                    else:
                        waiting = deque(before) if waiting is None else waiting
                        if side == 0:
                            waiting.append((us, txn_id))
                            continue
                        while waiting and waiting[0][0] < us - within_us:
                            waiting.popleft()
                        if waiting:
                            paid_us, paid_id = waiting.popleft()
                            yield paid_id, txn_id, us - paid_us
        yield from _in_batches(pairs(), pa.schema([(c, pa.int64()) for c in ("paid_id", "received_id", "gap_us")]))

    paying = F.col("txn_type") == "transfer_out"
    other = F.col("counterparty_account_id")
    sides = txns.filter((F.col("status") == "posted") & F.col("txn_type").isin("transfer_out", "transfer_in") & other.isNotNull()).select(
        "txn_id", "account_id", "txn_type", "ts", "amount", "currency", other.alias("other")).checkpoint()
    rows = sides.select(
        F.when(paying, F.col("account_id")).otherwise(F.col("other")).alias("payer"),
        F.when(paying, F.col("other")).otherwise(F.col("account_id")).alias("payee"), F.col("amount").cast("decimal(18,2)").alias("amount"),
        "currency", epoch_us("ts").alias("us"), F.when(paying, 0).otherwise(1).alias("side"), "txn_id",
        # A payment may still wait in the next span.
        F.explode(F.when(paying, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))).alias("earlier"))
    rows = rows.select(*ALIKE, (floor_div("us", within_us) + F.col("earlier")).alias("span"), "us", "side", "txn_id", "earlier")

    def in_order(df: DataFrame, by: list[str], then: list[str]) -> DataFrame:
        return df.repartition(*by).sortWithinPartitions(*by, *then)

    order = ["us", "side", "txn_id"]
    effect = in_order(rows, [*ALIKE, "span"], order).mapInArrow(effects, f"{ALIKE_TYPES}, span long, low long, high long, shift long")
    start = in_order(effect, ALIKE, ["span"]).mapInArrow(starts, f"{ALIKE_TYPES}, span long, txn_id long")
    carried = start.select(*ALIKE, "span", F.lit(-ANY_NUMBER).alias("us"), F.lit(-1).alias("side"), "txn_id", F.lit(0).alias("earlier"))
    paired = in_order(rows.unionByName(carried), [*ALIKE, "span"], order).mapInArrow(
        partners, "paid_id long, received_id long, gap_us long")
    both = paired.select(F.explode(F.array(
        F.struct(F.col("paid_id").alias("txn_id"), F.col("received_id").alias("partner_txn_id"), "gap_us"),
        F.struct(F.col("received_id").alias("txn_id"), F.col("paid_id").alias("partner_txn_id"), "gap_us"))).alias("p")).select("p.*")
    return sides.join(both, "txn_id", "left").select(
        "txn_id", "account_id", "txn_type", "ts", "amount", "currency", "partner_txn_id", "gap_us")
