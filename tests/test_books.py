"""Investors and lots: validation, numbering, registration, deletes and updates (made-up rows)."""

from __future__ import annotations

import random
import unicodedata
from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from fxledger.operators import books as B
from fxledger.operators.ordering import number_rows

AS_OF = datetime(2024, 3, 29, 12, 0, 0)
ZOE_NFC = unicodedata.normalize("NFC", "Zo\u00eb")
ZOE_NFD = unicodedata.normalize("NFD", "Zo\u00eb")
REQUESTS = [
    (1, "Ada", "EUR/USD", "eur", "usd", "100.5", "1.1", None),
    (2, "Ada", "EUR/USD", "EUR", "USD", "100.5", "1.1", "2024-03-01 00:00:00"),
    (3, "Ada", "EUR/USD", "EURO", "USD", "1", "1", "2024-03-01 00:00:00"),
    (4, "Ada", "eur/usd", "eur", "usd", "1", "1", "2024-03-01 00:00:00"),
    (5, "Ada", "EUR/USD", "eur", "usd", "1.123456789", "1", "2024-03-01 00:00:00"),
    (6, "Ada", "EUR/USD", "eur", "usd", "-0", "abc", "2024-03-01 00:00:00"),
    (7, ZOE_NFC, "USD/JPY", "usd", "jpy", "-1234567890.12345678", "150", "2024-03-01 00:00:00"),
    (8, "Bob", "USD/JPY", "USD", "JPY", "1e5", "150", "2024-03-01 00:00:00"),
]
EXPECTED = {1: "missing_field", 2: None, 3: "bad_currency", 4: "symbol_mismatch", 5: "bad_amount",
            6: "bad_entry_rate", 7: None, 8: "bad_amount"}


def requests(spark):
    return spark.createDataFrame(
        REQUESTS,
        "request_id long, full_name string, symbol string, base_currency string, quote_currency string, "
        "position_amount string, entry_rate string, position_date string",
    ).withColumn("position_date", F.col("position_date").cast("timestamp"))


def test_validate_positions(spark):
    got = {r.request_id: r for r in B.validate_positions(requests(spark)).collect()}
    assert {k: v.reject_reason for k, v in got.items()} == EXPECTED
    assert got[7].position_amount == Decimal("-1234567890.12345678")
    assert got[7].base_currency == "USD" and got[5].position_amount is None


def test_number_rows_is_consecutive(spark):
    random.seed(7)
    names = [f"n{random.randrange(10**6):07d}" for _ in range(500)]
    names = sorted(set(names))
    df = spark.createDataFrame([(n,) for n in reversed(names)], "full_name string")
    got = sorted((r.k, r.full_name) for r in number_rows(df, "full_name", "k", partitions=7).collect())
    assert got == [(i + 1, n) for i, n in enumerate(names)]


def test_register_and_lookup(spark):
    investors = spark.createDataFrame(
        [(10, "Ada", None, None), (12, ZOE_NFD, None, None)], "id long, full_name string, created_at timestamp, updated_at timestamp"
    )
    names = requests(spark).select("full_name").union(spark.createDataFrame([(None,)], "full_name string"))
    new = {r.full_name: r.id for r in B.register_investors(investors, names, AS_OF).collect()}
    # The composed name differs from the stored decomposed form, so it is new.
    assert new == {"Bob": 13, ZOE_NFC: 14}
    found = {r.full_name: (r.found, r.investor_id) for r in B.lookup_investors(investors, names).collect()}
    assert found == {"Ada": (True, 10), ZOE_NFC: (False, None), "Bob": (False, None)}
    near = {r.full_name: (r.investor_id, r.matches) for r in B.near_miss_names(investors, names).collect()}
    assert near == {ZOE_NFC: (12, 1)}


def test_delete_blocks_valued_books(spark):
    position = spark.createDataFrame(
        [(1, 100, "FX_SPOT"), (2, 100, "FX_SPOT"), (3, 200, "FX_SPOT"), (4, 300, "FX_SPOT"), (5, 200, "OTHER")],
        "id long, investor_id long, asset_type string",
    )
    fx = spark.createDataFrame([(i,) for i in (1, 2, 3, 4)], "position_id long")
    valued = spark.createDataFrame([(3,)], "position_id long")
    chosen = spark.createDataFrame([(100,), (200,), (400,), (None,)], "investor_id long")
    report, kept, kept_fx = B.delete_positions(chosen, position, fx, valued)
    assert {tuple(r) for r in report.collect()} == {(100, "deleted", 2), (200, "blocked", 0), (400, "deleted", 0)}
    assert sorted(r.id for r in kept.collect()) == [3, 4, 5]
    assert sorted(r.position_id for r in kept_fx.collect()) == [3, 4]


def test_upsert_keeps_creation_time(spark):
    t0, t1 = datetime(2023, 1, 1), datetime(2023, 6, 1)
    investors = spark.createDataFrame(
        [(1, "a", t0, t1), (2, "b", t0, t1)], "id long, full_name string, created_at timestamp, updated_at timestamp"
    )
    changes = spark.createDataFrame([(1, "A"), (2, "b"), (3, "c")], "id long, full_name string")
    got = {r.id: tuple(r)[1:] for r in B.upsert_investors(investors, changes, AS_OF).collect()}
    assert got == {1: ("A", t0, AS_OF), 2: ("b", t0, t1), 3: ("c", AS_OF, AS_OF)}


def test_compound_returns_matches_stepping(spark):
    from fxledger.operators.rates import compound_returns

    # Made-up returns with a repeat, a conflicting pair and a null.
    rows = [
        ("EUR/USD", "2024-01-05 09:00:00", 0.005),
        ("EUR/USD", "2024-01-05 09:00:00", 0.005),
        ("EUR/USD", "2024-01-08 09:00:00", -0.002),
        ("EUR/USD", "2024-01-09 09:00:00", 0.001),
        ("XAU/USD", "2024-01-05 09:00:00", None),
        ("XAU/USD", "2024-01-08 09:00:00", 0.01),
        ("XAU/USD", "2024-01-08 09:00:00", 0.02),
    ]
    returns = spark.createDataFrame(rows, "symbol string, date string, daily_return double").select(
        "symbol", F.col("date").cast("timestamp_ntz").alias("date"), "daily_return"
    )
    base = spark.createDataFrame([("EUR/USD", 1.1)], "symbol string, base_rate double")
    got = {(r.symbol, str(r.date)): r.rate for r in compound_returns(returns, base).collect()}
    assert got == {
        ("EUR/USD", "2024-01-05 09:00:00"): 1.1055,
        ("EUR/USD", "2024-01-08 09:00:00"): 1.103289,
        ("EUR/USD", "2024-01-09 09:00:00"): 1.104392,
        ("XAU/USD", "2024-01-05 09:00:00"): 1.0,
        ("XAU/USD", "2024-01-08 09:00:00"): 1.02,
    }


def python_validate(r):
    """The lot rules written directly in Python."""
    import re

    fields = ["full_name", "symbol", "base_currency", "quote_currency", "position_amount", "entry_rate", "position_date"]
    plain = re.compile(r"-?[0-9]{1,12}(\.[0-9]{1,8})?")
    base, quote = r["base_currency"], r["quote_currency"]
    if any(r[f] is None for f in fields):
        reason = "missing_field"
    elif len(base) != 3 or len(quote) != 3:
        reason = "bad_currency"
    elif r["symbol"] != f"{base.upper()}/{quote.upper()}":
        reason = "symbol_mismatch"
    elif not plain.fullmatch(r["position_amount"]):
        reason = "bad_amount"
    elif not plain.fullmatch(r["entry_rate"]):
        reason = "bad_entry_rate"
    else:
        reason = None
    ok = reason is None
    return (
        r["request_id"],
        r["symbol"],
        base.upper() if base is not None else None,
        quote.upper() if quote is not None else None,
        Decimal(r["position_amount"]).quantize(Decimal("0.00000001")) if ok else None,
        Decimal(r["entry_rate"]).quantize(Decimal("0.00000001")) if ok else None,
        reason,
    )


def test_validate_matches_python_rules_on_sample_tables(spark):
    import pyarrow.parquet as pq

    from fxledger.jobs import books as jobs
    from tests.conftest import table_dirs

    for d in table_dirs():
        rows = pq.read_table(f"{d}/position_requests.parquet").to_pylist()
        expected = sorted((python_validate(r) for r in rows), key=repr)
        got = sorted((tuple(r) for r in jobs.validate_positions(spark, d).collect()), key=repr)
        assert got == expected


def test_approx_medians_and_quantiles_within_rank_bounds(spark):
    import math
    from collections import defaultdict

    import pyarrow.parquet as pq

    from fxledger.jobs import market
    from tests.conftest import table_dirs

    d = table_dirs()[0]
    groups = defaultdict(list)
    for r in pq.read_table(f"{d}/spot_rates.parquet").to_pylist():
        if r["rate"] is not None and r["rate"] > 0 and not math.isnan(r["rate"]):
            groups[(r["symbol"], r["date"].date())].append(r["rate"])
    got = market.approx_daily_median_rates(spark, d).collect()
    assert len(got) == len(groups)
    for row in got:
        values = sorted(groups[(row.symbol, row.day)])
        n = len(values)
        assert row.quotes == n
        ranks = [i + 1 for i, v in enumerate(values) if v == row.median_rate]
        assert ranks and min(abs(k - n / 2) for k in ranks) <= 0.01 * n + 1


def test_apply_updates_with_several_columns_and_nulls(spark):
    from fxledger.operators.books import apply_updates

    t0, t1 = datetime(2023, 1, 1), datetime(2023, 6, 1)
    table = spark.createDataFrame(
        [(1, "EUR/USD", None, t0, t1), (2, "USD/JPY", "x", t0, None), (3, "GBP/USD", "y", t0, t1)],
        "id long, symbol string, note string, created_at timestamp, updated_at timestamp",
    )
    changes = spark.createDataFrame(
        [(1, "EUR/USD", None), (2, "USD/JPY", None), (4, "AUD/USD", "z")], "id long, symbol string, note string"
    )
    got = {r.id: tuple(r)[1:] for r in apply_updates(table, changes, "id", AS_OF).collect()}
    assert got == {
        1: ("EUR/USD", None, t0, t1),
        2: ("USD/JPY", None, t0, AS_OF),
        3: ("GBP/USD", "y", t0, t1),
        4: ("AUD/USD", "z", AS_OF, AS_OF),
    }
