"""The layered table store, exports and stored valuation runs."""

from __future__ import annotations

import tempfile
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from fxledger import schemas
from fxledger.jobs.common import Tables
from fxledger.plans.export import export_stored_tables
from fxledger.plans.valuation import value_and_store
from fxledger.sources.store import TableStore
from tests.conftest import table_dirs

AS_OF = datetime(2024, 3, 29, 12, 0, 0)


def test_loads_replace_only_themselves(spark):
    base = table_dirs()[0]
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), base=base)
    before = store.read("spot_rates").count()
    rows = spark.createDataFrame([("ZZZ/USD", "2024-01-01 00:00:00", 1.0)], "symbol string, date string, rate double").select(
        "symbol", F.col("date").cast("timestamp_ntz").alias("date"), "rate"
    )
    store.write_load(rows, "spot_rates", "a")
    store.write_load(rows.union(rows), "spot_rates", "b")
    store.write_load(rows, "spot_rates", "b")
    assert store.read("spot_rates").count() == before + 2
    assert store.read("spot_rates", without_load="b").count() == before + 1
    assert spark.read.parquet(f"{base}/spot_rates.parquet").count() == before


def test_export_copies_every_row_with_declared_types(spark):
    base = table_dirs()[1]
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/export"
    counts = {r.table_name: r.row_count for r in export_stored_tables(spark, base, target).collect()}
    for name in schemas.STORED_TABLES:
        source = spark.read.parquet(f"{base}/{name}.parquet")
        copied = spark.read.parquet(f"{target}/{name}")
        assert counts[name] == source.count() == copied.count()
        assert copied.schema == schemas.TABLES[name]
        assert copied.exceptAll(source.select(copied.columns)).count() == 0


def test_stored_valuation_rerun_adds_nothing(spark):
    base = table_dirs()[0]
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), base=base)
    t = Tables(spark, base)
    first = value_and_store(t.investor, t.lots(), t.spot_rates, store, AS_OF)
    ok = first.totals.count()
    sizes = [store.appended(n).count() for n in ("portfolio_valuation", "position_valuation", "fx_spot_valuation_detail")]
    value_and_store(t.investor, t.lots(), t.spot_rates, store, AS_OF)
    again = [store.appended(n).count() for n in ("portfolio_valuation", "position_valuation", "fx_spot_valuation_detail")]
    assert sizes == again and sizes[0] == ok and sizes[1] == sizes[2] == first.valued.count()
    headers = store.appended("portfolio_valuation")
    lines = store.appended("position_valuation")
    totals = lines.groupBy("portfolio_valuation_id").agg(F.sum("market_value_usd").alias("s"))
    joined = headers.join(totals, headers.id == totals.portfolio_valuation_id)
    assert joined.where(F.col("s") != F.col("total_value_usd")).count() == 0


def test_refresh_replaces_only_unvalued_books(spark):
    from fxledger.operators.books import open_positions
    from fxledger.plans.books import refresh_investor_lots

    base = table_dirs()[0]
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), base=base)
    allocations = spark.read.parquet(f"{base}/allocations.parquet")
    before = spark.read.parquet(f"{base}/investor_position.parquet")
    result = refresh_investor_lots(allocations, store, AS_OF)
    report = {r.investor_id: r for r in result.collect()}
    after = store.read("investor_position")
    assert store.read("fx_spot_position").join(after, F.col("position_id") == F.col("id")).where(
        F.col("id") > before.agg(F.max("id")).first()[0]).count() == sum(r.opened_lots for r in report.values())
    refreshed = {i for i, r in report.items() if r.status == "refreshed"}
    blocked = {i for i, r in report.items() if r.status == "blocked"}
    assert refreshed and report.keys() == refreshed | blocked
    # Books of blocked and unchosen investors are untouched.
    untouched = before.where(~F.col("investor_id").isin(list(refreshed)) | (F.col("asset_type") != "FX_SPOT"))
    assert untouched.exceptAll(after).count() == 0
    # Refreshed investors hold exactly the newly opened lots, numbered after the greatest old id.
    top = before.agg(F.max("id")).first()[0]
    new = after.where(F.col("id") > top)
    wanted = allocations.where(F.col("investor_id").isin(list(refreshed)))
    expected = open_positions(wanted, spark.read.parquet(f"{base}/spot_rates.parquet"))
    assert new.count() == expected.count() == sum(r.opened_lots for r in report.values())
    assert sorted(r.id for r in new.collect()) == list(range(top + 1, top + 1 + new.count()))
    old_lots = before.where(F.col("investor_id").isin(list(refreshed)) & (F.col("asset_type") == "FX_SPOT"))
    assert old_lots.join(after, "id", "left_semi").count() == 0


def test_submit_positions_books_once(spark):
    from fxledger.plans.books import submit_positions

    base = table_dirs()[1]
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), base=base)
    requests = spark.read.parquet(f"{base}/position_requests.parquet")
    first = {r.request_id: (r.status, r.investor_id) for r in submit_positions(requests, store, AS_OF, "one").collect()}
    accepted = {k for k, (s, _) in first.items() if s == "accepted"}
    assert accepted
    assert store.load("investor_position", "one").count() == len(accepted)
    assert store.load("fx_spot_position", "one").count() == len(accepted)
    booked_investors = {i for k, (s, i) in first.items() if s == "accepted"}
    known = {r.id for r in store.read("investor").collect()}
    assert booked_investors <= known
    second = {r.request_id: r.status for r in submit_positions(requests, store, AS_OF, "two").collect()}
    assert all(second[k] == "skipped" for k in accepted)
    for table in ("investor", "investor_position", "fx_spot_position"):
        assert store.load(table, "two").count() == 0


def test_rewrites_take_effect_and_later_loads_add_to_them(spark):
    from fxledger.plans.books import delete_positions, register_investors, upsert_investors

    base = table_dirs()[0]
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), base=base)
    first = store.read("investor").orderBy("id").first()
    change = spark.createDataFrame([(first.id, "Renamed Investor")], "id long, full_name string")
    before = store.read("investor").count()
    upsert_investors(change, store, AS_OF)
    assert store.read("investor").where(F.col("id") == first.id).first().full_name == "Renamed Investor"
    names = spark.createDataFrame([("Renamed Investor",), ("Another Investor",)], "full_name string")
    register_investors(names, store, AS_OF, "later")
    assert store.read("investor").count() == before + 1
    everyone = store.read("investor").select(F.col("id").alias("investor_id"))
    removed = sum(r.removed_lots for r in delete_positions(everyone, store).collect())
    base_lots = spark.read.parquet(f"{base}/investor_position.parquet").count()
    assert removed > 0 and store.read("investor_position").count() == base_lots - removed


def test_named_investors_are_valued_and_stored_once(spark):
    from fxledger.plans.valuation import names_submitted, value_named_investors
    from tests import valuation_model as M

    base = table_dirs()[1]
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), base=base)
    known = sorted((r["full_name"], r["id"]) for r in M.load(base, "investor"))
    ids: dict = {}
    for name, i in known:
        ids.setdefault(name, i)
    # Names made up for the test stand beside every other stored one.
    chosen = [*list(ids)[::2], "No Such Investor", "No Such Investor", None]
    _, _, summary = M.valuation(base, AS_OF.replace(tzinfo=None))
    names = spark.createDataFrame([(n,) for n in chosen], "full_name string")
    expected = {("No Such Investor", None, "unknown_investor", None, None, None)}
    expected |= {(n, ids[n], *summary[ids[n]]) for n in chosen if n in ids}
    headers = store.read("portfolio_valuation").count()
    for _ in range(2):
        got = [tuple(r) for r in value_named_investors(names, store, AS_OF).collect()]
        assert len(got) == len(expected) and set(got) == expected
        ok = {r[1] for r in expected if r[2] == "ok"}
        stored = [r.investor_id for r in store.appended("portfolio_valuation").collect()]
        assert ok and set(stored) <= ok and len(stored) == len(set(stored))
        assert store.read("portfolio_valuation").count() == headers + len(stored)
    requests = spark.read.parquet(f"{base}/position_requests.parquet")
    since = M.naive(AS_OF) - timedelta(hours=24)
    recent = {r["full_name"] for r in M.load(base, "position_requests")
              if since < M.naive(r["submitted_at"]) <= M.naive(AS_OF)} - {None}
    assert {r.full_name for r in names_submitted(requests, AS_OF).collect()} == recent


VALUATION_TABLES = ("portfolio_valuation", "position_valuation", "fx_spot_valuation_detail")


def stored_rows(store: TableStore) -> list[list[tuple]]:
    return [sorted(map(tuple, store.appended(t).drop("load_id").collect())) for t in VALUATION_TABLES]


def test_a_late_quote_changes_no_stored_snapshot(spark):
    base = table_dirs()[0]
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), base=base)
    t = Tables(spark, base)
    value_and_store(t.investor, t.lots(), t.spot_rates, store, AS_OF)
    before = stored_rows(store)
    # A made-up correction: every rate doubles.
    value_and_store(t.investor, t.lots(), t.spot_rates.withColumn("rate", 2 * F.col("rate")), store, AS_OF)
    assert stored_rows(store) == before and before[0]


def test_a_run_that_broke_off_leaves_nothing_of_its_own(spark, monkeypatch):
    base = table_dirs()[0]
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), base=base)
    t = Tables(spark, base)
    write = TableStore.write_load
    for last in ("fx_spot_valuation_detail", "position_valuation"):
        def stop_after(self, df, name, load_id, last=last):
            write(self, df, name, load_id)
            if name == last:
                raise KeyboardInterrupt
        monkeypatch.setattr(TableStore, "write_load", stop_after)
        try:
            value_and_store(t.investor, t.lots(), t.spot_rates, store, AS_OF)
        except KeyboardInterrupt:
            pass
        assert store.appended("portfolio_valuation").count() == 0
    monkeypatch.setattr(TableStore, "write_load", write)
    # Made-up changes before the next try: other rates, and only every other investor.
    some = t.investor.where(F.col("id") % 2 == 0)
    doubled = t.spot_rates.withColumn("rate", 2 * F.col("rate"))
    value_and_store(some, t.lots(), doubled, store, AS_OF)
    clean = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), base=base)
    value_and_store(some, t.lots(), doubled, clean, AS_OF)
    assert stored_rows(store) == stored_rows(clean)
    assert store.appended("portfolio_valuation").where("total_value_usd is null").count() == 0


def test_refreshed_lots_take_no_id_of_an_orphan(spark):
    from fxledger.plans.books import refresh_investor_lots

    base = table_dirs()[0]
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), base=base)
    top = store.read("investor_position").agg(F.max("id")).first()[0]
    # A made-up FX row without a lot, and a made-up valuation line of a lot that is gone.
    fx = store.read("fx_spot_position").limit(1).withColumn("position_id", F.lit(top + 1))
    line = store.read("position_valuation").limit(1).withColumn("position_id", F.lit(top + 7))
    store.write_load(fx, "fx_spot_position", "orphan")
    store.write_load(line, "position_valuation", "orphan")
    refresh_investor_lots(spark.read.parquet(f"{base}/allocations.parquet"), store, AS_OF)
    assert store.read("investor_position").where(f"id > {top}").agg(F.min("id")).first()[0] == top + 8


def test_rebuilt_books_are_the_same_after_a_second_run(spark):
    from fxledger.plans.books import rebuild_books

    base = table_dirs()[1]
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), base=base)
    # An investor made up for the test stands among the allocated ones.
    allocations = store.read("allocations").unionByName(
        spark.createDataFrame([(-1, "EUR/USD", None)], store.read("allocations").schema))
    runs = [[sorted(map(tuple, df.collect()), key=str) for df in rebuild_books(allocations, store, AS_OF)] for _ in range(2)]
    assert runs[0] == runs[1] and runs[0][0]
    assert (-1, "unknown") in runs[0][1]
