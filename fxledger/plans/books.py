"""Book-keeping jobs: booking submitted lots, registering investors, replacing lots.

Each job reads the current tables from a :class:`TableStore`, decides
everything in one plan, then appends with a load id (children before
parents), so a rerun or a retried task adds nothing.  Rewrites (deletes,
updates) produce a new version of a table beside the one being read.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.operators import books as B
from fxledger.operators.ordering import number_rows
from fxledger.operators.valuation import fx_positions
from fxledger.session import materialize
from fxledger.sources.store import TableStore

ACCEPTED = "accepted"
CONFLICTING = "conflicting"
SKIPPED = "skipped"


def decide_requests(requests: DataFrame, investors: DataFrame, booked_ids: DataFrame) -> DataFrame:
    """Status of every distinct request id, with its typed lot when accepted.

    Exact repeats count once; an id seen with different contents is
    ``conflicting``; otherwise the first broken rule names the status; a
    valid request whose id is already a position is ``skipped``; the rest
    are ``accepted``.  ``investor_id`` is filled for accepted requests whose
    name matches an investor exactly.
    """
    once = B.distinct_requests(requests)
    validated = B.validate_positions(once)
    booked = booked_ids.select(F.col("id").alias("request_id"), F.lit(True).alias("booked")).distinct()
    known = investors.groupBy("full_name").agg(F.min("id").alias("known_id"))
    status = (
        F.when(F.col("conflicting"), F.lit(CONFLICTING))
        .when(F.col("reject_reason").isNotNull(), F.col("reject_reason"))
        .when(F.col("booked").isNotNull(), F.lit(SKIPPED))
        .otherwise(F.lit(ACCEPTED))
    )
    decided = (
        validated.join(booked, "request_id", "left")
        .withColumn("status", status)
        .dropDuplicates(["request_id"])
    )
    return decided.join(known, "full_name", "left")


def submit_positions(
    requests: DataFrame, store: TableStore, as_of: datetime | str, load_id: str
) -> DataFrame:
    """Book submitted lots: create missing investors, store accepted lots, quarantine the rest.

    Returns ``(request_id, status, investor_id, position_id)``, the ids null
    unless accepted.
    """
    investors = store.read("investor", without_load=load_id)
    booked = store.read("investor_position", without_load=load_id).select("id")
    decided = materialize(decide_requests(requests, investors, booked))
    accepted = decided.where(F.col("status") == ACCEPTED)
    new_investors = materialize(
        B.register_investors(investors, accepted.where(F.col("known_id").isNull()).select("full_name"), as_of)
    )
    ids = new_investors.select("full_name", F.col("id").alias("new_id"))
    lots = accepted.join(ids, "full_name", "left").select(
        F.col("request_id").alias("id"),
        F.coalesce("known_id", "new_id").alias("investor_id"),
        "symbol",
        "position_date",
        "base_currency",
        "quote_currency",
        "position_amount",
        "entry_rate",
    )
    lots = materialize(lots)
    generic, fx = B.position_rows(lots, as_of)
    rejected = decided.where(F.col("status") != ACCEPTED).select("request_id", "full_name", "symbol", "status")
    store.write_load(rejected, "position_rejects", load_id)
    store.write_load(new_investors, "investor", load_id)
    store.write_load(fx, "fx_spot_position", load_id)
    store.write_load(generic, "investor_position", load_id)
    booked_now = lots.select(F.col("id").alias("request_id"), "investor_id", F.col("id").alias("position_id"))
    return decided.select("request_id", "status").join(booked_now, "request_id", "left")


def register_investors(names: DataFrame, store: TableStore, as_of: datetime | str, load_id: str) -> DataFrame:
    """Get-or-create by exact name: append the new investors and return them."""
    investors = store.read("investor", without_load=load_id)
    new = materialize(B.register_investors(investors, names, as_of))
    store.write_load(new, "investor", load_id)
    return store.load("investor", load_id)


def append_positions(requests: DataFrame, store: TableStore, as_of: datetime | str, load_id: str) -> DataFrame:
    """Store valid requests of known investors as lots (generic and FX rows); return them."""
    investors = store.read("investor", without_load=load_id)
    existing = store.read("investor_position", without_load=load_id)
    lots = materialize(B.append_positions(B.validate_positions(requests), investors, existing))
    generic, fx = B.position_rows(lots, as_of)
    store.write_load(fx, "fx_spot_position", load_id)
    store.write_load(generic, "investor_position", load_id)
    return lots


def delete_positions(chosen: DataFrame, store: TableStore) -> DataFrame:
    """Remove chosen investors' lots from the store unless valued; report what was done."""
    report, positions, fx = B.delete_positions(
        chosen,
        store.read("investor_position"),
        store.read("fx_spot_position"),
        store.read("position_valuation").select("position_id"),
    )
    report = materialize(report)
    store.rewrite({"investor_position": positions, "fx_spot_position": fx})
    return report


def upsert_investors(changes: DataFrame, store: TableStore, as_of: datetime | str) -> DataFrame:
    """Apply ``(id, full_name)`` changes to the store's investors; return them all."""
    result = B.upsert_investors(store.read("investor"), changes, as_of)
    store.rewrite({"investor": result})
    return store.read("investor")


def greatest_lot_id(store: TableStore) -> int:
    """The greatest id that a lot, an FX row or a stored valuation line uses; 0 if there is none.

    FX rows and lines may outlive their lot, and would belong to a new one with its id.
    """
    ids = [store.read("investor_position").agg(F.max("id").alias("id"))]
    for table in ("fx_spot_position", "position_valuation"):
        ids.append(store.read(table).agg(F.max("position_id").alias("id")))
    return max(df.first()[0] or 0 for df in ids)


def refresh_investor_lots(
    allocations: DataFrame, store: TableStore, as_of: datetime | str, n: int = 3
) -> DataFrame:
    """Replace allocated investors' lots with lots opened at the newest quotes.

    An investor any of whose lots is already valued is ``blocked`` and keeps
    their book.  New lots get ids that no table uses yet (see :func:`greatest_lot_id`),
    in ``(investor_id, symbol, position_date, amount)`` order.  The surviving
    and new lots become the store's current ones together.
    """
    known = store.read("investor").select(F.col("id").alias("investor_id"))
    allocations = allocations.join(known, "investor_id", "left_semi")
    positions = store.read("investor_position")
    fx_rows = store.read("fx_spot_position")
    report, kept_positions, kept_fx = B.delete_positions(
        allocations, positions, fx_rows, store.read("position_valuation").select("position_id")
    )
    report = materialize(report)
    refreshed = report.where(F.col("status") == "deleted").select("investor_id")
    wanted = allocations.join(refreshed, "investor_id", "left_semi")
    opened = B.open_positions(wanted, store.read("spot_rates"), n)
    top_id = greatest_lot_id(store)
    numbered = number_rows(opened, ["investor_id", "symbol", "position_date", "position_amount"], "k")
    lots = materialize(numbered.withColumn("id", F.lit(top_id) + F.col("k")).drop("k"))
    generic, fx = B.position_rows(lots, as_of)
    store.rewrite({
        "investor_position": kept_positions.unionByName(generic),
        "fx_spot_position": kept_fx.unionByName(fx),
    })
    opened_count = lots.groupBy("investor_id").agg(F.count(F.lit(1)).alias("opened_lots"))
    return report.join(opened_count, "investor_id", "left").select(
        "investor_id",
        F.when(F.col("status") == "deleted", F.lit("refreshed")).otherwise(F.col("status")).alias("status"),
        "removed_lots",
        F.coalesce("opened_lots", F.lit(0)).cast("long").alias("opened_lots"),
    )


def rebuild_books(
    allocations: DataFrame, store: TableStore, as_of: datetime | str, n: int = 3
) -> tuple[DataFrame, DataFrame]:
    """Refresh allocated investors' lots, then summarise all books as readers find them.

    Returns the summary (see :func:`fxledger.operators.books.position_summary`) and a
    report of every allocated investor: ``refreshed``, ``blocked`` by a valued lot, or
    ``unknown``.
    """
    known = store.read("investor").select(F.col("id").alias("investor_id"))
    unknown = allocations.where(F.col("investor_id").isNotNull()).select("investor_id").distinct().join(
        known, "investor_id", "left_anti")
    report = refresh_investor_lots(allocations, store, as_of, n).select("investor_id", "status").unionByName(
        unknown.withColumn("status", F.lit("unknown")))
    lots = fx_positions(store.read("investor_position"), store.read("fx_spot_position"))
    return B.position_summary(lots), report
