"""Investors and their FX spot lots: validation, registration, booking and clean-up.

Names match exactly (no trimming, case folding or Unicode normalisation)
unless a function says otherwise.  Ids of new investors continue from the
greatest stored id in code-point order of their names, so two runs over the
same input number them the same way.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from fxledger.functions import money
from fxledger.functions.names import tidy_name
from fxledger.functions.parsing import base_currency, is_finite, parse_plain_decimal, quote_currency
from fxledger.functions.timeutil import instant, to_instant, to_wall
from fxledger.operators.asof import as_of_join
from fxledger.operators.ordering import number_rows
from fxledger.operators.rates import usable
from fxledger.operators.skew import salted_join
from fxledger.session import bounded_broadcast, materialize

FX_SPOT = "FX_SPOT"
REQUEST_FIELDS = [
    "full_name",
    "symbol",
    "base_currency",
    "quote_currency",
    "position_amount",
    "entry_rate",
    "position_date",
]
# Reject reasons of a submitted lot, in the order they are checked.
POSITION_REJECTS = ["missing_field", "bad_currency", "symbol_mismatch", "bad_amount", "bad_entry_rate"]


def position_reject_reason(r: dict[str, Column]) -> Column:
    """First failing rule of a submitted lot, or null when it may be booked."""
    missing = F.lit(False)
    for f in REQUEST_FIELDS:
        missing = missing | r[f].isNull()
    base, quote = r["base_currency"], r["quote_currency"]
    return (
        F.when(missing, F.lit("missing_field"))
        .when((F.length(base) != 3) | (F.length(quote) != 3), F.lit("bad_currency"))
        .when(
            r["symbol"] != F.concat(F.upper(base), F.lit("/"), F.upper(quote)),
            F.lit("symbol_mismatch"),
        )
        .when(parse_plain_decimal(r["position_amount"]).isNull(), F.lit("bad_amount"))
        .when(parse_plain_decimal(r["entry_rate"]).isNull(), F.lit("bad_entry_rate"))
    )


def validate_positions(requests: DataFrame) -> DataFrame:
    """Check each submitted lot; give its typed form or the first reject reason.

    Currencies are upper-cased whenever present; amount and entry rate are
    the parsed ``decimal(20,8)`` only for valid rows.  Zero and negative
    values pass.  Extra request columns pass through.
    """
    reason = position_reject_reason({f: F.col(f) for f in REQUEST_FIELDS})
    valid = reason.isNull()
    return requests.select(
        "*",
        reason.alias("reject_reason"),
    ).select(
        *[c for c in requests.columns if c not in ("base_currency", "quote_currency", "position_amount", "entry_rate")],
        F.upper("base_currency").alias("base_currency"),
        F.upper("quote_currency").alias("quote_currency"),
        F.when(valid, parse_plain_decimal(F.col("position_amount"))).alias("position_amount"),
        F.when(valid, parse_plain_decimal(F.col("entry_rate"))).alias("entry_rate"),
        "reject_reason",
    )


def lookup_investors(investors: DataFrame, names: DataFrame) -> DataFrame:
    """Resolve each distinct non-null ``full_name`` exactly; flag unknown names."""
    wanted = names.where(F.col("full_name").isNotNull()).select("full_name").distinct()
    known = investors.groupBy("full_name").agg(F.min("id").alias("investor_id"))
    return wanted.join(known, "full_name", "left").select(
        "full_name", F.col("investor_id").isNotNull().alias("found"), "investor_id"
    )


def register_investors(
    investors: DataFrame, names: DataFrame, as_of: datetime | str
) -> DataFrame:
    """New investor rows for names not yet known (exact match).

    Ids continue from the greatest stored id, in code-point order of the new
    names; both audit times are ``as_of``.  Existing investors are not
    returned and never changed.
    """
    unknown = (
        names.where(F.col("full_name").isNotNull())
        .select("full_name")
        .distinct()
        .join(investors.select("full_name"), "full_name", "left_anti")
    )
    # The greatest stored id is one scalar, read once.
    top_id = investors.agg(F.max("id")).first()[0] or 0
    now = instant(as_of)
    return number_rows(unknown, "full_name", "rank").select(
        (F.lit(top_id) + F.col("rank")).alias("id"),
        "full_name",
        now.alias("created_at"),
        now.alias("updated_at"),
    )


def near_miss_names(investors: DataFrame, names: DataFrame) -> DataFrame:
    """Submitted names with no exact match that match after tidying.

    The tidy form is NFC, trimmed, with white-space runs collapsed and full
    case folding.  ``matches`` counts the investors sharing the tidy form and
    ``investor_id`` is the least of their ids.
    """
    unmatched = (
        names.where(F.col("full_name").isNotNull())
        .select("full_name")
        .distinct()
        .join(investors.select("full_name"), "full_name", "left_anti")
        .withColumn("tidy", tidy_name(F.col("full_name")))
    )
    known = (
        investors.where(F.col("full_name").isNotNull())
        .select("id", tidy_name(F.col("full_name")).alias("tidy"))
        .groupBy("tidy")
        .agg(F.countDistinct("id").alias("matches"), F.min("id").alias("investor_id"))
    )
    return unmatched.join(known, "tidy").select("full_name", "investor_id", "matches")


def distinct_requests(validated: DataFrame) -> DataFrame:
    """Exact repeated request rows once, with ``conflicting`` set when one
    ``request_id`` carries two different contents."""
    once = validated.distinct()
    w = Window.partitionBy("request_id")
    return once.withColumn("conflicting", F.count(F.lit(1)).over(w) > 1)


def append_positions(
    validated: DataFrame, investors: DataFrame, existing: DataFrame
) -> DataFrame:
    """Accepted requests of known investors as new lots, keyed by ``request_id``.

    Repeats count once; a request id with two different accepted contents is
    left out; ids already booked are skipped, so a rerun adds nothing.
    """
    accepted = validated.where(F.col("reject_reason").isNull()).drop("submitted_at")
    accepted = distinct_requests(accepted).where(~F.col("conflicting"))
    known = investors.groupBy("full_name").agg(F.min("id").alias("investor_id"))
    return (
        accepted.join(known, "full_name")
        .join(existing.select(F.col("id").alias("request_id")), "request_id", "left_anti")
        .select(
            F.col("request_id").alias("id"),
            "investor_id",
            F.lit(FX_SPOT).alias("asset_type"),
            "symbol",
            "position_date",
            "base_currency",
            "quote_currency",
            "position_amount",
            "entry_rate",
        )
    )


def position_rows(lots: DataFrame, as_of: datetime | str) -> tuple[DataFrame, DataFrame]:
    """Split flat lots into the generic position row and its FX row.

    A position date given as a UTC wall time (``timestamp_ntz``, as quotes
    carry it) is stored as that instant, whatever the session time zone.
    """
    now = instant(as_of)
    when = F.col("position_date")
    if isinstance(lots.schema["position_date"].dataType, TimestampNTZType):
        when = to_instant(when)
    generic = lots.select(
        "id",
        "investor_id",
        F.lit(FX_SPOT).alias("asset_type"),
        "symbol",
        when.alias("position_date"),
        now.alias("created_at"),
        now.alias("updated_at"),
    )
    fx = lots.select(
        F.col("id").alias("position_id"),
        "base_currency",
        "quote_currency",
        F.col("position_amount").cast(money.MONEY).alias("position_amount"),
        F.col("entry_rate").cast(money.MONEY).alias("entry_rate"),
    )
    return generic, fx


def delete_positions(
    chosen: DataFrame, position: DataFrame, fx_position: DataFrame, valued_ids: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Remove chosen investors' FX lots unless one of them has been valued.

    ``chosen`` has ``investor_id``; ``valued_ids`` has ``position_id`` (lots
    referenced by a stored valuation).  An investor with any valued lot keeps
    all of them and is reported ``blocked``.  Returns ``(report, surviving
    positions, surviving FX rows)``.
    """
    who = chosen.where(F.col("investor_id").isNotNull()).select("investor_id").distinct()
    # A chosen investor may hold a large share of all lots: salt by lot id.
    lots = salted_join(
        position.where(F.col("asset_type") == FX_SPOT), who, ["investor_id"], "left_semi", spread_by="id"
    )
    blocked = (
        lots.join(valued_ids.select(F.col("position_id").alias("id")).distinct(), "id", "left_semi")
        .select("investor_id")
        .distinct()
    )
    removable = salted_join(lots, blocked, ["investor_id"], "left_anti", spread_by="id").select(
        "id", "investor_id"
    )
    counts = removable.groupBy("investor_id").agg(F.count(F.lit(1)).alias("removed_lots"))
    report = (
        who.join(blocked.withColumn("is_blocked", F.lit(True)), "investor_id", "left")
        .join(counts, "investor_id", "left")
        .select(
            "investor_id",
            F.when(F.col("is_blocked"), F.lit("blocked")).otherwise(F.lit("deleted")).alias("status"),
            F.when(F.col("is_blocked"), F.lit(0))
            .otherwise(F.coalesce("removed_lots", F.lit(0)))
            .cast("long")
            .alias("removed_lots"),
        )
    )
    gone = removable.select("id")
    kept_positions = position.join(gone, "id", "left_anti")
    kept_fx = fx_position.join(gone.withColumnRenamed("id", "position_id"), "position_id", "left_anti")
    return report, kept_positions, kept_fx


def apply_updates(
    table: DataFrame,
    changes: DataFrame,
    key: str,
    as_of: datetime | str,
    created: str = "created_at",
    updated: str = "updated_at",
) -> DataFrame:
    """Apply changed and new rows of ``table`` by ``key``, stamping audit times.

    ``changes`` carries the key and the value columns.  A stored row whose
    values differ keeps ``created`` and gets ``updated = as_of``; a change
    equal to the stored row leaves it untouched; a new key gets both times
    set to ``as_of``; rows without a change are unchanged.  One full outer
    join on the key.
    """
    now = instant(as_of)
    values = [c for c in changes.columns if c != key]
    old = table.select(
        key,
        *[F.col(c).alias(f"_old_{c}") for c in values],
        F.col(created).alias("_old_created"),
        F.col(updated).alias("_old_updated"),
        F.lit(True).alias("_stored"),
    )
    new = changes.select(key, *[F.col(c).alias(f"_new_{c}") for c in values], F.lit(True).alias("_changed"))
    j = old.join(new, key, "full_outer")
    is_new = F.col("_stored").isNull()
    same = F.lit(True)
    for c in values:
        same = same & F.col(f"_old_{c}").eqNullSafe(F.col(f"_new_{c}"))
    take_new = is_new | (F.col("_changed").isNotNull() & ~same)
    return j.select(
        key,
        *[F.when(take_new, F.col(f"_new_{c}")).otherwise(F.col(f"_old_{c}")).alias(c) for c in values],
        F.when(is_new, now).otherwise(F.col("_old_created")).alias(created),
        F.when(take_new, now).otherwise(F.col("_old_updated")).alias(updated),
    )


def upsert_investors(investors: DataFrame, changes: DataFrame, as_of: datetime | str) -> DataFrame:
    """Apply ``(id, full_name)`` changes to investors by id (see :func:`apply_updates`)."""
    return apply_updates(investors, changes.select("id", "full_name"), "id", as_of).select(
        "id", "full_name", "created_at", "updated_at"
    )


def open_positions(allocations: DataFrame, rates: DataFrame, n: int = 3) -> DataFrame:
    """One new lot per allocation at each of the symbol's ``n`` newest usable quotes.

    Entry rate and date come from the quote (rate rounded half away from zero
    to 8 places); symbols without quotes open nothing.  The top-``n`` table
    holds at most ``n`` rows per symbol, so it is written out, counted and
    broadcast, and allocations of a hot symbol stay where they are.
    """
    w = Window.partitionBy("symbol").orderBy(F.col("date").desc())
    newest = bounded_broadcast(materialize(
        rates.where(usable(F.col("rate")))
        .select("symbol", "date", "rate")
        .withColumn("k", F.row_number().over(w))
        .where(F.col("k") <= n)
        .drop("k")
    ))
    wanted = allocations.where(F.col("amount").isNotNull()).distinct()
    return wanted.join(newest, "symbol").select(
        "investor_id",
        "symbol",
        F.col("date").alias("position_date"),
        base_currency(F.col("symbol")).alias("base_currency"),
        quote_currency(F.col("symbol")).alias("quote_currency"),
        F.col("amount").cast(money.MONEY).alias("position_amount"),
        money.round_money(money.exact_rate(F.col("rate"))).alias("entry_rate"),
    )


def position_summary(lots: DataFrame) -> DataFrame:
    """Per investor and symbol: lots, total amount (shorts negative), first/last date."""
    return lots.groupBy("investor_id", "symbol").agg(
        F.count(F.lit(1)).alias("lot_count"),
        F.sum("position_amount").cast(money.TOTAL).alias("total_amount"),
        F.min("position_date").alias("first_date"),
        F.max("position_date").alias("last_date"),
    )


def entry_rates_against_market(lots: DataFrame, rates: DataFrame) -> DataFrame:
    """Each lot's entry rate beside the market rate of its symbol when it was opened.

    The market quote is the newest usable one of exactly the symbol, at or before
    ``position_date`` and however old; without one, its columns and ``entry_ratio``
    are null.
    """
    quotes = rates.where(usable(F.col("rate")) & is_finite(F.col("rate")))
    opened = lots.select("id", "investor_id", "symbol", "entry_rate", to_wall(F.col("position_date")).alias("opened"))
    return as_of_join(opened, quotes, "opened").select(
        "id", "investor_id", "symbol", "entry_rate",
        F.col("quote.date").alias("market_date"), F.col("quote.rate").alias("market_rate"),
        (F.col("entry_rate").cast("double") / F.col("quote.rate")).alias("entry_ratio"))
