"""Integrity checks that Parquet does not enforce: keys, references, lengths, domains.

Each check returns the rows breaking one rule of the original relational
schema, so a load can be audited before anything trusts it.  The rules about a
key share one grouping; none collects rows to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxledger.operators.rates import usable
from fxledger.operators.skew import salted_join

CURRENCY_CODE = r"^[A-Z]{3}\z"


def _broken(df: DataFrame, rules: dict[str, Column], *keys: str) -> DataFrame:
    """``(rule, keys...)`` for each of ``rules`` (name and condition) that a row breaks."""
    names = F.array_compact(F.array(*[F.when(broken, F.lit(rule)) for rule, broken in rules.items()]))
    return df.select(F.explode(names).alias("rule"), *keys)


def _rows_with_same(*keys: str) -> Column:
    """How many rows share this row's ``keys``."""
    return F.count(F.lit(1)).over(Window.partitionBy(*keys))


def _known(df: DataFrame, other: DataFrame, key: str, other_key: str, flag: str, spread_by: str = "id") -> DataFrame:
    """``df`` with ``flag``, true where ``other`` holds the row's ``key`` and null elsewhere.

    Many rows may refer to one key, so each key is split over several tasks.
    """
    ids = other.select(F.col(other_key).alias(key)).distinct().withColumn(flag, F.lit(True))
    return salted_join(df, ids, [key], "left", spread_by)


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def rate_integrity(rates: DataFrame) -> DataFrame:
    """``(rule, symbol, date, rows)`` for null keys, over-long symbols, repeated keys, bad rates."""
    bad_rate = ~F.coalesce(usable(F.col("rate")) & (F.abs("rate") != F.lit(float("inf"))), F.lit(False))
    flagged = rates.select(
        "symbol",
        "date",
        F.col("symbol").isNull() | F.col("date").isNull(),
        F.length("symbol") > 10,
        bad_rate,
    ).toDF("symbol", "date", "null_key", "too_long", "bad_rate")
    per_key = flagged.groupBy("symbol", "date").agg(
        F.count(F.lit(1)).alias("all_rows"),
        F.count(F.when(F.col("null_key"), 1)).alias("null_key"),
        F.count(F.when(F.col("too_long"), 1)).alias("too_long"),
        F.count(F.when(F.col("bad_rate"), 1)).alias("bad_rate"),
    )
    rules = F.array(
        F.struct(F.lit("null_key").alias("rule"), F.col("null_key").alias("rows")),
        F.struct(F.lit("too_long").alias("rule"), F.col("too_long").alias("rows")),
        F.struct(
            F.lit("duplicate_key").alias("rule"),
            F.when(F.col("all_rows") > 1, F.col("all_rows")).otherwise(F.lit(0)).alias("rows"),
        ),
        F.struct(F.lit("bad_rate").alias("rule"), F.col("bad_rate").alias("rows")),
    )
    return (
        per_key.select("symbol", "date", F.explode(rules).alias("r"))
        .where(F.col("r.rows") > 0)
        .select(F.col("r.rule").alias("rule"), "symbol", "date", F.col("r.rows").cast("long").alias("rows"))
    )


def investor_integrity(investor: DataFrame) -> DataFrame:
    """``(rule, id)`` for repeated ids, null/repeated/over-long names and reversed times."""
    same_name = Window.partitionBy("full_name")
    counted = investor.select(
        "id", "full_name", "created_at", "updated_at",
        _rows_with_same("id").alias("same_id"),
        (F.min("id").over(same_name) < F.max("id").over(same_name)).alias("other_id"),
    )
    rules = {
        "duplicate_id": F.col("same_id") > 1,
        "null_name": F.col("full_name").isNull(),
        "duplicate_name": F.col("full_name").isNotNull() & F.col("other_id"),
        "too_long": F.length("full_name") > 255,
        "time_order": F.col("updated_at") < F.col("created_at"),
    }
    return _broken(counted, rules, "id").distinct()


def position_integrity(investor: DataFrame, position: DataFrame, fx_position: DataFrame) -> DataFrame:
    """``(rule, position_id)`` for key, reference, domain and symbol rules of lots.

    Positions and FX rows are read once and meet in one grouping by lot id.
    """
    def bad_code(c: str) -> Column:
        return ~F.coalesce(F.col(c).rlike(CURRENCY_CODE), F.lit(False))

    is_fx = F.coalesce(F.col("asset_type") == "FX_SPOT", F.lit(False))
    lots = _known(position, investor, "investor_id", "id", "known").select(
        F.col("id").alias("position_id"),
        "symbol",
        F.lit(1).alias("lot"),
        F.col("known").isNull().alias("orphan"),
        is_fx.alias("is_fx"),
    )
    details = fx_position.select(
        "position_id",
        F.concat("base_currency", F.lit("/"), "quote_currency").alias("symbol"),
        F.lit(1).alias("detail"),
        (bad_code("base_currency") | bad_code("quote_currency")).alias("bad_code"),
    )
    per_id = lots.unionByName(details, allowMissingColumns=True).groupBy("position_id").agg(
        F.count("lot").alias("lots"),
        F.count("detail").alias("details"),
        F.max("orphan").alias("orphan"),
        F.max("is_fx").alias("any_fx"),
        F.min("is_fx").alias("all_fx"),
        F.max("bad_code").alias("bad_code"),
        # Symbols differ if two do, or if only some are null.
        ((F.min("symbol") < F.max("symbol")) | F.count("symbol").between(1, F.count(F.lit(1)) - 1)).alias("differ"),
    )
    has_lot, has_detail = F.col("lots") > 0, F.col("details") > 0
    rules = {
        "duplicate_id": F.col("lots") > 1,
        "orphan_investor": F.col("orphan"),
        "bad_asset_type": ~F.col("all_fx"),
        "missing_fx": F.col("any_fx") & ~has_detail,
        "orphan_fx": has_detail & ~has_lot,
        "duplicate_fx": F.col("details") > 1,
        "bad_currency": F.col("bad_code"),
        "symbol_mismatch": has_lot & has_detail & F.col("differ"),
    }
    return _broken(per_id, rules, "position_id")


def valuation_integrity(
    investor: DataFrame,
    position: DataFrame,
    header: DataFrame,
    position_valuation: DataFrame,
    detail: DataFrame,
) -> DataFrame:
    """``(table_name, rule, id)`` for key and reference rules of stored snapshots.

    Each table's rows are read once for all the rules about them.
    """
    headers = _known(header, investor, "investor_id", "id", "known").select(
        "id",
        "known",
        _rows_with_same("id").alias("same_id"),
        F.when(F.col("investor_id").isNotNull() & F.col("valuation_date").isNotNull(),
               _rows_with_same("investor_id", "valuation_date")).alias("same_snapshot"),
    )
    header_rules = {
        "duplicate_id": F.col("same_id") > 1,
        "orphan_investor": F.col("known").isNull(),
        "duplicate_snapshot": F.col("same_snapshot") > 1,
    }
    lines = _known(position_valuation, header, "portfolio_valuation_id", "id", "has_header")
    lines = _known(lines, position, "position_id", "id", "has_position").select(
        "id",
        F.lit(1).alias("line"),
        F.col("has_header").isNull().alias("no_header"),
        F.col("has_position").isNull().alias("no_position"),
        (_rows_with_same("portfolio_valuation_id", "position_id") > 1).alias("same_line"),
    )
    details = detail.select(F.col("position_valuation_id").alias("id"), F.lit(1).alias("detail"))
    per_id = lines.unionByName(details, allowMissingColumns=True).groupBy("id").agg(
        F.count("line").alias("lines"),
        F.count("detail").alias("details"),
        *[F.max(c).alias(c) for c in ("no_header", "no_position", "same_line")],
    )
    # Rules of lot rows and of their details come from one grouping, named by table and rule.
    line_rules = {
        "position_valuation.duplicate_id": F.col("lines") > 1,
        "position_valuation.orphan_header": F.col("no_header"),
        "position_valuation.orphan_position": F.col("no_position"),
        "position_valuation.duplicate_line": F.col("same_line"),
        "position_valuation.missing_detail": F.col("details") == 0,
        "fx_spot_valuation_detail.duplicate_id": F.col("details") > 1,
        "fx_spot_valuation_detail.orphan_detail": F.col("lines") == 0,
    }
    found = _broken(per_id, line_rules, "id").select(
        F.substring_index("rule", ".", 1).alias("table_name"), F.substring_index("rule", ".", -1).alias("rule"), "id"
    )
    return (
        _broken(headers, header_rules, "id").distinct()
        .select(F.lit("portfolio_valuation").alias("table_name"), "rule", "id")
        .unionByName(found)
    )


def integrity_violations(
    rates: DataFrame,
    investor: DataFrame,
    position: DataFrame,
    fx_position: DataFrame,
    header: DataFrame,
    position_valuation: DataFrame,
    detail: DataFrame,
) -> DataFrame:
    """Every stored row breaking a rule, as ``(table_name, rule, key)`` with a text key."""
    rate_rows = rate_integrity(rates).select(
        F.lit("spot_rates").alias("table_name"),
        "rule",
        F.concat_ws("|", F.coalesce("symbol", F.lit("")), F.coalesce(F.col("date").cast("string"), F.lit(""))).alias("key"),
    )
    inv_rows = investor_integrity(investor).select(
        F.lit("investor").alias("table_name"), "rule", F.col("id").cast("string").alias("key")
    )
    fx_rules = ["orphan_fx", "duplicate_fx", "bad_currency"]
    pos_rows = position_integrity(investor, position, fx_position).select(
        F.when(F.col("rule").isin(fx_rules), F.lit("fx_spot_position"))
        .otherwise(F.lit("investor_position"))
        .alias("table_name"),
        "rule",
        F.col("position_id").cast("string").alias("key"),
    )
    val_rows = valuation_integrity(investor, position, header, position_valuation, detail).select(
        "table_name", "rule", F.col("id").cast("string").alias("key")
    )
    return _union([rate_rows, inv_rows, pos_rows, val_rows])
