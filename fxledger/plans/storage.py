"""Storing valuation runs so that readers never see half a snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.operators.skew import salted_join
from fxledger.session import materialize
from fxledger.sources.store import LOAD_ID, TableStore

HEADERS = "portfolio_valuation"


def next_load(store: TableStore) -> str:
    """The load id that comes after all loads whose headers are stored.

    A run that breaks off leaves no headers, so the next run gets the same id and
    replaces what was left. The id names the folder of the headers: should that
    table be rewritten, its loads are counted anew under other ids.
    """
    folder = store.path(HEADERS).rsplit("/", 1)[-1]
    finished = store.appended(HEADERS).select(LOAD_ID).where(F.col(LOAD_ID).startswith(folder)).distinct().count()
    return f"{folder}-{finished:08d}"


def save_valuation(header: DataFrame, rows: DataFrame, details: DataFrame, store: TableStore) -> DataFrame:
    """Append a valuation run: FX details, then lot rows, then headers; return the headers stored.

    Readers reach lots through headers, and a header is written only after all
    of its lines, so no reader sees part of a snapshot. An investor has one
    snapshot for each valuation time, and it stays as it was stored: where there is
    one, whatever run wrote it, the new header and its lines are dropped. What a
    run that broke off has left is replaced by the next run. One run at a time may
    store valuations.
    """
    snapshot = ["investor_id", "valuation_date"]
    load_id = next_load(store)
    header = materialize(header)
    moment = F.unix_micros("valuation_date")
    first, last = header.agg(F.min(moment), F.max(moment)).first()
    if first is None:
        return header
    earlier = store.read(HEADERS).where(
        F.col("valuation_date").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last))))
    header = materialize(header.join(earlier.select(*snapshot), snapshot, "left_anti"))
    stored = header.select(F.col("id").alias("portfolio_valuation_id"))
    # One snapshot may hold a large share of all lots.
    rows = materialize(salted_join(rows, stored, ["portfolio_valuation_id"], "left_semi", spread_by="position_id"))
    lines = rows.select(F.col("id").alias("position_valuation_id"))
    store.write_load(details.join(lines, "position_valuation_id", "left_semi"), "fx_spot_valuation_detail", load_id)
    store.write_load(rows, "position_valuation", load_id)
    store.write_load(header, HEADERS, load_id)
    return store.load(HEADERS, load_id)
