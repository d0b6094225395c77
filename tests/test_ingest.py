"""Quote loading: validation reasons, first write wins, reruns and empty input add nothing."""

from __future__ import annotations

import json
import os
import re
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from fxledger.operators import quotes as Q
from fxledger.plans import ingest
from fxledger.sources import raw_files
from fxledger.sources.store import TableStore
from tests.conftest import table_dirs

# Made-up landed records, clean and dirty.
RAW = [
    ("EUR_USD_20240110090000000000.json", "EUR/USD", "2024-01-10 09:00:00", "1.1025", None),
    ("EUR_USD_20240110090000000000.json", "EUR/USD", "2024-01-10 09:00:00", "1.1025", None),
    ("EUR_USD_20240110090000000001.json", "EUR/USD", "2024-01-10 09:00:00", "1.2", None),
    ("a.json", "EUR/USD", "2024-01-10T10:00:00.123456", " 1.5e0 ", None),
    ("b.json", " EUR/USD ", "2024-01-10 09:00:00", "1.1", None),
    ("c.json", None, "2024-01-10 09:00:00", "1.1", "missing_symbol"),
    ("d.json", "GBP/USD", "2024-13-45 25:61:00", "1.3", "bad_date"),
    ("e.json", "GBP/USD", "10/01/2024 09:00", "1.3", "bad_date"),
    ("f.json", "GBP/USD", None, "1.3", "bad_date"),
    ("g.json", "GBP/USD", "2024-01-10 09:00:00", "1,3", "bad_rate"),
    ("h.json", "GBP/USD", "2024-01-10 09:00:00", "NaN", "bad_rate"),
    ("i.json", "GBP/USD", "2024-01-10 09:00:00", "Infinity", "bad_rate"),
    ("j.json", "GBP/USD", "2024-01-10 09:00:00", "1e400", "bad_rate"),
    ("q.json", "GBP/USD", "2024-01-10 09:00:00", " -inf ", "bad_rate"),
    ("k.json", "GBP/USD", "2024-01-10 09:00:00", "", "bad_rate"),
    ("l.json", "GBP/USD", "2024-01-10 09:00:00", "1.5d", "bad_rate"),
    ("m.json", "GBP/USD", "2024-01-10 09:00:00", "0", "non_positive_rate"),
    ("n.json", "GBP/USD", "2024-01-10 09:00:00", "-1.2", "non_positive_rate"),
    ("o.json", "GBP/USD", "2024-02-30 09:00:00", "1.3", "bad_date"),
    ("p.json", "USD/JPY", "2023-01-02 09:00:00", "130.5", None),
]
STORED = [("EUR/USD", "2024-01-10 10:00:00.123456", 1.4), ("USD/JPY", "2024-01-09 09:00:00", None)]


def raw_df(spark):
    return spark.createDataFrame([r[:4] for r in RAW], "file_name string, symbol string, date string, rate string")


def test_reject_reasons(spark):
    rows = Q.normalize_quotes(raw_df(spark)).collect()
    assert [r.reject_reason for r in rows] == [r[4] for r in RAW]
    words = {r.file_name: r.rate for r in rows if r.file_name in ("h.json", "i.json", "j.json", "q.json", "l.json")}
    assert str(words["h.json"]) == "nan" and words["i.json"] == float("inf") and words["j.json"] == float("inf")
    assert words["q.json"] == float("-inf") and words["l.json"] is None


def _store(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = TableStore(spark, root)
    stored = spark.createDataFrame(STORED, "symbol string, date string, rate double").select(
        "symbol", F.col("date").cast("timestamp_ntz").alias("date"), "rate"
    )
    store.write_load(stored, "spot_rates", "seed")
    return store


def test_load_is_idempotent(spark):
    store = _store(spark)
    first = ingest.load_quotes(raw_df(spark), store, "one")
    rows = {(r.symbol, r.date.isoformat(sep=" "), r.rate) for r in first.inserted.collect()}
    # The greatest rate wins in the batch; the stored key 10:00:00.123456 blocks the T-form quote.
    assert rows == {
        ("EUR/USD", "2024-01-10 09:00:00", 1.2),
        (" EUR/USD ", "2024-01-10 09:00:00", 1.1),
        ("USD/JPY", "2023-01-02 09:00:00", 130.5),
    }
    assert first.count == 3
    assert first.rejected.count() == sum(1 for r in RAW if r[4])
    again = ingest.load_quotes(raw_df(spark), store, "two")
    assert again.count == 0
    retry = ingest.load_quotes(raw_df(spark), store, "one")
    assert retry.count == 3
    assert store.read("spot_rates").count() == len(STORED) + 3
    empty = ingest.load_quotes(raw_df(spark).where("false"), store, "three")
    assert empty.count == 0


def test_load_is_compared_with_stored_quotes_of_its_days(spark, monkeypatch):
    """Other days of the same month are left out, and the text of valid quotes is not kept."""
    compared = []
    real = Q.new_quotes

    def new_quotes(batch, stored):
        compared.extend(str(r.date) for r in stored.collect())
        return real(batch, stored)

    monkeypatch.setattr(Q, "new_quotes", new_quotes)
    store = _store(spark)
    # Made-up quotes: one is stored already, the others are new on a stored day and on a new one.
    times = ["2024-01-10 10:00:00.123456", "2024-01-10 23:59:59.999999", "2024-01-11 00:00:00"]
    rows = [("f", "EUR/USD", t, "1.5") for t in times]
    raw = spark.createDataFrame(rows, "file_name string, symbol string, date string, rate string")
    report = ingest.load_quotes(raw, store, "one")
    assert {str(r.date) for r in report.inserted.collect()} == set(times[1:])
    assert compared == times[:1]

    kept = ingest.without_valid_text(Q.typed_quotes(raw_df(spark))).collect()
    text = [(r.file_name, r.raw_date, r.raw_rate) for r in kept]
    assert text == [(r[0], r[2], r[3]) if r[4] else (None, None, None) for r in RAW]


def test_landed_files_round_trip(spark):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, symbol, date, rate, _ in RAW:
        rec = {k: v for k, v in (("symbol", symbol), ("date", date), ("rate", rate)) if v is not None}
        with open(os.path.join(landing, name), "a", encoding="utf-8") as fh:
            fh.write(json.dumps(rec) + "\n")
    with open(os.path.join(landing, "ignored.txt"), "w") as fh:
        fh.write('{"symbol": "X/Y", "date": "2024-01-01 00:00:00", "rate": "1"}\n')
    got = sorted(tuple(r) for r in raw_files.read_raw_quotes(spark, landing).collect())
    expected = sorted(tuple(r[:4]) for r in RAW)
    assert [tuple("" if v is None else v for v in r) for r in got] == [
        tuple("" if v is None else v for v in r) for r in expected
    ]
    empty = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert raw_files.read_raw_quotes(spark, empty).count() == 0


def test_write_raw_quotes_keeps_microseconds(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/q"
    quotes = spark.createDataFrame(
        [("EUR/USD", "2024-01-10 09:00:00.000001", 1.1025), ("USD/JPY", "2024-01-10 09:00:00", None)],
        "symbol string, date string, rate double",
    ).select("symbol", F.col("date").cast("timestamp_ntz").alias("date"), "rate")
    raw_files.write_raw_quotes(quotes, out)
    raw_files.write_raw_quotes(quotes, out)
    back = Counter(tuple(r) for r in raw_files.read_landed_quotes(spark, out).collect())
    written = Counter(tuple(r) for r in quotes.collect())
    assert back == written + written


def test_incremental_load_skips_old_files(spark):
    store = _store(spark)
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = {
        "EUR_USD_20240110100000123000.json": {"symbol": "EUR/USD", "date": "2024-01-10 11:00:00", "rate": "1.3"},
        "EUR_USD_20240110095959000000.json": {"symbol": "EUR/USD", "date": "2024-01-10 11:30:00", "rate": "1.3"},
        "GBP_USD_20240101000000000000.json": {"symbol": "GBP/USD", "date": "2024-01-01 00:00:00", "rate": "1.25"},
        "manual.json": {"symbol": "EUR/USD", "date": "2024-01-01 00:00:00", "rate": "1.0"},
    }
    for name, rec in files.items():
        with open(os.path.join(landing, name), "w") as fh:
            fh.write(json.dumps(rec) + "\n")
    report = ingest.ingest_new_files(spark, landing, store, "inc")
    got = {(r.symbol, r.date.isoformat(sep=" ")) for r in report.inserted.collect()}
    assert got == {("EUR/USD", "2024-01-10 11:00:00"), ("GBP/USD", "2024-01-01 00:00:00"), ("EUR/USD", "2024-01-01 00:00:00")}


def python_normalize(row):
    """The quote rules written directly with Python's datetime and float."""
    import math
    import re
    from datetime import datetime

    date = None
    text = row["date"]
    if text is not None and re.fullmatch(r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?", text):
        try:
            date = datetime.fromisoformat(text.replace("T", " "))
        except ValueError:
            date = None
    rate = None
    if row["rate"] is not None:
        try:
            rate = float(row["rate"].strip())
        except ValueError:
            rate = None
    if row["symbol"] is None:
        reason = "missing_symbol"
    elif date is None:
        reason = "bad_date"
    elif rate is None or math.isnan(rate) or math.isinf(rate):
        reason = "bad_rate"
    elif rate <= 0:
        reason = "non_positive_rate"
    else:
        reason = None
    return row["file_name"], row["symbol"], date, "NaN" if rate is not None and math.isnan(rate) else rate, reason


def test_normalize_matches_python_rules_on_sample_tables(spark):
    import pyarrow.parquet as pq

    from tests.conftest import table_dirs

    for d in table_dirs():
        rows = pq.read_table(f"{d}/raw_quotes.parquet").to_pylist()
        expected = sorted((python_normalize(r) for r in rows), key=repr)
        got = Q.normalize_quotes(spark.read.parquet(f"{d}/raw_quotes.parquet").drop("landed_at")).collect()
        got = sorted(
            ((r.file_name, r.symbol, r.date, "NaN" if r.rate is not None and r.rate != r.rate else r.rate, r.reject_reason) for r in got),
            key=repr,
        )
        assert got == expected


def test_numbers_are_read_as_the_text_written(spark):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(landing, "EUR_USD_20240110090000000000.json"), "w") as fh:
        fh.write('{"symbol": "EUR/USD", "date": "2024-01-10 09:00:00", "rate": 1.10250}\n')
        fh.write('{"symbol": "EUR/USD", "rate": "1e-3"}\n')
        fh.write('not json at all\n')
    rows = [tuple(r) for r in raw_files.read_raw_quotes(spark, landing).collect()]
    name = "EUR_USD_20240110090000000000.json"
    assert sorted(rows, key=repr) == sorted(
        [
            (name, "EUR/USD", "2024-01-10 09:00:00", "1.10250"),
            (name, "EUR/USD", None, "1e-3"),
            (name, None, None, None),
        ],
        key=repr,
    )


def test_history_is_stored_and_read_by_month(spark, tmp_path):
    """Made-up quotes in two loads: a load reads its own months only, and merging leaves a file a month."""

    def raw(*times: str):
        return spark.createDataFrame(
            [(f"f{i}", "EUR/USD", t, "1.5") for i, t in enumerate(times)],
            "file_name string, symbol string, date string, rate string")

    store = TableStore(spark, str(tmp_path), base=table_dirs()[0])
    old = ["1999-12-31 23:59:59.999999", "2000-01-01 00:00:00", "9999-12-31 12:00:00"]
    before = store.read("spot_rates").count()
    for i in range(3):
        assert ingest.load_quotes(raw(*old, f"2000-01-0{i + 2} 00:00:00"), store, f"load-{i}").count == (4 if i == 0 else 1)
    december = store.read("spot_rates", months=["1999-12"])
    assert [str(r.date) for r in december.collect()] == [old[0]]
    plan = december._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*month#\d+ = 1999-12", plan)
    rows = sorted(map(tuple, store.read("spot_rates").collect()), key=str)
    ingest.merge_loads(store)
    assert sorted(map(tuple, store.read("spot_rates").collect()), key=str) == rows and len(rows) == before + 6
    files = store.appended("spot_rates").inputFiles()
    assert len(files) == len({f.split("month=")[1][:7] for f in files})
    assert ingest.load_quotes(raw(*old, "2000-02-01 00:00:00"), store, "later").count == 1


def test_merged_files_read_like_the_landed_ones(spark, tmp_path):
    """A few files hold the records of many, names and skipping included."""
    names = [f"EUR_USD_202401{day:02d}{hour:02d}0000000000.json" for day in range(1, 6) for hour in range(24)]
    # Made-up records; one name is not the feed's, and one is no quote file.
    rows = [(n, "EUR/USD", f"2024-01-{n[14:16]} {n[16:18]}:00:00", "1.1") for n in [*names, names[0], "manual.json"]]
    rows.append(("EUR_USD_20240106000000000000.json", None, None, None))
    raw = spark.createDataFrame([*rows, ("notes.txt", "EUR/USD", None, "1")], "file_name string, symbol string, date string, rate string")
    folder = str(tmp_path / "landing")
    raw_files.merge_quote_files(raw, folder, rows_per_folder=24)
    found = raw_files.read_raw_quotes(spark, folder)
    assert sorted(map(str, found.collect())) == sorted(map(str, raw.where("file_name != 'notes.txt'").collect()))
    assert len(found.inputFiles()) < 20

    mark = {"EUR_USD": "20240104120000000"}
    skipped = list((tmp_path / "landing").glob("merged=EUR_USD_2024010[1-3]/*.json"))
    assert len(skipped) >= 3
    for path in skipped:
        # Not JSON any more: a reader that opens it finds a record without a name.
        path.write_text("made up for the test\n" * 5)
        (path.parent / f".{path.name}.crc").unlink(missing_ok=True)
    new = raw_files.read_raw_quotes(spark, folder, lambda name: Q.is_unprocessed(name, mark))
    assert sorted(r.file_name for r in new.collect()) == [*names[84:], "EUR_USD_20240106000000000000.json", "manual.json"]


def test_merged_files_do_not_grow_with_the_days(spark, tmp_path):
    """Days with few records share a folder, which is read if any of them is wanted."""
    # Made-up records: two a day for each of two keys.
    names = [f"{key}_202401{day:02d}{hour}0000000000.json" for key in ("EUR_USD", "USD_JPY") for day in range(1, 31) for hour in (10, 20)]
    raw = spark.createDataFrame([(n, "X", "d", "1") for n in names], "file_name string, symbol string, date string, rate string")
    raw_files.merge_quote_files(raw, str(tmp_path / "one"))
    assert sorted(p.name for p in (tmp_path / "one").glob("merged=*")) == ["merged=EUR_USD_20240130", "merged=USD_JPY_20240130"]

    raw_files.merge_quote_files(raw, str(tmp_path / "more"), rows_per_folder=20)
    assert sorted(p.name for p in (tmp_path / "more").glob("merged=EUR*")) == [f"merged=EUR_USD_202401{d}" for d in (10, 20, 30)]
    marks = {"EUR_USD": "20240115120000000", "USD_JPY": "20240130200000000"}
    found = raw_files.read_raw_quotes(spark, str(tmp_path / "more"), lambda name: Q.is_unprocessed(name, marks))
    assert sorted(r.file_name for r in found.collect()) == [*names[29:60], names[-1]]


def _merged_landing(spark, folder) -> str:
    raw_files.merge_quote_files(raw_df(spark), str(folder))
    return str(folder)


def test_ingest_of_merged_files(spark, tmp_path):
    """Merged files load like the table of the same records, rejects and their names included."""
    landing, table = _store(spark), _store(spark)
    got = ingest.ingest_quotes(spark, _merged_landing(spark, tmp_path / "landing"), landing, "one")
    want = ingest.load_quotes(raw_df(spark), table, "one")
    assert got.count == want.count > 0
    assert sorted(map(str, got.inserted.collect())) == sorted(map(str, want.inserted.collect()))
    assert sorted(map(str, got.rejected.collect())) == sorted(map(str, want.rejected.collect()))


def test_incremental_load_of_merged_files(spark, tmp_path):
    """Records whose own file names lie before the mark are skipped within a merged file too."""
    rows = [  # Made-up records: the mark of EUR/USD is 2024-01-10 10:00:00.123.
        ("EUR_USD_20240110100000123000.json", "EUR/USD", "2024-01-10 11:00:00", "1.3"),
        ("EUR_USD_20240110095959000000.json", "EUR/USD", "2024-01-10 11:30:00", "1.3"),
        ("EUR_USD_20240109095959000000.json", "EUR/USD", "2024-01-10 11:45:00", "1.3"),
        ("manual.json", "EUR/USD", "2024-01-01 00:00:00", "1.0"),
    ]
    raw_files.merge_quote_files(
        spark.createDataFrame(rows, "file_name string, symbol string, date string, rate string"), str(tmp_path))
    report = ingest.ingest_new_files(spark, str(tmp_path), _store(spark), "inc")
    assert {str(r.date) for r in report.inserted.collect()} == {"2024-01-10 11:00:00", "2024-01-01 00:00:00"}


def test_incremental_load_opens_few_merged_files(spark, tmp_path):
    """Quotes of many days lie in one merged folder, and only those from the mark on are loaded."""
    # Made-up records, one a day: the mark of EUR/USD is 2024-01-10 10:00:00.123.
    days = [f"{day:02d}" for day in range(1, 29)]
    rows = [(f"EUR_USD_202401{d}120000000000.json", "EUR/USD", f"2024-01-{d} 12:00:00", "1.2") for d in days]
    raw_files.merge_quote_files(
        spark.createDataFrame(rows, "file_name string, symbol string, date string, rate string"), str(tmp_path))
    assert len(list(tmp_path.glob("merged=*"))) == 1
    report = ingest.ingest_new_files(spark, str(tmp_path), _store(spark), "inc")
    assert sorted(str(r.date) for r in report.inserted.collect()) == [f"2024-01-{d} 12:00:00" for d in days[9:]]
