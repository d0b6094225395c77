"""Provider responses: every outcome branch, with made-up bodies."""

from __future__ import annotations

from fxledger.operators.provider import parse_provider_payloads, provider_quotes

GOOD = '{"Realtime Currency Exchange Rate": {"1. Base": "EUR", "5. Exchange Rate": "1.10250000"}}'
CASES = [
    ("EUR/USD", 200, GOOD, "ok", 1.1025, None),
    ("EUR/USD", 200, '{"Realtime Currency Exchange Rate": {"5. Exchange Rate": 1.5}}', "ok", 1.5, None),
    ("EUR/USD", 200, '{"Note": "limit", "Information": "info"}', "api_error", None, "limit"),
    ("EUR/USD", 200, '{"Information": "info"}', "api_error", None, "info"),
    ("EUR/USD", 200, '{"other": 1}', "unexpected", None, None),
    ("EUR/USD", 200, '{"realtime currency exchange rate": {"5. Exchange Rate": "1.1"}}', "unexpected", None, None),
    ("EUR/USD", 200, "not json", "parse_error", None, None),
    ("EUR/USD", 200, '{"Realtime Currency Exchange Rate": {"5. Exchange Rate": "N/A"}}', "parse_error", None, None),
    ("EUR/USD", 200, '{"Realtime Currency Exchange Rate": {}}', "parse_error", None, None),
    ("EUR/USD", 200, '{"Realtime Currency Exchange Rate": {"5. Exchange Rate": "1.1"', "parse_error", None, None),
    ("EUR/USD", 200, "", "parse_error", None, None),
    ("EUR/USD", 200, None, "parse_error", None, None),
    ("EUR/USD", 200, "[1, 2]", "parse_error", None, None),
    ("EUR/USD", 503, GOOD, "http_error", None, None),
    ("eur/usd", 200, GOOD, "ok", 1.1025, None),
]


def test_outcomes(spark):
    rows = [(p, "2024-01-10 09:00:00.000001", s, b) for p, s, b, *_ in CASES]
    df = spark.createDataFrame(rows, "pair string, fetched_at string, http_status int, body string").selectExpr(
        "pair", "cast(fetched_at as timestamp_ntz) as fetched_at", "http_status", "body"
    )
    got = [(r.outcome, r.rate, r.message, r.date is not None) for r in parse_provider_payloads(df).collect()]
    assert got == [(o, rate, msg, o == "ok") for *_, o, rate, msg in CASES]
    names = sorted(r.file_name for r in provider_quotes(df).collect())
    assert names == ["EUR_USD_20240110090000000001.json"] * 2 + ["eur_usd_20240110090000000001.json"]


def python_outcome(status, body):
    """The classification rules written directly with Python's json module."""
    import json
    import math

    if status != 200:
        return "http_error", None, None
    try:
        obj = json.loads(body) if body is not None else None
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return "parse_error", None, None
    if "Realtime Currency Exchange Rate" in obj:
        inner = obj["Realtime Currency Exchange Rate"]
        value = inner.get("5. Exchange Rate") if isinstance(inner, dict) else None
        rate = None
        if isinstance(value, str):
            try:
                rate = float(value)
            except ValueError:
                rate = None
        elif isinstance(value, (int, float)) and not isinstance(value, bool):
            rate = float(value)
        if rate is None or not math.isfinite(rate):
            return "parse_error", None, None
        return "ok", rate, None
    if "Note" in obj or "Information" in obj:
        message = obj["Note"] if "Note" in obj else obj["Information"]
        return "api_error", None, message if isinstance(message, str) or message is None else json.dumps(message)
    return "unexpected", None, None


def test_outcomes_match_python_rules_on_sample_tables(spark):
    import pyarrow.parquet as pq

    from tests.conftest import table_dirs

    for d in table_dirs():
        rows = pq.read_table(f"{d}/provider_responses.parquet").to_pylist()
        expected = sorted(
            (r["pair"], r["fetched_at"], *python_outcome(r["http_status"], r["body"])) for r in rows
        )
        df = spark.read.parquet(f"{d}/provider_responses.parquet")
        got = sorted((r.symbol, r.fetched_at, r.outcome, r.rate, r.message) for r in parse_provider_payloads(df).collect())
        assert got == expected
