"""Classification of raw HTTP responses from the quote provider.

A good body is a JSON object whose ``Realtime Currency Exchange Rate``
object holds the rate as ``5. Exchange Rate``; keys match exactly, case
included.  Rate-limit replies carry ``Note`` and/or ``Information``.  The
quote time is the fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from fxledger.functions.parsing import is_finite, parse_rate, quote_file_name

QUOTE_KEY = "Realtime Currency Exchange Rate"
RATE_KEY = "5. Exchange Rate"
# Outcomes of a response, from the first check that applies.
OUTCOMES = ["http_error", "parse_error", "ok", "api_error", "unexpected"]


def parse_provider_payloads(responses: DataFrame) -> DataFrame:
    """One row per response: outcome, and the quote (ok) or message (api_error).

    The body is parsed once, as a map of its top-level keys to their raw
    values (a nested object stays JSON text); only the small quote object is
    parsed again for its rate.  A body that is not one strict JSON object (text
    after it or single quotes, say) gives a null map, and a quote that is not an
    object has no rate.
    """
    parsed = F.try_parse_json("body")
    alone = F.json_array_length(F.concat(F.lit("["), F.col("body"), F.lit("]"))) == 1
    fields = F.when(parsed.isNotNull() & alone, F.from_json(F.col("body"), MapType(StringType(), StringType())))
    quote_kind = F.schema_of_variant(F.try_variant_get(parsed, f"$['{QUOTE_KEY}']", "variant"))
    typed = responses.select(
        F.col("pair").alias("symbol"), "fetched_at", "http_status", fields.alias("fields"),
        quote_kind.startswith("OBJECT").alias("quote_is_object"),
    )

    def has(k: str) -> Column:
        return F.coalesce(F.map_contains_key("fields", k), F.lit(False))

    quote = F.element_at("fields", F.lit(QUOTE_KEY))
    rate = F.when(F.col("quote_is_object"), parse_rate(F.get_json_object(quote, f"$['{RATE_KEY}']")))
    rate_ok = F.coalesce(rate.isNotNull() & is_finite(rate), F.lit(False))
    outcome = (
        F.when(F.col("http_status") != 200, F.lit("http_error"))
        .when(F.col("fields").isNull(), F.lit("parse_error"))
        .when(has(QUOTE_KEY) & ~rate_ok, F.lit("parse_error"))
        .when(has(QUOTE_KEY), F.lit("ok"))
        .when(has("Note") | has("Information"), F.lit("api_error"))
        .otherwise(F.lit("unexpected"))
    )
    message = F.when(has("Note"), F.element_at("fields", F.lit("Note"))).otherwise(
        F.element_at("fields", F.lit("Information"))
    )
    classified = typed.select(
        "symbol", "fetched_at", outcome.alias("outcome"), rate.alias("_rate"), message.alias("_message")
    )
    is_ok = F.col("outcome") == "ok"
    return classified.select(
        "symbol",
        "fetched_at",
        "outcome",
        F.when(is_ok, F.col("fetched_at")).alias("date"),
        F.when(is_ok, F.col("_rate")).alias("rate"),
        F.when(F.col("outcome") == "api_error", F.col("_message")).alias("message"),
    )


def provider_quotes(responses: DataFrame) -> DataFrame:
    """Usable responses as raw quote records named the way the feed names files."""
    parsed = parse_provider_payloads(responses).where(F.col("outcome") == "ok")
    return parsed.select(
        quote_file_name(F.col("symbol"), F.col("date")).alias("file_name"),
        "symbol",
        "date",
        "rate",
    )


def response_outcome_counts(parsed: DataFrame) -> DataFrame:
    """Responses per ``(symbol, outcome)`` and the latest fetch time of each."""
    return parsed.groupBy("symbol", "outcome").agg(
        F.count(F.lit(1)).alias("responses"), F.max("fetched_at").alias("last_fetched_at")
    )
