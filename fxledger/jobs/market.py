"""Jobs over market data: stored rates, landed quotes and provider responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxledger.jobs import defaults as D
from fxledger.jobs.common import Tables
from fxledger.operators import provider as P
from fxledger.operators import quotes as Q
from fxledger.operators import rates as R


def latest_rates(spark: SparkSession, tables_dir: str, as_of=D.VALUATION_TIME) -> DataFrame:
    """Newest usable stored quote of every symbol at ``as_of``."""
    return R.latest_rates(Tables(spark, tables_dir).spot_rates, as_of)


def stale_rates(
    spark: SparkSession, tables_dir: str, as_of=D.VALUATION_TIME, max_age_hours=D.MAX_AGE_HOURS
) -> DataFrame:
    """Symbols whose newest usable quote is older than the age limit at ``as_of``."""
    latest = R.latest_rates(Tables(spark, tables_dir).spot_rates, as_of)
    return R.stale_rates(latest, as_of, max_age_hours)


def usd_conversion_rates(spark: SparkSession, tables_dir: str, as_of=D.VALUATION_TIME) -> DataFrame:
    """Dollar rate of every currency with a direct or inverse dollar quote."""
    latest = R.latest_rates(Tables(spark, tables_dir).spot_rates, as_of)
    return R.usd_conversion_rates(latest)


def supported_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stored symbols with their currencies."""
    return R.supported_pairs(Tables(spark, tables_dir).spot_rates)


def recent_rates(spark: SparkSession, tables_dir: str, n=D.RECENT_QUOTES) -> DataFrame:
    """The ``n`` newest stored quotes of every symbol."""
    return R.recent_rates(Tables(spark, tables_dir).spot_rates, n)


def quote_calendar(
    spark: SparkSession, tables_dir: str, since=D.CALENDAR_SINCE, until=D.CALENDAR_UNTIL
) -> DataFrame:
    """Expected 09:00 weekday quote slots of every stored symbol."""
    return R.quote_calendar(Tables(spark, tables_dir).spot_rates, since, until)


def quote_gaps(
    spark: SparkSession, tables_dir: str, since=D.CALENDAR_SINCE, until=D.CALENDAR_UNTIL
) -> DataFrame:
    """Expected weekdays without any usable quote of a stored symbol."""
    return R.quote_gaps(Tables(spark, tables_dir).spot_rates, since, until)


def compound_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate paths built from daily returns, starting at the seed rates."""
    seed = spark.createDataFrame(list(D.SEED_RATES.items()), "symbol string, base_rate double")
    return R.compound_returns(Tables(spark, tables_dir).daily_returns, seed)


def daily_closing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last usable quote of each symbol on each UTC day."""
    return R.daily_closing_rates(Tables(spark, tables_dir).spot_rates)


def rate_history_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History length, first/last quote and usable rate range per symbol."""
    return R.rate_history_stats(Tables(spark, tables_dir).spot_rates)


def approx_daily_median_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median usable rate per symbol and day."""
    return R.approx_daily_median_rates(Tables(spark, tables_dir).spot_rates)


def high_water_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File-name key and newest stored stamp of every symbol."""
    return Q.high_water_marks(Tables(spark, tables_dir).spot_rates)


def unprocessed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed file names an incremental load must still read."""
    t = Tables(spark, tables_dir)
    return Q.unprocessed_files(t.raw_quotes, Q.high_water_marks(t.spot_rates))


def normalize_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed raw quotes, each labelled valid or with its reject reason."""
    raw = Tables(spark, tables_dir).raw_quotes
    return Q.normalize_quotes(raw.select("file_name", "symbol", "date", "rate"))


def dedupe_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid raw quotes, one per symbol and time, greatest rate kept."""
    raw = Tables(spark, tables_dir).raw_quotes
    return Q.dedupe_quotes(Q.valid_quotes(Q.normalize_quotes(raw)))


def new_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated raw quotes whose symbol and time are not stored yet."""
    t = Tables(spark, tables_dir)
    batch = Q.dedupe_quotes(Q.valid_quotes(Q.normalize_quotes(t.raw_quotes)))
    return Q.new_quotes(batch, t.spot_rates)


def file_name_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records whose file name does not match their symbol and time."""
    return Q.file_name_mismatches(Tables(spark, tables_dir).raw_quotes)


def quote_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, how many valid quotes landed late and the worst delay."""
    return Q.quote_lateness(Tables(spark, tables_dir).raw_quotes)


def quote_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected raw rows per reason and symbol."""
    return Q.quote_reject_summary(Q.normalize_quotes(Tables(spark, tables_dir).raw_quotes))


def ignored_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rates that lost to a stored or greater rate of the same key."""
    t = Tables(spark, tables_dir)
    return Q.ignored_corrections(Q.valid_quotes(Q.normalize_quotes(t.raw_quotes)), t.spot_rates)


def parse_provider_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome, and quote or message, of every provider response."""
    return P.parse_provider_payloads(Tables(spark, tables_dir).provider_responses)


def daily_rate_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-on-day change of every symbol's closing quote."""
    return R.daily_rate_moves(Tables(spark, tables_dir).spot_rates)


def implausible_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored and new quotes that are far from the symbol's usual rate of the month."""
    return Q.implausible_quotes(Tables(spark, tables_dir).spot_rates, new_quotes(spark, tables_dir))
