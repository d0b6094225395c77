"""URL filters: rules for hosts and paths, and a learned verdict where no rule fits.

Gradient-boosted trees learn from URLs with a known verdict what the others
look like, from lexical features alone: no page is fetched or read.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxledger.llm.common import stored
from fxledger.session import bounded_broadcast

ALLOW, BLOCK = "allow", "block"

# At most about so many labelled URLs are fitted; every URL is judged.
SAMPLE_ROWS = 20_000
TREES = 12
DEPTH = 4


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, and paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for null or without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits; null where none does."""
    text = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        text, verdict = (F.when(fits, new).otherwise(old)
                         for new, old in ((rule.text, text), (rule.verdict, verdict)))
    return text, verdict


def _count(text: Column, mark: str) -> Column:
    return F.length(text) - F.length(F.translate(text, mark, ""))


def entropy(text: Column) -> Column:
    """Entropy of a text's characters, in bits; 0 for an empty text."""
    size = F.greatest(F.length(text), F.lit(1))
    share = lambda c: (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / size
    kinds = F.array_distinct(F.filter(F.split(text, ""), lambda c: c != ""))
    return F.aggregate(F.transform(kinds, lambda c: -share(c) * F.log2(share(c))),
                       F.lit(0.0), lambda a, b: a + b)


def lexical_features() -> dict[str, Column]:
    """Features from the columns ``url``, ``host`` and ``path``."""
    url, host, path = F.coalesce("url", F.lit("")), F.col("host"), F.col("path")
    size = F.greatest(F.length(url), F.lit(1))
    return {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "host_parts": F.size(F.split(host, r"\.")),
        "depth": _count(path, "/"),
        "digits": _count(url, "0123456789") / size,
        "hyphens": _count(host, "-"),
        "parameters": _count(F.regexp_extract(url, r"\?([^#]*)", 1), "="),
        "host_entropy": entropy(host),
        "path_entropy": entropy(path),
        "secure": url.startswith("https:").cast("int"),
    }


def with_features(urls: DataFrame) -> DataFrame:
    """Add ``features`` to rows with ``url``, ``host`` and ``path``.

    Besides the lexical features they hold statistics of the host's suffix (its
    last part) over all of ``urls``: its share of the rows and of the hosts'
    length.
    """
    names = lexical_features()
    urls = urls.withColumn("suffix", F.substring_index("host", ".", -1)).withColumns(
        {k: v.cast("double") for k, v in names.items()})
    suffixes = stored(urls.groupBy("suffix").agg(
        F.log(F.count("*").cast("double")).alias("suffix_rows"),
        F.avg("host_length").alias("suffix_host_length"),
        F.avg("digits").alias("suffix_digits")))
    vector = VectorAssembler(
        inputCols=[*names, "suffix_rows", "suffix_host_length", "suffix_digits"], outputCol="features")
    joined = urls.join(bounded_broadcast(suffixes), "suffix")
    return vector.transform(joined).drop(*vector.getInputCols(), "suffix")


def fit(labelled: DataFrame, rows: int = SAMPLE_ROWS) -> GBTClassificationModel | None:
    """Learn from ``features`` and ``verdict``; nothing can be learned unless both verdicts occur.

    If there are more than ``rows`` labelled URLs, a sample of about that size
    is fitted, chosen by a hash of the URL.
    """
    found = {r["verdict"]: r["count"] for r in labelled.groupBy("verdict").count().collect()}
    if not {ALLOW, BLOCK} <= found.keys():
        return None
    share = min(1.0, rows / sum(found.values()))
    picked = labelled.where(F.pmod(F.xxhash64("url"), F.lit(1 << 20)) < share * (1 << 20))
    picked = stored(picked.select("features", (F.col("verdict") == BLOCK).cast("double").alias("label"))
                    .repartition(4))
    return GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1).fit(picked)


def judge(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """A verdict for every row of ``pages``: ``page_id``, ``url``, ``host``, ``path``, ``rule``, ``verdict``, ``score``.

    ``verdict`` is the fitting rule's, else the trees', which learn from the
    URLs that rules decide. ``score`` is the trees' probability of ``block``.
    Where they cannot learn, it is null and URLs without a rule are allowed.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    urls = with_features(urls.withColumns({"rule": rule, "verdict": verdict}))
    model = fit(urls.where("verdict is not null"))
    if model is None:
        scored = urls.withColumn("score", F.lit(None).cast("double"))
    else:
        scored = model.transform(urls).withColumn("score", F.get(vector_to_array("probability"), F.lit(1)))
    learned = F.when(F.col("score") > 0.5, BLOCK).otherwise(ALLOW)
    return scored.select("page_id", "url", "host", "path", "rule",
                         F.coalesce("verdict", learned).alias("verdict"), "score")
