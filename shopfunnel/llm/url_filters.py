"""Allow and block verdicts on URLs from host and path rules.

A blocked Bloom filter of the listed URLs answers for most of the addresses that a
URL could be listed under; only possible hits reach the exact join with the rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfunnel.sources.tables import table_path

#: Rules of the site list: verdict, host, path.
SITE_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
#: 64-bit words of the filter, 16 bytes each when broadcast; one word holds all bits of a rule.
FILTER_WORDS = 1 << 16
UNLISTED = "allow"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """From the first ``://`` up to a slash, question mark, hash or the end, with A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules as a table of ``verdict, host, path``."""
    rows = [F.struct(*(F.lit(v).alias(n) for n, v in zip(("verdict", "host", "path"), rule, strict=True))) for rule in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _word(rule: Column) -> Column:
    return F.pmod(F.xxhash64(rule), F.lit(FILTER_WORDS))


def _bits(rule: Column) -> Column:
    """Four of a word's 64 bits."""
    spread = F.xxhash64(rule, F.lit(1))
    joined = F.lit(0).cast("long")
    for k in range(4):
        place = F.shiftrightunsigned(spread, 6 * k).bitwiseAND(F.lit(63)).cast("int")
        joined = joined.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return joined


def judge_urls(pages: DataFrame, rules: DataFrame, url_column: str = "url") -> DataFrame:
    """``pages`` with the columns ``host``, ``path``, ``rule`` and ``verdict`` (those names are replaced).

    A rule fits its host and all subdomains when the URL's path starts with the
    rule's.  The longest fitting rule decides; of rules equally long the first in
    text order; of one rule listed twice "block" wins.  URLs without a fitting rule,
    null ones and ones without ``://`` have a null rule and are allowed.  The rules'
    hosts are lower case; rules with a null field are ignored.
    """
    rules = rules.dropna().groupBy(F.concat("host", "path").alias("rule"), "host", "path").agg(F.max("verdict").alias("verdict"))
    lengths = [r[0] for r in rules.select(F.length("path")).distinct().collect()]
    words = rules.groupBy(_word(F.col("rule")).alias("word")).agg(F.bit_or(_bits(F.col("rule"))).alias("bits"))

    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    placed = pages.select(*kept, host_of(F.col(url_column)).alias("host"), path_of(F.col(url_column)).alias("path"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    starts = F.filter(F.array(*(F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths) or [F.lit(None).cast("string")]), lambda p: p.isNotNull())
    addresses = placed.select("host", "path").where("host <> ''").distinct()
    addresses = addresses.select("host", "path", F.explode(suffixes).alias("above")).select("host", "path", "above", F.explode(starts).alias("start"))
    addresses = addresses.withColumn("rule", F.concat("above", "start"))
    possible = addresses.join(F.broadcast(words), _word(F.col("rule")) == F.col("word")).where(F.col("bits").bitwiseAND(_bits(F.col("rule"))) == _bits(F.col("rule")))
    listed = rules.select("rule", F.col("host").alias("above"), F.col("path").alias("start"), "verdict")
    hits = possible.join(listed, ["rule", "above", "start"])
    longest = hits.groupBy("host", "path").agg(F.min_by(F.struct("rule", "verdict"), F.struct(-F.length("rule"), "rule")).alias("hit"))
    judged = placed.join(longest, ["host", "path"], "left")
    return judged.select(*kept, "host", "path", F.col("hit.rule").alias("rule"), F.coalesce("hit.verdict", F.lit(UNLISTED)).alias("verdict"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's address with the site rule that decides on it and the verdict."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    return judge_urls(pages.select("page_id", "url"), rule_table(spark, SITE_RULES)).drop("url")


JUDGED_PAGES_SQL = r"""
WITH split AS (
  SELECT page_id,
         coalesce(translate(regexp_extract(url, '(?s)^.*?://([^/?#]*)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS host,
         coalesce(regexp_extract(url, '(?s)^.*?://[^/?#]*([^?#]*)', 1), '') AS path
  FROM pages
), rules(verdict, host, path) AS (
  VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), judged AS (
  SELECT s.page_id, s.host, s.path,
         (SELECT max_by(struct_pack(rule := r.host || r.path, verdict := r.verdict), length(r.host || r.path)) FROM rules r
          WHERE (s.host = r.host OR s.host LIKE '%.' || r.host) AND starts_with(s.path, r.path)) AS hit
  FROM split s
)
SELECT page_id, host, path, hit.rule AS rule, coalesce(hit.verdict, 'allow') AS verdict FROM judged
"""
