"""Allow and block rules for URLs, looked up by hashes.

A rule names a host, with all its subdomains, and a path.  Each URL is expanded into the
expressions that a rule about it could have: every ending of its host in whole labels times
every beginning of its path in whole folders.  Expressions meet rules on a short prefix of
their digests; the full digest decides, and of several rules the longest wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.tables import read_corpus

# Verdict and rule: host, then path.
CORPUS_RULES = [
    ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
    ("block", "net/es/"), ("block", "net/fr/"),
]

SHORT_DIGITS = 8   # hex digits of a digest by which rules are looked up

URL_VERDICTS_SQL = """
WITH rules(verdict, host, path) AS (VALUES
  ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
  ('block', 'net', '/es/'), ('block', 'net', '/fr/')),
parts AS (
  SELECT row_number() OVER () AS n, page_id,
    regexp_extract(coalesce(url, ''), '^(.*?)://([^/?#]*)([^?#]*)', 2, 's') AS given,
    regexp_extract(coalesce(url, ''), '^(.*?)://([^/?#]*)([^?#]*)', 3, 's') AS path
  FROM pages),
urls AS (
  SELECT n, page_id, path,
    translate(given, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
  FROM parts),
best AS (
  SELECT n, arg_max(r.host || r.path, length(r.host || r.path)) AS rule,
    arg_max(r.verdict, length(r.host || r.path)) AS verdict
  FROM urls u JOIN rules r
    ON (u.host = r.host OR ends_with(u.host, '.' || r.host)) AND starts_with(u.path, r.path)
  GROUP BY n)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict FROM urls LEFT JOIN best USING (n)"""


def _lowered(host: Column) -> Column:
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, port included, and path of a URL; both empty if it has no ``://``."""
    part = lambda group: F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", group)
    return _lowered(part(1)), part(2)


def _count(text: str, mark: str) -> Column:
    return F.length(text) - F.length(F.replace(F.col(text), F.lit(mark), F.lit("")))


def _expressions(urls: DataFrame, labels: int, folders: int) -> DataFrame:
    """Add ``expression``: host endings of up to ``labels`` labels times path beginnings of up
    to ``folders`` folders, and the whole path."""
    ending = F.expr("substring_index(host, '.', -_label)")
    beginning = F.when(F.col("_folder") == 0, F.col("path")).otherwise(
        F.concat(F.expr("substring_index(path, '/', _folder)"), F.lit("/")))
    whole = ~F.endswith("path", F.lit("/")) | (_count("path", "/") > folders)
    return (urls.withColumn("_label", F.explode(F.sequence(F.lit(1), F.least(F.lit(labels), _count("host", ".") + 1))))
            .withColumn("_folder", F.explode(F.sequence(F.lit(0), F.least(F.lit(folders), _count("path", "/")))))
            .where((F.col("_folder") > 0) | whole)
            .select("host", "path", F.concat(ending, beginning).alias("expression")))


def judge(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """The rule and verdict of each page's URL.

    ``rules`` has the columns ``verdict`` and ``rule``, such as ``example.com/en/``.  A path
    that ends in ``/`` stands for all below it, any other for that page alone.  Of the rules
    that fit, the longest wins; then the one with the longer host, then ``block``.

    Returns (page_id, host, path, rule, verdict), one row per input row.  ``rule`` is null and
    the verdict ``otherwise`` if no rule fits, as for null URLs and those without ``://``.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    name = F.substring_index("rule", "/", 1)
    known = rules.where("rule IS NOT NULL").select(
        F.concat(_lowered(name), F.substring("rule", F.length(name) + 1, F.length("rule"))).alias("rule"),
        "verdict", _lowered(name).alias("_host"))
    # A rule has so many labels and folders; longer expressions of a URL can't meet one.
    labels, folders = known.agg(F.max(_count("_host", ".")), F.max(_count("rule", "/"))).first()
    digest = lambda text: F.sha2(text, 256)
    listed = known.withColumn("_digest", digest(F.col("rule"))).withColumn(
        "_short", F.left("_digest", F.lit(SHORT_DIGITS)))
    asked = _expressions(urls.where("host <> ''").distinct(), (labels or 0) + 1, folders or 0).select(
        "host", "path", digest(F.col("expression")).alias("_asked")).withColumn(
        "_short", F.left("_asked", F.lit(SHORT_DIGITS)))
    best = (asked.join(listed, "_short").where("_asked = _digest").groupBy("host", "path")
            .agg(F.max(F.struct(F.length("rule").alias("size"), F.length("_host").alias("host_size"),
                                "verdict", "rule")).alias("_best")))
    return urls.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("_best.rule").alias("rule"),
        F.coalesce("_best.verdict", F.lit(otherwise)).alias("verdict"))


def run_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = spark.range(1).select(F.inline(F.array(*(
        F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule")) for verdict, rule in CORPUS_RULES))))
    return judge(read_corpus(spark, data_dir, "pages"), rules)
