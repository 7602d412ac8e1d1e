"""Web addresses judged by fixed host and path rules, else by rules mined from labelled pages.

FP-growth finds combinations of address words that labelled pages share; those that predict the label
``block`` with enough support and confidence become rules.  An inverted index from one word of each rule to
the rule matches them, so a page meets only rules that it shares that word with.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# (host, path, verdict): a rule fits its host and subdomains, for paths that start with its path.
HOST_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
LEAST_SUPPORT = 0.002
LEAST_PAGES = 5
LEAST_CONFIDENCE = 0.6
MOST_WORDS = 4
BLOCKED = "label=block"


def with_parts(pages: DataFrame) -> DataFrame:
    """Adds host and path; both are empty for a null url or one without ``://``."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return pages.withColumns({"host": F.translate(F.coalesce(host, F.lit("")), upper, lower), "path": F.coalesce(path, F.lit(""))})


def fixed_rule(host: Column, path: Column) -> Column:
    """The longest fitting rule as (rule, verdict), or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for name, start, verdict in sorted(HOST_RULES, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def url_words(host: Column, path: Column) -> Column:
    """Distinct words of an address: parts of the host, and path parts that aren't numbers."""
    in_host = F.transform(F.split(host, r"[.\-:]"), lambda w: F.concat(F.lit("host:"), w))
    in_path = F.transform(F.split(F.lower(path), r"[^\p{L}\p{N}]+"), lambda w: F.concat(F.lit("path:"), w))
    return F.array_distinct(F.filter(F.concat(in_host, in_path), lambda w: ~w.rlike(r":\d*$")))


def mined_rules(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """(words, confidence, support) of rules that predict a block, from pages whose page_id has a label.

    A page is to be blocked if it is labelled toxic or of low quality.  Support is a share of the labelled pages, ``LEAST_PAGES`` of them
    at least, which bounds the rules whatever the number of pages.
    """
    bad = (F.coalesce("toxic", F.lit(0)) == 1) | (F.coalesce("quality", F.lit(1)) == 0)
    labelled = pages.join(labels.select(F.col("doc_id").alias("page_id"), bad.alias("bad")), "page_id")
    baskets = labelled.select(F.when(F.col("bad"), F.concat("words", F.array(F.lit(BLOCKED)))).otherwise(F.col("words")).alias("items"))
    support = max(LEAST_SUPPORT, LEAST_PAGES / max(LEAST_PAGES, baskets.count()))
    model = FPGrowth(minSupport=support, minConfidence=LEAST_CONFIDENCE).fit(baskets)
    rules = model.associationRules.where((F.col("consequent")[0] == BLOCKED) & (F.size("antecedent") < MOST_WORDS))
    return rules.select(F.array_sort("antecedent").alias("words"), "confidence", "support")


def judge(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Adds rule, verdict and mined_rule (the surest mined rule that fits, only where no fixed one does).

    ``pages`` has page_id, host, path and words.  A page that no rule fits is allowed.
    """
    frequency = rules.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    by_word = rules.select("*", F.explode("words").alias("word")).join(frequency, "word")
    index = by_word.groupBy("words").agg(F.min_by("word", F.struct("n", "word")).alias("word"), F.max("confidence").alias("confidence"))
    judged = pages.withColumn("fixed", fixed_rule(F.col("host"), F.col("path")))
    open_pages = judged.where("fixed is null").select("page_id", F.col("words").alias("held"), F.explode("words").alias("word"))
    fits = F.size(F.array_except("words", "held")) == 0
    best = open_pages.join(index, "word").where(fits).groupBy("page_id").agg(F.max(F.struct("confidence", "words")).alias("best"))
    verdict = F.coalesce("fixed.verdict", F.when(F.col("best").isNotNull(), "block").otherwise("allow"))
    return judged.join(best, "page_id", "left").select(
        "page_id", "host", "path", F.col("fixed.rule").alias("rule"), verdict.alias("verdict"), F.array_join("best.words", " ").alias("mined_rule")
    )


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on the address of every page."""
    pages = with_parts(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url"))
    pages = pages.withColumn("words", url_words(F.col("host"), F.col("path")))
    return judge(pages, mined_rules(pages, spark.read.parquet(f"{data_dir}/labels.parquet")))
