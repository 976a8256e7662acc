"""Judge URLs by host and path rules, and the rest by character language models.

The URLs that a rule accepts or rejects teach two smoothed variable-order
Markov models, one for each verdict.  Any other URL is rejected if its
length-normalised log-likelihood difference falls below a threshold that is
calibrated on ruled URLs kept out of the training.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.llm.text import lower_ascii
from basketweave.session import save_counted
from basketweave.sources.tables import read_table

#: verdict, host (with its subdomains), start of the path
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
ORDER = 4
SMOOTHING = 2.0
ALPHABET = 1 << 16
FALSE_BLOCKS = 0.01
_START, _END = "\x02", "\x03"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of ``url``; both empty if it is null or has no ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    return lower_ascii(F.regexp_extract(rest, "^[^/?#]*", 0)), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def rule_verdict(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """``struct(rule, verdict)`` of the longest rule that fits, else null."""
    verdict = F.lit(None).cast("struct<rule:string,verdict:string>")
    for kind, h, p in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == h) | F.endswith(host, F.lit("." + h))) & F.startswith(path, F.lit(p))
        verdict = F.when(fits, F.struct(F.lit(h + p).alias("rule"), F.lit(kind).alias("verdict"))).otherwise(verdict)
    return verdict


def character_grams(text: Column, order: int = ORDER) -> Column:
    """Each character of ``text``, and an end mark, with the ``order`` characters before it."""
    padded = F.concat(F.lit(_START * order), text, F.lit(_END))
    return F.transform(F.sequence(F.lit(1), F.length(text) + 1), lambda i: F.substring(padded, i, F.lit(order + 1)))


def gram_log_ratios(grams: DataFrame, order: int = ORDER, smoothing: float = SMOOTHING) -> DataFrame:
    """``gram, log_ratio``: log P(last character | rest) under the first model less that under the second.

    ``grams`` has ``gram, accepted, rejected`` (training counts, 0 for grams
    only to be scored).  Each order is smoothed towards the next lower one.
    """
    level = None
    for k in range(order + 1):
        counts = grams.groupBy(F.right("gram", F.lit(k + 1)).alias("gram")).agg(F.sum("accepted").alias("a"), F.sum("rejected").alias("r"))
        context = F.left("gram", F.lit(k))
        totals = counts.groupBy(context.alias("context")).agg(F.sum("a").alias("all_a"), F.sum("r").alias("all_r"))
        counts = counts.withColumn("context", context).join(totals, "context")
        if level is None:
            lower = counts.withColumn("low_a", F.lit(1 / ALPHABET)).withColumn("low_r", F.lit(1 / ALPHABET))
        else:
            below = level.select(F.col("gram").alias("suffix"), F.col("p_a").alias("low_a"), F.col("p_r").alias("low_r"))
            lower = counts.withColumn("suffix", F.right("gram", F.lit(k))).join(below, "suffix")
        level = lower.select("gram", *[
            ((F.col(c) + smoothing * F.col(f"low_{c}")) / (F.col(f"all_{c}") + smoothing)).alias(f"p_{c}") for c in "ar"
        ])
    return level.select("gram", (F.log("p_a") - F.log("p_r")).alias("log_ratio"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, false_blocks: float = FALSE_BLOCKS) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` of every page.

    The verdict is the longest fitting rule's; else ``block`` if the score
    (mean log-likelihood difference of a character) is below the threshold, and
    ``allow`` otherwise or if the rules teach only one verdict.  A tenth of the
    ruled URLs, by checksum, is held out.  The threshold lies midway between
    the low end of those accepted and the high end of those rejected, but never
    above the first, so that at most ``false_blocks`` of them would be blocked.  A null or odd URL has an empty host and
    path and is scored like any other; repeated rows keep their number.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("ruled", rule_verdict(F.col("host"), F.col("path"), rules))
    urls = parts.select("page_id", "host", "path", "ruled.rule", F.col("ruled.verdict").alias("ruled")).withColumn(
        "address", F.concat("host", "path")
    ).withColumn("held_out", F.crc32(F.encode("address", "UTF-8")) % 10 == 0)
    # equal addresses are scored once
    distinct, _ = save_counted(urls.groupBy("address", "held_out", "ruled").agg(F.count(F.lit(1)).alias("n")), "addresses")
    taught = distinct.where("not held_out").groupBy().pivot("ruled", ["allow", "block"]).agg(F.sum("n")).first()
    grams = distinct.select("address", F.explode(character_grams(F.col("address"))).alias("gram"), "n", "ruled", "held_out")
    counts = grams.groupBy("gram").agg(*[
        F.sum(F.when((F.col("ruled") == verdict) & ~F.col("held_out"), F.col("n")).otherwise(0)).alias(name)
        for verdict, name in (("allow", "accepted"), ("block", "rejected"))
    ])
    counts, _ = save_counted(counts, "url-grams")
    ratios, _ = save_counted(gram_log_ratios(counts), "url-model")
    asked = grams.where("ruled is null or held_out")
    scores = asked.join(ratios, "gram").groupBy("address", "ruled", "n").agg(F.avg("log_ratio").alias("score"))
    scores, _ = save_counted(scores, "url-scores")
    low, high = scores.agg(
        F.percentile_approx(F.when(F.col("ruled") == "allow", F.col("score")), false_blocks, 10_000),
        F.percentile_approx(F.when(F.col("ruled") == "block", F.col("score")), 1 - false_blocks, 10_000),
    ).first()
    if taught is None or not taught["allow"] or not taught["block"] or low is None:
        limit = float("-inf")
    else:
        limit = low if high is None else min(low, (low + high) / 2)
    judged = urls.join(scores.where("ruled is null").select("address", "score"), "address", "left")
    score = F.when(F.col("ruled").isNull(), F.col("score"))
    return judged.select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruled", F.when(score < limit, F.lit("block")).otherwise(F.lit("allow"))).alias("verdict"), score.alias("score"),
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule or model verdict of every row of ``pages``."""
    return judge_urls(read_table(spark, tables_dir, "pages"))
