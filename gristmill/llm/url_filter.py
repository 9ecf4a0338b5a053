"""URL filtering: listed rules first, then a character model of accepted and rejected URLs.

A rule names a host and the start of a path, and fits the host and its subdomains; the longest
fitting rule decides. URLs that no rule fits are judged by two character models, one of the URLs
that rules accept and one of those they reject. Each model predicts a character from the two
before it and falls back to one or none where it has seen too little (Witten-Bell smoothing).
The difference of the two log-likelihoods, per character, is compared with a threshold that
lies between the means of the two classes, in units of their spread.

Everything is built from SQL functions. The models have 32,768 entries whatever the size of the
table, so they are broadcast as one array.

Rows: a null URL, or one without ``://``, has an empty host and path and is judged by the model;
without URLs of both classes every URL without a rule is allowed; repeated rows are judged each;
columns other than the id and the URL are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gristmill.sources.tables import table_path

#: Verdict, host and path of each rule.
RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"),
         ("allow", "www.example.com", "/en/"), ("block", "net", "/es/"), ("block", "net", "/fr/")]

SYMBOLS = 32
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case, and path without query or fragment; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return (F.translate(F.regexp_extract(rest, r"^([^/?#]*+)", 1), UPPER, LOWER),
            F.regexp_extract(rest, r"^[^/?#]*+([^?#]*+)", 1))


def _by_rule(rules: list[tuple[str, str, str]], value) -> Column:
    """The value of the longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for verdict, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = (((F.col("host") == host) | F.endswith(F.col("host"), F.lit("." + host)))
                & F.startswith(F.col("path"), F.lit(path)))
        found = F.when(fits, value(verdict, host, path)).otherwise(found)
    return found


def _codes(text: Column) -> Column:
    """The characters of a text as numbers below ``SYMBOLS``, after two blanks."""
    plain = F.regexp_replace(F.translate(text, UPPER + "123456789", LOWER + "0" * 9),
                             r"[^a-z0/.\-]", "~")
    # a-z become codes 1 to 26, then the digit, slash, dot, hyphen and any other character.
    codes = F.transform(F.split(F.translate(plain, LOWER + "0/.-~", UPPER + "[\\]^_"), ""),
                        lambda c: F.ascii(c) - 64)
    return F.concat(F.array(F.lit(0), F.lit(0)), F.filter(codes, lambda c: c > 0))


def _grams(codes: str) -> Column:
    """Numbers for all runs of three characters; ``codes`` names a column, computed once."""
    at = lambda i: F.get(F.col(codes), i)
    return F.when(F.size(codes) > 2, F.transform(
        F.sequence(F.lit(2), F.size(codes) - 1),
        lambda i: at(i - 2) * SYMBOLS ** 2 + at(i - 1) * SYMBOLS + at(i))).otherwise(
        F.array().cast("array<int>"))


def likelihood_table(grams: DataFrame) -> DataFrame:
    """One row with, for each three-character code, the log-likelihood of its last character
    among accepted URLs less that among rejected ones. Input: (gram, accepted, n)."""
    spark = grams.sparkSession
    dense = (spark.range(2 * SYMBOLS ** 3)
             .select((F.col("id") % SYMBOLS ** 3).cast("int").alias("gram"),
                     (F.col("id") >= SYMBOLS ** 3).alias("accepted")))
    counts = (dense.join(grams, ["gram", "accepted"], "left").fillna(0, ["n"])
              .withColumn("last", F.col("gram") % SYMBOLS)
              .withColumn("before", F.floor(F.col("gram") / SYMBOLS) % SYMBOLS)
              .withColumn("context", F.floor(F.col("gram") / SYMBOLS)))
    over = lambda *keys: Window.partitionBy("accepted", *keys)
    counts = (counts.withColumn("n_pair", F.sum("n").over(over("before", "last")))
              .withColumn("n_last", F.sum("n").over(over("last")))
              .withColumn("n_context", F.sum("n").over(over("context")))
              .withColumn("kinds", F.sum((F.col("n") > 0).cast("int")).over(over("context")))
              .withColumn("n_before", F.sum("n").over(over("before")))
              .withColumn("kinds_before",
                          F.sum((F.col("n_pair") > 0).cast("int")).over(over("before")) / SYMBOLS)
              .withColumn("total", F.sum("n").over(over())))
    p = (F.col("n_last") + 1) / (F.col("total") + SYMBOLS)
    for n, context, kinds in (("n_pair", "n_before", "kinds_before"), ("n", "n_context", "kinds")):
        p = F.when(F.col(context) > 0, (F.col(n) + F.col(kinds) * p)
                   / (F.col(context) + F.col(kinds))).otherwise(p)
    signed = F.log(p) * F.when(F.col("accepted"), 1.0).otherwise(-1.0)
    return (counts.select("gram", signed.alias("part")).groupBy("gram")
            .agg(F.sum("part").alias("ratio"))
            .agg(F.array_sort(F.collect_list(F.struct("gram", "ratio"))).alias("sorted"))
            .select(F.col("sorted.ratio").alias("ratios")))


def judge(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES, id_col: str = "page_id",
          url_col: str = "url") -> DataFrame:
    """Judge each URL: columns (id, host, path, rule, verdict, score)."""
    host, path = host_and_path(F.col(url_col).cast("string"))
    parts = (pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
             .withColumn("rule", _by_rule(rules, lambda v, h, p: F.lit(h + p)))
             .withColumn("listed", _by_rule(rules, lambda v, h, p: F.lit(v)))
             .withColumn("codes", _codes(F.concat("host", "path")))
             .withColumn("grams", _grams("codes")).drop("codes"))
    known = parts.where(F.col("listed").isNotNull())
    counts = (known.select((F.col("listed") == "allow").alias("accepted"),
                           F.explode("grams").alias("gram"))
              .groupBy("gram", "accepted").agg(F.count("*").alias("n")))
    table = F.broadcast(likelihood_table(counts))
    mean = F.aggregate("grams", F.lit(0.0), lambda a, g: a + F.get(F.col("ratios"), g)) \
        / F.greatest(F.size("grams"), F.lit(1))
    score = lambda df: df.crossJoin(table).withColumn("score", mean).drop("ratios", "grams")
    spread = (score(known).groupBy().pivot("listed", ["allow", "block"])
              .agg(F.mean("score").alias("mean"), F.stddev_pop("score").alias("spread")))
    weight = F.col("allow_spread") + F.col("block_spread")
    threshold = F.when(weight > 0, (F.col("allow_mean") * F.col("block_spread")
                                    + F.col("block_mean") * F.col("allow_spread")) / weight) \
        .otherwise((F.col("allow_mean") + F.col("block_mean")) / 2)
    limit = F.broadcast(spread.select(threshold.alias("threshold")))
    likely = F.when(F.col("score") < F.col("threshold"), "block").otherwise("allow")
    return score(parts).crossJoin(limit).select(
        F.col("id").alias(id_col), "host", "path", "rule",
        F.coalesce("listed", likely).alias("verdict"), "score")


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that says so."""
    return judge(spark.read.parquet(table_path(root, "pages")))
