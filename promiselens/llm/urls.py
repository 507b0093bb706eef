"""URL filters: host and path rules, and a character model for the rest.

A rule names a host and the beginning of a path and says allow or block; the
longest fitting rule decides.  URLs that fit no rule are judged by two
character models, of accepted and of rejected URLs, which read all that follows
``://``.  Both learn from most of the URLs that rules decide.  A model predicts
each character from up to two earlier ones: the counts of a longer context are
blended with those of the next shorter one, by how often the context was seen.
A URL is blocked when the difference of the two log-likelihoods, divided by its
length, lies above a limit.  The limit is the lowest one that nearly all accepted
URLs stay under of those that weren't learned from, and never so low that a URL
goes which is likelier accepted.

Characters fall into 32 classes, so the table of differences has 32^3 places
at most, whatever the number of URLs; it travels with the query as a single
value.  All work is done by Spark's own functions.

A null URL, or one without ``://``, has an empty host and path, fits no rule
and is allowed.  Without both accepted and rejected URLs to learn from, URLs
without a rule are allowed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from promiselens.llm.rows import read_table

RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
LETTERS = "abcdefghijklmnopqrstuvwxyz"
#: Characters with a class of their own; all digits count as 0.  Class 0 is for the others and for the URL's beginning.
KNOWN = LETTERS + "0/.-_"
CLASSES = 32
CONTEXT = 2
#: Weight of a shorter context against each time that a longer one was seen.
BACKOFF = 4.0
#: The share of accepted URLs that the limit may block, and one in how many ruled URLs only serves to set it.
LOST_SHARE = 0.01
HELD_OUT = 5


def host_of(url: Column) -> Column:
    """Lower-case text between the first ``://`` and the next ``/``, ``?`` or ``#``; empty if there is none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(host, LETTERS.upper(), LETTERS)


def path_of(url: Column) -> Column:
    """Text from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict; both null if none fits."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: len(r[0])):
        name, slash, rest = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def _steps(url: Column) -> Column:
    """Per character after ``://``, the number of its class after the classes of the two before it."""
    text = F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://(.*)", 1), LETTERS.upper() + "123456789", LETTERS + "0" * 9)
    classes = F.transform(F.filter(F.split(text, ""), lambda c: c != ""), lambda c: F.instr(F.lit(KNOWN), c))
    # each list is made once for the whole URL, not once for each character
    two, one = F.concat(F.array(F.lit(0), F.lit(0)), classes), F.concat(F.array(F.lit(0)), classes)
    context = F.zip_with(two, one, lambda a, b: a * CLASSES**2 + b * CLASSES)
    return F.slice(F.zip_with(context, classes, lambda before, c: before + c), 1, F.size(classes))


def character_model(seeds: DataFrame) -> DataFrame:
    """One row with ``told``: per step, how much likelier a rejected URL takes it, as a log ratio.

    ``seeds`` has ``steps`` and ``verdict``, allow or block.
    """
    counts = (seeds.select("verdict", F.explode("steps").alias("step")).groupBy("step")
              .agg(*(F.count_if(F.col("verdict") == v).alias(v) for v in ("allow", "block"))))
    table = seeds.sparkSession.range(CLASSES**3).withColumnRenamed("id", "step").join(counts, "step", "left").fillna(0)
    for v in ("allow", "block"):
        chance = F.lit(1 / CLASSES)
        for length in range(CONTEXT + 1):
            here = F.col("step") % CLASSES ** (length + 1)
            seen = F.sum(v).over(Window.partitionBy(here))
            context = F.sum(v).over(Window.partitionBy(F.floor(here / CLASSES)))
            chance = (seen + BACKOFF * chance) / (context + BACKOFF)
        table = table.withColumn(f"p_{v}", chance)
    steps = F.array_sort(F.collect_list(F.struct("step", F.log(F.col("p_block") / F.col("p_allow")).alias("told"))))
    return table.agg(steps["told"].alias("told"))


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, the ``rule`` that fits, ``score`` and ``verdict`` of every page.

    ``score`` is the models' length-normalised difference, null for empty URLs.
    """
    parts = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rule, ruled = rule_for(F.col("host"), F.col("path"), rules)
    steps = parts.select("*", rule.alias("rule"), ruled.alias("verdict"), _steps(F.col("url")).alias("steps"))
    seeds = steps.where(F.col("verdict").isNotNull())
    apart = F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) == 0
    score = F.aggregate("steps", F.lit(0.0), lambda a, s: a + F.get("told", s.cast("int"))) / F.nullif(F.size("steps"), F.lit(0))
    told = character_model(seeds.where(~apart)).scalar()
    accepted = F.percentile_approx(F.when(apart & (F.col("verdict") == "allow"), F.col("score")), 1 - LOST_SHARE, 1000)
    both = (F.count_if(F.col("verdict") == "block") > 0) & (F.count_if(F.col("verdict") == "allow") > 0)
    limit = seeds.withColumn("told", told).select("url", "verdict", score.alias("score")).agg(
        F.when(both, F.greatest(accepted, F.lit(0.0)))).scalar()
    judged = steps.withColumn("told", told).withColumn("score", score).withColumn("most", limit)
    other = F.when(F.col("score") > F.col("most"), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("verdict", other).alias("verdict"), "score")


def filtered_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allows or blocks the URL of every page."""
    return judge(read_table(spark, data_dir, "pages"))
