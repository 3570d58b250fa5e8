"""URL verdicts from fixed rules and, where none fits, from a tree of path templates.

The tree is learned per host. Path segments that only few of the host's urls share become
wildcards, so ``/en/123`` and ``/en/456`` meet in the template ``/en/*``. Templates whose share
of allowed urls does not differ significantly from their host's are merged into the host's
branch. A template is rejected when its purity, the share of allowed urls among those labelled
by a rule, smoothed towards its host and then the whole corpus, is below one half.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantkit.llm.text import ascii_lower
from plantkit.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"
# Host, path and verdict; a rule fits its host and all subdomains, and the longest one wins.
RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)
# A segment stays in the template if at least one in so many urls of its host has it there.
BRANCHES = 20
# A template keeps its own purity if it is so many standard errors off its host's.
SIGNIFICANT = 2.0
# Smoothing counts as many labelled urls.
PRIOR_WEIGHT = 5.0


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host and path of a url; both are empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return ascii_lower(F.regexp_extract(url, parts, 1)), F.regexp_extract(url, parts, 2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as ``{rule, verdict}``, or null."""
    ordered = sorted(rules, key=lambda r: len(r[0] + r[1]))
    return reduce(
        lambda shorter, r: F.when(
            ((host == r[0]) | host.endswith("." + r[0])) & path.startswith(r[1]),
            F.struct(F.lit(r[0] + r[1]).alias("rule"), F.lit(r[2]).alias("verdict")),
        ).otherwise(shorter),
        ordered,
        F.lit(None).cast("struct<rule:string,verdict:string>"),
    )


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """One row per input row: the id, ``host``, ``path``, ``rule``, ``verdict``, ``template``, ``purity``.

    ``rule`` is null where the tree decides. Null urls and those without ``://`` form one host
    without a name. Hosts without labelled urls take the purity of all labelled ones, and
    everything is allowed if none is labelled; repeated rows are judged alike; other columns
    are ignored; an empty table gives an empty result.
    """
    host, path = host_and_path(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path")).select(
        "*",
        matching_rule(F.col("host"), F.col("path"), rules).alias("fitting"),
        F.filter(F.split("path", "/"), lambda s: s != "").alias("segments"),
    )

    seen = urls.select("host", F.posexplode("segments").alias("depth", "segment")).groupBy("host", "depth", "segment").count()
    size = urls.groupBy("host").agg(F.count(F.lit(1)).alias("urls"))
    common = (
        seen.join(size, "host")
        .where(F.col("count") * BRANCHES >= F.greatest("urls", F.lit(2 * BRANCHES)))
        .groupBy("host")
        .agg(F.collect_set(F.struct("depth", "segment")).alias("common"))
    )
    known = F.coalesce("common", F.array().cast("array<struct<depth:int,segment:string>>"))
    kept = F.transform(
        "segments",
        lambda s, i: F.when(F.array_contains(known, F.struct(i.alias("depth"), s.alias("segment"))), s).otherwise("*"),
    )
    placed = urls.join(common, "host", "left").select(
        "id", "host", "path", "fitting", F.concat(F.lit("/"), F.array_join(kept, "/")).alias("template")
    )

    allowed = (F.col("fitting.verdict") == ALLOW).cast("int")
    templates = placed.groupBy("host", "template").agg(F.count("fitting").alias("n"), F.coalesce(F.sum(allowed), F.lit(0)).alias("good"))
    hosts = templates.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good"))
    corpus = hosts.agg(F.coalesce(F.sum("host_good") / F.nullif(F.sum("host_n"), F.lit(0)), F.lit(1.0)).alias("overall"))
    host_purity = (F.col("host_good") + PRIOR_WEIGHT * F.col("overall")) / (F.col("host_n") + PRIOR_WEIGHT)
    own = (F.col("good") + PRIOR_WEIGHT * F.col("host_purity")) / (F.col("n") + PRIOR_WEIGHT)
    error = F.sqrt(F.col("host_purity") * (1 - F.col("host_purity")) / F.greatest("n", F.lit(1)))
    differs = (F.col("n") > 0) & (F.abs(F.col("good") / F.nullif("n", F.lit(0)) - F.col("host_purity")) > SIGNIFICANT * error)
    judged = (
        templates.join(hosts.crossJoin(F.broadcast(corpus)).select("host", host_purity.alias("host_purity")), "host")
        .select("host", "template", F.when(differs, own).otherwise(F.col("host_purity")).alias("purity"))
    )
    verdict = F.coalesce("fitting.verdict", F.when(F.col("purity") < 0.5, BLOCK).otherwise(ALLOW))
    return placed.join(judged, ["host", "template"]).select(
        F.col("id").alias(id_col), "host", "path", F.col("fitting.rule").alias("rule"), verdict.alias("verdict"), "template", "purity"
    )


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Verdicts on the urls of the whole ``pages`` table."""
    return judge_urls(read_table(spark, base, "pages"))
