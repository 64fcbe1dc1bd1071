"""URL filter: path templates per host, judged by what is known of the URLs that fit them.

Known URLs (decided by rules) teach the filter which parts of a site are bad. Each host's
paths form a tree. Variable segments become wildcards, and so do branches whose share of
bad URLs does not differ from their siblings'. Branches of which nothing is known join
them. A template whose smoothed share of bad URLs is high is rejected with everything that
fits it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebuy.llm.columns import own_names

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without `://` or for null."""
    rest = F.when(F.contains(url, F.lit("://")), F.regexp_replace(url, r"(?s)^.*?://", ""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest of the rules that fit, and its verdict; null where none does.

    A rule is (site, verdict), a site being a host and a path such as `example.com/en/`. It
    fits that host and its subdomains where the path starts with the rule's. The rules
    become one expression, so keep them to some hundreds.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for site, says in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        name, slash, below = site.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + below)
        rule, verdict = F.when(fits, site).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def _shape(path: Column) -> Column:
    """Path segments with digits and hexadecimal ids replaced by wildcards."""
    return F.transform(F.filter(F.split(path, "/"), lambda x: x != ""),
                       lambda x: F.regexp_replace(x, r"[0-9a-fA-F]{8,}|[0-9]+", "*"))


def path_templates(urls: DataFrame, z: float = 2.0) -> DataFrame:
    """Template of each host and path shape, with its counts of bad and good URLs.

    `urls` has host, shape, bad and good, one row a shape. The tree is walked from the top, a
    level a round; branches that are merged share one template, so what lies below them is
    judged together. A segment keeps its name only if its branch has a share of bad URLs that
    differs from that of the other branches by `z` standard errors. A branch without known
    URLs keeps its name only beside a single branch that has some: one branch does not show
    that all are alike. A shape that no other shares its template with is finished at once,
    so rounds follow the depth to which paths stay alike.
    """
    rows = urls.select("host", "shape", "bad", "good", F.lit("").alias("template"))
    groups, done, level = ["host", "template"], [], 0
    while True:
        placed = rows.withColumn("segment", F.get("shape", F.lit(level)))
        branches = placed.where("segment is not null").groupBy(*groups, "segment").agg(
            *[F.sum(c).alias(f"branch_{c}") for c in ("bad", "good")], F.count("*").alias("n_shapes"))
        whole = branches.groupBy(*groups).agg(
            *[F.sum(f"branch_{c}").alias(f"all_{c}") for c in ("bad", "good")], F.sum("n_shapes").alias("all_shapes"),
            F.count_if(F.col("branch_bad") + F.col("branch_good") > 0).alias("known_branches"))
        known = F.col("branch_bad") + F.col("branch_good")
        rest = F.col("all_bad") + F.col("all_good") - known
        pooled = F.try_divide(F.col("all_bad"), known + rest)
        gap = F.abs(F.try_divide("branch_bad", known) - F.try_divide(F.col("all_bad") - F.col("branch_bad"), rest))
        error = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1.0), known) + F.try_divide(F.lit(1.0), rest)))
        named = F.coalesce(gap > z * error, (known == 0) & (F.col("known_branches") == 1))
        parts = branches.join(whole, groups).select(
            *groups, "segment", F.when(named, F.col("segment")).otherwise("*").alias("part"),
            (F.col("all_shapes") == 1).alias("alone"))
        walked = placed.join(parts, [*groups, "segment"], "left").select(
            "host", "shape", "bad", "good", F.coalesce(F.col("part").isNull() | F.col("alone"), F.lit(True)).alias("ends"),
            F.when(F.col("part").isNull(), F.col("template"))
            .when(F.col("alone"), F.concat("template", F.repeat(F.lit("/*"), F.size("shape") - level)))
            .otherwise(F.concat("template", F.lit("/"), F.col("part"))).alias("template")).checkpoint()
        done.append(walked.where("ends").drop("ends"))
        rows, level = walked.where("not ends").drop("ends"), level + 1
        if rows.isEmpty():
            return reduce(DataFrame.unionByName, done).withColumn(
                "template", F.when(F.col("template") == "", "/").otherwise(F.col("template")))


@own_names("says|shape|t_host|t_shape|rejected")
def filter_urls(pages: DataFrame, rules: list[tuple[str, str]], url: str = "url",
                reject_at: float = 0.8, smoothing: float = 5.0) -> DataFrame:
    """Adds host, path, rule, template and verdict (`allow` or `block`) to each row.

    The rules decide where one fits, and teach the templates that judge the rest: a
    template is rejected when its share of blocked URLs is `reject_at` or more, counting
    `smoothing` more URLs of which half are blocked, so little evidence rejects nothing.
    URLs without host or path are allowed unless a rule says otherwise. Columns of the added
    names are replaced; repeated rows stay.
    """
    pages = pages.drop("host", "path", "rule", "template", "verdict")
    host, path = url_parts(F.col(url))
    parts = pages.withColumns({"host": host, "path": path})
    rule, says = rule_for(F.col("host"), F.col("path"), rules)
    parts = parts.withColumns({"rule": rule, "says": says, "shape": _shape(F.col("path"))})
    shapes = (parts.groupBy("host", "shape")
              .agg(F.count_if(F.col("says") == "block").alias("bad"), F.count_if(F.col("says") == "allow").alias("good")))
    templates = path_templates(shapes)
    total = templates.groupBy("host", "template").agg(F.sum("bad").alias("t_bad"), F.sum("good").alias("t_good"))
    purity = (F.col("t_bad") + smoothing / 2) / (F.col("t_bad") + F.col("t_good") + smoothing)
    judged = total.select("host", "template", (purity >= reject_at).alias("rejected"))
    decided = (templates.join(judged, ["host", "template"])
               .select(F.col("host").alias("t_host"), F.col("shape").alias("t_shape"), "template", "rejected"))
    fits = (F.col("host") == F.col("t_host")) & (F.col("shape") == F.col("t_shape"))
    verdict = F.coalesce("says", F.when(F.col("rejected"), "block").otherwise("allow"))
    return (parts.join(decided, fits, "left")
            .select(*[parts[c] for c in pages.columns], "host", "path", "rule", "template", verdict.alias("verdict")))


# Sites that the crawl's owners have ruled on.
SITE_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
              ("net/es/", "block"), ("net/fr/", "block")]


def page_verdicts(spark, data_dir: str) -> DataFrame:
    """Whether to keep each crawled page, judged by its URL alone."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return filter_urls(pages, SITE_RULES).select("page_id", "host", "path", "rule", "verdict", "template")
