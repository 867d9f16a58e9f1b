"""Decides which URLs to keep: by rules where one fits, otherwise by a classifier on the URL's form.

The classifier is a set of gradient-boosted trees. It sees only how a URL is
written (length, depth of the path, share of digits, entropy of the characters,
number of parameters) and how the labelled URLs under its suffix were judged.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petmart.llm.tasks import stored

ALLOW, BLOCK = "allow", "block"
TREES, DEPTH = 20, 4
PRIOR_ROWS = 20  # a suffix counts as having so many more URLs, judged like all of them
FEATURES = ["length", "depth", "digit_share", "entropy", "parameters", "suffix_blocked", "suffix_urls"]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, with A-Z lower-cased; empty if there is none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule, written as host and start of the path, that fits the host or one above it; NULL if none fits."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        rule_host, slash, rest = rule.partition("/")
        fits = F.endswith(F.concat(F.lit("."), host), F.lit(f".{rule_host}")) & F.startswith(path, F.lit(slash + rest))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def lexical_features(url: Column) -> dict[str, Column]:
    """How a URL is written. A NULL counts as empty; characters beyond ASCII count as one for the entropy."""
    url = F.coalesce(url, F.lit(""))
    size = F.length(url)
    seen = F.transform(F.array(*map(F.lit, string.printable)), lambda c: size - F.length(F.replace(url, c, F.lit(""))))
    seen = F.concat(seen, F.array(size - F.aggregate(seen, F.lit(0), lambda total, n: total + n)))
    bits = F.aggregate(seen, F.lit(0.0), lambda total, n: total - F.when(n > 0, n / size * F.log2(n / size)).otherwise(0.0))
    return {"length": size.cast("double"), "depth": F.regexp_count(url_path(url), F.lit("/[^/]")).cast("double"),
            "digit_share": F.coalesce(F.try_divide(F.regexp_count(url, F.lit("[0-9]")), size), F.lit(0.0)), "entropy": bits,
            "parameters": F.regexp_count(F.regexp_extract(url, r"(?s)\?([^#]*)", 1), F.lit("[^&]+")).cast("double"),
            "suffix": F.element_at(F.split(url_host(url), r"\."), -1)}


@dataclass(frozen=True)
class UrlModel:
    """Trees, and for each suffix how many of its labelled URLs were blocked. Without trees no URL is blocked."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    blocked_share: float


def _with_features(urls: DataFrame, suffixes: DataFrame, blocked_share: float) -> DataFrame:
    known = urls.withColumns(lexical_features(F.col("_url"))).join(F.broadcast(suffixes), "suffix", "left")
    n, blocked = F.coalesce("urls", F.lit(0)), F.coalesce("blocked", F.lit(0))
    known = known.withColumns({"suffix_blocked": (blocked + PRIOR_ROWS * blocked_share) / (n + PRIOR_ROWS), "suffix_urls": F.log1p(n)})
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(known)


def fit_urls(labelled: DataFrame, url_col: str = "url", label_col: str = "blocked") -> UrlModel:
    """Learn from URLs whose ``label_col`` is true or 1 if they are to be blocked.

    All different URLs are used. Half of them give the numbers for each suffix, so
    that the trees see these as they will be for new URLs, and learn from the other
    half. Rows without a URL or a label are left out.
    """
    rows = labelled.select(F.col(url_col).alias("_url"), F.col(label_col).cast("int").cast("double").alias("label")).dropna().distinct()
    known = stored(rows, "urls")
    for_suffixes = F.xxhash64(F.lit("half"), F.col("_url")) % 2 == 0
    share = known.agg(F.coalesce(F.avg("label"), F.lit(0.0))).first()[0]
    suffix = lexical_features(F.col("_url"))["suffix"].alias("suffix")
    suffixes = stored(known.where(for_suffixes).groupBy(suffix).agg(F.count("*").alias("urls"), F.sum("label").alias("blocked")), "suffixes")
    rest = known.where(~for_suffixes)
    if rest.select("label").distinct().count() < 2:
        return UrlModel(None, suffixes, share)
    learner = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=7)
    return UrlModel(learner.fit(stored(_with_features(rest, suffixes, share).select("features", "label"), "features")), suffixes, share)


def score_urls(urls: DataFrame, model: UrlModel, url_col: str = "url") -> DataFrame:
    """``urls`` with ``block_score``, from 0 to 1; 0.5 and more means that the URL looks like blocked ones.

    An input column of that name is replaced. A NULL URL is judged as an empty one.
    """
    names = [n for n in urls.columns if n.lower() != "block_score"]
    if model.trees is None:
        return urls.select(*names, F.lit(0.0).alias("block_score"))
    own = urls.select(F.struct(*names).alias("_row"), F.col(url_col).alias("_url"))
    scored = model.trees.transform(_with_features(own, model.suffixes, model.blocked_share))
    return scored.select("_row.*", vector_to_array("probability")[1].alias("block_score"))


def judge_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``id_col``, ``host``, ``path``, ``rule`` and ``verdict`` of each page.

    ``rules`` maps each rule to ``allow`` or ``block``; the longest that fits decides.
    The rules also label the URLs that the classifier learns from: it blocks a URL
    without a rule only if most URLs written like it are on the block list, and URLs
    on no list count as harmless when it learns. A URL that is NULL or has no ``://``
    has neither host nor path. Repeated rows are judged alike; without pages there
    are no rows.
    """
    own = pages.select(F.col(id_col).alias("_id"), F.col(url_col).alias("_page_url"))
    url = F.col("_page_url")
    ruled = own.withColumns({"host": url_host(url), "path": url_path(url)})
    ruled = ruled.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.coalesce(*[F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()], F.lit(None))
    ruled = ruled.withColumn("verdict", by_rule)
    model = fit_urls(ruled.withColumn("blocked", F.coalesce(F.col("verdict") == BLOCK, F.lit(False))), "_page_url")
    by_form = F.when(F.col("block_score") >= 0.5, F.lit(BLOCK)).otherwise(F.lit(ALLOW))
    return score_urls(ruled, model, "_page_url").select(F.col("_id").alias(id_col), "host", "path", "rule",
                                                        F.coalesce("verdict", by_form).alias("verdict"))
