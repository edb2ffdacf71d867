"""URL filtering by rules, and by character language models where no rule fits."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import small_side, stored

#: Characters of context in the models.
ORDER = 4
#: Share of URLs that the rules accept and the models may reject.
LOST = 0.02
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", 2)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def filter_urls(pages: DataFrame, allow: list[str], block: list[str]) -> DataFrame:
    """Judge every URL of ``pages`` (page_id, url) as ``allow`` or ``block``.

    A rule is a host and the start of a path, such as ``example.com/en/``.  It
    fits its host and all subdomains.  The longest fitting rule decides.  URLs
    that the rules decide also teach two character models, one of accepted and
    one of rejected URLs.  A URL that no rule fits is blocked if the second
    model explains it better than the first, and by more than a limit.  That
    limit is set on URLs kept out of the models, such that at most a ``LOST``
    share of the accepted ones falls beyond it.

    Returns page_id, host, path, rule (null if none fits), verdict and score (mean
    log-likelihood ratio per character; null where a rule decides).  Other
    columns are ignored.  Null and empty URLs are blocked.  If the rules leave
    either model without URLs, all others are allowed.
    """
    host, path = split_url(F.col("url"))
    rules = sorted([(r, "allow") for r in allow] + [(r, "block") for r in block], key=lambda r: (-len(r[0]), r[0]))
    fits = [(_fits(rule), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))) for rule, verdict in rules]
    found = F.coalesce(*[F.when(fit, told) for fit, told in fits]) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")
    judged = pages.select("page_id", "url", host.alias("host"), path.alias("path")).withColumn("found", found)
    urls = stored(judged.where("url <> ''").select("url", F.col("found.verdict").alias("verdict")).distinct(), "urls")

    held_out = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    ratios = small_side(stored(_log_ratios(urls.where(~held_out & F.col("verdict").isNotNull()), urls), "url-models"))
    scores = stored(
        _grams(urls.where(held_out | F.col("verdict").isNull()), ORDER + 1)
        .join(ratios, "gram")
        .groupBy("url", "verdict")
        .agg(F.avg("ratio").alias("score")),
        "url-scores",
    )
    limit = scores.where("verdict = 'allow'").agg(F.percentile_approx("score", LOST, 10_000)).first()[0]
    taught = urls.where(~held_out).agg(F.count_distinct("verdict")).first()[0] == 2
    limit = min(limit, 0.0) if taught and limit is not None else float("-inf")
    verdict = F.when(F.col("score") < F.lit(limit), "block").otherwise("allow")
    others = scores.where("verdict is null").select("url", "score")
    return judged.join(others, "url", "left").select(
        "page_id",
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(F.coalesce("url", F.lit("")) == "", "block").otherwise(verdict)).alias("verdict"),
        "score",
    )


def _fits(rule: str) -> Column:
    host, slash, path = rule.partition("/")
    same = (F.col("host") == host) | F.col("host").endswith("." + host)
    return same & F.col("path").startswith(slash + path)


def _grams(urls: DataFrame, length: int) -> DataFrame:
    """Each character of each URL with the ``length - 1`` before it; the start counts as line feeds."""
    padded = F.concat(F.lit("\n" * (length - 1)), "url")
    places = F.explode(F.sequence(F.lit(1), F.length("url"))).alias("place")
    return urls.select("*", places).select("url", "verdict", padded.substr(F.col("place"), F.lit(length)).alias("gram"))


def _log_ratios(taught: DataFrame, urls: DataFrame) -> DataFrame:
    """Log-ratio of the accepted to the rejected model's probability, for every gram of ``urls``.

    The models are of variable order: a context seen n times with t different
    next characters takes n / (n + t) of a probability from its own counts
    and the rest from the context that is a character shorter.
    """
    longest = _grams(taught, ORDER + 1).groupBy("gram").agg(
        *[F.count_if(F.col("verdict") == name).alias(name) for name in ("allow", "block")]
    )
    longest = stored(longest, "url-grams")
    wanted = stored(_grams(urls, ORDER + 1).select("gram").distinct(), "url-grams")

    def level(length: int, shorter: DataFrame | None) -> DataFrame:
        own = longest.groupBy(F.right("gram", F.lit(length)).alias("gram")).agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))
        context = F.left("gram", F.lit(length - 1)).alias("context")
        contexts = own.groupBy(context).agg(
            *[F.sum(name).alias(f"{name}_seen") for name in ("allow", "block")],
            *[F.count_if(F.col(name) > 0).alias(f"{name}_kinds") for name in ("allow", "block")],
        )
        grams = wanted.select(F.right("gram", F.lit(length)).alias("gram")).distinct()
        grams = grams.withColumn("context", context).join(own, "gram", "left").join(contexts, "context", "left")
        if shorter is None:
            grams = grams.withColumns({"allow_before": F.lit(1 / 256), "block_before": F.lit(1 / 256)})
        else:
            grams = grams.withColumn("rest", F.right("gram", F.lit(length - 1))).join(shorter, "rest")
        zero = F.lit(0)
        return grams.select(
            F.col("gram").alias("rest"),
            *[
                (
                    (F.coalesce(name, zero) + F.greatest(F.coalesce(f"{name}_kinds", zero), F.lit(1)) * F.col(f"{name}_before"))
                    / (F.coalesce(f"{name}_seen", zero) + F.greatest(F.coalesce(f"{name}_kinds", zero), F.lit(1)))
                ).alias(f"{name}_before")
                for name in ("allow", "block")
            ],
        )

    last = reduce(lambda shorter, length: level(length, shorter), range(1, ORDER + 2), None)
    return last.select(F.col("rest").alias("gram"), F.log(F.col("allow_before") / F.col("block_before")).alias("ratio"))
