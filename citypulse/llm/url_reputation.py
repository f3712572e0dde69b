"""URL filtering by rules and by empirical-Bayes host reputation.

A rule names a host and the start of a path; it fits the host and all its
subdomains, and the longest rule that fits decides.  Other urls are judged by
their host: the share of bad pages among its labelled ones is shrunk towards
its registered domain's, that towards its suffix's, and that towards the
overall share.  How strongly a level is shrunk follows from how much the
groups of that level differ (a beta-binomial prior fitted by moments).  A host
is blocked when even the lower bound of its bad share is too high.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Second-level labels under which countries register domains, as in ``co.uk``.
SHARED_LABELS = ("ac", "co", "com", "edu", "gob", "gov", "mil", "ne", "net", "nom", "or", "org", "sch")
#: From the narrowest group to the widest.
LEVELS = ("host", "domain", "suffix")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/ ? #`` or the end, lower-cased; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``? #`` or the end; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of some hand-written rules (``host/path``) that fits, else null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, _, start = rule.partition("/")
        own = (host == name) | host.endswith(f".{name}")
        fits.append(F.when(own & path.startswith(f"/{start}"), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _prior(groups: DataFrame) -> tuple[float, float]:
    """Overall bad share and prior strength, in pages, of one level's groups: large when their shares hardly differ."""
    total = groups.agg(
        F.sum("pages").alias("n"), F.sum("bad").alias("b"), F.count(F.lit(1)).alias("k"),
        F.sum(F.col("pages") * F.col("pages")).alias("nn"), F.sum(F.col("bad") * F.col("bad") / F.col("pages")).alias("bb"))
    mean = F.col("b") / F.col("n")
    spread = F.greatest(mean * (1 - mean), F.lit(1e-9))
    between = F.col("bb") - F.col("n") * mean * mean - spread * (F.col("k") - 1)
    room = spread * (F.col("n") - F.col("nn") / F.col("n") - (F.col("k") - 1))
    alike = F.greatest(F.coalesce(F.try_divide(between, room), F.lit(0.0)), F.lit(1e-4))
    return tuple(total.select(F.coalesce(mean, F.lit(0.0)), F.greatest(F.coalesce(1 / alike - 1, F.lit(1.0)), F.lit(1.0))).first())


def host_reputation(labelled: DataFrame, hosts: DataFrame, z: float = 1.64) -> DataFrame:
    """``host, pages, bad_share, bound`` for each of ``hosts``, from labelled pages (``host, bad``).

    ``bad`` is 1 or 0; null outcomes are left out.  ``bad_share`` is the mean
    of the host's posterior and ``bound`` lies ``z`` standard deviations below
    it.  A host without labelled pages has its domain's share.
    """
    def levels(df: DataFrame) -> DataFrame:
        shared = F.col("host").rlike(rf"\.({'|'.join(SHARED_LABELS)})\.[a-z]{{2}}$")

        def last(labels: int) -> Column:
            return F.when(shared, F.substring_index("host", ".", -labels - 1)).otherwise(F.substring_index("host", ".", -labels))
        return df.withColumn("domain", last(2)).withColumn("suffix", last(1))

    by_host = levels(labelled.where("bad IS NOT NULL").groupBy("host").agg(F.count(F.lit(1)).alias("pages"), F.sum("bad").alias("bad")))
    out = levels(hosts.select("host").distinct())
    out = out.withColumn("share", F.lit(None).cast("double"))
    for level in reversed(LEVELS):
        counts = by_host.groupBy(level).agg(F.sum("pages").alias("pages"), F.sum("bad").alias("bad"))
        mean, strength = _prior(counts)
        out = out.drop("pages", "bad").join(counts, level, "left").fillna(0, ["pages", "bad"]).withColumn(
            "share", (F.col("bad") + strength * F.coalesce("share", F.lit(mean))) / (F.col("pages") + strength))
    share = F.col("share")
    sd = F.sqrt(share * (1 - share) / (F.col("pages") + strength + 1))
    return out.select("host", "pages", share.alias("bad_share"), F.greatest(share - z * sd, F.lit(0.0)).alias("bound"))


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: dict[str, str], id_column: str = "page_id",
               url_column: str = "url", most_bad: float = 0.25) -> DataFrame:
    """``id, host, path, rule, verdict, bad_share, bound`` for every row of ``pages``.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``; ``labelled`` holds
    ``url`` and ``bad``.  Without a fitting rule a url is blocked when its
    host's ``bound`` exceeds ``most_bad``.  A null url or one without ``://``
    has an empty host and path and is judged as the host ``""``.
    """
    rows = pages.select(F.col(id_column).alias("id"), url_host(F.col(url_column)).alias("host"), url_path(F.col(url_column)).alias("path"))
    seen = labelled.select(url_host(F.col("url")).alias("host"), F.col("bad").cast("long").alias("bad"))
    known = host_reputation(seen, rows.select("host").distinct())
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    decided = reduce(lambda v, r: v.when(F.col("rule") == r, F.lit(rules[r])), sorted(rules), F.when(F.lit(False), F.lit("")))
    own = F.when(F.col("bound") > most_bad, F.lit("block")).otherwise(F.lit("allow"))
    return rows.join(known, "host").withColumn("rule", rule).select(
        "id", "host", "path", "rule", F.coalesce(decided, own).alias("verdict"), "bad_share", "bound")
