"""Connected components of id pairs, and repost groups built on them.

Components come from alternating large-star and small-star steps: every node
passes the smallest id it sees to its larger, then to its smaller neighbours.
The number of rounds grows with the logarithm of the longest chain, not with
its length.  Each round's edges are checkpointed to the shared checkpoint
folder, which bounds the lineage and survives lost executors.

Two event ids are linked when sightings of both share a normalised title
(entities decoded, control characters trimmed) and a start time.  Each
(title, start) key links its ids to the smallest of them, so no pairs of ids
are formed and ids without a partner take no part in the rounds.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.functions.dates import strict_timestamp
from citypulse.functions.html import decode_entities
from citypulse.functions.text import trim_control
from citypulse.sources.tables import shared_dir


def _state(edges: DataFrame) -> tuple:
    """Row count and order-free checksum, to see whether a round changed anything."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(pairs: DataFrame) -> DataFrame:
    """(id, component) for every id in ``pairs`` (columns a, b); component is the smallest id reachable.

    Ids that occur in no pair, or only paired with themselves or with null,
    are not returned.
    """
    shared_dir(pairs.sparkSession)
    edges = (
        pairs.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct().checkpoint()
    )
    before = _state(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = (
            both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        )
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        edges = (
            large.join(lowest, "a").select(F.explode(F.array(
                F.struct(F.col("b").alias("a"), F.col("low").alias("b")), F.struct("a", F.col("low").alias("b")),
            )).alias("e")).select("e.a", "e.b").where("a != b").distinct().checkpoint()
        )
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def repost_links(records: DataFrame) -> DataFrame:
    """Distinct (id, norm_title, start) of sightings with an id and a valid start."""
    return (
        records.where(F.col("id").isNotNull())
        .select(
            "id",
            trim_control(decode_entities(F.col("title"))).alias("norm_title"),
            strict_timestamp(F.col("startDate")).alias("start"),
        )
        .where(F.col("start").isNotNull() & F.col("norm_title").isNotNull())
        .distinct()
    )


def repost_groups(records: DataFrame) -> DataFrame:
    """One row per distinct id: group_id (smallest id of its group) and group size."""
    ids = records.where(F.col("id").isNotNull()).select("id").distinct()
    links = repost_links(records)
    first = links.groupBy("norm_title", "start").agg(F.min("id").alias("b"), F.max("id").alias("last")).where("b < last")
    pairs = links.join(first, ["norm_title", "start"]).select(F.col("id").alias("a"), "b")
    groups = ids.join(connected_components(pairs), "id", "left").select(
        "id", F.coalesce("component", "id").alias("group_id"))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("size"))
    return groups.join(sizes, on="group_id").select("id", "group_id", "size")
