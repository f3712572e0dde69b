"""Training conversations from reply trees.

Messages name their parent.  Paths from the root to each leaf are enumerated
by self-joins that double the length of every known piece in each round; of a
tree's paths the best-scored are formatted, each as one conversation::

    <s>user
    How are you?</s><s>assistant
    Fine.</s>

Control strings inside a text are broken by a backslash after their first
character, and backslashes are doubled, so texts can be restored.  The loss
mask covers the assistant's texts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citypulse.llm.stored import stored

LEARNT_ROLE = "assistant"
CONTROL = r"<(?=/?s>)|\[(?=/?INST\])"


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), f"({CONTROL})", r"$1\\")


def restored(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def reply_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """``conv_id, leaf_id, message_id, place`` of the messages on each tree's ``branches`` best paths.

    A path's score is the mean of its messages' ``score`` (null: 0); ties take
    the smallest leaf id.  A message whose parent is null or missing is a
    root.  Each round joins pieces of paths with the pieces above them and
    keeps only leaves' pieces and those still pointed to, so the pieces never
    hold more messages than the paths do.
    """
    known = messages.select("conv_id", F.col("message_id").alias("parent_id")).distinct()
    parents = messages.select("conv_id", "parent_id").distinct()
    leaves = messages.select("conv_id", "message_id").join(
        parents.withColumnRenamed("parent_id", "message_id"), ["conv_id", "message_id"], "left_anti").withColumn("leaf", F.lit(True))
    pieces = stored(
        messages.join(known.withColumn("found", F.lit(True)), ["conv_id", "parent_id"], "left")
        .join(leaves, ["conv_id", "message_id"], "left")
        .select("conv_id", "message_id", F.when(F.col("found"), F.col("parent_id")).alias("above"),
                F.array("message_id").alias("piece"), F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("total"),
                F.coalesce("leaf", F.lit(False)).alias("leaf")), "chat-pieces")
    while pieces.where("leaf AND above IS NOT NULL").limit(1).count():
        upper = pieces.select("conv_id", F.col("message_id").alias("above"), F.col("above").alias("next"),
                              F.col("piece").alias("upper"), F.col("total").alias("more"))
        longer = stored(pieces.join(upper, ["conv_id", "above"], "left").select(
            "conv_id", "message_id", F.col("next").alias("above"),
            F.when(F.col("upper").isNull(), F.col("piece")).otherwise(F.concat("upper", "piece")).alias("piece"),
            (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"), "leaf"), "chat-longer")
        pointed = longer.select("conv_id", F.col("above").alias("message_id")).where("message_id IS NOT NULL").distinct()
        pieces = stored(longer.where("leaf").union(
            longer.where("NOT leaf").join(pointed, ["conv_id", "message_id"], "left_semi").select(longer.columns)), "chat-pieces")
    best = Window.partitionBy("conv_id").orderBy((F.col("total") / F.size("piece")).desc(), "message_id")
    return (
        pieces.where("leaf").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= branches)
        .select("conv_id", F.col("message_id").alias("leaf_id"), F.posexplode("piece").alias("place", "message_id"))
    )


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """``conv_id, leaf_id, text, loss`` for each chosen path of ``messages``.

    ``messages`` has ``conv_id, message_id, parent_id, role, text, score``; ids
    are unique within a conversation and parents form no cycle.  ``loss`` lists
    the spans ``first, length`` (in characters of ``text``) that training
    learns from.  Null roles and texts are empty; an empty table gives none.
    """
    turns = reply_paths(messages, branches).join(messages.select("conv_id", "message_id", "role", "text"), ["conv_id", "message_id"])
    head = F.concat(F.lit("<s>"), escaped(F.coalesce("role", F.lit(""))), F.lit("\n"))
    body = escaped(F.coalesce("text", F.lit("")))
    in_order = F.array_sort(F.collect_list(F.struct("place", "head", "body", "learnt")))
    after = F.transform("turns", lambda t: F.length(t.head) + F.length(t.body) + F.lit(len("</s>")))
    begins = F.aggregate(
        "lengths", F.array(F.lit(0)), lambda seen, n: F.concat(seen, F.array(F.element_at(seen, -1) + n)))
    return (
        turns.select("conv_id", "leaf_id", "place", head.alias("head"), body.alias("body"),
                     (F.coalesce("role", F.lit("")) == LEARNT_ROLE).alias("learnt"))
        .groupBy("conv_id", "leaf_id").agg(in_order.alias("turns"))
        .withColumn("lengths", after).withColumn("begins", begins)
        .select(
            "conv_id", "leaf_id",
            F.array_join(F.transform("turns", lambda t: F.concat(t.head, t.body, F.lit("</s>"))), "").alias("text"),
            F.transform(
                F.filter(F.transform("turns", lambda t, i: F.struct(
                    (F.get("begins", i) + F.length(t.head)).alias("first"), F.length(t.body).alias("length"), t.learnt.alias("learnt"))),
                    lambda s: s.learnt),
                lambda s: F.struct(s.first.alias("first"), s.length.alias("length"))).alias("loss"))
    )


def linear_messages(turns: DataFrame) -> DataFrame:
    """Messages of conversations without branches (``conv_id, turn, role, text``): each answers the one before."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return turns.withColumn("message_id", F.row_number().over(order).cast("long")).select(
        "conv_id", "message_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"),
        "role", "text", F.lit(None).cast("double").alias("score"))


def digests(conversations: DataFrame) -> DataFrame:
    """What formatted conversations say when read back: turns, learnt text, and their SHA-256.

    ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``
    """
    turns = F.transform(F.regexp_extract_all("text", F.lit(r"(?s)<s>(.*?)</s>"), F.lit(1)), lambda t: F.concat(restored(t), F.lit("\n")))
    learnt = F.array_join(F.transform("loss", lambda s: restored(F.substring(F.col("text"), s.first + 1, s.length))), "")
    return conversations.withColumn("turns", turns).withColumn("learnt", learnt).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", "").cast("binary"), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"))
