"""Secret scan whose false positives are removed by a random forest.

Candidates are long runs of letters, digits and ``+ / _ -`` that hold a digit.
The forest judges each by its shape (length, character classes and how often
they change), by how much of it is made of dictionary words, and by where it
stands: the share of labelled findings that were secrets beside the same
neighbouring words and under the same path.  It learns from labelled findings.
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypulse.llm.stored import stored

LEAST_LENGTH = 12
#: A whole run of at least that length with a digit in it; tried only where a run begins, so that long words take linear time.
CANDIDATE = rf"(?<![A-Za-z0-9+/_\-])(?=[A-Za-z+/_\-]*[0-9])[A-Za-z0-9+/_\-]{{{LEAST_LENGTH},}}"
#: A name as it stands before a value: ``token`` in ``?token=``, ``api_key`` in ``"api_key":``.
NAME = r"\p{L}[\p{L}0-9_\-]*"
SPACES = r"[\x20\x09-\x0D]+"
#: Columns whose values are judged by the labelled findings that share them.
PLACES = ("before", "earlier", "after", "path")
FEATURES = ("length", "digits", "capitals", "hexadecimal", "changes", "variety", "dictionary", *(f"{p}_share" for p in PLACES))
#: Weight, in findings, of the overall share when few findings share a value.
PRIOR = 4.0


def find_candidates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", path_column: str = "source") -> DataFrame:
    """``id, word, run, value, before, earlier, after, path`` of every candidate in every text.

    ``word`` is the number of the candidate's space-separated word in its text
    and ``run`` the candidate's number in that word, both from 0: a URL, a line
    of JSON or a setting is one word and can hold several candidates.  The
    neighbours are the words around it without digits and punctuation; names
    that stand before the candidate within its own word, after any earlier
    candidate, come first as ``before`` and ``earlier``.
    """
    def plain(word: Column) -> Column:
        return F.lower(F.regexp_replace(F.coalesce(word, F.lit("")), r"[^\p{L}]", ""))

    # A text without a candidate, by far the most frequent case, is not split.
    long_enough = F.col("text").rlike(rf"[A-Za-z0-9+/_\-]{{{LEAST_LENGTH}}}") & F.col("text").rlike("[0-9]")
    words = F.when(long_enough, F.split("text", SPACES))
    hits = F.filter(F.transform("words", lambda w, i: F.struct(i.alias("at"), w.alias("word"))),
                    lambda h: (F.length(h.word) >= LEAST_LENGTH) & h.word.rlike("[0-9]"))
    around = F.transform(hits, lambda h: F.struct(
        h.at.alias("at"), h.word.alias("word"), F.get("words", h.at - 1).alias("one"), F.get("words", h.at - 2).alias("two"),
        F.get("words", h.at + 1).alias("next")))
    # What stands before each candidate in its word, back to the candidate before it.
    heads = F.split("hit.word", CANDIDATE)
    runs = F.transform(F.regexp_extract_all("hit.word", F.lit(CANDIDATE), F.lit(0)), lambda v, i: F.struct(
        v.alias("value"), F.regexp_extract_all(F.get("heads", i), F.lit(NAME), F.lit(0)).alias("names")))
    last, second = plain(F.try_element_at("names", F.lit(-1))), plain(F.try_element_at("names", F.lit(-2)))
    return (
        docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(path_column).cast("string").alias("path"))
        .select("id", "path", words.alias("words")).where("words IS NOT NULL")
        .select("id", "path", F.explode(around).alias("hit")).withColumn("heads", heads)
        .select("id", "path", F.col("hit.at").cast("long").alias("word"), plain(F.col("hit.one")).alias("one"),
                plain(F.col("hit.two")).alias("two"), plain(F.col("hit.next")).alias("after"), F.posexplode(runs).alias("run", "found"))
        .select("id", "path", "word", "run", "found.*", "one", "two", "after")
        .select("id", "word", "run", "value", F.when(last != "", last).otherwise(F.col("one")).alias("before"),
                F.when(last == "", F.col("two")).when(second != "", second).otherwise(F.col("one")).alias("earlier"),
                "after", F.coalesce("path", F.lit("")).alias("path"))
    )


def common_words(candidates: DataFrame, most: int = 300) -> list[str]:
    """The words of four letters or more that stand beside most candidates, a dictionary of bounded size."""
    words = candidates.select(F.explode(F.array("before", "earlier", "after")).alias("word")).where(F.length("word") >= 4)
    rows = words.where(~F.col("word").rlike(r"[^a-z]")).groupBy("word").count().orderBy(F.desc("count"), "word").limit(most).collect()
    return [r.word for r in rows]


def with_shape(candidates: DataFrame, dictionary: list[str]) -> DataFrame:
    """Add the features that the candidate itself gives."""
    value, size = F.col("value"), F.length("value")

    def share(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / size

    known = "|".join(sorted(dictionary, key=lambda w: (-len(w), w))) or r"(?!)"
    return candidates.withColumns({
        "length": size.cast("double"), "digits": share("[0-9]"), "capitals": share("[A-Z]"),
        "hexadecimal": value.rlike("^[0-9a-fA-F]+$").cast("double"),
        "changes": share("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"),
        "variety": F.size(F.array_distinct(F.split(value, ""))) / size,
        "dictionary": 1 - F.length(F.regexp_replace(F.lower(value), known, "")) / size,
    })


def with_places(candidates: DataFrame, findings: DataFrame, own: bool) -> DataFrame:
    """Add, for each of ``PLACES``, the share of secrets among labelled findings with the same value.

    ``own`` leaves a finding's own label out of its share, so that the forest
    does not learn from the answer.
    """
    overall = findings.agg(F.coalesce(F.avg("secret"), F.lit(0.5))).first()[0]
    out = candidates
    for place in PLACES:
        seen = findings.groupBy(place).agg(F.sum("secret").alias("_secrets"), F.count(F.lit(1)).alias("_all"))
        less = F.col("secret") if own else F.lit(0)
        one = F.lit(1) if own else F.lit(0)
        out = out.join(seen, place, "left").withColumn(
            f"{place}_share", (F.coalesce("_secrets", F.lit(0)) - F.when(F.col("_all").isNotNull(), less).otherwise(0) + PRIOR * overall)
            / (F.coalesce("_all", F.lit(0)) - F.when(F.col("_all").isNotNull(), one).otherwise(0) + PRIOR)).drop("_secrets", "_all")
    return out


def scan_secrets(candidates: DataFrame, labelled: DataFrame, trees: int = 40, sample_rows: int = 50_000) -> DataFrame:
    """``id, word, run, value, probability, secret`` of every candidate.

    ``candidates`` comes from ``find_candidates``; ``labelled`` holds ``id,
    word, run`` and ``secret`` (1 or 0) of reviewed findings, of which about
    ``sample_rows`` are used; without ``run`` they are of each word's first candidate.  Without both secrets and false alarms among
    them nothing can be learnt, and every candidate stays, with probability 1.
    """
    candidates = stored(candidates, "secret-candidates")
    if "run" not in labelled.columns:
        labelled = labelled.withColumn("run", F.lit(0))
    share = min(1.0, sample_rows / max(1, labelled.count()))
    reviewed = labelled.where(F.pmod(F.xxhash64("id", "word"), F.lit(1_000_000)) < int(share * 1_000_000))
    findings = stored(candidates.join(
        reviewed.select("id", "word", "run", F.col("secret").cast("int").alias("secret")), ["id", "word", "run"]), "findings")
    if findings.select("secret").distinct().count() < 2:
        return candidates.select("id", "word", "run", "value", F.lit(1.0).alias("probability"), F.lit(True).alias("secret"))
    dictionary = common_words(candidates)
    forest = RandomForestClassifier(labelCol="secret", numTrees=trees, maxDepth=6, seed=7)
    model = Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), forest]).fit(
        stored(with_shape(with_places(findings, findings, own=True), dictionary), "secret-training"))
    judged = model.transform(with_shape(with_places(candidates, findings, own=False), dictionary))
    chance = vector_to_array("probability")[1]
    return judged.select("id", "word", "run", "value", chance.alias("probability"), (chance >= 0.5).alias("secret"))
