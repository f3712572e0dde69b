"""Terms of a vocabulary table inside texts, for vocabularies of any size.

``functions.text.first_contained`` tries a short fixed list one by one.  Here
the terms are an index by their first characters: a text is cut only where a
term may begin, and only to the lengths that terms with that beginning have.
What is cut out is then joined with the terms themselves, so a common
beginning never pairs a text with all the terms that share it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: First characters by which terms are found; shorter terms are found whole.
INDEXED = 2


def first_terms(texts: DataFrame, terms: DataFrame, column: str = "text") -> DataFrame:
    """Each distinct text that holds a term, with the row of its first term.

    ``terms`` has the columns ``term`` and ``priority`` and any others; of all
    terms that occur in a text, the one with the lowest priority counts, then
    the lowest term.  Text compares exactly.  Null and empty terms occur
    nowhere, and texts without a term are not returned.
    """
    # Empty texts need no filter: they have no beginning that a term has.  A filter would move down
    # into whatever computes ``texts``, and a caller that joins the result with them would compute them twice.
    terms = terms.where("term != ''")
    beginning = F.substring("term", 1, INDEXED)
    index = terms.groupBy(beginning.alias("_begins")).agg(F.collect_set(F.length("term")).alias("_lengths"))
    places = (
        texts.select(F.col(column).alias("_text")).distinct()
        .select("_text", F.explode(F.sequence(F.lit(1), F.length("_text"))).alias("_at"))
        .select("_text", "_at", F.explode(F.array_distinct(F.array(
            *(F.substring(F.col("_text"), F.col("_at"), F.lit(k)) for k in range(1, INDEXED + 1))))).alias("_begins"))
    )
    cut = places.join(index, "_begins").select("_text", "_at", F.explode("_lengths").alias("_length")).select(
        "_text", F.substring(F.col("_text"), F.col("_at"), F.col("_length")).alias("term")).distinct()
    others = [c for c in terms.columns if c not in ("term", "priority")]
    found = cut.join(terms, "term").groupBy("_text").agg(F.min(F.struct("priority", "term", *others)).alias("_first"))
    return found.select(F.col("_text").alias(column), *(F.col(f"_first.{c}").alias(c) for c in ("term", "priority", *others)))
