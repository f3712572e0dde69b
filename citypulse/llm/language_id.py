"""Language identification with hyperdimensional letter-trigram profiles.

Every letter has a fixed random vector of +1 and -1.  A trigram's vector
binds (multiplies) its letters' vectors, each permuted (rotated) by its place
in the trigram; a text's profile bundles (adds) the vectors of its trigrams.
A language's prototype is the sum of its texts' normalised profiles, and a
text gets the language whose prototype has the largest cosine with its own
profile.  Word boundaries count as a letter of their own; case is ignored.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 512
#: Letter classes: 0 is a word boundary, a to z have their own, other letters share the rest.
LETTERS = 64
#: Texts whose trigram counts are held at once.
BLOCK = 256
UNKNOWN = "und"


def _letter_classes() -> np.ndarray:
    """Letter class of every code point up to the last letter, and one 0 for all others."""
    table = np.zeros(0x32001, dtype=np.uint8)
    for point in range(0x32000):
        if chr(point).isalpha():
            low = ord(chr(point).lower()[0])
            table[point] = low - 96 if 97 <= low <= 122 else 27 + low % (LETTERS - 27)
    return table


LETTER_CLASSES = _letter_classes()
LETTER_VECTORS = np.random.default_rng(7).choice(np.array([-1, 1], dtype=np.float32), (LETTERS, DIMENSIONS))


def _trigram_vectors(trigrams: np.ndarray) -> np.ndarray:
    """Bound vectors of trigram codes (three letter classes in base ``LETTERS``)."""
    letters = LETTER_VECTORS
    first, second = np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1)
    return first[trigrams // LETTERS**2] * second[trigrams // LETTERS % LETTERS] * letters[trigrams % LETTERS]


def profiles(texts: list[str]) -> np.ndarray:
    """Unit-length profile of each text; all zero for a text without letters."""
    points = np.frombuffer(("".join(f" {t}" for t in texts) + " ").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letters = LETTER_CLASSES[np.minimum(points, 0x32000)].astype(np.int32)
    owner = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])[1:]
    trigrams = (letters[:-2] * LETTERS + letters[1:-1]) * LETTERS + letters[2:]
    inside = letters[1:-1] > 0
    trigrams, owner = trigrams[inside], owner[inside]
    seen = np.zeros(LETTERS**3, dtype=bool)
    seen[trigrams] = True
    kinds = np.flatnonzero(seen)
    place = np.zeros(LETTERS**3, dtype=np.int64)
    place[kinds] = np.arange(len(kinds))
    counts = np.bincount(owner * len(kinds) + place[trigrams], minlength=len(texts) * len(kinds))
    bundled = np.sqrt(counts.reshape(len(texts), len(kinds)).astype(np.float32)) @ _trigram_vectors(kinds)
    length = np.linalg.norm(bundled, axis=1, keepdims=True)
    return np.divide(bundled, length, out=np.zeros_like(bundled), where=length > 0)


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            yield batch.slice(at, BLOCK)


def _sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language the sum of the profiles of one task's texts."""
    total: dict[str, np.ndarray] = {}
    for block in _blocks(batches):
        found = profiles([t or "" for t in block.column(1).to_pylist()])
        for lang, profile in zip(block.column(0).to_pylist(), found, strict=True):
            total[lang] = total.get(lang, 0) + profile.astype(np.float64)
    yield pa.record_batch([pa.array(list(total), pa.string()), pa.array([v.tolist() for v in total.values()], pa.list_(pa.float64()))],
                          names=["lang", "profile"])


def learn_prototypes(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang",
                     sample_rows: int = 20_000) -> dict[str, list[float]]:
    """Prototype per language, learnt from about ``sample_rows`` rows with a language.

    The sample is drawn by a hash of the text, so reruns agree.  The result
    has one vector per language and is small enough for every task.
    """
    rows = labelled.where(F.col(lang_column).isNotNull()).select(
        F.col(lang_column).cast("string").alias("lang"), F.col(text_column).alias("text"))
    share = min(1.0, sample_rows / max(1, rows.count()))
    if share < 1:
        rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))
    sums = (
        rows.mapInArrow(_sums, "lang string, profile array<double>")
        .select("lang", F.posexplode("profile").alias("at", "value"))
        .groupBy("lang", "at").agg(F.sum("value").alias("value"))
        .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("profile"))
    )
    return {r.lang: [v.value for v in r.profile] for r in sums.collect()}


def _guesser(prototypes: dict[str, list[float]]) -> Callable:
    langs = sorted(prototypes)
    matrix = np.array([prototypes[k] for k in langs], dtype=np.float32).reshape(len(langs), -1)
    matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)

    def guess(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            found = profiles([t or "" for t in block.column(1).to_pylist()])
            known = found.any(axis=1) & bool(langs)
            near = found @ matrix.T if langs else np.zeros((len(found), 1), dtype=np.float32)
            best = near.argmax(axis=1)
            yield pa.record_batch([
                block.column(0),
                pa.array([langs[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)], pa.string()),
                pa.array(np.where(known, near.max(axis=1).clip(0, 1), 0).astype(np.float64)),
            ], names=["id", "lang_pred", "score"])
    return guess


def identify_language(docs: DataFrame, prototypes: dict[str, list[float]], id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """``id, lang_pred, score`` for every row of ``docs``, from the text alone.

    ``score`` is the cosine with the chosen prototype, cut to 0..1.  A null
    text, a text without letters, or an empty set of prototypes gives ``und``
    and 0.  Equal cosines choose the first language in code-point order.
    Other columns of ``docs`` play no part.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(_guesser(prototypes), "id long, lang_pred string, score double")


def fold(id_column: str, folds: int) -> Column:
    """Fold number of a row: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds
