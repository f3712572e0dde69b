"""Language-model scores by logistic context mixing, beside a smoothed word model.

The mixing model predicts a text bit by bit.  Its predictors count how often a
bit was 1 after a context: the last two bytes of the word, the whole word so
far, and, for a word's first byte, also the word before.  Their
predictions are combined in the logistic domain with weights chosen by a gate
(bit position, and how often the contexts were seen), and refined by a table
that maps each combined prediction to what was observed.  Weights and
refinement are learnt from every bit of every training text: a table of bounded
size counts how often the predictors said what, and what the bit was.  The
contexts' counts leave out the very occurrence that is scored.

The counters live in partitions by context hash, whose number follows the size
of the corpus, so no task ever holds them all.  Texts are packed into blocks.
A block asks each partition once for every distinct context that it holds, and
adds how often it does; the answers come back in the same order.  A context
that stands in every text is therefore one item a block.  The words that the
word model counts travel with them.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.llm.stored import stored
from citypulse.llm.text import mix, run_hashes, text_chunks, word_hashes

#: Bytes of text in a block; longer texts are continued in further blocks.
BLOCK_BYTES = 6 << 20
#: Bytes of text whose contexts share a partition.
PART_BYTES = 4 << 20
#: A byte that no text holds marks a text's end.
END = 0xFF
PREDICTORS = 3
#: Gates: bit position times how often the word so far and the one after the word before were seen.
SEEN = 4
GATES = 8 * SEEN * SEEN
LEVELS = 24
#: Bounds of a predictor's weight: none is ever turned around by a few bad guesses.
WEIGHTS = (0.05, 1.5)
START = 0.4
#: Steps in which log odds are sent.
SCALE = 4
#: What a predictor says, rounded to whole log odds from -8 to 8, where weights are learnt.
SAYS = 17
CELLS = GATES * 2 * SAYS ** PREDICTORS
#: Bits of a context's hash, and of the byte after it, within a partition, whose size is bounded.
KEY_BITS = 38
KEY_BYTES = 5
#: Bytes whose bits are predicted at once, few enough for a processor's cache.
CHUNK = 1 << 13

BLOCKS = "block long, training boolean, rows array<long>, ids array<long>, ends array<long>, text binary"
ASKED = "part int, block long, training boolean, items long, keys binary, often binary, words binary, counts binary"
ANSWERS = "block long, part int, training boolean, guesses binary, items long, counts binary, words long, kinds long"
SCORES = "row long, id long, training boolean, bytes long, words long, known long, sums double, score double"


def _spaces(text: np.ndarray) -> np.ndarray:
    """Which bytes end a word."""
    return (text == 32) | (text - np.uint8(9) < 5) | (text == END)


def _cuts(data: np.ndarray, size: int) -> list[int]:
    """Where a long text is cut: after the first space behind every ``size`` bytes."""
    cuts = [0]
    while len(data) - cuts[-1] > 2 * size:
        at = cuts[-1] + size
        while at < len(data) and not _spaces(data[at:at + size]).any():
            at += size
        if at >= len(data):
            break
        cuts.append(at + int(np.argmax(_spaces(data[at:at + size]))) + 1)
    return [*cuts, len(data)]


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts (``id, text, training``) in blocks."""
    number = TaskContext.get().partitionId() << 33
    waiting: dict[bool, list[pa.RecordBatch]] = {True: [], False: []}

    def blocks(training: bool) -> Iterator[pa.RecordBatch]:
        nonlocal number
        table = pa.Table.from_batches(waiting[training])
        waiting[training] = []
        ids, texts = (pa.concat_arrays(table.column(k).cast(kind).chunks) for k, kind in ((0, pa.int64()), (1, pa.large_binary())))
        for own, data, offsets in text_chunks(ids, texts, BLOCK_BYTES):
            rows = np.arange(number, number + len(own))
            cuts = _cuts(data, BLOCK_BYTES) if len(own) == 1 else [0, len(data)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                ends = [b - a] if len(own) == 1 else offsets[1:]
                yield pa.record_batch(
                    [pa.array([number]), pa.array([training]), pa.array([rows]), pa.array([own.to_pylist()], pa.list_(pa.int64())),
                     pa.array([np.asarray(ends, dtype=np.int64)]), pa.array([pa.Codec("zstd", 3).compress(data[a:b].tobytes(), asbytes=True)], pa.binary())],
                    names=["block", "training", "rows", "ids", "ends", "text"])
                number += 1
            number += len(own)

    for batch in batches:
        for training in waiting:
            part = batch.filter(batch.column(2) if training else pc.invert(batch.column(2)))
            if len(part):
                waiting[training].append(part)
                if sum(b.nbytes for b in waiting[training]) > BLOCK_BYTES:
                    yield from blocks(training)
    for training in waiting:
        if waiting[training]:
            yield from blocks(training)


def _unpacked(ends: pa.Scalar, text: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, row offsets) of a block."""
    offsets = np.concatenate([[0], ends.values.to_numpy()]).astype(np.int64)
    size = int(offsets[-1])
    return np.frombuffer(pa.decompress(text.as_buffer(), size, "zstd") if size else b"", dtype=np.uint8), offsets


@dataclass
class Pieces:
    """The distinct pieces of some texts, and where they stand; a piece is a word with the space after it."""

    #: Bytes of all distinct pieces, with each piece's first byte and length.
    text: np.ndarray
    first: np.ndarray
    lengths: np.ndarray
    #: Text, distinct piece and distinct pair of every piece in order.
    owner: np.ndarray
    piece: np.ndarray
    follows: np.ndarray
    #: Of every pair: hash of the piece before, and the piece whose first byte follows it.
    before: np.ndarray
    after: np.ndarray

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(distinct words in the order of their hashes, pieces that have a word, its place among those words)."""
        hashes, at = word_hashes(np.where(self.text == END, np.uint8(32), self.text), np.append(self.first, len(self.text)))
        words, which = np.unique(hashes, return_inverse=True)
        return words, np.flatnonzero(np.diff(at)), which


@dataclass
class Contexts:
    """A block's distinct contexts, and where each of its bytes finds its own.

    ``word`` and ``two`` have the item of every distinct beginning of a piece,
    ``pair`` that of the first byte of a piece after the piece before.
    """

    keys: np.ndarray
    often: np.ndarray
    word: np.ndarray
    two: np.ndarray
    pair: np.ndarray
    #: Byte value of every beginning, and the beginning that each pair ends with.
    value: np.ndarray
    heads: np.ndarray
    #: Beginnings of all bytes of the distinct pieces.
    begun: np.ndarray
    pieces: Pieces


def _keys(context: np.ndarray, byte: np.ndarray, parts: int) -> np.ndarray:
    """Partition, context and the byte that follows, in one number."""
    hashed = mix(context)
    part = (hashed >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    return part << np.uint64(KEY_BITS) | (hashed & np.uint64((1 << KEY_BITS - 8) - 1)) << np.uint64(8) | byte


def _news(ordered: np.ndarray) -> np.ndarray:
    """Where a value differs from the one before."""
    new = np.ones(len(ordered), dtype=bool)
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    return new


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes in their order, where each first stands, and the distinct hash of every place."""
    # Numbers are sorted much faster than places, so each place stands in the low bits of its hash.
    size = np.uint64(len(values).bit_length())
    order = values >> size
    order <<= size
    order |= np.arange(len(values), dtype=np.uint64)
    order.sort()
    new = _news(order >> size)
    order &= (np.uint64(1) << size) - np.uint64(1)
    order = order.view(np.int64)
    first = order[new]
    kinds = values[first]
    if (kinds * np.diff(np.flatnonzero(new), append=len(values)).view(np.uint64)).sum() != values.sum():
        # Some hashes differ in their low bits only.
        order = np.argsort(values, kind="stable")
        new = _news(values[order])
        first = order[new]
        kinds = values[first]
    which = np.empty(len(values), dtype=np.int32)
    which[order] = np.cumsum(new, dtype=np.int32) - np.int32(1)
    return kinds, first, which


def find_pieces(data: np.ndarray, offsets: np.ndarray) -> Pieces:
    """Distinct pieces of some texts."""
    text = np.concatenate([np.insert(data, offsets[1:], END), np.zeros(8, np.uint8)])
    stops = np.flatnonzero(_spaces(text[:-8])) + 1
    starts = np.concatenate([[0], stops[:-1]]).astype(np.int64)
    lengths = stops - starts
    cuts = np.searchsorted(starts, offsets + np.arange(len(offsets)))
    owner = np.repeat(np.arange(len(cuts) - 1, dtype=np.int32), np.diff(cuts))
    names, at, piece = _distinct(run_hashes(text, starts, lengths))

    # Each piece's first byte after the piece before; none stands before a text's first.
    before = np.zeros(len(starts), dtype=np.uint64)
    before[1:] = names[piece[:-1]]
    before[cuts[:-1]] = 0
    before = mix(before + np.uint64(7))
    _, pair_at, follows = _distinct(mix(before * np.uint64(3) ^ text[starts]))

    starts, lengths = starts[at], lengths[at]
    first = np.cumsum(lengths) - lengths
    own = text[np.arange(int(lengths.sum())) + np.repeat(starts - first, lengths)]
    return Pieces(own, first, lengths, owner, piece, follows, before[pair_at], piece[pair_at])


def _beginnings(pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(context, last two bytes before, byte) of the distinct beginnings of the distinct pieces, and each byte's beginning."""
    own, first, lengths = pieces.text, pieces.first, pieces.lengths
    place = np.arange(len(own), dtype=np.int32) - np.repeat(first.astype(np.int32), lengths)
    powers = np.multiply.accumulate(np.full(int(lengths.max(initial=0)) + 1, 0x9E3779B97F4A7C15, dtype=np.uint64))
    sums = np.zeros(len(own) + 1, dtype=np.uint64)
    np.cumsum((own + np.uint64(1)) * powers[place], out=sums[1:])
    begins = np.repeat(sums[first], lengths)
    _, some, begun = _distinct(sums[1:] - begins)
    one, two = (np.where(place[some] >= k, own[np.maximum(some - k, 0)] + np.uint64(1), np.uint64(0)) for k in (1, 2))
    return sums[some] - begins[some], one | two << np.uint64(9), own[some], begun


def find_contexts(data: np.ndarray, offsets: np.ndarray, parts: int) -> Contexts:
    """Distinct contexts of some texts, sorted by partition."""
    pieces = find_pieces(data, offsets)
    word, last, value, begun = _beginnings(pieces)
    heads = begun[pieces.first[pieces.after]]
    times = np.bincount(pieces.piece, minlength=len(pieces.first)).astype(float)
    many = np.bincount(begun, np.repeat(times, pieces.lengths), len(value))
    # Bytes after a beginning, or after a piece, are distinct already.
    _, at, two = _distinct(mix(last << np.uint64(8) | value))
    keys = np.concatenate([_keys(mix(context + np.uint64(k)), byte, parts) for k, context, byte in (
        (1, word, value), (2, last[at], value[at]), (3, pieces.before, value[heads]))])
    often = np.concatenate([many, np.bincount(two, many, len(at)), np.bincount(pieces.follows, minlength=len(heads))])
    order = np.argsort(keys)
    place = np.empty(len(keys), dtype=np.int32)
    place[order] = np.arange(len(keys), dtype=np.int32)
    return Contexts(keys[order], often[order].astype(np.int64), place[:len(value)], place[len(value) + two], place[len(value) + len(at):],
                    value, heads, begun, pieces)


def _planes(values: np.ndarray, size: int) -> bytes:
    """The ``size`` low bytes of some numbers, compressed place by place."""
    return pa.compress(np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size].T).tobytes(), "zstd", asbytes=True)


def _numbers(packed: pa.Scalar, count: int, size: int) -> np.ndarray:
    """Undo ``_planes``."""
    out = np.zeros((count, 8), dtype=np.uint8)
    if count:
        out[:, :size] = np.frombuffer(pa.decompress(packed.as_buffer(), count * size, "zstd"), np.uint8).reshape(size, count).T
    return out.view("<u8").ravel()


def _ask(parts: int) -> Callable:
    """A block's distinct contexts and words, one row per partition."""
    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, training, ends, text in zip(*(batch.column(k) for k in (0, 1, 4, 5)), strict=True):
                data, offsets = _unpacked(ends, text)
                counted = int(training.as_py())
                found = find_contexts(data, offsets, parts)
                words, spoken, which = found.pieces.words()
                many = np.bincount(which, np.bincount(found.pieces.piece, minlength=len(found.pieces.first))[spoken], len(words)).astype(np.int64)
                cuts = np.searchsorted(found.keys, np.arange(parts + 1).astype(np.uint64) << np.uint64(KEY_BITS))
                word_cuts = np.searchsorted((words >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), np.arange(parts + 1))
                # Sorted keys are sent as steps from one to the next.
                steps = np.diff(found.keys, prepend=np.uint64(0))
                heads = cuts[:-1][np.diff(cuts) > 0]
                steps[heads] = found.keys[heads] & np.uint64((1 << KEY_BITS) - 1)
                some = np.flatnonzero(np.diff(cuts) + np.diff(word_cuts)).tolist()
                yield pa.record_batch(
                    [pa.array(some, pa.int32()), pa.array([block.as_py()] * len(some), pa.int64()), pa.array([training.as_py()] * len(some), pa.bool_()),
                     pa.array(np.diff(cuts)[some], pa.int64()), *(pa.array([_planes(x[cuts[k]:cuts[k + 1]], size) for k in some], pa.binary())
                                                                for x, size in ((steps, KEY_BYTES), (found.often * counted, 4))),
                     *(pa.array([x[word_cuts[k]:word_cuts[k + 1]].tobytes() for k in some], pa.binary()) for x in (words, many * counted))],
                    names=["part", "block", "training", "items", "keys", "often", "words", "counts"])
    return ask


def _answer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counters of a partition, and tell every block what they say of its own contexts.

    Each of a byte's bits is answered by the log odds of what
    stands there, without the occurrence that a training text adds itself.
    """
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    sizes = table.column("items").to_pylist()
    keys, often = ([_numbers(x, n, size) for x, n in zip(table.column(name), sizes, strict=True)] for name, size in (("keys", KEY_BYTES), ("often", 4)))
    words, counts = ([np.frombuffer(x.as_buffer(), kind) for x in table.column(name)] for name, kind in (("words", "<u8"), ("counts", "<i8")))
    spare = np.uint64(64 - KEY_BITS)
    items, _, which = _distinct(np.concatenate([np.cumsum(x) for x in keys]) << spare)
    items = (items >> spare).view(np.int64)
    seen = np.bincount(which, np.concatenate(often), len(items))
    levels = []
    for k in range(9):
        # Sorted items with the same context and the same first k bits stand together.
        new = np.diff(items >> 8 - k, prepend=-1) != 0
        levels.append(np.add.reduceat(seen, np.flatnonzero(new))[np.cumsum(new) - 1] if len(items) else seen)
    kinds, word_of = np.unique(np.concatenate(words), return_inverse=True)
    known = np.bincount(word_of, np.concatenate(counts), len(kinds)).astype(np.int64)

    guesses = np.zeros((2, len(items), 9), dtype=np.int8)
    trained = np.repeat(table.column("training").to_numpy(), sizes)
    for own in (0, 1):
        asked = np.zeros(len(items), dtype=bool)
        asked[which[trained == own]] = True
        # Contexts that stand nowhere else say nothing.
        some = np.flatnonzero(asked & (levels[0] > own))
        left = [np.maximum(x[some] - own, 0) for x in levels]
        for k, (a, b) in enumerate(zip(left, left[1:], strict=False)):
            guesses[own, some, k] = (np.log((b + 0.05) / (a - b + 0.05)) * SCALE).clip(-8 * SCALE, 8 * SCALE).round()
        guesses[own, some, 8] = np.digitize(left[0], [1, 2, 8])
    item, word, codec = 0, 0, pa.Codec("zstd", 4)
    for k, (block, part, training) in enumerate(zip(table.column(1).to_pylist(), table.column(0).to_pylist(), table.column(2).to_pylist(), strict=True)):
        mine, spoken = which[item:item + sizes[k]], word_of[word:word + len(words[k])]
        item, word = item + sizes[k], word + len(words[k])
        yield pa.record_batch(
            [pa.array([block]), pa.array([part], pa.int32()), pa.array([training]), pa.array([codec.compress(guesses[int(training)].take(mine, axis=0), asbytes=True)], pa.binary()), pa.array([len(mine)]),
             pa.array([_planes(known[spoken], 6)], pa.binary()), pa.array([len(spoken)]), pa.array([0 if k else int((known > 0).sum())])],
            names=["block", "part", "training", "guesses", "items", "counts", "words", "kinds"])


class Mixer:
    """Gated weights and refinement; small enough to be sent to every task."""

    def __init__(self) -> None:
        self.weights = np.full((PREDICTORS, GATES), START, dtype=np.float32)
        self.refined = self._expected()

    @staticmethod
    def _expected() -> np.ndarray:
        return np.tile(1 / (1 + np.exp(11 - (np.arange(LEVELS) + 0.5) * 22 / LEVELS)), GATES)

    def _mixed(self, gates: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        return sum(row * self.weights[k][gates] for k, row in enumerate(inputs)).clip(-11, 11)

    @staticmethod
    def _level(mixed: np.ndarray, gates: np.ndarray) -> np.ndarray:
        return gates * LEVELS + ((mixed + 11) * (LEVELS / 22.001)).astype(np.int32)

    def learn(self, cells: np.ndarray, often: np.ndarray) -> None:
        """Fit weights, one predictor after the other, and then the refinement to how ``often`` each cell occurred."""
        gates, bits, *inputs = np.unravel_index(cells, (GATES, 2) + (SAYS,) * PREDICTORS)
        inputs = np.stack(inputs) - SAYS // 2
        for _ in range(40):
            for k, row in enumerate(inputs):
                one = 1 / (1 + np.exp(-self._mixed(gates, inputs)))
                slope = np.bincount(gates, often * (bits - one) * row, GATES) - 20 * (self.weights[k] - START)
                bend = np.bincount(gates, often * one * (1 - one) * row * row, GATES) + 20
                self.weights[k] = (self.weights[k] + (slope / bend).clip(-0.2, 0.2)).clip(*WEIGHTS)
        level = self._level(self._mixed(gates, inputs), gates)
        zeros, ones = (np.bincount(level, often * (bits == bit), GATES * LEVELS) for bit in (0, 1))
        self.refined = (ones + 4 * self._expected()) / (zeros + ones + 4)

    def cost(self, gates: np.ndarray, inputs: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """log10 probability of each byte."""
        mixed = self._mixed(gates, inputs)
        one = 0.5 / (1 + np.exp(-mixed)) + 0.5 * self.refined[self._level(mixed, gates)]
        return np.log10(np.where(bits, one, 1 - one).reshape(-1, 8).prod(axis=1))


def _inputs(found: Contexts, guesses: np.ndarray, seen: np.ndarray, begun: np.ndarray, pair: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(gates, predictions, bits) of bytes, given their beginnings and, for first bytes, the items after the word before."""
    bits = np.unpackbits(found.value[begun]).astype(bool)
    word = found.word[begun]
    asked = [word, found.two[begun]] + ([] if pair is None else [pair])
    signs = (bits * np.float32(2) - np.float32(1)) / np.float32(SCALE)
    inputs = np.empty((len(asked), len(bits)), dtype=np.float32)
    for row, places in zip(inputs, asked, strict=True):
        np.multiply(guesses[places].view(np.int8), signs, out=row)
    gates = (seen[word].astype(np.int32) * SEEN + (0 if pair is None else seen[pair])) * 8
    return (gates[:, None] + np.arange(8, dtype=np.int32)).ravel(), inputs, bits


def _answered(answers: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(a byte's eight guesses in one number, how often seen, word counts) of a block's answers."""
    answers = answers.sort_by("part")
    items = answers.column("items").to_pylist()
    guesses, seen, at = np.empty(sum(items), dtype=np.int64), np.empty(sum(items), dtype=np.int8), 0
    for packed, n in zip(answers.column("guesses"), items, strict=True):
        if n:
            own = pa.decompress(packed.as_buffer(), 9 * n, "zstd")
            guesses[at:at + n] = np.ndarray(n, "<i8", own, strides=(9,))
            seen[at:at + n] = np.frombuffer(own, np.int8)[8::9]
            at += n
    counts = [_numbers(x, n, 6).view(np.int64) for x, n in zip(answers.column("counts"), answers.column("words").to_pylist(), strict=True)]
    return guesses, seen, np.concatenate([np.empty(0, np.int64), *counts])


def _learner(parts: int) -> Callable:
    """How often each cell occurs in one block: a gate, a bit, and what the predictors said of it."""
    def learn(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        data, offsets = _unpacked(blocks.column("ends")[0], blocks.column("text")[0])
        found, (guesses, seen, _) = find_contexts(data, offsets, parts), _answered(answers)
        # First bytes of pieces are told apart by the piece before, all others are not.
        inner = np.delete(np.arange(len(found.value)), np.unique(found.heads))
        counts = np.zeros(CELLS)
        for begun, pair, often in ((inner, None, found.often[found.word[inner]]), (found.heads, found.pair, found.often[found.pair])):
            for at in range(0, len(begun), CHUNK):
                own = slice(at, at + CHUNK)
                gates, inputs, bits = _inputs(found, guesses, seen, begun[own], None if pair is None else pair[own])
                # A predictor that does not know says 0, which is in the middle.
                said = sum(np.rint(row) * np.float32(SAYS ** (PREDICTORS - 1 - k)) for k, row in enumerate(inputs))
                cells = (gates * 2 + bits) * SAYS ** PREDICTORS + (SAYS ** PREDICTORS // 2 + said).astype(np.int64)
                np.add.at(counts, cells, np.repeat(often[own].astype(float), 8))
        cells = np.flatnonzero(counts)
        return pa.table({"cell": cells, "often": counts[cells].astype(np.int64)})
    return learn


def _scorer(parts: int, mixer: Mixer) -> Callable:
    """Score the texts of one block."""
    def score(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        data, offsets = _unpacked(blocks.column("ends")[0], blocks.column("text")[0])
        found, (guesses, seen, counts) = find_contexts(data, offsets, parts), _answered(answers)
        texts = len(offsets) - 1

        def costs(begun: np.ndarray, pair: np.ndarray | None = None) -> np.ndarray:
            cuts = [slice(k, k + CHUNK) for k in range(0, len(begun), CHUNK)]
            return np.concatenate([np.empty(0), *(mixer.cost(*_inputs(found, guesses, seen, begun[own], None if pair is None else pair[own])) for own in cuts)])

        alone = costs(np.arange(len(found.value)))
        pieces = found.pieces
        rest = np.add.reduceat(alone[found.begun], pieces.first) - alone[found.begun[pieces.first]]
        head = costs(found.heads, found.pair)
        total = np.bincount(pieces.owner, rest[pieces.piece] + head[pieces.follows], texts)

        # Counts come in the order of the words' hashes; a piece without a word adds nothing.
        _, spoken, which = pieces.words()
        words, known, sums = np.zeros((3, len(pieces.first)))
        words[spoken], known[spoken], sums[spoken] = 1, counts[which] > 0, np.log10(counts[which] + 0.1)
        words, known, sums = (np.bincount(pieces.owner, x[pieces.piece], texts) for x in (words, known, sums))
        return pa.table({
            "row": blocks.column("rows")[0].values, "id": blocks.column("ids")[0].values, "training": pa.array([blocks.column("training")[0].as_py()] * texts),
            "bytes": np.diff(offsets), "words": words.astype(np.int64), "known": known.astype(np.int64), "sums": sums, "score": total})
    return score


def score_documents(docs: DataFrame) -> DataFrame:
    """``id, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte``, one row per row of ``docs``.

    ``docs`` has ``id`` (long), ``text`` and ``training``, which says whether
    the models may learn from the text (null: no).  ``score`` is the mixing
    model's log10 probability of the whole text.  ``base_score`` sums
    ``log10((c + 0.1) / (N + 0.1 * (V + 1)))`` over the text's words and one
    end, with their counts over the training texts.  A null text is empty.
    Ids may be null or repeated.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("id").cast("long"), "text", F.coalesce("training", F.lit(False)).alias("training"))
    size = docs.agg(F.count_if("training").alias("texts"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size.bytes // PART_BYTES))
    blocks = stored(docs.mapInArrow(_pack, BLOCKS), "score-blocks")
    answers = stored(blocks.mapInArrow(_ask(parts), ASKED).repartitionById(parts, F.col("part")).mapInArrow(_answer, ANSWERS), "score-answers", tidy=True)

    def answered(own: str, function: Callable, schema: str) -> DataFrame:
        return blocks.where(own).groupBy("block").cogroup(answers.where(own).groupBy("block")).applyInArrow(function, schema)

    mixer = Mixer()
    learnt = stored(answered("training", _learner(parts), "cell long, often long").groupBy("cell").agg(F.sum("often").alias("often")), "score-cells", tidy=True)
    mixer.learn(*(x.to_numpy() for x in learnt.toArrow().sort_by("cell").columns))

    # A long text's parts are added up again.
    scores = stored(answered("true", _scorer(parts, mixer), SCORES).groupBy("row").agg(
        F.first("id").alias("id"), F.first("training").alias("training"),
        *(F.sum(c).alias(c) for c in ("bytes", "words", "known", "sums", "score"))), "scores", tidy=True)
    tokens = size.texts + scores.agg(F.coalesce(F.sum(F.when(F.col("training"), F.col("words"))), F.lit(0))).first()[0]
    kinds = answers.agg(F.coalesce(F.sum("kinds"), F.lit(0))).first()[0] + (size.texts > 0)
    return scores.select(
        "id", (F.col("words") + 1).alias("n_tokens"), (F.col("known") + int(size.texts > 0)).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("sums") + float(np.log10(size.texts + 0.1)) - (F.col("words") + 1) * float(np.log10(tokens + 0.1 * (kinds + 1)))).alias("base_score"),
        "score", (-F.col("score") * float(np.log2(10)) / F.greatest("bytes", F.lit(1))).alias("bits_per_byte"))
