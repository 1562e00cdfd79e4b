"""Best-fit packing of tokenised documents into fixed-length sequences.

The lengths are at most the sequence length, so their histogram is small
however many documents there are. Over it a configuration linear program is
solved: choose how often to use each filling of a sequence (a multiset of
lengths) so that every length is covered with the fewest sequences.
Multiplicative weights put a price on each length, and a knapsack dynamic
program finds the filling that is worth most at those prices. The fractional
solution is rounded down, and what it leaves over is packed best fit.
The resulting plan, bounded by the sequence length, is sent to the tasks, which
place each piece by its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.byte_pairs import byte_letters, load_tokenizer
from tillsight.llm.tables import ids_and_texts, map_texts, stored, worker_memory

#: Chunks of text whose ids a Python worker remembers before it drops the later half, and how long they may be.
REMEMBERED_CHUNKS, REMEMBERED_CHARS = 300_000, 40
#: Pieces of one length are ranked in this many groups, so that no task ranks a common length alone.
RANK_GROUPS = 64
#: Lengths that differ by less than one part in this many are alike to the linear program.
#: With fewer it plans more of the sequences, but leaves more room in them.
GRAIN = 300
#: Signs that often follow a word. An apostrophe may join it to letters after it.
MARKS = ".,;:!?()[]{}\"#$%&*+-/=@_~"


def _word_and_marks(chunk: str) -> tuple[str, str]:
    """Split a chunk so that few different words need the tokenizer.

    The tokenizer ignores case and always parts a letter from the signs after
    it. Only letters whose lower case is one letter are changed.
    """
    word = chunk.lower() if chunk.isascii() or max(chunk) < "\u0130" else chunk
    bare = word.rstrip(MARKS)
    return (bare, word[len(bare) :]) if bare != word and bare[-1:].isalpha() else (word, "")


def _word_encoder(tokenizer) -> Callable[[list[str]], Iterable[bytes]]:
    """A function that gives the ids of words and signs as little-endian unsigned 32-bit numbers.

    Words of common letters alone need no normalising and no splitting, so
    they go to the tokenizer's model at once, which is twice as fast.
    """
    model, letters = tokenizer.model, {b: c for c, b in byte_letters().items()}

    def encode(words: list[str]) -> Iterable[bytes]:
        plain = [w.isalpha() and (w.isascii() or max(w) < "\u0130") for w in words]
        others = [w for w, direct in zip(words, plain, strict=True) if not direct]
        found = iter(tokenizer.encode_batch_fast(others, add_special_tokens=False))
        for word, direct in zip(words, plain, strict=True):
            if direct:
                written = word if word.isascii() else word.encode().decode("latin-1").translate(letters)
                yield array("I", [t.id for t in model.tokenize(written)]).tobytes()
            else:
                yield array("I", next(found).ids).tobytes()

    return encode


def token_pieces(docs: DataFrame, tokenizer_file: str, max_tokens: int, end_id: int = 1) -> DataFrame:
    """Tokenise each text, add ``end_id``, and cut what exceeds ``max_tokens``.

    Returns doc_id, piece (from 0), start (ids of the document before it),
    length and ids_crc32 (CRC-32 of the ids as little-endian unsigned 32-bit
    numbers). A null text counts as empty and gives one piece with ``end_id``
    alone. The tokenizer must ignore case and never join text across blanks or
    newlines, so each blank-separated chunk is tokenised once and remembered.
    """

    def start():
        encode = _word_encoder(load_tokenizer(tokenizer_file))
        known: dict[str, bytes] = worker_memory(tokenizer_file)
        known[""] = b""
        end = np.uint32(end_id).astype("<u4").tobytes()

        def work(ids: list, texts: list) -> Iterable[dict]:
            for at in range(0, len(texts), 200):
                chunks = [t.replace("\n", " ").split(" ") for t in texts[at : at + 200]]
                if len(known) > REMEMBERED_CHUNKS:
                    for chunk in list(known)[REMEMBERED_CHUNKS // 2 :]:  # common chunks came first
                        del known[chunk]
                parts = {chunk: _word_and_marks(chunk) for chunk in set().union(*chunks).difference(known)}
                new = list({x for pair in parts.values() for x in pair}.difference(known))
                known.update(zip(new, encode(new), strict=True))
                for chunk, (word, marks) in parts.items():
                    if chunk != word:
                        known[chunk] = known[word] + known[marks]
                rows = []
                for doc_id, words in zip(ids[at : at + 200], chunks, strict=True):
                    tokens = b"".join(map(known.__getitem__, words)) + end
                    for piece, b in enumerate(range(0, len(tokens), 4 * max_tokens)):
                        part = tokens[b : b + 4 * max_tokens]
                        rows.append((doc_id, piece, b // 4, len(part) // 4, zlib.crc32(part)))
                for chunk in [c for c in {*parts, *new} if len(c) > REMEMBERED_CHARS]:
                    del known[chunk]
                yield dict(zip(("doc_id", "piece", "start", "length", "ids_crc32"), zip(*rows, strict=True), strict=True))

        return work

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return map_texts(ids_and_texts(docs), start, schema)


def best_filling(prices: np.ndarray, size: int) -> np.ndarray:
    """The lengths that fill ``size`` at the highest total price.

    ``prices[l]`` is the price of length l; the knapsack may repeat lengths.
    """
    worth, last = np.zeros(size + 1), np.zeros(size + 1, np.int64)
    lengths = np.flatnonzero(prices > 0)
    for room in range(1, size + 1):
        fits = lengths[: np.searchsorted(lengths, room, "right")]
        if len(fits):
            totals = worth[room - fits] + prices[fits]
            k = int(totals.argmax())
            worth[room], last[room] = totals[k], fits[k]
    chosen, room = [], size
    while room > 0 and last[room]:
        chosen.append(last[room])
        room -= last[room]
    return np.array(chosen, np.int64)


def solve_fillings(counts: np.ndarray, size: int, steps: int, rate: float) -> list[tuple[int, np.ndarray]]:
    """Fractional solution of the linear program, rounded down: (times, lengths of a filling).

    Each step spends an equal share of the sequences on the filling that is
    worth most, and raises the prices of lengths that are behind.
    """
    lengths = np.arange(size + 1)
    target = (counts * lengths).sum() / size
    # Large pieces are harder to place and start at more than their share.
    weights = np.where(counts > 0, (lengths / size) ** 1.1, 0.0)
    covered, uses = np.zeros(size + 1), {}
    for step in range(1, steps + 1):
        filling = best_filling(weights, size)
        np.add.at(covered, filling, target / steps)
        key = tuple(sorted(filling.tolist(), reverse=True))
        uses[key] = uses.get(key, 0) + target / steps
        behind = np.clip((counts * step - covered * steps) / np.maximum(counts, 1) / 8, -1, 1)
        weights = np.where(counts > 0, weights * np.exp(rate * behind), 0.0)
    return [(int(times), np.array(key)) for key, times in sorted(uses.items(), key=lambda x: -x[1]) if times >= 1]


def plan_fillings(counts: np.ndarray, size: int, steps: int = 100, rate: float = 0.02, grain: int = GRAIN) -> list[tuple[int, dict[int, int]]]:
    """How often to use which filling so that every piece has a place.

    ``counts[l]`` is the number of pieces of length l. Returns (times,
    {length: pieces}) pairs that cover the counts exactly.

    The linear program sees lengths in classes, each a ``grain``-th wide, so
    that one filling serves many pieces. Sequences are made up from the longest
    piece left, by a filling that the program has for its class. A place takes
    the longest piece left in its class, and the last place whatever pieces
    fill the room best; so does all the room where the program has no filling.
    """
    left = counts.astype(np.int64).copy()
    there = np.flatnonzero(left)
    if not len(there):
        return []
    # The class of a length is named by the longest length in it.
    number = np.floor(np.log(there) * grain).astype(np.int64)
    top = np.zeros(size + 1, np.int64)
    top[there] = there[np.searchsorted(number, number, "right") - 1]
    members = {int(t): there[top[there] == t][::-1].tolist() for t in np.unique(top[there])}
    planned: dict[int, list[list]] = {}
    for times, filling in solve_fillings(np.bincount(top, left, size + 1), size, steps, rate):
        planned.setdefault(int(filling[0]), []).append([times, filling[:-1].tolist()])

    plan: list[tuple[int, dict[int, int]]] = []
    while (there := np.flatnonzero(left)).size:
        fillings = planned.get(int(top[there[-1]]), [])
        filling: dict[int, int] = {}
        for t in fillings[-1][1] if fillings else ():
            length = next((m for m in members[t] if left[m] > filling.get(m, 0)), None)
            if length is not None:
                filling[length] = filling.get(length, 0) + 1
        room, k = size - sum(length * n for length, n in filling.items()), there.size - 1
        while k >= 0:
            length = int(there[k])
            n = min(room // length, int(left[length]) - filling.get(length, 0))
            if n > 0:
                filling[length] = filling.get(length, 0) + n
                room -= n * length
            k = min(k - 1, int(np.searchsorted(there, room, "right")) - 1)
        times = min(int(left[length]) // n for length, n in filling.items())
        if fillings:
            times = min(times, fillings[-1][0])
            fillings[-1][0] -= times
            if not fillings[-1][0]:
                fillings.pop()
        for length, n in filling.items():
            left[length] -= n * times
        plan.append((times, filling))
    return plan


def _placing(plan: list[tuple[int, dict[int, int]]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, pieces a sequence, offset), by length and rank."""
    rows, used, sequence = [], {}, 0
    for times, filling in plan:
        offset = 0
        for length, n in filling.items():
            rows.append((length, used.get(length, 0), sequence, n, offset))
            used[length] = used.get(length, 0) + n * times
            offset += n * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, max_tokens: int) -> DataFrame:
    """Add sequence_id and offset to pieces of 1 to ``max_tokens`` tokens.

    Sequences hold at most ``max_tokens`` tokens and their pieces lie without
    gaps from offset 0. An empty table gives an empty table; equal rows are
    separate pieces. ``pieces`` is read twice and must be stored.
    """
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_GROUPS))
    pieces = pieces.withColumn("rank_group", group)
    sizes = pieces.groupBy("length", "rank_group").count()
    sizes = sizes.toPandas()  # at most max_tokens x RANK_GROUPS rows
    sizes = sizes.sort_values(["length", "rank_group"])
    counts = np.zeros(max_tokens + 1, np.int64)
    np.add.at(counts, sizes["length"].to_numpy(np.int64), sizes["count"].to_numpy(np.int64))
    placing = _placing(plan_fillings(counts, max_tokens))
    before = np.zeros((max_tokens + 1) * RANK_GROUPS, np.int64)
    key = sizes["length"].to_numpy(np.int64) * RANK_GROUPS + sizes["rank_group"].to_numpy(np.int64)
    before[key] = sizes.groupby("length")["count"].cumsum() - sizes["count"]
    shared = pieces.sparkSession.sparkContext.broadcast((placing, before))

    def place(batches):
        rows, earlier = shared.value
        keys = rows[:, 0] << 44 | rows[:, 1]
        for batch in batches:
            length, group_no, rank = (batch.column(n).to_numpy() for n in ("length", "rank_group", "rank"))
            rank = rank - 1 + earlier[length * RANK_GROUPS + group_no]
            _, first, sequence, n, offset = rows[np.searchsorted(keys, length << 44 | rank, "right") - 1].T
            rank = rank - first
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2], pa.array(sequence + rank // n), pa.array(offset + rank % n * length)],
                names=[*batch.schema.names[:-2], "sequence_id", "offset"],
            )

    order = Window.partitionBy("length", "rank_group").orderBy("doc_id", "piece")
    kept = [c for c in pieces.columns if c != "rank_group"]
    ranked = pieces.select(*kept, "rank_group", F.row_number().over(order).cast("long").alias("rank"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema if f.name != "rank_group")
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str, max_tokens: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenise, cut and pack documents: one row per piece with its place."""
    return pack_pieces(stored(token_pieces(docs, tokenizer_file, max_tokens, end_id), "pieces"), max_tokens)
