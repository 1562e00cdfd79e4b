"""Byte-level BPE encoding and decoding of texts of any length.

Most texts are encoded where they are. The tokenizer never joins text across
the start of a word, so texts are cut there and each different piece is encoded
once and remembered.

A long text would keep one task busy, so it is encoded by tree concatenation:
it is halved until the parts are short enough, the parts are encoded by
different tasks, and neighbours are joined again, pair by pair. A cut may change
the tokens around it. So a window of text around each join is encoded once more
and grows until its first and last tokens are those that the two sides have
there. Tokens that stand next to each other in an encoding are also the encoding
of their own text, so from there on both sides are as the whole text has them.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.tables import ids_and_texts, map_texts, stored, worker_memory

#: Texts with more characters are encoded in parts of at most so many.
PART_CHARS = 1_000_000
#: Pieces of text whose ids a Python worker remembers, and how long they may be.
REMEMBERED, REMEMBERED_CHARS = 400_000, 40
#: Before a blank and the word after it, the tokenizer always parts a text.
WORD_START = re.compile(r"(?= \S)")


def load_tokenizer(tokenizer_file: str):
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encoder(tokenizer_file: str) -> Callable[[list[str]], list[bytes]]:
    """A function that turns texts into their ids, as little-endian unsigned 32-bit numbers."""
    tokenizer = load_tokenizer(tokenizer_file)
    known: dict[str, bytes] = worker_memory(tokenizer_file)

    def encode(texts: list[str]) -> list[bytes]:
        pieces = [WORD_START.split(text) for text in texts]
        if len(known) > REMEMBERED:
            for piece in list(known)[REMEMBERED // 2 :]:  # common pieces came first
                del known[piece]
        new = list(set().union(*pieces).difference(known))
        for piece, found in zip(new, tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            known[piece] = array("I", found.ids).tobytes()
        out = [b"".join(map(known.__getitem__, p)) for p in pieces]
        for piece in new:
            if len(piece) > REMEMBERED_CHARS:
                del known[piece]
        return out

    return encode


def byte_letters() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte, to the byte.

    Printable Latin-1 characters stand for themselves, the other bytes, in
    order, are written as the characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def token_bytes(tokenizer) -> list[bytes]:
    """The bytes that each id stands for."""
    byte_of = byte_letters()
    table = [b""] * (max(tokenizer.get_vocab().values(), default=-1) + 1)
    for token, number in tokenizer.get_vocab().items():
        table[number] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
    return table


def halves(text: str, longest: int, special: list[str]) -> list[str]:
    """The text in parts of at most ``longest`` characters, cut in the middle again and again.

    A cut that would part a special token moves to its start, or else to its end.
    """
    if len(text) <= longest:
        return [text]
    middle = len(text) // 2
    for token in special:
        at = text.find(token, max(middle - len(token) + 1, 0), middle + len(token) - 1)
        if 0 <= at < middle:
            middle = at or len(token)
            break
    if not 0 < middle < len(text):
        return [text]
    return halves(text[:middle], longest, special) + halves(text[middle:], longest, special)


def join_encodings(left: np.ndarray, right: np.ndarray, encode: Callable[[str], np.ndarray], table: list[bytes]) -> np.ndarray:
    """The encoding of two texts in a row, from their own encodings."""
    if not len(left) or not len(right):
        return np.concatenate([left, right])
    i = j = 1
    while True:
        i, j = min(i, len(left)), min(j, len(right))
        before, after = (b"".join(table[t] for t in side) for side in (left[-i:].tolist(), right[:j].tolist()))
        # Tokens may begin or end inside a character, a window may not. Blanks are
        # parted by what follows them, so a window may not end with one either.
        early = before[0] & 0xC0 == 0x80
        late = j < len(right) and (table[right[j]][0] & 0xC0 == 0x80 or after.decode("utf-8", "ignore")[-1:].isspace())
        if not early and not late:
            window = encode((before + after).decode())
            early = i < len(left) and window[0] != left[-i]
            late = j < len(right) and window[-1] != right[j - 1]
            if not early and not late:
                return np.concatenate([left[:-i], window, right[j:]])
        i, j = 2 * i if early else i, 2 * j if late else j


def _encoded_long(texts: DataFrame, tokenizer_file: str, part_chars: int) -> DataFrame:
    """doc_id and ids of long texts, whose parts are encoded by different tasks."""

    def start_cut():
        special = [t.content for t in load_tokenizer(tokenizer_file).get_added_tokens_decoder().values()]

        def cut(keys: list, batch: list) -> Iterable[dict]:
            for row, doc_id, text in zip(*keys, batch, strict=True):
                for number, part in enumerate(halves(text, part_chars, special)):
                    yield {"row": [row], "doc_id": [doc_id], "part": [number], "text": [part]}

        return cut

    def start_encode():
        encode = encoder(tokenizer_file)

        def work(keys: list, batch: list) -> Iterable[dict]:
            yield {**dict(zip(("row", "doc_id", "part"), keys, strict=True)), "ids": encode(batch)}

        return work

    def join(rows: pa.Table) -> pa.Table:
        tokenizer = load_tokenizer(tokenizer_file)
        table = token_bytes(tokenizer)
        again = lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        sides = [np.frombuffer(ids, "<u4") for ids in rows.sort_by("part")["ids"].to_pylist()]
        while len(sides) > 1:
            pairs = zip(sides[::2], sides[1::2], strict=False)
            sides = [join_encodings(a, b, again, table) for a, b in pairs] + sides[len(sides) // 2 * 2 :]
        return pa.table([rows["doc_id"][:1], pa.array([sides[0].tobytes()], pa.binary())], names=["doc_id", "ids"])

    # Rows are numbered, as ids may repeat.
    numbered = texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    parts = stored(map_texts(numbered, start_cut, "row long, doc_id long, part int, text string"), "text-parts")
    encoded = map_texts(parts.repartition("row", "part"), start_encode, "row long, doc_id long, part int, ids binary")
    return encoded.groupBy("row").applyInArrow(join, "doc_id long, ids binary")


def encode_documents(docs: DataFrame, tokenizer_file: str, part_chars: int = PART_CHARS) -> DataFrame:
    """One row per document: doc_id and ``ids``, little-endian unsigned 32-bit numbers.

    They are the ids that the tokenizer library gives for the whole text without
    adding special tokens; special tokens that stand in a text are encoded as
    such. Null texts count as empty and have no ids. Rows with equal or null ids
    are separate documents, and an empty table gives an empty table.

    The tokenizer must be a byte-level BPE that parts text before each word,
    with the blank in front of it.
    """

    def start():
        encode = encoder(tokenizer_file)

        def work(ids: list, texts: list) -> Iterable[dict]:
            for at in range(0, len(ids), 200):
                yield {"doc_id": ids[at : at + 200], "ids": encode(texts[at : at + 200])}

        return work

    texts = ids_and_texts(docs)
    short = map_texts(texts.where(F.length("text") <= part_chars), start, "doc_id long, ids binary")
    return short.union(_encoded_long(texts.where(F.length("text") > part_chars), tokenizer_file, part_chars))


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """The rows with ``text`` decoded from ``ids``, special tokens included.

    Bytes that are no text become replacement characters.
    """
    spark_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)

    def decode(batches):
        table = token_bytes(load_tokenizer(tokenizer_file))
        for batch in batches:
            ids = batch.column("ids").to_pylist()
            texts = [b"".join(map(table.__getitem__, array("I", i or b""))).decode("utf-8", "replace") for i in ids]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    return encoded.mapInArrow(decode, f"{spark_schema}, text string")
