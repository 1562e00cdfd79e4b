"""Toxicity scores that see through disguised spelling.

A noisy channel model restores words written with look-alike characters
(``1d10t``), single spaced letters (``i d i o t``) or stretched letters
(``idiooot``): each written character has a few letters it may stand for, and a
Viterbi search finds the likeliest word under a character trigram model
counted over all documents. The restored text is then scored by the words and
word stems that labelled toxic documents alone use, in many different contexts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.tables import ids_and_texts, map_texts, stored

#: What a written character may stand for, besides itself.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "li", "+": "t", "*": "aeiou",
}
SPACED = re.compile(r"(?<!\w)(?:[a-z0-9@$!*][ .\-_]){3,}[a-z0-9@$!*](?!\w)")
STRETCHED = re.compile(r"([a-z])\1\1")
EDGES = ".,;:!?\"'()[]{}<>#%&*$|`~_-=+/\\"
#: Letters a to z are 1 to 26, any other letter is 27 and all else ends a word.
SIGNS = 28
CODES = np.array([b - 96 if 97 <= b <= 122 else b - 64 if 65 <= b <= 90 else 27 if b >= 128 else 0 for b in range(256)], np.int32)
#: Restored words of up to so many characters are remembered.
REMEMBERED_CHARS = 24
REPEATED = re.compile(r"([^\W_])\1{2,}")
#: Signs that stand for no letter, or too many of one that might.
BREAKS = re.compile(r"[^\w@$!|+*]|_|([@$!|+*])\1{7,}")
#: Letters of the stems that stand for all forms of a word.
STEMS = (4, 5, 6)
#: A telling term is so many times likelier to be in a toxic document than in a clean one.
MIN_ODDS = 20


def character_counts(docs: DataFrame) -> np.ndarray:
    """How often each three characters follow each other, over all documents."""

    def start():
        def work(_: list, texts: list) -> Iterable[dict]:
            counts = np.zeros(SIGNS**3, np.int64)
            for text in texts:
                codes = CODES[np.frombuffer(f" {text} ".encode(), np.uint8)]
                if len(codes) > 2:
                    counts += np.bincount((codes[:-2] * SIGNS + codes[1:-1]) * SIGNS + codes[2:], minlength=SIGNS**3)
            seen = np.flatnonzero(counts)
            yield {"gram": seen, "n": counts[seen]}

        return work

    # A batch of documents, not each one, makes the counts: 4 MB of text at a time.
    rows = map_texts(ids_and_texts(docs), start, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    counts = np.zeros(SIGNS**3)
    for gram, n in rows.collect():  # at most SIGNS ** 3 rows
        counts[gram] = n
    return counts


def log_model(counts: np.ndarray, words: Iterable[str] = (), share: float = 0.01) -> np.ndarray:
    """Log probability of a character after two others.

    ``words`` get ``share`` of all counts, so that rare words can be restored.
    """
    own = np.zeros(SIGNS**3)
    for word in words:
        codes = CODES[np.frombuffer(f" {word} ".encode(), np.uint8)]
        np.add.at(own, (codes[:-2] * SIGNS + codes[1:-1]) * SIGNS + codes[2:], 1)
    mixed = counts + own * (share * max(counts.sum(), 1) / max(own.sum(), 1))
    grid = mixed.reshape(SIGNS, SIGNS, SIGNS) + 0.1
    return np.log(grid / grid.sum(axis=2, keepdims=True))


def restore(word: str, model: np.ndarray) -> str:
    """The likeliest word behind a disguised one (lower case)."""
    # Texts are chains of (text before, letter), so that long words take time in proportion.
    paths: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
    before = ""
    for char in word:
        # (letter or nothing, log probability that the writer put char for it)
        options = [(char, 0.0)] if char.isalpha() else [(c, -1.0) for c in LOOKALIKES.get(char, "")]
        options += [("", -0.5)] if char == before or not options else []
        after: dict[tuple[int, int], tuple[float, tuple]] = {}
        for (a, b), (score, text) in paths.items():
            for letter, cost in options:
                c = (ord(letter) - 96 if "a" <= letter <= "z" else 27) if letter else b
                key = (b, c) if letter else (a, b)
                total = score + cost + (model[a, b, c] if letter else 0.0)
                if key not in after or total > after[key][0]:
                    after[key] = (total, (text, letter) if letter else text)
        paths, before = after, char
    text, letters = max(((score + model[a, b, 0], text) for (a, b), (score, text) in paths.items()), key=lambda end: end[0])[1], []
    while text:
        text, letter = text
        letters.append(letter)
    return "".join(reversed(letters))


def decoder(model: np.ndarray) -> Callable[[str], str]:
    """``restore`` with a memory for words of usual length."""
    known = lru_cache(100_000)(lambda word: restore(word, model))
    return lambda word: known(word) if len(word) <= REMEMBERED_CHARS else restore(word, model)


def restored_words(text: str, decode) -> set[str]:
    """The different words of a text, with disguised ones restored."""
    text = text.lower()
    words = set(text.split())
    stretched = STRETCHED.search(text) is not None
    plain = set()
    for word in words:
        core = word if word.isalpha() else word.strip(EDGES)
        if core.isalpha() and not (stretched and STRETCHED.search(core)):
            plain.add(core)
        elif any("a" <= c <= "z" for c in word):
            # Signs may stand inside a word or between words, so it is read both ways.
            word = REPEATED.sub(r"\1\1", word)
            plain.add(word.strip(EDGES))
            plain.add(decode(word.strip(".,;:?\"'()")))
            for part in BREAKS.sub(" ", word).split():
                if part != word:
                    plain |= {part, decode(part)}
    for m in SPACED.finditer(text):
        plain.add(decode(re.sub(r"[ .\-_]", "", m[0])))
    return plain


def stems(words: Iterable[str]) -> set[str]:
    """The words, and what longer ones begin with, marked by a star."""
    return {w for w in words if w} | {f"{w[:k]}*" for w in words if len(w) > min(STEMS) for k in STEMS if len(w) > k}


def _telling(counts: DataFrame, n0: int, n1: int, compared: int) -> DataFrame:
    """Rows (term, clean, toxic) found in toxic documents far beyond chance."""
    both = F.col("clean") + F.col("toxic")
    part = lambda n, share: F.when(F.col(n) > 0, F.col(n) * F.log(F.col(n) / both / share)).otherwise(0.0)
    ratio = 2 * (part("clean", n0 / (n0 + n1)) + part("toxic", n1 / (n0 + n1)))
    # The best of N terms reaches about 2 log N by chance; 6 more is a chance of one in twenty.
    return counts.where((F.col("toxic") > MIN_ODDS * F.col("clean")) & (ratio > 2 * math.log(max(compared, 2)) + 6)).orderBy(ratio.desc(), "term")


def toxic_terms(labelled: DataFrame, model: np.ndarray) -> tuple[float, dict[str, float]]:
    """Learn from rows (label 0 or 1, text): the base log odds and term weights.

    Terms are words and stems. First the documents with each term are counted.
    Copies of one toxic document would make all of its words look toxic, so
    the different neighbours of the telling terms are counted next, and what
    always stands in the same context is dropped.
    """

    def start():
        decode = decoder(model)

        def work(labels: list, texts: list) -> Iterable[dict]:
            counts = (Counter(), Counter())
            for label, text in zip(labels, texts, strict=True):
                counts[label].update(stems(restored_words(text, decode)) | {""})
            terms = list(counts[0].keys() | counts[1].keys())
            yield {"term": terms, "clean": [counts[0][w] for w in terms], "toxic": [counts[1][w] for w in terms]}

        return work

    counts = (
        map_texts(labelled, start, "term string, clean long, toxic long")
        .groupBy("term")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    counts = stored(counts, "term-counts")
    total = counts.where("term = ''").first()
    n0, n1 = (total["clean"], total["toxic"]) if total else (0, 0)
    base = math.log((n1 + 0.5) / (n0 + 0.5))
    if not n0 or not n1:
        return base, {}
    compared = counts.count()
    # No more than the words of the labelled texts, whose number is bounded.
    chosen = {r["term"] for r in _telling(counts.where("term != ''"), n0, n1, compared).collect()}

    def start_contexts():
        def work(labels: list, texts: list) -> Iterable[dict]:
            seen = set()
            for label, text in zip(labels, texts, strict=True):
                words = ["", *text.lower().split(), ""]
                for before, word, after in zip(words, words[1:-1], words[2:], strict=False):
                    seen.update((term, f"{before} {after}", label) for term in chosen & stems([word.strip(EDGES)]))
            yield dict(zip(("term", "context", "label"), zip(*seen, strict=True) if seen else ([], [], []), strict=True))

        return work

    contexts = (
        map_texts(labelled, start_contexts, "term string, context string, label int")
        .distinct()
        .groupBy("term")
        .agg(F.count_if(F.col("label") == 0).alias("clean"), F.count_if(F.col("label") == 1).alias("toxic"))
    )
    weights: dict[str, float] = {}
    for r in sorted(_telling(contexts, n0, n1, compared).collect(), key=lambda r: len(r["term"].rstrip("*"))):
        # A stem speaks for all that begins with it.
        if not any(f"{r['term'][:k]}*" in weights for k in STEMS):
            weights[r["term"]] = math.log((r["toxic"] + 0.5) / (r["clean"] + 0.5)) - base
    return base, weights


def score_documents(
    docs: DataFrame,
    labels: DataFrame,
    learn_from: Column | None = None,
    max_labelled: int = 20_000,
    threshold: float = 0.7,
    labelled_by: str = "doc_id",
) -> DataFrame:
    """One row per document: doc_id, score (0 to 1) and predicted (0 or 1).

    ``labels`` has doc_id, which stands in the column ``labelled_by`` of
    ``docs``, and toxic; only rows for which ``learn_from`` holds
    are learned from, about ``max_labelled`` of them, chosen by a hash of the
    id. Null ids and labels are not learned from. A null text counts as
    empty; texts without any telling word get the share of toxic labels.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    usable = usable.where(learn_from) if learn_from is not None else usable
    usable = usable.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("label"))
    share = min(1.0, max_labelled / max(usable.count(), 1))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    texts = ids_and_texts(docs)
    # At most about max_labelled rows of two numbers.
    labelled = ids_and_texts(docs, labelled_by).join(F.broadcast(chosen), "doc_id").select("label", "text")
    counts = character_counts(docs)
    base, weights = toxic_terms(labelled, log_model(counts))
    model = log_model(counts, [w for w in weights if w[-1] != "*"])

    def start():
        decode = decoder(model)

        def work(ids: list, texts: list) -> Iterable[dict]:
            odds = [base + sum(weights[w] for w in weights.keys() & stems(restored_words(text, decode))) for text in texts]
            scores = [1 / (1 + math.exp(-min(max(x, -500), 500))) for x in odds]
            yield {"doc_id": ids, "score": scores, "predicted": [int(s >= threshold) for s in scores]}

        return work

    return map_texts(texts, start, "doc_id long, score double, predicted int")
