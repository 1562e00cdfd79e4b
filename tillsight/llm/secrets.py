"""Secret scans: known credential patterns, and strings that look random.

Besides the patterns, every long run of key characters is tested for
randomness in the encoding that its characters suggest: a chi-squared test of
how evenly the alphabet is used, a runs test and a serial-correlation test,
combined by Fisher's method. Random strings have evenly spread p-values and
ordinary text has values near 0, so the share of random strings among all is
known from the upper half of the values. For each length class the lowest
bound is chosen at which the expected share of ordinary text among the
reported strings stays below a given rate: short strings, on which the tests
say less, need a higher value.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.tables import ids_and_texts, map_texts, sent_if_small, stored

#: Patterns by kind, with the group whose length counts and its least length.
PATTERNS = {
    "assign": (
        re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
        2,
        6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
KINDS = [*PATTERNS, "random"]
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}")
#: Letters of one case, common ones first: words then use few parts of an alphabet, random keys all.
LETTERS = "etaoinsrhldcumfpgwybvkxjqz"
ENCODINGS = (
    "0123456789abcdef",
    "0123456789ABCDEF",
    f"{LETTERS.upper()}234567",
    f"{LETTERS}234567",
    f"{LETTERS.upper()}0123456789",
    f"{LETTERS}0123456789",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_+/",
)
#: The first encodings have letters of one case. Their keys may be divided into groups.
ONE_CASE, SEPARATORS = 6, re.compile(r"[-_]")
CELLS, BINS, LENGTH_CLASSES = 9, 20, 5
#: Ordinary strings assumed in each length class, so that a handful of strings cannot make all look random.
ASSUMED_ORDINARY = 10


def _chi_squared_tail(x: float, half_df: int) -> float:
    """P(chi-squared with ``2 * half_df`` degrees of freedom > x)."""
    return math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(half_df))


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def randomness(text: str) -> float:
    """A p-value: evenly spread for random strings, near 0 for ordinary text."""
    joined = SEPARATORS.sub("", text)
    if not joined.isdigit() and any(set(joined) <= set(a) for a in ENCODINGS[:ONE_CASE]):
        text = joined or text
    alphabet = next((a for a in ENCODINGS if set(text) <= set(a)), ENCODINGS[-1])
    codes = np.array([alphabet.index(c) for c in text])
    n, size = len(codes), len(alphabet)
    expected = np.bincount(np.arange(size) * CELLS // size, minlength=CELLS) * n / size
    seen = np.bincount(codes * CELLS // size, minlength=CELLS)
    uniform = _chi_squared_tail(float(((seen - expected) ** 2 / expected).sum()), (CELLS - 1) // 2)
    high = codes * 2 >= size
    a, b = int(high.sum()), int((~high).sum())
    if not a or not b:
        return 0.0
    runs, mean = 1 + int((high[1:] != high[:-1]).sum()), 1 + 2 * a * b / n
    spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
    centred = codes - (size - 1) / 2
    serial = float((centred[1:] * centred[:-1]).sum()) / ((size * size - 1) / 12) / math.sqrt(n - 1)
    parts = (uniform, _two_sided((runs - mean) / spread), _two_sided(serial))
    return _chi_squared_tail(-2 * sum(math.log(max(p, 1e-300)) for p in parts), len(parts))


def length_class(n: int) -> int:
    """0 for 20 to 31 characters, then a class for each doubling."""
    return min(max(n.bit_length() - 5, 0), LENGTH_CLASSES - 1)


def _scan(text: str) -> tuple[list[tuple[int, int, int]], list[dict]]:
    """Pattern spans (start, kind, end), and other candidates with their p-values."""
    spans = []
    for kind, (pattern, group, least) in enumerate(PATTERNS.values()):
        spans += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    spans.sort()
    others = []
    for m in CANDIDATE.finditer(text):
        s, e = m.span()
        if not any(a < e and s < b for a, _, b in spans):
            others.append({"start": s, "end": e, "size": length_class(e - s), "p": randomness(m[0])})
    return spans, others


def secret_spans(docs: DataFrame, false_discovery_rate: float = 0.1) -> DataFrame:
    """doc_id, base_sha256 and ``spans`` (start, kind, end), sorted; see ``scan_secrets``."""

    def start():
        def work(ids: list, texts: list) -> Iterable[dict]:
            out = {"doc_id": ids, "found": [], "base_sha256": [], "others": []}
            for text in texts:
                spans, others = _scan(text)
                listed = ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in spans)
                out["base_sha256"].append(hashlib.sha256(listed.encode()).hexdigest())
                out["found"].append([{"start": s, "kind": k, "end": e} for s, k, e in spans])
                out["others"].append(others)
            yield out

        return work

    schema = (
        "doc_id long, found array<struct<start:long,kind:int,end:long>>, base_sha256 string,"
        " others array<struct<start:long,end:long,size:int,p:double>>"
    )
    table = stored(map_texts(ids_and_texts(docs), start, schema), "secret-spans")
    bounds = F.array(*map(F.lit, _bounds(table, false_discovery_rate)))
    reported = F.filter("others", lambda o: o["p"] >= F.get(bounds, o["size"]))
    kind = F.lit(KINDS.index("random")).alias("kind")
    added = F.transform(reported, lambda o: F.struct(o["start"].alias("start"), kind, o["end"].alias("end")))
    return table.select("doc_id", "base_sha256", F.array_sort(F.concat("found", added)).alias("spans"))


def scan_secrets(docs: DataFrame, false_discovery_rate: float = 0.1) -> DataFrame:
    """One row per document with its secrets; a null text counts as empty.

    n_assign, n_access, n_hex and n_random count the spans of each kind;
    ``base_sha256`` is the digest of the pattern spans and ``spans`` lists all
    of them as kind:start:end (code points, end exclusive) by start, then kind.
    """
    names = F.array(*map(F.lit, KINDS))
    text = lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{KINDS[k]}")
    counts = [count(k) for k in range(len(KINDS))]
    listed = F.array_join(F.transform("spans", text), ",").alias("spans")
    return secret_spans(docs, false_discovery_rate).select("doc_id", *counts[:-1], "base_sha256", listed, counts[-1])


def mask_secrets(docs: DataFrame, mask: str = "[secret]", false_discovery_rate: float = 0.1) -> DataFrame:
    """The documents as they are, but with ``mask`` in place of each secret.

    Overlapping secrets get one mask. Documents without an id are not masked,
    and ids must differ.
    """
    spans = secret_spans(docs.where("doc_id is not null"), false_discovery_rate).where(F.size("spans") > 0)
    spans = stored(spans.select(F.col("doc_id").alias("masked_id"), "spans"), "secrets")
    cut = lambda text, a, b: F.substring(text, (a + 1).cast("int"), (b - a).cast("int"))
    put = lambda done, s: F.struct(
        F.when(s["start"] >= done["at"], F.concat(done["text"], cut(docs["text"], done["at"], s["start"]), F.lit(mask)))
        .otherwise(done["text"])
        .alias("text"),
        F.greatest(done["at"], s["end"]).alias("at"),
    )
    begin = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))
    masked = F.aggregate(spans["spans"], begin, put, lambda done: F.concat(done["text"], cut(docs["text"], done["at"], F.length(docs["text"]))))
    joined = docs.join(sent_if_small(spans), docs["doc_id"] == spans["masked_id"], "left")
    text = F.when(spans["spans"].isNotNull(), masked).otherwise(docs["text"]).alias("text")
    return joined.select(*[text if c == "text" else docs[c] for c in docs.columns])


def _bounds(table: DataFrame, rate: float) -> list[float]:
    """For each length class, the least p-value at which a string is reported."""
    bins = F.least(F.floor(F.col("o.p") * BINS), F.lit(BINS - 1)).cast("int")
    counts = table.select(F.explode("others").alias("o")).groupBy(F.col("o.size").alias("size"), bins.alias("bin")).count()
    seen = np.zeros((LENGTH_CLASSES, BINS))
    for row in counts.collect():  # at most LENGTH_CLASSES x BINS rows
        seen[row["size"], row["bin"]] = row["count"]
    seen[:, 0] += ASSUMED_ORDINARY
    bounds = []
    for by_bin in seen:
        a_bin = by_bin[BINS // 2 :].sum() / (BINS - BINS // 2)  # random strings in each bin
        kept = [b for b in range(BINS) if by_bin[b:].sum() <= a_bin * (BINS - b) / (1 - rate) + 1e-9]
        bounds.append(min(kept, default=BINS) / BINS if a_bin else 2.0)
    return bounds
