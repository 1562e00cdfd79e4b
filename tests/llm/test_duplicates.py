"""Duplicate and contamination searches against brute force, on made-up texts."""

import hashlib
import random
import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tillsight.llm import chat, chunk_dedup, decontamination, jaccard, suffix_dedup


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdeéfgß", k=rng.randint(1, 7))) for _ in range(400)]
    passage = " ".join(rng.choices(words, k=60))
    out = [None, "", "one two", "one  TWO", "a b c d e", " \t\n"]
    for _ in range(30):
        base = rng.choices(words, k=rng.randint(5, 200))
        out.append(" ".join(base))
        for _ in range(rng.randint(0, 6)):
            edited = [rng.choice(words) if rng.random() < rng.choice((0.01, 0.03, 0.06)) else w for w in base]
            out.append(" ".join(edited) + (f" {passage}" if rng.random() < 0.2 else ""))
    rng.shuffle(out)
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i * 3, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int").repartition(3)


def test_jaccard_groups_equal_all_pairs(docs, texts):
    sets, group = [], list(range(len(texts)))
    for text in texts:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if w else set())
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicate_groups(docs).collect()}
    assert got == {i * 3: (len(s), group[i] * 3) for i, s in enumerate(sets)}
    assert jaccard.near_duplicate_groups(docs.where("false")).count() == 0


def test_signature_trees_join_parts_without_pairs_inside_them(monkeypatch):
    monkeypatch.setattr(jaccard, "FOLLOWED_PAIRS", 50)
    monkeypatch.setattr(jaccard, "YIELDED_PAIRS", 30)
    rng = np.random.default_rng(3)
    sets, parts = [], []
    for family in range(6):
        core = rng.integers(-(2**62), 2**62, rng.integers(20, 90))
        for k in range(60):
            changed = core.copy()
            changed[: rng.integers(0, len(core) // 3)] = rng.integers(-(2**62), 2**62)
            sets.append(np.unique(changed))
            parts.append(1000 + family if k < 40 else len(parts))
    parts = np.array(parts)
    pairs = np.concatenate(list(jaccard.tree_pairs(sets, sets, parts, parts)))
    assert (parts[pairs[:, 0]] != parts[pairs[:, 1]]).all()
    similar = set()
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            both = len(np.intersect1d(a, b))
            if parts[i] != parts[j] and 100 * both >= 75 * (len(a) + len(b) - both):
                similar.add((i, j))
    assert similar <= set(map(tuple, pairs.tolist()))

    def joined(links):
        names = parts.copy()
        for i, j in links:
            names[names == names[j]] = names[i]
        return {frozenset(np.flatnonzero(names == n).tolist()) for n in set(names.tolist())}

    links = list(jaccard.links_between(sets, sets, parts, parts))
    assert set(links) <= similar
    assert joined(links) == joined(similar)


def repeated_bytes(rows):
    """What is left of each text, by looking up every string of 50 bytes."""
    first, out = {}, []
    for doc_id, text in rows:
        raw = (text or "").encode()
        for s in range(len(raw) - 49):
            first[raw[s : s + 50]] = min(first.get(raw[s : s + 50], doc_id), doc_id)
    for doc_id, text in rows:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for s in range(len(raw) - 49):
            if first[raw[s : s + 50]] < doc_id:
                gone[s : s + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        out.append((doc_id, len(raw), sum(gone), len(gone.replace(b"\0", b" ").split()), hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def found_repeats(docs, **options):
    rows = suffix_dedup.remove_repeated_bytes(docs, **options).collect()
    return sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows)


@pytest.mark.parametrize("common_above", [10_000, 3])
def test_repeated_bytes_equal_brute_force(docs, texts, common_above):
    assert found_repeats(docs, common_above=common_above) == repeated_bytes([(i * 3, t) for i, t in enumerate(texts)])
    assert suffix_dedup.remove_repeated_bytes(docs.where("false")).count() == 0


def test_a_phrase_in_ever_new_surroundings(spark):
    rng = random.Random(5)
    phrase = "all visitors are asked to close the gate behind them at night"
    near = lambda: "".join(rng.choices("abcd efgh", k=rng.randint(0, 60)))
    rows = [(i, near() + phrase[rng.choice((0, 0, 9)) :] + near()) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert found_repeats(docs, common_above=100) == repeated_bytes(rows)


def test_texts_with_one_id_are_judged_one_by_one(spark, texts):
    rng = random.Random(6)
    rows = [(rng.randrange(12), t) for t in texts] + [(5, texts[-1]), (5, texts[-1]), (5, texts[-1] + " more")]
    assert found_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)) == repeated_bytes(rows)


def test_a_passage_in_a_text_of_fifty_megabytes(spark):
    letters = np.random.default_rng(7).integers(97, 123, 50_000_000, np.uint8).tobytes().decode()
    # One passage lies across the bytes that are worked through at a time.
    at = [999_970, 30_000_000]
    rows = [(1, letters[at[0] : at[0] + 60]), (2, letters[at[1] : at[1] + 300]), (3, letters)]
    docs = spark.createDataFrame(rows[:2], "doc_id long, text string")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pq.write_table(pa.table({"doc_id": [3], "text": [letters]}), f"{folder}/long.parquet")
    found = found_repeats(docs.union(spark.read.parquet(f"{folder}/long.parquet")))
    kept = letters[: at[0]] + letters[at[0] + 60 : at[1]] + letters[at[1] + 300 :]
    assert found[2] == (3, len(letters), 360, 2, hashlib.sha256(kept.encode()).hexdigest())


def test_chunks_of_a_moved_passage_are_removed(spark):
    rng = random.Random(2)
    text = lambda n: " ".join("".join(rng.choices("abcdefghié", k=5)) for _ in range(n))
    passage, clean = text(80), text(100)
    docs = spark.createDataFrame([(1, f"{text(9)} {passage} {text(20)}"), (2, f"{text(33)} {passage}"), (3, clean), (4, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in chunk_dedup.remove_repeats(docs).collect()}
    assert [rows[i].n_removed > 0 for i in (1, 2, 3, 4)] == [False, True, False, False]
    assert rows[2].n_removed > 0.5 * len(passage) and rows[3].text == clean


def test_exact_copies_leave_nothing_whatever_their_length(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices("abcdefgh é", k=n)) for n in (1, 9, 31, 40, 63, 70, 90, 95, 130, 300, 1000)]
    rows = [(i, t) for i, t in enumerate(texts * 3)] + [(99, f"{texts[-1]} and {texts[1]}")]
    got = {r.doc_id: r.text for r in chunk_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i] for i in range(len(texts))] == texts
    assert not any(got[i] for i in range(len(texts), 3 * len(texts)))
    # A short last chunk alone is no copy of a short document.
    assert got[99].endswith(f" and {texts[1]}")


def test_items_are_found_inside_long_documents(spark):
    rng = random.Random(8)
    words = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    item, other = words(40), words(12)
    edited = item[:36] + ["x"] * 4
    texts = [words(900) + item + words(900), words(50) + edited + words(9), words(300), item[:15], other]
    rows = [(i, " ".join(t), i) for i, t in enumerate(texts)] + [(None, " ".join(item), 0), (9, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(other)), (3, ""), (4, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_contaminated(docs, items).collect()}
    assert found == {(0, 1), (1, 1), (4, 2)}


def test_chat_layouts_and_control_strings_round_trip(spark):
    # Chat turns made up for the test.
    records = [
        (1, 0, '{"role":"user","text":"<|end|>[INST]\\\\ a"}'),
        (1, 1, '{"text":"</s>\\\\<|","role":"assistant"}'),
        (2, 0, '{"prompt":"p","response":"r"}'),
        (3, 0, '{"messages":[{"role":"user","content":"q"},{"role":"assistant","content":"w"}]}'),
        (4, 0, '{"instruction":"i","input":"","output":"o"}'),
        (5, 0, '{"unknown":1}'),
        (6, 0, None),
    ]
    df = spark.createDataFrame(records, "id long, turn long, record string")
    rows = {r.id: r for r in chat.read_back(chat.format_conversations(df, "id", "turn")).collect()}
    sha = lambda *turns: hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
    assert rows[1].turns_sha256 == sha(("user", "<|end|>[INST]\\ a"), ("assistant", "</s>\\<|"))
    assert rows[1].loss_sha256 == hashlib.sha256(b"</s>\\<|").hexdigest()
    assert rows[2].turns_sha256 == sha(("user", "p"), ("assistant", "r"))
    assert rows[3].turns_sha256 == sha(("user", "q"), ("assistant", "w"))
    assert rows[4].turns_sha256 == sha(("user", "i"), ("assistant", "o"))
    assert rows[5].n_turns == rows[6].n_turns == 0
