"""Document jobs against brute-force versions, on small invented texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from lakemart.llm import decontamination, jaccard_join, passage_dedup, token_packing

SCHEMA = "doc_id long, text string, node string, key string"


def _texts(seed: int = 1) -> list[tuple]:
    """Invented texts with exact and near copies, nulls, blanks, one long text and repeated rows."""
    r = random.Random(seed)
    words = lambda n: [f"w{r.randrange(400)}" for _ in range(n)]
    rows, doc_id = [], 0
    for size in [1, 3, 4, 5, 6, 9, 12, 20, 40, 80, 150, 400, 900]:
        base = words(size)
        for edits in (0, 0, 1, 2, size // 40, size // 25, size // 12):
            text = list(base)
            for _ in range(edits):
                text[r.randrange(size)] = f"x{r.randrange(10**6)}"
            rows.append((doc_id, " ".join(text)))
            doc_id += 1
    rows += [(900, None), (901, ""), (902, " \n\t "), (903, "ÀÉ word word"), (None, "w1 w2 w3"), (904, "a " * 30_000), rows[20], rows[20]]
    return [(*row, "clash", "clash") for row in rows]


def _shingles(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_duplicate_groups_match_all_pairs(spark):
    rows = _texts()
    sets = [_shingles(row[1]) for row in rows]
    group = list(range(len(rows)))
    for a, x in enumerate(sets):
        for b in range(a):
            if x and 100 * len(x & sets[b]) >= 80 * len(x | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    smallest = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    want = Counter((row[0], len(s), smallest[g]) for row, s, g in zip(rows, sets, group, strict=True))
    found = jaccard_join.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA))
    assert Counter(map(tuple, found.collect())) == want


def test_sketches_rarely_miss_a_pair_at_the_threshold():
    r = np.random.default_rng(0)
    for size in (5, 9, 27, 90, 450, 1800):
        for _ in range(60):
            union = r.integers(0, 1 << 63, size, dtype=np.uint64)
            apart = size // 5
            own = r.integers(0, apart + 1)
            a, b = union[own:], np.delete(union, np.arange(own, apart))
            assert set(jaccard_join.sketch_keys(a, 80)) & set(jaccard_join.sketch_keys(b, 80))


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame(_texts(), SCHEMA)
    kept = jaccard_join.one_per_group(docs)
    assert kept.columns == docs.columns
    groups = jaccard_join.near_duplicate_groups(kept).where("n_shingles > 0")
    assert groups.where("doc_id != component_id").count() == 0
    assert {r["doc_id"] for r in kept.collect()} >= {900, 901, 902, 903, 904}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    bench = spark.createDataFrame([], "item_id long, text string")
    assert jaccard_join.near_duplicate_groups(docs).count() == 0
    assert passage_dedup.repeated_passages(docs).count() == 0
    assert decontamination.contaminated_documents(docs, bench).count() == 0


def test_repeated_passages_are_found_and_cut(spark):
    r = random.Random(3)
    words = lambda n: " ".join(f"u{r.randrange(10**7)}" for _ in range(n))
    passage, short = words(55), words(13)
    rows = [(i, f"{words(r.randrange(3, 90))}\n{short} {passage if i % 3 == 0 else ''} {words(r.randrange(3, 90))}") for i in range(60)]
    rows += [(100, None), (101, ""), (102, words(10))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = passage_dedup.repeated_passages(docs).collect()
    assert {s["doc_id"] for s in found} == {i for i in range(1, 60) if i % 3 == 0}
    cut = {row["doc_id"]: row["text"] for row in passage_dedup.without_repeated_passages(docs).collect()}
    assert len(cut) == len(rows) and sum(passage in (text or "") for text in cut.values()) == 1
    assert all(cut[i] == text for i, text in rows if i % 3 or i >= 100 or i == 0)


def test_windows_of_copies_are_settled_in_groups(spark, monkeypatch):
    r, sizes, stored = random.Random(9), {}, passage_dedup.stored

    def counted(df, label):
        table = stored(df, label)
        sizes[label] = table.count()
        return table

    monkeypatch.setattr(passage_dedup, "stored", counted)
    text = " ".join(_invented(r, 400))
    docs = spark.createDataFrame([(i, text) for i in range(30)], "doc_id long, text string")
    found = passage_dedup.repeated_passages(docs).collect()
    assert sorted((s["doc_id"], s["start_word"], s["n_words"], s["kept_doc_id"]) for s in found) == [(i, 0, 400, 0) for i in range(1, 30)]
    assert max(sizes.values()) < 30 * 351 / 5


def _invented(r: random.Random, n: int) -> list[str]:
    return [f"u{r.randrange(10**7)}" for _ in range(n)]


def test_a_passage_is_found_though_the_first_document_holds_a_part_of_it(spark):
    r, rows = random.Random(4), []
    for i in range(0, 120, 3):
        passage = _invented(r, 55)
        for k, held in enumerate((passage[:45], passage, passage)):
            rows.append((i + k, " ".join([*_invented(r, 40), *held, *_invented(r, 40)])))
    found = passage_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((s["doc_id"], s["start_word"], s["n_words"], s["kept_doc_id"]) for s in found) == [(i + 2, 40, 55, i + 1) for i in range(0, 120, 3)]


def test_passages_with_a_word_changed_in_the_middle_are_found(spark):
    r, rows = random.Random(5), []
    for i in range(0, 200, 2):
        passage = _invented(r, 50)
        changed = [*passage[:25], "changed", *passage[26:]]
        rows += [(i + k, " ".join([*_invented(r, 40), *held, *_invented(r, 40)])) for k, held in enumerate((passage, changed))]
    found = passage_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all((s["start_word"], s["n_words"], s["kept_doc_id"]) == (40, 50, s["doc_id"] - 1) for s in found)
    assert len(found) >= 97


def test_near_copies_are_found_that_do_not_resemble_the_first_of_their_bucket(spark):
    r, rows = random.Random(6), []
    common = _invented(r, 36)
    for i in range(0, 160, 2):  # all share 36 words; only two at a time share the rest, but for one word
        rest = _invented(r, 24)
        for k, word in enumerate(("one", "two")):
            rows.append((i + k, " ".join([*_invented(r, 30), *common, *rest[:12], word, *rest[12:], *_invented(r, 30)])))
    found = passage_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {s["doc_id"] for s in found} <= set(range(1, 160, 2)) and len({s["doc_id"] for s in found}) >= 78


def test_steps_grow_with_the_copies_of_a_template_and_not_with_their_pairs(spark, monkeypatch):
    # texts made up for the test: one template with a name of its own in each copy; the first copy has a second change
    r, steps = random.Random(21), []

    def counted(step):
        def run(*args):
            result = step(*args)
            steps.append(result.count())
            return result

        return run

    for name in ("stored", "cut_lineage"):
        monkeypatch.setattr(passage_dedup, name, counted(getattr(passage_dedup, name)))
    template, sizes = _invented(r, 60), []
    for copies in (40, 160):
        rows = [(i, " ".join([*_invented(r, 20), *template[:30], f"name{i}", *template[31:], *_invented(r, 20)])) for i in range(1, copies)]
        rows.append((0, " ".join([*_invented(r, 20), *template[:20], "other", *template[21:30], "name0", *template[31:], *_invented(r, 20)])))
        steps.clear()
        found = passage_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        assert {row["doc_id"]: row["kept_doc_id"] for row in found} == dict.fromkeys(range(2, copies), 1)
        sizes.append(list(steps))
    assert all(large <= 5 * small + 100 for small, large in zip(*sizes, strict=True))


def test_a_copy_with_a_table_cell_more_is_found(spark):
    # texts made up for the test
    r = random.Random(22)
    cells = " | ".join(_invented(r, 32)).split()
    rows = [(i, " ".join([*_invented(r, 30), *held, *_invented(r, 30)])) for i, held in enumerate((cells, [*cells[:30], "more", "|", *cells[30:]]))]
    found = passage_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(row["doc_id"], row["kept_doc_id"]) for row in found] == [(1, 0)]


def test_documents_are_numbered_by_id_and_key(spark):
    rows = [(7, 3), (None, 9), (7, -4), (2, 5), (7, 3), (None, 1)]
    order = passage_dedup._in_order(spark.createDataFrame(rows, "doc_id long, doc_key long")).collect()
    assert [(row["doc_id"], row["doc_key"]) for row in sorted(order, key=lambda row: row["doc"])] == [(None, 1), (None, 9), (2, 5), (7, -4), (7, 3)]


def test_a_near_copy_stays_in_the_first_document_also_without_an_id(spark):
    r = random.Random(12)
    rows = []
    for ids in ((None, 3, 3), (5, 6, 6)):  # repeated ids with other texts, and a repeated row
        passage = _invented(r, 50)
        for k, doc_id in enumerate(ids):
            held = [*passage[:25], f"changed{k}", *passage[26:]]
            rows.append((doc_id, " ".join([*_invented(r, 40), *held, *_invented(r, 40)])))
    docs = spark.createDataFrame([*rows, rows[-1]], "doc_id long, text string")
    found = passage_dedup.repeated_passages(docs).collect()
    assert sorted((row["doc_id"], row["kept_doc_id"] or 0) for row in found) == [(3, 0), (3, 0), (6, 5), (6, 5)]


def test_passages_with_several_changes_are_found_at_a_lower_similarity(spark):
    # texts made up for the test
    r = random.Random(23)
    passage = _invented(r, 80)
    changed = [*passage[:30], "changed", *passage[31:55], "again", *passage[56:]]
    rows = [(i, " ".join([*_invented(r, 30), *held, *_invented(r, 30)])) for i, held in enumerate((passage, changed))]
    found = passage_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), 80, 0.7).collect()
    assert [(row["doc_id"], row["kept_doc_id"]) for row in found] == [(1, 0)]


def test_words_between_two_repeated_passages_stay(spark):
    r = random.Random(8)
    one, two = _invented(r, 60), _invented(r, 60)
    rows = [(1, " ".join(one)), (2, " ".join(two)), (3, " ".join([*one, "only", "here", *two]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = passage_dedup.clustered(passage_dedup.repeated_passages(docs)).collect()
    assert sorted((s["doc_id"], s["start_word"], s["n_words"], s["kept_doc_id"], s["component_id"]) for s in found) == [(3, 0, 60, 1, 1), (3, 62, 60, 2, 1)]
    cut = {row["doc_id"]: row["text"] for row in passage_dedup.without_repeated_passages(docs).collect()}
    assert cut[3].split() == ["only", "here"]


def test_contamination_matches_a_scan_of_all_windows(spark):
    docs = [row[:2] for row in _texts()]
    bench = [(7, " ".join(docs[60][1].split()[3:20])), (12, "W1, w2; w3"), (13, None), (14, "..."), (15, docs[80][1]), (7, docs[50][1])]
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows = {(str(i), tuple(w[k : k + 10])) for i, t in bench if (w := split(t)) for k in range(max(1, len(w) - 9))}
    want = Counter()
    for doc_id, text in docs:
        words, hit, items = split(text), set(), set()
        places: dict[tuple, list[int]] = {}
        for size in {len(w) for _, w in windows}:
            for k in range(len(words) - size + 1):
                places.setdefault(tuple(words[k : k + size]), []).append(k)
        for item, window in windows:
            for k in places.get(window, []):
                hit.update(range(k, k + len(window)))
                items.add(item)
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        want[(doc_id, len(words), len(hit), len(items), digest, bool(hit))] += 1
    found = decontamination.contaminated_documents(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(bench, "item_id long, text string")
    ).drop("items")
    assert Counter(map(tuple, found.collect())) == want


def test_proximity_finds_a_passage_with_a_word_put_in(spark):
    docs = spark.createDataFrame([(1, "a b c d e f NEW g h i j"), (2, "x y z")], "doc_id long, text string")
    bench = spark.createDataFrame([(5, "a b c d e f g h i j")], "item_id long, text string")
    assert decontamination.contaminated_documents(docs, bench).where("contaminated").count() == 0
    docs = docs.union(spark.createDataFrame([(3, "b c d e f g h i " * 3)], docs.schema))
    assert 1 in {r["doc_id"] for r in decontamination.proximity_matches(docs, bench).collect()}


def test_packed_sequences_hold_every_token_once(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    path = token_packing.default_tokenizer()
    rows = [row[:2] for row in _texts() if row[0] is not None][:-2] + [(950, "It's\x1codd <|endoftext|> №5 ΑΣ ﬁ é")]
    pieces = token_packing.packed_sequences(spark.createDataFrame(rows, "doc_id long, text string"), path).toPandas()
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        assert own.length.sum() == len(ids) == own.doc_tokens.iloc[0]
        for piece in own.itertuples():
            assert piece.ids_crc32 == zlib.crc32(np.array(ids[piece.start : piece.start + piece.length], "<u4").tobytes())
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all()
        total = int(sequence.length.sum())
        assert total <= 4096 and total & (total - 1) == 0
