"""Document operators against plain answers, on small made-up texts with odd rows among them."""

from __future__ import annotations

import base64
import os
import random

import pyarrow as pa
import pytest

from tests.llm import brute
from tickloom.llm import byte_bpe, decontaminate, exact_dedup, jaccard_join, language_id, line_dedup

SCHEMA = "doc_id long, text string, id string"


def _texts(seed: int) -> dict[int, str | None]:
    """Made-up documents that share passages, with nulls, empty texts and copies in other case."""
    rng = random.Random(seed)
    bases = [[f"w{rng.randrange(900)}" for _ in range(rng.choice([3, 12, 40, 200]))] for _ in range(10)]
    docs: dict[int, str | None] = {}
    for doc in range(200):
        words = list(rng.choice(bases))
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(9)}"
        docs[doc] = " ".join(words)
    return docs | {200: None, 201: "", 202: "One", 203: "oNE", 204: "É one", 205: "é one", 206: "\t \n", 207: "w1 " * 30000}


def _frame(spark, docs):
    return spark.createDataFrame([(doc, text, "a column with a clashing name") for doc, text in docs.items()], SCHEMA)


def test_exact_groups(spark):
    docs = _texts(1)
    got = {r[0]: tuple(r[1:]) for r in exact_dedup.exact_groups(_frame(spark, docs)).collect()}
    assert got == brute.exact_groups(docs)


def test_texts_with_equal_fingerprints_are_told_apart(spark):
    docs = {k: text for k, text in enumerate(["aa", "ab", "ba", "bb", "aa", "ab"])}
    got = {r[0]: tuple(r[1:]) for r in exact_dedup.exact_groups(_frame(spark, docs), primes=(2, 3)).collect()}
    assert got == brute.exact_groups(docs)


@pytest.mark.parametrize("width,percent", [(4, 85), (5, 80)])
def test_similar_groups(spark, width, percent):
    docs = _texts(2)
    got = {r[0]: tuple(r[1:]) for r in jaccard_join.similar_groups(_frame(spark, docs), width=width, percent=percent).collect()}
    assert got == brute.similar_groups(docs, width, percent)


def test_similar_groups_of_long_texts(spark):
    """Made-up texts cut and changed until they are about as unlike as links allow."""
    rng, docs = random.Random(5), {}
    for length in (262, 530, 1050, 4200):
        for _ in range(4):
            base = [f"w{rng.randrange(10 ** 6)}" for _ in range(length)]
            for share in (0, 5, 12, 18, 19, 20, 21, 22, 30):
                words = base[:length - length * share // 100]
                words[len(words) // 2] = f"x{len(docs)}"
                docs[len(docs)] = " ".join(words)
    got = {r[0]: tuple(r[1:]) for r in jaccard_join.similar_groups(_frame(spark, docs)).collect()}
    assert got == brute.similar_groups(docs, 5, 80)


def test_contamination(spark):
    docs = _texts(3)
    items = {1: docs[3], 2: docs[9] and docs[9][:60], 3: "x1 X2", 4: None, 5: "..."}
    bench = spark.createDataFrame([(k, t) for k, t in items.items()], "item_id long, text string")
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in decontaminate.contamination(_frame(spark, docs), bench).collect()}
    want = brute.contamination(docs, items)
    assert got == want
    clean = {r["doc_id"] for r in decontaminate.remove_documents(_frame(spark, docs), bench).collect()}
    assert clean == {doc for doc, (_, hit, _) in want.items() if not hit}


def test_repeated_lines(spark):
    passage = "\n".join(" ".join(f"p{k}x{n}" for n in range(20)) for k in range(3))
    docs = {1: f"first\n{passage}\nend", 2: f"{passage}\nother", 3: None, 4: "", 5: passage.split("\n")[0], 6: f"a\n\n{passage}",
            7: "\n".join(["short line"] * 3)}
    got = {r["doc_id"]: (r["text"], r["lines_removed"]) for r in line_dedup.remove_repeated_lines(_frame(spark, docs)).collect()}
    assert got == {1: (docs[1], 0), 2: ("other", 3), 3: (None, 0), 4: ("", 0), 5: (docs[5], 0), 6: ("a\n", 3), 7: (docs[7], 0)}


def test_the_kept_copy_of_a_line_run_stays_whole(spark):
    line = lambda k: " ".join(f"l{k}x{n}" for n in range(20))
    docs = {1: "\n".join([line(0)] * 6), 2: "\n".join([line(0)] * 2), 3: "\n".join(line(k % 2) for k in range(7)), 4: "\n".join([line(0)] * 3)}
    frame = _frame(spark, docs).withColumnRenamed("id", "lines_removed")
    got = {r["doc_id"]: (r["text"], r["lines_removed"]) for r in line_dedup.remove_repeated_lines(frame).collect()}
    # Runs of three lines count: 0-2 stay and 3-5 go; of the lines that take turns 0-3 stay, and 4-6 go.
    assert got == {1: ("\n".join([line(0)] * 3), 3), 2: (docs[2], 0), 3: ("\n".join(line(k % 2) for k in range(4)), 3), 4: ("", 3)}


def test_languages_are_told_and_letterless_texts_rejected(spark):
    rng = random.Random(4)
    parts = {"aa": ["ka", "ro", "mi"], "bb": ["thu", "esh", "lon"]}
    rows = [(k, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(30)), lang)
            for k, lang in enumerate(["aa", "bb"] * 100)]
    docs = spark.createDataFrame(rows + [(900, None, "aa"), (901, "12 !", None), (902, "", "bb")], "doc_id long, text string, lang string")
    tried = docs.where(language_id.held_out(docs["doc_id"]))
    found = language_id.identify(docs, language_id.fit(docs.subtract(tried))).collect()
    assert all(r["lang_pred"] == r["lang"] for r in found if r["doc_id"] < 900)
    assert {(r["lang_pred"], r["lang_score"], r["lang_accepted"]) for r in found if r["doc_id"] >= 900} == {("und", 0.0, False)}


def test_rare_languages_are_learnt_and_copies_count_once(spark):
    # The words of the three languages are made up for this test.
    rng = random.Random(6)
    parts = {"aa": ["ka", "ro", "mi"], "bb": ["thu", "esh", "lon"], "cc": ["vyx", "oqu", "zim"]}
    text = lambda lang: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(8))
    rows = [(lang, text(lang)) for lang, count in (("aa", 20000), ("bb", 9000), ("cc", 6)) for _ in range(count)]
    known = spark.createDataFrame(rows + [("bb", rows[-8][1])] * 9000, "lang string, text string")
    picked = [tuple(r) for r in language_id.sample(known, 300).collect()]
    sizes = {lang: sum(own == lang for own, _ in picked) for lang in parts}
    assert len(picked) == len(set(picked)) and sizes["cc"] == 6 and all(240 < sizes[lang] <= 300 for lang in ("aa", "bb"))
    tried = spark.createDataFrame([(lang, text(lang)) for lang in parts for _ in range(20)], "lang string, text string")
    assert all(r["lang_pred"] == r["lang"] for r in language_id.identify(tried, language_id.fit(known)).collect())


def test_token_ids_equal_the_library_and_decode(spark):
    tiktoken = pytest.importorskip("tiktoken")
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY)
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    own = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(8)
    docs = _texts(5) | {300: "It's we'll 'S  two\n\n three  x　\u0085 y  ", 301: "日本語 12½ 🙂🙂 <|endoftext|>", 302: "''re 're"}
    docs |= {310 + k: "".join(rng.choices(["'", "s", "re", "ll", " ", "  ", "\n", "1", "é", "!", "a"], k=k)) for k in range(60)}
    docs |= {400: "x" * 5000 + " " * 3000}
    frame = _frame(spark, docs)
    rows = byte_bpe.decode(byte_bpe.encode(frame)).collect()
    assert {r["doc_id"]: list(r["ids"]) for r in rows} == {doc: own.encode_ordinary(text or "") for doc, text in docs.items()}
    both = byte_bpe.encode(frame, keep=["text"], decoded=True).collect()
    assert all(bytes(r["decoded"]).decode() == (docs[r["doc_id"]] or "") for r in [*rows, *both])
    assert sorted((r["doc_id"], r["ids"]) for r in both) == sorted((r["doc_id"], r["ids"]) for r in rows)


def test_tables_without_rows(spark):
    none = _frame(spark, {1: "x"}).where("false")
    bench = spark.createDataFrame([], "item_id long, text string")
    for result in (exact_dedup.exact_groups(none), jaccard_join.similar_groups(none), line_dedup.remove_repeated_lines(none),
                   decontaminate.contamination(none, bench), byte_bpe.decode(byte_bpe.encode(none))):
        assert result.count() == 0


def test_classes_that_share_many_signs_are_compared_once():
    # Made-up rows (sign, class), sorted as in the join: 1 and 2 share 40 signs, cut at any place.
    rows = [(s, c) for s in range(40) for c in (1, 2)] + [(50, 1), (50, 2), (50, 3), (60, 7), (70, 2), (70, 3)]
    for size in (1, 3, 7, len(rows)):
        parts = [rows[k:k + size] for k in range(0, len(rows), size)]
        batches = (pa.RecordBatch.from_pydict({"sign": [s for s, _ in part], "class": [c for _, c in part]}) for part in parts)
        found = {}
        for batch in jaccard_join._buckets(batches):
            for bucket, name in zip(*(column.to_pylist() for column in batch.columns)):
                found.setdefault(bucket, set()).add(name)
        assert sorted(map(sorted, found.values())) == [[1, 2], [1, 2, 3], [2, 3]]


def test_buckets_of_very_many_classes_keep_their_sign(monkeypatch):
    monkeypatch.setattr(jaccard_join, "_NAMED_ROWS", 5)
    rows = [(3, c) for c in range(40)] + [(4, 1), (4, 2)]
    batches = (pa.RecordBatch.from_pydict({"sign": [s for s, _ in rows[k:k + 4]], "class": [c for _, c in rows[k:k + 4]]}) for k in range(0, 42, 4))
    got = [(b, c) for batch in jaccard_join._buckets(batches) for b, c in zip(*(column.to_pylist() for column in batch.columns))]
    assert sorted(c for _, c in got) == sorted(c for _, c in rows)
    assert len({b for b, c in got if c > 2}) == 1 and len({b for b, _ in got[-2:]}) == 1
