"""Corpus operators against plain Python on small rows, odd ones included. All texts are made up for the tests."""

from __future__ import annotations

import collections
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from itemflow.llm import jaccard, language_model, packing, pii, quality, queries, substrings, warc
from itemflow.llm.decontaminate import find_benchmark
from itemflow.llm.text import distinct_per_text
from itemflow.llm.tokenize import read_tokenizer

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts(seed: int = 1) -> list[str | None]:
    """Random prose with copies, edited copies, a shared passage and odd rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abdeilnorst", k=rng.randint(1, 9))) for _ in range(900)]
    prose = [" ".join(rng.choices(words, k=rng.randint(60, 200))) for _ in range(12)]
    edited = []
    for text in prose[:6]:
        parts = text.split(" ")
        parts[len(parts) // 2] = "edited"
        edited.append(" ".join(parts))
    passage = " ".join(rng.choices(words, k=60))
    shared = [f"{a[:150]} {passage} {a[-150:]}" for a in prose[6:10]]
    odd = [None, "", " \n", "one", "one", "a b c d", "A B c d", "x " * 400, "é ü 12 ß", prose[0], prose[0]]
    return prose + edited + shared + odd


@pytest.fixture(scope="module")
def documents(spark):
    rows = list(enumerate(_texts()))
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(3).cache()


def test_counts_of_repeated_words_and_lines(spark):
    rows = [(1, "a b c a b c"), (2, "x\ny\nx\n\nx"), (3, None), (4, "# é $\n")]
    judged = quality.judge_quality(spark.createDataFrame(rows, "doc_id int, text string"), None)
    found = {r.doc_id: tuple(r[c] for c in quality.COUNTS) for r in judged.collect()}
    assert found == {1: (6, 6, 0, 0, 6), 2: (4, 4, 0, 2, 0), 3: (0, 0, 0, 0, 0), 4: (3, 3, 2, 0, 0)}
    assert not any(r.kept for r in judged.collect())


def test_hashes_that_differ_in_their_lowest_bits_are_distinct():
    hashes = np.arange(1000, dtype=np.uint64) + np.uint64(2**63)
    assert distinct_per_text(np.tile(hashes, 2), np.repeat([0, 2], 1000), 3).tolist() == [1000, 0, 1000]
    assert distinct_per_text(np.repeat(hashes, 2), np.zeros(2000, np.int64), 1).tolist() == [1000]


def test_first_words_count_after_texts_without_words(spark):
    item = "k l m n o p q r s t"
    rows = [(0, None), (1, "a b c a b c"), (2, "v w x y z"), (3, "V w x y z"), (4, item)]
    documents = spark.createDataFrame(rows, "doc_id int, text string").coalesce(1)
    judged = {r.doc_id: r.n_repeat_words for r in quality.judge_quality(documents, None).collect()}
    assert judged == {0: 0, 1: 6, 2: 0, 3: 0, 4: 0}
    for last in (1, 2):
        part = documents.where(f"doc_id = 0 or doc_id >= {last}").coalesce(1)
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(part).collect()}
        assert found == {0: (0, 0), 2: (1, 2), 3: (1, 2), 4: (6, 4)} | ({1: (2, 1)} if last == 1 else {})
    benchmark = spark.createDataFrame([("q", item)], "item_id string, text string")
    part = documents.where("doc_id in (0, 4)").coalesce(1)
    assert {r.doc_id: len(r.overlaps) for r in find_benchmark(part, benchmark).collect()} == {0: 0, 4: 1}


def test_near_duplicates_match_all_pairs(documents):
    rows = {r.doc_id: r.text for r in documents.collect()}
    sets = {}
    for i, text in rows.items():
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(documents).collect()}
    assert found == {i: (len(sets[i]), root[i]) for i in sets}


def test_links_within_one_large_block_match_all_pairs(spark, monkeypatch):
    # Chains of edited copies: many are too far from any one text of their block, but near to another.
    monkeypatch.setattr(jaccard, "BLOCK_DOCUMENTS", 4)
    rng = random.Random(8)
    words = rng.choices([f"w{i}" for i in range(5000)], k=120)
    texts = []
    for _ in range(40):
        words = list(words)
        words[rng.randrange(120)] = f"new{len(texts)}"
        texts.append(" ".join(words if len(texts) % 9 else rng.choices(words, k=120)))
    test_near_duplicates_match_all_pairs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3))


def test_one_row_of_each_group_is_kept_whatever_its_id(spark):
    rows = [
        (None, "a b c d e f"), (None, "g h i j k l"), (None, "g h i j k l"), (7, "m n o p q r"), (7, "m n o p q r"),
        (7, "s t u v w x"), (None, "s t u v w x"), (9, "y z a b c d"), (8, "y z a b c d"), (None, None), (3, ""), (3, ""),
    ]
    kept = jaccard.drop_near_duplicates(spark.createDataFrame(rows, "doc_id int, text string").repartition(3))
    assert collections.Counter(map(tuple, kept.collect())) == collections.Counter(
        [rows[0], rows[1], rows[3], rows[5], rows[8], rows[9], rows[10], rows[11]]
    )


def test_repeated_substrings_match_every_window(documents):
    data = {r.doc_id: (r.text or "").encode() for r in documents.collect()}
    seen = collections.Counter(b[i : i + 200] for b in data.values() for i in range(len(b) - 199))
    for r in substrings.drop_repeated_bytes(documents).collect():
        b = data[r.doc_id]
        gone = {k for i in range(len(b) - 199) if seen[b[i : i + 200]] > 1 for k in range(i, i + 200)}
        assert bytes(r.kept) == bytes(c for k, c in enumerate(b) if k not in gone)
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(b), len(gone), sum(k - 1 not in gone for k in gone))


def test_a_passage_in_every_document_spreads_over_many_groups(spark, monkeypatch):
    rng = random.Random(3)
    passage, *own = ("".join(rng.choices("abdeilnorst ", k=400)) for _ in range(121))
    rows = [(i, own[i] + passage + own[60 + i]) for i in range(60)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    grouped, apply = [], GroupedData.applyInArrow

    def record(self, func, schema):
        grouped.append(self._df)
        return apply(self, func, schema)

    monkeypatch.setattr(GroupedData, "applyInArrow", record)
    monkeypatch.setattr(substrings, "HOT_RUNS", 10)
    test_repeated_substrings_match_every_window(documents)
    filed = grouped[-1].where("block >= 0").groupBy("block").agg(F.sum(F.octet_length("keys")).alias("n"))
    sizes = [r.n for r in filed.collect()]
    assert max(sizes) < 0.2 * sum(sizes)


def test_repeated_substrings_of_hot_anchors_match_every_window(documents, monkeypatch):
    monkeypatch.setattr(substrings, "HOT_RUNS", 1)
    test_repeated_substrings_match_every_window(documents)


def test_packing_keeps_every_token_once(documents):
    rows = packing.pack_documents(documents, read_tokenizer(), 256).collect()
    by_sequence = collections.defaultdict(list)
    for r in rows:
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    assert len(by_sequence) <= sum(r.length for r in rows) // 256 + 2
    assert {r.doc_id for r in rows} == {r.doc_id for r in documents.collect()}


def test_edited_benchmark_item_is_found(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abdeilnorst", k=6)) for _ in range(3000)]
    item = rng.choices(words, k=40)
    edited = [w if k % 6 else "changed" for k, w in enumerate(item)]
    texts = [" ".join(rng.choices(words, k=200) + middle + rng.choices(words, k=200)) for middle in (item, edited, [])]
    documents = spark.createDataFrame([*enumerate(texts), (3, None), (4, "")], "doc_id int, text string")
    benchmark = spark.createDataFrame([("q", " ".join(item)), ("short", "a b"), ("none", None)], "item_id string, text string")
    found = {r.doc_id: r.overlaps for r in find_benchmark(documents, benchmark).collect()}
    assert [len(found[i]) for i in range(5)] == [1, 1, 0, 0, 0]
    assert (found[0][0].score, found[0][0].first_word, found[0][0].last_word) == (1.0, 200, 239)


def test_exact_word_scores(documents):
    model, rare = language_model.fit_language_model(documents)
    tokens = {r.doc_id: [*WORD.findall((r.text or "").lower()), None] for r in documents.collect()}
    counts = collections.Counter(t for every in tokens.values() for t in every)
    scale = sum(counts.values()) + len(counts) + 1
    for r in language_model.score_texts(documents, model, rare).collect():
        assert r.n_tokens == r.n_known == len(tokens[r.doc_id])
        assert math.isclose(r.base_score, sum(math.log10((counts[t] + 1) / scale) for t in tokens[r.doc_id]))


def test_scores_do_not_depend_on_the_filter_size_of_a_worker(documents, monkeypatch):
    def scores() -> dict[int, tuple]:
        model, rare = language_model.fit_language_model(documents)
        return {r.doc_id: (r.n_known, r.score) for r in language_model.score_texts(documents, model, rare).collect()}

    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 50)
    at_once = scores()
    monkeypatch.setattr(language_model, "MAX_FILTER_BYTES", 1_500)
    assert scores() == at_once


def test_personal_data_is_masked(spark):
    text = "Mail a.b@example.org, IBAN DE89 3704 0044 0532 0130 00, card 4111 1111 1111 1111 not 4111 1111 1111 1112"
    found = pii.find_personal_data(spark.createDataFrame([(text,), (None,)], "text string"))
    masked = [r.text for r in pii.mask_personal_data(found).collect()]
    assert masked == ["Mail [EMAIL], IBAN [IBAN], card [CARD] not 4111 1111 1111 1112", None]


def test_account_codes_end_where_their_country_says(spark):
    # Sample codes made up for the test or from public format examples; no real accounts.
    codes = [
        "ES91 2100 0418 4502 0005 1332", "ES9121000418450200051332", "BE68 5390 0754 7034", "AT61 1904 3002 3457 3201",
        "PL61 1090 1014 0000 0712 1981 2874", "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947",
    ]
    rows = [(f"IBAN {code}{after}",) for code in codes for after in ("", " BIC", " 2024 X", " A", ", B")]
    masked = pii.mask_personal_data(pii.find_personal_data(spark.createDataFrame(rows, "text string"))).collect()
    assert [r.text for r in masked] == [f"IBAN [IBAN]{after}" for _ in codes for after in ("", " BIC", " 2024 X", " A", ", B")]


def test_archives_give_every_payload_back(spark, scratch):
    rows = [(1, "http://a.example/x", "same\r\n\r\nWARC/1.1"), (2, None, "same\r\n\r\nWARC/1.1"), (3, "x\r\ny", None)]
    warc.write_captures(spark.createDataFrame(rows, "page_id long, url string, html string"), os.path.join(scratch, "w"))
    captures = warc.assemble_captures(warc.read_records(spark, os.path.join(scratch, "w"))).collect()
    found = {int(r.metadata.fields["page-id"]): r for r in captures}
    assert bytes(found[1].response.payload).decode() == rows[0][2] and bytes(found[3].response.payload) == b""
    assert found[2].response.record_type == "revisit" and found[2].response.refers_to == found[1].capture_id
    assert all(r.request is not None for r in captures)


def test_language_of_held_out_documents(spark, sf0001):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    held = [r for r in queries.language_id(spark, sf0001).collect() if r.held_out]
    assert sum(truth[r.doc_id] == r.lang_pred for r in held) >= 0.95 * len(held) > 0
