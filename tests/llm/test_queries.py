"""Queries on whole folders against plain Python. All texts, addresses and numbers are made up for the tests."""

from __future__ import annotations

import base64
import collections
import hashlib
import math
import random
import re
import zlib

from itemflow.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Each kind's pattern in full, and what a match must pass besides.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(number: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def confirmed(kind: str, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def folder_of(spark, scratch: str, name: str, rows: list, schema: str) -> str:
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_base_spans_equal_plain_patterns(spark, scratch):
    rng = random.Random(4)
    bits = [
        "a.b@c.org", "x@y", "@", ".", "1.2.3.4", "1.2.3.4.5", "300.1.1.1", "001.2.3.255", "4111 1111 1111 1111", "4111-1111-1111-1112",
        "+49 (30) 1234-5678", "+1", "12345678901234567890", " ", "-", "0", "7", "é", "\U0001f600", "+44 20 7946 0958 ", "q", "..", "%", "\n",
    ]
    texts = [None, "", *("".join(rng.choices(bits, k=rng.randint(1, 14))) for _ in range(800))]
    folder = folder_of(spark, scratch, "documents", list(enumerate(texts)), "doc_id int, text string")
    for r in queries.personal_data(spark, folder).collect():
        spans = []
        for rank, (kind, pattern) in enumerate(PATTERNS.items()):
            found = [m for m in re.finditer(pattern, texts[r.doc_id] or "") if confirmed(kind, m.group())]
            assert r[f"n_{kind}"] == len(found), (texts[r.doc_id], kind)
            spans += [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for m in found]
        listed = [span for _, _, span in sorted(spans)]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(r.spans.split(","))


def test_archives_give_back_every_page(spark, scratch):
    rng = random.Random(6)
    pages = [None, "", "<p>é</p>", "x" * 5000, *(f"<b>{rng.randrange(9)}</b>" for _ in range(60))]
    rows = [(i * 3 % 97, f"http://host{i % 5}.org/{i}" if i % 7 else None, html) for i, html in enumerate(pages)]
    folder = folder_of(spark, scratch, "pages", rows, "page_id long, url string, html string")
    first = {}
    for page, _, html in sorted(rows, key=lambda r: r[0]):
        first.setdefault(html or "", page)
    expected = {}
    for page, _, html in rows:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        own = first[html or ""] == page
        expected[page] = (len(payload), digest, "response" if own else "revisit", None if own else first[html or ""])
    assert {r.page_id: tuple(r)[1:] for r in queries.web_archives(spark, folder).collect()} == expected


def test_scores_learn_from_training_documents_only(spark, scratch):
    rng = random.Random(7)
    words = ["Harbour", "lamp", "fog", "buoy", "pier", "dawn", "É"]
    texts = [None, "", *(" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(80)), "unseen words lamp"]
    folder = folder_of(spark, scratch, "documents", list(enumerate(texts)), "doc_id int, text string")

    def tokens(text):
        return [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(text or "")] + [None]

    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))}
    counts = collections.Counter(t for i, text in enumerate(texts) if not held[i] for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    for r in queries.language_model_scores(spark, folder).collect():
        own = tokens(texts[r.doc_id])
        base = sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in own)
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held[r.doc_id], len(own), total)
        assert r.n_known == sum(counts[t] > 0 for t in own) and math.isclose(r.base_score, base, rel_tol=1e-9)
        assert r.score < 0 and math.isfinite(r.score)
