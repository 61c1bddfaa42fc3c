"""Hard negatives, personal data and collocations against brute force.

All texts, numbers and addresses here are made up for the tests.
"""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from eddy.llm import collocations, negatives, personal, queries

VECTORS = "vec_id long, label int, embedding array<float>, id string, score int"  # the last two clash with names used inside


def mined_by_force(rows, every=5, best=5):
    kept = {i: (label, np.floor(256 * np.array(v, float))) for i, label, v in rows
            if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}
    score = lambda a, b: int(sum(x * y for x, y in zip(kept[a][1], kept[b][1])))
    found = set()
    for a in kept:
        if a % every:
            continue
        others = sorted((-score(a, b), b) for b in kept if b != a)
        for p, positive in [o for o in others if kept[o[1]][0] == kept[a][0]][:best]:
            fits = [o for o in others if kept[o[1]][0] != kept[a][0] and 80 * -p <= 100 * -o[0] <= 100 * -p][:best]
            found |= {(a, positive, k, n, -p, -s) for k, (s, n) in enumerate(fits, 1)}
    return found


def test_hard_negatives(spark, monkeypatch):
    rng = random.Random(4)
    vectors = [[rng.choice([0.0, 0.1, 0.2, -0.1, 0.5]) for _ in range(4)] for _ in range(120)]
    rows = [(k, k % 3, v) for k, v in enumerate(vectors)]
    rows += [(k, k % 3, [0.3, 0.3, 0.0, 0.1]) for k in range(120, 220)]  # one vector, many ids
    rows += [(300, None, vectors[0]), (305, 1, None), (310, 1, [0.1, None, 0.1, 0.1]), (315, 2, [float("nan")] * 4),
             (320, 2, [float("inf"), 0.0, 0.0, 0.0]), (325, 1, []), (330, 1, [0.4, 0.2]), (None, 1, vectors[1])]
    table = spark.createDataFrame([(*r, "x", 0) for r in [*rows, *rows[:40]]], VECTORS)  # some rows twice
    monkeypatch.setattr(negatives, "PART", 20)  # several parts of anchors
    found = [tuple(r) for r in negatives.mine(table, F.col("vec_id") % 5 == 0).collect()]
    assert len(found) == len(set(found)) > 100 and set(found) == mined_by_force(rows)


def test_hard_negatives_of_nothing(spark):
    table = spark.createDataFrame([], VECTORS)
    assert negatives.mine(table, F.col("vec_id") % 5 == 0).count() == 0
    alone = spark.createDataFrame([(0, 1, [0.5], "x", 0)], VECTORS)
    assert negatives.mine(alone, F.col("vec_id") % 5 == 0).count() == 0


PATTERNS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: max(map(int, s.split("."))) <= 255),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(re.sub(r"\D", "", s)) <= 19 and luhn(re.sub(r"\D", "", s))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(re.sub(r"\D", "", s)) <= 15),
]


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def test_personal_data_matches_plain_patterns():
    rng, parts = random.Random(2), ["a", "@", ".", "-", "1", "12", "256", " ", "+", "(", ")", "é", "b@c.d", "4111111111111111", ".1", "00", "٣", "_"]
    total = 0
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 25)))
        spans = [(m.start(), order, name, m.end()) for order, (name, p, fits) in enumerate(PATTERNS) for m in re.finditer(p, text) if fits(m.group())]
        plain = [s[:3] for s in personal.found_in(text) if s[0] in dict((p[0], 1) for p in PATTERNS)]
        assert plain == [(name, start, end) for start, _, name, end in sorted(spans)], text
        total += len(plain)
    assert total > 10_000


@pytest.mark.parametrize("text, kinds", [
    ("IBAN DE89 3704 0044 0532 0130 00", ["iban"]),
    ("IBAN DE89 3704 0044 0532 0130 01", []),  # a wrong check digit
    ("GB82WEST12345698765432", ["iban"]),
    ("phone 030 123456", ["local_phone"]),
    ("order 030 123456", []),  # the word nearby speaks against it
    ("030 123456", []),
    ("phone 1, order 030 123456", []),  # the closest word counts
    ("SSN 123-45-6789", ["national_id"]),
    ("123-45-6789", []),
    ("SSN 000-45-6789", []),
])
def test_checksums_and_words_nearby_decide(text, kinds):
    assert [s[0] for s in personal.found_in(text)] == kinds


def test_personal_data_of_odd_texts(spark):
    texts = [None, "", "é me@a.bc", "1" * 300_000, "a" * 300_000 + "@", "1." * 100_000, "é me@a.bc"]
    docs = spark.createDataFrame([(k if k else None, t, "x", 1) for k, t in enumerate(texts)], "doc_id long, text string, found string, score int")
    rows = personal.find_personal(docs).collect()
    assert len(rows) == len(texts) and personal.find_personal(docs.limit(0)).count() == 0
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.found] for r in rows}
    assert found[2] == found[6] == [("email", 2, 9)] and found[None] == found[1] == found[3] == found[4] == []


def phrases_by_force(rows, least=10, top=2000):
    n, f = Counter(), defaultdict(Counter)
    for lang, text in rows:
        lang, text = "und" if lang is None else lang, re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = [w for w in re.split("[ \t]+", piece) if w]
            n[lang] += len(words)
            for k in (1, 2, 3):
                f[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, counts in f.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        gone = {q for p, a in frequent.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * counts[q]}
        scored = []
        for p in frequent.keys() - gone:
            score, k = min((1_000_000 * frequent[p] ** 2 // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -frequent[p], " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        found += [(lang, i, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def test_collocations(spark, monkeypatch):
    rng = random.Random(6)
    known = ["the", "The", "of", "new", "york", "city", "é", "ß", "x\x00y", "日本", "a_b", "co-op"]
    text = lambda size: "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b"]) for w in rng.choices(known, range(1, 13), k=size))
    rows = [(rng.choice(["en", "de", None, "und"]), text(rng.randint(1, 60))) for _ in range(300)]
    rows += [("en", None), ("en", ""), ("fr", " . , "), ("de", text(20_000)), ("es", "w" * 5000 + " b"), *rows[:20]]
    monkeypatch.setattr(collocations, "CHUNK", 500)  # many chunks and slices, also within a text
    monkeypatch.setattr(collocations, "SLICE", 300)
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, phrase string").repartition(7)
    assert sorted(tuple(r) for r in collocations.mine(docs).collect()) == phrases_by_force(rows)
    assert collocations.mine(docs.limit(0)).count() == 0


def test_registered_queries_over_tables(spark, tmp_path):
    texts = [None, "", "mail é@x me@a.bc or +1 (555) 555-0100, SSN 123-45-6789"]
    docs = spark.createDataFrame([(k, t, "en") for k, t in enumerate(texts)], "doc_id long, text string, lang string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in queries.personal_data(spark, str(tmp_path)).collect()}
    assert rows[0].spans == rows[1].spans == "" and rows[0].base_sha256 == rows[1].base_sha256
    assert rows[2].spans == "email:9:16,phone:20:37,national_id:43:54" and (rows[2].n_email, rows[2].n_ip, rows[2].n_phone) == (1, 0, 1)
    assert queries.common_phrases(spark, str(tmp_path)).count() == 0
