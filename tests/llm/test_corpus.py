"""Corpus operators against brute force, over small rows that each test builds.

All texts here are made up for the tests, including the insults and broken rows.
"""

import math
import os
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

import corpus_pipeline
from eddy.llm import classlm, components, decontamination, hosts, lines, packing, repeats, simhash, tokens, toxicity, urls

SCHEMA = "doc_id long, text string, source string, n_words long, key string"  # the last two clash with names used inside
ODD = [None, "", " \n\t ", "a", "x  y \n z", "<|endoftext|> 't İß　é 123", "été " * 3000, "tie tie tie tie"]


def table(spark, texts):
    return spark.createDataFrame([(k, t, None if k % 5 == 0 else f"s{k % 3}", 7, "k") for k, t in enumerate(texts)], SCHEMA)


def words(rng, n):
    return " ".join("".join(rng.choice("aeioumnrst") for _ in range(rng.randint(1, 7))) for _ in range(n))


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    made = [words(rng, rng.randint(5, 400)) for _ in range(40)]
    return [*ODD, *made, made[3], made[3], made[4][:-3] + "end", "", None]


def test_repeats(spark, texts):
    passage = words(random.Random(1), 60)
    texts = [*texts, f"one {passage} two", f"{passage}{passage}", passage[:199], "ab" * 150]
    found = {r.doc_id: r for r in repeats.remove_repeats(table(spark, texts)).collect()}
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[k : k + 200] for d in data for k in range(len(d) - 199))
    for k, d in enumerate(data):
        gone = {i + j for i in range(len(d) - 199) if seen[d[i : i + 200]] > 1 for j in range(200)}
        assert bytes(found[k].kept) == bytes(b for i, b in enumerate(d) if i not in gone)
        assert sum(b - a for a, b in found[k].removed) == len(gone) and found[k].n_bytes == len(d)


def test_language_model(spark, texts):
    docs = table(spark, texts)
    model = classlm.fit(docs.where("doc_id % 4 <> 0"), clustered=20, classes=6)
    assert np.allclose((10.0**model.transitions).sum(1), 1)
    counts = Counter(w for k, t in enumerate(texts) if k % 4 for w in classlm.tokens_of((t or "").encode()))
    n, v = sum(counts.values()), len(counts)
    # the classes' words, and one share for unseen ones, use up each class
    shares = Counter()
    for word, (_, cls, share) in model.frequent.items():
        shares[cls] += 10.0**share
    shares[model.open_class] += 1 / model.open_size
    assert all(abs(s - 1) < 1e-9 for s in shares.values())
    for row in classlm.score(docs, model).collect():
        own = classlm.tokens_of((texts[row.doc_id] or "").encode())
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(w in counts for w in own), n)
        assert math.isclose(row.base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own), rel_tol=1e-9)
    assert classlm.score(docs, classlm.fit(docs.limit(0))).where("n_known = 0").count() == len(texts)


def test_rare_words_have_classes(spark, monkeypatch):
    rng = random.Random(3)
    made = [" ".join(f"the n{int(60 * rng.random() ** 2)} will v{int(60 * rng.random() ** 2)}" for _ in range(50)) for _ in range(40)]
    docs = table(spark, made)
    model = classlm.fit(docs, clustered=22, classes=6)
    of = {bytes(r.word).decode(): r["class"] for r in model.words.collect()}
    nouns, verbs = ({c for w, c in of.items() if w.startswith(kind) and w[1:].isdigit()} for kind in "nv")
    assert len(of) > 120 and len(nouns) == len(verbs) == 1 and nouns != verbs
    # words that the tasks don't know by heart count the same
    want = {r.doc_id: r.score for r in classlm.score(docs, model).collect()}
    monkeypatch.setattr(classlm, "SENT", 10)
    joined = classlm.fit(docs, clustered=22, classes=6)
    assert len(joined.frequent) <= 11 and np.allclose(joined.transitions, model.transitions)
    assert all(math.isclose(r.score, want[r.doc_id], rel_tol=1e-9) for r in classlm.score(docs, joined).collect())


def test_toxicity(spark):
    rng = random.Random(2)
    toxic = [k % 3 == 0 for k in range(240)]
    texts = [". ".join([words(rng, 8), words(rng, 5) + (" grobbel" + rng.choice(["", "ig", "kopf"]) if t else ""), words(rng, 9)]) for t in toxic]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(k, int(t)) for k, t in enumerate(toxic)] + [(None, 1), (5, None), (0, 1)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels.where("doc_id < 160 or doc_id is null"))
    found = {r.doc_id: r for r in toxicity.score(docs, model).collect()}
    assert all(found[k].predicted == toxic[k] for k in range(160, 240))
    assert all("grobbel" in s for r in found.values() for s in r.offending)
    assert toxicity.keep_clean(docs, model).columns == docs.columns
    assert {r.score for r in toxicity.score(docs, toxicity.fit(docs, labels.limit(0))).collect()} == {0.0}


def test_packing_round_trip(spark, texts):
    rows = packing.pack(table(spark, texts), tokenizer("byte_bpe_50k.json"), mixture={"s1": 2, "s2": 1}).collect()
    whole = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    ids = [np.array([*whole.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for t in texts]
    at, size = Counter(), Counter()
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == at[r.doc_id] and zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes()) == r.ids_crc32
        at[r.doc_id] += r.length
    assert [at[k] for k in range(len(texts))] == [len(i) for i in ids]
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == size[r.sequence_id]
        size[r.sequence_id] += r.length
    assert max(size.values()) <= 1024
    assert packing.pack(table(spark, texts).limit(0), tokenizer("byte_bpe_50k.json")).count() == 0


@pytest.mark.parametrize("stretch", [3, 4_000])
def test_text_ids_are_those_of_the_tokenizer(monkeypatch, stretch):
    monkeypatch.setattr(packing, "STRETCH", stretch)
    file = tokenizer("byte_bpe_50k.json")
    whole, ids_of = Tokenizer.from_file(file), packing.TextIds(Path(file).read_text())
    # made-up strings of characters on which splitting could go wrong
    pick = random.Random(5)
    marks = [*"ab 's  \n\t1.é\u00a0\u0301ɐ漢😀", "<|endoftext|>", "'ll ", "   x"]
    for text in ["", " ", *("".join(pick.choices(marks, k=25)) for _ in range(2_000))]:
        assert ids_of(text) == np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_domain_rules(spark, texts):
    texts = [*texts, "# " * 60, "one two three\n" * 30]
    for r in hosts.filter_by_domain(table(spark, texts)).collect():
        text = texts[r.doc_id] or ""
        own = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(own, own[1:], own[2:]))
        repeated = {k + j for k, w in enumerate(zip(own, own[1:], own[2:])) if windows[w] > 1 for j in range(3)}
        full = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(own), sum(map(len, own)), len(full) - len(set(full)), len(repeated))
        assert r.base_failed == (len(own) < 50 or 2 * len(repeated) > len(own)) and not (r.base_failed and r.kept)


def test_failing_domain_goes_whole(spark):
    good = words(random.Random(3), 80)
    rows = [(k, good if k % 10 == 0 or k >= 60 else "too short", "bad" if k < 60 else f"good{k % 4}") for k in range(120)]
    kept = {r.doc_id for r in hosts.filter_by_domain(spark.createDataFrame(rows, "doc_id long, text string, source string")).where("kept").collect()}
    assert kept == set(range(60, 120))


@pytest.mark.parametrize("usual, docs, kept", [(2, 500, False), (2, 10, True), (20, 500, True)])
def test_domain_far_worse_than_others_goes(spark, usual, docs, kept):
    """A fifth of a domain's documents fail: too many if 2 % are usual, unless they are few."""
    sizes = {"judged": (docs, docs // 5), **{f"other{k}": (500, 5 * usual + k) for k in range(12)}}
    rows = [(name, 10 if k < failing else 90) for name, (n, failing) in sizes.items() for k in range(n)]
    features = spark.createDataFrame(rows, "domain string, n_words long")
    found = {r.domain: r for r in hosts.judge_domains(features, {"short": "n_words < 50"}).collect()}
    assert found.pop("judged").domain_kept == kept
    assert all(r.domain_kept and 0 < r.rate_short < 0.25 for r in found.values())


@pytest.mark.parametrize("common", [200_000, 5])
def test_token_counts(spark, texts, monkeypatch, common):
    monkeypatch.setattr(tokens, "COMMON", common)
    monkeypatch.setattr(tokens, "GATHERED", common // 2)
    whole = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    for r in tokens.count_tokens(table(spark, texts), tokenizer("word_bpe_49k.json"), limit=100).collect():
        n = len(whole.encode(texts[r.doc_id] or "", add_special_tokens=False).ids)
        assert (r.n_tokens, r.over_limit, r.n_bytes) == (n, n > 100, len((texts[r.doc_id] or "").encode()))


def test_recurring_lines(spark):
    rng = random.Random(4)
    body = [words(rng, 40) for _ in range(30)]
    notes = [f"Posted by {words(rng, 1)}{k} on {1000 + k} in the public forum" for k in range(30)]
    copied = "\n".join(words(rng, 9) for _ in range(5))
    texts = [f"{b}\n{n}\nAll rights reserved." for b, n in zip(body, notes)] + [copied] * 20 + [None, "", "\n"]
    docs = table(spark, texts)
    found = lines.drop_recurring(docs)
    assert found.columns == docs.columns
    assert [r.text for r in sorted(found.collect(), key=lambda r: r.doc_id)] == body + [copied] * 20 + [None, "", "\n"]


def edited(rng, text, share=0.01):
    """The text with so many of its words replaced, one at least."""
    lines = [line.split(" ") for line in text.split("\n")]
    places = [(i, j) for i, line in enumerate(lines) for j in range(len(line))]
    for i, j in rng.sample(places, max(1, round(share * len(places)))):
        lines[i][j] = words(rng, 1) + "x"
    return "\n".join(map(" ".join, lines))


@pytest.mark.parametrize("copies", [2, 50])
def test_near_copies_keep_their_lines(spark, copies):
    rng = random.Random(11)
    originals = ["\n".join(words(rng, n) for n in (12, 70, 25, 8, 40, 60)) for _ in range(3)]
    texts = [edited(rng, text) for text in originals for _ in range(copies)]
    assert [r.text for r in sorted(lines.drop_recurring(table(spark, texts)).collect(), key=lambda r: r.doc_id)] == texts


@pytest.mark.parametrize("rest", [(20,), (20, 25)])
def test_long_passage_of_short_documents_goes(spark, rest):
    rng = random.Random(12)
    passage = words(rng, 60)
    own = ["\n".join(words(rng, n) for n in rest) for _ in range(60)]
    found = lines.drop_recurring(table(spark, [f"{passage}\n{text}" for text in own])).collect()
    assert [r.text for r in sorted(found, key=lambda r: r.doc_id)] == own


def test_long_lines_need_fewer_documents(spark):
    rng = random.Random(13)
    own = [words(rng, 80) for _ in range(8)]
    long, middle, short = words(rng, 51), words(rng, 30), words(rng, 5)
    texts = [f"{text}\n{short}" + f"\n{middle}" * (k > 1) + f"\n{long}" * (k < 2) for k, text in enumerate(own)]
    found = lines.drop_recurring(table(spark, texts)).collect()
    assert [r.text for r in sorted(found, key=lambda r: r.doc_id)] == [f"{text}\n{short}" for text in own]


def test_simhash_groups(spark, texts):
    codes = []
    for text in texts:
        own = (text or "").encode().lower().split()
        hashes = [xxh64_intdigest(b" ".join(own[k : k + 3]), 42) for k in range(max(1, len(own) - 2))] if own else []
        codes.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    label = list(range(len(codes)))
    for _ in codes:
        label = [min(label[j] for j, d in enumerate(codes) if (c ^ d).bit_count() <= 3) for c in codes]
    for r in simhash.near_duplicates(table(spark, texts)).collect():
        assert r.fingerprint % 2**64 == codes[r.doc_id] and r.component_id == label[r.doc_id]


def test_bk_tree_search_links_as_all_pairs():
    rng = np.random.default_rng(6)
    codes = np.unique(np.concatenate([c ^ (np.uint64(1) << rng.integers(0, 64, 40, np.uint64)) for c in rng.integers(0, 2**63, 12, np.uint64)]))
    group = simhash.search(codes, 3)
    close = np.bitwise_count(codes[:, None] ^ codes[None]) <= 3
    assert (group[np.nonzero(close)[0]] == group[np.nonzero(close)[1]]).all() and len(set(group)) == 12


def test_components_of_a_long_chain(spark):
    chain = [(k, k + 1) for k in range(60)] + [(100, 101), (101, 101)]
    found = dict(components.components(spark.createDataFrame(chain, "a long, b long")).collect())
    assert found == {**{k: 0 for k in range(61)}, 100: 100, 101: 100}


def test_benchmark_overlap(spark, texts):
    item = words(random.Random(8), 30)
    part = " ".join(item.split()[5:25])
    texts = [*texts, f"Before, {part.upper()}; after", f"{item[:20]} no", "short answer here"]
    index = decontamination.build_index(table(spark, texts))
    items = spark.createDataFrame([(1, item), (1, item), (2, "short answer"), (3, None), (None, part)], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.overlap(index, items).collect()}
    n = len(texts)
    assert (found[n - 3].n_hit, found[n - 3].items, found[n - 3].contaminated) == (20, ["1"], True)
    assert found[n - 2].n_hit == 0 and (found[n - 1].n_hit, found[n - 1].items) == (2, ["2"])
    assert all(r.n_hit == 0 for k, r in found.items() if k < n - 3)
    apart = decontamination.matches(index, [("x", b"short here")], slop=1).where("size(items) > 0").collect()
    assert [r.doc_id for r in apart] == [n - 1]


def test_url_grams_are_never_broadcast(spark, tmp_path):
    """A small file of URLs holds far more grams than the driver could gather."""
    made_up = [(f"host{k}.example/{k * k}", k % 2, 1 - k % 2) for k in range(200)]
    spark.createDataFrame(made_up, "text string, accepted long, rejected long").write.parquet(f"{tmp_path}/texts")
    scores = urls.log_ratios(spark.read.parquet(f"{tmp_path}/texts"))
    assert scores.count() == 200
    plan = scores._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_url_filter(spark):
    rules = [("block", "net/"), ("allow", "example.net/en/"), ("block", "org/ads/")]
    urls_ = ["http://A.Example.net/en/1?x", "http://a.net/", "http://a.net", "https://b.org/ads/7#t", "http://c.org/ads9", None, "", "no scheme", "http://badnet/x"]
    rows = [(k, u, "h") for k, u in enumerate([*urls_, urls_[0]])]
    found = {r.page_id: r for r in urls.filter_urls(spark.createDataFrame(rows, "page_id long, url string, host string"), rules).collect()}
    assert [found[k].rule for k in range(10)] == ["example.net/en/", "net/", None, "org/ads/", None, None, None, None, None, "example.net/en/"]
    assert (found[0].host, found[0].path, found[5].host, found[2].path) == ("a.example.net", "/en/1", "", "")
    assert found[4].verdict == "block" and found[5].verdict == "allow"


def test_pipeline_keeps_clean_documents_once(spark, tmp_path, texts):
    item = words(random.Random(9), 40)
    texts = [t for t in texts if t] + [item]
    table(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()}
    assert len(texts) - 1 not in kept
    long = {k for k, t in enumerate(texts) if len(t.split()) > 50 and not t.startswith("été")}
    assert {texts[k] for k in long - kept} <= {texts[k] for k in kept} | {item, *(t for t in texts if t.endswith("end"))}
