"""Text corpus operators against brute force over small made-up texts."""

from __future__ import annotations


import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from wakeline.llm import (chat, components, decontamination, lines, mixing, passages, quality, scoring,
                          secret_scan, simhash, urls)

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, seed string"
VOCABULARY = [a + b for a in ("ka", "lo", "mi", "ne", "su", "ta") for b in ("r", "n", "sel", "", "dom")]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(VOCABULARY) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made up for the tests: copies, near copies, shared lines and passages, and odd texts."""
    rng = random.Random(5)
    shared, passage = "  A line that MANY documents share ", prose(rng, 45)
    out: dict[int, str | None] = {i: prose(rng, rng.randint(20, 90)) for i in range(60)}
    for i in range(0, 60, 4):
        out[i] = f"{out[i]}\n{shared if i % 8 else shared.lower()}\n{prose(rng, 5)} {passage} {prose(rng, 4)}"
    out |= {60: out[3], 61: out[3], 62: out[5] + " one more", 63: None, 64: "", 65: " \t\n ",
            66: "x " * 70, 67: "\u00e9" * 300_000, 68: prose(rng, 9), 69: prose(rng, 20_000)}
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", "clash", "clash")
            for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def test_repeated_passages_go(docs, texts):
    got = {r["doc_id"]: r for r in passages.drop_repeats(docs).collect()}
    seen = set()
    for i in sorted(texts):
        w = words(texts[i])
        drop = [False] * len(w)
        for at in range(len(w) - 19):
            key = tuple(w[at:at + 20])
            if key in seen:
                drop[at:at + 20] = [True] * 20
            seen.add(key)
        assert got[i]["text"] == b" ".join(x for x, d in zip(w, drop) if not d).decode()
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(w), sum(drop))


def expected_lines(texts: dict[int, str | None]) -> dict[int, str]:
    def key(line: str) -> str:
        return line.strip(" \t\n\v\f\r").encode().lower().decode()

    holders: dict[str, list[int]] = {}
    for i in sorted(texts):
        for line in set(map(key, (texts[i] or "").split("\n"))):
            holders.setdefault(line, []).append(i)
    return {i: "\n".join(x for x in (t or "").split("\n") if len(key(x)) < 10 or holders[key(x)][0] == i)
            for i, t in texts.items()}


def test_repeated_lines_go(docs, texts):
    got = {r["doc_id"]: r["text"] for r in lines.dedup_lines(docs).collect()}
    assert got == expected_lines(texts)


def test_removing_documents_reverses_line_dedup(spark, docs, texts):
    """After documents leave and others come, the index is as if built from those that remain."""
    rows = docs.select("doc_id", "text")
    index = lines.LineIndex(spark, 3)
    index.insert(rows.filter("doc_id < 50"))
    index.remove(rows.filter("doc_id < 9").select("doc_id"))
    index.insert(rows.filter("doc_id >= 50"))
    got = {r["doc_id"]: r["text"] for r in lines.drop_repeated(rows.filter("doc_id >= 9"), index).collect()}
    assert got == expected_lines({i: t for i, t in texts.items() if i >= 9})


def test_cuckoo_filter_adds_and_removes():
    rng = random.Random(1)
    keys = [rng.getrandbits(64) for _ in range(3000)]
    shard = lines.FilterShard(None, 100)     # too small on purpose: further filters open
    for k in keys:
        shard.add(k)
    assert all(k in shard for k in keys)
    for k in keys[:1500]:
        shard.remove(k)
    assert sum(k in shard for k in keys[:1500]) < 50


def test_near_duplicates_match_all_pairs(spark, docs, texts):
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    for i in (3, 63, 66, 68):
        w = words(texts[i].lower() if texts[i] else "")
        parts = [b" ".join(w[k:k + 3]) for k in range(max(1, len(w) - 2))] if w else []
        hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert got[i]["bits"] % 2 ** 64 == bits
    assert {got[i]["component_id"] for i in (3, 60, 61)} == {3}
    assert {got[i]["component_id"] for i in (63, 64, 65)} == {63}


@pytest.mark.parametrize("max_bits", [1, 2])
def test_crowded_fingerprints_link_exactly(spark, max_bits):
    """Hundreds of prints in one bucket, and strays two or three bits away."""
    rng = np.random.default_rng(3)
    flips = [sum(1 << int(b) for b in rng.choice(24, rng.integers(0, 5), replace=False)) for _ in range(400)]
    prints = sorted({(0x5A5A << 44) ^ f for f in flips} | {int(x) for x in rng.integers(0, 2 ** 62, 50)})
    frame = spark.createDataFrame(list(enumerate(prints)), "id long, bits long")
    got = dict(components.connected_components(simhash.links(frame, max_bits)).collect())
    group = list(range(len(prints)))
    for _ in prints:
        new = [min(group[j] for j, y in enumerate(prints) if (x ^ y).bit_count() <= max_bits) for x in prints]
        if new == group:
            break
        group = new
    assert [got.get(i, i) for i in range(len(prints))] == group


def test_leaks_match_exact_containment(spark, docs, texts):
    items = {1: " ".join((texts[69] or "").split()[700:740]), 2: prose(random.Random(9), 30), 3: None, 4: "",
             5: texts[68].upper()}
    got = decontamination.find_items(docs, spark.createDataFrame(list(items.items()), "item_id int, text string"))

    def shingles(text: str | None) -> set:
        w = words(text.lower() if text else "")
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    want = {(d, i) for i, item in items.items() for d, t in texts.items()
            if shingles(item) and len(shingles(item) & shingles(t)) >= 0.8 * len(shingles(item))}
    assert {(r["doc_id"], r["item_id"]) for r in got.collect()} == want >= {(69, 1), (68, 5)}


def test_sources_meet_their_targets(docs, texts):
    rows = mixing.mix(docs).collect()
    again = {r["doc_id"]: r["taken"] for r in mixing.mix(docs.repartition(5)).collect()}
    assert {r["doc_id"]: r["taken"] for r in rows} == again
    assert {r["doc_id"]: r["size"] for r in rows} == {i: len(words(t)) for i, t in texts.items()}
    assert all(r["taken"] <= 3 * r["size"] for r in rows)
    by_source = {}
    for r in rows:
        by_source.setdefault(r["source"], []).append(r)
    total = sum(r["size"] for r in rows)
    assert sum(g[0]["target"] for g in by_source.values()) == pytest.approx(total)
    for group in by_source.values():
        # One text here is nearly its whole source: half of it is as near as whole copies get.
        largest = max(r["size"] for r in group)
        miss = abs(sum(r["taken"] for r in group) - group[0]["target"])
        assert miss <= (largest / 2 if largest > 1000 else largest)


def test_rounding_keeps_words_and_expectation():
    rng = random.Random(2)
    sizes = sorted((rng.randint(1, 400) for _ in range(300)), reverse=True)
    took = np.mean([mixing.pivot(list(range(300)), sizes, [0.3] * 300, seed, 0) for seed in range(300)], axis=0)
    assert abs(took @ sizes - 0.3 * sum(sizes)) < 1e-6 * sum(sizes)
    assert abs(took.mean() - 0.3) < 0.01


def test_quality_rules_count_by_hand(docs, texts):
    got = {r["doc_id"]: r for r in quality.quality(docs).collect()}
    for i, t in texts.items():
        w = words(t)
        runs = [tuple(w[k:k + 5]) for k in range(len(w) - 4)]
        twice = {k + j for k, r in enumerate(runs) if runs.count(r) > 1 for j in range(5)} if len(w) < 500 else None
        full = [x for x in (t or "").split("\n") if x.strip(" \t\v\f\r")]
        assert (got[i]["n_words"], got[i]["word_chars"]) == (len(w), sum(len(x.decode()) for x in w))
        assert got[i]["n_dup_lines"] == len(full) - len(set(full))
        if twice is not None:
            assert got[i]["n_repeat_words"] == len(twice)
            assert got[i]["base_failed"] == (len(w) < 10 or 100 * len(twice) > 20 * len(w))
    assert not got[63]["kept"] and not got[66]["kept"] and got[69]["kept"]


@pytest.mark.parametrize("changed", [0, 1])
def test_copies_do_not_narrow_a_band(spark, changed):
    """Copies, or copies with one word changed, are four fifths of a made-up language."""
    rng = random.Random(8)
    clean, copied = [prose(rng, rng.randint(60, 200)) for _ in range(100)], prose(rng, 120).split()
    rows = [(i, t, "de") for i, t in enumerate(clean)]
    for i in range(100, 500):
        copy = list(copied)
        for at in rng.sample(range(120), changed):
            copy[at] = rng.choice(VOCABULARY)
        rows.append((i, " ".join(copy), "de"))
    got = quality.quality(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert got.filter("doc_id < 100 and kept").count() >= 98


def test_trigram_model_sums_to_one(spark):
    rows = [(prose(random.Random(i), 50), "ab"[i % 2]) for i in range(9)]
    counts = quality.count_trigrams(spark.createDataFrame(rows, "text string, lang string"))
    alphabet = sorted(set("".join(t for t, _ in rows)))
    after = [int(quality.trigrams([f"ar{c}".encode()])[0][2]) for c in alphabet]
    # Trigrams that only one text holds add nothing to the model, but get a value.
    asked = spark.createDataFrame([("a", g, 0, 1) for g in after], counts.schema)
    both = counts.union(asked).groupBy("lang", "gram").agg(F.sum("n").alias("n"), F.max("texts").alias("texts"))
    values = {r["gram"]: r["value"] for r in quality.train(both).collect()}
    assert sum(10.0 ** values[g] for g in after) == pytest.approx(1, abs=1e-6)


@pytest.mark.parametrize("first", ["\u0430", "\u03b1", "\u4e00"])
def test_random_letters_are_rejected_in_any_script(spark, monkeypatch, first):
    """Made-up words in Cyrillic, Greek and Chinese characters, and random characters in words as long."""
    rng = random.Random(6)
    moved = {ord(c): chr(ord(first) + i) for i, c in enumerate("abcdefghijklmnopqrstu")}
    clean = [prose(rng, rng.randint(60, 200)).translate(moved) for _ in range(200)]
    junk = ["".join(c if c == " " else chr(ord(first) + rng.randrange(21)) for c in t) for t in clean[:5]]
    frame = spark.createDataFrame([(i, t, "xx") for i, t in enumerate(clean + junk)],
                                  "doc_id long, text string, lang string")
    got = {r["doc_id"]: r for r in quality.quality(frame).collect()}
    assert sum(got[i]["kept"] for i in range(200)) >= 196
    assert not any(got[i]["kept"] or got[i]["base_failed"] for i in range(200, 205))
    if first == "\u4e00":
        monkeypatch.setattr(quality, "FREQUENT", 50)     # most trigrams are looked up by the join
        for r in quality.quality(frame).collect():
            assert r["log_ppl"] == pytest.approx(got[r["doc_id"]]["log_ppl"])


def test_scores_beat_word_frequencies(spark, monkeypatch):
    """A made-up language in which each word suggests the next; several parcels and buckets."""
    rng = random.Random(4)
    follow = {w: rng.sample(VOCABULARY, 2) for w in VOCABULARY}

    def text() -> str:
        w = [rng.choice(VOCABULARY)]
        while len(w) < 80:
            w.append(rng.choice(follow[w[-1]]))
        return " ".join(w)

    rows = [(i, text()) for i in range(200)] + [(200, None), (201, ""), (202, "unseen words")]
    monkeypatch.setattr(scoring, "PARCEL_BYTES", 20_000)
    monkeypatch.setattr(scoring, "BUCKET_TOKENS", 1_000)
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r for r in scoring.score(frame, frame["doc_id"] % 4 == 1).collect()}
    train = [[*(t or "").split(), None] for i, t in rows if i % 4 != 1]
    flat = [w for t in train for w in t]
    floor = len(flat) + 0.5 * (len(set(flat)) + 1)
    for i, t in rows:
        tokens = [*(t or "").split(), None]
        assert got[i]["base_score"] == pytest.approx(sum(np.log10((flat.count(w) + 0.5) / floor) for w in tokens))
        assert (got[i]["n_tokens"], got[i]["n_known"]) == (len(tokens), sum(w in flat for w in tokens))
    assert all(got[i]["score"] > got[i]["base_score"] for i in range(1, 200, 4))


def test_secrets_are_found_and_told_apart(spark):
    """All credentials here are made up for the test."""
    key, live = "AKIA" + "Z9" * 8, "Ab3" * 10
    rows = [(1, f"\u00e9 token: {'a' * 6} {key}", "a"), (2, f'x\x01 API_KEY="{"0f" * 13}" password=abc', "b"),
            (3, f"see {key}", "b"), (4, f"my {live} ok", "a"), (5, None, None)]
    got = {r["doc_id"]: r for r in secret_scan.scan(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).select(
            "doc_id", secret_scan.listed("base").alias("base"), secret_scan.listed("added").alias("added"),
            "n_live", "n_copied").collect()}
    assert got[1]["base"] == "assign:2:15,access:16:36"
    assert got[2]["base"] == "assign:3:38,hex:12:38"
    assert (got[4]["base"], got[4]["added"]) == ("", f"token:3:{3 + len(live)}")
    assert (got[3]["n_live"], got[3]["n_copied"], got[5]["base"]) == (0, 1, "")


def test_url_rules_and_model(spark):
    rows = [(i, f"https://h{i}.example.{'org' if i % 2 else 'com'}/{'en' if i % 2 else 'de'}/{i}") for i in range(60)]
    rows += [(100, None), (101, "no address"), (102, "HTTP://A.Example.ORG/es/1?x=1"), (103, "x://a.net/en/1"),
             (104, "x://notexample.org/es/")]
    got = {r["page_id"]: r for r in urls.judge(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert len(got) == len(rows)
    assert (got[102]["host"], got[102]["path"], got[102]["rule"]) == ("a.example.org", "/es/1", "example.org/es/")
    assert (got[104]["rule"], got[104]["verdict"], got[2]["verdict"]) == ("org/", "allow", "block")
    assert (got[100]["host"], got[101]["path"], got[103]["rule"]) == ("", "", None)


def test_one_url_does_not_fill_the_sample(spark, monkeypatch):
    """Either of two labels may be the one with many rows; the model must still learn both."""
    monkeypatch.setattr(urls, "SAMPLE", 40)
    pages = [f"https://h{i}.example.{'org' if i % 2 else 'com'}/{i}" for i in range(40)]
    first = spark.createDataFrame([(u,) for u in pages], "url string").orderBy(F.xxhash64("url")).first()["url"]
    rows = list(enumerate(pages + [first] * 100 + ["https://a.example.net/1"]))
    rules = [("org", "/", "allow"), ("com", "/", "block")]
    fitted = []
    fit = urls.GBTClassifier.fit
    monkeypatch.setattr(urls.GBTClassifier, "fit", lambda self, data: fitted.append(data.count()) or fit(self, data))
    assert urls.judge(spark.createDataFrame(rows, "page_id long, url string"), rules).count() == len(rows)
    assert fitted == [40]


def test_every_participant_gets_a_view(spark):
    """A chat made up for the test, with three speakers and an instruction."""
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|end|>"), (1, 2, "bo", "Yo"), (1, 3, None, None),
            (2, 0, "system", "Alone")]
    got = chat.rotate(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()
    views = {}
    for r in sorted(got, key=lambda r: (r["view"], r["position"])):
        views.setdefault(r["view"], []).append(r)
    assert set(views) == {"ann", "bo", "unknown"} and all(len(v) == 4 for v in views.values())
    whole = "".join(r["rendered"] for r in views["ann"])
    learned = [whole[r["learn_from"]:r["learn_to"]] for r in views["ann"] if r["learn_from"] is not None]
    assert learned == ["Hi < |end|><|end|>"]
    assert views["ann"][2]["rendered"] == "<|start|>user name=bo\nYo<|end|>\n"


def test_rows_without_id_and_repeated_rows(spark, tmp_path):
    """Made-up documents: two without an id, one that copies another, one loaded twice, one leak."""
    rng = random.Random(3)
    texts = [prose(rng, 120) for _ in range(8)]
    rows = [(i, t, "en") for i, t in enumerate(texts[:5])]
    rows += [rows[2], (None, texts[5], "en"), (None, texts[1], "en"), (None, texts[6], "en"), (None, "too short", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    item = " ".join(texts[6].split()[20:60])
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    def after(stage, docs):
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        return out, sorted(((r["doc_id"], r["text"]) for r in out.collect()), key=str)

    docs, got = after(corpus_pipeline.keep_quality, docs)
    assert got == sorted(((i, t) for i, t, _ in rows[:-1]), key=str)
    docs, got = after(corpus_pipeline.drop_near_duplicates, docs)
    want = [*enumerate(texts[:5]), (None, texts[5]), (None, texts[6])]
    assert got == sorted(want, key=str)
    _, got = after(corpus_pipeline.drop_benchmark_leaks, docs)
    assert got == sorted(want[:-1], key=str)


def test_empty_tables(docs, spark):
    none = docs.filter("false")
    for job in (passages.drop_repeats, lines.dedup_lines, simhash.near_duplicates, mixing.mix, quality.quality,
                secret_scan.scan):
        assert job(none).count() == 0
    assert scoring.score(none, none["doc_id"] == 1).count() == 0
    assert decontamination.find_items(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert urls.judge(none.selectExpr("doc_id page_id", "text url")).count() == 0


