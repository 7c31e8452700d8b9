"""Corpus operators against plain versions of what they compute, on small made-up rows."""

import hashlib
import math
import os
import pickle
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from medgraph.llm import (
    decontamination,
    embedding_dedup,
    language_id,
    license_scan,
    simhash_dedup,
    subword_sampling,
    token_counts,
    token_records,
    toxicity,
)
from medgraph.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, score string"
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

# Invented texts: null, empty, blank, repeated, odd characters and one long text without a space.
TEXTS = [
    None, "", "   ", "One two  three ", "One two  three ", " Ünï çödé 漢字 😀\tx\ny", "a" * 3000,
    "don't <|endoftext|> stop\x01now   </s>", "The river bends east. " * 40,
]


def table(spark, texts, ids=None):
    ids = ids or range(len(texts))
    return spark.createDataFrame([(i, t, "en", "here", "?") for i, t in zip(ids, texts, strict=True)], DOCS)


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, TEXTS, [None, *range(1, len(TEXTS) - 1), 1])


def test_components(spark):
    rng = random.Random(1)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(k, k + 1) for k in range(400, 440)]
    label = {n: n for pair in links for n in pair}
    for _ in label:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: c for n, c in label.items() if n in got}
    assert set(got) == {n for a, b in links if a != b for n in (a, b)}


def test_embeddings(spark):
    rng = np.random.default_rng(0)
    base = rng.standard_normal((60, 16))
    near = base[:20] + 0.05 * rng.standard_normal((20, 16))
    vectors = [*base.tolist(), *near.tolist(), *base[:5].tolist(), *(2 * base[:3]).tolist()]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15]
    rows = [(k, v, "x") for k, v in enumerate(vectors + odd)]
    got = {r.vec_id: r for r in embedding_dedup.near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, n_links string")).collect()}
    x = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    links = (x @ x.T >= 0.95).sum(axis=1) - 1
    assert [got[k].n_links for k in range(len(vectors))] == links.tolist()
    assert got[60].component_id == 0 and got[80].component_id == 0 and not got[60].kept
    assert all(got[k].n_links == 0 and got[k].component_id == k for k in range(len(vectors), len(rows)))


def test_embeddings_block_splitting(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "comparison_units",
                        lambda rows, member: __import__("medgraph.llm.blocks", fromlist=["x"]).comparison_units(rows, member, 7))
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal(12) + 0.02 * rng.standard_normal((40, 12))
    got = embedding_dedup.near_vectors(
        spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>"))
    assert {(r.n_links, r.component_id) for r in got.collect()} == {(39, 0)}


def test_licences(spark):
    texts = [
        "Licensed CC BY, cc-by! All rights reserved.", None, "",
        "// SPDX-License-Identifier: (MIT OR GPL-2.0-only) AND Apache-2.0\nx",
        "/* SPDX-License-Identifier: GPL-2.0 WITH Linux-syscall-note */", "SPDX-License-Identifier: (MIT OR",
        "GNU General\nPublic License " * 3,
    ]
    got = {r.doc_id: r for r in license_scan.scan_licenses(table(spark, texts)).collect()}
    assert (got[0].n_words, got[0].n_base, got[0].first_word, got[0].last_word) == (8, 3, 1, 5)
    assert got[0].base_labels == got[0].labels == "cc-by,reserved" and got[0].score == 1.0
    assert (got[1].n_words, got[1].n_base, got[1].first_word, got[1].labels, got[1].score) == (0, 0, None, "", 0.0)
    assert got[3].labels == "apache-2.0,gpl-2.0-only,mit" and got[3].score == pytest.approx(0.1)
    assert got[4].labels == "gpl-2.0" and got[4].score == pytest.approx(0.35)
    assert got[5].score == license_scan.UNKNOWN
    assert (got[6].n_base, got[6].first_word, got[6].last_word) == (3, 1, 9)


def test_toxicity(spark):
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdeiorstn") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    # Invented insults with varying ends, strewn over half of the texts.
    def text(bad):
        out = [rng.choice(words) for _ in range(60)]
        for _ in range(3 if bad else 0):
            out[rng.randrange(60)] = rng.choice(["glarfo", "zwibbl"]) + rng.choice(["s", "ed", "", "ing"])
        return " ".join(out)
    rows = [(text(k % 2), k % 2) for k in range(400)]
    data = table(spark, [r[0] for r in rows])
    labels = spark.createDataFrame([(k, r[1]) for k, r in enumerate(rows[:200])] + [(None, 1), (7, None)], "doc_id long, toxic int")
    model = toxicity.train(data, labels)
    got = {r.doc_id: r for r in toxicity.score_toxicity(data, model).collect()}
    right = sum((got[k].score >= 0.5) == bool(rows[k][1]) for k in range(200, 400))
    assert right >= 195
    odd = toxicity.score_toxicity(table(spark, [None, "", "x" * 100_000]), model).collect()
    assert all(r.score < 0.5 and r.toxic_words == [] for r in odd)
    assert toxicity.drop_toxic(data, model).columns == data.columns


def test_marginals_match_enumeration():
    rng = np.random.default_rng(4)
    odds, moves = rng.uniform(0.1, 3, (1, 6)), rng.uniform(0.2, 2, (2, 2))
    total, on = 0.0, np.zeros(6)
    for code in range(64):
        s = [code >> t & 1 for t in range(6)]
        weight = math.prod(odds[0, t] ** s[t] for t in range(6)) * math.prod(moves[s[t], s[t + 1]] for t in range(5))
        total += weight
        on += weight * np.array(s)
    assert np.allclose(toxicity.marginals(odds, moves)[0], on / total)


def test_token_counts(spark, docs, tmp_path):
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    cache = str(tmp_path / "counts")
    want = Counter((r.doc_id, len((r.text or "").encode()), len(processor.encode(r.text or ""))) for r in docs.collect())
    for _ in range(2):
        assert Counter(map(tuple, token_counts.count_tokens(docs, PIECES, cache).collect())) == want
    assert spark.read.parquet(cache).count() == len({t or "" for t in TEXTS})


def test_segmentations(spark, docs):
    rows = subword_sampling.sample_segmentations(docs, PIECES).collect()
    assert all(r.exact for r in rows)
    assert len({(r.doc_id, tuple(r.ids)) for r in rows}) >= len(rows) - 2  # one id repeats
    model = open(PIECES, "rb").read()
    draws = subword_sampling.sample(["them a"] * 4000, list(range(4000)), model, 2)
    first = Counter(tuple(d[0]["ids"].tolist()) for d in draws)
    chance = {tuple(s["ids"].tolist()): math.exp(s["log_prob"]) for d in draws for s in d}
    best = max(chance, key=chance.get)
    assert abs(first[best] / 4000 - chance[best]) < 0.015
    weights = [math.exp(s["log_prob"] - s["log_inclusion"]) for d in draws for s in d]
    assert abs(sum(weights) / 4000 - 1) < 0.03


def test_languages(spark):
    rng = random.Random(5)
    sounds = {"de": ["ein", "sch", "ung", "ich"], "fr": ["eau", "oir", "que", "ai"]}
    text = lambda lang: " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(30))
    rows = [(k, text(lang), lang, "here", "?") for k, lang in enumerate(["de", "fr"] * 40)]
    data = spark.createDataFrame(rows, DOCS)
    model = language_id.train(data)
    page = "<html lang='{}'><script>que que eau</script><p>{}</p></html>"
    pages = spark.createDataFrame(
        [(k, f"http://www.site{k % 3}.de/x", page.format("fr", text("de")), "?") for k in range(20)]
        + [(90, None, None, None), (91, "http://a.fr", "", None), (92, "http://site1.de", "<p>ai</p>", None)],
        "page_id long, url string, html string, lang string")
    got = {r.page_id: r for r in language_id.page_languages(pages, model).collect()}
    assert all(got[k].lang == "de" for k in range(20))
    assert got[90].lang == got[91].lang == "und" and len(got) == 23
    kept = language_id.drop_unidentified(data.unionByName(table(spark, [None, "", "12 % !"], [900, 901, 902])), model)
    assert kept.count() == 80 and kept.columns == data.columns


def test_texts_in_untrained_languages_go(spark):
    rng = random.Random(7)
    # Made-up languages: words from a few syllables each; only the first two are trained.
    sounds = {
        "de": ["ein", "sch", "ung", "ich", "der"], "fr": ["eau", "oir", "que", "ai", "les"],
        "nl": ["ij", "oek", "aar", "zee", "vo"], "ru": ["ко", "ст", "ра", "ни", "ва"], "ja": ["すべ", "ての", "人間", "は"],
        "noise": [a + b for a in "bcdfgxzQWK" for b in "qwxzvjkYTR"],
    }
    text = lambda lang, n=40: " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(n))
    known = [text(lang, n) for n in (1, 5, 40) for lang in ["de", "fr"] * 40]
    foreign = [text(lang) for lang in ("nl", "ru", "ja", "noise") for _ in range(5)]
    rows = [(k, t, ["de", "fr"][k % 2], "here", "?") for k, t in enumerate(known)]
    model = language_id.train(spark.createDataFrame(rows[::2] + rows[1::4], DOCS))
    # Foreign texts come without a language, or with a wrong one.
    rows += [(1000 + k, t, [None, "de"][k % 2], "here", "?") for k, t in enumerate(foreign)]
    kept = language_id.drop_unidentified(spark.createDataFrame(rows, DOCS), model)
    assert {r.doc_id for r in kept.collect()} == set(range(len(known)))


def test_contamination(spark):
    words = [f"w{k}" for k in range(60)]
    items = [(1, " ".join(words[:20])), (2, "Alpha, beta!"), (3, None), (4, ""), (None, "gamma"), (10, " ".join(words[5:18]))]
    texts = [" ".join(words), "x " * 100 + "ALPHA beta " + "y " * 10, None, "", "beta alpha", "gamma", " ".join(words[:12])]
    bench = spark.createDataFrame(items, "item_id long, text string")
    for size in (10**9, 100):
        got = {r.doc_id: r for r in decontamination.contamination_report(table(spark, texts), bench, size).collect()}
        assert (got[0].n_words, got[0].n_hit, got[0].n_items, got[0].contaminated) == (60, 20, 2, True)
        assert got[0].items_sha256 == hashlib.sha256(b"1,10").hexdigest()
        assert (got[1].n_hit, got[1].contaminated) == (2, False)
        assert (got[2].n_words, got[2].n_hit, got[2].contaminated) == (0, 0, False)
        assert (got[4].n_hit, got[5].n_hit, got[5].n_items, got[6].n_hit) == (0, 1, 0, 0)
    assert {r.doc_id for r in decontamination.drop_contaminated(table(spark, texts), bench).collect()} == {1, 2, 3, 4, 6}


def test_token_record_folders_on_s3():
    assert token_records.arrow_uri("s3a://bucket/s3a://x") == "s3://bucket/s3a://x"
    assert token_records.arrow_uri("file:///tmp/x") == "file:///tmp/x"


def test_simhash(spark):
    rng = random.Random(6)
    base = [f"Word{rng.randrange(500)}" for _ in range(300)]
    texts = [None, "", "one", "One", " ".join(base), " ".join(base)]
    for _ in range(30):
        changed = list(base)
        changed[rng.randrange(300)] = "other"
        texts.append(" ".join(changed))
    texts += [" ".join(f"v{rng.randrange(900)}" for _ in range(50)) for _ in range(30)]
    prints = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        shingles = [" ".join(w[k:k + 4]) for k in range(max(1, len(w) - 3))] if w else []
        votes = [sum(xxhash.xxh64_intdigest(s.encode(), 42) >> b & 1 for s in shingles) for b in range(64)]
        prints.append(sum(1 << b for b in range(64) if 2 * votes[b] > len(shingles)))
    label = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            label[a] = min(label[b] for b in range(len(texts)) if (prints[a] ^ prints[b]).bit_count() <= 4)
    data = table(spark, texts)
    got = {r.doc_id: r for r in simhash_dedup.near_duplicate_groups(data).collect()}
    assert [got[k].fingerprint for k in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[k].component_id for k in range(len(texts))] == label
    assert {r.doc_id for r in simhash_dedup.keep_first_of_groups(data).collect()} == set(label)


def test_token_records(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(WORDS)
    folder = str(tmp_path / "records")
    token_records.write_token_records(docs, WORDS, folder, 2)
    got = sorted(token_records.read_token_records(spark, folder).collect(), key=lambda r: r.start)
    want = Counter((r.doc_id, *tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2) for r in docs.collect())
    assert Counter((r.doc_id, *r.ids) for r in got) == want
    assert [r.doc_id for r in got] == sorted((r.doc_id for r in got), key=lambda i: -1 if i is None else i)
    assert [r.start for r in got] == [sum(r.n_ids for r in got[:k]) for k in range(len(got))]
    assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in got)
    record = bytearray(token_records.frame(b"abcd"))
    record[13] ^= 1
    with pytest.raises(ValueError):
        token_records.unframe(bytes(record))


def test_token_records_keep_separator_characters(spark, tmp_path):
    from tokenizers import Tokenizer

    # Made-up texts with every character that Python or Unicode calls white space.
    spaces = [chr(c) for c in range(0x3001) if chr(c).isspace()]
    texts = ["ab\x1ccd \x1c x", "\x1c\x1d\x1e\x1f", *(f"{c}ab{c}{c}cd {c} x{c}" for c in spaces)]
    tokenizer = Tokenizer.from_file(WORDS)
    token_records.write_token_records(table(spark, texts), WORDS, str(tmp_path / "r"), 2)
    got = {r.doc_id: r.ids for r in token_records.read_token_records(spark, str(tmp_path / "r")).collect()}
    assert got == {k: [*tokenizer.encode(t, add_special_tokens=False).ids, 2] for k, t in enumerate(texts)}
