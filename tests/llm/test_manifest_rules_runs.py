"""Manifest, quality ledger and periodic runs against plain versions of what they compute."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from medgraph.llm import jobs, merkle_manifest, periodic_runs, quality_rules

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, failures string, leaf string, runs int"


def table(spark, rows):
    return spark.createDataFrame([(k, t, "en", s, n, "?", "?", 0) for k, t, s, n in rows], SCHEMA)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


# --- manifest ------------------------------------------------------------------

def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([sha("".join(out[-1][k:k + 16])) for k in range(0, len(out[-1]), 16)])
    return out


def expected_manifest(rows):
    """Per row (key, leaf, subroot, root), by building the whole tree in memory."""
    def leaf(values):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    groups = {}
    for key, text, source, n in rows:
        groups.setdefault(source, []).append((key is not None, key or 0, leaf([key, source, "en", n, text]), key))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    roots = {s: levels([x[2] for x in sorted(groups[s], key=lambda x: x[:3])])[-1][0] for s in names}
    top = levels([roots[s] for s in names])[-1][0] if names else None
    return sorted([(x[3], x[2], roots[s], top) for s in names for x in groups[s]], key=str)


@pytest.mark.parametrize("sizes", [{"a": 300, "b": 17, None: 16, "é": 1}, {"only": 1}, {"only": 600}, {}])
def test_manifest(spark, sizes):
    rows = [(k, None if k % 7 == 3 else f"Text {k} ünï", s, k if k % 5 else None) for s, n in sizes.items() for k in range(n)]
    rows += [(None, "no key", s, 1) for s in list(sizes)[:1]] + rows[:1]
    docs = table(spark, rows).selectExpr("*", "case when doc_id % 3 = 0 then lower(text) else text end as arrived")
    got = merkle_manifest.build_manifest(
        docs, ["doc_id", "source", "lang", "n_chars", "text"], received={"text": "arrived"}).collect()
    assert sorted([(r.doc_id, r.leaf, r.subroot, r.root) for r in got], key=str) == expected_manifest(rows)
    texts = {r[0]: r[1] for r in rows}
    for r in got:
        assert merkle_manifest.fold(r.leaf, r.proof) == r.root
        tampered = r.doc_id is not None and r.doc_id % 3 == 0 and texts[r.doc_id] is not None
        assert r.verified == (not tampered) == (r.folded_root == r.root)


def test_manifest_of_many_groups(spark):
    rows = [(k, "x", f"group {k % 290}", 1) for k in range(300)]
    got = merkle_manifest.build_manifest(table(spark, rows), ["doc_id", "source", "lang", "n_chars", "text"]).collect()
    assert sorted([(r.doc_id, r.leaf, r.subroot, r.root) for r in got], key=str) == expected_manifest(rows)
    assert all(r.verified for r in got)


# --- quality rules -----------------------------------------------------------------

def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
    repeated = {k + j for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for j in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


# Invented texts: clean prose, junk of several kinds, and odd ones.
PROSE = " ".join(f"Word{k} follows" for k in range(40))
JUNK = {
    "few_words": "too short", "repeated_phrases": "one two three four five six seven eight nine " * 9,
    "many_symbols": " ".join(f"w{k}$$$" for k in range(40)), "repeated_lines": "\n".join(["again"] * 30),
    "odd_word_length": " ".join("x" * 30 + str(k) for k in range(30)), "shouting": PROSE.upper(),
    "many_exclamations": PROSE.replace(" ", "! ")}
ODD = [None, "", " \t\n", "a\x0bb\x0cc\rd  e f g", "😀 é漢字 #x <b>", PROSE + "\n" + PROSE, "w " * 5000]


def test_quality_ledger(spark):
    texts = [PROSE, *JUNK.values(), *ODD]
    rows = [(k, t, "s", 1) for k, t in enumerate(texts)] + [(None, PROSE, "s", 1), (0, PROSE, "s", 1)]
    entries = quality_rules.ledger(table(spark, rows)).collect()
    want = Counter((k, *measured(t)) for k, t, _, _ in rows)
    assert want == Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in entries)
    failures = {r.doc_id: r.failures for r in entries}
    assert failures[0] == failures[None] == 0
    for k, rule in enumerate(JUNK, 1):
        assert failures[k] & quality_rules.policy_mask([rule]), rule


def test_quality_policies_and_ablations(spark):
    entries = spark.createDataFrame([(0,), (1,), (1,), (3,), (4,)], "failures long")
    rules = {"a": "true", "b": "true", "c": "true"}
    got = {(r.policy, r.rule): (r.rejected, r.failed, r.only_this_rule)
           for r in quality_rules.ablations(entries, {"x": ("a", "b"), "y": ("b",)}, rules).collect()}
    assert got == {("x", "a"): (3, 3, 2), ("x", "b"): (3, 1, 0), ("y", "b"): (1, 1, 1)}
    assert entries.where(quality_rules.fails(("b", "c"), rules)).count() == 2
    assert quality_rules.ledger(table(spark, [])).count() == 0


# --- periodic runs -------------------------------------------------------------------

def all_runs(words):
    """Every run as (start, length, period), by trying each period at each place."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        k = 0
        while k < len(words) - q:
            start = k
            while k < len(words) - q and words[k] == words[k + q]:
                k += 1
            if k > start and k - start + q >= max(12, 2 * q):
                found.setdefault((start, k - start + q), q)
            k += 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def looping(rng):
    """Words in which phrases, some of them periodic themselves, repeat a few times."""
    words, letters = [], rng.choice([1, 2, 3, 50])
    while len(words) < rng.choice([0, 12, 40, 150, 400]):
        phrase = [rng.randrange(letters) for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 16, 31, 64]))]
        if rng.random() < 0.4:
            phrase = phrase[:3] * rng.randrange(5, 30) + phrase[:rng.randrange(3)]
        words += phrase * rng.choice([1, 2, 2, 3]) + phrase[:rng.randrange(len(phrase))]
    return words


def test_runs_against_brute_force():
    rng = random.Random(5)
    short, long = [0], [0, 1]
    while len(long) < 500:
        short, long = long, long + short
    texts = [long, [bin(k).count("1") % 2 for k in range(512)], [], [0] * 11, [0] * 12, *[looping(rng) for _ in range(250)]]
    got = periodic_runs.word_runs([np.array(t, np.int64) for t in texts])
    assert [list(map(tuple, g.tolist())) for g in got] == [all_runs(t) for t in texts]


def test_runs_of_texts(spark):
    texts = [*ODD, "so it goes on and on and on and on and on and on and on then stops", " ".join(map(str, range(3000))) * 2]
    rows = [(k, t, "s", 1) for k, t in enumerate(texts)] + [(None, "a " * 20, "s", 1), (1, "", "s", 1)]
    got = Counter((r.doc_id, r.n_words, tuple(map(tuple, r.runs)), r.collapsed)
                  for r in periodic_runs.find_runs(table(spark, rows)).collect())
    want = Counter()
    for k, text, _, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = all_runs(words)
        gone = {j for s, n, q in runs for j in range(s + q, s + n)}
        want[k, len(words), tuple(runs), " ".join(w for j, w in enumerate(words) if j not in gone)] += 1
    assert got == want
    assert periodic_runs.find_runs(table(spark, [])).count() == 0


def test_repetition_report(spark):
    rows = [(1, "x y " * 10 + "z " * 20, "s", 1), (2, None, "s", 1)]
    got = {r.doc_id: tuple(r)[1:] for r in jobs.repetition_report(table(spark, rows)).collect()}
    assert got[1] == (2, 0, 20, 2, 10000, sha("0,20,2\n20,20,1\n"), sha("x y z"))
    assert got[2] == (0, None, None, None, None, sha(""), sha(""))
