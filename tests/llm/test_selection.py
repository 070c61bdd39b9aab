"""Target-like draws, token counts and filter audits against plain readings of small made-up texts."""

import hashlib
import itertools
import math
import os
import re
import zlib

import pytest
from pyspark.sql import functions as F
from test_documents import prose

from reelhouse.llm import filter_audit, importance, token_counts

SCHEMA = "doc_id long, text string, source string, score double, n_words string, part int, mask string, rank string, good int"
ODD = [None, "", " \t\n", "one", "One ONE one", "ÄPFEL äpfel İ ΑΣ ß é  x y", "<|endoftext|>a<|startoftext|> <|ENDOFTEXT|>",
       "don't we'll 12½ \x00 \x85 \x1c ​", "x" * 3000, "a, a. A? $5 #b", prose(1, 60), prose(1, 60), prose(2, 3000), "SHOUT " * 60, prose(3, 25)]


@pytest.fixture(scope="module")
def documents(spark):
    """Odd texts, copies, null ids and sources, and columns named like results."""
    rows = [(i, t, [None, "a", "", "b"][i % 4], 0.5, "w", 1, "m", "r", 2) for i, t in enumerate(ODD)]
    rows += [(None, ODD[10], "a", None, None, None, None, None, None), (10, ODD[10], "b", 0.1, "w", 1, "m", "r", 2)]
    rows += [(100 + i, prose(50 + i % 37, 20 + i % 90), "b", None, None, None, None, None, None) for i in range(120)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def plain_runs(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain_buckets(texts):
    total = [0] * 10_000
    for text in texts:
        for run in plain_runs(text)[1]:
            total[zlib.crc32(run.encode()) % 10_000] += 1
    return total


def test_draw_matches_plain_computation(spark, documents):
    target = spark.createDataFrame([("q", prose(50, 40)), ("r", None), ("s", "one ONE two")], "item_id string, text string")
    rows = documents.select("doc_id", "text").collect()
    source, wanted = plain_buckets(r.text for r in rows), plain_buckets(r.text for r in target.collect())
    gain = [math.floor(1000 * math.log((t + 1) * (sum(source) + 10_000) / ((s + 1) * (sum(wanted) + 10_000)))) for s, t in zip(source, wanted)]
    expected = []
    for doc_id, text in rows:
        words, runs = plain_runs(text)
        weight = sum(gain[zlib.crc32(run.encode()) % 10_000] for run in runs)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected.append((doc_id, len(words), len(runs), weight, score))
    enough = sorted((-e[4], math.inf if e[0] is None else e[0]) for e in expected if e[1] >= 20)
    drawn = {key[1]: i + 1 for i, key in enumerate(enough[: 5 * len(enough) // 100])}
    found = [tuple(r) for r in importance.draw_like(documents, target).collect()]
    assert len(drawn) == 6 and sorted(found, key=repr) == sorted(((*e, drawn.get(e[0])) for e in expected), key=repr)


def test_token_counts_match_the_tokenizer(documents, tokenizer, monkeypatch):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer)
    texts = {r.doc_id: r.text or "" for r in documents.where("doc_id IS NOT NULL").collect()}
    for row in token_counts.count_tokens(documents, tokenizer, limit=100).where("doc_id IS NOT NULL").collect():
        n = len(whole.encode(texts[row.doc_id], add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(texts[row.doc_id].encode()), n, n > 100)
    monkeypatch.setattr(token_counts, "REMEMBERED", 3)
    counts = token_counts.PieceCounts(whole.to_str(), {b"one": 1})
    assert [counts.total((t or "").encode()) for t in ODD] == [len(whole.encode(t or "", add_special_tokens=False).ids) for t in ODD]


def test_tokenizers_that_keep_white_space_are_refused(documents, tokenizer):
    with pytest.raises(ValueError, match="white space"):
        token_counts.count_tokens(documents, os.path.join(os.path.dirname(tokenizer), "byte_bpe_50k.json"))


def plain_audit(rows, labels):
    """Every filter applied in turn to every document of a part."""
    ids = {}
    for r in rows:
        if r.doc_id is not None:
            ids.setdefault(r.text or "", []).append(r.doc_id)
    fails = []
    for r in rows:
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                  "E": r.doc_id is not None and any(i < r.doc_id for i in ids[text])}
        good, toxic = (any(x[k] == 1 for x in labels if x[0] == r.doc_id and r.doc_id is not None) for k in (1, 2))
        fails.append((r.source or "", {f for f, yes in failed.items() if yes}, good, toxic))
    out = []
    for part in {f[0] for f in fails}:
        steps = []
        for order in itertools.permutations("ABCDE"):
            left = [f for f in fails if f[0] == part]
            for step, name in enumerate(order, 1):
                hit, gone = [f for f in left if name in f[1]], [f for f in fails if f[0] == part and name in f[1]]
                left = [f for f in left if name not in f[1]]
                steps.append((part, "".join(order), step, len(left), len(hit), len(gone) - len(hit), sum(f[1] == {name} for f in gone),
                              sum(f[2] for f in hit), sum(f[3] for f in hit), name))
        shares = {name: sum(s[4] for s in steps if s[-1] == name) for name in "ABCDE"}
        out += [(*s[:-1], shares[s[-1]]) for s in steps]
    return out


def test_audit_matches_filters_applied_in_turn(spark, documents):
    labels = [(0, 1, 0), (11, 1, 1), (11, 0, None), (9, None, 1), (13, 1, 1), (None, 1, 1), *((i, i % 2, i % 3) for i in range(100, 180))]
    frame = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = [tuple(r) for r in filter_audit.audit_filters(documents, frame).collect()]
    assert sorted(found) == sorted(plain_audit(documents.select("doc_id", "text", "source").collect(), labels)) and len(found) == 3 * 600


def test_fields_hold_large_counts():
    total = sum((2**62 + mask) * filter_audit.packed(mask) for mask in (0, 1))
    assert set(filter_audit.unpacked(total).ravel()) == {0, 2**62 + 1}


def test_empty_tables(spark, documents, tokenizer):
    none, labels = documents.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert importance.draw_like(none, none).count() == 0
    assert token_counts.count_tokens(none, tokenizer).count() == 0
    assert filter_audit.audit_filters(none, labels).count() == 0
    alike = importance.draw_like(documents, documents.limit(0)).where(F.col("n_features") > 0)
    assert alike.where("weight > 0").count() < alike.count()
