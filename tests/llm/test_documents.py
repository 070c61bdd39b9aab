"""Document operators on small made-up texts: odd rows, empty tables and brute-force comparisons."""

import random
import re

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from reelhouse.llm import decontaminate, language, mixing, near_duplicates, passages, quality, rules, toxicity, training
from reelhouse.llm.batches import packed, unpacked
from reelhouse.llm.words import SLICE_BYTES

SCHEMA = "doc_id long, text string, lang string, source string, score double, component_id long, copies string"
WORDS = [a + b for a in ("ba", "ke", "lo", "mi", "nu", "ra") for b in ("den", "fis", "gom", "hul", "jat", "pek")]


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up texts: copies, a shared passage, junk, nulls, and columns named like results."""
    base, shared = prose(1, 300), prose(2, 70)
    texts = [base, base, base.replace(base.split()[50], "edited"), prose(3, 40) + " " + shared, shared + "\n" + prose(4, 40),
             None, "", " \t\n", "one two", "!!! ###", "dup dup dup dup " * 50, prose(5, 4000)]
    rows = [(i, t, "en" if i % 2 else None, [None, "a", "b"][i % 3], 0.5, 7, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(0, 1, 0), (3, 1, 1), (3, 0, 0), (10, 0, 1), (11, None, None)], "doc_id long, quality int, toxic int")


def operators(documents, labels):
    benchmarks = decontaminate.load_benchmarks(documents.select(F.col("doc_id").alias("item_id"), "text").where("doc_id IN (5, 6, 8)"))
    return {
        "toxicity": lambda: toxicity.score_toxicity(documents, toxicity.fit_toxicity(documents, labels)),
        "quality": lambda: quality.score_quality(documents, quality.fit_quality(documents, labels)),
        "rules": lambda: rules.apply_rules(documents),
        "mixing": lambda: mixing.mix(documents),
        "benchmarks": lambda: decontaminate.find_benchmarks(documents, benchmarks),
        "language": lambda: language.identify(documents, language.fit_language(documents)),
        "near copies": lambda: near_duplicates.near_duplicates(documents),
    }


NAMES = ["toxicity", "quality", "rules", "mixing", "benchmarks", "language", "near copies"]


@pytest.mark.parametrize("name", NAMES)
def test_one_row_per_document(documents, labels, name):
    rows = operators(documents, labels)[name]().collect()
    assert sorted(r.doc_id for r in rows) == list(range(12))


@pytest.mark.parametrize("name", NAMES)
def test_empty_tables(documents, labels, name):
    assert operators(documents.limit(0), labels.limit(0))[name]().count() == 0


def test_near_copies_and_passages(documents):
    group = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(documents).collect()}
    assert group == {i: 0 if i in (1, 2) else i for i in range(12)}
    kept = near_duplicates.keep_first(documents)
    assert kept.columns == documents.columns and kept.count() == 10
    found = passages.repeated_passages(kept).collect()
    assert [(r.doc_id, r.earlier_id) for r in found] == [(4, 3)]
    assert found[0].first_word <= 1 and 68 <= found[0].end_word <= 72
    cut = {r.doc_id: r.text for r in passages.cut_passages(kept).collect()}
    before = {r.doc_id: r.text for r in kept.collect()}
    assert all(cut[i] == before[i] for i in cut if i != 4) and len(cut) == len(before)
    assert cut[4].split()[-38:] == prose(4, 40).split()[-38:]


def test_copies_that_share_four_fifths_go(spark):
    """Made-up pairs of texts whose shingles overlap by 82 and by 75 percent."""
    rows = []
    for i, words in enumerate((20, 29)):
        text = prose(20 + i, 204).split()
        rows += [(2 * i, " ".join(text)), (2 * i + 1, " ".join(text[:-words] + [f"new{k}" for k in range(words)]))]
    for (_, a), (_, b), low, high in ((*rows[:2], 0.8, 0.85), (*rows[2:], 0.7, 0.8)):
        left, right = ({tuple(t.split()[k : k + 5]) for k in range(200)} for t in (a, b))
        assert low < len(left & right) / len(left | right) < high
    kept = near_duplicates.keep_first(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]


def test_near_copies_match_plain_comparison_in_any_blocks(spark, monkeypatch):
    """Made-up texts that drift apart word by word, compared in blocks bounded by members and by length."""
    texts, pick = [], random.Random(12)
    for group in range(6):
        words = prose(500 + group, 120).split()
        for _ in range(14):
            texts.append(" ".join(words))
            words[pick.randrange(120)] = f"new{len(texts)}"
    sets = [{tuple(t.split()[k : k + 5]) for k in range(116)} for t in texts]
    group = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if 100 * len(sets[a] & sets[b]) >= 93 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert 6 < len(set(group)) < len(texts)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for members, shingles in ((500, 2_000_000), (500, 300), (3, 2_000_000)):
        monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", members)
        monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", shingles)
        found = near_duplicates.near_duplicates(frame, 93)
        assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(group))


def test_compact_windows_cover_every_long_window():
    import numpy as np

    values = np.array([random.Random(3).randrange(9) for _ in range(60)], dtype=np.uint64)
    windows = passages.compact_windows(values, 8)
    for a in range(53):
        for b in range(a + 8, 61):
            assert any(x <= a and b <= y and values[at] == values[a:b].min() for x, at, y in windows)


def test_edited_passages_match_plain_comparison(spark):
    """Made-up pairs of texts that share a short passage, with up to four adjacent words of it changed."""
    texts = []
    for i in range(150):
        passage = prose(1000 + i, 55).split()
        edited = [*passage[:20], *(f"edit{i}x{k}" for k in range(1 + i % 4)), *passage[21 + i % 4 :]]
        texts += [" ".join([prose(2000 + 2 * i + k, 80), *words, prose(3000 + 2 * i + k, 80)]) for k, words in enumerate((passage, edited))]
    rows = passages.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {(r.doc_id, r.earlier_id, r.first_word, r.end_word) for r in rows}
    expected, seen = set(), {}
    for i, text in enumerate(texts):
        words = text.split()
        runs = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        again = [k for k, run in enumerate(runs) if run in seen]
        if len(again) >= 0.8 * 46:
            expected.add((i, seen[runs[again[0]]], again[0], again[-1] + 5))
        seen = {run: i for run in runs} | seen
    assert len(expected) == 150 and found == expected


def test_compressed_texts_come_back_unchanged(spark):
    """Made-up texts, one of them deliberately not valid UTF-8."""
    rows = "(1, 'a b'), (2, ''), (3, NULL), (4, CAST(X'ff41' AS STRING))"
    sent = spark.sql(f"SELECT doc_id, text, hex(text) AS bytes FROM VALUES {rows} AS t(doc_id, text)").select("doc_id", packed(), "bytes")
    back = sent.mapInArrow(lambda batches: (p for b in batches for p in unpacked(b)), "doc_id int, text string, bytes string")
    found = back.select("doc_id", F.hex("text").alias("now"), "bytes").collect()
    assert len(found) == 4 and all(r.now == r.bytes for r in found)


def test_repeated_passages_leave_no_shuffled_files(spark, documents):
    def held():
        files = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().getAllFiles().mkString("\n")
        return {f for f in files.split("\n") if "shuffle_" in f and f.endswith(".data")}

    before = held()
    passages.cut_passages(documents)
    assert held() <= before


def test_rules_match_plain_counting(documents):
    for row in rules.apply_rules(documents).join(documents.select("doc_id", "text"), "doc_id").collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\f\r")]
        runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        again = {k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(i, i + 8)} if len(words) < 1000 else set()
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))


@pytest.mark.parametrize("most_items", [20_000, 1])
def test_benchmark_hits_match_plain_search(spark, most_items):
    item = prose(8, 25)
    texts = [prose(9, 30) + " " + item[: len(item) // 2] + " " + prose(10, 9), item.upper(), prose(11, 50), "It is Short, here", None]
    texts += [item + " is short", texts[0]]
    items = spark.createDataFrame([("q1", item), ("q2", "is short"), ("q3", None)], "item_id string, text string")
    benchmarks = decontaminate.load_benchmarks(items, most_items)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    windows = [decontaminate.normal_words(item)[i : i + 10] for i in range(16)] + [["is", "short"]]
    for row in decontaminate.find_benchmarks(docs, benchmarks).collect():
        words = decontaminate.normal_words(texts[row.doc_id])
        hit = {k for w in windows for i in range(len(words)) if words[i : i + len(w)] == w for k in range(i, i + len(w))}
        assert {k for h in row.hits for k in range(h.first, h.end)} == hit and row.n_words == len(words)
        assert row.item_ids == [["q1"], ["q1"], [], ["q2"], [], ["q1", "q2"], ["q1"]][row.doc_id] and len(row.hits) <= 1
    assert [r.doc_id for r in decontaminate.drop_contaminated(docs, benchmarks).orderBy("doc_id").collect()] == [2, 4]


def test_mix_meets_targets(spark):
    pick = random.Random(5)
    rows = [(i, "w " * pick.randrange(1, 400), "abcd"[min(i % 8, 3)]) for i in range(800)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    sources = mixed.groupBy("target").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("copies").alias("most")).collect()
    assert len(sources) == 4 and all(abs(r.taken / r.target - 1) < 0.01 and r.most <= 3 for r in sources)


def test_languages_and_labels_are_learned(spark):
    """Held-out accuracy on made-up texts: two word lists as languages, one insult and one kind of noise."""
    rows = []
    for i in range(240):
        text = prose(100 + i, 60)
        text = text.replace("a", "ü").replace("k", "sch") if i % 2 else text
        rows.append((i, text + (" vermaledeit" if i % 3 == 0 else ""), "de" if i % 2 else "en", int(i % 3 == 0), int(i % 5 > 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int, quality int")
    frame = frame.withColumn("text", F.when(F.col("quality") == 0, F.regexp_replace("text", " ", "### ")).otherwise(F.col("text")))
    train, held = frame.where("doc_id < 160"), frame.where("doc_id >= 160")
    found = language.identify(held, language.fit_language(train)).join(held.select("doc_id", "lang"), "doc_id")
    assert found.where("lang = lang_pred").count() == 80
    toxic = toxicity.score_toxicity(held, toxicity.fit_toxicity(train, train)).join(held, "doc_id")
    assert toxic.where("(score >= 0.5) = (toxic = 1)").count() >= 76
    good = quality.score_quality(held, quality.fit_quality(train, train)).join(held, "doc_id")
    assert good.where("(score >= 0.5) = (quality = 1)").count() == 80


def test_features_are_counted_a_megabyte_at_a_time(spark):
    sample = spark.createDataFrame([("x" * 400_000, i % 2) for i in range(6)], "text string, label int").coalesce(1)

    def bytes_at_once(texts):
        return np.arange(len(texts)), np.full(len(texts), pc.sum(pc.binary_length(texts)).as_py(), dtype=np.uint64)

    most, counts = training.class_counts(sample, bytes_at_once, 1)
    assert most.max() <= SLICE_BYTES and counts.sum(axis=0).tolist() == [3, 3]
