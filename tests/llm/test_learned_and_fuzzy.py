"""Near duplicates against all-pairs comparison, toxicity against held-out labels, and the pipeline."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from starloom.llm import line_dedup, near_dedup, toxicity
from starloom.llm.corpus import stored
from starloom.llm.similar import components
from tests.conftest import data_dir
from tests.llm.conftest import prose


def linked(sets: list[set], least: float = 0.8) -> list[int]:
    """The number of each set's group when all pairs are compared."""
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= least * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return group


def test_components_of_a_path_and_a_ring(spark):
    links = [(i, i + 1) for i in range(9)] + [(20, 21), (21, 22), (22, 20), (30, 30)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert dict(map(tuple, found)) == {i: 0 for i in range(10)} | {i: 20 for i in (20, 21, 22)}


def test_near_duplicates(spark):
    base = prose(1, 200).split()
    texts = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(0, 200, 10)] + [prose(i, 150) for i in range(10, 30)]
    texts += ["two words", "Two, words!", "", None, "..."]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    words = ["".join(c if c.isalnum() else " " for c in (t or "").lower()).split() for t in texts]
    groups = linked([{tuple(w[i : i + min(5, len(w))]) for i in range(max(1, len(w) - 4))} if w else set() for w in words])
    got = {r.doc_id: r.keep_id for r in near_dedup.near_duplicates(docs).collect()}
    assert got == {i: groups.index(g) for i, g in enumerate(groups)}


def test_family_on_one_template(spark):
    """2,000 texts, each similar to one partner by 0.81 and to the others by 0.76 at most; made up for the test."""
    base, texts = prose(3, 150).split(), []
    for pair in range(1000):
        own = [f"p{pair}x{i}" if i in (10, 40, 70, 100) else word for i, word in enumerate(base)]
        texts += [" ".join(own), " ".join("other" if i in (120, 130, 140) else word for i, word in enumerate(own))]
    got = [r.keep_id for r in near_dedup.near_duplicates(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).orderBy("doc_id").collect()]
    assert sum(a == b for a, b in zip(got[::2], got[1::2])) >= 990
    assert len(set(got)) >= 1000


def test_no_documents(spark, odd_docs):
    assert near_dedup.near_duplicates(odd_docs.where("false")).collect() == []


def test_signatures_estimate_probability_similarity():
    elements = near_dedup._mixed(np.arange(1000, dtype=np.uint64))
    a, b = near_dedup.signatures_of([(elements[:900], np.ones(900)), (elements[100:], np.ones(900))], registers=3000)
    assert abs((a == b).mean() - 0.8) < 0.03


def test_repeated_lines(spark):
    line = prose(5, 40)
    near = line.replace(line.split()[7], "other")
    texts = [f"{line}\n\nx y", f"{near}\n\nx y\n{prose(6, 30)}", None, "", line, "***\n***"]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, item string")
    got = {r.doc_id: (r.text, r.item) for r in line_dedup.without_repeated_lines(docs).collect()}
    assert got == {0: (texts[0], "kept"), 1: ("\n" + prose(6, 30), "kept"), 2: (None, "kept"), 3: ("", "kept"), 4: ("", "kept"), 5: ("***", "kept")}


def test_unlike_lines_that_begin_alike_stay(spark):
    # Made up for the test: addresses, lines without blanks and words that differ late.
    unlike = ["https://one.example/autumn", "https://two.example/q?id=77", "https://three.example/", "今日は天気がいいので散歩に行きます", "今日は天気が悪くて家で本を読んだ", "internationally", "internationalised markets"]
    near = "https://one.example/" + "a-long-path-to-a-page/" * 3 + "".join(map(str, range(40)))
    docs = spark.createDataFrame([*enumerate([*unlike, near, near + "#"])], "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()}
    assert got == dict(enumerate([*unlike, near, ""]))


def test_lines_equal_all_pairs_comparison(spark):
    lines = [prose(i, 12) for i in range(40)]
    lines += [line[:at] + "#" + line[at + 1 :] for line in lines[:20] for at in (9, 30)] + ["ab", "abc", "abcd", "abcde"]
    docs = spark.createDataFrame([*enumerate(lines)], "doc_id long, text string")
    groups = linked([{line[i : i + 5] for i in range(max(1, len(line) - 4))} for line in lines])
    got = {r.doc_id for r in line_dedup.repeated_lines(docs).collect()}
    assert got == {i for i, g in enumerate(groups) if groups.index(g) != i}


def test_lines_of_one_template(spark, monkeypatch):
    """400 lines, each similar to one partner and less than 0.8 to all others; made up for the test."""
    monkeypatch.setattr(line_dedup, "ROWS_TOGETHER", 50)  # so that large buckets are cut into parts
    base, lines = prose(3, 60).split(), []
    for pair in range(200):
        letters = random.Random(pair)
        own = ["".join(letters.choices("abcdefghij", k=6)) if i % 7 == 3 else word for i, word in enumerate(base)]
        lines += [" ".join(own), " ".join("other" if i in (12, 30, 47) else word for i, word in enumerate(own))]
    groups = linked([{line[i : i + 5] for i in range(len(line) - 4)} for line in lines])
    assert all(groups[i] == groups[i - i % 2] for i in range(400)) and len(set(groups)) == 200
    removed = {r.doc_id for r in line_dedup.repeated_lines(spark.createDataFrame([*enumerate(lines)], "doc_id long, text string")).collect()}
    assert removed <= {*range(1, 400, 2)} and len(removed) >= 196


def test_few_unlike_lines_are_compared_in_full(spark, monkeypatch):
    """300 lines on one template (made up for the test), unlike but for 20 pairs of partners."""
    base, lines = prose(3, 60).split(), []
    for i in range(280):
        own = prose(1000 + i, 60).split()
        lines.append(" ".join(own[at] if (at * 7 + i) % 6 == 0 else word for at, word in enumerate(base)))
    lines += [line[:-4] + "zzzz" for line in lines[:20]]
    compared, in_full = [], line_dedup._links
    monkeypatch.setattr(line_dedup, "_links", lambda pairs, *rest: compared.append(pairs.distinct().count()) or in_full(pairs, *rest))
    removed = line_dedup.repeated_lines(spark.createDataFrame([*enumerate(lines)], "doc_id long, text string"))
    groups = linked([{line[i : i + 5] for i in range(len(line) - 4)} for line in lines])
    assert {r.doc_id for r in removed.collect()} == {i for i, group in enumerate(groups) if group != i}
    assert sum(compared[1:]) < 300


def test_few_lines_of_a_large_group_are_compared_in_full(spark, monkeypatch):
    """600 lines with three changed words each (made up for the test), so many pairs are about as similar as it takes."""
    base, lines = prose(3, 60).split(), []
    for i in range(600):
        letters = random.Random(i)
        places = letters.sample(range(60), 3)
        lines.append(" ".join("".join(letters.choices("abcdefghij", k=6)) if at in places else word for at, word in enumerate(base)))
    compared, in_full = [], line_dedup._links
    monkeypatch.setattr(line_dedup, "_links", lambda pairs, *rest: compared.append(pairs.distinct().count()) or in_full(pairs, *rest))
    removed = line_dedup.repeated_lines(spark.createDataFrame([*enumerate(lines)], "doc_id long, text string"))
    groups = linked([{line[i : i + 5] for i in range(len(line) - 4)} for line in lines])
    assert {r.doc_id for r in removed.collect()} == {i for i, group in enumerate(groups) if groups.index(group) != i}
    assert sum(compared) < 20 * len(lines) and compared[-1] < 5 * len(lines)


def test_no_lines(spark, odd_docs):
    assert line_dedup.without_repeated_lines(odd_docs.where("false")).collect() == []
    assert line_dedup.repeated_lines(odd_docs.where("text is null or trim(text) = ''")).collect() == []


def test_toxicity_on_held_out_labels(spark):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    scored = toxicity.toxicity_of_documents(spark, folder).where("held_out").join(labels, "doc_id")
    count = {(r.predicted, r.toxic): r["count"] for r in scored.groupBy("predicted", "toxic").count().collect()}
    assert count[1, 1] >= 0.8 * (count[1, 1] + count[0, 1])
    assert count.get((1, 0), 0) <= 0.02 * count[0, 0]


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "you idiot, you moron"), (2, "a calm text"), (3, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.doc_id: r.predicted for r in toxicity.scored_documents(docs, labels).collect()} == {1: 1, 2: 0, 3: 0}


def test_pipeline(spark):
    folder = data_dir("odd")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept.count(), stored(stage(spark, kept, folder), "stage")
        assert kept.columns == docs.columns
        assert 0 < kept.count() <= before, name
    pieces = corpus_pipeline.STAGES[-1][1](spark, kept, folder).groupBy("doc_id").agg(F.sum("length")).collect()
    sizes = defaultdict(int, map(tuple, pieces))
    assert set(sizes) == {r.doc_id for r in kept.select("doc_id").collect()}


def test_pipeline_leaves_columns_of_its_own_names_alone(spark):
    """Stages that add columns return the values that the documents had under those names."""
    own = {"score": 7.5, "held_out": "mine", "predicted": 3, "personal_data": "none", "n_chars": 1}
    rows = [(i, prose(i, 30) + " write to made.up@mail.example", *own.values()) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double, held_out string, predicted int, personal_data string, n_chars long")
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.mask_personal_data):
        found = stage(spark, docs, data_dir("sf0.01"))
        assert found.columns == docs.columns and found.count() == 20
        assert found.select("score", "held_out", "predicted", "personal_data").distinct().collect() == [(7.5, "mine", 3, "none")]
