"""Operators on texts against brute force, exact round trips and the tokenizer libraries."""

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from specflow.llm import language, mixture, ngram_join, quality, repeats, sentence_pieces, tokens

ODD_TEXTS = [
    None, "", " ", "\n\n", "It's 2nd don'T — ok… İstanbul é É x́", "A\x0bB\x85C \x1c q\n\n x\t\t y", "你好，世界! 👍🏽",
    "▁a ▁▁ b", "\x00 ﬁ ①", "a" * 900 + " " * 70 + "zz", "<s> </s> <0x41> w/>x</w>", "H̱ Å K ’S ß Σας",
]
DOCUMENTS = "doc_id long, text string, source string, part string, id string"


def documents(spark, texts, source=lambda i: "s"):
    """Rows with extra columns whose names also occur inside the operators."""
    return spark.createDataFrame([(i, text, source(i), "p", "x") for i, text in enumerate(texts)], DOCUMENTS)


def test_token_files_equal_the_library(spark, scratch, word_tokenizer):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(word_tokenizer)
    expected = [[*library.encode(text or "", add_special_tokens=False).ids, 2] for text in ODD_TEXTS]
    for encoding in ("dictionary", "delta"):
        path = f"{scratch}/{encoding}"
        tokens.write_token_files(documents(spark, ODD_TEXTS), path, word_tokenizer, end_id=2, encoding=encoding, shard_bytes=400)
        files = tokens.read_token_files(spark, path)
        assert {row.doc_id: row.ids for row in files.collect()} == dict(enumerate(expected))
    starts = {row.doc_id: row.start for row in tokens.with_starts(files).collect()}
    assert starts == {i: sum(map(len, expected[:i])) for i in range(len(expected))}
    sums = {row.doc_id: row.ids_crc32 for row in tokens.id_checksums(files).collect()}
    assert sums == {i: zlib.crc32(np.array(ids, "<u4").tobytes()) for i, ids in enumerate(expected)}


def test_token_report_holds_rows_with_missing_and_repeated_keys(spark, scratch, word_tokenizer):
    rows = [(None, "one two"), (None, "three"), (2, "four five six"), (2, "seven"), (3, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = tokens.token_files(spark, scratch, os.path.dirname(word_tokenizer)).orderBy("start").collect()
    assert [row.doc_id for row in found] == [None, None, 2, 2, 3]
    assert [row.start for row in found] == [sum(row.n_tokens for row in found[:i]) for i in range(len(found))]
    assert len({row.ids_crc32 for row in found}) == len(rows)


def test_length_histogram_answers_every_limit(spark, word_tokenizer):
    texts = [None, "", *["one two"] * 3, "one", *[f"{'w ' * n}" for n in (7, 7, 30, 2000)]]
    rows = tokens.length_histogram(documents(spark, texts), word_tokenizer, band=8).orderBy("n_tokens").collect()
    lengths = [0, 0, 2, 2, 2, 1, 7, 7, 30, 2000]
    assert {row.n_tokens: row.n_documents for row in rows} == Counter(lengths)
    for row in rows:
        assert row.longer == sum(n >= row.n_tokens for n in lengths)
        assert row.tokens_kept == sum(min(n, row.n_tokens) for n in lengths)
        assert row.tokens_cut == sum(lengths) - row.tokens_kept
        assert row.share == pytest.approx(sum(n <= row.n_tokens for n in lengths) / len(lengths))
    assert tokens.length_histogram(documents(spark, []), word_tokenizer).count() == 0


def test_pieces_equal_the_library(spark, piece_model):
    codec = sentence_pieces.PieceCodec(piece_model)
    rows = sentence_pieces.encode_pieces(documents(spark, ODD_TEXTS), piece_model, decode=True).collect()
    for row in rows:
        text = ODD_TEXTS[row.doc_id] or ""
        assert row.piece_ids == codec.library.encode(text, add_bos=True, add_eos=True)
        assert row.decoded == codec.library.decode(row.piece_ids)
        assert (row.source, row.id) == ("s", "x")
    random_ = random.Random(3)
    for _ in range(200):
        ids = [random_.randrange(codec.size) for _ in range(8)]
        assert codec.decode(ids) == codec.library.decode(ids)


def brute_force_links(texts, words, percent):
    sets = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(found[i : i + words]) for i in range(len(found) - words + 1)} or ({tuple(found)} if found else set()))
    linked = [[j for j in range(len(sets)) if i != j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])] for i in range(len(sets))]
    component = list(range(len(sets)))
    while True:
        new = [min([component[i], *(component[j] for j in linked[i])]) for i in range(len(sets))]
        if new == component:
            return sets, linked, component
        component = new


@pytest.mark.parametrize(("words", "percent", "block"), [(3, 90, 3000), (2, 80, 4)])
def test_ngram_links_equal_brute_force(spark, monkeypatch, words, percent, block):
    monkeypatch.setattr(ngram_join, "BLOCK_ROWS", block)
    random_ = random.Random(words)
    texts = [None, "", "  ", "One", "one", "one two", "ONE two", "x y z", "x y z"]
    for size in (4, 12, 60, 200):
        base = [f"w{random_.randrange(500)}" for _ in range(size)]
        for _ in range(10):
            own = list(base)
            for _ in range(random_.randrange(1 + size // 20)):
                own[random_.randrange(size)] = f"v{random_.randrange(500)}"
            texts.append(" ".join(own))
    sets, linked, component = brute_force_links(texts, words, percent)
    rows = ngram_join.similar_documents(documents(spark, texts), words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.n_links, r.component_id) for r in rows} == {i: (len(sets[i]), len(linked[i]), component[i]) for i in range(len(texts))}


@pytest.mark.parametrize("percent", [20, 50, 67, 80, 90])
def test_linked_sets_have_a_part_in_common(percent):
    random_ = np.random.default_rng(percent)
    for size in range(1, 60):
        grams = np.sort(random_.integers(0, 2**64, size * 100 // percent, dtype=np.uint64))
        for own in range(size, len(grams) + 1):
            some = np.sort(random_.permutation(grams[:own])[:size])
            assert set(ngram_join.part_hashes(grams[:own], percent)) & set(ngram_join.part_hashes(some, percent)), (size, own)


@pytest.mark.parametrize("frequent_runs", [repeats.FREQUENT_RUNS, 1])
def test_repeated_strings_equal_brute_force(spark, monkeypatch, frequent_runs):
    monkeypatch.setattr(repeats, "FREQUENT_RUNS", frequent_runs)
    random_ = random.Random(1)
    passage = "".join(random_.choice("abcdé ") for _ in range(300))
    texts = [None, "", "short", "z" * 450, *[passage[random_.randrange(90) : random_.randrange(210, 300)].join(["".join(random_.choice("xyzü ") for _ in range(150)) for _ in range(2)]) for _ in range(12)], passage, passage]
    counts = Counter(own[i : i + 200] for own in ((t or "").encode() for t in texts) for i in range(len(own) - 199))
    rows = {row.doc_id: row for row in repeats.remove_repeats(documents(spark, texts), digest=True).collect()}
    whole = {row.doc_id: row for row in repeats.remove_repeats(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for at in range(len(data) - 199):
            if counts[data[at : at + 200]] > 1:
                gone[at : at + 200] = True
        left = np.frombuffer(data, np.uint8)[~gone].tobytes()
        spans = int((gone & ~np.concatenate([[False], gone[:-1]])).sum()) if len(data) else 0
        assert (rows[i].n_bytes, rows[i].n_removed, rows[i].n_spans) == (len(data), gone.sum(), spans)
        assert rows[i].kept_sha256 == hashlib.sha256(left).hexdigest()
        assert whole[i].text == (None if text is None else left.decode("utf-8", "ignore"))
    assert repeats.remove_repeats(documents(spark, []), digest=True).count() == 0


@pytest.mark.parametrize("texts", [10, 1000])
def test_copies_read_together_are_joined_once(texts):
    random_ = random.Random(5)
    passage = "".join(random_.choice("abcd ") for _ in range(1500))
    batch = pa.RecordBatch.from_pydict({"id": list(range(texts)), "text": [passage] * texts})
    rows = pa.Table.from_batches(repeats.run_cutter(200)([batch])).to_pylist()
    alone = repeats.window_runs(np.frombuffer(passage.encode(), np.uint8), np.array([0, len(passage)]), 200)
    assert len(rows) == len(alone[0])
    assert {row["copies"] for row in rows} == {texts}
    spans = [tuple(span.values()) for row in rows for span in row["stretches"]]
    assert sorted(spans) == [(i, 0, len(passage)) for i in range(texts)]


def test_repeated_and_missing_keys(spark):
    passage = "lorem ipsum dolor sit amet consectetur " * 6
    texts = [(1, passage), (1, passage), (1, passage + "y" * 500), (1, "short one"), (None, passage), (None, None), (4, passage + "tail")]
    table = spark.createDataFrame([(i, text, "s", "en") for i, text in texts], "doc_id long, text string, span_id string, id string")
    cut = repeats.remove_repeats(table, digest=True).collect()
    assert sorted((r.n_bytes, r.n_removed) for r in cut) == [(0, 0), (9, 0), (234, 234), (234, 234), (234, 234), (238, 234), (734, 734)]
    links = [(r.doc_id, r.n_links, r.component_id) for r in ngram_join.similar_documents(table, 3, 90).collect() if r.n_shingles == 6]
    assert sorted(links, key=str) == [(1, 2, 1), (1, 2, 1), (None, 2, 1)]
    assert language.predict(table, language.train(table, language="id")).count() == len(texts)


def test_mix_reaches_targets(spark):
    texts = [None, "", *["w " * (20 + i % 50) for i in range(900)]]
    rows = mixture.mix_sources(documents(spark, texts, lambda i: None if i % 30 == 0 else "abc"[min(2, i % 7)]), block=16)
    found = rows.collect()
    assert {row.doc_id: row.size for row in found} == {i: len((text or "").split()) for i, text in enumerate(texts)}
    assert all(0 <= row.taken <= 3 * row.size for row in found)
    sources = {row.source_size: row.target for row in found}
    assert sum(sources.values()) == pytest.approx(sum(row.size for row in found))
    for size, target in sources.items():
        assert target <= 3 * size + 1e-6
        assert sum(row.taken for row in found if row.source_size == size) == pytest.approx(target, rel=0.03)
    assert sorted(rows.collect()) == sorted(found)
    assert mixture.mix_sources(documents(spark, [])).count() == 0
    assert [row.taken for row in mixture.mix_sources(documents(spark, [None, " "])).collect()] == [0, 0]


def test_language_and_quality_on_held_out_rows(spark, sf001):
    found = language.document_languages(spark, sf001).where("held_out")
    table = spark.read.parquet(f"{sf001}/documents.parquet")
    right = found.join(table, "doc_id").where("lang is not null").selectExpr("avg(int(lang = lang_pred))").first()[0]
    assert right > 0.97
    scored = quality.document_quality(spark, sf001).where("held_out").join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    assert scored.selectExpr("avg(int(quality = predicted))").first()[0] > 0.95


def test_classifiers_take_odd_texts(spark):
    labelled = spark.createDataFrame([(i, text, "en" if i % 2 else None, i % 2) for i, text in enumerate(ODD_TEXTS)], "doc_id long, text string, lang string, quality int")
    found = {row.doc_id: row for row in language.predict(labelled, language.train(labelled)).collect()}
    assert found[0].lang_pred == found[1].lang_pred == "und" and found[4].lang_pred == "en"
    scores = quality.score(labelled, quality.train(labelled, labelled)).collect()
    assert len(scores) == len(ODD_TEXTS) and all(0 <= row.score <= 1 for row in scores)
    none = labelled.where("false")
    assert {row.lang_pred for row in language.predict(labelled, language.train(none)).collect()} == {"und"}
    assert quality.score(none, quality.train(none, none)).count() == 0


def test_pair_sum_identity():
    machine = quality.FactorisationMachine([], np.zeros(0), 3, 4, 1, 0.0, 5)
    words, stats = quality.features(pa.array(["One two *** 3", "x"]))
    x = machine.columns(words, stats)
    every = [sum(float(a[i] * a[j] * (machine.factors[i] @ machine.factors[j])) for i in np.flatnonzero(a) for j in np.flatnonzero(a) if i < j) for a in x]
    assert machine.margin(x) == pytest.approx(every, abs=1e-4)


def test_parts_of_ngram_sets_are_shuffled_once(spark):
    parts = spark.createDataFrame([(1, 7), (2, 7), (3, 7), (3, 8), (4, 8), (5, 9)], "id long, part long")
    links = ngram_join.leader_links(parts)
    assert {tuple(r) for r in links.collect()} == {(2, 1), (3, 1), (4, 3)}
    assert links._jdf.queryExecution().sparkPlan().toString().count("LocalTableScan") + links._jdf.queryExecution().sparkPlan().toString().count("ExistingRDD") == 1


def test_training_keeps_few_copies_of_its_features():
    texts = [f"word{i} and word{i % 7} more" for i in range(3000)]
    tracemalloc.start()
    quality.FactorisationMachine(texts, np.arange(3000) % 2, rank=2, bins=12, steps=1, decay=1e-4, seed=7)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 2.6 * 3000 * quality.WORD_COLUMNS * 4
