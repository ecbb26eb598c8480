"""Packed sequences hold every token once and waste little."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from specflow.llm.packing import OpenWindows, pack_documents, packed_sequences


def check(rows, expected, size, most_padding):
    """Pieces cover each document once, sequences have no gaps, and padding stays within its bound."""
    by_doc, by_sequence = {}, {}
    for row in rows:
        assert row.length == len(row.ids) > 0
        by_doc.setdefault(row.doc_id, []).append(row)
        by_sequence.setdefault(row.sequence_id, []).append(row)
    assert {key: [i for row in sorted(own, key=lambda r: r.start) for i in row.ids] for key, own in by_doc.items()} == expected
    for own in by_doc.values():
        own.sort(key=lambda r: r.start)
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        assert {r.doc_tokens for r in own} == {sum(r.length for r in own)}
    short = 0
    for own in by_sequence.values():
        own.sort(key=lambda r: r.offset)
        total = sum(r.length for r in own)
        assert [r.offset for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        assert size - most_padding <= total <= size or total & (total - 1) == 0
        short += total < size - most_padding
    assert short <= size.bit_length()


@pytest.mark.parametrize("size, most_padding", [(64, 4), (64, 0), (100, 2)])
def test_all_tokens_are_packed_once(spark, word_tokenizer, size, most_padding):
    own = random.Random(3)
    texts = {i: " ".join(f"w{own.randrange(50)}" for _ in range(own.choice([0, 1, 5, 9, 30, 200]))) for i in range(300)}
    rows = [*texts.items(), (300, None)]
    library = Tokenizer.from_file(word_tokenizer)
    expected = {key: [*library.encode(text or "", add_special_tokens=False).ids, 2] for key, text in rows}
    table = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, offset string").repartition(3)
    packed = pack_documents(table, word_tokenizer, end_id=2, size=size, most_open=4, most_padding=most_padding)
    found = packed.collect()
    check(found, expected, size, most_padding)
    whole = {row.sequence_id: row.ids for row in packed_sequences(packed).collect()}
    assert all(whole[r.sequence_id][r.offset : r.offset + r.length] == r.ids for r in found)


def test_a_document_goes_where_it_fits_best():
    windows = OpenWindows(size=10, most=2, most_padding=1)
    place = lambda key, n: [[(p[0], p[1], len(p[2])) for p in window] for window in windows.add(key, np.arange(n))]
    assert place("a", 7) == place("b", 6) == []
    assert place("c", 4) == [[("b", 0, 6), ("c", 0, 4)]]
    assert place("d", 2) == place("e", 5) == []  # "d" leaves one token free
    assert place("f", 6) == [[("a", 0, 7), ("d", 0, 2)]]  # emitted as it is: one free token is allowed
    assert place("g", 6) == [[("f", 0, 6), ("g", 0, 4)]]  # the fullest is topped up
    assert place("h", 23) == [[("h", 0, 10)], [("h", 10, 10)], [("e", 0, 5), ("g", 4, 2), ("h", 20, 3)]]


def test_empty_tables_and_texts_without_tokens(spark, word_tokenizer):
    kind = "doc_id long, text string"
    assert pack_documents(spark.createDataFrame([], kind), word_tokenizer, end_id=2).count() == 0
    assert pack_documents(spark.createDataFrame([(1, None), (2, "")], kind), word_tokenizer).count() == 0
    repeated = pack_documents(spark.createDataFrame([(None, "a"), (1, "a"), (1, "a")], kind), word_tokenizer, end_id=2)
    assert sorted((row.length for row in repeated.collect())) == sorted(row.doc_tokens for row in repeated.collect())
