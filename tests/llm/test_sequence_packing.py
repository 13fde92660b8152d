"""Packing of counted lengths and of whole tables."""

from __future__ import annotations

import os
import pickle
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pesoflow.llm.sequence_packing import Places, join_sequences, pack_documents, pack_histogram
from pesoflow.llm.word_ids import KnownIds, WordIds
from tests.llm.test_text_operators import ODD_TEXTS


def _file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("capacity", [8, 12, 64])
def test_every_place_is_filled_once(capacity):
    rng = random.Random(capacity)
    for _ in range(60):
        histogram = {rng.randint(1, capacity): rng.randint(1, 40) for _ in range(rng.randint(0, 9))}
        places, filled = Places(pack_histogram(histogram, capacity)), defaultdict(list)
        for length, n in histogram.items():
            for number in range(n):
                pieces = list(places.of(length, number))
                assert [start for start, *_ in pieces] == np.cumsum([0, *(size for _, size, *_ in pieces)])[:-1].tolist()
                assert sum(size for _, size, *_ in pieces) == length
                for _, size, sequence, offset in pieces:
                    filled[sequence] += range(offset, offset + size)
        sizes = [len(places) for places in filled.values()]
        assert all(sorted(p) == list(range(len(p))) for p in filled.values())
        assert all(s == capacity or s & (s - 1) == 0 for s in sizes) and sorted(filled) == list(range(len(filled)))


def test_documents_that_fit_stay_whole():
    placed = pack_histogram({60: 3, 30: 2, 10: 3, 4: 3}, 64)
    assert all(p.start == 0 and p.size == p.length for p in placed if p.length > 10)


def test_ids_equal_the_library():
    ours, library, rng = WordIds(_file()), Tokenizer.from_file(_file()), random.Random(4)
    texts = ODD_TEXTS + ["".join(rng.choice(["a", "The", " ", "é", "ing", "'s", "1", ".", "\n", "Σ", "\x1d", "　"]) for _ in range(12)) for _ in range(2000)]
    for text, ids in zip(texts, ours.encode_all(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_a_string_is_learnt_once_while_it_is_known():
    learnt = []

    def learn(new):
        learnt.append(new.to_pylist())
        return pa.array([[len(s), 7] for s in new.to_pylist()], pa.large_list(pa.uint32()))

    known = KnownIds(learn, most=3)
    for strings in (["a", "bb", "a"], [], ["ccc", "bb", "dddd", "ccc"], ["a", "a"]):
        assert known.ids(pa.array(strings, pa.large_string())).to_pylist() == [[len(s), 7] for s in strings]
    assert learnt == [["a", "bb"], ["ccc", "dddd"], ["a"]]  # four are too many, so it starts anew


def test_ids_stay_the_same_when_little_is_remembered():
    ours, library = pickle.loads(pickle.dumps(WordIds(_file(), remembered=2))), Tokenizer.from_file(_file())
    letters = [chr(c) for c in range(1, 0x530)]
    texts = ["", " ", *letters, "".join(letters), "x".join(letters), "A\u0301\xa0ΟΔΟΣ İI<|endoftext|> don't", "Don'TS \u2003e\u0301 e \u0301\x85'll"]
    for part in ([], [""], texts, texts[::-1], *([t] for t in texts[-4:])):
        assert [np.frombuffer(ids, "<u4").tolist() for ids in ours.encode_all(part)] == [library.encode(t, add_special_tokens=False).ids for t in part]


def test_packed_table_holds_every_id(spark):
    rng, library = random.Random(6), Tokenizer.from_file(_file())
    rows = [(k, " ".join(rng.choices(["one", "two", "unusualword", "x."], k=rng.choice([0, 3, 3, 9, 40, 300])))) for k in range(300)]
    rows += [(None, None), (1, "again"), (400, "same text") , (401, "same text"), (402, "long " * 50_000)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, length int").repartition(7)
    pieces = pack_documents(docs, _file(), 1, capacity=128).cache()
    ids = {doc: [] for doc in (i for i, _ in rows)}
    for r in pieces.orderBy("doc_id", "start").collect():
        assert len(r.ids) == 4 * r.length and r.start + r.length <= r.doc_tokens
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    texts = defaultdict(list)
    for i, t in rows:
        texts[i] += [*library.encode(t or "", add_special_tokens=False).ids, 1]
    assert {k: Counter(v) for k, v in ids.items()} == {k: Counter(v) for k, v in texts.items()}
    assert all(ids[k] == texts[k] for k in ids if k != 1)
    sequences = join_sequences(pieces).collect()
    assert sum(len(s.ids) for s in sequences) == 4 * sum(map(len, texts.values()))
    assert sum(len(s.ids) != 4 * 128 for s in sequences) <= 7 and all(s.doc_starts[0] == 0 for s in sequences)
    assert pack_documents(docs.limit(0), _file(), 1).count() == 0
