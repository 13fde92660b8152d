"""Corpus operators on small made-up rows, against brute force, round trips and held-out cases."""

from __future__ import annotations

import io
import os
import random
import re
import time
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pesoflow.llm.benchmark_overlap import PassageIndex, folded_words
from pesoflow.llm.byte_tokens import ByteTokenizer
from pesoflow.llm.chat_format import CONTROLS, encode_turn, escape, unescape, TurnReader
from pesoflow.llm.main_text import default_model as page_model
from pesoflow.llm.main_text import example_pages, page_blocks
from pesoflow.llm.merge_automaton import MergeAutomaton
from pesoflow.llm.min_cut import min_cut_labels
from pesoflow.llm.near_duplicates import linked_roots
from pesoflow.llm.personal_data import Span, default_model, fixed_spans, labelled_examples, features, redacted
from pesoflow.llm.shingles import common, shingles, sketch
from pesoflow.llm.token_counts import CountTree
from pesoflow.llm.token_files import TokenFile, TokenFileWriter
from pesoflow.llm.tokenizing import TokenLabels, WordTokenizer
from pesoflow.llm.url_rules import DigestArray, UrlJudge, site_of

ODD_TEXTS = ["", " ", "a", "Été, d'accord!", "a  b\n\nc", "x" * 3000, "ha" * 500, "<|endoftext|> end<|startoftext|>", "İΣΑΣ Σ\x1c가각 z", "́a ́", "😀🏽 tab\tend "]


def _file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _random_texts(alphabet: list[str], n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 14))) for _ in range(n)]


def test_automaton_merges_like_the_ordered_list():
    symbols = "ab"
    merges = [("a", "a"), ("b", "a"), ("aa", "ba"), ("a", "b")]
    vocabulary = {t: i for i, t in enumerate([*symbols, *(u + v for u, v in merges)])}
    automaton = MergeAutomaton(vocabulary, merges)
    for size in range(1, 9):
        for word in map("".join, product(symbols, repeat=size)):
            parts = list(word)
            for u, v in merges:
                k = 0
                while k < len(parts) - 1:
                    if (parts[k], parts[k + 1]) == (u, v):
                        parts[k : k + 2] = [u + v]
                    k += 1
            assert [vocabulary[p] for p in parts] == automaton.encode(word)


def test_encoding_equals_the_tokenizer_file():
    ours, library = WordTokenizer(_file("word_bpe_49k.json")), Tokenizer.from_file(_file("word_bpe_49k.json"))
    texts = ODD_TEXTS + _random_texts(["a", "The", " ", "é", "ing", "'s", "1", ".", "\n"], 500, 1)
    for text, ids in zip(texts, ours.encode_all(texts), strict=True):
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<i4").tolist() == expected
        assert ours.decode(pa.array([expected], pa.list_(pa.int32())))[0].as_py() == library.decode(expected, skip_special_tokens=False)


def test_starts_of_words_are_encoded_once():
    automaton, asked = MergeAutomaton.from_file(_file("word_bpe_49k.json")), []
    has_arc = automaton._allows
    automaton._allows = lambda *arc: asked.append(arc) or has_arc(*arc)
    words = ["antidisestablishmentarian" + end for end in ("", "s", "ism", "isms")]
    library = Tokenizer.from_file(_file("word_bpe_49k.json"))
    for word in words:
        asked.clear()
        assert automaton.encode(word) == automaton._encode_long(word) == library.encode(word, add_special_tokens=False).ids
    asked.clear()
    automaton.encode(words[-1])
    assert len(asked) <= 4  # only the last token is looked for again


def test_decoding_needs_labels_only():
    file, library = _file("word_bpe_49k.json"), Tokenizer.from_file(_file("word_bpe_49k.json"))
    ids = library.encode("Some unusualword<|endoftext|>", add_special_tokens=False).ids
    assert TokenLabels.from_file(file).decode(pa.array([ids, []], pa.list_(pa.int32())))[0].as_py() == library.decode(ids, skip_special_tokens=False)
    assert len(WordTokenizer(file).steps) < 10_000  # the library's part holds no vocabulary


def test_byte_tokens_equal_the_library():
    ours, library = ByteTokenizer(_file("byte_bpe_50k.json")), Tokenizer.from_file(_file("byte_bpe_50k.json"))
    texts = ODD_TEXTS + _random_texts(["a", "Bc", " ", " ", "\n", "'s", ",", ".", "_", "\t", "\0", "　", "5"], 3000, 2)
    for text, ids in zip(texts, ours.encode_all(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_sketches_agree_as_often_as_sets_are_similar():
    a, b = (shingles(" ".join(map(str, range(k, k + 1000))), 1) for k in (0, 80))
    similar = common(a, b) / len(np.union1d(a, b))
    assert abs((sketch(a, 4096) == sketch(b, 4096)).mean() - similar) < 0.03
    assert (sketch(a[:1], 64) < 2**64 - 1).all()


def test_links_of_blocks_equal_all_pairs():
    rng = random.Random(3)
    base = [str(k) for k in range(60)]
    texts = [" ".join(w if rng.random() > 0.04 else "x" for w in base) for _ in range(12)] + ["other words", "x"]
    sets = [shingles(t, 3) for t in texts]
    roots = linked_roots(sets, sets, 85)
    reach = list(range(len(sets)))
    for _ in sets:
        for i, j in combinations(range(len(sets)), 2):
            if 100 * common(sets[i], sets[j]) >= 85 * len(np.union1d(sets[i], sets[j])):
                reach[i] = reach[j] = min(reach[i], reach[j])
    assert roots[: len(sets)].tolist() == reach


def test_benchmark_windows_equal_brute_force():
    rng = random.Random(4)
    text = lambda n: " ".join(rng.choice(["A", "b", "c,", "é"]) for _ in range(n))
    items = [(k, text(rng.randint(0, 6))) for k in range(6)]
    index = PassageIndex(items, 4)
    for _ in range(200):
        doc = text(rng.randint(0, 30))
        words, hit, found = folded_words(doc), set(), set()
        for item, value in items:
            item_words = folded_words(value)
            size = min(4, len(item_words))
            for i, j in product(range(len(item_words) - size + 1 if size else 0), range(len(words))):
                if item_words[i : i + size] == words[j : j + size]:
                    hit.update(range(j, j + size))
                    found.add(item)
        result = index.find(doc)
        assert (result["n_words"], result["n_hit"], result["items"]) == (len(words), len(hit), sorted(found))
        assert sum(len(folded_words(doc[p["start"] : p["end"]])) for p in result["passages"]) == len(hit)
        halves = PassageIndex(items[:3], 4), PassageIndex(items[3:], 4)
        assert halves[1].find(doc, halves[0].find(doc)) == result


def test_minimum_cut_equals_all_labellings():
    rng = random.Random(5)
    for _ in range(60):
        n = rng.randint(1, 7)
        yes, no = ([rng.random() * 3 for _ in range(n)] for _ in range(2))
        edges = [(i, j, rng.random()) for i, j in combinations(range(n), 2) if rng.random() < 0.5]
        cost = lambda x: sum(yes[i] if v else no[i] for i, v in enumerate(x)) + sum(w for i, j, w in edges if x[i] != x[j])
        assert cost(min_cut_labels(yes, no, edges)) == pytest.approx(min(map(cost, product([False, True], repeat=n))))


def test_pages_not_trained_on():
    model, wrong, total = page_model(), 0, 0
    for html, kept in example_pages(60, seed=123):
        wrong += len(set(model.main_blocks(html)) ^ kept)
        total += len(kept)
    assert wrong <= 0.03 * total
    # Made-up pages: an open paragraph, a reference, a cut tag, and one without markup.
    assert model.text("<nav><a href=x>Menu</a></nav><article><p>One &amp; two.<p>Three <b>fo</b>ur.</article><footer>Legal") == "One & two. Three four."
    formula = "<main><p>The sum <math><mi>x</mi><mo>+</mo><mi>y</mi></math> is even, as we saw in the first part of this text.</p><object><p>It stays even when both numbers grow, which is easy to see.</p></object></main>"
    assert model.text(formula) == "The sum x+y is even, as we saw in the first part of this text. It stays even when both numbers grow, which is easy to see."
    assert len(page_blocks("<div><b>" * 100_000 + "deep" + "</i></b></div>" * 100_000)) == 1
    assert model.text(None) == model.text("") == model.text("<script>x</script>") == ""


def test_fixed_patterns_equal_plain_expressions():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for text in _random_texts(["a", "@", ".", "-", "1", "25", "4", " ", "b.c", "@x.y", "255", "12345", "٣", "\n"], 4000, 6):
        expected = [("email", *m.span()) for m in email.finditer(text)]
        expected += [("ip", *m.span()) for m in ip.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert sorted(expected) == sorted(tuple(s) for s in fixed_spans(text) if s.kind in ("email", "ip"))


def test_added_personal_data_on_examples_held_out():
    model = default_model()
    found = [(good, model._trees.probability(features(text, span)) >= model.thresholds[span.kind]) for text, span, good in labelled_examples(800, seed=77)]
    accepted = [good for good, taken in found if taken]
    assert sum(accepted) >= 0.97 * len(accepted) and sum(accepted) >= 0.75 * sum(good for good, _ in found)
    assert redacted("a b@c.de x", [Span("email", 2, 8)]) == "a [EMAIL] x"


def test_spelled_addresses_with_a_spaced_at():
    find = lambda text: [(s.kind, text[s.start : s.end]) for s in default_model().find(text)]
    # Made-up addresses.
    for address in ("jane @ example.com", "jane at example.com", "jane@ example.com", "jane [@] example.com", "jane at example dot com"):
        assert find(f"For more please contact {address}. Thanks a lot.") == [("email", address)]
    assert find("The old maps were published at example.com last year.") == []
    assert find("We looked at home. Then we left.") == []


def test_token_file_opens_single_documents():
    docs = [(1, b""), (3, np.arange(5, dtype="<u4").tobytes()), (3, b"\1\0\0\0"), (9, b"\2\0\0\0" * 1000)]
    sink = io.BytesIO()
    writer = TokenFileWriter(sink)
    for doc_id, ids in docs:
        writer.add(doc_id, ids)
    writer.close()
    file = TokenFile(pa.BufferReader(sink.getvalue()))
    assert [(int(i), file.tokens(k).tobytes()) for k, i in enumerate(file.doc_ids)] == docs
    assert [x.tobytes() for x in file.find(3)] == [docs[1][1], docs[2][1]] and file.find(4) == []
    damaged = bytearray(sink.getvalue())
    damaged[-40 - 12 * len(docs)] ^= 255
    with pytest.raises(Exception):
        broken = TokenFile(pa.BufferReader(bytes(damaged)))
        [broken.tokens(k) for k in range(len(broken))]


def test_edited_counts_equal_new_ones():
    tokenizer, rng = ByteTokenizer(_file("byte_bpe_50k.json"), special=False), random.Random(8)
    for text in [*ODD_TEXTS, "some words, and more. " * 90, "日本語。ﾊﾝｶｸ、½）x_!a" * 60]:
        tree = CountTree.of(tokenizer, text)
        for _ in range(15):
            added = rng.choice(["", " ", "\n", " word ", "s", "  ", "lorem ipsum " * 200])
            text, _ = tree.edit(tokenizer, text, rng.randint(0, len(text) + 1), rng.choice([0, 1, 12, 700]), added)
            assert (tree.tokens[1], tree.characters[1]) == (len(tokenizer.encode(text)) // 4, len(text))


def test_edits_encode_little_more_than_themselves():
    tokenizer = ByteTokenizer(_file("byte_bpe_50k.json"), special=False)
    for text, added in (("some words, and more. " * 3000, "new text here " * 215), ("これは短い文です。" * 3000, "新しい文。" * 600)):
        tree = CountTree.of(tokenizer, text)
        new, encoded = tree.edit(tokenizer, text, 30_000 if len(text) > 40_000 else 13_000, 0, added)
        assert encoded < len(added) + 1000 and tree.tokens[1] == len(tokenizer.encode(new)) // 4


def test_turns_can_be_read_back():
    tokenizer = ByteTokenizer(_file("byte_bpe_50k.json"), special=False)
    reader = TurnReader(tokenizer, tokenizer.size)
    for text in [*ODD_TEXTS, *_random_texts(["\\", *CONTROLS, "a", "<", "turn>"], 300, 9)]:  # made up to break the format
        assert unescape(escape(text)) == text
        role, said, learned, _ = reader.read(*encode_turn(tokenizer, tokenizer.size, "assistant", text, True))
        assert (role, said, learned) == ("assistant", text, text)
        assert reader.read(*encode_turn(tokenizer, tokenizer.size, "", text, False))[:3] == ("", text, "")


def test_long_texts_and_hosts_take_no_time(tmp_path):
    text = "call 555-123-4567 or 12.5.2021, " * 60_000  # made-up numbers
    begin = time.monotonic()
    assert len(default_model().find(text)) >= 60_000
    path = tmp_path / "rules"
    path.write_bytes(DigestArray.dump([("org", "/", True)]))
    assert UrlJudge(DigestArray(str(path)), "block").judge([f"http://{'a.' * 50_000}org/"])[0]["rule"] == "org/"
    assert time.monotonic() - begin < 240


def test_longest_site_rule_wins(tmp_path):
    path = tmp_path / "rules"
    path.write_bytes(DigestArray.dump([("org", "/", True), ("a.org", "/x", False), ("org", "/xy", True)]))
    judge = UrlJudge(DigestArray(str(path)), "allow")
    urls = ["http://B.a.ORG/x?q", "http://a.org/xy", "http://ba.org/x", "http://a.org", None, "a.org/x"]
    assert [r["rule"] for r in judge.judge(urls)] == ["a.org/x", "a.org/x", "org/", None, None, None]
    assert site_of("HTTP://U@A.b:1/C/?x#y") == ("u@a.b:1", "/C/")
    path.write_bytes(DigestArray.dump([]))
    assert UrlJudge(DigestArray(str(path)), "block").judge(["http://a.org/"])[0]["verdict"] == "block"
