"""Mixing, token files and packing: exact round trips and plain recounts."""

import os
import random
import unicodedata
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer
from corvid.llm.mixing import cyclic_weights, mix_sources, mixed_documents, share_budget
from corvid.llm.packing import choose_cuts, pack_documents
from corvid.llm.simhash import fingerprint
from corvid.llm.token_store import read_tokens, write_tokens
from corvid.llm.tokens import TextEncoder

# Made-up texts with unusual white space, marks, scripts and special tokens.
ODD = [None, "", "  ", "a  b", " x\u00a0 b.\n\n c", "a\x1cb", "it's <|endoftext|> A", "ΑΣ ΣΑΣ.", "a\u0301 \u0301b", "don't 12 3.4",
       "日本 語", "🙂🙂 🙂", "İstanbul ﬁ", "1İ' éÉ\nÉtat µ", "word, word. " * 9000, "nostops " * 6000]


def _vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark):
    r = random.Random(3)
    texts = ODD + [" ".join(r.choices(["one", "two.", "Three", "four!"], k=r.randint(1, 900))) for _ in range(80)]
    return dict(enumerate(texts)), spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)


@pytest.mark.parametrize("name, keeps_spaces", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_word_table_gives_the_tokenizers_ids(name, keeps_spaces):
    plain, encoder = Tokenizer.from_file(_vocabulary(name)), TextEncoder(_vocabulary(name), keeps_spaces, max_pieces=5)
    for text in ODD:
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_token_store_round_trip(spark, scratch):
    texts, docs = _documents(spark)
    write_tokens(docs, f"{scratch}/store", _vocabulary("byte_bpe_50k.json"), end_id=0)
    rows = sorted(read_tokens(spark, f"{scratch}/store").collect())
    plain, start = Tokenizer.from_file(_vocabulary("byte_bpe_50k.json")), 0
    assert [r["doc_id"] for r in rows] == sorted(texts)
    for r in rows:
        ids = plain.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids + [0]
        assert (r["start"], r["n_tokens"], np.frombuffer(r["ids"], "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    assert sorted(read_tokens(spark, f"{scratch}/store", keys=[7, 50, 9999]).collect()) == [rows[7], rows[50]]
    write_tokens(docs.filter("false"), f"{scratch}/empty", _vocabulary("byte_bpe_50k.json"), end_id=0)
    assert read_tokens(spark, f"{scratch}/empty").count() == 0


def test_pieces_cover_every_token_once(spark):
    texts, docs = _documents(spark)
    plain = Tokenizer.from_file(_vocabulary("word_bpe_49k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, _vocabulary("word_bpe_49k.json"), end_id=2, length=512).collect():
        pieces[r["doc_id"]].append((r["start"], r["length"], r["ids"], r["doc_tokens"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for key, text in texts.items():
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(b"".join(p[2] for p in sorted(pieces[key])), "<u4").tolist() == ids
        assert {p[3] for p in pieces[key]} == {len(ids)}
    total = padding = 0
    for parts in sequences.values():
        size = 0
        for offset, length in sorted(parts):
            assert offset == size
            size += length
        assert size <= 512
        total += size
        padding += 0 if size.bit_count() == 1 else 512 - size
    assert padding < 0.03 * total
    assert pack_documents(docs.filter("false"), _vocabulary("word_bpe_49k.json"), end_id=2).count() == 0


def test_cuts_are_the_cheapest():
    r = random.Random(8)
    for _ in range(30):
        places = sorted(r.sample(range(1, 1500), 12)) + [1500]
        places = sorted({*places, *range(400, 1500, 400)})
        penalties = [r.choice([0, 8, 64]) for _ in places]

        def cost(cuts):
            at, total = 0, 0
            for c in cuts:
                size = c - at
                pad = 0 if size in (256, 512) else 512 - size
                total, at = total + pad + penalties[places.index(c)] + 32, c
            return total

        best = {0: 0}
        for i, p in enumerate(places):
            best[p] = min(best[q] + (0 if p - q in (256, 512) else 512 - p + q) for q in [0, *places[:i]] if p - q <= 512) + penalties[i] + 32
        assert cost(choose_cuts(places, penalties, 512)) == best[1500]


def test_mix_comes_near_its_targets(spark):
    r = random.Random(9)
    rows = [(i, "w " * r.randint(0, 40), r.choice(["a", "a", "a", "b", "c", None])) for i in range(4000)] + [(9000, None, "a"), (9001, "x", "é")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = cyclic_weights(docs, (5.0, 2.0, 1.0))
    assert weights == {"a": 5.0, "b": 2.0, "c": 1.0, "é": 5.0, None: 2.0}
    taken, facts = defaultdict(int), {}
    mixed = mix_sources(docs, weights, rows_per_part=100).collect()
    assert len(mixed) == len(rows) and sorted(mixed) == sorted(mix_sources(docs.repartition(7), weights, rows_per_part=100).collect())
    for m in mixed:
        size = len((rows[m["doc_id"]][1] if m["doc_id"] < 4000 else {9000: "", 9001: "x"}[m["doc_id"]]).split())
        assert m["size"] == size and m["taken"] in (0, size, 2 * size)
        taken[m["source"]] += m["taken"]
        facts[m["source"]] = (m["source_size"], m["target"])
    assert abs(sum(t for _, t in facts.values()) - 1.5 * sum(s for s, _ in facts.values())) < 1e-6
    assert all(abs(taken[s] - target) <= 80 and target <= 2 * size for s, (size, target) in facts.items())
    assert mix_sources(docs.filter("false"), {}).count() == 0


def test_mix_sends_the_documents_that_finish_first(spark):
    r = random.Random(2)
    rows = [(i, "w " * r.randint(1, 9), r.choice("aab")) for i in range(300)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), {"a": 2.0, "b": 1.0}, rows_per_part=40).collect()
    sent, total = {}, 0
    for _, _, doc, size in sorted((m["finish"] + turn * m["round"], m["source"], m["doc_id"], m["size"]) for m in mixed for turn in (0, 1)):
        total += size
        sent[doc] = sent.get(doc, 0) + (total <= 1.5 * sum(m["size"] for m in mixed))
    assert {m["doc_id"]: m["copies"] for m in mixed} == sent
    for source, weight in (("a", 2.0), ("b", 1.0)):
        own = sorted((m["finish"], m["size"]) for m in mixed if m["source"] == source)
        assert [f for f, _ in own] == pytest.approx([sum(s for _, s in own[:i + 1]) / weight for i in range(len(own))])


def test_mix_keeps_documents_without_an_id(spark):
    rows = [(None, "one two", "a"), (None, "three", "a"), (None, None, "a"), (5, "four", "a"), (5, "five six", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert sorted(map(str, mixed_documents(docs, {"a": 1.0}, budget_share=2).collect())) == sorted(
        str(r) for r in docs.filter("text is not null").collect() for _ in (0, 1))


def test_budget_left_over_is_shared_again():
    assert share_budget({"a": 10, "b": 100, "c": 100}, {"a": 5, "b": 2, "c": 1}, 200, 2) == {"a": 20.0, "b": 120.0, "c": 60.0}


def test_letters_that_end_in_a_mark_are_encoded_with_the_marks_after_them():
    plain, encoder = Tokenizer.from_file(_vocabulary("word_bpe_49k.json")), TextEncoder(_vocabulary("word_bpe_49k.json"), False)
    letters = [c for c in map(chr, [*range(0x80, 0xD800), *range(0xF900, 0xFB50)]) if c.isalpha()]
    texts = [f"a{c}." for c in letters if unicodedata.normalize("NFKC", c) != c or unicodedata.normalize("NFD", c) != c]
    assert [np.frombuffer(encoder.ids(t), "<u4").tolist() for t in texts] == [e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]
