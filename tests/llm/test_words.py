"""Spelling groups, collocations and phrase fingerprints against plain versions, on made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from corvid.llm import collocations as C
from corvid.llm import phrase_fingerprints as P
from corvid.llm import spelling as S

LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def one_edit(a, b):
    """Plain check by trying every edit of the shorter word."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long_ = sorted((a, b), key=len)
    return len(long_) - len(short) == 1 and any(long_[:i] + long_[i + 1:] == short for i in range(len(long_)))


def plain_groups(counts, times):
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: b if b and counts[b] >= times * counts[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def _grouped(spark, counts):
    rows = S.group_spellings(spark.createDataFrame(list(counts.items()), "word string, n long"))
    return {tuple(r) for r in rows.collect()}


@pytest.mark.parametrize("block_rows, shared_rows", [(1024, 64), (3, 1)])
def test_spelling_groups_equal_plain_search(spark, monkeypatch, block_rows, shared_rows):
    monkeypatch.setattr(S, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(S, "SHARED_ROWS", shared_rows)
    r = random.Random(5)
    words = {"".join(r.choices("aabé", k=r.randint(1, 9))) for _ in range(250)} | {"aaaaaaaa", "aaaaaaa", "x" * 5000, "x" * 4999, "😀bcdefg", "abcdefg"}
    counts = {w: r.choice([2, 3, 30, 400, 400]) for w in sorted(words)}
    assert _grouped(spark, counts) == plain_groups(counts, 10)


def test_spelling_chain_leads_to_the_last_form(spark):
    counts = {"abcdefg": 2, "abcdefgh": 20, "abcdefghi": 200, "abcdefghij": 2000, "abcdefghijk": 20000}
    roots = {w: root for w, _, root, *_ in _grouped(spark, counts)}
    assert set(roots.values()) == {"abcdefghijk"}
    assert _grouped(spark, {}) == set()


def test_words_are_whole_runs_of_letters(spark):
    texts = [("Straßen-Straßen STRAßEN", "x"), (None, "x"), ("", "x"), ("sixsix sevenletters7 sevenletters", None), ("ÉTUDIER ÉTudier étudier", None)]
    docs = spark.createDataFrame(texts, "text string, word string")
    assert {tuple(r) for r in S.count_words(docs).collect()} == {("straßen", 3), ("sevenletters", 2), ("Étudier", 2)}


def plain_collocations(rows, max_words, min_count, top):
    found, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for k in range(1, max_words + 1):
                found[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = set()
    for lang, f in found.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = Counter()
        for p, a in candidates.items():
            for part in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}:
                inside[part] = max(inside[part], a)
        scored = []
        for p, a in candidates.items():
            if not inside[p] or 100 * inside[p] < 50 * a:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out |= {(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)}
    return out


@pytest.mark.parametrize("limits", [{}, {"RANKED": 8, "TILE": 4, "DENSE_HITS": 5, "HELD_WORDS": 300}])
@pytest.mark.parametrize("max_words", [2, 4])
def test_collocations_equal_plain_counts(spark, monkeypatch, limits, max_words):
    for name, value in limits.items():
        monkeypatch.setattr(C, name, value)
    r = random.Random(8)
    words = ["der", "Hund", "a", "new", "york", "São", "x y", "ſ", "ten,", "end.", "a\tb", "two\nlines", "...", "😀"]
    rows = [(" ".join(r.choices(words, [9, 5, 9, 4, 4, 1, 1, 1, 2, 2, 1, 1, 1, 1], k=r.randint(0, 40))), r.choice(["en", "de", None, "und"])) for _ in range(150)]
    rows += [(None, "en"), ("", "fr"), ("ha " * 3000, "en"), ("once upon", "fr")]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "text string, lang string, phrase string").repartition(3)
    for top in (2000, 7):
        got = C.mine_collocations(docs, max_words=max_words, min_count=6, top=top)
        assert {tuple(x) for x in got.collect()} == plain_collocations(rows, max_words, 6, top)


def test_collocations_of_an_empty_table(spark):
    assert C.mine_collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    n = 3_000_000_000_001
    phrases = spark.createDataFrame([([1], n), ([2], n), ([1, 2], n - 1)], "phrase array<long>, n long")
    row = C._scored(phrases).first()
    assert row["score"] == 1_000_000 * (n - 1) ** 2 // n ** 2 == 999_999


def test_labels_are_few_and_differ_from_the_left_neighbour():
    names = np.random.default_rng(1).integers(0, 1 << 63, 100_000).astype(np.uint64)
    first = np.zeros(len(names), bool)
    first[::1000] = True
    labels = P.labels(names, first)
    assert labels.max() < 6 and (labels[1:] != labels[:-1])[~first[1:]].all()


def test_equal_passages_get_equal_phrases_at_any_offset():
    r = random.Random(3)
    passage = "".join(r.choices("abcdefgh  ", k=2000))

    def names(text, level):
        found, first = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64), np.arange(len(text)) == 0
        for _ in range(level):
            found, first = P.next_level(found, first)
        return set(found.tolist())

    alone = names(passage, 3)
    for before in ("x", "some words ahead", "y" * 777):
        assert len(alone - names(before + passage + "after", 3)) <= 6 < len(alone) / 20


def test_fingerprints_of_near_other_and_odd_texts(spark):
    r = random.Random(4)
    text = lambda: " ".join("".join(r.choices("etaoinsr", k=r.randint(1, 9))) for _ in range(400))
    a, b = text(), text()
    half = a[:len(a) // 2] + b[len(a) // 2:]
    rows = [(0, a, a), (1, a, b), (2, a, half), (3, None, ""), (4, "", a), (5, "a", "a"), (6, "z" * 300_000, "z" * 300_000), (7, "😀", "b"), (8, a + "!", a)]
    docs = spark.createDataFrame(rows, "id long, a string, b string").withColumns({"fa": P.fingerprint("a"), "fb": P.fingerprint("b")})
    near = {x["id"]: x["near"] for x in docs.select("id", P.likeness("fa", "fb").alias("near")).collect()}
    assert all(near[i] == 1 for i in (0, 3, 5, 6)) and all(near[i] < 0.05 for i in (1, 4, 7))
    assert 0.2 < near[2] < 0.6 and near[8] > 0.9
    assert list(P.fingerprints([a, None, b, ""])) == [*P.fingerprints([a]), P.EMPTY, *P.fingerprints([b]), P.EMPTY]
    assert docs.filter("false").select(P.likeness("fa", "fb")).count() == 0
