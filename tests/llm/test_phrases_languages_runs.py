"""Phrases, languages and repeated stretches against brute force, on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.llm import collocations as phrases
from skyledger.llm.collocations import collocations
from skyledger.llm.languages import LanguageModel, Vocabulary, _word_scores, learned_languages, predicted_languages
from skyledger.llm.queries import run_digests, tokenizer_file
from skyledger.llm.quotient_filter import pack, permute, restore, summed, unpack
from skyledger.llm.repeats import find_runs, repeated_runs

DOCS = "doc_id long, text string, lang string, n long, position long, word string, total long"


def plain_collocations(rows, least, top=2000):
    """Every phrase counted and compared one by one."""
    f, words = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall(r"[^ \t]+", piece)
            words[lang] += len(found)
            f.update((lang, tuple(found[i : i + k])) for k in (1, 2, 3) for i in range(len(found) - k + 1))
    kept = {key: n for key, n in f.items() if len(key[1]) > 1 and n >= least}
    hidden = {(lang, part) for (lang, p), n in kept.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * n >= 50 * f[lang, part]}
    ranked: dict[str, list] = {}
    for (lang, p), a in kept.items():
        if (lang, p) not in hidden:
            score, k = min((10**6 * a * a // (f[lang, p[:k]] * f[lang, p[k:]]), k) for k in range(1, len(p)))
            ranked.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), f[lang, p[:k]], f[lang, p[k:]]))
    return {
        (lang, rank, p.decode(), -a, left, right, words[lang], -score)
        for lang, found in ranked.items() for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)
    }


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: few words, so phrases repeat; nulls, empty texts, repeated rows and clashing column names."""
    random = np.random.default_rng(4)
    words = ["New", "york", "los", "Ángeles", "a", "the", "x1", "-", "ß"]
    rows = []
    for i in range(120):
        marks = random.choice([" ", "  ", "\t", ", ", ".\n", "!"], 80, p=[0.8, 0.05, 0.05, 0.04, 0.03, 0.03])
        text = "".join(w + m for w, m in zip(random.choice(words, 80, p=np.arange(1, 10) / 45), marks))
        rows.append((i, text, [None, "en", "de"][i % 3], i, 1, "w", 2))
    rows += [(200, None, "en", *[None] * 4), (201, "", "fr", *[None] * 4), (202, " .. \n", None, *[None] * 4), rows[0], (None, "new york", "en", *[None] * 4)]
    return spark.createDataFrame(rows, DOCS)


@pytest.mark.parametrize("chunk, entries", [(2_000_000, 1 << 22), (50, 64)])
def test_phrases_equal_a_plain_count(docs, monkeypatch, chunk, entries):
    monkeypatch.setattr(phrases, "CHUNK_WORDS", chunk)  # small chunks and ranges cut texts and filters apart
    monkeypatch.setattr(phrases, "_RANGE_ENTRIES", entries)
    want = plain_collocations([(r.lang, r.text) for r in docs.collect()], 10, top=40)
    assert len(want) > 100
    assert {tuple(r) for r in collocations(docs, least=10, top=40).collect()} == want


def test_phrases_of_an_empty_table(docs):
    assert collocations(docs.limit(0)).count() == 0
    assert collocations(docs.filter("doc_id >= 200")).count() == 0


@pytest.mark.parametrize("bits", [1, 9, 32])
def test_filters_give_back_every_entry(bits):
    random = np.random.default_rng(bits)
    ids = random.integers(0, 2**bits, (3, 5000))
    counts = random.choice([1, 2, 255, 256, 10**12], 5000)
    want = Counter()
    for key, n in zip(zip(*ids.tolist()), counts.tolist()):
        want[key] += n
    entries = summed(*permute(*ids, bits), counts)
    lead, rest, n = unpack(pack(*entries, bits, bits), bits, bits)
    assert dict(zip(zip(*(x.tolist() for x in restore(lead, rest, bits))), n.tolist())) == want


def test_word_scores_add_up_all_segmentations():
    path = tokenizer_file("piece_bpe_32k.model")
    vocabulary = Vocabulary(path)
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    share = np.random.default_rng(0).random((vocabulary.size, 2))
    share /= share.sum(axis=0)

    def plain(word):
        total = np.zeros(2)
        for cuts in itertools.product([False, True], repeat=len(word)):
            bounds = [0, *(i + 1 for i, cut in enumerate(cuts) if cut), len(word) + 1]
            parts = [("▁" + word)[a:b] for a, b in zip(bounds, bounds[1:])]
            pieces = [model.piece_to_id(p) for p in parts]
            if all(piece != model.unk_id() or len(p) == 1 for p, piece in zip(parts, pieces)):
                total += np.prod(share[pieces], axis=0)
        return np.log(total)

    words = ["the", "straße", "a", "日本語", "ᚠᚡx", "transport"]
    got = _word_scores(LanguageModel(vocabulary, ["a", "b"], share), pa.array([w.encode("utf-32-le") for w in words], pa.large_binary()))
    assert np.allclose(got, [plain(w) for w in words])


def test_languages_of_held_out_texts_and_odd_rows(spark):
    # Made-up sentences of two languages and one script without spaces.
    vocabulary = {"en": "the house and this water with those things under", "de": "das haus und dieses wasser mit jenen dingen unter", "ja": "これはとても長い文章です 水の家"}
    random = np.random.default_rng(1)
    rows = [(i, " ".join(random.choice(vocabulary[lang].split(), 12)), lang) for i in range(60) for lang in vocabulary]
    table = spark.createDataFrame(rows + [(1, "no label", None), (2, None, "xx")], "doc_id long, text string, lang string")
    model = learned_languages(table.filter("doc_id < 40 or doc_id is null"), tokenizer_file("piece_bpe_32k.model"))
    assert model.languages == ["de", "en", "ja"]
    assert np.allclose(model.probability.sum(axis=0), 1)
    odd = [(100, None, ""), (101, "", ""), (102, "12 + 3 = 15!", ""), (103, "THE HOUSE " * 30_000, ""), (103, "THE HOUSE " * 30_000, ""), (None, "das" * 5000, "")]
    got = predicted_languages(table.filter("doc_id >= 40").union(spark.createDataFrame(odd, table.schema)), model).collect()
    found = Counter((r.doc_id, r.lang_pred) for r in got)
    assert found == Counter([(i, lang) for i in range(40, 60) for lang in vocabulary] + [(i, "und") for i in (100, 101, 102)] + [(103, "en")] * 2 + [(None, "de")])
    assert all(0 <= r.score <= 1 and (r.score == 0) == (r.lang_pred == "und") for r in got)
    nothing = learned_languages(table.limit(0), tokenizer_file("piece_bpe_32k.model"))
    assert {r.lang_pred for r in predicted_languages(table, nothing).collect()} == {"und"}


def plain_runs(words, least_words, least_times):
    found = {}
    for period in range(1, len(words)):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j > i and j - i + period >= max(least_words, least_times * period):
                found.setdefault((i, j - i + period), period)
            i = max(j, i + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize("least_words, least_times", [(6, 4), (2, 2), (3, 3)])
def test_runs_equal_a_plain_search(least_words, least_times):
    random = np.random.default_rng(2)
    for _ in range(150):
        texts = []
        for _ in range(random.integers(1, 6)):
            words = random.integers(0, random.integers(1, 5), random.integers(0, 50))
            period = random.integers(1, 7)
            a = random.integers(0, len(words) + 1)
            texts.append([int(words[min(k, a + (k - a) % period)]) for k in range(len(words))])
        ends = np.cumsum([0, *map(len, texts)])
        got = find_runs(np.concatenate([np.array(t, np.int64) for t in texts]), ends, least_words, least_times)
        want = [(i, start, length, period) for i, t in enumerate(texts) for start, length, period in plain_runs(t, least_words, least_times)]
        assert list(zip(*(x.tolist() for x in got))) == sorted(want, key=lambda run: (run[0], run[1], run[3]))


def test_documents_without_their_repetitions(spark):
    texts = {1: "a b  c\tx y x y x y x y x z", 2: "no no no no no", 3: "no no no no no no", 4: None, 5: " \n", 6: "é " * 50_000 + "end", 7: "1 2 3 " * 3}
    rows = [(i, t, 1, "x") for i, t in texts.items()] + [(None, texts[3], 1, "x"), (3, texts[3], 1, "x")]
    got = repeated_runs(spark.createDataFrame(rows, "doc_id long, text string, start long, runs string")).collect()
    assert len(got) == len(rows)
    found = {r.doc_id: ([tuple(run) for run in r.runs], r.collapsed) for r in got}
    assert found == {
        1: ([(3, 9, 2)], "a b c x y z"), 2: ([], texts[2]), 3: ([(0, 6, 1)], "no"), None: ([(0, 6, 1)], "no"), 4: ([], ""), 5: ([], ""),
        6: ([(0, 50_000, 1)], "é end"), 7: ([], "1 2 3 1 2 3 1 2 3"),
    }


def test_digests_name_the_strongest_run(spark):
    text = "a b " * 5 + "z " + "c " * 7 + "z " + "d " * 7
    row = run_digests(spark.createDataFrame([(1, text), (2, "x")], "doc_id long, text string")).orderBy("doc_id").collect()
    assert (row[0].n_runs, row[0].start, row[0].length, row[0].period, row[0].exponent_milli) == (3, 11, 7, 1, 7000)
    assert row[0].runs_sha256 == hashlib.sha256(b"0,10,2\n11,7,1\n19,7,1\n").hexdigest()
    assert row[0].collapsed_sha256 == hashlib.sha256(b"a b z c z d").hexdigest()
    assert (row[1].n_runs, row[1].start, row[1].exponent_milli, row[1].runs_sha256) == (0, None, None, hashlib.sha256(b"").hexdigest())
