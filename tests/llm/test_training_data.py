"""The training-data operators against brute force, exact round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import bisect
import os
import re
import time
import zlib
from collections import Counter
from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.llm import queries
from skyledger.llm.hilbert import hilbert_distance, hilbert_shards
from skyledger.llm.html_text import Page, ballot, main_texts
from skyledger.llm.mixing import mixed_documents, topic_words, with_topic
from skyledger.llm.nearest import nearest_neighbours
from skyledger.llm.packing import best_fit, pack_documents
from skyledger.llm.quality import clean_documents, judged_documents
from skyledger.llm.rans import Coder, frequencies
from skyledger.llm.simhash import fingerprint, near_duplicates, without_near_duplicates
from skyledger.llm.token_files import read_token_files, write_token_files
from skyledger.llm.tokens import Encoder
from skyledger.llm.warc import captures, read_archives, write_archives

WORDS = [a + b + c for a in ("ka", "lo", "mi", "tu") for b in ("ren", "sal", "vor", "dim") for c in ("", "ta", "no", "el")]
DOCS = "doc_id long, text string, lang string, source string, n_chars long, position string, list string"


def prose(seed: int, words: int = 60) -> str:
    """Made-up prose."""
    return " ".join(np.random.default_rng(seed).choice(WORDS, words))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: nulls in every column, empty and long texts, copies, repeated rows, clashing column names."""
    rows = [(i, prose(i), "en" if i % 3 else "de", f"s{i % 4}", 1, "x", None) for i in range(40)]
    rows += [(50, rows[3][1], "en", "s1", 1, None, None), (51, None, None, None, None, None, None), (52, "", "en", "s0", 0, "", "")]
    rows += [(53, prose(99, 30_000), "en", "s0", 1, "x", "y"), rows[5], (None, "no id here", "en", "s0", 1, "x", "y"), (54, "a  b \n \n c  d ", "fr", "s9", 1, "", "")]
    return spark.createDataFrame(rows, DOCS)


def tokenizer(name):
    from tokenizers import Tokenizer

    path = queries.tokenizer_file(name)
    found = Tokenizer.from_file(path)
    return path, lambda text: found.encode(text or "", add_special_tokens=False).ids + [0]


def test_token_files_give_back_every_id_in_order(spark, docs, scratch_dir):
    path, encode = tokenizer("byte_bpe_50k.json")
    write_token_files(docs, path, scratch_dir + "/tokens")
    got = read_token_files(spark, scratch_dir + "/tokens").orderBy("start").collect()
    want = [(r.doc_id, encode(r.text)) for r in docs.collect()]
    assert Counter((r.doc_id, bytes(r.ids)) for r in got) == Counter((i, np.array(ids, "<u4").tobytes()) for i, ids in want)
    assert [r.start for r in got] == [sum(x.n_tokens for x in got[:k]) for k in range(len(got))]
    ids = [r.doc_id for r in got if r.doc_id is not None]
    assert ids == sorted(ids)


def test_range_coder_decodes_from_any_checkpoint():
    ids = np.random.default_rng(1).zipf(1.3, 3_000_000).clip(max=999).astype(np.uint32)
    coder = Coder(frequencies(np.bincount(ids, minlength=1000)))
    lanes, states, at, words = coder.encode(ids)
    assert len(at) > 1
    for checkpoint in range(len(at)):
        assert (coder.decode(len(ids), lanes, states, at, words, checkpoint) == ids[checkpoint * 256 * lanes :]).all()


def test_packing_is_best_fit_decreasing_without_gaps(docs):
    path, encode = tokenizer("word_bpe_49k.json")
    got = pack_documents(docs, path, capacity=256).collect()
    want = [(r.doc_id, k // 256, np.array(ids[k : k + 256], "<u4").tobytes()) for r in docs.collect() for ids in [encode(r.text)] for k in range(0, len(ids), 256)]
    assert Counter((r.doc_id, r.piece, bytes(r.ids)) for r in got) == Counter(want)
    sequences: dict[int, list] = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 256
    assert len(sequences) == plain_best_fit([len(ids) // 4 for _, _, ids in want], 256)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_letters_that_normalise_to_marks_have_the_tokenizers_ids(name):
    path, encode = tokenizer(name)
    words = ["\u0130stanbul", "D\u0130YARBAKIR", "\u0958\u0932\u092e", "\u09dc", "\ufb2a\u05dc\u05d5\u05dd", "\u0915\u0958", "plain", "\u00c9t\u00e9"]
    texts = [f"{a}{mark} {b}{mark}" for a in words for b in words for mark in ("", ",", ".")]
    # Texts are cut at spaces, line ends and marks: all neighbours of such places, and a special token, which keeps its id.
    parts = ["a", "\u00e9", "\u00d7", " ", "  ", "\n", ".", ",", "'s", "\t", "\u00a0", "\u0301", "1", "\r\n", "<|endoftext|>", "\x1c", "\u2026"]
    texts += ["".join(np.random.default_rng(i).choice(parts, 8)) for i in range(5000)]
    ids, counts = Encoder(path).encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == [encode(text)[:-1] for text in texts]


def plain_best_fit(lengths, capacity):
    gaps, used = [], 0
    for length in sorted(lengths, reverse=True):
        k = bisect.bisect_left(gaps, length)
        gap = gaps.pop(k) if k < len(gaps) else capacity
        used += gap == capacity
        if gap > length:
            bisect.insort(gaps, gap - length)
    return used


def test_best_fit_of_runs_equals_single_documents():
    lengths = np.random.default_rng(3).integers(1, 101, 5000)
    layout = best_fit(dict(Counter(lengths.tolist())), 100)
    used = {first + k for _, a, b, first, each, _ in layout for k in range((b - a) // each + 1)}
    assert len(used) == plain_best_fit(lengths.tolist(), 100)


def test_near_duplicates_link_up_to_three_bits(spark, docs):
    base = prose(7, 400).split()
    near = [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in range(0, 400, 7)]
    table = docs.select("doc_id", "text").union(spark.createDataFrame([(1000 + i, t) for i, t in enumerate(near)], "doc_id long, text string"))
    rows = table.collect()
    prints = np.array([fingerprint(r.text) for r in rows], np.uint64)
    close = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3
    assert (close.sum() > (prints[:, None] == prints[None, :]).sum())  # some differ and still link
    label = np.array([2**60 if r.doc_id is None else r.doc_id for r in rows])
    while True:
        least = np.array([label[c].min() for c in close])
        if (least == label).all():
            break
        label = least
    got = near_duplicates(table).collect()
    want = Counter((r.doc_id, None if c == 2**60 else int(c)) for r, c in zip(rows, label))
    assert Counter((r.doc_id, r.component_id) for r in got) == want
    kept = [r.doc_id for r in without_near_duplicates(table).collect()]
    assert sorted(i for i in kept if i is not None) == sorted({int(c) for c in label if c != 2**60})


def test_quality_counts_boilerplate_but_not_copies(spark):
    menu = "Home and other pages of this site"
    rows = [(i, f"{menu} \n{prose(i)}", "a") for i in range(30)] + [(100, f"{menu}\n{menu.upper()}\n{prose(5, 2)}", "a")]
    rows += [(200 + i, prose(77) + "\n" + prose(78), "a") for i in range(30)] + [(300, None, None), (301, "", "a")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r for r in judged_documents(table, max_documents=10).collect()}
    assert len(got) == len(rows)
    assert all(got[i].kept and got[i].own_words == 60 for i in range(30))
    assert not got[100].kept and not got[100].base_failed  # little but the menu
    assert all(got[200 + i].kept and got[200 + i].own_words == 120 for i in range(30))
    assert got[300].base_failed and got[301].base_failed
    clean = {r.doc_id: r.text for r in clean_documents(table, max_documents=10).collect()}
    assert clean[3] == prose(3) and clean[200] == rows[31][1] and 100 not in clean


def test_quality_tells_shared_passages_from_near_copies(spark):
    random = np.random.default_rng(8)
    many = np.array([f"w{i}" for i in range(3000)])
    passage = " ".join(random.choice(many, 180))
    pages = [(i, f"{passage}\n{' '.join(random.choice(many, 20))}", "pages") for i in range(200)]
    lines = random.choice(many, (10, 20))
    copies = []
    for i in range(1000):
        changed = lines.copy()
        changed[random.integers(0, 10, 4), random.integers(0, 20, 4)] = random.choice(many, 4)
        copies.append((1000 + i, "\n".join(map(" ".join, changed)), "copies"))
    got = judged_documents(spark.createDataFrame(pages + copies, "doc_id long, text string, source string")).collect()
    assert not any(r.kept for r in got if r.doc_id < 1000)
    assert all(r.kept and r.own_words == 200 for r in got if r.doc_id >= 1000)


def test_quality_measures_equal_a_plain_count(docs):
    def plain(text):
        words = re.findall(r"[^ \t-\r]+", text or "")
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        return len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated), failed

    odd = [(900, "a b c d e f a b c d e g\nx\n x\nx", *[None] * 5), (901, "#$ <b> | é\u00a0é", *[None] * 5)]
    table = docs.union(docs.sparkSession.createDataFrame(odd, docs.schema))
    want = Counter((r.doc_id, *plain(r.text)) for r in table.collect())
    columns = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert Counter(tuple(r) for r in judged_documents(table).select(*columns).collect()) == want


def test_mixture_meets_its_targets(docs):
    everything = mixed_documents(with_topic(docs.withColumn("topic", F.lit("own")), topic_words(docs, letters=5)))
    assert everything.filter("topic = 'own'").count() == docs.count()
    assert everything.filter("mix_probability between 0 and 1").count() == docs.count()
    # The odd rows have languages and sources that occur together only, whose targets contradict each other.
    mixed = mixed_documents(docs.filter("doc_id < 40").withColumn("mix_topic", F.lit(0)), exponents={"source": 0.5, "lang": 0.8}).toPandas()
    weight = mixed.mix_tokens * mixed.mix_factor
    for column, exponent in (("source", 0.5), ("lang", 0.8)):
        now = mixed.groupby(column, dropna=False).mix_tokens.sum() ** exponent
        got = weight.groupby(mixed[column], dropna=False).sum()
        assert np.allclose(got / got.sum(), now / now.sum(), atol=2e-3)


def test_odd_rows_do_not_lower_the_rate_of_the_mixture(spark):
    rows = [(i, prose(i), ("en", "de")[i % 5 == 0], f"s{i % 7 % 3}", i % 4) for i in range(400)]
    odd = [(1000, prose(1), "en", None, 1), (1001, prose(2), None, "s1", 2)]
    mixed = mixed_documents(spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, source string, topic int"), topic="topic").toPandas()
    assert np.isclose((mixed.mix_tokens * mixed.mix_probability).sum(), 0.7 * mixed.mix_tokens.sum(), rtol=1e-3)
    assert mixed.mix_probability[mixed.doc_id < 1000].min() > 0.5
    assert np.allclose(mixed.mix_probability[mixed.doc_id >= 1000], 1)
    # Each source's expected tokens are tempered alike, apart from the one taken whole.
    got = (mixed.mix_tokens * mixed.mix_probability).groupby(mixed.source).sum()
    now = mixed.groupby("source").mix_tokens.sum() ** 0.9
    assert np.allclose(got / got.sum(), now / now.sum(), atol=1e-3)


def test_mixture_counts_whole_words(spark):
    texts = {1: "if x:\n        return    y\n", 2: "a\tb\tc", 3: "今日は good", 4: None, 5: "  "}
    table = spark.createDataFrame([(i, t, "en", "s") for i, t in texts.items()], "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r.mix_tokens for r in mixed_documents(table.withColumn("mix_topic", F.lit(0))).collect()}
    assert got == {1: 5, 2: 4, 3: 5, 4: 1, 5: 1}
    rows = [(1, "Transporter transporters transporters", "en"), (2, "transport, transport transport; transporters transporters", "en"), (3, "transporting", "en"), (4, None, "en")]
    topics = with_topic(spark.createDataFrame(rows, "doc_id long, text string, lang string"), {"en": ["transport", "transporters"]})
    assert {r.doc_id: r.mix_topic for r in topics.collect()} == {1: 2, 2: 1, 3: 0, 4: 0}


def test_hilbert_curve_visits_neighbours_and_shards_are_even(docs):
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij")).reshape(3, -1)
    place = hilbert_distance(grid, 3)
    assert (np.abs(np.diff(grid[:, np.argsort(place)], axis=1)).sum(axis=0) == 1).all()
    clashing = docs.withColumns({name: F.lit(name) for name in ("total", "slot", "_n", "row", "curve", "topic")})
    got = hilbert_shards(clashing, ["source", "lang", "doc_id"], shards=7).toPandas()
    assert set(got.total) == {"total"} and set(got._n) == {"_n"} and set(got.row) == {"row"} and "position" in got
    sizes = got.groupby("shard").slot.agg(["count", "min", "max"])
    assert len(got) == docs.count() and sizes["count"].max() - sizes["count"].min() <= 1
    assert (sizes["min"] == 0).all() and (sizes["max"] == sizes["count"] - 1).all()


def test_captures_survive_payloads_that_look_like_records(spark, scratch_dir):
    # Made-up pages whose text holds record separators.
    rows = [(1, "http://a", "x\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\ny"), (2, None, "\r\n\r\n\r\n"), (3, "b\r\nc", None), (4, "d", "end\r\n"), (5, "e", "end\r\n"), (6, "f", "é\0")]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), scratch_dir + "/warc", datetime(2024, 2, 29, 1, 2, 3))
    records = read_archives(spark, scratch_dir + "/warc").collect()
    assert {r.headers["warc-date"] for r in records} == {"2024-02-29T01:02:03Z"} and all("content-type" in r.headers for r in records)
    assert {r.record_type for r in records if "warc-profile" in r.headers} == {"revisit"}
    got = {r.record_id: r for r in captures(read_archives(spark, scratch_dir + "/warc")).collect()}
    assert len(got) == 6 and all(len(r.requests) == 1 and len(r.metadata) == 1 for r in got.values())
    for page, _, html in rows:
        response = got[f"<urn:response:{page}>"].response
        if page == 5:
            assert response.record_type == "revisit" and response.refers_to == "<urn:response:4>"
        else:
            assert bytes(response.payload).decode() == (html or "")


def test_main_text_follows_the_host(spark):
    article = "<div class='text'><h1>T</h1><p>one <b>t</b>wo &amp; three<p>four</div>"
    page = "<html><head><title>no</title></head><body><nav>no</nav>{}<div class='comments'>no</div><div class='more'>{}</div><form>no</form><footer>no</footer>"
    rows = [(i, "http://h.example/x", page.format(article, "short")) for i in range(5)] + [(9, "http://h.example/y", page.format(article, "long teaser " * 9)), (10, None, None), (11, "z", "plain &lt;text")]
    got = {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {**dict.fromkeys([0, 1, 2, 3, 4, 9], "T one two & three four"), 10: "", 11: "plain <text"}
    assert Page("<p>a<br>b<div").text(None) == "a b"


def test_main_text_has_the_whole_article(spark):
    long = "<p>" + "long body " * 30
    pages = {
        "a": f"<article><h1>Head</h1><p>lead</p><div class=entry-content>{long}</div></article><div class=more>no</div>",
        "b": f"<div class=story><h1>Head</h1><div class=intro><p>lead</div><div class=rest>{long}</div></div><div class=more><h3><a>no</a></h3><p>no</div>",
    }
    rows = [(i, f"http://{host}.example/{i}", html) for host, html in pages.items() for i in range(3)]
    got = {r.text for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {"Head lead " + ("long body " * 30).strip()}


def test_article_keeps_what_only_sounds_like_page_furniture():
    kept = "<h2 id=how-to-share-files>A</h2><section id=related-work><p>B</section><p id=reply>C<div class=social-history><p>D</div>"
    dropped = "<div class='x related-posts'>no</div><div id=comments>no</div><ul class=shareButtons><li>no</ul><div role=navigation>no</div>"
    assert Page(f"<article>{kept}{dropped}</article>").text(None) == "A B C D"


def test_blocks_that_a_host_repeats_are_left_out(spark):
    # Made-up blocks of common publishing systems; each page has its own article and links.
    def page(i):
        links = "".join(f"<li><a href=/{k}>{prose(1000 + 9 * i + k, 4)}</a>" for k in range(5))
        return (
            f"<div id=mw-navigation><ul>{links}</ul></div><div id=cookie-law-info-bar><span>We keep crumbs. Fine?</span></div><div class=post-{i}>"
            f"<p>{prose(i)}</p><div class='sharedaddy sd-sharing-enabled'><h3>Share this:</h3><ul><li>Print<li>Mail</ul></div><div class=quote><p>{prose(500 + i, 9)}</p></div>"
            f"<div id=jp-relatedposts class=jp-relatedposts><h3>Related</h3>{links}</div><table class=navbox><tr><td>{links}</table>"
            f"<ol class=wp-block-latest-comments>{links}</ol></div>"
        )

    rows = [(i, f"http://wiki.example/{i}", page(i)) for i in range(8)]
    # The same article at many addresses is no furniture.
    rows += [(100 + i, f"http://same.example/{i}", f"<div class=post><div class=lead><p>{prose(1)}</p></div><p>{prose(2)}</p></div><div class=x>{prose(i, 5)}</div>") for i in range(8)]
    got = {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i] == f"{prose(i)} {prose(500 + i, 9)}" for i in range(8))
    assert all(got[100 + i].startswith(f"{prose(1)} {prose(2)}") for i in range(8))


@pytest.mark.parametrize("part", ["<div>", "<div>x", "<b>", "<ul><li>x", "<b><p>x", "<div></p>x", "<a><i>x"])
def test_deep_pages_take_time_in_proportion(part):
    start = time.process_time()
    ballot(part * 100_000)
    assert Page(part * 100_000 + "end").text(None).endswith("end")
    assert time.process_time() - start < 30


def test_nearest_neighbours_against_brute_force(spark):
    random = np.random.default_rng(5)
    vectors = random.normal(size=(900, 24)).round(3)
    vectors[100:400] = vectors[100]  # copies tie
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 24), (2002, [float("nan")] * 24), (2003, [1.0]), (2004, [None] * 24)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = nearest_neighbours(table, table.filter("vec_id % 20 = 0"), k=20).toPandas()
    exact, hits = vectors.astype(np.float32).astype(np.float64), 0
    for query, found in got.groupby("query_id"):
        score = exact @ exact[query]
        best = [i for i in np.lexsort((np.arange(900), -score.round(9))) if i != query][:20]
        found = found.sort_values("rank")
        assert found["rank"].tolist() == list(range(1, 21))
        assert np.allclose(found.score, score[found.vec_id])
        hits += len(set(best) & set(found.vec_id))
    assert got.query_id.nunique() == 45 and hits >= 0.9 * 45 * 20
