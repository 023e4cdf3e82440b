"""Main texts, collocations and repeated phrases against plain Python versions, on texts made up for the tests."""

import collections
import hashlib
import random
import re

import numpy as np
import pytest

from remitflow.llm import collocations, main_text, repeats

PAGE = """<!DOCTYPE html><html><head><title>Not text</title><style>p{{x:"</p>"}}</style></head><body class="no-sidebar">
<header><h2>Site name</h2></header><nav><ul><li><a href="/a">Start</a><li><a href="/b">News &amp; more</a></ul></nav>
<div class="cookie-notice">We use cookies on this site, do you agree?</div>{}<aside>Read also: {}</aside>
<form><input name=q><button>Search</button></form>
<section id="comments"><article class="comment"><p>First! {}</p></article></section>
<footer>&copy; 2020 the site of everything, all rights reserved</footer></body></html>"""


def texts_of(spark, rows, **options):
    frame = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    return {r.page_id: r.text for r in main_text.extract_main_text(frame, **options).collect()}


def test_declared_articles_are_kept_whole(spark):
    shared = "This long passage is quoted word by word on every single page of the site."
    rows = [(i, f"http://a.example/{i}", PAGE.format(
        f'<article class="post"><header><h1>Title {i}</h1></header><p>Some <b>bo</b>ld   text<br>a &lt; b'
        f'<script>var x = "<p>no</p>";</script><p>{shared}</p></article>', i, i), "x") for i in range(12)]
    got = texts_of(spark, rows + [(99, "http://alone.example/", rows[0][2], "x")])
    assert got == {i: f"Title {i % 99} Some bold text a < b {shared}" for i in [*range(12), 99]}


def test_frames_are_found_where_nothing_is_declared(spark):
    frame = "Welcome to the site of everything that you never wanted to know"
    rows = [(i, f"http://b.example/{i}",
             f"<div>{frame}</div><div><p>{i} own words, {i * 7}</p></div><p>{frame}", None)
            for i in range(6)]
    got = texts_of(spark, rows)
    assert got == {i: f"{i} own words, {i * 7}" for i in range(6)}


def test_frames_are_found_across_the_groups_of_a_large_host(spark, monkeypatch):
    frame = "Welcome to the site of everything that you never wanted to know"
    shared = "Only two of all the pages of this site hold this one sentence"
    rows = [(i, f"http://b.example/{i}", f"<div>{frame}</div><p>{i} own words</p><p>{shared if i < 2 else i}", None)
            for i in range(12)]
    rows += [(i, f"http://c.example/{i}", f"<div>{frame}</div><p>{i} own words</p>", None) for i in range(20, 22)]
    rows += [(30, "http://b.example/30", f"<div>{shared}</div><article>Declared</article>", None)]
    whole = texts_of(spark, rows)
    assert whole[0] == "0 own words" and whole[5] == "5 own words 5" and whole[20] == f"{frame} 20 own words"
    monkeypatch.setattr(main_text, "GROUP_BYTES", 100)  # about one page in each group
    assert texts_of(spark, rows) == whole


def test_odd_pages(spark):
    rows = [(1, None, None, None), (2, "x", "", None), (None, "http://c", "no markup at all", None),
            (3, "http://c", "<p>unclosed <b>tags &amp", None), (3, "http://c", "<p>unclosed <b>tags &amp", None),
            (4, "http://d", "<article>" + "word " * 50_000 + "<!-- never closed", None),
            (5, "http://e", "<article>&lt;b&gt; is a tag</article>", None)]
    frame = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    got = collections.Counter((r.page_id, r.text, r.n_chars) for r in main_text.extract_main_text(frame).collect())
    texts = [(1, ""), (2, ""), (None, "no markup at all"), (3, "unclosed tags &"), (3, "unclosed tags &"),
             (4, " ".join(["word"] * 50_000)), (5, "<b> is a tag")]
    assert got == collections.Counter((i, t, len(t)) for i, t in texts)
    assert main_text.extract_main_text(frame.limit(0)).count() == 0


def plain_collocations(rows, least, max_words, top, percent):
    found, sizes = collections.defaultdict(collections.Counter), collections.Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for i in range(len(words)):
                for k in range(1, min(max_words, len(words) - i) + 1):
                    found[lang][tuple(words[i:i + k])] += 1
    out = []
    for lang, times in found.items():
        candidates = {p: a for p, a in times.items() if len(p) > 1 and a >= least}
        covered = {p[i:i + k] for p, a in candidates.items() for k in range(2, len(p))
                   for i in range(len(p) - k + 1) if 100 * a >= percent * candidates[p[i:i + k]]}
        ranked = []
        for phrase, a in candidates.items():
            if phrase not in covered:
                score, cut = min((10**6 * a * a // (times[phrase[:k]] * times[phrase[k:]]), k)
                                 for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), times[phrase[:cut]], times[phrase[cut:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, sizes[lang], -s)
                for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


@pytest.mark.parametrize("least, max_words, top, percent", [(3, 3, 25, 50), (2, 2, 10_000, 50), (2, 5, 10_000, 80)])
def test_collocations_equal_a_plain_count(spark, least, max_words, top, percent):
    rng = random.Random(3)
    words = ["The", "the", "of", "olin", "sar um", "né", "ünd;", "pola.", "A\tb", "x,y", "\x0b", "漢字", "|"]
    rows = [(" ".join(rng.choice(words) for _ in range(rng.randint(0, 120))), rng.choice(["en", "de", None]))
            for _ in range(60)]
    rows += [(None, "en"), ("", "fr"), (" .,; ", "fr"), rows[0], rows[0], ("na " * 4_000, "en")]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, phrase string, n int")
    got = collocations.mine_collocations(frame, least, max_words, top, percent).collect()
    assert sorted(map(tuple, got)) == plain_collocations(rows, least, max_words, top, percent)


def test_no_texts_give_no_collocations(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_large_parts_are_split_and_rare_ones_abandoned():
    rng = np.random.default_rng(2)
    keys = rng.zipf(1.4, (30_000, 3)).clip(0, 400)
    keys[keys[:, 1] == 7, 1:] = 0
    times = rng.integers(1, 4, len(keys))
    got = {tuple(keys[row, :words].tolist()): size
           for row, words, size in collocations.frequent_starts(keys, times, 12)}
    plain = collections.Counter()
    for key, size in zip(keys.tolist(), times.tolist()):
        for k in range(1, 4):
            if all(key[:k]):
                plain[tuple(key[:k])] += size
    assert got == {p: n for p, n in plain.items() if n >= 12}


def plain_runs(words, least_words, least_times):
    found = set()
    for start in range(len(words)):
        for period in range(1, (len(words) - start) // 2 + 1):
            if start and words[start - 1] == words[start - 1 + period]:
                continue
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least_words, least_times * period) and not any(
                    words[start:end - q] == words[start + q:end] for q in range(1, period)):
                found.add((start, end - start, period))
    return sorted(found)


def invented_repeats(count):
    rng = random.Random(8)
    for _ in range(count):
        words = [rng.choice("abc"[:rng.randint(1, 3)]) for _ in range(rng.randint(0, 40))]
        if len(words) > 8 and rng.random() < 0.7:
            start, period = rng.randrange(len(words)), rng.randint(1, 6)
            for i in range(start + period, len(words)):
                words[i] = words[i - period]
        yield words


@pytest.mark.parametrize("least_words, least_times", [(6, 4), (2, 2), (9, 3)])
def test_runs_equal_those_of_a_full_search(least_words, least_times):
    for words in invented_repeats(700):
        numbers = np.array([ord(w) for w in words], np.int64)
        assert repeats.find_runs(numbers, least_words, least_times) == plain_runs(words, least_words, least_times)


def test_repeats_are_collapsed_and_summarized(spark):
    texts = [" ".join(x) for x in invented_repeats(150)]
    texts += [None, "", " \n\t", "to be " * 30_000, "x\xa0y " * 6, "Na na na na na na na", texts[0]]
    rows = [(i if i % 9 else None, t, "z") for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, runs string")
    got = collections.Counter(map(tuple, repeats.summarize_runs(repeats.collapse_repeats(frame)).collect()))
    expected = collections.Counter()
    for doc, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, 60_000, 2)] if len(words) == 60_000 else plain_runs(words, 6, 4)
        kept = [w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs)]
        best = min(runs, key=lambda x: (-x[1] / x[2], x[0], x[2]), default=None)
        digests = [hashlib.sha256(x.encode()).hexdigest()
                   for x in ("".join("%d,%d,%d\n" % r for r in runs), " ".join(kept))]
        expected[doc, len(runs), *(best or [None] * 3), best and 1000 * best[1] // best[2], *digests] += 1
    assert got == expected
    assert repeats.collapse_repeats(frame.limit(0)).count() == 0
