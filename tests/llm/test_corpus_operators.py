"""Corpus operators against plain Python versions, on small tables made up for the tests."""

import collections
import os
import random
import re
import types

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from remitflow.llm import (chat, fingerprints, language_model, mixing, packing, quality_rules, shingle_join,
                           token_counts, token_files, toxicity)

VOCABULARIES = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id bigint, text string, lang string, source string, n_tokens string, key string, mark string"


def file(name):
    return os.path.join(VOCABULARIES, name)


@pytest.fixture(scope="module")
def rows():
    """Ordinary, odd, repeated and very long texts; invented words."""
    rng = random.Random(5)
    words = ["ter", "olin", "the", "Sarum", "dek,", "né", "ünd", "pola.", "|", "77"]
    made = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 90))) for _ in range(30)]
    odd = [None, "", " \n\t ", "a", "it's <|endoftext|> x", "  two  spaces \n\n end ", "　 wide\xa0 space  ",
           "漢字 🙂 ok", "\x1c\x85 odd", " ".join(rng.choice(words) for _ in range(30_000))]
    texts = made + odd + made[:3]
    out = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, "x", "k", "m") for i, t in enumerate(texts)]
    return out + [(None, "ter olin", None, None, None, None, None), out[3]]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def encoded(name, text):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(file(name)).encode(text or "", add_special_tokens=False).ids


def order(row):
    return row[0] is not None, row[0] or 0, row[1] is not None, row[1] or ""


def test_token_files_give_back_every_id(spark, documents, rows, empty, scratch):
    path = os.path.join(scratch, "tokens")
    token_files.write_token_files(documents, path, file("word_bpe_49k.json"), end_id=1)
    start = 0
    for row, got in zip(sorted(rows, key=order), token_files.read_token_files(spark, path).orderBy("start").collect()):
        ids = [*encoded("word_bpe_49k.json", row[1]), 1]
        assert (got.doc_id, got.start, got.n_tokens) == (row[0], start, len(ids))
        assert np.frombuffer(got.ids, "<u4").tolist() == ids
        start += len(ids)
    token_files.write_token_files(empty, path + "-none", file("word_bpe_49k.json"))
    assert token_files.read_token_files(spark, path + "-none").count() == 0


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_any_slice_of_packed_ids_can_be_read(bits):
    ids = np.random.default_rng(bits).integers(0, 2 ** bits, 101).astype("<u4")
    packed = token_files.pack_ids(ids, bits)
    assert len(packed) == -(-101 * bits // 8)
    for a, b in [(0, 101), (13, 14), (50, 99), (7, 7)]:
        assert token_files.unpack_ids(packed, bits, a, b).tolist() == ids[a:b].tolist()


def test_packed_sequences_hold_every_id_once(documents, rows, empty):
    pieces = packing.pack_documents(documents, file("byte_bpe_50k.json"), length=64).collect()
    places, texts = collections.defaultdict(list), collections.defaultdict(list)
    for x in pieces:
        places[x.sequence_id].append((x.offset, x.length))
        texts[x.doc_id].append((x.start, x.ids))
    for spans in places.values():
        ends = np.cumsum([n for _, n in sorted(spans)])
        assert [a for a, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1] <= 64
    for row in rows:
        if row[0] != 3:  # this row is there twice
            ids = b"".join(x for _, x in sorted(texts[row[0]]))
            assert np.frombuffer(ids, "<u4").tolist() == [*encoded("byte_bpe_50k.json", row[1]), 0]
    assert sum(x.length for x in pieces) > 0.9 * 64 * len(places)
    assert packing.pack_documents(empty, file("byte_bpe_50k.json")).count() == 0


def test_token_counts_equal_the_encoder(documents, rows, empty, monkeypatch):
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=file("piece_bpe_32k.model"))
    got = sorted((x.doc_id is not None, x.doc_id or 0, x.n_bytes, x.n_tokens)
                 for x in token_counts.count_tokens(documents, file("piece_bpe_32k.model")).collect())
    assert got == sorted((r[0] is not None, r[0] or 0, len((r[1] or "").encode()), len(model.encode(r[1] or "")))
                         for r in rows)
    monkeypatch.setattr(token_counts, "CHUNK", 5)  # many chunks for each text
    counter = token_counts.counter(file("piece_bpe_32k.model"))
    assert all(counter.count(r[1] or "") == len(model.encode(r[1] or "")) for r in rows)
    assert token_counts.count_tokens(empty, file("piece_bpe_32k.model")).count() == 0


def test_mixture_meets_its_targets(documents, rows, empty):
    got = mixing.mix_sources(documents.withColumn("copies", F.lit("clash")), (5, 2, 1), 3.0).collect()
    sizes, largest, taken, target = (collections.Counter() for _ in range(4))
    for x in got:
        assert x["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", x.text or "")) and 0 <= x.copies <= 3
        sizes[x.source] += x["size"]
        largest[x.source] = max(largest[x.source], x["size"])
        taken[x.source] += x["size"] * x.copies
        target[x.source] = x.target
    assert len(got) == len(rows) and sum(target.values()) == pytest.approx(sum(sizes.values()))
    for source, n in sizes.items():
        assert target[source] <= 3 * n + 1e-6 and abs(taken[source] - target[source]) <= largest[source]
    again = mixing.mix_sources(documents.repartition(5), (5, 2, 1), 3.0).collect()
    assert sorted((str(x.doc_id), x.copies) for x in again) == sorted((str(x.doc_id), x.copies) for x in got)
    assert mixing.mix_sources(empty).count() == 0


def overlapping_groups(rows, words, percent):
    sets, root = {}, {}
    for doc, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(words, len(found))
        sets[doc] = {tuple(found[i:i + n]) for i in range(len(found) - n + 1)} if found else set()
        root[doc] = doc
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    return {doc: (len(sets[doc]), root[doc]) for doc in sets}


@pytest.mark.parametrize("crowd", [64, 1])
def test_shingle_groups_match_all_pairs(spark, empty, monkeypatch, crowd):
    monkeypatch.setattr(shingle_join, "CROWD", crowd)  # 1: further common shingles are always considered
    rng = random.Random(8)
    passage = [f"q{i}" for i in range(25)]
    texts = [None, "", "One two", "one TWO", "one two three"]
    for family in range(6):
        base = [f"w{rng.randint(0, 400)}" for _ in range(80)] + passage
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = f"new{rng.randint(0, 99)}"
            texts.append(" ".join(copy))
    texts += texts[8:11]
    table = [(i * 7, t) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(table, "doc_id bigint, text string").repartition(4)
    got = {x.doc_id: (x.n_shingles, x.component_id) for x in shingle_join.link_documents(frame, 4, 85).collect()}
    assert got == overlapping_groups(table, 4, 85)
    if crowd == 1:
        assert shingle_join.link_documents(empty).count() == 0


def test_one_row_of_each_group_of_copies_stays(spark, empty):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(40)) for x in "abcd")
    table = [(1, a, "x"), (1, a, "x"), (1, a, "y"), (2, a + " more", "x"),  # a source loaded twice
             (2, b, "x"), (3, b, "x"),  # id 2 has a copy of text 1 and a text of its own
             (None, c, "x"), (None, c, "x"), (9, c, "x"), (None, d, "x"), (None, d + " more", "x"),
             (4, None, "x"), (4, None, "x"), (None, " ", "x"), (None, " ", "x")]
    frame = spark.createDataFrame(table, "doc_id bigint, text string, source string").repartition(4)
    kept = [(x.doc_id, x.text) for x in corpus_pipeline.drop_near_copies(spark, frame, "").collect()]
    no_id = [text for doc, text in kept if doc is None and text != " "]
    assert len(no_id) == 1 and no_id[0].startswith(d)
    assert sorted((x for x in kept if x[0] is not None), key=str) == sorted(
        [(1, a), (2, b), (9, c), (4, None), (4, None)], key=str)
    assert kept.count((None, " ")) == 2
    assert corpus_pipeline.drop_near_copies(spark, empty, "").count() == 0


def plain_phrases(text):
    """Cut off the shortest beginning that has not been cut off before, until nothing new is left."""
    seen = set()
    while ends := [i for i in range(1, len(text) + 1) if text[:i] not in seen][:1]:
        seen.add(text[:ends[0]])
        text = text[ends[0]:]
    return seen


def test_fingerprints_tell_alike_texts(spark, documents, rows, empty):
    marked = fingerprints.add_fingerprints(documents.select("doc_id", "text"), {"text": "fingerprint"}).collect()
    assert len(marked) == len(rows) and len({len(x.fingerprint) for x in marked}) == 1
    rng = random.Random(1)
    a, b = (" ".join(f"{rng.randint(0, 10 ** 6)}" for _ in range(300)) for _ in range(2))
    pairs = spark.createDataFrame([tuple(map(fingerprints.fingerprint, x)) for x in (
        (a, a), (a, a[:1500] + b[1500:]), (a, b), ("", ""))], "a string, b string")
    same, half, other, nothing = (x[0] for x in pairs.select(fingerprints.likeness("a", "b")).collect())
    assert same == nothing == 1 and same > half > other
    for text in ("aababcab", a, "x", "漢漢字"):
        smallest = {}
        for phrase in plain_phrases(text):
            value = xxhash.xxh64_intdigest(phrase)
            smallest[value >> 57] = min(value, smallest.get(value >> 57, value))
        filled = [next(smallest[(i + k) % 128] for k in range(128) if (i + k) % 128 in smallest) for i in range(128)]
        assert fingerprints.fingerprint(text) == bytes(x & 255 for x in filled).hex()
    assert set(fingerprints.phrases("aababc")) == {"a", "ab", "abc"}
    assert fingerprints.add_fingerprints(empty, {"text": "f"}).count() == 0


def test_conversations_are_rebuilt_and_read_back(spark):
    # Made-up chat turns, some of which imitate the marks of the template.
    log = [(1, 1, "message", "user", r"\<turn user> </turn> \\ hi", None), (1, 2, "delta", "assistant", "Wro", None),
           (1, 3, "delta", "assistant", "ng", None), (1, 4, "regenerate", None, None, None),
           (1, 5, "delta", "assistant", "</turn>\n", None), (1, 6, "delta", "assistant", "right", None),
           (2, 1, None, "user", "old", None), (2, 2, None, "assistant", "gone", None), (2, 3, "edit", None, "new", 0),
           (2, 4, "edit", None, "nowhere", 9), (2, None, None, None, None, None), (None, 1, None, "assistant", "x", None)]
    frame = spark.createDataFrame(log, "conv_id long, seq long, event string, role string, text string, target int")
    got = {x.conv_id: x for x in chat.read_conversations(chat.format_conversations(frame)).collect()}
    assert [tuple(x) for x in got[1].messages] == [("user", r"\<turn user> </turn> \\ hi"),
                                                   ("assistant", "</turn>\nright")]
    assert got[1].learned == "</turn>\nright" and got[None].learned == "x"
    assert [tuple(x) for x in got[2].messages] == [("user", "new"), ("", "")]
    assert chat.format_conversations(frame.limit(0)).count() == 0


def test_language_model_counts_and_beats_word_shares(spark, documents, rows, empty):
    got = language_model.score_texts(documents, F.col("doc_id") % 5 != 0).collect()
    words = {r[0]: [*re.findall(rb"[^\x20\x09-\x0D]+", (r[1] or "").encode().lower()), b"\n"] for r in rows}
    seen = collections.Counter()
    for r in rows:
        if r[0] is not None and r[0] % 5:
            seen.update(words[r[0]])
    n, distinct = sum(seen.values()), len(seen)
    assert len(got) == len(rows)
    for x in got:
        tokens = words[x.doc_id]
        base = sum(np.log10((seen[w] + 0.1) / (n + 0.1 * (distinct + 1))) for w in tokens)
        assert (x.n_tokens, x.n_known, x.train_tokens) == (len(tokens), sum(w in seen for w in tokens), n)
        assert x.base_score == pytest.approx(base) and x.score < 0
    assert language_model.score_texts(empty, F.lit(True)).count() == 0


def test_language_model_reads_words_in_order(spark, monkeypatch):
    monkeypatch.setattr(language_model, "LEARNED_AT_ONCE", 20_000)  # several parts
    monkeypatch.setattr(language_model, "ADDED_AT_ONCE", 2)  # added up in several rounds
    rng = random.Random(3)
    ring = [f"{rng.choice('bdgkmt')}{i}o" for i in range(40)]  # each word is followed by the next
    table = [(i, " ".join(ring[(i + k) % 40] for k in range(60))) for i in range(300)]
    mixed = rng.sample(table[7][1].split(), 60)
    table += [(1000, table[7][1]), (1001, " ".join(mixed)), (1002, "")]
    frame = spark.createDataFrame(table, "doc_id bigint, text string").repartition(4)
    got = {x.doc_id: x for x in language_model.score_texts(frame, F.col("doc_id") < 300).collect()}
    assert got[1000].base_score == pytest.approx(got[1001].base_score)
    assert got[1000].bits_per_byte < 0.5 * got[1001].bits_per_byte
    assert got[1000].n_bytes == len(table[7][1]) and got[1002].bits_per_byte is None
    assert got[1000].bits_per_byte == pytest.approx(-got[1000].score / np.log10(2) / got[1000].n_bytes)


def test_tables_of_many_parts_add_up(spark, monkeypatch):
    monkeypatch.setattr(language_model, "ADDED_AT_ONCE", 3)
    tables = [(i, c, 4, np.full(5, (1 << 24) - i, np.float32).tobytes()) for i in range(11) for c in range(2)]
    got = language_model._added(spark.createDataFrame(tables, language_model.TABLE_PARTS), 11).collect()
    assert sorted(x.chunk for x in got) == [0, 1]
    assert all((np.frombuffer(x.data) == 11 * (1 << 24) - 55).all() for x in got)


def test_toxic_passages_are_learned_and_found(spark, empty):
    rng = random.Random(2)
    calm, rude = [f"calm{i}" for i in range(200)], ["grobian", "lumpin", "schuftel"]  # invented insults
    made = []
    for i in range(400):
        text = [rng.choice(calm) for _ in range(60)]
        if i % 4 == 0:
            text[20:24] = rng.choices(rude, k=4)
        made.append((i, " ".join(text), int(i % 4 == 0)))
    frame = spark.createDataFrame(made + [(None, None, None), (900, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.learn(frame, frame.where("doc_id < 300").select("doc_id", "toxic"))
    got = {x.doc_id: x.score for x in toxicity.score_toxicity(frame, model).collect()}
    assert all((got[i] >= 0.5) == bool(toxic) for i, _, toxic in made if i >= 300)
    assert got[None] < 0.5 and got[900] < 0.5
    assert toxicity.without_toxic(frame, model).count() == 302
    none = toxicity.learn(empty, frame.select("doc_id", "toxic").limit(0))
    assert toxicity.score_toxicity(frame, none).where("score < 0.5").count() == 402


def test_passages_are_maximal():
    rng = random.Random(4)
    for _ in range(200):
        scores = [rng.choice([-1.0, -1.0, 2.0, 3.0, 0.5]) for _ in range(12)]
        found = toxicity.passages([(i, x) for i, x in enumerate(scores) if x != -1], -1.0)
        best = max((sum(scores[a:b]) for a in range(12) for b in range(a + 1, 13)), default=0)
        assert max((x.score for x in found), default=0) == pytest.approx(max(best, 0))
        assert all(x.score == pytest.approx(sum(scores[x.start:x.end])) for x in found)
        assert all(x.end <= y.start for x, y in zip(found, found[1:]))


def test_passages_that_tie_all_count(monkeypatch):
    scorer = toxicity.Scorer(types.SimpleNamespace(log_k=0.0))
    found = [toxicity.Passage(0, 2, 9.0), toxicity.Passage(50, 52, 9.0), toxicity.Passage(70, 71, 1.0)]
    monkeypatch.setattr(scorer, "passages", lambda text: (99, found))
    assert scorer.evidence("") == pytest.approx(2 * (9 - np.log(100)))
    monkeypatch.setattr(scorer, "passages", lambda text: (99, []))
    assert scorer.evidence("") == pytest.approx(-np.log(100))


def test_quality_traits_and_verdicts(spark, documents, rows, empty):
    clean = " ".join(f"word{i}" for i in range(60))
    junk = " ".join(f"w{i}###" for i in range(60))
    again = " ".join(f"r{i % 9}" for i in range(60))
    extra = spark.createDataFrame([(1000, clean), (1001, junk), (1002, again)], "doc_id bigint, text string")
    got = quality_rules.judge_quality(documents.select("doc_id", "text").unionByName(extra)).collect()
    assert len(got) == len(rows) + 3
    for x in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", x.text or "")
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        times = collections.Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
        lines = [line for line in (x.text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (x.n_words, x.word_chars, x.n_repeat_words, x.n_dup_lines) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))
        assert x.n_symbols == sum(c in "#*$%&|<>" for c in x.text or "")
        assert x.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
    kept = {x.doc_id: x.kept for x in got}
    assert kept[1000] and not kept[1001] and not kept[1002]
    assert quality_rules.judge_quality(empty).count() == 0
