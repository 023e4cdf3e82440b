"""Token ids of unusual letters, caches bounded by bytes, and document columns that stages must not touch."""

import os
import random
import time

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from remitflow.llm import language_model, shingle_join, text_mixing, token_counts, tokens, toxicity

VOCABULARIES = os.environ["TOKENIZER_DIR"]


def invented_texts():
    rng = random.Random(4)
    letters = "abzABZİıßÉéñŁşŞΩωж漢🙂'’.,;!?-_0179#&  \t\n\xa0̇ǅﬁ"
    for _ in range(1500):
        yield "".join(rng.choice(letters) for _ in range(rng.randint(0, 40)))
    yield "İstanbul güzel İİ, İ! İstanbul."


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_of_unusual_letters_equal_the_library(name):
    path = os.path.join(VOCABULARIES, name)
    library, texts = Tokenizer.from_file(path), list(invented_texts())
    for text, ids in zip(texts, tokens.UnitEncoder(path).encode(texts)):
        assert np.frombuffer(ids, np.uint32).tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_caches_hold_a_bounded_number_of_bytes(monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 20_000)
    encoder = tokens.UnitEncoder(os.path.join(VOCABULARIES, "byte_bpe_50k.json"))
    encoder.encode([f"text {i} with\xa0odd space " + "x" * 500 for i in range(200)] + [f"word{i}" for i in range(500)])
    assert sum(len(unit) + len(ids) + tokens.UNIT_BYTES for unit, ids in encoder.items()) <= 20_000
    monkeypatch.setattr(token_counts, "CACHE_BYTES", 20_000)
    counter = token_counts.TokenCounter(os.path.join(VOCABULARIES, "piece_bpe_32k.model"))
    for i in range(500):
        counter.count(f"word{i} {'漢字' * 60}{i}")
    assert 0 < len(counter.units) < 150


def test_many_separate_passages_are_found_in_linear_time():
    def seconds(size):
        begun = time.process_time()
        assert len(toxicity.passages([(100 * i, 1.5) for i in range(size)], -0.3)) == size
        return time.process_time() - begun
    assert seconds(160_000) < 60 * max(seconds(16_000), 0.005)


def test_document_columns_pass_all_stages_unchanged(spark, tmp_path):
    rng = random.Random(6)
    words = [a + b for a in ("ter", "ol", "sa", "mi", "ka", "ve") for b in ("in", "a", "rum", "do", "", "ste")]
    rows = [(i, " ".join(rng.choice(words) + rng.choice(words) for _ in range(120)), f"s{i % 3}", f"q{i}", i, ["w"], "t", 7, "x")
            for i in range(40)]
    schema = ("doc_id bigint, text string, source string, quality string, size bigint, _words array<string>, "
              "target string, copies int, _row string")
    documents = spark.createDataFrame(rows, schema)
    labels = spark.createDataFrame([(i, 0) for i in range(40)], "doc_id bigint, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, documents, str(tmp_path))
        assert kept.columns == documents.columns, name
        got = {str(r) for r in kept.collect()}
        assert got and got <= {str(r) for r in documents.collect()}, name


def test_a_very_long_document_is_linked_to_its_near_copy(spark):
    rng = random.Random(9)
    words = [f"w{rng.randrange(40_000)}" for _ in range(100_000)]
    edited = [w if i % 500 else "changed" for i, w in enumerate(words)]
    rows = [(1, " ".join(words)), (2, " ".join(edited)), (3, " ".join(reversed(words)))]
    linked = shingle_join.link_documents(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r["doc_id"]: r["component_id"] for r in linked.collect()} == {1: 1, 2: 1, 3: 3}


def test_fine_sketches_never_rule_out_too_much():
    rng = np.random.default_rng(5)
    for size_a, size_b, shared in ((0, 0, 0), (3, 900, 2), (1_000, 1_100, 950), (5_000, 40_000, 10), (30_000, 33_000, 0)):
        both = np.unique(rng.integers(0, 1 << 63, size_a + size_b, np.uint64))
        a, b = both[:size_a], both[size_a - shared:]
        proven = shingle_join._proven_different(shingle_join._fine_sketch(a), shingle_join._fine_sketch(b))
        assert proven <= len(np.setxor1d(a, b))
    assert proven > 0.2 * (len(a) + len(b))  # long texts with nothing in common are told apart


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_met_again_are_encoded_once(monkeypatch, name):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 40_000)
    encoder, merged = tokens.UnitEncoder(os.path.join(VOCABULARIES, name)), []
    merge = encoder._merged
    encoder._merged = lambda word: merged.append(word) or merge(word)
    rare = ["".join(chr(97 + int(x)) for x in str(i)) for i in range(2000)]
    encoder.encode([f"x often\n \t\n {x}" for x in rare])
    assert len([x for x in merged if x in (b"often", b" often", "often", " often")]) == 1


def test_likely_successors_take_few_bits():
    texts = ["the cat sat on the mat", "the cat sat on the hat"] * 50 + ["", "  mat \n" * 9000]
    code = text_mixing.byte_code(text_mixing.pair_counts(texts))
    data = np.frombuffer(text_mixing.END + texts[0].encode(), np.uint8).astype(int)
    assert code.length[data[:-1] * 256 + data[1:]].mean() < 3  # one code for all takes more
    for before in code.length.reshape(256, 256):  # a whole prefix code for each byte before
        assert (0.5 ** before).sum() == 1 and before.max() < 32
    model = text_mixing.new_model(code)
    text_mixing.learn(model, texts, text_mixing.new_curve())
    ready = text_mixing.reader(model)
    bits = text_mixing.text_bits(ready, texts)
    assert bits[0] < 22 and bits.tolist() == [text_mixing.text_bits(ready, [x])[0] for x in texts]


def test_frequent_pairs_of_bytes_leave_fewer_bits_to_predict():
    texts = ["abcd xbyd abcd xbyd"] * 3000  # what follows b depends on the letter before it
    of_pair = text_mixing.frequent_pairs(text_mixing.pair_counts(texts))
    assert of_pair[ord("a") * 256 + ord("b")] != of_pair[ord("x") * 256 + ord("b")]
    assert of_pair[ord("d") * 256 + ord(" ")] == ord(" ")
    written = []
    for codes in (text_mixing.ONE_BEFORE, of_pair):
        counts = text_mixing.pair_counts(texts, codes)
        assert counts.sum() == 20 * len(texts)
        written.append((counts * text_mixing.byte_code(counts, codes).length).sum())
    assert written[1] < written[0]


def test_words_are_hashed_alike_wherever_they_stand(monkeypatch):
    monkeypatch.setattr(language_model, "HASHED_AT_ONCE", 50)
    texts = ["One two\x1fthree", "", " \n", "\u00c9t\u00e9 \u00e9t\u00e9 ONE\x0bone", "long" * 40 + "\tab ba " * 30, "ab"]
    hashes = np.concatenate(list(language_model.word_hashes(texts))).tolist()
    words = [word for text in texts for word in [*text.encode().lower().split(), None]]
    assert len(hashes) == len(words) and len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))
    assert hashes[-1] == language_model.END_OF_TEXT


def test_stragglers_of_a_crowd_meet_one_further_hub_per_key(spark):
    rows = [(mark, key, 0 if mark < 190 else mark) for mark in range(200) for key in (1, 2)] + [(7, 3, 0), (900, 3, 900)]
    grouped = spark.createDataFrame(rows, "mark bigint, key bigint, component bigint")
    component = {mark: of for mark, _, of in rows}
    for turn in range(3):
        met = shingle_join._further_hubs(grouped, turn).distinct().collect()
        assert len({x.hub for x in met}) == 1 and len(met) == len({x.mark for x in met})
        apart = {mark for mark in range(200) if component[mark] != component[met[0].hub]}
        assert {x.mark for x in met} == apart  # and not the pair under a key that few share
