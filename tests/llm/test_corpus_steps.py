"""Quality, decontamination, mixing, conversations, token files and archives on made-up rows."""

import os
import random
import zipfile
import zlib

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hearth.llm import conversations, decontamination, mixing, quality, shared_files, token_files, warc

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
QUESTION = "A train leaves Berlin with 45 passengers and travels 300 km in 4 hours before it returns to Berlin empty"


def docs(spark, rows):
    return spark.createDataFrame([(i, t, "a", 1) for i, t in rows], "doc_id long, text string, row string, score int")


def test_quality_separates_and_keeps_columns(spark):
    rng = random.Random(1)
    good = [" ".join(rng.choice(["some", "plain", "words", "of", "prose"]) + rng.choice("abc") for _ in range(80)) + "." for _ in range(60)]
    bad = ["BUY!! " * rng.randint(20, 90) for _ in range(60)]
    rows = list(enumerate(good + bad)) + [(500, None), (501, ""), (None, "no id")]
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 120, 2)] + [(None, 1), (3, None), (999, 0)], "doc_id long, quality int")
    table = docs(spark, rows)
    model = quality.learn_quality(table, labels)
    got = {r.doc_id: r for r in quality.score_documents(table, model).collect()}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got.values())
    assert all(got[i].predicted == int(i < 60) for i in range(1, 120, 2))
    assert quality.keep_good(table, model).columns == table.columns
    unlearned = quality.learn_quality(table, labels.limit(0))
    assert {r.score for r in quality.score_documents(table, unlearned).collect()} == {0.5}


def test_quality_learns_from_every_label_and_pair(spark):
    texts = [f"plain words {'A' * (i % 7)} {i % 5}." if i % 3 else f"BUY {'!' * (i % 4)} now {i % 9}" for i in range(21_000)]
    labels = spark.range(len(texts)).selectExpr("id as doc_id", "int(id % 3 > 0) as quality")
    model = quality.learn_quality(docs(spark, list(enumerate(texts))), labels)
    found = np.array([quality.measures(t) for t in texts])
    assert np.allclose(model.centre, found.mean(axis=0), atol=1e-9)
    # At the best weights, the slope over all pairs is zero; equal rows are paired once, with their number.
    kinds, counts = np.unique(np.column_stack([found, np.arange(len(texts)) % 3 > 0]), axis=0, return_counts=True)
    scaled, good = (kinds[:, :-1] - model.centre) / model.spread, kinds[:, -1] == 1
    gaps = (scaled[good][:, None] - scaled[~good][None]).reshape(-1, scaled.shape[1])
    share = np.outer(counts[good] / counts[good].sum(), counts[~good] / counts[~good].sum()).ravel()
    slope = (share / (1 + np.exp(gaps @ model.weights))) @ gaps - quality.RIDGE * model.weights
    assert np.abs(slope).max() < 1e-3


def test_reworded_questions_are_found(spark):
    changed = QUESTION.replace("Berlin", "Madrid").replace("45", "90").replace("300", "120")
    unlike = QUESTION.replace("Berlin with", "Madrid with")  # Berlin stands for two names
    rows = [(1, f"well then {QUESTION} yes"), (2, f"so {changed}, right"), (3, unlike), (4, "nothing of the sort"), (5, None), (None, QUESTION), (6, QUESTION.replace(" ", "\t"))]
    items = spark.createDataFrame([(7, QUESTION), (8, QUESTION), (9, None), (10, "too short")], "item_id long, text string")
    table = docs(spark, rows)
    got = {(r.doc_id, r.item_id): r.reworded for r in decontamination.find_benchmark_copies(table, items).collect()}
    assert got == {(1, 7): False, (2, 7): True, (None, 7): False, (6, 7): False}
    left = decontamination.remove_contaminated(table, items)
    assert left.columns == table.columns and sorted(r.doc_id for r in left.collect()) == [3, 4, 5]
    assert decontamination.remove_contaminated(table, items.limit(0)).count() == len(rows)


def found_pairs(spark, texts, questions):
    """(document, question, reworded) by position."""
    items = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    found = decontamination.find_benchmark_copies(docs(spark, list(enumerate(texts))), items).collect()
    return {(r.doc_id, r.item_id, r.reworded) for r in found}


def test_questions_read_the_same_after_any_word(spark):
    short = "What is the name of the longest river in Europe?"
    names = "Tom has 12 apples. Tom gives 5 to Anna. How many apples are left?"
    texts = [f"Question: {short}", f"he asked {short.lower()}", "Well, " + names.replace("Tom", "Ben"), "Tom has 12 pears. Anna has none. How many rivers are left?"]
    assert found_pairs(spark, texts, [short, names]) == {(0, 0, False), (1, 0, False), (2, 1, True)}


def test_short_questions_are_found_as_they_are(spark):
    rng = random.Random(9)
    questions = ["What is the capital of France?", "Who wrote it?"] + [" ".join(f"q{i}x{k}" for k in range(i)) for i in range(3, 41)]
    texts = [f"{' '.join(rng.choices('abcdef', k=rng.randint(0, 20)))} {q} {' '.join(rng.choices('abcdef', k=3))}" for q in questions]
    texts += ["what is the capital of france", "What is the capital of Spain?", "Who wrote", "what is the capital of", "q4x0 q4x1 q4x2"]
    plain = [" ".join(t.lower().replace("?", "").split()) for t in texts]
    want = {(i, k, False) for i, t in enumerate(plain) for k, q in enumerate(questions) if f" {q.lower().replace('?', '')} " in f" {t} "}
    assert found_pairs(spark, texts, questions) == want and len(want) == len(questions) + 1


def test_questions_full_of_values_are_found(spark):
    mean = "The scores of a class are 12 15 18 21 24 and 30; what is their mean value"
    dense = "Add 3 kg 4 kg 5 kg and 6 kg 7 kg 8 kg 9 kg"
    texts = [f"so {mean} then", mean.replace("15 18", "16 19"), f"so {dense} then", " ".join(map(str, range(100)))]
    assert found_pairs(spark, texts, [mean, dense]) == {(0, 0, False), (1, 0, True), (2, 1, False)}


def test_two_values_may_become_equal(spark):
    asked = "A farmer sells 12 eggs in the morning and 5 eggs at night, so how many eggs are sold that day"
    texts = [asked.replace("12", "7").replace(" 5 ", " 7 "), asked.replace("12", "7")]
    assert found_pairs(spark, texts, [asked]) == {(0, 0, True), (1, 0, True)}


def test_values_may_have_another_number_of_words(spark):
    asked = "Anna has 45 apples and sells each of them for 9 dollars to people in the town"
    texts = [asked.replace("Anna", "Ben Smith"), asked.replace("9 dollars", "$9"), asked.replace("45", "forty"), asked.replace("45", "forty-five"),
             asked.replace("Anna", "Mary Ann Lee").replace("45", "two hundred").replace("9 dollars", "€7"), asked.replace("apples and sells", "pears but buys")]
    assert found_pairs(spark, texts, [asked]) == {(0, 0, True), (1, 0, False), (2, 0, True), (3, 0, False), (4, 0, True)}


def test_unchanged_questions_are_found_beside_capitalised_words(spark):
    asked = "Un ami de la famille va à la gare avec Un sac et deux livres pour le voyage de Paul"
    texts = [f"Releaux {asked} Martin", f"1. {asked}", f"SEE ALSO {asked}\nPaul"]
    items = spark.createDataFrame([(0, asked)], "item_id long, text string")
    found = decontamination.find_benchmark_copies(docs(spark, list(enumerate(texts))), items)
    assert sorted(r.doc_id for r in found.collect()) == [0, 1, 2]


def test_phrases_of_many_questions_count_once(spark):
    intro = "Choose the right answer to the following question from the list of options given below it"
    questions = [f"{intro} w{i}a w{i}b w{i}c w{i}d w{i}e w{i}f w{i}g w{i}h w{i}i w{i}j w{i}k w{i}l w{i}m" for i in range(200)]
    got = found_pairs(spark, [f"so {intro} then", f"so {questions[150]} then", "none of it"], questions)
    assert got == {(0, 0, False), (1, 0, False), (1, 150, False)}


def test_poisson_steps_are_the_distribution():
    for mean in (0.01, 0.7, 5.0, 1200.0):
        steps = np.array(mixing.poisson_steps(mean))
        shares = np.diff(np.append(0, steps))
        assert abs(shares.sum() - 1) < 1e-9 and abs((shares * np.arange(len(shares))).sum() - mean) < 1e-6 * max(1, mean)
    assert mixing.poisson_steps(0.0) == []


def test_mix_reaches_weights_and_repeats_itself(spark):
    rows = [(i, "x" * 50, "big" if i % 10 else "small") for i in range(20_000)] + [(None, None, None), (1, "", "big")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(table, {"small": 1.0}, 1.0)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["small"] / 10_000 - 1) < 0.05 and abs(counts["big"] / 10_000 - 1) < 0.05
    assert mixed.exceptAll(mixing.mix_sources(table, {"small": 1.0}, 1.0)).count() == 0
    assert mixing.mix_sources(table.limit(0), {"small": 1.0}, 1.0).count() == 0


def test_snapshots_collapse_into_the_longest(spark):
    # Invented turns: conversation 2 continues 1, 3 repeats 2, 4 branches off.
    turns = [(1, 0, "user", "a"), (1, 1, "assistant", "b")]
    turns += [(c, t, r, x) for c in (2, 3) for t, r, x in ((0, "user", "a"), (1, "assistant", "b"), (2, "user", "c<|im_end|>"))]
    turns += [(4, 0, "user", "a"), (4, 1, "assistant", "z"), (4, 1, "assistant", "z"), (5, None, None, None), (None, 0, "user", "q")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in conversations.maximal_conversations(table).collect()}
    assert sorted(got) == [2, 4, 5] and got[4].turns == 2
    assert got[2].rendered.count("<|im_end|>") == 3
    assert conversations.render([("user", "x <| f <|im_start|>")]) == "<|im_start|>user\nx <| f < |im_start|><|im_end|>\n"
    assert conversations.maximal_conversations(table.limit(0)).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from(list("abÉß1.,!'s \n\t\r\x1c\x85　é中😀")), max_size=30))
def test_wordwise_ids_are_those_of_the_whole_text(text):
    encoder = token_files._encoder(VOCABULARY)
    want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder.encode([text])[0], dtype=encoder.dtype).tolist() == want


def test_token_files_round_trip(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choice(["one", "two", "three #"]) for _ in range(rng.randint(0, 900)))) for i in range(300)]
    rows += [(1000, None), (3, rows[3][1]), (None, "last")]
    rng.shuffle(rows)
    index = token_files.write_token_files(docs(spark, rows), VOCABULARY, sequence_length=32)
    got = sorted(token_files.read_documents(index).collect(), key=lambda r: r.start)
    tokenizer, start = Tokenizer.from_file(VOCABULARY), 0
    for row, (i, text) in zip(got, sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)), strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        crc = zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (i, start, len(ids), crc)
        start += len(ids)
    file = token_files.SequenceFile(got[0].file)
    whole = pa.ipc.open_stream(pa.memory_map(got[0].file.removeprefix("file://"))).read_all()
    last = whole.num_rows - 1
    ids, mask = file.sequence(last)
    assert ids.tolist() == whole["input_ids"][last].as_py() and mask.tolist() == whole["mask"][last].as_py()
    assert token_files.read_documents(token_files.write_token_files(docs(spark, []), VOCABULARY)).count() == 0


def test_files_go_where_spark_writes(spark, tmp_path):
    assert shared_files.qualified(spark, str(tmp_path)) == f"file://{tmp_path}"
    uri, sink = shared_files.create(shared_files.qualified(spark, str(tmp_path / "new")), ".bin")
    with sink:
        sink.write(b"abc")
    assert shared_files.open_random_access(uri).read() == b"abc" and spark.read.format("binaryFile").load(uri).count() == 1
    store, path = shared_files.open_store("s3a://bucket/folder/file?region=eu-west-1")
    assert store.type_name == "s3" and path == "bucket/folder/file"


def test_archives_round_trip(spark):
    rows = [(1, "http://a/é\r\n x", "<p>same</p>"), (2, None, "<p>same</p>"), (3, "u", None), (4, "u", ""), (5, "u", "é" * 100_000), (None, "u", "<p>same</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in warc.read_archives(warc.write_archives(pages)).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("response", None), 2: ("revisit", 1), 3: ("response", None), 4: ("revisit", 3), 5: ("response", None), None: ("response", None)
    }
    for i, _, html in rows:
        assert (got[i].payload_bytes, got[i].payload_digest) == (len((html or "").encode()), warc.payload_digest((html or "").encode()))
    large = {r.page_id: r.record_type for r in warc.read_archives(warc.write_archives(pages, min_revisit_bytes=1)).collect()}
    assert large[4] == "response" and large[2] == "revisit"
    assert warc.read_archives(warc.write_archives(pages.limit(0))).count() == 0


def test_directory_of_a_package_with_64_bit_sizes(tmp_path, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    path = tmp_path / "made.zip"
    with zipfile.ZipFile(path, "w") as package:
        package.writestr("a", b"x" * 300)
        package.writestr("b", b"second")
        package.writestr("packed", b"z" * 300, zipfile.ZIP_DEFLATED)
    with pa.memory_map(str(path)) as source:
        members = warc.stored_members(source)
        assert sorted(members) == ["a", "b"]
        source.seek(members["b"][0])
        assert source.read(members["b"][1]) == b"second"
