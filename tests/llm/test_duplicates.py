"""Copies, near copies, repeated passages and line blocks, against brute force on made-up rows."""

import hashlib
import random
import re

import pytest
from xxhash import xxh64_intdigest

from hearth.llm import exact_dedup, line_chunks, passages, simhash

WORDS = [f"word{i}" for i in range(400)]


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n)) + "."


def docs(spark, rows):
    """Documents with extra columns whose names the operators also use."""
    return spark.createDataFrame(
        [(i, t, "x", 1, "y") for i, t in rows], "doc_id long, text string, row string, keep_id int, removed string"
    )


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(5)
    base = [sentence(rng, 30) for _ in range(40)]
    rows = list(enumerate(base))
    rows += [(100 + i, base[0]) for i in range(60)]
    rows += [(200 + i, base[1].replace(" ", "\n\t ", i)) for i in range(5)]
    rows += [(300, None), (301, ""), (302, "  "), (303, "\t"), (None, base[2]), (None, "only here"), (5, base[5]), (304, "é " * 50_000)]
    return rows


def test_exact_copies_match_grouping(spark, odd_rows):
    key = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    groups = {}
    for i, t in odd_rows:
        groups.setdefault(key(t), []).append(i)
    for parts in ("3", "40"):  # the larger number spreads the largest group over several partitions
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        got = exact_dedup.exact_duplicates(docs(spark, odd_rows)).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "4")
        want = []
        for text, ids in groups.items():
            ids = sorted(ids, key=lambda i: (i is None, i or 0))
            digest = hashlib.sha256(text.encode()).hexdigest()
            want += [(i, ids[0], len(ids), n == 0, digest) for n, i in enumerate(ids)]
        assert sorted(map(str, (tuple(r) for r in got))) == sorted(map(str, want))


def test_fingerprint_by_definition():
    text = "The Quick  brown\nfox\vjumps É over the quick brown fox"
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    hashes = [xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == want
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0
    assert simhash.fingerprint("One two") == xxh64_intdigest(b"one two", 42)


def test_close_prints_link_what_brute_force_links(spark, monkeypatch):
    rng = random.Random(1)
    centre = rng.getrandbits(63)
    prints = {centre} | {centre ^ 1 << i for i in range(0, 62, 2)} | {centre ^ 1 << i ^ 1 << j for i, j in ((1, 3), (5, 60), (7, 62))}
    prints |= {rng.getrandbits(63) for _ in range(100)}
    table = spark.createDataFrame([(p,) for p in prints], "print long")
    group = {p: p for p in prints}
    for _ in prints:
        merged = {p: min(group[q] for q in prints if (p ^ q).bit_count() <= 2) for p in prints}
        if merged == group:
            break
        group = merged
    for crowd in (64, 2):  # the second makes most shared buckets crowded
        monkeypatch.setattr(simhash, "PAIRWISE_BUCKET", crowd)
        roots = {r.node: r.root for r in simhash.connected_components(simhash.close_prints(table)).collect()}
        assert {p: roots.get(p, p) for p in prints} == group


def test_near_copies_keep_one_row_of_each(spark, odd_rows):
    table = docs(spark, odd_rows)
    found = simhash.near_duplicates(table).collect()
    assert len(found) == len(odd_rows)
    assert {r.component_id for r in found if r.doc_id in (0, *range(100, 160))} == {0}
    kept = simhash.keep_one_of_each(table)
    assert kept.columns == table.columns
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(5) == 1 and ids.count(None) == 1 and 0 in ids and not set(ids) & set(range(100, 205))


def test_repeated_passages_go_and_offsets_stay(spark):
    rng = random.Random(2)
    passage = " ".join(sentence(rng, 12) for _ in range(6))
    rows = [(i, f"{sentence(rng, 20)} {passage} {sentence(rng, 20)}\nshort line") for i in range(4)]
    rows += [(7, sentence(rng, 40)), (8, None), (9, ""), (10, passage + "\n" + passage)]
    got = {r.doc_id: r for r in passages.remove_repeated_passages(docs(spark, rows)).collect()}
    text = dict(rows)
    assert got[0].text == text[0] and got[7].text == text[7] and got[8].text is None and got[9].text == ""
    for i in (1, 2, 3, 10):
        assert passage[100:300] not in got[i].text and got[i].removed
        cut = text[i]
        for span in reversed(got[i].removed):
            assert span.kept_in == 0
            cut = cut[: span.from_char] + cut[span.to_char :]
        assert cut == got[i].text
    assert all("short line" in got[i].text for i in range(4))


def test_passages_go_from_within_sentences_and_shared_sentences_stay(spark):
    rng = random.Random(12)
    loose = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    passage, shared = loose(80), sentence(rng, 15)
    rows = [(i, f"{sentence(rng, 20)} {loose(9)} {passage} {loose(7)}. {sentence(rng, 20)}") for i in range(6)]
    rows += [(10 + i, f"{sentence(rng, 30)} {shared} {sentence(rng, 30)}") for i in range(6)]
    got = {r.doc_id: r for r in passages.remove_repeated_passages(docs(spark, rows)).collect()}
    middle = " ".join(passage.split()[25:-25])
    for i, text in rows:
        if 0 < i < 6:
            assert middle not in got[i].text and len(got[i].text.split()) >= 57
        else:
            assert got[i].text == text and got[i].removed == []


def test_repeated_short_lines_and_unspaced_text_go(spark):
    rng = random.Random(6)
    lines = lambda n: "\n".join(sentence(rng, rng.randint(1, 4)) for _ in range(n))
    verse, own = lines(30), [lines(5) for _ in range(4)]
    chinese = "这条河从山里流出来，经过三个村子，最后流进大海。"
    rows = [(1, f"{own[0]}\n{verse}\n{own[1]}"), (2, f"{own[2]}\n{verse}\n{own[3]}"), (3, f"他说：\n{chinese}"), (4, f"{chinese}\n她笑了。")]
    got = {r.doc_id: r for r in passages.remove_repeated_passages(docs(spark, rows), passage_words=8).collect()}
    assert got[1].text == rows[0][1] and got[3].text == rows[2][1]
    assert got[2].text.split() == f"{own[2]} {own[3]}".split() and got[4].text == "\n她笑了。"
    assert all(a.to_char <= b.from_char for a, b in zip(got[2].removed, got[2].removed[1:]))


def test_repeated_line_blocks_go(spark):
    rng = random.Random(3)
    block = "\n".join(sentence(rng, 5) for _ in range(40))
    own = ["\n".join(sentence(rng, 5) for _ in range(n)) for n in (7, 12, 20)]
    rows = [(i, f"{o}\n{block}\n{o[::-1]}") for i, o in enumerate(own)] + [(5, None), (6, ""), (None, block), (8, "\n\n\n\n\n")]
    table = docs(spark, rows)
    result = line_chunks.remove_repeated_chunks(table)
    got = {r.doc_id: r.text for r in result.collect()}
    assert result.columns == table.columns and len(got) == len(rows)
    assert got[0] == rows[0][1] and got[5] is None and got[6] == "" and got[8] == "\n\n\n\n\n"
    for i in (1, 2):
        left = set(got[i].split("\n"))
        assert set(own[i].split("\n")) <= left and len(left & set(block.split("\n"))) < 20


def test_short_repeated_line_blocks_go_whole(spark):
    rng = random.Random(4)
    rows, want = [], {}
    for n in range(2, 42):
        block, *own = ([sentence(rng, 5) for _ in range(k)] for k in (n, 3, 3, 3, 3))
        rows += [(n, "\n".join(own[0] + block + own[1])), (100 + n, "\n".join(own[2] + block + own[3]))]
        want |= {n: rows[-2][1], 100 + n: "\n".join(own[2] + own[3])}
    rows.append((200, rows[0][1].split("\n")[3] + "\na single line stays"))
    want[200] = rows[-1][1]
    assert {r.doc_id: r.text for r in line_chunks.remove_repeated_chunks(docs(spark, rows)).collect()} == want


def test_trivial_line_pairs_stay(spark):
    rows = [(1, "def a():\n    work()\n    return 0\n\n"), (2, "def b(x):\n    other(x)\n    return 0\n\n")]
    assert {r.doc_id: r.text for r in line_chunks.remove_repeated_chunks(docs(spark, rows)).collect()} == dict(rows)


def test_repeated_lists_of_short_lines_go_whole(spark):
    rng = random.Random(6)
    rows, want = [], {}
    for n in range(0, 20, 2):
        block = "\n".join(rng.choice(["", "}", f"item {n}", f"- {rng.choice(WORDS)}"]) for _ in range(300))
        ends = [sentence(rng, 6) for _ in range(4)]
        rows += [(n, f"{ends[0]}\n{block}\n{ends[1]}"), (n + 1, f"{ends[2]}\n{block}\n{ends[3]}")]
        want |= {n: rows[-2][1], n + 1: f"{ends[2]}\n{ends[3]}"}
    assert {r.doc_id: r.text for r in line_chunks.remove_repeated_chunks(docs(spark, rows)).collect()} == want


def test_removed_lines_are_repeated_ones(spark):
    """On random texts of few different lines: what goes has an earlier copy, and every repeated pair with text goes."""
    rng = random.Random(8)
    lines = ["", "}", "short", *(sentence(rng, 4) for _ in range(60))]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randint(1, 30)))) for i in range(60)] + [(None, "a\nb"), (70, None), (71, "")]
    got = {r.doc_id: r.text for r in line_chunks.remove_repeated_chunks(docs(spark, rows)).collect()}
    assert got[None] == "a\nb" and got[70] is None and got[71] == ""
    lines_seen, pairs_seen = set(), set()
    for i, text in rows[:60]:
        own = text.split("\n")
        must_go = set()
        for k, pair in enumerate(zip(own, own[1:])):
            if pair in pairs_seen and len("".join(pair).replace(" ", "")) >= line_chunks.MIN_CHARS:
                must_go |= {k, k + 1}
            pairs_seen.add(pair)
        left, may_stay = got[i].split("\n") if got[i] else [], iter(own)
        assert all(line in may_stay for line in left)  # in their order
        assert len(left) <= len(own) - len(must_go) or not left
        first_here = [line for k, line in enumerate(own) if line not in lines_seen and line not in own[:k]]
        assert set(first_here) - {""} <= set(left)
        lines_seen |= set(own)


def test_empty_tables(spark):
    none = docs(spark, [])
    for operator in (exact_dedup.exact_duplicates, simhash.near_duplicates, simhash.keep_one_of_each, passages.remove_repeated_passages, line_chunks.remove_repeated_chunks):
        assert operator(none).count() == 0
