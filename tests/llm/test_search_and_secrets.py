"""Secret scans, ranked search and spelling variants, against brute force on made-up rows."""

import math
import random
import re
import uuid
import zlib
from collections import Counter

import pytest

from hearth.llm import ranked_search, secret_scan, spelling_variants
from hearth.plans.workspace import run_folder

ASSIGN = re.compile(
    r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])"""
    r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)


def spans_by_definition(text):
    spans = [(m.start(), 1, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 2, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 3, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(spans)


@pytest.fixture(scope="module")
def secret_rows():
    """Documents with invented credentials; none of them opens anything."""
    rng = random.Random(3)
    hexes = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n))
    made_up = [
        f'é Token = "{hexes(40)}" and token=secret=abcdef', f"PASSWD: {hexes(5)}", "password: abc token: abcdefg",
        f"AKIA{'A1' * 8} AKIA{'B2' * 7} AKIAAKIA{'C' * 12}", hexes(23) + " " + hexes(24), "api_key='x/y+z=='", "toKen=abcdefgh", "\U0001f511 apiKey : 123456",
    ]
    rows = [(i, f"{text} {i % 3}") for i, text in enumerate(made_up * 3)]
    return rows + [(900 + i, made_up[0]) for i in range(50)] + [(990, None), (991, ""), (None, made_up[0]), (7, made_up[3]), (992, "x " * 100_000 + made_up[4])]


def test_secrets_match_definition_and_are_scanned_once(spark, secret_rows):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in secret_rows], "doc_id long, text string, blob string, findings int")
    ledger = f"{run_folder(spark, 'test')}/ledger"
    base = {k: secret_scan.RULES[k] for k in ("assign", "access", "hex")}

    def check(rows, rules):
        got = [(r.doc_id, [tuple(f) for f in r.findings]) for r in rows.collect()]
        want = [(i, [s for s in spans_by_definition(t or "") if s[3] in rules]) for i, t in secret_rows]
        assert sorted(map(str, got)) == sorted(map(str, want))

    def ledger_rows():
        return secret_scan.read_ledger(spark, ledger).collect()

    half = docs.where("doc_id < 12")
    secret_scan.scan_versions(half, ledger, rules=base)
    first = ledger_rows()
    assert len(first) == half.select("text").distinct().count()
    check(secret_scan.scan_versions(docs, ledger, rules=base), base)
    second = ledger_rows()
    assert len(second) == len({t or "" for _, t in secret_rows}) == len({r.blob for r in second})
    check(secret_scan.scan_versions(docs, ledger, rules=base), base)
    assert len(ledger_rows()) == len(second)
    # A changed rule runs alone, and findings of its old version no longer count.
    changed = base | {"hex": base["hex"]._replace(version=2)}
    check(secret_scan.scan_versions(docs, ledger, rules=changed), changed)
    rescanned = ledger_rows()
    assert len(rescanned) == 2 * len(second)
    assert Counter(tuple(r.scanned) for r in rescanned)[("hex@2",)] == len(second)


def test_no_versions_give_no_findings(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert secret_scan.scan_versions(empty, f"{run_folder(spark, 'test')}/ledger").collect() == []


def scores_by_definition(docs, queries, k):
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counts = [(i, Counter(terms(t))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    n_docs, total = len(counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    want = []
    for query in {q for q, _ in queries}:
        asked = {t for q, text in queries if q == query for t in terms(text)}
        scored = []
        for i, c in counts:
            m = 50 + 50 * c.total() * n_docs // total
            weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in asked if t in c}
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t, w in weight.items())
            if score > 0:
                scored.append((-score, i is None, i or 0, i))
        want += [(query, rank, i, -s) for rank, (s, _, _, i) in enumerate(sorted(scored)[:k], 1)]
    return want


@pytest.mark.parametrize("postings_per_row, terms_at_once", [(400_000, 1_000_000), (40, 9)])
def test_search_matches_scoring_every_document(spark, monkeypatch, postings_per_row, terms_at_once):
    monkeypatch.setattr(ranked_search, "POSTINGS_PER_ROW", postings_per_row)
    monkeypatch.setattr(ranked_search, "QUERY_TERMS_AT_ONCE", terms_at_once)
    rng = random.Random(11)
    words = [f"w{i}" for i in range(60)] + ["Été", "été", "naïve", "x_y", "日本 語", "a'b"]
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))
    docs = [(i, text(rng.choice([1, 3, 10, 10, 10, 40, 300]))) for i in range(300)]
    docs += [(1000 + i, docs[5][1]) for i in range(40)] + [(2000, None), (2001, ""), (2002, "-- !"), (None, docs[5][1]), (3, docs[7][1]), (2003, "w1 " * 50_000)]
    queries = [(i, text(rng.choice([1, 5, 20]))) for i in range(12)] + [(3, "w2 w3"), (50, None), (51, "unheard"), (52, "W1 w1 w1")]
    index = ranked_search.build_index(spark.createDataFrame([(*d, 1, "q") for d in docs], "doc_id long, text string, m int, terms string"))
    got = ranked_search.search(index, spark.createDataFrame(queries, "query_id long, text string"), 10)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(scores_by_definition(docs, queries, 10), key=str)


def test_search_without_documents_or_queries(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    ask = lambda rows: rows.withColumnRenamed("doc_id", "query_id")
    assert ranked_search.search(ranked_search.build_index(none), ask(some)).collect() == []
    assert ranked_search.search(ranked_search.build_index(some), ask(none)).collect() == []


def one_edit(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def variants_by_definition(words):
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 10 * words[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), words[form[w]] if form[w] else None) for w, n in words.items()}


@pytest.mark.parametrize("words_per_index", [30_000, 15])
def test_variants_match_comparing_all_words(spark, monkeypatch, words_per_index):
    monkeypatch.setattr(spelling_variants, "WORDS_PER_INDEX", words_per_index)
    monkeypatch.setattr(spelling_variants, "_SEARCHES_AT_ONCE", 50)
    rng = random.Random(2)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 9))) for _ in range(500)} | {"z" * 3000, "z" * 3001, "aaaaaaa", "λόγος", "λόγοσ"}
    words = {w: 10 ** rng.randint(0, 5) + rng.randint(0, 2) for w in words}
    got = spelling_variants.group_variants(spark.createDataFrame(list(words.items()), "word string, n long"))
    assert {tuple(r) for r in got.collect()} == variants_by_definition(words)


def test_words_are_counted_over_whole_texts(spark):
    rng = random.Random(8)
    stems = ["Internationale", "garçonnière", "straßenbahn", "ÉTERNITÉS", "wording", "sixsix", "Μakedonia"]
    docs = [(i, rng.choice([" ", "-", "7", "Ā"]).join(rng.choices(stems, k=rng.randint(0, 30)))) for i in range(400)]
    docs += [(500, None), (501, ""), (None, "wording wording"), (3, docs[3][1]), (502, "wording " * 30_000)]
    counts = Counter()
    for i, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            mark = zlib.crc32(f"{'' if i is None else i}:{run}".encode())
            if mark % 31 == 0:
                at = mark % len(run)
                run = run[:at] + run[at + 1 :]
            counts[run] += 1
    want = {(w, n) for w, n in counts.items() if len(w) >= 7 and n >= 2}
    rows = spark.createDataFrame([(*d, "w", 1) for d in docs], "doc_id long, text string, word string, n int")
    assert {tuple(r) for r in spelling_variants.vocabulary(rows).collect()} == want
    assert spelling_variants.spelling_variants(rows.where("doc_id > 9999")).collect() == []
