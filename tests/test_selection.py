"""Exact rank selection against a brute-force sort, with narrowing forced by tiny limits."""

from hypothesis import given, settings
from hypothesis import strategies as st

from hearth.operators.ordinal import positions
from hearth.operators.selection import rank_values


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=-(2**62), max_value=2**62), min_size=1, max_size=60), st.data())
def test_rank_values_matches_sorting(spark, values, data):
    rows = [("a" if i % 3 else "b", v, i) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "g string, v bigint, key bigint")
    groups = {}
    for g, v, k in rows:
        groups.setdefault(g, []).append((v, k))
    targets = {g: sorted(set(data.draw(st.lists(st.integers(0, len(vs) - 1), min_size=1, max_size=3)))) for g, vs in groups.items()}
    got = rank_values(df, targets, buckets=4, final_rows=3)
    for g, ranks in targets.items():
        ordered = sorted(groups[g])
        for r in ranks:
            assert got[(g, r)] == ordered[r]


def test_positions_match_row_number(spark):
    rows = [("f", k) for k in [1, 5, 9, 10, 10_000, 10_001, 50_000]] + [("g", 3)]
    df = spark.createDataFrame(rows, "path string, line_no bigint")
    got = {(r.path, r.line_no): r.pos for r in positions(df, "path", "line_no", span=4).collect()}
    assert [got[("f", k)] for k in [1, 5, 9, 10, 10_000, 10_001, 50_000]] == [1, 2, 3, 4, 5, 6, 7]
    assert got[("g", 3)] == 1


def test_positions_in_order_match_sorting(spark):
    from hearth.operators.ordinal import positions_in_order, range_tagged

    # made-up file names for the test
    names = [f"batches/f{i:05d}.csv" for i in (7, 3, 99, 12, 5, 41, 8, 1000, 2)]
    df = spark.createDataFrame([(n,) for n in names], "path string")
    tagged = range_tagged(df, "path")
    got = {r.path: r.pos for r in positions_in_order(tagged, "path").collect()}
    assert got == {n: i + 1 for i, n in enumerate(sorted(names))}
