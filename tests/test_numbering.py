"""Row numbers and runs from sliced windows equal a plain sort of each group."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spindle.operators.numbering import number_rows

row = st.tuples(
    st.sampled_from([1, 2, 3]),                      # group; group 1 is usually hot
    st.one_of(st.none(), st.integers(0, 3)),          # slice key, NULLs included
    st.integers(0, 50),                               # order key
    st.one_of(st.none(), st.integers(0, 2)),          # run value
)


def brute_force(rows):
    """Number each group's distinct rows by (slice NULLs first, order, id) and count runs."""
    out = {}
    for group in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == group),
                         key=lambda r: (r[1] is not None, r[1] if r[1] is not None else 0, r[2], r[4]))
        prev = object()
        run = 0
        for i, r in enumerate(members, start=1):
            if i == 1 or r[3] != prev:
                run += 1
            prev = r[3]
            out[r[4]] = (i, run)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=60), st.booleans())
def test_matches_brute_force(spark, rows, with_repeats):
    rows = [(*r, i) for i, r in enumerate(rows)]  # unique id as the last order key
    data = rows + (rows[: len(rows) // 2] if with_repeats else [])
    df = spark.createDataFrame(data, "g bigint, s bigint, o bigint, v bigint, id bigint")
    numbered = number_rows(
        df, by=["g"], order=["s", "o", "id"], slices=[F.col("s")], run_of="v", run_col="run", drop_ties=True
    )
    got = {r.id: (r.row_no, r.run) for r in numbered.collect()}
    assert got == brute_force(rows)


def test_global_numbering_without_groups(spark):
    df = spark.createDataFrame([(i * 7 % 101,) for i in range(101)], "k bigint")
    got = [r.row_no for r in number_rows(df, by=[], order=["k"], slices=[F.floor(F.col("k") / 10)]).orderBy("k").collect()]
    assert got == list(range(1, 102))
