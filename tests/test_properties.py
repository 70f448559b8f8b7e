"""Properties over random sequences of runs, checked against a plain-Python model."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import D, OPEN, hist, stage
from dimhistory.operators.versioning import apply_run
from dimhistory.spec import STORE_SPEC, RunParams

KEYS = ["K1", "K2", "K3", "K4"]


def model_apply(rows, batch, d, mode, m=OPEN):
    """Plain-Python model of one run over a list of tuples (brute force)."""
    out = []
    cur = {r[0]: r for r in rows if r[4] is None or (m is not None and r[4] == m)}
    tomb = {r[0]: r for r in rows if r[3] == d and r[4] == d - dt.timedelta(days=1) and r[0] not in cur}
    src = {b[0]: b for b in batch}
    touched = set()
    for k, (key, loc, val) in src.items():
        c = cur.get(k)
        if c is None:
            if k in tomb:
                touched.add(tomb[k])
            out.append((key, loc, val, d, m, "Y"))
        elif (c[1], c[2]) != (loc, val):
            touched.add(c)
            if c[3] == d:
                out.append((key, loc, val, d, m, "Y"))
            else:
                out.append((c[0], c[1], c[2], c[3], d - dt.timedelta(days=1), "N"))
                out.append((key, loc, val, d, m, "Y"))
    if mode == "full":
        for k, c in cur.items():
            if k not in src:
                touched.add(c)
                out.append((c[0], c[1], c[2], c[3], d - dt.timedelta(days=1), "N"))
    kept = [r for r in rows if r not in touched]
    return kept + out


batch_strategy = st.lists(
    st.tuples(st.sampled_from(KEYS), st.sampled_from(["a", "b", None]), st.sampled_from([1, 2, None])),
    max_size=4,
    unique_by=lambda t: t[0],
)
runs_strategy = st.lists(
    st.tuples(st.integers(min_value=0, max_value=2), st.sampled_from(["delta", "full"]), batch_strategy),
    min_size=1,
    max_size=4,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(runs=runs_strategy, marker=st.sampled_from([OPEN, None]))
def test_random_runs(spark, runs, marker):
    rows = []
    history = hist(spark, [])
    day = D(2024, 1, 1)
    for gap, mode, batch in runs:
        day = day + dt.timedelta(days=gap)
        run = RunParams.of(day, marker, mode)
        rows = model_apply(rows, batch, day, mode, marker)
        history = spark.createDataFrame(apply_run(history, stage(spark, batch), STORE_SPEC, run).collect(), history.schema)
        got = sorted((tuple(r) for r in history.collect()), key=repr)
        assert got == sorted(rows, key=repr)
        current = [r for r in got if r[4] == marker]
        assert len({r[0] for r in current}) == len(current)
        if mode == "full":
            assert {(r[0], r[1], r[2]) for r in current} == set(batch)
        dated = sorted((r for r in got if r[4] is None or r[4] >= r[3]), key=lambda r: (r[0], r[3]))
        for a, b in zip(dated, dated[1:]):
            if a[0] == b[0]:
                assert a[4] is not None and b[3] > a[4]
        again = apply_run(history, stage(spark, batch), STORE_SPEC, run).collect()
        assert sorted((tuple(r) for r in again), key=repr) == got
