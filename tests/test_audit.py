"""The integrity audit against a plain-Python count of the same rules."""

import datetime as dt
import math
import os
from collections import Counter, defaultdict

from dimhistory.plans.history_views import assortment_integrity_audit
from dimhistory.sources.tables import read_table

OPEN = dt.date(9999, 12, 31)


def frozen(v):
    """Hashable value with NaN equal to NaN and -0.0 equal to 0.0, as identical rows are."""
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v + 0.0
    if isinstance(v, list):
        return tuple(frozen(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(frozen(x) for x in v)
    return v


def brute_force_audit(rows, key_len, start_i, end_i, flag_i):
    copies = Counter(rows)
    by_key = defaultdict(list)
    for row, n in copies.items():
        by_key[row[:key_len]].append((row, n))
    out = Counter()
    def is_open(r):
        return r[end_i] is None or r[end_i] == OPEN

    def tomb(r):
        return r[start_i] is not None and r[end_i] is not None and r[end_i] < r[start_i]

    for key, items in by_key.items():
        out[(key, "repeated_row")] += sum(n - 1 for _, n in items)
        out[(key, "null_audit")] += sum(n for r, n in items if r[start_i] is None)
        out[(key, "tombstone")] += sum(n for r, n in items if tomb(r))
        opened = [r for r, _ in items if is_open(r)]
        if len(opened) > 1:
            out[(key, "two_current")] += len(opened)
        out[(key, "flag")] += sum(1 for r, _ in items if r[flag_i] != ("Y" if is_open(r) else "N"))
        dated = sorted(
            (r for r, _ in items if r[start_i] is not None and not tomb(r)),
            key=lambda r: (r[start_i], r[end_i] is None, r[end_i] or dt.date.min),
        )
        for prev, nxt in zip(dated, dated[1:]):
            if prev[end_i] is None or nxt[start_i] <= prev[end_i]:
                out[(key, "overlap")] += 1
            elif nxt[start_i] > prev[end_i] + dt.timedelta(days=1):
                out[(key, "gap")] += 1
    return Counter({k: v for k, v in out.items() if v > 0})


def test_assortment_audit_matches_brute_force(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    history = read_table(spark, base, "assortment_history")
    cols = history.columns
    rows = [tuple(frozen(v) for v in r) for r in history.collect()]
    expected = brute_force_audit(rows, 2, cols.index("start_date"), cols.index("end_date"), cols.index("active_flag"))
    got = Counter({((r.store_id, r.sku), r.issue): r.n for r in assortment_integrity_audit(spark, base).collect()})
    assert got == expected
