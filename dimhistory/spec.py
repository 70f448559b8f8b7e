"""Load parameters: which columns are keys and audit columns, and how one run is dated.

A history table holds one row per *version* of a business key.  Its columns are the
source's columns plus three audit columns: the first valid day, the last valid day (both
inclusive) and an optional active flag.  The open end of a current version is either a
far-future marker date (commonly 9999-12-31) or NULL.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

FULL = "full"
DELTA = "delta"

# Every check a load runs before it writes, in the order they are reported.
CHECK_NAMES = (
    "duplicate_current",
    "duplicate_key",
    "mode",
    "null_key",
    "open_end",
    "run_date",
    "stale_end",
)


def parse_date(value) -> _dt.date | None:
    """Accept a date, a datetime or an ISO ``yyyy-MM-dd`` string; None stays None."""
    if value is None:
        return None
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    text = str(value).strip()
    if not text:
        return None
    try:
        return _dt.datetime.fromisoformat(text).date()
    except ValueError as exc:
        raise ValueError(f"malformed date: {value!r}") from exc


def normalize_mode(mode: str | None) -> str | None:
    """Trim (spaces only, as SQL does) and case-fold a load mode; None when it is neither full nor delta."""
    if mode is None:
        return None
    folded = mode.strip(" ").lower()
    return folded if folded in (FULL, DELTA) else None


@dataclass(frozen=True)
class HistorySpec:
    """Names of the key and audit columns of a versioned table.

    ``flag`` may be None when the history carries no active flag column.
    """

    keys: tuple[str, ...]
    start: str = "start_date"
    end: str = "end_date"
    flag: str | None = "active_flag"

    def __post_init__(self):
        object.__setattr__(self, "keys", tuple(dict.fromkeys(self.keys)))

    @property
    def audit(self) -> tuple[str, ...]:
        return tuple(c for c in (self.start, self.end, self.flag) if c)

    def tracked(self, columns) -> list[str]:
        """Non-key, non-audit columns: every one of them is versioned."""
        skip = {c.lower() for c in (*self.keys, *self.audit)}
        return [c for c in columns if c.lower() not in skip]

    def resolve(self, columns) -> "HistorySpec":
        """Return a spec spelled as the given columns are, matching names without case."""
        by_lower = {c.lower(): c for c in columns}

        def pick(name):
            return by_lower.get(name.lower(), name) if name else name

        return HistorySpec(tuple(pick(k) for k in self.keys), pick(self.start), pick(self.end), pick(self.flag))


@dataclass(frozen=True)
class RunParams:
    """One load: its mode, effective date and open-end marker (None means NULL)."""

    run_date: _dt.date
    marker: _dt.date | None = _dt.date(9999, 12, 31)
    mode: str | None = DELTA
    run_id: int | None = None
    raw_mode: str | None = field(default=None, compare=False)

    @staticmethod
    def of(run_date, marker=_dt.date(9999, 12, 31), mode=DELTA, run_id=None) -> "RunParams":
        d = parse_date(run_date)
        if d is None:
            d = _dt.date.today()
        return RunParams(d, parse_date(marker), normalize_mode(mode), run_id, mode)

    @property
    def day_before(self) -> _dt.date:
        return self.run_date - _dt.timedelta(days=1)

    @property
    def is_full(self) -> bool:
        return self.mode == FULL


STORE_SPEC = HistorySpec(keys=("store_id",))
ASSORTMENT_SPEC = HistorySpec(keys=("store_id", "sku"))
