"""Per-key state machines for tables and streams.

A machine sees one key's rows in event-time order through ``step`` and is
told through ``flush`` that no row at or before a time can still arrive.
:mod:`eventide.operators.stateful` feeds it sorted rows and flushes once at the
end; on a stream, :mod:`eventide.streaming.ordered` feeds the rows that no
earlier one can precede any more, and keeps the state, a dict that fits into
JSON, in between.
"""

from __future__ import annotations


class Machine:
    """A per-key state machine over released rows.

    ``step`` handles one row (a dict with ``t`` in microseconds plus the
    declared fields); ``flush`` runs once no row at or before ``watermark``
    can still arrive; ``deadline`` is the next time ``flush`` has work.
    Output rows are tuples in the operator's output order, without the key.
    """

    def __init__(self, state: dict | None = None):
        self.state = state or {}

    def step(self, row: dict) -> list[tuple]:
        raise NotImplementedError

    def flush(self, watermark_us: int) -> list[tuple]:
        return []

    def deadline(self) -> int | None:
        return None


class Reconcile(Machine):
    """Two waiting queues (orders, payments) matched oldest first within a tolerance."""
    tolerance_us = 5_000_000

    def step(self, row):
        side = int(row["_side"])
        queues = self.state.setdefault("q", [[], []])
        other, t, s = queues[1 - side], row["t"], row["seq"]
        out = []
        while other and other[0][0] < t - self.tolerance_us:
            wt, ws = other.pop(0)
            out.append(self._unmatched(1 - side, wt, ws))
        if other:
            wt, ws = other.pop(0)
            pair = (s, ws) if side == 0 else (ws, s)
            out.append(("matched", pair[0], pair[1], t))
        else:
            queues[side].append([t, s])
        return out

    def _unmatched(self, side, t, s):
        if side == 0:
            return ("unmatched_order", s, None, t + self.tolerance_us)
        return ("unmatched_payment", None, s, t + self.tolerance_us)

    def flush(self, watermark_us):
        out = []
        queues = self.state.get("q", [[], []])
        for side in (0, 1):
            while queues[side] and queues[side][0][0] + self.tolerance_us <= watermark_us:
                wt, ws = queues[side].pop(0)
                out.append(self._unmatched(side, wt, ws))
        if not queues[0] and not queues[1]:
            self.state.pop("q", None)
        return out

    def deadline(self):
        queues = self.state.get("q", [[], []])
        heads = [q[0][0] + self.tolerance_us for q in queues if q]
        return min(heads) if heads else None
