"""Made-up row changes for tests, and plain models of their effects."""

from __future__ import annotations

import datetime as dt

CHANGE_SCHEMA = (
    "change_seq long, source_table string, op string, "
    "before struct<id:long,name:string,created_at:timestamp_ntz>, "
    "after struct<id:long,name:string,created_at:timestamp_ntz>"
)


def change_rows(ops):
    rows = []
    for seq, (op, old, new) in enumerate(ops, start=1):
        before = None if old is None else (old, f"n{seq}", dt.datetime(2026, 1, 1, 0, 0, seq % 60))
        after = None if new is None else (new, f"n{seq}", dt.datetime(2026, 1, 2, 0, 0, seq % 60))
        rows.append((seq, "user", op, before, after))
    return rows


def mutations_model(rows):
    target = []
    for seq, _, op, before, after in rows:
        kinds = []
        if op == "c":
            kinds = [(0, after)]
        elif op == "u" and (before and before[0]) == (after and after[0]):
            kinds = [(2, after)]
        elif op == "u":
            kinds = [(3, before), (0, after)]
        elif op == "d":
            kinds = [(3, before)]
        for kind, img in kinds:
            if img is None or img[0] is None:
                continue
            if kind == 0:
                target.append([img[0], img[2]])
            elif kind == 2:
                for t in target:
                    if t[0] == img[0]:
                        t[1] = img[2]
            elif kind == 3:
                target = [t for t in target if t[0] != img[0]]
    return sorted((i, c) for i, c in target)
