"""A hand-worked tracker of nine bugs, made up for the tests.

Bugs 1 and 2 share an (assignee, reporter) pair, so the pair grain keeps only bug 2;
bug 2 also has a later product, a later component and a repeated assignee. Bug 3 is
resolved by its reporter and its OS text holds two keywords. Bugs 4 and 5 are not
finished or are duplicates. Bug 6 has a tie on its last resolution and an unknown
OS. Bug 7 has no CC rows, bug 8's product was not set by its reporter, and bug 9 is
closed with an empty resolution (kept, label 0).
"""

from __future__ import annotations

from fixcast import schemas
from fixcast.sources.tracker import Tracker, tracker_from_frames

REPORTS = [
    (1, 1000, 10, "RESOLVED", "FIXED"),
    (2, 2000, 10, "CLOSED", "WONTFIX"),
    (3, 3000, 11, "VERIFIED", "FIXED"),
    (4, 4000, 11, "NEW", None),
    (5, 5000, 12, "RESOLVED", "DUPLICATE"),
    (6, 6000, 12, "RESOLVED", "INVALID"),
    (7, 7000, 13, "CLOSED", "FIXED"),
    (8, 8000, 10, "RESOLVED", "FIXED"),
    (9, 9000, 11, "CLOSED", None),
]

LOGS = {
    "resolution": [
        (1, None, 1000, 10),
        (1, "FIXED", 1500, 20),
        (2, "WONTFIX", 2600, 20),
        (3, "FIXED", 3100, 11),
        (4, None, 4000, 11),
        (5, "DUPLICATE", 5100, 20),
        (6, "LATER", 6400, 19),
        (6, "INVALID", 6400, 20),
        (7, "FIXED", 7200, 21),
        (8, "FIXED", 8300, 22),
        (9, None, 9050, 20),
    ],
    "cc": [
        (1, None, 1000, 10),
        (1, "a", 1100, 20),
        (1, "b", 1200, 21),
        (2, None, 2000, 10),
        (3, None, 3000, 11),
        (3, "a", 3050, 20),
        (6, None, 6000, 12),
        (8, None, 8000, 10),
        (9, None, 9000, 11),
        (9, "a", 9010, 20),
        (9, "a", 9020, 20),
    ],
    "assigned_to": [
        (1, "x", 1000, 10),
        (2, "x", 2000, 10),
        (2, "x", 2100, 20),
        (3, "y", 3000, 11),
        (6, "x", 6000, 12),
        (6, "y", 6100, 19),
        (6, "z", 6200, 20),
        (7, "x", 7000, 13),
        (8, "x", 8000, 10),
        (9, "x", 9000, 11),
    ],
    "product": [
        (1, "Platform", 1000, 10),
        (2, "JDT", 2000, 10),
        (2, "PDE", 2100, 20),
        (3, "Platform", 3000, 11),
        (6, "CDT", 6000, 12),
        (7, "JDT", 7000, 13),
        (8, "JDT", 8000, 99),
        (9, "JDT", 9000, 11),
    ],
    "op_sys": [
        (1, "Windows XP", 1000, 10),
        (2, "Linux-GTK", 2000, 10),
        (3, "Unix All", 3000, 11),
        (6, "HP-UX", 6000, 12),
        (7, "All", 7000, 13),
        (8, "All", 8000, 10),
        (9, "Mac OS X", 9000, 11),
    ],
    "component": [
        (1, "UI", 1000, 10),
        (2, "UI", 2000, 10),
        (2, "Core", 2200, 20),
        (3, "UI", 3000, 11),
        (6, "Debug", 6000, 12),
        (7, "UI", 7000, 13),
        (8, "UI", 8000, 10),
        (9, "Core", 9000, 11),
    ],
}

BUGS_BY_BUG = [
    (1, "FIXED", 1000, 1500, 10, 20, 1, 2, "Platform", "Windows XP", "UI", 2),
    (2, "WONTFIX", 2000, 2600, 10, 20, 2, 0, "JDT", "Linux-GTK", "Core", 2),
    (3, "FIXED", 3000, 3100, 11, 11, 1, 1, "Platform", "Unix All", "UI", 1),
    (6, "INVALID", 6000, 6400, 12, 20, 3, 0, "CDT", "HP-UX", "Debug", 1),
    (9, "", 9000, 9050, 11, 20, 1, 2, "JDT", "Mac OS X", "Core", 1),
]
BUGS_BY_PAIR = [r for r in BUGS_BY_BUG if r[0] != 1]

FEATURES_BY_PAIR = [
    (2, 0.0, 600.0, 2.0, 0.0, 0.0, 3.0, 0.0, 0.0, 0.0, 2.0, 0.0),
    (3, 1.0, 100.0, 1.0, 1.0, 1.0, 4.0, 1.0, 0.5, 1.0, 1.0, 1.0),
    (6, 0.0, 400.0, 3.0, 0.0, 2.0, 0.0, 0.0, 0.0, 2.0, 1.0, 0.0),
    (9, 0.0, 50.0, 1.0, 2.0, 0.0, 2.0, 0.0, 0.5, 0.0, 1.0, 0.0),
]


def frames(spark, extra: dict[str, list[tuple]] | None = None) -> dict:
    out = {"reports": spark.createDataFrame(REPORTS, schemas.REPORTS)}
    for name in schemas.LOG_TABLES:
        rows = LOGS.get(name, []) + (extra or {}).get(name, [])
        out[name] = spark.createDataFrame(rows, schemas.LOG)
    return out


def tracker(spark, extra: dict[str, list[tuple]] | None = None) -> Tracker:
    return tracker_from_frames(spark, frames(spark, extra))
