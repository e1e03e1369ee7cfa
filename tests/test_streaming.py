"""Streams over change-log files arriving in several drops, with a restart between."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq

from fixcast.streaming import state


def _drop(folder, name: str, rows: list[tuple]) -> None:
    table = pa.table(
        {
            "id": pa.array([r[0] for r in rows], pa.int64()),
            "what": pa.array([r[1] for r in rows], pa.string()),
            "when": pa.array([r[2] for r in rows], pa.int64()),
            "who": pa.array([r[3] for r in rows], pa.int64()),
        }
    )
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, str(folder / f"{name}.parquet"))


def _as_dict(df, key="bug_id"):
    return {r[key]: tuple(r[c] for c in df.columns if c != key) for r in df.collect()}


def test_latest_resolution_survives_a_restart_and_ignores_late_rows(spark, tmp_path):
    src = tmp_path / "resolution"
    sink, ck = str(tmp_path / "state"), str(tmp_path / "checkpoint")
    _drop(src, "a", [(1, "FIXED", 100, 5), (2, "", 50, 6), (2, "WONTFIX", 70, None)])
    first = state.latest_resolution(spark, str(src), sink, ck)
    assert _as_dict(first) == {1: (100, 5), 2: (70, None)}
    # A later drop: a late, older row for bug 1, a repeat, and a tie at bug 2's time.
    _drop(src, "b", [(1, "", 90, 9), (1, "FIXED", 100, 5), (2, "INVALID", 70, 4), (3, None, 10, 1)])
    second = state.latest_resolution(spark, str(src), sink, ck)
    assert _as_dict(second) == {1: (100, 5), 2: (70, 4), 3: (10, 1)}
    # Running again with nothing new changes nothing.
    again = state.latest_resolution(spark, str(src), sink, ck)
    assert _as_dict(again) == _as_dict(second)


def test_activity_counts_count_a_far_repeat_once(spark, tmp_path):
    # The CC values (mail addresses) and ids are made up for the test.
    a_src, c_src = tmp_path / "assigned_to", tmp_path / "cc"
    sink, ck = str(tmp_path / "state"), str(tmp_path / "checkpoint")
    _drop(a_src, "a", [(1, "x", 10, 1), (1, "x", 20, 1)])
    _drop(c_src, "a", [(1, "", 10, 1), (2, None, 5, 2)])
    first = state.activity_counts(spark, str(a_src), str(c_src), sink, ck)
    assert _as_dict(first) == {1: (2, 1), 2: (0, 1)}
    _drop(a_src, "b", [(1, "x", 10, 1), (3, "y", 1, 3)])
    _drop(c_src, "b", [(1, "", 10, 1), (1, "m@x", 11, 4), (2, "", 5, 2)])
    second = state.activity_counts(spark, str(a_src), str(c_src), sink, ck)
    assert _as_dict(second) == {1: (2, 2), 2: (0, 1), 3: (1, 0)}


def test_latest_component_keeps_the_newer_value(spark, tmp_path):
    src = tmp_path / "component"
    sink, ck = str(tmp_path / "state"), str(tmp_path / "checkpoint")
    _drop(src, "a", [(1, "UI", 100, 1), (1, "Core", 100, 2), (2, "Débogage", 5, 1)])
    assert _as_dict(state.latest_component(spark, str(src), sink, ck)) == {1: ("UI",), 2: ("Débogage",)}
    _drop(src, "b", [(1, "Text", 50, 1), (2, "Debug", 6, 1)])
    assert _as_dict(state.latest_component(spark, str(src), sink, ck)) == {1: ("UI",), 2: ("Debug",)}
