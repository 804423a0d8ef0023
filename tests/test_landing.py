"""Loads of files that the tests land themselves."""

from __future__ import annotations

import contextlib
import io
import os

from adtally.sources.change_logs import import_change_logs
from adtally.sources.landing import finished_loads, load_new_files, loaded_rows

COLUMNS = "name string, n int"


def land(root, client: str, day: str, text: str):
    folder = root / f"client_id={client}" / f"day={day}"
    folder.mkdir(parents=True, exist_ok=True)
    (folder / "report.csv").write_text("name,n\n" + text)


def test_each_file_is_taken_once_and_a_changed_one_anew(spark, tmp_path):
    landed, store = tmp_path / "landed", str(tmp_path / "store")
    load = lambda: load_new_files(spark, str(landed), store, COLUMNS)
    rows = lambda: sorted(tuple(r) for r in loaded_rows(spark, store).collect())
    land(landed, "007", "2026-01-01", "a,1\nb,2\n")
    land(landed, "007", "2026-01-02", "a,3\n")
    land(landed, "8", "2026-01-01", "c,4\n")
    assert load() and not load()
    first = [("007", "a", 1, 1), ("007", "a", 3, 1), ("007", "b", 2, 1), ("8", "c", 4, 1)]
    assert rows() == first
    land(landed, "007", "2026-01-01", "a,10\n")
    land(landed, "8", "2026-01-01", "")
    land(landed, "8", "2026-01-03", "d,5\n")
    # A load that wrote its rows but not its list of files doesn't count, and is repeated.
    assert load()
    stopped = finished_loads(spark, store)[-1].removeprefix("file:")
    os.remove(f"{stopped}/files/_SUCCESS")
    assert rows() == first
    assert load() and not load()
    assert rows() == [("007", "a", 3, 1), ("007", "a", 10, 2), ("8", "d", 5, 2)]


def test_folders_without_new_files_are_not_read(spark, tmp_path, monkeypatch):
    plans = io.StringIO()
    for day in ("2026-01-01", "2026-01-02"):
        land(tmp_path / "landed", "7", day, "a,1\n")
        join = type(spark.range(1)).join

        def explained(self, *args):
            joined = join(self, *args)
            with contextlib.redirect_stdout(plans):
                joined.explain()
            return joined

        monkeypatch.setattr(type(spark.range(1)), "join", explained)
        load_new_files(spark, str(tmp_path / "landed"), str(tmp_path / "store"), COLUMNS)
        monkeypatch.undo()
    scans = [line for line in plans.getvalue().splitlines() if "FileScan csv" in line]
    assert len(scans) == 2 and all("dynamicpruning" in line for line in scans)


def test_damaged_logs_give_no_rows(spark, tmp_path):
    """Made-up log entries."""
    def log(client: str, day: str, *lines: str):
        folder = tmp_path / "logs" / f"client_id={client}" / f"log={day}"
        folder.mkdir(parents=True)
        (folder / "log.json").write_text("\n".join(lines))

    entry = lambda i, at="": f'{{"action_id":{i}{at},"entity_id":"00{i}","dry_run":false}}'
    at = lambda time: f',"logged_at":"2026-01-0{time}Z"'
    log("007", "undated", entry(1))
    log("007", "2026-01-02", entry(3, at("2T10:00:00.000002")), entry(2, at("2T10:00:00.000003")))
    log("007", "2026-01-01", entry(9, at("1T10:00:00.000000")))
    log("007", "2026-01-03", entry(4, at("3T10:00:00.000000")), '{"action_id":5,"enti')
    log("007", "combined", entry(6))
    got = import_change_logs(spark, f"{tmp_path}/logs", f"{tmp_path}/out").orderBy("seq").collect()
    assert [(r.client_id, r.seq, r.action_id, r.entity_id) for r in got] == [
        ("007", 1, 9, "009"), ("007", 2, 3, "003"), ("007", 3, 2, "002"), ("007", 4, 1, "001")]
    assert got[1].logged_at.microsecond == 2
    damaged = spark.read.parquet(f"{tmp_path}/out/damaged").collect()
    assert len(damaged) == 1 and "2026-01-03" in damaged[0].path
    combined = spark.read.text(f"{tmp_path}/out/combined/client_id=007").collect()
    assert [r.value[:14] for r in combined] == [f'{{"action_id":{i}' for i in (9, 3, 2, 1)]
