"""Loading CSV text files into a line table, once each, in any number of runs."""

from __future__ import annotations

import re

from scorewise.session import new_work_dir
from scorewise.sources import text_files

# Made-up files with every kind of line end, odd names, and no lines at all.
FIRST = {"a.csv": b"\xef\xbb\xbfh1,h2\n1,2\r\n\n1,2\n", "deep/er/b+ c%20d.csv": b"x\ry\r\nlast", "empty.csv": b"", "day=1/e.csv": "é\n".encode()}
SECOND = {"deep/new[1]{x}*.csv": b"n1\nn2\n", "a.csv.copy": b"h1,h2\n1,2\n"}


def land(folder, files):
    for name, content in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)


def plain_lines(files):
    found = []
    for name, content in files.items():
        lines = re.split("\r\n|\n|\r", content.decode("utf-8-sig"))
        found += [(name, n, line) for n, line in enumerate(lines[:-1] if not lines[-1] else lines, 1)]
    return sorted(found)


def loaded(spark, base):
    rows = text_files.read_line_table(spark, base).collect()
    assert len({row.line_id for row in rows}) == len(rows) and all(row.landed_at for row in rows)
    return sorted((row.source_file, row.line_no, row.line) for row in rows)


def test_files_are_loaded_once(spark, tmp_path):
    folder, base = tmp_path / "landing", new_work_dir(spark, "lines")
    land(folder, FIRST)
    assert text_files.read_line_table(spark, base).count() == 0
    assert text_files.load_new_files(spark, str(folder), base) == 3
    assert loaded(spark, base) == plain_lines(FIRST)
    assert text_files.load_new_files(spark, str(folder), base) == 0
    land(folder, SECOND)
    assert text_files.load_new_files(spark, str(folder) + "/", base) == len(SECOND)
    assert loaded(spark, base) == plain_lines(FIRST | SECOND)
    ledger = {row.source_file: row for row in text_files.read_ledger(spark, base).collect()}
    assert set(ledger) == set(FIRST | SECOND) - {"empty.csv"} and ledger["a.csv"].n_lines == 4


def test_a_large_file_is_numbered_by_many_tasks(spark, tmp_path):
    lines = [f"{n}," + "x" * (n % 50) for n in range(20_000)]
    land(tmp_path / "in", {"dump.csv": "\r\n".join(lines).encode(), "small.csv": b"1\n2\n"})
    base, before = new_work_dir(spark, "lines"), spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "30001")
    try:
        assert spark.read.text(str(tmp_path / "in/dump.csv")).rdd.getNumPartitions() > 10
        text_files.load_new_files(spark, str(tmp_path / "in"), base)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [line for name, _, line in loaded(spark, base) if name == "dump.csv"] == lines
    numbers = [number for name, number, _ in loaded(spark, base) if name == "dump.csv"]
    assert numbers == list(range(1, 20_001))


def test_a_stopped_load_leaves_nothing(spark, tmp_path, monkeypatch):
    land(tmp_path / "in", FIRST)
    base = new_work_dir(spark, "lines")
    with monkeypatch.context() as broken:
        broken.setattr(text_files.storage, "commit", lambda *_: 1 / 0)
        try:
            text_files.load_new_files(spark, str(tmp_path / "in"), base)
        except ZeroDivisionError:
            pass
    assert loaded(spark, base) == []
    text_files.load_new_files(spark, str(tmp_path / "in"), base)
    assert loaded(spark, base) == plain_lines(FIRST)
