"""Result files that grow between polls, while a line is half written, and in pieces."""

from __future__ import annotations

import os

from loadlens.streaming import growing_files as growing

LINE = "{0},5,home,200,OK,t,text,{1},,1,1,1,1,http://x,1,0,1\n"


def test_each_line_arrives_once(spark, tmp_path):
    folder = tmp_path / "files" / "simulation=web" / "env=a%2Fb" / "test_type=load" / "build_id=007" / "lg_id=lg 1"
    os.makedirs(folder)
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "ck")
    polls = [
        ("timeStamp,elapsed,label\n" + LINE.format(1000, "true") + "3000,7,ho", (2, 1, 0, 0)),
        ("me,200,OK,t,text,false\n\nbroken\n", (5, 2, 1, 1)),
        ("", (5, 2, 1, 1)),
        (LINE.format(2000, "true") * 2, (7, 4, 1, 1)),
    ]
    for text, expected in polls:
        with open(folder / "results.jtl", "a") as file:
            file.write(text)
        growing.follow_result_files(spark, str(tmp_path / "files"), table, checkpoint, available_now=True).awaitTermination()
        (row,) = growing.read_progress(spark, table).collect()
        assert (row.lines, row.samples, row.failed, row.rejected) == expected
        assert (row.env, row.build_id, row.lg_id, row.file_name) == ("a/b", "007", "lg 1", "results.jtl")
    assert row.last_ts.timestamp() == 3
    assert spark.read.parquet(f"{table}/samples").count() == 4 and spark.read.parquet(f"{table}/rejects").count() == 1


def test_pieces_share_no_line(tmp_path, monkeypatch):
    folder = tmp_path / "/".join(f"{c}=x" for c in growing.FILE[:-1])
    os.makedirs(folder)
    (folder / "f").write_text("".join(f"{'y' * (n % 7)}\n" for n in range(200)) + "unfinished")
    reader = growing.GrowingFilesReader(str(tmp_path))
    for size in (1, 3, 10, 1000):
        monkeypatch.setattr(growing, "PIECE_BYTES", size)
        lines = [row for piece in reader.partitions({}, reader.latestOffset()) for row in reader.read(piece)]
        assert [len(row[-1]) for row in lines] == [n % 7 for n in range(200)]


def test_small_files_share_a_task(tmp_path):
    folder = tmp_path / "/".join(f"{c}=x" for c in growing.FILE[:-1])
    os.makedirs(folder)
    for n in range(50):
        (folder / f"f{n}").write_text(f"{n}\n")
    reader = growing.GrowingFilesReader(str(tmp_path))
    (task,) = reader.partitions({}, reader.latestOffset())
    assert sorted(int(row[-1]) for row in reader.read(task)) == list(range(50))
