"""Archive with shared content: exact restores, little new content for small changes, stops."""

import hashlib
import io
import random

import pytest
from pyspark.sql import functions as F

from landwise.operators import chunks as cutting
from landwise.sinks import shared_archive
from landwise.sinks.shared_archive import archive_once, restore


def made_up_lines(n: int, seed: int) -> list[bytes]:
    r = random.Random(seed)
    return [b"%d,%d,made up for this test\n" % (i, r.getrandbits(60)) for i in range(n)]


def listing(spark, folder, files: dict[str, bytes]):
    for name, data in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(data)
    rows = [(name, str(folder / name), at) for at, name in enumerate(files)]
    return spark.createDataFrame(rows, "source string, path string, at long").select(
        "source", "path", F.timestamp_seconds("at").alias("arrived_at"))


@pytest.mark.parametrize("data", [
    b"", b"x", bytes(300_000), random.Random(1).randbytes(9_000_000), b"".join(made_up_lines(20_000, 2)),
], ids=["empty", "one byte", "zeros", "random", "lines"])
def test_chunks_hold_the_whole_stream_and_dont_depend_on_reads(data, monkeypatch):
    parts = list(cutting.chunks(io.BytesIO(data)))
    assert b"".join(parts) == data
    assert all(cutting.SMALLEST <= len(p) <= cutting.LARGEST for p in parts[:-1])
    monkeypatch.setattr(cutting, "READ_BYTES", 100_003)
    assert list(cutting.chunks(io.BytesIO(data))) == parts


def test_files_are_restored_and_shared_content_is_stored_once(spark, tmp_path):
    lines = made_up_lines(60_000, 3)
    files = {
        "a/first.csv": b"".join(lines),
        "a/again.csv": b"".join(lines),
        "b/inserted.csv": b"".join([*lines[:30_000], b"one more line\n", *lines[30_000:]]),
        "b/first line gone.csv": b"".join(lines[1:]),
        "b/changed.csv": b"".join([*lines[:50_000], b"another line\n", *lines[50_001:]]),
        "empty.csv": b"",
    }
    listed, archive = listing(spark, tmp_path / "in", files), str(tmp_path / "archive")
    stored = {r.source: r for r in archive_once(spark, listed, archive).collect()}
    assert {name: r.bytes for name, r in stored.items()} == {name: len(data) for name, data in files.items()}
    assert 0 < stored["a/first.csv"].new_bytes <= len(files["a/first.csv"])
    assert stored["a/again.csv"].new_bytes == stored["empty.csv"].new_bytes == 0
    similar = [stored[name].new_bytes for name in files if name.startswith("b/")]
    assert min(similar) > 0 and sum(similar) / len(similar) < 64 << 10

    restored = {r.source: r.sha256 for r in restore(spark, archive, str(tmp_path / "out")).collect()}
    assert restored == {name: hashlib.sha256(data).hexdigest() for name, data in files.items()}
    assert all((tmp_path / "out" / name).read_bytes() == data for name, data in files.items())
    assert [r.source for r in restore(spark, archive, names=["b/changed.csv"]).collect()] == ["b/changed.csv"]

    assert {r.new_bytes for r in archive_once(spark, listed, archive).collect()} == {0}
    # A new version takes the place of the old one, also if it is an even older one.
    for data in (b"new", b"", b"new"):
        archive_once(spark, listing(spark, tmp_path / "in", {"empty.csv": data}), archive)
        restored["empty.csv"] = hashlib.sha256(data).hexdigest()
        assert {r.source: r.sha256 for r in restore(spark, archive).collect()} == restored


def test_a_run_that_stops_leaves_earlier_files_restorable(spark, tmp_path, monkeypatch):
    old, new = b"".join(made_up_lines(3_000, 4)), b"".join(made_up_lines(3_000, 5))
    archive = str(tmp_path / "archive")
    archive_once(spark, listing(spark, tmp_path / "in", {"old": old}), archive)
    both = listing(spark, tmp_path / "in", {"old": old, "new": new})

    def stop(recipes):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(shared_archive, "_latest", stop)
        with pytest.raises(KeyboardInterrupt):
            archive_once(spark, both, archive)
    # What a stop in the middle of a write leaves: files without the mark of an end.
    for part in ("contents", "recipes"):
        done = next((tmp_path / "archive" / part).iterdir())
        half = tmp_path / "archive" / part / "stopped"
        half.mkdir()
        for f in done.glob("part-*"):
            (half / f.name).write_bytes(f.read_bytes())
    assert [(r.source, r.sha256) for r in restore(spark, archive).collect()] == [("old", hashlib.sha256(old).hexdigest())]
    archive_once(spark, both, archive)
    assert {r.source: r.sha256 for r in restore(spark, archive).collect()} == {
        "old": hashlib.sha256(old).hexdigest(), "new": hashlib.sha256(new).hexdigest()}
