"""An archive that stores content which files share once, and restores every file exactly.

Files are cut into chunks by their content.  ``contents`` holds every distinct
chunk under its hash; ``recipes`` lists the chunks of each file in order.  Each run
adds one Parquet folder to both, contents first, and changes no earlier one.  Folders
of a run that stopped in between are ignored, so every file with a recipe has all
its chunks, each once.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landwise.operators.chunks import chunks
from landwise.session import new_run_dir
from landwise.sinks import fs

_LISTED = "source string, at bigint, start bigint, bytes bigint, hash binary"
_RESTORED = "source string, bytes bigint, sha256 string"
# Contents leave a Python worker in batches of about this size.
BATCH_BYTES = 8 << 20


def _list_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["source", "at", "start", "bytes", "hash"]
    for batch in batches:
        for file in batch.to_pylist():
            system, path = fs.resolve(file["path"])
            rows, start = [], 0
            with system.open_input_stream(path) as stream:
                for at, chunk in enumerate(chunks(stream)):
                    rows.append((file["source"], at, start, len(chunk), hashlib.sha256(chunk).digest()))
                    start += len(chunk)
                    if len(rows) == 10_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names)
                        rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names)


def _read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read the listed parts of files; parts of one file come one after another."""
    path = stream = None
    hashes, data, size = [], [], 0
    for batch in batches:
        for part in batch.to_pylist():
            if part["path"] != path:
                if stream:
                    stream.close()
                path = part["path"]
                system, name = fs.resolve(path)
                stream = system.open_input_file(name)
            stream.seek(part["start"])
            chunk = stream.read(part["bytes"])
            if hashlib.sha256(chunk).digest() != part["hash"]:
                raise OSError(f"{path} changed while it was archived")
            hashes.append(part["hash"])
            data.append(chunk)
            size += len(chunk)
            if size >= BATCH_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array(hashes, pa.binary()), pa.array(data, pa.binary())], ["hash", "data"])
                hashes, data, size = [], [], 0
    if stream:
        stream.close()
    if hashes:
        yield pa.RecordBatch.from_arrays([pa.array(hashes, pa.binary()), pa.array(data, pa.binary())], ["hash", "data"])


def _finished(spark: SparkSession, archive: str, part: str) -> DataFrame | None:
    folders = fs.finished_folders(fs.join(archive, part))
    return spark.read.parquet(*folders) if folders else None


def archive_once(spark: SparkSession, files: DataFrame, archive: str) -> DataFrame:
    """Archive files and return, for each, source, bytes and new_bytes.

    ``files`` has source (a unique name), path and arrived_at.  ``new_bytes`` is the
    content that had to be stored for the file: neither the archive nor an earlier
    file of this run holds it.  A file that is archived again under its name is a new
    version, or nothing at all if it hasn't changed.
    """
    run = uuid.uuid4().hex[:12]
    contents, recipes = _finished(spark, archive, "contents"), _finished(spark, archive, "recipes")
    work = new_run_dir(spark, "shared-archive")
    tasks = max(1, min(files.count(), 4 * spark.sparkContext.defaultParallelism))
    files.select("source", "path").repartition(tasks, "source").mapInArrow(_list_chunks, _LISTED).write.parquet(f"{work}/chunks")
    listed = spark.read.parquet(f"{work}/chunks")

    # The first file with a chunk stores it.
    order = F.struct("arrived_at", "source", "at")
    first = (listed.join(files.select("source", "arrived_at", "path"), "source").groupBy("hash")
             .agg(F.min_by(F.struct("source", "path", "start", "bytes"), order).alias("part")))
    if contents:
        first = first.join(contents.select("hash"), "hash", "left_anti")
    first.select("hash", "part.*").write.parquet(f"{work}/new")
    new = spark.read.parquet(f"{work}/new")
    # Ranges of paths and positions, so that one large new file is read by several tasks.
    (new.repartitionByRange("path", "start").sortWithinPartitions("path", "start").select("path", "start", "bytes", "hash")
     .mapInArrow(_read_chunks, "hash binary, data binary").write.parquet(fs.join(archive, "contents", run)))

    # A file's version is named by its chunks: their number and two sums over position and hash.
    version = F.concat_ws("-", F.count("*"), F.bit_xor(F.xxhash64("at", "hash")), F.bit_xor(F.xxhash64("hash", "at")))
    versions = listed.groupBy("source").agg(F.sum("bytes").alias("bytes"), version.alias("version"))
    changed = versions.select("source", "version")
    if recipes:
        changed = changed.join(_latest(recipes), ["source", "version"], "left_anti")
    (listed.join(changed, "source").select("source", "version", "at", "hash", F.current_timestamp().alias("archived_at"))
     .write.parquet(fs.join(archive, "recipes", run)))
    stored = new.groupBy("source").agg(F.sum("bytes").alias("new_bytes"))
    return (versions.join(stored, "source", "left")
            .select("source", "bytes", F.coalesce("new_bytes", F.lit(0)).alias("new_bytes")))


def _latest(recipes: DataFrame) -> DataFrame:
    last = F.max(F.struct("archived_at", "version")).alias("last")
    return recipes.groupBy("source").agg(last).select("source", "last.*")


def _put_together(target: str | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = digest = out = None
        size = 0

        def finish() -> pa.RecordBatch:
            if out:
                out.close()
                system.move(partial, path)
            return pa.RecordBatch.from_pylist([{"source": source, "bytes": size, "sha256": digest.hexdigest()}])

        for batch in batches:
            for name, data in zip(batch.column("source").to_pylist(), batch.column("data"), strict=True):
                if name != source:
                    if source is not None:
                        yield finish()
                    source, digest, size = name, hashlib.sha256(), 0
                    if target:
                        system, path = fs.resolve(fs.join(target, name))
                        folder = path.rsplit("/", 1)[0]
                        system.create_dir(folder, recursive=True)
                        partial = f"{folder}/.restoring-{os.urandom(8).hex()}"
                        out = system.open_output_stream(partial)
                content = data.as_buffer()
                digest.update(content)
                size += content.size
                if out:
                    out.write(content)
        if source is not None:
            yield finish()

    return run


def restore(spark: SparkSession, archive: str, target: str | None = None, names: list[str] | None = None) -> DataFrame:
    """Put archived files together again, the latest version of each, from the archive alone.

    They are written under ``target``, if given, each by one task in order, and never
    left there in part under their names.  ``names`` picks some files.  Returns source,
    bytes and sha256 of each.
    """
    recipes, contents = _finished(spark, archive, "recipes"), _finished(spark, archive, "contents")
    if recipes is None:
        raise FileNotFoundError(f"no finished archive in {archive}")
    if names is not None:
        recipes = recipes.where(F.col("source").isin(names))
    recipes = recipes.join(_latest(recipes), ["source", "version", "archived_at"])
    parts = recipes.join(contents, "hash").repartition("source").sortWithinPartitions("source", "at")
    report = f"{new_run_dir(spark, 'restored')}/files"
    parts.select("source", "data").mapInArrow(_put_together(target), _RESTORED).write.parquet(report)
    return spark.read.parquet(report)
