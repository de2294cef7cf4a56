"""Which stored parts make up each table, committed for all tables at once.

Every refresh adds a part to the tables (``part=<name>`` folders) and never
changes older ones.  When all its tables are written it commits a snapshot: a
small JSON file that lists each table's parts.  Readers follow the newest
snapshot, so they see all tables of one refresh or none, and a refresh that
fails leaves the old state readable.  Going back to an earlier state means
committing its lists again.

Parts that no snapshot lists any more stay on disk; a lifecycle rule of the
storage can expire them.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Snapshot:
    """One committed state of all tables.

    ``loaded`` names the refresh whose record of loaded files belongs to this state, ``previous`` the
    snapshot that an undo returns to.  ``lineage`` is the number of the last snapshot that took rows
    away again; whatever is derived from an older lineage has to be rebuilt.
    """

    number: int = 0
    tables: dict[str, list[str]] = field(default_factory=dict)
    loaded: str | None = None
    previous: int | None = None
    lineage: int = 0


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _file_system(spark, path)
    return fs.exists(hadoop_path)


def newest_number(spark: SparkSession, folder: str, below: int | None = None) -> int | None:
    """The highest number among the ``<number>.json`` files of ``folder``."""
    fs, hadoop_path = _file_system(spark, folder)
    if not fs.exists(hadoop_path):
        return None
    names = [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
    numbers = [int(n.removesuffix(".json")) for n in names if n.endswith(".json") and n[0].isdigit()]
    return max((n for n in numbers if below is None or n < below), default=None)


def read_json(spark: SparkSession, path: str) -> dict:
    fs, hadoop_path = _file_system(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: dict) -> None:
    """Write under another name first and rename, so that no reader finds half a file."""
    fs, target = _file_system(spark, path)
    folder, name = path.rsplit("/", 1)
    _, draft = _file_system(spark, f"{folder}/_draft-{name}-{uuid.uuid4().hex}")
    stream = fs.create(draft)
    stream.write(bytearray(json.dumps(value).encode()))
    stream.close()
    if fs.exists(target) or not fs.rename(draft, target):
        raise RuntimeError(f"{path} exists: another run has committed it")


def copy_folder(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small folder; ``target`` appears only when it is complete."""
    fs, source_path = _file_system(spark, source)
    draft_name = f"{target}-draft-{uuid.uuid4().hex}"
    _, draft = _file_system(spark, draft_name)
    _, target_path = _file_system(spark, target)
    jvm = spark.sparkContext._jvm
    jvm.org.apache.hadoop.fs.FileUtil.copy(fs, source_path, fs, draft, False,
                                           spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.rename(draft, target_path):
        raise RuntimeError(f"could not create {target}")


def latest(spark: SparkSession, folder: str) -> Snapshot:
    """The newest committed snapshot; an empty one before the first refresh."""
    number = newest_number(spark, folder)
    return Snapshot() if number is None else Snapshot(**read_json(spark, f"{folder}/{number}.json"))


def load(spark: SparkSession, folder: str, number: int) -> Snapshot:
    return Snapshot() if number == 0 else Snapshot(**read_json(spark, f"{folder}/{number}.json"))


def commit(spark: SparkSession, folder: str, snapshot: Snapshot) -> None:
    write_json(spark, f"{folder}/{snapshot.number}.json", asdict(snapshot))
