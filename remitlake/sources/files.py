"""File-system steps Spark's writers do not cover: naming report files and listing.

They go through the Hadoop FileSystem of the session, so the same code works on a
local disk, HDFS or an object store.  Only metadata operations run on the driver;
file contents are always written by executors.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path_class(spark: SparkSession):
    """Hadoop's Path class, looked up once: each step of a JVM package path is a
    round trip to the JVM, so classes are held rather than looked up per call."""
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path


def _fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _path_class(spark)(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """Names of the plain files directly in ``folder`` (sorted); [] when missing."""
    fs, p = _fs_and_path(spark, folder)
    if not fs.exists(p):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()]
    return sorted(n for n in names if n.endswith(suffix) and not n.startswith(("_", ".")))


def list_names(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    """Names of all files directly in ``folder`` with this ending, also those that Spark passes over."""
    fs, p = _fs_and_path(spark, folder)
    return sorted(name for name in (s.getPath().getName() for s in fs.listStatus(p) if s.isFile()) if name.endswith(suffix))


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy one file as a stream."""
    (source_fs, source_path), (target_fs, target_path) = _fs_and_path(spark, source), _fs_and_path(spark, target)
    spark.sparkContext._jvm.org.apache.hadoop.fs.FileUtil.copy(
        source_fs, source_path, target_fs, target_path, False, spark.sparkContext._jsc.hadoopConfiguration())


def list_dirs(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _fs_and_path(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run made."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Give a file written by this run its final name."""
    rename_into(spark, [(source, target)])


def write_empty_file(spark: SparkSession, path: str) -> None:
    fs, p = _fs_and_path(spark, path)
    fs.create(p, True).close()


def list_tree(spark: SparkSession, folder: str, suffix: str = "") -> dict[str, list[str]]:
    """Every data file one level of folders below ``folder``, grouped by the name of
    its folder, each group sorted.  One glob lists them all; reading the result costs
    a few calls on already-held JVM objects per file."""
    fs, _ = _fs_and_path(spark, folder)
    statuses = fs.globStatus(_path_class(spark)(f"{folder}/*/*{suffix}"))
    if statuses is None:
        return {}
    found: dict[str, list[str]] = {}
    for i in range(len(statuses)):
        path = statuses[i].getPath().toString()
        parent, name = path.rsplit("/", 1)
        if name.startswith(("_", ".")):
            continue
        found.setdefault(parent.rsplit("/", 1)[1], []).append(path)
    return {k: sorted(v) for k, v in found.items()}


def rename_into(spark: SparkSession, moves: list[tuple[str, str]]) -> None:
    """Rename many files written by this run (source, target); each target folder is
    created once."""
    if not moves:
        return
    path_class = _path_class(spark)
    fs, _ = _fs_and_path(spark, moves[0][1])
    made = set()
    for source, target in moves:
        dst = path_class(target)
        parent = target.rsplit("/", 1)[0]
        if parent not in made:
            fs.mkdirs(path_class(parent))
            made.add(parent)
        if not fs.rename(path_class(source), dst):
            raise OSError(f"could not rename {source} to {target}")
