"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import posixpath
import time
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import quote

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

join = posixpath.join

# Hidden directory next to a table that archives its previous contents. Retention is up to the table's owner.
REPLACED = "_replaced"


def escape_file_name(name: str) -> str:
    """Percent-encode a string for use as a file name. Hadoop treats slashes, colons and wildcards specially."""
    return quote(name, safe="")


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """List the directory entries visible to Spark. Return an empty list if the directory does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # A table can have many files. Join their paths in the JVM to fetch them in a single Py4J call.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = (
        _get_java_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    names = map(posixpath.basename, listing.split("\0"))
    return sorted(name for name in names if name and not name.startswith(("_", ".")))


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file."""
    with draft_for(spark, path) as staging_path:
        fs, hadoop_path = _get_fs_and_path(spark, staging_path)
        with closing(fs.create(hadoop_path)) as stream:
            stream.write(text.encode())
        rename(spark, staging_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. Fail if ``new_path`` exists, as Hadoop would nest the source inside a directory."""
    fs, source = _get_fs_and_path(spark, path)
    _, target = _get_fs_and_path(spark, new_path)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"cannot rename {path} to {new_path}")


@contextmanager
def own_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named temporary directory that Spark readers ignore, and delete it on exit."""
    path = join(parent, f"_draft-{uuid.uuid4().hex}")
    fs, temp_dir = _get_fs_and_path(spark, path)
    fs.mkdirs(temp_dir)
    try:
        yield path
    finally:
        fs.delete(temp_dir, True)


@contextmanager
def draft_for(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path next to ``path``, for output that the caller then renames to ``path``."""
    with own_folder(spark, posixpath.dirname(path.rstrip("/"))) as temp_dir:
        yield join(temp_dir, "content")


@contextmanager
def replacement_for(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that replaces ``path`` if the block succeeds. The old data is archived, not deleted.

    Between the swap's two renames, or after a crash between them, ``resolve_read_path`` points to the old data.
    """
    with draft_for(spark, path) as staging_path:
        yield staging_path
        finalize_swap(spark, path)
        if exists(spark, path):
            rename(spark, path, _replaced(path))
        rename(spark, staging_path, path)
        finalize_swap(spark, path)


def resolve_read_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or the location of its previous contents if it is missing because of an incomplete swap."""
    return (
        _replaced(path)
        if not exists(spark, path) and exists(spark, _replaced(path))
        else path
    )


def finalize_swap(spark: SparkSession, path: str) -> None:
    """Finish a pending swap: archive the old data, or restore it if the new data was never committed."""
    if exists(spark, _replaced(path)):
        rename(
            spark,
            _replaced(path),
            _new_archive_path(path) if exists(spark, path) else path,
        )


def archive_folder(spark: SparkSession, path: str) -> None:
    """Move a directory to the archive, hiding it from readers."""
    rename(spark, path, _new_archive_path(path))


def _new_archive_path(path: str) -> str:
    return _replaced(path, f"until-{time.time_ns()}")


def _replaced(path: str, label: str = "outgoing") -> str:
    parent, name = posixpath.split(path.rstrip("/"))
    return join(parent, REPLACED, name, label)


def _get_java_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, class_name)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
