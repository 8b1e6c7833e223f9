"""File operations that Spark does not expose, for any Hadoop-compatible file system."""

import posixpath
import re
from collections.abc import Collection

from pyspark.sql import SparkSession

# The fixed schema of Spark's binaryFile source. Files are opened only if the content column is selected.
LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop file system and fully qualified Hadoop path for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs, fs.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` with its scheme, so it resolves identically on every node and in the catalog."""
    return get_filesystem_and_path(spark, path)[1].toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the qualified path with special characters percent-encoded."""
    return get_filesystem_and_path(spark, path)[1].toUri().toASCIIString()


def escape_glob(path: str) -> str:
    """Escape glob characters such as ``[`` and ``*`` so Spark's readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths directly inside a small folder, or an empty list if it does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().toString() for status in fs.listStatus(hadoop_path))


def list_underscore_files(
    spark: SparkSession, folder: str
) -> list[tuple[str, int, int]]:
    """List the underscore-prefixed entries Spark ignores, as (relative path, size in bytes, mtime in ms)."""
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    root = hadoop_path.toString()
    entries = []
    glob_prefix = escape_glob(hadoop_path.toString())

    def glob_status(pattern: str):
        return fs.globStatus(spark._jvm.org.apache.hadoop.fs.Path(pattern)) or []

    while len(glob_status(f"{glob_prefix}/*")):
        for status in glob_status(f"{glob_prefix}/_*"):
            relative_path = status.getPath().toString().removeprefix(f"{root}/")
            entries.append(
                (relative_path, status.getLen(), status.getModificationTime())
            )
        glob_prefix += "/[^_.]*"
    return entries


def find_first_data_file(spark: SparkSession, folder: str) -> list[str] | None:
    """Return the path components, relative to ``folder``, of the first file visible to Spark, or None."""
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return None
    root = hadoop_path.toString()
    file_iterator = fs.listFiles(hadoop_path, True)
    while file_iterator.hasNext():
        parts = (
            file_iterator.next()
            .getPath()
            .toString()
            .removeprefix(f"{root}/")
            .split("/")
        )
        if not any(part.startswith(("_", ".")) for part in parts):
            return parts
    return None


def has_data_files(spark: SparkSession, folder: str) -> bool:
    return find_first_data_file(spark, folder) is not None


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if not fs.rename(hadoop_path, get_filesystem_and_path(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")


def list_data_files(
    spark: SparkSession, folder: str, subfolders: Collection[str]
) -> set[str]:
    """List the entries visible to Spark directly inside ``subfolders``, as paths relative to ``folder``."""
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    root = hadoop_path.toString()
    as_path = spark._jvm.org.apache.hadoop.fs.Path
    return {
        posixpath.join(subfolder, name)
        for subfolder in subfolders
        if fs.exists(subfolder_path := as_path(f"{root}/{subfolder}"))
        for status in fs.listStatus(subfolder_path)
        if not (name := status.getPath().getName()).startswith(("_", "."))
    }


def move_files(
    spark: SparkSession, folder: str, destination: str, names: Collection[str]
) -> None:
    """Move the named files to the same relative paths under ``destination``, skipping any that already exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    source = hadoop_path.toString()
    target = qualify_path(spark, destination)
    as_path = spark._jvm.org.apache.hadoop.fs.Path
    for subfolder in set(map(posixpath.dirname, names)):
        fs.mkdirs(as_path(f"{target}/{subfolder}"))
    for name in names:
        target_path = as_path(f"{target}/{name}")
        if not fs.exists(target_path) and not fs.rename(
            as_path(f"{source}/{name}"), target_path
        ):
            raise OSError(f"could not move {source}/{name} to {target_path}")


def move_data(spark: SparkSession, folder: str, destination: str) -> None:
    """Move the data files in ``folder`` to the same relative paths under ``destination``, keeping existing files."""
    fs, target_root = get_filesystem_and_path(spark, destination)
    as_path = spark._jvm.org.apache.hadoop.fs.Path

    def move_children(source, target) -> None:
        for status in fs.listStatus(source):
            source_path = status.getPath()
            name = source_path.getName()
            if name.startswith(("_", ".")):
                continue
            target_path = as_path(target, name)
            if fs.exists(target_path) and status.isDirectory():
                move_children(source_path, target_path)
            elif not fs.rename(source_path, target_path):
                raise OSError(f"could not move {source_path} to {target_path}")

    fs.mkdirs(target_root)
    move_children(get_filesystem_and_path(spark, folder)[1], target_root)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    write_bytes(spark, f"{path}.draft", text.encode())
    rename(spark, f"{path}.draft", path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
