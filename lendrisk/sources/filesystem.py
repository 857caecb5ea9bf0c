"""File operations built on the Hadoop FileSystem API, so they work on any storage that Spark supports."""

from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries directly in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_disk_usage(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the file count and total size in bytes of ``path``, including subdirectories."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode("utf-8")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a string to a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode("utf-8"))


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. Raises ``OSError`` if ``new_path`` exists or the rename fails."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if exists(spark, new_path) or not fs.rename(
        hadoop_path, _get_fs_and_path(spark, new_path)[1]
    ):
        raise OSError(f"cannot rename {path} to {new_path}")


def hidden_sibling_path(path: str, purpose: str) -> str:
    """Return a unique sibling of ``path`` that Spark and Hadoop ignore when reading the parent directory."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}_{name}.{purpose}-{uuid4().hex}"


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small temporary file and rename it to ``path``, so readers never see a partial write."""
    temp_path = hidden_sibling_path(path, "draft")
    write_text(spark, temp_path, text)
    (fs, source), (_, target) = _get_fs_and_path(spark, temp_path), _get_fs_and_path(
        spark, path
    )
    # Some file systems only replace an existing file with an explicit OVERWRITE, which requires the FileContext API.
    if not fs.rename(source, target):
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
            source, target, options
        )


@contextmanager
def working_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary directory under ``parent`` and delete it recursively when the ``with`` block exits."""
    folder = f"{parent}/work-{uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash file metadata under ``paths`` to detect added, removed or rewritten files without reading their contents."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    count, digest = files.agg(
        F.count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count}:{digest}"
