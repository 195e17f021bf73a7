"""File system utilities built on the same Hadoop FileSystem client that Spark uses for I/O."""

import re
from urllib.parse import unquote

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file, rather than a directory or glob pattern."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def get_data_file_sizes(spark: SparkSession, path: str, at_most: int) -> dict[str, int]:
    """Return the sizes in bytes of the first ``at_most`` data files at or under ``path``, keyed by file path."""
    fs, hadoop_path = _resolve_path(spark, path)
    sizes = {}
    file_iterator = fs.listFiles(hadoop_path, True) if fs.exists(hadoop_path) else None
    root = fs.makeQualified(hadoop_path).toString()
    while file_iterator and len(sizes) < at_most and file_iterator.hasNext():
        status = file_iterator.next()
        file_path = status.getPath().toString()
        if not re.search("/[_.]", file_path.removeprefix(root)):
            sizes[file_path] = status.getLen()
    return sizes


def count_row_groups(spark: SparkSession, parquet_file: str) -> int:
    """Read the row group count from a Parquet file's footer."""
    reader_class = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    reader = reader_class.open(
        spark._jsc.hadoopConfiguration(), _resolve_path(spark, parquet_file)[1]
    )
    try:
        return reader.getRowGroups().size()
    finally:
        reader.close()


def numbered_folders(spark: SparkSession, parent: str, prefix: str) -> list[int]:
    """Return the numeric suffixes of the ``<prefix>_<number>`` directories in ``parent``, in ascending order."""
    fs, pattern = _resolve_path(spark, f"{parent}/{prefix}_*")
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.globStatus(pattern)
    )
    # Format the listing as "{path,path}" in the JVM to avoid a Py4J round trip per path.
    listing = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
    return sorted(map(int, re.findall(rf"/{prefix}_(-?\d+)[,}}]", listing)))


def escape_glob_path(uri: str) -> str:
    """Decode a file URI and escape glob metacharacters so that Spark's readers treat it as a literal path."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(uri))


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches the glob ``pattern``."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def ensure_directory(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def move_parts(spark: SparkSession, written: str, table: str) -> None:
    """Move the part files of a completed write from ``written`` into the ``table`` directory, in task order."""
    fs, pattern = _resolve_path(spark, f"{written}/part-*")
    for status in fs.globStatus(pattern):
        source = status.getPath()
        if not fs.rename(
            source, _resolve_path(spark, f"{table}/{source.getName()}")[1]
        ):
            raise OSError(f"Could not move {source} to {table}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as model metadata, overwriting any existing file."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a file written by :func:`write_text`."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
