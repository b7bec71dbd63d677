"""Directory listings and small text file I/O on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterable
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession

# Fixed size of a value in a row, excluding variable-length string data.
VALUE_BYTES = 8


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists. Other errors, such as access denied, propagate."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def overlaps_any(spark: SparkSession, path: str, uris: Iterable[str]) -> bool:
    """Return whether a path equals, contains or is nested under any of the given URIs."""

    def to_prefix(uri: str) -> str:
        parts = urlsplit(uri)
        return f"{parts.scheme}://{parts.netloc}{unquote(parts.path).rstrip('/')}/"

    fs, hadoop_path = _resolve_path(spark, path)
    prefix = to_prefix(fs.makeQualified(hadoop_path).toUri().toString())
    return any(
        uri.startswith(prefix) or prefix.startswith(uri) for uri in map(to_prefix, uris)
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or [] if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def _max_decoded_bytes(chunk) -> int:
    """Return an upper bound on the size in bytes of a fully decoded Parquet column chunk."""
    value_count = chunk.getValueCount()
    primitive_type = chunk.getPrimitiveType()
    if primitive_type.getPrimitiveTypeName().name() != "BINARY":
        return value_count * (VALUE_BYTES + primitive_type.getTypeLength())
    statistics = chunk.getSizeStatistics()
    unencoded_bytes = statistics and statistics.getUnencodedByteArrayDataBytes().orElse(
        None
    )
    # Older writers omit the unencoded size, but no string can be larger than its column chunk.
    return value_count * VALUE_BYTES + (
        unencoded_bytes or value_count * chunk.getTotalUncompressedSize()
    )


def _to_python_list(java_list) -> list:
    return [java_list.get(i) for i in range(java_list.size())]


def estimate_uncompressed_size(
    spark: SparkSession, path: str
) -> tuple[int, int] | None:
    """Return upper bounds on (rows, decoded bytes) for a Parquet or uncompressed CSV file, else None."""
    if path.endswith(".csv"):
        size = total_bytes(spark, path)
        return size // len("x\n"), size
    if not path.endswith(".parquet"):
        return None
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    footer = reader.readFooter(
        spark._jsc.hadoopConfiguration(), _resolve_path(spark, path)[1]
    )
    row_groups = _to_python_list(footer.getBlocks())
    chunks = (
        chunk for group in row_groups for chunk in _to_python_list(group.getColumns())
    )
    return sum(group.getRowCount() for group in row_groups), sum(
        map(_max_decoded_bytes, chunks)
    )


class TemporaryFolder:
    """A uniquely named directory, deleted by `remove` or on application exit. Its parent is kept."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
        self._system, self._made = _resolve_path(spark, self.path)
        self._system.mkdirs(self._made)
        self._system.deleteOnExit(self._made)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._system.delete(self._made, True)


def create_temporary_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a `TemporaryFolder` that lasts until the application exits and return its path."""
    return TemporaryFolder(spark, parent, label).path


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or directory within one file system. The target must not exist."""
    fs, target_path = _resolve_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _resolve_path(spark, path)[1], target_path
    ):
        raise OSError(f"cannot move {path} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting any existing file."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raises `FileExistsError` if the path already exists."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_text(spark, temp_path, text)
    fs, hadoop_path = _resolve_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _resolve_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(path)
