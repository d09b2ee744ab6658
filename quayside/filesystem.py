"""File system operations that Spark's readers and writers don't provide.

These use the Hadoop FileSystem API, so they work for any path that Spark can read. None of them
deletes a path passed in by the caller.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession


def _java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _open(spark: SparkSession, path: str):
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _open(spark, path)
    return fs.exists(hadoop_path)


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names directly under ``folder``, or an empty list if it doesn't exist."""
    fs, hadoop_path = _open(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    if not statuses:
        return []
    paths = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    # Py4J transfers one string, "{<folder>/a,<folder>/b}", much faster than thousands of objects.
    joined_paths = _java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    parent = statuses[0].getPath().getParent().toString()
    return f",{joined_paths[1:-1]}".split(f",{parent}/")[1:]


def listed_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of ``df``, without collecting the list into Python."""
    spark = df.sparkSession
    array_seq_class = _java_class(spark, "scala.collection.immutable.ArraySeq")
    uris = array_seq_class.unsafeWrapArray(df._jdf.inputFiles())
    encoder = _java_class(spark, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, encoder).toDF(), spark
    ).toDF("uri")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _open(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _open(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def modified(spark: SparkSession, path: str) -> datetime:
    """Return the file's last modification time in UTC."""
    fs, hadoop_path = _open(spark, path)
    millis = fs.getFileStatus(hadoop_path).getModificationTime()
    return datetime.fromtimestamp(millis / 1000, UTC)


def qualified_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with its scheme and host, making it independent of the working directory."""
    fs, hadoop_path = _open(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path, without scheme or host."""
    fs, hadoop_path = _open(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def make_directory(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _open(spark, folder)
    fs.mkdirs(hadoop_path)


@contextmanager
def new_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a unique temporary directory under ``parent`` and delete it when the block exits."""
    temp_dir = _unique_dir_path(spark, parent)
    try:
        yield temp_dir
    finally:
        fs, hadoop_path = _open(spark, temp_dir)
        fs.delete(hadoop_path, True)


def create_app_temp_dir(spark: SparkSession, parent: str) -> str:
    """Like :func:`new_folder`, but the directory is deleted when the application exits."""
    temp_dir = _unique_dir_path(spark, parent)
    fs, hadoop_path = _open(spark, temp_dir)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


def _unique_dir_path(spark: SparkSession, parent: str) -> str:
    folder = f"{parent}/quayside-{uuid.uuid4().hex}"
    make_directory(spark, folder)
    return folder


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = _open(spark, path)
    fs.create(hadoop_path, False).close()


def supports_non_ascii_paths(spark: SparkSession, folder: str) -> bool:
    """Check for non-ASCII path support, which the JVM lacks on local disks in the C locale."""
    encoding = _java_class(spark, "java.lang.System").getProperty("sun.jnu.encoding")
    return encoding == "UTF-8" or not qualified_path(spark, folder).startswith("file:")


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)
