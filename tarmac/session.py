"""Session helpers: the shared work folder and small file-system utilities.

Jobs write their tables and checkpoints under the folder the cluster names in
``spark.checkpoint.dir``. It must be a shared file system (HDFS, S3, ...) so that any
executor can read what another wrote; a machine-local folder would not survive the loss of
an executor. The library never invents that folder: callers (tests, launch scripts) set it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of this session, raising if none is configured."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get(_CHECKPOINT_KEY, None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before running jobs"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, uniquely named folder for one run of ``job`` under the shared work folder."""
    return f"{checkpoint_root(spark)}/tarmac-runs/{job}-{uuid.uuid4().hex[:12]}"


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(conf)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on its (Hadoop-compatible) file system."""
    p, fs = _jvm_path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct sub-folders of ``path`` (empty if it does not exist)."""
    p, fs = _jvm_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly in ``path`` (empty if it does not exist)."""
    p, fs = _jvm_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile())


def data_files(spark: SparkSession, path: str) -> list[str]:
    """``path`` itself if it is a file, else the files in it that hold data."""
    p, fs = _jvm_path(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return [path]
    return [f"{path.rstrip('/')}/{name}" for name in list_files(spark, path) if name[0] not in "._"]


def file_size(spark: SparkSession, path: str) -> int:
    """Bytes of a file."""
    p, fs = _jvm_path(spark, path)
    return fs.getFileStatus(p).getLen()


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a UTF-8 text file, without its line break; only the file's start is read."""
    p, fs = _jvm_path(spark, path)
    io = spark.sparkContext._jvm.java.io
    reader = io.BufferedReader(io.InputStreamReader(fs.open(p), "UTF-8"))
    try:
        return reader.readLine() or ""
    finally:
        reader.close()


def write_whole(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file that appears with all its text or not at all; an existing one is an error."""
    draft = f"{path.rsplit('/', 1)[0]}/_draft-{uuid.uuid4().hex}"
    write_marker(spark, draft, text)
    p, fs = _jvm_path(spark, path)
    if fs.exists(p) or not fs.rename(_jvm_path(spark, draft)[0], p):
        raise FileExistsError(f"another run has written {path}")


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create (or replace) a small marker file; used to commit a load atomically."""
    p, fs = _jvm_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Contents of a marker file, or None when it does not exist."""
    p, fs = _jvm_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
