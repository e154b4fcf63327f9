"""File and directory helpers that use the Hadoop FileSystem API to support any cluster storage."""

from contextlib import closing

from pyspark.sql import SparkSession


def join(base_dir: str, *parts: str) -> str:
    return "/".join([str(base_dir).rstrip("/"), *parts])


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = _resolve(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def is_absent_or_table(spark: SparkSession, path: str) -> bool:
    """Return whether the path is missing or is a directory containing only Spark output, based on file names."""
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return True
    spark_files = (
        file_system.globStatus(
            hadoop_path.suffix("/{part-*,part=*,_SUCCESS,_temporary,.*.crc}")
        )
        or []
    )
    return len(file_system.listStatus(hadoop_path)) == len(spark_files)


def remove(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve(spark, path)
    file_system.delete(hadoop_path, True)


def remove_on_exit(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve(spark, path)
    file_system.deleteOnExit(hadoop_path)


def get_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a metadata fingerprint that changes when data at the path is overwritten or appended."""
    file_system, hadoop_path = _resolve(spark, path)
    status = file_system.getFileStatus(hadoop_path)
    summary = file_system.getContentSummary(hadoop_path)
    location = status.getPath().toString()
    return f"{location}: {summary.getFileCount()} files, {summary.getLength()} bytes, {status.getModificationTime()}"


def write_text(spark: SparkSession, path: str, text: str) -> None:
    file_system, hadoop_path = _resolve(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(bytearray(text.encode()))


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small file, or ``None`` if it does not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def read_first_line(spark: SparkSession, path: str) -> str | None:
    """Return the first non-blank line of a text file, or ``None``. Supports compressed files."""
    file_system, hadoop_path = _resolve(spark, path)
    jvm = spark._jvm
    codec_factory = getattr(
        jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(file_system.getConf())
    codec = codec_factory.getCodec(hadoop_path)
    with closing(file_system.open(hadoop_path)) as stream:
        reader = getattr(jvm, "java.io.InputStreamReader")(
            codec.createInputStream(stream) if codec else stream, "UTF-8"
        )
        lines = iter(getattr(jvm, "java.io.BufferedReader")(reader).readLine, None)
        return next(
            filter(str.strip, (line.removeprefix("\ufeff") for line in lines)), None
        )
