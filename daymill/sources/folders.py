"""Directory operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names directly under ``directory``, or an empty list if it does not exist."""
    path, file_system = _resolve_path(spark, directory)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def is_file(spark: SparkSession, location: str) -> bool:
    path, file_system = _resolve_path(spark, location)
    return file_system.isFile(path)


def qualified_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, as resolved by Spark's Hadoop configuration."""
    path, file_system = _resolve_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def create_dir(spark: SparkSession, directory: str) -> None:
    """Create a directory and its parents if they do not exist."""
    path, file_system = _resolve_path(spark, directory)
    file_system.mkdirs(path)


def move_into(spark: SparkSession, sources: list[str], target_dir: str) -> None:
    """Move files or directories into ``target_dir``, creating it if needed. Never overwrites."""
    create_dir(spark, target_dir)
    for source in sources:
        path, file_system = _resolve_path(spark, source)
        target, _ = _resolve_path(spark, f"{target_dir}/{path.getName()}")
        if file_system.exists(target) or not file_system.rename(path, target):
            raise OSError(f"cannot move {source} into {target_dir}")


def _resolve_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())
