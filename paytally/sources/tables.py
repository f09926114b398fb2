"""Reading the job's input tables with explicit schemas.

A table is a Parquet file or folder under one directory, named after the table. Its
footer is checked for the required columns before the explicit schema is applied,
so a missing column fails the read instead of silently becoming null.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paytally.sources import schemas


class MissingColumnsError(ValueError):
    """An input table lacks columns the job needs."""


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, in whatever store Spark reads it from."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it does not exist."""
    fs, p = _fs_path(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()] if fs.exists(p) else []


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


def table_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Path of a table: ``<dir>/<name>.parquet`` when present, else ``<dir>/<name>``."""
    candidate = os.path.join(tables_dir, f"{name}.parquet")
    return candidate if path_exists(spark, candidate) else os.path.join(tables_dir, name)


def read_parquet(spark: SparkSession, path: str, schema: StructType, required: list[str]) -> DataFrame:
    """Read Parquet with ``schema`` after checking that the files carry ``required``."""
    present = set(spark.read.parquet(path).schema.fieldNames())
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"{path} lacks required columns: {', '.join(missing)}")
    wanted = StructType([f for f in schema.fields if f.name in present])
    return spark.read.schema(wanted).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the input tables by name with its explicit schema."""
    return read_parquet(spark, table_path(spark, tables_dir, name), schemas.INPUT_TABLES[name],
                        schemas.REQUIRED_COLUMNS[name])


class Tables:
    """Lazy access to the input tables of one directory, each read at most once."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.INPUT_TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.tables_dir, name)
        return self._cache[name]
