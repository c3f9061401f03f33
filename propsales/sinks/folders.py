"""Folders that this process made, and their removal.

Tables are written to new folders only.  One that a later write has superseded
may be removed by the process that made it; folders that existed before, whoever
named them, are never touched.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_made: set[str] = set()


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system and path object of ``path``."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the cluster's file system."""
    fs, jpath = file_system(spark, path)
    return fs.exists(jpath)


def new_folder(parent: str, prefix: str = "") -> str:
    """The name of a folder for one write, which nothing has used before."""
    path = f"{parent}/{prefix}{uuid.uuid4().hex[:12]}"
    _made.add(path)
    return path


def remove_made(spark: SparkSession, superseded) -> list[str]:
    """Remove those of the folders this process made that are listed in
    ``superseded``; returns the listed ones that it left alone."""
    superseded = set(superseded)
    for path in sorted(_made & superseded):
        fs, jpath = file_system(spark, path)
        fs.delete(jpath, True)
        _made.discard(path)
        superseded.discard(path)
    return sorted(superseded)
