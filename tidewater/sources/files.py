"""File listings: what sits in a landing folder.

``list_folder`` asks Spark's ``binaryFile`` source for paths, sizes and
modification times without reading contents (the content column is pruned).
The functions below it work on any listing table with ``path, length,
modification_time`` columns, stored or freshly listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


LISTING_SCHEMA = "path string, length long, modification_time timestamp_ntz"


def list_folder(spark: SparkSession, folder: str, suffix: str = "") -> DataFrame:
    """Files directly inside ``folder`` (optionally with one suffix), as a listing.

    Spark's listing skips names starting with ``_`` or ``.`` and zero-byte
    files are included; files in subfolders are left out.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if suffix:
        reader = reader.option("pathGlobFilter", f"*{suffix}")
    listed = reader.load(folder).select("path", "length", F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"))
    base = folder.rstrip("/") + "/"
    return listed.where(~F.substring_index(F.col("path"), base.split(":", 1)[-1], -1).contains("/"))


def manifest(listing: DataFrame, folder: str, suffix: str) -> DataFrame:
    """Listing rows directly inside ``folder`` whose name ends with ``suffix`` (case-sensitive)."""
    folder = folder if folder.endswith("/") else folder + "/"
    rest = F.substring(F.col("path"), len(folder) + 1, 1 << 30)
    inside = F.col("path").startswith(folder) & ~rest.contains("/") & F.col("path").endswith(suffix)
    return listing.where(inside).select("path", rest.alias("file_name"), "length",
                                        F.col("modification_time").cast("timestamp_ntz").alias("modification_time"))
