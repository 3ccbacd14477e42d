"""The song catalog: JSON record files and the warehouse staging load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunesmith.functions.casts import utf8_longer_than
from tunesmith.schemas import SONG_CATALOG, STAGING_SONGS, TableSpec


def read_song_files(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Read song JSON records (one object per file or line) with the declared catalog schema.

    ``path`` may be a folder or a glob such as ``song-data/*/*/*/*.json``.
    Keys are matched to columns by name; a malformed record fails the read.
    """
    reader = spark.read.schema(SONG_CATALOG).option("mode", "FAILFAST")
    if recursive and "*" not in path:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.json(path)


def stage_song_catalog(catalog: DataFrame, spec: TableSpec = STAGING_SONGS) -> tuple[DataFrame, DataFrame]:
    """Typed staging rows of the catalog, and the records it rejects.

    Values keep the catalog's names; ``num_songs`` and ``year`` become int and
    empty text stays empty. A record is rejected when a required field is null
    or ``artist_id`` / ``song_id`` exceed 25 UTF-8 bytes. Returns
    ``(staged, rejected)``; rejected rows add a ``reason`` column.
    """
    typed = catalog.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])
    missing = F.lit(False)
    for c in spec.not_null:
        missing = missing | F.col(c).isNull()
    too_long = F.lit(False)
    for c, n in spec.widths.items():
        too_long = too_long | utf8_longer_than(F.col(c), n)
    reason = F.when(missing, F.lit("required")).when(too_long, F.lit("width"))
    flagged = typed.withColumn("reason", reason)
    staged = flagged.where(F.col("reason").isNull()).drop("reason")
    rejected = flagged.where(F.col("reason").isNotNull())
    return staged, rejected
