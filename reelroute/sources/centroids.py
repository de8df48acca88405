"""Centroid files: one ``x,y`` line per centroid, or one ``x,y;x,y;...`` line per set.

Centroid IDs and set numbers are zero-based positions. Coordinates are written at full precision, and any number of
dimensions is supported.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import SparkSession

from reelroute.operators.clustering.passes import Centroids
from reelroute.sources import folders

_FILE_NAME = "centroids.txt"


def read_centroids(spark: SparkSession, path: str) -> Centroids:
    """Read one centroid set from a file, or from a folder's files sorted by name."""
    return _parse_centroids(_read_lines(spark, path), path)


def read_centroid_sets(spark: SparkSession, path: str) -> dict[int, Centroids]:
    """Read one centroid set per line."""
    return {
        set_no: _parse_centroids(line.split(";"), path)
        for set_no, line in enumerate(_read_lines(spark, path))
    }


def write_centroids(spark: SparkSession, centroids: Centroids, folder: str) -> None:
    _write_lines(spark, _format(centroids), folder)


def write_centroid_sets(
    spark: SparkSession, centroid_sets: Iterable[Centroids], folder: str
) -> None:
    _write_lines(
        spark, (";".join(_format(centroids)) for centroids in centroid_sets), folder
    )


def _parse_centroids(records: list[str], path: str) -> Centroids:
    try:
        centroids = Centroids.numbered(
            [[float(value) for value in record.split(",")] for record in records]
        )
    except ValueError as error:
        raise ValueError(f"{path} must hold equally long lists of numbers") from error
    if not centroids.ids or not np.isfinite(centroids.coordinates).all():
        raise ValueError(
            f"{path} must hold at least one centroid, and only finite coordinates"
        )
    return centroids


def _format(centroids: Centroids) -> list[str]:
    return [
        ",".join(map(repr, coordinates))
        for coordinates in centroids.coordinates.tolist()
    ]


def _read_lines(spark: SparkSession, path: str) -> list[str]:
    file_contents = (
        folders.read_text(spark, file) for file in folders.data_files(spark, path)
    )
    return [
        line.strip()
        for text in file_contents
        for line in text.splitlines()
        if line.strip()
    ]


def _write_lines(spark: SparkSession, lines: Iterable[str], folder: str) -> None:
    folders.write_text(
        spark, f"{folder}/{_FILE_NAME}", "".join(f"{line}\n" for line in lines)
    )
