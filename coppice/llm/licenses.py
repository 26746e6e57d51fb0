"""Detect each file's license from its own notice, falling back to the nearest license file up the directory tree."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    max_by,
    min_by,
    sequence,
    size,
    split,
    struct,
    when,
    zeroifnull,
)

from coppice.functions.columns import let
from coppice.llm.corpus import text_or_empty
from coppice.llm.hashing import map_texts
from coppice.llm.license_matching import LicenseMatcher
from coppice.operators.skew import salted_join
from coppice.support.scratch import materialize

LICENSE_FILE_PATTERN = r"(?i)(^|/)((un)?licen[sc]e|copying)([-._][^/]*)?$"
# SPDX value for a license that could not be determined.
NO_ASSERTION = "NOASSERTION"


def scan_licenses(files: DataFrame, matcher: LicenseMatcher | None = None) -> DataFrame:
    """Return ``doc_id``, ``path``, ``license``, ``cosine``, ``origin`` and ``stated_in`` for each file.

    ``origin`` is ``own`` if the file's ``text`` contains a notice anywhere, regardless of length. Otherwise it is
    ``inherited`` from the nearest license file in the same or an ancestor directory, whose path is ``stated_in``.
    If neither exists, it is ``none`` and ``license``, ``cosine`` and ``stated_in`` are null.

    A license file that matches no template yields ``NOASSERTION``, so that an ancestor's license does not override
    unknown terms. Multiple license files in one directory are ranked by highest similarity, then by path. A null or
    empty text has no notice, and a file with a null path inherits nothing. Ids are passed through, duplicate rows get
    identical results, other columns are ignored, and empty input returns an empty result.
    """
    scanned = materialize(
        _with_own_license(files, matcher or LicenseMatcher()), "notices"
    )
    with_inherited = salted_join(
        scanned,
        _resolve_inherited_licenses(scanned),
        ["directory"],
        "left",
        spread_by=["doc_id", "path"],
    )
    own_license = when(
        isnotnull("license"),
        struct("license", "cosine", col("path").alias("stated_in")),
    )
    origin = (
        when(own_license.isNotNull(), "own")
        .when(isnotnull("inherited"), "inherited")
        .otherwise("none")
    )
    resolved = with_inherited.withColumns(
        {"found": coalesce(own_license, "inherited"), "origin": origin}
    )
    return resolved.select(
        "doc_id", "path", "found.license", "found.cosine", "origin", "found.stated_in"
    )


def _with_own_license(files: DataFrame, matcher: LicenseMatcher) -> DataFrame:
    def match_licenses(texts: pa.Array) -> list[pa.Array]:
        keyword_mask = pc.match_substring_regex(texts, matcher.cue.pattern).to_pylist()
        matches = [
            matcher.best_match(text.as_py()) if has_keyword else None
            for text, has_keyword in zip(texts, keyword_mask)
        ]
        return [
            pa.array([match and match.license for match in matches], pa.string()),
            pa.array([match and match.cosine for match in matches], pa.float64()),
        ]

    notice = map_texts(match_licenses, text_or_empty(), "license string, cosine double")
    is_license_file = col("path").rlike(LICENSE_FILE_PATTERN)
    return files.select(
        "doc_id",
        "path",
        _parent_directories(col("path")).alias("directory"),
        is_license_file.alias("is_license_file"),
        coalesce(notice["license"], when(is_license_file, NO_ASSERTION)).alias(
            "license"
        ),
        notice["cosine"].alias("cosine"),
    )


def _parent_directories(path: Column) -> Column:
    """Return the directory components of a file path as an array."""
    return let(
        split(path, "/"),
        lambda parts: array_remove(F.slice(parts, 1, size(parts) - 1), ""),
    )


def _resolve_inherited_licenses(scanned: DataFrame) -> DataFrame:
    """Resolve the nearest license file for each ``directory`` with files. The join is on directories, not files."""
    license_info = struct("license", "cosine", col("path").alias("stated_in"))
    sort_key = struct(-zeroifnull("cosine"), "path", "license")
    license_files = scanned.where("is_license_file").groupBy(
        col("directory").alias("ancestor")
    )
    declared_licenses = license_files.agg(
        min_by(license_info, sort_key).alias("statement")
    )

    directories = scanned.select("directory").dropna().distinct()
    depths = directories.withColumn(
        "depth", explode(sequence(lit(0), size("directory")))
    )
    ancestors = materialize(
        depths.withColumn("ancestor", F.slice("directory", 1, "depth")), "ancestry"
    )
    candidates = salted_join(
        ancestors, declared_licenses, ["ancestor"], spread_by=["directory"]
    )
    return candidates.groupBy("directory").agg(
        max_by("statement", "depth").alias("inherited")
    )
