"""Version resolution for an out-of-order change log (``id``, ``op``, ``changed_at``, ``change_id``, ``body``)."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.scaling.joins import lookup_join
from twinsift.scaling.ordering import top_n_per_group
from twinsift.scaling.staging import Staged, stage

# Columns that order the versions of an id. Both are null in the initial version, before any change.
VERSION_COLUMNS = ("changed_at", "change_id")


def to_initial_versions(texts: DataFrame) -> DataFrame:
    """Convert texts (``id``, ``body``) to the ``get_newer_versions`` schema, as versions that any change overrides."""
    return texts.selectExpr(
        "id",
        "CAST(NULL AS TIMESTAMP_NTZ) AS changed_at",
        "BIGINT(NULL) AS change_id",
        "FALSE AS deleted",
        "body",
    )


def get_newer_versions(
    changes: DataFrame, lookup_stored: Callable[[DataFrame], DataFrame]
) -> tuple[Staged, DataFrame]:
    """Return each id's latest put or delete if newer than its stored version, plus the stored rows being replaced.

    ``lookup_stored`` returns the stored row for each given id. The new versions have ``id``, the version columns,
    ``deleted`` and ``body`` (null if deleted). Duplicate and stale changes are dropped, provided that tombstones
    are stored for deleted ids.
    """
    valid_changes = changes.where("op IN ('put', 'delete')").selectExpr(
        "id",
        "CAST(changed_at AS TIMESTAMP_NTZ) AS changed_at",
        "BIGINT(change_id) AS change_id",
        "op = 'delete' AS deleted",
        "IF(op = 'put', body, NULL) AS body",
    )
    latest = stage(
        top_n_per_group(
            valid_changes, ["id"], [F.desc(name) for name in VERSION_COLUMNS]
        ).drop("place")
    )
    stored = stage(lookup_stored(latest.frame)).frame
    stored_versions = stored.select("id", F.struct(*VERSION_COLUMNS).alias("known"))
    is_newer = F.col("known").isNull() | (F.struct(*VERSION_COLUMNS) > F.col("known"))
    newer = stage(
        latest.frame.join(stored_versions.hint("merge"), "id", "left")
        .where(is_newer)
        .drop("known")
    )
    return newer, lookup_join(
        stored, newer.select("id"), ["id"], "left_semi", skewed=False
    )
