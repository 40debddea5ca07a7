"""LSH banding and grouping of band entries into buckets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.functions.bands import BandHashes, band_hashes, crc_band_hash
from twinsift.scaling.joins import lookup_join
from twinsift.scaling.limits import ROWS_PER_KEY
from twinsift.scaling.ordering import with_running_totals
from twinsift.scaling.staging import stage
from twinsift.validation import require_positive

BUCKET_COLUMNS = ("band_idx", "band_hash")


def lsh_bands(
    signatures: DataFrame, band_size: int, band_hash: BandHashes = crc_band_hash
) -> DataFrame:
    """Explode each ``signature`` into one row per band, with a zero-based ``band_idx`` and a ``band_hash``.

    Pass either a list with one hash function per band, or a single function that also receives the band index.
    """
    entries = F.posexplode(band_hashes("signature", band_size, band_hash)).alias(
        *BUCKET_COLUMNS
    )
    return signatures.select("*", entries).drop("signature")


def compute_bucket_sizes(bands: DataFrame) -> DataFrame:
    """Return one row per bucket with ``n_records`` and its minimum and maximum ids, ``first_id`` and ``last_id``."""
    return bands.groupBy(*BUCKET_COLUMNS).agg(
        F.count("*").alias("n_records"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )


def bucket_pages(bands: DataFrame, page_size: int) -> DataFrame:
    """Paginate each bucket's ``ids`` in ascending order, with up to ``page_size`` per row and a zero-based ``page``.

    No row or task holds more than one page of a bucket, so use this when buckets may be very large.
    """
    single_page, multi_page = _paginate_buckets(bands, page_size)
    return single_page if multi_page is None else single_page.union(multi_page)


def lsh_buckets(bands: DataFrame) -> DataFrame:
    """Return one row per bucket, including singletons, with all its ``ids`` in ascending order.

    Large buckets use a distributed sort and are only concatenated at the end. Each output row must still fit in
    memory; ``bucket_pages`` has no such limit.
    """
    single_page, multi_page = _paginate_buckets(bands, ROWS_PER_KEY.of(bands))
    if multi_page is None:
        return single_page.drop("page")
    merged = multi_page.groupBy(*BUCKET_COLUMNS).agg(
        F.expr("flatten(sort_array(collect_list(struct(page, ids))).ids)")
    )
    return single_page.drop("page").union(merged)


def _paginate_buckets(
    bands: DataFrame, page_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the pages of single-page buckets and those of multi-page buckets (``None`` if there are none)."""
    require_positive(page_size=page_size)

    def collect_pages(entries: DataFrame, page_sql: str) -> DataFrame:
        return entries.groupBy(*BUCKET_COLUMNS, F.expr(f"{page_sql} AS page")).agg(
            F.expr("sort_array(collect_list(id)) AS ids")
        )

    entries = stage(bands.select(*BUCKET_COLUMNS, "id")).frame
    large_buckets = stage(
        entries.groupBy(*BUCKET_COLUMNS)
        .count()
        .where(f"count > {page_size}")
        .drop("count")
    )
    if not large_buckets.rows:
        return collect_pages(entries, "0L"), None
    numbered = with_running_totals(
        lookup_join(entries, large_buckets, BUCKET_COLUMNS, "left_semi"),
        BUCKET_COLUMNS,
        ["id"],
        place="1",
    )
    return collect_pages(
        lookup_join(entries, large_buckets, BUCKET_COLUMNS, "left_anti"), "0L"
    ), collect_pages(numbered, f"(place - 1) DIV {page_size}")
