"""Publisher directory listings: find the archive a period should load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveylake.presets import FILE_PREFIX


def listing_year(url) -> F.Column:
    """Year of a yearly listing page (url ending in /<yyyy>/); NULL otherwise."""
    y = F.regexp_extract(url, r"/([0-9]{4})/$", 1)
    return F.when(y != "", y.cast("int"))


def archive_names(listings: DataFrame, prefix: str = FILE_PREFIX) -> DataFrame:
    """The period archives (plain or with a _<digits> revision) that yearly pages link to, in page order.

    Only archives of the page's own year count.
    """
    links = F.regexp_extract_all("html", F.lit(f'href="({prefix}_0[0-9]{{5}}(?:_[0-9]+)?[.]zip)"'), F.lit(1))
    found = listings.select("url", listing_year(F.col("url")).alias("ano"), F.posexplode(links).alias("place", "name"))
    digits = F.substring(F.col("name"), len(prefix) + 3, 5)
    return found.where(F.substring(digits, 2, 4).cast("int") == F.col("ano")).withColumn(
        "trimestre", F.substring(digits, 1, 1).cast("int")
    )


def resolve_archive_links(listings: DataFrame, periods: DataFrame, prefix: str = FILE_PREFIX) -> DataFrame:
    """For each (ano, trimestre) the first href in its year's page naming the
    period archive, and its full url.

    Names are taken from the pages before the join, so no page leaves its task.
    """
    first = archive_names(listings, prefix).groupBy("ano", "trimestre").agg(F.min(F.struct("url", "place", "name")).alias("_hit"))
    return periods.select("ano", "trimestre").distinct().join(first, ["ano", "trimestre"], "left").select(
        "ano",
        "trimestre",
        F.col("_hit").isNotNull().alias("found"),
        F.col("_hit.name").alias("archive_name"),
        F.concat("_hit.url", "_hit.name").alias("archive_url"),
    )


def resolve_dictionary_link(listings: DataFrame, word: str = "dictionary") -> DataFrame:
    """First .zip href containing ``word`` (any case) on the documentation page."""
    page = listings.where(F.col("url").endswith("/documentation/"))
    name = F.regexp_extract(F.col("html"), rf'href="([^"]*(?i:{word})[^"]*[.]zip)"', 1)
    return page.select("url", name.alias("archive_name")).where(F.col("archive_name") != "").select(
        "archive_name", F.concat("url", "archive_name").alias("archive_url")
    ).limit(1)
