"""Incrementally refresh saved typed tables by re-ingesting only repos affected by refetches."""

from pyspark.sql import DataFrame

from forgepulse.crawl.ingest import to_archive_tables, build_archive_from_crawl
from forgepulse.crawl.responses import (
    extract_endpoint_links,
    repo_documents,
    build_root_urls,
)
from forgepulse.features.table import Archive
from forgepulse.operators.lookup import salted_lookup
from forgepulse.runtime import materialize
from forgepulse.settings import FEATURE_ENDPOINTS
from forgepulse.sources.exports import ExportStore
from forgepulse.sources.landing import LandingZone


def find_affected_names(
    names: DataFrame, responses: DataFrame, urls: DataFrame, api_prefix: str
) -> DataFrame:
    """Return the `names` whose root URL or any feature endpoint link is in `urls`."""
    links = extract_endpoint_links(
        repo_documents(names, responses, api_prefix), FEATURE_ENDPOINTS
    )
    repo_urls = materialize(
        build_root_urls(names, api_prefix).union(links.drop("endpoint").dropna())
    )
    affected = salted_lookup(
        repo_urls, urls, ["url"], spread_by=["repo_id"], how="semi"
    )
    return materialize(names.join(affected, "repo_id", "semi"))


def ingest_again(
    store: ExportStore, names: DataFrame, responses: DataFrame, api_prefix: str
) -> Archive:
    """Replace these repositories' rows in every saved table, then read back and return them."""
    reingested = build_archive_from_crawl(
        repo_documents(names, responses, api_prefix), responses
    )
    tables = {
        name: store.read(name).join(names, "repo_id", "anti").unionByName(df)
        for name, df in to_archive_tables(reingested).items()
    }
    store.replace(**tables)
    saved_tables = vars(Archive.read(LandingZone(store.spark, store.folder)))
    return Archive(
        **{name: df.join(names, "repo_id", "semi") for name, df in saved_tables.items()}
    )
