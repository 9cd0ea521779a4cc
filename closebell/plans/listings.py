"""Jobs that maintain the stored listings."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from closebell.operators import profiles, universe
from closebell.operators.materialize import materialize
from closebell.plans.result import JobResult, finish_job
from closebell.schemas import PROFILE_COLUMNS, PROFILE_QUARANTINE
from closebell.sources.landing import (
    get_malformed_lines,
    read_lines,
    read_profile_lines,
    get_valid_responses,
)
from closebell.sources.store import Store


def build_universe(
    store: Store, primary: str, other: str, line_end: str | None = None
) -> JobResult:
    """Overwrite the listings with the symbols of the two directories, all pending a profile.

    An empty or failed read leaves the stored listings unchanged. Returns the listings written.
    """
    store.listings.create()
    new_universe = _read_universe(store, primary, other, line_end)
    saved = store.listings.replace(new_universe, unless_empty=True)
    return finish_job("build_universe", saved.rows, tickers_saved=saved.count)


def merge_universe(
    store: Store, primary: str, other: str, line_end: str | None = None
) -> JobResult:
    """Sync the listings with the two directories, preserving existing profiles.

    Returns every ticker, old or new, with its ``change_type``.
    """
    store.listings.create()
    new_universe = _read_universe(store, primary, other, line_end)
    merged = universe.merge_universe(new_universe, store.listings.read())
    saved = store.listings.replace(
        merged.filter("change_type != 'removed'").drop("change_type")
    )
    return finish_job(
        "merge_universe", merged.drop("response_id"), tickers_saved=saved.count
    )


def enrich_listings(store: Store, responses: str) -> JobResult:
    """Enrich each pending listing from its latest profile response. Returns all listings.

    Listings with a response are no longer pending, so a later run processes only the rest.
    Malformed lines go to the ``profile_quarantine`` table and leave their listing pending.
    """
    if not set(PROFILE_COLUMNS) <= set(store.listings.stored_columns()):
        store.listings.replace(store.listings.read())
    listings = store.listings.read()
    lines = read_profile_lines(store.spark.read, responses)
    observation = Observation()
    valid_responses = get_valid_responses(
        lines.observe(observation, F.expr("count_if(response IS NULL) AS damaged"))
    )
    updated = store.listings.upsert(
        profiles.enrich_from_latest_responses(listings, valid_responses)
    )
    store.listings.tidy()
    # A non-empty upsert has scanned every line, so skip the second pass if none were malformed.
    skip_quarantine = updated.count and not observation.get["damaged"]
    return finish_job(
        "enrich_listings",
        store.read_listings(),
        pending=profiles.pending_profiles(listings).count(),
        updated=updated.count,
        quarantined=0 if skip_quarantine else quarantine_malformed_lines(store, lines),
    )


def retry_failed_profiles(store: Store, responses: str) -> JobResult:
    """Repair listings marked ``Error`` from any successful lookup. Returns the retried listings."""
    lines = read_profile_lines(store.spark.read, responses)
    retried = materialize(
        profiles.repair_failed_profiles(
            store.read_listings(), get_valid_responses(lines)
        )
    )
    repaired = store.listings.upsert(retried.frame.filter("response_id IS NOT NULL"))
    store.listings.tidy()
    return finish_job(
        "retry_failed_profiles",
        retried.frame.select("ticker", "attempts", "response_id", *PROFILE_COLUMNS),
        failed=retried.rows,
        repaired=repaired.count,
        quarantined=quarantine_malformed_lines(store, lines),
    )


def quarantine_malformed_lines(store: Store, lines: DataFrame) -> int:
    """Quarantine and count the distinct malformed response lines. The write is idempotent."""
    quarantine = store.table(PROFILE_QUARANTINE)
    if not quarantine.exists():
        return quarantine.replace(get_malformed_lines(lines), unless_empty=True).count
    upserted = quarantine.upsert(get_malformed_lines(lines))
    quarantine.tidy()
    return upserted.count


def _read_universe(
    store: Store, primary: str, other: str, line_end: str | None
) -> DataFrame:
    return universe.build_universe(
        read_lines(store.spark, primary, line_end),
        read_lines(store.spark, other, line_end),
    )
