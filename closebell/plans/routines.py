"""End-to-end pipelines from landed files to a watchlist.

Every stage is idempotent, so an interrupted pipeline can safely be rerun.
"""

from closebell.config import LoadRules, ScreenRules
from closebell.plans.listings import build_universe, enrich_listings
from closebell.plans.prices import refresh_bars
from closebell.plans.result import JobResult
from closebell.plans.screening import screen_and_export
from closebell.sources.store import Store


def nightly(
    store: Store,
    responses: str,
    feed: str,
    output: str,
    load: LoadRules,
    screen: ScreenRules = ScreenRules(),
) -> JobResult:
    """Enrich pending listings, load new bars, run the screen and export the watchlist."""
    enrich_result = enrich_listings(store, responses)
    load_result = refresh_bars(store, feed, load)
    screen_result = screen_and_export(store, output, load.as_of, screen)
    return JobResult(
        screen_result.rows,
        enrich_result.report | load_result.report | screen_result.report,
    )


def cold_start(
    store: Store,
    primary: str,
    other: str,
    responses: str,
    feed: str,
    output: str,
    load: LoadRules,
    screen: ScreenRules = ScreenRules(),
    line_end: str | None = None,
) -> JobResult:
    """Build the universe in a new store, then run the nightly pipeline on it."""
    store.create_tables()
    universe_result = build_universe(store, primary, other, line_end)
    nightly_result = nightly(store, responses, feed, output, load, screen)
    return JobResult(
        nightly_result.rows, universe_result.report | nightly_result.report
    )
