"""Streaming job that enriches listings with sector and industry from company profiles."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from closebell.operators.profiles import replay_profile_responses
from closebell.plans.listings import quarantine_malformed_lines
from closebell.sources.landing import read_profile_lines, get_valid_responses
from closebell.sources.store import Store
from closebell.streaming.runner import StreamConfig, run_table_maintenance


def stream_enrich_listings(store: Store, stream: StreamConfig) -> StreamingQuery:
    """Enrich each pending listing from the first response that resolves it.

    Responses must arrive in order. Malformed lines are written to the ``profile_quarantine`` table.
    """
    store.listings.create()

    def process_batch(lines_df: DataFrame) -> None:
        store.listings.upsert(
            replay_profile_responses(
                store.listings.read(), get_valid_responses(lines_df)
            )
        )
        quarantine_malformed_lines(store, lines_df)
        run_table_maintenance(store.listings)

    return stream.start(
        read_profile_lines(stream.reader(store.spark), stream.landing), process_batch
    )
