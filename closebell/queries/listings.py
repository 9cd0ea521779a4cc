"""Queries for the ticker universe and company profiles."""

from pyspark.sql import DataFrame, SparkSession

from closebell.operators import profiles, universe
from closebell.plans import listings
from closebell.queries.dataset import LINE_END, JobSandbox, read_input, read_listings
from closebell.schemas import OTHER_DIRECTORY, PRIMARY_DIRECTORY, PROFILE_RESPONSES


def build_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the listings from the two symbol directories."""
    sandbox = JobSandbox(spark, data_dir, empty=True)
    primary_path = sandbox.land_lines(PRIMARY_DIRECTORY)
    other_path = sandbox.land_lines(OTHER_DIRECTORY)
    return listings.build_universe(
        sandbox.store, primary_path, other_path, LINE_END
    ).rows


def merge_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the symbol directories into the stored listings and return each row's change type."""
    sandbox = JobSandbox(spark, data_dir)
    primary_path = sandbox.land_lines(PRIMARY_DIRECTORY)
    other_path = sandbox.land_lines(OTHER_DIRECTORY)
    return listings.merge_universe(
        sandbox.store, primary_path, other_path, LINE_END
    ).rows


def directory_line_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each symbol directory line as kept or with its rejection reason."""
    return universe.classify_lines(
        read_input(spark, data_dir, PRIMARY_DIRECTORY),
        read_input(spark, data_dir, OTHER_DIRECTORY),
    )


def pending_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tickers that still need a profile lookup."""
    return profiles.pending_profiles(read_listings(spark, data_dir)).select("ticker")


def resolve_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each profile response into an outcome, a sector and an industry."""
    return profiles.resolve_profiles(
        read_input(spark, data_dir, PROFILE_RESPONSES)
    ).distinct()


def enrich_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich pending listings from their latest profile responses and return all listings."""
    sandbox = JobSandbox(spark, data_dir)
    return listings.enrich_listings(sandbox.store, sandbox.land_profiles()).rows


def retry_failed_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the listings marked Error from their latest successful profile responses."""
    sandbox = JobSandbox(spark, data_dir)
    return listings.retry_failed_profiles(sandbox.store, sandbox.land_profiles()).rows


def fund_sector_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's sector exposure, which the screen's exclusions do not account for."""
    responses = read_input(spark, data_dir, PROFILE_RESPONSES)
    return profiles.compute_fund_exposure(read_listings(spark, data_dir), responses)
