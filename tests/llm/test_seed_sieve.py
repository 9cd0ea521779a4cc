"""Test the seed prefilter against a pandas groupby reference."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from closebell.llm import seed_sieve


@pytest.mark.parametrize("buckets", [1, 300])
def test_selects_exactly_seeds_with_open_occurrence_after_first_document(
    spark, monkeypatch, buckets
):
    monkeypatch.setattr(seed_sieve, "_SEEDS_PER_STEP", 1000)
    rng = np.random.default_rng(0)
    seeds = rng.choice(rng.integers(-(2**63), 2**63, 4000), 5000)
    seeds[:500] = seeds[4000] = 2**40 + 6
    doc_ids = rng.integers(-200, 200, 5000)
    is_open = rng.random(5000) < 0.7
    occurrences = pd.DataFrame({"doc_id": doc_ids, "seed": seeds, "is_open": is_open})
    has_source = occurrences.is_open & (
        occurrences.doc_id > occurrences.groupby("seed").doc_id.transform("min")
    )
    expected = occurrences[occurrences.seed.isin(occurrences.seed[has_source])]

    serialized = seed_sieve.serialize_occurrences(
        pa.table(occurrences).to_batches(500), buckets
    )
    rows = seed_sieve.find_repeated_tags(
        spark.createDataFrame(pa.Table.from_batches(serialized))
    ).collect()
    actual = {(row.doc_id, tag) for row in rows for tag in row.tags}
    assert actual == set(
        zip(expected.doc_id, seed_sieve.seed_tags(expected.seed.to_numpy()))
    )
