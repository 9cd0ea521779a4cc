"""Test each pipeline stage on the output of the previous stage."""

from collections import Counter

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from closebell.llm.frames import stored
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_document_table,
    documents,
    generate_text,
    encode_texts,
)

FOOTER = generate_text(0, 12)


def collect_stage_outputs(spark, docs_df) -> dict[str, list]:
    outputs, input_dtypes = {}, docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = stored(stage(spark, docs_df, ""), name)
        outputs[name] = docs_df.collect()
    return outputs


def assert_lossless_packing(chunks, input_rows) -> None:
    expected, actual = Counter(), Counter()
    for row, ids in zip(
        input_rows,
        encode_texts("word_bpe_49k.json", [row.text for row in input_rows], 2),
    ):
        expected[row.doc_id] += len(ids)
    for chunk in chunks:
        actual[chunk.doc_id] += chunk.length
    assert actual == expected


def test_each_stage_applies_its_transformation(spark, tmp_path):
    rows = [
        (n, f"{generate_text(n, 100)}\n{FOOTER}", "aa", "xyz"[n % 3])
        for n in range(1, 61)
    ]
    rows += [
        (0, generate_text(7, 100).upper(), None, "x"),
        (70, "1 2 3", "aa", "x"),
        (71, None, "aa", "y"),
    ]
    table = make_document_table(rows)
    path = tmp_path / "documents.parquet"
    n_chars = pc.utf8_length(table["text"]).cast("int64")
    pq.write_table(table.append_column("n_chars", n_chars), path)
    outputs = collect_stage_outputs(spark, spark.read.parquet(str(path)))

    ids_by_stage = {
        name: sorted(row.doc_id for row in rows) for name, rows in outputs.items()
    }
    assert ids_by_stage["language_id"] == ids_by_stage["line_dedup"] == list(range(61))
    assert [row.doc_id for row in outputs["line_dedup"] if FOOTER in row.text] == [60]
    assert all(row.n_chars == len(row.text) for row in outputs["line_dedup"])
    assert ids_by_stage["simhash_dedup"] == [
        doc_id for doc_id in range(61) if doc_id != 7
    ]
    assert set(outputs["source_mix"]) < set(outputs["simhash_dedup"])
    assert len(outputs["source_mix"]) == pytest.approx(90, abs=1)
    assert_lossless_packing(
        corpus_pipeline.run(spark, str(tmp_path)).collect(), outputs["source_mix"]
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_and_empty_input(spark, name, stage, rows):
    docs_df = documents(spark, rows)
    result_df = stage(spark, docs_df, "")
    actual = result_df.collect()
    assert bool(actual) == bool(rows)
    if name == "packing":
        assert_lossless_packing(actual, docs_df.collect())
    else:
        assert result_df.dtypes == docs_df.dtypes and {
            row[:4] for row in actual
        } <= set(rows)
