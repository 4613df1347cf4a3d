"""Test the jobs and the pipeline end to end on generated, edge-case and empty tables."""

import zlib

import numpy as np
import pytest

import corpus_pipeline
from kerbstream.llm import queries, queries_sql
from kerbstream.llm.documents import read_table
from kerbstream.llm.tables import store
from tests.llm.corpus import make_edge_case_rows, generate_text, write_table
from tests.support import assert_matches_sql, run_sql, collect_rows

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, score string",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string",
    "benchmark": "item_id long, text string",
}
PER_ROW_JOBS = [
    queries.url_verdicts,
    queries.document_languages,
    queries.exact_duplicate_groups,
    queries.benchmark_contamination,
    queries.license_notices,
    queries.near_duplicate_components,
    queries.language_model_scores,
    queries.quality_scores,
    queries.token_file_contents,
]


def write_tables(data_dir, **rows_by_table) -> str:
    for name, schema in SCHEMAS.items():
        write_table(data_dir, name, rows_by_table.get(name, []), schema)
    return str(data_dir)


@pytest.mark.parametrize(
    "job", [*PER_ROW_JOBS, queries.packed_documents, corpus_pipeline.run]
)
def test_empty_tables_return_no_rows(spark, tmp_path, vocabulary, job):
    assert job(spark, write_tables(tmp_path)).collect() == []


@pytest.mark.parametrize("job", [*PER_ROW_JOBS, queries.packed_documents])
def test_duplicate_all_null_rows_preserve_row_count(spark, tmp_path, vocabulary, job):
    null_rows = {
        name: [(None,) * len(schema.split(","))] * 2 for name, schema in SCHEMAS.items()
    }
    assert len(job(spark, write_tables(tmp_path, **null_rows)).collect()) == 2


@pytest.mark.parametrize(
    "name",
    ["exact_duplicate_groups", "benchmark_contamination", "near_duplicate_components"],
)
def test_job_matches_reference_sql(spark, generated_dir, name):
    result_df = getattr(queries, name)(spark, str(generated_dir))
    assert_matches_sql(result_df, getattr(queries_sql, name.upper()), generated_dir)


@pytest.mark.parametrize(
    ("job", "truth", "is_right", "least"),
    [
        (
            queries.document_languages,
            "documents",
            "lang_pred = lang AND NOT rejected",
            0.95,
        ),
        (queries.quality_scores, "labels", "predicted = quality", 0.9),
        (queries.language_model_scores, "documents", "score > base_score", 0.95),
    ],
)
def test_models_meet_minimum_accuracy_on_held_out_documents(
    spark, generated_dir, job, truth, is_right, least
):
    data_dir = str(generated_dir.with_name("sf0.01"))
    held_out_df = (
        job(spark, data_dir)
        .where("held_out")
        .join(read_table(spark, data_dir, truth), "doc_id")
    )
    assert held_out_df.selectExpr(f"avg(int({is_right}))").first()[0] >= least


def test_checksums_match_tokenized_documents(spark, generated_dir, ids_of):
    texts = run_sql(generated_dir, "SELECT doc_id, text FROM documents")
    ids_by_doc = {doc_id: np.array(ids_of(text), "<u4") for doc_id, text in texts}
    checksums_df = queries.token_file_contents(spark, str(generated_dir)).select(
        "doc_id", "ids_crc32"
    )
    assert dict(collect_rows(checksums_df)) == {
        doc_id: zlib.crc32(ids) for doc_id, ids in ids_by_doc.items()
    }
    for piece in queries.packed_documents(spark, str(generated_dir)).collect():
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )


def test_each_stage_drops_only_its_target_documents(spark, tmp_path, ids_of):
    clean_rows = [
        (seed, generate_text(seed, 90, lang), lang, "extra")
        for seed in range(600)
        for lang in [("aa", "bb")[seed % 2]]
    ]
    benchmark_text = generate_text(5000, 20)
    bad_rows_by_stage = [
        [(700, generate_text(1, 90, "cc")), (701, None), (None, "12 34")],
        [
            (710, clean_rows[0][1].replace(" ", "\n")),
            clean_rows[2][:2],
            (None, clean_rows[4][1]),
        ],
        [(720, f"{clean_rows[6][1]} kalo"), (721, f"{clean_rows[6][1]} kalo mina")],
        [(730, f"{generate_text(5001, 90)} {benchmark_text}")],
    ]
    clean_rows += [
        (doc_id, text, None, None)
        for doc_id, text in make_edge_case_rows(8000)
        if len(text or "") > 100_000
    ]
    rows = [
        *clean_rows,
        *((*row, None, None) for bad_rows in bad_rows_by_stage for row in bad_rows),
    ]
    data_dir = write_tables(tmp_path, documents=rows, benchmark=[(1, benchmark_text)])

    docs_df = read_table(spark, data_dir, "documents")
    for stage_number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1], 1):
        filtered_df = store(stage(spark, docs_df, data_dir))
        expected = [
            *clean_rows,
            *(row for bad_rows in bad_rows_by_stage[stage_number:] for row in bad_rows),
        ]
        assert filtered_df.dtypes == docs_df.dtypes
        assert sorted((row[:2] for row in filtered_df.collect()), key=repr) == sorted(
            (row[:2] for row in expected), key=repr
        )
        docs_df = filtered_df
    token_counts_df = (
        corpus_pipeline.run(spark, data_dir).groupBy("doc_id").sum("length")
    )
    assert dict(collect_rows(token_counts_df)) == {
        doc_id: len(ids_of(text)) for doc_id, text, _, _ in clean_rows
    }
