"""Test the corpus jobs and pipeline on sample and empty tables."""

from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from leadmart.llm import expected_sql, jobs
from leadmart.operators.sizing import create_local_df
from tests.llm import corpora
from tests.llm.corpora import to_multiset, generate_text
from tests.llm.test_pii import reference_pii_spans
from tests.llm.test_simhash import reference_fingerprint

TABLES = ("documents", "pages", "benchmark")

EXPECTED_SCHEMAS = {
    jobs.training_mixture: "doc_id bigint, domain string, lang string, source string, epoch int,"
    " shuffle_key bigint, n_tokens bigint, tokens_taken bigint",
    jobs.archive_round_trip: "page_id bigint, payload_bytes bigint, payload_digest string,"
    " record_type string, refers_to bigint",
    jobs.benchmark_leaks: "doc_id bigint, item_id bigint, score double, question_overlap double,"
    " answer_overlap double, quoted_words bigint",
    jobs.language_model_scores: "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint,"
    " train_tokens bigint, base_score double, score double",
    jobs.personal_data_spans: "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint,"
    " n_phone bigint, base_sha256 string, spans string",
    jobs.repeated_lines: "doc_id bigint, n_lines bigint, n_dropped bigint, kept_sha256 string",
    jobs.repeated_passages: "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint,"
    " kept_sha256 string",
    jobs.document_licenses: "doc_id bigint, license string, terms string, similarity double,"
    " licenses array<string>",
    jobs.near_duplicate_documents: "doc_id bigint, fingerprint string, component_id bigint",
    jobs.quality_verdicts: "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint,"
    " n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean, lang string,"
    " perplexity double, min_perplexity double, max_perplexity double",
}


@pytest.fixture(scope="module")
def empty_dir(sample_dir, tmp_path_factory):
    table_dir = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), table_dir / f"{name}.parquet")
    return str(table_dir)


@pytest.fixture(scope="module")
def sample_texts(sample_dir):
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] for row in rows}


@pytest.mark.parametrize("job", EXPECTED_SCHEMAS, ids=lambda job: job.__name__)
def test_empty_input_returns_no_rows_with_expected_schema(spark, empty_dir, job):
    result = job(spark, empty_dir)
    assert ", ".join(map(" ".join, result.dtypes)) == EXPECTED_SCHEMAS[job]
    assert result.collect() == []


@pytest.mark.parametrize("job", [jobs.archive_round_trip, jobs.repeated_lines])
def test_jobs_match_reference_sql(spark, sample_dir, job):
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(getattr(expected_sql, job.__name__.upper())).fetchall()
    assert to_multiset(job(spark, sample_dir)) == Counter(expected)


def test_pii_span_digests_match_reference_regexes(spark, sample_dir, sample_texts):
    rows = jobs.personal_data_spans(spark, sample_dir).collect()
    assert len(rows) == len(sample_texts) and any(row.n_card for row in rows)
    for row in rows:
        spans = reference_pii_spans(sample_texts[row.doc_id])
        serialized = [":".join(map(str, span)) for span in spans]
        kinds = [span[0] for span in spans]
        assert row[1:5] == tuple(map(kinds.count, ("email", "ip", "card", "phone")))
        assert row.base_sha256 == corpora.sha256(",".join(serialized))
        assert row.spans.startswith(",".join(serialized))


def test_fingerprints_are_sixteen_hex_digits(spark, sample_dir, sample_texts):
    rows = jobs.near_duplicate_documents(spark, sample_dir).collect()
    assert len(rows) == len(sample_texts)
    for row in sorted(rows)[:100]:
        assert (
            row.fingerprint == f"{reference_fingerprint(sample_texts[row.doc_id]):016x}"
        )


def test_trigrams_predict_held_out_text_better_than_unigrams(spark, sample_dir):
    rows = [
        row
        for row in jobs.language_model_scores(spark, sample_dir).collect()
        if row.held_out
    ]
    assert sum(row.score > row.base_score for row in rows) > 0.8 * len(rows) > 100


def test_quality_verdicts_agree_with_held_out_labels(spark, data_dir):
    table_dir = str(data_dir / "sf0.1")
    labels = jobs.read_table(spark, table_dir, "labels")
    predictions = jobs.quality_verdicts(spark, table_dir).where("NOT base_failed")
    confusion_matrix = to_multiset(
        predictions.join(labels, "doc_id"), "quality", "kept"
    )
    assert confusion_matrix[1, True] > 100 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 20 * confusion_matrix[0, True]


def test_each_pipeline_stage_produces_expected_rows(spark, source_dir):
    benchmark_text = generate_text("item", 30)
    long_text = generate_text("copied", 3000)
    clean_rows = [
        (n, f"{generate_text(n, 80)}\nA footer on every page") for n in range(12)
    ]
    rows = [
        *clean_rows,
        (20, " | ".join(generate_text("menu", 80).split())),
        (21, long_text),
        (22, f"{long_text} edited"),
        (23, f"{generate_text('host', 60)} {benchmark_text}"),
        *((n, generate_text("viral", 70)) for n in range(30, 42)),
        (50, generate_text("unlabelled", 70), None, None),
        *corpora.make_edge_case_rows(),
    ]
    docs = corpora.with_conflicting_columns(corpora.make_corpus(spark, rows))
    create_local_df(
        spark, [(1, benchmark_text)], "item_id long, text string"
    ).write.parquet(f"{source_dir}/benchmark.parquet")

    dropped_ids, current_rows = [], docs.collect()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, source_dir).write.parquet(f"{source_dir}/{name}")
        output_df = spark.read.parquet(f"{source_dir}/{name}")
        output_rows = output_df.collect()
        corpora.assert_columns_preserved(docs, output_df, output_rows)
        dropped_ids.append(
            Counter(row.doc_id for row in current_rows)
            - Counter(row.doc_id for row in output_rows)
        )
        docs, current_rows = output_df, output_rows
    assert dropped_ids == [
        Counter([20, 9000, 9001, 9002, None, -1]),
        Counter(range(31, 42)),
        Counter([22, 9003]),
        Counter([23]),
    ]
    assert [row.doc_id for row in current_rows if "footer" in row.text] == [0]

    sampled_rows = corpus_pipeline.STAGES[-1][1](spark, docs, source_dir).collect()
    assert sum(row.tokens_taken for row in sampled_rows) == sum(
        len(row.text.split()) for row in current_rows
    )
    assert sorted(row.epoch for row in sampled_rows if row.doc_id == 50) == [0, 1]


def test_pipeline_runs_on_empty_tables(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).collect() == []
