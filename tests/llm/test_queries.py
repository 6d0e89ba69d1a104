"""End-to-end tests of the predefined queries and the pipeline on the standard, edge-case and empty datasets."""

import random
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations
from pathlib import Path
from zlib import crc32

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from sessionlens.llm import queries, toxicity
from sessionlens.llm.tables import CORPUS_TABLES, read_corpus
from sessionlens.plans.reuse import materialize
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    make_df,
    make_documents_from_texts,
    prose,
    split,
    with_conflicting_columns,
)
from tests.llm.test_mixing import reference_targets
from tests.llm.test_quality import reference_counts
from tests.llm.test_secret_scan import reference_secrets
from tests.llm.test_simhash import (
    hamming_distance,
    reference_component_ids,
    plain_fingerprint,
)

QUERIES = [
    queries.balanced_shards,
    queries.simhash_groups,
    queries.curriculum_mix,
    queries.repeated_passages,
    queries.secret_spans,
    queries.toxicity_scores,
    queries.benchmark_contamination,
    queries.quality_verdicts,
    queries.archived_pages,
    queries.token_round_trip,
]
BENCHMARK_TEXT = prose(-5000, 30)
CLEAN_DOCS = [
    (i, prose(i, 80), "en", f"source{i % 4}" if i % 7 else None) for i in range(400)
]
# A made-up word is used as a placeholder for toxic language.
TOXIC_DOCS = [(i, f"{prose(i, 80)} grubnak", None, "source0") for i in range(400, 500)]
DUPLICATE_DOCS = [
    (500, CLEAN_DOCS[0][1].upper()),
    (501, CLEAN_DOCS[1][1]),
    CLEAN_DOCS[2],
    (None, CLEAN_DOCS[3][1]),
    (504, " "),
    (505, ""),
]
CONTAMINATED_DOCS = [(502, f"{prose(502)} {BENCHMARK_TEXT}")]
EDGE_CASE_DOCS = [
    (503, None),
    (506, prose(506, 30_000), None, "source1"),
    (None, prose(507)),
]
ALL_DOCS = CLEAN_DOCS + TOXIC_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS + EDGE_CASE_DOCS


def write_corpus(data_dir: Path, **tables: list[tuple]) -> str:
    arrow_types = {
        "bigint": "int64",
        "int": "int32",
        "array<double>": pa.list_(pa.float64()),
    }
    for name, columns in CORPUS_TABLES.items():
        schema = pa.schema(
            {
                column: arrow_types.get(spark_type, spark_type)
                for column, spark_type in columns.items()
            }
        )
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=ALL_DOCS,
        labels=[
            *((i, 1, int(i >= 400)) for i in range(0, 500, 2)),
            (1, None, None),
            (None, 0, 1),
            (9999, 0, 1),
        ],
        benchmark=[(1, BENCHMARK_TEXT), (2, None)],
        pages=[(page_id, None, row[1]) for page_id, row in enumerate(ALL_DOCS)],
    )


@pytest.mark.parametrize("query", QUERIES)
def test_query_preserves_row_count_for_edge_cases_and_empty_tables(
    spark, odd_corpus, tmp_path, query
):
    assert len(query(spark, odd_corpus).collect()) == len(ALL_DOCS)
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("query", "sql", "tables"),
    [
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL, "medium_dir"),
        (queries.archived_pages, queries.ARCHIVED_PAGES_SQL, "medium_dir"),
        (queries.archived_pages, queries.ARCHIVED_PAGES_SQL, "odd_corpus"),
        (queries.top_collocations, queries.TOP_COLLOCATIONS_SQL, "medium_dir"),
    ],
    ids=["passages", "pages", "odd pages", "collocations"],
)
def test_query_matches_reference_sql(spark, request, query, sql, tables):
    data_dir = request.getfixturevalue(tables)
    connection = duckdb.connect()
    for name in CORPUS_TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    result_df = query(spark, data_dir)
    expected = connection.sql(sql)
    assert result_df.columns == expected.columns
    assert_rows_equal(result_df, expected.fetchall())


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


class TestReportsEqualPlainPython:
    @pytest.fixture
    def given(self, spark, medium_dir) -> list:
        return read_corpus(spark, medium_dir, "documents").fillna("", "text").collect()

    def test_balanced_shards(self, spark, medium_dir, given):
        rows = queries.balanced_shards(spark, medium_dir).collect()
        encoded_texts = {row.doc_id: row.text.encode() for row in given}
        expected = [
            (doc_id, len(payload) + 16, crc32(payload), "bytes")
            for doc_id, payload in encoded_texts.items()
        ]
        assert_rows_equal([row[:4] for row in rows], expected)
        max_row_size = max(row.size for row in rows)
        mean_shard_size = sum(row.size for row in rows) / 40
        for shard_rows in (
            [row for row in rows if row.shard == shard_id] for shard_id in range(40)
        ):
            assert sorted(row.slot for row in shard_rows) == list(
                range(len(shard_rows))
            )
            assert (
                abs(sum(row.size for row in shard_rows) - mean_shard_size)
                <= max_row_size
            )

    def test_simhash_fingerprints_and_groups(self, spark, medium_dir, given):
        fingerprints = {row.doc_id: plain_fingerprint(row.text) for row in given}
        component_ids = reference_component_ids(
            fingerprints,
            [
                pair
                for pair in combinations(fingerprints, 2)
                if hamming_distance(*map(fingerprints.get, pair)) <= 4
            ],
        )
        expected = [
            (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
            for doc_id in fingerprints
        ]
        assert_rows_equal(queries.simhash_groups(spark, medium_dir), expected)

    def test_curriculum_mix(self, spark, medium_dir, given):
        report = {
            row.doc_id: row
            for row in queries.curriculum_mix(spark, medium_dir).collect()
        }
        source_sizes = {}
        sampled_sizes = {}
        for source in sorted({row.source for row in given}):
            source_sizes[source] = sum(
                len(split(row.text)) for row in given if row.source == source
            )
            sampled_sizes[source] = sum(
                report[row.doc_id].taken for row in given if row.source == source
            )
        targets = reference_targets(
            source_sizes,
            {source: [3, 1, 2][i % 3] for i, source in enumerate(source_sizes)},
        )
        for row in given:
            size = len(split(row.text))
            assert report[row.doc_id][1:4] == pytest.approx(
                (size, source_sizes[row.source], targets[row.source])
            )
            assert report[row.doc_id].taken in (0, size, 2 * size)
        assert sampled_sizes == pytest.approx(
            targets, abs=max(row.size for row in report.values()) / 2
        )

    def test_secret_spans(self, spark, medium_dir, given):
        report = {
            row.doc_id: row for row in queries.secret_spans(spark, medium_dir).collect()
        }
        for row in given:
            spans = [
                ":".join(map(str, secret))
                for secret in reference_secrets(row.text, whole_matches=True)
            ]
            counts = [
                sum(span.startswith(kind) for span in spans)
                for kind in ("assign", "access", "hex")
            ]
            assert report[row.doc_id][1:5] == (*counts, sha256_hex(",".join(spans)))
            assert [
                span
                for span in report[row.doc_id].spans.split(",")
                if span and not span.startswith("random")
            ] == spans

    def test_benchmark_contamination(self, spark, medium_dir, given):
        benchmark_items = [
            " ".join(split(row.text)).lower()
            for row in read_corpus(spark, medium_dir, "benchmark").collect()
        ]
        texts = {row.doc_id: " ".join(split(row.text)).lower() for row in given}
        expected = [
            (doc_id, any(item in text for item in benchmark_items))
            for doc_id, text in texts.items()
        ]
        assert_rows_equal(
            queries.benchmark_contamination(spark, medium_dir).select(
                "doc_id", "contaminated"
            ),
            expected,
        )

    def test_quality_counts(self, spark, medium_dir, given):
        counts_df = queries.quality_verdicts(spark, medium_dir).drop(
            "kept", "probability"
        )
        assert_rows_equal(
            counts_df, [(row.doc_id, *reference_counts(row.text)) for row in given]
        )

    def test_chat_round_trip(self, spark, medium_dir):
        conversations_df = read_corpus(spark, medium_dir, "conversations")
        conversations = defaultdict(list)
        expected = []
        for row in sorted(conversations_df.fillna("").collect()):
            conversations[row.conv_id].append(row)
        for conv_id, turns in conversations.items():
            assistant_text = "".join(
                turn.text for turn in turns if turn.role == "assistant"
            )
            transcript = "".join(f"{turn.role}\n{turn.text}\n" for turn in turns)
            expected.append(
                (
                    conv_id,
                    len(turns),
                    sha256_hex(transcript),
                    len(assistant_text),
                    sha256_hex(assistant_text),
                )
            )
        assert_rows_equal(
            queries.chat_round_trip(conversations_df).drop("formatted_chars"), expected
        )


def test_toxicity_model_is_robust_to_document_length_and_near_duplicates(
    spark, large_dir
):
    documents_df, labels_df = (
        read_corpus(spark, large_dir, name) for name in ("documents", "labels")
    )
    longest_toxic_text = (
        documents_df.join(labels_df.filter("toxic = 1"), "doc_id")
        .orderBy("n_chars", ascending=False)
        .first()
        .text
    )
    near_duplicates_df = make_df(
        spark,
        {"doc_id": "int64", "text": "string"},
        [(-i, f"{longest_toxic_text} w{i}") for i in range(1, 151)],
    )
    model = queries.toxicity_model(
        documents_df.unionByName(near_duplicates_df, allowMissingColumns=True),
        labels_df.union(spark.range(-60, 0).selectExpr("id", "NULL", "1")),
    )
    labelled_df = documents_df.join(labels_df, "doc_id").withColumn(
        "held_out", queries.is_held_out()
    )
    scored_rows = (
        toxicity.score_toxicity(labelled_df, model).orderBy("doc_id").collect()
    )
    detected = [row.score >= 0.5 for row in scored_rows if row.held_out and row.toxic]
    assert sum(detected) >= 0.9 * len(detected)

    rng = random.Random(1)
    non_toxic_texts = [
        row.text for row in scored_rows if not row.toxic and row.score < 0.5
    ]
    most_toxic_text = max(scored_rows, key=lambda row: row.score).text
    # These sample sizes produce texts of about 20,000 and 80,000 words.
    for sample_size in (55, 210):
        long_texts = [
            " ".join(rng.sample(non_toxic_texts, sample_size)) for _ in range(40)
        ]
        retained = toxicity.drop_toxic(
            make_documents_from_texts(
                spark,
                [f"{long_texts[0]} {most_toxic_text} {long_texts[1]}", *long_texts],
            ),
            model,
        )
        retained = {row.doc_id for row in retained.select("doc_id").collect()}
        assert len(retained) >= 38 and 0 not in retained


def test_toxicity_model_classifies_held_out_documents(spark, large_dir):
    scored_rows = (
        queries.toxicity_scores(spark, large_dir)
        .join(read_corpus(spark, large_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in scored_rows if row.held_out
    )
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]


def test_duplicates_of_long_toxic_text_do_not_lower_held_out_recall(spark, tmp_path):
    # A long synthetic text that ends with the placeholder toxic word.
    long_text = " ".join(f"w{i:03x}" for i in range(2500)) + " grubnak"
    rows = [
        *CLEAN_DOCS,
        *TOXIC_DOCS,
        *((doc_id, long_text) for doc_id in range(1000, 1400)),
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=rows,
        labels=[(row[0], None, int(row[0] >= 400)) for row in rows],
    )

    held_out_rows = (
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out AND doc_id < 1000")
        .collect()
    )

    assert {(row.doc_id >= 400, row.predicted) for row in held_out_rows} == {
        (True, 1),
        (False, 0),
    }


def test_held_out_labels_do_not_leak_into_toxicity_model(spark, odd_corpus):
    documents_df, labels_df = (
        read_corpus(spark, odd_corpus, name) for name in ("documents", "labels")
    )
    flipped_labels_df = labels_df.withColumn(
        "toxic", (labels_df["toxic"] + queries.is_held_out().cast("int")) % 2
    )
    baseline_weights, flipped_weights = (
        queries.toxicity_model(documents_df, df).weights.tolist()
        for df in (labels_df, flipped_labels_df)
    )
    assert baseline_weights == flipped_weights


def test_remove_toxic_keeps_clean_documents_with_positive_only_labels(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path,
        documents=CLEAN_DOCS + TOXIC_DOCS,
        labels=[(row[0], None, 1) for row in TOXIC_DOCS[:80]],
    )
    filtered_df = corpus_pipeline.remove_toxic(
        spark, read_corpus(spark, data_dir, "documents"), data_dir
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        row[0] for row in CLEAN_DOCS
    ]


def test_quality_model_classifies_held_out_documents(spark, medium_dir):
    labels_df = read_corpus(spark, medium_dir, "labels").filter(queries.is_held_out())
    predictions = (
        queries.quality_verdicts(spark, medium_dir)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert (
        sum(row.kept == row.quality for row in predictions)
        >= 0.95 * len(predictions)
        > 0
    )


def test_each_pipeline_stage_produces_expected_rows_and_columns(spark, odd_corpus):
    stage_dfs = [
        with_conflicting_columns(
            read_corpus(spark, odd_corpus, "documents"), "shard", "slot"
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], odd_corpus)))

    raw, non_toxic, deduplicated, decontaminated, mixed, sharded = (
        Counter(row[:2] for row in df.collect()) for df in stage_dfs
    )

    assert raw - non_toxic == Counter(row[:2] for row in TOXIC_DOCS)
    assert non_toxic - deduplicated == Counter(row[:2] for row in DUPLICATE_DOCS)
    assert deduplicated - decontaminated == Counter(CONTAMINATED_DOCS)
    assert set(mixed) <= set(decontaminated) and set(mixed.values()) == {1, 2}
    assert sharded == mixed
    input_columns = stage_dfs[0].columns
    added_columns = ["position", "shard", "slot"]
    assert [df.columns for df in stage_dfs[1:]] == [
        *[input_columns] * 4,
        [
            *(name for name in input_columns if name not in added_columns),
            *added_columns,
        ],
    ]


def test_shards_preserve_mix_order(spark, medium_dir, like_a_cluster):
    mixed_df = corpus_pipeline.mix_sources(
        spark, read_corpus(spark, medium_dir, "documents"), medium_dir
    )
    materialized_df = materialize(mixed_df)

    rows = (
        corpus_pipeline.write_shards(spark, materialized_df, medium_dir)
        .orderBy("position")
        .collect()
    )

    assert len(materialized_df.inputFiles()) > 4
    assert [(row.position, row.doc_id) for row in rows] == list(
        enumerate(row.doc_id for row in mixed_df.collect())
    )
    assert sum(
        abs(row.shard / 40 - row.position / len(rows)) < 0.1 for row in rows
    ) > 0.85 * len(rows)


def test_pipeline_populates_all_shards_and_handles_empty_tables(
    spark, medium_dir, tmp_path
):
    assert {
        row.shard for row in corpus_pipeline.run(spark, medium_dir).collect()
    } == set(range(queries.SHARDS))
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
