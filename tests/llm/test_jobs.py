"""End-to-end tests for the corpus jobs, run through the CLI."""

import pytest
from pyspark.sql.functions import length

from riskloom.llm.__main__ import main
from riskloom.llm.pieces import get_model_path
from riskloom.llm.queries import TOKENIZER_MODEL
from tests.llm.samples import make_edge_case_rows, generate_text
from tests.support import assert_same_rows, assert_same_table


@pytest.fixture
def run(tmp_path):
    """Helper that runs a job on paths relative to ``tmp_path`` and returns the output path."""

    def run_job(job: str, source: str, output: str, *options: str) -> str:
        main(
            [
                job,
                "--input",
                f"{tmp_path}/{source}",
                "--output",
                f"{tmp_path}/{output}",
                *options,
            ]
        )
        return f"{tmp_path}/{output}"

    return run_job


def test_jobs_can_be_chained(spark, corpus, table, tmp_path, run):
    body_a = generate_text(40, 1)
    body_b = generate_text(40, 2)
    footer = generate_text(8, 3)
    texts = [
        f"{body_a}\n{footer}",
        f"{body_b}\n{footer}",
        f"{body_a} {footer}",
        "too short",
    ]
    corpus(list(enumerate(texts))).write.parquet(f"{tmp_path}/raw")
    table([("web", 1)], "source string, weight int").write.parquet(
        f"{tmp_path}/weights"
    )

    run("filter-quality", "raw", "good")
    run("dedup-documents", "good", "distinct")
    run("dedup-lines", "distinct", "trimmed")
    run(
        "mix",
        "trimmed",
        "mixed",
        "--weights",
        f"{tmp_path}/weights",
        "--budget-share",
        "2",
    )
    run("encode", "mixed", "ids", "--tokenizer", get_model_path(TOKENIZER_MODEL))
    decoded_path = run(
        "decode", "ids", "decoded", "--tokenizer", get_model_path(TOKENIZER_MODEL)
    )
    assert_same_rows(spark.read.parquet(decoded_path), [(0, texts[0]), (1, body_b)] * 2)


def test_dedup_passages_preserves_other_columns_and_edge_case_rows(
    spark, corpus, tmp_path, run
):
    def make_docs(*rows):
        return corpus([*rows, *make_edge_case_rows(100)]).withColumn(
            "n_chars", length("text")
        )

    make_docs((1, "a b c d"), (2, "x a b c y"), (3, "b c d")).write.parquet(
        f"{tmp_path}/raw"
    )
    deduped_df = spark.read.parquet(
        run("dedup-passages", "raw", "cut", "--min-words", "3")
    )
    assert_same_table(deduped_df, make_docs((1, "a b c d"), (2, "x y")))


def test_job_does_not_overwrite_existing_output(spark, corpus, tmp_path, run):
    corpus([(1, "too short")]).write.parquet(f"{tmp_path}/raw")
    with pytest.raises(FileExistsError):
        run("filter-quality", "raw", "raw")
    assert spark.read.parquet(f"{tmp_path}/raw").count() == 1


def test_archived_pages_round_trip(spark, table, tmp_path, run):
    pages = table(
        [(1, "http://a.example/", "<p>é")], "page_id long, url string, html string"
    )
    pages.write.parquet(f"{tmp_path}/pages")
    run("archive", "pages", "archives", "--captured-at", "2024-07-01T00:00:00Z")
    (chunk,) = spark.read.parquet(run("read-archives", "archives", "chunks")).collect()
    assert (chunk.captured_at, chunk.data.decode()) == ("2024-07-01T00:00:00Z", "<p>é")


def test_writes_secret_spans_and_fingerprints(spark, corpus, tmp_path, run):
    # Dummy password, not a real credential.
    corpus([(1, "password: made-up-for-a-test")]).write.parquet(f"{tmp_path}/raw")
    spans = spark.read.parquet(run("scan-secrets", "raw", "spans")).first().spans
    fingerprint = (
        spark.read.parquet(run("fingerprint", "raw", "anchors")).first().fingerprint
    )
    assert spans[0][:3] == ("assign", 0, 28) and fingerprint.positions == [0]


def test_resharding_writes_new_version(spark, corpus, tmp_path, run):
    docs = corpus([(n, generate_text(10, n)) for n in range(30)])
    docs.write.parquet(f"{tmp_path}/raw")
    run("shard", "raw", "out", "--shards", "2")
    output_path = run("shard", "raw", "out", "--shards", "3")
    for version, n_shards in {1: 2, 2: 3}.items():
        sharded_df = spark.read.parquet(f"{output_path}/shards/{version}")
        assert sharded_df.select("shard").distinct().count() == n_shards
        assert_same_table(sharded_df.select("row.*"), docs)
