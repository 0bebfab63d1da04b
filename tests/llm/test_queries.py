import hashlib
import re
import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor
from random import Random

import pytest
from pyspark.serializers import CloudPickleSerializer
from pyspark.sql import functions as F

from paceline.llm import queries
from paceline.llm.tables import SCHEMAS, read_corpus_table, read_documents
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import random_sentence
from tests.llm.test_simhash import plain_fingerprint

LEADING_COLUMNS = {
    queries.suffix_array_dedup: "n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string",
    queries.source_mix: "size:bigint,source_size:bigint,target:double,taken:bigint",
    queries.benchmark_contamination: "contaminated:boolean",
    queries.simhash_groups: "fingerprint:string,component_id:bigint",
    queries.line_run_dedup: "n_runs:bigint,n_deleted_lines:bigint,text:string",
    queries.personal_data_spans: "n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,base_sha",
    queries.toxicity_scores: "held_out:boolean,score:double,predicted:int",
    queries.repetition_quality: "n_words:bigint,word_chars:bigint,n_symbols:bigint",
    queries.secret_findings: "n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,span",
}

UNPICKLE_SCRIPT = """
import pickle, sys
from pyspark.core import broadcast

broadcast._from_id, sys.modules["paceline"] = int, None
while sys.stdin.buffer.peek():
    pickle.load(sys.stdin.buffer)
"""


@pytest.fixture(autouse=True)
def tasks_load_without_the_package(monkeypatch):
    """Check that all code sent to executors can be unpickled without ``paceline`` installed."""
    payloads = []
    original_dumps = CloudPickleSerializer.dumps

    def dumps_spy(serializer, value) -> bytes:
        payloads.append(original_dumps(serializer, value))
        return payloads[-1]

    monkeypatch.setattr(CloudPickleSerializer, "dumps", dumps_spy)
    yield
    subprocess.run(
        [sys.executable, "-c", UNPICKLE_SCRIPT], input=b"".join(payloads), check=True
    )


@pytest.mark.parametrize("query", LEADING_COLUMNS, ids=lambda query: query.__name__)
def test_returns_one_row_per_document(spark, small_dir, capsys, query):
    result = query(spark, small_dir)
    assert result.schema.simpleString().startswith(
        f"struct<doc_id:bigint,{LEADING_COLUMNS[query]}"
    )
    ids = sorted(row.doc_id for row in result.collect())
    assert ids == sorted(
        row.doc_id for row in read_documents(spark, small_dir).collect()
    )
    if query in (queries.source_mix, queries.personal_data_spans):
        result.explain()
        assert not re.search("Python|Pandas|Arrow|RDD", capsys.readouterr().out)


def test_all_queries_handle_empty_input(spark, tmp_path):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    for query in (*LEADING_COLUMNS, queries.warc_round_trip):
        assert query(spark, str(tmp_path)).collect() == []


def test_hashes_and_span_lists_for_single_document(spark, tmp_path):
    # The email address, phone number and token are synthetic.
    text = f"𝔘 +1 555 010 0000, 10.0.0.1@b.co token={'0f' * 60}"
    rows = [(1, text, None, None, None)]
    spark.createDataFrame(rows, SCHEMAS["documents"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    def run_query(query) -> tuple:
        return tuple(query(spark, str(tmp_path)).first())[1:]

    def sha256_hex(value: str) -> str:
        return hashlib.sha256(value.encode()).hexdigest()

    pii_spans = "phone:2:17,email:19:32,ip:19:27"
    secret_spans = "assign:33:159,hex:39:159"
    assert run_query(queries.personal_data_spans) == (
        1,
        1,
        0,
        1,
        sha256_hex(pii_spans),
        pii_spans,
    )
    assert run_query(queries.secret_findings) == (
        1,
        0,
        1,
        sha256_hex(secret_spans),
        secret_spans,
    )
    assert run_query(queries.suffix_array_dedup) == (162, 118, 1, sha256_hex(text[:41]))
    assert run_query(queries.simhash_groups) == (f"{plain_fingerprint(text):016x}", 1)


def test_contamination_flags_quoted_passages_and_counts_distinct_items(spark, tmp_path):
    rng = Random(0)
    first, second, shared, other, clean = (
        random_sentence(rng, size) for size in (20, 15, 15, 20, 30)
    )
    item = f"{first}\n{second}\n{shared}"
    texts = [f"{clean} {first}", f"{first}\n{second}", item, shared, clean]
    tables = {
        "documents": [(i, text, None, None, None) for i, text in enumerate(texts)],
        "benchmark": [(0, item), (1, f"{other}\n{shared}")],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert_rows(
        queries.benchmark_contamination(spark, str(tmp_path)),
        [
            (0, True, 1, 0),
            (1, True, 1, 0),
            (2, True, 2, 0),
            (3, True, 2, 0),
            (4, False, 0, None),
        ],
    )


def test_toxicity_is_accurate_on_held_out_labels(spark, large_dir):
    scores = queries.toxicity_scores(spark, large_dir).where("held_out")
    labeled_scores = scores.join(
        read_corpus_table(spark, large_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        collect_rows(labeled_scores.groupBy("toxic").agg(F.avg("predicted")))
    )
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01


def test_held_out_labels_do_not_affect_scores(spark, small_dir, tmp_path):
    flipped_label = F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels = read_corpus_table(spark, small_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    read_documents(spark, small_dir).repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    baseline, result = (
        queries.toxicity_scores(spark, str(path)) for path in (small_dir, tmp_path)
    )
    assert sorted(baseline.collect()) == sorted(result.collect())


def test_warc_revisits_report_original_payload_from_non_main_thread(spark, tmp_path):
    pages = [(3, "u", "abc"), (1, "v", "abc"), (2, None, None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    with ThreadPoolExecutor(1) as pool:
        result = pool.submit(queries.warc_round_trip, spark, str(tmp_path)).result()
    assert_rows(
        result,
        [
            (1, 3, "VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5", "response", None),
            (2, 0, "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ", "response", None),
            (3, 3, "VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5", "revisit", 1),
        ],
    )
