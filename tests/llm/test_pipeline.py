from random import Random

import pytest

from corpus_pipeline import STAGES, run
from paceline.llm.tables import SCHEMAS
from paceline.sources.scratch import hold
from tests.compare import collect_rows
from tests.llm.corpus import random_sentence, with_extra_columns


@pytest.fixture
def write_tables(spark, tmp_path):
    def write(**tables: list) -> str:
        for name, rows in tables.items():
            spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(
                f"{tmp_path}/{name}.parquet"
            )
        return str(tmp_path)

    return write


def test_each_stage_processes_previous_stage_output(spark, write_tables):
    rng = Random(0)
    long_text, footer, item, unique_text = (
        random_sentence(rng, size) for size in (30_000, 15, 20, 30)
    )
    texts = {
        1: f"{long_text}\n{footer}",
        2: "You stupid idiot!",  # Synthetic toxic example.
        3: f"{unique_text}\n{footer}",
        4: footer,
        5: long_text.replace(" ", "  "),
        6: f"{random_sentence(rng, 40)} {item.upper()}.",
        7: None,
        8: "",
        None: footer,
    }
    rows = [(i, text, None, None, len(text or "")) for i, text in texts.items()]
    data_dir = write_tables(
        labels=[(1, None, 0), (2, None, 1)], benchmark=[(0, item), (1, None)]
    )
    docs = spark.createDataFrame(rows + rows[2:3], SCHEMAS["documents"])
    docs = with_extra_columns(
        docs, "doc n_runs toxic fingerprint text_hash size copies"
    )
    columns, remaining_ids = docs.columns, set(texts)
    for (_, stage), dropped_ids in zip(STAGES, [{2}, {4}, {5, 8}, {6}]):
        docs = hold(stage(spark, docs, data_dir))
        remaining_ids -= dropped_ids
        assert docs.columns == columns
        assert sorted(collect_rows(docs, "doc_id"), key=str) == sorted(
            zip([*remaining_ids, 3]), key=str
        )
    edited_rows = collect_rows(docs.filter("doc_id = 3"), "text", "n_chars", "n_runs")
    assert edited_rows == [(unique_text, len(unique_text), "extra")] * 2
    mixed_docs = STAGES[-1][1](spark, docs, data_dir)
    assert mixed_docs.columns == [*columns, "epoch"]
    assert set(collect_rows(mixed_docs.filter("epoch = 0"), "doc_id")) == set(
        zip(remaining_ids)
    )


def test_line_dedup_does_not_mask_benchmark_contamination(spark, write_tables):
    rng = Random(1)
    item = "\n".join(random_sentence(rng, 15) for _ in range(3))
    texts = [
        f"{random_sentence(rng, 30)} {quote} {random_sentence(rng, 30)}"
        for quote in (item, item, "")
    ]
    rows = [(i, text, None, None, len(text)) for i, text in enumerate(texts)]
    data_dir = write_tables(documents=rows, labels=[], benchmark=[(0, item)])
    assert set(collect_rows(run(spark, data_dir), "doc_id")) == {(2,)}


def test_handles_empty_input(spark, write_tables):
    assert (
        run(spark, write_tables(documents=[], labels=[], benchmark=[])).collect() == []
    )
