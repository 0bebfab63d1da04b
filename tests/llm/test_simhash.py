import re
from itertools import combinations
from random import Random

import pytest
import xxhash
from pyspark.sql import functions as F

from paceline.llm.simhash import drop_near_duplicates, fingerprint, simhash_components
from paceline.operators.skew import HOT_KEY_SETTING
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    make_documents,
    random_sentence,
    with_extra_columns,
)


def plain_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def components_by_brute_force(fingerprints: list[int], max_distance: int) -> list[int]:
    labels = list(range(len(fingerprints)))
    for left, right in combinations(range(len(fingerprints)), 2):
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= max_distance:
            min_label, max_label = sorted((labels[left], labels[right]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "Two WORDS",
        "É é A\va\x1cb c",
        "a b c d",
        random_sentence(Random(0), 20_000),
    ]
    fingerprints = collect_column_by_id(
        make_documents(spark, texts).withColumn("print", fingerprint("text")), "print"
    )
    assert [value % 2**64 for value in fingerprints] == [*map(plain_fingerprint, texts)]


def test_single_shingle_fingerprint_equals_spark_xxhash64(spark):
    docs = make_documents(spark, ["one two three"])
    assert docs.select(fingerprint("text") == F.xxhash64("text")).first()[0]


@pytest.mark.parametrize(
    "max_distance, crowded_above", [(2, 1000), (2, 2), (3, 6), (5, 1000)]
)
def test_components_match_brute_force(spark, settings, max_distance, crowded_above):
    rng = Random(max_distance)
    texts = [random_sentence(rng, 150) for _ in range(4)]
    for _ in range(120):
        texts.append(f"{rng.choice(texts)} {random_sentence(rng, rng.randrange(4))}")
    texts += EDGE_CASE_TEXTS
    rng.shuffle(texts)
    expected = components_by_brute_force([*map(plain_fingerprint, texts)], max_distance)
    with settings({HOT_KEY_SETTING: str(4 * crowded_above)}):
        components = simhash_components(
            make_documents(spark, texts), 3, max_distance, crowded_above
        )
    assert collect_column_by_id(components, "component_id") == expected
    assert 5 < len(set(expected)) < 100


def test_keeps_one_document_per_component(spark):
    texts = ["a b c", "A  b\nC", "a b c", "a b c", None, " ", "x y z"]
    docs = make_documents(spark, texts, [1, 2, 1, None, 4, 3, 5])
    deduplicated = drop_near_duplicates(
        with_extra_columns(docs, "fingerprint component_id node")
    )
    assert_rows(
        deduplicated.select("doc_id", "fingerprint"),
        [(i, "extra") for i in (1, 1, None, 3, 5)],
    )


def test_duplicate_ids_do_not_merge_or_drop_components(spark):
    rows = [(1, "a b c"), (5, "a b c"), (5, "d e f"), (7, "d e f"), (7, "g h i")]
    ids, texts = zip(*rows, strict=True)
    docs = with_extra_columns(make_documents(spark, texts, ids), "text_hash first_id")
    components = simhash_components(docs).select("doc_id", "component_id")
    assert_rows(components, [(1, 1), (5, 1), (5, 5), (7, 5), (7, 7)])
    assert_rows(drop_near_duplicates(docs).select("doc_id", "text"), rows[::2])


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()
