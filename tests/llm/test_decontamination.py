"""Test pigeonhole matching against a reference edit distance, using synthetic benchmark items."""

import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from daybeat.llm.decontamination import (
    find_benchmark_matches,
    find_best_match_end,
    drop_contaminated,
)
from daybeat.llm.words import split_words
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    frame,
    make_documents,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import collect_sorted

ITEM_SCHEMA = "item_id long, text string"
QUESTION = "Which river runs through the old town of Examplia today?"


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row), row.index(min(row))


@given(st.text("abc", min_size=1, max_size=90), st.text("abc", max_size=120))
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert find_best_match_end(pattern, text) == reference_edit_distance(pattern, text)


def test_split_words_matches_regex_on_long_text():
    text = prose(random.Random(1), 30_000).replace("a", "Ä")
    tokens = split_words(text.encode())
    assert [*zip(tokens.starts, tokens.ends)] == [
        word.span() for word in re.finditer(r"\w+", text)
    ]
    assert len(set(tokens.hashes)) == len(set(re.findall(r"\w+", text)))
    assert (
        tokens.hashes.tolist()
        == split_words(f"  {text.lower()}".encode()).hashes.tolist()
    )
    assert len(split_words("漢字 and かな".encode()).hashes) == 5


@pytest.mark.parametrize("index_bytes", [1 << 20, 1500])
def test_matches_equal_brute_force(spark, index_bytes):
    rng = random.Random(2)
    vocabulary = words(rng, 6)
    items = [rng.choices(vocabulary, k=rng.randint(5, 30)) for _ in range(15)]
    texts = []
    for _ in range(80):
        mutated = list(rng.choice(items))
        for _ in range(rng.randint(0, 7)):
            pos = rng.randrange(len(mutated) + 1)
            num_inserted = rng.randint(0, 1)
            mutated[pos : pos + rng.randint(0, 1)] = rng.choices(
                vocabulary, k=num_inserted
            )
        prefix, suffix = (
            rng.choices(vocabulary, k=rng.choice([0, 20])) for _ in range(2)
        )
        texts.append(prefix + mutated + suffix)
    expected = [
        (doc_id, item_id, distance)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (distance := reference_edit_distance(item, text)[0]) <= len(item) // 5
    ]
    benchmark = frame(spark, [*enumerate(map(" ".join, items))], ITEM_SCHEMA)
    docs = make_documents(spark, [*map(" ".join, texts)])
    matches_df = find_benchmark_matches(docs, benchmark, index_bytes=index_bytes)
    assert collect_sorted(matches_df, "doc_id", "item_id", "distance") == expected
    assert 30 < len({doc_id for doc_id, _, _ in expected}) < len(texts)


def test_edge_case_rows(spark):
    edited = "WHICH stream runs, through the very old town\nof Examplia today"
    long_text = f"{prose(random.Random(3), 100_000)} {QUESTION}"
    rows = [
        (1, f"😀 {edited}!"),
        (2, edited.replace("town", "city")),
        (3, None),
        (4, ""),
    ]
    rows += [
        (5, long_text),
        (5, long_text),
        (None, QUESTION),
        (None, "yes"),
        (1, "clean"),
    ]
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (None, QUESTION),
        (2, None),
        (3, ""),
        (4, "yes"),
    ]
    docs = with_conflicting_columns(frame(spark, rows))
    benchmark = frame(spark, items, ITEM_SCHEMA)
    matches_df = find_benchmark_matches(docs, with_conflicting_columns(benchmark))
    spans = [(None, 0, 0, len(QUESTION) - 1), (1, 2, 2, len(edited) + 2)]
    spans += [(5, 0, len(long_text) - len(QUESTION), len(long_text) - 1)]
    assert collect_sorted(matches_df) == [
        (doc_id, item_id, 10, *rest) for doc_id, *rest in spans for item_id in (None, 1)
    ]
    clean_df = drop_contaminated(docs, benchmark)
    assert collect_sorted(clean_df, "doc_id", "text") == [rows[7], rows[8], *rows[1:4]]
    assert clean_df.columns == docs.columns
    assert_conflicting_columns_preserved(clean_df)


def test_empty_documents_or_benchmark(spark):
    assert (
        find_benchmark_matches(
            frame(spark, []), frame(spark, [(1, QUESTION)], ITEM_SCHEMA)
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            make_documents(spark, [QUESTION]), frame(spark, [], ITEM_SCHEMA)
        ).count()
        == 1
    )
