"""Test winnowing-based line deduplication against a brute-force search of all line runs."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from daybeat.llm.line_dedup import remove_repeated_runs, winnow
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    get_executed_plan,
    frame,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted


def brute_force(texts, min_lines, min_words):
    seen, results = set(), []
    for text in texts:
        lines = text.split("\n")
        non_blank = [line_no for line_no, line in enumerate(lines) if line.strip()]
        removed = set()
        for start in range(len(non_blank)):
            for end in range(start + 1, len(non_blank) + 1):
                run = tuple(lines[line_no].strip() for line_no in non_blank[start:end])
                is_long = (
                    len(run) >= min_lines or len(" ".join(run).split()) >= min_words
                )
                if is_long and run in seen:
                    removed.update(non_blank[start:end])
                seen.add(run)
        for prev_no, next_no in zip(non_blank, non_blank[1:]):
            removed.update(
                range(prev_no, next_no) if {prev_no, next_no} <= removed else ()
            )
        deduplicated = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        results.append("" if removed and not deduplicated.strip() else deduplicated)
    return results


@pytest.mark.parametrize(("min_lines", "min_words"), [(3, 50), (4, 7), (1, 50)])
def test_deduplication_matches_brute_force(spark, min_lines, min_words):
    rng = random.Random(min_lines)
    line_pool = [prose(rng, count) for count in (1, 1, 1, 2, 2, 3, 4, 6, 9)] + [
        "",
        "  ",
    ]
    texts = [
        "\n".join(rng.choices(line_pool, k=rng.randint(1, 14))) for _ in range(150)
    ]
    result = remove_repeated_runs(make_documents(spark, texts), min_lines, min_words)
    expected = brute_force(texts, min_lines, min_words)
    assert collect_sorted(result, "doc_id", "text") == list(enumerate(expected))


def test_single_duplicate_line_is_removed_only_if_it_meets_min_words(spark):
    rng = random.Random(1)
    long_line = prose(rng, 50)
    short_line = prose(rng, 49)
    texts = [
        f"a\n{long_line}\nb\n{short_line}",
        f"c\n{short_line}\nd\n  {long_line}\r\ne",
    ]
    assert collect_sorted(remove_repeated_runs(make_documents(spark, texts))) == [
        (0, texts[0], 0),
        (1, f"c\n{short_line}\nd\ne", 1),
    ]


@given(st.lists(st.integers(0, 30), min_size=5, max_size=60))
def test_every_window_contains_a_fingerprint(lines):
    selected = {
        line_no
        for _, line_no, _, _ in winnow("\n".join(map(str, lines)).encode(), 5, 50)
    }
    assert all(
        selected & set(range(start, start + 5)) for start in range(len(lines) - 4)
    )


def test_winnowing_selects_a_small_fraction_of_lines():
    assert len(winnow("\n".join(map(str, range(3000))).encode(), 9, 50)) < 750


def test_edge_case_rows(spark):
    repeated_run = "one\ntwo\nthree"
    unique_run = "four\nfive\nsix"
    long_text = "\n".join(["again"] * 50_000)
    rows = [
        (None, repeated_run),
        (1, None),
        (2, ""),
        (3, repeated_run),
        (3, repeated_run),
        (4, f"{repeated_run}\nmine"),
    ]
    rows += [(5, long_text), (None, unique_run), (None, None), (6, " \n")]
    result = remove_repeated_runs(with_conflicting_columns(frame(spark, rows)))
    assert collect_sorted(result, "doc_id", "text", "removed_lines") == [
        (None, None, 0),
        (None, "", 3),
        (None, unique_run, 0),
        (1, None, 0),
        (2, "", 0),
        (3, repeated_run, 0),
        (3, repeated_run, 0),
        (4, "mine", 3),
        (5, "again", 49_999),
        (6, " \n", 0),
    ]
    assert_conflicting_columns_preserved(result)


def test_downstream_filter_does_not_reevaluate_udf(spark):
    deduplicated_df = remove_repeated_runs(make_documents(spark, ["a\nb\nc"] * 2))
    filtered_df = deduplicated_df.filter("removed_lines = 0 OR text <> ''")
    assert get_executed_plan(filtered_df).count("ArrowEvalPython") == 1
    assert collect_sorted(filtered_df, "doc_id") == [(0,)]


def test_empty_input(spark):
    assert remove_repeated_runs(frame(spark, [])).collect() == []
