"""Test license detection against brute-force shingle containment for every document and template."""

import random
import re

from daybeat.llm import jobs, licenses
from daybeat.llm.license_texts import LICENSE_TEMPLATES
from daybeat.llm.licenses import WindowScale, find_license_matches
from tests.llm.corpus import (
    assert_no_python_udfs,
    frame,
    make_documents,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import collect_sorted, sample_dir


def shingles(text):
    tokens = re.findall(r"[^\W_]+", text.lower())
    return set(zip(tokens, tokens[1:], tokens[2:]))


def brute_force(documents):
    template_shingles = {
        name: list(map(shingles, texts))
        for name, texts in sorted(LICENSE_TEMPLATES.items())
    }
    return [
        (doc_id, name, containment)
        for doc_id, doc_shingles in (
            (doc_id, shingles(text)) for doc_id, text in documents
        )
        for name, templates in template_shingles.items()
        if (
            containment := max(
                len(doc_shingles & template) / len(template) for template in templates
            )
        )
        >= 0.8
    ]


def test_edited_templates_at_any_offset_match_brute_force(spark):
    rng = random.Random(1)
    texts = []
    for template in [
        text for texts in LICENSE_TEMPLATES.values() for text in texts
    ] * 8:
        mutated = template.split()
        for _ in range(rng.choice([0, 0, 1, 2, 3])):
            pos = rng.randrange(len(mutated) + 1)
            mutated[pos : pos + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
        prefix, suffix = (
            words(rng, rng.choice([0, rng.randint(1, 99)])) for _ in range(2)
        )
        texts.append(
            rng.choice([" ", "\n * "]).join(prefix + mutated + suffix).swapcase()
        )
    actual = collect_sorted(
        find_license_matches(make_documents(spark, texts)),
        "doc_id",
        "license",
        "containment",
    )
    assert actual == brute_force(enumerate(texts))
    assert any(containment < 1 for _, _, containment in actual) and len(actual) < len(
        texts
    )


def test_sample_corpus_matches_brute_force(spark):
    data_dir = sample_dir("sf0.01")
    documents = collect_sorted(
        jobs.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    result = jobs.license_notices(spark, data_dir)
    assert_no_python_udfs(result)
    assert (
        collect_sorted(result, "doc_id", "license", "containment")
        == brute_force(documents)
        != []
    )


def test_band_count_bounds_miss_rate_at_min_similarity():
    scale = WindowScale.covering(
        stride=32, shingles=30, containment=0.8, miss_rate=1e-4
    )
    min_similarity = 24 / (96 + 6)
    assert scale.needed == 24 and (1 - min_similarity**2) ** scale.bands < 1e-4


def test_scattered_shingles_do_not_match(spark):
    scattered = f"GNU General Public License {prose(random.Random(2), 99)} Public License version 3"
    assert find_license_matches(make_documents(spark, [scattered])).collect() == []


def test_large_catalogue_is_scanned_in_batches(spark, monkeypatch):
    monkeypatch.setattr(licenses, "CATALOGUE_CHARS", 50)
    catalogue = {
        "A": ["yours to keep", "too short"],
        "B": ["mine and only mine"],
        "C": [],
    }
    docs = make_documents(spark, ["Yours to keep, but mine and only mine. Too short."])
    assert collect_sorted(find_license_matches(docs, catalogue)) == [
        (0, "A", 1.0, 0, 3),
        (0, "B", 1.0, 4, 8),
    ]


def test_edge_case_rows(spark):
    notice = "Released under the MIT License."
    rows = [
        (None, notice),
        (1, None),
        (2, ""),
        (3, "MIT"),
        (4, notice * 500),
        (4, notice * 500),
    ]
    rows += [(5, f"{prose(random.Random(3), 200_000)} {notice}")]
    assert collect_sorted(
        find_license_matches(with_conflicting_columns(frame(spark, rows)))
    ) == [
        (None, "MIT", 1.0, 1, 5),
        (4, "MIT", 1.0, 1, 5),
        (5, "MIT", 1.0, 200_001, 200_005),
    ]


def test_empty_input(spark):
    assert find_license_matches(frame(spark, [])).collect() == []
