"""Find license notices with MinHash bands over overlapping windows, in SQL functions alone.

Templates are grouped by length, and each group has windows wide enough that any occurrence lies
wholly in one. That bounds the similarity of a matching window from below, and the group gets as
many bands as it takes for such a window to collide with its template all but certainly. Every
collision is then verified by counting the template's shingles in the window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybeat.llm.expressions import create_literal_table, let
from daybeat.llm.license_texts import LICENSE_TEMPLATES
from daybeat.workspace import materialize

SHINGLE_WORDS = 3
ROWS_PER_BAND = 2
STRIDES_PER_WINDOW = 3
# How much longer than its template an occurrence may be, through inserted words.
WINDOW_LENGTH_FACTOR = 1.25
CATALOGUE_CHARS = 1_000_000


@dataclass(frozen=True)
class WindowScale:
    """The windows and bands for templates of about one length.

    ``needed`` is the fewest shingles with which a window can match any of those templates.
    """

    stride: int
    bands: int
    needed: int

    @classmethod
    def covering(
        cls, stride: int, shingles: int, containment: float, miss_rate: float
    ) -> WindowScale:
        """The scale whose smallest template has that many distinct shingles."""
        needed = math.ceil(round(containment * shingles, 9))
        similarity = (
            containment
            * shingles
            / (STRIDES_PER_WINDOW * stride + shingles - needed + 1)
        )
        bands = math.log(miss_rate) / math.log(1 - similarity**ROWS_PER_BAND)
        return cls(stride, math.ceil(bands), needed)


def find_license_matches(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = LICENSE_TEMPLATES,
    containment: float = 0.8,
    miss_rate: float = 1e-4,
) -> DataFrame:
    """One row for each ``doc_id`` and each ``license`` that one of its wordings gives away.

    A wording matches if a window holds at least ``containment`` of its three-word shingles; case
    and punctuation don't count. The bands overlook such a window with a chance below ``miss_rate``.
    ``containment``, ``first_word`` and the exclusive ``end_word`` describe the best match.

    Null and empty texts match nothing, nor do wordings of under three words. Rows with the same id,
    or with none, are reported together, and no rows give no rows. Long texts are searched to their
    end, the earliest of equal matches is given, and no other column is read.

    Texts are never shuffled. The catalogue is broadcast a million characters at a time, with one
    scan for each such part.
    """
    if not (0 < containment <= 1 and 0 < miss_rate < 1):
        raise ValueError("containment and miss_rate are shares above 0")
    scans = (
        _match_template_batch(docs, part, containment, miss_rate)
        for part in _iter_template_batches(templates)
    )
    best = F.max(
        F.struct(
            "containment", "shared", -F.col("first_word"), "first_word", "end_word"
        )
    )
    return (
        reduce(DataFrame.union, scans)
        .groupBy("doc_id", "license")
        .agg(best.alias("best"))
        .select(
            "doc_id", "license", "best.containment", "best.first_word", "best.end_word"
        )
    )


def _match_template_batch(
    docs: DataFrame, part: list[dict], containment: float, miss_rate: float
) -> DataFrame:
    wordings = create_literal_table(
        docs.sparkSession, part, "license: string, text: string"
    )
    reach = F.size("shingles") * WINDOW_LENGTH_FACTOR / (STRIDES_PER_WINDOW - 1)
    templates = materialize(
        wordings.select("license", _hash_shingles(F.col("text")).alias("shingles"))
        .filter(F.size("shingles") > 0)
        .select(
            "license",
            F.pow(2, F.ceil(F.log2(F.ceil(reach)))).cast("int").alias("stride"),
            F.array_distinct("shingles").alias("template"),
        )
    )
    by_stride = templates.groupBy("stride").agg(
        F.min(F.size("template")),
        F.array_distinct(F.flatten(F.collect_list("template"))),
    )
    scales = {
        WindowScale.covering(stride, smallest, containment, miss_rate): vocabulary
        for stride, smallest, vocabulary in sorted(by_stride.collect()) or [(1, 1, [])]
    }
    band = {
        side: F.explode(_compute_band_keys(F.col(side), scales))
        for side in ("template", "window")
    }
    wording = F.xxhash64("template").alias("wording")
    index = templates.select(wording, band["template"].alias("band")).distinct()
    collisions = (
        docs.select(
            "doc_id",
            F.inline(_build_candidate_windows(_hash_shingles(F.col("text")), scales)),
        )
        .withColumn("band", band["window"])
        .join(F.broadcast(index), "band")
        .join(F.broadcast(templates.select(wording, "license", "template")), "wording")
    )
    return _verify(collisions, containment)


def _hash_shingles(text: Column) -> Column:
    def hashes(words: Column) -> Column:
        firsts = F.slice(
            words, 1, F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(0))
        )
        return F.transform(
            firsts,
            lambda word, at: F.xxhash64(
                word, *(words[at + n] for n in range(1, SHINGLE_WORDS))
            ),
        )

    return let(F.regexp_extract_all(F.lower(text), F.lit(r"[\pL\pN]+"), 0), hashes)


def _build_candidate_windows(
    shingles: Column, scales: Mapping[WindowScale, list[int]]
) -> Column:
    """A text's windows at every scale, less those with too few of any template's shingles.

    Those cannot pass verification, so leaving them unhashed changes nothing but the time.
    """

    def of_scale(hashes: Column, familiar: Column, scale: WindowScale) -> Column:
        def is_known(shingle: Column) -> Column:
            return shingle.isin(scales[scale])

        def around(place: Column) -> Column:
            own = (place / scale.stride).cast("int")
            return F.sequence(F.greatest(own - STRIDES_PER_WINDOW + 1, F.lit(0)), own)

        def cut(number: Column) -> Column:
            start = number * scale.stride
            end = F.least(start + STRIDES_PER_WINDOW * scale.stride, F.size(hashes))
            window = F.transform(F.sequence(start, end - 1), lambda at: hashes[at])
            stride = F.lit(scale.stride)
            return F.struct(
                stride.alias("stride"), start.alias("start"), window.alias("window")
            )

        def promising(places: Column) -> Column:
            enough = F.filter(places, lambda _: F.size(places) >= scale.needed)
            windows = F.transform(
                F.array_distinct(F.flatten(F.transform(enough, around))), cut
            )
            return F.filter(
                windows,
                lambda one: F.size(F.filter(one["window"], is_known)) >= scale.needed,
            )

        return let(F.filter(familiar, lambda at: is_known(hashes[at])), promising)

    def of_text(hashes: Column) -> Column:
        vocabulary = sorted({shingle for known in scales.values() for shingle in known})
        marked = F.transform(
            hashes, lambda shingle, at: F.when(shingle.isin(vocabulary), at)
        )
        return let(
            F.array_compact(marked),
            lambda familiar: F.concat(
                *(of_scale(hashes, familiar, scale) for scale in scales)
            ),
        )

    return let(shingles, of_text)


def _compute_band_keys(
    shingles: Column, scales: Mapping[WindowScale, list[int]]
) -> Column:
    """One key for each band of the MinHash signature, at the scale that the row's stride names."""
    bands = F.coalesce(
        *(F.when(F.col("stride") == one.stride, one.bands) for one in scales)
    )

    def key(band: Column) -> Column:
        def minimum(row: int) -> Column:
            function = band * ROWS_PER_BAND + row
            return F.array_min(
                F.transform(shingles, lambda shingle: F.xxhash64(shingle, function))
            )

        return F.xxhash64("stride", band, *map(minimum, range(ROWS_PER_BAND)))

    return F.transform(F.sequence(F.lit(1), bands), key)


def _verify(collisions: DataFrame, containment: float) -> DataFrame:
    found = F.array_intersect("window", "template")
    share = F.size(found) / F.size("template")
    first, last = (
        F.array_position("window", F.element_at(found, nth)) - 1 for nth in (1, -1)
    )
    return collisions.filter(share >= containment).select(
        "doc_id",
        "license",
        share.alias("containment"),
        F.size(found).alias("shared"),
        (F.col("start") + first).alias("first_word"),
        (F.col("start") + last + SHINGLE_WORDS).alias("end_word"),
    )


def _iter_template_batches(
    templates: Mapping[str, Sequence[str]],
) -> Iterator[list[dict]]:
    part, size = [], 0
    for name, wordings in templates.items():
        for text in wordings:
            if part and size + len(text) > CATALOGUE_CHARS:
                yield part
                part, size = [], 0
            part.append({"license": name, "text": text})
            size += len(text) + 100
    yield part
