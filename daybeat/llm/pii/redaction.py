"""Select the spans to redact and replace them. Each row is processed independently, with no shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybeat.llm.expressions import let, prefix_scan
from daybeat.llm.pii.candidates import extract_candidates
from daybeat.llm.pii.model import SpanModel

BLOCK_CHARS = 1024


def redact_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add the detected PII ``spans`` and a ``redacted`` text with placeholders like ``[EMAIL]``.

    A span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and the model's
    ``probability``. Spans marked ``base`` matched a fixed format rule and are always kept. Other
    spans are dropped if nested in another span. Overlapping spans share one placeholder.

    Null or empty text has no spans and is unchanged. Only ``text`` is read, so null ids and
    duplicate rows have no effect, and empty input gives empty output. Long texts are scanned in
    full. Existing ``spans`` or ``redacted`` columns are overwritten.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    spans_df = docs.withColumn(
        "spans", _drop_nested_spans(_select_spans(extract_candidates(text), model))
    )
    redacted_text = F.when(F.size("spans") > 0, _replace(F.col("text"), F.col("spans")))
    return spans_df.withColumn("redacted", F.coalesce(redacted_text, "text"))


def _select_spans(candidates: Column, model: SpanModel) -> Column:
    def score_candidate(candidate: Column) -> Column:
        span_fields = [
            candidate[field].alias(field) for field in ("kind", "start", "end", "base")
        ]
        return F.struct(*span_fields, model.probability(candidate).alias("probability"))

    return F.filter(
        F.transform(candidates, score_candidate),
        lambda span: span["base"]
        | (span["probability"] >= model.threshold(span["kind"])),
    )


def _drop_nested_spans(spans: Column) -> Column:
    """Sort by start, longest and most probable first, and drop nested non-``base`` spans."""

    def with_sort_key(span: Column) -> Column:
        sort_key = F.struct(
            span["start"], -span["end"], ~span["base"], -span["probability"]
        )
        return F.struct(sort_key.alias("order"), span.alias("span"))

    def prune(sorted_spans: Column) -> Column:
        return let(
            _running_max_end(sorted_spans),
            lambda max_ends: F.filter(
                sorted_spans, lambda span, i: span["base"] | (span["end"] > max_ends[i])
            ),
        )

    return let(F.sort_array(F.transform(spans, with_sort_key))["span"], prune)


def _running_max_end(spans: Column) -> Column:
    """Return the maximum ``end`` before each span, followed by the overall maximum."""
    return F.array_prepend(prefix_scan(spans["end"], F.greatest), 0)


def _replace(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders. Code point lookup is O(n), so split the text into blocks first."""

    def slice_text(blocks: Column, start: Column, end: Column) -> Column:
        block_indices = F.sequence(
            *((offset / BLOCK_CHARS).cast("int") for offset in (start, end))
        )
        joined_blocks = F.array_join(
            F.transform(block_indices, lambda i: F.get(blocks, i)), ""
        )
        return F.substring(joined_blocks, start % BLOCK_CHARS + 1, end - start)

    def build_redacted_text(blocks: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            placeholder = F.format_string("[%s]", F.upper(span["kind"]))
            prefix = slice_text(blocks, max_ends[i], span["start"])
            return F.when(span["start"] >= max_ends[i], F.concat(prefix, placeholder))

        suffix = slice_text(blocks, F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK_CHARS}}}+"), 0)
    return let(
        blocks,
        lambda text_blocks: let(
            _running_max_end(spans), lambda ends: build_redacted_text(text_blocks, ends)
        ),
    )
