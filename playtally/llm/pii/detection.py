"""Detect and mask PII in a corpus, in a single pass without a shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm.corpus import bind_once, doc_id, sample_by_id, text_or_empty
from playtally.llm.pii.patterns import PII_KINDS, Span, find_pattern_spans
from playtally.llm.pii.segments import MAX_SPAN_TOKENS, build_lattices
from playtally.llm.pii.semi_crf import SemiCrf
from playtally.llm.pii.surrogates import Example, generate_surrogate_examples
from playtally.llm.workers import apply_text_udf

TRAINING_EXAMPLES = 2_000

_PLAIN_LINE_PATTERN = r"^\p{L}[^0-9@]{20,400}$"
_KIND_ORDER = {kind: i for i, kind in enumerate(MAX_SPAN_TOKENS)}


def fit_span_model(examples: Iterable[Example]) -> SemiCrf:
    """Fit the model on a bounded set of texts labelled with spans whose kinds are keys of `MAX_SPAN_TOKENS`.

    Spans that are not among their text's candidates are ignored.
    """
    labelled = []
    for text, spans in examples:
        for tokens, lattice in build_lattices(text):
            start_to_index = {token.start: i for i, token in enumerate(tokens)}
            end_to_index = {token.end: i + 1 for i, token in enumerate(tokens)}
            aligned_spans = [
                span
                for span in spans
                if span.start in start_to_index and span.end in end_to_index
            ]
            labelled.append(
                (
                    lattice,
                    [
                        Span(kind, start_to_index[start], end_to_index[end])
                        for kind, start, end in aligned_spans
                    ],
                )
            )
    return SemiCrf.fit(labelled, MAX_SPAN_TOKENS)


def train_span_model(docs: DataFrame, num_examples: int = TRAINING_EXAMPLES) -> SemiCrf:
    """Train without annotations by inserting synthetic PII into one line from each of up to `num_examples` documents.

    Only short lines without digits or at signs are used, since other lines might contain unlabelled PII.
    """
    lines = F.split(F.make_valid_utf8(text_or_empty()), "\n")
    sampled_line = bind_once(
        lines, lambda lines: lines[F.pmod(F.hash(lines[0]), F.size(lines))]
    )
    sample = sample_by_id(
        docs.select(
            doc_id(),
            F.regexp_extract(sampled_line, _PLAIN_LINE_PATTERN, 0).alias("line"),
        ),
        num_examples,
    )
    return fit_span_model(
        generate_surrogate_examples(
            sorted({row.line for row in sample.collect() if row.line}), num_examples
        )
    )


def find_spans(model: SemiCrf, text: str) -> list[Span]:
    """Return the regex spans plus non-overlapping model spans of other kinds, ordered by kind, then start."""
    pattern_spans = find_pattern_spans(text)
    covered = bytearray(len(text))
    for _, start, end in pattern_spans:
        covered[start:end] = b"\1" * (end - start)
    model_spans = []
    for span in _decode_spans(model, text):
        if span.kind not in PII_KINDS and not any(covered[span.start : span.end]):
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
            model_spans.append(span)
    return pattern_spans + sorted(
        model_spans, key=lambda span: (_KIND_ORDER[span.kind], span.start)
    )


def mask_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with a placeholder for its kind, such as [EMAIL]. Overlapping spans are merged."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def find_pii(docs: DataFrame, model: SemiCrf) -> DataFrame:
    """Return each row's `doc_id` and the `spans` from `find_spans`, each with `kind`, `start` and `end`.

    Null and empty texts have no spans. Runtime is linear in text length. Each row is processed independently,
    regardless of its id.
    """
    spans = apply_text_udf(
        docs.sparkSession,
        partial(find_spans, model),
        "array<struct<kind: string, start: int, end: int>>",
    )
    return docs.select(doc_id(), spans.alias("spans"))


def mask_pii(docs: DataFrame, model: SemiCrf) -> DataFrame:
    """Return `docs` with the PII in `text` masked. Null texts become empty strings."""
    masked_text = apply_text_udf(
        docs.sparkSession,
        lambda text: mask_spans(text, find_spans(model, text)),
        "string",
    )
    return docs.withColumn("text", masked_text)


def _decode_spans(model: SemiCrf, text: str) -> Iterator[Span]:
    for tokens, lattice in build_lattices(text):
        for kind, start, end in model.decode(lattice):
            yield Span(kind, tokens[start].start, tokens[end - 1].end)
