"""Finding, listing and redacting stretches of text with built-in functions alone.

A span is a struct with `kind`, `start` and `end`, counted in code points from 0, the end exclusive.
All spans of a text stay in one array on its row, so nothing here shuffles, and no step costs more
than n log n in the length of a text.
"""

import operator
from codecs import BOM_UTF32_BE
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.llm.expressions import bind_once, prefix_scan

CONTEXT_CHARS = 32
ANY_DIGIT = tuple("0123456789")


class SpanFormat(NamedTuple):
    """A pattern, and substrings of which every match holds one, if there are such.

    Looking for those is many times cheaper than running the pattern, and clears most texts.
    """

    pattern: str
    needs_one_of: Sequence[str] = ("",)


def _preceding_max_ends(spans: Column) -> Column:
    """For each span, and once more after the last, the highest end among the spans before it."""
    return prefix_scan(F.array_prepend(spans["end"], 0), F.greatest)


def find_matches(text: Column, formats: Mapping[str, SpanFormat]) -> Column:
    """The leftmost non-overlapping matches of each kind's pattern; kinds may overlap each other.

    Each span has its `value`, and as `before` and `after` up to `CONTEXT_CHARS` of the text between
    it and its neighbours of the same kind. No pattern may match the empty text.
    """

    def search(kind: str) -> Column:
        pattern = F.lit(formats[kind].pattern)
        can_match = reduce(operator.or_, map(text.contains, formats[kind].needs_one_of))
        found = F.when(can_match, F.regexp_extract_all(text, pattern, 0))
        return F.struct(
            F.lit(kind).alias("kind"), pattern.alias("pattern"), found.alias("found")
        )

    def locate(hits: Column, gaps: Column) -> Column:
        found = hits["found"]
        strides = F.transform(
            found, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(strides, operator.add),
            lambda end, i: F.struct(
                hits["kind"].alias("kind"),
                (end - F.length(found[i])).alias("start"),
                end.alias("end"),
                found[i].alias("value"),
                F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    def spans_of(hits: Column) -> Column:
        return bind_once(
            F.split(text, hits["pattern"]), lambda gaps: locate(hits, gaps)
        )

    fruitful = F.filter(
        F.array(*map(search, formats)), lambda hits: F.size(hits["found"]) > 0
    )
    return F.flatten(F.transform(fruitful, spans_of))


def sort_spans(spans: Column, key: Callable[[Column], Sequence[Column]]) -> Column:
    """The spans in ascending order of a key."""
    keyed = F.transform(
        spans, lambda span: F.struct(F.struct(*key(span)), span.alias("span"))
    )
    return F.sort_array(keyed)["span"]


def drop_nested_spans(spans: Column) -> Column:
    """The spans by start, less those that lie inside another one and are not marked `certain`."""

    def uncovered(ordered: Column, reach: Column) -> Column:
        return F.filter(
            ordered, lambda span, i: span["certain"] | (span["end"] > reach[i])
        )

    return bind_once(
        sort_spans(spans, lambda span: (span["start"], -span["end"], ~span["certain"])),
        lambda ordered: bind_once(
            _preceding_max_ends(ordered), lambda reach: uncovered(ordered, reach)
        ),
    )


def format_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """The spans as `kind:start:end`, joined by commas, by start and then as in `kinds`."""
    ordered = sort_spans(
        spans,
        lambda span: (
            span["start"],
            F.array_position(F.lit(list(kinds)), span["kind"]),
        ),
    )
    entries = F.transform(
        ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(entries, ",")


def span_summary_columns(
    spans: Column, counted: Sequence[str], kinds: Sequence[str]
) -> list[Column]:
    """Columns that sum up a text's spans without giving away what they hold.

    `n_<kind>` counts the certain spans of each counted kind, `base_sha256` is the digest of their
    list, and `spans` lists all spans.
    """
    certain = F.filter(spans, lambda span: span["certain"])

    def count(kind: str) -> Column:
        return F.size(F.filter(certain, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    return [
        *(count(kind).alias(f"n_{kind}") for kind in counted),
        F.sha2(format_spans(certain, kinds), 256).alias("base_sha256"),
        format_spans(spans, kinds).alias("spans"),
    ]


def redact(text: Column, spans: Column) -> Column:
    """The text with `[KIND]` in place of each span. Overlapping spans share the first's mark."""

    def rewrite(ordered: Column, reach: Column, wide: Column) -> Column:
        # With four bytes per code point, a piece is cut without reading the text before it.
        def piece(start: Column, end: Column) -> Column:
            cut = F.substring(wide, start * 4 + 1, (end - start) * 4)
            return F.decode(F.concat(F.lit(BOM_UTF32_BE), cut), "UTF-32")

        def up_to_mark(span: Column, i: Column) -> Column:
            mark = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= reach[i],
                F.concat(piece(reach[i], span["start"]), mark),
            )

        rest = piece(F.element_at(reach, -1), F.length(text))
        return F.concat_ws("", F.transform(ordered, up_to_mark), rest)

    def with_order(ordered: Column) -> Column:
        return bind_once(
            _preceding_max_ends(ordered),
            lambda reach: bind_once(
                F.encode(text, "UTF-32"), lambda w: rewrite(ordered, reach, w)
            ),
        )

    ordered = sort_spans(spans, lambda span: (span["start"], -span["end"]))
    return F.when(F.size(spans) > 0, bind_once(ordered, with_order)).otherwise(text)
