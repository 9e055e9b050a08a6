"""Format and parse chat transcripts with a loss mask, using only native Spark expressions.

Consecutive turns with the same role are merged into one block, in which each turn keeps its own marker::

    <turn>user<text>Hello<text>Anyone there?</turn>
    <turn>assistant<text>Yes.</turn>

A marker inside a role or text is escaped by inserting a backslash after its ``<``, even if it already has
backslashes there. This prevents marker injection, makes escaping lossless, and leaves all other text unchanged.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatelag.llm.running_sums import add_running_sums
from gatelag.operators.lookup import broadcast_if_small, null_safe_join
from gatelag.workspace import materialize

OPEN_BLOCK = "<turn>"
OPEN_TEXT = "<text>"
CLOSE_BLOCK = "</turn>\n"
TURNS_PER_SEGMENT = 256

_TURN_RANGE_KEY = ("conv_id", "turn_range")
_SEGMENT_KEY = (*_TURN_RANGE_KEY, "part")
_MARKER_LOOKAHEAD = r"(?=\\*+(?:turn|text|/turn)>)"
_BLOCKS_SCHEMA = "array<struct<role: string, texts: array<string>>>"
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"


def escape(text: Column) -> Column:
    """Escape any markers in ``text`` so that it can be embedded in a transcript."""
    return F.regexp_replace(text, f"<{_MARKER_LOOKAHEAD}", r"<\\")


def unescape(text: Column) -> Column:
    """Restore text that was escaped with ``escape``."""
    return F.regexp_replace(text, rf"<\\{_MARKER_LOOKAHEAD}", "<")


def format_segments(
    turns: DataFrame,
    loss_role: str = "assistant",
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Format ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) as transcript segments of bounded size.

    Returns one row per segment of at most ``turns_per_segment`` consecutive turns: ``conv_id``, the 1-based
    ``segment_no``, ``n_segments``, the ``formatted`` text, and ``loss_spans``, the code point offsets (start,
    exclusive end) of the ``loss_role`` texts within the segment. Concatenating the segments in order yields the
    full transcript, regardless of where it was split.

    Turns are ordered by turn number (nulls last), then by role and text. A null role or text is treated as empty,
    duplicate rows are kept as separate turns, and rows with a null ``conv_id`` form one conversation. Empty input
    produces no rows.
    """
    turn_no = F.col("turn").cast("long")
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    rows = turns.select(
        "conv_id",
        F.floor(turn_no / turns_per_segment).alias("turn_range"),
        turn_no,
        role,
        text,
    )
    rows = _split_oversized_ranges(rows, turns_per_segment)

    # Union each segment's context with its turns as an extra row, so that the text is shuffled only once.
    segments = (
        rows.select(*_SEGMENT_KEY, F.struct("turn", "role", "text").alias("turn"))
        .unionByName(_compute_segment_contexts(rows), allowMissingColumns=True)
        .groupBy(*_SEGMENT_KEY)
        .agg(
            F.sort_array(F.collect_list("turn")).alias("turns"),
            F.max("context").alias("context"),
        )
        .select(
            "conv_id",
            "context.*",
            _merge_adjacent_turns(F.col("turns")).alias("blocks"),
        )
    )
    rendered_turns = _render_turns(F.col("blocks"), F.col("open_role"), loss_role)
    suffix = F.when(F.col("segment_no") == F.col("n_segments"), CLOSE_BLOCK).otherwise(
        ""
    )
    body = F.array_join(
        F.transform("pieces", lambda turn: F.concat(turn["markers"], turn["text"])), ""
    )
    return segments.withColumn("pieces", rendered_turns).select(
        "conv_id",
        "segment_no",
        "n_segments",
        F.concat(body, suffix).alias("formatted"),
        _compute_loss_spans(F.col("pieces")).alias("loss_spans"),
    )


def format_conversations(
    turns: DataFrame,
    loss_role: str = "assistant",
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Format ``turns`` as one row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    Only multi-segment conversations need another shuffle. Use ``format_segments`` if a transcript may be too large
    for a single row.
    """
    segments = format_segments(turns, loss_role, turns_per_segment)
    single_segment = segments.filter(F.col("n_segments") == 1).select(
        "conv_id", "formatted", "loss_spans"
    )

    preceding = (
        Window.partitionBy("conv_id")
        .orderBy("segment_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.col("shift")
    shifted = F.transform(
        "loss_spans",
        lambda span: _make_span(span["start"] + offset, span["end"] + offset),
    )
    multi_segment = (
        segments.filter(F.col("n_segments") > 1)
        .withColumn(
            "shift", F.coalesce(F.sum(F.length("formatted")).over(preceding), F.lit(0))
        )
        .groupBy("conv_id")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("segment_no", "formatted", shifted.alias("spans"))
                )
            ).alias("slices")
        )
        .select(
            "conv_id", F.array_join("slices.formatted", ""), F.flatten("slices.spans")
        )
    )
    return single_segment.union(multi_segment)


def parse_turns(formatted: Column) -> Column:
    """Parse a transcript into an array of unescaped (role, text) structs, one per original turn."""

    def parse_block(fields: Column) -> Column:
        role = unescape(F.substr(fields[0], F.lit(len(OPEN_BLOCK) + 1))).alias("role")
        texts = F.slice(fields, 2, F.size(fields))
        return F.transform(
            texts, lambda text: F.struct(role, unescape(text).alias("text"))
        )

    block_fields = F.transform(
        F.split(formatted, CLOSE_BLOCK), lambda block: F.split(block, OPEN_TEXT)
    )
    return F.flatten(F.transform(block_fields, parse_block))


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span."""

    def extract_span(utf32: Column, span: Column) -> Column:
        # Include the preceding character so that the decoder does not treat a leading U+FEFF as a byte order mark.
        span_bytes = F.substr(
            utf32, 4 * span["start"] - 3, 4 * (span["end"] - span["start"] + 1)
        )
        return unescape(F.substr(F.decode(span_bytes, "UTF-32"), F.lit(2)))

    # UTF-32 is fixed-width, so a span can be sliced by byte offset without scanning from the start of the transcript.
    return _let(
        F.encode(formatted, "UTF-32"),
        lambda utf32: F.transform(loss_spans, lambda span: extract_span(utf32, span)),
    )


def _split_oversized_ranges(rows: DataFrame, turns_per_segment: int) -> DataFrame:
    """Add a ``part`` column that splits each turn range into parts of at most ``turns_per_segment`` turns.

    Duplicate or null turn numbers can make a range arbitrarily large. Such ranges are ranked with a distributed sort.
    """
    oversized_ranges = (
        rows.groupBy(*_TURN_RANGE_KEY)
        .count()
        .filter(F.col("count") > turns_per_segment)
    )
    unsplit = rows.withColumn("part", F.lit(0).cast("long"))
    if oversized_ranges.isEmpty():
        return unsplit
    with_counts = null_safe_join(
        unsplit, broadcast_if_small(oversized_ranges), _TURN_RANGE_KEY, "left"
    )
    is_oversized = F.col("count").isNotNull()
    # The row ID lets the sort spread duplicate rows across partitions. It is materialized to stay stable on retries.
    numbered = with_counts.filter(is_oversized).withColumns(
        {"row_no": F.monotonically_increasing_id(), "turns": F.lit(1)}
    )
    ranked = add_running_sums(
        materialize(numbered),
        _TURN_RANGE_KEY,
        ["turn", "role", "text", "row_no"],
        ["turns"],
    )
    split_rows = ranked.withColumn(
        "part", F.floor(F.col("turns_before") / turns_per_segment)
    )
    return (
        with_counts.filter(~is_oversized)
        .select(unsplit.columns)
        .union(split_rows.select(unsplit.columns))
    )


def _compute_segment_contexts(rows: DataFrame) -> DataFrame:
    """Return each segment's position in its conversation and the role of the previous segment's unclosed block."""
    last_roles = rows.groupBy(*_SEGMENT_KEY).agg(
        F.max(F.struct("turn", "role"))["role"].alias("last_role")
    )
    conversation_window = Window.partitionBy("conv_id")
    ordered_window = conversation_window.orderBy(F.asc_nulls_last("turn_range"), "part")
    context = F.struct(
        F.row_number().over(ordered_window).alias("segment_no"),
        F.count("*").over(conversation_window).alias("n_segments"),
        F.lag("last_role").over(ordered_window).alias("open_role"),
    )
    return last_roles.select(*_SEGMENT_KEY, context.alias("context"))


def _merge_adjacent_turns(turns: Column) -> Column:
    """Group sorted turns into (role, texts) blocks, merging consecutive turns with the same role."""

    def append_turn(blocks: Column, turn: Column) -> Column:
        last_block = F.try_element_at(blocks, F.lit(-1))
        extended_block = last_block.withField(
            "texts", F.concat(last_block["texts"], F.array(turn["text"]))
        )
        merged = F.concat(
            F.slice(blocks, 1, F.size(blocks) - 1), F.array(extended_block)
        )
        appended = F.concat(
            blocks,
            F.array(
                F.struct(
                    turn["role"].alias("role"), F.array(turn["text"]).alias("texts")
                )
            ),
        )
        return F.when(last_block["role"] == turn["role"], merged).otherwise(appended)

    return F.aggregate(turns, F.array().cast(_BLOCKS_SCHEMA), append_turn)


def _render_turns(blocks: Column, open_role: Column, loss_role: str) -> Column:
    """Return one struct per turn with its leading markers, its escaped text, and whether it counts toward the loss."""

    def render_block(block: Column, block_no: Column) -> Column:
        header = F.concat(F.lit(OPEN_BLOCK), escape(block["role"]), F.lit(OPEN_TEXT))
        first_markers = (
            F.when((block_no == 0) & open_role.isNull(), header)
            .when((block_no == 0) & (open_role == block["role"]), OPEN_TEXT)
            .otherwise(F.concat(F.lit(CLOSE_BLOCK), header))
        )
        return F.transform(
            block["texts"],
            lambda text, text_no: F.struct(
                F.when(text_no == 0, first_markers)
                .otherwise(OPEN_TEXT)
                .alias("markers"),
                escape(text).alias("text"),
                (block["role"] == loss_role).alias("has_loss"),
            ),
        )

    return F.flatten(F.transform(blocks, render_block))


def _compute_loss_spans(rendered_turns: Column) -> Column:
    def accumulate(acc: Column, turn: Column) -> Column:
        start = acc["length"] + F.length(turn["markers"])
        end = start + F.length(turn["text"])
        with_span = F.concat(acc["spans"], F.array(_make_span(start, end)))
        spans = F.when(turn["has_loss"], with_span).otherwise(acc["spans"])
        return F.struct(end.alias("length"), spans.alias("spans"))

    initial = F.struct(
        F.lit(0).cast("long").alias("length"),
        F.array().cast(_SPANS_SCHEMA).alias("spans"),
    )
    return F.aggregate(rendered_turns, initial, accumulate, lambda acc: acc["spans"])


def _make_span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once even if ``func`` references it inside a loop."""
    return F.transform(F.array(value), func)[0]
