"""Build training examples from multi-speaker conversations, one from each speaker's perspective.

In a speaker's example, that speaker is the assistant and everyone else is a named user. Only the
assistant's content and its end token contribute to the loss. Every turn of a named speaker is
therefore a training target exactly once, with the preceding turns as context.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.llm.arrays import from_lists, lengths_to_offsets, to_lists
from cardmart.llm.bpe import Vocabulary
from cardmart.llm.frames import column, columns_except, unique_column_name
from cardmart.llm.texts import text_slices
from cardmart.operators.joins import lookup, union_all
from cardmart.operators.ordering import with_global_row_number
from cardmart.operators.skew import SkewStrategy
from cardmart.storage.scratch import materialize

MAX_TURNS = 512
SYSTEM, UNNAMED = "system", "unknown"
# Special tokens that delimit each message in the ChatML format.
START, END = "<|im_start|>", "<|im_end|>"


def rotate_perspectives(
    turns_df: DataFrame,
    conversation_column: str = "conv_id",
    order_column: str = "turn",
    speaker_column: str = "role",
    text_column: str = "text",
    max_turns: int = MAX_TURNS,
) -> DataFrame:
    """Return one example per `conv_id`, `part` and `speaker`, with `messages`, rendered `text` and `loss_spans`.

    A message has a `role`, a `name` (users only) and `content`. Spans are half-open `[start, end)` ranges of
    zero-based code point offsets. Conversations are split into parts of up to `max_turns` turns, numbered from
    0, and each part is rendered once per speaker in it. A leading system turn is prepended to every later part.

    The speaker `system` keeps the system role in every example. Turns with a null speaker belong to an unknown
    user. Neither gets an example, so a conversation with only such turns produces none. Null text is treated
    as empty. Null turn numbers sort last, ties are broken by speaker and text, and duplicate rows are kept.
    Rows with a null id form one conversation. To prevent special token injection, `<|` is escaped as `< |`.
    """
    if max_turns < 1:
        raise ValueError("max_turns must be positive")
    order = column(order_column)
    turn = F.struct(
        order.isNull().alias("unnumbered"),
        order.alias("number"),
        column(speaker_column).cast("string").alias("speaker"),
        _escape_special_tokens(F.coalesce(column(text_column), F.lit(""))).alias(
            "content"
        ),
    )
    parts_df = _assign_parts(
        turns_df.select(
            column(conversation_column).alias("conv_id"), turn.alias("turn")
        ),
        max_turns,
    )
    speakers = F.array_distinct(
        F.filter("turns.speaker", lambda speaker: speaker != SYSTEM)
    )
    return (
        parts_df.groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
        .withColumn("speaker", F.explode(speakers))
        .select(
            "conv_id",
            "part",
            "speaker",
            F.transform("turns", _turn_to_message).alias("messages"),
        )
        .withColumn("text", F.array_join(F.transform("messages", _render_message), ""))
        .withColumn("loss_spans", _loss_spans(F.col("messages")))
    )


def with_token_masks(examples_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each example's text, adding or replacing `input_ids` and a per-token `loss_mask`.

    The text is split at span boundaries before encoding, so no token straddles a loss span boundary.
    """

    def encode_with_masks(texts: pa.Array, spans: pa.Array) -> pa.Array:
        segmented = [
            list(_split_by_loss_spans(*example))
            for example in zip(texts.to_pylist(), spans.to_pylist())
        ]
        segments, is_target = zip(
            *(segment for example in segmented for segment in example)
        )
        ids, offsets = from_lists(
            vocabulary.encode(pa.array(segments, pa.large_string()))
        )
        example_offsets = offsets[
            lengths_to_offsets(np.array([len(example) for example in segmented]))
        ]
        arrays = [
            to_lists(ids, example_offsets),
            to_lists(np.repeat(is_target, np.diff(offsets)), example_offsets),
        ]
        return pa.StructArray.from_arrays(arrays, ["input_ids", "loss_mask"])

    @F.arrow_udf("input_ids array<int>, loss_mask array<boolean>")
    def tokenize(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                encode_with_masks(texts[chunk], spans[chunk])
                for chunk in text_slices(texts)
            ]
        )

    temp_column = unique_column_name(examples_df, "tokens")
    tokenized_df = examples_df.withColumn(temp_column, tokenize("text", "loss_spans"))
    return tokenized_df.select(
        *columns_except(examples_df, "input_ids", "loss_mask"), f"{temp_column}.*"
    )


def _assign_parts(turns_df: DataFrame, max_turns: int) -> DataFrame:
    """Add `part`. Only long conversations need row numbers, which are computed across tasks."""
    long_ids_df = materialize(
        turns_df.groupBy("conv_id")
        .count()
        .filter(F.col("count") > max_turns)
        .select("conv_id")
    )
    skew = SkewStrategy(turns_df, "turn")
    short_df, long_df = (
        lookup(turns_df, long_ids_df, ["conv_id"], how, match_nulls=True, skew=skew)
        for how in ("left_anti", "left_semi")
    )
    numbered_df = with_global_row_number(long_df, ["conv_id", "turn"], "place")
    offsets_df = numbered_df.groupBy("conv_id").agg(F.min("place").alias("first_place"))
    join_on_conv_id = partial(
        lookup,
        on=["conv_id"],
        how="inner",
        match_nulls=True,
        skew=SkewStrategy(numbered_df, "place"),
    )
    turn_index = F.col("place") - F.col("first_place")
    split_df = join_on_conv_id(numbered_df, offsets_df).withColumn(
        "part", F.floor(turn_index / max_turns)
    )

    system_prompts_df = split_df.filter(
        (turn_index == 0) & (F.col("turn.speaker") == SYSTEM)
    ).select("conv_id", "turn")
    part_starts_df = split_df.filter(
        (turn_index % max_turns == 0) & (turn_index > 0)
    ).drop("turn")
    repeated_df = join_on_conv_id(part_starts_df, system_prompts_df)
    return union_all(
        [split_df, repeated_df, short_df.withColumn("part", F.lit(0))]
    ).select("conv_id", "part", "turn")


def _escape_special_tokens(text: Column) -> Column:
    return F.replace(F.make_valid_utf8(text), F.lit("<|"), F.lit("< |"))


def _turn_to_message(turn: Column) -> Column:
    """Convert a turn to a message from the perspective of the row's `speaker`."""
    author = turn["speaker"]
    role = (
        F.when(author == SYSTEM, "system")
        .when(author == F.col("speaker"), "assistant")
        .otherwise("user")
    )
    name = F.when(
        role == "user",
        F.coalesce(
            F.regexp_replace(_escape_special_tokens(author), r"\s", "_"), F.lit(UNNAMED)
        ),
    )
    return F.struct(
        role.alias("role"), name.alias("name"), turn["content"].alias("content")
    )


def _render_header(message: Column) -> Column:
    return F.concat(
        F.lit(START),
        F.concat_ws(" name=", message["role"], message["name"]),
        F.lit("\n"),
    )


def _render_message(message: Column) -> Column:
    return F.concat(_render_header(message), message["content"], F.lit(END + "\n"))


def _loss_spans(messages: Column) -> Column:
    def build_state(length: Column, spans: Column) -> Column:
        return F.struct(length.alias("length"), spans.alias("spans"))

    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["length"] + F.length(_render_header(message))
        end = start + F.length(message["content"]) + len(END)
        updated_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        return build_state(
            end + 1,
            F.when(message["role"] == "assistant", updated_spans).otherwise(
                acc["spans"]
            ),
        )

    initial_state = build_state(
        F.lit(0), F.array().cast("array<struct<start: int, end: int>>")
    )
    return F.aggregate(messages, initial_state, accumulate_spans)["spans"]


def _split_by_loss_spans(
    text: str | None, spans: list[dict] | None
) -> Iterator[tuple[str, bool]]:
    """Yield consecutive text segments, each with a flag for whether it contributes to the loss."""
    text, offset = text or "", 0
    for span in spans or ():
        yield text[offset : span["start"]], False
        yield text[span["start"] : span["end"]], True
        offset = span["end"]
    yield text[offset:], False
