"""Convert conversations to training sequences: rendered text, token ids and a loss mask.

Each conversation is rendered in full and tokenized once. The mask is built by intersecting the
byte spans of turns and tokens, which avoids re-tokenizing or searching the token ids.
"""

import os
import re
from collections.abc import Collection, Sequence
from dataclasses import astuple, dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    shiftleft,
    sort_array,
    struct,
)

from riskgrove.llm.frames import map_in_batches, stored, to_valid_text
from riskgrove.llm.ranges import partition_by_range
from riskgrove.llm.vocabulary import load_vocabulary
from riskgrove.operators.joins import join_lookup

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
PART_CHARS = 500_000
TURN_SORT_COLUMNS = ["unnumbered", "turn", "role", "text"]
ENCODED_SCHEMA = (
    "struct<text: string, input_ids: array<int>, loss_mask: array<boolean>>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Turn markers. A turn renders as `start`, the role, `body`, the text, `end` and a line feed."""

    start: str = "<turn>"
    body: str = "<text>"
    end: str = "</turn>"

    def __post_init__(self):
        markers = set(astuple(self))
        if len(markers) < 3 or not all(re.fullmatch(r"<[^<>\\]+>", m) for m in markers):
            raise ValueError(
                "the markers must differ, and each must be a name in angle brackets"
            )


class ChatFormat:
    """Renders, tokenizes and parses conversations.

    `vocabulary_path` points to a `.tiktoken` or `tokenizers` JSON file, and defaults to the
    byte-level BPE ranks in `TOKENIZER_DIR`. The markers are added as special tokens, so no token
    crosses the boundary of a turn's text. The loss mask covers the text of `learned_roles` turns,
    and also their end marker if `learn_end` is set.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of any marker or special token. This prevents turn injection and makes parsing lossless.
    """

    def __init__(
        self,
        vocabulary_path: str | None = None,
        template: ChatTemplate = ChatTemplate(),
        learned_roles: Collection[str] = ("assistant",),
        learn_end: bool = False,
    ):
        path = vocabulary_path or os.path.join(
            os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY
        )
        self.template = template
        self.learned_roles = learned_roles
        self.learn_end = learn_end
        self.vocabulary = load_vocabulary(path, astuple(template))

        special_tokens = [token for token in self.vocabulary.controls if len(token) > 1]
        token_start_pattern = "|".join(
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in special_tokens
        )
        self._unsafe = re.compile(rf"\\|{token_start_pattern}")
        start, body, end = map(re.escape, astuple(template))
        self._turn = re.compile(f"{start}(.*?){body}(.*?){end}\n", re.DOTALL)

    def escape(self, text: str) -> str:
        return self._unsafe.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def render(
        self, turns: Sequence[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render (role, text) turns. Return the text and the ascending byte spans to train on."""
        segments = []
        loss_spans = []
        offset = 0
        end_marker_len = len(self.template.end.encode())
        for role, text in turns:
            header = self.template.start + self.escape(role) + self.template.body
            escaped_text = self.escape(text)
            start = offset + len(header.encode())
            end = start + len(escaped_text.encode())
            if role in self.learned_roles:
                loss_spans.append((start, end + self.learn_end * end_marker_len))
            segments += [header, escaped_text, self.template.end, "\n"]
            offset = end + end_marker_len + 1
        return "".join(segments), loss_spans

    def encode(
        self, roles: Sequence[str], texts: Sequence[str]
    ) -> tuple[str, np.ndarray, np.ndarray]:
        """Return the rendered text, its token ids, and a mask of tokens that overlap a loss span."""
        text, loss_spans = self.render(list(zip(roles, texts)))
        input_ids, token_starts, token_ends = self.vocabulary.encode(text)
        loss_mask = np.zeros(len(input_ids), bool)
        for start, end in loss_spans:
            loss_mask[
                token_ends.searchsorted(start, "right") : token_starts.searchsorted(
                    end, "left"
                )
            ] = True
        return text, input_ids, loss_mask

    def turns(self, text: str) -> list[tuple[str, str]]:
        """Parse rendered text back into (role, text) turns."""
        matches = self._turn.findall(text)
        return [
            (self.unescape(role), self.unescape(escaped_text))
            for role, escaped_text in matches
        ]

    def learned_text(self, input_ids: Sequence[int], loss_mask: Sequence[bool]) -> str:
        """Decode and unescape the tokens selected by the loss mask."""
        target_ids = np.compress(loss_mask, input_ids).tolist()
        return self.unescape(self.vocabulary.decode(target_ids))


def format_conversations(
    conversations_df: DataFrame, chat_format: ChatFormat, part_chars: int = PART_CHARS
) -> DataFrame:
    """Aggregate rows of `conv_id`, `turn`, `role` and `text` into one encoded row per conversation.

    The result has `conv_id`, `part`, and the `text`, `input_ids` and `loss_mask` produced by
    `chat_format`. `part` is null unless the conversation exceeds `part_chars` characters. Such a
    conversation is split at turn boundaries into rows of at most roughly that size, which are
    encoded by separate tasks. Concatenating them in `part` order gives exactly the unsplit result.

    Turns are ordered by `turn` with nulls last, with ties broken by role and text. Duplicate rows
    are kept as separate turns. A null role or text is treated as empty, and rows with a null id
    form one conversation. Other columns are ignored. Empty input produces no rows.
    """
    turns_df = conversations_df.select(
        struct("conv_id").alias("conversation"),
        isnull("turn").alias("unnumbered"),
        "turn",
        to_valid_text("role").alias("role"),
        to_valid_text("text").alias("text"),
    )
    turn_size = (
        length("role")
        + length("text")
        + sum(map(len, astuple(chat_format.template)))
        + 1
    )
    sizes_df = turns_df.groupBy("conversation").agg(F.sum(turn_size).alias("total"))
    oversized_df = stored(sizes_df.filter(col("total") > part_chars))
    null_part = lit(None).cast("long")
    if oversized_df.isEmpty():
        return _encode_conversations(
            turns_df.withColumn("part", null_part), chat_format
        )

    flagged_df = join_lookup(turns_df, oversized_df, ["conversation"], "left")
    unsplit_df = flagged_df.filter(isnull("total")).withColumn("part", null_part)

    # A materialized row id breaks ties, so even identical turns can span several range partitions.
    row_id = monotonically_increasing_id()
    numbered_df = stored(
        flagged_df.filter(isnotnull("total")).withColumn("serial", row_id)
    )
    sort_columns = [*TURN_SORT_COLUMNS, "serial"]
    running_size = F.sum(turn_size).over(
        Window.partitionBy("conversation", "range").orderBy(*sort_columns)
    )
    part = shiftleft(col("range").cast("long"), 32) + floor(
        (running_size - turn_size) / part_chars
    )
    parts_df = partition_by_range(numbered_df, "conversation", sort_columns).withColumn(
        "part", part
    )
    return _encode_conversations(unsplit_df, chat_format).unionByName(
        _encode_conversations(parts_df, chat_format)
    )


def _encode_conversations(turns_df: DataFrame, chat_format: ChatFormat) -> DataFrame:
    sorted_turns = sort_array(collect_list(struct(*TURN_SORT_COLUMNS))).alias("turns")
    encoded = map_in_batches(
        chat_format.encode, ENCODED_SCHEMA, "turns.role", "turns.text"
    ).alias("encoded")
    grouped_df = turns_df.groupBy("conversation", "part").agg(sorted_turns)
    return grouped_df.select("conversation.conv_id", "part", encoded).select(
        "conv_id", "part", "encoded.*"
    )
