"""Format reply tree branches as training texts with a loss mask, and parse those texts back into turns."""

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    ceil,
    collect_list,
    concat,
    count,
    flatten,
    inline,
    length,
    lit,
    pmod,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

from sessionlens.llm.columns import let, or_empty, prefix_sums
from sessionlens.llm.reply_trees import best_branches
from sessionlens.plans.reuse import materialize, release, tracking_tables
from sessionlens.plans.unions import union_by_name


@dataclass(frozen=True)
class Template:
    """Chat template that renders each turn as ``opening``, role, ``separator``, text and ``closing``.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character of each control
    string, so control strings never appear in the content. Unescaping drops the backslash before any character.
    """

    opening: str = "<turn>"
    separator: str = "<text>"
    closing: str = "</turn>"
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        if len(set(self.controls)) < 3 or not all(
            re.fullmatch(r"<[^<>\\]+>", control) for control in self.controls
        ):
            raise ValueError(
                "The control strings must be three different names in angle brackets."
            )

    @property
    def controls(self) -> tuple[str, str, str]:
        return self.opening, self.separator, self.closing

    def escape(self, text: Column) -> Column:
        suffix_pattern = "|".join(rf"\Q{control[1:]}\E" for control in self.controls)
        return regexp_replace(text, rf"\\|<(?={suffix_pattern})", r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of turns, each with a ``role`` and ``text``."""

        def parse_turn(raw_turn: Column) -> Column:
            role, text = (
                self.unescape(substring_index(raw_turn, self.separator, side))
                for side in (1, -1)
            )
            return struct(role.alias("role"), text.alias("text"))

        raw_turns = regexp_extract_all(
            formatted, lit(rf"(?s)\Q{self.opening}\E(.*?)\Q{self.closing}\E"), 1
        )
        return transform(raw_turns, parse_turn)

    def trained_text(self, formatted: Column, loss_mask: Column) -> Column:
        """Return the unescaped text of all loss mask spans, concatenated without a separator."""

        # Use a UDF because Python indexes code points in constant time, while Spark rescans the text for every span.
        @arrow_udf("string")
        def extract_spans(texts: pa.Array, masks: pa.Array) -> pa.Array:
            rows = zip(texts.to_pylist(), masks.to_pylist())
            return pa.array(
                [
                    "".join(text[span["start"] : span["end"]] for span in mask)
                    for text, mask in rows
                ],
                pa.string(),
            )

        return self.unescape(extract_spans(formatted, loss_mask))


def format_conversations(
    messages: DataFrame,
    replies: DataFrame | None = None,
    branches: int | None = 1,
    template: Template = Template(),
    messages_per_task: int = 100_000,
) -> DataFrame:
    """Return one row per selected branch with ``conv_id``, ``branch``, ``score``, ``formatted`` and ``loss_mask``.

    ``messages`` must have ``conv_id``, ``message_id``, ``role`` and ``text``. Trees are built from ``replies`` or, by
    default, from ``parent_id`` and ``score`` in ``messages``; see ``best_branches``. The mask lists the ``start``
    and ``end`` of each text of the trained role as zero-based, end-exclusive code point offsets.

    Null roles and texts become empty strings, and texts are never truncated. Rows sharing a message id, including
    duplicates, become consecutive turns ordered by role and text. Other columns are ignored, and empty input produces
    an empty result. Each branch becomes one string, so it must fit in a single task. A tree need not: large trees are
    salted into buckets of about ``messages_per_task`` messages, which does not affect the result.
    """
    with tracking_tables() as level_tables:
        paths = best_branches(messages if replies is None else replies, branches)
    steps = materialize(paths)
    release(*level_tables)
    branch_turns = _collect_turns(messages, steps, messages_per_task)
    rendered = _render(sort_array("turns"), template)
    return branch_turns.select(
        "tree.conv_id", "branch", "score", inline(array(rendered))
    )


def _collect_turns(
    messages: DataFrame, steps: DataFrame, messages_per_task: int
) -> DataFrame:
    """Collect each branch's ``turns``. One shuffle both matches texts to steps and co-locates a tree's branches."""
    tree_key = struct("conv_id").alias("tree")
    contents = messages.select(
        tree_key,
        "message_id",
        or_empty("role").alias("role"),
        or_empty("text").alias("text"),
    )
    large_trees = (
        contents.groupBy("tree")
        .agg(ceil(count("*") / messages_per_task).alias("salts"))
        .filter("salts > 1")
    )
    partial_turns = (
        union_by_name(
            [
                contents,
                steps.select(
                    tree_key,
                    "message_id",
                    struct("branch", "score", "depth").alias("step"),
                ),
            ]
        )
        .join(materialize(large_trees), "tree", "left")
        .withColumn("salt", pmod(xxhash64("message_id"), "salts"))
        .repartition("tree", "salt")
        .withColumn(
            "steps",
            collect_list("step").over(Window.partitionBy("tree", "salt", "message_id")),
        )
        .filter("step IS NULL")
        .select("tree", "salt", "role", "text", inline("steps"))
        .groupBy("tree", "salt", "branch", "score")
        .agg(collect_list(struct("depth", "role", "text")).alias("turns"))
    )
    salted = partial_turns.filter("salt IS NOT NULL").groupBy("tree", "branch", "score")
    return union_by_name(
        [
            partial_turns.filter("salt IS NULL"),
            salted.agg(flatten(collect_list("turns")).alias("turns")),
        ]
    )


def _render(turns: Column, template: Template) -> Column:
    def escape_turn(turn: Column) -> Column:
        return struct(
            concat(
                lit(template.opening),
                template.escape(turn["role"]),
                lit(template.separator),
            ).alias("head"),
            template.escape(turn["text"]).alias("body"),
            (turn["role"] == template.trained_role).alias("is_trained"),
        )

    def get_loss_span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(template.closing)
        return when(
            turn["is_trained"],
            struct((end - length(turn["body"])).alias("start"), end.alias("end")),
        )

    def assemble_conversation(escaped_turns: Column) -> Column:
        texts = transform(
            escaped_turns,
            lambda turn: concat(turn["head"], turn["body"], lit(template.closing)),
        )
        turn_ends = prefix_sums(transform(texts, lambda text: length(text)))
        mask = F.filter(
            zip_with(escaped_turns, turn_ends, get_loss_span),
            lambda span: span.isNotNull(),
        )
        return struct(array_join(texts, "").alias("formatted"), mask.alias("loss_mask"))

    return let(transform(turns, escape_turn), assemble_conversation)
