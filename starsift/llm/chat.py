"""Convert logged chat turns to training text, deduplicating conversation snapshots.

A chat service logs the full history with every request, so each conversation appears many times
at increasing lengths. Only the longest snapshot is worth training on. A rolling hash over the
turns identifies every prefix, and an anti-join removes conversations that match a proper prefix.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.operators.ordering import with_index
from starsift.operators.skew import join_lookup
from starsift.sources.scratch import stage

TURNS_PER_PART = 1024

# The two halves of a 128-bit rolling hash.
_HASH_COLUMNS = ("hash_low", "hash_high")
_TURN_KEY = ["conversation", "turn", "digest"]
_PART_KEY = ["conversation", "part"]


@dataclass(frozen=True)
class ChatTemplate:
    """Header and footer for each turn, defaulting to ChatML. ``%s`` is the role placeholder."""

    header: str = "<|im_start|>%s\n"
    footer: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render each conversation that is not a prefix of a longer one.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Conversations are compared by their ordered roles and texts, regardless of turn numbers.
    Deduplication keeps the smallest id and records the number of copies in ``n_copies``.

    Each row holds at most ``turns_per_part`` turns; longer conversations are split into rows with
    consecutive ``part`` numbers. ``n_turns`` counts the row's turns. ``trained_spans`` gives the
    character ranges of ``text`` written by the template's ``trained_role``, including footers, as
    ``start`` (zero-based) and ``end`` (exclusive).

    Duplicate rows count once. Turns with the same number are ordered by content hash, and null
    turn numbers sort last. Null text is treated as empty, a null role defaults to the template's
    ``missing_role``, and rows with a null id form one conversation. Empty input returns no rows.
    """
    role = F.ifnull(F.col("role"), F.lit(template.missing_role))
    text = F.ifnull(F.col("text"), F.lit(""))
    digest = F.struct(
        [F.xxhash64(F.lit(name), role, text).alias(name) for name in _HASH_COLUMNS]
    )
    turns = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.struct(F.col("turn").isNull().alias("is_missing"), "turn").alias("turn"),
        digest.alias("digest"),
        role.alias("role"),
        text.alias("text"),
    )
    # Only very long conversations overflow the first part, so assigning parts rarely shuffles text.
    overflow_parts = _assign_overflow_parts(turns.select(_TURN_KEY), turns_per_part)
    turns_with_part = join_lookup(turns, overflow_parts, _TURN_KEY, "left").fillna(
        0, ["part"]
    )
    parts = turns_with_part.groupBy(_PART_KEY).agg(
        _collect_sorted_turns("role", "text").alias("turns")
    )
    return parts.join(
        _deduplicate_conversations(
            _compute_prefix_hashes(turns_with_part, turns_per_part)
        ),
        _PART_KEY,
    ).select(
        "conversation.conv_id",
        "part",
        F.size("turns").alias("n_turns"),
        "n_copies",
        _render_turns(F.col("turns"), template).alias("text"),
        _compute_training_spans(F.col("turns"), template).alias("trained_spans"),
    )


def _assign_overflow_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign a ``part`` to each turn beyond the first part, sorting only long conversations."""
    long_conversations = (
        turns.groupBy("conversation").count().filter(F.col("count") > turns_per_part)
    )
    long_conversation_turns = join_lookup(
        turns, long_conversations, ["conversation"], "left_semi"
    ).distinct()
    indexed_turns = with_index(
        long_conversation_turns, _TURN_KEY[1:], "position", ["conversation"]
    )
    part = F.floor(F.col("position") / turns_per_part)
    return indexed_turns.filter(part > 0).select(*_TURN_KEY, part.alias("part"))


def _collect_sorted_turns(*fields: str) -> Column:
    return F.sort_array(F.collect_set(F.struct("turn", "digest", *fields)))


def _compute_prefix_hashes(
    turns_with_part: DataFrame, turns_per_part: int
) -> DataFrame:
    """Hash the prefix ending at each turn. ``is_whole`` marks the full conversation.

    Each turn is hashed with its position, and a prefix hash is the XOR of its turn hashes. The XOR
    accumulates within each part and then across parts, so no task needs an entire conversation.
    """
    position = F.col("part") * turns_per_part + F.col("place")
    prefix_window = Window.partitionBy(_PART_KEY).orderBy("place")
    rolling_hashes = {
        name: F.bit_xor(F.xxhash64(position, f"digest.{name}")).over(prefix_window)
        for name in _HASH_COLUMNS
    }
    part_prefixes = stage(
        turns_with_part.groupBy(_PART_KEY)
        .agg(_collect_sorted_turns()["digest"].alias("digests"))
        .select(*_PART_KEY, F.size("digests"), F.posexplode("digests"))
        .toDF(*_PART_KEY, "n_turns", "place", "digest")
        .withColumns(
            {**rolling_hashes, "ends_part": F.col("place") == F.col("n_turns") - 1}
        )
        .select(*_PART_KEY, *_HASH_COLUMNS, "ends_part")
    )

    conversation_window = Window.partitionBy("conversation").orderBy("part")
    preceding_window = conversation_window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_hash = F.struct(
        [F.bit_xor(name).over(preceding_window).alias(name) for name in _HASH_COLUMNS]
    )
    part_boundaries = (
        part_prefixes.filter("ends_part")
        .select(
            *_PART_KEY,
            preceding_hash.alias("carried"),
            F.lead("part").over(conversation_window).alias("next_part"),
        )
        .filter((F.col("part") > 0) | F.col("next_part").isNotNull())
    )
    hashes = {
        name: F.col(name).bitwiseXOR(F.zeroifnull(f"carried.{name}"))
        for name in _HASH_COLUMNS
    }
    is_last_turn = F.col("ends_part") & F.col("next_part").isNull()
    return join_lookup(part_prefixes, part_boundaries, _PART_KEY, "left").withColumns(
        {**hashes, "is_whole": is_last_turn}
    )


def _deduplicate_conversations(prefixes: DataFrame) -> DataFrame:
    """Return the parts of each distinct conversation that is not a proper prefix of another."""
    proper_prefixes = (
        prefixes.filter(~F.col("is_whole")).select(*_HASH_COLUMNS).distinct()
    )
    return (
        prefixes.filter("is_whole")
        .groupBy(*_HASH_COLUMNS)
        .agg(
            F.struct(F.min("conversation.conv_id").alias("conv_id")).alias(
                "conversation"
            ),
            F.max("part").alias("last_part"),
            F.count("*").alias("n_copies"),
        )
        .join(proper_prefixes, list(_HASH_COLUMNS), "left_anti")
        .withColumn("part", F.explode(F.sequence(F.lit(0), "last_part")))
        .select(*_PART_KEY, "n_copies")
    )


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    def render_turn(turn: Column) -> Column:
        header = F.format_string(template.header, turn["role"])
        return F.concat(header, turn["text"], F.lit(template.footer))

    return F.array_join(F.transform(turns, render_turn), "")


def _compute_training_spans(turns: Column, template: ChatTemplate) -> Column:
    def make_state(length: Column, spans: Column) -> Column:
        return F.struct(length.alias("length"), spans.alias("spans"))

    def add_turn(acc: Column, turn: Column) -> Column:
        start = acc["length"] + F.length(F.format_string(template.header, turn["role"]))
        end = start + F.length(turn["text"]) + len(template.footer)
        updated_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        is_trained_role = turn["role"] == template.trained_role
        return make_state(
            end, F.when(is_trained_role, updated_spans).otherwise(acc["spans"])
        )

    initial_state = make_state(
        F.lit(0), F.array().cast("array<struct<start int, end int>>")
    )
    return F.aggregate(turns, initial_state, add_turn)["spans"]
