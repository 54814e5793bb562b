"""Tests for conversation formatting and deduplication. Inline conversations are synthetic."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from starsift.llm import queries
from starsift.llm.chat import format_conversations
from starsift.llm.tables import SCHEMAS, read_table


def make_conversations_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["conversations"])


def render(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def reference_dedup_conversations(rows):
    turns = defaultdict(tuple)
    conv_ids = defaultdict(list)
    for conv_id, _, role, text in sorted(set(rows)):
        turns[conv_id] += ((role, text),)
    for conv_id, conversation in turns.items():
        conv_ids[conversation].append(conv_id)
    prefixes = {
        conversation[:n] for conversation in conv_ids for n in range(len(conversation))
    }
    return {
        min(ids): (render(c), len(ids))
        for c, ids in conv_ids.items()
        if c not in prefixes
    }


def concat_parts(result):
    texts = {}
    for row in sorted(result.collect(), key=lambda row: row.part):
        texts[row.conv_id] = (texts.get(row.conv_id, [""])[0] + row.text, row.n_copies)
    return texts


def test_removes_duplicates_and_prefixes_but_keeps_branches(spark):
    rng, rows = random.Random(0), []
    for conv_id in range(200):
        turn_indices = sorted(rng.sample(range(100), rng.randint(1, 7)))
        roles = ["user", "assistant"] * 4
        rows += [
            (conv_id, n, role, rng.choice("ab")) for n, role in zip(turn_indices, roles)
        ]
    rows += rows[:50]
    rng.shuffle(rows)
    assert concat_parts(
        format_conversations(make_conversations_df(spark, rows), turns_per_part=2)
    ) == reference_dedup_conversations(rows)


def test_splits_long_conversation_into_parts(spark):
    rows = [
        (conv_id, n, "user", "again")
        for conv_id in (1, 2)
        for n in range(2500 + conv_id)
    ]
    result = format_conversations(make_conversations_df(spark, rows)).select(
        "conv_id", "part", "n_turns"
    )
    assert sorted(result.collect()) == [(2, 0, 1024), (2, 1, 1024), (2, 2, 454)]


def test_edge_case_rows_and_trained_spans(spark):
    long_text = "é😀 " * 100_000
    rows = [
        (1, None, "assistant", "last"),
        (1, 5, None, None),
        (1, 7, "assistant", long_text),
        (2, 0, "unknown", ""),
        (None, 0, "user", "no id"),
        *[(conv_id, 0, "user", text) for conv_id in (3, 4) for text in "xy"],
    ]
    turns = make_conversations_df(spark, rows).withColumns(
        dict.fromkeys(["position", "part"], F.lit("mine"))
    )
    result = {row.conv_id: row for row in format_conversations(turns).collect()}

    assert {key: (row.n_turns, row.n_copies) for key, row in result.items()} == {
        1: (3, 1),
        3: (2, 2),
        None: (1, 1),
    }
    text = result[1].text
    assert text == render(
        [("unknown", ""), ("assistant", long_text), ("assistant", "last")]
    )
    span_texts = [text[start:end] for start, end in result[1].trained_spans]
    assert span_texts == [f"{long_text}<|im_end|>\n", "last<|im_end|>\n"]
    assert format_conversations(turns.limit(0)).collect() == []


def test_matches_reference_on_sample_data(spark, data_dir):
    rows = map(tuple, read_table(spark, data_dir, "conversations").collect())
    assert concat_parts(
        queries.chat_texts(spark, data_dir)
    ) == reference_dedup_conversations(rows)
