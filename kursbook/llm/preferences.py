"""Formatting of preference pairs for training.

A chosen and a rejected conversation usually start alike.  Their longest
common run of turns is rendered once as the prompt; what follows on each side
is a completion, with a mask of the tokens that count for the loss.
"""

from __future__ import annotations

import os
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kursbook.llm.frames import add_columns

#: A turn as text: a line naming the role, the content and an end mark.
OPENING, CLOSING = "<|im_start|>{}\n", "<|im_end|>\n"
ADDED = "prompt_ids array<int>, chosen_ids array<int>, chosen_mask array<tinyint>, rejected_ids array<int>, rejected_mask array<tinyint>"


@cache
def _tokenizer(content: str) -> Tokenizer:
    return Tokenizer.from_str(content)


def common_turns(chosen: Column, rejected: Column) -> Column:
    """Number of turns at the start that are equal in role and text."""
    same = F.zip_with(chosen, rejected, lambda x, y: x.eqNullSafe(y))
    differs = F.array_position(same, False)
    return F.when(differs > 0, differs - 1).otherwise(F.size(chosen)).cast("int")


def turns(conversations: DataFrame, side: str) -> DataFrame:
    """(conv_id, side): the turns of each conversation in order, as (role, text); nulls become empty."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t.role.alias("role"), t.text.alias("text")))
    return conversations.groupBy("conv_id").agg(ordered.alias(side))


def format_preferences(chosen: DataFrame, rejected: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """One row per conversation that has both sides: turns, token ids and loss masks.

    Both inputs have ``conv_id``, ``turn``, ``role`` and ``text``.  ``prompt`` holds the
    common turns, ``chosen`` and ``rejected`` the turns after them.  Masks are 1 on
    the content and end mark of assistant turns and 0 elsewhere.  Equal
    conversations give empty completions; turns without a number come first,
    and turns with the same number are ordered by role and text.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        shared = chosen.sparkSession.sparkContext.broadcast(file.read())
    both = turns(chosen, "all_chosen").join(turns(rejected, "all_rejected"), "conv_id").withColumn("n", common_turns(F.col("all_chosen"), F.col("all_rejected")))

    def after(side: str) -> Column:
        return F.slice(side, F.col("n") + 1, F.size(side))

    parts = both.select("conv_id", F.slice("all_chosen", F.lit(1), F.col("n")).alias("prompt"), after("all_chosen").alias("chosen"), after("all_rejected").alias("rejected"))

    def encode(*sides: pa.Array) -> list[list]:
        tokenizer = _tokenizer(shared.value)

        def ids(text: str) -> list[int]:
            return tokenizer.encode(text, add_special_tokens=False).ids

        out: list[list] = [[] for _ in range(5)]
        for prompt, *completions in zip(*(side.to_pylist() for side in sides)):
            out[0].append([i for t in prompt for i in ids(OPENING.format(t["role"]) + t["text"] + CLOSING)])
            for k, completion in enumerate(completions):
                tokens, mask = [], []
                for t in completion:
                    head, body = ids(OPENING.format(t["role"])), ids(t["text"] + CLOSING)
                    tokens += head + body
                    mask += [0] * len(head) + [int(t["role"] == "assistant")] * len(body)
                out[1 + 2 * k].append(tokens)
                out[2 + 2 * k].append(mask)
        return out

    return add_columns(parts, ["prompt", "chosen", "rejected"], ADDED, encode)
