"""Render conversations for chat training, with a loss mask over the assistant's words.

A conversation is rendered whole, encoded once with character offsets, and the
tokens are matched to the assistant turns by binary search over the sorted
spans of both.  The control strings are single tokens, so no token ever covers
both a turn's text and the template around it, and the mask is exact.

Control strings inside a text are defused by one backslash between ``<`` and
``|``; texts that already hold such backslashes get one more, which makes the
escape reversible.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer, processors

START, BODY, END = "<|im_start|>", "<|im_body|>", "<|im_end|>"
TOKENIZER_FILE = "byte_bpe_50k.json"
_TURN = re.compile(re.escape(START) + "(.*?)" + re.escape(BODY) + "(.*?)" + re.escape(END), re.DOTALL)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the character span of each turn's text in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = START + escape(role) + BODY, escape(text)
        spans.append((at + len(head), at + len(head) + len(body)))
        parts += head, body, END
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns that were rendered."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def tokens_in_spans(offsets: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Index of the span that holds each token, or -1; both are sorted and spans don't overlap."""
    if not len(offsets) or not len(spans):
        return np.full(len(offsets), -1)
    at = np.searchsorted(spans[:, 0], offsets[:, 0], side="right") - 1
    inside = (at >= 0) & (offsets[:, 1] <= spans[at, 1])
    return np.where(inside, at, -1)


@cache
def chat_tokenizer(tokenizer_file: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.add_special_tokens([AddedToken(s, special=True, normalized=False) for s in (START, BODY, END)])
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    return tokenizer


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def format_conversations(
    rows: DataFrame,
    tokenizer_file: str | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    loss_role: str = "assistant",
) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``token_ids`` and ``loss_run``.

    ``loss_run`` gives for each token the number of the turn whose text it
    belongs to when that turn carries loss, else -1.  Turns are ordered by turn
    number (nulls first), then role and text, so ties and repeated rows have a
    fixed order.  Null texts and roles are empty.
    """
    path = tokenizer_file or default_tokenizer_file()
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    conversations = rows.groupBy(F.col(id_col).alias("conv_id")).agg(
        F.sort_array(F.collect_list(F.struct(F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text")))).alias("turns")
    )

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = chat_tokenizer(path)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at : at + 256]
                turns = [[(t["role"], t["text"]) for t in conversation] for conversation in part["turns"]]
                rendered = [render(t) for t in turns]
                ids, runs = [], []
                for code, (_, spans), said in zip(tokenizer.encode_batch([r[0] for r in rendered]), rendered, turns, strict=True):
                    held = tokens_in_spans(np.array(code.offsets, np.int64).reshape(-1, 2), np.array(spans, np.int64).reshape(-1, 2))
                    carries = np.array([r == loss_role for r, _ in said] + [False])
                    ids.append(code.ids)
                    runs.append(np.where(carries[held], held, -1))
                yield pd.DataFrame({"conv_id": part["conv_id"].array, "formatted": [r[0] for r in rendered], "token_ids": ids, "loss_run": runs})

    id_type = rows.schema[id_col].dataType.simpleString()
    return conversations.mapInPandas(encode, f"conv_id {id_type}, formatted string, token_ids array<int>, loss_run array<int>")


def read_back(formatted: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """What a trainer sees of formatted conversations.

    ``turns`` are the parsed (role, text) turns; ``loss_text`` is the decoded,
    unescaped text of all tokens under the loss mask.
    """
    path = tokenizer_file or default_tokenizer_file()

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = chat_tokenizer(path)
        for batch in batches:
            said = []
            for ids, runs in zip(batch["token_ids"], batch["loss_run"], strict=True):
                ids, runs = np.asarray(ids), np.asarray(runs)
                parts = [ids[runs == r].tolist() for r in np.unique(runs[runs >= 0])]
                said.append("".join(map(unescape, tokenizer.decode_batch(parts, skip_special_tokens=False))))
            turns = [[{"role": r, "text": t} for r, t in parse(x)] for x in batch["formatted"]]
            yield pd.DataFrame({"conv_id": batch["conv_id"], "formatted": batch["formatted"], "turns": turns, "loss_text": said})

    id_type = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInPandas(decode, f"conv_id {id_type}, formatted string, turns array<struct<role:string,text:string>>, loss_text string")


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations, read them back and return counts and digests of what came back."""
    turn_lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back(format_conversations(rows)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.encode(turn_lines, "UTF-8"), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.encode("loss_text", "UTF-8"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
