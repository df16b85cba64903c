"""Chats as training texts of limited length.

Each chat becomes one or more windows of whole turns within a token budget.
Later windows repeat the system turn and the last turns before them as context;
every turn is new in one window only, and the loss mask covers the assistant's
new texts. The template's own strings are escaped inside texts, so the chat can be
read back from the windows.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from surveylake.llm.byte_bpe import SPLIT_PATTERN, cached_coder

BUDGET = 1024
HISTORY = 256
OPENING, CLOSING = "<|{}|>\n", "</s>\n"
TURN = re.compile(r"<\|([^|]*)\|>\n(.*?)</s>\n", re.DOTALL)
# Strings that chat templates give a meaning, with any backslashes after the first character.
CONTROL = re.compile(r"([<\[])(\\*)(\||/?s>|/?INST\]|<SYS>>|</SYS>>)")

WINDOWS = "conv_id long, window int, text string, new_at int, loss array<struct<start:int,end:int>>, n_tokens int"
DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: str) -> str:
    """The text with one backslash more inside each control string."""
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """Undoes ``escape``."""
    return CONTROL.sub(lambda m: m[1] + m[2][1:] + m[3], text)


class _Chat:
    """The windows of one chat, built turn by turn; holds one window and its context only."""

    def __init__(self, conv_id: int | None, budget: int, history: int):
        self.conv_id, self.budget, self.history = conv_id, budget, history
        self.system: tuple[str, int] | None = None
        self.turns: list[tuple[str, int, int]] = []  # text, start and end of its loss (0, 0 without)
        self.sums = [0]  # tokens of the first turns of the window
        self.new = 0  # turns that only repeat earlier ones
        self.window = 0

    def add(self, role: str, text: str, count) -> Iterator[dict]:
        opening, body = OPENING.format(quote(role, safe="")), escape(text)
        whole = opening + body + CLOSING
        tokens = count(whole)
        if self.sums[-1] + tokens > self.budget and len(self.turns) > self.new:
            yield self.finish()
            self._next(tokens)
        if role == "system" and not self.turns and self.system is None:
            self.system = whole, tokens
        loss = (len(opening), len(opening) + len(body)) if role == "assistant" else (0, 0)
        self.turns.append((whole, *loss))
        self.sums.append(self.sums[-1] + tokens)

    def _next(self, tokens: int) -> None:
        """Start a window with the system turn and the last turns that fit beside the next one."""
        first = self.system is not None and self.turns[0][0] == self.system[0]
        base = self.system[1] if self.system else 0
        room = min(self.history, self.budget - base - tokens)
        start = max(int(first), int(np.searchsorted(self.sums, self.sums[-1] - room))) if room > 0 else len(self.turns)
        kept = list(zip(self.turns[start:], np.diff(self.sums[start:]).tolist()))
        if self.system:
            kept.insert(0, ((self.system[0], 0, 0), base))
        self.turns = [turn for turn, _ in kept]
        self.sums = np.cumsum([0, *(n for _, n in kept)]).tolist()
        self.new, self.window = len(kept), self.window + 1

    def finish(self) -> dict:
        starts = np.cumsum([0, *(len(t[0]) for t in self.turns)]).tolist()
        loss = [{"start": at + i, "end": at + j} for at, (_, i, j) in list(zip(starts, self.turns))[self.new :] if j]
        text = "".join(t[0] for t in self.turns)
        row = {"conv_id": self.conv_id, "window": self.window, "text": text, "new_at": starts[self.new]}
        return row | {"loss": loss, "n_tokens": self.sums[-1]}


def _batches(rows: Iterator[dict], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    waiting = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == size:
            yield pa.RecordBatch.from_pylist(waiting, schema)
            waiting = []
    yield pa.RecordBatch.from_pylist(waiting, schema)


SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
WINDOW_SCHEMA = pa.schema(
    {"conv_id": pa.int64(), "window": pa.int32(), "text": pa.string(), "new_at": pa.int32(), "loss": pa.list_(SPAN), "n_tokens": pa.int32()}
)
DIGEST_SCHEMA = pa.schema(
    {"conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(), "loss_sha256": pa.string(), "formatted_chars": pa.int64()}
)


def format_chats(turns: DataFrame, ranks: bytes, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Windows (conv_id, window, text, new_at, loss, n_tokens) of chats (conv_id, turn, role, text).

    ``new_at`` is where the turns begin that no earlier window has, ``loss`` the
    spans to train on, both in code points. Tokens are counted turn by turn with
    the rank file's vocabulary. A turn longer than the budget has a window of its
    own beside the system turn. Null roles and texts count as empty; turns with
    the same number follow by role and text, a null number comes first, and rows
    without conv_id form one chat. Chats of any length are read as a stream.
    """
    shared = turns.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = cached_coder(shared.value, SPLIT_PATTERN)

        def windows() -> Iterator[dict]:
            chat = None
            for batch in batches:
                for row in batch.to_pylist():
                    if chat is None or chat.conv_id != row["conv_id"]:
                        if chat:
                            yield chat.finish()
                        chat = _Chat(row["conv_id"], budget, history)
                    yield from chat.add(row["role"] or "", row["text"] or "", lambda text: len(coder.encode(text)))
            if chat:
                yield chat.finish()

        return _batches(windows(), WINDOW_SCHEMA)

    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
    return ordered.sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(run, WINDOWS)


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and original text of the turns in a formatted text."""
    return [(unquote(role), unescape(body)) for role, body in TURN.findall(text)]


def digest_chats(windows: DataFrame) -> DataFrame:
    """Digests of each chat and of its text under the loss mask, read back from its windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def chats() -> Iterator[dict]:
            row, turns, loss = None, hashlib.sha256(), hashlib.sha256()
            for batch in batches:
                for window in batch.to_pylist():
                    if row is None or row["conv_id"] != window["conv_id"]:
                        if row:
                            yield row | {"turns_sha256": turns.hexdigest(), "loss_sha256": loss.hexdigest()}
                        row = {"conv_id": window["conv_id"], "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
                        turns, loss = hashlib.sha256(), hashlib.sha256()
                    for role, text in read_turns(window["text"][window["new_at"] :]):
                        turns.update(f"{role}\n{text}\n".encode("utf-8", "replace"))
                        row["n_turns"] += 1
                    for span in window["loss"]:
                        text = unescape(window["text"][span["start"] : span["end"]])
                        loss.update(text.encode("utf-8", "replace"))
                        row["loss_chars"] += len(text)
                    row["formatted_chars"] += len(window["text"])
            if row:
                yield row | {"turns_sha256": turns.hexdigest(), "loss_sha256": loss.hexdigest()}

        return _batches(chats(), DIGEST_SCHEMA)

    return windows.repartition("conv_id").sortWithinPartitions("conv_id", "window").mapInArrow(run, DIGESTS)
