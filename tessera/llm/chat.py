"""Format conversations as token sequences for training, with a loss mask over what the assistant says.

Each role and text is encoded by itself and reserved ids are put between the pieces, so no text can
ever turn into a turn mark. As a second guard, and so that the decoded form can be read back, control
strings inside texts are escaped: ``<|`` becomes ``<\\|``, and each backslash there gains another.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LEARNT_ROLE = "assistant"
VOCABULARY = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ROW_TOKENS = 1 << 16
#: The tokenizer's pattern can't match much longer runs of white space, so they are encoded in parts.
BLANK_RUN = re.compile(r"(\s{10000})")


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


class Codec:
    """Byte-level tokenizer whose two ids after the vocabulary mark the start and end of a turn."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.start, self.end = max(table.values()) + 1, max(table.values()) + 2
        self.text = tiktoken.Encoding("texts", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})

    def encode(self, text: str) -> list[int]:
        return [k for part in BLANK_RUN.split(text) if part for k in self.text.encode_ordinary(part)]

    def turn(self, role: str | None, text: str | None) -> tuple[list[int], int, int]:
        """Ids of one turn, and where its text begins and ends in them."""
        # the first line holds the role, so a line break in a role is escaped as well
        role = escape((role or "").replace("\\", "\\\\").replace("\n", "\\n"))
        head = [self.start, *self.encode(role), *self.text.encode_ordinary("\n")]
        body = self.encode(escape(text or ""))
        return [*head, *body, self.end, *self.text.encode_ordinary("\n")], len(head), len(head) + len(body)

    def read(self, ids: np.ndarray) -> tuple[str, str]:
        """Role and text of a turn, from the ids between its marks."""
        role, _, text = self.text.decode(ids.tolist()).partition("\n")
        return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role)), unescape(text)


def vocabulary(folder: str | None = None) -> bytes:
    """The tokenizer's rank file, from ``folder`` or the folder in the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def by_conversation(rows: DataFrame, *order: str) -> DataFrame:
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def encode_turns(conversations: DataFrame, ranks: bytes) -> DataFrame:
    """Every turn's ids with the bounds of its text, encoded where the row is read."""
    shared = conversations.sparkSession.sparkContext.broadcast(ranks)  # a fixed file of under 1 MB
    names = ["conv_id", "turn", "role", "ids", "text_from", "text_to"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value)
        for batch in batches:
            turns = [codec.turn(r, t) for r, t in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist())]
            ids, first, last = zip(*turns) if turns else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("turn"), batch.column("role"), pa.array(ids, pa.list_(pa.int32())), pa.array(first, pa.int32()), pa.array(last, pa.int32())],
                names=names,
            )

    rows = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), "text")
    return rows.mapInArrow(run, "conv_id long, turn long, role string, ids array<int>, text_from int, text_to int")


def format_conversations(conversations: DataFrame, ranks: bytes, learnt_role: str = LEARNT_ROLE) -> DataFrame:
    """Training sequences: conv_id, position (of the row's first token), token_ids and loss_mask.

    Needs conv_id, turn, role and text; turns go by number, repeated numbers by role and tokens, and
    nulls first. Null roles and texts are empty, and null conversation ids make one conversation. A
    conversation is one row, or several of at least ``ROW_TOKENS`` tokens if it is that long, so that
    no row and no task has to hold all of it. The mask is 1 on the texts of ``learnt_role`` only.
    """
    turns = by_conversation(encode_turns(conversations, ranks), "turn", "role", "ids")

    def sequence(conv: int | None, position: int, parts: list[tuple[np.ndarray, int, int]]) -> dict:
        lengths = np.array([len(ids) for ids, _, _ in parts])
        offsets = np.cumsum(lengths) - lengths
        steps = np.zeros(lengths.sum() + 1, dtype=np.int32)
        np.add.at(steps, offsets + [a for _, a, _ in parts], 1)
        np.add.at(steps, offsets + [b for _, _, b in parts], -1)
        return {"conv_id": conv, "position": position, "token_ids": np.concatenate([p[0] for p in parts]), "loss_mask": np.cumsum(steps)[:-1].astype(np.int8)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, position, size, parts = None, 0, 0, []
        for batch in batches:
            done = []
            ids = batch.column("ids")
            for k, (own, role, a, b) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text_from", "text_to")))):
                if parts and (own != conv or size >= ROW_TOKENS):
                    done.append(sequence(conv, position, parts))
                    position, size, parts = position + size, 0, []
                if own != conv:
                    conv, position = own, 0
                part = ids[k].values.to_numpy()
                parts.append((part, a, b if role == learnt_role else a))
                size += len(part)
            yield from rows_of(done)
        if parts:
            yield from rows_of([sequence(conv, position, parts)])

    return turns.mapInArrow(run, "conv_id long, position long, token_ids array<int>, loss_mask array<tinyint>")


def rows_of(found: list[dict]) -> Iterator[pa.RecordBatch]:
    if found:
        kinds = {"conv_id": pa.int64(), "position": pa.int64(), "token_ids": pa.list_(pa.int32()), "loss_mask": pa.list_(pa.int8())}
        yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in found], kind) for c, kind in kinds.items()], names=list(kinds))


class Digest:
    """Running checksums of one conversation as read back from its tokens."""

    def __init__(self, conv: int | None):
        self.conv, self.turns, self.loss_chars, self.chars = conv, 0, 0, 0
        self.all, self.loss, self.rest = hashlib.sha256(), hashlib.sha256(), []

    def add(self, codec: Codec, ids: np.ndarray, mask: np.ndarray) -> None:
        """Take the next tokens, a turn at a time; what follows the last whole turn waits for more."""
        if self.rest:
            ids, mask = np.concatenate([self.rest[0], ids]), np.concatenate([self.rest[1], mask])
        starts, ends = np.flatnonzero(ids == codec.start), np.flatnonzero(ids == codec.end)
        for a, b in zip(starts, ends):
            role, text = codec.read(ids[a + 1 : b])
            self.all.update(f"{role}\n{text}\n".encode())
            learnt = unescape(codec.text.decode(ids[a:b][mask[a:b] == 1].tolist()))
            self.loss.update(learnt.encode())
            self.turns, self.loss_chars = self.turns + 1, self.loss_chars + len(learnt)
            self.chars += len(START) + len(codec.text.decode(ids[a + 1 : b].tolist())) + len(END) + 1
        done = ends[-1] + 1 if len(ends) else 0
        self.rest = [ids[done:], mask[done:]]


def read_back(formatted: DataFrame, ranks: bytes) -> DataFrame:
    """Decode sequences and sum up each conversation, to prove that formatting lost nothing.

    Returns conv_id, n_turns, turns_sha256 (of role, line break, text, line break for each turn),
    loss_chars and loss_sha256 (of the text under the loss mask) and formatted_chars.
    """
    shared = formatted.sparkSession.sparkContext.broadcast(ranks)
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, now = Codec(shared.value), None
        result = lambda found: pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(zip(*((d.conv, d.turns, d.all.hexdigest(), d.loss_chars, d.loss.hexdigest(), d.chars) for d in found)), (pa.int64(), pa.int64(), pa.string()) + (pa.int64(), pa.string(), pa.int64()))],
            names=names,
        )
        for batch in batches:
            done = []
            for k, conv in enumerate(batch.column("conv_id").to_pylist()):
                if now is None or conv != now.conv:
                    done += [now] if now else []
                    now = Digest(conv)
                now.add(codec, batch.column("token_ids")[k].values.to_numpy(), batch.column("loss_mask")[k].values.to_numpy())
            if done:
                yield result(done)
        if now:
            yield result([now])

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return by_conversation(formatted, "position").mapInArrow(run, schema)
