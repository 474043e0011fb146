"""Checks of formatted conversations: what a reader of the training text gets back."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from fairway.llm.chat_format import read_back, unescape


class _Digest:
    """Running sums over one conversation, however long it is."""

    def __init__(self, conv_id):
        self.conv_id, self.n_turns, self.loss, self.chars = conv_id, 0, 0, 0
        self.turns, self.learned = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, loss_from: int, loss_chars: int) -> None:
        role, text = read_back(formatted)
        learned = unescape(formatted[loss_from:loss_from + loss_chars])
        self.turns.update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
        self.learned.update(learned.encode("utf-8", "surrogatepass"))
        self.n_turns, self.loss, self.chars = self.n_turns + 1, self.loss + len(learned), self.chars + len(formatted)

    def row(self) -> tuple:
        return self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss, self.learned.hexdigest(), self.chars


_COLUMNS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names, current = [c.split()[0] for c in _COLUMNS.split(", ")], None
    for batch in batches:
        done = []
        for conv_id, *part in zip(batch["conv_id"], batch["formatted"], batch["loss_from"], batch["loss_chars"], strict=True):
            if current is None or current.conv_id != conv_id:
                done += [current.row()] if current else []
                current = _Digest(conv_id)
            current.add(*part)
        yield pd.DataFrame(done, columns=names)
    if current:
        yield pd.DataFrame([current.row()], columns=names)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Turns, hashes and lengths of each conversation, read from its formatted parts.

    The parts stream through in order; a hash over a conversation can't be
    split, but no conversation is ever held in memory.  Rows without a
    ``conv_id`` are left out; turns that share a place are ordered by role and text.
    """
    order = ["conv_id", "turn", "part", "role", "text"]
    ordered = formatted.where("conv_id IS NOT NULL").repartition("conv_id").sortWithinPartitions(*order)
    return ordered.select("conv_id", "formatted", "loss_from", "loss_chars").mapInPandas(_digests, _COLUMNS)
