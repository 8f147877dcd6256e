"""Repair of conversations whose roles don't alternate as they should.

A sound conversation is empty, or has an optional system message and then pairs
of a user's and an assistant's message. Messages are parsed against this grammar
by a shift-reduce parser that follows every repair at once: each message can be
kept, given another role or deleted, and empty messages can be inserted. The
parser's stacks share their common parts. Stacks with an equal top accept the same
continuations, so of these only the one with the smallest (cost, audit) goes on.

Spark sorts the messages by conversation and turn; tasks then read them as a
stream and hold one conversation at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.llm.batches import ship_by_value

ship_by_value(__name__)

# What the parser shifts in each state, by the role's first letter. A pair of a
# user's and an assistant's message is reduced at once, with those before it.
SHIFTS = {"start": {"s": "system", "u": "asked"}, "system": {"u": "asked"}, "asked": {"a": "pairs"}, "pairs": {"u": "asked"}}
COMPLETE = ("start", "pairs")
ROLES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
FOLLOWS = ("su", "ua", "au")

VISIBLE = re.compile(r"[^\x20\x09-\x0D]")
WHITE_SPACE = " \t\n\x0b\x0c\r"
BATCH = 500

REPAIRED = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
            "messages array<struct<role: string, text: string>>")


class Stacks:
    """The cheapest stack of every state, as ``(cost, audit, messages)``; messages link to those before them."""

    def __init__(self) -> None:
        self.tops: dict[str, tuple] = {"start": (0, "", None)}
        self.settled: list[str] = []  # parts of the audit on which all stacks agree
        self.insert()

    def offer(self, tops: dict[str, tuple], state: str, cost: int, audit: str, messages: tuple | None) -> bool:
        """Let a stack compete for its state."""
        if state in tops and tops[state][:2] <= (cost, audit):
            return False
        tops[state] = (cost, audit, messages)
        return True

    def insert(self) -> None:
        """Put empty messages wherever that reaches a state more cheaply."""
        waiting = list(self.tops)
        while waiting:
            state = waiting.pop()
            cost, audit, messages = self.tops[state]
            for letter, after in SHIFTS[state].items():
                if letter in ROLES and self.offer(self.tops, after, cost + INSERT, audit + "I", (messages, ROLES[letter], "")):
                    waiting.append(after)

    def read(self, role: str, text: str, must_go: bool, truncated: bool) -> None:
        """Advance every stack by one message."""
        tops: dict[str, tuple] = {}
        for state, (cost, audit, messages) in self.tops.items():
            self.offer(tops, state, cost + DELETE, audit + "D", messages)
            if must_go:
                continue
            kept = cost + (TRUNCATED if truncated else 0)
            for letter, after in SHIFTS[state].items():
                if role[:1] == letter:
                    self.offer(tops, after, kept, audit + "K", (messages, role, text))
                if letter in ROLES:
                    self.offer(tops, after, kept + REROLE, audit + "R", (messages, ROLES[letter], text))
        self.tops = tops
        self.insert()
        if len(self.tops["start"][1]) > 256:
            shared = commonprefix([audit for _, audit, _ in self.tops.values()])
            self.settled.append(shared)
            self.tops = {s: (cost, audit[len(shared):], messages) for s, (cost, audit, messages) in self.tops.items()}

    def result(self) -> tuple[int, str, list[tuple[str, str]]]:
        """Cost, audit and messages of the cheapest complete repair."""
        cost, audit, link = min((self.tops[s] for s in COMPLETE if s in self.tops), key=lambda top: top[:2])
        messages = []
        while link:
            link, role, text = link
            messages.append((role, text))
        return cost, "".join([*self.settled, audit]), messages[::-1]


def repair(rows: Iterator[tuple[int | None, str, str]]) -> tuple:
    """Faults and repair of one conversation, given as ``(turn, role, text)`` in order; see :data:`REPAIRED`."""
    stacks, seen, before = Stacks(), set(), None
    first = last = None
    turns = blank = duplicate = truncated = illegal = 0
    for turn, role, text in rows:
        if turn is not None and turn != last:
            first, last, turns = turn if first is None else first, turn, turns + 1
        is_blank, is_copy = not VISIBLE.search(text), (role, text) in seen
        cut = not is_blank and not is_copy and text.rstrip(WHITE_SPACE)[-1] not in ".!?"
        blank, duplicate, truncated = blank + is_blank, duplicate + (is_copy and not is_blank), truncated + cut
        illegal += before is not None and before + role[:1] not in FOLLOWS
        seen.add((role, text))
        before = role[:1]
        stacks.read(role, text, is_blank or is_copy, cut)
    gaps = min(last - first + 1 - turns, 2**63 - 1) if turns else 0
    return gaps, blank, duplicate, truncated, illegal, *stacks.result()


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation.

    Needs ``conv_id``, ``turn``, ``role`` and ``text``; null roles and texts count as
    one space. Messages are taken by turn (nulls first), then role and text. Returns
    a row per ``conv_id`` with ``gaps`` (turns missing between the first and the last),
    the messages that are ``blank``, else ``duplicate`` (role and text seen earlier),
    else ``truncated`` (no closing mark at the end), ``illegal`` (neighbours whose
    roles can't follow each other), and the repair: its ``cost``, its ``audit`` (K kept,
    R given another role, D deleted, I inserted) and the repaired ``messages``. Blank
    and duplicate messages are always deleted. An empty table gives no rows.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    schema = turns.sparkSession.createDataFrame([], f"conv_id {id_type}, {REPAIRED}").schema
    from pyspark.sql.pandas.types import to_arrow_schema
    target = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        done = []
        for conv_id, own in groupby(rows, key=lambda row: row[0]):
            done.append((conv_id, *repair(row[1:] for row in own)))
            if len(done) == BATCH:
                yield as_batch(done)
                done = []
        if done:
            yield as_batch(done)

    def as_batch(done: list[tuple]) -> pa.RecordBatch:
        columns = [list(column) for column in zip(*done)]
        columns[-1] = [[{"role": role, "text": text} for role, text in messages] for messages in columns[-1]]
        return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, target)], schema=target)

    text = [F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    ordered = (turns.select("conv_id", "turn", *text).repartition("conv_id")
               .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text"))
    return ordered.mapInArrow(run, schema)
