"""Repairing the turn structure of conversations with the cheapest edits, by a search that shares edit histories."""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molsieve.session import ship_package

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
# An optional system turn, then pairs of user and assistant turns: where each role's initial leads.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
NEXT = {(START, "s"): AFTER_SYSTEM, (START, "u"): AFTER_USER, (AFTER_SYSTEM, "u"): AFTER_USER,
        (AFTER_USER, "a"): AFTER_ASSISTANT, (AFTER_ASSISTANT, "u"): AFTER_USER}
COMPLETE = (START, AFTER_ASSISTANT)
ROLES = {"u": "user", "a": "assistant"}
# A pair of neighbouring turns is fine if their roles' initials are one of these.
FINE_PAIRS = ("su", "ua", "au")
# No history can win once it costs this much more than the cheapest: that one could take over its remaining edits for
# an insert and a deletion.
MOST_BEHIND = INSERT_COST + DELETE_COST
# Open histories are compared for what they agree on when this many turns wait, or twice those left the last time.
WAITING_TURNS = 32
_PRIME, _BASE = (1 << 61) - 1, 0x1F3D5B79A2C4E687

_WORD = re.compile(r"[^\x20\x09-\x0D]")
_LAST = re.compile(r"[^\x20\x09-\x0D][\x20\x09-\x0D]*\Z")


class Turn(NamedTuple):
    """One turn of a repaired conversation, and the edit that it comes from."""

    role: str
    text: str
    edit: str


class Edit:
    """The last edit of a history, linked to the edits before it.

    ``jumps[k]`` is the edit 2**k places earlier; ``code`` is a rolling hash of
    all letters so far. Histories with the same beginning share its links.
    """

    __slots__ = ("letter", "role", "depth", "code", "jumps")

    def __init__(self, letter: str, role: str | None, before: Edit | None):
        self.letter, self.role, self.jumps = letter, role, []
        if before is None:
            self.depth = self.code = 0
            return
        self.depth, self.code = before.depth + 1, (before.code * _BASE + ord(letter)) % _PRIME
        while before is not None:
            self.jumps.append(before)
            k = len(self.jumps) - 1
            before = before.jumps[k] if k < len(before.jumps) else None

    def at_depth(self, depth: int) -> Edit:
        edit = self
        while edit.depth > depth:
            edit = edit.jumps[(edit.depth - depth).bit_length() - 1]
        return edit


def _part(a: Edit, b: Edit, same: Callable[[Edit, Edit], bool]) -> tuple[Edit, Edit]:
    """The first edits of two histories of one depth at which these are not ``same``; none may be before the root."""
    for k in range(len(a.jumps) - 1, -1, -1):
        if k < len(a.jumps) and not same(a.jumps[k], b.jumps[k]):
            a, b = a.jumps[k], b.jumps[k]
    return a, b


def _agreed(a: Edit, b: Edit) -> Edit:
    """The last edit that both histories share."""
    depth = min(a.depth, b.depth)
    a, b = a.at_depth(depth), b.at_depth(depth)
    return a if a is b else _part(a, b, lambda x, y: x is y)[0].jumps[0]


def comes_first(a: Edit, b: Edit) -> bool:
    """Whether the letters of ``a`` come before those of ``b`` in ASCII order.

    The longest common beginning is found by comparing hashes at growing
    distances. Then its letters are compared up to the edit that both share; if
    two hashes met by chance, the earliest difference counts.
    """
    depth = min(a.depth, b.depth)
    x, y = a.at_depth(depth), b.at_depth(depth)
    order = a.depth < b.depth
    if x.code != y.code:
        x, y = _part(x, y, lambda p, q: p.code == q.code)
    while x is not y:
        if x.letter != y.letter:
            order = x.letter < y.letter
        x, y = x.jumps[0], y.jumps[0]
    return order


class Conversation:
    """Reads the turns of one conversation in order and gives back the repaired ones as soon as they are certain.

    For every state of the role pattern the search keeps the cheapest history
    of edits. All of them soon agree but for the last turns, so only these
    wait in memory, however long the conversation is; for repeated turns, 16
    bytes of each text are remembered.
    """

    def __init__(self):
        self._open = {START: (0, Edit("", None, None))}
        self._waiting: deque[tuple[str, str]] = deque()
        self._seen: set[bytes] = set()
        self._last_initial: str | None = None
        self._turns = [None, None, 0]
        self._room = WAITING_TURNS
        self.cost: int | None = None
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}

    @property
    def gaps(self) -> int:
        first, last, distinct = self._turns
        return last - first + 1 - distinct if distinct else 0

    def _fault(self, role: str, text: str) -> str | None:
        end = _LAST.search(text)
        if not end:
            return "blank"
        digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        if digest in self._seen:
            return "duplicate"
        self._seen.add(digest)
        return None if end.group()[0] in ".!?" else "truncated"

    def _advance(self, moves: list[tuple[int, int, str, str | None, Edit]], open_: dict) -> dict:
        """Add the best of the given moves (state, cost, letter, role, history before) to the open histories."""
        for state, cost, letter, role, before in moves:
            known = open_.get(state)
            if known and known[0] < cost:
                continue
            edit = Edit(letter, role, before)
            if not known or cost < known[0] or comes_first(edit, known[1]):
                open_[state] = (cost, edit)
        return open_

    def _insert(self) -> None:
        for initial in "ua":
            self._advance([(NEXT[state, initial], cost + INSERT_COST, INSERT, ROLES[initial], edit)
                           for state, (cost, edit) in self._open.items() if (state, initial) in NEXT], self._open)

    def read(self, turn: int | None, role: str | None, text: str | None) -> Iterator[Turn]:
        """Take the next turn; yields repaired turns that no later one can change."""
        role, text = role or "", text or ""
        if turn is not None and turn != self._turns[1]:
            first, _, distinct = self._turns
            self._turns = [turn if first is None else first, turn, distinct + 1]
        fault, initial = self._fault(role, text), role[:1]
        if fault:
            self.faults[fault] += 1
        if self._last_initial is not None and self._last_initial + initial not in FINE_PAIRS:
            self.faults["illegal"] += 1
        self._last_initial = initial

        self._insert()
        moves, extra = [], TRUNCATED_COST if fault == "truncated" else 0
        for state, (cost, edit) in self._open.items():
            moves.append((state, cost + DELETE_COST, DELETE, None, edit))
            if fault not in ("blank", "duplicate"):
                if (state, initial) in NEXT:
                    moves.append((NEXT[state, initial], cost + extra, KEEP, role, edit))
                moves += [(NEXT[state, i], cost + extra + REROLE_COST, REROLE, name, edit)
                          for i, name in ROLES.items() if (state, i) in NEXT]
        moves.sort(key=lambda move: move[1])
        self._open = self._advance([move for move in moves if move[1] <= moves[0][1] + MOST_BEHIND], {})
        self._waiting.append((role, text))
        if len(self._waiting) >= self._room:
            yield from self._settle()
            self._room = max(WAITING_TURNS, 2 * len(self._waiting))

    def _settle(self) -> Iterator[Turn]:
        """Give back what all open histories agree on, and start these anew behind it."""
        tips = [edit for _, edit in self._open.values()]
        agreed = tips[0]
        for tip in tips[1:]:
            agreed = _agreed(agreed, tip)
        yield from self._told(agreed)
        copies = {id(agreed): Edit("", None, None)}

        def copied(edit: Edit) -> Edit:
            links = []
            while id(edit) not in copies:
                links.append(edit)
                edit = edit.jumps[0]
            new = copies[id(edit)]
            for link in reversed(links):
                new = copies[id(link)] = Edit(link.letter, link.role, new)
            return new

        self._open = {state: (cost, copied(edit)) for state, (cost, edit) in self._open.items()}

    def _told(self, last: Edit) -> Iterator[Turn]:
        edits = []
        while last.jumps:
            edits.append(last)
            last = last.jumps[0]
        for edit in reversed(edits):
            text = "" if edit.letter == INSERT else self._waiting.popleft()[1]
            yield Turn(edit.role or "", text, edit.letter)

    def end(self) -> Iterator[Turn]:
        """The remaining repaired turns; afterwards ``cost`` is that of all edits."""
        self._insert()
        complete = [self._open[state] for state in COMPLETE if state in self._open]
        best = complete[0]
        for other in complete[1:]:
            if (other[0], comes_first(best[1], other[1])) < (best[0], True):
                best = other
        self.cost = best[0]
        yield from self._told(best[1])


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Conversation, Iterator[Turn]]]:
    """The conversations of sorted rows, each with the repaired turns of the rows read so far."""
    current, key = None, None
    for batch in batches:
        for conv_id, turn, role, text in zip(*[column.to_pylist() for column in batch.columns]):
            if current is None or conv_id != key:
                if current is not None:
                    yield key, current, current.end()
                current, key = Conversation(), conv_id
            yield key, current, current.read(turn, role, text)
    if current is not None:
        yield key, current, current.end()


def _repaired(batches: Iterator[pa.RecordBatch], summary: bool, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows, last, size = [], None, 0
    for key, conversation, turns in _conversations(batches):
        if conversation is not last:
            last, place, audit, digest = conversation, 0, [], hashlib.sha256()
        for turn in turns:
            audit.append(turn.edit)
            if turn.edit == DELETE:
                continue
            if summary:
                digest.update((f"\n{turn.role}:{turn.text}" if place else f"{turn.role}:{turn.text}").encode())
            else:
                rows.append((key, place, *turn))
                size += len(turn.text)
            place += 1
        if summary and conversation.cost is not None:
            rows.append((key, conversation.gaps, *conversation.faults.values(), conversation.cost, "".join(audit), place, digest.hexdigest()))
            size += len(audit)
        if len(rows) >= 10_000 or size > 1 << 22:
            yield _batch(rows, schema)
            rows, size = [], 0
    if rows:
        yield _batch(rows, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _in_order(turns: DataFrame, conversation_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    ship_package(turns.sparkSession)
    own = turns.select(F.col(conversation_col).cast("long").alias("conv_id"), F.col(turn_col).cast("long").alias("turn"),
                       F.col(role_col).cast("string").alias("role"), F.col(text_col).cast("string").alias("text"))
    width = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return own.repartition(width, "conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")


def repaired_turns(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                   text_col: str = "text") -> DataFrame:
    """Repair conversations so that they are empty or hold an optional system turn and pairs of user and assistant turns.

    Returns the turns left: ``conv_id, place`` (from 0), ``role, text, edit``.
    Turns are read by number, missing numbers first; equal numbers by role and
    text. Roles count by their initial. Edits are Keep (cost 0), Rerole to user
    or assistant (3), Delete (4) and Insert of an empty user or assistant turn
    (3). Blank turns and repetitions of an earlier role and text have to go,
    and a turn that does not end in ``.``, ``!`` or ``?`` costs 3 if it stays.
    The cheapest edits win; of equally cheap ones, those whose initials come
    first in ASCII order. A missing text is blank, and a turn without a role
    needs one. Rows without a conversation id form one conversation.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string()),
                        ("edit", pa.string())])
    return _in_order(turns, conversation_col, turn_col, role_col, text_col).mapInArrow(
        lambda batches: _repaired(batches, False, schema), "conv_id long, place long, role string, text string, edit string")


def repair_reports(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                   text_col: str = "text") -> DataFrame:
    """One row per conversation about the repair that :func:`repaired_turns` makes.

    ``gaps`` counts missing turn numbers between the first and the last one;
    ``blank``, ``duplicate`` and ``truncated`` count turns by their first fault,
    ``illegal`` neighbouring turns whose roles cannot follow each other. ``cost``
    is that of all edits, ``audit`` their initials, ``turns_left`` the number of
    repaired turns, and ``repaired_sha256`` the digest of these as lines
    ``role:text``.
    """
    numbers = ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = pa.schema([*[(name, pa.int64()) for name in numbers], ("audit", pa.string()), ("turns_left", pa.int64()),
                        ("repaired_sha256", pa.string())])
    return _in_order(turns, conversation_col, turn_col, role_col, text_col).mapInArrow(
        lambda batches: _repaired(batches, True, schema),
        ", ".join(f"{name} long" for name in numbers) + ", audit string, turns_left long, repaired_sha256 string")
