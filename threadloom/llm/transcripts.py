"""Chat turns from plain-text transcripts, with roles recovered by a hidden Markov model.

Transcripts mark speakers in many ways, and some turns have no marker at all.
Each line is described by its marker, whether a blank line precedes it, and its
length. A hidden state says who speaks and whether the line begins a turn; the
Viterbi algorithm finds the likeliest states of a transcript, and the turns are
written in one canonical form. A long transcript may come in numbered pieces,
which different tasks parse to the same turns as if it were whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadloom.llm.best_paths import path_ends, piece_scores
from threadloom.llm.models import SharedModel
from threadloom.llm.textbatch import text_slices

ROLES = ("system", "user", "assistant")
# Names that transcripts give to each role.
SPEAKERS = {
    "system": ("system", "instructions", "context"),
    "user": ("user", "human", "question", "q", "customer", "me"),
    "assistant": ("assistant", "ai", "bot", "answer", "a", "agent", "model"),
}
_ROLE_OF = {name: ROLES.index(role) + 1 for role, names in SPEAKERS.items() for name in names}
_MARKER = re.compile(r"\s*(?:#{1,4}\s*|\*\*|<\|?|\[)?(" + "|".join(sorted(_ROLE_OF, key=len, reverse=True))
                     + r")(?:(?:\*\*|\|?>|\])\s*:?|\s*:\*\*|\s*:|\s+-)(?:\s+|$)", re.IGNORECASE)
LENGTHS = 6
TURNS = T.ArrayType(T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())]))


@dataclass(frozen=True)
class RoleModel:
    """Log-probabilities; state 2r begins a turn of role r and state 2r + 1 continues it."""
    start: np.ndarray
    moves: np.ndarray
    markers: np.ndarray
    gaps: np.ndarray
    lengths: np.ndarray


    def scores(self, codes: np.ndarray) -> np.ndarray:
        """How well each state (columns) fits each line (rows)."""
        return (self.markers[:, codes[:, 0]] + self.gaps[:, codes[:, 1]] + self.lengths[:, codes[:, 2]]).T


def line_features(text: str, gap: bool = False) -> tuple[list[str], np.ndarray]:
    """The lines that are not blank, without markers, and their (marker, gap before, length) codes.

    ``gap`` says whether a blank line comes before the text.
    """
    lines, codes, gap = [], [], int(gap)
    for line in text.split("\n"):
        if not line.strip():
            gap = 1
            continue
        found = _MARKER.match(line)
        rest = line[found.end():] if found else line
        codes.append((_ROLE_OF[found[1].lower()] if found else 0, gap, min(LENGTHS - 1, len(rest).bit_length() // 2)))
        lines.append(rest)
        gap = 0
    return lines, np.array(codes, np.int64).reshape(-1, 3)


def fit_roles(transcripts: DataFrame, text: str = "text", turns: str = "turns", piece: str | None = None) -> RoleModel:
    """Count states, moves and features in transcripts whose turns (role, text) are known.

    A turn takes as many lines as its text has; transcripts whose lines do not
    match their turns, and turns of other roles, are left out. Without any row
    the model relies on the markers. ``piece`` names the column that numbers the
    pieces of long transcripts; only piece 0 shows how transcripts start.
    """
    sizes = {"start": (1, 6), "moves": (6, 6), "markers": (6, len(ROLES) + 1), "gaps": (6, 2), "lengths": (6, LENGTHS)}

    def run(batches: Iterable[pa.RecordBatch]):
        total = {name: np.zeros(shape) for name, shape in sizes.items()}
        for batch in batches:
            for value, known, number in zip(*(batch.column(i).to_pylist() for i in range(3))):
                _, codes = line_features(value or "", bool(number))
                states = []
                for turn in known or []:
                    n = max(1, sum(bool(x.strip()) for x in (turn["text"] or "").split("\n")))
                    if turn["role"] in ROLES:
                        states += [2 * ROLES.index(turn["role"])] + [2 * ROLES.index(turn["role"]) + 1] * (n - 1)
                if not states or len(states) != len(codes):
                    continue
                states = np.array(states)
                total["start"][0, states[0]] += not number
                np.add.at(total["moves"], (states[:-1], states[1:]), 1)
                for k, name in enumerate(("markers", "gaps", "lengths")):
                    np.add.at(total[name], (states, codes[:, k]), 1)
        for name, table in total.items():
            row, column = np.nonzero(table)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(row), pa.string()), pa.array(row), pa.array(column),
                                              pa.array(table[row, column])], ["part", "row", "column", "n"])

    number = F.lit(0) if piece is None else F.col(piece)
    counts = (transcripts.select(text, turns, number.alias("number")).mapInArrow(run, "part string, row long, column long, n double")
              .groupBy("part", "row", "column").agg(F.sum("n").alias("n")).collect())
    tables = {name: np.full(shape, 0.5) for name, shape in sizes.items()}
    for role in range(len(ROLES)):  # before any count: markers mean what they say, and turns go on
        tables["markers"][2 * role, role + 1] += 1
        tables["markers"][2 * role + 1, 0] += 1
    for r in counts:
        tables[r.part][r.row, r.column] += r.n
    tables["moves"][[0, 0, 2, 2, 4, 4, 1, 1, 3, 3, 5, 5], [3, 5, 1, 5, 1, 3, 3, 5, 1, 5, 1, 3]] = 1e-12  # no inside without its beginning
    logs = {name: np.log(t / t.sum(axis=1, keepdims=True)) for name, t in tables.items()}
    logs["start"][0, 1::2] = -np.inf
    return RoleModel(logs["start"][0], logs["moves"], logs["markers"], logs["gaps"], logs["lengths"])


def recover_states(model: RoleModel, codes: np.ndarray, first: int | None = None, last: int | None = None) -> np.ndarray:
    """The likeliest state of each line, among the paths with the given states at the ends."""
    seen = model.scores(codes)
    start = model.start if first is None else np.where(np.arange(len(model.start)) == first, 0.0, -np.inf)
    best, back = start + seen[0], np.zeros(seen.shape, np.int64)
    for i in range(1, len(seen)):
        ways = best[:, None] + model.moves
        back[i] = ways.argmax(axis=0)
        best = ways.max(axis=0) + seen[i]
    states = np.empty(len(seen), np.int64)
    states[-1] = best.argmax() if last is None else last
    for i in range(len(seen) - 1, 0, -1):
        states[i - 1] = back[i, states[i]]
    return states


def parse_transcript(model: RoleModel, text: str | None, gap: bool = False,
                     first: int | None = None, last: int | None = None) -> list[dict[str, str]]:
    """The turns of a transcript; blank lines inside a turn are dropped.

    For a piece of a longer one, ``first`` and ``last`` are the states of its
    end lines; its first turn may then go on from the piece before.
    """
    lines, codes = line_features(text or "", gap)
    turns: list[tuple[str, list[str]]] = []
    for line, state in zip(lines, recover_states(model, codes, first, last).tolist() if lines else []):
        if state % 2 == 0 or not turns:
            turns.append((ROLES[state // 2], []))
        turns[-1][1].append(line)
    return [{"role": role, "text": "\n".join(own)} for role, own in turns]


def render_chat(turns: list[dict[str, str]], continues: bool = False, goes_on: bool = False) -> str:
    """Each turn as ``<|role|>``, its text and ``<|end|>`` on lines of their own.

    A first turn that continues an earlier piece has no opening line, and a
    last one that goes on has no closing line: pieces add up to the whole chat.
    """
    last = len(turns) - 1
    return "".join(("" if continues and i == 0 else f"<|{t['role']}|>\n") + t["text"]
                   + ("\n" if goes_on and i == last else "\n<|end|>\n") for i, t in enumerate(turns))


def piece_ends(df: DataFrame, shared: SharedModel, text: str, conversation: str, piece: str) -> DataFrame:
    """The states at the ends of each piece of the conversations that have several: (sequence, place, tie, ends).

    Pieces without a line are left out.
    """
    several = (df.where(F.col(conversation).isNotNull()).groupBy(F.col(conversation).alias("sequence"))
               .agg(F.count(piece).alias("n")).where("n > 1").select("sequence"))
    rows = (df.where(F.col(piece) >= 0)
            .select(F.col(conversation).alias("sequence"), F.col(piece).cast("long").alias("place"),
                    F.xxhash64(text).alias("tie"), F.col(text).alias("text")).join(several, "sequence", "left_semi"))
    schema = T.StructType([*rows.schema[:3], T.StructField("scores", T.BinaryType())])

    def run(batches: Iterable[pa.RecordBatch]):
        for own, _, _ in text_slices(batches, "text"):
            scores = []
            for value, place in zip(own.column("text").to_pylist(), own.column("place").to_pylist()):
                lines, codes = line_features(value or "", place > 0)
                scores.append(piece_scores(shared.value.scores(codes), shared.value.moves).tobytes() if lines else None)
            yield pa.RecordBatch.from_arrays([*own.columns[:3], pa.array(scores, pa.binary())], schema.names)

    scored = rows.mapInArrow(run, schema).dropna(subset=["scores"]).dropDuplicates(["sequence", "place", "tie"])
    return path_ends(scored, shared.value.start, shared.value.moves)


def parse_transcripts(df: DataFrame, model: RoleModel, text: str = "text", keep: Sequence[str] | None = None,
                      conversation: str | None = None, piece: str | None = None) -> DataFrame:
    """Add the recovered turns and the canonical chat text of each transcript; none and empty for null or blank text.

    With ``conversation`` and ``piece``, the rows are pieces of longer
    transcripts, cut at blank lines and numbered from 0. They get the turns of
    the whole transcript, and their chat texts, one after another, are its chat
    text. A column ``continues`` says whether the first turn goes on from the
    piece before. Repeated pieces count once, different ones with the same
    number follow each other in a fixed order, and pieces without a
    conversation or with no number from 0 up are parsed alone.
    """
    shared = SharedModel(df.sparkSession, model)
    added = [T.StructField("turns", TURNS), T.StructField("chat", T.StringType())]
    added += [T.StructField("continues", T.BooleanType())] if piece else []
    passed = [f for f in df.schema if f.name.lower() not in {a.name for a in added} and (keep is None or f.name in keep)]
    schema = T.StructType([*passed, *added])
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    rows = df.select(*(F.col(f.name).alias(f"kept_{i}") for i, f in enumerate(passed)), F.col(text).alias("text"),
                     (F.col(piece).cast("long") if piece else F.lit(0)).alias("number"),
                     (F.col(conversation) if piece else F.lit(None)).alias("whole"))
    if piece:
        ends = piece_ends(df, shared, text, conversation, piece)
        rows = rows.join(ends, (F.col("whole") == F.col("sequence")) & (F.col("number") == F.col("place"))
                         & (F.xxhash64("text") == F.col("tie")), "left")
    else:
        rows = rows.withColumn("ends", F.lit(None).cast("array<int>"))
    rows = rows.select(*(f"kept_{i}" for i in range(len(passed))), "text", "number", "ends")

    def run(batches: Iterable[pa.RecordBatch]):
        for own, _, _ in text_slices(batches, "text"):
            turns, chats, continued = [], [], []
            for value, number, ends in zip(*(own.column(c).to_pylist() for c in ("text", "number", "ends"))):
                first, last, after = ends or (None, None, -1)
                turns.append(parse_transcript(shared.value, value, (number or 0) > 0, first, last))
                continued.append(first is not None and first % 2 == 1)
                chats.append(render_chat(turns[-1], continued[-1], after > 0 and after % 2 == 1))
            new = [pa.array(turns, kind), pa.array(chats, pa.string()), pa.array(continued, pa.bool_())]
            yield pa.RecordBatch.from_arrays([*own.columns[:len(passed)], *new[:len(added)]], schema.names)

    return rows.mapInArrow(run, schema)
