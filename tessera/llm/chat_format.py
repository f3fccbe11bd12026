"""Chat transcripts to canonical turns: who speaks is recovered by a hidden Markov model.

A transcript is plain text. Its lines are the observations; the hidden state of
a line is its speaker and whether a turn begins there. What a line shows is its
speaker marker (such as ``User:``, ``[bot]`` or ``>``), how it ends, how long it
is and whether a blank line stands before it. The model is counted from
transcripts whose speakers are known, and the most likely states of a whole
transcript are found by the Viterbi algorithm. So a turn without a marker, or
with one that was never seen, gets its speaker from the turns around it.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.shared import raw_texts

MARKER = re.compile(r"\s*(?:[\[<(*]{1,2}\s*([^\W\d_]{1,12})\s*[\])>*]{1,2}\s*:?|([^\W\d_]{1,12})\s*[:>])\s*")
MARKERS = 64
#: Number of values of each feature of a line.
SIZES = (MARKERS, 3, 4, 2)
SMOOTHING = 0.1
#: Logarithm of the share of a role's turns that must begin with a name before it counts as a marker.
LEAST_SHARE = float(np.log(0.01))

TURNS = T.ArrayType(T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())]))


def line_features(lines: list[str]) -> np.ndarray:
    """One row of small numbers for each line: marker, ending, length, blank line before."""
    rows, blank = [], 0
    for line in lines:
        found = MARKER.match(line)
        marker = 1 + zlib.crc32((found[1] or found[2]).lower().encode()) % (MARKERS - 1) if found else 0
        text = line.strip()
        ending = 2 if text.endswith("?") else 1 if text else 0
        rows.append((marker, ending, min(3, len(text) // 80), blank))
        blank = int(not text)
    return np.array(rows, dtype=np.int64).reshape(-1, len(SIZES))


@dataclass(frozen=True)
class SpeakerModel:
    """Logarithms of the model's probabilities; state 2r begins a turn of role r, and 2r + 1 goes on with it."""

    roles: list[str]
    first: np.ndarray
    moves: np.ndarray
    shown: list[np.ndarray]

    def states(self, lines: list[str]) -> np.ndarray:
        """The most likely state of every line."""
        seen = line_features(lines)
        shown = sum(table[:, seen[:, i]] for i, table in enumerate(self.shown)).T
        best, back = self.first + shown[0], np.zeros(shown.shape, dtype=np.int32)
        for i in range(1, len(lines)):
            ways = best[:, None] + self.moves
            back[i] = ways.argmax(axis=0)
            best = ways.max(axis=0) + shown[i]
        path = [int(best.argmax())]
        for i in range(len(lines) - 1, 0, -1):
            path.append(int(back[i][path[-1]]))
        return np.array(path[::-1])

    def speaker(self, line: str, state: int) -> int:
        """Length of the marker at the start of a line, if turns of that role often begin with its name."""
        marker, name = MARKER.match(line), line_features([line])[0, 0]
        return marker.end() if marker and self.shown[0][state, name] > LEAST_SHARE else 0

    def turns(self, transcript: str) -> list[dict[str, str]]:
        """The turns of a transcript, without markers and without blank lines around them."""
        if not transcript.strip() or not self.roles:
            return []
        lines, turns = transcript.split("\n"), []
        for line, state in zip(lines, self.states(lines), strict=True):
            if state % 2 == 0 or not turns:
                speaker = self.speaker(line, state)
                turns.append({"role": self.roles[state // 2], "text": [line[speaker:]]})
            else:
                turns[-1]["text"].append(line)
        return [turn | {"text": "\n".join(turn["text"]).strip()} for turn in turns]


def observed(lines: Column) -> Column:
    """Features of the lines of a transcript, as an array of arrays."""
    kind = T.ArrayType(T.ArrayType(T.IntegerType()))

    def see(batch: pa.Array) -> pa.Array:
        return pa.array([line_features([x or "" for x in lines or ()]).tolist() for lines in batch.to_pylist()], pa.list_(pa.list_(pa.int32())))

    return F.arrow_udf(see, kind)(lines)


def train(transcripts: DataFrame) -> SpeakerModel:
    """Count the model from all ``transcripts``: ``lines``, an array of (text, role, begins) in order.

    Counting is one aggregation; what comes to the driver has a row for each
    pair of states and each feature value of a state.
    """
    seen = transcripts.select("lines", observed(F.col("lines.text")).alias("seen"))
    rows = seen.select(F.posexplode(F.arrays_zip("lines", "seen")).alias("i", "x"), "lines")
    state = F.concat("x.lines.role", F.when(F.col("x.lines.begins"), "+").otherwise("-"))
    before = F.when(F.col("i") > 0, F.concat(F.col("lines")[F.col("i") - 1].role, F.when(F.col("lines")[F.col("i") - 1].begins, "+").otherwise("-")))
    facts = [F.struct(F.lit(-1).alias("what"), F.coalesce(before, F.lit("")).alias("value"))]
    facts += [F.struct(F.lit(f).alias("what"), F.col("x.seen")[f].cast("string").alias("value")) for f in range(len(SIZES))]
    counted = rows.select(state.alias("state"), F.explode(F.array(*facts)).alias("fact")).where("state is not null")
    counts = counted.groupBy("state", "fact.what", "fact.value").count().collect()

    roles = sorted({row.state[:-1] for row in counts})
    number = {f"{role}{sign}": 2 * i + j for i, role in enumerate(roles) for j, sign in enumerate("+-")}
    size = len(number)
    first, moves, shown = np.full(size, SMOOTHING), np.full((size, size), SMOOTHING), [np.full((size, n), SMOOTHING) for n in SIZES]
    for row in counts:
        at = number[row.state]
        if row.what >= 0:
            shown[row.what][at, int(row.value)] += row["count"]
        elif row.value in number:
            moves[number[row.value], at] += row["count"]
        else:
            first[at] += row["count"]
    for i in range(size):
        first[i] = first[i] if i % 2 == 0 else 1e-9  # a transcript begins with a turn,
        for j in range(1, size, 2):
            if j // 2 != i // 2:
                moves[i, j] = 1e-9  # and a turn goes on with its own speaker
    logs = [np.log(table / table.sum(axis=-1, keepdims=True)) for table in (first, moves, *shown)]
    return SpeakerModel(roles, logs[0], logs[1], logs[2:])


def turns(transcript: Column, model: SpeakerModel) -> Column:
    """Array of (role, text) of each transcript; none for a null or blank one."""
    def parse(texts: pa.Array) -> pa.Array:
        found = [model.turns(raw.decode("utf-8", "replace")) for raw in raw_texts(texts)]
        return pa.array(found, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))

    return F.arrow_udf(parse, TURNS)(transcript)


def rendered(turns: Column) -> Column:
    """Canonical text of the turns: each between a line that names its role and an end mark."""
    one = F.transform(turns, lambda t: F.concat(F.lit("<|"), t.role, F.lit("|>\n"), t.text, F.lit("\n<|end|>")))
    return F.array_join(one, "\n")
