"""The likeliest path is found exactly, also where a transcript comes in pieces. All dialogues are made up for the tests."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from threadloom.llm import best_paths, transcripts

LINES = ["Human: what now", "Bot: word word word word", "plain", "more words " * 9, "", "System: be kind", "User: no", "AI: " + "long " * 60]


@pytest.fixture(scope="module")
def model():
    """Random probabilities, so that most of the path depends on its surroundings."""
    random_numbers = np.random.default_rng(4)
    tables = [np.log(random_numbers.dirichlet(np.full(n, 0.7), 6)) for n in (6, 4, 2, transcripts.LENGTHS)]
    start = np.log([0.5, 1e-300, 0.3, 1e-300, 0.2, 1e-300])
    start[1::2] = -np.inf
    return transcripts.RoleModel(start, *tables)


def long_text(seed, n):
    rng = random.Random(seed)
    return "\n\n".join("\n".join(rng.choices(LINES, k=rng.randint(1, 3))) for _ in range(n))


def test_states_equal_those_of_the_best_of_all_paths(model):
    for seed in range(5):
        _, codes = transcripts.line_features(long_text(seed, 9))
        codes = codes[:5]
        fit = sum(t[:, codes[:, k]] for k, t in enumerate((model.markers, model.gaps, model.lengths)))

        def score(path):
            return model.start[path[0]] + sum(fit[s, i] for i, s in enumerate(path)) + sum(model.moves[a, b] for a, b in itertools.pairwise(path))

        assert tuple(transcripts.recover_states(model, codes)) == max(itertools.product(range(6), repeat=len(codes)), key=score)


@pytest.mark.parametrize("block", [3, 1000])
def test_ends_of_pieces_lie_on_the_whole_path(spark, model, block):
    """One sequence of 40 pieces and one of two, joined in blocks of several levels."""
    rows, want = [], {}
    for name, cuts in (("a", 40), ("b", 2)):
        _, codes = transcripts.line_features(long_text(cuts, 150))
        states = transcripts.recover_states(model, codes).tolist()
        parts = np.array_split(np.arange(len(codes)), cuts)
        for i, part in enumerate(parts):
            scores = best_paths.piece_scores(model.scores(codes[part]), model.moves)
            rows.append((name, i, 0, bytearray(scores.tobytes())))
            want[name, i] = [states[part[0]], states[part[-1]], states[part[-1] + 1] if i + 1 < cuts else -1]
    pieces = spark.createDataFrame(rows, "sequence string, place long, tie long, scores binary")
    got = {(r.sequence, r.place): r.ends for r in best_paths.path_ends(pieces, model.start, model.moves, block).collect()}
    assert got == want


def test_pieces_give_the_turns_of_the_whole_transcript(spark, model):
    """Two conversations of 200 and 30 paragraphs, cut anywhere between them, with a blank piece and a repeated one."""
    rows = []
    for name, n in ((1, 200), (2, 30)):
        paragraphs = long_text(n, n).split("\n\n")
        pieces = ["\n\n".join(paragraphs[i:i + 7]) for i in range(0, len(paragraphs), 7)]
        rows += [(name, i, p, "x") for i, p in enumerate([*pieces[:2], " \n", *pieces[2:]])]
    odd = [(None, 1, "Human: hi", "x"), (3, None, "Human: hi", "x"), (3, -1, None, None), (4, 0, "", "x"), (1, 1, rows[1][2], "again")]
    df = spark.createDataFrame(rows + odd, "conv int, part int, text string, ends string")
    parsed = transcripts.parse_transcripts(df, model, conversation="conv", piece="part").collect()
    assert len(parsed) == len(rows) + len(odd) and {r.ends for r in parsed} == {"x", None, "again"}
    for name in (1, 2):
        own = sorted((r for r in parsed if r.conv == name and r.ends == "x"), key=lambda r: r.part)
        whole = transcripts.parse_transcript(model, "\n\n".join(r.text for r in own))
        assert "".join(r.chat for r in own) == transcripts.render_chat(whole)
        assert sum(len(r.turns) - r.continues for r in own) == len(whole)
        assert name == 2 or any(r.continues for r in own)
    assert [r.chat for r in parsed if r.ends == "again"] == [r.chat for r in parsed if (r.conv, r.part, r.ends) == (1, 1, "x")]
    assert all(len(r.turns) == 1 and not r.continues for r in parsed if r.text == "Human: hi")


def test_no_pieces(spark, model):
    df = spark.createDataFrame([], "conv int, part int, text string")
    assert transcripts.parse_transcripts(df, model, conversation="conv", piece="part").where(F.col("continues")).collect() == []
