import random
from itertools import pairwise, product

from pyspark.sql import functions as F

from tessera.llm import chat_format as chat

#: Speaker names and marker forms of the transcripts that are made up for the tests.
NAMES = [("User", "Assistant"), ("Q", "A"), ("Human", "Bot")]
FORMS = ["{}: ", "[{}] ", "{}> "]


def made_transcript(draw, unmarked=0.0):
    """Lines (text, role, begins) and turns of a transcript made up for the test."""
    names, form, lines, turns = draw.choice(NAMES), draw.choice(FORMS), [], []
    for turn in range(draw.randrange(2, 8)):
        role = turn % 2
        said = ["could you tell me more?"] if not role else ["here is an answer that goes on for a while."] * draw.randrange(1, 4)
        marker = "" if turn and draw.random() < unmarked else form.format(names[role])
        turns.append((["user", "assistant"][role], "\n".join(said)))
        lines += [((marker if i == 0 else "") + text, turns[-1][0], i == 0) for i, text in enumerate(said)]
        lines.append(("", turns[-1][0], False))
    return lines, turns


def trained(spark, n=200):
    draw = random.Random(6)
    rows = [(made_transcript(draw, 0.1)[0], 0) for _ in range(n)]
    return chat.train(spark.createDataFrame(rows, "lines array<struct<text:string,role:string,begins:boolean>>, seen int"))


def test_recovers_turns(spark):
    model, draw = trained(spark), random.Random(7)
    made = [made_transcript(draw, 0.2) for _ in range(100)]
    rows = spark.createDataFrame([(i, "\n".join(x[0] for x in lines)) for i, (lines, _) in enumerate(made)], "id long, text string")
    found = {r.id: [tuple(t) for t in r.turns] for r in rows.select("id", chat.turns(F.col("text"), model).alias("turns")).collect()}
    right = sum(found[i] == turns for i, (_, turns) in enumerate(made))
    assert right >= 95


def test_odd_transcripts_and_rendering(spark):
    model = trained(spark)
    rows = spark.createDataFrame([(1, None), (2, ""), (3, " \n "), (4, "User: hi?\nBot: yes, it is so.\n\n"), (5, "x\n" * 50_000)], "id long, text string")
    found = {r.id: r for r in rows.withColumn("turns", chat.turns(F.col("text"), model)).withColumn("chat", chat.rendered(F.col("turns"))).collect()}
    assert [found[i].turns for i in (1, 2, 3)] == [[], [], []] and found[1].chat == ""
    assert found[4].chat == "<|user|>\nhi?\n<|end|>\n<|assistant|>\nyes, it is so.\n<|end|>"
    assert sum(t.text.count("x") for t in found[5].turns) == 50_000


def test_nothing_learnt(spark):
    model = trained(spark, 0)
    assert model.turns("User: hi") == []


def test_only_names_of_speakers_are_cut(spark):
    model = trained(spark)
    assert model.turns("User: (maybe) I think so?\n\nAssistant: Reason: it depends.") == [
        {"role": "user", "text": "(maybe) I think so?"}, {"role": "assistant", "text": "Reason: it depends."}]
    assert model.turns("(maybe) I think so?")[0]["text"] == "(maybe) I think so?"


def test_states_equal_the_best_of_all_paths(spark):
    model = trained(spark)
    lines = ["User: hi?", "", "Bot: yes.", "more", "why?"]
    seen = chat.line_features(lines)
    states = range(len(model.first))

    def weight(path):
        shown = sum(table[s, seen[i, f]] for i, s in enumerate(path) for f, table in enumerate(model.shown))
        return model.first[path[0]] + sum(model.moves[a, b] for a, b in pairwise(path)) + shown

    assert tuple(model.states(lines)) == max(product(states, repeat=len(lines)), key=weight)
