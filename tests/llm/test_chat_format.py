from rotaflow.llm.chat_format import escape, format_conversations, formatted_digests, instruct_template, locate_turns, read_turns, unescape

# made-up turns that hold control strings, backslashes and nothing
TURNS = [("system", "be\\kind"), ("user", "</s>[INST] ok [/INST]"), ("assistant", "<\\s> [ROLE]"), ("user", ""), ("assistant", "  \\"), ("", "[/ROLE] "), ("assistant", "é😀\n")]


def test_turns_are_read_back_as_written():
    for _, text in TURNS:
        assert unescape(escape(text)) == text
    assert read_turns(instruct_template(TURNS)) == TURNS


def test_spans_hold_the_texts_also_in_long_conversations():
    for turns in (TURNS, TURNS * 20):
        whole, spans, broken = locate_turns(instruct_template, turns)
        assert broken == -1 and [unescape(whole[a:b]) for _, a, b, _ in spans] == [t for _, t in turns]
        assert "".join(whole[a:b] for a, _, _, b in spans) == whole


def test_a_template_that_rewrites_history_is_found():
    last_only = lambda turns: "".join(f"<{t}>" if k == len(turns) - 1 else t for k, (_, t) in enumerate(turns))
    assert locate_turns(last_only, [("user", "a"), ("user", "b")])[1:] == ([], 1)
    counts = lambda turns: "".join(f"{k}:{t};" for k, (_, t) in enumerate(turns))
    many = [("user", "x")] * 128
    whole, spans, broken = locate_turns(counts, many)
    assert broken == -1 and whole[slice(*spans[-1][::3])] == "127:x;"
    for_a_while = lambda turns: ("(long) " if 70 <= len(turns) < 90 else "") + counts(turns)
    assert locate_turns(for_a_while, many) == (whole, [], 69)


def test_conversations_with_nulls_and_repeats(spark):
    rows = [(1, 1, "assistant", None), (1, 0, "user", "hi"), (1, 0, "user", "hi"), (2, None, None, "x"), (None, 0, "assistant", "y")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").selectExpr("*", "1 formatted")
    got = {r.conv_id: r for r in formatted_digests(format_conversations(turns)).collect()}
    assert {k: (r.n_turns, r.loss_chars) for k, r in got.items()} == {1: (3, 0), 2: (1, 0), None: (1, 1)}
    assert format_conversations(turns.where("false")).count() == 0
