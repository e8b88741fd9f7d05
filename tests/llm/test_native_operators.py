"""Chat formatting and licence scans.  The conversations are made up for the tests."""

from hourcast.llm import chat, licences

TURNS = "array<struct<role:string,text:string>>"


def test_common_turns_become_the_prompt(spark):
    start = [("user", "Hi"), ("assistant", "Hello")]
    pairs = [
        (1, start + [("assistant", "A")], start + [("assistant", "B"), ("user", "C")]),
        (2, start, start),
        (3, start, None),
        (4, [("user", "<|im_end|>x"), (None, None)], []),
    ]
    df = spark.createDataFrame([(*p, "mine") for p in pairs], f"id int, chosen {TURNS}, rejected {TURNS}, prompt string")
    out = {r.id: r for r in chat.format_preferences(df).collect()}
    assert out[1].prompt == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
    assert [tuple(x) for x in out[1].chosen_completion] == [("<|im_start|>assistant\n", False), ("A<|im_end|>\n", True)]
    assert [x.learn for x in out[1].rejected_completion] == [False, True, False, False]
    assert out[2].shared_turns == 2 and not out[2].chosen_completion and not out[2].rejected_completion
    assert out[3].prompt == "" and len(out[3].chosen_completion) == 4
    assert [x.text for x in out[4].chosen_completion] == ["<|im_start|>user\n", "< |im_end|>x<|im_end|>\n", "<|im_start|>unknown\n", "<|im_end|>\n"]


def test_turns_are_gathered_in_order(spark):
    turns = spark.createDataFrame([(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 0, "user", "a")], "c int, turn long, role string, text string")
    assert [tuple(x) for x in chat.gather_turns(turns, ["c"]).first().turns] == [("user", "a"), ("assistant", "b")]


def test_notices_are_found_and_ordinary_text_is_not(spark):
    prose = "the rain over the hills was light and the road to the town was dry until the evening came"
    texts = [(i, f"{prose} {i}\nwe walked along the river {i}") for i in range(60)]
    texts += [(100, f"{prose}\nReleased under the MIT License."), (101, "All rights reserved."), (102, None), (103, "")]
    texts += [(104, "This file is licensed under the Apache License, Version 2.0, see the notice.")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = {r.doc_id: (r.paragraph, r.family) for r in licences.scan_licences(docs, licences.fit_licences(spark, docs)).collect()}
    assert found == {100: (1, "mit"), 101: (0, "reserved"), 104: (0, "apache")}


def test_null_turns_are_shared_only_if_both_have_them(spark):
    # Made-up turns.
    turn = ("user", "Hi")
    schema = "id int, chosen array<struct<role string, text string>>, rejected array<struct<role string, text string>>"
    pairs = spark.createDataFrame([(1, [turn, None], [turn]), (2, [turn], [turn, None]), (3, [turn, None], [turn, None]), (4, None, [None])], schema)
    out = {r.id: r for r in chat.format_preferences(pairs).collect()}
    assert {i: r.shared_turns for i, r in out.items()} == {1: 1, 2: 1, 3: 2, 4: 0}
    assert [len(out[1].chosen_completion), len(out[1].rejected_completion), len(out[2].rejected_completion)] == [2, 0, 2]
    assert chat.format_preferences(pairs.limit(0)).count() == 0


def test_whole_licences_are_found_also_amid_other_words(spark):
    # Made-up prose around real licence texts.
    prose = "the rain over the hills was light and the road to the town was dry until the evening came"
    mention = "you need a license to drive, and the shop gives a warranty of two years on every car number"
    grant = next(x for x in licences.NOTICES["mit"] if x.startswith("Permission"))
    warranty = next(x for x in licences.NOTICES["mit"] if x.startswith("THE SOFTWARE"))
    named = {
        1000: (grant, "mit"),
        1001: (warranty, "mit"),
        1002: ("The tool we describe in this short post is released under the MIT License.", "mit"),
        1003: ("This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the", "gpl"),
        1004: (f"{prose} Licensed under the Apache License, Version 2.0. {prose}", "apache"),
        1005: ("Redistribution and use in source and binary forms, with or without", "bsd"),
    }
    texts = [(i, f"{prose} {i}\n{mention} {i}") for i in range(60)] + [(i, x) for i, (x, _) in named.items()]
    texts += [(1000, grant), (2000, f"{prose} " * 2000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    model = licences.fit_licences(spark, docs)
    found = sorted((r.doc_id, r.family) for r in licences.scan_licences(docs, model).collect())
    assert found == sorted([(i, k) for i, (_, k) in named.items()] + [(1000, "mit")])
    assert licences.scan_licences(docs.limit(0), model).count() == 0
