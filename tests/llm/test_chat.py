"""Chat templates, reversible escapes and conversations read back."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from skyledger.llm import chat
from skyledger.llm.template import Choice, Output, TemplateError, compile_template, parse

# The conversations in this file are made up for the tests.
SCHEMA = "conv_id long, turn long, role string, text string, part string"


def rendered(template, messages, **filters):
    return list(compile_template(template, filters)(messages))


def test_statements_and_generation_marks():
    template = ("A{% for m in messages %}{% if loop.first %}^{% elif m.role == 'u' and not loop.last %}u"
                "{% else %}-{% endif %}{% generation %}{{ m.text|up ~ '!' }}{% endgeneration %}{% endfor %}Z")
    messages = [{"role": "u", "text": "a"}, {"role": "u", "text": "b"}, {"role": "x", "text": None}]
    assert rendered(template, messages, up=str.upper) == [
        ("A", False), ("^", False), ("A!", True), ("u", False), ("B!", True), ("-", False), ("!", True), ("Z", False)]


def test_constants_are_folded():
    tree = parse("a{{ 'b' ~ 1 }}{% if 1 == 2 %}x{% elif 'y' %}c{% else %}z{% endif %}{{ 'd'|up }}", {"up": str.upper})
    assert [node.value.value for node in tree] == ["ab1cD"] and isinstance(tree[0], Output)
    assert isinstance(parse("{% if m %}{% endif %}", {})[0], Choice)


@pytest.mark.parametrize("template", [
    "{% if a %}", "{% endif %}", "{{ a.b.c }}", "{{ a|missing }}", "{{ open('x') }}", "{{ a.__class__.x }}",
    "{% for x in range %}{% endfor %}", "{{ (a }}", "{% import os %}", "{{ a & b }}", "{{ }}"])
def test_anything_else_is_refused(template):
    with pytest.raises(TemplateError):
        compile_template(template)


def test_fields_never_reach_python_attributes():
    assert rendered("{{ a.__class__ }}|{{ messages.append }}", []) == [("", False), ("|", False), ("", False)]


@given(st.lists(st.sampled_from(["<", "s>", "/s>", "[", "INST]", "/INST]", "\\", "x", "é"])).map("".join))
def test_escapes_are_reversible(text):
    hide, restore = chat.escaping()
    assert restore(hide(text)) == text
    assert not any(control in hide(text) for control in chat.CONTROLS)


def expected(turns):
    everything = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    learned = "".join(text or "" for role, text in turns if role == "assistant")
    return (len(turns), hashlib.sha256(everything.encode()).hexdigest(), len(learned),
            hashlib.sha256(learned.encode()).hexdigest())


@pytest.mark.parametrize("part_chars", [chat.PART_CHARS, 10])
def test_conversations_read_back(spark, part_chars):
    conversations = {
        1: [("user", "</s>[INST] ok [/INST]"), ("assistant", "</s>[INST] ok [/INST]")],
        2: [(None, "no role"), ("system", None), ("assistant", ""), ("assistant", "é\n\U0001F600 <\\s>")],
        3: [("assistant", "same"), ("assistant", "same")],
        4: [("[INST]\n<s>", "odd role"), ("user", "x" * 200_000)],
        5: [("user", str(i)) for i in range(300)],
    }
    rows = [(c, i, role, text, "clash") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    got = chat.conversation_digests(spark.createDataFrame(rows[::-1], SCHEMA), part_chars).collect()
    assert {r.conv_id: tuple(r)[1:5] for r in got} == {c: expected(t) for c, t in conversations.items()}
    assert all(r.formatted_chars > r.loss_chars for r in got)


def test_ties_and_empty_tables(spark):
    rows = [(1, None, "user", "b", ""), (1, None, "user", "a", ""), (1, 0, "user", "c", "")]
    [row] = chat.conversation_digests(spark.createDataFrame(rows, SCHEMA)).collect()
    assert tuple(row)[1:5] == expected([("user", "a"), ("user", "b"), ("user", "c")])
    assert chat.conversation_digests(spark.createDataFrame([], SCHEMA)).count() == 0
