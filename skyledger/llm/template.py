"""A small template language for chat formats, compiled to Python closures.

A template is text with ``{{ expression }}`` and ``{% statement %}`` parts:

* ``{% for message in messages %} … {% endfor %}``, with ``loop.first``,
  ``loop.last`` and ``loop.index`` inside;
* ``{% if … %} … {% elif … %} … {% else %} … {% endif %}``;
* ``{% generation %} … {% endgeneration %}`` around text that a model learns.

Expressions are strings, whole numbers, names, ``name.field``, ``a ~ b`` (join),
``==``, ``!=``, ``not``, ``and``, ``or``, parentheses and ``value|filter``.  A
template can reach nothing but the names and filters it is given: there are no
calls, no attributes of Python objects and no loops but over ``messages``.

``compile_template`` parses the template into a tree, folds what is constant
and turns the rest into closures, so rendering a message parses nothing.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Any

PARTS = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
TOKEN = re.compile(r"\s*(?:(?P<string>'[^']*'|\"[^\"]*\")|(?P<number>\d+)|(?P<name>[A-Za-z_]\w*)"
                   r"|(?P<sign>==|!=|[~|.()]))")

Scope = dict[str, Any]
Filters = dict[str, Callable[[str], str]]


class TemplateError(ValueError):
    """The template is malformed or uses something that it was not given."""


@dataclass
class Const:
    value: Any


@dataclass
class Name:
    name: str
    field: str | None = None


@dataclass
class Apply:
    """A pure function of expressions; constant if all of them are."""
    function: Callable[..., Any]
    arguments: list[Any]


@dataclass
class Output:
    value: Any


@dataclass
class Choice:
    branches: list[tuple[Any, list[Any]]]


@dataclass
class Loop:
    name: str
    body: list[Any]


@dataclass
class Generation:
    body: list[Any]


OPERATORS = [  # from the loosest to the tightest
    {"or": lambda a, b: a or b}, {"and": lambda a, b: a and b},
    {"==": lambda a, b: a == b, "!=": lambda a, b: a != b},
    {"~": lambda a, b: _text(a) + _text(b)},
]


def _text(value: Any) -> str:
    return "" if value is None else str(value)


class _Expression:
    """Recursive descent over the tokens of one expression."""

    def __init__(self, source: str, filters: Filters):
        self.filters, self.tokens, at = filters, [], 0
        source = source.strip()
        while at < len(source):
            match = TOKEN.match(source, at)
            if not match:
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.tokens.append((match.lastgroup, match[match.lastgroup]))
            at = match.end()

    def take(self, *wanted: str) -> str | None:
        if self.tokens and self.tokens[0][0] != "string" and self.tokens[0][1] in wanted:
            return self.tokens.pop(0)[1]
        return None

    def whole(self) -> Any:
        value = self.binary(0)
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r}")
        return value

    def binary(self, level: int) -> Any:
        if level == len(OPERATORS):
            return self.filtered()
        left = self.binary(level + 1)
        while sign := self.take(*OPERATORS[level]):
            left = _apply(OPERATORS[level][sign], left, self.binary(level + 1))
        return left

    def filtered(self) -> Any:
        if self.take("not"):
            return _apply(lambda a: not a, self.filtered())
        value = self.single()
        while self.take("|"):
            name = self.tokens.pop(0)[1] if self.tokens else ""
            if name not in self.filters:
                raise TemplateError(f"no filter {name!r}")
            value = _apply(lambda a, f=self.filters[name]: f(_text(a)), value)
        return value

    def single(self) -> Any:
        if self.take("("):
            value = self.binary(0)
            if not self.take(")"):
                raise TemplateError("missing )")
            return value
        kind, word = self.tokens.pop(0) if self.tokens else ("end", "")
        if kind == "string":
            return Const(word[1:-1])
        if kind == "number":
            return Const(int(word))
        if kind != "name":
            raise TemplateError(f"expected a value, not {word!r}")
        if self.take("."):
            if not self.tokens or self.tokens[0][0] != "name":
                raise TemplateError(f"expected a field of {word}")
            return Name(word, self.tokens.pop(0)[1])
        return Name(word)


def _apply(function: Callable[..., Any], *arguments: Any) -> Any:
    if all(isinstance(a, Const) for a in arguments):
        return Const(function(*[a.value for a in arguments]))
    return Apply(function, list(arguments))


def parse(source: str, filters: Filters) -> list[Any]:
    """The syntax tree of a template, with constant parts folded."""
    stack: list[tuple[str, Any, list[Any]]] = [("", None, [])]
    at = 0
    for part in PARTS.finditer(source):
        body = stack[-1][2]
        body.append(Output(Const(source[at:part.start()])))
        at = part.end()
        if part[1] is not None:
            body.append(Output(_Expression(part[1], filters).whole()))
            continue
        word, _, rest = part[2].strip().partition(" ")
        if word == "for":
            loop = re.fullmatch(r"\s*(\w+)\s+in\s+messages\s*", rest)
            if not loop or any(kind == "for" for kind, *_ in stack):
                raise TemplateError("only one loop at a time, of the form: for message in messages")
            stack.append(("for", loop[1], []))
        elif word == "if":
            stack.append(("if", [(_Expression(rest, filters).whole(), [])], []))
            stack[-1] = ("if", stack[-1][1], stack[-1][1][-1][1])
        elif word in ("elif", "else") and stack[-1][0] == "if":
            condition = Const(True) if word == "else" else _Expression(rest, filters).whole()
            stack[-1][1].append((condition, []))
            stack[-1] = ("if", stack[-1][1], stack[-1][1][-1][1])
        elif word == "generation":
            stack.append(("generation", None, []))
        elif word.startswith("end") and len(stack) > 1 and word == "end" + stack[-1][0]:
            kind, what, inner = stack.pop()
            stack[-1][2].append({"for": lambda: Loop(what, fold(inner)), "generation": lambda: Generation(fold(inner)),
                                 "if": lambda: Choice([(c, fold(b)) for c, b in what])}[kind]())
        else:
            raise TemplateError(f"unexpected {word!r}")
    if len(stack) > 1:
        raise TemplateError(f"{stack[-1][0]} is not closed")
    return fold([*stack[0][2], Output(Const(source[at:]))])


def fold(body: list[Any]) -> list[Any]:
    """Drop branches that cannot be taken and join neighbouring constant text."""
    folded: list[Any] = []
    for node in body:
        inner = [node]
        if isinstance(node, Choice):
            open_branches = []
            for condition, branch in node.branches:
                if not isinstance(condition, Const) or condition.value:
                    open_branches.append((condition, branch))
                if isinstance(condition, Const) and condition.value:
                    break
            certain = not open_branches or isinstance(open_branches[0][0], Const)
            inner = (open_branches[0][1] if open_branches else []) if certain else [Choice(open_branches)]
        for part in inner:
            if isinstance(part, Output) and isinstance(part.value, Const):
                text = _text(part.value.value)
                if folded and isinstance(folded[-1], Output) and isinstance(folded[-1].value, Const):
                    folded[-1] = Output(Const(folded[-1].value.value + text))
                elif text:
                    folded.append(Output(Const(text)))
            else:
                folded.append(part)
    return folded


Render = Callable[[Scope], Iterator[tuple[str, bool]]]


def _value(node: Any) -> Callable[[Scope], Any]:
    if isinstance(node, Const):
        return lambda scope: node.value
    if isinstance(node, Name):
        def look_up(scope: Scope) -> Any:
            value = scope.get(node.name)
            if node.field is None:
                return value
            return value.get(node.field) if isinstance(value, dict) else None
        return look_up
    arguments = [_value(a) for a in node.arguments]
    return lambda scope: node.function(*[a(scope) for a in arguments])


def _closure(node: Any, learned: bool) -> Render:
    if isinstance(node, Output):
        value = _value(node.value)
        return lambda scope: iter(((_text(value(scope)), learned),))
    if isinstance(node, Generation):
        return _body(node.body, True)
    if isinstance(node, Choice):
        branches = [(_value(condition), _body(body, learned)) for condition, body in node.branches]

        def choose(scope: Scope) -> Iterator[tuple[str, bool]]:
            for condition, body in branches:
                if condition(scope):
                    yield from body(scope)
                    return
        return choose
    body = _body(node.body, learned)

    def loop(scope: Scope) -> Iterator[tuple[str, bool]]:
        messages = iter(scope["messages"])
        message, index = next(messages, None), 0
        while message is not None:
            following = next(messages, None)
            index += 1
            yield from body({**scope, node.name: message, "loop": {
                "index": index, "first": index == 1, "last": following is None}})
            message = following
    return loop


def _body(nodes: list[Any], learned: bool) -> Render:
    parts = [_closure(node, learned) for node in nodes]

    def render(scope: Scope) -> Iterator[tuple[str, bool]]:
        for part in parts:
            yield from part(scope)
    return render


def compile_template(source: str, filters: Filters | None = None) -> Callable[[Iterable[Scope]], Iterator[tuple[str, bool]]]:
    """A function that renders messages as pieces ``(text, learned)``.

    Messages are read one by one and pieces are handed out as they are made, so
    a conversation of any length needs the memory of two messages.
    """
    render = _body(parse(source, filters or {}), False)
    return lambda messages: render({"messages": messages})
