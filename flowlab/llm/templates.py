"""A compiler for chat templates: sandboxed source text to Python closures that mark generated spans.

The language has text, ``{{ expression }}``, ``{% for x in list %}``,
``{% if %} / {% elif %} / {% else %}`` and ``{% generation %}``, each closed by
its ``end`` tag. Expressions know strings, integers, names, ``a.b``, ``==``,
``!=``, ``+``, ``not``, ``and``, ``or``, parentheses and ``| filter``. There are
no calls, no attribute access beyond dictionary keys and no way to reach Python
objects, so a template from outside cannot do more than format text.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Any

TAGS = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.DOTALL)
WORDS = re.compile(r"""\s*(?:(?P<text>'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(?P<number>\d+)|(?P<name>[A-Za-z_]\w*)"""
                   r"""|(?P<sign>==|!=|[+|().]))""", re.DOTALL)
ESCAPES = {"n": "\n", "t": "\t"}


class TemplateError(ValueError):
    """The template does not follow the language."""


@dataclass
class Node:
    """A part of the syntax tree: its kind, a value and the parts below it."""

    kind: str
    value: Any = None
    parts: list[Node] = field(default_factory=list)


class _Expression:
    """Recursive-descent parser of one expression."""

    def __init__(self, source: str):
        self.words, at = [], 0
        source = source.rstrip()
        while at < len(source):
            found = WORDS.match(source, at)
            if not found:
                raise TemplateError(f"unexpected {source[at:at + 10]!r}")
            self.words.append((found.lastgroup, found[found.lastgroup]))
            at = found.end()

    def take(self, *wanted: str) -> str | None:
        if self.words and self.words[0][0] != "text" and self.words[0][1] in wanted:
            return self.words.pop(0)[1]
        return None

    def whole(self) -> Node:
        tree = self.either()
        if self.words:
            raise TemplateError(f"unexpected {self.words[0][1]!r}")
        return tree

    def either(self) -> Node:
        tree = self.both()
        while self.take("or"):
            tree = Node("or", parts=[tree, self.both()])
        return tree

    def both(self) -> Node:
        tree = self.negated()
        while self.take("and"):
            tree = Node("and", parts=[tree, self.negated()])
        return tree

    def negated(self) -> Node:
        return Node("not", parts=[self.negated()]) if self.take("not") else self.compared()

    def compared(self) -> Node:
        tree = self.joined()
        while sign := self.take("==", "!="):
            tree = Node(sign, parts=[tree, self.joined()])
        return tree

    def joined(self) -> Node:
        tree = self.filtered()
        while self.take("+"):
            tree = Node("+", parts=[tree, self.filtered()])
        return tree

    def filtered(self) -> Node:
        tree = self.single()
        while self.take("|"):
            tree = Node("filter", self.name(), [tree])
        return tree

    def name(self) -> str:
        if not self.words or self.words[0][0] != "name":
            raise TemplateError("a name is missing")
        return self.words.pop(0)[1]

    def single(self) -> Node:
        if self.take("("):
            tree = self.either()
            if not self.take(")"):
                raise TemplateError("a bracket is not closed")
            return tree
        if not self.words:
            raise TemplateError("an expression ends early")
        kind, word = self.words.pop(0)
        if kind == "text":
            return Node("constant", re.sub(r"\\(.)", lambda m: ESCAPES.get(m[1], m[1]), word[1:-1], flags=re.DOTALL))
        if kind == "number":
            return Node("constant", int(word))
        if kind == "sign":
            raise TemplateError(f"unexpected {word!r}")
        tree = Node("name", word)
        while self.take("."):
            tree = Node("key", self.name(), [tree])
        return tree


def parse(source: str) -> Node:
    """Read a template into a syntax tree."""
    parts = TAGS.split(source)
    at = 0

    def block(*ends: str) -> tuple[Node, str]:
        nonlocal at
        tree = Node("block")
        while at < len(parts):
            part = parts[at]
            at += 1
            if part.startswith("{{"):
                tree.parts.append(Node("print", parts=[_Expression(part[2:-2]).whole()]))
            elif part.startswith("{%"):
                tag, _, rest = part[2:-2].strip().partition(" ")
                if tag in ends:
                    return tree, part[2:-2].strip()
                if tag == "for":
                    name, given, values = rest.partition(" in ")
                    if not given or not name.strip().isidentifier():
                        raise TemplateError(f"not a loop: {rest!r}")
                    tree.parts.append(Node("for", name.strip(), [_Expression(values).whole(), block("endfor")[0]]))
                elif tag == "if":
                    tree.parts.append(condition(rest))
                elif tag == "generation":
                    tree.parts.append(Node("generation", parts=[block("endgeneration")[0]]))
                else:
                    raise TemplateError(f"unexpected tag {tag!r}")
            elif part:
                tree.parts.append(Node("print", parts=[Node("constant", part)]))
        if ends:
            raise TemplateError(f"{ends[0]!r} is missing")
        return tree, ""

    def condition(test: str) -> Node:
        then, end = block("endif", "else", "elif")
        other = Node("block")
        if end == "else":
            other = block("endif")[0]
        elif end.startswith("elif"):
            other = Node("block", parts=[condition(end[4:])])
        return Node("if", parts=[_Expression(test).whole(), then, other])

    return block()[0]


def fold(tree: Node, filters: dict[str, Callable[[Any], Any]]) -> Node:
    """Work out constant parts once: expressions, decided conditions and neighbouring texts."""
    tree = Node(tree.kind, tree.value, [fold(p, filters) for p in tree.parts])
    constant = [p.kind == "constant" for p in tree.parts]
    if tree.kind == "if" and constant[0]:
        return tree.parts[1 if tree.parts[0].value else 2]
    if tree.kind == "block":
        parts: list[Node] = []
        for p in [y for x in tree.parts for y in (x.parts if x.kind == "block" else [x])]:
            if parts and p.kind == parts[-1].kind == "print" and all(x.parts[0].kind == "constant" for x in (p, parts[-1])):
                both = _text(parts.pop().parts[0].value) + _text(p.parts[0].value)
                p = Node("print", parts=[Node("constant", both)])
            parts.append(p)
        return Node("block", parts=parts)
    if tree.kind in ("==", "!=", "+", "not", "and", "or", "filter") and all(constant):
        return Node("constant", _expression(tree, filters)({}))
    return tree


def _text(value: Any) -> str:
    return "" if value is None else str(value)


def _expression(tree: Node, filters: dict[str, Callable[[Any], Any]]) -> Callable[[dict], Any]:
    value, parts = tree.value, [_expression(p, filters) for p in tree.parts]
    a, b = (*parts, None, None)[:2]
    if tree.kind == "filter":
        if value not in filters:
            raise TemplateError(f"no filter {value!r}")
        apply = filters[value]
        return lambda names: apply(a(names))

    def key(names):
        held = a(names)
        return held.get(value) if isinstance(held, dict) else None

    return {"constant": lambda names: value, "name": lambda names: names.get(value), "key": key,
            "==": lambda names: a(names) == b(names), "!=": lambda names: a(names) != b(names),
            "+": lambda names: _text(a(names)) + _text(b(names)), "not": lambda names: not a(names),
            "and": lambda names: a(names) and b(names), "or": lambda names: a(names) or b(names)}[tree.kind]


class _Output:
    def __init__(self):
        self.parts, self.length, self.spans = [], 0, []

    def add(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


def _statement(tree: Node, filters: dict[str, Callable[[Any], Any]]) -> Callable[[dict, _Output], None]:
    if tree.kind == "print":
        if tree.parts[0].kind == "constant":
            fixed = _text(tree.parts[0].value)
            return lambda names, out: out.add(fixed)
        value = _expression(tree.parts[0], filters)
        return lambda names, out: out.add(_text(value(names)))
    if tree.kind == "block":
        steps = [_statement(p, filters) for p in tree.parts]

        def run(names, out):
            for step in steps:
                step(names, out)
        return run
    if tree.kind == "for":
        values, body, name = _expression(tree.parts[0], filters), _statement(tree.parts[1], filters), tree.value

        def loop(names, out):
            for x in values(names) or []:
                body({**names, name: x}, out)
        return loop
    if tree.kind == "if":
        test, (then, other) = _expression(tree.parts[0], filters), [_statement(p, filters) for p in tree.parts[1:]]
        return lambda names, out: (then if test(names) else other)(names, out)
    body = _statement(tree.parts[0], filters)

    def marked(names, out):
        start = out.length
        body(names, out)
        out.spans.append((start, out.length))
    return marked


def compile_template(source: str, filters: dict[str, Callable[[Any], Any]] | None = None
                     ) -> Callable[..., tuple[str, list[tuple[int, int]]]]:
    """Compile a template into a function of its names.

    The function returns the text and the spans (start, end) written inside
    ``generation`` blocks, in code points. Missing names and keys print nothing.
    """
    filters = filters or {}
    run = _statement(fold(parse(source), filters), filters)

    def render(**names):
        out = _Output()
        run(names, out)
        return "".join(out.parts), out.spans
    return render
