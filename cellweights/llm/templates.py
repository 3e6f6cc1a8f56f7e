"""Compile chat templates to Python closures.

A template is text with ``{{ value }}`` and the blocks ``{% for x in y %}``, ``{% if c %}`` /
``{% elif c %}`` / ``{% else %}`` and ``{% generation %}``, each closed by ``{% end... %}``.  Text inside a
generation block is what a model should learn to write.

Expressions are a closed subset of Python's: names, constants, fields (``message.role``),
comparisons, ``and``, ``or``, ``not``, ``a if c else b``, ``+`` and filters (``text | escape``).  Nothing else
parses, so a template reaches only the values and filters it is given.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterable, Iterator

Piece = tuple[str, bool]
Value = Callable[[dict], object]
COMPARE = {ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.In: lambda a, b: a in b, ast.NotIn: lambda a, b: a not in b}
TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)


class Constant:
    """A value known when the template is compiled."""

    def __init__(self, value: object):
        self.value = value

    def __call__(self, names: dict) -> object:
        return self.value


def _apply(function: Callable, *parts: Value) -> Value:
    """``function`` of ``parts``, computed at once if all of them are constant."""
    if all(isinstance(p, Constant) for p in parts):
        return Constant(function(*[p.value for p in parts]))
    return lambda names: function(*[p(names) for p in parts])


def _expression(node: ast.AST, filters: dict[str, Callable]) -> Value:
    build = lambda x: _expression(x, filters)
    match node:
        case ast.Expression(body=body):
            return build(body)
        case ast.Constant(value=value):
            return Constant(value)
        case ast.Name(id=name):
            return lambda names: names[name]
        case ast.Attribute(value=value, attr=field):
            return _apply(lambda record: record[field], build(value))
        case ast.BinOp(left=left, op=ast.BitOr(), right=ast.Name(id=name)) if name in filters:
            return _apply(filters[name], build(left))
        case ast.BinOp(left=left, op=ast.Add(), right=right):
            return _apply(operator.add, build(left), build(right))
        case ast.Compare(left=left, ops=[op], comparators=[right]) if type(op) in COMPARE:
            return _apply(COMPARE[type(op)], build(left), build(right))
        case ast.UnaryOp(op=ast.Not(), operand=operand):
            return _apply(operator.not_, build(operand))
        case ast.BoolOp(op=ast.And(), values=values):
            return _apply(lambda *found: all(found), *map(build, values))
        case ast.BoolOp(op=ast.Or(), values=values):
            return _apply(lambda *found: any(found), *map(build, values))
        case ast.IfExp(test=test, body=body, orelse=orelse):
            return _choice(build(test), build(body), build(orelse))
    raise ValueError(f"not allowed in a template: {ast.unparse(node)}")


def _choice(test: Value, yes: Value, no: Value) -> Value:
    if isinstance(test, Constant):
        return yes if test.value else no
    return lambda names: yes(names) if test(names) else no(names)


Render = Callable[[dict], Iterator[Piece]]


class Template:
    """A compiled template; :meth:`render` yields pieces of text and whether each is generated.

    The value looped over may be any iterable.  It is read once and one item at a time, so a
    conversation of any length is rendered in bounded memory.
    """

    def __init__(self, source: str, filters: dict[str, Callable] | None = None):
        self._filters = filters or {}
        self._parts = self._tokens(source)
        self._at = 0
        self._body = self._block(())

    def render(self, **names: object) -> Iterator[Piece]:
        return self._body(names)

    @staticmethod
    def _tokens(source: str) -> list[tuple[str, str]]:
        found, end = [], 0
        for tag in TAG.finditer(source):
            found += [("text", source[end : tag.start()]), ("value", tag[1]) if tag[1] is not None else ("tag", tag[2].strip())]
            end = tag.end()
        return [*found, ("text", source[end:])]

    def _value(self, source: str) -> Value:
        return _expression(ast.parse(source.strip(), mode="eval"), self._filters)

    def _block(self, ends: tuple[str, ...]) -> Render:
        """Everything up to a tag that starts with one of ``ends``, which stays the current part."""
        nodes: list[Render | str] = []

        def add(node: Render | str) -> None:
            if isinstance(node, str) and nodes and isinstance(nodes[-1], str):
                nodes[-1] += node
            elif node:
                nodes.append(node)

        while self._at < len(self._parts):
            kind, what = self._parts[self._at]
            word = what.split(" ")[0]
            if kind == "tag" and word in ends:
                break
            self._at += 1
            if kind == "text":
                add(what)
            elif kind == "value":
                value = self._value(what)
                add(str(value.value) if isinstance(value, Constant) else _written(value))
            elif word == "generation":
                add(_generated(self._block(("endgeneration",))))
                self._close()
            elif word == "for":
                name, _, over = what.removeprefix("for ").partition(" in ")
                add(_loop(name.strip(), self._value(over), self._block(("endfor",))))
                self._close()
            elif word == "if":
                add(self._branches(what))
            else:
                raise ValueError(f"unexpected tag: {what}")
        else:
            if ends:
                raise ValueError(f"missing {ends[-1]}")
        return _sequence(nodes)

    def _close(self) -> None:
        self._at += 1

    def _branches(self, tag: str) -> Render:
        test = self._value(tag.partition(" ")[2])
        yes = self._block(("elif", "else", "endif"))
        following = self._parts[self._at][1]
        self._close()
        if following.startswith("elif"):
            return _branch(test, yes, self._branches(following))
        no = self._block(("endif",)) if following == "else" else _sequence([])
        if following == "else":
            self._close()
        return _branch(test, yes, no)


def _written(value: Value) -> Render:
    return lambda names: iter([(str(value(names)), False)])


def _sequence(nodes: list[Render | str]) -> Render:
    fixed = [(lambda names, piece=(node, False): iter([piece])) if isinstance(node, str) else node for node in nodes]

    def render(names: dict) -> Iterator[Piece]:
        for node in fixed:
            yield from node(names)

    return render


def _generated(body: Render) -> Render:
    return lambda names: ((text, True) for text, _ in body(names))


def _branch(test: Value, yes: Render, no: Render) -> Render:
    if isinstance(test, Constant):
        return yes if test.value else no
    return lambda names: yes(names) if test(names) else no(names)


def _loop(name: str, over: Value, body: Render) -> Render:
    def render(names: dict) -> Iterator[Piece]:
        items: Iterable = over(names)
        for item in items:
            yield from body({**names, name: item})

    return render
