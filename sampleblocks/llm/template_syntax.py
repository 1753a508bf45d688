"""Parser for the chat template language, a small, sandboxed Jinja-like language.

``{{ expression }}`` outputs a value, and ``{# ... #}`` is a comment. Statements use ``{% ... %}``: ``for``, ``if`` with
``elif`` and ``else``, ``set`` and ``generation``. A ``-`` just inside a tag delimiter strips whitespace on that side.

Expressions support literals, variables, field access, indexing, arithmetic, comparisons, boolean logic and filters.
Only the supplied filters can be called, and field access is always a mapping key lookup, so a template cannot access
Python object attributes.
"""

import ast
import operator
import re
from collections import deque
from collections.abc import Callable, Mapping
from typing import Any, NamedTuple


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an operation that the sandbox does not support."""


class Constant(NamedTuple):
    value: Any


class Name(NamedTuple):
    name: str


class Apply(NamedTuple):
    function: Callable
    arguments: tuple


class Choice(NamedTuple):
    test: "Expression"
    then: "Expression"
    otherwise: "Expression"


class Print(NamedTuple):
    value: "Expression"


class Assign(NamedTuple):
    name: str
    value: "Expression"


class If(NamedTuple):
    test: "Expression"
    then: list
    otherwise: list


class For(NamedTuple):
    name: str
    items: "Expression"
    body: list


class Generation(NamedTuple):
    body: list


Expression = Constant | Name | Apply | Choice
Statement = Print | Assign | If | For | Generation


def as_text(value: Any) -> str:
    """Convert a value to output text, rendering ``None`` as an empty string."""
    return "" if value is None else str(value)


def _get_member(container: Any, key: Any) -> Any:
    if isinstance(container, dict):
        return container.get(key)
    if isinstance(container, list | tuple | str) and isinstance(key, int):
        return container[key] if -len(container) <= key < len(container) else None
    raise TemplateError(f"a {type(container).__name__} has no member {key!r}")


def _modulo(dividend: Any, divisor: Any) -> int:
    return operator.index(dividend) % operator.index(divisor)


# Binary operators, from lowest to highest precedence.
_OPERATORS = (
    {
        "==": operator.eq,
        "!=": operator.ne,
        "<": operator.lt,
        "<=": operator.le,
        ">": operator.gt,
        ">=": operator.ge,
        "in": lambda item, items: item in items,
        "not in": lambda item, items: item not in items,
    },
    {
        "+": operator.add,
        "-": operator.sub,
        "~": lambda left, right: as_text(left) + as_text(right),
    },
    {"%": _modulo},
)
_LITERALS = {"true": True, "false": False, "none": None}
_STRING_PATTERN = r"""'(?:\\.|[^'\\\n])*'|"(?:\\.|[^"\\\n])*\""""
_TAG_RE = re.compile(
    rf"""(\{{#.*?#}}|\{{\{{(?:{_STRING_PATTERN}|[^'"])*?}}}}|\{{%(?:{_STRING_PATTERN}|[^'"])*?%}})""",
    re.DOTALL,
)
_TOKEN_RE = re.compile(rf"{_STRING_PATTERN}|not in\b|\w+|[=!<>]=|\S")


class _TagParser:
    """Recursive descent expression parser for the tokens of a single tag."""

    def __init__(self, source: str, filters: Mapping[str, Callable]) -> None:
        self._source = source
        self._filters = filters
        self._tokens = deque(_TOKEN_RE.findall(source))

    def error(self, message: str) -> TemplateError:
        return TemplateError(f"{message} in {self._source.strip()!r}")

    def accept(self, *tokens: str) -> str | None:
        return (
            self._tokens.popleft()
            if self._tokens and self._tokens[0] in tokens
            else None
        )

    def expect(self, token: str) -> None:
        if not self.accept(token):
            raise self.error(f"expected {token!r}")

    def name(self) -> str:
        if not self._tokens or not self._tokens[0].isidentifier():
            raise self.error("expected a name")
        return self._tokens.popleft()

    def finish(self) -> None:
        if self._tokens:
            raise self.error(f"unexpected {self._tokens[0]!r}")

    def last_expression(self) -> Expression:
        value = self._expression()
        self.finish()
        return value

    def _expression(self) -> Expression:
        value = self._either()
        if self.accept("if"):
            return Choice(
                self._either(),
                value,
                self._expression() if self.accept("else") else Constant(None),
            )
        return value

    def _either(self) -> Expression:
        left = self._both()
        return Choice(left, left, self._either()) if self.accept("or") else left

    def _both(self) -> Expression:
        left = self._negation()
        return Choice(left, self._both(), left) if self.accept("and") else left

    def _negation(self) -> Expression:
        return (
            Apply(operator.not_, (self._negation(),))
            if self.accept("not")
            else self._binary(0)
        )

    def _binary(self, precedence: int) -> Expression:
        if precedence == len(_OPERATORS):
            return (
                Apply(operator.neg, (self._postfix(),))
                if self.accept("-")
                else self._postfix()
            )
        value = self._binary(precedence + 1)
        while symbol := self.accept(*_OPERATORS[precedence]):
            value = Apply(
                _OPERATORS[precedence][symbol], (value, self._binary(precedence + 1))
            )
        return value

    def _postfix(self) -> Expression:
        value = self._atom()
        while symbol := self.accept(".", "[", "|"):
            if symbol == ".":
                value = Apply(_get_member, (value, Constant(self.name())))
            elif symbol == "[":
                value = Apply(_get_member, (value, self._enclosed("]")))
            elif (name := self.name()) in self._filters:
                value = Apply(
                    self._filters[name],
                    (value, *(self._listed(")") if self.accept("(") else ())),
                )
            else:
                raise self.error(f"unknown filter {name!r}")
        return value

    def _atom(self) -> Expression:
        if self.accept("("):
            return self._enclosed(")")
        if self.accept("["):
            return Apply(lambda *items: items, self._listed("]"))
        if self._tokens and re.fullmatch(
            f"{_STRING_PATTERN}|0|[1-9][0-9]*", self._tokens[0]
        ):
            return Constant(ast.literal_eval(self._tokens.popleft()))
        name = self.name()
        return Constant(_LITERALS[name]) if name in _LITERALS else Name(name)

    def _enclosed(self, end_token: str) -> Expression:
        value = self._expression()
        self.expect(end_token)
        return value

    def _listed(self, end_token: str) -> tuple:
        values = []
        while not self.accept(end_token):
            if values:
                self.expect(",")
            values.append(self._expression())
        return tuple(values)


def parse(source: str, filters: Mapping[str, Callable]) -> list[Statement]:
    """Parse a template into a syntax tree."""
    parts = ["", *_TAG_RE.split(source), ""]
    items = deque()
    for previous_tag, text, tag in zip(parts[::2], parts[1::2], parts[2::2]):
        if unclosed_tag := re.search(r"\{[{%#]", text):
            raise TemplateError(
                f"unclosed tag at {text[unclosed_tag.start() :][:40]!r}"
            )
        text = text.lstrip() if previous_tag[-3:-2] == "-" else text
        items.append(Print(Constant(text.rstrip() if tag[2:3] == "-" else text)))
        tag_parser = _TagParser(tag[2:-2].removeprefix("-").removesuffix("-"), filters)
        if tag.startswith("{{"):
            items.append(Print(tag_parser.last_expression()))
        elif tag.startswith("{%"):
            items.append(tag_parser)
    return _parse_block(items)


def _parse_block(items: deque, *end_tokens: str) -> list[Statement]:
    """Parse statements until one of ``end_tokens`` is reached, or to the end of the input if none are given."""
    body = []
    while items:
        tag = items.popleft()
        if not isinstance(tag, _TagParser):
            body.append(tag)
        elif end_token := tag.accept(*end_tokens):
            items.appendleft((end_token, tag))
            return body
        else:
            body.append(_parse_statement(tag, items))
    if end_tokens:
        raise TemplateError(f"missing {end_tokens[-1]}")
    return body


def _parse_closed_block(items: deque, end_token: str) -> list[Statement]:
    body = _parse_block(items, end_token)
    items.popleft()[1].finish()
    return body


def _parse_statement(tag: _TagParser, items: deque) -> Statement:
    match tag.name():
        case "if":
            return _parse_if(tag, items)
        case "for":
            name = tag.name()
            tag.expect("in")
            return For(
                name, tag.last_expression(), _parse_closed_block(items, "endfor")
            )
        case "set":
            name = tag.name()
            tag.expect("=")
            return Assign(name, tag.last_expression())
        case "generation":
            tag.finish()
            return Generation(_parse_closed_block(items, "endgeneration"))
    raise tag.error("unexpected statement")


def _parse_if(tag: _TagParser, items: deque) -> If:
    test = tag.last_expression()
    then = _parse_block(items, "elif", "else", "endif")
    end_token, tag = items.popleft()
    if end_token == "elif":
        return If(test, then, [_parse_if(tag, items)])
    tag.finish()
    return If(
        test, then, _parse_closed_block(items, "endif") if end_token == "else" else []
    )
