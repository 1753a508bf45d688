"""Chat template compiler: applies constant folding to the syntax tree, then compiles it to Python closures."""

import operator
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

from sampleblocks.llm.template_syntax import (
    Apply,
    Assign,
    Choice,
    Constant,
    Expression,
    For,
    Generation,
    If,
    Name,
    Print,
    Statement,
    TemplateError,
    as_text,
    parse,
)

FILTERS = {
    "capitalize": lambda value: as_text(value).capitalize(),
    "default": lambda value, fallback: fallback if value is None else value,
    "length": len,
    "lower": lambda value: as_text(value).lower(),
    "replace": lambda value, old, new: as_text(value).replace(old, new),
    "trim": lambda value: as_text(value).strip(),
    "upper": lambda value: as_text(value).upper(),
}


class _RenderBuffer:
    """Accumulates rendered text and tracks the spans produced by ``generation`` blocks."""

    def __init__(self) -> None:
        self.pieces: list[str] = []
        self.spans: list[tuple[int, int]] = []
        self.length = 0

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)

    def mark_from(self, start: int) -> None:
        while self.spans and self.spans[-1][0] >= start:
            self.spans.pop()
        self.spans.append((start, self.length))


Action = Callable[[dict, _RenderBuffer], None]


class Template:
    """A compiled template. ``constants`` maps names to values known at compile time, such as special tokens.

    The template must have one top-level loop over ``messages``, and cannot use that name elsewhere. This lets a long
    conversation be rendered in chunks by different tasks without changing the result.
    """

    def __init__(
        self,
        source: str,
        constants: Mapping[str, Any] | None = None,
        filters: Mapping[str, Callable] | None = None,
    ) -> None:
        self.tree = fold_constants(
            parse(source, FILTERS | dict(filters or {})), constants or {}
        )
        loop_indices = [
            index
            for index, statement in enumerate(self.tree)
            if isinstance(statement, For)
            and isinstance(statement.items, Name)
            and statement.items.name == "messages"
        ]
        if len(loop_indices) != 1:
            raise TemplateError(
                "a template needs exactly one top-level loop over messages"
            )
        defined_names = set()
        message_loop = self.tree[loop_indices[0]]
        self._opening = _compile_block(self.tree[: loop_indices[0]], defined_names)
        self._turns = _compile_loop(message_loop.name, message_loop.body, defined_names)
        self._closing = _compile_block(self.tree[loop_indices[0] + 1 :], defined_names)

    def render(
        self, messages: Sequence[dict], start_index: int = 0, n_total: int | None = None
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render a conversation, or a chunk starting at message ``start_index``, to text and ``generation`` spans."""
        n_total = start_index + len(messages) if n_total is None else n_total
        scope, output = {}, _RenderBuffer()
        self._opening(scope, _RenderBuffer() if start_index else output)
        self._turns(scope, output, messages, start_index, n_total)
        if start_index + len(messages) == n_total:
            self._closing(scope, output)
        return "".join(output.pieces), output.spans


def fold_constants(
    statements: Sequence[Statement], constants: Mapping[str, Any]
) -> list[Statement]:
    """Evaluate constant expressions, eliminate dead branches, and merge adjacent text literals."""
    folded, text = [], ""
    for statement in _fold_statements(statements, constants):
        if isinstance(statement, Print) and isinstance(statement.value, Constant):
            text += as_text(statement.value.value)
        else:
            folded += [Print(Constant(text)), statement] if text else [statement]
            text = ""
    return [*folded, Print(Constant(text))] if text else folded


def _fold_statements(
    statements: Sequence[Statement], constants: Mapping[str, Any]
) -> Iterator[Statement]:
    for statement in statements:
        match statement:
            case Assign(name) | For(name) if name in constants:
                raise TemplateError(f"{name!r} is a constant")
            case Print(value):
                yield Print(_fold_expression(value, constants))
            case Assign(name, value):
                yield Assign(name, _fold_expression(value, constants))
            case For(name, items, body):
                yield For(
                    name,
                    _fold_expression(items, constants),
                    fold_constants(body, constants),
                )
            case Generation(body):
                yield Generation(fold_constants(body, constants))
            case If(test, then, otherwise):
                test = _fold_expression(test, constants)
                if isinstance(test, Constant):
                    yield from _fold_statements(
                        then if test.value else otherwise, constants
                    )
                else:
                    yield If(
                        test,
                        fold_constants(then, constants),
                        fold_constants(otherwise, constants),
                    )


def _fold_expression(
    expression: Expression, constants: Mapping[str, Any]
) -> Expression:
    match expression:
        case Name(name) if name in constants:
            return Constant(constants[name])
        case Apply(function, arguments):
            arguments = tuple(
                _fold_expression(argument, constants) for argument in arguments
            )
            if all(isinstance(argument, Constant) for argument in arguments):
                return Constant(function(*(argument.value for argument in arguments)))
            return Apply(function, arguments)
        case Choice(test, then, otherwise):
            test = _fold_expression(test, constants)
            if isinstance(test, Constant):
                return _fold_expression(then if test.value else otherwise, constants)
            return Choice(
                test,
                _fold_expression(then, constants),
                _fold_expression(otherwise, constants),
            )
    return expression


def _compile_expression(
    expression: Expression, defined_names: set[str]
) -> Callable[[dict], Any]:
    match expression:
        case Constant(value):
            return lambda scope: value
        case Name(name) if name in defined_names:
            return operator.methodcaller("get", name)
        case Apply(function, arguments):
            compiled_args = [
                _compile_expression(argument, defined_names) for argument in arguments
            ]
            return lambda scope: function(
                *[compiled_arg(scope) for compiled_arg in compiled_args]
            )
        case Choice():
            test, then, otherwise = (
                _compile_expression(operand, defined_names) for operand in expression
            )
            return lambda scope: then(scope) if test(scope) else otherwise(scope)
    raise TemplateError(f"{expression.name!r} is not defined here")


def _compile_statement(statement: Statement, defined_names: set[str]) -> Action:
    """Compile a statement, adding any variables it assigns to ``defined_names`` in place."""
    match statement:
        case Print(Constant(text)):
            return lambda scope, output: output.write(text)
        case Print(expression):
            evaluate = _compile_expression(expression, defined_names)
            return lambda scope, output: output.write(as_text(evaluate(scope)))
        case Assign(name, expression):
            evaluate = _compile_expression(expression, defined_names)
            defined_names.add(name)
            return lambda scope, output: scope.update({name: evaluate(scope)})
        case If():
            test = _compile_expression(statement.test, defined_names)
            then = _compile_block(statement.then, defined_names)
            otherwise = _compile_block(statement.otherwise, defined_names)
            return lambda scope, output: (then if test(scope) else otherwise)(
                scope, output
            )
        case For(name, expression, body):
            get_items = _compile_expression(expression, defined_names)
            run_loop = _compile_loop(name, body, defined_names)
            return lambda scope, output: run_loop(
                scope, output, items := get_items(scope), 0, len(items)
            )
    return _with_generation_span(_compile_block(statement.body, defined_names))


def _with_generation_span(body: Action) -> Action:
    def run(scope: dict, output: _RenderBuffer) -> None:
        start = output.length
        body(scope, output)
        output.mark_from(start)

    return run


def _compile_block(statements: Sequence[Statement], defined_names: set[str]) -> Action:
    actions = [_compile_statement(statement, defined_names) for statement in statements]

    def run(scope: dict, output: _RenderBuffer) -> None:
        for action in actions:
            action(scope, output)

    return run


def _compile_loop(
    loop_var: str, statements: Sequence[Statement], defined_names: set[str]
) -> Callable:
    """Compile a loop. Variables assigned in the body are scoped to a single iteration."""
    body = _compile_block(statements, defined_names | {loop_var, "loop"})

    def run(
        scope: dict,
        output: _RenderBuffer,
        items: Sequence,
        start_index: int,
        length: int,
    ) -> None:
        for i, item in enumerate(items, start_index):
            loop = {
                "index0": i,
                "index": i + 1,
                "first": i == 0,
                "last": i + 1 == length,
                "length": length,
            }
            body({**scope, loop_var: item, "loop": loop}, output)

    return run
