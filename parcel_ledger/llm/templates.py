"""A small sandboxed language for chat templates, compiled to Python closures.

A template is text with ``{{ expression }}``, ``{# comment #}`` and these statements in ``{% %}``:

- ``for name in messages`` and ``endfor``
- ``if``, ``elif``, ``else`` and ``endif``
- ``generation`` and ``endgeneration``, which mark the text a model is trained to generate
- ``set name = expression``

A ``-`` inside a delimiter strips the whitespace on that side.

Expressions use a subset of Python syntax: literals, names, lookups with ``.`` or ``[]``, addition
and subtraction, comparisons, boolean operators, conditionals and calls to functions passed to the
compiler. Lookups read items, never attributes, and nothing is passed to ``eval``, so a template can
only access its own data. A message has ``role`` and ``content``. Inside the loop, ``loop`` provides
``index`` (zero-based), ``first`` and ``last``.

A template has exactly one loop, at the top level, and carries no state between turns. A
conversation of any length can therefore be rendered in chunks by separate tasks.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from parcel_ledger.errors import LedgerError

Scope = dict[str, Any]
Messages = Sequence[Mapping[str, str]]
# Takes a chunk of messages, its start index and the conversation's total message count. Returns
# the rendered text and the spans marked as generated.
RenderFn = Callable[[Messages, int, int], tuple[str, list[tuple[int, int]]]]

_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.USub: operator.neg,
    ast.Not: operator.not_,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, items: item in items,
    ast.NotIn: lambda item, items: item not in items,
}


class TemplateError(LedgerError):
    """Raised when a template is malformed or uses an unsupported construct."""


@dataclass(frozen=True)
class Constant:
    value: Any


@dataclass(frozen=True)
class Variable:
    name: str


@dataclass(frozen=True)
class Apply:
    function: Callable
    arguments: Sequence[Expression]


@dataclass(frozen=True)
class Choice:
    test: Expression
    then: Expression
    otherwise: Expression


@dataclass(frozen=True)
class Emit:
    value: Expression


@dataclass(frozen=True)
class Assign:
    name: str
    value: Expression


@dataclass(frozen=True)
class Branch:
    test: Expression
    then: Sequence[Statement]
    otherwise: Sequence[Statement]


@dataclass(frozen=True)
class Generation:
    body: Sequence[Statement]


@dataclass(frozen=True)
class Loop:
    name: str
    body: Sequence[Statement]


Expression = Constant | Variable | Apply | Choice
Statement = Emit | Assign | Branch | Generation | Loop


def _tokens(source: str) -> Iterator[tuple[str, str]]:
    """Yield (kind, content) tokens, where kind is a statement keyword, ``text`` or ``print``."""
    strip_next = False
    for index, part in enumerate(
        re.split(r"(?s)(\{\{.*?\}\}|\{%.*?%\}|\{#.*?#\})", source)
    ):
        if index % 2 == 0:
            text = part.lstrip() if strip_next else part
            if re.search(r"\{[{%#]", text):
                raise TemplateError(f"A tag is not closed in {text!r}")
            continue
        tag_body = part[2:-2]
        yield "text", text.rstrip() if tag_body.startswith("-") else text
        strip_next = tag_body.endswith("-")
        tag_body = tag_body.removeprefix("-").removesuffix("-").strip()
        if part.startswith("{{"):
            yield "print", tag_body
        elif part.startswith("{%"):
            keyword, _, content = tag_body.partition(" ")
            yield keyword, content.strip()
    yield "text", text


class _Parser:
    def __init__(self, source: str, functions: Mapping[str, Callable]) -> None:
        self._tokens = _tokens(source)
        self._functions = functions

    def block(self, *end_tags: str) -> tuple[list[Statement], str, str]:
        """Parse up to an end tag and return the statements, the tag's keyword and its content."""
        body = []
        for keyword, content in self._tokens:
            if keyword in end_tags:
                return body, keyword, content
            body.append(self._statement(keyword, content, is_top=not end_tags))
        if end_tags:
            raise TemplateError(f"The template ends before {end_tags[-1]}")
        return body, "", ""

    def _statement(self, keyword: str, content: str, is_top: bool) -> Statement:
        if keyword in ("text", "print"):
            return Emit(
                Constant(content) if keyword == "text" else self._expression(content)
            )
        if keyword == "if":
            return self._branch(content)
        if keyword == "generation":
            return Generation(self.block("endgeneration")[0])
        if keyword == "set" and (match := re.fullmatch(r"(?s)(\w+)\s*=(.+)", content)):
            return Assign(match[1], self._expression(match[2]))
        if (
            keyword == "for"
            and is_top
            and (match := re.fullmatch(r"(\w+) in messages", content))
        ):
            return Loop(match[1], self.block("endfor")[0])
        raise TemplateError(f"This statement is not allowed here: {keyword} {content}")

    def _branch(self, test: str) -> Branch:
        then, end_tag, content = self.block("elif", "else", "endif")
        if end_tag == "elif":
            return Branch(self._expression(test), then, [self._branch(content)])
        otherwise = self.block("endif")[0] if end_tag == "else" else []
        return Branch(self._expression(test), then, otherwise)

    def _expression(self, source: str) -> Expression:
        try:
            return self._convert(ast.parse(source.strip(), mode="eval").body)
        except SyntaxError as error:
            raise TemplateError(f"This is no expression: {source}") from error

    def _apply(self, function: Callable, *arguments: ast.expr) -> Apply:
        return Apply(function, [self._convert(argument) for argument in arguments])

    def _convert(self, node: ast.expr) -> Expression:
        match node:
            case ast.Constant(value):
                return Constant(value)
            case ast.Name(name):
                return Variable(name)
            case ast.Attribute(container, name):
                return self._apply(operator.getitem, container, ast.Constant(name))
            case ast.Subscript(container, key):
                return self._apply(operator.getitem, container, key)
            case ast.Tuple(items) | ast.List(items):
                return self._apply(lambda *values: values, *items)
            case ast.UnaryOp(op, operand) if type(op) in _OPERATORS:
                return self._apply(_OPERATORS[type(op)], operand)
            case ast.BinOp(lhs, op, rhs) | ast.Compare(lhs, [op], [rhs]) if (
                type(op) in _OPERATORS
            ):
                return self._apply(_OPERATORS[type(op)], lhs, rhs)
            case ast.Call(ast.Name(name), arguments, []) if name in self._functions:
                return self._apply(self._functions[name], *arguments)
            case ast.IfExp(test, then, otherwise):
                return Choice(*map(self._convert, (test, then, otherwise)))
            case ast.BoolOp(op, [head, *tail]):
                first = self._convert(head)
                rest = self._convert(ast.BoolOp(op, tail) if tail[1:] else tail[0])
                return Choice(
                    first, *((rest, first) if type(op) is ast.And else (first, rest))
                )
        raise TemplateError(f"This expression is not allowed: {ast.unparse(node)}")


def parse(source: str, functions: Mapping[str, Callable]) -> list[Statement]:
    """Parse a template into a syntax tree. It may call ``functions``, which must be pure."""
    return _Parser(source, functions).block()[0]


def _fold_expression(
    node: Expression, bindings: Mapping[str, Expression]
) -> Expression:
    match node:
        case Variable(name) if name not in bindings:
            raise TemplateError(f"The name {name} is not defined")
        case Variable(name):
            return bindings[name]
        case Apply(function, arguments):
            arguments = [_fold_expression(argument, bindings) for argument in arguments]
            if not all(isinstance(argument, Constant) for argument in arguments):
                return Apply(function, arguments)
            try:
                return Constant(function(*(argument.value for argument in arguments)))
            except (TypeError, LookupError) as error:
                raise TemplateError(f"An expression has no value: {error}") from error
        case Choice(test, then, otherwise):
            test = _fold_expression(test, bindings)
            if isinstance(test, Constant):
                return _fold_expression(then if test.value else otherwise, bindings)
            return Choice(
                test,
                _fold_expression(then, bindings),
                _fold_expression(otherwise, bindings),
            )
    return node


def _fold_statement(
    node: Statement, bindings: dict[str, Expression]
) -> list[Statement]:
    match node:
        case Emit(value):
            return [Emit(_fold_expression(value, bindings))]
        case Assign(name, value):
            bindings[name] = _fold_expression(value, bindings)
            return []
        case Branch(test, then, otherwise):
            test = _fold_expression(test, bindings)
            if isinstance(test, Constant):
                return fold(then if test.value else otherwise, bindings)
            return [Branch(test, fold(then, bindings), fold(otherwise, bindings))]
        case Generation(body):
            return [Generation(fold(body, bindings))]
        case Loop(name, body):
            loop_bindings = {name: Variable("message"), "loop": Variable("loop")}
            return [Loop("message", fold(body, bindings | loop_bindings))]


def fold(
    body: Iterable[Statement], bindings: Mapping[str, Expression]
) -> list[Statement]:
    """Constant-fold everything that does not depend on a message and merge adjacent literals.

    Variables assigned with ``set`` are scoped to the rest of their block and are inlined here.
    """
    bindings, folded = dict(bindings), []
    for statement in body:
        for node in _fold_statement(statement, bindings):
            match folded[-1:], node:
                case _, Emit(Constant("")):
                    pass
                case [Emit(Constant(previous))], Emit(Constant(current)):
                    folded[-1] = Emit(Constant(f"{previous}{current}"))
                case _:
                    folded.append(node)
    return folded


@dataclass
class _Output:
    texts: list[str] = field(default_factory=list)
    length: int = 0
    generated: list[tuple[int, int]] = field(default_factory=list)

    def write(self, value: Any) -> None:
        self.texts.append(text := str(value))
        self.length += len(text)


def _compile_expression(node: Expression) -> Callable[[Scope], Any]:
    match node:
        case Constant(value):
            return lambda scope: value
        case Variable(name):
            return operator.itemgetter(name)
        case Apply(function, arguments):
            compiled_args = [_compile_expression(argument) for argument in arguments]
            return lambda scope: function(*[value(scope) for value in compiled_args])
        case Choice():
            test, then, otherwise = map(
                _compile_expression, (node.test, node.then, node.otherwise)
            )
            return lambda scope: (then if test(scope) else otherwise)(scope)


def _compile_statement(
    node: Statement | Sequence[Statement],
) -> Callable[[Scope, _Output], None]:
    match node:
        case Emit():
            evaluate = _compile_expression(node.value)
            return lambda scope, output: output.write(evaluate(scope))
        case Branch():
            test = _compile_expression(node.test)
            then = _compile_statement(node.then)
            otherwise = _compile_statement(node.otherwise)
            return lambda scope, output: (then if test(scope) else otherwise)(
                scope, output
            )
        case Generation():
            render_body = _compile_statement(node.body)

            def render_generation(scope: Scope, output: _Output) -> None:
                start = output.length
                num_prior_spans = len(output.generated)
                render_body(scope, output)
                output.generated[num_prior_spans:] = [(start, output.length)]

            return render_generation
    steps = [_compile_statement(statement) for statement in node]

    def render_block(scope: Scope, output: _Output) -> None:
        for step in steps:
            step(scope, output)

    return render_block


def compile_template(
    source: str, constants: Mapping[str, Any], functions: Mapping[str, Callable]
) -> RenderFn:
    """Parse, constant-fold and compile a template limited to the given constants and functions."""
    bindings = {name: Constant(value) for name, value in constants.items()}
    tree = fold(parse(source, functions), bindings)
    loop_positions = [pos for pos, node in enumerate(tree) if isinstance(node, Loop)]
    if len(loop_positions) != 1:
        raise TemplateError("A template needs exactly one loop over messages")
    (pos,) = loop_positions
    render_prefix, render_turn, render_suffix = map(
        _compile_statement, (tree[:pos], tree[pos].body, tree[pos + 1 :])
    )

    def render(
        messages: Messages, start_index: int, total_messages: int
    ) -> tuple[str, list[tuple[int, int]]]:
        output = _Output()
        if start_index == 0:
            render_prefix({}, output)
        for index, message in enumerate(messages, start_index):
            loop = {
                "index": index,
                "first": index == 0,
                "last": index == total_messages - 1,
            }
            render_turn({"message": message, "loop": loop}, output)
        if start_index + len(messages) == total_messages:
            render_suffix({}, output)
        return "".join(output.texts), output.generated

    return render
