"""Chat template compiler: parses source into a syntax tree, folds constants and compiles to closures.

A template is text with one loop, ``{% for message in messages %} ... {% endfor %}``, and these tags:

- ``{{ expression }}`` renders a value.
- ``{% if ... %} ... {% elif ... %} ... {% else %} ... {% endif %}`` renders a branch conditionally.
- ``{% generation %} ... {% endgeneration %}`` marks the spans the model is trained on.

Expressions are a subset of Python's: literals, ``+``, ``%``, comparisons, ``in``, ``and``, ``or``, ``not``,
``a if b else c``, the functions ``escape``, ``trim``, ``upper``, ``lower`` and ``title``, the given constants
and, within the loop, ``TURN_VARIABLES``. Anything else is rejected and nothing is passed to ``eval``, so a
template cannot access arbitrary objects or define additional loops.
"""

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import Any, NamedTuple

TURN_VARIABLES = (
    "message.role",
    "message.content",
    "loop.index0",
    "loop.first",
    "loop.last",
)

_LOOP = "for message in messages"
_TAG = re.compile(r"\{\{((?:'[^']*'|\"[^\"]*\"|[^'\"])*?)\}\}|\{%(.*?)%\}", re.DOTALL)
_ESCAPED = re.compile(r"\\u\{([0-9a-f]+)\}")
_FUNCTIONS = {
    "trim": str.strip,
    "upper": str.upper,
    "lower": str.lower,
    "title": str.title,
}
_OPERATORS = {
    ast.Add: operator.add,
    ast.Mod: lambda left, right: operator.index(left) % right,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda left, right: left in right,
    ast.NotIn: lambda left, right: left not in right,
}


class TemplateError(ValueError):
    """Raised when a template is malformed or uses a construct the sandbox does not allow."""


class Node(NamedTuple):
    """Syntax tree node: ``constant``, ``variable``, ``apply``, ``choice``, ``write``, ``block`` or ``generation``."""

    kind: str
    value: Any = None
    children: tuple["Node", ...] = ()


@dataclass
class RenderBuffer:
    """Rendered text and the code point spans marked by generation tags."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, value: object) -> None:
        self.pieces.append(str(value))
        self.length += len(self.pieces[-1])


# Takes the values of ``TURN_VARIABLES`` (empty outside the loop) and the output buffer.
Closure = Callable[[Sequence, RenderBuffer], Any]


class Template(NamedTuple):
    """Compiled prefix, loop body and suffix, kept separate so any range of turns can be rendered."""

    opening: Closure
    turn: Closure
    closing: Closure


def compile_template(
    source: str, control_strings: Sequence[str] = (), **constants: str | int | bool
) -> Template:
    """Compile a template whose ``escape`` function escapes the given control strings."""
    return Template(
        *(
            _compile_node(fold(tree))
            for tree in parse(source, control_strings, constants)
        )
    )


def make_escaper(control_strings: Sequence[str]) -> Callable[[str], str]:
    r"""Return a function that escapes backslashes and the first character of each control string as ``\u{hex}``."""
    pattern = "|".join(
        f"{re.escape(string[0])}(?={re.escape(string[1:])})"
        for string in ("\\", *control_strings)
    )
    return partial(re.compile(pattern).sub, lambda match: f"\\u{{{ord(match[0]):x}}}")


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda match: chr(int(match[1], 16)), text)


def parse(
    source: str, control_strings: Sequence[str], constants: Mapping[str, Any]
) -> list[Node]:
    """Parse a template into syntax trees for its prefix, loop body and suffix."""
    parser = _Parser(
        _tokenize(source),
        _FUNCTIONS | {"escape": make_escaper(control_strings)},
        constants,
    )
    trees = []
    for parser.variables, end_pattern in (
        ((), _LOOP),
        (TURN_VARIABLES, "endfor"),
        ((), ""),
    ):
        trees.append(parser.block(end_pattern)[0])
    return trees


def fold(node: Node) -> Node:
    """Fold constant expressions, eliminate dead branches and merge adjacent text nodes."""
    if (
        node.kind == "choice"
        and (condition := fold(node.children[0])).kind == "constant"
    ):
        return fold(node.children[1 if condition.value else 2])
    children = tuple(map(fold, node.children))
    if node.kind == "apply" and all(child.kind == "constant" for child in children):
        return Node("constant", node.value(*(child.value for child in children)))
    if node.kind != "block":
        return node._replace(children=children)
    statements = []
    for child in children:
        for statement in child.children if child.kind == "block" else [child]:
            if (
                statements
                and _is_text_node(statements[-1])
                and _is_text_node(statement)
            ):
                statement = _make_text_node(
                    f"{statements.pop().children[0].value}{statement.children[0].value}"
                )
            statements.append(statement)
    return (
        statements[0]
        if len(statements) == 1
        else Node("block", children=tuple(statements))
    )


def _make_text_node(text: str) -> Node:
    return Node("write", children=(Node("constant", text),))


def _is_text_node(node: Node) -> bool:
    return node.kind == "write" and node.children[0].kind == "constant"


def _tokenize(source: str) -> Iterator[tuple[str, str]]:
    """Yield ``text``, ``expression`` and ``tag`` tokens. An empty tag marks the end of input."""
    for index, part in enumerate(_TAG.split(source)):
        kind = ("text", "expression", "tag")[index % 3]
        if part is None:
            continue
        if re.search(r"\{[{%]", part) if kind == "text" else not part.strip():
            raise TemplateError(f"a tag is empty or not closed near {part!r}")
        yield kind, part if kind == "text" else part.strip()
    yield "tag", ""


@dataclass
class _Parser:
    tokens: Iterator[tuple[str, str]]
    functions: Mapping[str, Callable]
    constants: Mapping[str, Any]
    variables: Sequence[str] = ()

    def block(self, end_pattern: str) -> tuple[Node, str]:
        """Parse statements until a tag matches ``end_pattern``, and return the block and that tag."""
        statements = []
        while True:
            kind, source = next(self.tokens)
            if kind == "text":
                statements += [_make_text_node(source)] if source else []
            elif kind == "expression":
                statements.append(Node("write", children=(self.expression(source),)))
            elif re.fullmatch(end_pattern, source, re.DOTALL):
                return Node("block", children=tuple(statements)), source
            elif source.startswith("if "):
                statements.append(self.choice(source))
            elif source == "generation":
                statements.append(
                    Node("generation", children=(self.block("endgeneration")[0],))
                )
            else:
                raise TemplateError(
                    f"expected {end_pattern or 'the end'!r}, found {source or 'the end'!r}"
                )

    def choice(self, tag: str) -> Node:
        if tag == "endif":
            return Node("block")
        if tag == "else":
            return self.block("endif")[0]
        condition = self.expression(tag.partition(" ")[2])
        then_branch, end_tag = self.block("elif .*|else|endif")
        return Node("choice", children=(condition, then_branch, self.choice(end_tag)))

    def expression(self, source: str) -> Node:
        try:
            return self.convert(ast.parse(source.strip(), mode="eval").body)
        except SyntaxError as error:
            raise TemplateError(f"cannot read {source!r}") from error

    def convert(self, tree: ast.expr) -> Node:
        def make_apply_node(function: Callable, *arguments: ast.expr) -> Node:
            return Node("apply", function, tuple(map(self.convert, arguments)))

        match tree:
            case ast.Constant(str() | int() as value):
                return Node("constant", value)
            case ast.Name(name) if name in self.constants:
                return Node("constant", self.constants[name])
            case ast.Attribute(ast.Name(namespace), name) if (
                f"{namespace}.{name}" in self.variables
            ):
                return Node("variable", self.variables.index(f"{namespace}.{name}"))
            case ast.Call(ast.Name(name), [argument], []) if name in self.functions:
                return make_apply_node(self.functions[name], argument)
            case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]) if (
                type(op) in _OPERATORS
            ):
                return make_apply_node(_OPERATORS[type(op)], left, right)
            case ast.UnaryOp(ast.Not(), operand):
                return make_apply_node(operator.not_, operand)
            case ast.Tuple(items) | ast.List(items):
                return make_apply_node(lambda *values: values, *items)
            case ast.IfExp(condition, then_branch, else_branch):
                return Node(
                    "choice",
                    children=tuple(
                        map(self.convert, (condition, then_branch, else_branch))
                    ),
                )
            case ast.BoolOp(ast.And(), values):
                return reduce(
                    lambda a, b: Node("choice", children=(a, b, _FALSE)),
                    map(self.convert, values),
                )
            case ast.BoolOp(ast.Or(), values):
                return reduce(
                    lambda a, b: Node("choice", children=(a, _TRUE, b)),
                    map(self.convert, values),
                )
        raise TemplateError(f"{ast.unparse(tree)!r} is not allowed here")


_TRUE = Node("constant", True)
_FALSE = Node("constant", False)


def _compile_node(node: Node) -> Closure:
    value = node.value
    closures = [_compile_node(child) for child in node.children]

    def render_block(turn: Sequence, out: RenderBuffer) -> None:
        for closure in closures:
            closure(turn, out)

    def render_generation(turn: Sequence, out: RenderBuffer) -> None:
        start = out.length
        prior_span_count = len(out.spans)
        render_block(turn, out)
        out.spans[prior_span_count:] = [(start, out.length)]

    return {
        "constant": lambda turn, out: value,
        "variable": lambda turn, out: turn[value],
        "apply": lambda turn, out: value(*[closure(turn, out) for closure in closures]),
        "choice": lambda turn, out: closures[1 if closures[0](turn, out) else 2](
            turn, out
        ),
        "write": lambda turn, out: out.write(closures[0](turn, out)),
        "block": render_block,
        "generation": render_generation,
    }[node.kind]
