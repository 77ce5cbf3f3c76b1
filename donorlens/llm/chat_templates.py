"""Chat formatting with compiled templates.

A template is text with ``{{ expression }}`` and the blocks ``for``, ``if``
(with ``else``) and ``generation``, which marks what a model is trained to
say.  Expressions are names, fields (``message.text``), strings in quotes,
``+``, ``==``, ``!=`` and the filter ``| escape``; nothing else can be
reached from a template.  It is parsed into a syntax tree, constants are folded
and the tree becomes Python closures.

``escape`` breaks control strings inside a text with a backslash, and
``unescape`` restores them.  Conversations are rendered as streams, so a very
long one never has to fit in memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
CONTROL = (TURN, TEXT, END, "<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
CHAT = (
    "{% for message in messages %}{{ '<|turn|>' + message.role | escape }}{{ '<|text|>' }}"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}{{ '<|end|>' }}{% endfor %}"
)
SEGMENT = 1_000_000
ESCAPED = re.compile("|".join([r"\\", *map(re.escape, CONTROL)]))
TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.DOTALL)
TOKEN = re.compile(r"""\s*(?:('[^']*'|"[^"]*")|([A-Za-z_]\w*(?:\.[A-Za-z_]\w*)?)|(==|!=|\+|\|))""")

Piece = tuple[str, bool]


def escape(text: str) -> str:
    return ESCAPED.sub(lambda m: "\\\\" if m[0] == "\\" else f"{m[0][0]}\\{m[0][1:]}", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


FILTERS = {"escape": escape}


def parse_expression(source: str):
    """``('text', value)``, ``('name', parts)``, ``(operator, left, right)`` or ``('filter', name, inner)``."""
    tokens, at = [], 0
    source = source.strip()
    while at < len(source):
        if not (match := TOKEN.match(source, at)):
            raise ValueError(f"can't read {source[at:]!r} in a template")
        text, name, sign = match.groups()
        tokens.append(("text", text[1:-1]) if text else ("name", name.split(".")) if name else ("sign", sign))
        at = match.end()

    def operand():
        if not tokens or tokens[0][0] == "sign":
            raise ValueError(f"an operand is missing in {source!r}")
        tree = tokens.pop(0)
        while tokens and tokens[0] == ("sign", "|"):
            tokens.pop(0)
            name = operand() if not tokens or tokens[0][0] != "name" else tokens.pop(0)
            if name[0] != "name" or name[1][0] not in FILTERS:
                raise ValueError(f"unknown filter in {source!r}")
            tree = ("filter", name[1][0], tree)
        return tree

    def level(signs, below):
        tree = below()
        while tokens and tokens[0][0] == "sign" and tokens[0][1] in signs:
            sign = tokens.pop(0)[1]
            tree = (sign, tree, below())
        return tree

    tree = level(("==", "!="), lambda: level(("+",), operand))
    if tokens:
        raise ValueError(f"{source!r} goes on after its end")
    return fold(tree)


def fold(tree):
    """The tree with every part that needs no conversation replaced by its value."""
    if tree[0] in ("text", "name"):
        return tree
    tree = (*tree[:-2], tree[1] if tree[0] == "filter" else fold(tree[1]), fold(tree[2]))
    if tree[0] == "filter" and tree[2][0] == "text":
        return ("text", FILTERS[tree[1]](tree[2][1]))
    if tree[0] != "filter" and tree[1][0] == tree[2][0] == "text":
        left, right = tree[1][1], tree[2][1]
        return ("text", left + right if tree[0] == "+" else "yes" if (left == right) == (tree[0] == "==") else "")
    return tree


def parse(template: str) -> list:
    """The syntax tree of a template: a list of text, output, for, if and generation nodes."""
    parts = [p for p in TAG.split(template) if p]

    def body(*ends: str):
        nodes: list = []
        while parts:
            part = parts.pop(0)
            if part.startswith("{{"):
                nodes.append(("output", parse_expression(part[2:-2])))
            elif not part.startswith("{%"):
                nodes.append(("output", ("text", part)))
            else:
                word, _, rest = part[2:-2].strip().partition(" ")
                if word in ends:
                    return nodes, word
                if word == "for" and (m := re.fullmatch(r"\s*(\w+)\s+in\s+(\w+)\s*", rest)):
                    nodes.append(("for", m[1], m[2], body("endfor")[0]))
                elif word == "if":
                    then, end = body("else", "endif")
                    nodes.append(("if", parse_expression(rest), then, body("endif")[0] if end == "else" else []))
                elif word == "generation":
                    nodes.append(("generation", body("endgeneration")[0]))
                else:
                    raise ValueError(f"unknown tag {part}")
        if ends:
            raise ValueError(f"{ends[-1]} is missing")
        return nodes, ""

    return body()[0]


def _value(tree) -> Callable[[dict], str]:
    if tree[0] == "text":
        return lambda names, text=tree[1]: text
    if tree[0] == "name":
        first, *fields = tree[1]
        return (lambda names: names[first][fields[0]]) if fields else (lambda names: names[first])
    if tree[0] == "filter":
        inner, apply = _value(tree[2]), FILTERS[tree[1]]
        return lambda names: apply(inner(names))
    left, right, sign = _value(tree[1]), _value(tree[2]), tree[0]
    if sign == "+":
        return lambda names: left(names) + right(names)
    return lambda names: "yes" if (left(names) == right(names)) == (sign == "==") else ""


def _writer(nodes: list, trained: bool = False) -> Callable[[dict], Iterator[Piece]]:
    steps: list[Callable[[dict], Iterable[Piece]]] = []
    for node in nodes:
        if node[0] == "output":
            steps.append(lambda names, value=_value(node[1]): ((value(names), trained),))
        elif node[0] == "generation":
            steps.append(_writer(node[1], True))
        elif node[0] == "if":
            steps.append(lambda names, test=_value(node[1]), a=_writer(node[2], trained), b=_writer(node[3], trained): (a if test(names) else b)(names))
        else:

            def loop(names, one=node[1], many=node[2], inner=_writer(node[3], trained)):
                for item in names[many]:
                    yield from inner({**names, one: item})

            steps.append(loop)
    return lambda names: chain.from_iterable(step(names) for step in steps)


def compile_template(template: str) -> Callable[[Iterable[dict]], Iterator[Piece]]:
    """A function from messages (role, text) to pieces of output, each with whether it is trained on."""
    write = _writer(parse(template))
    return lambda messages: write({"messages": messages})


def _ordered(df: DataFrame, key: str, *order: str) -> DataFrame:
    return df.repartition(key).sortWithinPartitions(key, *order)


def format_conversations(conversations: DataFrame, template: str = CHAT) -> DataFrame:
    """Renders each conversation, its rows ordered by turn (then role and text).

    Returns conv_id, segment, text and trained (start and end of each stretch
    under the loss mask).  A conversation is one row, or more where it is very
    long.  Null roles and texts are empty; repeated rows are repeated turns.
    """

    def run(batches):
        render = compile_template(template)
        rows = (row for b in batches for row in zip(*(b.column(c).to_pylist() for c in ("conv_id", "role", "text"))))
        for conv_id, turns in groupby(rows, key=lambda row: row[0]):
            segment, parts, size, marks = 0, [], 0, []
            for text, trained in render({"role": role, "text": said} for _, role, said in turns):
                if trained:
                    marks.append({"start": size, "end": size + len(text)})
                parts.append(text)
                size += len(text)
                if size >= SEGMENT:
                    yield _segment(conv_id, segment, parts, marks)
                    segment, parts, size, marks = segment + 1, [], 0, []
            if parts or not segment:
                yield _segment(conv_id, segment, parts, marks)

    turns = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")))
    return _ordered(turns, "conv_id", "turn", "role", "text").mapInArrow(run, "conv_id long, segment int, text string, trained array<struct<start:int,end:int>>")


def _segment(conv_id, segment, parts, marks) -> pa.RecordBatch:
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    columns = [pa.array([conv_id], pa.int64()), pa.array([segment], pa.int32()), pa.array(["".join(parts)]), pa.array([marks], kind)]
    return pa.RecordBatch.from_arrays(columns, names=["conv_id", "segment", "text", "trained"])


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Reads conversations back from text that the default template made.

    Returns conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed
    for each turn), loss_chars and loss_sha256 (of all trained text) and
    formatted_chars.
    """

    def run(batches):
        rows = (row for b in batches for row in zip(*(b.column(c).to_pylist() for c in ("conv_id", "text", "trained"))))
        for conv_id, segments in groupby(rows, key=lambda row: row[0]):
            turns, loss, n, trained_chars, chars, rest = hashlib.sha256(), hashlib.sha256(), 0, 0, 0, ""
            for _, text, marks in segments:
                chars += len(text)
                for mark in marks:
                    said = unescape(text[mark["start"] : mark["end"]])
                    trained_chars += len(said)
                    loss.update(said.encode())
                *whole, rest = (rest + text).split(END)
                for turn in whole:
                    role, _, said = turn.removeprefix(TURN).partition(TEXT)
                    turns.update(f"{unescape(role)}\n{unescape(said)}\n".encode())
                    n += 1
            values = (conv_id, n, turns.hexdigest(), trained_chars, loss.hexdigest(), chars)
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in values], names=names)

    columns = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return _ordered(formatted, "conv_id", "segment").mapInArrow(run, columns)
