"""Formatting conversations as training texts with a mask of the assistant's words."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlab.llm.templates import compile_template
from flowlab.session import ship_package

# "### role: text </turn>" for each turn; only what the assistant says is to be learned.
TURNS = """{% for turn in turns %}### {{ turn.role | escape }}: {% if turn.role == 'assistant' %}{% generation %}\
{{ turn.text | escape }}{% endgeneration %}{% else %}{{ turn.text | escape }}{% endif %}</turn>
{% endfor %}"""
# What separates roles, texts and turns, and the sign that marks them as ordinary text.
CONTROL = re.compile(r"\\|###|:|</turn>")
READ_TURN = re.compile(r"### ((?:[^\\:]++|\\.)*+): ((?:[^\\<]++|\\.|<(?!/turn>))*+)</turn>\n", re.DOTALL)


def escape(text: str | None) -> str:
    """Put a backslash before every control string in a text."""
    return CONTROL.sub(lambda m: "\\" + m[0], text or "")


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    turns, at = [], 0
    while at < len(formatted):
        found = READ_TURN.match(formatted, at)
        if not found:
            raise ValueError(f"no turn at {at}")
        turns.append((unescape(found[1]), unescape(found[2])))
        at = found.end()
    return turns


def format_conversations(turns: DataFrame, template: str = TURNS, conversation_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Format each conversation with a template.

    Returns one row per conversation: ``conversation_col``, ``formatted`` and
    ``loss_spans``, the spans (``start``, ``end``, in code points) to be learned.
    Turns follow ``turn_col``, those without a number first; equal numbers are
    ordered by role and text, and repeated rows are repeated turns. Null roles
    and texts count as empty. Rows without a conversation form one of their
    own. Other columns are not read; an empty table gives no conversations.

    A conversation is one training text, so its turns meet in one task; only
    whole conversations, never groups of them, are held at once.
    """
    ship_package(turns.sparkSession)

    @F.pandas_udf("formatted string, loss_spans array<struct<start: long, end: long>>")
    def render(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        write = compile_template(template, {"escape": escape})
        rows = [write(turns=[{"role": r, "text": t} for r, t in zip(*both)]) for both in zip(roles, texts)]
        return pd.DataFrame(rows, columns=["formatted", "loss_spans"])

    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))]
    whole = turns.groupBy(F.col(conversation_col).alias("id")).agg(
        F.array_sort(F.collect_list(F.struct(F.col(turn_col).alias("turn"), *text))).alias("turns"))
    return whole.select(F.col("id").alias(conversation_col), render("turns.role", "turns.text").alias("made")).select(
        conversation_col, "made.*")
