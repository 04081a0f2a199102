"""Chat formatting by a finite-state machine over roles.

A template states, as data, what stands around each turn, which roles may follow which,
and whose text counts for the loss. Each turn becomes segments of text with a loss flag.
The state before a turn is the role of the turn before it, so the machine runs as a window
over each conversation. Control strings inside texts are escaped, which ``read_back``
undoes: whatever a text holds, it can't be taken for the template's own marks.
"""

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Marks around a turn, allowed successions of roles, and the roles whose text is learned.

    ``follows`` maps a role to the roles that may come right before it; the empty text
    stands for the start. ``may_end`` has the roles that may end a conversation. Every mark
    starts with ``<|``; texts have an underscore put after each ``<`` that stands before
    underscores (or none) and a bar, so that ``<|`` never occurs in them.
    """

    open: str = "<|im_start|>"
    after_role: str = "\n"
    close: str = "<|im_end|>\n"
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "system": ("",), "user": ("", "system", "assistant"), "assistant": ("user",)})
    may_end: tuple[str, ...] = ("assistant",)
    learned: tuple[str, ...] = ("assistant",)


CHATML = Template()


def escape(text: Column) -> Column:
    """Put one more underscore between ``<`` and ``|``."""
    return F.regexp_replace(text, r"<(_*)\|", r"<_$1|")


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"<_(_*)\|", r"<\1|", text)


def format_turns(turns: DataFrame, template: Template = CHATML, conv_col: str = "conv_id",
                 turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row for each turn: (conv, position, role, segments, in_order).

    ``segments`` is an array of (text, loss); joined over a conversation's rows by position
    they are the formatted text. ``in_order`` says whether the machine allows the turn
    where it stands. Turns sort by number, then role and text, nulls first; repeated rows
    are turns of their own. Null texts and roles are empty; a role outside the template is
    never in order.
    """
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"),
                        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    order = Window.partitionBy("conv").orderBy("turn", "role", "text")
    before = F.coalesce(F.lag("role").over(order), F.lit(""))
    last = F.lead("role").over(order).isNull()
    allowed = F.lit(False)
    for role, earlier in template.follows.items():
        allowed |= (F.col("role") == role) & F.col("before").isin(*earlier)
    allowed &= ~F.col("last") | F.col("role").isin(*template.may_end)
    # A line break ends the role, so one inside a role is escaped as well.
    role = F.regexp_replace(F.regexp_replace(escape(F.col("role")), r"\\", r"\\\\"), "\n", r"\\n")

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    return (rows.select("*", F.row_number().over(order).alias("position"), before.alias("before"),
                        last.alias("last"))
            .select("conv", "position", "role", F.array(
                segment(F.concat(F.lit(template.open), role, F.lit(template.after_role)), F.lit(False)),
                segment(escape(F.col("text")), F.col("role").isin(*template.learned)),
                segment(F.lit(template.close), F.lit(False))).alias("segments"),
                allowed.alias("in_order")))


class _Summary:
    """Digests of one conversation, taken up turn by turn."""

    def __init__(self, conv):
        self.conv, self.turns, self.loss_chars, self.chars, self.valid = conv, 0, 0, 0, True
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, learned: list[str], in_order: bool, template: Template) -> None:
        head, body = formatted.removeprefix(template.open).split(template.after_role, 1)
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(head))
        text = unescape(body.removesuffix(template.close))
        self.all.update(f"{role}\n{text}\n".encode("utf-8", "replace"))
        for part in map(unescape, learned):
            self.loss.update(part.encode("utf-8", "replace"))
            self.loss_chars += len(part)
        self.turns += 1
        self.chars += len(formatted)
        self.valid &= in_order

    def row(self) -> tuple:
        return (self.conv, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(),
                self.chars, self.valid)


def read_back(formatted: DataFrame, template: Template = CHATML) -> DataFrame:
    """Read conversations back from their formatted turns, one row of digests for each.

    ``turns_sha256`` is of role, line break, text, line break for every turn; ``loss_sha256``
    of all text that the loss flags cover. A conversation streams through its task turn by
    turn, so its length doesn't matter. ``valid`` is true if every turn is in order.
    """
    schema = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
              "loss_sha256 string, formatted_chars long, valid boolean")
    names = [f.split()[0] for f in schema.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        for batch in batches:
            done = []
            for conv, text, learned, in_order in batch.itertuples(index=False):
                conv = None if pd.isna(conv) else int(conv)
                if current is None or current.conv != conv:
                    done += [current.row()] if current else []
                    current = _Summary(conv)
                current.add(text, list(learned), in_order, template)
            yield pd.DataFrame(done, columns=names).astype({"conv_id": "Int64"})
        if current:
            yield pd.DataFrame([current.row()], columns=names).astype({"conv_id": "Int64"})

    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: s["text"])
    return (formatted.select("conv", "position", F.concat_ws("", F.transform(
        "segments", lambda s: s["text"])).alias("formatted"), learned.alias("learned"), "in_order")
            .repartition("conv").sortWithinPartitions("conv", "position")
            .select("conv", "formatted", "learned", "in_order").mapInPandas(read, schema))
