r"""Conversations as training text, with turn marks that no message can forge.

The grammar, where ``\n`` is a line feed::

    conversation = turn*
    turn         = "<|im_start|>" role "\n" text "<|im_end|>\n"

A text is written as it is whenever the parser gives it back unchanged. Otherwise
every ``<|`` in it gets a backslash between its two signs (and ``<\|`` one more),
which the parser takes away again. A role that would not come back is URL-encoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def render(role: Column, text: Column) -> Column:
    """One turn in the grammar above."""
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(f"{END}\n"))


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of role and text.

    Every start mark opens a turn. Its role ends at the first line feed, its text
    at the first end mark.
    """
    def turn(block: Column) -> Column:
        header = F.substring_index(block, "\n", 1)
        body = F.substring_index(F.substr(block, F.length(header) + F.lit(2)), END, 1)
        return F.struct(F.try_url_decode(header).alias("role"), unescape(body).alias("text"))
    blocks = F.split(formatted, r"<\|im_start\|>", -1)
    return F.transform(F.slice(blocks, F.lit(2), F.greatest(F.size(blocks) - 1, F.lit(0))), turn)


def _comes_back(role: Column, text: Column, source_role: Column, source_text: Column) -> Column:
    return parse(render(role, text)).eqNullSafe(
        F.array(F.struct(source_role.alias("role"), source_text.alias("text"))))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, formatted, loss_spans, intact``.

    ``turns`` has ``conv_id, turn, role, text``; rows are put in order of turn, then
    role and text. Each turn is rendered, parsed again and compared with its
    source; what differs is escaped. ``loss_spans`` are the places (code points, end
    exclusive) of the assistant's texts in ``formatted``. ``intact`` tells that parsing
    the whole conversation gives back every turn.

    A null role or text is empty, a null turn comes first, null conv_ids form one
    conversation, repeated rows are repeated turns. No rows give no conversations.
    """
    role, text = F.col("role"), F.col("text")
    rows = turns.select("conv_id", "turn", *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")))
    written = (rows
               .withColumn("safe_role", F.when(_comes_back(role, F.lit(""), role, F.lit("")), role)
                           .otherwise(F.url_encode(role)))
               .withColumn("safe_text", F.when(_comes_back(F.lit(""), text, F.lit(""), text), text)
                           .otherwise(escape(text)))
               .withColumn("piece", render(F.col("safe_role"), F.col("safe_text"))))
    order = W.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = F.sum(F.length("piece").cast("long")).over(order.rowsBetween(W.unboundedPreceding, -1))
    start = F.coalesce(before, F.lit(0)) + F.length("safe_role") + F.lit(len(START) + 1)
    placed = written.select(
        "conv_id", F.row_number().over(order).alias("place"), "piece", "role", "text",
        start.alias("start"), (start + F.length("safe_text")).alias("end"))
    whole = placed.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "piece", "role", "text", "start", "end"))).alias("turns"))
    learned = F.filter("turns", lambda t: t["role"] == LEARNED_ROLE)
    return (whole
            .withColumn("formatted", F.concat_ws("", F.transform("turns", lambda t: t["piece"])))
            .select("conv_id", "formatted",
                    F.transform(learned, lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end")))
                    .alias("loss_spans"),
                    parse(F.col("formatted")).eqNullSafe(
                        F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))))
                    .alias("intact")))


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of formatted conversations, taken from the formatted text alone.

    ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars, intact``:
    the turns by the parser, and the learned text by the loss spans.
    """
    turns = F.concat_ws("", F.transform(
        parse(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    loss = F.concat_ws("", F.transform("loss_spans", lambda s: unescape(
        F.substr("formatted", (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))))
    return (formatted
            .select("conv_id", F.size(parse(F.col("formatted"))).cast("long").alias("n_turns"),
                    F.sha2(turns.cast("binary"), 256).alias("turns_sha256"), loss.alias("loss"),
                    F.length("formatted").cast("long").alias("formatted_chars"), "intact")
            .select("conv_id", "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"),
                    F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"), "formatted_chars", "intact"))
