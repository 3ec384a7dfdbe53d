"""Preference pairs: a shared prompt and two completions to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"


def render_header(role: str) -> Column:
    """The line that opens a turn; a null role is rendered as an empty one."""
    return F.concat(F.lit("<|"), F.coalesce(role, F.lit("")), F.lit("|>\n"))


def render_turn(role: str, text: str) -> Column:
    """A turn as chat text; a null text is rendered as an empty one."""
    return F.concat(render_header(role), F.coalesce(text, F.lit("")), F.lit("\n"))


def preference_segments(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Each pair of conversations as one prompt and two completions, a row for each turn.

    ``chosen`` and ``rejected`` hold turns with ``conv_id``, ``turn``, ``role`` and
    ``text``; the same ``conv_id`` in both makes a pair.  The longest run of equal
    turns from the start is the prompt and appears once.  Returned are
    ``conv_id``, ``part`` (``prompt``, ``chosen`` or ``rejected``), ``turn``, the
    rendered ``text``, ``trained``: true for the turns to learn from, which
    are the assistant's in the completions, and ``header_chars``: the length of the
    role's header at the start of ``text``, which is masked in these turns too.

    Turns stay rows, so no conversation has to fit in one task; the prompt and
    either completion, sorted by ``turn``, read in order.  Two nulls are equal.  A repeated
    (``conv_id``, ``turn``) counts once, with its greatest role and text.  Rows with
    a null ``conv_id`` or ``turn`` have no place in a pair and are left out, as are
    conversations on one side only and pairs that do not differ.
    """

    def turns(table: DataFrame, side: str) -> DataFrame:
        # By turn as well, in case the table comes with each conversation in one partition.
        table = table.where("conv_id is not null and turn is not null").repartition("conv_id", "turn")
        said = F.max(F.struct("role", "text")).alias(side)
        return table.groupBy("conv_id", "turn").agg(said)

    both = turns(chosen, "chosen").join(turns(rejected, "rejected"), ["conv_id", "turn"], "full")
    differs = ~F.col("chosen").eqNullSafe(F.col("rejected"))
    pairs = both.groupBy("conv_id").agg(
        F.min(F.when(differs, F.col("turn"))).alias("fork"),
        F.count("chosen").alias("n_chosen"),
        F.count("rejected").alias("n_rejected"),
    )
    pairs = pairs.where("fork is not null and n_chosen > 0 and n_rejected > 0").select("conv_id", "fork")
    prompt = F.col("turn") < F.col("fork")
    part = lambda name, said: F.struct(F.lit(name).alias("part"), F.col(said).alias("said"))
    parts = F.when(prompt, F.array(part("prompt", "chosen"))).otherwise(
        F.array(part("chosen", "chosen"), part("rejected", "rejected"))
    )
    rows = both.join(pairs, "conv_id").select("conv_id", "turn", F.inline(parts))
    rows = rows.where("said is not null")
    trained = (F.col("part") != "prompt") & F.col("said.role").eqNullSafe(F.lit(TRAINED_ROLE))
    return rows.select(
        "conv_id",
        "part",
        "turn",
        render_turn("said.role", "said.text").alias("text"),
        trained.alias("trained"),
        F.length(render_header("said.role")).alias("header_chars"),
    )


def preference_records(segments: DataFrame) -> DataFrame:
    """One row for each pair, for conversations that fit in one: ``prompt``, ``chosen``, ``rejected``.

    Each is an array of ``turn``, ``text``, ``trained`` and ``header_chars`` in order.
    """
    turn = F.struct("turn", "text", "trained", "header_chars")
    return segments.groupBy("conv_id").agg(
        *(
            F.array_sort(F.collect_list(F.when(F.col("part") == part, turn))).alias(part)
            for part in ("prompt", "chosen", "rejected")
        )
    )
