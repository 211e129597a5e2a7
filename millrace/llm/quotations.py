"""Convert message threads with quoted replies into dialogues for chat training.

In email and forums, a reply need not directly follow its parent message; it quotes it instead.
Quoted passages are hashed and matched to their source messages to build a reply tree. Each branch
of the tree becomes a dialogue, with the quoted text removed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.chains import trace_roots
from millrace.operators.ordered import Nearest, OrderedGroups
from millrace.operators.skew import lookup
from millrace.storage import materialize, stored

CHAT_TEMPLATE = "<|%s|>\n%s<|end|>\n"

_QUOTE_MARKS = r"\A(?:[ \t]*+>)++[ \t]?"
# A line such as "On Monday, Kim wrote:" that introduces a quote one level deeper than itself.
_ATTRIBUTION_LINE = (
    r"(?md)^(?=[^\n:]*+:)((?:[ \t]*+>)*+)"
    r"[^\n]{0,200}\b(?:wrote|writes|said|schrieb|a écrit|escribió)"
    r"[^\n:]{0,80}:[ \t]*+(?=\n(?:\1[ \t]*+\n)?\1[ \t]*+>)"
)
_SENTENCE_END = r"(?<=[.!?])\s+|(?<=[。！？])|\n[ \t]*+\n"
# Sentinel level, deeper than any real quote. Every message emits the empty passage both unquoted
# and at this level, so it falls back to the previous message when none of its real quotes match.
_NO_QUOTE = 2**31 - 1


def link_quotations(messages: DataFrame) -> DataFrame:
    """Link each message to the parent it replies to, and strip its quoted text.

    ``messages`` has the columns ``conv_id`` (the thread), ``turn`` (the posting order), ``role``
    and ``text``; others are ignored. A line's quote level is its number of leading ``>`` markers.
    Passages are normalised to lowercase letters and digits and compared both by sentence and as a
    whole, so rewrapping and trimming don't affect matching. Each passage matches the latest earlier
    message in the thread that contains it unquoted. The parent is chosen by shallowest matching
    level, then most matching text, then latest message. A message with no match is linked to the
    previous message.

    The result has those four columns, with quotes and their attribution lines removed from
    ``text``, plus ``message`` and ``parent`` (struct keys of conv_id, turn and a digest; the first
    message has a null parent) and ``quote_level`` (null unless the link came from a quote).

    Null text is treated as empty, a null ``conv_id`` is its own thread, and null turns sort first.
    Duplicate rows count once; distinct messages with the same turn are ordered by digest. Empty
    input gives empty output. ``messages`` is read once, and a long thread is never collected into
    a single task.
    """
    with stored(_extract_passages(_parse_messages(messages))) as passages:
        cleaned = passages.filter(F.col("level") == _NO_QUOTE).select(
            "message", "own.*"
        )
        combined = cleaned.unionByName(
            _compute_votes(passages), allowMissingColumns=True
        )
        merged = combined.groupBy("message").agg(
            *(F.max(c).alias(c) for c in combined.columns[1:])
        )
        link_columns = "vote.parent", f"nullif(vote.level, {_NO_QUOTE}) AS quote_level"
        message_columns = "message.conv_id", "message.turn", "role", "text", "message"
        return materialize(merged.selectExpr(*message_columns, *link_columns))


def build_dialogues(linked: DataFrame, max_turns: int = 256) -> DataFrame:
    """Build dialogues from the reply chains in the output of :func:`link_quotations`.

    A message's first reply continues its dialogue. Every other reply starts a new one, which opens
    with the parent message as context. Chains are split into rows of ``max_turns`` messages,
    numbered by ``part`` from 0, which bounds the row size without dropping messages.

    The columns are ``conv_id``, ``first_turn`` (where the chain starts), ``part`` and
    ``messages``, an array of turn, role, text and ``is_context``.
    """
    replies = linked.filter("parent IS NOT NULL")
    first_replies = replies.groupBy("parent").agg(F.min("message").alias("message"))
    reply_edges = linked.selectExpr("message", "parent AS answered")
    with stored(reply_edges.join(first_replies, "message", "left")) as chain_edges:
        branch_roots = chain_edges.filter("parent IS NULL AND answered IS NOT NULL")
        context = branch_roots.selectExpr(
            "answered AS message", "message AS root", "-1L AS depth"
        )
        chains = trace_roots(chain_edges, "message", "parent", branching=False)
        positions = materialize(chains.unionByName(context))
    entry = F.struct("turn", "role", "text", F.expr("depth < 0 AS is_context")).alias(
        "entry"
    )
    part = F.floor(F.greatest("depth", F.lit(0)) / max_turns).alias("part")
    return (
        lookup(positions, linked, "message")
        .groupBy("root", part)
        .agg(
            F.sort_array(F.collect_list(F.struct("depth", entry)))["entry"].alias(
                "messages"
            )
        )
        .selectExpr("root.conv_id", "root.turn AS first_turn", "part", "messages")
    )


def render_chat(
    messages: Column, template: str = CHAT_TEMPLATE, default_role: str = "user"
) -> Column:
    """Render a dialogue as one string, formatting each role and text with ``template``."""

    def render_message(message: Column) -> Column:
        return F.format_string(
            template, F.coalesce(message.role, F.lit(default_role)), message.text
        )

    return F.array_join(F.transform(messages, render_message), "")


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Parse into ``message``, ``role`` and ``lines`` (level and body), blanking attributions."""

    def parse_line(line: Column) -> Column:
        level = F.length(
            F.translate(F.regexp_extract(line, _QUOTE_MARKS, 0), " \t", "")
        )
        body = F.regexp_replace(line, _QUOTE_MARKS, "")
        return F.struct(level.alias("level"), body.alias("body"))

    text = F.coalesce("text", F.lit(""))
    digest = F.xxhash64(F.isnull("role"), "role", text).alias("digest")
    cleaned = F.regexp_replace(
        F.regexp_replace(text, r"\r\n?", "\n"), _ATTRIBUTION_LINE, "$1"
    )
    lines = F.transform(F.split(cleaned, "\n"), parse_line).alias("lines")
    return messages.select(
        F.struct("conv_id", "turn", digest).alias("message"), "role", lines
    )


def _text_at_level(level: Column) -> Column:
    """Return the text at one quote level. Other lines are blanked, so they delimit passages."""
    bodies = F.transform(
        "lines", lambda line: F.when(line.level == level, line.body).otherwise("")
    )
    return F.array_join(bodies, "\n")


def _extract_passages(parsed: DataFrame) -> DataFrame:
    """Explode messages into rows of ``message``, ``level``, ``passage`` (a hash) and ``chars``.

    Each message's single row at the ``_NO_QUOTE`` level also has ``own``: its role and its
    unquoted text.
    """
    text = F.regexp_replace(
        F.btrim(_text_at_level(F.lit(0)), F.lit(" \t\n")), r"\n{3,}", "\n\n"
    )
    content = F.when(F.col("level") == _NO_QUOTE, F.struct("role", text.alias("text")))
    required_levels = F.array(F.lit(0), F.lit(_NO_QUOTE))
    sentences = F.transform(
        F.split(F.lower(_text_at_level(F.col("level"))), _SENTENCE_END),
        # Most stripped characters are spaces, which can be removed without a regex.
        lambda sentence: F.regexp_replace(
            F.replace(sentence, F.lit(" ")), r"[^\p{L}\p{N}]+", ""
        ),
    )
    passages = F.array_union(
        "sentences", F.array(F.array_join("sentences", ""), F.lit(""))
    )
    return (
        parsed.withColumn(
            "level", F.explode(F.array_union("lines.level", required_levels))
        )
        .select("message", "level", content.alias("own"), sentences.alias("sentences"))
        .select("message", "level", "own", F.explode(passages).alias("said"))
        .filter(
            (F.col("said") != "") | F.array_contains(required_levels, F.col("level"))
        )
        .selectExpr(
            "message",
            "level",
            "own",
            "xxhash64(said) AS passage",
            "length(said) AS chars",
        )
    )


def _compute_votes(passages: DataFrame) -> DataFrame:
    """Return a ``vote`` per ``message``, quote level and candidate parent; the maximum wins.

    Quotes are matched to their sources by an ordered scan over each passage's occurrences, which
    avoids a pairwise join.
    """
    occurrences = passages.selectExpr(
        "message.*", "passage", "level", "level = 0 AS offered", "chars"
    )
    message_key = F.struct("conv_id", "turn", "digest")
    matched = OrderedGroups(
        occurrences, ["conv_id", "passage"], ["turn", "digest", "offered"]
    ).fold(parent=Nearest(F.when(F.col("offered"), message_key)))
    return (
        matched.filter("NOT offered AND parent IS NOT NULL")
        .groupBy(message_key.alias("message"), "level", "parent")
        .agg(F.sum("chars").alias("chars"))
        .selectExpr(
            "message", "struct(-level AS shallowness, chars, parent, level) AS vote"
        )
    )
