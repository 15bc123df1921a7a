"""Convert email or forum threads with quoted replies into chat conversations with the quotes removed.

Lines starting with ``>`` are quotes, nested one level per marker. Each line and sentence is hashed after normalizing
case, whitespace and punctuation, so a quote still matches after being trimmed or rewrapped. Reply links are inferred
by joining each quoted passage to the latest earlier message in the thread that contains it as unquoted text.

Messages are parsed map-side, so quoted text is never shuffled and linking only shuffles hashes and numbers. No step
collects a whole thread: windows are partitioned by page, and small summaries carry state between pages.
"""

from __future__ import annotations

import re
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itemrank.llm.frames import numbered, per_text
from itemrank.operators.joins import lookup_join
from itemrank.runtime import materialize, partitions, release, repartition_for_compute

PAGE_MESSAGES = 256
CHATML = "<|im_start|>%s\n%s<|im_end|>\n"
UNKNOWN_ROLE = "unknown"

_QUOTE_MARKS = re.compile(r"(?:[ \t]*>)*")
_ATTRIBUTION = re.compile(r"\b(?:wrote|writes|schrieb|a écrit|escribió) ?:\s*$")
_SENTENCE_END = re.compile(r"\.(?=\s)|!(?=\s)|\?(?=\s)|。|！|？|\n(?=[^\S\n]*\n)")
_NON_ASCII_PUNCTUATION = re.compile(r"[^\x00-\x7f\w]")
_ASCII_PUNCTUATION = bytes(
    code for code in range(128) if not re.match(r"[\w\n\0]", chr(code))
)
_PASSAGE = pa.struct({"passage": pa.int64(), "level": pa.int32(), "length": pa.int32()})
_PARSED = pa.struct(
    {"text": pa.string(), "quote_depth": pa.int32(), "passages": pa.list_(_PASSAGE)}
)


def link_replies(
    messages: DataFrame,
    unquoted_follow: bool = True,
    page_messages: int = PAGE_MESSAGES,
) -> DataFrame:
    """Assign each ``(conv_id, turn, role, text)`` message to a branch, i.e. a linear chain of replies.

    Returns the input columns, with quotes and their "... wrote:" attribution lines removed from the text, plus:

    * ``number``: zero-based index in the thread, ordered by turn (nulls last), role and text hash.
    * ``quote_depth``: maximum quote nesting level.
    * ``reply_to``: number of the message quoted at the shallowest level, with ties broken by quoted length and then
      recency. If no quote matches, this is the previous message, or null when ``unquoted_follow`` is false.
    * ``by_quote``: whether ``reply_to`` was inferred from a quote.
    * ``branch`` and ``position``: number of the branch's first message, and zero-based index within the branch.
      The first reply to a message continues its branch; later replies start new branches.

    Rows are deduplicated, null text is treated as empty, null roles become ``UNKNOWN_ROLE``, and null thread ids form
    a single thread. Texts are never truncated, and empty input produces empty output.
    """
    parsed = materialize(_parse_messages(messages))
    message_numbers = _number_messages(parsed)
    quote_sources = _find_quoted_messages(
        message_numbers, parsed.select("row", "passages"), page_messages
    )
    previous_number = F.when(
        F.lit(unquoted_follow) & (F.col("number") > 0), F.col("number") - 1
    )
    reply_columns = {
        "reply_to": F.coalesce("author", previous_number),
        "by_quote": F.col("author").isNotNull(),
    }
    links = materialize(
        message_numbers.join(quote_sources, ["thread", "number"], "left")
        .withColumns(reply_columns)
        .drop("author")
    )
    branches = _assign_branches(links, page_messages)
    release(message_numbers, links)
    columns = [
        "turn",
        "role",
        "text",
        "number",
        "quote_depth",
        "reply_to",
        "by_quote",
        "branch",
        "position",
    ]
    return (
        parsed.drop("thread").join(branches, "row").select("thread.conv_id", *columns)
    )


def format_conversations(
    linked_messages: DataFrame, template: str = CHATML, part_messages: int = 128
) -> DataFrame:
    """Format each branch from ``link_replies`` as training text, split into parts of ``part_messages`` messages.

    Returns ``(conv_id, branch, part, reply_to, n_messages, n_linked_by_quote, turns, text)``. ``reply_to`` is the
    parent of the part's first message. ``template`` is formatted with each message's role and text.
    """
    formatted = F.format_string(template, "role", "text").alias("text")
    part = F.floor(F.col("position") / part_messages).alias("part")
    aggregated = linked_messages.groupBy("conv_id", "branch", part).agg(
        F.sort_array(
            F.collect_list(F.struct("position", "turn", "reply_to", formatted))
        ).alias("messages"),
        F.count("*").alias("n_messages"),
        F.count_if("by_quote").alias("n_linked_by_quote"),
    )
    return aggregated.select(
        "conv_id",
        "branch",
        "part",
        F.col("messages")[0]["reply_to"].alias("reply_to"),
        "n_messages",
        "n_linked_by_quote",
        F.col("messages.turn").alias("turns"),
        F.array_join("messages.text", "").alias("text"),
    )


def parse_message(text: str) -> tuple[str, int, list[tuple[int, int, int]]]:
    """Return the unquoted text, maximum quote depth and ``(hash, level, length)`` per passage (level 0 is unquoted)."""
    lines = []
    for line in text.split("\n"):
        quote_prefix = _QUOTE_MARKS.match(line).group()
        lines.append((quote_prefix.count(">"), line[len(quote_prefix) :]))
    blocks = [
        (level, "\n".join(line for _, line in block))
        for level, block in groupby(lines, key=lambda pair: pair[0])
    ]
    depth = max(level for level, _ in blocks)
    unquoted_blocks, passages = [], set()
    for (level, block), (next_level, _) in zip(blocks, [*blocks[1:], (0, "")]):
        body, _, last_line = block.rstrip().rpartition("\n")
        if next_level > level and _ATTRIBUTION.search(last_line):
            block = body
        if not level and block.strip():
            unquoted_blocks.append(block.strip("\r\n"))
        passages.update(
            (xxhash.xxh3_64_intdigest(passage) - 2**63, level, len(passage))
            for passage in _extract_normalized_passages(block)
        )
    return "\n".join(unquoted_blocks) if depth else text, depth, sorted(passages)


def _extract_normalized_passages(text: str) -> set[bytes]:
    """Return case-folded lines and sentences without whitespace or punctuation. NUL is the sentence delimiter."""
    delimited = _SENTENCE_END.sub("\0", text.casefold().replace("\0", "-"))
    normalized = (
        (
            delimited
            if delimited.isascii()
            else _NON_ASCII_PUNCTUATION.sub("", delimited)
        )
        .encode()
        .translate(None, _ASCII_PUNCTUATION)
    )
    return {
        *normalized.replace(b"\0", b"").split(b"\n"),
        *normalized.replace(b"\n", b"").split(b"\0"),
    } - {b""}


def _page_number(page_messages: int) -> Column:
    return F.floor(F.col("number") / page_messages)


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each message and add a unique row id. The thread id is wrapped in a struct to make joins null-safe."""
    normalized = messages.select(
        F.struct("conv_id").alias("thread"),
        F.col("turn").cast("long"),
        F.coalesce(F.col("role").cast("string"), F.lit(UNKNOWN_ROLE)).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    parsed = normalized.withColumn(
        "parsed", per_text(lambda texts: list(map(parse_message, texts)), _PARSED)
    )
    row_id = F.monotonically_increasing_id().alias("row")
    text_hash = F.xxhash64("text").alias("text_hash")
    return parsed.select(row_id, "thread", "turn", "role", text_hash, "parsed.*")


def _number_messages(parsed: DataFrame) -> DataFrame:
    """Deduplicate messages and number them within each thread, returning ``(row, thread, number)``.

    Range partitioning splits long threads evenly, even when their turns are null, tied or sparse.
    """
    sort_keys = [F.asc_nulls_last("turn"), "role", "text_hash"]
    deduplicated = parsed.groupBy("thread", "turn", "role", "text_hash").agg(
        F.min("row").alias("row")
    )
    partitioned = deduplicated.repartitionByRange(
        partitions(parsed.sparkSession), "thread", *sort_keys
    )
    with_partition_id = materialize(
        partitioned.withColumn("range", F.spark_partition_id())
    )
    message_numbers = materialize(
        numbered(with_partition_id, "thread", "range", sort_keys, "number").select(
            "row", "thread", "number"
        )
    )
    release(with_partition_id)
    return message_numbers


def _carry_forward_passages(long_threads: DataFrame) -> DataFrame:
    """For each passage on a page, emit its latest source message from earlier pages as a row on the current page."""
    passages = long_threads.select("thread", "page", "number", F.inline("passages"))
    latest_per_page = passages.groupBy("thread", "passage", "page").agg(
        F.max(_source_message_number()).alias("last")
    )
    earlier_pages = (
        Window.partitionBy("thread", "passage")
        .orderBy("page")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    source_passages = F.array(
        F.struct("passage", F.lit(0).alias("level"), F.lit(0).alias("length"))
    ).alias("passages")
    carried_forward = latest_per_page.select(
        "thread",
        "page",
        F.max("last").over(earlier_pages).alias("number"),
        source_passages,
    )
    return carried_forward.dropna(subset="number")


def _source_message_number() -> Column:
    return F.when(F.col("level") == 0, F.col("number"))


def _find_quoted_messages(
    message_numbers: DataFrame, passages: DataFrame, page_messages: int
) -> DataFrame:
    """As-of join quotes to their source messages and return the best match as ``(thread, number, author)``."""
    paged = message_numbers.withColumn("page", _page_number(page_messages))
    long_thread_ids = message_numbers.filter(F.col("number") == page_messages).select(
        "thread"
    )
    all_threads, long_threads = (
        df.join(passages, "row").drop("row")
        for df in (paged, paged.join(long_thread_ids, "thread", "left_semi"))
    )
    pages = repartition_for_compute(
        all_threads.unionByName(_carry_forward_passages(long_threads)), "thread", "page"
    )
    passage_window = Window.partitionBy("thread", "page", "passage").orderBy("number")
    exploded = pages.select("thread", "page", "number", F.inline("passages"))
    with_source = exploded.withColumn(
        "author",
        F.max(_source_message_number()).over(
            passage_window.rangeBetween(Window.unboundedPreceding, -1)
        ),
    )
    quotes = with_source.filter((F.col("level") > 0) & F.col("author").isNotNull())
    quoted_lengths = quotes.groupBy("thread", "page", "number", "level", "author").agg(
        F.sum("length").alias("length")
    )
    best_source = F.max(F.struct(-F.col("level"), "length", "author"))["author"]
    return (
        quoted_lengths.groupBy("thread", "page", "number")
        .agg(best_source.alias("author"))
        .drop("page")
    )


def _assign_branches(links: DataFrame, page_messages: int) -> DataFrame:
    """Add ``branch`` and ``position`` columns to the reply links.

    Consecutive messages on a page that each reply to the previous one form a segment (the ``piece`` column), so only
    the first message of each segment has to be resolved to its branch root.
    """
    first_replies = links.groupBy("thread", "reply_to").agg(
        F.min("number").alias("first_reply")
    )
    is_first_reply = F.col("first_reply") == F.col("number")
    is_segment_start = ~F.coalesce(
        is_first_reply & (F.col("reply_to") == F.col("number") - 1), F.lit(False)
    )
    page_window = Window.partitionBy("thread", _page_number(page_messages)).orderBy(
        "number"
    )
    segment_id = F.coalesce(
        F.max(F.when(is_segment_start, F.col("number"))).over(page_window),
        F.min("number").over(page_window),
    )
    joined = lookup_join(links, first_replies, ["thread", "reply_to"], "left")
    segmented = materialize(
        joined.select(
            *links.columns, is_first_reply.alias("continues"), segment_id.alias("piece")
        )
    )

    segment_offset = F.col("number") - F.col("piece")
    segment_heads = segmented.filter(
        (segment_offset == 0) & F.col("continues")
    ).selectExpr("thread", "piece", "reply_to AS number")
    parents = segmented.select(
        "thread",
        "number",
        F.col("piece").alias("branch"),
        (segment_offset + 1).alias("offset"),
    )
    roots = _resolve_branch_roots(
        segment_heads.join(parents, ["thread", "number"]).drop("number")
    )
    with_roots = segmented.join(roots, ["thread", "piece"], "left")
    position = F.coalesce("offset", F.lit(0)) + segment_offset
    return with_roots.select(
        *links.columns,
        F.coalesce("branch", "piece").alias("branch"),
        position.alias("position"),
    )


def _resolve_branch_roots(pointers: DataFrame) -> DataFrame:
    """Resolve each ``(thread, piece, branch, offset)`` pointer to its branch root using pointer jumping."""
    current = materialize(pointers)
    while True:
        next_hops = current.toDF("thread", "branch", "next_branch", "next_offset")
        if current.join(next_hops, ["thread", "branch"], "left_semi").isEmpty():
            return current
        updated = current.join(next_hops, ["thread", "branch"], "left").select(
            "thread",
            "piece",
            F.coalesce("next_branch", "branch").alias("branch"),
            (F.col("offset") + F.coalesce("next_offset", F.lit(0))).alias("offset"),
        )
        previous, current = current, materialize(updated)
        release(previous)
