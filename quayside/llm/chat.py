"""Convert threads with quoted replies into clean conversations in reply order.

Messages have `conv_id`, `turn`, `role` and `text` columns. Lines starting with `>` are quotations,
with one nesting level per marker. Quoted passages are hashed and joined to the unquoted passages
of earlier messages in the same conversation to identify each message's parent.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    format_string,
    get,
    greatest,
    inline,
    isnull,
    lag,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from quayside.functions.columns import prevent_inlining
from quayside.llm.reply_order import with_depth_first_position
from quayside.llm.text import let, null_to_empty, sentences, tokenize
from quayside.operators.joins import spread_join
from quayside.operators.running import with_lag_and_lead
from quayside.runtime.scratch import (
    materialise,
    materialise_with_metric,
    materialise_and_clean_up,
)

CHAT_ML = "<|im_start|>%s\n%s<|im_end|>\n"

# Maximum number of conversation ids to broadcast, each as an 8-byte hash.
BROADCAST_CONVERSATIONS = 1_000_000

# Match a fenced code block as one line so that prompts such as >>> are not parsed as quotations.
_LINE = r"(?dms)^```.*?^```[^\n]*|^[^\n]*"
_QUOTE_MARKS = r"^(?:[ \t]*>)++"
# Attribution lines that email and forum software puts before a quotation, in English, German, French and Spanish.
_ATTRIBUTION = r"(?i)\b(?:wrote|writes|schrieb[^:]{0,80}|a écrit|escribió)\s*:\s*$"


def _parse_quoted_lines(text: Column) -> Column:
    """Parse each line into its quote `depth` and `body`, dropping attribution lines."""

    def parse_line(line: Column) -> Column:
        depth = regexp_count(regexp_extract(line, _QUOTE_MARKS, 0), lit(">"))
        return struct(
            depth.alias("depth"), regexp_replace(line, _QUOTE_MARKS, "").alias("body")
        )

    def drop_attributions(lines: Column) -> Column:
        def is_attribution(line: Column, i: Column) -> Column:
            precedes_quote = (
                greatest(get(lines, i + 1)["depth"], get(lines, i + 2)["depth"], lit(0))
                > line["depth"]
            )
            return precedes_quote & line["body"].rlike(_ATTRIBUTION)

        return F.filter(lines, lambda line, i: ~is_attribution(line, i))

    return let(
        transform(regexp_extract_all(text, lit(_LINE), 0), parse_line),
        drop_attributions,
    )


def _strip_quotations(text: Column) -> Column:
    """Remove quotations and collapse leftover blank lines. Text without quotations is returned unchanged."""

    def drop_quoted_lines(lines: Column) -> Column:
        unquoted = concat_ws(
            "\n", F.filter(lines, lambda line: line["depth"] == 0)["body"]
        )
        cleaned = btrim(
            regexp_replace(unquoted, r"\n(?:[ \t\r]*+\n){2,}+", "\n\n"), lit("\r\n")
        )
        return when(array_max(lines["depth"]) > 0, cleaned).otherwise(text)

    return when(
        text.contains(">"), let(_parse_quoted_lines(text), drop_quoted_lines)
    ).otherwise(text)


def _hash_passages(messages: DataFrame, min_words: int) -> DataFrame:
    """Hash the sentences and lines at each quote depth. Sentences survive re-wrapping; lines need no punctuation."""
    parsed = messages.select(
        "message", prevent_inlining(_parse_quoted_lines(col("text"))).alias("lines")
    )
    by_depth = parsed.withColumn("depth", explode(array_distinct("lines.depth")))

    def get_body_at_depth(line: Column) -> Column:
        return when(
            (line["depth"] == col("depth")) & line["body"].rlike(r"\S"), line["body"]
        ).otherwise("\n")

    def hash_tokens(tokens: Column) -> Column:
        return struct(xxhash64(tokens).alias("passage"), size(tokens).alias("words"))

    def split_passages(bodies: Column) -> Column:
        return concat(sentences(concat_ws(" ", bodies)), bodies)

    digests = transform(
        let(transform("lines", get_body_at_depth), split_passages),
        lambda passage: let(tokenize(passage), hash_tokens),
    )
    hashed = by_depth.select(
        "message", "message.conv_id", "depth", inline(array_distinct(digests))
    )
    return hashed.filter(col("words") >= min_words)


def _split_by_candidate_ids(
    messages: DataFrame, candidate_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split messages by `conv_id` into possible matches and definite non-matches, without shuffling them.

    If `candidate_ids` is too large to broadcast, every message is treated as a possible match.
    """
    hashes = candidate_ids.select(xxhash64("conv_id").alias("listed")).distinct()
    hashes, n_hashes = materialise_with_metric(hashes, "conversations", count("*"))
    if n_hashes > BROADCAST_CONVERSATIONS:
        return messages, messages.limit(0)
    hashes = broadcast(hashes)
    join_condition = xxhash64("message.conv_id") == col("listed")
    return messages.join(hashes, join_condition, "left_semi"), messages.join(
        hashes, join_condition, "left_anti"
    )


def _quotation_links(
    messages: DataFrame, quotations: DataFrame, min_words: int
) -> DataFrame:
    """Link each quoting `message` to one `origin`, ranked by lowest quote depth, then most words, then recency."""
    candidates, _ = _split_by_candidate_ids(messages, quotations)
    unquoted = _hash_passages(candidates, min_words).filter("depth = 0")
    origins = unquoted.groupBy("conv_id", "passage").agg(
        F.min("message").alias("origin")
    )
    matches = spread_join(quotations, origins, ["conv_id", "passage"]).filter(
        "origin < message"
    )
    word_counts = matches.groupBy("message", "origin", "depth").agg(
        F.sum("words").alias("words")
    )
    return word_counts.groupBy("message").agg(
        F.max(struct(-col("depth"), "words", "origin"))["origin"].alias("origin")
    )


def _resolve_reply_parents(
    messages: DataFrame, quotations: DataFrame, min_words: int
) -> DataFrame:
    """Return the chronological index (`place`) and `parent` index of each distinct `message`. No text is shuffled."""
    order_by = ["turn", "tie"]
    ordered = with_lag_and_lead(
        messages.select("message", "message.*").distinct(), ["conv_id"], order_by
    )
    positions = materialise(
        ordered.selectExpr("message", "conv_id", "position AS place", "previous"),
        "places",
    )
    links, n_links = materialise_with_metric(
        _quotation_links(messages, quotations, min_words), "links", count("*")
    )
    origins = positions.selectExpr("message AS origin", "place AS quoted_place")
    has_origin = col("origin").isNotNull()
    return positions.join(
        spread_join(links, origins, ["origin"], rows_per_key=n_links), "message", "left"
    ).select(
        "message",
        "conv_id",
        "place",
        coalesce("quoted_place", col("place") - 1).alias("parent"),
        when(has_origin, col("origin.turn"))
        .otherwise(col("previous.turn"))
        .alias("reply_to"),
        has_origin.alias("by_quotation"),
    )


def _build_threads(
    messages: DataFrame, long_conv_ids: DataFrame, min_words: int
) -> DataFrame:
    """Compute reply links and `position` for conversations that contain quotations or are too long for one task."""
    quotations = _hash_passages(
        messages.filter(col("text").contains(">")), min_words
    ).filter("depth > 0")
    quotations = materialise(quotations.distinct(), "quotations")
    candidates, _ = _split_by_candidate_ids(
        messages, quotations.select("conv_id").union(long_conv_ids)
    )
    return with_depth_first_position(
        _resolve_reply_parents(candidates, quotations, min_words)
    )


def _fill_sequential_replies(messages: DataFrame) -> DataFrame:
    """Treat each message in an unthreaded conversation as a reply to the previous one."""
    window = Window.partitionBy("conv_id", "part").orderBy("message")
    is_threaded = col("position").isNotNull()
    defaults = {
        "position": row_number().over(window),
        "reply_to": lag("message.turn").over(window),
        "by_quotation": lit(False),
    }
    return messages.withColumns(
        {
            name: when(is_threaded, col(name)).otherwise(value)
            for name, value in defaults.items()
        }
    )


def _partition_by_conversation_part(
    messages: DataFrame, threads: DataFrame, long_conv_ids: DataFrame, part_size: int
) -> DataFrame:
    """Combine each message with its thread position, if any, and partition by `conv_id` and `part`.

    A short conversation is a single part, so its text is shuffled once. Only long conversations are first
    deduplicated and joined to their part numbers, which spreads them across tasks one part at a time.
    """
    threads = threads.withColumn("part", floor((col("position") - 1) / part_size))
    long_convs, short_convs = _split_by_candidate_ids(messages, long_conv_ids)
    long_parts = long_convs.dropDuplicates(["message"]).join(
        threads.select("message", "part"), "message"
    )
    texts = long_parts.unionByName(short_convs.withColumn("part", lit(0))).withColumn(
        "conv_id", col("message.conv_id")
    )
    # Union and aggregate to reuse the partitioning by part; a join would shuffle again by message.
    combined = texts.unionByName(threads, allowMissingColumns=True).repartition(
        "conv_id", "part"
    )
    fields = ("position", "role", "text", "reply_to", "by_quotation")
    return combined.groupBy("conv_id", "part", "message").agg(
        *(F.max(name).alias(name) for name in fields)
    )


def thread_messages(
    messages: DataFrame, min_words: int = 3, part_size: int = 1000
) -> DataFrame:
    """Return one row per message with `conv_id`, `turn`, `role`, quote-stripped `text` and its thread position.

    `reply_to` is the parent turn: the quoted message if there is one (`by_quotation`), otherwise the previous one.
    A quoted passage needs at least `min_words` words and is attributed to the first message that has it unquoted.
    `position` is the 1-based depth-first order in the reply tree, with siblings ordered oldest first.
    `part` starts at 0 and increments every `part_size` positions.

    Rows are deduplicated and extra columns are ignored. Null text is treated as empty, null `conv_id`s
    form one conversation, null turns sort first, and ties on turn are broken by a hash of role and
    text. Empty input returns no rows. A conversation does not need to fit in a single task.
    """
    text = null_to_empty("text")
    message_key = struct(
        "conv_id", "turn", xxhash64(isnull("role"), "role", text).alias("tie")
    )
    keyed = messages.select(message_key.alias("message"), "role", text.alias("text"))
    conv_sizes = messages.groupBy("conv_id").count()
    long_conv_ids = materialise(
        conv_sizes.filter(col("count") > part_size).select("conv_id"),
        "long-conversations",
    )
    threads = materialise_and_clean_up(
        messages.sparkSession,
        "threads",
        lambda: _build_threads(keyed, long_conv_ids, min_words),
    )
    stripped = keyed.withColumn("text", _strip_quotations(col("text")))
    threaded = _fill_sequential_replies(
        _partition_by_conversation_part(stripped, threads, long_conv_ids, part_size)
    )
    return threaded.select(
        "conv_id",
        "part",
        "position",
        "message.turn",
        "role",
        "text",
        "reply_to",
        "by_quotation",
    )


def format_conversations(threaded: DataFrame, template: str = CHAT_ML) -> DataFrame:
    """Render the output of `thread_messages` as training text, applying `template` to each role and text.

    Returns one row per conversation `part`. The `turns` and `reply_to` arrays follow the rendered
    message order. A null role is rendered as "unknown".
    """
    rendered = format_string(template, coalesce("role", lit("unknown")), "text").alias(
        "rendered"
    )
    parts = threaded.groupBy("conv_id", "part").agg(
        count("*").alias("n_messages"),
        count_if("by_quotation").alias("n_quotation_links"),
        sort_array(
            collect_list(struct("position", "turn", "reply_to", rendered))
        ).alias("messages"),
    )
    columns = {"turns": col("messages.turn"), "reply_to": col("messages.reply_to")}
    return parts.withColumns(
        {**columns, "text": concat_ws("", "messages.rendered")}
    ).drop("messages")
