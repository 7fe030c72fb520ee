"""Convert dialogues with any number of speakers into training samples, one from each speaker's perspective.

In each sample the target speaker has the assistant role, other speakers are named users, and system turns are
unchanged. The loss should be computed only on the target speaker's text and end-of-turn markers.
"""

import base64
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    array_union,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    floor,
    isnull,
    least,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    row_number,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from quotemill.llm.arrays import list_array, lengths_to_offsets
from quotemill.llm.frames import store, with_expensive_column

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
SYSTEM, UNKNOWN_SPEAKER = "system", "unknown"

TURNS_PER_SAMPLE = 512
BYTES_PER_SAMPLE = 2 << 20

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern that this family of byte-level BPE vocabularies applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def rotate_perspectives(
    conversations: DataFrame,
    turns_per_sample: int = TURNS_PER_SAMPLE,
    bytes_per_sample: int = BYTES_PER_SAMPLE,
) -> DataFrame:
    """Render each dialogue once per speaker. ``role`` identifies the speaker of each ``turn`` in a ``conv_id``.

    Returns ``conv_id``, ``first_turn``, ``piece``, ``speaker``, ``n_turns``, ``text``, ``context_length`` and
    ``loss_spans``: the zero-based character offsets (``start``, exclusive ``end``) of the speaker's turns. Other input
    columns are ignored.

    Long dialogues are chunked so that no task has to hold one in full. A new chunk (``piece``, numbered from 0) starts
    every ``turns_per_sample`` turns, and chunks larger than ``bytes_per_sample`` are split further at turn boundaries.
    Each chunk is rendered for every speaker in the dialogue, including speakers with no turns in that chunk.

    Later chunks start with a prefix of ``context_length`` characters that repeats the preceding system turns and the
    last non-system turn. The prefix is excluded from the loss, ``first_turn`` and ``n_turns``; without it, a speaker's
    chunks concatenate to the full dialogue. If the system turns alone exceed a limit, only those that start within the
    limit and the most recent one are repeated.

    Duplicate rows are dropped. Null turn numbers sort last, and ties are broken deterministically by content. Null
    text is treated as empty, a null role becomes a user named ``unknown`` with no sample of its own, and null ids form
    one dialogue. Turn markers in texts or names are escaped with a space to prevent speaker spoofing.
    """
    text = coalesce("text", lit(""))
    sort_key = struct(
        isnull("turn").alias("unnumbered"), "turn", xxhash64("role", text).alias("tie")
    )
    turns = conversations.select(struct("conv_id"), sort_key, "role", text).toDF(
        "dialogue", "order", "role", "text"
    )
    is_long = (count("*") > turns_per_sample) | (F.sum(_turn_size()) > bytes_per_sample)
    long_dialogues = store(
        turns.groupBy("dialogue").agg(is_long.alias("is_long")).filter("is_long"),
        "long-dialogues",
    )

    views = _build_unsplit_views(turns.join(long_dialogues, "dialogue", "left_anti"))
    if not long_dialogues.isEmpty():
        long_turns = turns.join(long_dialogues, "dialogue", "left_semi")
        views = views.unionByName(
            _build_chunked_views(long_turns, turns_per_sample, bytes_per_sample)
        )

    rendered = with_expensive_column(
        views, "rendered", transform("turns", _render_turn)
    )
    new_turns = F.filter("turns", lambda turn: ~turn["is_context"])
    return rendered.select(
        "dialogue.conv_id",
        new_turns[0]["order"]["turn"].alias("first_turn"),
        "piece",
        "speaker",
        size(new_turns).alias("n_turns"),
        _concat_rendered_turns(col("rendered")).alias("text"),
        length(
            _concat_rendered_turns(
                F.filter("rendered", lambda turn: turn["is_context"])
            )
        ).alias("context_length"),
        _loss_spans(col("rendered")).alias("loss_spans"),
    )


def with_token_masks(
    samples: DataFrame, vocabulary: str | None = None, output: str = "tokens"
) -> DataFrame:
    """Tokenize the samples from :func:`rotate_perspectives`, adding ``input_ids`` and a per-token ``loss_mask``.

    ``vocabulary`` is the path to a tiktoken rank file, defaulting to the one in ``TOKENIZER_DIR``. It is read once and
    broadcast. The two turn markers are assigned the next available ids. Tokens never cross a loss span boundary.
    """
    path = (
        Path(vocabulary)
        if vocabulary
        else Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    special_tokens = {TURN_START: len(ranks), TURN_END: len(ranks) + 1}
    encoding = tiktoken.Encoding(
        path.stem,
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
    encoding_bc = samples.sparkSession.sparkContext.broadcast(encoding)

    @arrow_udf("input_ids array<int>, loss_mask array<boolean>")
    def tokenize(texts: pa.Array, loss_spans: pa.Array) -> pa.Array:
        ids, masks = [], []
        for text, spans in zip(map(str, texts), loss_spans.to_pylist()):
            bounds = [
                0,
                *(span[field] for span in spans for field in ("start", "end")),
                len(text),
            ]
            segments = [
                encoding_bc.value.encode_to_numpy(text[a:b], allowed_special="all")
                for a, b in zip(bounds, bounds[1:])
            ]
            ids.append(np.concatenate(segments).astype(np.int32))
            masks.append(
                np.repeat(np.arange(len(segments)) % 2 == 1, list(map(len, segments)))
            )
        offsets = lengths_to_offsets(list(map(len, ids)))
        columns = [
            list_array(np.concatenate(values), offsets) for values in (ids, masks)
        ]
        return pa.StructArray.from_arrays(columns, ["input_ids", "loss_mask"])

    return with_expensive_column(samples, output, tokenize("text", "loss_spans"))


def _build_unsplit_views(turns: DataFrame) -> DataFrame:
    """Collect each dialogue's ``turns`` into a single chunk, with one row per ``speaker``."""
    dialogues = _collect_turns(
        turns.withColumns({"piece": lit(0).cast("long"), "is_context": lit(False)})
    )
    speakers = array_remove(array_distinct(array_compact("turns.role")), SYSTEM)
    return dialogues.withColumn("speaker", explode(speakers))


def _build_chunked_views(
    turns: DataFrame, turns_per_sample: int, bytes_per_sample: int
) -> DataFrame:
    """Collect each chunk's ``turns``, including context, with one row per ``speaker`` in the full dialogue."""
    ranked_turns = _rank_turns(turns)
    chunks = _compute_chunk_bounds(ranked_turns, turns_per_sample, bytes_per_sample)

    def select_turns(is_system: bool, ranks: Column) -> DataFrame:
        chunk_ranks = chunks.withColumn("rank", explode(ranks))
        return chunk_ranks.join(
            ranked_turns.filter(col("is_system") == is_system), ["dialogue", "rank"]
        )

    # Each range starts at the last turn of the same type before the chunk. Rank 0 means there is no such turn.
    speaker_turns = select_turns(False, sequence("spoken_before", "spoken_until"))
    leading_ranks = sequence(lit(0), least("systems_before", lit(turns_per_sample)))
    system_turns = select_turns(
        True, array_union(leading_ranks, sequence("systems_before", "systems_until"))
    )
    system_turns = system_turns.filter(
        (col("rank") >= col("systems_before"))
        | (col("system_bytes") < bytes_per_sample)
    )
    is_context = (col("position") < col("start")).alias("is_context")
    chunk_turns = speaker_turns.unionByName(system_turns).select(
        "dialogue", "order", "piece", is_context
    )

    speakers = (
        ranked_turns.filter(col("role") != SYSTEM)
        .select("dialogue", col("role").alias("speaker"))
        .distinct()
    )
    return _collect_turns(
        turns.join(store(chunk_turns, "dialogue-pieces"), ["dialogue", "order"])
    ).join(speakers, "dialogue")


def _rank_turns(turns: DataFrame) -> DataFrame:
    """Return distinct turns without their text, each with a one-based ``rank`` among the system or non-system turns.

    ``position``, ``systems`` and ``system_bytes`` are running totals over the preceding turns. They are summed within
    range partitions and then across them, so a very long dialogue is distributed over tasks regardless of its numbering.
    """
    is_system = col("role").eqNullSafe(SYSTEM)
    sizes = turns.select(
        "dialogue",
        "order",
        "role",
        is_system.alias("is_system"),
        _turn_size().alias("size"),
    )
    partitioned = (
        sizes.distinct()
        .repartitionByRange("dialogue", "order")
        .withColumn("range", spark_partition_id())
    )
    # Range boundaries are sampled, so materialize the result to ensure both sums read the same partitions.
    partitioned = store(partitioned, "dialogue-ranges")
    increments = {
        "position": lit(1),
        "systems": is_system.cast("int"),
        "system_bytes": when(is_system, col("size")),
    }

    def sum_preceding(
        value: Column | str, order_col: str, *partition_cols: str
    ) -> Column:
        window = (
            Window.partitionBy("dialogue", *partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(value).over(window), lit(0))

    totals = partitioned.groupBy("dialogue", "range").agg(
        *[F.sum(value).alias(name) for name, value in increments.items()]
    )
    offsets = totals.withColumns(
        {name: sum_preceding(name, "range") for name in increments}
    )
    running_totals = {
        name: col(name) + sum_preceding(value, "order", "range")
        for name, value in increments.items()
    }
    indexed_turns = partitioned.join(offsets, ["dialogue", "range"]).withColumns(
        running_totals
    )
    rank = (
        when(is_system, col("systems")).otherwise(col("position") - col("systems")) + 1
    )
    return store(indexed_turns.withColumn("rank", rank), "dialogue-places")


def _compute_chunk_bounds(
    ranked_turns: DataFrame, turns_per_sample: int, bytes_per_sample: int
) -> DataFrame:
    """Return each chunk's ``piece`` index, ``start`` position, and cumulative turn counts by type at its start and end."""
    turn_groups = ranked_turns.withColumn(
        "stretch", floor(col("position") / turns_per_sample)
    )
    bytes_before = F.sum("size").over(
        Window.partitionBy("dialogue", "stretch").orderBy("position")
    ) - col("size")
    chunked_turns = turn_groups.withColumn(
        "part", floor(bytes_before / bytes_per_sample)
    )
    spoken_before = F.min(col("position") - col("systems"))
    systems_before = F.min("systems")
    chunks = chunked_turns.groupBy("dialogue", "stretch", "part").agg(
        F.min("position").alias("start"),
        spoken_before.alias("spoken_before"),
        (spoken_before + count_if(~col("is_system"))).alias("spoken_until"),
        systems_before.alias("systems_before"),
        (systems_before + count_if("is_system")).alias("systems_until"),
    )
    chunk_index = row_number().over(Window.partitionBy("dialogue").orderBy("start")) - 1
    return chunks.withColumn("piece", chunk_index.cast("long"))


def _collect_turns(turns: DataFrame) -> DataFrame:
    turn_struct = struct("order", "role", "text", "is_context")
    return turns.groupBy("dialogue", "piece").agg(
        sort_array(collect_set(turn_struct)).alias("turns")
    )


def _turn_size() -> Column:
    return octet_length(concat_ws(" ", lit(TURN_START), "role", "text", lit(TURN_END)))


def _render_turn(turn: Column) -> Column:
    def escape_markers(text: Column) -> Column:
        return replace(text, lit("<|im_"), lit("<| im_"))

    is_target = turn["role"].eqNullSafe(col("speaker"))
    name = escape_markers(
        regexp_replace(coalesce(turn["role"], lit(UNKNOWN_SPEAKER)), r"\s", " ")
    )
    role = (
        when(is_target, "assistant")
        .when(turn["role"] == SYSTEM, SYSTEM)
        .otherwise(concat(lit("user name="), name))
    )
    header = concat(lit(TURN_START), role, lit("\n"))
    body = concat(escape_markers(turn["text"]), lit(TURN_END))
    flags = (is_target & ~turn["is_context"]).alias("learned"), turn[
        "is_context"
    ].alias("is_context")
    return struct(header.alias("header"), body.alias("body"), *flags)


def _concat_rendered_turns(rendered: Column) -> Column:
    return array_join(
        transform(
            rendered, lambda turn: concat(turn["header"], turn["body"], lit("\n"))
        ),
        "",
    )


def _loss_spans(rendered: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + length(turn["header"])
        end = start + length(turn["body"])
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["learned"], extended_spans).otherwise(acc["spans"])
        return struct((end + 1).alias("length"), spans.alias("spans"))

    initial_value = expr(
        "struct(0 AS length, CAST(array() AS array<struct<start int, end int>>) AS spans)"
    )
    return aggregate(rendered, initial_value, accumulate_spans)["spans"]
