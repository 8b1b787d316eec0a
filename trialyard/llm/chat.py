"""Format conversations for training, with a loss mask, and parse the formatted output.

Each turn is rendered and round-trip checked against its source on the map side, before any shuffle. Only concatenating
the rendered turns requires a conversation's rows to be co-located. They are streamed in parts of bounded size, and a
skewed conversation, with more than one task's share of all rows, is split into buckets of consecutive turns.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from trialyard.llm.chat_template import ASSISTANT, parse, render_turn, unescape
from trialyard.llm.tasks import SLICE_BYTES, Batches, map_batches
from trialyard.operators.sizing import ensure_parallelism
from trialyard.operators.skew import find_hot_keys_if_large, is_hot

# A conversation rolls over to a new row once the current part reaches this many code points.
PART_CHARS = 1 << 20

# Each bucket (the ``stretch`` column) covers 1,024 turn numbers. Null turn numbers go in a final bucket.
_TURN_BUCKET_SQL = f"coalesce(shiftright(turn, 10), {2**63 - 1}L)"

_LONG, _STRING = pa.int64(), pa.string()
_SPAN_TYPE = pa.struct({"start": _LONG, "end": _LONG})
_TURN_FIELDS = {
    "conv_id": _LONG,
    "stretch": _LONG,
    "turn": _LONG,
    "role": _STRING,
    "text": _STRING,
    "loss": _SPAN_TYPE,
}
_PART_KEY_FIELDS = {
    "conv_id": _LONG,
    "stretch": _LONG,
    "part": _LONG,
    "is_whole": pa.bool_(),
}
_PART_FIELDS = _PART_KEY_FIELDS | {"text": _STRING, "loss_spans": pa.list_(_SPAN_TYPE)}
_SUMMARY_FIELDS = {
    "n_turns": _LONG,
    "turns": _STRING,
    "loss_chars": _LONG,
    "loss": _STRING,
    "formatted_chars": _LONG,
}


def format_conversations(turns: DataFrame, part_chars: int = PART_CHARS) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` using ``chat_template``.

    Returns each ``conv_id`` with its ``text`` and ``loss_spans``, the ``[start, end)`` code point ranges of assistant
    text. A conversation is one row with ``is_whole`` set unless it is very long, in which case it is split at turn
    boundaries into several rows, ordered by ``stretch`` and ``part``.

    A null text or role is treated as empty, and rows with a null ``conv_id`` form one conversation. Null turn numbers
    sort last, ties are broken by role and rendered text, and duplicate rows are all rendered. Other columns are
    ignored, and empty input produces no rows.
    """
    normalized = turns.selectExpr(
        "bigint(conv_id) AS conv_id",
        "bigint(turn) AS turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    bucket = F.when(
        is_hot(["conv_id"], find_hot_keys_if_large(normalized, ["conv_id"])),
        F.expr(_TURN_BUCKET_SQL),
    )
    rendered = _map_rows(
        ensure_parallelism(normalized).withColumn("stretch", bucket),
        _render_turns,
        _TURN_FIELDS,
    )
    partitioned = rendered.repartition("conv_id", "stretch")
    ordered = partitioned.sortWithinPartitions(
        "conv_id", "stretch", F.asc_nulls_last("turn"), "role", "text"
    )
    return _map_rows(
        ordered, partial(_concat_turns, part_chars=part_chars), _PART_FIELDS
    )


def summarize_formatted(formatted: DataFrame) -> DataFrame:
    """Parse the output of ``format_conversations`` and summarize each conversation as a trainer would see it.

    ``turns_sha256`` hashes the role and text of each of the ``n_turns`` turns, each followed by a line feed.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text in the loss spans, and ``formatted_chars`` is the total
    formatted length. Rows are parsed on the map side. Text is shuffled only for split conversations, so that it can be
    hashed incrementally in order.
    """
    parsed = _map_rows(
        formatted.select(*_PART_FIELDS),
        _parse_parts,
        _PART_KEY_FIELDS | _SUMMARY_FIELDS,
    )
    ordered = parsed.repartition("conv_id").sortWithinPartitions(
        "conv_id", "stretch", "part"
    )
    summaries = _map_rows(
        ordered, _aggregate_parts, {"conv_id": _LONG} | _SUMMARY_FIELDS
    )
    return summaries.withColumnsRenamed(
        {"turns": "turns_sha256", "loss": "loss_sha256"}
    )


def _render_turns(turns: Iterable[dict]) -> Iterator[dict]:
    for turn in turns:
        rendered, parsed = render_turn(turn["role"], turn["text"])
        loss_span = (
            {"start": parsed.start, "end": parsed.end}
            if parsed.role == ASSISTANT
            else None
        )
        yield turn | {"text": rendered, "loss": loss_span}


def _concat_turns(turns: Iterable[dict], part_chars: int) -> Iterator[dict]:
    for (conv_id, bucket), group in groupby(turns, itemgetter("conv_id", "stretch")):
        part_key = {
            "conv_id": conv_id,
            "stretch": bucket or 0,
            "part": 0,
            "is_whole": bucket is None,
        }
        texts, spans, num_chars = [], [], 0
        for turn in group:
            if num_chars >= part_chars:
                part_key["is_whole"] = False
                yield part_key | {"text": "".join(texts), "loss_spans": spans}
                part_key["part"] += 1
                texts, spans, num_chars = [], [], 0
            if turn["loss"]:
                spans.append(
                    {
                        bound: num_chars + offset
                        for bound, offset in turn["loss"].items()
                    }
                )
            texts.append(turn["text"])
            num_chars += len(turn["text"])
        yield part_key | {"text": "".join(texts), "loss_spans": spans}


def _parse_parts(parts: Iterable[dict]) -> Iterator[dict]:
    """Parse each part. ``turns`` and ``loss`` hold the parsed texts, or their digests for an unsplit conversation."""
    for part in parts:
        text, spans = part.pop("text"), part.pop("loss_spans")
        turns = parse(text)
        parsed = {
            "turns": "".join(f"{turn.role}\n{turn.text}\n" for turn in turns),
            "loss": "".join(
                unescape(text[span["start"] : span["end"]]) for span in spans
            ),
        }
        counts = {
            "n_turns": len(turns),
            "loss_chars": len(parsed["loss"]),
            "formatted_chars": len(text),
        }
        if part["is_whole"]:
            parsed = {
                name: hashlib.sha256(value.encode()).hexdigest()
                for name, value in parsed.items()
            }
        yield part | counts | parsed


def _aggregate_parts(parts: Iterable[dict]) -> Iterator[dict]:
    for (conv_id, is_whole), group in groupby(parts, itemgetter("conv_id", "is_whole")):
        if is_whole:
            yield from group
            continue
        digests = {"turns": hashlib.sha256(), "loss": hashlib.sha256()}
        counts = {name: 0 for name in _SUMMARY_FIELDS if name not in digests}
        for part in group:
            counts = {name: count + part[name] for name, count in counts.items()}
            for name, digest in digests.items():
                digest.update(part[name].encode())
        yield {"conv_id": conv_id} | counts | {
            name: digest.hexdigest() for name, digest in digests.items()
        }


def _map_rows(
    df: DataFrame, func: Callable[[Iterable[dict]], Iterable[dict]], fields: dict
) -> DataFrame:
    """Stream each partition's rows through ``func`` as dictionaries, and emit the output in batches of bounded size."""
    schema = pa.schema(fields)

    def process_partition(batches: Batches) -> Batches:
        slices = (
            batch.slice(offset, 256)
            for batch in batches
            for offset in range(0, len(batch), 256)
        )
        buffer, buffer_size = [], 0
        for row in func(row for rows in slices for row in rows.to_pylist()):
            buffer.append(row)
            buffer_size += sum(
                len(value) if isinstance(value, str) else 64 for value in row.values()
            )
            if buffer_size >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, schema)

    return map_batches(df, process_partition, from_arrow_schema(schema))
