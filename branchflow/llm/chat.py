"""Formatting conversations for training, assembled as columns of bytes.

A turn is written as ``<s>role``, a line break, its text and ``</s>``. Control strings of
chat formats (``<s>``, ``</s>``, ``[INST]``, ``[/INST]``) inside a text get a backslash
after their first character, or one more if they have some there already, so a formatted
conversation always reads back to the turns that went in. The loss mask covers exactly the
texts of the assistant.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchflow.llm.arrays import flat, joined, ranges

CONTROL = r"(/?s>|/?INST\])"
TRAINED_ROLE = "assistant"
TURN = re.compile(r"<s>([^\n]*)\n(.*?)</s>", re.DOTALL)
ESCAPED = re.compile(rf"([<\[])\\(\\*){CONTROL}")


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, rf"([<\[])(\\*){CONTROL}", r"\1\\\2\3")


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def _header(role: str | None) -> str:
    """Opens a turn; a role may hold any characters, so its line breaks and backslashes are escaped too."""
    plain = (role or "").replace("\\", "\\\\").replace("\n", "\\n")
    return f"<s>{escape(pa.array([plain]))[0].as_py()}\n"


def _role(header: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(header))


def format_turns(turns: pa.Table) -> pa.Table:
    """One row per conversation from whole conversations, their turns together and in order.

    Returns ``conv_id``, ``formatted`` and ``loss``, the spans under the loss mask as code
    points of the formatted text with the end exclusive.
    """
    column = lambda name: flat(turns[name])
    texts = escape(pc.fill_null(column("text").cast(pa.large_string()), ""))
    roles = pc.fill_null(column("role").cast(pa.string()), "").dictionary_encode()
    headers = pa.array(map(_header, roles.dictionary.to_pylist()), pa.string()).take(roles.indices)
    footers = pa.array(["</s>"] * len(texts), pa.string())

    parts = [joined(strings) for strings in (headers, texts, footers)]
    lengths = np.stack([length for _, length in parts], axis=1)
    places = (np.cumsum(lengths) - lengths.ravel()).reshape(lengths.shape)
    out = np.empty(lengths.sum(), np.uint8)
    for i, (data, length) in enumerate(parts):
        out[ranges(places[:, i], length)] = data

    conversations = column("conv_id").dictionary_encode(null_encoding="encode")
    starts = np.flatnonzero(np.diff(conversations.indices.to_numpy(), prepend=-1))
    offsets = np.append(places[starts, 0], len(out))
    formatted = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out))

    chars = np.stack([pc.utf8_length(strings).to_numpy(zero_copy_only=False) for strings in (headers, texts, footers)], axis=1).astype(np.int64)
    at = (np.cumsum(chars) - chars.ravel()).reshape(chars.shape)
    which = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(texts))))
    first = at[:, 1] - at[starts, 0][which]
    trained = pc.equal(pc.fill_null(column("role").cast(pa.string()), ""), TRAINED_ROLE).to_numpy(zero_copy_only=False)
    spans = pa.StructArray.from_arrays([pa.array(first[trained]), pa.array((first + chars[:, 1])[trained])], ["start", "end"])
    counts = np.bincount(which[trained], minlength=len(starts))
    loss = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), spans)
    return pa.table({"conv_id": column("conv_id").take(pa.array(starts)), "formatted": formatted.cast(pa.string()), "loss": loss})


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, formatted, loss`` for each conversation in a table of ``conv_id, turn, role, text``.

    Turns go by number, those without one last; ties by role and text. A conversation is one
    output value, so its turns meet in one task; others stream past it batch by batch.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        format_all = lambda found: format_turns(pa.Table.from_batches(found)).to_batches()
        kept: list[pa.RecordBatch] = []  # the conversation that may go on in the next batch
        for part in parts:
            ids = part.column("conv_id").to_pylist()
            last = next((i for i in range(len(ids) - 1, 0, -1) if ids[i - 1] != ids[-1]), 0)
            if last or (kept and ids[0] != kept[-1].column("conv_id")[-1].as_py()):
                yield from format_all([*kept, part.slice(0, last)])
                kept = []
            kept.append(part.slice(last))
        if kept:
            yield from format_all(kept)

    kind = turns.schema["conv_id"].dataType.simpleString()
    order = [F.col(c).asc_nulls_last() for c in ("conv_id", "turn", "role", "text")]
    together = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions(*order)
    return together.mapInArrow(batches, f"conv_id {kind}, formatted string, loss array<struct<start:long,end:long>>")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation as (role, text)."""
    return [(_role(role), unescape(text)) for role, text in TURN.findall(formatted)]


def read_loss(formatted: str, loss: list[dict[str, int]]) -> list[str]:
    """The texts under the loss mask."""
    return [unescape(formatted[span["start"] : span["end"]]) for span in loss]
