"""Format conversations for training, with a loss mask that covers exactly the assistant's texts.

A turn is written as ``<|im_start|>role<|im_sep|>text<|im_end|>`` and a line break. What a role or
text itself has of such strings is escaped: every ``<|`` in it gets a backslash in the middle, and
every one that already has backslashes there gets another, so that ``unescaped`` restores it.

A conversation is rendered whole and encoded once. The tokenizer returns each token's span of
characters; the assistant's texts are spans as well, and as both are sorted, a binary search finds
for each token the text that it may lie in. The marks are tokens of their own, so no token reaches
over the edge of a text.

Turns are ordered by their number, those without one last, equal ones by role and text. Null roles
and texts are empty, and an empty text has no tokens. Repeated rows are turns of their own. Rows
without a conversation id form one conversation. A conversation must fit into a task's memory, since
it becomes one row.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LEARNT_ROLE = "assistant"
BATCH_CHARS = 1_000_000  # conversations are encoded in batches of about this size, to bound memory

FORMATTED = "conv_id long, formatted string, tokens array<int>, starts array<int>, ends array<int>, loss array<boolean>"

_MARK = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_TURN = re.compile(rf"{re.escape(START)}(.*?){re.escape(SEPARATOR)}(.*?){re.escape(END)}\n", re.S)


def escaped(text: str) -> str:
    return _MARK.sub(r"<\\\1|", text)


def unescaped(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def render(turns: Iterable[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation of ``(role, text)`` turns, and where its learnt texts stand."""
    pieces, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escaped(role)}{SEPARATOR}", escaped(text)
        if role == LEARNT_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        pieces += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(pieces), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation."""
    return [(unescaped(role), unescaped(text)) for role, text in _TURN.findall(formatted)]


def tokens_in_spans(starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Whether each token shares characters with one of the spans; both are in order."""
    first, last = np.array(spans, np.int64).reshape(-1, 2).T
    if not len(first):
        return np.zeros(len(starts), bool)
    at = np.searchsorted(last, starts, "right")  # the first span that ends behind the token's start
    return (at < len(first)) & (first[np.minimum(at, len(first) - 1)] < ends)


def masked_texts(formatted: str, starts: np.ndarray, ends: np.ndarray, loss: np.ndarray) -> list[str]:
    """The unescaped texts under the loss mask, one for each unbroken run of characters."""
    first, last = starts[loss], ends[loss]
    if not len(first):
        return []
    new = np.flatnonzero(np.append(True, first[1:] > np.maximum.accumulate(last)[:-1]))
    return [unescaped(formatted[a:b]) for a, b in zip(first[new], np.maximum.reduceat(last, new), strict=True)]


def _formatter(definition: bytes):
    parts = json.loads(definition)
    parts["post_processor"] = None  # it would cut the white space off the tokens' spans
    own = [t["content"] for t in parts["added_tokens"] if "<|" not in t["content"]]
    if own:
        raise ValueError(f"the tokenizer has special strings that texts can't escape: {own}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(json.dumps(parts))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.add_special_tokens([START, SEPARATOR, END])

        def encoded(ids: list[int], rendered: list[tuple[str, list[tuple[int, int]]]]) -> pa.RecordBatch:
            found = tokenizer.encode_batch([text for text, _ in rendered], add_special_tokens=False)
            places = [np.array(e.offsets, np.int32).reshape(-1, 2).T for e in found]
            loss = [tokens_in_spans(a, b, spans) for (a, b), (_, spans) in zip(places, rendered, strict=True)]
            ints, flags = pa.list_(pa.int32()), pa.list_(pa.bool_())
            columns = [
                pa.array(ids, pa.int64()), pa.array([text for text, _ in rendered], pa.string()), pa.array([e.ids for e in found], ints),
                pa.array([p[0] for p in places], ints), pa.array([p[1] for p in places], ints), pa.array(loss, flags),
            ]
            return pa.RecordBatch.from_arrays(columns, ["conv_id", "formatted", "tokens", "starts", "ends", "loss"])

        for batch in batches:
            ids, rendered, size = [], [], 0
            for conv_id, turns in zip(batch.column("conv_id").to_pylist(), batch.column("turns"), strict=True):
                ids.append(conv_id)
                rendered.append(render((t["role"] or "", t["text"] or "") for t in turns.as_py()))
                size += len(rendered[-1][0])
                if size >= BATCH_CHARS:
                    yield encoded(ids, rendered)
                    ids, rendered, size = [], [], 0
            if ids:
                yield encoded(ids, rendered)

    return run


def format_conversations(rows: DataFrame, tokenizer_path: str) -> DataFrame:
    """Conversations ``conv_id, turn, role, text`` as text, tokens, the tokens' spans and their loss mask.

    The tokenizer file is read where this runs and sent along; executors need not see its path.
    """
    with open(tokenizer_path, "rb") as f:
        definition = f.read()
    turn = F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", "role", "text")
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return whole.select(F.col("conv_id").cast("long"), "turns").mapInArrow(_formatter(definition), FORMATTED)


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for k, formatted in enumerate(batch.column("formatted").to_pylist()):
            turns = parse(formatted)
            starts, ends, loss = (batch.column(c)[k].values.to_numpy(zero_copy_only=False) for c in ("starts", "ends", "loss"))
            learnt = "".join(masked_texts(formatted, starts, ends, loss.astype(bool)))
            said = "".join(f"{role}\n{text}\n" for role, text in turns)
            digests = [hashlib.sha256(x.encode()).hexdigest() for x in (said, learnt)]
            rows.append((len(turns), digests[0], len(learnt), digests[1], len(formatted)))
        types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        columns = list(zip(*rows, strict=True)) or [[]] * len(types)
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
            ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"],
        )


def conversation_report(rows: DataFrame, tokenizer_path: str) -> DataFrame:
    """Per conversation, read back from its formatted form: digests of its turns and of what is under the loss mask."""
    return format_conversations(rows, tokenizer_path).mapInArrow(
        _report, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
