"""The ChatML template with reversible escaping, and an audit of its output."""

import hashlib
import re
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame

from spotgrid.llm.batches import map_records
from spotgrid.llm.chat import Turn

_AUDIT_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_PARSED_PARTS_SCHEMA = """conv_id long, segment long, part long, is_whole boolean, listed binary, masked binary,
    n_turns long, loss_chars long, formatted_chars long"""


def chatml(turns: Sequence[Turn]) -> str:
    """Render ``turns`` as ChatML, escaping roles and texts to prevent turn injection."""
    return "".join(
        f"<|im_start|>{_escape_line(role)}\n{escape(text)}<|im_end|>\n"
        for role, text in turns
    )


def parse_chatml(formatted: str) -> list[Turn]:
    """Parse the output of ``chatml`` back into the original turns."""
    matches = re.findall(
        r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", formatted, re.DOTALL
    )
    return [Turn(unescape(role), unescape(text)) for role, text in matches]


def escape(text: str) -> str:
    """Reversibly escape special tokens by inserting a backslash into their opening delimiter."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda match: "\n" if match[1] == "n" else match[1], text)


def _escape_line(text: str) -> str:
    return escape(text).replace("\n", "\\n")


def audit_chatml(parts: DataFrame) -> DataFrame:
    """Compute counts and checksums per conversation from the ``chatml`` output of ``format_conversations``.

    ``turns_sha256`` hashes the role and text of each parsed turn, each followed by a line feed.
    ``loss_sha256`` hashes the ``loss_chars`` unescaped code points in the loss mask. A single-part
    conversation is hashed before the shuffle. Hashing is sequential, so the parts of a longer one
    stream through a single task in small batches.
    """
    parsed_parts = map_records(parts, _parse_parts, _PARSED_PARTS_SCHEMA)
    sorted_parts = parsed_parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment", "part"
    )
    return map_records(sorted_parts, _hash_conversations, _AUDIT_SCHEMA)


def _parse_parts(parts: Iterator[dict]) -> Iterator[dict]:
    """Yield each part with its counts, serialised turns (``listed``) and loss text (``masked``).

    For single-part conversations, ``listed`` and ``masked`` hold SHA-256 digests instead.
    """
    for part in parts:
        text, turns = part["text"], parse_chatml(part["text"])
        loss_spans = [
            (turn["text_start"], turn["text_end"])
            for turn in part["turns"]
            if turn["loss"]
        ]
        loss_text = "".join(unescape(text[start:end]) for start, end in loss_spans)
        turns_text = "".join(f"{turn.role}\n{turn.text}\n" for turn in turns)
        payloads = {"listed": turns_text.encode(), "masked": loss_text.encode()}
        if part["is_whole"]:
            payloads = {
                name: hashlib.sha256(payload).digest()
                for name, payload in payloads.items()
            }
        yield part | payloads | {
            "n_turns": len(turns),
            "loss_chars": len(loss_text),
            "formatted_chars": len(text),
        }


def _hash_conversations(parts: Iterator[dict]) -> Iterator[dict]:
    for (conv_id, is_whole), conv_parts in groupby(
        parts, itemgetter("conv_id", "is_whole")
    ):
        if is_whole:
            part = next(conv_parts)
            yield part | {
                "turns_sha256": part["listed"].hex(),
                "loss_sha256": part["masked"].hex(),
            }
            continue
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
        for part in conv_parts:
            turns_hash.update(part["listed"])
            loss_hash.update(part["masked"])
            counts = {name: count + part[name] for name, count in counts.items()}
        yield {
            "conv_id": conv_id,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        } | counts
