"""Chat template for formatting, tokenizing and parsing conversation turns."""

import base64
import re
from collections.abc import Iterator

import tiktoken

ASSISTANT = "assistant"

# Opening and closing special tokens for each standard role.
_ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("<s>", "</s>"),
}
# Turns with a custom role are formatted as [ROLE]role[TEXT]text[/TEXT].
_ROLE, _TEXT, _END = "[ROLE]", "[TEXT]", "[/TEXT]"

CONTROL_STRINGS = (
    *(marker for markers in _ROLE_MARKERS.values() for marker in markers),
    _ROLE,
    _TEXT,
    _END,
)

_CONTROL_PATTERN = re.compile("(" + "|".join(map(re.escape, CONTROL_STRINGS)) + ")")
_AFTER_FIRST_CHARACTER = "|".join(
    rf"(?<={re.escape(marker[0])})(?=\\*{re.escape(marker[1:])})"
    for marker in CONTROL_STRINGS
)
_ESCAPE_PATTERN = re.compile(rf"([<\[])(?:{_AFTER_FIRST_CHARACTER})")
_UNESCAPE_PATTERN = re.compile(_ESCAPE_PATTERN.pattern + r"\\")

# Pre-tokenization regex, applied before the byte-level BPE merges.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Encode long text in chunks, since a very long word would overflow the regex engine's stack.
_CHARS_PER_CHUNK = 2**14


def escape(text: str) -> str:
    """Insert a backslash after each special token's first character, even if already escaped."""
    return _ESCAPE_PATTERN.sub(r"\1\\", text)


def unescape(text: str) -> str:
    """Reverse `escape` to recover the original text."""
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def load_encoding(ranks_file: str) -> tiktoken.Encoding:
    """Load a byte-level BPE encoding and register `CONTROL_STRINGS` as special tokens."""
    with open(ranks_file, "rb") as file:
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)
        }
    special_tokens = {
        marker: token_id
        for token_id, marker in enumerate(CONTROL_STRINGS, max(ranks.values()) + 1)
    }
    return tiktoken.Encoding(
        "chat",
        pat_str=_PRETOKENIZE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def encode_turn(
    encoding: tiktoken.Encoding, role: str, text: str
) -> tuple[list[int], list[bool]]:
    """Return a turn's token IDs and a loss mask that is true only for assistant text."""
    encode_special = encoding.encode_single_token

    def encode_text(raw_text: str) -> list[int]:
        escaped = escape(raw_text)
        starts = range(0, len(escaped), _CHARS_PER_CHUNK)
        chunks = (escaped[start : start + _CHARS_PER_CHUNK] for start in starts)
        return [token for chunk in chunks for token in encoding.encode_ordinary(chunk)]

    start_marker, end_marker = _ROLE_MARKERS.get(role, (_TEXT, _END))
    header = (
        [] if role in _ROLE_MARKERS else [encode_special(_ROLE), *encode_text(role)]
    )
    body = encode_text(text)
    tokens = [*header, encode_special(start_marker), *body, encode_special(end_marker)]
    return tokens, [False] * (len(header) + 1) + [role == ASSISTANT] * len(body) + [
        False
    ]


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield ``(role, text)`` for each turn of a formatted conversation."""
    role_by_marker = {
        start_marker: role for role, (start_marker, _) in _ROLE_MARKERS.items()
    }
    parts = _CONTROL_PATTERN.split(formatted)
    for text_before, marker, text_after in zip(parts[::2], parts[1::2], parts[2::2]):
        if marker in role_by_marker or marker == _TEXT:
            yield role_by_marker.get(marker) or unescape(text_before), unescape(
                text_after
            )
