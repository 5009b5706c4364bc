"""Chat template for delimiting, escaping and tokenizing conversation turns."""

import base64
import re
from pathlib import Path
from typing import NamedTuple

import tiktoken

TURN = "<|turn|>"
TEXT = "<|text|>"
END = "<|end|>"

# This template's special-token prefix, plus the special tokens of other common templates.
CONTROL_STRINGS = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

# The pre-tokenization regex that byte-level BPE vocabularies were trained with.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Encoder memory grows with the longest run of one character class, so encode text in chunks.
_CHUNK_PATTERN = re.compile(r".{1,20000}(?:\Z|(?<=\S)(?= ))|.{1,20000}", re.DOTALL)

_CONTROL_PATTERN = re.compile(
    "|".join(
        [r"\\", *(f"{re.escape(s[0])}(?={re.escape(s[1:])})" for s in CONTROL_STRINGS)]
    )
)
_ESCAPED_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_TURN_PATTERN = re.compile("(.*?)".join(map(re.escape, (TURN, TEXT, END))), re.DOTALL)


def escape(text: str) -> str:
    """Double each backslash and insert one after the first character of each control string."""
    return _CONTROL_PATTERN.sub(lambda match: match[0] + "\\", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED_PATTERN.sub(r"\1", text)


def parse(formatted: str) -> list[tuple[str, str]]:
    """Parse formatted text into one unescaped ``(role, text)`` pair per turn."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def load_tokenizer(rank_file: str) -> tiktoken.Encoding:
    """Load a local ``.tiktoken`` vocabulary and assign the next ids to the three special tokens."""
    lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    special_tokens = {
        name: n for n, name in enumerate((TURN, TEXT, END), max(ranks.values()) + 1)
    }
    return tiktoken.Encoding(
        Path(rank_file).stem,
        pat_str=_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


class RenderedTurn(NamedTuple):
    """An escaped, tokenized turn whose text form is ``header + body + END``."""

    role: str
    header: str
    body: str
    tokens: list[int]
    header_tokens: int


def render(role: str, text: str, tokenizer: tiktoken.Encoding) -> RenderedTurn:
    """Escape and tokenize one turn. Special tokens come only from the template, never the input."""

    def encode(special_token: str, content: str) -> list[int]:
        tokens = [tokenizer.encode_single_token(special_token)]
        for chunk in _CHUNK_PATTERN.findall(content):
            tokens += tokenizer.encode_ordinary(chunk)
        return tokens

    escaped_role, body = escape(role), escape(text)
    role_tokens = encode(TURN, escaped_role)
    tokens = role_tokens + encode(TEXT, body) + encode(END, "")
    return RenderedTurn(
        role, TURN + escaped_role + TEXT, body, tokens, len(role_tokens) + 1
    )
