"""Chat template that renders each turn as ``[INST]role[/INST]text</s>``.

Roles and texts are escaped by doubling backslashes and inserting one after the first character of
every control string and of every ``<|``, the prefix of tokenizers' special tokens. This prevents a
message from injecting a turn, and is always reversible.
"""

import re

ROLE_START = "[INST]"
ROLE_END = "[/INST]"
TURN_END = "</s>"

ESCAPE_PATTERN = re.compile(r"\\|\[(?=/?INST\])|<(?=/?s>|\|)")
UNESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
TURN_PATTERN = re.compile(
    "(.*?)".join(map(re.escape, (ROLE_START, ROLE_END, TURN_END))), re.DOTALL
)


def escape(text: str) -> str:
    """Escape backslashes and control strings."""
    return ESCAPE_PATTERN.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Reverse ``escape``. Also works on a concatenation of escaped texts."""
    return UNESCAPE_PATTERN.sub(r"\1", text)


def format_turn(role: str, text: str) -> tuple[str, str, str]:
    """Return a turn's header, escaped body and end marker."""
    return f"{ROLE_START}{escape(role)}{ROLE_END}", escape(text), TURN_END


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted chat into one ``(role, text)`` pair per turn."""
    return [
        (unescape(role), unescape(text))
        for role, text in TURN_PATTERN.findall(formatted)
    ]
