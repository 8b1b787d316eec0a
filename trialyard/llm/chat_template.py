"""A chat template with a formal grammar, so rendered output can be parsed back and validated.

conversation := turn*
turn         := "<<SYS>>" text "<</SYS>>"             a system turn
              | "[INST]" text "[/INST]"               a user turn
              | "<s>" text "</s>"                     an assistant turn
              | "[ROLE]" text "[TEXT]" text "[/ROLE]"  any other role, by name
text         := anything but those control strings, in which &amp; &lt; &#91; stand for & < [
"""

import re
from typing import NamedTuple

ASSISTANT = "assistant"

# Opening and closing control strings for the standard roles, followed by the name and text delimiters for custom roles.
MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("<s>", "</s>"),
}
NAME_START = "[ROLE]"
NAME_END = "[TEXT]"
NAMED_TURN_END = "[/ROLE]"

ENTITIES = {"&": "&amp;", "<": "&lt;", "[": "&#91;"}

_CONTROL_STRINGS = [
    *(marker for pair in MARKERS.values() for marker in pair),
    NAME_START,
    NAME_END,
    NAMED_TURN_END,
]
_CONTROL_PATTERN = re.compile("|".join(map(re.escape, _CONTROL_STRINGS)))
_ENTITY_PATTERN = re.compile("|".join(ENTITIES.values()))
_CHARACTER_BY_ENTITY = {entity: character for character, entity in ENTITIES.items()}
_ROLE_BY_OPENING_MARKER = {
    opening: (role, closing) for role, (opening, closing) in MARKERS.items()
}

# Escaping levels, from least to most: nothing, the first character of each control string, then of each entity too.
_ESCAPE_PATTERNS = [
    None,
    re.compile(f"(?={_CONTROL_PATTERN.pattern})."),
    re.compile(f"(?={_CONTROL_PATTERN.pattern}|{_ENTITY_PATTERN.pattern})."),
]


class ChatSyntaxError(ValueError):
    """Raised when text does not match the template grammar."""


class Turn(NamedTuple):
    """A parsed turn, with the start and end code point offsets of its text in the rendered string."""

    role: str
    text: str
    start: int
    end: int


def render_turn(role: str, text: str) -> tuple[str, Turn]:
    """Render a turn with the least escaping that round-trips through ``parse``; return the string and parsed turn.

    Every turn begins and ends with a control string, so turns that parse individually also parse when concatenated.
    """
    for escape_pattern in _ESCAPE_PATTERNS:
        opening, closing = MARKERS.get(role) or (
            NAME_START + _escape(role, escape_pattern) + NAME_END,
            NAMED_TURN_END,
        )
        rendered = opening + _escape(text, escape_pattern) + closing
        try:
            parsed_turns = parse(rendered)
        except ChatSyntaxError:
            continue
        if [(turn.role, turn.text) for turn in parsed_turns] == [(role, text)]:
            return rendered, parsed_turns[0]
    raise ChatSyntaxError(f"No escaping lets this turn of {role!r} be read back")


def parse(rendered: str) -> list[Turn]:
    """Parse a rendered conversation into turns in a single left-to-right pass."""
    turns, offset = [], 0
    while offset < len(rendered):
        opening = _CONTROL_PATTERN.match(rendered, offset)
        if opening and opening[0] == NAME_START:
            name_end = _expect(rendered, opening.end(), NAME_END)
            role = unescape(rendered[opening.end() : name_end])
            closing = NAMED_TURN_END
            start = name_end + len(NAME_END)
        elif opening and opening[0] in _ROLE_BY_OPENING_MARKER:
            (role, closing), start = _ROLE_BY_OPENING_MARKER[opening[0]], opening.end()
        else:
            raise ChatSyntaxError(f"No turn starts at {offset}")
        end = _expect(rendered, start, closing)
        turns.append(Turn(role, unescape(rendered[start:end]), start, end))
        offset = end + len(closing)
    return turns


def unescape(escaped: str) -> str:
    return _ENTITY_PATTERN.sub(lambda match: _CHARACTER_BY_ENTITY[match[0]], escaped)


def _escape(text: str, pattern: re.Pattern | None) -> str:
    return pattern.sub(lambda match: ENTITIES[match[0]], text) if pattern else text


def _expect(rendered: str, start: int, expected: str) -> int:
    """Return the offset of the next control string, raising ``ChatSyntaxError`` unless it is ``expected``."""
    match = _CONTROL_PATTERN.search(rendered, start)
    if match is None or match[0] != expected:
        raise ChatSyntaxError(f"The text from {start} is not closed by {expected}")
    return match.start()
