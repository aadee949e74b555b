"""Chat templates that render a conversation as a single string, with escaping to prevent control string injection."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


RenderFn = Callable[[Sequence[Turn]], str]


@dataclass(frozen=True)
class ChatTemplate:
    """A render function and the ``control_strings`` that must not appear unescaped inside a turn."""

    render: RenderFn
    control_strings: tuple[str, ...]

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "A control string has at least two characters and no backslash"
            )

    def escape(self, text: str) -> str:
        """Double every backslash and insert a backslash after the first character of every control string."""
        text = text.replace("\\", "\\\\")
        for control in self.control_strings:
            while control in text:
                text = text.replace(control, f"{control[0]}\\{control[1:]}")
        return text


def unescape(text: str) -> str:
    """Reverse ``ChatTemplate.escape`` to recover the original text."""
    return re.sub(r"(?s)\\(.)", r"\1", text)


def render_tagged(turns: Sequence[Turn]) -> str:
    """Render each turn as a role tag, a newline, the text and an end marker."""
    return "".join([f"<|{role}|>\n{text}</s>\n" for role, text in turns])


def parse_tagged(formatted: str) -> list[Turn]:
    """Parse text formatted with ``TAGGED_TEMPLATE`` back into the original turns."""
    return [
        Turn(*map(unescape, parts))
        for parts in re.findall(r"(?s)<\|(.*?)\|>\n(.*?)</s>\n", formatted)
    ]


def render_instructions(turns: Sequence[Turn]) -> str:
    """Render assistant turns with an end marker, system prompts in ``<<SYS>>`` tags and other turns in ``[INST]`` tags."""
    delimiters = {"assistant": ("", "</s>"), "system": ("<<SYS>>\n", "\n<</SYS>>\n\n")}
    return "<s>" + "".join(
        [
            text.join(delimiters.get(role, ("[INST] ", " [/INST]")))
            for role, text in turns
        ]
    )


# Markers used by the two templates, which common tokenizers treat as special tokens.
CONTROL_STRINGS = (
    "<|",
    "|>",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
)

TAGGED_TEMPLATE = ChatTemplate(render_tagged, CONTROL_STRINGS)
INSTRUCTION_TEMPLATE = ChatTemplate(render_instructions, CONTROL_STRINGS)
