"""CSV dialects and the regular expressions that find their record boundaries."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Dialect:
    """Delimiter and quoting rules for a CSV format.

    A quote opens a quoted field only as the field's first character; elsewhere, as in ``5'11"``, it
    is a literal. Inside a quoted field, ``escape`` escapes both quotes and itself. If
    ``multi_line`` is false, fields contain no line breaks, so Spark can split files at any line.
    """

    separator: str = ","
    escape: str = '"'
    multi_line: bool = True

    def __post_init__(self) -> None:
        chars = (self.separator, self.escape)
        if not all(
            len(char) == 1 and char.isascii() and char not in "\r\n" for char in chars
        ):
            raise ValueError(
                "Separator and escape must each be one ASCII sign, and no line break."
            )
        if self.separator in ('"', self.escape):
            raise ValueError("The separator must differ from the quote and the escape.")

    @property
    def options(self) -> dict[str, str]:
        """Options shared by Spark's CSV reader and writer."""
        # Unless overridden, the parser treats NUL as an escape and drops it before a quote.
        return {
            "sep": self.separator,
            "escape": self.escape,
            "charToEscapeQuoteEscaping": self.escape,
        }

    @property
    def opening_quote(self) -> str:
        """Regex matching a quote at the start of a field, valid in both Java and Python."""
        return rf'(?<![^\x{ord(self.separator):02x}\n])"'

    @property
    def quoted_text(self) -> str:
        """Regex matching the content between a field's opening and closing quotes."""
        escape = rf"\x{ord(self.escape):02x}"
        escape_sequence = '""' if self.escape == '"' else f'{escape}["{escape}]?'
        return f'(?:[^"{escape}]++|{escape_sequence})*+'

    @property
    def record(self) -> str:
        """Java regex matching a non-blank record, excluding its trailing LF or CRLF."""
        quoted_field = f'{self.opening_quote}{self.quoted_text}"?'
        return rf'(?:[^"\r\n]++|{quoted_field}|"|\r(?!\n|\z))++'
