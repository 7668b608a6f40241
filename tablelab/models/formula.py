"""Model formulas such as ``mpg ~ hp + wt``, ``mpg ~ .`` and ``mpg ~ . - car_id``."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class Formula:
    """A label column and its predictor columns. An intercept is always included."""

    label: str
    predictors: tuple[str, ...]

    @classmethod
    def parse(cls, text: str, columns: Sequence[str]) -> Formula:
        """Parse ``text`` against ``columns``, expanding ``.`` to every column except the label."""
        label, tilde, rhs = (part.strip() for part in text.partition("~"))
        terms = [
            (sign, name.strip())
            for sign, name in re.findall(r"([+-])([^+-]*)", f"+{rhs}")
        ]
        unknown_cols = {label, *(name for _, name in terms if name != ".")} - set(
            columns
        )
        if not tilde or unknown_cols:
            raise ValueError(
                f"{text!r} is not 'label ~ a + b' over the columns {list(columns)}."
            )
        predictors: list[str] = []
        for sign, name in terms:
            matches = [
                column
                for column in columns
                if column != label and name in (".", column)
            ]
            if sign == "+":
                predictors += [column for column in matches if column not in predictors]
            else:
                predictors = [column for column in predictors if column not in matches]
        return cls(label, tuple(predictors))

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.predictors, self.label)
