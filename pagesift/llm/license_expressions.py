"""Licence expressions such as `(MIT OR GPL-2.0+ WITH Classpath-exception-2.0) AND CC-BY-4.0`.

The shunting-yard algorithm brings one into postfix order, and a stack evaluates that. Neither recurses, so
brackets may nest to any depth. WITH binds tightest, then AND, then OR, in any case.
"""

import re
from collections.abc import Mapping
from typing import NamedTuple

from pagesift.llm.license_catalog import (
    LINKING_EXCEPTIONS,
    UNKNOWN,
    UNKNOWN_LABEL,
    WEAK_COPYLEFT,
    License,
)

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_RE = re.compile(
    r"[ \t]*+([()]|[a-z0-9]++(?:[.:-][a-z0-9]++)*+\+?)", re.IGNORECASE | re.ASCII
)


class ExpressionResult(NamedTuple):
    """The labels of all licenses in an expression, and the score of the least restrictive way to satisfy it."""

    labels: frozenset[str]
    score: float


def to_postfix(text: str, start: int = 0) -> tuple[list[str], int]:
    """Parse the expression at `start` and return its lowercase tokens in postfix order and its end offset.

    Parsing stops at the end of the line or at the first token that cannot continue the expression, such as
    prose or a comment terminator. Raises `ValueError` if the expression is incomplete at that point.
    """
    output = []
    operator_stack = []
    depth = 0
    expects_operand = True
    end = start
    while match := _TOKEN_RE.match(text, end):
        token = match[1].lower()
        if expects_operand and token == "(":
            operator_stack.append(token)
            depth += 1
        elif expects_operand and token != ")" and token not in _PRECEDENCE:
            output.append(token)
            expects_operand = False
        elif not expects_operand and token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        elif not expects_operand and token == ")" and depth:
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
            depth -= 1
        else:
            break
        end = match.end()
    if expects_operand or depth:
        raise ValueError("The licence expression is incomplete")
    return output + operator_stack[::-1], end


def evaluate_postfix(
    postfix: list[str], licenses: Mapping[str, License]
) -> ExpressionResult:
    """Evaluate a postfix expression, taking the more restrictive score for AND and the less restrictive for OR.

    Raises `ValueError` if an operand of WITH is not an identifier.
    """
    stack: list[str | float] = []
    labels = set()

    def evaluate_operand(operand: str | float) -> float:
        if not isinstance(operand, str):
            return operand
        labels.add(label := resolve_license_label(operand, licenses))
        return licenses[label].score if label in licenses else UNKNOWN

    for token in postfix:
        if token not in _PRECEDENCE:
            stack.append(token)
            continue
        right, left = stack.pop(), stack.pop()
        if token != "with":
            stack.append(
                (max if token == "and" else min)(
                    evaluate_operand(left), evaluate_operand(right)
                )
            )
        elif isinstance(left, str) and isinstance(right, str):
            score = evaluate_operand(left)
            has_linking_exception = right.startswith(
                LINKING_EXCEPTIONS
            ) and resolve_license_label(left, licenses).endswith("gpl")
            stack.append(min(score, WEAK_COPYLEFT) if has_linking_exception else score)
        else:
            raise ValueError("WITH must join a licence and an exception")
    score = evaluate_operand(stack.pop())
    return ExpressionResult(frozenset(labels), score)


def resolve_license_label(identifier: str, licenses: Mapping[str, License]) -> str:
    """Return the longest label that is a hyphen-delimited prefix of a lowercase identifier, or `UNKNOWN_LABEL`."""
    normalized = identifier.removesuffix("+") + "-"
    return max(
        (label for label in licenses if normalized.startswith(f"{label}-")),
        key=len,
        default=UNKNOWN_LABEL,
    )
