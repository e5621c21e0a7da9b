"""Parse SPDX license expressions: identifiers joined by WITH, AND and OR, in precedence order."""

import re
from collections.abc import Mapping
from typing import NamedTuple

UNKNOWN = "unknown"
# License categories, from most to least permissive.
TERMS = ("public_domain", "permissive", "copyleft", "restricted", UNKNOWN)
# Published exceptions that only add permissions to their license.
EXCEPTIONS = (
    "Autoconf-exception-3.0",
    "Bison-exception-2.2",
    "Classpath-exception-2.0",
    "Font-exception-2.0",
    "GCC-exception-3.1",
    "Linux-syscall-note",
    "LLVM-exception",
)

_TOKEN = re.compile(r"[()]|\w(?:[\w.:-]*\w)?\+?")
_VERSION_RANGE = re.compile(r"(-only|-or-later|\+)$")
_PRECEDENCE = {"(": 0, ")": 1, "OR": 1, "AND": 2}


class LicenseExpression(NamedTuple):
    """A parsed expression: its `licenses`, its effective `terms`, and the `length` of its text."""

    licenses: list[str]
    terms: str
    length: int


def parse_expression(line: str, license_terms: Mapping[str, str]) -> LicenseExpression:
    """Parse a whole line, given the terms of each known license. Comment markers are ignored.

    OR resolves to the most permissive operand's terms, and AND to the most restrictive. The terms
    are unknown if the line has a syntax error or contains any unknown license or exception.
    """
    matches = list(_TOKEN.finditer(line))
    canonical_names = {name.lower(): name for name in license_terms}
    licenses = []
    symbols = []
    tokens = (match[0] for match in matches)
    for token in tokens:
        if token.upper() in _PRECEDENCE:
            symbols.append(token.upper())
        elif token.upper() == "WITH":
            is_known_exception = next(tokens, "").lower() in map(str.lower, EXCEPTIONS)
            if not (is_known_exception and symbols and symbols[-1] in TERMS):
                symbols.append(UNKNOWN)
        else:
            licenses.append(
                canonical_names.get(_VERSION_RANGE.sub("", token.lower()), token)
            )
            symbols.append(license_terms.get(licenses[-1], UNKNOWN))
    terms = UNKNOWN if UNKNOWN in symbols else _evaluate(symbols)
    return LicenseExpression(
        list(dict.fromkeys(licenses)), terms, matches[-1].end() if matches else 0
    )


def _evaluate(symbols: list[str]) -> str:
    operands = []
    operators = ["("]
    expects_operand = True
    for symbol in [*symbols, ")"]:
        if not operators or expects_operand != (symbol == "(" or symbol in TERMS):
            return UNKNOWN
        if symbol in TERMS:
            operands.append(symbol)
        elif symbol == "(":
            operators.append(symbol)
        else:
            while _PRECEDENCE[operators[-1]] >= _PRECEDENCE[symbol]:
                combine = min if operators.pop() == "OR" else max
                operands.append(
                    combine(operands.pop(), operands.pop(), key=TERMS.index)
                )
            if symbol == ")":
                operators.pop()
            else:
                operators.append(symbol)
        expects_operand = symbol in ("(", "OR", "AND")
    return UNKNOWN if operators else operands[0]
