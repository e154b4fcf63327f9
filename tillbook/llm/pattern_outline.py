"""Parse a regular expression into a simplified syntax tree, used to determine what a match must contain.

Unsupported constructs parse as ``UNKNOWN``, which matches any text and so never rules out a match.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

_CHARACTER_PATTERN = r"\\(?:x..|u.{4}|U.{8}|N\{[^}]*\}|\d{1,3}|.)|."
_CLASS_MEMBER_RE = re.compile(
    rf"({_CHARACTER_PATTERN})(?:-({_CHARACTER_PATTERN}))?", re.DOTALL
)
_TOKEN_RE = re.compile(
    r"""(?P<unsupported>\(\?(?:[a-zA-Z]*x|[\#(]|P=))
      | (?P<no_text>\(\?[a-zA-Z]+\)|\\[bBAZ]|[$^])
      | (?P<lookaround>\(\?<?[=!])
      | (?P<group>\((?:\?(?:>|P<\w+>|[a-zA-Z-]*:))?)
      | (?P<repeat>[?*+]|\{(?:\d+|\d*,\d*)\})[?+]?
      | \[(?P<members>\^?+\]?+(?:\\.|[^\]\\])*)\]
      | """ + _CHARACTER_PATTERN,
    re.DOTALL | re.VERBOSE,
)
_CONTROL_CHARACTERS = {"a": "\a", "f": "\f", "n": "\n", "r": "\r", "t": "\t"}
_QUANTIFIER_SHORTHANDS = {"?": "{0,1}", "*": "{0,}", "+": "{1,}"}


@dataclass(frozen=True)
class CharacterClass:
    """Matches one of a set of ASCII characters. Non-ASCII characters are ``UNKNOWN``, as their case folding varies."""

    members: frozenset[str]


@dataclass(frozen=True)
class Alternation:
    """Matches any one of ``options``, each a sequence of nodes."""

    options: tuple[tuple["Part", ...], ...]


@dataclass(frozen=True)
class Repeat:
    """Matches ``part`` between ``least`` and ``most`` times; ``most=None`` means unbounded."""

    part: "Part"
    least: int
    most: int | None


PatternNode = CharacterClass | Alternation | Repeat | None
UNKNOWN = None
EMPTY_MATCH = Alternation(((),))


def _ascii_code(token: str) -> int | None:
    """Return a literal or escaped character's code, or ``None`` if it is non-ASCII or a class such as ``\\w``."""
    if token.startswith("\\x"):
        character = chr(int(token[2:], 16))
    elif token.startswith("\\") and token[1].isalnum():
        character = _CONTROL_CHARACTERS.get(token[1])
    else:
        character = token[-1]
    return ord(character) if character and character.isascii() else None


def _parse_character_class(ranges: list[tuple[str, str]]) -> PatternNode:
    bounds = [
        (_ascii_code(first), _ascii_code(last or first)) for first, last in ranges
    ]
    if any(None in pair for pair in bounds):
        return UNKNOWN
    return CharacterClass(
        frozenset(
            chr(code) for first, last in bounds for code in range(first, last + 1)
        )
    )


def _parse_quantifier(node: PatternNode, quantifier: str) -> Repeat:
    bounds = _QUANTIFIER_SHORTHANDS.get(quantifier, quantifier).strip("{}").split(",")
    return Repeat(node, int(bounds[0] or 0), int(bounds[-1]) if bounds[-1] else None)


def _parse_group(tokens: Iterator[re.Match]) -> Alternation:
    """Parse tokens up to the closing parenthesis or the end of the pattern."""
    branches = [[]]
    for token in tokens:
        nodes = branches[-1]
        if token[0] == ")":
            break
        if token[0] == "|":
            branches.append([])
        elif token["repeat"]:
            nodes.append(_parse_quantifier(nodes.pop(), token["repeat"]))
        elif token["group"] or token["lookaround"]:
            subpattern = _parse_group(tokens)
            nodes.append(subpattern if token["group"] else EMPTY_MATCH)
        elif members := token["members"]:
            nodes.append(
                UNKNOWN
                if members.startswith("^")
                else _parse_character_class(_CLASS_MEMBER_RE.findall(members))
            )
        elif token["no_text"]:
            nodes.append(EMPTY_MATCH)
        else:
            nodes.append(
                UNKNOWN
                if token[0] == "."
                else _parse_character_class([(token[0], token[0])])
            )
    return Alternation(tuple(map(tuple, branches)))


def parse_pattern(pattern: str) -> PatternNode:
    """Parse a pattern into a simplified syntax tree.

    Returns ``UNKNOWN`` if the pattern uses comments, conditionals, named backreferences or verbose mode.
    Raises ``re.error`` if the pattern is malformed.
    """
    tokens = list(_TOKEN_RE.finditer(re.compile(pattern).pattern))
    return (
        UNKNOWN
        if any(token["unsupported"] for token in tokens)
        else _parse_group(iter(tokens))
    )
