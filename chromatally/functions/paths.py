"""File path expressions and glob matching."""

import operator
import posixpath
import re
from functools import cache, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from chromatally.functions.columns import ColumnOrName, as_column

DEFAULT_PATTERN = "*.jpg"

# Included in every run, in addition to the run's own file pattern.
ALWAYS_INCLUDED_PATTERNS = ("*.png", "*.jpeg", "*.gif", "*.bmp")

_GLOB_TOKEN_RE = re.compile(r"\[!.[^\]]*\]|\[[^!][^\]]*\]|.", re.DOTALL)
_CHAR_CLASS_MEMBER_RE = re.compile(r"(.)(?:-(.))?", re.DOTALL)
_EXTENSION_GLOB_RE = re.compile(r"\*(\.\w+)", re.ASCII)


def file_name(path: ColumnOrName = "image_path") -> Column:
    """Return the part of ``path`` after the last slash."""
    return F.substring_index(path, "/", -1)


def extension(name: ColumnOrName) -> Column:
    """Return the part of ``name`` after the last dot, or an empty string if there is no dot."""
    return F.when(
        as_column(name).contains("."), F.substring_index(name, ".", -1)
    ).otherwise("")


def ancestor_directories(folder: ColumnOrName) -> Column:
    """Return an array of every non-empty ancestor path of ``folder``, followed by ``folder`` itself."""
    folder = as_column(folder)
    depths = F.sequence(F.lit(1), F.size(F.split(folder, "/")))
    prefixes = F.transform(
        depths,
        lambda depth: F.call_function("substring_index", folder, F.lit("/"), depth),
    )
    return F.filter(
        prefixes, lambda directory: (directory != "") | (directory == folder)
    )


def shell_pattern_regex(pattern: str) -> str:
    """Translate a glob pattern (``*``, ``?``, ``[a-c]``, ``[!a-c]``) into a Java regular expression.

    As in a shell, matching is case-sensitive and hidden files only match a pattern with a leading dot.
    """
    segments = [""]
    for token in _GLOB_TOKEN_RE.findall(pattern):
        if token == "*":
            segments.append("")
        else:
            segments[-1] += _glob_token_to_regex(token)
    # The leftmost match of a segment between two stars always suffices, so use atomic groups to avoid backtracking.
    middle = "".join(f"(?>.*?{segment})" for segment in segments[1:-1])
    suffix = f".*{segments[-1]}" if len(segments) > 1 else ""
    not_hidden = "" if pattern.startswith(".") else r"(?!\.)"
    return rf"(?s)\A{not_hidden}{segments[0]}{middle}{suffix}\z"


def _glob_token_to_regex(token: str) -> str:
    if token == "?":
        return "."
    if len(token) == 1:
        return _escape_regex_char(token)
    negated = token.startswith("[!")
    members = _CHAR_CLASS_MEMBER_RE.findall(token[2:-1] if negated else token[1:-1])
    bounds = [(low, high or low) for low, high in members]
    ranges = "".join(
        f"{_escape_regex_char(low)}-{_escape_regex_char(high)}"
        for low, high in bounds
        if low <= high
    )
    if not ranges:
        return "." if negated else "(?!)"
    return f"[^{ranges}]" if negated else f"[{ranges}]"


def _escape_regex_char(character: str) -> str:
    return (
        character
        if character.isascii() and character.isalnum()
        else rf"\x{{{ord(character):x}}}"
    )


def matches_any_glob(name: ColumnOrName, *patterns: str) -> Column:
    """Check whether ``name`` matches any of the glob ``patterns``. Extension globs such as ``*.png`` need no regex."""
    name = as_column(name)
    is_visible = ~name.startswith(".")
    conditions = []
    for pattern in dict.fromkeys(patterns):
        if extension_match := _EXTENSION_GLOB_RE.fullmatch(pattern):
            conditions.append(name.endswith(extension_match[1]) & is_visible)
        else:
            conditions.append(name.rlike(shell_pattern_regex(pattern)))
    return reduce(operator.or_, conditions)


@cache
def is_listed(file_pattern: str = DEFAULT_PATTERN) -> Column:
    """Check whether the file name in ``image_path`` matches ``file_pattern`` or an always-included pattern.

    Using a single predicate avoids duplicates when a file matches several patterns.
    """
    return matches_any_glob(file_name(), file_pattern, *ALWAYS_INCLUDED_PATTERNS)


def has_wildcards(pattern: str) -> bool:
    """Check whether a glob pattern contains a wildcard or a character class."""
    return any(
        len(token) > 1 or token in "*?" for token in _GLOB_TOKEN_RE.findall(pattern)
    )


def is_listed_under(
    directory_pattern: str, file_pattern: str = DEFAULT_PATTERN
) -> Column:
    """Check whether ``image_path`` is included in a run over ``directory_pattern``.

    Both arguments may contain wildcards and slashes. A wildcard never matches a slash or the leading dot of a name.
    """
    parts, conditions = F.split("image_path", "/"), []
    subdir, name_glob = posixpath.split(file_pattern)
    for folder, globs in [
        (posixpath.join(directory_pattern, subdir), [name_glob]),
        (directory_pattern, ALWAYS_INCLUDED_PATTERNS),
    ]:
        levels = [*([level] for level in folder.rstrip("/").split("/")), globs]
        matches = (
            matches_any_glob(F.get(parts, depth), *patterns)
            for depth, patterns in enumerate(levels)
        )
        conditions.append(reduce(operator.and_, matches, F.size(parts) == len(levels)))
    return reduce(operator.or_, conditions)
