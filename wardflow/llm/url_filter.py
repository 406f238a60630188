"""Allow or block URLs using a broadcast trie of reversed host labels and path segments.

A rule matches its host and all subdomains when its path is a prefix of the URL's path. The longest
matching rule takes precedence; ties go to the longer host, then to a block rule.

The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The
path runs from there to ``?`` or ``#``. Both are empty for a null URL or one without ``://``. Rows
are processed independently, without a shuffle. Output columns overwrite any with the same name.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, concat, lit, regexp_extract, translate

from wardflow.llm.batches import BatchTransform, add_columns, broadcast_value

ALLOW, BLOCK = "allow", "block"

# Maximum total length of the rules in one trie, which bounds the broadcast size.
MAX_RULE_CHARACTERS = 2**25

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str = ""

    def precedence(self) -> tuple[int, int, bool]:
        return len(self.host) + len(self.path), len(self.host), self.verdict == BLOCK


@dataclass(slots=True)
class _Node:
    """Trie node. Rules can end mid-segment, so they are keyed by last segment length and text."""

    children: dict[str, "_Node"] = field(default_factory=dict)
    endings: dict[int, dict[str, Rule]] = field(default_factory=dict)

    def descend(self, keys: Iterable[str]) -> Iterator["_Node"]:
        node = self
        yield node
        for key in keys:
            if not (node := node.children.get(key)):
                return
            yield node


class RuleTrie:
    """Trie of host labels, then path segments, separated by ``/``, which is never a host label."""

    def __init__(self, rules: Iterable[Rule]):
        self._root, total_chars = _Node(), 0
        for verdict, host, path in rules:
            if (
                verdict not in (ALLOW, BLOCK)
                or not host
                or "/" in host
                or path[:1] not in "/"
            ):
                raise ValueError(f"not a rule: {verdict} {host!r} {path!r}")
            if (
                total_chars := total_chars + len(host) + len(path)
            ) > MAX_RULE_CHARACTERS:
                raise ValueError(f"the rules exceed {MAX_RULE_CHARACTERS} characters")
            self._add(Rule(verdict, host.translate(_LOWER_CASE), path))

    def _add(self, rule: Rule) -> None:
        *segments, last_segment = rule.path.split("/")
        node = self._root
        for key in (*reversed(rule.host.split(".")), "/", *segments):
            node = node.children.setdefault(key, _Node())
        endings = node.endings.setdefault(len(last_segment), {})
        endings[last_segment] = max(
            rule, endings.get(last_segment, rule), key=Rule.precedence
        )

    def longest_match(self, host: str, path: str) -> Rule | None:
        return max(self._matches(host, path), key=Rule.precedence, default=None)

    def _matches(self, host: str, path: str) -> Iterator[Rule]:
        segments = path.split("/")
        for host_node in self._root.descend(reversed(host.split("."))):
            path_root = host_node.children.get("/")
            for node, segment in zip(
                path_root.descend(segments) if path_root else (), segments
            ):
                matches = (
                    rules.get(segment[:length])
                    for length, rules in node.endings.items()
                )
                yield from filter(None, matches)


def apply_url_rules(
    pages: DataFrame, rules: Iterable[Rule], default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, its best-matching ``rule`` and ``verdict``.

    If no rule matches, ``rule`` is null and the verdict is ``default``.
    """
    get_trie = broadcast_value(pages, RuleTrie(rules))

    def make_transform() -> BatchTransform:
        trie = get_trie()

        def match_rules(addresses: pa.Array) -> tuple[list, list]:
            parts = (address.partition("/") for address in addresses.to_pylist())
            best_matches = [
                trie.longest_match(host, slash + rest) for host, slash, rest in parts
            ]
            rule_names = [rule and rule.host + rule.path for rule in best_matches]
            return rule_names, [
                rule.verdict if rule else default for rule in best_matches
            ]

        return match_rules

    url = coalesce("url", lit(""))
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed = pages.withColumns({"host": host, "path": path})
    return add_columns(
        parsed, concat("host", "path"), "rule string, verdict string", make_transform
    )
