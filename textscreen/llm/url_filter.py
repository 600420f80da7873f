"""Allow or block URLs using a broadcast trie over reversed host labels and path segments."""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    regexp_extract,
    struct,
    translate,
)

from textscreen.llm.wide_rows import search_model_shards
from textscreen.operators.lookups import collect_in_chunks
from textscreen.session import broadcast

VERDICTS = ("allow", "block")
RULES_SCHEMA = "host string, path string, verdict string"
# Bytes of the rules table per trie. A trie uses several times as much memory in a Python worker.
TRIE_BYTES = 16 << 20


class Match(NamedTuple):
    """A matching rule. Tuple order sets precedence: longer host, then longer path, then block."""

    host_length: int
    path_length: int
    verdict: str
    rule: str


_MATCH_SCHEMA = (
    "struct<host_length: int, path_length: int, verdict: string, rule: string>"
)
_ARROW_MATCH_TYPE = pa.struct(
    zip(Match._fields, [pa.int32(), pa.int32(), pa.string(), pa.string()])
)
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class RuleTrie:
    """A trie of rules, keyed by reversed host labels followed by complete path segments.

    The tail of a rule's path, after its last slash, is stored at the node and matched as a segment
    prefix. Nodes are integer ids. Path edges start with a slash, so they can't collide with labels.
    """

    def __init__(self, rules: Iterable[tuple[str, str | None, str]]) -> None:
        self._steps: dict[tuple[int, str], int] = {}
        self._endings: dict[tuple[int, str], Match] = {}
        self._ending_lengths: dict[int, tuple[int, ...]] = {}
        for host, path, verdict in rules:
            if not host or "/" in host or verdict not in VERDICTS:
                raise ValueError(
                    f"A rule needs a host and one of {VERDICTS}: {host, verdict}"
                )
            self._add(host.translate(_LOWER_CASE), path or "", verdict)

    def _add(self, host: str, path: str, verdict: str) -> None:
        *segments, tail = path.split("/")
        node = 0
        for edge in [
            *reversed(host.split(".")),
            *(f"/{segment}" for segment in segments),
        ]:
            node = self._steps.setdefault((node, edge), len(self._steps) + 1)
        match = Match(len(host), len(path), verdict, host + path)
        self._endings[node, tail] = max(match, self._endings.get((node, tail), match))
        self._ending_lengths[node] = tuple(
            {*self._ending_lengths.get(node, ()), len(tail)}
        )

    def longest_match(self, host: str, path: str) -> Match | None:
        """Return the highest-precedence rule matching a URL, or None if there is no match."""
        return max(self._matches(host, path.split("/")), default=None)

    def _matches(self, host: str, segments: list[str]) -> Iterator[Match]:
        host_node = 0
        for label in reversed(host.split(".")):
            if (host_node := self._steps.get((host_node, label))) is None:
                return
            node = host_node
            for segment in segments:
                for length in self._ending_lengths.get(node, ()):
                    if match := self._endings.get((node, segment[:length])):
                        yield match
                if (node := self._steps.get((node, f"/{segment}"))) is None:
                    break


def url_parts(url: Column | str) -> tuple[Column, Column]:
    """Extract a URL's host and path; both are empty if it is null or has no ``://``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased. The
    path runs from the end of the host to the next ``?`` or ``#``.
    """
    url_or_empty = coalesce(url, lit(""))
    host, path = (
        regexp_extract(url_or_empty, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` for the ``url`` of every row of ``pages``.

    ``rules`` follows ``RULES_SCHEMA``. A rule matches its host and all subdomains if its path is a
    prefix of the URL's path; a null path matches any. Precedence goes to the longest host, then the
    longest path, then block. Unmatched URLs, including null or empty ones, get a null ``rule`` and
    the ``default`` verdict. URLs may have any length, and duplicate rows get the same verdict.
    Existing columns are kept, except those with the four new names, which are replaced. Empty input
    produces an empty result.

    A single trie needs no shuffle. Rules exceeding ``trie_bytes`` are split across several tries,
    each with its own scan of the URLs, and the matches are joined back to the pages.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default verdict must be one of {VERDICTS}")
    host, path = url_parts("url")
    parsed = pages.select(
        struct("*").alias("page"), host.alias("host"), path.alias("path")
    )
    match_exprs = map(
        _longest_match, collect_in_chunks(rules, ["host", "path"], trie_bytes)
    )
    matched = search_model_shards(
        parsed, concat("host", "path"), match_exprs, isnotnull, array_max
    )
    new_cols = ("host", "path", "rule", "verdict")
    return matched.select(
        *(
            col("page")[name].alias(name)
            for name in pages.columns
            if name.lower() not in new_cols
        ),
        "host",
        "path",
        "found.rule",
        coalesce("found.verdict", lit(default)).alias("verdict"),
    )


def _longest_match(rules: pa.Table) -> Column:
    columns = (rules[name].to_pylist() for name in ("host", "path", "verdict"))
    broadcast_trie = broadcast(RuleTrie(zip(*columns)))

    @arrow_udf(_MATCH_SCHEMA)
    def longest_match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matches = map(
            broadcast_trie.value.longest_match, hosts.to_pylist(), paths.to_pylist()
        )
        return pa.array(list(matches), _ARROW_MATCH_TYPE)

    return longest_match("host", "path")
