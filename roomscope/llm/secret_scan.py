"""Find credentials in documents through a trigram inverted index.

Every rule is a regular expression.  From its syntax tree a Boolean query over
trigrams is derived: text can match only if it holds those trigrams.  The
documents' postings for the trigrams in use are intersected per rule, and only
the candidates are searched with the expression itself.  A rule without any
mandatory trigram, such as a run of hexadecimal digits, searches every text.

Everything runs as Spark expressions; no Python runs on the executors.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from itertools import product
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least
    ``min_length`` characters.  The expression must mean the same to Java and
    Python and must match ASCII text only."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# In order of precedence where two spans start at the same character.
SECRET_RULES = (
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 20),
    SecretRule("hex", r"[0-9a-f]{24,}", 0, 24),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
BASE_KINDS = ("assign", "access", "hex")

# Alternatives kept while literal runs are multiplied out; beyond it a run is
# cut, which only makes the query weaker.
MAX_ALTERNATIVES = 32
# Matches whose positions are added up together.  Growing an array copies it, so
# one array for all matches would take time with the square of their number.
MATCH_BLOCK = 256

_parser = re._parser


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """The trigrams that any match of ``pattern`` must hold, lower-cased.

    The result is a conjunction of groups; a group is a list of alternatives,
    each a set of trigrams that must all occur.  An empty list means that the
    expression has no mandatory trigram.
    """
    groups: list[list[frozenset[str]]] = []

    def close(run: set[str]) -> None:
        sets = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in run}
        if all(sets):  # an alternative that asks for more than another adds nothing
            groups.append(sorted((s for s in sets if not any(t < s for t in sets)), key=sorted))

    def strings(op, arg) -> set[str] | None:
        """Every string that one syntax node matches, or None if too many."""
        if op is _parser.LITERAL:
            return {chr(arg).lower()}
        if op is _parser.IN and len(arg) <= 8 and all(o is _parser.LITERAL for o, _ in arg):
            return {chr(a).lower() for _, a in arg}
        if op is _parser.SUBPATTERN:
            return joined(arg[3])
        if op is _parser.BRANCH:
            parts = [joined(branch) for branch in arg[1]]
            return None if None in parts else set().union(*parts)
        if op is _parser.MAX_REPEAT and arg[1] is not _parser.MAXREPEAT and arg[1] <= 2:
            one = joined(arg[2])
            return None if one is None else {"".join(p) for n in range(arg[0], arg[1] + 1)
                                             for p in product(one, repeat=n)}
        return None

    def joined(nodes) -> set[str] | None:
        out = {""}
        for op, arg in nodes:
            part = strings(op, arg)
            if part is None or len(out) * len(part) > MAX_ALTERNATIVES:
                return None
            out = {a + b for a in out for b in part}
        return out

    def walk(nodes) -> None:
        run = {""}
        for op, arg in nodes:
            part = strings(op, arg)
            if part is not None and len(run) * len(part) <= MAX_ALTERNATIVES:
                run = {a + b for a in run for b in part}
                continue
            close(run)
            run = part if part is not None else {""}
            if part is None and op is _parser.SUBPATTERN:
                walk(arg[3])
        close(run)

    walk(_parser.parse(pattern))
    return groups


def _postings(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index over the given trigrams: one row per trigram and
    document that holds it, in any letter case."""
    held = F.transform(
        F.array(F.lower("text")),
        lambda low: F.filter(F.array(*[F.lit(t) for t in trigrams]), lambda t: F.contains(low, t)),
    )
    return texts.select("doc_id", F.explode(held[0]).alias("trigram"))


def _candidates(postings: DataFrame, queries: dict[str, list]) -> DataFrame:
    """Per document, whether its postings satisfy each rule's Boolean query."""
    def satisfied(query) -> Column:
        return reduce(and_, [
            reduce(or_, [reduce(and_, [F.bool_or(F.col("trigram") == t) for t in sorted(alternative)])
                         for alternative in group])
            for group in query
        ])

    return postings.groupBy("doc_id").agg(*[satisfied(q).alias(f"may_{kind}") for kind, q in queries.items()])


def _spans(text: Column, rule: SecretRule, order: int) -> Column:
    """Leftmost, non-overlapping matches of a rule as (start, kind order, end)
    in code points: the pieces between matches give the distances."""
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("before"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
    )
    none = F.expr("cast(array() as array<struct<start:int,kind:int,end:int>>)")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def step(acc, x):
        begin = acc["at"] + F.length(x["before"])
        end = begin + F.coalesce(F.length(x["match"]), F.lit(0))
        one = F.array(F.struct(begin.alias("start"), F.lit(order).alias("kind"), end.alias("end")))
        keep = F.length(x["value"]) >= rule.min_length
        return F.struct(end.alias("at"), F.when(keep, F.concat(acc["spans"], one)).otherwise(acc["spans"]).alias("spans"))

    def blocks(matches: Column) -> Column:
        """Each block's length in the text and its spans, counted from its start."""
        firsts = F.sequence(F.lit(1), F.size(matches), F.lit(MATCH_BLOCK))
        return F.transform(firsts, lambda i: F.aggregate(F.slice(matches, i, F.lit(MATCH_BLOCK)), start, step))

    def moved(parts: Column) -> Column:
        """All spans, counted from the start of the text."""
        starts = F.aggregate(parts, F.array(F.lit(0)),
                             lambda acc, part: F.concat(acc, F.array(F.element_at(acc, -1) + part["at"])))
        return F.flatten(F.transform(F.arrays_zip(parts.alias("part"), starts.alias("at")), lambda x: F.transform(
            F.coalesce(x["part"]["spans"], none), lambda s: F.struct(
                (s["start"] + x["at"]).alias("start"), s["kind"].alias("kind"), (s["end"] + x["at"]).alias("end")))))

    # One-element arrays hold a value that is used more than once.
    parts = F.transform(F.array(found), blocks)
    return F.when(F.regexp_like(text, pattern), F.transform(parts, moved)[0]).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = SECRET_RULES) -> DataFrame:
    """Every row's ``doc_id`` with its ``secrets``, an array of
    (start, end, kind) in order of start and then of the rules.

    Positions are code points, end exclusive.  A null text counts as empty
    and has no secrets.  Rows are never merged: a repeated row is reported as
    often as it occurs, also when its id is null.  Other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    trigrams = sorted({t for q in queries.values() for group in q for alternative in group for t in alternative})
    if queries:
        may = _candidates(_postings(texts, trigrams), queries).withColumnRenamed("doc_id", "may_id")
        texts = texts.join(may, F.col("doc_id").eqNullSafe(F.col("may_id")), "left")
    per_rule = [
        F.when(F.col(f"may_{r.kind}"), _spans(F.col("text"), r, i)) if r.kind in queries
        else _spans(F.col("text"), r, i)
        for i, r in enumerate(rules)
    ]
    spans = F.array_sort(F.flatten(F.array_compact(F.array(*per_rule))))
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    return texts.select("doc_id", F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), kinds[s["kind"]].alias("kind"))).alias("secrets"))


def secret_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of every stored document: counts of the three base kinds, a
    digest of their positions, and all spans as ``kind:start:end``."""
    found = find_secrets(spark.read.parquet(f"{tables}/documents.parquet"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id", *[count(kind) for kind in BASE_KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
    )
