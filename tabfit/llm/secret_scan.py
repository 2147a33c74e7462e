"""Find secrets in texts with regular expressions behind a trigram index.

Each rule's expression is turned into a Boolean query on trigrams that every
match must contain.  An inverted index from trigram to document answers the
query, and only those documents are searched with the expression itself.  A
rule that guarantees no trigram searches every document.  Everything runs as
DataFrame expressions.
"""

from __future__ import annotations

import itertools
import re
from dataclasses import dataclass
from functools import reduce
from re import _constants as parts

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfit.llm.scratch import Scratch


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds a secret; matches whose ``group`` is shorter than ``least`` are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
MORE_RULES = (
    Rule("hub", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("private", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
MOST_STRINGS = 64
SPAN = "struct<kind: string, start: int, end: int>"


def _strings(items) -> set[str] | None:
    """All lower-case strings that the parsed ``items`` can match, or None if too many."""
    found = {""}
    for op, value in items:
        if op is parts.LITERAL:
            new = {chr(value).lower()}
        elif op is parts.IN and all(o is parts.LITERAL for o, _ in value):
            new = {chr(v).lower() for _, v in value}
        elif op is parts.SUBPATTERN:
            new = _strings(value[-1])
        elif op is parts.BRANCH:
            options = [_strings(x) for x in value[1]]
            new = None if None in options else set().union(*options)
        elif op is parts.MAX_REPEAT and value[1] == 1 and (one := _strings(value[2])) is not None:
            new = one | ({""} if value[0] == 0 else set())
        else:
            new = None
        if new is None or len(found) * len(new) > MOST_STRINGS:
            return None
        found = {a + b for a, b in itertools.product(found, new)}
    return found


def trigram_query(pattern: str) -> list[set[frozenset[str]]]:
    """What every match of ``pattern`` contains, as lower-case trigrams.

    Each element of the list must hold; it holds if all trigrams of one of
    its sets occur.  An empty list means that nothing is guaranteed.
    """
    query, run = [], []
    for item in [*re._parser.parse(pattern.replace("((?i)", "(")), None]:
        if item is not None and _strings([*run, item]) is not None:
            run.append(item)
            continue
        texts = _strings(run)
        if min(map(len, texts)) >= 3:
            sets = {frozenset(t[i : i + 3] for i in range(len(t) - 2)) for t in texts}
            query.append({s for s in sets if not any(o < s for o in sets)})
        run = [item] if item is not None and _strings([item]) is not None else []
    return query


def trigram_postings(docs: DataFrame, trigrams: list[str], text: str, key: str) -> DataFrame:
    """The inverted index of ``trigrams``: rows ``trigram``, ``id`` for documents that hold it."""
    low = docs.select(F.col(key).alias("id"), F.lower(text).alias("low")).where("id is not null and low is not null")
    held = [F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams]
    return low.select("id", F.explode(F.array_compact(F.array(*held))).alias("trigram")).distinct()


def candidates(postings: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Intersect postings: rows ``id``, ``rules`` (kinds whose trigram query the document meets)."""

    def met(query) -> Column:
        every = [reduce(Column.__or__, (_has(s) for s in sorted(options, key=sorted))) for options in query]
        return reduce(Column.__and__, every)

    def _has(trigrams: frozenset[str]) -> Column:
        return reduce(Column.__and__, (F.array_contains("held", t) for t in sorted(trigrams)))

    kinds = [F.when(met(q), F.lit(r.kind)) for r in rules if (q := trigram_query(r.pattern))]
    held = postings.groupBy("id").agg(F.collect_set("trigram").alias("held"))
    return held.select("id", F.array_compact(F.array(*kinds)).alias("rules")).where("size(rules) > 0")


def spans_of(text: Column, rule: Rule) -> Column:
    """Matches of ``rule`` as an array of kind, start and end in code points."""
    pattern = F.lit(rule.pattern)
    pairs = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit")
    )

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.coalesce(F.length(pair["hit"]), F.lit(0))
        span = F.array(F.struct(F.lit(rule.kind).alias("kind"), start.alias("start"), end.alias("end")))
        whole = F.length(F.regexp_extract(pair["hit"], rule.pattern, rule.group)) >= rule.least
        return F.struct(end.alias("at"), F.when(whole, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    none = F.array().cast(f"array<{SPAN}>")
    found = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda s: s["spans"])
    return F.when(text.rlike(rule.pattern), found).otherwise(none)


def find_secrets(
    docs: DataFrame, rules: tuple[Rule, ...] = (*BASE_RULES, *MORE_RULES), text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """Each document (``doc``) with its ``spans``: kind, start and end of each match.

    Positions count code points, ends are exclusive, and spans are in order of
    start and then of the rules.  Matches of one rule do not overlap; those of
    different rules may.  Null and empty texts have no spans.  Documents with a
    null key are not in the index and are searched with every rule; rows that
    share a key are searched if any of them is a candidate.
    """
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    trigrams = sorted({t for q in queries.values() for options in q for s in options for t in s})
    rows = docs.select(F.struct("*").alias("doc"), F.col(key).alias("id"))
    if trigrams:
        postings = Scratch(docs.sparkSession, "secrets").save(trigram_postings(docs, trigrams, text, key), "postings")
        rows = rows.join(candidates(postings, rules), "id", "left")
    found = []
    for rule in rules:
        spans = spans_of(F.col(f"doc.{text}"), rule)
        if queries[rule.kind]:
            wanted = F.col("id").isNull() | F.coalesce(F.array_contains("rules", rule.kind), F.lit(False))
            spans = F.when(wanted, spans).otherwise(F.array().cast(f"array<{SPAN}>"))
        found.append(spans)
    place = F.create_map(*itertools.chain.from_iterable((F.lit(r.kind), F.lit(i)) for i, r in enumerate(rules)))
    keyed = F.transform(F.concat(*found), lambda s: F.struct(s["start"], place[s["kind"]].alias("place"), s.alias("span")))
    return rows.select("doc", F.transform(F.array_sort(keyed), lambda s: s["span"]).alias("spans"))


def masked(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """``text`` with every run of overlapping ``spans`` replaced by ``mask``."""

    def add(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        out = F.when(fresh, F.concat(state["out"], gap, F.lit(mask))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), out.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    tail = lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, add, tail)).otherwise(text)
