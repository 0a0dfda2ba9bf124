"""Secrets in texts: regular-expression rules behind a trigram inverted index.

From each rule's expression ``trigram_query`` derives which trigrams any
match must hold, as alternatives of sets.  The index lists, for each
trigram that some rule needs, the documents that hold it.  Intersecting the
lists gives each rule its candidates, and only those are searched with the
expression itself.  A rule whose matches need no trigram, such as a long run
of hexadecimal digits, searches every text.

Everything runs as Spark expressions; Python only prepares the rules.
"""

from __future__ import annotations

from functools import reduce
from itertools import product
from re import _constants as op
from re import _parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


class Rule(NamedTuple):
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# What follows the header of a private key: all up to its END line, or where that is missing its fields, its lines of
# Base64 and a shorter last one.  Line breaks may be written as \n.  Possessive repeats keep the search linear.
_LINE = r"(?:[\x20\t\r\n>]|\\[nrt])++"
_KEY_BODY = (r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]*PRIVATE KEY-----"
             rf"|(?:{_LINE}(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+(?:{_LINE}[A-Za-z0-9+/]{{40,}}+={{0,2}}+)*+"
             rf"(?:{_LINE}[A-Za-z0-9+/]++(?:={{1,2}}+|(?=[\r\n\\\"'])|(?![\s\S])))?+)")
#: Formats of well-known services' keys, beside the base rules.
SERVICE_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----" + _KEY_BODY),
)
RULES = BASE_RULES + SERVICE_RULES

#: Most candidate documents whose keys are sent to every task; more are matched by a shuffle join.
BROADCAST_ROWS = 200_000

_GAP = "\0"
_MOST_ALTERNATIVES = 64
_LARGEST_CLASS = 8
_SPAN = "struct<start:int,rank:int,end:int,kind:string>"


# -------------------------------------------------------------- trigram queries --

def trigram_query(pattern: str) -> list[set[str]] | None:
    """Alternatives of lower-case trigrams: a text with a match holds all trigrams of one of them.

    None if a match may hold no particular trigram.
    """
    alternatives = [
        {run[i:i + 3] for run in text.lower().split(_GAP) for i in range(len(run) - 2)}
        for text in _literals(_parser.parse(pattern))
    ]
    return alternatives if all(alternatives) else None


def _literals(parsed) -> list[str]:
    """Every way to match, as its fixed characters with gaps for the rest."""
    found = [""]
    for kind, value in parsed:
        options = [_GAP]
        if kind is op.LITERAL:
            options = [chr(value)]
        elif kind is op.AT:
            options = [""]
        elif kind is op.SUBPATTERN:
            options = _literals(value[-1])
        elif kind is op.BRANCH:
            options = [text for branch in value[1] for text in _literals(branch)]
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT):
            least, most, body = value
            once = _literals(body)
            if least:
                options = once if most == 1 else [text + _GAP for text in once]
            elif most == 1 and len(once) == 1 and _GAP not in once:
                options = ["", *once]
        elif kind is op.IN and len(value) <= _LARGEST_CLASS and all(k is op.LITERAL for k, _ in value):
            options = [chr(letter) for _, letter in value]
        found = list(dict.fromkeys(a + b for a, b in product(found, options)))
        if len(found) > _MOST_ALTERNATIVES:
            return [_GAP]
    return found


# ----------------------------------------------------------------------- search --

_COMMON_LETTERS = "etaoinsrhldcumfpgwybvkxjqz"


def _rarity(trigram: str) -> int:
    """Greater for trigrams that ordinary texts hold less often: of rare letters and signs."""
    return sum(_COMMON_LETTERS.find(letter) % 27 for letter in trigram)


def leading_trigrams(alternatives: list[set[str]]) -> list[str]:
    """One trigram for each alternative, as few different ones as possible and rare ones first."""
    leads: dict[int, str] = {}
    while len(leads) < len(alternatives):
        left = [i for i in range(len(alternatives)) if i not in leads]
        best = max(sorted({t for i in left for t in alternatives[i]}),
                   key=lambda t: (sum(t in alternatives[i] for i in left), _rarity(t)))
        leads |= {i: best for i in left if best in alternatives[i]}
    return [leads[i] for i in range(len(alternatives))]


def candidates(docs: DataFrame, rules: dict[str, list[set[str]]], key: str, text: str) -> DataFrame:
    """``(_key, _rules)``: the rules whose trigram query each document meets, where there are any.

    Every text is searched for the leading trigrams only.  A further trigram
    is listed where a leading one that it goes with is found.
    """
    alternatives = [alternative for query in rules.values() for alternative in query]
    leads = leading_trigrams(alternatives)
    led_by: dict[str, set[str]] = {}
    for lead, alternative in zip(leads, alternatives):
        for trigram in alternative - set(leads):
            led_by.setdefault(trigram, set()).add(lead)

    def holds(trigram: str) -> Column:
        return F.contains("_text", F.lit(trigram))

    lower = docs.select(F.col(key).alias("_key"), F.lower(text).alias("_text"))
    led = lower.withColumn("_leads", F.array_compact(F.array(*(F.when(holds(t), F.lit(t)) for t in sorted(set(leads))))))
    further = F.array_compact(F.array(*(
        F.when(F.arrays_overlap("_leads", F.array(*map(F.lit, sorted(by)))) & holds(t), F.lit(t))
        for t, by in sorted(led_by.items()))))
    postings = led.select("_key", F.explode(
        F.when(F.size("_leads") > 0, F.concat("_leads", further))).alias("trigram"))
    documents = postings.groupBy("_key").agg(F.collect_set("trigram").alias("held"))
    met = F.array_compact(F.array(*(
        F.when(reduce(Column.__or__, (
            F.size(F.array_except(F.array(*map(F.lit, sorted(alternative))), "held")) == 0 for alternative in query
        )), F.lit(kind)) for kind, query in rules.items())))
    return documents.select("_key", met.alias("_rules")).where(F.size("_rules") > 0)


def with_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, key: str = "doc_id", text: str = "text",
                 column: str = "secrets") -> DataFrame:
    """``docs`` with a column of the secrets found in each text, in order.

    A secret has ``start`` and ``end`` (code points, end exclusive), ``kind``
    and the ``rank`` of its rule.  Each rule finds its leftmost matches that
    don't overlap; secrets of different rules may.  A null text has none.
    Repeated and null keys are allowed.  A column that has the new one's name
    is replaced; others may have any name.
    """
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    indexed = {kind: query for kind, query in queries.items() if query}
    columns = docs.drop(column).columns
    own = [f"own{i}" for i in range(len(columns))]
    key, text = own[columns.index(key)], own[columns.index(text)]
    searched = docs.drop(column).toDF(*own)
    if indexed:
        chosen = cut_lineage(candidates(searched, indexed, key, text))
        if chosen.count() <= BROADCAST_ROWS:
            chosen = F.broadcast(chosen)
        searched = searched.join(chosen, F.col(key).eqNullSafe(F.col("_key")), "left")
    for rank, rule in enumerate(rules):
        matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
        if rule.kind in indexed:
            matches = F.when(F.array_contains("_rules", rule.kind), matches)
        searched = searched.withColumn(f"_found{rank}", matches)
    spans = [_spans(rule, rank, text, f"_found{rank}") for rank, rule in enumerate(rules)]
    named = [F.col(c).alias(name) for c, name in zip(own, columns)]
    return searched.select(*named, F.array_sort(F.concat(*spans)).alias(column))


def _spans(rule: Rule, rank: int, text: str, matches: str) -> Column:
    """Places of a rule's matches, from their lengths and those of the texts between them."""
    none = F.array().cast(f"array<{_SPAN}>")
    values = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("before"), F.col(matches).alias("match"),
                         values.alias("value"))

    def add(state, part):
        start = (state["at"] + F.length(part["before"])).cast("int")
        end = (start + F.coalesce(F.length(part["match"]), F.lit(0))).cast("int")
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(rule.kind).alias("kind")).cast(_SPAN)
        found = F.when(F.length(part["value"]) >= rule.least, F.array(span)).otherwise(none)
        return F.struct(end.alias("at"), F.concat(state["found"], found).alias("found"))

    start = F.struct(F.lit(0).alias("at"), none.alias("found"))
    return F.when(F.size(matches) > 0, F.aggregate(parts, start, add, lambda state: state["found"])).otherwise(none)


def masked(text: str = "text", secrets: str = "secrets") -> Column:
    """The text with every secret replaced by its kind in brackets; overlapping secrets share one replacement."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def cut(state, secret):
        kept = F.substring(text, state["at"] + 1, secret["start"] - state["at"])
        return F.when(secret["start"] >= state["at"], F.struct(
            secret["end"].alias("at"), F.concat(state["out"], kept, F.lit("["), secret["kind"], F.lit("]")).alias("out"),
        )).otherwise(F.struct(F.greatest(state["at"], secret["end"]).alias("at"), state["out"].alias("out")))

    rest = F.aggregate(secrets, start, cut, lambda s: F.concat(
        s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(secrets) > 0, rest).otherwise(F.col(text))
