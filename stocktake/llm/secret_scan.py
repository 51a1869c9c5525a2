"""Secrets in texts, found through a trigram inverted index.

Every match of a rule's pattern contains certain character trigrams. The index lists, for each
trigram that some rule needs, the documents that contain it. Intersecting those lists leaves few
candidates for each rule, and only they are searched with its pattern. A pattern without such
trigrams is searched for in every text. All work on texts uses built-in Spark functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more.

    Patterns use the syntax that Java's and Python's regular expressions share.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


#: Spans that start together are listed in the order of these rules.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)

#: A Boolean query in disjunctive form: a text must contain all trigrams of one of the sets.
Query = frozenset[frozenset[str]]

#: Alternatives of a pattern are written out up to so many; beyond, that part asks for no trigram.
MOST_STRINGS = 64

_ANY: Query = frozenset([frozenset()])


def _both(a: Query, b: Query) -> Query:
    joined = {x | y for x in a for y in b}
    return frozenset(x for x in joined if not any(y < x for y in joined))


def _either(queries: list[Query]) -> Query:
    joined = set().union(*queries)
    return frozenset(x for x in joined if not any(y < x for y in joined))


def _asks(strings: set[str]) -> Query:
    """What a text must contain if it contains one of the strings."""
    return _either([frozenset([frozenset(s[i:i + 3] for i in range(len(s) - 2))]) for s in strings])


def _spelled(node: tuple) -> tuple[set[str] | None, Query]:
    """The strings that a pattern's node matches if they are few, else None; and its query."""
    kind, value = str(node[0]), node[1]
    if kind == "LITERAL":
        return {chr(value).lower()}, _ANY
    if kind == "IN" and all(str(k) == "LITERAL" for k, _ in value):
        return {chr(c).lower() for _, c in value}, _ANY
    if kind == "SUBPATTERN":
        return _sequence(value[-1])
    if kind == "BRANCH":
        found = [_sequence(branch) for branch in value[1]]
        if all(strings is not None for strings, _ in found):
            return set().union(*(strings for strings, _ in found)), _ANY
        return None, _either([query if strings is None else _asks(strings) for strings, query in found])
    if kind == "MAX_REPEAT":
        least, most, inner = value
        strings, query = _sequence(inner)
        if (least, most) == (0, 1) and strings is not None:
            return strings | {""}, _ANY
        return None, _ANY if least == 0 else query if strings is None else _asks(strings)
    return None, _ANY


def _sequence(nodes) -> tuple[set[str] | None, Query]:
    run, query, whole = {""}, _ANY, True
    for node in nodes:
        strings, own = _spelled(node)
        if strings is None or len(run) * len(strings) > MOST_STRINGS:
            query = _both(_both(query, _asks(run)), own if strings is None else _asks(strings))
            run, whole = {""}, False
        else:
            run = {a + b for a, b in product(run, strings)}
    return (run, _ANY) if whole else (None, _both(query, _asks(run)))


def trigram_query(pattern: str) -> Query | None:
    """Trigrams (lower case) that every match of ``pattern`` contains; None if none is certain."""
    strings, query = _sequence(re._parser.parse(pattern))
    query = query if strings is None else _asks(strings)
    return None if frozenset() in query else query


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: a row (trigram, doc_id) for each text that contains one of ``trigrams``."""
    text = docs.select(F.col("doc_id"), F.lower("text").alias("text"))
    found = F.filter(F.array(*(F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in trigrams)), F.isnotnull)
    return text.select(F.explode(found).alias("trigram"), "doc_id")


def candidates(postings: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """Documents whose postings satisfy a rule's query: doc_id and the kinds to search it for."""
    clauses = [(kind, number, bit, trigram, 2 ** len(clause) - 1) for kind, query in queries.items()
               for number, clause in enumerate(sorted(map(sorted, query))) for bit, trigram in enumerate(clause)]
    fields = ("kind", "clause", "bit", "trigram", "all_bits")
    table = postings.sparkSession.range(1).select(F.inline(F.array(*(
        F.struct(*(F.lit(value).alias(name) for name, value in zip(fields, clause))) for clause in clauses))))
    met = postings.join(F.broadcast(table), "trigram").groupBy("doc_id", "kind", "clause", "all_bits").agg(
        F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    return met.where("bits = all_bits").groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


def rule_spans(text: Column, rule: Rule, order: int) -> Column:
    """Matches of one rule as an array of (start, order, kind, end), in code points, end exclusive.

    The lengths of the matches and of the text between them give the positions.
    """
    pattern, none = F.lit(rule.pattern), "array<struct<start:int,place:int,kind:string,end:int>>"
    between = F.transform(F.split(text, rule.pattern, -1), F.char_length)
    whole = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.char_length)
    part = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.char_length) if rule.group else whole

    def step(done: Column, match: Column) -> Column:
        start = done["at"] + match["between"]
        end = start + match["whole"]
        span = F.struct(start.alias("start"), F.lit(order).alias("place"), F.lit(rule.kind).alias("kind"),
                        end.alias("end"))
        return F.struct(end.alias("at"), F.when(match["part"] >= rule.least, F.array_append(done["spans"], span))
                        .otherwise(done["spans"]).alias("spans"))

    matches = F.slice(F.arrays_zip(between.alias("between"), whole.alias("whole"), part.alias("part")), 1, F.size(whole))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(none).alias("spans"))
    return F.when(F.rlike(text, pattern), F.aggregate(matches, begin, step, lambda done: done["spans"])).otherwise(
        F.array().cast(none))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every row of ``docs`` as struct ``row``, with its sorted ``spans`` (start, place, kind, end).

    Null texts count as empty. Rows without doc_id are not in the index and are searched with all
    rules. Rows that repeat a doc_id share their candidates and are each searched.
    """
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    asked = {kind: query for kind, query in queries.items() if query is not None}
    packed = docs.select(F.struct("*").alias("row"))
    kinds = F.lit(None).cast("array<string>")
    if asked:
        trigrams = sorted(set().union(*(clause for query in asked.values() for clause in query)))
        hits = candidates(trigram_postings(docs.where("doc_id IS NOT NULL"), trigrams), asked)
        hits = hits.withColumnRenamed("doc_id", "hit_id").hint("shuffle_hash")
        packed = packed.join(hits, F.col("row.doc_id") == F.col("hit_id"), "left")
        kinds = F.col("kinds")
    text = F.coalesce(F.col("row.text"), F.lit(""))
    empty = F.array().cast("array<struct<start:int,place:int,kind:string,end:int>>")
    spans = [rule_spans(text, rule, k) if queries[rule.kind] is None else
             F.when(F.col("row.doc_id").isNull() | F.array_contains(kinds, rule.kind), rule_spans(text, rule, k))
             .otherwise(empty) for k, rule in enumerate(rules)]
    return packed.select("row", F.array_sort(reduce(F.concat, spans)).alias("spans"))


def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in text replaced by ``mask``; overlapping spans become one.

    A column n_chars, if there is one, follows the new text. Rows without secrets stay as they are.
    """
    def step(done: Column, span: Column) -> Column:
        between = F.substring(F.col("row.text"), done["at"] + 1, span["start"] - done["at"])
        apart = (done["at"] == 0) & (done["out"] == "") | (span["start"] >= done["at"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(apart, F.concat(done["out"], between, F.lit(mask))).otherwise(done["out"]).alias("out"))

    masked = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step, lambda done: F.concat(
        done["out"], F.substring(F.col("row.text"), done["at"] + 1, F.char_length("row.text"))))
    found = find_secrets(docs, rules).withColumn("masked", F.when(F.size("spans") > 0, masked))
    new = {"text": F.coalesce(F.col("masked"), F.col("row.text")),
           "n_chars": F.coalesce(F.char_length("masked").cast("long"), F.col("row.n_chars"))
           if "n_chars" in docs.columns else None}
    return found.select(*(new[name].alias(name) if name in new else F.col("row")[name].alias(name)
                          for name in docs.columns))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of each document: counts of the common kinds, their digest, and all spans as text."""
    found = find_secrets(read_table(spark, base_dir, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    common = F.filter("spans", lambda s: s["place"] < 3)
    return found.select("row.doc_id", of("assign").alias("n_assign"), of("access").alias("n_access"),
                        of("hex").alias("n_hex"), F.sha2(listed(common), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
