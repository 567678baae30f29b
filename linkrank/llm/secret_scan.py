"""Secret scans with a trigram index.

From each rule's pattern a Boolean query over trigrams is derived: every match
contains certain literal strings, so its text contains their trigrams. The inverted
index lists, for each trigram that some query needs, the documents that contain it.
Intersecting the lists gives each rule's candidates, and only their whole texts are
matched. A rule whose matches need not contain any trigram, such as a run of
hexadecimal digits, scans every text.

Offsets count code points; ends are exclusive. A null text counts as empty and has
no spans.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as node
from re import _parser as parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.skew import broadcast_if_small
from linkrank.session import materialize

# Matches whose positions are added up at once; keeps texts with very many matches linear.
CHUNK = 1000


@dataclass(frozen=True)
class Rule:
    """A kind of secret. ``pattern`` is matched from the left without overlaps; a
    match counts if ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = [
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
]
# A private key runs from its BEGIN line to its END line. If END is missing, it runs as far as
# pieces of base64 follow that are long, padded or at the end of a line. Line breaks may be written as \n.
# Possessive repeats keep long keys from filling the stack.
KEY_BREAK = r"(?:\s|\\[nr])++"
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{KEY_BREAK}(?:Proc-Type|DEK-Info):\x20?[A-Za-z0-9,-]++)*+"
    rf"(?:{KEY_BREAK}(?:[A-Za-z0-9+/]{{16,}}+=*+|[A-Za-z0-9+/]++(?:=++|(?=[ \t]*+(?![^\r\n\\\"'])))))*+)")
MORE_RULES = [
    Rule("private_key", PRIVATE_KEY),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("repo_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
]

# A query is a set of alternatives; each is a set of trigrams that occur together.
Query = frozenset[frozenset[str]]
ANYTHING: Query = frozenset([frozenset()])


def _both(a: Query, b: Query) -> Query:
    return frozenset(x | y for x in a for y in b)


def _trigrams(run: str) -> Query:
    return frozenset([frozenset(run[i:i + 3] for i in range(len(run) - 2))])


def trigram_query(pattern: str) -> Query:
    """Lower-case trigrams that the text of any match contains.

    Literals in a row form a run. Alternatives give alternatives; what may be absent
    or varies ends a run.
    """

    def visit(items) -> Query:
        query, run = ANYTHING, ""
        for op, value in items:
            if op is node.LITERAL:
                run += chr(value).lower()
                continue
            if op is node.MAX_REPEAT and value[0] >= 1 or op is node.SUBPATTERN:
                inner = visit(value[2] if op is node.MAX_REPEAT else value[3])
            elif op is node.BRANCH:
                # What stands before the branch belongs to each alternative's first run.
                inner = frozenset().union(*[
                    visit([*((node.LITERAL, ord(c)) for c in run), *branch]) for branch in value[1]])
            else:
                inner = ANYTHING
            query, run = _both(_both(query, _trigrams(run)), inner), ""
        return _both(query, _trigrams(run))

    alternatives = visit(parser.parse(pattern))
    return frozenset(a for a in alternatives if not any(b < a for b in alternatives))


def index_postings(docs: DataFrame, trigrams: list[str], key: str = "doc_id", text: str = "text") -> DataFrame:
    """The inverted index: one row ``trigram, doc_id`` for each listed trigram in each whole text."""
    low = docs.select(F.col(key).alias("doc_id"), F.lower(text).alias("low"))
    present = F.array_compact(F.array(*[F.when(F.col("low").contains(t), F.lit(t)) for t in trigrams]))
    return low.select("doc_id", F.explode(present).alias("trigram"))


def candidates(postings: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """``doc_id, kinds``: the rules whose queries a document's trigrams satisfy."""
    flags = {}
    for kind, query in queries.items():
        test = F.lit(False)
        for together in sorted(map(sorted, query)):
            every = F.lit(True)
            for trigram in together:
                every = every & F.bool_or(F.col("trigram") == trigram)
            test = test | every
        flags[kind] = test
    found = postings.groupBy("doc_id").agg(*[test.alias(kind) for kind, test in flags.items()])
    kinds = F.array_compact(F.array(*[F.when(F.col(kind), F.lit(kind)) for kind in flags]))
    return found.select("doc_id", kinds.alias("kinds")).filter(F.size("kinds") > 0)


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """``array<struct<start, rank, end>>`` of a rule's matches in a text.

    The text between matches comes from splitting it; adding up lengths gives the
    offsets, ``CHUNK`` matches at a time.
    """
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    hits = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), F.length)
    tested = (F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)), F.length)
              if rule.group else hits)
    pieces = F.zip_with(
        F.zip_with(gaps, hits, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit"))), tested,
        lambda pair, least: F.struct(pair["gap"].alias("gap"), pair["hit"].alias("hit"), least.alias("tested")))
    empty = F.array().cast("array<struct<start:int,rank:int,end:int>>")

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + piece["gap"]
        end = start + F.coalesce(piece["hit"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(piece["tested"] >= rule.least, F.concat(state["out"], F.array(span)))
                        .otherwise(state["out"]).alias("out"))

    def chunk(state: Column, some: Column) -> Column:
        inner = F.aggregate(some, F.struct(state["at"].alias("at"), empty.alias("out")), step)
        return F.struct(inner["at"].alias("at"), F.concat(state["out"], F.array(inner["out"])).alias("out"))

    cut = F.transform(F.sequence(F.lit(0), F.floor((F.size(pieces) - 1) / CHUNK).cast("int")),
                      lambda i: F.slice(pieces, i * CHUNK + 1, CHUNK))
    nested = F.array().cast("array<array<struct<start:int,rank:int,end:int>>>")
    spans = F.aggregate(cut, F.struct(F.lit(0).alias("at"), nested.alias("out")), chunk, lambda s: F.flatten(s["out"]))
    return F.when(text.rlike(rule.pattern), spans).otherwise(empty)


def find_secrets(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Add ``found``, the spans of all rules by start and rule, to ``doc``, a struct of the input columns."""
    rules = rules or BASE_RULES + MORE_RULES
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    indexed = {kind: q for kind, q in queries.items() if frozenset() not in q}
    trigrams = sorted({t for q in indexed.values() for together in q for t in together})
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                       F.coalesce("text", F.lit("")).alias("text"))
    if indexed:
        listed = materialize(candidates(index_postings(docs, trigrams), indexed))
        listed = broadcast_if_small(listed.withColumnRenamed("doc_id", "listed_id"))
        rows = rows.join(listed, F.col("doc.doc_id").eqNullSafe(F.col("listed_id")), "left").drop("listed_id")
    else:
        rows = rows.withColumn("kinds", F.lit(None).cast("array<string>"))
    none = F.array().cast("array<struct<start:int,rank:int,end:int>>")
    spans = [
        F.when(F.array_contains("kinds", r.kind), _spans(F.col("text"), r, i)).otherwise(none)
        if r.kind in indexed else _spans(F.col("text"), r, i) for i, r in enumerate(rules)]
    return rows.select("doc", F.sort_array(F.concat(*spans)).alias("found"))


def _listed(spans: Column, rules: list[Rule]) -> Column:
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    rules = BASE_RULES + MORE_RULES
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"), rules)
    ranks = F.transform("found", lambda s: s["rank"])
    counts = [(F.size(ranks) - F.size(F.array_remove(ranks, i))).cast("long").alias(f"n_{r.kind}")
              for i, r in enumerate(BASE_RULES)]
    base = F.filter("found", lambda s: s["rank"] < len(BASE_RULES))
    return found.select(F.col("doc.doc_id").alias("doc_id"), *counts,
                        F.sha2(_listed(base, rules), 256).alias("base_sha256"),
                        _listed(F.col("found"), rules).alias("spans"))


def mask_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """The documents with every span replaced in their texts; overlapping spans become one mask."""
    found = find_secrets(docs)
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    strings = F.array().cast("array<string>")

    def step(state: Column, span: Column, part: Column, base: Column) -> Column:
        # Kept text runs from the furthest end so far to the next start.
        kept = F.substring(part, state["at"] - base + 1, span["start"] - state["at"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= state["at"], F.concat(state["out"], F.array(F.concat(kept, F.lit(mask)))))
                        .otherwise(state["out"]).alias("out"))

    def chunk(state: Column, spans: Column) -> Column:
        end = F.greatest(state["at"], F.array_max(F.transform(spans, lambda span: span["end"])))
        # An array of one element, so that the part of the text is cut out once.
        inner = F.transform(F.array(F.substring(text, state["at"] + 1, end - state["at"])), lambda part: F.aggregate(
            spans, F.struct(state["at"].alias("at"), strings.alias("out")), lambda s, span: step(s, span, part, state["at"])))[0]
        return F.transform(F.array(inner), lambda done: F.struct(
            done["at"].alias("at"), F.concat(state["out"], F.array(F.array_join(done["out"], ""))).alias("out")))[0]

    # Finding a place in a text takes time by its length: as many chunks as there are spans in each.
    width = F.greatest(F.ceil(F.sqrt(F.size("found"))), F.lit(1)).cast("int")
    chunks = F.transform(F.sequence(F.lit(0), F.floor(F.greatest(F.size("found") - 1, F.lit(0)) / width).cast("int")),
                         lambda i: F.slice("found", i * width + 1, width))
    masked = F.aggregate(
        chunks, F.struct(F.lit(0).alias("at"), strings.alias("out")), chunk,
        lambda s: F.concat(F.array_join(s["out"], ""), F.substring(text, s["at"] + 1, F.length(text))))
    new_text = F.when(F.size("found") > 0, masked).otherwise(F.col("doc.text"))
    return found.withColumn("masked", new_text).select(*[
        F.col("masked").alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])
