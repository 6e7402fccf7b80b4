"""Personal data by fixed forms and by bootstrapped context.

Addresses, card and phone numbers in their usual forms are found by pattern. They
also serve as seeds: the two words before an identifier are a lexical pattern, and a
pattern that mostly stands before known card numbers vouches for an identifier that
the fixed forms miss. Patterns and identifiers form a graph that is scored in rounds:
identifiers lend confidence to patterns, confident patterns make further identifiers
known, until none is new. Everything is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.storage import saved, table

KINDS = ["email", "ip", "card", "phone"]
#: Each finds what its plain form finds leftmost and without overlap. Possessive repeats and the look-behinds only
#: spare attempts that can't succeed, so long runs of one character take linear time.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
#: Identifiers that context may reveal: digits with separators, or a word with an at sign.
IDENTIFIER = r"(?<![0-9A-Za-z@+])(?:\+?[0-9](?:[\x20().-]{0,2}[0-9]){5,}+(?![0-9A-Za-z@])|[A-Za-z0-9._%+-]++@[A-Za-z0-9.-]++)"
#: The last two words of a text that is read backwards, which takes linear time.
BEFORE = r"^\s*+(\S++\s++\S++)"

MIN_SEEDS = 5
MIN_CONFIDENCE = 0.8


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def in_blocks(items: Column) -> Column:
    """``items`` cut into lists of about the square root of their number."""
    width = F.greatest(F.ceil(F.sqrt(F.size(items))).cast("int"), F.lit(1))
    starts = F.filter(F.sequence(F.lit(0), F.size(items), width), lambda i: i < F.size(items))
    return F.transform(starts, lambda i: F.slice(items, i + 1, width))


def collected(items: Column, empty: Column, step: Callable[[Column, Column], Column]) -> Column:
    """What ``step`` adds to ``done`` over all ``items``, as one list; ``at`` goes from step to step.

    Adding to a list copies it. So every block of items has a list of its own, and a
    text with very many matches takes little more than its share of time.
    """

    def block(lists: Column, some: Column) -> Column:
        start = F.struct(F.element_at(lists, -1)["at"].alias("at"), empty["done"].alias("done"))
        return F.concat(lists, F.array(F.aggregate(some, start, step)))

    return with_value(items, lambda every: F.flatten(F.aggregate(in_blocks(every), F.array(empty), block)["done"]))


def placed_matches(text: Column, form: str, context: bool = False) -> Column:
    """[(start, end, found, before)] of every match; with ``context``, ``before`` has the last two words since the match ahead."""
    found = F.regexp_extract_all(text, F.lit(form), F.lit(0))
    # The pieces between matches give the places: their lengths and those of the matches add up.
    pairs = F.arrays_zip(found.alias("found"), F.slice(F.split(text, form, -1), 1, F.greatest(F.size(found), F.lit(1))).alias("gap"))
    empty = F.expr("struct(0 AS at, CAST(array() AS array<struct<start:int,end:int,found:string,before:string>>) AS done)")

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.char_length(pair["gap"])
        end = (start + F.char_length(pair["found"])).cast("int")
        before = F.reverse(F.regexp_extract(F.reverse(pair["gap"]), BEFORE, 1)) if context else F.lit("")
        item = F.struct(start.cast("int").alias("start"), end.alias("end"), pair["found"].alias("found"), before.alias("before"))
        return F.struct(end.alias("at"), F.concat(state["done"], F.array(item)).alias("done"))

    return F.when(F.size(found) > 0, collected(pairs, empty, step))


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d: d.cast("int"))
    doubled = F.transform(values, lambda v, i: F.when(i % 2 == 0, v).when(v > 4, 2 * v - 9).otherwise(2 * v))
    return F.aggregate(doubled, F.lit(0), lambda a, v: a + v) % 10 == 0


def is_valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        # Without leading zeros a part up to 255 has at most three digits.
        parts = F.transform(F.split(found, r"\."), lambda p: F.ltrim(p, F.lit("0")))
        return F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))
    if kind == "card":
        return F.length(digits).between(12, 19) & luhn(digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def base_spans(text: Column) -> Column:
    """[(start, order, end)] of all identifiers in fixed forms, in order of start and then of kind."""
    none = F.expr("CAST(array() AS array<struct<start:int,kind:int,end:int>>)")
    lists = []
    for order, kind in enumerate(KINDS):
        matches = F.filter(placed_matches(text, FORMS[kind]), lambda m: is_valid(kind, m["found"]))
        spans = F.transform(matches, lambda m: F.struct(m["start"].alias("start"), F.lit(order).alias("kind"), m["end"].alias("end")))
        lists.append(F.coalesce(F.when(F.contains(text, F.lit(NEEDS[kind])), spans), none))
    return F.sort_array(F.concat(*lists))


def identifiers(text: Column) -> Column:
    """[(start, end, found, before)] of everything that context might reveal."""
    return F.coalesce(
        placed_matches(text, IDENTIFIER, context=True), F.expr("CAST(array() AS array<struct<start:int,end:int,found:string,before:string>>)")
    )


def with_kinds(items: Column, spans: Column) -> Column:
    """``items`` with the ``kind`` of the first span that each overlaps, or null. Both are in order of their start."""
    overlaps = lambda s, start, end: (s["start"] < end) & (s["end"] > start)

    def block(some: Column) -> Column:
        near = F.filter(spans, lambda s: overlaps(s, F.element_at(some, 1)["start"], F.element_at(some, -1)["end"]))
        known = lambda few: F.transform(
            some, lambda i: i.withField("kind", F.get(F.filter(few, lambda s: overlaps(s, i["start"], i["end"])), F.lit(0))["kind"])
        )
        return with_value(near, known)

    return F.flatten(F.transform(in_blocks(items), block))


def revealed(found: DataFrame) -> DataFrame:
    """(_row, more): spans that confident patterns add to (_row, _spans, _identifiers)."""
    each = found.select("_row", F.explode(with_kinds(F.col("_identifiers"), F.col("_spans"))).alias("i"))
    context = F.lower(F.regexp_replace(F.col("i.before"), r"[0-9]+|\s+", " "))
    seen = saved(
        each.select(
            "_row", F.col("i.start").alias("start"), F.col("i.end").alias("end"), F.xxhash64("i.found").alias("value"),
            context.alias("pattern"), F.col("i.kind").alias("kind"),
        ).where("pattern != ''"),
        "identifiers",
    )
    # The graph: each pattern and identifier once, however many copies of a text there are.
    graph = saved(seen.groupBy("pattern", "value").agg(F.max("kind").alias("seed")), "pattern-graph")
    known = graph.where("seed IS NOT NULL").groupBy("value").agg(F.min("seed").alias("kind"))
    # Values are only added and their kinds only fall, so equal sums mean equal sets.
    state = lambda: tuple(known.agg(F.count(F.lit(1)), F.sum("kind")).first())
    before, now = None, state()
    while now != before:
        votes = graph.select("pattern", "value").join(known, "value", "left").groupBy("pattern", "kind").agg(F.count(F.lit(1)).alias("n"))
        every = votes.groupBy("pattern").agg(F.sum("n").alias("all"), F.max(F.when(F.col("kind").isNotNull(), F.struct("n", "kind"))).alias("top"))
        trusted = saved(
            every.where((F.col("top.n") >= MIN_SEEDS) & (F.col("top.n") >= MIN_CONFIDENCE * F.col("all"))).select("pattern", F.col("top.kind").alias("means")),
            "trusted-patterns",
        )
        learnt = graph.join(trusted, "pattern").select("value", F.col("means").alias("kind"))
        known = saved(known.unionByName(learnt).groupBy("value").agg(F.min("kind").alias("kind")), "known-identifiers")
        before, now = now, state()
    new = seen.where("kind IS NULL").join(trusted, "pattern")
    return new.groupBy("_row").agg(F.collect_list(F.struct("start", F.col("means").alias("kind"), "end")).alias("more"))


def personal_data(documents: DataFrame, text_col: str = "text", keep: list[str] = []) -> DataFrame:
    """(c0, c1, ..., base, spans) for every row: the columns in ``keep`` and the spans found.

    ``base`` are identifiers in fixed forms and ``spans`` these and the ones that
    context reveals, as (start, kind, end) in characters; ``kind`` counts in KINDS.
    Patterns are judged by distinct identifiers, so copies of a text have no extra
    say. Null texts count as empty and have no spans. Rows are independent of their
    ids. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    found = saved(
        documents.select(
            F.monotonically_increasing_id().alias("_row"), base_spans(text).alias("_spans"), identifiers(text).alias("_identifiers"),
            *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(keep)],
        ),
        "personal-data",
    )
    more = revealed(found.select("_row", "_spans", "_identifiers"))
    joined = found.drop("_identifiers").join(more, "_row", "left")
    spans = F.when(F.col("more").isNull(), F.col("_spans")).otherwise(F.sort_array(F.concat("_spans", "more")))
    return joined.select(*[f"c{i}" for i in range(len(keep))], F.col("_spans").alias("base"), spans.alias("spans"))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in angle brackets; of overlapping spans the first counts."""
    names = F.array(*[F.lit(f"<{kind.upper()}>") for kind in KINDS])
    end = F.char_length(text)

    # Each piece is what stands between two spans, and the kind of the second.
    def step(state: Column, s: Column) -> Column:
        piece = F.array(F.struct(state["at"].alias("start"), s["start"].alias("end"), F.get(names, s["kind"]).alias("name")))
        inside = s["start"] < state["at"]
        return F.struct(
            F.greatest(state["at"], s["end"]).alias("at"), F.when(inside, state["done"]).otherwise(F.concat(state["done"], piece)).alias("done")
        )

    def joined(some: Column) -> Column:
        first = F.element_at(some, 1)["start"]
        # Finding a character takes time with its distance from the start, so a block's pieces are cut from its own part.
        part = F.substring(text, first + 1, F.element_at(some, -1)["end"] - first)
        cut = lambda whole: F.transform(some, lambda p: F.concat(F.substring(whole, p["start"] - first + 1, p["end"] - p["start"]), p["name"]))
        return F.array_join(with_value(part, cut), "")

    empty = F.expr("struct(0 AS at, CAST(array() AS array<struct<start:int,end:int,name:string>>) AS done)")
    rest = F.array(F.struct(F.array_max(F.transform(spans, lambda s: s["end"])).alias("start"), end.alias("end"), F.lit("").alias("name")))
    pieces = F.concat(collected(spans, empty, step), rest)
    whole = with_value(pieces, lambda every: F.array_join(F.transform(in_blocks(every), joined), ""))
    return F.when(F.size(spans) == 0, text).otherwise(whole)


def without_personal_data(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """All rows and columns of ``documents``, with personal data masked in the text."""
    names = documents.columns
    found = personal_data(documents, text_col, keep=names)
    place = names.index(text_col)
    return found.select(*[(masked(F.col(f"c{i}"), F.col("spans")) if i == place else F.col(f"c{i}")).alias(name) for i, name in enumerate(names)])


def listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document has personal data, and how much of each kind in fixed forms."""
    found = personal_data(table(spark, data_dir, "documents"), keep=["doc_id"])
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long")
    return found.select(
        F.col("c0").alias("doc_id"), *[count(k).alias(f"n_{kind}") for k, kind in enumerate(KINDS)],
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )
