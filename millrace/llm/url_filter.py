"""URL filtering by association rules.

A list of host and path rules decides the urls it covers. Those verdicts are labels:
FP-growth mines which combinations of url tokens go with a verdict, and rules with
enough support and confidence judge the urls that the list leaves open. All tokens
of a url count, however long it is. Mined rules are looked up by one of their tokens.
Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.storage import saved, table

#: Host and path of each listed rule, with its verdict.
LISTED = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.9


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; empty without ``://``."""
    rest = F.substring_index(F.substring_index(F.substring_index(after_scheme(url), "/", 1), "?", 1), "#", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(rest, upper, upper.lower())


def after_scheme(url: Column) -> Column:
    at = F.coalesce(F.locate("://", url), F.lit(0))
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    rest = F.substring_index(F.substring_index(after_scheme(url), "?", 1), "#", 1)
    slash = F.locate("/", rest)
    return F.when(slash > 0, F.substring(rest, slash, F.length(rest))).otherwise("")


def listed_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest rule whose host is the url's or above it, and whose path starts the url's; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, _, start = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit("/" + start))
        found = F.when(fits, rule).otherwise(found)
    return found


def tokens_of(host: Column, path: Column) -> Column:
    """Distinct parts of host and path, digits as 0."""
    plain = lambda text: F.regexp_replace(text, "[0-9]+", "0")
    host_parts = F.transform(F.split(plain(host), r"\."), lambda t: F.concat(F.lit("host:"), t))
    path_parts = F.transform(F.split(plain(path), "[/._-]+"), lambda t: F.concat(F.lit("path:"), t))
    return F.array_distinct(F.filter(F.concat(host_parts, path_parts), lambda t: ~F.endswith(t, F.lit(":"))))


def renamed(tokens: Column, names: dict[str, str]) -> Column:
    """The distinct names of the tokens that have one."""
    if not names:
        return F.expr("CAST(array() AS array<string>)")
    known = F.create_map(*[F.lit(x) for item in names.items() for x in item])
    return F.array_distinct(F.filter(F.transform(tokens, lambda t: F.try_element_at(known, t)), lambda t: t.isNotNull()))


def mined_rules(labelled: DataFrame) -> tuple[dict[str, str], list[tuple[list[str], str, float, float]]]:
    """Names of tokens, and rules on these names as (tokens, verdict, confidence, support), from (tokens, verdict).

    A rule goes if fewer of its tokens already give the same verdict. So three kinds
    of tokens needn't be combined: those without the support, those that always have
    one verdict and are rules by themselves, and those that always stand together,
    which share a name. At most the tokens of a url over ``MIN_SUPPORT`` have the
    support, whatever the number of urls.
    """
    total = labelled.count()
    place = F.xxhash64("tokens").cast("decimal(20,0)")
    each = labelled.select(F.explode("tokens").alias("token"), "verdict", place.alias("place")).groupBy("token").agg(
        F.count(F.lit(1)).alias("n"), F.sum("place").alias("places"), F.min("verdict").alias("least"), F.max("verdict").alias("most")
    )
    names: dict[str, str] = {}
    kept: list[tuple[list[str], str, float, float]] = []
    first: dict[tuple, str] = {}
    for row in sorted(each.where(F.col("n") >= MIN_SUPPORT * total).collect()):
        name = names[row["token"]] = first.setdefault((row["n"], row["places"]), row["token"])
        if row["least"] == row["most"] and name == row["token"]:
            kept.append(([name], row["least"], 1.0, row["n"] / total))
    alone = {tokens[0] for tokens, _, _, _ in kept}
    mixed = renamed(F.col("tokens"), {token: name for token, name in names.items() if name not in alone})
    verdict = F.concat(F.lit("verdict:"), "verdict")
    baskets = labelled.select(F.array_append(mixed, verdict).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=MIN_SUPPORT, minConfidence=MIN_CONFIDENCE).fit(baskets)
    rules = model.associationRules.where(F.startswith(F.get("consequent", F.lit(0)), F.lit("verdict:"))).where(
        ~F.exists("antecedent", lambda t: F.startswith(t, F.lit("verdict:")))
    )
    for row in sorted(rules.collect(), key=lambda r: (len(r["antecedent"]), sorted(r["antecedent"]))):
        meant = row["consequent"][0].removeprefix("verdict:")
        if not any(v == meant and set(t) <= set(row["antecedent"]) for t, v, _, _ in kept):
            kept.append((sorted(row["antecedent"]), meant, row["confidence"], row["support"]))
    return names, kept


def judged_by(tokens: Column, rules: list[tuple[list[str], str, float, float]], default: str) -> Column:
    """The verdict of the most confident rule whose tokens are all there; among equals more support counts, then ``block``."""
    index: dict[str, list[Column]] = {}
    for items, verdict, confidence, support in rules:
        entry = F.struct(
            F.lit(float(confidence)).alias("confidence"), F.lit(float(support)).alias("support"), F.lit(verdict == "block").alias("block"),
            F.array(*map(F.lit, items)).alias("items"), F.lit(verdict).alias("verdict"),
        )
        index.setdefault(items[0], []).append(entry)
    if not index:
        return F.lit(default)
    lists = F.create_map(*[c for token, entries in index.items() for c in (F.lit(token), F.array(*entries))])
    near = F.flatten(F.filter(F.transform(tokens, lambda t: F.try_element_at(lists, t)), lambda e: e.isNotNull()))
    fitting = F.filter(near, lambda r: F.size(F.array_except(r["items"], tokens)) == 0)
    return F.coalesce(F.array_max(fitting)["verdict"], F.lit(default))


def filtered_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """(id, host, path, rule, verdict) for every row.

    A listed rule decides the urls it fits; mined rules decide the others, and
    ``default`` those that none fits. Null urls and urls without ``://`` have an empty
    host and path and get the default. Repeated rows get equal verdicts. An empty
    table gives an empty result. Other columns are not read.
    """
    url = F.coalesce(F.col(url_col).cast("string"), F.lit(""))
    parts = pages.select(F.col(id_col).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"))
    known = F.create_map(*[F.lit(x) for item in rules.items() for x in item])
    seen = saved(
        parts.withColumn("rule", listed_rule(F.col("host"), F.col("path"), list(rules))).withColumn("tokens", tokens_of(F.col("host"), F.col("path"))),
        "url-tokens",
    )
    labelled = seen.where("rule IS NOT NULL").select("tokens", F.try_element_at(known, F.col("rule")).alias("verdict"))
    names, mined = mined_rules(labelled)
    named = seen.withColumn("tokens", renamed(F.col("tokens"), names))
    verdict = F.coalesce(F.try_element_at(known, F.col("rule")), judged_by(F.col("tokens"), mined, default))
    return named.select("id", "host", "path", "rule", verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed, and the listed rule that says so."""
    return filtered_urls(table(spark, data_dir, "pages"), LISTED).withColumnRenamed("id", "page_id")
