"""Verdicts on web addresses by pattern rules found through their rarest literal token.

Every rule is filed under the one of its literal tokens that is rarest among
the addresses at hand. The tokens of an address fetch the rules filed under
them, and only those run their regular expression, so the cost of an address
does not grow with the number of rules that have nothing in common with it.
Rules are a table, written by hand or read from published filter lists.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.tables import measured
from tripstar.llm.text import LOWER, UPPER
from tripstar.session import stored


SCHEME = r"^(?s:(?!://).)*://"
HOST = SCHEME + r"([^/?#]*\.)?"
#: What `^` stands for in filter lists: the end or a character that separates parts of an address.
SEPARATOR = r"(?:[^\\p{L}\\p{N}_.%-]|\$)"
RULES = "array<struct<name: string, pattern: string, tokens: array<string>, verdict: string, rank: int>>"


@dataclass(frozen=True)
class UrlRule:
    """A regular expression on the address (scheme, '://', host and the rest), the tokens every match contains whole, and its verdict.

    Of several rules that fit, the highest rank wins, then the first name.
    """

    name: str
    pattern: str
    tokens: tuple[str, ...]
    verdict: str
    rank: int


def host_rule(address: str, verdict: str) -> UrlRule:
    """A rule on a host with all its subdomains and the start of the path, like 'example.org/news/'.

    Longer addresses rank higher.
    """
    host, _, path = address.partition("/")
    whole = re.findall(r"[a-z0-9]+", host.lower()) + re.findall(r"[a-z0-9]+(?=[^a-z0-9])", path.lower())
    return UrlRule(address, rf"{HOST}\Q{host}/{path}\E", tuple(whole), verdict, 1000 + len(address))


def word_rule(word: str, verdict: str) -> UrlRule:
    """A rule on a word of the host name, ranked below all host rules."""
    return UrlRule(word, rf"{SCHEME}([^/?#]*[.-])?\Q{word}\E([.-][^/?#]*)?([/?#]|$)", tuple(re.findall(r"[a-z0-9]+", word)), verdict, 0)


#: Words in host names of advertising, gambling and link farms.
JUNK_HOSTS = tuple(word_rule(w, "block") for w in (
    "ad", "ads", "adserver", "adult", "banners", "bet", "casino", "click", "clicks", "doubleclick", "gambling",
    "lottery", "poker", "popads", "porn", "slots", "spam", "tracker", "tracking", "viagra", "xxx"))


def host_of(url: Column) -> Column:
    """The part after the first '://' up to '/', '?', '#' or the end, A-Z in lower case; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """The part after the host up to '?', '#' or the end; else empty."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def _tokens(address: Column) -> Column:
    """The distinct words of an address, and the empty one, under which rules without a token are filed."""
    return F.array_union(F.array(F.lit("")), F.split(F.lower(address), "[^a-z0-9]+"))


def rule_table(spark: SparkSession, rules: tuple[UrlRule, ...]) -> DataFrame:
    """A few rules written by hand as a table; longer lists are read from storage."""
    rows = [F.struct(F.lit(r.name), F.lit(r.pattern), F.array(*map(F.lit, r.tokens)), F.lit(r.verdict), F.lit(r.rank)) for r in rules]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*rows).cast(RULES)))


def filter_list_rules(lines: DataFrame) -> DataFrame:
    """The address rules of filter lists in the Adblock Plus syntax, from a table of their lines (`value`).

    `||` stands for a host or its subdomains, `|` for the start or end, `*` for
    anything and `^` for a separator; `@@` begins exceptions, which win over
    blocking rules. Letters fit in either case. Comments, rules that hide
    elements, plain regular expressions and rules with options other than
    `document` or `all` are left out: they depend on more than the address of a page.
    """
    rule = F.trim("value")
    plain = F.regexp_replace(F.regexp_replace(rule, "^@@", ""), r"\$(document|all)$", "")
    body = F.regexp_replace(plain, r"^\|\|?|\|$", "")
    literal = F.regexp_replace(body, r"([\\.+?(){}\[\]$|])", r"\\$1")
    pattern = F.regexp_replace(F.regexp_replace(literal, r"\*", ".*"), r"\^", SEPARATOR)
    start = F.when(plain.startswith("||"), HOST).when(plain.startswith("|"), "^").otherwise("")
    whole = F.regexp_extract_all(F.lower(plain), F.lit(r"(?<=[^a-z0-9*])([a-z0-9]+)(?=[^a-z0-9*])"), F.lit(1))
    allow = rule.startswith("@@")
    return lines.where((body != "") & ~rule.rlike(r"^[!\[]|#[@?$]?#|^(@@)?/.*/$") & ~plain.rlike(r"\$~?[a-z]")).select(
        rule.alias("name"), F.concat(F.lit("(?iu)"), start, pattern, F.when(plain.endswith("|"), "$").otherwise("")).alias("pattern"),
        whole.alias("tokens"), F.when(allow, "allow").otherwise("block").alias("verdict"), F.when(allow, 2).otherwise(1).alias("rank"))


def index_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Every rule, filed under its token that is rarest among the distinct words of each `_address`."""
    tokens = rules.select("name", "pattern", F.explode("tokens").alias("_token"))
    counts = addresses.select(F.explode(_tokens(F.col("_address"))).alias("_token")) \
        .join(measured(tokens.select("_token").distinct()), "_token", "left_semi").groupBy("_token").count()
    rarest = tokens.join(counts, "_token", "left").groupBy("name", "pattern") \
        .agg(F.min_by("_token", F.struct(F.coalesce("count", F.lit(0)), "_token")).alias("_token"))
    return rules.join(rarest, ["name", "pattern"], "left").select(
        F.coalesce("_token", F.lit("")).alias("_token"), F.col("pattern").alias("_pattern"),
        F.struct("rank", "name", "verdict").alias("_rule"))


def judge_urls(pages: DataFrame, rules: DataFrame | tuple[UrlRule, ...], url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """Every row of pages with host, path, the name of the winning rule (else NULL) and verdict.

    Rules are a table as `rule_table` and `filter_list_rules` give it (or their
    union), or a tuple. NULL addresses and those without '://' have an empty host
    and path and get the default verdict. Repeated rows are judged each. Columns
    named like the new ones are replaced; others pass through. An empty rule set
    leaves the default everywhere.
    """
    spark = pages.sparkSession
    if isinstance(rules, tuple):
        rules = rule_table(spark, rules)
    pages = pages.drop(*({"host", "path", "rule", "verdict"} - {url_col}))
    columns = pages.columns
    url, host = F.col(url_col), F.col("_host")
    at = F.instr(url, "://")
    address = F.when(at > 0, F.concat(F.substr(url, F.lit(1), at + 2), host, F.substr(url, at + 3 + F.char_length(host))))
    split = pages.withColumn("_host", host_of(url)).withColumn("_path", path_of(url)) \
        .withColumn("_address", F.coalesce(address, F.lit("")))
    index = stored(spark, index_rules(split, rules), "address-rules")
    fits = F.col("_rule").isNotNull() & F.rlike("_address", F.col("_pattern"))
    best = split.withColumn("_row", F.monotonically_increasing_id()) \
        .withColumn("_token", F.explode(_tokens(F.col("_address")))) \
        .join(measured(index, row_bytes=400), "_token", "left") \
        .withColumn("_fit", F.when(fits, F.col("_rule"))) \
        .where("_token = '' OR _fit IS NOT NULL") \
        .groupBy("_row").agg(F.max_by("_fit", F.struct("_fit.rank", "_fit.name")).alias("_fit"),
                             *(F.first(c).alias(c) for c in [*columns, "_host", "_path"]))
    return best.select(*columns, F.col("_host").alias("host"), F.col("_path").alias("path"), F.col("_fit.name").alias("rule"),
                       F.coalesce("_fit.verdict", F.lit(default)).alias("verdict"))
