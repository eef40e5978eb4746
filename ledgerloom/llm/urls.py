"""URL filtering with rules indexed by their rarest literal token.

A token is a run of ASCII letters and digits. A rule can only match URLs that contain all its whole
tokens, so it is indexed by the token that occurs in the fewest URLs of the corpus. An equi-join on
a URL's tokens then finds its candidate rules, and only their regular expressions are evaluated. A
rule with no whole token is indexed by the empty token, which every URL has. The rule table can be
any size, and both compilation and matching run in the JVM.

There are two kinds of rules:

- A `site` rule is a host and a path, like `example.org/news/`. It matches that host and all its
  subdomains if the rule's path is a prefix of the URL's. Only the path is case-sensitive.
- A `pattern` rule matches anywhere in the URL, ignoring ASCII case. As in common blocklists, `*`
  matches any text, `^` a separator or the end, a leading `||` the start of the host or of one of
  its labels, and a leading or trailing `|` the start or end of the URL.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.expressions import ascii_lower
from ledgerloom.llm.runtime import Workspace, keep, unique_column_name
from ledgerloom.operators.keyed import join_lookup, first_per_key
from ledgerloom.sources.parquet import create_literal_df

RULE_COLUMNS = {"kind": "string", "rule": "string", "verdict": "string"}
KINDS = ("site", "pattern")
VERDICTS = ("allow", "block")

# URL patterns for spam, ads, logins, downloads and crawler traps.
UNWANTED_PATTERNS = (
    "||ads.",
    "||casino.",
    "||casino-",
    "-casino.",
    "-pills.",
    "||spam-",
    ".xxx^",
    "/banners/*.gif^",
    "/cgi-bin/",
    "/wp-admin/",
    "/wp-login.php^",
    ".apk|",
    ".exe|",
    "^phpsessid=",
    "^replytocom=",
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_TOKEN_PATTERN = "[a-z0-9]+"
_WHOLE_TOKEN_PATTERN = f"(?<=[^a-z0-9*]){_TOKEN_PATTERN}(?=[^a-z0-9*])"


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small list of (kind, rule, verdict) tuples."""
    return create_literal_df(
        spark, RULE_COLUMNS, (dict(zip(RULE_COLUMNS, rule)) for rule in rules)
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default_verdict: str = "allow",
    url_col: str = "url",
) -> DataFrame:
    """Add `host`, `path`, the winning `rule` and its `rule_kind`, and `verdict` to every row.

    Site rules take precedence over patterns. Ties go to the longest rule, then a blocking rule,
    then the first in lexicographic order. If no rule matches, `rule` is null and the verdict is
    `default_verdict`. Null or empty rules, and rules with an unknown kind or verdict, are ignored.

    The host extends from the first `://` to `/`, `?`, `#` or the end, and is ASCII-lowercased. The
    path continues to `?`, `#` or the end. Both are empty if the URL has no `://` or is null. A null
    URL matches no rule. URLs are deduplicated before matching, so each is evaluated only once.
    """
    if default_verdict not in VERDICTS:
        raise ValueError(f"The default verdict must be one of {VERDICTS}.")
    url = F.col(url_col)
    decision_col = unique_column_name(pages)
    with Workspace(pages.sparkSession) as workspace:
        urls = workspace.table(pages.select(url.alias("url")).dropna().distinct())
        tokens = F.regexp_extract_all(
            ascii_lower(F.col("url")), F.lit(_TOKEN_PATTERN), 0
        )
        tokens = urls.withColumn(
            "token", F.explode(F.array_union(tokens, F.array(F.lit(""))))
        )
        rule_index = workspace.table(index_rules(rules, tokens))
        decisions = keep(_select_winning_rules(tokens.join(rule_index, "token")))

    # The decisions and the token counts both grow with the corpus, so neither is ever broadcast.
    decision = F.col(decision_col)
    decision_structs = decisions.select(F.struct("*").alias(decision_col))
    joined = pages.join(
        decision_structs.hint("shuffle_hash"), url == decision["url"], "left"
    )
    columns = {
        "host": _extract_host(url),
        "path": _path(url),
        "rule": decision["rule"],
        "rule_kind": decision["kind"],
        "verdict": F.coalesce(decision["verdict"], F.lit(default_verdict)),
    }
    return joined.withColumns(columns).drop(decision_col)


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each valid rule with its `regex` and its least frequent `token` in `url_tokens`."""
    rule = F.col("rule")
    is_site = F.col("kind") == "site"
    is_valid = (
        F.col("kind").isin(*KINDS) & F.col("verdict").isin(*VERDICTS) & (rule != "")
    )
    anchored = F.concat(F.lit("|"), rule, F.when(rule.contains("/"), "").otherwise("|"))
    normalized = ascii_lower(F.when(is_site, anchored).otherwise(rule))
    tokens = F.explode_outer(
        F.regexp_extract_all(normalized, F.lit(_WHOLE_TOKEN_PATTERN), 0)
    )
    rule_tokens = (
        rules.filter(is_valid).select(*RULE_COLUMNS, tokens.alias("token")).fillna("")
    )

    rule_tokens = join_lookup(
        rule_tokens, url_tokens.groupBy("token").count().hint("merge"), "token"
    )
    rarest_first = (
        F.col("count").asc_nulls_first(),
        F.length("token").desc(),
        F.col("token"),
    )
    regex = F.when(is_site, _site_regex(rule)).otherwise(_pattern_regex(rule))
    indexed_rules = first_per_key(rule_tokens, list(RULE_COLUMNS), *rarest_first)
    return indexed_rules.select("token", *RULE_COLUMNS, regex.alias("regex"))


def _select_winning_rules(candidates: DataFrame) -> DataFrame:
    """Return the highest-precedence matching rule for each URL that has a match."""
    url = F.col("url")
    is_site = F.col("kind") == "site"
    match_target = F.when(is_site, F.concat(_extract_host(url), _path(url))).otherwise(
        ascii_lower(url)
    )
    matches = candidates.filter(F.regexp_like(match_target, "regex")).select(
        "url", *RULE_COLUMNS
    )
    precedence = (
        is_site.desc(),
        F.length("rule").desc(),
        F.col("verdict").desc(),
        F.col("rule"),
    )
    return first_per_key(matches, "url", *precedence)


def _extract_host(url: Column) -> Column:
    return ascii_lower(
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def _path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")


def _site_regex(rule: Column) -> Column:
    host, path = (F.regexp_extract(rule, "(?s)([^/]*)(.*)", group) for group in (1, 2))
    path = F.when(path == "", r"(?:/|\z)").otherwise(_escape_regex(path))
    return F.concat(F.lit(r"\A(?:[^/]*\.)?"), _escape_regex(ascii_lower(host)), path)


def _pattern_regex(rule: Column) -> Column:
    host_anchor = r"\A[^/?#]*://(?:[^/?#]*\.)?"
    start_anchor = F.when(rule.startswith("||"), host_anchor).when(
        rule.startswith("|"), r"\A"
    )
    body = _escape_regex(ascii_lower(F.regexp_replace(rule, r"\A\|\|?|\|\z", "")))
    for wildcard, replacement in ((r"\*", ".*"), (r"\^", r"(?:[^a-z0-9_.%-]|\z)")):
        body = F.replace(body, F.lit(wildcard), F.lit(replacement))
    return F.concat_ws(
        "", F.lit("(?s)"), start_anchor, body, F.when(rule.endswith("|"), r"\z")
    )
