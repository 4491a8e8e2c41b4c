"""URL filtering with a curated allow/block list and association rules mined from labelled URLs.

A mined rule is a set of URL tokens whose co-occurrence strongly predicts a blocked page. The rules table can be
any size. Each rule is indexed by its rarest token, so a URL is only compared with rules it is likely to match.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    greatest,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from claimloom.functions import ColumnOrName
from claimloom.llm.findings import struct_excluding
from claimloom.llm.scratch import ScratchDir, materialize
from claimloom.operators.joins import lookup

ALLOW, BLOCK = "allow", "block"
TOKENS_PER_BUNDLE = 3


@dataclass(frozen=True)
class UrlListEntry:
    """An allow/block list entry. Matches URLs on `host` or any subdomain whose path starts with `path`.

    Path matching is case-sensitive; host matching ignores ASCII case.
    """

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a listing's verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    def fits(self, host: Column, path: Column) -> Column:
        """Check whether this entry matches a URL, given its `url_host` and `url_path`."""
        domain = self.host.encode().lower().decode()
        return concat(lit("."), host).endswith(f".{domain}") & path.startswith(
            self.path
        )

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class MiningConfig:
    """Rule mining thresholds. A rule has at most `max_tokens` tokens and must match at least `min_count` blocked URLs
    and a `min_support` fraction of them. At least a `min_confidence` fraction of its labelled matches must be blocked.
    """

    min_support: float = 0.01
    min_count: int = 3
    min_confidence: float = 0.9
    max_tokens: int = 3


def url_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host, from the first '://' to '/', '?' or '#'. Empty if null or missing '://'."""
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: ColumnOrName) -> Column:
    """Extract the path, from the end of the host to '?' or '#'. Empty if the URL is null or missing '://'."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def url_tokens(url: ColumnOrName) -> Column:
    """Extract the distinct alphanumeric tokens of the host and path, such as 'host:shop' and 'path:cart'."""

    def tokenize(prefix: str, text: Column) -> Column:
        tokens = regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)
        return transform(tokens, lambda token: concat(lit(f"{prefix}:"), token))

    return array_union(tokenize("host", url_host(url)), tokenize("path", url_path(url)))


def mine_block_rules(
    labelled_df: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine all minimal rules from (`url`, `blocked`) rows, returning `tokens`, index `key`, `support` and `confidence`.

    FP-growth finds frequent itemsets among blocked URLs, then an inverted index counts each itemset across all
    labelled URLs. Rows with a null label are ignored, and duplicate rows are counted individually.
    """
    examples = labelled_df.where(col("blocked").isNotNull()).select(
        url_tokens("url").alias("present"), "blocked"
    )
    with ScratchDir(labelled_df.sparkSession, "url-rules") as scratch:
        examples = scratch.table(
            examples.withColumn("example", monotonically_increasing_id())
        )
        min_count = max(
            config.min_count,
            math.ceil(config.min_support * examples.where("blocked").count()),
            1,
        )
        count_exprs = [count_if("blocked").alias("support"), count("*").alias("seen")]
        occurrences = examples.select(
            "example", "blocked", explode("present").alias("token")
        )
        frequent_tokens = scratch.table(
            occurrences.groupBy("token")
            .agg(*count_exprs)
            .where(col("support") >= min_count)
        )

        blocked_occurrences = lookup(
            occurrences.where("blocked"), frequent_tokens, ["token"], "left_semi"
        )
        baskets = scratch.table(_build_baskets(blocked_occurrences, config.max_tokens))
        fp_growth = FPGrowth(
            itemsCol="basket",
            minSupport=min((min_count - 0.5) / max(baskets.count(), 1), 1.0),
        )
        itemsets = fp_growth.fit(baskets).freqItemsets.where(
            size("items") <= config.max_tokens
        )
        itemset_tokens = itemsets.select(
            sort_array("items").alias("tokens"), explode("items").alias("token")
        )
        rarest_token = F.min(struct("seen", "token"))["token"].alias("key")
        candidates = scratch.table(
            lookup(itemset_tokens, frequent_tokens, ["token"])
            .groupBy("tokens")
            .agg(rarest_token)
        )

        rule_stats = (
            _join_matching_rules(examples, candidates)
            .groupBy("tokens", "key")
            .agg(*count_exprs)
        )
        rule_stats = rule_stats.select(
            "tokens",
            "key",
            "support",
            (col("support") / col("seen")).alias("confidence"),
        )
        meets_thresholds = (col("support") >= min_count) & (
            col("confidence") >= config.min_confidence
        )
        rules = scratch.table(rule_stats.where(meets_thresholds))
        redundant_rules = _join_matching_rules(
            rules.select(col("tokens").alias("present")), rules
        ).where("present <> tokens")
        return materialize(
            rules.join(
                redundant_rules.select(col("present").alias("tokens")),
                "tokens",
                "left_anti",
            ),
            "url-rules",
        )


def classify_urls(
    pages: DataFrame, entries: Sequence[UrlListEntry], rules: DataFrame
) -> DataFrame:
    """Classify each row by its `url`, adding `host`, `path`, `rule`, `mined_rule` and `verdict` columns.

    `rule` is the longest matching list entry (the earliest on ties) and takes precedence. Otherwise a URL is
    blocked if it has a `mined_rule`, the highest-confidence match. Null and malformed URLs match nothing and are
    allowed. The verdict depends only on the URL, so duplicates get the same result.
    """
    tokenized = pages.select("url").distinct().withColumn("present", url_tokens("url"))
    best_rule = array_join(
        F.max(struct("confidence", "support", "tokens"))["tokens"], " "
    ).alias("mined_rule")
    mined_matches = _join_matching_rules(tokenized, rules).groupBy("url").agg(best_rule)

    row_struct = struct_excluding(
        pages, "host", "path", "rule", "mined_rule", "verdict"
    )
    parsed = lookup(pages.select(row_struct, "url"), mined_matches, ["url"])
    parsed = parsed.withColumns({"host": url_host("url"), "path": url_path("url")})
    rule = verdict = when(lit(False), lit(None).cast("string"))
    for entry in sorted(entries, key=lambda entry: -len(str(entry))):
        is_match = entry.fits(col("host"), col("path"))
        rule = rule.when(is_match, str(entry))
        verdict = verdict.when(is_match, entry.verdict)
    verdict = verdict.when(col("mined_rule").isNotNull(), BLOCK).otherwise(ALLOW)
    return parsed.select(
        "row.*",
        "host",
        "path",
        rule.alias("rule"),
        verdict.alias("verdict"),
        "mined_rule",
    )


def _join_matching_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose tokens are a subset of the row's `present` tokens."""
    candidates = df.withColumn("key", explode("present")).join(rules, "key")
    return candidates.where(size(array_except("tokens", "present")) == 0)


def _build_baskets(occurrences: DataFrame, max_tokens: int) -> DataFrame:
    """Build small baskets that together cover every subset of an example's tokens up to size `max_tokens`.

    FP-growth has no itemset length limit and would enumerate all subsets of a long, repeated URL. Tokens are
    therefore bundled, and each basket is a combination of `max_tokens` bundles. This can only overestimate support.
    """
    baskets = occurrences.groupBy("example").agg(
        sort_array(collect_list("token")).alias("rest")
    )
    baskets = baskets.withColumn("basket", F.slice("rest", 1, 0))
    for bundles_needed in range(max_tokens, 0, -1):
        max_skipped = greatest(
            ceil(size("rest") / TOKENS_PER_BUNDLE).cast("int") - bundles_needed, lit(0)
        )
        bundle_start = col("skipped") * TOKENS_PER_BUNDLE + 1
        baskets = baskets.withColumn(
            "skipped", explode(sequence(lit(0), max_skipped))
        ).select(
            concat("basket", F.slice("rest", bundle_start, TOKENS_PER_BUNDLE)).alias(
                "basket"
            ),
            F.slice("rest", bundle_start + TOKENS_PER_BUNDLE, size("rest")).alias(
                "rest"
            ),
        )
    return baskets.select("basket")
