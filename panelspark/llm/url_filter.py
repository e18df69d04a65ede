"""Allow or block URLs using host and path rules, with built-in Spark functions only.

Instead of being compared with every rule, each URL is expanded into a few candidate expressions, each a host suffix
followed by a path prefix. Candidates are equi-joined to the rules on a SHA-256 digest prefix, and matches are verified
against the full digest. The cost per URL therefore does not grow with the number of rules.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    explode,
    explode_outer,
    expr,
    lit,
    octet_length,
    regexp_extract,
    replace,
    sequence,
    sha2,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    substring,
    translate,
    when,
    xxhash64,
)

from panelspark.errors import InvalidInputError
from panelspark.functions.numeric import constant
from panelspark.operators.skew import plan_salts, salted_join
from panelspark.sources.scratch import materialize_with_metrics

VERDICTS = ("allow", "block")
BROADCAST_BYTES = 64 << 20


def parse_url_parts(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased ``host`` and the ``path``. Both are empty if the URL is null or lacks ``://``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, and the path from there to ``?`` or ``#``.
    """
    host, path = (
        regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return _ascii_lower(host).alias("host"), path.alias("path")


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    prefix_bytes: int = 4,
    id_column: str = "page_id",
    url_column: str = "url",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return each page's id, ``host``, ``path``, best matching ``rule`` (if any) and ``verdict``.

    ``rules`` has a ``host``, a ``path`` (null matches any) and a ``verdict``, allow or block. A rule matches URLs on
    its host or any subdomain whose path starts with the rule's path. Precedence goes to the longest rule, then the
    longest host, then block. Unmatched URLs get ``default``. Rules with no host, an invalid verdict or a non-empty path
    without a leading slash are ignored, as are other columns. Every input row produces one output row, including
    duplicates and rows with a null id.

    Rule tables of at most ``broadcast_bytes`` are broadcast. Larger ones use a shuffle join, with hot hosts salted.
    """
    if default not in VERDICTS or not 1 <= prefix_bytes <= 7:
        raise InvalidInputError(
            "The default must be allow or block, and the hash prefix from 1 to 7 bytes"
        )
    rules, rule_stats = materialize_with_metrics(
        _hash_rules(rules, prefix_bytes),
        n_bytes=F.sum(octet_length("ruling.rule") + 128),
        n_labels=collect_set("n_labels"),
        path_lengths=collect_set("path_length"),
    )
    urls = pages.select(
        col(id_column).alias("id"), *parse_url_parts(col(url_column).cast("string"))
    )
    # Deduplicate per input partition, so restoring duplicates never explodes a row into more rows than one task read.
    urls = urls.groupBy(*urls.columns, spark_partition_id().alias("origin")).agg(
        F.count("*").alias("n_rows")
    )
    candidates = _expand_url_expressions(
        urls, sorted(rule_stats["n_labels"]), sorted(rule_stats["path_lengths"])
    )
    candidates = candidates.withColumn("digest", sha2("expression", 256))
    # Avoid null-key skew: URLs without candidates get a negative, hash-based join key that no rule can match.
    row_hash = xxhash64(*urls.columns)
    fallback_key = -1 - shiftrightunsigned(row_hash, 1)
    candidates = candidates.withColumn(
        "prefix", coalesce(_digest_prefix(col("digest"), prefix_bytes), fallback_key)
    )

    rules = rules.select("prefix", "rule_digest", "ruling")
    if (rule_stats["n_bytes"] or 0) <= broadcast_bytes:
        joined = candidates.join(broadcast(rules), "prefix", "left")
    else:
        joined = salted_join(
            candidates, rules, plan_salts(candidates, ["prefix"]), row_hash, "left"
        )
    verified_match = when(col("digest") == col("rule_digest"), col("ruling"))
    best_matches = joined.groupBy(*urls.columns).agg(
        F.max(verified_match).alias("ruling")
    )
    exploded = best_matches.withColumn("row", explode(sequence(lit(1), "n_rows")))
    verdict = coalesce("ruling.verdict", lit(default)).alias("verdict")
    return exploded.select(
        col("id").alias(id_column), "host", "path", "ruling.rule", verdict
    )


def _hash_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Return valid rules with digests, label counts and path lengths. ``ruling`` fields are in precedence order."""
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    rule = concat(host, path)
    valid_rules = rules.filter(
        (host != "")
        & col("verdict").isin(*VERDICTS)
        & ((path == "") | path.startswith("/"))
    )
    ruling_fields = (
        F.length(rule).alias("length"),
        F.length(host).alias("host_length"),
        "verdict",
        rule.alias("rule"),
    )
    return valid_rules.select(
        _digest_prefix(sha2(rule, 256), prefix_bytes).alias("prefix"),
        sha2(rule, 256).alias("rule_digest"),
        struct(*ruling_fields).alias("ruling"),
        _count_host_labels(host).alias("n_labels"),
        F.length(path).alias("path_length"),
    ).distinct()


def _expand_url_expressions(
    urls: DataFrame, n_labels: list[int], path_lengths: list[int]
) -> DataFrame:
    """Explode each URL into one ``expression`` per applicable label count and path length, or null if none applies."""
    host, path = col("host"), col("path")
    suffixes = F.filter(
        constant(n_labels, "array<int>"),
        lambda count: count <= _count_host_labels(host),
    )
    prefixes = F.filter(
        constant(path_lengths, "array<int>"), lambda length: length <= F.length(path)
    )
    exploded = urls.withColumn("n_labels", explode_outer(suffixes)).withColumn(
        "length", explode_outer(prefixes)
    )
    expression = expr(
        "concat(substring_index(host, '.', -n_labels), left(path, length))"
    )
    return exploded.select(*urls.columns, expression.alias("expression"))


def _count_host_labels(host: Column) -> Column:
    return F.length(host) - F.length(replace(host, lit("."))) + 1


def _digest_prefix(digest: Column, n_bytes: int) -> Column:
    return conv(substring(digest, 1, 2 * n_bytes), 16, 10).cast("bigint")


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
