"""URL filtering with allow/block rules, falling back to boosted trees on lexical features.

Uses only built-in Spark functions. A null URL, or one without ``://``, has an empty host and path,
matches no rule and is scored like any other. Duplicate rows are all counted and get the same
verdict. Empty input returns an empty result, and a model trained on no examples allows everything.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    arrays_overlap,
    avg,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    log2,
    lower,
    pmod,
    regexp_extract,
    replace,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from logwarden.llm.boosted_trees import BoostedTrees, BoostingConfig, fit_boosted_trees
from logwarden.llm.expressions import (
    ascii_lower,
    count_matches,
    let,
    null_to_empty,
    share,
)
from logwarden.llm.tables import materialize
from logwarden.operators.skew import Lookup

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Target-encoded suffixes: the host's top-level domain and the path's file extension.
_SUFFIXES = ("host_suffix", "path_suffix")
_SUFFIX_FEATURES = [
    f"{suffix}_{name}" for suffix in _SUFFIXES for name in ("lift", "share")
]
# Smooth each suffix's block rate with a prior of this many URLs at the overall rate, so that rare
# suffixes do not overfit the labels of their few examples.
_SUFFIX_PRIOR_URLS = 20
_NUM_FOLDS = 5


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    trees: BoostedTrees
    suffix_tables: tuple[Lookup, ...]


def label_by_host_words(pages: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Return each ``url`` with ``label`` 1 if its host contains a keyword as a whole word, else 0.

    These are weak labels, used in the absence of reviewed ones. The trees never see the keywords,
    so they learn lexical patterns that generalize to hosts without a listed keyword.
    """
    has_keyword = arrays_overlap(
        split(url_host(col("url")), "[^a-z]+"), lit(list(keywords))
    )
    return pages.select("url", has_keyword.cast("int").alias("label"))


def fit_url_model(
    labelled_urls: DataFrame, boosting: BoostingConfig = BoostingConfig()
) -> UrlModel:
    """Train a model on all rows of ``url`` and ``label`` (1 = block). Null labels are ignored.

    Hosts are hashed into folds and each example's suffix statistics are computed out-of-fold, so
    the trees rely on those statistics only as far as they generalize to unseen hosts.
    """
    url = col("url")
    lexical = lexical_features(url)
    fold = pmod(xxhash64(url_host(url)), lit(_NUM_FOLDS))
    feature_columns = _alias_columns(lexical | _extract_suffixes(url) | {"fold": fold})
    examples = materialize(
        labelled_urls.filter("label IS NOT NULL").select("label", *feature_columns)
    )
    num_urls, block_rate = examples.select(count("*"), avg("label")).first()
    lookups = tuple(
        _build_suffix_lookup(examples, suffix, num_urls, block_rate or 0.0)
        for suffix in _SUFFIXES
    )
    feature_names = [*lexical, *_SUFFIX_FEATURES]
    trees = fit_boosted_trees(
        _with_suffix_features(examples, lookups), feature_names, boosting
    )
    return UrlModel(trees, lookups)


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` per row.

    The longest matching rule takes precedence. If no rule matches, a URL is blocked when its score
    exceeds ``threshold``. Other input columns are ignored.
    """
    url = col("url")
    url_columns = {
        "host": url_host(url),
        "path": url_path(url),
        "rule": matching_rule(url, rules),
    }
    features = pages.select(
        "page_id",
        *_alias_columns(url_columns | lexical_features(url) | _extract_suffixes(url)),
    )
    inference_df = features.withColumn("fold", lit(_NUM_FOLDS).cast("long"))
    scored = _with_suffix_features(inference_df, model.suffix_tables).withColumn(
        "block_score", model.trees.probability()
    )
    predicted = when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    verdict = coalesce("rule.verdict", predicted).alias("verdict")
    rule = col("rule.name").alias("rule")
    return scored.select("page_id", "host", "path", rule, verdict, "block_score")


def url_host(url: Column) -> Column:
    """Extract the text between the first ``://`` and the next ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return ascii_lower(regexp_extract(null_to_empty(url), _URL_PATTERN, 1))


def url_path(url: Column) -> Column:
    return regexp_extract(null_to_empty(url), _URL_PATTERN, 2)


def matching_rule(url: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the longest matching rule's ``name`` and ``verdict``. Ties go to the first listed."""

    def find_longest_match(url_parts: Column) -> Column:
        rule_matches = (
            when(
                url_parts["host"].endswith(f".{rule.host}")
                & url_parts["path"].startswith(rule.path),
                struct(
                    lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")
                ),
            )
            for rule in sorted(rules, key=lambda rule: -len(rule.name))
        )
        return coalesce(
            *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
        )

    dotted_host = concat(lit("."), url_host(url))
    return let(
        struct(dotted_host.alias("host"), url_path(url).alias("path")),
        find_longest_match,
    )


def lexical_features(url: Column) -> dict[str, Column]:
    """Return the features derived from the URL string alone, keyed by feature name."""
    url = null_to_empty(url)
    host = url_host(url)
    path = url_path(url)
    query = regexp_extract(url, _URL_PATTERN, 3)
    return {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "query_length": F.length(query),
        "host_depth": count_matches(host, r"[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "host_hyphens": count_matches(host, "-"),
        "parameters": count_matches(query, "[^&;]+"),
        "digit_ratio": share(count_matches(url, "[0-9]"), F.length(url)),
        "host_digit_ratio": share(count_matches(host, "[0-9]"), F.length(host)),
        "url_entropy": entropy(url),
        "host_entropy": entropy(host),
    }


def entropy(text: Column) -> Column:
    """Return the character-level Shannon entropy in bits, or 0 for an empty string."""

    def compute_entropy(value: Column) -> Column:
        length = F.length(value)
        characters = array_distinct(array_remove(split(value, ""), ""))
        probabilities = transform(
            characters, lambda c: 1 - F.length(replace(value, c)) / length
        )
        return aggregate(probabilities, lit(0.0), lambda acc, p: acc - p * log2(p))

    return let(text, compute_entropy)


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _extract_suffixes(url: Column) -> dict[str, Column]:
    extension = regexp_extract(url_path(url), r"\.([A-Za-z0-9]{1,8})$", 1)
    return dict(
        zip(_SUFFIXES, (substring_index(url_host(url), ".", -1), lower(extension)))
    )


def _build_suffix_lookup(
    examples: DataFrame, suffix: str, num_urls: int, block_rate: float
) -> Lookup:
    """Build a lookup of each suffix's share of all URLs and its out-of-fold block rate lift.

    Fold ``_NUM_FOLDS`` has no training examples and is reserved for inference.
    """
    counts = examples.groupBy(suffix, col("fold").alias("counted")).agg(
        count("*").alias("urls"), F.sum("label").alias("blocked")
    )
    fold_counts = counts.selectExpr(
        "*", f"explode(sequence(0L, {_NUM_FOLDS}L)) AS fold"
    )
    oof_blocked, oof_total = (
        expr(f"sum(if(counted = fold, 0, {name}))") for name in ("blocked", "urls")
    )
    suffix_stats = fold_counts.groupBy(suffix, "fold").agg(
        (
            (oof_blocked - block_rate * oof_total) / (oof_total + _SUFFIX_PRIOR_URLS)
        ).alias(f"{suffix}_lift"),
        share(F.sum("urls"), lit(num_urls)).alias(f"{suffix}_share"),
    )
    return Lookup(materialize(suffix_stats), [suffix, "fold"])


def _with_suffix_features(df: DataFrame, suffix_tables: Sequence[Lookup]) -> DataFrame:
    for lookup in suffix_tables:
        df = lookup.attach(df)
    return df.fillna(0.0, _SUFFIX_FEATURES)
