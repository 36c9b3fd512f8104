"""Resample a corpus to target domain weights using predicted domains.

A naive Bayes classifier, trained on a labelled table, gives each document a posterior distribution over the domains.
The document's tokens are attributed to domains in proportion to that posterior. Projected gradient descent then fits
a nonnegative sampling rate per document, so that the expected token count of each domain approaches its target.

Everything runs as DataFrame operations. Documents are never grouped by domain or source, so a dominant one causes no
skew: each gradient step is a single aggregation over all documents that returns one value per domain.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_remove,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    lower,
    map_from_arrays,
    pmod,
    posexplode,
    posexplode_outer,
    sequence,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from starloom.llm.blocks import unique_column_name
from starloom.llm.corpus import row_key
from starloom.runtime.scratch import materialize

# Words are hashed into NUM_FEATURES buckets. Together with MAX_DOMAINS, this bounds the size of the broadcast table.
NUM_FEATURES = 2**16
MAX_DOMAINS = 64

_SMOOTHING = 0.1


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes model. `weights` has one row per observed `feature` and one log probability column per domain."""

    domains: Sequence[str]
    log_priors: Sequence[float]
    weights: DataFrame


@dataclass(frozen=True)
class Mixture:
    """Target mixture: the domain `weights` and a token `budget`, given as a multiple of the input token count.

    Domains without a weight keep their current proportion, and the others split the remainder by weight. Weights of
    domains with no tokens are ignored. Sampling rates are capped at `max_rate`, so a value of 1 disables upsampling.

    If `budget` is `None`, the largest budget that every domain can meet under that cap is used. The scarcest domain
    then determines the output size, and no rows are dropped from an input that already matches the mixture.
    """

    weights: Mapping[str, float]
    budget: float | None = 1.0
    max_rate: float = 4.0

    def __post_init__(self) -> None:
        if not all(
            0 <= value < math.inf
            for value in (*self.weights.values(), self.budget or 0, self.max_rate)
        ):
            raise ValueError(
                "weights, budget and rate limit must be finite and not negative"
            )

    def targets(self, token_counts: Mapping[str, float]) -> dict[str, float]:
        """Return the target token count of each domain, given the current counts."""
        budget = self.budget_for(token_counts)
        return {
            domain: budget * tokens
            for domain, tokens in self._reweighted(token_counts).items()
        }

    def budget_for(self, token_counts: Mapping[str, float]) -> float:
        """Return the configured budget or, if it is unset, the largest budget that the current counts allow."""
        if self.budget is not None:
            return self.budget
        ratios = [
            token_counts[domain] / tokens
            for domain, tokens in self._reweighted(token_counts).items()
            if tokens > 0
        ]
        return self.max_rate * min(ratios, default=1.0)

    def _reweighted(self, token_counts: Mapping[str, float]) -> dict[str, float]:
        weighted_domains = [
            domain
            for domain, tokens in token_counts.items()
            if tokens > 0 and domain in self.weights
        ]
        total_weight = sum(self.weights[domain] for domain in weighted_domains) or 1.0
        tokens_per_weight = (
            sum(token_counts[domain] for domain in weighted_domains) / total_weight
        )
        return {
            **token_counts,
            **{
                domain: self.weights[domain] * tokens_per_weight
                for domain in weighted_domains
            },
        }


@dataclass(frozen=True)
class MixingPlan:
    """Fitted per-document sampling `rates`, with the target (`wanted`) and `expected` token counts of each domain.

    `rates` has one row per distinct id and text, with the columns `key`, `n_tokens`, `posteriors` (a map from domain
    to probability), `rate` and `copies` (the rate after stochastic rounding).
    """

    rates: DataFrame
    wanted: Mapping[str, float]
    expected: Mapping[str, float]
    steps: int


def train_domain_classifier(examples: DataFrame) -> DomainClassifier:
    """Train a multinomial naive Bayes classifier on `text` and `domain`, which may be a source, language or topic.

    Rows with a null domain are ignored. All other rows are used, including duplicates.
    """
    examples = examples.where(col("domain").isNotNull()).select(
        col("domain").cast("string"), "text"
    )
    doc_counts = dict(
        examples.groupBy("domain").count().limit(MAX_DOMAINS + 1).collect()
    )
    if len(doc_counts) > MAX_DOMAINS:
        raise ValueError(f"the examples name more than {MAX_DOMAINS} domains")
    domains = sorted(doc_counts)
    features = examples.select("domain", explode(_tokenize()).alias("word")).select(
        "domain", _hashed_feature()
    )
    count_exprs = [
        count_if(col("domain") == domain).alias(f"d{index}")
        for index, domain in enumerate(domains)
    ]
    counts = materialize(
        features.groupBy("feature").agg(count("*").alias("tokens"), *count_exprs)
    )
    domain_cols = counts.columns[2:]
    n_features, *totals = counts.agg(
        count("*"), *(coalesce(F.sum(name), lit(0)) for name in domain_cols)
    ).first()
    weights = [
        log((col(name) + _SMOOTHING) / (total + _SMOOTHING * max(n_features, 1))).alias(
            name
        )
        for name, total in zip(domain_cols, totals)
    ]
    log_priors = [
        math.log(doc_counts[domain] / sum(doc_counts.values())) for domain in domains
    ]
    return DomainClassifier(domains, log_priors, counts.select("feature", *weights))


def compute_domain_posteriors(
    docs: DataFrame, classifier: DomainClassifier
) -> DataFrame:
    """Return `key`, `n_rows`, `n_tokens` and `shares` (the posteriors, in domain order) per distinct id and text.

    Texts are tokenized on ASCII whitespace. Words are not independent, so the log likelihood is divided by the square
    root of the token count to avoid overconfident posteriors for mixed texts. Texts without tokens get the priors.
    """
    domain_cols = classifier.weights.columns[1:]
    words = docs.select(row_key().alias("key"), _tokenize().alias("words")).select(
        "key.*", "words"
    )
    words = words.select(
        "doc_id", "text_hash", posexplode_outer("words").alias("position", "word")
    )
    word_weights = words.select("*", _hashed_feature()).join(
        broadcast(classifier.weights), "feature", "left"
    )
    doc_totals = word_weights.groupBy("doc_id", "text_hash").agg(
        count_if(expr("coalesce(position, 0) = 0")).alias("n_rows"),
        count("position").alias("all_tokens"),
        array(*(coalesce(F.sum(name), lit(0.0)) for name in domain_cols))
        .cast("array<double>")
        .alias("evidence"),
    )
    damping = expr("n_rows * sqrt(greatest(all_tokens / n_rows, 1))")
    logits = zip_with(
        "evidence",
        _double_array_literal(classifier.log_priors),
        lambda log_lik, log_prior: log_lik / damping + log_prior,
    )
    odds = transform("logits", lambda logit: exp(logit - array_max("logits")))
    return (
        doc_totals.withColumn("logits", logits)
        .withColumn("odds", odds)
        .withColumn("shares", transform("odds", lambda x: x / _array_sum(col("odds"))))
        .selectExpr(
            "struct(doc_id, text_hash) as key",
            "n_rows",
            "all_tokens div n_rows as n_tokens",
            "shares",
        )
    )


def plan_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    mixture: Mixture,
    seed: int = 0,
    tolerance: float = 1e-3,
    max_steps: int = 100,
) -> MixingPlan:
    """Fit sampling rates by least squares, dividing each domain's squared residual by its current token count.

    Each step adds the dot product of a document's posteriors and the relative domain residuals to its rate, then
    clips the rate to `[0, max_rate]`. With this scaling the gradient's Lipschitz constant is 1, so a unit step always
    descends. Rates are computed from the posteriors and the step history, so no data is rewritten between steps.

    Fitting stops once no domain's total changes by more than `tolerance` times its token count, so infeasible targets
    are approached as closely as possible. With no domains or tokens, every rate is the budget, capped at `max_rate`.
    """
    posteriors = materialize(compute_domain_posteriors(docs, classifier))
    domains, residual_history = classifier.domains, []

    def sum_tokens_by_domain(rate: Column) -> dict[str, float]:
        doc_tokens = posteriors.select(
            (col("n_rows") * col("n_tokens") * rate).alias("tokens"), "shares"
        )
        by_domain = doc_tokens.select(
            "tokens", posexplode("shares").alias("domain", "share")
        ).groupBy("domain")
        totals_by_index = dict(by_domain.agg(expr("sum(tokens * share)")).collect())
        return {
            domain: totals_by_index.get(index, 0.0)
            for index, domain in enumerate(domains)
        }

    token_counts = sum_tokens_by_domain(lit(1.0))
    targets = mixture.targets(token_counts)
    initial_rate = float(min(mixture.budget_for(token_counts), mixture.max_rate))
    expected = {
        domain: initial_rate * tokens for domain, tokens in token_counts.items()
    }
    while len(residual_history) < max_steps:
        residual_history.append(
            [
                (targets[domain] - expected[domain]) / (token_counts[domain] or 1.0)
                for domain in domains
            ]
        )
        previous, expected = expected, sum_tokens_by_domain(
            _sampling_rate(initial_rate, residual_history, mixture.max_rate)
        )
        if all(
            abs(expected[domain] - previous[domain]) <= tolerance * token_counts[domain]
            for domain in domains
        ):
            break

    uniform_draw = pmod(xxhash64(lit(seed), "key"), lit(2**52)) / 2**52
    rates = posteriors.withColumn(
        "rate", _sampling_rate(initial_rate, residual_history, mixture.max_rate)
    ).select(
        "key",
        "n_tokens",
        map_from_arrays(lit(list(domains)).cast("array<string>"), "shares").alias(
            "posteriors"
        ),
        "rate",
        (floor("rate") + (uniform_draw < col("rate") % 1).cast("int"))
        .cast("int")
        .alias("copies"),
    )
    return MixingPlan(rates, targets, expected, len(residual_history))


def with_sampling_rates(docs: DataFrame, plan: MixingPlan) -> DataFrame:
    """Join the plan's `rates` onto the documents it was fitted on. Duplicate rows get identical values."""
    key_col = unique_column_name(docs, "key")
    value_cols = plan.rates.columns[1:]
    keyed_docs = docs.withColumn(key_col, row_key()).drop(*value_cols)
    return keyed_docs.join(plan.rates.withColumnRenamed("key", key_col), key_col).drop(
        key_col
    )


def apply_mixture(docs: DataFrame, plan: MixingPlan) -> DataFrame:
    """Return the resampled corpus, in which each row covered by the plan appears unchanged `copies` times."""
    key_col = unique_column_name(docs, "key")
    copies_col = unique_column_name(docs, "copies")
    copy_counts = (
        plan.rates.where("copies > 0").select("key", "copies").toDF(key_col, copies_col)
    )
    sampled_docs = docs.withColumn(key_col, row_key()).join(copy_counts, key_col)
    return sampled_docs.withColumn(
        copies_col, explode(sequence(lit(1), copies_col))
    ).drop(key_col, copies_col)


def _sampling_rate(
    initial_rate: float, residual_history: Sequence[Sequence[float]], max_rate: float
) -> Column:
    """Build the expression for a document's sampling rate after one gradient step per entry in `residual_history`."""

    def apply_step(rate: Column, residuals: Column) -> Column:
        updated_rate = rate + _array_sum(
            zip_with(
                "shares", residuals, lambda posterior, residual: posterior * residual
            )
        )
        return least(greatest(updated_rate, lit(0.0)), lit(float(max_rate)))

    return aggregate(
        array(*map(_double_array_literal, residual_history)),
        lit(initial_rate),
        apply_step,
    )


def _tokenize() -> Column:
    return array_remove(split(lower("text"), r"\s"), "")


def _hashed_feature() -> Column:
    return when(col("word").isNotNull(), pmod(F.hash("word"), lit(NUM_FEATURES))).alias(
        "feature"
    )


def _double_array_literal(values: Sequence[float]) -> Column:
    return expr(
        f"cast(array({', '.join(f'{value!r}D' for value in values)}) as array<double>)"
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
