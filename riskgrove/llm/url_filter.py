"""Allow or block pages by URL, using explicit rules first and a trained model as the fallback."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline

from riskgrove.llm.frames import (
    map_in_batches,
    pack_columns,
    stored,
    to_valid_text,
    unpack_columns,
)
from riskgrove.llm.linear import (
    LinearModel,
    SparseVector,
    bounded_sample,
    fit_logistic,
    hash_ngrams,
)
from riskgrove.llm.urls import url_host, url_path

ALLOW, BLOCK = "allow", "block"
NGRAM_ORDERS = (3, 4, 5)
HASH_BITS = 16


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching the path prefix `path`."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path


class RuleIndex:
    """Rules indexed by host, so a URL needs one lookup per DNS label regardless of rule count."""

    def __init__(self, rules: Iterable[Rule]):
        self._by_host: dict[str, list[Rule]] = {}
        for verdict, host, path in rules:
            if verdict not in (ALLOW, BLOCK):
                raise ValueError(
                    f"a verdict is {ALLOW!r} or {BLOCK!r}, not {verdict!r}"
                )
            host = host.encode().lower().decode()
            self._by_host.setdefault(host, []).append(Rule(verdict, host, path))
        self._most_labels = max(
            (host.count(".") + 1 for host in self._by_host), default=0
        )

    def best(self, host: str, path: str) -> Rule | None:
        """Return the longest matching rule. Ties prefer the longer host, then block over allow."""
        labels = host.split(".")[-self._most_labels :]
        domains = (".".join(labels[start:]) for start in range(len(labels)))
        candidate_rules = (
            rule for domain in domains for rule in self._by_host.get(domain, ())
        )
        matching_rules = (
            rule for rule in candidate_rules if path.startswith(rule.path)
        )
        return max(
            matching_rules,
            key=lambda r: (len(r.name), len(r.host), r.verdict),
            default=None,
        )


@dataclass(frozen=True)
class UrlModel:
    linear: LinearModel

    def score(self, host: str, path: str) -> float:
        """Return the probability that the URL should be blocked."""
        return self.linear.probability(url_features(host, path))


def url_features(host: str, path: str) -> SparseVector:
    """Return hashed character n-gram presence features for the host and path.

    Each part has its own bucket range and is L2-normalised, so the path cannot dominate the host.
    """
    indices, values = [], []
    for part_index, text in enumerate([f"^.{host}.$", f"^{path.lower()}/$"]):
        buckets = np.unique(
            np.concatenate(list(hash_ngrams(text, NGRAM_ORDERS, HASH_BITS)))
        )
        indices.append(buckets + (part_index << HASH_BITS))
        values.append(np.full(len(buckets), len(buckets) ** -0.5))
    return np.concatenate(indices), np.concatenate(values)


def fit_url_model(
    labelled_urls: DataFrame,
    penalty: float = 0.05,
    max_training_rows: int = 10_000,
    seed: int = 42,
) -> UrlModel:
    """Fit logistic regression on a DataFrame of `url` and `blocked` (true or 1, false or 0).

    At most `max_training_rows` distinct examples are sampled by hash. Rows with any other label or
    no host are ignored, and a URL with both labels counts towards both classes. Unless both classes
    are present, every URL gets the same score and is allowed unless all examples are blocked.
    """
    url = to_valid_text("url")
    label = col("blocked").cast("double")
    examples_df = labelled_urls.filter(label.isin(0, 1)).select(
        label.cast("int").alias("label"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
    )
    valid_df = examples_df.filter(col("host") != "").distinct()
    sample_df = stored(bounded_sample(valid_df, max_training_rows, seed))
    return UrlModel(fit_logistic(sample_df, url_features, 2 << HASH_BITS, penalty))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Iterable[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify the `url` of every row without a shuffle.

    Adds `host`, `path`, `rule` (the best matching rule's name, or null), the model's `score` and
    `verdict`. A matching rule determines the verdict. Otherwise it is `block` for scores at or above
    `threshold` and `allow` for the rest.

    A URL that is null or lacks `://` is scored with an empty host and path. URLs are never
    truncated, and duplicate rows get the same result. Existing columns with the same names are
    replaced. Empty input returns no rows.
    """
    rule_index = RuleIndex(rules)

    def classify_url(host: str, path: str) -> tuple[str | None, float, str]:
        score = model.score(host, path)
        if rule := rule_index.best(host, path):
            return rule.name, score, rule.verdict
        return None, score, BLOCK if score >= threshold else ALLOW

    packed_df = pack_columns(
        pages, host=url_host(to_valid_text("url")), path=url_path(to_valid_text("url"))
    )
    result_schema = "struct<rule: string, score: double, verdict: string>"
    classified_df = packed_df.select(
        "*", inline(array(map_in_batches(classify_url, result_schema, "host", "path")))
    )
    return unpack_columns(
        classified_df, **{name: col(name) for name in classified_df.columns[1:]}
    )
