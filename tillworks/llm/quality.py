"""Quality rules with verdicts per host.

A site whose pages mostly break the rules is likely to be bad on its other pages too. Failures are
counted per host, and each host's rate is shrunk towards a beta prior that is estimated from all
hosts, so that a few unlucky pages do not condemn a small site. Only built-in functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    avg,
    col,
    concat_ws,
    count_if,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    struct,
    transform,
    var_pop,
    xxhash64,
)

from tillworks.llm.documents import (
    column,
    document_key,
    let,
    text_or_empty,
    with_lookup,
    split_words,
)
from tillworks.operators.frames import spread
from tillworks.storage.scratch import materialize, materialized

_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRules:
    """The limits beyond which a document, or a whole host, is rejected."""

    min_words: int = 50
    max_repeat_word_percent: int = 50
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 50
    max_host_failure_rate: float = 0.5


@dataclass(frozen=True)
class BetaPrior:
    """What is believed of a host before seeing it: a failure rate, worth ``weight`` documents."""

    rate: float
    weight: float

    def shrunk(self, failures: Column, documents: Column) -> Column:
        """The mean failure rate of the posterior."""
        return (failures + self.rate * self.weight) / (documents + self.weight)


DEFAULT_RULES = QualityRules()


def evaluate_document_quality(
    docs: DataFrame, host: str = "source", rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Add the fields of ``text_measures``, the rules' outcome and the verdict on the ``host``.

    ``base_failed`` marks short or repetitive texts; ``rules_failed`` also those full of symbols or
    repeated lines. ``host_failure_rate`` is the shrunk rate, and ``host_blocked`` says that it is
    above the limit. A document is ``kept`` if neither it nor its host fails; a value exactly on a
    limit passes.

    A null text is empty, and so too short. A document without a host is judged alone and has a null
    rate. Rows that repeat id, text and host count once for that host and get the same result. Ids
    may be null, texts are measured whole, and an empty table gives an empty result.
    """
    verdicts = _compute_verdicts(docs, host, rules)
    return with_lookup(
        docs, [*document_key(), _host_key(host)], verdicts, lambda verdict: verdict
    )


def text_metrics(text: Column) -> Column:
    """A struct of the counts that the rules look at.

    ``word_chars`` are the code points in words, ``n_lines`` the lines with a word, ``n_dup_lines``
    those equal to an earlier one, and ``n_repeat_words`` the words inside any three-word window
    that occurs more than once.
    """

    def measure(split: Column) -> Column:
        words, lines = split["words"], split["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(struct(split_words(text).alias("words"), lines.alias("lines")), measure)


def estimate_prior(hosts: DataFrame) -> BetaPrior:
    """Fit a beta prior to the hosts' ``failures`` among ``documents`` by the method of moments.

    Every host counts once, so that a huge one does not set the prior. The spread of the rates
    beyond sampling noise gives the weight, which stays between two documents and the mean host
    size.
    """
    rate = col("failures") / col("documents")
    mean, spread, noise, mean_size = hosts.agg(
        avg(rate), var_pop(rate), avg(1 / col("documents")), avg("documents")
    ).first()
    if mean in (None, 0, 1) or noise == 1:
        return BetaPrior(mean or 0.0, 2.0)
    correlation = (spread / (mean * (1 - mean)) - noise) / (1 - noise)
    weight = 1 / correlation - 1 if correlation > 0 else mean_size
    return BetaPrior(round(mean, 9), round(max(2.0, min(weight, mean_size)), 6))


def _host_key(host: str) -> Column:
    """The host as a list of one name or none, which can be joined on even if it is null."""
    return array_compact(array(column(host).cast("string"))).alias("host")


@materialized
def _compute_verdicts(docs: DataFrame, host: str, rules: QualityRules) -> DataFrame:
    """One row of results per document key and host."""
    measures = inline(array(text_metrics(text_or_empty())))
    measured = spread(docs, "doc_id").select(*document_key(), _host_key(host), measures)
    measured = materialize(_with_failure_flags(measured.distinct(), rules))
    hosts = materialize(
        measured.where(size("host") > 0)
        .groupBy("host")
        .agg(
            F.count("*").alias("documents"), count_if("rules_failed").alias("failures")
        )
    )
    failures = col("failures")
    documents = col("documents")
    rate = estimate_prior(hosts).shrunk(failures, documents)
    # In a corpus of mostly bad hosts, the prior alone must not block one whose own pages are good.
    blocked = least(rate, failures / documents) > rules.max_host_failure_rate
    hosts = hosts.select(
        "host", rate.alias("host_failure_rate"), blocked.alias("host_blocked")
    )
    return (
        measured.join(hosts, "host", "left")
        .select(*measured.columns, "host_failure_rate", "host_blocked")
        .fillna({"host_blocked": False})
        .withColumn("kept", ~col("rules_failed") & ~col("host_blocked"))
    )


def _with_failure_flags(measured: DataFrame, rules: QualityRules) -> DataFrame:
    def exceeds(part: str, percent: int, whole: str) -> Column:
        return 100 * col(part) > percent * col(whole)

    short = col("n_words") < rules.min_words
    repetitive = exceeds("n_repeat_words", rules.max_repeat_word_percent, "n_words")
    cluttered = exceeds("n_symbols", rules.max_symbol_percent, "word_chars")
    looping = exceeds("n_dup_lines", rules.max_dup_line_percent, "n_lines")
    base = short | repetitive
    return measured.withColumns(
        {"base_failed": base, "rules_failed": base | cluttered | looping}
    )


def _count_repeated_words(words: Column) -> Column:
    """Sort the windows by a 64-bit hash, and add up the words that equal neighbours cover."""

    def window(_: Column, start: Column) -> Column:
        content = xxhash64(*(words[start + step] for step in range(_REPEAT_WINDOW)))
        return struct(content.alias("content"), start.alias("start"))

    def repeated(windows: Column) -> Column:
        def has_twin(one: Column, place: Column) -> Column:
            before, after = (get(windows, place + step)["content"] for step in (-1, 1))
            return (one["content"] == before) | (one["content"] == after)

        return sort_array(F.filter(windows, has_twin)["start"])

    def n_covered(starts: Column) -> Column:
        gains = transform(
            starts,
            lambda start, place: least(start - get(starts, place - 1), window_size),
        )
        return aggregate(gains, lit(0), lambda total, gain: total + gain)

    window_size = lit(_REPEAT_WINDOW)
    windows = transform(F.slice(words, window_size, size(words)), window)
    return let(let(sort_array(windows), repeated), n_covered)
