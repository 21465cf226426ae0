"""Quality rules on documents, and verdicts on whole hosts from the rules their documents fail."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molsieve.llm.text_columns import NO_SPACES, with_value, words
from molsieve.session import write_and_read

SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5
FEWEST_WORDS = 10
MOST_REPEATED_PERCENT = 20
# Symbols may be a tenth as many as the characters in words, and 30 % of the lines may repeat earlier ones.
MOST_SYMBOLS_PERCENT = 10
MOST_REPEATED_LINES_PERCENT = 30
# A host is turned down when most of its documents are expected to fail one of the rules.
WORST_HOST_RATE = 0.5


def failed_rules() -> dict[str, Column]:
    """What fails each rule, over the measures of :func:`text_measures`."""
    return {
        "too_short": F.col("n_words") < FEWEST_WORDS,
        "repeated_words": 100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"),
        "symbols": 100 * F.col("n_symbols") > MOST_SYMBOLS_PERCENT * F.col("word_chars"),
        "repeated_lines": 100 * F.col("n_dup_lines") > MOST_REPEATED_LINES_PERCENT * F.col("n_lines"),
    }


# A document that fails one of these is dropped whatever its host; the other rules only judge hosts.
DOCUMENT_RULES = ("too_short", "repeated_words")


def _repeated_words(found: Column) -> Column:
    """Words inside windows of five words that occur at least twice in the text.

    Windows are compared by hash. Only a text that has a repeated window sorts
    its windows, finds equal neighbours, and adds up what their places cover.
    """
    windows = F.when(F.size(found) >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(found) - WINDOW),
        lambda i: F.xxhash64(*[F.get(found, i + k) for k in range(WINDOW)]))).otherwise(F.array().cast("array<bigint>"))

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        places = with_value(ordered, lambda s: F.sort_array(F.transform(
            F.filter(F.sequence(F.lit(0), F.size(s) - 1),
                     lambda k: (F.get(s, k)["hash"] == F.get(s, k - 1)["hash"])
                     | (F.get(s, k)["hash"] == F.get(s, k + 1)["hash"])),
            lambda k: F.get(s, k)["at"])))
        return with_value(places, lambda p: F.aggregate(
            F.transform(p, lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - at, F.lit(WINDOW)))),
            F.lit(0), lambda total, n: total + n))

    return with_value(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))


def text_measures(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Append the measures that the rules use, each a long.

    ``n_words``; ``word_chars`` (code points in words); ``n_symbols`` (of
    ``# * $ % & | < >``); ``n_lines`` (lines with a word); ``n_dup_lines``
    (those that equal an earlier line); ``n_repeat_words`` (words in five-word
    windows found twice or more). A null text measures 0 throughout.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NO_SPACES))
    measures = with_value(words(text), lambda w: F.struct(
        F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"),
        _repeated_words(w).alias("n_repeat_words")))
    found = documents.withColumn("_measures", measures)
    return found.withColumns({
        "n_words": F.col("_measures.n_words").cast("long"),
        "word_chars": F.col("_measures.word_chars").cast("long"),
        "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long"),
        "_lines": with_value(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("different"))),
        "n_repeat_words": F.col("_measures.n_repeat_words").cast("long"),
    }).withColumns({
        "n_lines": F.col("_lines.all").cast("long"),
        "n_dup_lines": (F.col("_lines.all") - F.col("_lines.different")).cast("long"),
    }).drop("_measures", "_lines")


def _prior(total: float, failures: float, hosts: int, squares: float, sizes: float) -> tuple[float, float]:
    """Mean and strength of the beta prior that hosts' failure rates of one rule follow, fitted by moments.

    ``squares`` sums documents times squared rate over the hosts, ``sizes``
    their squared numbers of documents.
    """
    if not total:
        return 0.0, 1.0
    mean = failures / total
    noise = mean * (1 - mean)
    # The weighted spread of rates is what sampling gives (noise for each host but one) plus what hosts really differ by.
    spread = squares - total * mean * mean - (hosts - 1) * noise
    weight = total - sizes / total
    between = spread / weight if weight > 0 else 0.0
    return mean, max(noise / between - 1, 1.0) if between > 0 else float(total)


def host_verdicts(judged: DataFrame, rules: list[str]) -> DataFrame:
    """One row per host: ``host_documents``, and ``host_fail_rates`` with the shrunk failure rate of every rule.

    ``judged`` has ``host`` and a boolean column for each of ``rules``. A beta
    prior is fitted to the hosts' rates of each rule: its mean is the overall
    rate, its strength says how alike hosts are beyond what their sizes
    explain. A small host thus needs many failures before it is turned down.
    """
    hosts = (judged.filter("host is not null").groupBy("host")
             .agg(F.count("*").alias("host_documents"), *[F.count_if(F.col(rule)).alias(rule) for rule in rules]))
    hosts = write_and_read(hosts, "hosts")
    n = F.col("host_documents")
    sums = hosts.agg(F.sum(n), F.count("*"), F.sum(n * n), *[
        total for rule in rules for total in (F.sum(rule), F.sum(F.col(rule) * F.col(rule) / n))]).first()
    documents, count, sizes, *by_rule = (x or 0 for x in sums)
    rates = []
    for rule, failures, squares in zip(rules, by_rule[::2], by_rule[1::2]):
        mean, strength = _prior(documents, failures, count, squares, sizes)
        rates.append(((F.col(rule) + F.lit(mean * strength)) / (n + F.lit(strength))).alias(rule))
    return hosts.select("host", "host_documents", F.struct(*rates).alias("host_fail_rates"))


def host_rules(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               host_col: str = "source") -> DataFrame:
    """Judge documents by their own text and by how the other documents of their host fare.

    Returns one row per document: the id, the measures of
    :func:`text_measures`, ``base_failed`` (under 10 words, or over 20 % of
    them repeated), ``kept``, ``host_fail_rate`` (the highest of its host's
    rates) and ``host_fail_rates`` (by rule). A document is kept when it passes
    itself and its host's shrunk failure rate stays under one half for every
    rule of :func:`failed_rules`. A document without a host is judged by itself.
    Repeated rows stay repeated.
    """
    own = documents.select(F.col(id_col).alias("id"), F.col(host_col).cast("string").alias("host"),
                           F.col(text_col).alias("text"))
    rules = failed_rules()
    judged = write_and_read(text_measures(own).drop("text").withColumns(rules), "measured-documents")
    worst = F.greatest(*[F.col(f"host_fail_rates.{rule}") for rule in rules])
    hosts = host_verdicts(judged, list(rules)).withColumn("host_fail_rate", worst)
    failed = reduce(or_, [F.col(rule) for rule in DOCUMENT_RULES])
    kept = ~failed & (F.coalesce("host_fail_rate", F.lit(0.0)) < WORST_HOST_RATE)
    return judged.join(hosts, "host", "left").select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), kept.alias("kept"), "host_fail_rate", "host_fail_rates")
