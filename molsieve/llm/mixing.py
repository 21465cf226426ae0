"""Mixing documents of many sources, languages and topics to target weights by iterative proportional fitting."""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molsieve.llm.text_columns import NO_SPACES
from molsieve.session import write_and_read

DIMENSIONS = ("source", "lang", "topic")
# Target share of a value: its share of all tokens to this power, scaled to sum to 1. 1 keeps a dimension as it is,
# 0 makes its values equal.
TEMPERATURES = {"source": 0.5, "lang": 0.7, "topic": 1.0}
TOLERANCE = 0.001
MOST_SWEEPS = 30
# Expected share of all tokens in the samples that the jobs draw.
SAMPLE_SHARE = 0.65


def layout_topic(text: Column) -> Column:
    """A coarse topic from a text's layout: ``table``, ``marked`` (many symbols), ``capitals`` or ``prose``."""
    size = F.length(text)

    def share(kept: str) -> Column:
        return (size - F.length(F.regexp_replace(text, kept, ""))) / F.greatest(size, F.lit(1))

    return (F.when(share(r"[|]") > 0.02, "table").when(share(r"[#*$%&]") > 0.1, "marked")
            .when(share(r"\p{Lu}") > 0.5, "capitals").otherwise("prose"))


def with_cells(documents: DataFrame, text_col: str = "text", source_col: str = "source", lang_col: str = "lang",
               topic: Column | None = None) -> DataFrame:
    """Append ``cell`` (source, language and topic, with ``unknown`` for nulls), ``n_tokens`` (words of the text) and
    ``text_hash``."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    values = (F.col(source_col), F.col(lang_col), layout_topic(text) if topic is None else topic)
    return documents.withColumns({
        "cell": F.struct(*[F.coalesce(v.cast("string"), F.lit("unknown")).alias(d) for v, d in zip(values, DIMENSIONS)]),
        "n_tokens": F.regexp_count(text, F.lit(NO_SPACES + "+")).cast("long"), "text_hash": F.xxhash64(text)})


def _scale(cells: DataFrame, tokens: float) -> float:
    """The factor by which ``weight`` gives a sample of ``tokens`` expected tokens when no cell gives more than it has."""
    scale, full = 0.0, None
    while True:
        whole = F.col("weight") * scale >= F.col("tokens")
        kept, rest = cells.agg(F.coalesce(F.sum(F.when(whole, F.col("tokens"))), F.lit(0)),
                               F.sum(F.when(~whole, F.col("weight")))).first()
        if kept == full or not rest:
            return scale
        scale, full = max(scale, (tokens - kept) / rest), kept


def mixing_rates(counted: DataFrame, temperatures: dict[str, float] | None = None,
                 sample_share: float | None = None) -> DataFrame:
    """Sampling probability of every cell: ``source, lang, topic, tokens, weight, probability``.

    ``counted`` has the columns of :func:`with_cells`. The token weights of the
    cells are raked: scaled to the target shares of one dimension after the
    other until all fit within 0.1 %. Targets can contradict each other, as when
    every source has a language of its own. Then the later one of ``DIMENSIONS``
    wins, and a warning gives the largest deviation left in each. One factor for all cells turns weights per
    token into probabilities, so that a sample is expected to hold
    ``sample_share`` of all tokens. A cell that would need more than its
    documents is kept whole, and the others make up for it in proportion to
    their weights; a rare cell thus never shrinks the sample of the others.
    Without ``sample_share`` the target shares are exact and the sample is as
    large as they allow, which a single rare cell can make very small. Cells
    without tokens have probability 0.
    """
    powers = TEMPERATURES | (temperatures or {})
    cells = (counted.groupBy("cell").agg(F.sum("n_tokens").alias("tokens")).filter("tokens > 0")
             .select("cell.*", "tokens", F.col("tokens").cast("double").alias("weight")))
    cells = write_and_read(cells, "mixing-cells")
    total = cells.agg(F.sum("tokens")).first()[0]
    if not total:
        return cells.withColumn("probability", F.lit(0.0))
    targets = {}
    for dimension in DIMENSIONS:
        shares = cells.groupBy(dimension).agg(F.pow(F.sum("tokens") / total, F.lit(powers[dimension])).alias("target"))
        whole = shares.agg(F.sum("target")).first()[0]
        targets[dimension] = write_and_read(shares.withColumn("target", F.col("target") / whole * total), "targets")
    for _ in range(MOST_SWEEPS):
        off = []
        for dimension in DIMENSIONS:
            factors = (cells.groupBy(dimension).agg(F.sum("weight").alias("now")).join(targets[dimension], dimension)
                       .select(dimension, (F.col("target") / F.col("now")).alias(f"by_{dimension}")))
            off.append(F.max(F.abs(F.col(f"by_{dimension}") - 1)))
            cells = cells.join(factors, dimension).withColumn("weight", F.col("weight") * F.col(f"by_{dimension}"))
        swept = write_and_read(cells, "mixing-cells")
        worst = max(swept.agg(*off).first())
        cells = swept.select(*DIMENSIONS, "tokens", "weight")
        if worst < TOLERANCE:
            break
    else:
        missed = []
        for dimension in DIMENSIONS:
            off = (cells.groupBy(dimension).agg(F.sum("weight").alias("now")).join(targets[dimension], dimension)
                   .agg(F.max(F.abs(F.col("now") / F.col("target") - 1))).first()[0])
            missed.append(f"{dimension} {off:.1%}")
        warnings.warn(f"target shares not reached in {MOST_SWEEPS} sweeps; largest deviations: {', '.join(missed)}", stacklevel=2)
    if sample_share is None:
        scale = cells.agg(F.min(F.col("tokens") / F.col("weight"))).first()[0]
    else:
        scale = _scale(cells, sample_share * total)
    return cells.withColumn("probability", F.least(F.lit(1.0), F.col("weight") * scale / F.col("tokens")))


def draw(counted: DataFrame, rates: DataFrame, id_col: str = "doc_id", seed: int = 7) -> DataFrame:
    """Append ``probability`` and ``sampled`` to the documents of :func:`with_cells`.

    The draw depends on the id and the seed alone, so it is the same in every
    run and for repeated rows. A document without an id is drawn by its text.
    """
    key = F.when(F.col(id_col).isNotNull(), F.xxhash64(F.col(id_col), F.lit(seed))).otherwise(F.xxhash64("text_hash", F.lit(seed)))
    place = F.pmod(key, F.lit(1 << 40)) / float(1 << 40)
    found = rates.select(F.struct(*DIMENSIONS).alias("cell"), F.col("probability").alias("_probability"))
    drawn = counted.join(found, "cell", "left")
    probability = F.when(F.col("n_tokens") > 0, F.col("_probability")).otherwise(0.0)
    return drawn.withColumns({"probability": probability, "sampled": F.coalesce(place < probability, F.lit(False))}).drop(
        "_probability")


def mix_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                  lang_col: str = "lang", temperatures: dict[str, float] | None = None, seed: int = 7,
                  sample_share: float | None = None) -> DataFrame:
    """One row per document: id, source, lang, topic, ``n_tokens``, its sampling ``probability`` and ``sampled``.

    Nulls in source or language count as the value ``unknown``; a document
    without words has probability 0.
    """
    own = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(source_col).alias("source"),
                           F.col(lang_col).alias("lang"))
    counted = write_and_read(with_cells(own).select("id", "cell", "n_tokens", "text_hash"), "token-counts")
    return draw(counted, mixing_rates(counted, temperatures, sample_share), "id", seed).select(
        F.col("id").alias(id_col), "cell.*", "n_tokens", "probability", "sampled")
