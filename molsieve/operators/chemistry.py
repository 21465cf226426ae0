"""Molecule-level operators: validity, canonical keys, standardisation, reassembly, respelling.

Each operator sends only distinct texts through the Arrow-batched codec and
joins the answer back on the text, so repeated molecules cost nothing extra
and the Python work scales with the number of distinct molecules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molsieve.functions import attachment as A
from molsieve.functions import tokens as T
from molsieve.operators import molecules as M
from molsieve.operators.filters import DEFAULT_ELEMENTS, largest_component
from molsieve.session import write_and_read
from molsieve.sources.compounds import trim_whitespace
from molsieve.operators.smiles_codec import (canonical_of_text, checked_canonical, longest_chain, neutralised, numbered_canonical,
                                              numbered_random, random_of_text, reassembled, rooted_random)


def _distinct_spread(df: DataFrame, column: str) -> DataFrame:
    return M.spread_for_python(df.select(column).where(F.col(column).isNotNull()).distinct())


def canonical_keys(df: DataFrame, column: str, out: str = "canonical") -> DataFrame:
    """Add ``out``: one canonical SMILES per molecule, equal for every spelling (stereo marks dropped).

    Unreadable texts get a null key and their reason in ``<out>_error``.
    """
    keys = _distinct_spread(df, column).withColumn("_c", canonical_of_text(F.col(column)))
    keys = keys.select(column, F.col("_c.smiles").alias(out), F.col("_c.error").alias(f"{out}_error"))
    return df.join(keys, column, "left")


def with_validity(df: DataFrame, column: str) -> DataFrame:
    """Add ``reject_reason``: null, empty, unreadable text or an over-valent atom."""
    parsed = M.parse_texts(df.where(F.length(column) > 0), column)
    reasons = parsed.select(column, M.reject_reason().alias("_reason"))
    joined = df.join(reasons, column, "left")
    reason = (F.when(F.col(column).isNull(), F.lit("null"))
              .when(F.length(column) == 0, F.lit("empty"))
              .otherwise(F.col("_reason")))
    return joined.withColumn("reject_reason", reason).drop("_reason")


def split_valid(df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows with ``reject_reason``)."""
    tagged = with_validity(df, column)
    return (tagged.where(F.col("reject_reason").isNull()).drop("reject_reason"),
            tagged.where(F.col("reject_reason").isNotNull()))


def molecule_keys(df: DataFrame, column: str, out: str = "molecule") -> DataFrame:
    """Add ``out``: one text for all spellings of a molecule, null for texts that are no molecule.

    Such texts can't be read or give an atom more bonds than it can have.
    White space around a text does not matter.
    """
    texts = df.select(column).where(F.col(column).isNotNull()).distinct().withColumn("_text", trim_whitespace(F.col(column)))
    read = _distinct_spread(texts, "_text").withColumn("_k", checked_canonical(F.col("_text"))).select("_text", "_k.*")
    keys = read.where(M.reject_reason().isNull()).select("_text", F.col("smiles").alias(out))
    return df.join(texts.join(keys, "_text").select(column, out), column, "left")


def with_graph_descriptors(df: DataFrame, column: str, names=None) -> DataFrame:
    """Add graph descriptors of ``column`` (all by default), null for unreadable texts."""
    parsed = M.parse_texts(df, column)
    cols = M.descriptor_columns()
    wanted = list(names) if names else list(cols)
    unknown = set(wanted) - set(cols)
    if unknown:
        raise ValueError(f"unknown descriptors: {sorted(unknown)}")
    ok = F.col("error").isNull()
    values = parsed.select(column, *[F.when(ok, cols[n]).alias(n) for n in wanted])
    return df.join(values, column, "left")


def filter_long_chains(df: DataFrame, column: str, length: int = 5) -> DataFrame:
    """Drop molecules holding an unbranched acyclic chain of ``length`` or more carbons (and unreadable ones)."""
    chains = _distinct_spread(df, column).withColumn("_chain", longest_chain(F.col(column)))
    ok = chains.where(F.col("_chain") < length).select(column)
    return df.join(ok, column, "left_semi")


def neutralise_charges(df: DataFrame, column: str, out: str = "neutralised") -> DataFrame:
    """Add ``out``: the molecule with protonated amines and anions neutralised, written canonically."""
    res = _distinct_spread(df, column).withColumn("_n", neutralised(F.col(column)))
    return df.join(res.select(column, F.col("_n.smiles").alias(out)), column, "left")


# Default standardisation steps, applied in this order.
DEFAULT_STEPS = ("validity", "strip_salts", "neutralise_charges", "heavy_atoms", "elements",
                 "long_chains", "canonical")


def standardise(df: DataFrame, column: str, config: dict | None = None, out: str = "standardised") -> DataFrame:
    """Apply named steps with parameters; ``None`` or an empty dict means the default steps.

    Steps: ``validity``; ``strip_salts`` (largest component); ``neutralise_charges``;
    ``heavy_atoms`` (``min``, ``max``; default 2 to 70); ``elements``
    (``allowed``); ``long_chains`` (``length``, default 5); ``canonical``.
    Rows failing a step keep a null ``out`` and the step name in
    ``<out>_rejected_by``. Steps that read molecules write their result once:
    later steps use it several times, and each would repeat all steps before it.
    """
    steps = dict(config) if config else {s: {} for s in DEFAULT_STEPS}
    unknown = set(steps) - set(DEFAULT_STEPS)
    if unknown:
        raise ValueError(f"unknown standardisation steps: {sorted(unknown)}")
    work = _distinct_spread(df, column).withColumn("_s", F.col(column)).withColumn("_why", F.lit(None).cast("string"))

    def fail(cond: Column, name: str) -> None:
        nonlocal work
        work = work.withColumn("_why", F.when(F.col("_why").isNull() & cond, F.lit(name)).otherwise(F.col("_why")))
        work = work.withColumn("_s", F.when(F.col("_why").isNull(), F.col("_s")))

    for name in DEFAULT_STEPS:
        if name not in steps:
            continue
        params = steps[name] or {}
        if name == "validity":
            checked = with_validity(work.select("_s").distinct(), "_s").select("_s", F.col("reject_reason").alias("_r"))
            work = work.join(checked, "_s", "left")
            fail(F.col("_r").isNotNull() | F.col("_s").isNull(), name)
            work = write_and_read(work.drop("_r"), "valid-molecules")
        elif name == "strip_salts":
            work = work.withColumn("_s", largest_component(F.col("_s")))
        elif name == "neutralise_charges":
            work = neutralise_charges(work, "_s", "_n").withColumn("_s", F.coalesce("_n", "_s")).drop("_n")
            work = write_and_read(work, "neutral-molecules")
        elif name == "heavy_atoms":
            n = T.num_heavy_atoms(T.tokenise("_s"))
            fail(~n.between(params.get("min", 2), params.get("max", 70)), name)
        elif name == "elements":
            fail(~T.all_elements_in(T.tokenise("_s"), list(params.get("allowed", DEFAULT_ELEMENTS))), name)
        elif name == "long_chains":
            kept = filter_long_chains(work.where(F.col("_s").isNotNull()).select("_s").distinct(), "_s",
                                      params.get("length", 5)).withColumn("_ok", F.lit(True))
            work = work.join(kept, "_s", "left")
            fail(F.col("_ok").isNull() & F.col("_s").isNotNull(), name)
            work = write_and_read(work.drop("_ok"), "short-chained-molecules")
        elif name == "canonical":
            if "neutralise_charges" in steps:
                # Neutralisation already writes canonical text and later steps only filter.
                continue
            work = canonical_keys(work, "_s", "_c").withColumn("_s", F.col("_c")).drop("_c", "_c_error")
    result = work.select(column, F.col("_s").alias(out), F.col("_why").alias(f"{out}_rejected_by"))
    return df.join(result, column, "left")


def reassemble(slices: DataFrame, out: str = "reconstructed") -> DataFrame:
    """Add ``out``: the molecule rebuilt from scaffold and decorations, written canonically.

    ``<out>_error`` says why a row could not be rebuilt (unreadable piece or
    unequal point and decoration counts).
    """
    key = ["scaffolds", "decorations"]
    pairs = M.spread_for_python(slices.where(F.col("scaffolds").isNotNull() & F.col("decorations").isNotNull())
                                .select(*key).distinct()).sortWithinPartitions("scaffolds")
    built = pairs.withColumn("_r", reassembled(F.col("scaffolds"), A.split_decorations("decorations")))
    built = built.select(*key, F.col("_r.smiles").alias(out), F.col("_r.error").alias(f"{out}_error"))
    return slices.join(built, key, "left")


def check_reassembly(slices: DataFrame) -> DataFrame:
    """Add ``reconstructed`` and ``identity``: whether it is the same molecule as ``original``.

    Both sides are compared as canonical keys, so spelling never matters.
    """
    rebuilt = reassemble(slices)
    keyed = canonical_keys(rebuilt, "original", "_orig")
    identity = F.coalesce(F.col("reconstructed") == F.col("_orig"), F.lit(False))
    return keyed.withColumn("identity", identity).drop("_orig", "_orig_error")


def has_stereo_marks(text: Column) -> Column:
    return text.rlike(r"[@/\\\\]")


def randomise_molecules(df: DataFrame, column: str, copies: int = 1, seed: int = 0,
                        out: str = "randomised") -> DataFrame:
    """Add ``copies`` random valid spellings per row (column ``copy``), reproducible from ``seed``.

    The spelling depends only on (seed, copy, text), never on partitioning.
    Stereo marks depend on the atom order, so molecules with marks stay as written.
    """
    texts = _distinct_spread(df, column).withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    seed_text = F.concat_ws(":", F.lit(str(seed)), F.col("copy").cast("string"), F.col(column))
    spelled = texts.select(column, "copy", random_of_text(F.col(column), seed_text).alias(out)).where(F.col(out).isNotNull())
    spelled = spelled.withColumn(out, F.when(has_stereo_marks(F.col(column)), F.col(column)).otherwise(F.col(out)))
    return df.join(spelled, column)


def randomise_slices(slices: DataFrame, seed: int = 0, epoch: Column | int = 0) -> DataFrame:
    """Respell scaffold and decorations at random, keeping each decoration on its point.

    The scaffold is written with numbered points, the numbers are read back in
    their new text order and the decorations are reordered to match; each
    decoration is respelled starting from its attachment point. ``original``
    is left as it is. Rows whose scaffold cannot be respelled, or whose scaffold
    or decorations have stereo marks, which depend on the atom order, keep their text.
    The spelling depends only on (seed, epoch, row text), so each distinct row
    is respelled once and the result is joined back to its repeats.
    """
    ep = F.lit(epoch) if isinstance(epoch, int) else epoch
    keys = ["scaffolds", "decorations", "original", "_ep"]
    rows = slices.withColumn("_ep", ep.cast("int"))
    # Rows of one scaffold stand together, so that its graph is read once for them.
    work = M.spread_for_python(rows.select(*keys).distinct()).sortWithinPartitions("scaffolds")
    base = F.concat_ws(":", F.lit(str(seed)), F.col("_ep").cast("string"), F.col("scaffolds"),
                       F.coalesce(F.col("decorations"), F.lit("")), F.coalesce(F.col("original"), F.lit("")))
    work = work.withColumn("_seed", base)
    work = work.withColumn("_num", numbered_random(F.col("scaffolds"), F.col("_seed")))
    pieces = A.split_decorations("decorations")
    work = work.withColumn("_decs", rooted_random(pieces, F.col("_seed")))
    labels = A.list_points("_num")
    ok = (F.col("_num").isNotNull() & (F.size(labels) == F.size(pieces))
          & ~has_stereo_marks(F.concat("scaffolds", "decorations")))
    respelled = work.select(*[F.col(k).alias(f"_r{k}") for k in keys],
                            F.when(ok, A.strip_point_numbers("_num")).otherwise(F.col("scaffolds")).alias("_s"),
                            F.when(ok, A.join_decorations(A.reorder(F.col("_decs"), labels)))
                            .otherwise(F.col("decorations")).alias("_d"))
    cond = [F.col(k).eqNullSafe(F.col(f"_r{k}")) for k in keys]
    joined = rows.join(respelled, cond)
    out_cols = [F.col("_s").alias("scaffolds") if c == "scaffolds" else
                F.col("_d").alias("decorations") if c == "decorations" else F.col(c)
                for c in slices.columns]
    return joined.select(*out_cols)


def canonical_slices(slices: DataFrame, core: str = "core", decorations: str = "decorations") -> DataFrame:
    """Canonicalise a scaffold core and its decorations, reordering decorations to the new point order.

    ``decorations`` is an array column. Each decoration is keyed canonically;
    the core is written canonically with its points numbered by original
    position (symmetric points ordered by their decorations), the numbers are
    read in text order and the decoration keys are reordered accordingly.
    Adds ``canonical_core`` and ``canonical_decorations``.
    """
    decs = slices.select(F.explode(decorations).alias("_d")).where(F.col("_d").isNotNull())
    decs = decs.withColumn("_d", F.when(F.col("_d").contains("*"), F.col("_d")).otherwise(F.concat(F.lit("*"), "_d")))
    dec_keys = canonical_keys(decs.distinct(), "_d", "_k").select("_d", "_k")
    exploded = (slices.select(core, decorations).distinct()
                .select(core, decorations, F.posexplode(decorations).alias("_i", "_d0"))
                .withColumn("_d", F.when(F.col("_d0").contains("*"), F.col("_d0")).otherwise(F.concat(F.lit("*"), "_d0")))
                .join(dec_keys, "_d", "left"))
    keyed = exploded.groupBy(core, decorations).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_i", "_k"))), lambda x: x["_k"]).alias("_keys"))
    keyed = M.spread_for_python(keyed)
    keyed = keyed.withColumn("_num", numbered_canonical(F.col(core), F.col("_keys")))
    labels = A.list_points("_num")
    ok = F.col("_num").isNotNull() & (F.size(labels) == F.size("_keys")) & F.forall("_keys", lambda k: k.isNotNull())
    result = keyed.select(core, decorations,
                          F.when(ok, A.strip_point_numbers("_num")).alias("canonical_core"),
                          F.when(ok, A.reorder(F.col("_keys"), labels)).alias("canonical_decorations"))
    return slices.join(result, [core, decorations], "left")
