"""Personal data: fixed patterns for four kinds, and contextual patterns learnt from what those find."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molsieve.llm.text_columns import SPACES, spans
from molsieve.session import write_and_read

KINDS = ("email", "ip", "card", "phone")
# Leftmost matches of each kind. Possessive quantifiers and the guards in front keep the search linear on long texts: a
# match can start only where a run of its characters starts or where the previous match ended.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Words that look like identifiers: they hold a digit or an @.
IDENTIFIER = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+"

SWEEPS = 3
FEWEST_SEEDS = 3
LEAST_START = 0.1
LEAST_CONFIDENCE = 0.5


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn checksum."""
    def term(i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        double = digit * 2
        return F.when(i % 2 == 1, F.when(double > 9, double - 9).otherwise(double)).otherwise(digit)

    return F.aggregate(F.transform(F.sequence(F.lit(0), F.length(digits) - 1), term), F.lit(0), lambda s, d: s + d) % 10 == 0


def _fits(kind: str, value: Column) -> Column:
    size = F.length(_digits(value))
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.length(F.regexp_replace(part, "^0+", "")) <= 3) & F.forall(
            F.split(value, r"\."), lambda part: F.substring(F.concat(F.lit("000"), part), -3, 3).cast("int") <= 255)
    if kind == "card":
        return size.between(14, 19) & _luhn(_digits(value))
    return size.between(10, 15) if kind == "phone" else F.lit(True)


def _last_word(before: Column) -> Column:
    """The word in front of a match, lower-cased; empty when there is none. Only the end of ``before`` is searched."""
    return F.lower(F.regexp_extract(F.substring(before, -80, 80), rf"([^\x20\x09-\x0D]+){SPACES}+[^\x20\x09-\x0DA-Za-z0-9]*$", 1))


def _matches(text: Column, number: int, pattern: str, hint: Column) -> Column:
    """Valid matches of one kind; ``hint`` is a cheap test that must hold for any text with a match."""
    found = F.transform(F.filter(spans(text, pattern), lambda s: _fits(KINDS[number], s["value"])), lambda s: F.struct(
        s["start"].alias("start"), F.lit(number).alias("kind"), s["end"].alias("end"), s["value"].alias("value"),
        _last_word(s["before"]).alias("context")))
    kind = "array<struct<start:int,kind:int,end:int,value:string,context:string>>"
    return F.when(hint, found.cast(kind)).otherwise(F.array().cast(kind))


def _base_spans(text: Column) -> Column:
    """All valid matches as an array of ``start, kind, end, value, context``, in order; ``kind`` numbers KINDS."""
    return F.sort_array(F.concat(
        _matches(text, 0, EMAIL, F.contains(text, F.lit("@"))), _matches(text, 1, IP, text.rlike(r"[0-9]\.[0-9]")),
        _matches(text, 2, CARD, text.rlike(CARD)), _matches(text, 3, PHONE, F.contains(text, F.lit("+")))))


def _plausible_kind(value: Column) -> Column:
    """The number of the kind that an unrecognised identifier could be, by its characters; null for none."""
    digits = F.length(_digits(value))
    return (F.when(value.rlike("^[^@]+@[^@]+$"), 0).when(value.rlike(r"^[0-9]+(\.[0-9]+){2,}$"), 1)
            .when(value.rlike(r"^[0-9-]+$") & (digits >= 12), 2).when(value.rlike(r"^[+0-9().-]+$") & (digits >= 7), 3))


def _identifiers(text: Column) -> Column:
    """Identifier-like words as ``start, end, value, context``, without punctuation around them."""
    core = r"^[^0-9A-Za-z+]*+(.*[0-9A-Za-z])"
    return F.transform(spans(text, IDENTIFIER), lambda s: F.struct(
        (s["start"] + F.length(F.regexp_extract(s["value"], r"^[^0-9A-Za-z+]*+", 0))).alias("start"),
        F.regexp_extract(s["value"], core, 1).alias("value"), _last_word(s["before"]).alias("context")))


def learnt_spans(texts: DataFrame, base: DataFrame) -> DataFrame:
    """Identifiers that contexts give away: ``id, start, kind, end, value``.

    ``texts`` has ``id, text``; ``base`` has ``id, base``, the seeds. A pattern is
    a kind and the word in front of an identifier. A word that stands before at
    least three different seeds of a kind, and before such seeds in a tenth of
    all its places in the corpus, starts a pattern; a common word thus never
    does. In each of three sweeps a pattern's score is the confidence in its
    instances over all places of its word, and an instance takes the best score
    of its patterns; seeds stay certain. Patterns and instances that end at one
    half or more are accepted.
    """
    spark = texts.sparkSession
    nothing = spark.createDataFrame([], "id long, start int, kind int, end int, value string")
    seeds = base.select(F.explode("base").alias("seed")).select("seed.context", "seed.kind", "seed.value")
    seeds = write_and_read(seeds.filter("context != ''").groupBy("context", "kind", "value")
                           .agg(F.count("*").alias("n")), "seeds")
    contexts = (seeds.groupBy("context", "kind").agg(F.count("*").alias("different"), F.sum("n").alias("seeded"))
                .filter(F.col("different") >= FEWEST_SEEDS))
    contexts = write_and_read(contexts, "contexts")
    if contexts.isEmpty():
        return nothing
    totals = (texts.select(F.explode(F.split(F.lower("text"), SPACES + "+")).alias("context"))
              .join(contexts.select("context").distinct(), "context", "left_semi")
              .groupBy("context").agg(F.count("*").alias("total")))
    patterns = write_and_read(contexts.join(totals, "context").filter(F.col("seeded") >= LEAST_START * F.col("total"))
                              .select("context", "kind", "total"), "patterns")
    if patterns.isEmpty():
        return nothing
    places = (texts.filter(F.col("text").rlike("[0-9@]"))
              .select("id", F.explode(_identifiers(F.col("text"))).alias("place")).select("id", "place.*")
              .withColumn("kind", _plausible_kind(F.col("value")))
              .join(patterns.select("context", "kind"), ["context", "kind"])
              .withColumn("end", F.col("start") + F.length("value"))
              .join(base.filter(F.size("base") > 0).dropDuplicates(["id"]), "id", "left")
              .filter(~F.coalesce(F.exists("base", lambda b: (b["start"] < F.col("end")) & (b["end"] > F.col("start"))), F.lit(False)))
              .drop("base"))
    places = write_and_read(places, "identifier-places")
    edges = (places.groupBy("context", "kind", "value").agg(F.count("*").alias("n")).withColumn("seed", F.lit(False))
             .unionByName(seeds.withColumn("seed", F.lit(True))).join(patterns, ["context", "kind"])
             .withColumn("confidence", F.col("seed").cast("double")).withColumn("score", F.lit(0.0)))
    edges = write_and_read(edges, "pattern-graph")
    for _ in range(SWEEPS):
        scores = edges.groupBy("context", "kind").agg(
            (F.sum(F.col("n") * F.col("confidence")) / F.first("total")).alias("score"))
        scored = edges.drop("score").join(scores, ["context", "kind"])
        best = scored.groupBy("kind", "value").agg(F.max("score").alias("best"))
        edges = write_and_read(scored.join(best, ["kind", "value"]).withColumn(
            "confidence", F.when(F.col("seed"), 1.0).otherwise(F.col("best"))).drop("best"), "pattern-graph")
    accepted = edges.filter((F.col("score") >= LEAST_CONFIDENCE) & (F.col("confidence") >= LEAST_CONFIDENCE)
                            & ~F.col("seed")).select("context", "kind", "value")
    return places.join(accepted, ["context", "kind", "value"], "left_semi").select("id", "start", "kind", "end", "value")


def find_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data per document: the id, ``base`` and ``all_spans``.

    Both are arrays of ``start, kind, end, value`` in order; offsets count code
    points, ``end`` is exclusive, ``kind`` numbers email, ip, card and phone from
    0. ``base`` has the matches of the fixed patterns: e-mail addresses; four
    dotted numbers up to 255; 14 to 19 digits that pass the Luhn checksum; and
    international phone numbers of 10 to 15 digits. ``all_spans`` adds what
    :func:`learnt_spans` discovers. A null text has no spans; repeated rows stay
    repeated.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"),
                             F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    base = write_and_read(texts.select("id", _base_spans(F.col("text")).alias("base")), "personal-data")
    more = learnt_spans(texts, base).groupBy("id").agg(
        F.collect_set(F.struct("start", "kind", "end", "value")).alias("more"))
    kind = "array<struct<start:int,kind:int,end:int,value:string>>"
    own = F.transform("base", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"),
                                                 s["value"].alias("value"))).cast(kind)
    return base.select("id", own.alias("base")).join(more, "id", "left").select(
        F.col("id").alias(id_col), "base",
        F.sort_array(F.concat("base", F.coalesce(F.col("more").cast(kind), F.array().cast(kind)))).alias("all_spans"))


def spans_text(found: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined in order."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(found, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(text: Column, found: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets; overlapping spans share the first one's mark."""
    names = F.array(*[F.lit(f"<{k}>") for k in KINDS])
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(span["start"] >= done["at"], F.concat(done["out"], gap, F.get(names, span["kind"])))
            .otherwise(done["out"]).alias("out"))

    folded = F.aggregate(found, start, add, lambda done: F.concat(
        done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(found) > 0, folded).otherwise(text)
