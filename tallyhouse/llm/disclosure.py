"""Removing personal data and the terms that give it away.

Mail addresses, network addresses, card and phone numbers are found by pattern.  A
name or nickname can reveal them just as well: a term that stands near one address
whenever it is used says as much as the address itself.  How much a term tells about
an entity is measured over the whole corpus as their pointwise mutual information,
as a share of the entity's own information content: 1 when the term never occurs
without the entity.  Terms above a threshold are masked wherever they occur.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.words import let
from tallyhouse.operators.joins import split_by_keys
from tallyhouse.operators.materialize import materialize

# Possessive quantifiers and the conditions on the first character keep the matches of the plain patterns,
# and make very long runs of letters or digits take linear time and no recursion.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ADDRESS = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
UP_TO_255 = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
TERM = r"[\p{L}\p{N}]{3,}+"

SPAN = "struct<start:int,rank:int,end:int,kind:string,value:string>"


def digits(c: Column) -> Column:
    return F.regexp_replace(c, r"[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a right check digit: every second one from the right doubled, digits summed."""
    doubled = F.transform(
        F.split(F.reverse(number), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0))
    )
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10 == 0


def is_card(c: Column) -> Column:
    return let(digits(c), lambda d: F.when(F.length(d).between(12, 19), passes_luhn(d)).otherwise(False))


# Kinds in the order in which spans with one start are listed: name, a string that every match holds, pattern, check.
KINDS: tuple[tuple[str, str, str, Callable[[Column], Column]], ...] = (
    ("email", "@", EMAIL, lambda m: F.lit(True)),
    ("ip", ".", ADDRESS, lambda m: m.rlike(rf"^{UP_TO_255}(?:\.{UP_TO_255}){{3}}$")),
    ("card", "", CARD, is_card),
    ("phone", "+", PHONE, lambda m: F.length(digits(m)).between(9, 15)),
)


def find_spans(text: Column, rank: int, kind: str, pattern: Column, valid: Callable[[Column], Column]) -> Column:
    """Matches that are valid, with their start and end in code points.

    The text between the matches gives their places: a match starts after all text and matches before it.
    """
    steps = F.zip_with(
        F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern, -1), lambda m, gap: F.struct(m.alias("m"), F.length(gap).alias("gap"))
    )

    def step(found: Column, x: Column) -> Column:
        start = found["at"] + x["gap"]
        end = start + F.length(x["m"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), x["m"].alias("value"))
        return F.struct(end.alias("at"), F.when(valid(x["m"]), F.concat(found["spans"], F.array(span))).otherwise(found["spans"]).alias("spans"))

    matches = F.filter(steps, lambda x: x["m"].isNotNull())
    none = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    return F.aggregate(matches, none, step, lambda found: found["spans"])


def personal_spans(text: Column) -> Column:
    """All personal data of a text found by pattern, by start and kind."""
    kinds = [
        F.when(F.contains(text, F.lit(sign)), find_spans(text, rank, kind, F.lit(pattern), valid)).otherwise(F.array().cast(f"array<{SPAN}>"))
        for rank, (kind, sign, pattern, valid) in enumerate(KINDS)
    ]
    return F.sort_array(F.concat(*kinds))


def describe(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def term_uses(found: DataFrame) -> DataFrame:
    """Every use of a ``term``, with a hash of its ``place``: itself and up to four terms on either side."""

    def uses(terms: Column) -> Column:
        return F.transform(terms, lambda x, i: F.struct(x.alias("term"), F.xxhash64(x, F.slice(terms, F.greatest(i - 3, F.lit(1)), F.lit(9))).alias("place")))

    return found.select(F.inline(let(F.regexp_extract_all("text", F.lit(TERM), F.lit(0)), uses)))


def revealing_terms(found: DataFrame, threshold: float = 0.9, chance: float = 0.05, reach: int = 80) -> DataFrame:
    """The ``term`` of every term that discloses at least ``threshold`` of some entity's information.

    ``found`` has each ``text`` with its ``base`` spans.  A term goes with an entity when it stands within ``reach``
    characters of it.  Mentions and uses with the same surroundings, as copies of a text have them, count once.

    Few joint mentions can be a coincidence.  A pair counts when terms as frequent as this one, spread at random, would
    be expected to stand as often beside the entity in fewer than ``chance`` cases.  Two joint mentions are enough for
    a rare term in all but tiny corpora; one never is, since some rare term stands beside every address.
    """
    mentions = found.where(F.size("base") > 0).select("text", F.explode("base").alias("s"))
    before = F.substring("text", F.greatest(F.col("s.start") - reach, F.lit(0)) + 1, F.least(F.col("s.start"), F.lit(reach)))
    after = F.substring("text", F.col("s.end") + 1, F.lit(reach))
    near = mentions.select(
        F.col("s.value").alias("entity"),
        F.xxhash64(F.right(before, F.lit(30)), F.left(after, F.lit(30))).alias("place"),
        F.array_distinct(F.regexp_extract_all(F.concat_ws(" ", before, after), F.lit(TERM), F.lit(0))).alias("terms"),
    )
    near = materialize(near.groupBy("entity", "place").agg(F.max("terms").alias("terms")))
    places = near.groupBy("entity").agg(F.count(F.lit(1)).alias("n_entity"), F.sum(F.size("terms")).alias("n_near"))
    pairs = near.select("entity", F.explode("terms").alias("term")).groupBy("entity", "term").agg(F.count(F.lit(1)).alias("n_both"))
    uses = term_uses(found)
    total = uses.agg(F.approx_count_distinct("place", 0.02).alias("n_all"))
    pairs = materialize(pairs.where("n_both > 1").join(places, "entity").join(F.broadcast(total)))

    possible, _ = split_by_keys(uses, rare_enough(pairs, uses, threshold), "term")
    counts = possible.distinct().groupBy("term").agg(F.count(F.lit(1)).alias("n_uses"))
    scored = pairs.join(counts, "term").withColumn("n_term", F.greatest("n_uses", "n_both"))
    information = F.log(F.col("n_all") / F.col("n_entity"))
    shared = F.log(F.col("n_all") * F.col("n_both") / (F.col("n_term") * F.col("n_entity")))
    return scored.where((shared >= threshold * information) & (coincidences() < chance)).select("term").distinct()


def rare_enough(pairs: DataFrame, uses: DataFrame, threshold: float) -> DataFrame:
    """The ``term`` of ``pairs`` that are rare enough to disclose ``threshold`` of some entity's information.

    Most terms near an address are common words.  An estimate of their uses (10% standard error) rules out those with over
    twice as many as any pair allows, so that only the uses of the others need to be told apart exactly.
    """
    most = F.col("n_both") * F.pow(F.col("n_all") / F.col("n_entity"), F.lit(1 - threshold))
    terms = pairs.groupBy("term").agg(F.max(most).alias("most"))
    possible, _ = split_by_keys(uses, terms, "term")
    about = possible.groupBy("term").agg(F.approx_count_distinct("place", 0.1).alias("about"))
    return materialize(terms.join(about, "term").where("about <= 2 * most").select("term"))


def coincidences() -> Column:
    """How many terms used ``n_term`` times would stand ``n_both`` times or more beside the entity by chance, at most.

    There are at most ``n_all`` / ``n_term`` such terms; Chernoff's bound limits the probability for each.
    """
    k, n = F.col("n_both"), F.col("n_term")
    q = F.least(F.col("n_near") / F.col("n_all"), F.lit(0.999))
    rest = F.when(n > k, (n - k) * F.log((n - k) / (n * (1 - q)))).otherwise(0.0)
    probability = F.when(k > n * q, F.exp(-(k * F.log(k / (n * q)) + rest))).otherwise(1.0)
    return F.col("n_all") / n * probability


def find_personal_data(docs: DataFrame, threshold: float = 0.9, chance: float = 0.05) -> DataFrame:
    """``docs`` with ``base`` (spans found by pattern) and ``spans`` (with those of revealing terms, kind ``term``).

    Columns of these names are replaced.  A null text counts as empty.  Rows with one ``doc_id`` look for the terms of
    all of them.
    """
    found = docs.withColumn("base", personal_spans(F.coalesce("text", F.lit(""))))
    terms = materialize(revealing_terms(found.select(F.coalesce("text", F.lit("")).alias("text"), "base"), threshold, chance))
    words = docs.select(F.col("doc_id").alias("_id"), F.explode(F.regexp_extract_all("text", F.lit(TERM), F.lit(0))).alias("term"))
    # few documents hold such terms: once stored, their size is known, and Spark need not shuffle all texts to add them
    own = materialize(words.join(terms, "term", "left_semi").groupBy("_id").agg(F.array_join(F.collect_set("term"), "|").alias("_terms")))
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), F.col("_terms"), F.lit(r")(?![\p{L}\p{N}])"))
    masked = F.when(F.col("_terms").isNotNull(), find_spans(F.col("text"), len(KINDS), "term", pattern, lambda m: F.lit(True)))
    return (
        found.join(own, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
        .withColumn("spans", F.when(F.col("_terms").isNull(), F.col("base")).otherwise(F.sort_array(F.concat("base", masked))))
        .drop("_id", "_terms")
    )


def mask(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans give one replacement."""

    def step(done: Column, s: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        out = F.when(s["start"] < done["at"], done["out"]).otherwise(F.concat(done["out"], gap, F.lit("["), s["kind"], F.lit("]")))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), out.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(spans, start, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))


def remove_personal_data(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with personal data and revealing terms masked in ``text``; a null text stays null."""
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("_row"))
    found = find_personal_data(rows, **settings).withColumn("text", mask(F.col("text"), F.col("spans")))
    return found.select(*[F.col("text") if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns])
