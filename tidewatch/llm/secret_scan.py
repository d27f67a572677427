"""Find credentials in texts: known forms by pattern, others because they look random.

A long run of letters and digits is tested as numbers in the smallest of ``ALPHABETS`` that holds it.
Random data must not fail any of three tests: chi-squared for equal use of the alphabet's quarters,
the number of runs above and below its middle, and the correlation of neighbours.  Ordinary words
and identifiers prefer some letters and rarely change between small letters, capitals, digits and
signs.  Two bounds on a run's p-value follow, and the smaller one counts: the chance of that many
changes, which is strongest for mixed capitals and small letters, and the run's chance among ordinary
ones over that among random ones, which serves every encoding.  The Benjamini-Hochberg rule then
limits the share of ordinary runs among those reported, separately by length, because long runs are
rarer and their p-values much smaller.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.sources.stages import ensure_checkpoint_dir

#: Kinds of spans in order, with the form that finds them.
FORMS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
    "random": r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}",
}
KINDS = list(FORMS)

_SMALL, _DIGITS = "abcdefghijklmnopqrstuvwxyz", "0123456789"
_CAPITALS = _SMALL.upper()
#: Alphabets of encodings, smaller ones first: hex, base32, base36, base62 and base64.
ALPHABETS = [
    _DIGITS + "abcdef",
    _DIGITS + "ABCDEF",
    _SMALL + "234567",
    _CAPITALS + "234567",
    _DIGITS + _SMALL,
    _DIGITS + _CAPITALS,
    _CAPITALS + _SMALL + _DIGITS,
    _CAPITALS + _SMALL + _DIGITS + "+/",
]
#: How often ordinary runs change between kinds of characters, at most.
CHANGE_RATE = 0.15
#: Letters by how frequent they are in ordinary runs, and the share of each one.
LETTER_SHARES = {"etaoinshr": 0.077, "dlcumwfgypb": 0.0257, "vkjxqz": 0.004}
#: How often an ordinary run goes on with the same kind of character, and with each other kind.
#: A small letter after a capital is no change.
SAME_KIND, OTHER_KIND = 0.85, 0.05
#: Normal deviate and chi-squared value (3 degrees of freedom) that random data exceeds once in 1,000.
MOST_DEVIATION, MOST_CHI_SQUARED = 3.29, 16.27
#: Shortest runs of each length class.
LENGTH_CLASSES = (20, 32, 48, 80)


def _matches(texts: DataFrame) -> DataFrame:
    """Every match as (id, text_hash, kind, start, end, value); positions count characters."""

    def of_kind(kind: int, form: str) -> Column:
        # The text between matches and the matches themselves, in turn, give the positions.
        pairs = F.zip_with(
            F.regexp_extract_all("text", F.lit(form), F.lit(0)),
            F.split("text", form, -1),
            lambda value, gap: F.struct(F.lit(kind).alias("kind"), F.length(gap).alias("gap"), value.alias("value")),
        )
        none = F.array().cast("array<struct<kind:int,gap:int,value:string>>")
        return F.when(F.col("text").rlike(form), pairs).otherwise(none)

    found = [of_kind(kind, form) for kind, form in enumerate(FORMS.values())]
    rows = texts.select("id", "text_hash", F.posexplode(F.flatten(F.array(*found))).alias("at", "hit")).where("hit.value is not null")
    rows = rows.dropDuplicates(["id", "text_hash", "at"]).select("id", "text_hash", "at", "hit.*")
    end = F.expr("sum(gap + length(value)) over (partition by id, text_hash, kind order by at)")
    return rows.withColumn("end", end).withColumn("start", F.col("end") - F.length("value")).drop("at", "gap")


def _randomness(value: Column) -> dict[str, Column]:
    """Columns ``looks_random`` and ``evidence`` (minus the logarithm of the p-value)."""
    bare = F.translate(F.rtrim(value, F.lit("=")), "-_", "+/")
    alphabet = F.coalesce(*[F.when(bare.rlike(f"^[{letters}]+$"), letters) for letters in ALPHABETS])
    # Minus the logarithm of the chance among ordinary runs: digits and signs, letters, changes.
    ordinary = F.length(F.regexp_replace("bare", "[^0-9]", "")) * math.log(10) + F.length(F.regexp_replace("bare", "[^+/]", "")) * math.log(2)
    for letters, share in LETTER_SHARES.items():
        ordinary -= F.length(F.regexp_replace(F.lower("bare"), f"[^{letters}]", "")) * math.log(share)
    ordinary -= F.col("kind_changes") * math.log(OTHER_KIND) + (F.col("n") - 1 - F.col("kind_changes")) * math.log(SAME_KIND)
    return {
        "bare": bare,
        "alphabet": alphabet,
        "n": F.length("bare"),
        "u": F.expr("transform(sequence(1, n), i -> (instr(alphabet, substr(bare, i, 1)) - 0.5D) / length(alphabet))"),
        "next": F.expr("slice(u, 2, n - 1)"),
        "before": F.expr("slice(u, 1, n - 1)"),
        "chi_squared": F.expr(
            "aggregate(array(0, 1, 2, 3), 0D, (s, q) -> s + pow(size(filter(u, x -> int(x * 4) = q)) - n / 4D, 2) / (n / 4D))"
        ),
        "changes": F.expr("aggregate(zip_with(before, next, (a, b) -> int((a < 0.5) != (b < 0.5))), 0, (s, x) -> s + x)"),
        "serial": F.expr("aggregate(zip_with(before, next, (a, b) -> (a - 0.5) * (b - 0.5)), 0D, (s, x) -> s + x) * 12"),
        "looks_random": (F.col("chi_squared") <= MOST_CHI_SQUARED)
        & (F.abs(2 * F.col("changes") - F.col("n") + 1) <= MOST_DEVIATION * F.sqrt(F.col("n") - 1))
        & (F.abs("serial") <= MOST_DEVIATION * F.sqrt(F.col("n") - 1)),
        # Kinds of characters as one letter each; what is left after joining equal neighbours are runs.
        "kinds": F.regexp_replace(
            F.translate("bare", ALPHABETS[-1], "A" * 26 + "a" * 26 + "0" * 10 + "++"), r"(.)\1+", "$1"
        ),
        "kind_changes": F.length(F.replace("kinds", F.lit("Aa"), F.lit("a"))) - 1,
        "rate": F.least((F.length("kinds") - 1) / (F.col("n") - 1), F.lit(0.999)),
        "by_changes": F.when(
            F.col("rate") > CHANGE_RATE,
            (F.col("n") - 1)
            * (F.col("rate") * F.log(F.col("rate") / CHANGE_RATE) + (1 - F.col("rate")) * F.log((1 - F.col("rate")) / (1 - CHANGE_RATE))),
        ).otherwise(0.0),
        # One of several alphabets was chosen, which raises the p-value by as many times.
        "by_letters": ordinary - F.col("n") * F.log(F.length("alphabet")) - math.log(len(ALPHABETS)),
        # So does the choice of the smaller of two bounds.
        "evidence": F.greatest(F.greatest("by_changes", "by_letters") - math.log(2), F.lit(0.0)),
    }


def _discoveries(candidates: DataFrame, most_false: float) -> DataFrame:
    """Candidates that pass the Benjamini-Hochberg rule within their length class.

    p-values are rounded up to tenths of their logarithm, so that ranks come from a small table
    of counts instead of a sort of all candidates.
    """
    counts = candidates.groupBy("length_class", "step").count()
    by_class = "over (partition by length_class"
    ranked = counts.withColumns(
        {
            "rank": F.expr(f"sum(count) {by_class} order by step desc)"),
            "total": F.expr(f"sum(count) {by_class})"),
        }
    )
    passing = ranked.where(F.exp(-F.col("step") / 10) <= most_false * F.col("rank") / F.col("total"))
    least = passing.groupBy("length_class").agg(F.min("step").alias("least"))
    return candidates.join(F.broadcast(least), "length_class").where("looks_random and step >= least")


def find_secrets(texts: DataFrame, id: str = "doc_id", text: str = "text", most_false: float = 0.01) -> DataFrame:
    """``(id, spans)`` for every row: array of (start, kind, end), ordered, ends excluded.

    ``kind`` is a position in ``KINDS``; positions count characters.  Spans of one kind don't
    overlap, spans of different kinds may.  An assignment counts if its value has 8 characters or
    more.  ``most_false`` bounds the expected share of ordinary runs among those reported as
    random.  An empty or NULL text has no spans; rows that repeat an id are told apart by text.
    """
    ensure_checkpoint_dir(texts.sparkSession)
    texts = texts.select(F.col(id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    mixed = F.col("value").rlike("[0-9]") & F.col("value").rlike("[A-Za-z]") | F.col("value").rlike("[a-z][A-Z]")
    value = F.regexp_extract("value", FORMS["assign"], 2)
    found = _matches(texts).where(
        F.when(F.col("kind") == 0, F.length(value) >= 8).when(F.col("kind") == 3, mixed).otherwise(True)
    ).checkpoint()
    candidates = found.where("kind = 3")
    for name, column in _randomness(F.col("value")).items():
        candidates = candidates.withColumn(name, column)
    length_class = sum((F.col("n") >= shortest).cast("int") for shortest in LENGTH_CLASSES[1:])
    candidates = candidates.select(
        "id", "text_hash", "kind", "start", "end", "looks_random",
        length_class.alias("length_class"), F.least(F.floor(F.col("evidence") * 10), F.lit(2000)).cast("int").alias("step"),
    ).checkpoint()
    columns = ["id", "text_hash", "kind", "start", "end"]
    spans = found.where("kind < 3").select(columns).unionByName(_discoveries(candidates, most_false).select(columns))
    spans = spans.groupBy("id", "text_hash").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("spans"))
    none = F.array().cast(spans.schema["spans"].dataType)
    return (
        texts.select("id", "text_hash")
        .join(spans.withColumnsRenamed({"id": "_id", "text_hash": "_hash"}), F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
        .select(F.col("id").alias(id), F.coalesce("spans", none).alias("spans"))
    )
