"""Document fingerprints from terms of middling rarity (I-Match), in DataFrame operations only.

Terms that very many or hardly any documents hold are ignored. What remains of
a document's different terms gives one hash, and one more for each of several
random subsets of the lexicon. Small edits change some hashes and leave
others, so the share of equal hashes tells how alike two texts are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.tables import sent_if_short, store

# Shares of the different texts that hold a term. The lexicon has at most 1 / RAREST_SHARE
# times as many terms as a text has different ones, however large the corpus.
RAREST_SHARE = 1 / 5000
COMMONEST_SHARE = 1 / 20
SUBSETS = 16
SUBSET_TERMS = 1
HALF = (1 << 32) - 1
# Documents are put in order within runs of this many consecutive ids.
RUN_OF_IDS = 1000
SEPARATORS = "\n\t\r.,;:!?()\"'|*$%&#<>"


def terms_of(text: Column) -> Column:
    """The different lower-case terms of a text."""
    blank = F.translate(F.lower(text), SEPARATORS, " " * len(SEPARATORS))
    return F.array_remove(F.array_distinct(F.split(blank, " ")), "")


def lexicon(texts: DataFrame) -> DataFrame:
    """Hashes of the terms inside the band of document frequencies, counted over all different texts.

    Copies count once, so a text that is repeated very often does not make its terms common. Null texts have no
    terms, and an empty table has an empty lexicon.
    """
    keyed = texts.select("text", F.unhex(F.md5("text")).alias("key"))
    copies = store(keyed.groupBy("key").agg(F.count(F.lit(1)).alias("copies")), "text-copies")
    total = copies.count()
    repeated = sent_if_short(copies.where("copies > 1").select("key"))
    once = keyed.join(repeated, "key", "left_anti").select("text")
    different = once.union(keyed.join(repeated, "key", "left_semi").select("text").distinct())
    held = different.select(F.explode(terms_of(F.col("text"))).alias("term")).select(F.xxhash64("term").alias("term"))
    counts = held.groupBy("term").agg(F.count(F.lit(1)).alias("documents"))
    band = F.col("documents").between(RAREST_SHARE * total, max(COMMONEST_SHARE * total, 1))
    return store(counts.where(band).select("term"), "lexicon")


def with_next_text(docs: DataFrame) -> DataFrame:
    """Add the text of the next document by descending id; the last one gets that of the first.

    `docs` has id and text. Rows that share an id are ordered by their text;
    null ids come last. Adds next_text, the pair (run, place), which tells rows
    apart, and next_run and next_place, that pair of the next document. Only one short row per run of ids is ordered as a whole.
    """
    run = F.floor(F.col("id") / RUN_OF_IDS)
    order = Window.partitionBy("run").orderBy(F.desc_nulls_last("id"), F.md5("text"))
    placed = docs.withColumn("run", run).withColumns(
        {"place": F.row_number().over(order), "next_text": F.lead("text").over(order)})
    firsts = placed.where("place = 1").select(F.col("run").alias("first_run"), F.col("text").alias("next_text"))
    across = Window.orderBy(F.desc_nulls_last("run"))
    runs = docs.select(run.alias("run")).distinct()
    runs = runs.select("run", F.lead(F.struct("run")).over(across).alias("following"),
                       F.first(F.struct("run")).over(across).alias("top"))
    runs = runs.select(F.col("run").alias("own_run"), F.coalesce("following", "top")["run"].alias("next_run"))
    lasts = placed.where("next_text is null").drop("next_text")
    lasts = lasts.join(runs, F.col("run").eqNullSafe(F.col("own_run"))).drop("own_run")
    lasts = lasts.join(firsts, F.col("next_run").eqNullSafe(F.col("first_run"))).withColumn("next_place", F.lit(1))
    within = placed.where("next_text is not null").withColumns({"next_run": F.col("run"), "next_place": F.col("place") + 1})
    return within.unionByName(lasts.select(*within.columns))


def fingerprint_texts(rows: DataFrame, keys: list[str], texts: list[str], terms: DataFrame) -> DataFrame:
    """For each text column a structure of its level, its hashes at that level and the next, and two hashes of all its terms.

    `whole` covers the terms in the lexicon, or all terms of a text that has
    none there, and `rest` the others. They tell texts apart; likeness is
    estimated from the terms that `whole` covers. A null text counts as one
    without terms, and an empty table stays empty. At level n the terms are also cut into
    SUBSETS * 2^n random parts, of which the first SUBSETS are hashed to estimate
    likeness, so long texts too have few terms in each. A text's level follows
    from its number of terms. The exclusive or of the term hashes stands for
    hashing the sorted terms: both depend only on which terms there are. A part
    without terms has the hash 0. `keys` tell the rows apart and are handed on.
    """
    versions = F.explode(F.array(*[F.struct(F.lit(n).alias("version"), terms_of(F.col(name)).alias("terms"))
                                   for n, name in enumerate(texts)])).alias("v")
    level = F.greatest(F.lit(0), F.floor(F.log2(F.size("v.terms") / (SUBSETS * SUBSET_TERMS)))).cast("int")
    exploded = (rows.select(*keys, versions)
                .select(*keys, "v.version", F.coalesce(level, F.lit(0)).alias("level"), F.explode_outer("v.terms").alias("word"))
                .withColumn("term", F.when(F.col("word").isNotNull(), F.xxhash64("word"))))
    known = exploded.join(F.broadcast(terms.withColumn("known", F.lit(1))), "term", "left")
    hashed = F.xxhash64("term", F.lit(1))
    parts = SUBSETS * F.pow(F.lit(2), F.col("level")).cast("long")
    part, finer_part = F.pmod(hashed, parts), F.pmod(hashed, 2 * parts)
    # The upper half of a sum is the hash of a part, the lower half that of the finer part, which lies within it.
    short = F.xxhash64("term", F.lit(2)).bitwiseAND(F.lit(HALF))
    both = F.shiftleft(short, 32).bitwiseOR(F.when(part == finer_part, short).otherwise(F.lit(0)))
    group = 2 * F.col("version") + F.coalesce("known", F.lit(0))
    counted = known.select(
        *keys, "version", "level", group.alias("group"), F.when(F.col("term").isNotNull(), F.xxhash64("term", F.lit(3))).alias("hash"),
        F.when(F.col("term").isNotNull() & (part < SUBSETS), SUBSETS * group + part).alias("slot"), both.alias("both"))
    sums = [F.bit_xor(F.when(F.col("slot") == slot, F.col("both"))).alias(f"sum_{slot}")
            for slot in range(2 * len(texts) * SUBSETS)]
    wholes = [F.bit_xor(F.when(F.col("group") == n, F.col("hash"))).alias(f"whole_{n}") for n in range(2 * len(texts))]
    found = counted.groupBy(*keys).agg(*sums, *wholes, *[
        F.max(F.when(F.col("version") == n, F.col("level"))).alias(f"level_{n}") for n in range(len(texts))])

    def fingerprint(n: int) -> Column:
        def chosen(inside: str, outside: str) -> Column:
            return F.coalesce(F.when(F.col(f"whole_{2 * n + 1}").isNotNull(), F.col(inside)).otherwise(F.col(outside)), F.lit(0))

        both = F.array(*[chosen(f"sum_{(2 * n + 1) * SUBSETS + part}", f"sum_{2 * n * SUBSETS + part}")
                         for part in range(SUBSETS)])
        return F.struct(F.col(f"level_{n}").alias("level"),
                        F.transform(both, lambda h: F.shiftrightunsigned(h, 32)).alias("hashes"),
                        F.transform(both, lambda h: h.bitwiseAND(F.lit(HALF))).alias("finer"),
                        chosen(f"whole_{2 * n + 1}", f"whole_{2 * n}").alias("whole"),
                        F.when(F.col(f"whole_{2 * n + 1}").isNotNull(), F.coalesce(f"whole_{2 * n}", F.lit(0))).otherwise(
                            F.lit(0)).alias("rest"))

    return found.select(*keys, *[fingerprint(n).alias(f"{name}_print") for n, name in enumerate(texts)])


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as a string: its level and the hashes in hexadecimal."""
    def joined(hashes: Column) -> Column:
        return F.concat_ws(".", F.transform(hashes, F.hex))

    return F.concat_ws("-", fingerprint["level"].cast("string"), joined(fingerprint["hashes"]), joined(fingerprint["finer"]),
                       F.hex(fingerprint["whole"]), F.hex(fingerprint["rest"]))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among the subsets in which either text has terms, 0 to 1.

    Only texts with the same terms have 1: the hash of all terms counts as one
    more subset. Other texts more than one level apart, one with at least twice
    the terms of the other, have 0.
    """
    def share(pairs: Column) -> Column:
        filled = F.filter(pairs, lambda p: (p["x"] != 0) | (p["y"] != 0))
        equal = F.filter(filled, lambda p: p["x"] == p["y"])
        return F.size(equal) / (F.size(filled) + 1)

    def pairs(x: Column, y: Column) -> Column:
        return F.zip_with(x, y, lambda p, q: F.struct(p.alias("x"), q.alias("y")))

    return (F.when((a["whole"] == b["whole"]) & (a["rest"] == b["rest"]), 1.0)
            .when(a["level"] == b["level"], share(F.concat(pairs(a["hashes"], b["hashes"]), pairs(a["finer"], b["finer"]))))
            .when(a["level"] == b["level"] + 1, share(pairs(a["hashes"], b["finer"])))
            .when(a["level"] + 1 == b["level"], share(pairs(a["finer"], b["hashes"])))
            .otherwise(0.0))
