"""Document fingerprints that follow the edit distance: Order MinHash in DataFrame expressions only.

A text's k-mers are runs of words. Each is numbered by its occurrence in the text, so
repeats count, and hashed. The hashes are dealt into bins; in each bin the smallest few
are selected, put back in text order and hashed together. Two texts agree in a bin only
if they share those k-mers in the same order, so moved passages tell texts apart which a
plain set of shingles can't.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.columns import POSITION_BITS, at_position, hash_of, position_of, row_key
from panelcast.llm.quality import WORD_BREAK, let

K = 2
SELECTED = 2
#: The bins are the values of a hash's top bits.
BIN_BITS = 6
RANGE_ROWS = 50_000
RANGES_PER_CORE = 16


def numbered_kmers(text: Column, k: int) -> Column:
    """Array with the hash of each k-mer and the number of its earlier occurrences, at its position.

    Sorting makes equal k-mers neighbours in text order. How many of them come before
    one is found by doubling steps backwards, which only repeated k-mers take. A text
    shorter than ``k`` words is one k-mer.
    """
    words = F.transform(F.filter(F.split(text, WORD_BREAK), lambda word: word != ""), lambda word: F.xxhash64(word))

    def kmers(found: Column) -> Column:
        whole = F.slice(found, F.lit(1), F.greatest(F.size(found) - (k - 1), F.least(F.size(found), F.lit(1))))
        return F.sort_array(F.transform(whole, lambda word, i: at_position(
            F.xxhash64(word, *(F.get(found, i + n) for n in range(1, k))), i)))

    def number(ordered: Column) -> Column:
        def earlier(item: Column, i: Column) -> Column:
            same = lambda back: F.coalesce(hash_of(F.get(ordered, i - back)) == hash_of(item), F.lit(False))
            steps = F.array(*(F.lit(1 << bit) for bit in reversed(range(POSITION_BITS))))
            return F.when(same(F.lit(1)), F.aggregate(steps, F.lit(0), lambda found, step: F.when(
                (found + step <= i) & same(found + step), found + step).otherwise(found))).otherwise(F.lit(0))

        return F.transform(ordered, lambda item, i: at_position(F.xxhash64(hash_of(item), earlier(item, i)), position_of(item)))

    return let(let(words, kmers), number)


def order_minhash(text: Column, k: int = K, selected: int = SELECTED, bin_bits: int = BIN_BITS) -> Column:
    """Signature of a text: for each bin a number from 0 to 65535, or null if no k-mer falls in it."""
    bin_of = lambda item: F.shiftright(item, 64 - bin_bits)
    bins = F.sequence(F.lit(-(1 << bin_bits - 1)), F.lit((1 << bin_bits - 1) - 1))

    def sketch(ordered: Column) -> Column:
        def entry(item: Column, i: Column) -> Column:
            smallest = F.filter(F.slice(ordered, i + 1, F.lit(selected)), lambda other: bin_of(other) == bin_of(item))
            in_order = F.sort_array(F.transform(smallest, lambda other: F.struct(
                position_of(other).alias("at"), hash_of(other).alias("hash"))))
            return F.struct(bin_of(item).cast("int").alias("bin"), F.shiftrightunsigned(
                F.xxhash64(in_order["hash"]), 48).cast("int").alias("value"))

        firsts = F.transform(F.filter(F.transform(ordered, lambda item, i: F.when(
            (i == 0) | (bin_of(F.get(ordered, i - 1)) != bin_of(item)), i)), lambda i: i.isNotNull()),
            lambda i: entry(F.get(ordered, i), i))
        return let(F.map_from_entries(firsts), lambda found: F.transform(bins, lambda number: F.try_element_at(found, number)))

    return let(F.sort_array(numbered_kmers(text, k)), sketch)


def fingerprint(signature: Column) -> Column:
    """A signature as text: four hex digits for each bin, dots for an empty one."""
    return F.array_join(F.transform(signature, lambda v: F.coalesce(F.lower(F.lpad(F.hex(v), 4, "0")), F.lit("...."))), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of bins in which two signatures agree, among those that either text uses; 1 for two texts without words."""
    both = F.arrays_zip(a.alias("a"), b.alias("b"))
    count = lambda test: F.size(F.filter(both, test))
    used = count(lambda v: v["a"].isNotNull() | v["b"].isNotNull())
    return F.when(used == 0, 1.0).otherwise(count(lambda v: v["a"] == v["b"]) / used)


def with_next(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add the struct ``next``: ``columns`` of the row that follows in descending order of ``key``, a long.

    The first row follows the last. Rows are dealt into ranges of keys of about equal
    size, and each range also gets the first row of the range after it, so that no task
    sorts the whole table. A list with one key for each range is broadcast.
    """
    spark = df.sparkSession
    rows = df.select(F.col(key).alias("_key"))
    ranges = max(rows.count() // RANGE_ROWS, RANGES_PER_CORE * spark.sparkContext.defaultParallelism)
    # Long lists go into the plan as one text, not as a literal for each number.
    numbers = lambda values, kind: F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")
    shares = numbers((i / ranges for i in range(1, ranges)), "double")
    cuts = rows.agg(F.percentile_approx("_key", shares, 4 * ranges)).first()[0] or []
    limits = numbers(sorted(set(cuts)), "long")
    steps = F.array(*(F.lit(1 << bit) for bit in reversed(range(len(cuts).bit_length()))))
    number = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(limits, at + step - 1) < F.col("_key"), at + step).otherwise(at)).alias("_range")

    heads = rows.select("_key", number).groupBy("_range").agg(F.max("_key").alias("_key"))
    above = Window.orderBy("_range")
    follows = F.coalesce(F.lead("_range").over(above), F.min("_range").over(above.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing))).alias("_before")
    placed = df.withColumn("_key", F.col(key)).join(F.broadcast(heads.select("_key", follows)), "_key", "left")
    homes = F.array(F.struct(F.lit(False).alias("_guest"), number),
                    F.struct(F.lit(True).alias("_guest"), F.col("_before").alias("_range")))
    dealt = placed.select("*", F.inline(homes)).where("_range is not null")
    order = Window.partitionBy("_range").orderBy("_guest", F.desc("_key"), F.xxhash64(*columns))
    return (dealt.withColumn("next", F.lead(F.struct(*columns)).over(order)).where("not _guest")
            .drop("_key", "_before", "_guest", "_range"))


def compare_edits(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint every text and a version of it whose second half comes from the next document.

    The next document is the one with the next smaller id, after the last the first. Its
    beginning replaces the last half of the text's characters; a shorter one replaces
    them whole. Returns doc_id, n_chars, edited_sha256, both fingerprints, near_edited and
    near_next, the likeness to the edited text and to the next document. Null texts are
    empty; rows without an id go by a large number made from their text; rows that repeat
    an id follow each other. A lone document is its own next one; no rows give no rows.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    docs = df.select(F.col(id_column).alias("doc_id"), row_key(id_column, text_column).alias("key"), text.alias("text"),
                     order_minhash(text).alias("signature"))
    n = F.length("text")
    replaced = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - replaced), F.substring("next.text", F.lit(1), replaced))
    pairs = with_next(docs, "key", ["text", "signature"]).select(
        "doc_id", n.cast("long").alias("n_chars"), "signature", F.col("next.signature").alias("next_signature"),
        let(edited, lambda t: F.struct(F.sha2(t, 256).alias("sha256"), order_minhash(t).alias("signature"))).alias("edited"))
    return pairs.select("doc_id", "n_chars", F.col("edited.sha256").alias("edited_sha256"),
                        fingerprint(F.col("signature")).alias("fingerprint"),
                        fingerprint(F.col("edited.signature")).alias("edited_fingerprint"),
                        likeness(F.col("signature"), F.col("edited.signature")).alias("near_edited"),
                        likeness(F.col("signature"), F.col("next_signature")).alias("near_next"))
