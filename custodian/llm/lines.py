"""Lines that repeat an earlier line, word for word or within a few edits.

A line within ``MAX_EDITS`` edits of another has at least one of that line's
``MAX_EDITS + 1`` segments unchanged, shifted by no more than the edits allow.
So each line is indexed by its segments and looks up its own substrings of the
same lengths at the places where such a segment can stand.  Lines that meet there
but differ in how often they hold a few common letters cannot be that close, which
rules out most variants of a common line; the others are compared by banded edit
distance.  Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custodian.llm.common import documents, keyed_text

MAX_EDITS = 2

#: Shorter lines only count as repeated when they are equal; a few edits would make them another line.
MIN_LENGTH = 30

#: Letters whose counts are compared before two lines are.
LETTERS = "eantiosrhl"


def _segment(length: Column, number: int) -> tuple[Column, Column]:
    """Start (from 1) and length of one of the even segments of a line; the last ones take what is left over."""
    parts = MAX_EDITS + 1
    short = F.floor(length / parts).cast("int")
    longer = length - short * parts
    extra = F.greatest(F.lit(0), F.lit(number) - (F.lit(parts) - longer))
    return (1 + short * number + extra).cast("int"), (short + (F.lit(number) >= F.lit(parts) - longer).cast("int")).cast("int")


def _keys(line: Column, length: Column) -> tuple[list[Column], list[Column]]:
    """Hashes of a line's segments, and of the other substrings where an equally long or shorter line's segments can stand."""

    def key(size: Column, number: int, start: Column, width: Column) -> Column:
        return F.xxhash64(size, F.lit(number), F.substring(line, start, width))

    own, probes = [], []
    for number in range(MAX_EDITS + 1):
        own.append(key(length, number, *_segment(length, number)))
        after = MAX_EDITS - number
        for gap in range(MAX_EDITS + 1):
            size = length - gap
            start, width = _segment(size, number)
            for shift in range(max(-number, gap - after), min(number, gap + after) + 1):
                if gap or shift:
                    probes.append(key(size, number, start + shift, width))
    return own, probes


def _profile(line: Column) -> Column:
    """The length modulo 4 in the lowest two bits, then how often each of ``LETTERS`` occurs, modulo 8, in three bits each."""
    packed = F.length(line) % 4
    for k, letter in enumerate(LETTERS):
        count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(letter), F.lit("")))
        packed = packed.bitwiseOR(F.shiftleft(count % 8, 2 + 3 * k))
    return packed


def _can_be_close(one: Column, two: Column) -> Column:
    """Whether letter counts allow ``MAX_EDITS`` edits; each edit changes two counts by one at most."""
    gaps = (F.shiftright(one, 2 + 3 * k) - F.shiftright(two, 2 + 3 * k) for k in range(len(LETTERS)))
    return sum((F.least(g.bitwiseAND(7), (-g).bitwiseAND(7)) for g in gaps), F.lit(0)) <= 2 * MAX_EDITS


def line_table(docs: DataFrame) -> DataFrame:
    """Non-blank lines: ``doc_id``, ``line_no`` (from 0), ``line`` without outer blanks, and its hash ``h``."""
    lines = keyed_text(docs).where("doc_id IS NOT NULL").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.select("doc_id", "line_no", F.trim("line").alias("line")).where("line <> ''").withColumn("h", F.xxhash64("line"))


def near_repeats(lines: DataFrame) -> DataFrame:
    """Hashes ``h`` of lines that are within ``MAX_EDITS`` edits of another line which occurs earlier."""
    # One value holds all that is needed of a line's first occurrence, so its text is shuffled once.
    first = F.min(F.struct("doc_id", "line_no", "profile", "line")).alias("first")
    distinct = (
        lines.where(F.length("line") >= MIN_LENGTH).withColumn("profile", _profile(F.col("line")))
        .groupBy("h").agg(first)
        .select("h", "first.line", "first.profile", F.struct("first.doc_id", "first.line_no").alias("place"))
    )
    own, probes = _keys(F.col("line"), F.length("line"))
    index = distinct.select("h", "profile", F.explode(F.array(*own)).alias("key"))
    asked = distinct.select(F.col("h").alias("other"), F.col("profile").alias("other_profile"), F.explode(F.array(*probes)).alias("key"))
    # The longer of two lines finds the shorter one; equally long lines find each other, and one way is enough.
    one_way = (F.col("profile").bitwiseXOR(F.col("other_profile")).bitwiseAND(3) != 0) | (F.col("h") < F.col("other"))
    # Equally long lines with the same segment in the same place meet in the index itself, which is dealt only once.
    one, two = index.alias("one"), index.alias("two")
    same_place = one.join(two, "key").select(
        "key", "one.h", "one.profile", F.col("two.h").alias("other"), F.col("two.profile").alias("other_profile")
    )
    met = index.join(asked, "key").union(same_place).where(one_way & _can_be_close(F.col("profile"), F.col("other_profile")))
    pairs = met.select(F.least("h", "other").alias("h"), F.greatest("h", "other").alias("other")).distinct()
    one = distinct.select("h", "line", "place")
    two = distinct.select(F.col("h").alias("other"), F.col("line").alias("other_line"), F.col("place").alias("other_place"))
    near = pairs.join(one, "h").join(two, "other").where(F.levenshtein("line", "other_line", MAX_EDITS) >= 0)
    return near.select(F.when(F.col("place") > F.col("other_place"), F.col("h")).otherwise(F.col("other")).alias("h")).distinct()


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``line_no`` of every line that repeats an earlier one, and whether it is ``exact``.

    Earlier means in a document with a smaller id, or higher up in the same one.
    """
    lines = line_table(docs)
    firsts = lines.groupBy("h").agg(F.min(F.struct("doc_id", "line_no")).alias("place"))
    near = near_repeats(lines).withColumn("near", F.lit(True))
    judged = lines.select("doc_id", "line_no", "h").join(firsts.join(near, "h", "left"), "h")
    exact = F.struct("doc_id", "line_no") != F.col("place")
    found = judged.withColumn("exact", exact).where("exact OR near")
    return found.select("doc_id", "line_no", "exact").distinct()


def line_report(docs: DataFrame) -> DataFrame:
    """For every document: ``n_lines`` that are not blank, ``n_exact`` and ``n_near`` repeats, and ``removed`` line numbers."""
    found = repeated_lines(docs).groupBy(F.col("doc_id").alias("id")).agg(
        F.count_if("exact").alias("n_exact"), F.count_if(~F.col("exact")).alias("n_near"), F.sort_array(F.collect_list("line_no")).alias("removed")
    )
    worded = F.expr(r"cast(size(filter(split(text, '\n'), l -> trim(l) <> '')) AS long)")
    none = F.array().cast("array<int>")
    return (
        keyed_text(docs).select("doc_id", worded.alias("n_lines")).join(found, F.col("doc_id") == F.col("id"), "left")
        .select("doc_id", "n_lines", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_exact", "n_near")), F.coalesce("removed", none).alias("removed"))
    )


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated lines; a document that had only such lines is left out.

    Blank lines, texts without a repeated line, and documents without an id stay as they are.
    """
    found = repeated_lines(docs).groupBy("doc_id").agg(F.collect_set("line_no").alias("gone"))
    # Each row travels as one value, so its columns may have any names.
    rows = docs.select(F.struct("*").alias("row"))
    kept = F.expr(r"array_join(filter(split(row.text, '\n'), (l, i) -> NOT array_contains(gone, i)), '\n')")
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(kept)
    joined = rows.join(found, F.col("row.doc_id") == F.col("doc_id"), "left").select("row", "gone", text.alias("text"))
    left = joined.where(F.col("gone").isNull() | (F.trim(F.translate("text", "\n", " ")) != ""))
    return left.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated lines of every document."""
    return line_report(documents(spark, data_dir))
