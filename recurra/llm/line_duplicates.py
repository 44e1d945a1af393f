"""Lines that repeat across documents, exactly or with a few typing edits.

Two lines are alike when few enough insertions, deletions and replacements of
characters turn one into the other: one for every 8 characters of the shorter
line, up to a limit. Cut the shorter line into one segment more than that: the
edits leave at least one of them whole, and
it lies in the other line within a few places of where it was. So segments are
indexed by the line's length, their number and their text, and every line looks
up its substrings of the right lengths at the right places. Whatever two lines
meet are compared in full by a banded, bit-parallel edit distance.

Hundreds of thousands of lines may be alike. So the lines that share a segment are
first compared with a few of them only, and what that links counts as one group; then
only lines of different groups are compared.

Everything is built from DataFrame functions, and runs within Spark's JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.llm.components import connected_components
from recurra.llm.storage import read_documents, stored

CHARACTERS_PER_EDIT = 8
_CENTRES = 8
_BITS = 24
_LETTERS = "etaoinsrhldcumfpgw"
_PIECES = 16


def _segments(length: Column, edits: int) -> list[tuple[Column, Column]]:
    """Start and length of each segment of a line; later ones are longer by one where it doesn't divide."""
    n = edits + 1
    short, long_ones = F.floor(length / n), length % n
    return [(F.lit(k) * short + F.greatest(F.lit(k) - (F.lit(n) - long_ones), F.lit(0)) + 1,
             short + F.when(F.lit(k) >= F.lit(n) - long_ones, 1).otherwise(0)) for k in range(n)]


def _key(length: Column, number: int, text: Column) -> Column:
    return F.xxhash64(length.cast("int"), F.lit(number), text)


def allowed_edits(length: Column, edits: int) -> Column:
    """How many edits a line of ``length`` characters may be away from a longer one."""
    return F.least(F.floor(length / CHARACTERS_PER_EDIT), F.lit(edits))


def _keys(edits: int) -> Column:
    """Keys of a line's own segments."""
    return F.array_compact(F.array(*(
        F.when(allowed_edits(F.col("length"), edits) == e, _key(F.col("length"), k, F.substring("line", start, size)))
        for e in range(1, edits + 1) for k, (start, size) in enumerate(_segments(F.col("length"), e)))))


def _probes(edits: int) -> Column:
    """Keys of the segments that a line as short or shorter, and alike, could have left in this one."""
    found = []
    for e in range(1, edits + 1):
        for less in range(e + 1):
            length = F.col("length") - less
            for k, (start, size) in enumerate(_segments(length, e)):
                # With k edits before the segment at most, and the rest after it, it moves this far at most.
                for shift in range(max(-k, less - (e - k)), min(k, less + (e - k)) + 1):
                    found.append(F.when(allowed_edits(length, edits) == e,
                                        _key(length, k, F.substring("line", start + shift, size))))
    return F.array_distinct(F.array_compact(F.array(*found)))


def _letters() -> Column:
    """Two bits for each frequent letter: how often it is in the line, modulo 4.

    Neighbouring counts differ in one bit (a Gray code), so an edit, which
    changes the counts of two letters by one at most, changes two bits at most.
    """
    total = F.lit(0).cast("long")
    for k, letter in enumerate(_LETTERS):
        count = (F.octet_length("line") - F.octet_length(F.replace("line", F.lit(letter)))).bitwiseAND(3)
        total = total + F.shiftleft(count.bitwiseXOR(F.shiftright(count, 1)).cast("long"), 2 * k)
    return total


def _pieces_stay(one: Column, two: Column, edits: int) -> Column:
    """Whether all but ``edits`` of 16 pieces of ``one`` lie in ``two``, about where they were.

    An edit damages one piece at most and moves others by one place, so this holds for all texts within ``edits``.
    """
    length, kept = F.char_length(one), F.lit(0)
    for k in range(_PIECES):
        start, end = (F.floor(length * n / _PIECES).cast("int") for n in (k, k + 1))
        first = F.greatest(start - edits, F.lit(0))
        near = F.substring(two, first + 1, end + edits - first)
        kept = kept + F.contains(near, F.substring(one, start + 1, end - start)).cast("int")
    return kept >= _PIECES - edits


def within_edits(one: Column, two: Column, edits: int) -> Column:
    """Whether at most ``edits`` insertions, deletions and replacements turn one text into the other.

    Only cells of the distance table at most ``edits`` off its diagonal can be
    on the way. For each number of errors ``e``, one integer has a bit for each
    of these diagonals: whether the cell there is reached with ``e`` errors. A
    character of ``two`` moves all diagonals on by a few shifts and ors.
    """
    offsets = range(-edits, edits + 1)
    band = (1 << len(offsets)) - 1

    def step(texts: Column, reached: Column, place: Column) -> Column:
        letter = F.get(texts["two"], place)
        same = F.lit(0)
        for bit, offset in enumerate(offsets):
            same = same.bitwiseOR(F.when(F.get(texts["one"], place + offset) == letter, 1 << bit).otherwise(0))
        now = [reached["e0"].bitwiseAND(same)]
        for e in range(1, edits + 1):
            fewer = reached[f"e{e - 1}"]
            now.append(reached[f"e{e}"].bitwiseAND(same).bitwiseOR(fewer).bitwiseOR(F.shiftright(fewer, 1))
                       .bitwiseOR(F.shiftleft(now[-1], 1)).bitwiseAND(band))
        return F.struct(*(n.alias(f"e{e}") for e, n in enumerate(now)))

    def compare(texts: Column) -> Column:
        more = F.size(texts["one"]) - F.size(texts["two"])
        start = F.struct(*(F.lit(((2 << e) - 1) << edits & band).alias(f"e{e}") for e in range(edits + 1)))
        places = F.filter(F.sequence(F.lit(0), F.size(texts["two"])), lambda k: k < F.size(texts["two"]))
        end = F.aggregate(places, start, lambda reached, place: step(texts, reached, place))
        last = F.call_function("shiftright", end[f"e{edits}"], more + edits)
        return (F.abs(more) <= edits) & (last.bitwiseAND(1) == 1)

    def characters(text: Column) -> Column:
        return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, ""))

    # The array of one element keeps the characters from being split anew at each step.
    return F.exists(F.array(F.struct(characters(one).alias("one"), characters(two).alias("two"))), compare)


def _among(ids: DataFrame) -> Column:
    """Whether a row's id may be one of ``ids``: false only if it isn't.

    The ids are marked in 16 million bits, 2 MB however many there are. Where they are few,
    this spares a join most of its rows.
    """
    place = F.pmod("id", F.lit(1 << _BITS))
    word, bit = F.shiftright(place, 6), place.bitwiseAND(63).cast("int")
    marked = ids.groupBy(word.alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("bits"))
    every = ids.sparkSession.range(1 << _BITS - 6).withColumnRenamed("id", "word").join(marked, "word", "left")
    words = every.agg(F.sort_array(F.collect_list(F.struct("word", F.coalesce("bits", F.lit(0).cast("bigint")).alias("bits")))).alias("w"))
    return F.getbit(F.element_at(words.select("w.bits").scalar(), (word + 1).cast("int")), bit) == 1


def similar_lines(lines: DataFrame, edits: int) -> DataFrame:
    """Groups of alike lines, as ``id`` and the group's smallest id as ``component``.

    ``lines`` has distinct ``line`` texts with a unique ``id``. Lines are alike if at most
    ``edits`` edits apart, and at most one for every 8 characters of the shorter one: so
    lines shorter than 8 characters are alike only if equal.
    """
    lines = lines.select("id", "line", F.char_length("line").alias("length")).filter(
        F.col("length") >= CHARACTERS_PER_EDIT)
    index = lines.select("id", F.explode(_keys(edits)).alias("key"))
    probe = lines.select(F.col("id").alias("other"), F.explode(_probes(edits)).alias("probe"))
    # Few lines share a segment with another; only those go on, one row for each segment and not for each pair.
    probe = stored(probe.join(index, (F.col("probe") == F.col("key")) & (F.col("id") != F.col("other")), "left_semi")
                   .select(F.col("probe").alias("key"), "other"), "line-probes")
    index = stored(index.join(probe.select("key").distinct(), "key", "left_semi"), "line-segments")
    met = stored(index.select("id").union(probe.select("other")).distinct(), "met-ids")
    texts = stored(lines.filter(_among(met)).join(met, "id").select("id", "line", _letters().alias("letters")),
                   "met-lines")

    def of(side: str, column: str) -> DataFrame:
        return texts.select(F.col("id").alias(side), F.col(column).alias(f"{column}_{side}"))

    def alike(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) whose texts are alike."""
        both = (pairs.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
                .join(of("a", "line"), "a").join(of("b", "line"), "b"))
        one, two = F.col("line_a"), F.col("line_b")
        may = allowed_edits(F.least(F.char_length(one), F.char_length(two)), edits)
        near = F.lit(False)
        for e in range(1, edits + 1):
            near = near | ((may == e) & _pieces_stay(one, two, e) & within_edits(one, two, e))
        return both.filter(near).select("a", "b")

    def known(side: str, groups: DataFrame | None = None) -> DataFrame:
        """Each line's letters and, if given, its group so far."""
        rows = texts.select("id", "letters")
        if groups is not None:
            rows = rows.join(groups, "id", "left").withColumn(f"group_{side}", F.coalesce("component", "id"))
        return rows.drop("component").withColumnsRenamed({"id": side, "letters": f"letters_{side}"})

    # An edit changes two letters at most, which rules out most lines before they become a pair.
    likely = F.bit_count(F.col("letters_id").bitwiseXOR(F.col("letters_other"))) <= 2 * edits
    pair = [F.col("id").alias("a"), F.col("other").alias("b")]
    dealt = F.xxhash64("id")
    centres = index.groupBy("key", F.pmod(dealt, F.lit(_CENTRES))).agg(F.min(F.struct(dealt, "id")).alias("least")).select(
        "key", "least.id")
    stars = stored(connected_components(alike(
        probe.join(known("other"), "other").join(centres.join(known("id"), "id"), "key").filter(likely).select(pair))),
        "line-stars")

    main = centres.groupBy("key").agg(F.min("id").alias("id")).join(known("id", stars), "id").select(
        "key", F.col("group_id").alias("main"))
    own = stored(index.join(known("id", stars), "id").join(main, "key"), "line-segments")
    others = stored(probe.join(known("other", stars), "other").join(main, "key").withColumnRenamed("main", "same"),
                    "line-probes")
    # Of two lines in different groups, one at least isn't in the main one of their segment.
    apart = (own.filter("group_id <> main").join(others, "key").union(
        own.filter("group_id = main").join(others.filter("group_other <> same"), "key"))
        .filter(likely & (F.col("group_id") != F.col("group_other"))).select(pair))
    return connected_components(alike(apart).union(stars.select(F.col("id").alias("a"), F.col("component").alias("b"))))


def repeated_lines(docs: DataFrame, edits: int = 2) -> DataFrame:
    """Lines of each document that an earlier line already says.

    Takes ``doc_id`` (whole numbers) and ``text``; others are ignored. Lines
    are the text between line feeds, without white space around them; empty
    ones don't count. Of each group of alike lines the first by doc_id, then by
    place, stays. Returns one row per document: ``doc_id``, ``n_lines``,
    ``n_kept`` and ``repeats``, an array of each repeated ``line`` (its number
    in the document, from 0) and the document and line that it repeats
    (``first_doc``, ``first_line``). Null and empty texts have no lines. Rows
    that repeat a doc_id count as one document. An empty table gives an empty
    result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    place = (docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("number", "line"))
             .withColumn("line", F.btrim("line", F.lit(" \t\v\f\r"))).filter("line <> ''"))
    hashed = place.withColumn("id", F.xxhash64("line"))
    distinct = stored(hashed.groupBy("id").agg(F.min("line").alias("line"), F.count("*").alias("n"),
                                               F.min(F.struct("doc_id", "number")).alias("first")), "distinct-lines")
    groups = stored(similar_lines(distinct, edits), "line-groups")
    # Only lines that occur twice or have a like line can be repeats.
    grouped = distinct.join(groups, "id", "left").filter("n > 1 or component is not null").select(
        "id", F.coalesce("component", "id").alias("component"), "first")
    first = grouped.groupBy("component").agg(F.min("first").alias("first"))
    named = stored(grouped.select("id", "component").join(first, "component").select("id", "first"), "named-lines")
    lines = hashed.select("doc_id", "number", "id").join(named, "id", "left")
    repeats = F.col("first").isNotNull() & (F.struct("doc_id", "number") != F.col("first"))
    per_document = lines.groupBy("doc_id").agg(F.count("*").alias("n_lines"), F.sort_array(F.collect_list(F.when(
        repeats, F.struct(F.col("number").alias("line"), F.col("first.doc_id").alias("first_doc"),
                          F.col("first.number").alias("first_line"))))).alias("repeats"))
    none = F.array().cast("array<struct<line: int, first_doc: bigint, first_line: int>>")
    return docs.select("doc_id").distinct().join(per_document, "doc_id", "left").select(
        "doc_id", F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        (F.coalesce("n_lines", F.lit(0)) - F.coalesce(F.size("repeats"), F.lit(0))).alias("n_kept"),
        F.coalesce("repeats", none).alias("repeats"))


def repeated_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated lines of all documents, allowing two edits."""
    return repeated_lines(read_documents(spark, base_dir))
