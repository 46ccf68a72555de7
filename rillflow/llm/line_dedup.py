"""Near-equal lines, by a join on segments and on runs of words, and a bounded edit distance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.llm.common import checkpointed, join_spread, semi_join, text_or_empty
from rillflow.llm.components import connected

EDITS = 2
LEAST_CHARS = 20
# one edit for so many characters
CHARS_PER_EDIT = 10
RUN_WORDS = 4
LONG_CHARS = 1000
# keys of 8 bytes, and repeated lines, that may be sent to every executor
MOST_SHARED_KEYS = 4_000_000
MOST_REPEATED = 1_000_000
# A word ends where a letter or digit follows another sign; scripts without spaces are cut after each character.
WORD_CUTS = (r"(?<=[^\p{L}\p{N}\p{M}])(?=[\p{L}\p{N}])"
             r"|(?<=[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])")
# The same words, read much faster, of lines without other characters than those of Latin-1 and common punctuation.
LATIN = "".join(chr(c) for c in range(256) if chr(c).isalnum())
LATIN_WORDS, NOT_LATIN = f"[{LATIN}]++[^{LATIN}]*+|[^{LATIN}]++", r"[^\x00-\xff\u2000-\u206f]"



def words_of(line: Column) -> Column:
    """The words of a line, each with the signs that follow it."""
    return F.when(line.rlike(NOT_LATIN), F.split(line, WORD_CUTS)).otherwise(
        F.regexp_extract_all(line, F.lit(LATIN_WORDS), F.lit(0)))


def segment_probes(edits: int) -> list[tuple[int, int, int, int]]:
    """What to look up for a line, so that it meets all lines within ``edits`` edits: ``shorter, part, shift, parts``.

    A line is cut into ``edits + 1`` segments of nearly equal length. One of them
    survives ``edits`` edits unchanged, close to its old place. For each length
    that a shorter or equal partner may have, and each of its segments, the
    starts are limited by the edits that can come before and after it. The
    line's own segments are among them.
    """
    return [(shorter, i, shift, edits + 1) for shorter in range(edits + 1) for i in range(edits + 1)
            for shift in range(max(-i, shorter - (edits - i)), min(i, shorter + edits - i) + 1)]


def segment_key(line: Column, chars: Column, probe: Column) -> Column:
    """The key of the substring of a line that ``probe`` names."""
    other, part, parts = chars - probe["shorter"], probe["part"], probe["parts"]
    base, longer = F.floor(other / parts).cast("int"), other % parts
    # the last `longer` segments have one character more
    start = base * part + F.greatest(longer - (parts - part), F.lit(0))
    size = base + (parts - part <= longer).cast("int")
    return F.xxhash64(part, other, F.substring(line, start + probe["shift"] + 1, size))


def line_keys(lines: DataFrame, edits: int, least_chars: int) -> DataFrame:
    """The keys of every line: ``id, chars, key, own``. Near-equal lines share one that is ``own`` in either.

    Of every few neighbouring runs of ``RUN_WORDS`` words, the one with the least hash is
    taken, so lines that share a longer passage share a run wherever it stands. Two lines that
    differ in at most a tenth of their words always do. Two edits leave eight words in a row alone
    in a line of 32 words or more; shorter lines also have keys of segments. A key may come more than once.
    """
    enough = (RUN_WORDS * 2) * (edits + 1) + 4 * edits
    probes = [(*probe, least_chars) for probe in segment_probes(edits)]
    few = len(probes)
    # up to the first length with more edits, as a short line may be a copy of one
    probes += [(*probe, CHARS_PER_EDIT) for probe in segment_probes(1)]
    names = ("shorter", "part", "shift", "parts", "least")
    table = F.array(*(F.struct(*(F.lit(value).alias(name) for name, value in zip(names, probe, strict=True)))
                      for probe in probes))

    hashed = (lines.select("id", "line", F.length("line").alias("chars"), words_of(F.col("line")).alias("words"))
              .withColumn("words", F.transform("words", lambda word: F.xxhash64(word))))
    runs = F.size("words") - RUN_WORDS + 1
    near = F.least(F.floor(F.size("words") / 10).cast("int") + 1, F.lit(5))
    none = F.array().cast("array<int>")
    # places of runs count from 0, those in the table of probes from -1 down
    places = F.concat(
        F.when((runs > 0) & (F.col("chars") >= (edits + 1) * CHARS_PER_EDIT),
               F.sequence(F.lit(0), F.greatest(runs - near, F.lit(0)))).otherwise(none),
        F.when((F.col("chars") >= least_chars) & (F.size("words") < enough),
               F.sequence(F.lit(-1), F.lit(-few))).otherwise(none),
        F.when(F.lit(least_chars > CHARS_PER_EDIT) & F.col("chars").between(CHARS_PER_EDIT, least_chars),
               F.sequence(F.lit(-few - 1), F.lit(-len(probes)))).otherwise(none))
    # one row for each place, as Spark compiles expressions over rows, but not those over the items of an array
    placed = hashed.select("id", "line", "chars", "words", runs.alias("runs"), near.alias("near"),
                           F.explode(places).alias("at"))
    at = F.col("at")
    placed = placed.withColumns({f"run_{n}": F.xxhash64(*(F.get("words", at + (n - 1 + i)) for i in range(RUN_WORDS)))
                                 for n in range(6)} | {"probe": F.get(table, -at - 1)})

    def least_run(first: int) -> Column:
        return F.least(F.col(f"run_{first}"), *(
            F.when((F.col("near") > n) & (at + (first - 1 + n) < F.col("runs")), F.col(f"run_{first + n}"))
            for n in range(1, 5)))

    run = placed.withColumns({"least_run": least_run(1), "before": F.when(at > 0, least_run(0))})
    probe = F.col("probe")
    changed = F.col("before").isNull() | (F.col("before") != F.col("least_run"))
    key = F.when(at >= 0, F.when(changed, F.col("least_run"))).when(
        F.col("chars") - probe["shorter"] >= probe["least"], segment_key(F.col("line"), F.col("chars"), probe))
    own = (at >= 0) | ((probe["shorter"] == 0) & (probe["shift"] == 0))
    keyed = run.select("id", "chars", key.bitwiseAND(F.lit(-2)).bitwiseOR(own.cast("long")).alias("key"))
    # Places without a key leave no row. A filter would be moved below, and work all keys out once more.
    keyed = keyed.select("id", "chars", F.explode(F.when(F.col("key").isNotNull(), F.array("key"))).alias("key"))
    return keyed.select("id", "chars", F.col("key").bitwiseAND(F.lit(-2)).alias("key"), (F.col("key") % 2 != 0).alias("own"))


def within_edits(a: Column, b: Column, edits: Column | int) -> Column:
    """Whether two strings are within ``edits`` insertions, deletions and replacements."""
    return F.call_function("levenshtein", a, b, F.lit(edits).cast("int")) >= 0


def common_start(a: Column, b: Column, most_bits: int = 21) -> Column:
    """How many characters two strings share at the start, found by halving; less than ``2 ** most_bits``."""
    shorter = F.least(F.length(a), F.length(b))

    def extend(known: Column, size: Column) -> Column:
        same = F.substring(a, known + 1, size) == F.substring(b, known + 1, size)
        return F.when((known + size <= shorter) & same, known + size).otherwise(known)

    return F.aggregate(F.array(*(F.lit(1 << n) for n in reversed(range(most_bits)))), F.lit(0), extend)


def without_common_ends(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """``pairs`` with what the strings share at the start and the end cut off; their edit distance stays."""
    for _ in range(2):
        pairs = pairs.withColumn("shared", common_start(F.col(a), F.col(b)))
        # the second pass works on the ends, and turns the strings round again
        pairs = pairs.withColumns({c: F.reverse(F.substring(c, F.col("shared") + 1, F.length(c))) for c in (a, b)})
    return pairs.drop("shared")


def near_pairs(pairs: DataFrame) -> DataFrame:
    """Those of ``pairs`` whose lines ``line_a`` and ``line_b`` are within ``allowed`` edits of each other."""
    near = within_edits(F.col("line_a"), F.col("line_b"), F.col("allowed"))
    size = F.greatest(F.length("line_a"), F.length("line_b"))
    # The work grows with the length times the edits: in long lines, only what differs is compared.
    # Stored, or the filter would be moved below and cut the ends again for each use of a line.
    long = checkpointed(without_common_ends(pairs.where(size > LONG_CHARS), "line_a", "line_b"))
    return pairs.where((size <= LONG_CHARS) & near).select("a", "b").union(long.where(near).select("a", "b"))


def without_repeats(lines: DataFrame, first: DataFrame) -> DataFrame:
    """``lines`` without most repeats of equal ones, which add no links; if very many are repeated, all of them.

    ``first`` has the number of ``places`` of each line and its ``best`` one. That is told by its document and
    number, as rows may be numbered otherwise in another scan.
    """
    repeated = first.where("places > 1").select(
        "id", F.col("best.doc_id").alias("first_doc"), F.col("best.line_no").alias("first_line"))
    if repeated.count() > MOST_REPEATED:
        return lines
    is_first = F.col("doc_id").eqNullSafe(F.col("first_doc")) & (F.col("line_no") == F.col("first_line"))
    return (lines.join(F.broadcast(repeated), "id", "left").where(F.col("first_line").isNull() | is_first)
            .select(*lines.columns))


def near_equal_lines(docs: DataFrame, edits: int = EDITS, least_chars: int = LEAST_CHARS,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The class of every line of every document, and which line of each class is the first.

    Lines of at least ``least_chars`` characters link if they are within ``edits`` edits, or
    within one edit for every ten characters of the shorter line. The latter are found if the lines
    differ in at most a tenth of their words, or else share eight words in a row.
    Shorter lines link within one edit from ten characters on; below that, where an edit
    makes another word, only if equal. The shorter line of a pair decides.
    A class joins all lines linked directly or through others.

    Returns ``doc_id, line_no, class_id, links, kept``: lines count from 0, ``class_id`` is the same
    for all lines of a class, ``links`` counts the other distinct lines within reach, and
    ``kept`` marks the first line of a class by doc_id and place. A null text counts
    as one empty line. Lines of repeated rows are copies like any others; other
    columns are ignored; an empty table gives an empty result. Lines are told
    apart by a 64-bit digest.
    """
    lines = docs.select(F.col(id_col).alias("doc_id"), F.monotonically_increasing_id().alias("row"),
                        F.posexplode(F.split(text_or_empty(text_col), "\n")).alias("line_no", "line"))
    lines = lines.withColumn("id", F.xxhash64("line"))
    places = checkpointed(lines.select("doc_id", "row", "line_no", "id"))

    best = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "row", "line_no")
    first = checkpointed(places.groupBy("id").agg(F.min(best).alias("best"), F.count(F.lit(1)).alias("places")))

    probes = line_keys(without_repeats(lines, first), edits, least_chars)
    # few probes meet another line: find their keys by counts alone, then join only those
    shared = (probes.groupBy("key").agg(F.count(F.lit(1)).alias("lines"), F.max("own").alias("own"))
              .where("own and lines > 1").select("key"))
    met = checkpointed(semi_join(probes, shared, "key", MOST_SHARED_KEYS).distinct())
    one = met.where("own").select("key", F.col("id").alias("a"), F.col("chars").alias("chars_a"))
    other = met.select("key", F.col("id").alias("b"), F.col("chars").alias("chars_b"), F.col("own").alias("own_b"))
    near_size = F.abs(F.col("chars_a") - F.col("chars_b")) <= F.greatest(
        F.lit(edits), F.floor(F.least("chars_a", "chars_b") / CHARS_PER_EDIT))
    pairs = checkpointed(
        one.join(other, "key").where(near_size & F.expr("a < b or (a > b and not own_b)"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    asked = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    texts = checkpointed(semi_join(lines.select("id", "line"), asked, "id").groupBy("id")
                         .agg(F.first("line").alias("line")))
    shorter = F.least(F.length("line_a"), F.length("line_b"))
    allowed = F.greatest(F.when(shorter >= least_chars, F.lit(edits)), F.floor(shorter / CHARS_PER_EDIT).cast("int"))
    likely = (pairs.join(texts.toDF("a", "line_a"), "a").join(texts.toDF("b", "line_b"), "b")
              .withColumn("allowed", allowed)
              .where(F.abs(F.length("line_a") - F.length("line_b")) <= F.col("allowed")))
    links = checkpointed(near_pairs(likely))

    degree = (links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("links")))
    linked = connected(links).join(degree, F.col("node") == F.col("id")).select("id", "component", "links")
    first = checkpointed(first.join(linked, "id", "left").select(
        "id", "best", F.coalesce("component", "id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links")))
    winners = first.groupBy("class_id").agg(F.min("best").alias("first"))
    classes = first.drop("best").join(winners, "class_id")
    return join_spread(places, classes, "id", "row").select(
        "doc_id", "line_no", "class_id", "links",
        ((F.col("first.row") == F.col("row")) & (F.col("first.line_no") == F.col("line_no"))).alias("kept"))
